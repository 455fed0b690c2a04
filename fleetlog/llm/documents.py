"""How the operators read documents and tell their rows apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ids from here on stand for rows without one.
NO_ID = (1 << 63) - (1 << 40)


def sortable_id() -> Column:
    """``doc_id`` as a number; null ids come last, told apart by 40 bits of another hash of the text.

    With the 32 bits of ``version``, different texts without an id do not meet even in large tables.
    """
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID) + F.xxhash64("text").bitwiseAND(F.lit((1 << 40) - 1)))


def identified(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with a sortable id and a hash of the text.

    A null ``doc_id`` sorts last and a null text is empty.  ``(doc, version)`` tells rows
    with the same ``doc_id`` but another text apart; rows alike in both are treated alike.
    Other columns are left out, so their names never clash with an operator's own.
    """
    return docs.select(
        "doc_id",
        sortable_id().alias("doc"),
        F.hash("text").alias("version"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def packed(docs: DataFrame) -> DataFrame:
    """``row``, the whole input row as one struct, beside ``doc`` and ``version``."""
    return docs.select(
        F.struct("*").alias("row"),
        sortable_id().alias("doc"),
        F.hash("text").alias("version"),
    )
