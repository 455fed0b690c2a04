"""Log search and the token index behind it.

A message's tokens are the maximal runs of Unicode letters and digits of its lower-cased
text.  Search keeps only rows whose tokens include every term, then takes the newest rows
with ``orderBy().limit()``, which Spark plans as a per-task top-k and one merge of at most
``limit`` rows per task, never a global sort of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlog.functions.text import tokens
from fleetlog.sources.tables import spread

SEARCH_COLUMNS = ("event_timestamp", "hostname", "log_type", "program", "message")


def search_logs(
    logs: DataFrame,
    terms: Sequence[str] = (),
    phrase: str | None = None,
    hostname: str | None = None,
    log_type: str | None = None,
    program: str | None = None,
    start=None,
    end=None,
    limit: int = 100,
) -> DataFrame:
    """The newest ``limit`` rows matching every term, the phrase, the filters and ``[start, end)``."""
    if limit < 0:
        raise ValueError("limit must not be negative")
    cond = F.lit(True)
    # Exact filters and the time range go first: Spark pushes them to the Parquet reader.
    for name, value in (("hostname", hostname), ("log_type", log_type), ("program", program)):
        if value is not None:
            cond = cond & (F.col(name) == F.lit(value))
    if start is not None:
        cond = cond & (F.col("event_timestamp") >= F.lit(start).cast("timestamp"))
    if end is not None:
        cond = cond & (F.col("event_timestamp") < F.lit(end).cast("timestamp"))
    lowered = F.lower(F.col("message"))
    if phrase is not None:
        cond = cond & F.col("message").isNotNull() & F.contains(lowered, F.lit(phrase.lower()))
    wanted = [t.lower() for t in terms]
    if wanted:
        toks = tokens(F.col("message"))
        for t in dict.fromkeys(wanted):
            # A cheap substring test first lets most rows skip tokenisation.
            cond = cond & F.col("message").isNotNull() & F.contains(lowered, F.lit(t)) & F.array_contains(toks, F.lit(t))
    return (
        logs.where(cond)
        .select(*SEARCH_COLUMNS)
        .orderBy(
            F.col("event_timestamp").desc_nulls_last(),
            F.col("hostname").asc_nulls_first(),
            F.col("message").asc_nulls_first(),
            F.col("log_type").asc_nulls_first(),
            F.col("program").asc_nulls_first(),
        )
        .limit(limit)
    )


def build_search_index(logs: DataFrame) -> DataFrame:
    """``token, dt, doc_count, occurrences``: rows containing each token per day, and its total count.

    Each row's tokens are sorted and exploded once; an occurrence that differs from its
    predecessor in the sorted list is the row's first of that token, so summing those
    flags counts rows.  Spark's partial aggregation then combines repeats map-side and
    only distinct (token, dt) pairs per task cross the shuffle, which also tames very
    frequent tokens.
    """
    with_s = spread(logs, ("message",)).select("dt", F.array_sort(tokens(F.col("message"))).alias("s"))
    exploded = with_s.select("dt", "s", F.posexplode("s").alias("i", "token"))
    first = F.when(F.col("i") == 0, F.lit(1)).when(F.element_at(F.col("s"), F.col("i")) != F.col("token"), F.lit(1)).otherwise(
        F.lit(0)
    )
    return exploded.select("token", "dt", first.alias("first")).groupBy("token", "dt").agg(
        F.sum("first").cast("long").alias("doc_count"), F.count(F.lit(1)).alias("occurrences")
    )
