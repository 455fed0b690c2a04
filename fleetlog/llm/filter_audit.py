"""What each filter removes, for every order in which the filters may run."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A: under 200 words.  B: under half of the words are distinct.  C: over 2 % capital letters.
#: D: holds one of ``#$%&*|``.  E: copy of a document with a smaller id.
FILTERS = "ABCDE"

_CAPITALS = bytes(range(0x41, 0x5B))
_SYMBOLS = b"#$%&*|"
_COPY = 1 << FILTERS.index("E")
_LAST = (1 << 63) - 1

_RESULT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long,"
    " unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def _failing(text: bytes, chars: int) -> int:
    """The filters that judge a text alone and that it fails, as bits."""
    words = text.split()  # of bytes: at ASCII white space only
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    return (
        (len(words) < 200)
        | (100 * len(set(words)) < 50 * len(words)) << 1
        | (100 * capitals > 2 * chars) << 2
        | (len(text.translate(None, _SYMBOLS)) < len(text)) << 3
    )


def _judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text = batch.column("text")
        chars = pc.utf8_length(text).to_pylist()
        copy, failing = [], []
        for value, n in zip(text, chars):
            data = value.as_buffer().to_pybytes()
            copy.append(xxhash.xxh3_128_digest(data))
            failing.append(_failing(data, n))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc"), batch.column("part"), pa.array(copy, pa.binary()), pa.array(failing, pa.int32())],
            ["doc", "part", "copy", "failing"],
        )


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, ``failing`` (bits of ``FILTERS``), and how many documents fail just these filters.

    ``n`` counts all of them, ``good`` those labelled with quality 1 and ``toxic`` those labelled
    toxic.  Copies are alike in every filter but the last, so each text needs only the count of
    its holders and the smallest id: both combine before the shuffle, and a text that a third of
    the corpus repeats makes one row per task.
    """
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("doc"),
        F.coalesce("source", F.lit("")).alias("part"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).mapInArrow(_judge, "doc long, part string, copy binary, failing int")
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc")).agg(
        F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    kind = ["part", "copy", "failing", "good", "toxic"]
    once = (
        rows.join(marks, "doc", "left").na.fill(False, ["good", "toxic"])
        .groupBy("doc", *kind).agg(F.count("*").alias("n"))
    )
    texts = once.groupBy(*kind).agg(F.sum("n").alias("n"), F.min(F.struct("doc", "n")).alias("first"))
    least = F.min("first.doc").over(Window.partitionBy("copy"))
    split = texts.withColumn("originals", F.when(F.col("first.doc") == least, F.col("first.n")).otherwise(0)).select(
        "part", "good", "toxic",
        F.inline(F.array(
            F.struct("failing", F.col("originals").alias("n")),
            F.struct(F.col("failing").bitwiseOR(F.lit(_COPY)).alias("failing"), (F.col("n") - F.col("originals")).alias("n")),
        )),
    )
    when = lambda flag: F.sum(F.when(F.col(flag), F.col("n")).otherwise(0)).alias(flag)
    return split.groupBy("part", "failing").agg(F.sum("n").alias("n"), when("good"), when("toxic"))


@lru_cache
def _orders(size: int) -> np.ndarray:
    """All orders of ``size`` filters in lexicographic order; row r is the order of rank r."""
    return np.array(list(permutations(range(size))))


@lru_cache
def _removals(failing: int, size: int) -> np.ndarray:
    """``step, start, end``: documents that fail these filters go at ``step`` in orders ``start`` to ``end``.

    They go at the first filter that they fail.  All orders that begin with some filters they
    pass and then that one are neighbours, from the rank given by the beginning's Lehmer code.
    """
    fails = [f for f in range(size) if failing >> f & 1]
    passes = [f for f in range(size) if not failing >> f & 1]
    out = []
    for step in range(len(passes) + 1 if fails else 0):
        for before in permutations(passes, step):
            for last in fails:
                begin = (*before, last)
                smaller = [x - sum(y < x for y in begin[:k]) for k, x in enumerate(begin)]
                start = sum(n * factorial(size - 1 - k) for k, n in enumerate(smaller))
                out.append((step, start, start + factorial(size - 1 - step)))
    return np.array(out, int).reshape(-1, 3)


def order_totals(failing: np.ndarray, counts: np.ndarray, size: int) -> dict[str, np.ndarray]:
    """Totals for every order and step from the counts of documents per set of failed filters.

    ``counts`` has a column each for all, good and toxic documents.  Every set adds its counts where an interval
    of ranks starts and takes them away where it ends; sums along the ranks then give each
    order's removals.
    """
    orders = _orders(size)
    change = np.zeros((size, len(orders) + 1, counts.shape[1]), np.int64)
    fails, alone = np.zeros(size, np.int64), np.zeros(size, np.int64)
    for bits, n in zip(failing.tolist(), counts):
        step, start, end = _removals(bits, size).T
        np.add.at(change, (step, start), n)
        np.add.at(change, (step, end), -n)
        for f in range(size):
            fails[f] += n[0] * (bits >> f & 1)
            alone[f] += n[0] * (bits == 1 << f)
    removed, good, toxic = change.cumsum(1)[:, :-1].transpose(2, 1, 0)
    shares = np.zeros(size, np.int64)
    np.add.at(shares, orders, removed)
    return {
        "kept": counts[:, 0].sum() - removed.cumsum(1),
        "removed": removed,
        "redundant": fails[orders] - removed,
        "unique_fails": alone[orders],
        "good_lost": good,
        "toxic_lost": toxic,
        "shapley": shares[orders],
    }


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Run the filters in every order, on paper, and report each step for each source.

    One row per ``part`` (a source), ``filter_order`` (the filters' letters) and ``step`` (from 1):
    documents ``kept`` after the step, ``removed`` by it, ``redundant`` (fail its filter but went
    earlier) and ``unique_fails`` (fail only its filter); ``good_lost`` and ``toxic_lost``, the
    removed documents with these labels; ``shapley``, what its filter removes summed over all orders.

    The documents are read once.  What they fail is counted per source, at most 32 rows each, and
    the orders are worked out from these.  A null text is empty, a null source an empty name.
    A null ``doc_id`` is larger than all others; rows with equal ids aren't copies of one another
    and share their labels.  No documents give no rows.
    """

    def totals(key: tuple[str], rows: pd.DataFrame) -> pd.DataFrame:
        found = order_totals(rows["failing"].to_numpy(), rows[["n", "good", "toxic"]].to_numpy(), len(FILTERS))
        names = ["".join(FILTERS[f] for f in order) for order in _orders(len(FILTERS))]
        steps = len(FILTERS)
        return pd.DataFrame(
            {"part": key[0], "filter_order": np.repeat(names, steps), "step": np.tile(np.arange(1, steps + 1), len(names))}
            | {name: values.ravel() for name, values in found.items()}
        )

    return count_failures(docs, labels).groupBy("part").applyInPandas(totals, _RESULT)
