"""Groups of documents whose SimHash fingerprints differ in few bits."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlog.config import fresh_dir
from fleetlog.llm.components import components
from fleetlog.llm.documents import NO_ID, identified

# About so many fingerprints of one block are compared together in a task's memory.
TOGETHER = 4096


def simhash(text: str | None, shingle: int = 3) -> bytes:
    """64-bit SimHash, highest byte first, of the text's word shingles with A-Z in lower case.

    A bit is set if it is set in over half of the shingles' XXH64 hashes (seed 42).  A text
    shorter than a shingle is one shingle; a text without words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()  # of bytes: ASCII white space and A-Z only
    if not words:
        return bytes(8)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    size = min(shingle, len(words))
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], 42) for a, b in zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    return np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(bits)).tobytes()


def _masks(distance: int, blocks: int) -> list[int]:
    """Masks of ``blocks - distance`` of the 64 bits' blocks, as signed integers.

    At most ``distance`` blocks hold a differing bit, so two close fingerprints agree
    entirely under at least one of the masks.
    """
    edges = [64 * k // blocks for k in range(blocks + 1)]
    block = [(1 << edges[k + 1]) - (1 << edges[k]) for k in range(blocks)]
    masks = [sum(chosen) for chosen in combinations(block, blocks - distance)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_duplicates(
    docs: DataFrame, shingle: int = 3, distance: int = 3, blocks: int = 6, together: int = TOGETHER
) -> DataFrame:
    """Group documents linked by fingerprints that differ in at most ``distance`` bits.

    Equal fingerprints count as one from the start, so copies cost nothing further.  The
    distinct ones are joined on every choice of ``blocks - distance`` blocks of their bits and
    verified by Hamming distance.  Inside a block, links form a spanning forest rather than
    all pairs; a block with more than ``together`` fingerprints is compared part by part, each
    pair of parts in a group of its own.

    Returns ``doc_id``, ``doc``, ``version``, ``fingerprint`` (long), ``component_id`` (the
    smallest ``doc_id`` that links reach) and ``keeper`` (``doc`` and ``version`` of that row)
    for each row.  Null and empty texts have fingerprint zero and are linked like others.  A
    null ``doc_id`` counts as the largest; ``component_id`` is null if all its ids are.
    """
    spark = docs.sparkSession

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.frombuffer(b"".join([simhash(t, shingle) for t in texts]), ">i8").astype(np.int64))

    path = fresh_dir(spark, "fingerprints")
    identified(docs).select("doc_id", "doc", "version", fingerprint("text").alias("fingerprint")).write.parquet(path)
    prints = spark.read.parquet(path)
    codes = prints.groupBy("fingerprint").agg(F.min(F.struct("doc", "version")).alias("first"))

    masks = F.array(*[F.lit(m) for m in _masks(distance, blocks)])
    blocked = codes.select("fingerprint", F.posexplode(masks).alias("choice", "mask")).select(
        "fingerprint", "choice", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("block")
    )
    shared = (
        blocked.groupBy("choice", "block").count().where("count > 1")
        .select("choice", "block", F.ceil(F.col("count") / together).alias("parts"))
    )
    own = F.pmod(F.xxhash64("fingerprint"), "parts")
    grouped = (
        blocked.join(shared, ["choice", "block"])
        .select("*", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
        .selectExpr("fingerprint", "choice", "block", "least(own, other) AS low", "greatest(own, other) AS high")
    )
    keys = ["choice", "block", "low", "high"]
    links = grouped.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(lambda b: _links(b, distance), "a long, b long")

    roots = components(links)
    member = codes.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    keepers = member.groupBy("root").agg(F.min("first").alias("keeper"))
    group = member.join(keepers, "root").select("fingerprint", "keeper")
    return prints.join(group, "fingerprint").select(
        "doc_id", "doc", "version", "fingerprint",
        F.when(F.col("keeper.doc") < NO_ID, F.col("keeper.doc")).alias("component_id"),
        "keeper",
    )


def _links(batches: Iterable[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links that connect the close fingerprints of each group; groups follow one another."""
    rest = None
    for batch in batches:
        rows = np.stack([c.to_numpy() for c in batch.columns], axis=1).astype(np.int64, copy=False)
        rest = rows if rest is None else np.concatenate([rest, rows])
        new = np.flatnonzero((rest[1:, 1:] != rest[:-1, 1:]).any(axis=1)) + 1
        if len(new):
            yield _forest(np.split(rest[: new[-1], 0], new[:-1]), distance)
            rest = rest[new[-1] :]
    if rest is not None and len(rest):
        yield _forest([rest[:, 0]], distance)


def _forest(groups: list[np.ndarray], distance: int) -> pa.RecordBatch:
    """A spanning forest of each group's links."""
    a, b = [], []
    for left in groups:
        queue: list[int] = []
        while len(left):
            if not queue:
                queue, left = [left[0]], left[1:]
            code = queue.pop()
            near = np.bitwise_count((left ^ code).view(np.uint64)) <= distance
            if near.any():
                found = left[near].tolist()
                a += [int(code)] * len(found)
                b += found
                queue += found
                left = left[~near]
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
