"""K-means clusters of vectors, exact, with bounds that save most distance computations."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlog.config import fresh_dir

#: Components are held within this size, so that squared distances are exact in double precision.
LARGEST = 1 << 22

#: Bounds this close count as equal; it is far more than their rounding errors.
_SLACK = 1e-6

_BOUNDS = {"upper": pa.float64(), "upper_at": pa.int32(), "lower": pa.float64(), "lower_at": pa.int32()}


def _distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances from each vector to all centroids; every sum stays below 2^53."""
    own = np.einsum("ij,ij->i", vectors, vectors)
    return own[:, None] + np.einsum("ij,ij->i", centroids, centroids) - 2 * (vectors @ centroids.T)


def move(vectors: np.ndarray, history: np.ndarray, cluster, upper, upper_at, lower, lower_at) -> int:
    """Assign vectors to the nearest centroid of ``history[-1]``, in place; returns how many took a full search.

    ``upper`` is a vector's distance to its own centroid as measured in round ``upper_at``, and
    ``lower`` that to the nearest other one in round ``lower_at``.  Each is loosened by the
    distance between where centroids were then and where they are now, which is never more
    than the sum of their steps in between.  Where the two bounds meet, ``upper`` is measured
    anew, and if they still meet, so are the distances to all centroids.
    """
    now, k = len(history) - 1, history.shape[1]
    drift = np.sqrt(((history - history[-1]) ** 2).sum(2))
    others = np.stack([np.delete(drift, j, axis=1).max(1, initial=0) for j in range(k)], axis=1)
    least = lower - others[lower_at, cluster]
    near = np.flatnonzero(upper + drift[upper_at, cluster] + _SLACK >= least)
    upper[near] = np.sqrt(((vectors[near] - history[-1][cluster[near]]) ** 2).sum(1))
    upper_at[near] = now
    again = near[upper[near] + _SLACK >= least[near]]
    squared = _distances(vectors[again], history[-1])
    row, best = np.arange(len(again)), squared.argmin(1)  # of equal distances the first
    cluster[again], upper[again] = best, np.sqrt(squared[row, best])
    squared[row, best] = np.inf
    lower[again], lower_at[again] = np.sqrt(squared.min(1)), now
    return len(again)


def _read(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy().reshape(-1, size).astype(np.float64)


def _assigned(state: DataFrame, history: np.ndarray) -> DataFrame:
    """The vectors with their cluster, the one ``before``, and the bounds."""
    size = history.shape[2]

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, *bounds = (batch.column(c).to_numpy().copy() for c in ("cluster", *_BOUNDS))
            cluster = np.maximum(before, 0)
            move(_read(batch, size), history, cluster, *bounds)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), pa.array(cluster), pa.array(before), *map(pa.array, bounds)],
                ["vec_id", "vector", "cluster", "before", *_BOUNDS],
            )

    kind = state.schema["vec_id"].dataType.simpleString()
    return state.mapInArrow(
        assign,
        f"vec_id {kind}, vector array<int>, cluster int, before int, upper double, upper_at int, lower double, lower_at int",
    )


def _changes(state: DataFrame, k: int, size: int) -> np.ndarray:
    """By how much the last round changed each cluster's componentwise sum and, in the last column, its count."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, size + 1), np.int64)
        for batch in batches:
            values = np.pad(_read(batch, size).astype(np.int64), ((0, 0), (0, 1)), constant_values=1)
            before = batch.column("before").to_numpy()
            np.add.at(total, batch.column("cluster").to_numpy(), values)
            np.subtract.at(total, before[before >= 0], values[before >= 0])
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel()[place])], ["place", "value"])

    moved = state.where("cluster <> before").select("vector", "cluster", "before")
    sums = moved.mapInArrow(add, "place long, value long").groupBy("place").agg(F.sum("value"))
    out = np.zeros(k * (size + 1), np.int64)
    for place, value in sums.collect():  # at most one row per cluster and component
        out[place] = value
    return out.reshape(k, size + 1)


def cluster_vectors(
    vectors: DataFrame, k: int = 40, size: int = 64, rounds: int = 5, scale: float = 256.0
) -> tuple[DataFrame, DataFrame]:
    """Cluster ``embedding`` vectors by k-means on the integers ``floor(scale * x)``.

    The first centroids are the ``k`` vectors with the smallest SHA-256 of ``2:<vec_id>``.  Each
    round assigns every vector to the nearest centroid, of equally near ones the first, and
    moves centroids to the floor of their vectors' mean; empty clusters keep theirs.  A last
    assignment follows.  All past centroids are kept (``rounds * k`` vectors), so that bounds
    stored with a vector can be loosened by the exact displacement since they were measured.
    Sums change by the vectors that moved only.  Each round is written to the shared folder.

    Returns two tables: ``vec_id``, ``cluster`` and ``distance`` (squared) per vector; and
    ``cluster``, ``inertia`` (distances summed) and ``centroid`` for each cluster with vectors.
    Vectors that are null, of another length, or with a component that is null or not finite,
    are left out.  Scaled components beyond ``LARGEST`` count as that.  Rows without a ``vec_id``
    start no cluster unless there are too few others; repeated rows count each time.
    """
    spark = vectors.sparkSession
    whole = f"size(embedding) = {size} AND forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('infinity'))"
    number = f"int(greatest(least(floor({scale}D * double(x)), {LARGEST}L), -{LARGEST}L))"
    state = vectors.where(whole).select(
        "vec_id", F.expr(f"transform(embedding, x -> {number})").alias("vector"),
        F.expr("-1 AS cluster"), F.expr("double('infinity') AS upper"), F.expr("0 AS upper_at"),
        F.expr("0D AS lower"), F.expr("0 AS lower_at"),
    )
    order = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256).asc_nulls_last()
    first = [row["vector"] for row in state.orderBy(order, "vector").select("vector").limit(k).collect()]
    k = len(first)
    history = np.array(first, np.float64).reshape(1, k, size)
    totals = np.zeros((k, size + 1), np.int64)
    for step in range(rounds + 1 if k else 0):
        path = fresh_dir(spark, f"clusters-{step}")
        _assigned(state, history).write.parquet(path)
        state = spark.read.parquet(path)
        if step < rounds:
            totals += _changes(state, k, size)
            full = totals[:, size] > 0
            latest = history[-1].copy()
            latest[full] = totals[full, :size] // totals[full, size:]
            history = np.concatenate([history, latest[None]])

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = _read(batch, size) - history[-1][batch.column("cluster").to_numpy()]
            squared = pa.array((away**2).sum(1).astype(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("cluster"), squared], ["vec_id", "cluster", "distance"])

    kind = state.schema["vec_id"].dataType.simpleString()
    out = state.select("vec_id", "vector", "cluster").mapInArrow(measure, f"vec_id {kind}, cluster int, distance long")
    places = spark.createDataFrame(
        [(j, [int(x) for x in row]) for j, row in enumerate(history[-1])], "cluster int, centroid array<long>"
    )
    inertia = out.groupBy("cluster").agg(F.try_sum("distance").alias("inertia"))
    return out, inertia.join(F.broadcast(places), "cluster")
