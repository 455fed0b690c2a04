""""Previous row" per key without sending a whole key to one task.

A plain ``lag`` over ``Window.partitionBy(key)`` puts every row of a key into one task,
and one host may send a third of all rows.  Here the rows of a key are also split by a
time bucket (a day, say): ``lag`` runs inside each (key, bucket); the first row of a
bucket takes the last row of the key's nearest earlier bucket, found on a summary with
one row per (key, bucket).  The summary is small, and the join back is on the same
(key, bucket) partitioning the window already produced, so the big side is shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def distinct_by_bucket(df: DataFrame, keys: Sequence[str], bucket: Column) -> DataFrame:
    """Distinct rows, hash-partitioned by (key, bucket) so ``with_previous`` needs no other shuffle.

    The big side crosses the network once: the distinct and the per-bucket window both
    accept that partitioning.
    """
    return df.withColumn(BUCKET, bucket).repartition(*keys, BUCKET).distinct()


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column | None,
    carry: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<c>`` for each column in ``carry``: its value on the previous row of the key.

    Rows are ordered by the ``order`` columns ascending with nulls first; the bucket
    must be monotone in that order (e.g. the day of the first order column).  The first
    row of a key gets nulls, and ``has_prev`` tells such rows apart from a null value.
    ``bucket`` None means ``df`` already has the bucket column (see ``distinct_by_bucket``).
    """
    keys, order, carry = list(keys), list(order), list(carry)
    b = df if bucket is None else df.withColumn(BUCKET, bucket)
    w_in = Window.partitionBy(*keys, BUCKET).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    lagged = b.select(
        "*",
        *[F.lag(c).over(w_in).alias(f"_lag_{c}") for c in carry],
        (F.row_number().over(w_in) == 1).alias("_first"),
    )
    last_of_bucket = b.groupBy(*keys, BUCKET).agg(
        F.max_by(F.struct(*[F.col(c) for c in carry]), F.struct(*[F.col(c) for c in order])).alias("_last")
    )
    w_buckets = Window.partitionBy(*keys).orderBy(BUCKET)
    carried = last_of_bucket.select(*keys, BUCKET, F.lag("_last").over(w_buckets).alias("_carry"))
    joined = lagged.join(carried, [*keys, BUCKET], "left")
    out = joined.select(
        *[F.col(c) for c in df.columns if c != BUCKET],
        *[
            F.when(F.col("_first"), F.col("_carry")[c]).otherwise(F.col(f"_lag_{c}")).alias(f"{prefix}{c}")
            for c in carry
        ],
        (~F.col("_first") | F.col("_carry").isNotNull()).alias("has_prev"),
    )
    return out
