"""Reading the pipeline's tables from a folder of Parquet files, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Tables of the pipeline, in the order data flows through them.
TABLES = (
    "log_lines",
    "collected_events",
    "topic_records",
    "staging",
    "raw_logs",
    "analytics_logs",
    "auth_records",
    "validation_counts",
    "service_checks",
    "metric_scrapes",
    "hosts",
)


def table_path(root: str, name: str) -> str:
    if name not in TABLES:
        raise ValueError(f"unknown table {name!r}")
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table under ``root``; Parquet keeps the schema, so nothing is inferred."""
    return spark.read.parquet(table_path(root, name))


def spread(df: DataFrame, parsed: tuple[str, ...] = ()) -> DataFrame:
    """Spread rows over the cluster's cores before CPU-heavy parsing, only when needed.

    A table stored in few large row groups yields fewer scan tasks than there are cores;
    then one round-robin repartition lets the parsing run on every core.  The ``parsed``
    columns are passed through an expression on the task id: Catalyst never pushes a
    filter on something derived from them below that projection, so parsing (and any
    filter on its result) runs after the repartition instead of in the few scan tasks.
    A large input already has more splits than cores and is returned unchanged, so no
    shuffle is added at scale.  Streaming frames are returned unchanged.
    """
    if df.isStreaming:
        return df
    want = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    spread_rows = df.repartition(want)
    if not parsed:
        return spread_rows
    return spread_rows.select(
        *[F.when(F.spark_partition_id() >= 0, F.col(c)).alias(c) if c in parsed else F.col(c) for c in df.columns]
    )
