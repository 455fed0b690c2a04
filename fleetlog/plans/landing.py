"""Consume the log topics, parse every record and land staging, raw tables and rejects.

Batch and streaming share the parsing, and both parse once, into a columnar copy that the
other tables are split from.  The streaming job runs one query per sink, each with its own
checkpoint, over Spark's file sink, whose commit log makes every sink exactly-once across
restarts, the copy included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.config import PARTITIONED_RECORD_SCHEMA, RAW_PREFIX, RECORD_COLUMNS, fresh_dir, make_dir
from fleetlog.functions import envelope
from fleetlog.operators import normalize as N
from fleetlog.operators import warehouse as W
from fleetlog.plans import defaults as D
from fleetlog.sources.tables import read_table
from fleetlog.streaming import sinks
from fleetlog.streaming.jobs import read_table_stream

REJECT_COLUMNS = ("topic", "partition", "offset", "value", "reject_reason")


def landing_frames(records: DataFrame, parsed: DataFrame):
    """``(staging, records, rejects)`` frames for topic records and what ``parse_records`` made of them.

    staging holds (log_type, timestamp) of every decodable record on the log topics,
    parse rejects included under their collection time; records are the parsed rows
    with dt; rejects keep the original value and the reason, envelope rejects included.
    """
    staging = parsed.select("log_type", "timestamp")
    good = N.records_of(parsed)
    reason = envelope.decode_columns(F.col("value"))["reject_reason"]
    bad_envelopes = records.select("topic", "partition", "offset", "value", reason.alias("reject_reason")).where(
        F.col("reject_reason").isNotNull()
    )
    bad_lines = parsed.where(F.col("reject_reason").isNotNull()).select(
        "topic", "partition", "offset", F.col("line").alias("value"), "reject_reason"
    )
    return staging, good, bad_envelopes.unionByName(bad_lines)


def _summary(staging: DataFrame, raw: DataFrame, rejects: DataFrame) -> DataFrame:
    return (
        staging.select(F.lit("staging").alias("layer"), "log_type", F.lit(None).cast("string").alias("dt"))
        .unionByName(raw.select(F.lit("raw").alias("layer"), "log_type", "dt"))
        .unionByName(rejects.select(F.lit("rejects").alias("layer"), F.col("reject_reason").alias("log_type"), F.lit(None).cast("string").alias("dt")))
        .groupBy("layer", "log_type", "dt")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def consume_and_land(spark: SparkSession, root: str, tables=D.TABLES) -> DataFrame:
    """Land every topic record of the folder; returns rows landed per layer, log type and day.

    Records are parsed once into a Parquet table in the warehouse's shared folder; the
    staging rows, raw tables and rejects are then split from that columnar copy, so the
    parse never runs twice and each landing write reads only the columns it needs.
    """
    wh = W.Warehouse(spark, fresh_dir(spark, "warehouse"), tables).create()
    records = read_table(spark, root, "topic_records")
    parsed_path = wh.path("_staging", "parsed")
    N.parse_records(records).write.parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    wh.append_rows(wh.staging_name, parsed.select("log_type", "timestamp"))
    wh.land_raw(N.records_of(parsed))
    reason = envelope.decode_columns(F.col("value"))["reject_reason"]
    bad_envelopes = records.select("topic", "partition", "offset", "value", reason.alias("reject_reason")).where(
        F.col("reject_reason").isNotNull()
    )
    bad_lines = parsed.where(F.col("reject_reason").isNotNull()).select(
        "topic", "partition", "offset", F.col("line").alias("value"), "reject_reason"
    )
    bad_envelopes.unionByName(bad_lines).write.mode("append").parquet(wh.path("rejects"))
    landed = spark.read.parquet(wh.path("rejects"))
    return _summary(wh.staging(), wh.all_raw(), landed)


def start_landing(records: DataFrame, root: str, checkpoints: str, tables=D.TABLES, available_now: bool = True):
    """Start one streaming query per sink: parsed records, staging, each raw table, rejects.

    All but the first read the parsed records, by log type, as these arrive.  With ``available_now``
    they start when all records are parsed.
    """
    spark = records.sparkSession
    queries = []

    def start(df: DataFrame, path: str, name: str, fmt: str = "parquet", partition: str | None = None):
        w = df.writeStream.format(fmt).option("checkpointLocation", f"{checkpoints}/{name}").option("path", path)
        if fmt == "json":
            w = w.option("timestampFormat", W.JSON_TIMESTAMP_FORMAT)
        if partition:
            w = w.partitionBy(partition)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
        queries.append(w.start())

    parsed, copy = N.parse_records(records), f"{root}/parsed"
    make_dir(spark, copy)  # a stream's folder has to exist
    start(parsed, copy, "parsed", partition="log_type")
    if available_now:
        sinks.run_to_end(queries[0])
    staging, good, rejects = landing_frames(records, spark.readStream.schema(parsed.schema).parquet(copy))
    start(staging, f"{root}/staging", "staging")
    for t in tables:
        start(good.where(F.col("log_type") == t).select(*RECORD_COLUMNS, "dt"), f"{root}/raw/{RAW_PREFIX}{t}", RAW_PREFIX + t, "json", "dt")
    start(rejects, f"{root}/rejects", "rejects")
    return queries


def stream_consume_and_land(spark: SparkSession, root: str, tables=D.TABLES, target: str | None = None,
                            checkpoints: str | None = None) -> DataFrame:
    """Stream the topic records into staging, raw and rejects; returns rows landed per layer."""
    target = target or fresh_dir(spark, "landing")
    checkpoints = checkpoints or fresh_dir(spark, "checkpoint")
    for q in start_landing(read_table_stream(spark, root, "topic_records"), target, checkpoints, tables):
        sinks.run_to_end(q)
    staging = spark.read.parquet(f"{target}/staging")
    raw = None
    for t in tables:
        part = spark.read.schema(PARTITIONED_RECORD_SCHEMA).option("timestampFormat", W.JSON_TIMESTAMP_FORMAT).json(
            f"{target}/raw/{RAW_PREFIX}{t}"
        )
        raw = part if raw is None else raw.unionByName(part)
    rejects = spark.read.parquet(f"{target}/rejects")
    return _summary(staging, raw, rejects)
