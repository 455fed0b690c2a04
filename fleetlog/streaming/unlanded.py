"""Staged records that don't reach the raw tables in time, found while logs stream in.

A join of two streams drops rows that arrive behind its watermark, and this report is about just
such rows.  Each micro-batch therefore files its rows by day and looks again at the days
that are due or that it touched.  Nothing is kept in memory between batches, and no row comes
too late to count.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlog.config import fresh_dir, path_exists
from fleetlog.functions.timefmt import day_in_zone, parse_rfc3339
from fleetlog.plans.defaults import TABLES
from fleetlog.streaming import sinks
from fleetlog.streaming.jobs import read_table_stream

WAIT = _dt.timedelta(hours=36)

_SEEN = "log_type string, timestamp string, event_timestamp timestamp, staged bigint, landed bigint, batch_id bigint, day string"
_REPORT = "log_type string, timestamp string, event_timestamp timestamp, missing bigint, batch_id bigint, day string"


def both_streams(staging: DataFrame, raw: DataFrame, tables=TABLES) -> DataFrame:
    """Staged and landed records as one stream.

    ``event_timestamp`` is the instant that the ``timestamp`` text denotes, so equal texts have equal
    ones.  ``clock`` is the time that the record's layer has got to.  Records that
    nobody waits for, as their log type has no table or their time isn't valid, keep only the clock.
    """
    wanted = F.coalesce(F.col("log_type").isin(list(tables)), F.lit(False))
    at = F.when(wanted, parse_rfc3339(F.col("timestamp")))
    staged = staging.select("log_type", "timestamp", at.alias("event_timestamp"), F.lit(True).alias("staged"), at.alias("clock"))
    landed = raw.select("log_type", "timestamp", at.alias("event_timestamp"), F.lit(False).alias("staged"), F.col("event_timestamp").alias("clock"))
    return staged.unionByName(landed)


def _due_before(spark: SparkSession, folder: str, batch_id: int, wait: _dt.timedelta) -> int | None:
    """The time, in microseconds, before which records were due as of a batch; None if a layer is empty."""
    clocks = spark.read.schema("staged bigint, landed bigint, batch_id bigint").parquet(f"{folder}/clocks")
    layers = tuple(clocks.where(F.col("batch_id") <= batch_id).agg(F.max("staged"), F.max("landed")).first())
    return None if None in layers else min(layers) - wait // _dt.timedelta(microseconds=1)


def start_unlanded(stream: DataFrame, folder: str, checkpoint: str, wait: _dt.timedelta = WAIT, available_now: bool = True) -> StreamingQuery:
    """File each batch's records and report those whose wait is over; see ``both_streams``.

    A record is due once both layers have got further than ``wait`` beyond its time.  Every
    folder written belongs to one batch, so a batch repeated after a failure replaces its own.
    """

    def look(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        newest = lambda layer: F.max(F.when(layer, F.unix_micros("clock")))
        batch.agg(newest(F.col("staged")).alias("staged"), newest(~F.col("staged")).alias("landed")).write.mode("overwrite").parquet(
            f"{folder}/clocks/batch_id={batch_id}"
        )
        day = day_in_zone(F.col("event_timestamp"), "UTC").alias("day")
        batch.where("event_timestamp IS NOT NULL").groupBy("log_type", "timestamp", "event_timestamp", day).agg(
            F.count_if(F.col("staged")).alias("staged"), F.count_if(~F.col("staged")).alias("landed")
        ).hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(f"{folder}/seen/batch_id={batch_id}")

        due = _due_before(spark, folder, batch_id, wait)
        if due is None:
            return
        before = _due_before(spark, folder, batch_id - 1, wait)
        seen = spark.read.schema(_SEEN).parquet(f"{folder}/seen")
        touched = [r["day"] for r in seen.where(F.col("batch_id") == batch_id).select("day").distinct().collect()]
        day_of = lambda micros: day_in_zone(F.timestamp_micros(F.lit(micros)), "UTC")
        look_at = F.col("day").isin(touched) | (F.lit(True) if before is None else F.col("day") >= day_of(before))
        looked = seen.where((F.col("day") <= day_of(due)) & look_at)
        missing = F.when((F.sum("landed") == 0) & (F.unix_micros("event_timestamp") < due), F.sum("staged"))
        report = looked.groupBy("day", "log_type", "timestamp", "event_timestamp").agg(F.coalesce(missing, F.lit(0)).alias("missing"))
        # one row without a missing record stands for the day, so that it replaces the day's earlier report
        marks = looked.select("day").distinct().withColumn("missing", F.lit(0).cast("long"))
        report.where("missing > 0").unionByName(marks, allowMissingColumns=True).hint("rebalance", "day").write.mode("overwrite").partitionBy(
            "day"
        ).parquet(f"{folder}/report/batch_id={batch_id}")

    query = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(look)
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="1 minute")
    return query.start()


def read_unlanded(spark: SparkSession, folder: str) -> DataFrame:
    """The records missing as of the newest batch, one row for each time that they were staged."""
    if not path_exists(spark, f"{folder}/report"):  # nothing was due yet
        return spark.createDataFrame([], "log_type string, timestamp string, event_timestamp timestamp")
    rows = spark.read.schema(_REPORT).parquet(f"{folder}/report")
    latest = rows.groupBy("day").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(latest, ["day", "batch_id"], "left_semi").where("missing > 0").select(
        "log_type", "timestamp", "event_timestamp", F.explode(F.sequence(F.lit(1), F.col("missing"))).alias("copy")
    ).drop("copy")


def stream_unlanded_records(
    spark: SparkSession, root: str, wait: _dt.timedelta = WAIT, folder: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Stream staging and raw rows; returns every staged record that hasn't landed within ``wait``."""
    folder, checkpoint = folder or fresh_dir(spark, "unlanded"), checkpoint or fresh_dir(spark, "checkpoint")
    stream = both_streams(read_table_stream(spark, root, "staging"), read_table_stream(spark, root, "raw_logs"))
    sinks.run_to_end(start_unlanded(stream, folder, checkpoint, wait))
    return read_unlanded(spark, folder)


# Reference SQL (DuckDB dialect) for the result over both whole tables.
STREAM_UNLANDED_RECORDS_SQL = r"""
WITH s AS (
  SELECT log_type, "timestamp", TRY_CAST("timestamp" AS TIMESTAMPTZ) AS event_timestamp FROM staging
  WHERE log_type IN ('syslog', 'auth', 'kern', 'dpkg')
    AND regexp_full_match("timestamp", '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
), now AS (SELECT least((SELECT max(event_timestamp) FROM s), (SELECT max(event_timestamp) FROM raw_logs)) AS newest)
SELECT s.* FROM s, now WHERE event_timestamp < newest - INTERVAL 36 HOUR
  AND NOT EXISTS (SELECT 1 FROM raw_logs r WHERE r.log_type = s.log_type AND r."timestamp" = s."timestamp")
"""
