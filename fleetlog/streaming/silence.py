"""Alerts on hosts that have gone silent, raised while others go on sending.

A silent host sends nothing that could wake its own stream state, and a watermark would drop
the late rows that can end or split a silence.  So each micro-batch compares all hosts with the
newest event of any host.  What it needs to remember is small: for each host, the stretches in which it
kept sending.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlog.config import fresh_dir, path_exists
from fleetlog.sources.tables import read_table
from fleetlog.streaming import sinks
from fleetlog.streaming.jobs import read_table_stream

GAP = _dt.timedelta(hours=6)

_RUNS = "hostname string, first timestamp, last timestamp"
_ALERTS = "hostname string, owner_team string, silent_from timestamp, due_at timestamp, silent_until timestamp"


def _micros(gap: _dt.timedelta) -> int:
    return gap // _dt.timedelta(microseconds=1)


def merge_runs(runs: DataFrame, events: DataFrame, gap: _dt.timedelta = GAP) -> DataFrame:
    """Each host's stretches of sending, from earlier ones and new events: ``hostname, first, last``.

    Events are first reduced to the earliest and latest of each host and span as long as the gap,
    which no silence fits into.  So a busy host doesn't put more rows into its group than a quiet one.
    """
    width = F.lit(_micros(gap))
    at = F.unix_micros("event_timestamp")
    new = events.where("event_timestamp IS NOT NULL").groupBy("hostname", ((at - F.pmod(at, width)) / width).alias("span")).agg(
        F.min("event_timestamp").alias("first"), F.max("event_timestamp").alias("last")
    )
    host = Window.partitionBy("hostname").orderBy("first", "last")
    before = F.max("last").over(host.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.unix_micros("first") - F.unix_micros(before) > width, F.lit(True))
    marked = runs.unionByName(new.drop("span")).withColumn("starts", starts.cast("int"))
    return (
        marked.withColumn("run", F.sum("starts").over(host))
        .groupBy("hostname", "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run")
    )


def silences(runs: DataFrame, hosts: DataFrame, gap: _dt.timedelta = GAP) -> DataFrame:
    """Stretches longer than ``gap`` without an event of a host, with the team that owns it.

    ``silent_until`` is null while the host is silent at the time of the newest event of any
    host.  Hosts retired by the time their alert would be due are left out.
    """
    now = runs.agg(F.max("last").alias("now"))
    following = F.lead("first").over(Window.partitionBy("hostname").orderBy("first"))
    due = F.timestamp_micros(F.unix_micros("silent_from") + F.lit(_micros(gap)))
    return (
        runs.select("hostname", F.col("last").alias("silent_from"), following.alias("silent_until"))
        .where("hostname IS NOT NULL")
        .withColumn("due_at", due)
        .crossJoin(F.broadcast(now))  # one row
        .where(F.col("silent_until").isNotNull() | (F.col("due_at") < F.col("now")))
        .join(hosts.select("hostname", "owner_team", "retired_at"), "hostname", "left")
        .where(F.col("retired_at").isNull() | (F.col("retired_at") > F.col("due_at")))
        .select("hostname", "owner_team", "silent_from", "due_at", "silent_until")
    )


def _runs(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    """The runs as of a batch; two batches' runs are kept, so a repeated batch finds what it read before."""
    path = f"{folder}/runs/slot={batch_id % 2}"
    return spark.read.schema(_RUNS).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], _RUNS)


def _newest(spark: SparkSession, folder: str) -> int:
    """The newest batch that has written its runs."""
    return spark.read.schema("batch_id bigint, slot int").parquet(f"{folder}/runs").agg(F.max("batch_id")).first()[0] or 0


def start_silence_alerts(
    raw: DataFrame, hosts: DataFrame, folder: str, checkpoint: str, gap: _dt.timedelta = GAP, available_now: bool = True
) -> StreamingQuery:
    """Watch a stream of raw rows; each batch writes what changed to ``folder/notices``.

    ``notice`` is ``raised`` for a new silence, ``ended`` when the host has sent again, and
    ``withdrawn`` when late rows show that it wasn't silent.  A batch repeated after a failure
    writes the same notices to the same place.
    """

    def watch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = _runs(spark, folder, batch_id - 1)
        runs = merge_runs(before, batch, gap).withColumn("batch_id", F.lit(batch_id).cast("long"))
        runs.write.mode("overwrite").parquet(f"{folder}/runs/slot={batch_id % 2}")
        old = silences(before, hosts, gap).select("hostname", "silent_from", "due_at", F.col("silent_until").alias("old_until"), F.lit(True).alias("old"))
        new = silences(_runs(spark, folder, batch_id), hosts, gap).withColumn("new", F.lit(True))
        notice = (
            F.when(F.isnull("old"), "raised").when(F.isnull("new"), "withdrawn")
            .when(F.isnull("old_until") & F.isnotnull("silent_until"), "ended")
        )
        changes = old.join(new, ["hostname", "silent_from", "due_at"], "full").withColumn("notice", notice)
        changes.where("notice IS NOT NULL").select(
            "hostname", "owner_team", "silent_from", "due_at", "silent_until", "notice"
        ).coalesce(1).write.mode("overwrite").parquet(f"{folder}/notices/batch_id={batch_id}")

    query = raw.select("hostname", "event_timestamp").writeStream.option("checkpointLocation", checkpoint).foreachBatch(watch)
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="1 minute")
    return query.start()


def read_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every notice so far, with the batch that gave it."""
    return spark.read.schema(f"{_ALERTS}, notice string, batch_id bigint").parquet(f"{folder}/notices")


def read_alerts(spark: SparkSession, folder: str, hosts: DataFrame, gap: _dt.timedelta = GAP) -> DataFrame:
    """All silences as of the newest batch."""
    return silences(_runs(spark, folder, _newest(spark, folder)), hosts, gap)


def stream_silence_alerts(
    spark: SparkSession, root: str, gap: _dt.timedelta = GAP, folder: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Stream the raw rows of the folder; returns every silence of a host, also those still going on."""
    folder, checkpoint = folder or fresh_dir(spark, "silence-alerts"), checkpoint or fresh_dir(spark, "checkpoint")
    hosts = read_table(spark, root, "hosts")
    sinks.run_to_end(start_silence_alerts(read_table_stream(spark, root, "raw_logs"), hosts, folder, checkpoint, gap))
    return read_alerts(spark, folder, hosts, gap)


# Reference SQL (DuckDB dialect) for the result over a whole table.
STREAM_SILENCE_ALERTS_SQL = """
WITH e AS (SELECT DISTINCT hostname, event_timestamp FROM raw_logs),
     n AS (SELECT *, lead(event_timestamp) OVER (PARTITION BY hostname ORDER BY event_timestamp) AS nxt FROM e),
     s AS (SELECT hostname, event_timestamp AS silent_from, event_timestamp + INTERVAL 6 HOUR AS due_at, nxt FROM n
           WHERE coalesce(nxt, (SELECT max(event_timestamp) FROM raw_logs)) > event_timestamp + INTERVAL 6 HOUR)
SELECT hostname, owner_team, silent_from, due_at, nxt AS silent_until
FROM s LEFT JOIN hosts USING (hostname) WHERE retired_at IS NULL OR retired_at > due_at
"""
