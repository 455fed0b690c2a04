"""Streaming jobs end with the same rows as their batch counterparts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetlog.functions.timefmt import day_of_timestamp_text
from fleetlog.plans import monitoring
from fleetlog.sources.tables import read_table
from fleetlog.streaming import jobs
from tests.conftest import normalise, spark_rows


def same(a, b):
    assert normalise(spark_rows(a)) == normalise(spark_rows(b.select(*a.columns)))


def test_staging_counts(spark, medium):
    batch = read_table(spark, medium, "staging").groupBy(
        "log_type", day_of_timestamp_text(F.col("timestamp")).alias("dt")).agg(F.count(F.lit(1)).alias("stage_count"))
    same(jobs.stream_staging_counts(spark, medium), batch)


def test_service_status(spark, medium):
    same(jobs.stream_service_status(spark, medium), monitoring.latest_service_status(spark, medium))


def test_metric_rollup(spark, medium):
    same(jobs.stream_host_metric_rollup(spark, medium), monitoring.host_metric_rollup(spark, medium))


def test_error_monitor(spark, medium):
    raw = read_table(spark, medium, "raw_logs")
    sev = F.col("severity")
    batch = (
        raw.groupBy(F.window("event_timestamp", "5 minutes").alias("w"), "program")
        .agg(F.count_if(sev.between(0, 3)).alias("error_count"), F.count_if(sev == 4).alias("warn_count"))
        .where("error_count + warn_count > 0")
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "program", "error_count", "warn_count")
    )
    same(jobs.stream_error_monitor(spark, medium), batch)


def test_silences_match_consecutive_gaps(spark, medium):
    raw = read_table(spark, medium, "raw_logs").select("hostname", "log_type", "event_timestamp").distinct()
    from pyspark.sql import Window
    w = Window.partitionBy("hostname", "log_type").orderBy("event_timestamp")
    gaps = raw.select("hostname", "log_type", F.col("event_timestamp").alias("silent_from"),
                      F.lead("event_timestamp").over(w).alias("silent_until"))
    gaps = gaps.where("silent_until IS NOT NULL").withColumn(
        "gap_seconds", (F.unix_micros("silent_until") - F.unix_micros("silent_from")) / 1e6
    ).where(F.col("gap_seconds") > 6 * 3600)
    same(jobs.stream_silent_sources(spark, medium), gaps)


def test_replay_dedup_keeps_first_per_horizon(spark, medium):
    out = jobs.stream_replay_dedup(spark, medium)
    recs = read_table(spark, medium, "topic_records")
    # Every distinct value survives, and no two kept copies of a value are within 24 hours.
    assert out.select("value").distinct().count() == recs.select("value").distinct().count()
    from pyspark.sql import Window
    w = Window.partitionBy("value").orderBy("broker_ts")
    close = out.withColumn("prev", F.lag("broker_ts").over(w)).where(
        F.col("prev").isNotNull() & (F.col("broker_ts") <= F.col("prev") + F.expr("INTERVAL 24 HOURS")))
    assert close.count() == 0


def test_detect_silent_sources_matches_plain_window(spark, medium):
    """The day-bucketed previous-row search equals a plain window over each source."""
    from pyspark.sql import Window

    as_of = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    got = monitoring.detect_silent_sources(spark, medium, as_of=as_of)
    hosts = read_table(spark, medium, "hosts")
    at = F.lit(as_of).cast("timestamp")
    expected = hosts.where((F.col("enrolled_at") <= at) & (F.col("retired_at").isNull() | (F.col("retired_at") > at))).select(
        "hostname", F.explode(F.array_distinct("log_types")).alias("log_type")
    ).where(F.col("log_type").isin("syslog", "auth", "kern", "dpkg"))
    ev = read_table(spark, medium, "raw_logs").where(F.col("event_timestamp") <= at).select(
        "hostname", "log_type", "event_timestamp").distinct().join(expected, ["hostname", "log_type"], "left_semi")
    w = Window.partitionBy("hostname", "log_type").orderBy("event_timestamp")
    pairs = ev.select("hostname", "log_type", F.col("event_timestamp").alias("silent_from"),
                      F.coalesce(F.lead("event_timestamp").over(w), at).alias("silent_until"))
    pairs = pairs.withColumn("gap_seconds", (F.unix_micros("silent_until") - F.unix_micros("silent_from")) / 1e6).where(
        "gap_seconds > 21600")
    never = expected.join(ev, ["hostname", "log_type"], "left_anti").select(
        "hostname", "log_type", F.lit(None).cast("timestamp").alias("silent_from"), at.alias("silent_until"),
        F.lit(None).cast("double").alias("gap_seconds"))
    same(got, pairs.unionByName(never))
