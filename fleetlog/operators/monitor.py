"""Dashboards and monitoring: log levels, metric samples and rollups, service gauges, silence."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlog.config import BUSINESS_ZONE, TABLED_LOG_TYPES
from fleetlog.functions import metrics, services
from fleetlog.functions.text import DEBUG, ERROR, INFO, UNKNOWN, WARN, level
from fleetlog.functions.timefmt import day_in_zone, local_date, seconds_between
from fleetlog.operators.sequences import with_previous
from fleetlog.sources.tables import spread


def level_counts(logs: DataFrame) -> DataFrame:
    """Rows per level for each day and program (null program is its own group)."""
    lv = level(F.col("severity"))
    return logs.groupBy("dt", "program").agg(
        F.count_if(lv == ERROR).alias("error_count"),
        F.count_if(lv == WARN).alias("warn_count"),
        F.count_if(lv == INFO).alias("info_count"),
        F.count_if(lv == DEBUG).alias("debug_count"),
        F.count_if(lv == UNKNOWN).alias("unknown_count"),
        F.count(F.lit(1)).alias("total"),
    )


# --- metrics -------------------------------------------------------------------------------


def parse_scrapes(scrapes: DataFrame) -> DataFrame:
    """Every scrape line with its parse: ``status`` is ``sample``, ``skipped`` or ``rejected``.

    Of a repeated label key the last value counts.  A time that no timestamp can hold makes
    the line a reject.  The match and
    each regex group are separate projections, so every expression runs once per line.
    """
    line = F.col("line")
    matched = spread(scrapes, ("line",)).withColumn("_m", F.coalesce(metrics.is_sample(line), F.lit(False)))
    groups = matched.select(
        "*",
        *[F.when(F.col("_m"), F.regexp_extract(line, metrics.SAMPLE_RE, i)).alias(f"_g{i}") for i in (1, 2, 3, 4)],
    )
    pairs = groups.select(
        "*",
        F.regexp_extract_all(F.col("_g2"), F.lit(metrics.LABEL_PAIR_RE), 1).alias("_keys"),
        F.regexp_extract_all(F.col("_g2"), F.lit(metrics.LABEL_PAIR_RE), 2).alias("_vals"),
    )
    status = (
        F.when(line.isNull() | metrics.is_skipped(line), F.lit("skipped"))
        .when(F.col("_m") & metrics.is_instant(F.col("_g4")), F.lit("sample"))
        .otherwise(F.lit("rejected"))
    )
    staged = pairs.withColumn("status", status)
    cols = metrics.sample_parts(F.col("_g1"), F.col("_keys"), F.col("_vals"), F.col("_g3"), F.col("_g4"),
                                F.col("scraped_at"), F.col("instance"))
    ok = F.col("status") == "sample"
    return staged.select(
        "scraped_at",
        "instance",
        "job",
        "line",
        "status",
        *[F.when(ok, cols[c]).alias(c) for c in ("ts", "hostname", "metric", "labels", "value")],
    )


def load_metric_samples(scrapes: DataFrame) -> DataFrame:
    """Sample lines as a time series: ``ts, hostname, job, metric, labels, value``."""
    return parse_scrapes(scrapes).where(F.col("status") == "sample").select(
        "ts", "hostname", "job", "metric", "labels", "value"
    )


def metric_rejects(scrapes: DataFrame) -> DataFrame:
    """Lines that are neither samples nor comments, counted per job and host."""
    return (
        parse_scrapes(scrapes)
        .where(F.col("status") == "rejected")
        .groupBy("job", F.regexp_extract("instance", r"^(.*?)(?::[^:]*)?$", 1).alias("hostname"))
        .agg(F.count(F.lit(1)).alias("rejected_lines"))
    )


def bucket_start(ts: Column, width_seconds: int) -> Column:
    """Start of the half-open, epoch-aligned bucket of ``width_seconds`` that holds ``ts``."""
    micros = F.lit(width_seconds * 1_000_000)
    return F.timestamp_micros(F.unix_micros(ts) - F.pmod(F.unix_micros(ts), micros))


def host_metric_rollup(samples: DataFrame, width: _dt.timedelta = _dt.timedelta(hours=1)) -> DataFrame:
    """min, mean and max of finite values per host, metric, label set and bucket.

    The mean of an ``*_up`` gauge over a bucket is that service's availability.
    """
    width_s = int(width.total_seconds())
    if width_s <= 0:
        raise ValueError("bucket width must be positive")
    finite = samples.where(metrics.is_finite(F.col("value")))
    return finite.groupBy(
        "hostname",
        "metric",
        metrics.render_labels(F.col("labels")).alias("labels"),
        F.window("ts", f"{width_s} seconds").start.alias("bucket_start"),
    ).agg(
        F.count(F.lit(1)).alias("samples"),
        F.min("value").alias("min_value"),
        F.avg("value").alias("avg_value"),
        F.max("value").alias("max_value"),
    )


def approx_metric_percentiles(samples: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 of each metric's finite values over the whole fleet.

    ``percentile_approx`` keeps a mergeable sketch per task, so the rank error stays
    within ``1/accuracy`` of the count however skewed the metrics are.
    """
    finite = samples.where(metrics.is_finite(F.col("value")))
    q = F.percentile_approx("value", [0.5, 0.95, 0.99], accuracy)
    return finite.groupBy("metric").agg(F.count(F.lit(1)).alias("samples"), q.alias("q")).select(
        "metric", "samples", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99")
    )


# --- services ------------------------------------------------------------------------------


def service_gauges(checks: DataFrame) -> DataFrame:
    """Each status observation as a 0/1 gauge sample named ``<service>_up``."""
    return checks.select(
        "ts",
        "hostname",
        services.gauge_name(F.col("service")).alias("metric"),
        services.gauge_value(F.col("state")).alias("value"),
    )


def latest_service_status(checks: DataFrame) -> DataFrame:
    """Current gauge per host and service: the latest observation wins, ties take the lowest value.

    ``max_by`` over a (ts, -value) ordering is one hash aggregation with map-side combine,
    so a host with a third of all observations still aggregates in every task.
    """
    v = services.gauge_value(F.col("state"))
    latest = checks.groupBy("hostname", "service").agg(
        F.max_by(F.struct(F.col("ts"), v.alias("value")), F.struct(F.col("ts"), (-v).alias("neg"))).alias("last")
    )
    return latest.select(
        "hostname",
        "service",
        F.col("last.ts").alias("ts"),
        services.gauge_name(F.col("service")).alias("metric"),
        F.col("last.value").alias("value"),
    )


def service_availability(checks: DataFrame, zone: str = BUSINESS_ZONE) -> DataFrame:
    """Share of observations that are ``active`` per host, service and business day."""
    day = day_in_zone(F.col("ts"), zone)
    return checks.groupBy("hostname", "service", day.alias("day")).agg(
        F.count(F.lit(1)).alias("checks"), F.count_if(F.col("state") == "active").alias("active_checks")
    ).withColumn("availability", F.col("active_checks") / F.col("checks"))


def service_state_changes(checks: DataFrame) -> DataFrame:
    """Observations whose state differs from the previous one of the same host and service.

    Order is ts, then state with nulls first; null equals null.  The previous
    observation is found per (host, service, UTC day) with a carry from the prior day,
    so a busy host's history is spread over many tasks.
    """
    prev = with_previous(
        checks.select("hostname", "service", "ts", "state"),
        keys=["hostname", "service"],
        order=["ts", "state"],
        bucket=local_date(F.col("ts"), "UTC"),
        carry=["state"],
    )
    return prev.where(F.col("has_prev") & ~F.col("prev_state").eqNullSafe(F.col("state"))).select(
        "hostname", "service", "ts", F.col("prev_state").alias("from_state"), F.col("state").alias("to_state")
    )


# --- silence -------------------------------------------------------------------------------


def expected_sources(hosts: DataFrame, as_of, log_types=TABLED_LOG_TYPES) -> DataFrame:
    """(hostname, log_type) pairs a host in service at ``as_of`` is expected to send."""
    at = F.lit(as_of).cast("timestamp")
    in_service = (F.col("enrolled_at") <= at) & (F.col("retired_at").isNull() | (F.col("retired_at") > at))
    return (
        hosts.where(in_service)
        .select("hostname", F.explode(F.array_distinct("log_types")).alias("log_type"))
        .where(F.col("log_type").isin(list(log_types)))
    )


def detect_silent_sources(
    logs: DataFrame, hosts: DataFrame, as_of, gap: _dt.timedelta = _dt.timedelta(hours=6), log_types=TABLED_LOG_TYPES
) -> DataFrame:
    """Stretches longer than ``gap`` without events, per expected host and log type, up to ``as_of``.

    Events are reduced to the first and last of each source and span as long as the gap before
    they are shuffled: no silence fits into such a span.  So the busiest source puts as few rows
    into its group as any other.
    """
    at = F.lit(as_of).cast("timestamp")
    width = F.lit(gap // _dt.timedelta(microseconds=1))
    source = ["hostname", "log_type"]
    expected = expected_sources(hosts, as_of, log_types)
    micros = F.unix_micros("event_timestamp")
    spans = (
        logs.where(F.col("log_type").isin(list(log_types)) & (F.col("event_timestamp") <= at))
        .groupBy(*source, (micros - F.pmod(micros, width)).alias("span"))
        .agg(F.min("event_timestamp").alias("first"), F.max("event_timestamp").alias("last"))
        .join(expected, source, "left_semi")
    )
    following = F.lead("first", 1).over(Window.partitionBy(*source).orderBy("span"))
    gaps = spans.select(*source, F.col("last").alias("silent_from"), F.coalesce(following, at).alias("silent_until")).where(
        F.unix_micros("silent_until") - F.unix_micros("silent_from") > width
    )
    never = expected.join(spans.select(*source).distinct(), source, "left_anti").select(
        *source, F.lit(None).cast("timestamp").alias("silent_from"), at.alias("silent_until")
    )
    return gaps.unionByName(never).withColumn("gap_seconds", seconds_between(F.col("silent_until"), F.col("silent_from")))
