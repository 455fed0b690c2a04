"""Percentiles from stored summaries and metrics at errors, against plain recounts."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from fleetlog.functions.metrics import render_labels
from fleetlog.operators import metric_history as H

UTC = dt.timezone.utc


def right(values, q, got):
    """The returned value's rank is within a hundredth of the number of values."""
    n = len(values)
    return got in values and sum(v < got for v in values) <= (q + 0.01) * n and sum(v <= got for v in values) >= (q - 0.01) * n


def test_error_stays_small_over_many_hours(spark):
    samples = spark.range(300_000).select(
        F.timestamp_seconds(F.lit(1_775_000_000) + F.col("id") * 7).alias("ts"), F.lit("h").alias("hostname"), F.lit("m").alias("metric"),
        F.create_map(F.lit("k"), F.lit("v")).alias("labels"), (F.pmod(F.col("id") * 7919, F.lit(300_007)) ** 2).cast("double").alias("value"),
    )
    values = sorted(r[0] for r in samples.select("value").collect())
    r = H.range_percentiles(H.hourly_summaries(samples), [(dt.datetime(2026, 1, 1, tzinfo=UTC), dt.datetime(2027, 1, 1, tzinfo=UTC))]).first()
    assert r["samples"] == len(values)
    assert all(right(values, q, r[c]) for q, c in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")))


def test_errors_carry_the_latest_earlier_sample(spark, small):
    t = dt.datetime(2026, 4, 21, 3)
    at = lambda minutes: t + dt.timedelta(minutes=minutes)
    schema = "ts timestamp, hostname string, metric string, labels map<string,string>, value double"
    load = lambda minutes, value, host="h": (at(minutes), host, "node_load1", {}, value)
    disk = lambda minutes, value, mount: (at(minutes), "h", "node_filesystem_avail_bytes", {"mountpoint": mount}, value)
    samples = spark.createDataFrame(
        [load(0, 1.0), load(0, 3.0), load(0, 2.0), load(10, 9.0), load(11, float("nan")), load(5, 7.0, "H"), disk(1, 5.0, "/"), disk(2, 6.0, "/var"),
         (at(3), "h", "node_filesystem_avail_bytes", None, 8.0)], schema,
    )
    error = lambda minutes, host="h": (host, at(minutes), "p", 3, "m")
    errors = spark.createDataFrame(
        [error(-1), error(0), error(0), error(9), error(12), error(5000), error(0, "other")],
        "hostname string, event_timestamp timestamp, program string, severity int, message string",
    )
    got = H.readings_at_errors(errors, samples).select("hostname", "event_timestamp", "load", "load_at", "disk_free", "memory_free").collect()
    want = [
        ("h", at(-1), None, None, None), ("h", at(0), 3.0, at(0), None), ("h", at(0), 3.0, at(0), None), ("h", at(9), 3.0, at(0), 5.0),
        ("h", at(12), 9.0, at(10), 5.0), ("h", at(5000), 9.0, at(10), 5.0), ("other", at(0), None, None, None),
    ]
    assert sorted(map(tuple, got), key=repr) == sorted([(*w, None) for w in want], key=repr)
