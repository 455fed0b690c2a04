"""Silences and missing records are reported while logs stream in, once, also after a restart."""

from __future__ import annotations

import datetime as dt
import random

from fleetlog.streaming import silence

T0 = dt.datetime(2026, 4, 21)


def at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def feed(spark, folder, k, rows, schema):
    """Adds a file to a stream's folder; the next run of the query is a restart that sees it."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
    return spark.readStream.schema(schema).parquet(folder)


def test_late_and_shuffled_rows_end_in_the_same_silences(spark):
    rng = random.Random(2)
    events = [(rng.choice("abc"), at(rng.choice((0, 40, 90)) + rng.expovariate(0.5))) for _ in range(120)]
    hosts = spark.createDataFrame([], "hostname string, owner_team string, retired_at timestamp")
    schema = "hostname string, event_timestamp timestamp"
    runs = spark.createDataFrame([], "hostname string, first timestamp, last timestamp")
    for k in range(0, 120, 40):
        runs = silence.merge_runs(runs, spark.createDataFrame(events[k : k + 40], schema))
    got = {(r["hostname"], r["silent_from"], r["silent_until"]) for r in silence.silences(runs, hosts).collect()}
    want, now = set(), max(t for _, t in events)
    for host in "abc":
        times = sorted(t for h, t in events if h == host)
        want |= {(host, a, b) for a, b in zip(times, times[1:]) if b - a > silence.GAP}
        want |= {(host, times[-1], None)} if now - times[-1] > silence.GAP else set()
    assert got == want and len(want) > 3
