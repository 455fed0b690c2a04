"""Sketch accuracy, metric line parsing, the demo filter and the daily gates."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from fleetlog.operators import monitor, reconcile
from fleetlog.plans import daily, monitoring
from fleetlog.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = {(r["log_type"], r["dt"]): r for r in monitoring.approx_distinct_sources(spark, root).collect()}
    exact = read_table(spark, root, "raw_logs").groupBy("log_type", "dt").agg(
        F.count_distinct("hostname").alias("h"), F.count_distinct("program").alias("p")).collect()
    assert len(got) == len(exact)
    for r in exact:
        g = got[(r["log_type"], r["dt"])]
        for est, true in ((g["distinct_hosts"], r["h"]), (g["distinct_programs"], r["p"])):
            assert (est == 0) if true == 0 else abs(est - true) <= 0.05 * true


def test_percentiles_rank_error(spark, medium):
    got = {r["metric"]: r for r in monitoring.approx_metric_percentiles(spark, medium).collect()}
    samples = monitor.load_metric_samples(read_table(spark, medium, "metric_scrapes"))
    values = {}
    for r in samples.where(~F.isnan("value") & (F.abs("value") != float("inf"))).collect():
        values.setdefault(r["metric"], []).append(r["value"])
    assert set(got) == set(values)
    for metric, vs in values.items():
        n = len(vs)
        assert got[metric]["samples"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            v = got[metric][col]
            assert v in vs
            assert sum(x < v for x in vs) <= (q + 0.01) * n
            assert sum(x <= v for x in vs) >= (q - 0.01) * n


def test_metric_lines(spark):
    at = dt.datetime(2026, 4, 21, 0, 0, tzinfo=dt.timezone.utc)
    lines = [
        'node_load1 3.5',
        'up{job="node",path="a\\"b\\\\c\\nd"} 1 1776729600000',
        'x_total{} NaN',
        'y +Inf',
        'z{a="1",} -2.5e3',
        '# HELP up whether the target is up',
        '',
        'bad line',
        'dup{a="1",a="2"} 1',
    ]
    df = spark.createDataFrame([(at, "web-1:9100", "node", l) for l in lines], "scraped_at timestamp, instance string, job string, line string")
    rows = monitor.load_metric_samples(df).collect()
    by = {r["metric"]: r for r in rows}
    assert set(by) == {"node_load1", "up", "x_total", "y", "z", "dup"}
    assert by["dup"]["labels"] == {"a": "2"}  # of a repeated label the last value counts
    assert by["node_load1"]["hostname"] == "web-1" and by["node_load1"]["labels"] == {}
    assert by["up"]["labels"] == {"job": "node", "path": 'a"b\\c\nd'}
    assert by["up"]["ts"] == dt.datetime(2026, 4, 21, 0, 0)
    assert math.isnan(by["x_total"]["value"]) and by["y"]["value"] == float("inf") and by["z"]["value"] == -2500.0
    assert monitor.metric_rejects(df).collect()[0]["rejected_lines"] == 1
    roll = monitor.host_metric_rollup(monitor.load_metric_samples(df)).collect()
    assert {r["metric"] for r in roll} == {"node_load1", "up", "z", "dup"}
    assert [r["labels"] for r in roll if r["metric"] == "up"] == ['job="node",path="a"b\\c\nd"']


def test_plain_calls_log_their_counts(spark, small, caplog):
    with caplog.at_level("INFO", "fleetlog"):
        kept = monitoring.upper_filter_count(spark, small).count()
        samples = monitoring.load_metric_samples(spark, small)
    rejected = monitoring.metric_rejects(spark, small).agg({"rejected_lines": "sum"}).first()[0]
    assert [r.getMessage() for r in caplog.records] == [f"program-names: {kept} kept", f"metric-samples: {rejected} rejected_lines"]
    assert samples.count() == monitor.load_metric_samples(read_table(spark, small, "metric_scrapes")).count()


def test_validate_day_gate_names_tables(spark, medium):
    with pytest.raises(reconcile.ValidationFailed) as e:
        daily.validate_day(spark, medium, dt="20260421", fail=True)
    assert "auth" in e.value.tables


def test_run_daily_gate_and_bad_dt(spark, small):
    with pytest.raises(ValueError):
        daily.run_daily(spark, small, dt="2026-04-21")
    out = daily.run_daily(spark, small, dt="20260421")
    rows = {r["table_name"]: r for r in out.collect()}
    assert set(rows) == {"syslog", "auth", "kern", "dpkg"}
    for r in rows.values():
        assert r["raw_count"] == r["analysis_count"]


def test_upsert_twice_is_idempotent(spark, small):
    def key(r):
        return tuple((v is None, v if v is not None else 0) for v in r)

    once = sorted((tuple(r) for r in daily.upsert_counts(spark, small).collect()), key=key)
    from fleetlog.config import fresh_dir
    from fleetlog.operators import warehouse as W

    wh = W.Warehouse(spark, fresh_dir(spark, "test-upsert")).create()
    wh.overwrite_days(wh.results_name, read_table(spark, small, "validation_counts"))
    incoming = daily._incoming_frame(spark, daily.DEFAULT_INCOMING)
    daily.upsert_into(wh, incoming)
    daily.upsert_into(wh, incoming)
    twice = sorted(
        (tuple(r) for r in wh.results().select("table_name", "stage_count", "raw_count", "analysis_count", "dt").collect()),
        key=key,
    )
    assert once == twice


def test_host_volume_anomalies_match_brute_force(spark, medium):
    got = {(r["hostname"], r["log_type"], r["dt"]): (r["rows"], r["baseline_rows"], r["direction"])
           for r in monitoring.host_volume_anomalies(spark, medium).collect()}
    daily = {}
    for r in read_table(spark, medium, "raw_logs").groupBy("hostname", "log_type", "dt").count().collect():
        daily[(r["hostname"], r["log_type"], r["dt"])] = r["count"]
    want = {}
    for (h, t, d), n in daily.items():
        day = dt.datetime.strptime(d, "%Y%m%d").date()
        hist = sorted(daily[(h, t, (day - dt.timedelta(days=k)).strftime("%Y%m%d"))]
                      for k in range(1, 8) if (h, t, (day - dt.timedelta(days=k)).strftime("%Y%m%d")) in daily)
        if len(hist) < 3:
            continue
        m = len(hist)
        base = hist[m // 2] if m % 2 else (hist[m // 2 - 1] + hist[m // 2]) / 2
        ratio = n / base
        if ratio >= 3 or ratio <= 1 / 3:
            want[(h, t, d)] = (n, float(base), "flood" if ratio >= 3 else "drop")
    assert got == want
