"""Odd lines and concurrent writes; the lines are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from concurrent.futures import ThreadPoolExecutor
from fleetlog.operators import monitor
from fleetlog.operators.warehouse import Warehouse
from fleetlog.streaming import jobs


def test_odd_metric_lines(spark):
    at = dt.datetime(2026, 4, 1)
    lines = ['d{a="1",a="2"} 1', 'm{a="' + "x" * 100_000 + '"} 2', "up 1 99999999999999999999", "up 1 9223372036854775807", "up 3.5\r", "up 1 1700000000000"]
    scrapes = spark.createDataFrame([(at, "h:9100", "node", x) for x in lines], "scraped_at timestamp, instance string, job string, line string")
    got = {(r.metric, r.value): r.labels for r in monitor.load_metric_samples(scrapes).collect()}
    assert set(got) == {("d", 1.0), ("m", 2.0), ("up", 1.0)} and got["d", 1.0] == {"a": "2"}
    assert monitor.metric_rejects(scrapes).first().rejected_lines == 3


def test_concurrent_overwrites_keep_other_days(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh")).create()
    columns = spark.table(wh.results_name).columns
    row = lambda day, n: spark.createDataFrame([("t", n, n, n, day)], "table_name string, stage_count long, raw_count long, analysis_count long, dt string").select(*columns)
    days = [f"202604{k:02d}" for k in range(1, 9)]
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    for n in (1, 2):
        with ThreadPoolExecutor(4) as pool:
            list(pool.map(lambda d: wh.overwrite_days(wh.results_name, row(d, n)), days[::n]))
    got = {r.dt: r.stage_count for r in wh.results().collect()}
    assert got == {d: 2 if d in days[::2] else 1 for d in days} and spark.conf.get(key) == before


def test_stream_reads_a_table_stored_as_a_folder(spark, small, tmp_path):
    os.makedirs(tmp_path / "staging.parquet")
    shutil.copy(f"{small}/staging.parquet", tmp_path / "staging.parquet" / "part-0.parquet")
    got = jobs.stream_staging_counts(spark, str(tmp_path))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, jobs.stream_staging_counts(spark, small).collect()), key=repr)
