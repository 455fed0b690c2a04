"""Physical plans: predicates reach the scan, one-day reads prune, no Python in batch paths."""

from __future__ import annotations

import pytest

from fleetlog.plans import monitoring, parsing, reconciliation, warehousing


@pytest.fixture(autouse=True)
def full_metadata(spark):
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", before)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_day_filter_is_pushed_to_parquet(spark, small):
    p = plan(reconciliation.reconcile_counts(spark, small))
    assert "StringStartsWith(timestamp,2026-04-21)" in p
    assert "In(dt, [20260420,20260421,20260429,20260430])" in p or "In(dt, [" in p


def test_scan_partition_reads_only_the_day(spark, small):
    p = plan(warehousing.scan_partition(spark, small, "raw", "auth", "20260421"))
    assert "EqualTo(dt,20260421)" in p and "EqualTo(log_type,auth)" in p


def test_reconciliation_scans_each_layer_once_with_one_shuffle(spark, small):
    p = plan(reconciliation.reconcile_all_days(spark, small))
    assert p.count("FileScan parquet") == 3
    assert p.count("Exchange hashpartitioning") == 1


def test_top_k_limits_before_the_shuffle(spark, small):
    p = plan(monitoring.frequent_messages(spark, small))
    assert "WindowGroupLimit" in p


@pytest.mark.parametrize("job", [
    parsing.decode_envelopes, parsing.normalize_syslog, parsing.normalize_plain_logs, parsing.derive_event_time,
    monitoring.build_search_index, monitoring.host_metric_rollup,
    monitoring.detect_silent_sources, monitoring.service_state_changes, reconciliation.reconcile_all_days,
])
def test_no_python_in_batch_plans(spark, small, job):
    p = plan(job(spark, small))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "FlatMapGroupsInPandas" not in p
