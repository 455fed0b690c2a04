"""Reconciliation gate, upsert semantics and partition promotion on small tables."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetlog.config import PARTITIONED_RECORD_SCHEMA, check_dt, fresh_dir
from fleetlog.operators import reconcile as R
from fleetlog.operators import warehouse as W

VAL = "table_name string, stage_count bigint, raw_count bigint, analysis_count bigint, dt string"


def test_mismatch_rules(spark):
    results = spark.createDataFrame([
        ("auth", 18646, 17374, 17374, "20260421"),
        ("kern", 0, 0, 0, "20260421"),
        ("syslog", None, None, None, "20260421"),
        ("dpkg", 5, 5, 5, "20260421"),
    ], VAL)
    bad = {r["table_name"] for r in R.find_mismatches(results, "20260421").collect()}
    assert bad == {"auth", "syslog"}
    with pytest.raises(R.ValidationFailed) as e:
        R.raise_if_rows(R.find_mismatches(results, "20260421"), "differ")
    assert e.value.tables == ["auth", "syslog"]
    missing = R.find_missing_results(results, ["auth", "extra"], "20260421").collect()
    assert [(r["table_name"], r["dt"]) for r in missing] == [("extra", "20260421")]


def test_merge_counts_last_row_wins(spark):
    stored = spark.createDataFrame([("a", 1, 1, 1, "20260101"), ("b", 2, 2, 2, "20260101")], VAL)
    incoming = spark.createDataFrame(
        [(0, "a", 9, 9, 9, "20260101"), (1, "c", 3, 3, None, "20260101"), (2, "a", 8, 8, 8, "20260101")],
        "seq int, " + VAL,
    )
    got = sorted(tuple(r) for r in R.merge_counts(stored, incoming).collect())
    assert got == [("a", 8, 8, 8, "20260101"), ("b", 2, 2, 2, "20260101"), ("c", 3, 3, None, "20260101")]


def test_reconcile_counts_zero_fill(spark):
    staging = spark.createDataFrame([("auth", "2026-04-21T03:00:00+09:00"), ("auth", None)], "log_type string, timestamp string")
    empty = spark.createDataFrame([], "log_type string, dt string")
    rows = R.reconcile_counts(staging, empty, empty, ["auth", "kern"], ["20260421", "20260420"]).collect()
    got = {(r["table_name"], r["dt"]): (r["stage_count"], r["raw_count"], r["analysis_count"]) for r in rows}
    assert got[("auth", "20260421")] == (1, 0, 0) and got[("kern", "20260420")] == (0, 0, 0) and len(got) == 4


@pytest.mark.parametrize("bad", ["2026042", "2026-04-21", "20261301", "", None])
def test_bad_dt_rejected(bad):
    with pytest.raises(ValueError):
        check_dt(bad)


def _record(host, log_type, d, msg):
    ts = dt.datetime(2026, 4, 21, 3, tzinfo=dt.timezone.utc)
    return (host, log_type, None, None, f"{d[:4]}-{d[4:6]}-{d[6:]}T03:00:00.123456+09:00", "p", None, None, None, msg,
            ts, "x", None, None, None, d)


def test_promotion_replaces_one_day_and_is_idempotent(spark):
    wh = W.Warehouse(spark, fresh_dir(spark, "test-warehouse"), ["auth"]).create()
    raw = spark.createDataFrame([_record("h", "auth", "20260421", "new"), _record("h", "auth", "20260421", "new")],
                                PARTITIONED_RECORD_SCHEMA)
    old = spark.createDataFrame([_record("h", "auth", "20260421", "old"), _record("h", "auth", "20260420", "keep"),
                                 _record("h", "auth", "20260419", "gone?")], PARTITIONED_RECORD_SCHEMA)
    wh.land_raw(raw)
    wh.load_analytics(old)
    for _ in range(2):
        wh.promote_partition("auth", "20260421")
        got = sorted((r["dt"], r["message"]) for r in wh.analytics("auth").collect())
        assert got == [("20260419", "gone?"), ("20260420", "keep"), ("20260421", "new"), ("20260421", "new")]
        assert wh.raw("auth").where("dt = '20260421'").first()["event_timestamp"] == dt.datetime(2026, 4, 21, 3)
    # An empty raw day empties the analytics day; other days stay.
    wh.promote_partition("auth", "20260419")
    got = sorted((r["dt"], r["message"]) for r in wh.analytics("auth").collect())
    assert ("20260419", "gone?") not in got and ("20260420", "keep") in got
    with pytest.raises(ValueError):
        wh.promote_partition("raw_auth", "20260421")


def test_seven_days_cross_leap_day():
    assert W.seven_days(dt.date(2024, 3, 1)) == [
        "20240227", "20240228", "20240229", "20240301", "20240302", "20240303", "20240304"]
