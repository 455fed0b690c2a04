"""A warehouse that outlives its runs: days and results stay, and only stale days are written again."""

from __future__ import annotations

import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetlog.config import PARTITIONED_RECORD_SCHEMA, RECORD_COLUMNS
from fleetlog.operators.reconcile import ValidationFailed, find_stale_days
from fleetlog.operators.warehouse import Warehouse
from fleetlog.plans import daily, reconciliation, warehousing
from fleetlog.sources.tables import read_table
from tests.conftest import normalise, spark_rows

TABLES = ("syslog", "auth", "kern", "dpkg")


def forget(spark, folder):
    """What a session with a catalog of its own starts from: the files, but no table."""
    db = Warehouse(spark, folder).db
    for t in spark.catalog.listTables(db):
        spark.sql(f"DROP TABLE {db}.{t.name}")


def files(folder):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{folder}/*/dt=*/*.parquet")}


def test_days_and_results_of_earlier_runs_stay(spark, small, tmp_path):
    folder = str(tmp_path / "warehouse")
    first = spark_rows(daily.run_daily(spark, small, "20260421", warehouse=folder, fail=False))
    forget(spark, folder)
    second = spark_rows(daily.run_daily(spark, small, "20260430", warehouse=folder, fail=False))
    wh = Warehouse(spark, folder)
    raw = read_table(spark, small, "raw_logs").where(F.col("log_type").isin(*TABLES))
    for day in ("20260421", "20260430"):
        held, landed = (normalise(spark_rows(x.where(F.col("dt") == day).select(*RECORD_COLUMNS))) for x in (wh.all_analytics(), raw))
        assert held == landed and landed
    results = spark_rows(wh.results().select("table_name", "stage_count", "raw_count", "analysis_count", "dt"))
    assert set(first) | set(second) <= set(results)
    assert len(results) == read_table(spark, small, "validation_counts").count() + len(first) + len(second)
    forget(spark, folder)
    assert spark_rows(daily.run_daily(spark, small, "20260430", warehouse=folder, fail=False)) == second
    assert normalise(spark_rows(wh.results().select("table_name", "stage_count", "raw_count", "analysis_count", "dt"))) == normalise(results)


def plain_stale_days(spark, root):
    """Stale days by comparing the very rows."""
    held = {}
    for n, name in enumerate(("raw_logs", "analytics_logs")):
        for r in spark_rows(read_table(spark, root, name).where(F.col("log_type").isin(*TABLES)).select("log_type", "dt", *RECORD_COLUMNS)):
            held.setdefault(r[:2], (Counter(), Counter()))[n][r[2:]] += 1
    stage = Counter((t, ts[:10].replace("-", "")) for t, ts in spark_rows(read_table(spark, root, "staging")) if ts)
    return {
        (t, dt, old.total(), stage[t, dt], new.total(), new.total())
        for (t, dt), (new, old) in held.items() if new and new != old
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_only_stale_days_are_promoted_again(spark, data_dir, folder, tmp_path):
    root, lasting = f"{data_dir}/{folder}", str(tmp_path / "warehouse")
    want = plain_stale_days(spark, root)
    assert want and set(spark_rows(daily.repromote_stale_days(spark, root))) == want
    warehousing.open_warehouse(spark, root, lasting)
    before = files(lasting)
    assert set(spark_rows(daily.repromote_stale_days(spark, root, warehouse=lasting))) == want
    stale = {f"/{t}/dt={dt}/" for t, dt, *_ in want}
    untouched = {f for f in before if not any(s in f for s in stale) and "/validation_counts/" not in f}
    after = files(lasting)
    assert untouched and all(after[f] == before[f] for f in untouched)
    stored = spark_rows(Warehouse(spark, lasting).results().select("table_name", "dt", "stage_count", "raw_count", "analysis_count"))
    assert {(t, dt, *counts) for t, dt, _, *counts in want} <= set(stored)
    forget(spark, lasting)
    after = files(lasting)
    assert spark_rows(daily.repromote_stale_days(spark, root, warehouse=lasting)) == [] and files(lasting) == after


def record(message, program, dt="20260421", log_type="auth"):
    row = dict.fromkeys(PARTITIONED_RECORD_SCHEMA.names) | {"log_type": log_type, "dt": dt, "message": message, "program": program}
    return tuple(row.values())


def test_fingerprints_tell_repeats_nulls_and_columns_apart(spark):
    table = lambda *rows: spark.createDataFrame(list(rows), PARTITIONED_RECORD_SCHEMA)
    stale = lambda raw, held, columns=RECORD_COLUMNS: [tuple(r) for r in find_stale_days(raw, held, {"auth": columns}).collect()]
    a, b, moved = record("a", None), record("b", None), record(None, "a")
    assert stale(table(a, b, a), table(a, a, b)) == []
    assert stale(table(a, b, b), table(a, a, b)) == [("auth", "20260421", 3)]
    assert stale(table(a), table(moved)) == [("auth", "20260421", 1)]
    assert stale(table(a), table(record("a", "other")), ("log_type", "message")) == []
    assert stale(table(record("a", None, "2026-4-1"), record("a", None, log_type="dmesg")), table()) == []
    assert stale(table(), table(a)) == []


def test_configured_columns_are_promoted(spark, small, tmp_path):
    columns, lasting = {"auth": ["hostname", "timestamp", "message"]}, str(tmp_path / "warehouse")
    daily.repromote_stale_days(spark, small, columns=columns, warehouse=lasting)
    held = Warehouse(spark, lasting, columns=columns)
    assert held.analytics("auth").columns == ["hostname", "timestamp", "message", "dt"]
    raw = read_table(spark, small, "raw_logs").where("log_type = 'auth' AND dt = '20260430'").select("hostname", "timestamp", "message", "dt")
    assert normalise(spark_rows(held.analytics("auth").where("dt = '20260430'"))) == normalise(spark_rows(raw))
    assert spark_rows(daily.repromote_stale_days(spark, small, columns=columns, warehouse=lasting)) == []
    with pytest.raises(ValueError):
        Warehouse(spark, lasting, columns={"auth": ["hostname", "secret"]})


def test_gates_are_on_by_default(spark, medium, tmp_path):
    folder = str(tmp_path / "warehouse")
    with pytest.raises(ValidationFailed) as e:
        daily.run_daily(spark, medium, "20260421", warehouse=folder)
    assert "auth" in e.value.tables
    stored = Warehouse(spark, folder).results().where("dt = '20260421'")
    assert stored.count() == len(TABLES)  # the counts stay for whoever looks into the failure
    with pytest.raises(ValidationFailed):
        daily.validate_day(spark, medium, "20260421")
    with pytest.raises(ValidationFailed):
        reconciliation.find_missing_results(spark, medium, tables=["nowhere"])
    day = read_table(spark, medium, "validation_counts").where("not (stage_count <=> raw_count)").first()["dt"]
    with pytest.raises(ValidationFailed):
        reconciliation.find_mismatches(spark, medium, day)


def test_rows_landed_in_the_warehouse_are_promoted_and_expire_there(spark, small, tmp_path):
    folder = str(tmp_path / "warehouse")
    wh = Warehouse(spark, folder).create()
    wh.land_raw(read_table(spark, small, "raw_logs"))
    wh.append_rows(wh.staging_name, read_table(spark, small, "staging"))
    got = spark_rows(daily.run_daily(spark, None, "20260421", warehouse=folder, fail=False))
    assert sorted(got) == sorted(spark_rows(daily.run_daily(spark, small, "20260421", fail=False)))
    kept = normalise(spark_rows(warehousing.apply_retention(spark, None, warehouse=folder)))
    assert kept == normalise(spark_rows(warehousing.apply_retention(spark, small).where(F.col("log_type").isin(*TABLES))))
    forget(spark, folder)
    assert normalise(spark_rows(warehousing.apply_retention(spark, None, warehouse=folder))) == kept
