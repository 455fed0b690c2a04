"""Retention over all stores: what stays, what later runs change, and what they leave alone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlog.operators.warehouse import Warehouse
from fleetlog.plans import retention
from fleetlog.plans.defaults import AS_OF
from fleetlog.sources.tables import read_table
from tests.conftest import normalise, spark_rows
from tests.test_lasting_warehouse import files, forget


def held(spark, folder, root, as_of, hours):
    """Every store holds exactly the rows within its retention."""
    wh = Warehouse(spark, folder, ())
    for name, (time, _) in retention.STORES.items():
        rows = read_table(spark, root, name)
        want = rows.where(F.col(time) >= F.lit(as_of - dt.timedelta(hours=hours.get(name, 72))))
        got = spark.table(f"{wh.db}.{name}").select(*rows.columns)
        assert normalise(spark_rows(got)) == normalise(spark_rows(want)), name


def test_stores_shrink_as_time_goes_by(spark, small, tmp_path):
    folder, hours = str(tmp_path / "stores"), {"topic_records": 200.5, "raw_logs": 500}
    first = spark_rows(retention.enforce_retention(spark, small, hours=hours, stores=folder))
    held(spark, folder, small, AS_OF, hours)
    before = files(folder)
    forget(spark, folder)
    again = spark_rows(retention.enforce_retention(spark, None, hours=hours, stores=folder))
    assert again == [(name, 0, kept, oldest) for name, _, kept, oldest in first] and files(folder) == before
    later = AS_OF + dt.timedelta(hours=60)
    third = spark_rows(retention.enforce_retention(spark, None, later, hours, folder))
    held(spark, folder, small, later, hours)
    assert all(a[2] == b[1] + b[2] for a, b in zip(first, third)) and sum(r[1] for r in third) > 0
    last = spark_rows(retention.enforce_retention(spark, None, later + dt.timedelta(days=365), hours, folder))
    assert [r[2:] for r in last] == [(0, None)] * 4
    with pytest.raises(ValueError):
        retention.enforce_retention(spark, small, hours={"nowhere": 1})
