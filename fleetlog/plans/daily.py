"""The daily job and its validation steps: promote, count three layers, store, gate.

``run_daily`` is one Spark application: it provisions partitions, promotes the day for
every table, counts staging, raw and analytics for that day (one pruned scan per layer,
one small shuffle), upserts the counts into the stored results and gates the day.
Errors propagate; a failed count is never a pass.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.config import VALIDATION_SCHEMA, check_dt, fresh_dir
from fleetlog.operators import reconcile as R
from fleetlog.operators import warehouse as W
from fleetlog.plans import defaults as D
from fleetlog.plans.warehousing import open_warehouse
from fleetlog.sources.tables import read_table

# Incoming rows of the default upsert: one replaces a stored key, one adds a key, and a
# repeated key shows that the last row of the list wins.
DEFAULT_INCOMING = (
    ("auth", 18646, 17374, 17374, "20260309"),
    ("dpkg", 5, 5, 5, "20260421"),
    ("dpkg", 7, 7, 7, "20260421"),
)


def upsert_into(wh: W.Warehouse, incoming: DataFrame) -> None:
    """Merge ``incoming`` (with a ``seq`` order column) into the stored results by (table_name, dt).

    Only the days that incoming rows touch are rewritten.  The merged days are staged in
    the warehouse first, because a table cannot be overwritten from a read of itself.
    """
    days = sorted({r["dt"] for r in incoming.select("dt").distinct().collect()})  # bounded by the request
    current = wh.results().where(F.col("dt").isin(days))
    merged = R.merge_counts(current, incoming)
    staged = wh.path("_staging", fresh_dir(wh.spark, "results").rsplit("/", 1)[1])
    merged.select(*VALIDATION_SCHEMA.fieldNames()).write.parquet(staged)
    wh.overwrite_days(wh.results_name, wh.spark.read.parquet(staged))


def _incoming_frame(spark: SparkSession, rows) -> DataFrame:
    data = [(i, *r[:-1], check_dt(r[-1])) for i, r in enumerate(rows)]
    return spark.createDataFrame(
        data, "seq int, table_name string, stage_count bigint, raw_count bigint, analysis_count bigint, dt string"
    )


def upsert_counts(spark: SparkSession, root: str | None, incoming=DEFAULT_INCOMING, warehouse: str | None = None) -> DataFrame:
    """Insert or replace validation results by (table_name, dt); returns the stored table afterwards."""
    wh = open_warehouse(spark, root, warehouse)
    upsert_into(wh, _incoming_frame(spark, incoming))
    return wh.results().select(*VALIDATION_SCHEMA.fieldNames())


def _gate(counts: DataFrame, dt: str) -> None:
    R.raise_if_rows(counts.where(R.mismatch_condition()), f"row counts differ on {dt}")


def validate_day(
    spark: SparkSession, root: str | None, dt: str = D.DAY, tables=D.TABLES, fail: bool = True, warehouse: str | None = None
) -> DataFrame:
    """Count the day in three layers, upsert the counts, and return the whole stored results.

    After the counts are stored, the job raises ``ValidationFailed`` naming every table whose
    counts differ, unless ``fail`` is off.  In a lasting warehouse, its analytics rows count
    and the results stay for later runs; else those under ``root`` do.
    """
    check_dt(dt)
    wh = open_warehouse(spark, root, warehouse, tables)
    analytics = wh.all_analytics() if warehouse else read_table(spark, root, "analytics_logs")
    counts = R.reconcile_counts(wh.staging(), wh.all_raw(), analytics, tables, [dt])
    upsert_into(wh, counts.withColumn("seq", F.lit(0)))
    if fail:
        _gate(wh.results().where((F.col("dt") == dt) & F.col("table_name").isin(list(tables))), dt)
    return wh.results().select(*VALIDATION_SCHEMA.fieldNames())


def run_daily(
    spark: SparkSession,
    root: str | None,
    dt: str = D.DAY,
    tables=D.TABLES,
    anchor: _dt.date = D.ANCHOR,
    fail: bool = True,
    warehouse: str | None = None,
    columns=None,
) -> DataFrame:
    """Provision, promote, count, store and gate one day; returns the day's stored rows.

    Only that day is read and written.  In a lasting warehouse, the days and results of earlier
    runs stay.  The run raises ``ValidationFailed`` when a requested table has no stored row or
    its three counts differ, unless ``fail`` is off; what it promoted and stored stays then too.
    """
    check_dt(dt)
    wh = open_warehouse(spark, root, warehouse, tables, columns)
    days = W.seven_days(anchor)
    for t in wh.tables:
        wh.add_partitions(wh.raw_name(t), days)
        wh.add_partitions(wh.analytics_name(t), days)
    W.for_each_table(wh.tables, lambda t: wh.promote_partition(t, dt))
    counts = R.reconcile_counts(wh.staging(), wh.all_raw(), wh.all_analytics(), wh.tables, [dt])
    upsert_into(wh, counts.withColumn("seq", F.lit(0)))
    day = wh.results().where(F.col("dt") == dt).select(*VALIDATION_SCHEMA.fieldNames())
    if fail:
        R.raise_if_rows(R.find_missing_results(wh.results(), wh.tables, dt), f"no stored result on {dt}")
        _gate(day.where(F.col("table_name").isin(wh.tables)), dt)
    return day


def repromote_stale_days(
    spark: SparkSession, root: str | None, tables=D.TABLES, columns=None, warehouse: str | None = None
) -> DataFrame:
    """Promote again every day whose analytics copy is missing or differs from raw, and no other.

    A day differs if raw and analytics don't hold the same rows equally often, in the columns
    configured for its table.  Both sides are reduced to one fingerprint per day; no row is
    joined.  Stale days are replaced by their raw rows, and their fresh counts are stored.

    Returns one row per stale day: ``old_count``, its analytics rows before, and the rows in
    staging, raw and analytics now.  In a lasting warehouse a second run finds nothing to do.
    """
    wh = open_warehouse(spark, root, warehouse, tables, columns)
    analytics = wh.all_analytics() if warehouse else read_table(spark, root, "analytics_logs")
    stale = {t: {} for t in wh.tables}
    for r in R.find_stale_days(wh.all_raw(), analytics, wh.columns).collect():  # at most one row per table and day
        stale[r["table_name"]][r["dt"]] = r["old_count"]
    W.for_each_table([t for t in wh.tables if stale[t]], lambda t: wh.promote_days(t, sorted(stale[t])))
    keys = spark.createDataFrame(
        [(t, dt, n) for t, days in stale.items() for dt, n in days.items()], "table_name string, dt string, old_count long"
    )
    counts = R.count_days(wh.staging(), wh.all_raw(), wh.all_analytics(), keys)
    path = wh.path("_staging", fresh_dir(spark, "stale").rsplit("/", 1)[1])
    keys.join(counts, ["table_name", "dt"]).write.parquet(path)
    report = spark.read.parquet(path)
    upsert_into(wh, report.withColumn("seq", F.lit(0)))
    return report.select("table_name", "dt", "old_count", *R.COUNT_COLUMNS)


# Reference SQL (DuckDB dialect, tables as views under their names) for the default
# parameters above; tests compare the jobs with it.

UPSERT_COUNTS_SQL = """
WITH incoming(table_name, stage_count, raw_count, analysis_count, dt) AS (
  VALUES ('auth', 18646, 17374, 17374, '20260309'), ('dpkg', 7, 7, 7, '20260421')
)
SELECT table_name, stage_count, raw_count, analysis_count, dt FROM validation_counts v
WHERE NOT EXISTS (SELECT 1 FROM incoming i WHERE i.table_name = v.table_name AND i.dt = v.dt)
UNION ALL
SELECT table_name, CAST(stage_count AS BIGINT), CAST(raw_count AS BIGINT), CAST(analysis_count AS BIGINT), dt FROM incoming
"""

_DAY_COUNTS = """
  SELECT t AS table_name,
    (SELECT CAST(count(*) AS BIGINT) FROM staging s WHERE s.log_type = t AND substr(s."timestamp", 1, 10) = '2026-04-21') AS stage_count,
    (SELECT CAST(count(*) AS BIGINT) FROM raw_logs r WHERE r.log_type = t AND r.dt = '20260421') AS raw_count,
    ({analysis}) AS analysis_count,
    '20260421' AS dt
  FROM (VALUES ('syslog'), ('auth'), ('kern'), ('dpkg')) tt(t)
"""

VALIDATE_DAY_SQL = (
    "WITH counts AS ("
    + _DAY_COUNTS.format(analysis="SELECT CAST(count(*) AS BIGINT) FROM analytics_logs a WHERE a.log_type = t AND a.dt = '20260421'")
    + """)
SELECT table_name, stage_count, raw_count, analysis_count, dt FROM validation_counts v
WHERE NOT EXISTS (SELECT 1 FROM counts c WHERE c.table_name = v.table_name AND c.dt = v.dt)
UNION ALL
SELECT table_name, stage_count, raw_count, analysis_count, dt FROM counts
"""
)

# After promotion the analytics day equals the raw day, so its count is raw's.
RUN_DAILY_SQL = _DAY_COUNTS.format(
    analysis="SELECT CAST(count(*) AS BIGINT) FROM raw_logs r2 WHERE r2.log_type = t AND r2.dt = '20260421'"
)
