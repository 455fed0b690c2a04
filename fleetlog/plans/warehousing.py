"""Warehouse jobs: landing, promotion, partition upkeep, retention and the unified view.

Jobs that write take ``warehouse``, the folder of a warehouse that lasts.  Later runs find there
what earlier ones promoted and stored.  Without it, they work in a new folder under the cluster's
shared folder (``spark.checkpoint.dir``) and return what the tables hold afterwards.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.config import RAW_PREFIX, RECORD_COLUMNS, check_dt, fresh_dir
from fleetlog.operators import warehouse as W
from fleetlog.plans import defaults as D
from fleetlog.sources.tables import read_table

RECORD_AND_DT = list(RECORD_COLUMNS) + ["dt"]


def open_warehouse(spark: SparkSession, root: str | None, warehouse: str | None = None, tables=D.TABLES, columns=None) -> W.Warehouse:
    """The lasting warehouse in the folder ``warehouse``, or an empty one for this run.

    Raw and staging rows are read where they landed, in the tables under ``root``; with no
    ``root``, the warehouse's own are used.  A lasting warehouse first takes over the
    analytics rows and validation results found under ``root``, once; one for a single run
    takes over the results only.
    """
    landed = (read_table(spark, root, "raw_logs"), read_table(spark, root, "staging")) if root else None
    wh = W.Warehouse(spark, warehouse or fresh_dir(spark, "warehouse"), tables, columns, landed).create()
    if root:
        analytics = read_table(spark, root, "analytics_logs") if warehouse else None
        wh.take_over(root, analytics, read_table(spark, root, "validation_counts"))
    return wh


def analytics_after(spark: SparkSession, root: str | None, wh: W.Warehouse, days, lasting: bool) -> DataFrame:
    """The analytics rows once ``days`` are promoted; only these days were written in a single run's warehouse."""
    if lasting:
        return wh.all_analytics()
    promoted = F.coalesce(F.col("log_type").isin(wh.tables) & F.col("dt").isin(list(days)), F.lit(False))
    return wh.all_analytics().select(*RECORD_AND_DT).unionByName(
        read_table(spark, root, "analytics_logs").where(~promoted).select(*RECORD_AND_DT)
    )


def scan_partition(spark: SparkSession, root: str, layer: str = "raw", log_type: str = "auth", dt: str = D.DAY) -> DataFrame:
    """One day of one raw or analytics table; only that day is read."""
    check_dt(dt)
    names = {"raw": "raw_logs", "analytics": "analytics_logs"}
    if layer not in names:
        raise ValueError("layer must be 'raw' or 'analytics'")
    return W.scan_partition(read_table(spark, root, names[layer]), log_type, dt)


def promote_partition(
    spark: SparkSession, root: str | None, log_type: str = "auth", dt: str = D.DAY, warehouse: str | None = None
) -> DataFrame:
    """Replace one analytics day with its raw day; returns the analytics table afterwards."""
    check_dt(dt)
    wh = open_warehouse(spark, root, warehouse, [log_type])
    wh.promote_partition(log_type, dt)
    return analytics_after(spark, root, wh, [dt], bool(warehouse))


def promote_tables(spark: SparkSession, root: str | None, tables=D.TABLES, dts=D.DAYS, warehouse: str | None = None) -> DataFrame:
    """Promote or backfill days for every configured table; returns the analytics table afterwards."""
    days = [check_dt(d) for d in dts]
    wh = open_warehouse(spark, root, warehouse, tables)
    W.for_each_table(wh.tables, lambda t: wh.promote_days(t, days))
    return analytics_after(spark, root, wh, days, bool(warehouse))


def provision_partitions(
    spark: SparkSession, root: str | None, anchor: _dt.date = D.ANCHOR, tables=D.TABLES, warehouse: str | None = None
) -> DataFrame:
    """Ensure seven daily partitions around ``anchor`` on every raw and analytics table; list all.

    No row is copied: days that hold rows under ``root`` are registered by name.
    """
    wh = open_warehouse(spark, root, warehouse, tables)
    held = {}
    if root:
        found = W.distinct_partitions(read_table(spark, root, "raw_logs"), read_table(spark, root, "analytics_logs"))
        for r in found.collect():  # one row per table and day
            held.setdefault(r["table_name"], []).append(r["dt"])
    days = W.seven_days(anchor)
    for t in wh.tables:
        wh.add_partitions(wh.raw_name(t), held.get(RAW_PREFIX + t, []) + days)
        wh.add_partitions(wh.analytics_name(t), held.get(t, []) + days)
    return wh.list_partitions()


def list_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Every (table, day) that holds rows, for every log type present in either layer."""
    return W.distinct_partitions(read_table(spark, root, "raw_logs"), read_table(spark, root, "analytics_logs"))


def repair_partitions(spark: SparkSession, root: str, tables=D.TABLES) -> DataFrame:
    """Write raw day folders as another writer would, then register them with MSCK REPAIR.

    Returns ``table_name, dt, rows`` as the tables see them after the repair: every day
    that was written is now queryable.
    """
    wh = W.Warehouse(spark, fresh_dir(spark, "warehouse"), tables).create()
    raw = read_table(spark, root, "raw_logs")
    for t in wh.tables:
        raw.where(F.col("log_type") == t).select(*RECORD_AND_DT).write.mode("append").partitionBy("dt").option(
            "timestampFormat", W.JSON_TIMESTAMP_FORMAT
        ).json(wh.table_path(wh.raw_name(t)))
    for t in wh.tables:
        wh.repair(wh.raw_name(t))
    return (
        wh.all_raw()
        .groupBy(F.concat(F.lit(RAW_PREFIX), F.col("log_type")).alias("table_name"), "dt")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def apply_retention(
    spark: SparkSession, root: str | None, as_of: _dt.datetime = D.AS_OF, hours: float = 72.0, tables=D.TABLES,
    warehouse: str | None = None,
) -> DataFrame:
    """Expire raw rows older than ``as_of - hours``; returns the raw table afterwards.

    In a lasting warehouse its own raw tables are cut in place.  Otherwise the rows under
    ``root`` are landed first, but only from a day before the cut on, as older ones would
    go at once.
    """
    cut = as_of - _dt.timedelta(hours=hours)
    wh = W.Warehouse(spark, warehouse or fresh_dir(spark, "warehouse"), tables).create()
    recent = None
    if not warehouse:
        recent = read_table(spark, root, "raw_logs").where(F.col("event_timestamp") >= F.lit(cut - _dt.timedelta(days=1)))
        wh.land_raw(recent)
    W.for_each_table(wh.tables, lambda t: wh.expire(wh.raw_name(t), cut))
    kept = wh.all_raw().select(*RECORD_AND_DT)
    if warehouse:
        return kept
    untabled = ~F.coalesce(F.col("log_type").isin(wh.tables), F.lit(False)) & (F.col("event_timestamp") >= F.lit(cut))
    return kept.unionByName(recent.where(untabled).select(*RECORD_AND_DT))


def project_schema(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows as the fifteen configured columns in order, without dt."""
    return W.project_schema(read_table(spark, root, "raw_logs"))


def unify_logs(spark: SparkSession, root: str) -> DataFrame:
    """Promoted days from the analytics layer plus raw days not yet promoted."""
    return W.unify_logs(read_table(spark, root, "raw_logs"), read_table(spark, root, "analytics_logs"))


def land_staging(spark: SparkSession, root: str) -> DataFrame:
    """Append one staging row per newly received record; returns the staging table afterwards."""
    wh = W.Warehouse(spark, fresh_dir(spark, "warehouse")).create()
    wh.append_rows(wh.staging_name, read_table(spark, root, "staging").select("log_type", "timestamp"))
    wh.append_rows(wh.staging_name, read_table(spark, root, "raw_logs").select("log_type", "timestamp"))
    return wh.staging()


def land_raw(spark: SparkSession, root: str, tables=D.TABLES) -> DataFrame:
    """Split parsed records into one day-partitioned raw table per type; returns what they hold."""
    wh = W.Warehouse(spark, fresh_dir(spark, "warehouse"), tables).create()
    wh.land_raw(read_table(spark, root, "raw_logs"))
    return W._union(
        [wh.raw(t).select(F.lit(RAW_PREFIX + t).alias("table_name"), *RECORD_AND_DT) for t in wh.tables]
    )


# Reference SQL (DuckDB dialect, tables as views under their names) for the default
# parameters above; tests compare the jobs with it.

SCAN_PARTITION_SQL = "SELECT * FROM raw_logs WHERE log_type = 'auth' AND dt = '20260421'"

PROJECT_SCHEMA_SQL = """
SELECT hostname, log_type, priority, version, "timestamp", program, pid, msgid, structured_data, message,
       event_timestamp, event_time, priority_int, facility, severity
FROM raw_logs
"""

UNIFY_LOGS_SQL = """
SELECT * FROM analytics_logs
UNION ALL
SELECT * FROM raw_logs r
WHERE NOT EXISTS (SELECT 1 FROM analytics_logs a WHERE a.log_type = r.log_type AND a.dt = r.dt)
"""

LIST_PARTITIONS_SQL = """
SELECT DISTINCT 'raw_' || log_type AS table_name, dt FROM raw_logs WHERE log_type IS NOT NULL AND dt IS NOT NULL
UNION
SELECT DISTINCT log_type, dt FROM analytics_logs WHERE log_type IS NOT NULL AND dt IS NOT NULL
"""

PROMOTE_PARTITION_SQL = """
SELECT * FROM analytics_logs WHERE NOT (log_type = 'auth' AND dt = '20260421') OR log_type IS NULL OR dt IS NULL
UNION ALL
SELECT * FROM raw_logs WHERE log_type = 'auth' AND dt = '20260421'
"""

PROMOTE_TABLES_SQL = """
SELECT * FROM analytics_logs
WHERE NOT (log_type IN ('syslog', 'auth', 'kern', 'dpkg') AND dt IN ('20260420', '20260421', '20260429', '20260430'))
   OR log_type IS NULL OR dt IS NULL
UNION ALL
SELECT * FROM raw_logs
WHERE log_type IN ('syslog', 'auth', 'kern', 'dpkg') AND dt IN ('20260420', '20260421', '20260429', '20260430')
"""

PROVISION_PARTITIONS_SQL = """
WITH t(log_type) AS (VALUES ('syslog'), ('auth'), ('kern'), ('dpkg')),
     days AS (SELECT strftime(DATE '2026-04-21' + CAST(i AS INTEGER), '%Y%m%d') AS dt FROM range(-3, 4) r(i))
SELECT 'raw_' || log_type AS table_name, dt FROM raw_logs WHERE log_type IN (SELECT log_type FROM t) AND dt IS NOT NULL
UNION
SELECT log_type, dt FROM analytics_logs WHERE log_type IN (SELECT log_type FROM t) AND dt IS NOT NULL
UNION
SELECT 'raw_' || log_type, dt FROM t, days
UNION
SELECT log_type, dt FROM t, days
"""

APPLY_RETENTION_SQL = """
SELECT * FROM raw_logs WHERE event_timestamp >= TIMESTAMPTZ '2026-04-28 00:00:00+00'
"""

LAND_RAW_SQL = """
SELECT 'raw_' || log_type AS table_name, * FROM raw_logs WHERE log_type IN ('syslog', 'auth', 'kern', 'dpkg')
"""

LAND_STAGING_SQL = """
SELECT log_type, "timestamp" FROM staging
UNION ALL
SELECT log_type, "timestamp" FROM raw_logs
"""

REPAIR_PARTITIONS_SQL = """
SELECT 'raw_' || log_type AS table_name, dt, CAST(count(*) AS BIGINT) AS rows
FROM raw_logs WHERE log_type IN ('syslog', 'auth', 'kern', 'dpkg') GROUP BY ALL
"""
