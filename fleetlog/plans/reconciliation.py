"""Reconciliation jobs over the staging, raw and analytics layers and the stored results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlog.config import fresh_dir
from fleetlog.operators import reconcile as R
from fleetlog.plans import defaults as D
from fleetlog.sources.tables import read_table


def _layers(spark: SparkSession, root: str):
    return (
        read_table(spark, root, "staging"),
        read_table(spark, root, "raw_logs"),
        read_table(spark, root, "analytics_logs"),
    )


def reconcile_all_days(spark: SparkSession, root: str, tables=D.TABLES) -> DataFrame:
    """For each tabled log type and day held anywhere: did every staged row reach raw and analytics?"""
    return R.reconcile_all_days(*_layers(spark, root), tables=tables)


def reconcile_counts(spark: SparkSession, root: str, tables=D.TABLES, dts=D.DAYS) -> DataFrame:
    """Three layer counts for every requested table and day, zeros included."""
    return R.reconcile_counts(*_layers(spark, root), tables, dts)


def filter_staging_day(spark: SparkSession, root: str, log_type: str = "auth", dt: str = D.DAY) -> DataFrame:
    """One log type's staging rows of one day, by timestamp text."""
    return R.filter_staging_day(read_table(spark, root, "staging"), log_type, dt)


def count_staging(spark: SparkSession, root: str, log_types=D.TABLES, dt: str = D.DAY) -> DataFrame:
    """One day's staging rows per requested log type."""
    return R.count_staging(read_table(spark, root, "staging"), log_types, dt)


def count_raw(spark: SparkSession, root: str, tables=D.TABLES, dt: str = D.DAY) -> DataFrame:
    """One raw partition's rows per requested table."""
    return R.count_raw(read_table(spark, root, "raw_logs"), tables, dt)


def count_analytics(spark: SparkSession, root: str, tables=D.TABLES, dt: str = D.DAY) -> DataFrame:
    """One analytics partition's rows per requested table."""
    return R.count_analytics(read_table(spark, root, "analytics_logs"), tables, dt)


def reconcile_verdict(spark: SparkSession, root: str, table: str = "auth", dt: str = D.DAY) -> DataFrame:
    """PASS or FAIL for one table and day."""
    return R.reconcile_verdict(*_layers(spark, root), table, dt)


def find_mismatches(spark: SparkSession, root: str, dt: str = D.RESULTS_DAY, fail: bool = True) -> DataFrame:
    """Stored results of the day whose counts disagree; the run raises naming them, unless ``fail`` is off."""
    out = R.find_mismatches(read_table(spark, root, "validation_counts"), dt)
    return R.raise_if_rows(out, f"counts differ on {dt}") if fail else out


def find_missing_results(
    spark: SparkSession, root: str, tables=D.TABLES, dt: str = D.RESULTS_DAY, fail: bool = True
) -> DataFrame:
    """Requested tables with no stored result for the day; the run raises naming them, unless ``fail`` is off."""
    out = R.find_missing_results(read_table(spark, root, "validation_counts"), tables, dt)
    return R.raise_if_rows(out, f"no stored result on {dt}") if fail else out


def read_counts(spark: SparkSession, root: str, dt: str = D.RESULTS_DAY) -> DataFrame:
    """One day's stored validation counts."""
    return R.read_counts(read_table(spark, root, "validation_counts"), dt)


def layer_row_differences(spark: SparkSession, root: str) -> DataFrame:
    """The very rows in which raw and analytics differ, with how often each layer holds them."""
    raw, analytics = (read_table(spark, root, name) for name in ("raw_logs", "analytics_logs"))
    return R.row_differences(raw, analytics, fresh_dir(spark, "differing-parts"))


# Reference SQL (DuckDB dialect, tables as views under their names) for the default
# parameters above; tests compare the jobs with it.

RECONCILE_ALL_DAYS_SQL = """
WITH layers AS (
  SELECT log_type AS table_name, replace(substr("timestamp", 1, 10), '-', '') AS dt, 0 AS layer
  FROM staging
  WHERE log_type IN ('syslog', 'auth', 'kern', 'dpkg')
    AND regexp_full_match(substr("timestamp", 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  UNION ALL SELECT log_type, dt, 1 FROM raw_logs WHERE log_type IN ('syslog', 'auth', 'kern', 'dpkg')
  UNION ALL SELECT log_type, dt, 2 FROM analytics_logs WHERE log_type IN ('syslog', 'auth', 'kern', 'dpkg')
)
SELECT table_name, dt,
       CAST(count_if(layer = 0) AS BIGINT) AS stage_count,
       CAST(count_if(layer = 1) AS BIGINT) AS raw_count,
       CAST(count_if(layer = 2) AS BIGINT) AS analysis_count,
       count_if(layer = 0) = count_if(layer = 1) AND count_if(layer = 1) = count_if(layer = 2) AS matched
FROM layers GROUP BY table_name, dt
"""

RECONCILE_COUNTS_SQL = """
WITH keys AS (
  SELECT t AS table_name, d AS dt
  FROM (VALUES ('syslog'), ('auth'), ('kern'), ('dpkg')) tt(t),
       (VALUES ('20260420'), ('20260421'), ('20260429'), ('20260430')) dd(d)
)
SELECT k.table_name, k.dt,
  (SELECT CAST(count(*) AS BIGINT) FROM staging s WHERE s.log_type = k.table_name
     AND substr(s."timestamp", 1, 10) = substr(k.dt, 1, 4) || '-' || substr(k.dt, 5, 2) || '-' || substr(k.dt, 7, 2)) AS stage_count,
  (SELECT CAST(count(*) AS BIGINT) FROM raw_logs r WHERE r.log_type = k.table_name AND r.dt = k.dt) AS raw_count,
  (SELECT CAST(count(*) AS BIGINT) FROM analytics_logs a WHERE a.log_type = k.table_name AND a.dt = k.dt) AS analysis_count
FROM keys k
"""

FILTER_STAGING_DAY_SQL = """
SELECT log_type, "timestamp" FROM staging
WHERE log_type = 'auth' AND substr("timestamp", 1, 10) = '2026-04-21'
"""

COUNT_STAGING_SQL = """
SELECT t AS log_type,
  (SELECT CAST(count(*) AS BIGINT) FROM staging s WHERE s.log_type = t AND substr(s."timestamp", 1, 10) = '2026-04-21') AS stage_count
FROM (VALUES ('syslog'), ('auth'), ('kern'), ('dpkg')) tt(t)
"""

COUNT_RAW_SQL = """
SELECT t AS table_name,
  (SELECT CAST(count(*) AS BIGINT) FROM raw_logs r WHERE r.log_type = t AND r.dt = '20260421') AS raw_count
FROM (VALUES ('syslog'), ('auth'), ('kern'), ('dpkg')) tt(t)
"""

COUNT_ANALYTICS_SQL = """
SELECT t AS table_name,
  (SELECT CAST(count(*) AS BIGINT) FROM analytics_logs a WHERE a.log_type = t AND a.dt = '20260421') AS analysis_count
FROM (VALUES ('syslog'), ('auth'), ('kern'), ('dpkg')) tt(t)
"""

RECONCILE_VERDICT_SQL = """
WITH s AS (SELECT CAST(count(*) AS BIGINT) AS c FROM staging WHERE log_type = 'auth' AND substr("timestamp", 1, 10) = '2026-04-21'),
     r AS (SELECT CAST(count(*) AS BIGINT) AS c FROM raw_logs WHERE log_type = 'auth' AND dt = '20260421'),
     a AS (SELECT CAST(count(*) AS BIGINT) AS c FROM analytics_logs WHERE log_type = 'auth' AND dt = '20260421')
SELECT 'auth' AS table_name, '20260421' AS dt, s.c AS stage_count, r.c AS raw_count, a.c AS analysis_count,
       CASE WHEN s.c = r.c AND r.c = a.c THEN 'PASS' ELSE 'FAIL' END AS result
FROM s, r, a
"""

FIND_MISMATCHES_SQL = """
SELECT table_name, stage_count, raw_count, analysis_count, dt FROM validation_counts
WHERE dt = '20260309' AND NOT coalesce(stage_count = raw_count AND raw_count = analysis_count, false)
"""

FIND_MISSING_RESULTS_SQL = """
SELECT t AS table_name, '20260309' AS dt
FROM (VALUES ('syslog'), ('auth'), ('kern'), ('dpkg')) tt(t)
WHERE NOT EXISTS (SELECT 1 FROM validation_counts v WHERE v.table_name = t AND v.dt = '20260309')
"""

READ_COUNTS_SQL = """
SELECT table_name, stage_count, raw_count, analysis_count, dt FROM validation_counts WHERE dt = '20260309'
"""

LAYER_ROW_DIFFERENCES_SQL = """
SELECT * EXCLUDE (layer), CAST(count_if(layer = 0) AS BIGINT) AS raw_copies, CAST(count_if(layer = 1) AS BIGINT) AS analytics_copies
FROM (SELECT *, 0 AS layer FROM raw_logs UNION ALL SELECT *, 1 FROM analytics_logs)
GROUP BY ALL HAVING count_if(layer = 0) <> count_if(layer = 1)
"""
