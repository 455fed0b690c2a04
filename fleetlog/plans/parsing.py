"""Jobs that read the log topics and parse what they carry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlog.operators import normalize as N
from fleetlog.sources import topics as T
from fleetlog.sources.tables import read_table


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "topic_records")


def consume_topics(spark: SparkSession, root: str) -> DataFrame:
    """Records of the five log topics with their log type."""
    return T.consume_topics(_records(spark, root))


def decode_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Every topic record split into collection time, host and line, or a reject reason."""
    return N.decode_envelopes(_records(spark, root))


def normalize_syslog(spark: SparkSession, root: str) -> DataFrame:
    """RFC 5424 lines parsed into record columns, with rejects."""
    return N.normalize_syslog(_records(spark, root))


def normalize_plain_logs(spark: SparkSession, root: str) -> DataFrame:
    """Traditional, dmesg and dpkg lines parsed into record columns, with rejects."""
    return N.normalize_plain_logs(_records(spark, root))


def decode_priority(spark: SparkSession, root: str) -> DataFrame:
    """Numeric priority, facility and severity of RFC 5424 lines."""
    return N.decode_priority(_records(spark, root))


def derive_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Event instant, business-zone wall time and day of RFC 5424 lines."""
    return N.derive_event_time(_records(spark, root))


# Reference SQL (DuckDB dialect, tables as views under their names); tests compare the
# job with it.

CONSUME_TOPICS_SQL = """
SELECT topic, "partition", "offset", regexp_extract(topic, '^system_(.+)_log$', 1) AS log_type, value
FROM topic_records
WHERE topic IN ('system_syslog_log', 'system_auth_log', 'system_kern_log', 'system_dmesg_log', 'system_dpkg_log')
"""

DECODE_ENVELOPES_SQL = """
WITH p AS (
  SELECT topic, "partition", "offset", value, strpos(value, ' ') AS p1,
         strpos(substr(value, strpos(value, ' ') + 1), ' ') AS p2
  FROM topic_records
), f AS (
  SELECT *, substr(value, 1, p1 - 1) AS time_text,
         substr(substr(value, p1 + 1), 1, p2 - 1) AS host_text,
         substr(substr(value, p1 + 1), p2 + 1) AS line
  FROM p
), r AS (
  SELECT *, CASE
    WHEN value IS NULL OR p1 = 0 OR p2 = 0 THEN 'no_envelope'
    WHEN NOT regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}Z')
         OR try_strptime(time_text, '%Y-%m-%dT%H:%M:%S.%gZ') IS NULL THEN 'bad_time'
    WHEN host_text = '' THEN 'no_host' END AS reject_reason
  FROM f
)
SELECT topic, "partition", "offset",
       CASE WHEN reject_reason IS NULL THEN timezone('UTC', try_strptime(time_text, '%Y-%m-%dT%H:%M:%S.%gZ')) END AS collected_at,
       CASE WHEN reject_reason IS NULL THEN host_text END AS hostname,
       CASE WHEN reject_reason IS NULL THEN line END AS line,
       reject_reason
FROM r
"""

_SYSLOG_LINES = """
WITH p AS (
  SELECT topic, "partition", "offset", value, strpos(value, ' ') AS p1,
         strpos(substr(value, strpos(value, ' ') + 1), ' ') AS p2
  FROM topic_records
  WHERE topic IN ('system_syslog_log', 'system_auth_log', 'system_kern_log', 'system_dmesg_log', 'system_dpkg_log')
), l AS (
  SELECT topic, "partition", "offset", substr(value, 1, p1 - 1) AS time_text, substr(substr(value, p1 + 1), p2 + 1) AS line
  FROM p WHERE p1 > 0 AND p2 > 1
)
"""

_ACCEPTED = """
  regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}Z')
  AND try_strptime(time_text, '%Y-%m-%dT%H:%M:%S.%gZ') IS NOT NULL AND starts_with(line, '<')
"""

DECODE_PRIORITY_SQL = _SYSLOG_LINES + """
, x AS (
  SELECT topic, "partition", "offset",
         CASE WHEN strpos(line, '>') > 0 THEN substr(line, 2, strpos(line, '>') - 2) END AS priority
  FROM l WHERE """ + _ACCEPTED + """
), y AS (
  SELECT *, CASE WHEN regexp_full_match(priority, '[0-9]{1,3}') AND CAST(priority AS INTEGER) <= 191
                 THEN CAST(priority AS INTEGER) END AS priority_int FROM x
)
SELECT topic, "partition", "offset", priority, priority_int,
       CAST(priority_int // 8 AS INTEGER) AS facility, CAST(priority_int % 8 AS INTEGER) AS severity
FROM y
"""

DERIVE_EVENT_TIME_SQL = _SYSLOG_LINES + """
, x AS (
  SELECT topic, "partition", "offset", split_part(line, ' ', 2) AS ts_text,
         timezone('UTC', try_strptime(time_text, '%Y-%m-%dT%H:%M:%S.%gZ')) AS collected_at
  FROM l WHERE """ + _ACCEPTED + """
), y AS (
  SELECT *, CASE WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})')
                 THEN TRY_CAST(ts_text AS TIMESTAMPTZ) END AS hdr FROM x
), z AS (
  SELECT topic, "partition", "offset",
         CASE WHEN hdr IS NOT NULL THEN ts_text
              ELSE strftime(timezone('UTC', collected_at) + INTERVAL 9 HOUR, '%Y-%m-%dT%H:%M:%S.%g') || '+09:00' END AS "timestamp",
         coalesce(hdr, collected_at) AS event_timestamp
  FROM y
)
SELECT topic, "partition", "offset", "timestamp", event_timestamp,
       strftime(timezone('UTC', event_timestamp) + INTERVAL 9 HOUR, '%Y-%m-%d %H:%M:%S') AS event_time,
       replace(substr("timestamp", 1, 10), '-', '') AS dt
FROM z
"""
