"""Jobs that follow sessions, attacks and outages, and show what the logs and topics consist of."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from fleetlog.operators import incidents as I
from fleetlog.operators import precursors, templates
from fleetlog.sources.tables import read_table


def auth_session_audit(spark: SparkSession, root: str) -> DataFrame:
    """Login sessions per user and host, with those left open."""
    return I.auth_session_audit(read_table(spark, root, "auth_records"))


def ssh_guessing_attacks(
    spark: SparkSession, root: str, gap: _dt.timedelta = _dt.timedelta(minutes=10), least: int = 5
) -> DataFrame:
    """Bursts of failed logins per source address, and whether a login succeeded."""
    return I.ssh_guessing_attacks(read_table(spark, root, "auth_records"), gap, least)


def message_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Log messages condensed into patterns with the varying words masked."""
    return I.message_patterns(read_table(spark, root, "raw_logs"))


def learn_message_templates(spark: SparkSession, root: str, spread: int = 5) -> DataFrame:
    """Log messages condensed into templates, with the varying words learned from the messages."""
    return templates.learn_message_templates(read_table(spark, root, "raw_logs"), spread)


def outage_precursors(spark: SparkSession, root: str, longest: int = 3, least: float = 0.01) -> DataFrame:
    """Sequences of warnings and errors that are more common on the day before an outage."""
    return precursors.outage_precursors(read_table(spark, root, "service_checks"), read_table(spark, root, "raw_logs"), longest, least)


def outage_log_context(spark: SparkSession, root: str, lead: _dt.timedelta = _dt.timedelta(hours=1)) -> DataFrame:
    """Errors around every service outage."""
    return I.outage_log_context(read_table(spark, root, "service_checks"), read_table(spark, root, "raw_logs"), lead)


def topic_disk_usage(spark: SparkSession, root: str, hours: int = 72, replicas: int = 3) -> DataFrame:
    """Bytes received and held per topic and day."""
    return I.topic_disk_usage(read_table(spark, root, "topic_records"), hours, replicas)


# Reference SQL (DuckDB dialect, tables as views under their names) for the default
# parameters above; tests compare the jobs with it.

AUTH_SESSION_AUDIT_SQL = """
WITH m AS (
  SELECT DISTINCT hostname, pid, event_timestamp,
         regexp_extract(message, 'session (opened|closed) for user ([^ \\t\\r\\n(]+)', 2) AS user_name,
         regexp_extract(message, 'session (opened|closed) for user ([^ \\t\\r\\n(]+)', 1) AS kind
  FROM auth_records WHERE regexp_matches(message, 'session (opened|closed) for user ([^ \\t\\r\\n(]+)')
), n AS (
  SELECT *, kind = 'opened' AND coalesce(lead(kind) OVER (
    PARTITION BY hostname, user_name, pid ORDER BY event_timestamp, kind DESC), 'opened') = 'opened' AS left_open FROM m
)
SELECT hostname, user_name, CAST(count_if(kind = 'opened') AS BIGINT), CAST(count_if(kind = 'closed') AS BIGINT),
       CAST(count_if(left_open) AS BIGINT), min(event_timestamp) FILTER (left_open)
FROM n GROUP BY hostname, user_name
"""

SSH_GUESSING_ATTACKS_SQL = """
WITH f AS (
  SELECT event_timestamp AS ts, hostname,
         regexp_extract(message, '^Failed password for (?:invalid user )?([^ ]+) from ([^ ]+) port [0-9]', 1) AS usr,
         regexp_extract(message, '^Failed password for (?:invalid user )?([^ ]+) from ([^ ]+) port [0-9]', 2) AS addr
  FROM auth_records WHERE program = 'sshd'
    AND regexp_matches(message, '^Failed password for (?:invalid user )?([^ ]+) from ([^ ]+) port [0-9]')
), s AS (
  SELECT event_timestamp AS ts, regexp_extract(message, '^Accepted [^ ]+ for [^ ]+ from ([^ ]+) port [0-9]', 1) AS addr
  FROM auth_records WHERE program = 'sshd'
    AND regexp_matches(message, '^Accepted [^ ]+ for [^ ]+ from ([^ ]+) port [0-9]')
), g AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY addr ORDER BY ts) > INTERVAL 10 MINUTE, true) AS begins FROM f
), a AS (
  SELECT *, count_if(begins) OVER (PARTITION BY addr ORDER BY ts ROWS UNBOUNDED PRECEDING) AS attack FROM g
), t AS (
  SELECT addr, min(ts) AS started_at, max(ts) AS ended_at, CAST(count(*) AS BIGINT) AS failures,
         CAST(count(DISTINCT hostname) AS BIGINT) AS hosts, CAST(count(DISTINCT usr) AS BIGINT) AS users
  FROM a GROUP BY addr, attack HAVING count(*) >= 5
)
SELECT *, EXISTS (SELECT 1 FROM s WHERE s.addr = t.addr AND s.ts >= t.started_at AND s.ts <= t.ended_at + INTERVAL 10 MINUTE)
FROM t
"""

MESSAGE_PATTERNS_SQL = """
WITH p AS (
  SELECT *, array_to_string(list_transform(
    list_filter(regexp_split_to_array(message, '[\\x20\\x09-\\x0D]+'), lambda w: w <> ''),
    lambda w: CASE WHEN regexp_matches(w, '[0-9]') THEN '<*>' ELSE w END), ' ') AS pattern
  FROM raw_logs
)
SELECT log_type, program, coalesce(pattern, ''), CAST(count(*) AS BIGINT), CAST(count(DISTINCT hostname) AS BIGINT),
       min(event_timestamp), max(event_timestamp)
FROM p GROUP BY ALL
"""

OUTAGE_LOG_CONTEXT_SQL = """
WITH o AS (
  SELECT hostname, service, ts, bool_and(coalesce(state = 'active', false)) AS up FROM service_checks GROUP BY ALL
), p AS (
  SELECT *, coalesce(lag(up) OVER (PARTITION BY hostname, service ORDER BY ts), true) AS was_up,
         min(ts) FILTER (up) OVER (PARTITION BY hostname, service ORDER BY ts ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS up_at
  FROM o
), d AS (SELECT hostname, service, ts AS down_from, up_at FROM p WHERE NOT up AND was_up),
e AS (SELECT hostname, program, event_timestamp AS moment FROM raw_logs WHERE severity BETWEEN 0 AND 3),
c AS (
  SELECT d.*, program, count_if(coalesce(moment < down_from, false)) AS n_before, count_if(coalesce(moment >= down_from, false)) AS n_during
  FROM d LEFT JOIN e ON e.hostname = d.hostname AND moment >= down_from - INTERVAL 1 HOUR AND (up_at IS NULL OR moment < up_at)
  GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY hostname, service, down_from
                               ORDER BY program IS NULL, n_before + n_during DESC, program COLLATE "C") AS rn FROM c
)
SELECT hostname, service, down_from, up_at, CAST(sum(n_before) AS BIGINT), CAST(sum(n_during) AS BIGINT), max(program) FILTER (rn = 1)
FROM r GROUP BY hostname, service, down_from, up_at
"""

TOPIC_DISK_USAGE_SQL = """
WITH r AS (
  SELECT topic, timezone('UTC', broker_ts) + INTERVAL 9 HOUR AS moment, coalesce(strlen(value), 0) AS bytes FROM topic_records
), d AS (
  SELECT topic, CAST(moment AS DATE) AS day, CAST(count(*) AS BIGINT) AS records, CAST(sum(bytes) AS BIGINT) AS received FROM r GROUP BY ALL
)
SELECT d.topic, strftime(day, '%Y%m%d'), records, received, CAST(3 * sum(bytes) AS BIGINT)
FROM d JOIN r ON r.topic = d.topic AND moment >= day + INTERVAL 1 DAY - INTERVAL 72 HOUR AND moment < day + INTERVAL 1 DAY
GROUP BY d.topic, day, records, received
"""

OUTAGE_PRECURSORS_SQL = """
WITH o AS (
  SELECT hostname, service, ts, bool_and(coalesce(state = 'active', false)) AS up FROM service_checks GROUP BY ALL
), p AS (SELECT *, coalesce(lag(up) OVER (PARTITION BY hostname, service ORDER BY ts), true) AS was_up FROM o),
e AS (SELECT DISTINCT hostname, CAST(timezone('UTC', ts) + INTERVAL 9 HOUR AS DATE) - 1 AS day FROM p WHERE NOT up AND was_up),
w AS (
  SELECT DISTINCT hostname, CAST(timezone('UTC', event_timestamp) + INTERVAL 9 HOUR AS DATE) AS day, event_timestamp AS moment,
         array_to_string(list_transform(list_filter(regexp_split_to_array(message, '[\\x20\\x09-\\x0D]+'), lambda x: x <> ''),
                                        lambda x: CASE WHEN regexp_matches(x, '[0-9]') THEN '<*>' ELSE x END), ' ') AS pattern
  FROM raw_logs WHERE severity BETWEEN 0 AND 4
), s AS (
  SELECT hostname, day, pattern AS sequence FROM w
  UNION SELECT a.hostname, a.day, a.pattern || chr(10) || b.pattern
  FROM w a JOIN w b ON a.hostname = b.hostname AND a.day = b.day AND a.moment < b.moment
  UNION SELECT a.hostname, a.day, a.pattern || chr(10) || b.pattern || chr(10) || c.pattern
  FROM w a JOIN w b ON a.hostname = b.hostname AND a.day = b.day AND a.moment < b.moment
           JOIN w c ON a.hostname = c.hostname AND a.day = c.day AND b.moment < c.moment
), d AS (SELECT DISTINCT hostname, day, (hostname, day) IN (SELECT (hostname, day) FROM e) AS eve FROM w),
n AS (SELECT count_if(eve) AS eves, count_if(NOT eve) AS others FROM d),
c AS (SELECT sequence, count_if(eve) AS eves, count_if(NOT eve) AS others FROM s JOIN d USING (hostname, day) GROUP BY sequence)
SELECT sequence, CAST(c.eves AS BIGINT), CAST(c.others AS BIGINT), c.eves / n.eves, CASE WHEN n.others = 0 THEN 0 ELSE c.others / n.others END
FROM c, n WHERE c.eves > 0 AND c.eves >= 0.01 * n.eves AND (n.others = 0 OR c.eves * n.others > c.others * n.eves)
"""
