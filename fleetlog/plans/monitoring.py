"""Monitoring and analysis jobs over the landed tables, the topics and the status feeds."""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetlog.config import check_dt, fresh_dir
from fleetlog.operators import monitor as M
from fleetlog.operators import ranked_search as Rs
from fleetlog.operators import reports as Rp
from fleetlog.operators import search as S
from fleetlog.plans import defaults as D
from fleetlog.sources.tables import read_table

_log = logging.getLogger(__name__)

# --- search ----------------------------------------------------------------------------------


def search_logs(
    spark: SparkSession,
    root: str,
    terms=("failed", "password"),
    phrase: str | None = "from 10.",
    hostname: str | None = None,
    log_type: str | None = "auth",
    program: str | None = "sshd",
    start: _dt.datetime | None = _dt.datetime(2026, 3, 1, tzinfo=_dt.timezone.utc),
    end: _dt.datetime | None = _dt.datetime(2026, 5, 1, tzinfo=_dt.timezone.utc),
    limit: int = 50,
) -> DataFrame:
    """The newest matching analytics rows: terms, phrase, exact filters and a time range."""
    return S.search_logs(
        read_table(spark, root, "analytics_logs"), terms, phrase, hostname, log_type, program, start, end, limit
    )


def build_search_index(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Token index per day, written partitioned by dt and read back."""
    target = target or fresh_dir(spark, "search-index")
    index = S.build_search_index(read_table(spark, root, "analytics_logs")).hint("rebalance", "dt")
    index.write.partitionBy("dt").parquet(target)
    schema = "token string, doc_count bigint, occurrences bigint, dt string"
    return spark.read.schema(schema).parquet(target).select("token", "dt", "doc_count", "occurrences")


def index_logs(spark: SparkSession, root: str, index: str, dts=None) -> None:
    """Add analytics days to the word index in the folder ``index``, by default all; indexed days are replaced."""
    logs = read_table(spark, root, "analytics_logs")
    Rs.write_index(logs if dts is None else logs.where(F.col("dt").isin([check_dt(d) for d in dts])), index)


def ranked_log_search(
    spark: SparkSession, root: str | None, searches=D.SEARCHES, k: int = 10, index: str | None = None
) -> DataFrame:
    """The best-matching analytics rows for each search text, from a stored word index.

    ``index`` is the index's folder; the first search builds it and later ones only read it,
    without ``root``.  Days that change are indexed anew by ``index_logs``.  With no folder given,
    the index serves this call alone.
    """
    index = index or fresh_dir(spark, "word-index")
    if not Rs.index_exists(spark, index):
        index_logs(spark, root, index)
    return Rs.ranked_search(spark, index, searches, k, fresh_dir(spark, "best-hits"))


# --- dashboards ------------------------------------------------------------------------------


def level_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per level for each day and program."""
    return M.level_counts(read_table(spark, root, "analytics_logs"))


def _stored(rows: DataFrame, name: str, counted: Observation, what: str) -> DataFrame:
    """Write the rows to the shared folder, log what was counted on the way, and read them back."""
    path = fresh_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    _log.info("%s: %d %s", name, counted.get[what], what)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def load_metric_samples(spark: SparkSession, root: str, observation: Observation | None = None) -> DataFrame:
    """Scrape lines as a stored table of samples; the number of rejected lines is logged.

    With an ``observation``, nothing is stored: it gets ``rejected_lines`` once the rows are used.
    """
    counted = observation or Observation()
    parsed = M.parse_scrapes(read_table(spark, root, "metric_scrapes")).observe(
        counted, F.count_if(F.col("status") == "rejected").alias("rejected_lines")
    )
    samples = parsed.where(F.col("status") == "sample").select("ts", "hostname", "job", "metric", "labels", "value")
    return samples if observation else _stored(samples, "metric-samples", counted, "rejected_lines")


def metric_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Scrape lines that are neither samples nor comments, per job and host."""
    return M.metric_rejects(read_table(spark, root, "metric_scrapes"))


def host_metric_rollup(spark: SparkSession, root: str, width: _dt.timedelta = _dt.timedelta(hours=1)) -> DataFrame:
    """min, mean and max per host, metric series and bucket."""
    return M.host_metric_rollup(M.load_metric_samples(read_table(spark, root, "metric_scrapes")), width)


def approx_metric_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p95, p99 of every metric across the fleet."""
    return M.approx_metric_percentiles(M.load_metric_samples(read_table(spark, root, "metric_scrapes")))


# --- services --------------------------------------------------------------------------------


def service_gauges(spark: SparkSession, root: str) -> DataFrame:
    """Status observations as 0/1 gauge samples."""
    return M.service_gauges(read_table(spark, root, "service_checks"))


def latest_service_status(spark: SparkSession, root: str) -> DataFrame:
    """Current gauge per host and service."""
    return M.latest_service_status(read_table(spark, root, "service_checks"))


def service_availability(spark: SparkSession, root: str) -> DataFrame:
    """Daily availability per host and service."""
    return M.service_availability(read_table(spark, root, "service_checks"))


def service_state_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every state change per host and service."""
    return M.service_state_changes(read_table(spark, root, "service_checks"))


def detect_silent_sources(
    spark: SparkSession, root: str, as_of: _dt.datetime = D.AS_OF, gap: _dt.timedelta = _dt.timedelta(hours=6)
) -> DataFrame:
    """Expected sources that went quiet for longer than ``gap``, or never sent."""
    return M.detect_silent_sources(read_table(spark, root, "raw_logs"), read_table(spark, root, "hosts"), as_of, gap)


# --- reports ---------------------------------------------------------------------------------


def frequent_messages(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most repeated messages per log type."""
    return Rp.frequent_messages(read_table(spark, root, "raw_logs"))


def dpkg_package_state(spark: SparkSession, root: str) -> DataFrame:
    """Current package status per host from dpkg status lines."""
    return Rp.dpkg_package_state(read_table(spark, root, "raw_logs"))


def ssh_failed_logins(spark: SparkSession, root: str) -> DataFrame:
    """Failed sshd password logins per day and source address."""
    return Rp.ssh_failed_logins(read_table(spark, root, "raw_logs"))


def lost_rows_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows missing from raw per log type and hour."""
    return Rp.lost_rows_by_hour(read_table(spark, root, "staging"), read_table(spark, root, "raw_logs"))


def reject_report(spark: SparkSession, root: str) -> DataFrame:
    """Invalid envelopes per topic and reason."""
    return Rp.reject_report(read_table(spark, root, "topic_records"))


def late_arrival_report(spark: SparkSession, root: str, threshold_seconds: float = 3600.0) -> DataFrame:
    """Late-collected records per log type and event day."""
    return Rp.late_arrival_report(read_table(spark, root, "topic_records"), threshold_seconds)


def resend_report(spark: SparkSession, root: str) -> DataFrame:
    """Resent records per topic."""
    return Rp.resend_report(read_table(spark, root, "topic_records"))


def topic_offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Missing offset ranges per topic partition."""
    return Rp.topic_offset_gaps(read_table(spark, root, "topic_records"))


def host_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """Rows per host, log type and day."""
    return Rp.host_daily_volume(read_table(spark, root, "raw_logs"))


def top_programs_by_errors(spark: SparkSession, root: str) -> DataFrame:
    """The five programs with the most errors per day."""
    return Rp.top_programs_by_errors(read_table(spark, root, "analytics_logs"))


def host_clock_skew(spark: SparkSession, root: str) -> DataFrame:
    """Header time minus collection time per host."""
    return Rp.host_clock_skew(read_table(spark, root, "topic_records"))


def approx_distinct_sources(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct hosts and programs per log type and day."""
    return Rp.approx_distinct_sources(read_table(spark, root, "raw_logs"))


def upper_filter_count(spark: SparkSession, root: str, observation: Observation | None = None) -> DataFrame:
    """Upper-cased program names longer than five characters, stored; the number kept is logged.

    With an ``observation``, nothing is stored: it gets ``kept`` once the rows are used.
    """
    counted = observation or Observation()
    names = Rp.upper_filter_count(read_table(spark, root, "raw_logs"), "program", 5).observe(counted, F.count("*").alias("kept"))
    return names if observation else _stored(names, "program-names", counted, "kept")


# Reference SQL (DuckDB dialect, tables as views under their names) for the default
# parameters above; tests compare the jobs with it.

LEVEL_COUNTS_SQL = """
SELECT dt, program,
  CAST(count_if(coalesce(severity BETWEEN 0 AND 3, false)) AS BIGINT) AS error_count,
  CAST(count_if(coalesce(severity = 4, false)) AS BIGINT) AS warn_count,
  CAST(count_if(coalesce(severity BETWEEN 5 AND 6, false)) AS BIGINT) AS info_count,
  CAST(count_if(coalesce(severity = 7, false)) AS BIGINT) AS debug_count,
  CAST(count_if(severity IS NULL OR severity < 0 OR severity > 7) AS BIGINT) AS unknown_count,
  CAST(count(*) AS BIGINT) AS total
FROM analytics_logs GROUP BY dt, program
"""

SERVICE_GAUGES_SQL = """
SELECT ts, hostname, replace(service, '-', '_') || '_up' AS metric,
       CASE WHEN state = 'active' THEN 1 ELSE 0 END AS value
FROM service_checks
"""

LATEST_SERVICE_STATUS_SQL = """
WITH v AS (SELECT hostname, service, ts, CASE WHEN state = 'active' THEN 1 ELSE 0 END AS value FROM service_checks),
     last AS (SELECT hostname, service, max(ts) AS ts FROM v GROUP BY hostname, service)
SELECT l.hostname, l.service, l.ts, replace(l.service, '-', '_') || '_up' AS metric, min(v.value) AS value
FROM last l JOIN v ON v.hostname = l.hostname AND v.service = l.service AND v.ts = l.ts
GROUP BY l.hostname, l.service, l.ts
"""

SERVICE_AVAILABILITY_SQL = """
SELECT hostname, service, strftime(timezone('UTC', ts) + INTERVAL 9 HOUR, '%Y%m%d') AS day,
       CAST(count(*) AS BIGINT) AS checks,
       CAST(count_if(coalesce(state = 'active', false)) AS BIGINT) AS active_checks,
       count_if(coalesce(state = 'active', false)) / count(*) AS availability
FROM service_checks GROUP BY ALL
"""

SERVICE_STATE_CHANGES_SQL = """
WITH o AS (
  SELECT hostname, service, ts, state,
         lag(state) OVER w AS from_state, row_number() OVER w AS rn
  FROM service_checks
  WINDOW w AS (PARTITION BY hostname, service ORDER BY ts, state ASC NULLS FIRST)
)
SELECT hostname, service, ts, from_state, state AS to_state FROM o
WHERE rn > 1 AND from_state IS DISTINCT FROM state
"""

FREQUENT_MESSAGES_SQL = """
WITH c AS (SELECT log_type, message, CAST(count(*) AS BIGINT) AS occurrences FROM raw_logs
           WHERE message IS NOT NULL GROUP BY log_type, message),
     r AS (SELECT *, CAST(row_number() OVER (PARTITION BY log_type ORDER BY occurrences DESC, message COLLATE "C") AS INTEGER) AS rank FROM c)
SELECT log_type, rank, message, occurrences FROM r WHERE rank <= 20
"""

HOST_DAILY_VOLUME_SQL = """
SELECT hostname, log_type, dt, CAST(count(*) AS BIGINT) AS rows FROM raw_logs GROUP BY hostname, log_type, dt
"""

TOP_PROGRAMS_BY_ERRORS_SQL = """
WITH c AS (SELECT dt, program, CAST(count(*) AS BIGINT) AS error_count FROM analytics_logs
           WHERE severity BETWEEN 0 AND 3 AND program IS NOT NULL GROUP BY dt, program),
     r AS (SELECT *, CAST(row_number() OVER (PARTITION BY dt ORDER BY error_count DESC, program COLLATE "C") AS INTEGER) AS rank FROM c)
SELECT dt, rank, program, error_count FROM r WHERE rank <= 5
"""

SSH_FAILED_LOGINS_SQL = """
WITH m AS (
  SELECT dt,
    regexp_extract(message, '^Failed password for (invalid user )?([^ ]+) from ([^ ]+) port [0-9]+', 3) AS source_address,
    regexp_extract(message, '^Failed password for (invalid user )?([^ ]+) from ([^ ]+) port [0-9]+', 2) AS usr,
    regexp_extract(message, '^Failed password for (invalid user )?([^ ]+) from ([^ ]+) port [0-9]+', 1) <> '' AS invalid
  FROM raw_logs
  WHERE log_type = 'auth' AND program = 'sshd'
    AND regexp_matches(message, '^Failed password for (invalid user )?([^ ]+) from ([^ ]+) port [0-9]+')
)
SELECT dt, source_address, CAST(count(*) AS BIGINT) AS failures, CAST(count(DISTINCT usr) AS BIGINT) AS distinct_users,
       CAST(count_if(invalid) AS BIGINT) AS invalid_user_failures
FROM m GROUP BY dt, source_address
"""

LOST_ROWS_BY_HOUR_SQL = """
WITH l AS (
  SELECT log_type, substr("timestamp", 1, 13) AS hour, 0 AS layer FROM staging
  WHERE log_type IN ('syslog', 'auth', 'kern', 'dpkg') AND length("timestamp") >= 13
  UNION ALL
  SELECT log_type, substr("timestamp", 1, 13), 1 FROM raw_logs
  WHERE log_type IN ('syslog', 'auth', 'kern', 'dpkg') AND length("timestamp") >= 13
), c AS (
  SELECT log_type, hour, CAST(count_if(layer = 0) AS BIGINT) AS stage_count, CAST(count_if(layer = 1) AS BIGINT) AS raw_count
  FROM l GROUP BY log_type, hour
)
SELECT log_type, hour, stage_count, raw_count, stage_count - raw_count AS missing FROM c WHERE stage_count <> raw_count
"""

RESEND_REPORT_SQL = """
SELECT topic, CAST(count(*) AS BIGINT) AS records,
       CAST(count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values,
       CAST(count(*) - count(DISTINCT value) - max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS resent
FROM topic_records GROUP BY topic
"""

TOPIC_OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records),
     n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM o)
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM n WHERE nxt - "offset" > 1
"""


UPPER_FILTER_COUNT_SQL = """
SELECT upper(program) AS value FROM raw_logs WHERE program IS NOT NULL AND length(upper(program)) > 5
"""

DPKG_PACKAGE_STATE_SQL = """
WITH s AS (
  SELECT hostname,
    regexp_extract(message, '^status ([^ ]+) ([^ ]*):([^ :]*) ([^ ]+)$', 2) AS package,
    regexp_extract(message, '^status ([^ ]+) ([^ ]*):([^ :]*) ([^ ]+)$', 3) AS arch,
    regexp_extract(message, '^status ([^ ]+) ([^ ]*):([^ :]*) ([^ ]+)$', 1) AS state,
    regexp_extract(message, '^status ([^ ]+) ([^ ]*):([^ :]*) ([^ ]+)$', 4) AS version,
    event_timestamp
  FROM raw_logs WHERE log_type = 'dpkg' AND regexp_full_match(message, 'status ([^ ]+) ([^ ]*):([^ :]*) ([^ ]+)')
), r AS (
  SELECT *, row_number() OVER (PARTITION BY hostname, package, arch
                               ORDER BY event_timestamp DESC, state COLLATE "C" DESC, version COLLATE "C" DESC) AS rn FROM s
)
SELECT hostname, package, arch, state, version, event_timestamp FROM r WHERE rn = 1
"""


REJECT_REPORT_SQL = """
WITH p AS (
  SELECT topic, value, strpos(value, ' ') AS p1, strpos(substr(value, strpos(value, ' ') + 1), ' ') AS p2
  FROM topic_records
), r AS (
  SELECT topic, CASE
    WHEN value IS NULL OR p1 = 0 OR p2 = 0 THEN 'no_envelope'
    WHEN NOT regexp_full_match(substr(value, 1, p1 - 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}Z')
         OR try_strptime(substr(value, 1, p1 - 1), '%Y-%m-%dT%H:%M:%S.%gZ') IS NULL THEN 'bad_time'
    WHEN p2 = 1 THEN 'no_host' END AS reject_reason
  FROM p
)
SELECT topic, reject_reason, CAST(count(*) AS BIGINT) AS records FROM r WHERE reject_reason IS NOT NULL GROUP BY ALL
"""

_HEADER_TIMES = """
WITH p AS (
  SELECT topic, value, strpos(value, ' ') AS p1, strpos(substr(value, strpos(value, ' ') + 1), ' ') AS p2
  FROM topic_records
  WHERE topic IN ('system_syslog_log', 'system_auth_log', 'system_kern_log', 'system_dmesg_log', 'system_dpkg_log')
), e AS (
  SELECT topic, substr(value, 1, p1 - 1) AS time_text, substr(substr(value, p1 + 1), 1, p2 - 1) AS host,
         substr(substr(value, p1 + 1), p2 + 1) AS line
  FROM p WHERE p1 > 0 AND p2 > 1
), ok AS (
  SELECT topic, host, line, timezone('UTC', try_strptime(time_text, '%Y-%m-%dT%H:%M:%S.%gZ')) AS collected_at,
         split_part(line, ' ', 2) AS ts_text
  FROM e
  WHERE regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}Z')
    AND try_strptime(time_text, '%Y-%m-%dT%H:%M:%S.%gZ') IS NOT NULL
    AND starts_with(line, '<')
), h AS (
  SELECT topic, host, collected_at, TRY_CAST(ts_text AS TIMESTAMPTZ) AS event_at
  FROM ok
  WHERE regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})')
)
"""

LATE_ARRIVAL_REPORT_SQL = _HEADER_TIMES + """
SELECT regexp_extract(topic, '^system_(.+)_log$', 1) AS log_type,
       strftime(timezone('UTC', event_at) + INTERVAL 9 HOUR, '%Y%m%d') AS event_day,
       CAST(count(*) AS BIGINT) AS records,
       CAST(count_if(epoch_us(collected_at) - epoch_us(event_at) > 3600000000) AS BIGINT) AS late_records,
       max((epoch_us(collected_at) - epoch_us(event_at)) / 1e6) AS max_lateness_seconds
FROM h WHERE event_at IS NOT NULL GROUP BY ALL
"""

HOST_CLOCK_SKEW_SQL = _HEADER_TIMES + """
SELECT host AS hostname, CAST(count(*) AS BIGINT) AS records,
       min((epoch_us(event_at) - epoch_us(collected_at)) / 1e6) AS min_skew_seconds,
       max((epoch_us(event_at) - epoch_us(collected_at)) / 1e6) AS max_skew_seconds,
       CAST(count_if(epoch_us(event_at) > epoch_us(collected_at)) AS BIGINT) AS ahead_records
FROM h WHERE event_at IS NOT NULL GROUP BY ALL
"""

SEARCH_LOGS_SQL = """
SELECT event_timestamp, hostname, log_type, program, message FROM analytics_logs
WHERE list_contains(regexp_extract_all(lower(message), '[\\p{L}\\p{Nd}]+'), 'failed')
  AND list_contains(regexp_extract_all(lower(message), '[\\p{L}\\p{Nd}]+'), 'password')
  AND contains(lower(message), 'from 10.')
  AND log_type = 'auth' AND program = 'sshd'
  AND event_timestamp >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND event_timestamp < TIMESTAMPTZ '2026-05-01 00:00:00+00'
ORDER BY event_timestamp DESC, hostname ASC NULLS FIRST, message ASC NULLS FIRST, log_type ASC NULLS FIRST,
         program ASC NULLS FIRST
LIMIT 50
"""

BUILD_SEARCH_INDEX_SQL = """
WITH t AS (
  SELECT dt, unnest(regexp_extract_all(lower(message), '[\\p{L}\\p{Nd}]+')) AS token, row_number() OVER () AS rid
  FROM (SELECT dt, message FROM analytics_logs WHERE message IS NOT NULL)
)
SELECT token, dt, CAST(count(DISTINCT rid) AS BIGINT) AS doc_count, CAST(count(*) AS BIGINT) AS occurrences
FROM t GROUP BY token, dt
"""

DETECT_SILENT_SOURCES_SQL = """
WITH expected AS (
  SELECT DISTINCT hostname, unnest(log_types) AS log_type FROM hosts
  WHERE enrolled_at <= TIMESTAMPTZ '2026-05-01 00:00:00+00'
    AND (retired_at IS NULL OR retired_at > TIMESTAMPTZ '2026-05-01 00:00:00+00')
), src AS (SELECT * FROM expected WHERE log_type IN ('syslog', 'auth', 'kern', 'dpkg')),
e AS (
  SELECT DISTINCT r.hostname, r.log_type, r.event_timestamp FROM raw_logs r JOIN src USING (hostname, log_type)
  WHERE r.event_timestamp <= TIMESTAMPTZ '2026-05-01 00:00:00+00'
), n AS (
  SELECT *, coalesce(lead(event_timestamp) OVER (PARTITION BY hostname, log_type ORDER BY event_timestamp),
                     TIMESTAMPTZ '2026-05-01 00:00:00+00') AS nxt FROM e
)
SELECT hostname, log_type, event_timestamp AS silent_from, nxt AS silent_until,
       (epoch_us(nxt) - epoch_us(event_timestamp)) / 1e6 AS gap_seconds
FROM n WHERE epoch_us(nxt) - epoch_us(event_timestamp) > 21600000000
UNION ALL
SELECT hostname, log_type, NULL, TIMESTAMPTZ '2026-05-01 00:00:00+00', NULL FROM src
WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.hostname = src.hostname AND e.log_type = src.log_type)
"""


def host_volume_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a host's row count for a log type floods or drops against its own recent median."""
    return Rp.host_volume_anomalies(read_table(spark, root, "raw_logs"))

RANKED_LOG_SEARCH_SQL = r"""
WITH records AS (
  SELECT event_timestamp, hostname, log_type, program, message, row_number() OVER () AS number,
         regexp_extract_all(lower(message), '[\p{L}\p{Nd}]+') AS words
  FROM analytics_logs WHERE regexp_matches(lower(message), '[\p{L}\p{Nd}]')
), totals AS (SELECT count(*) AS size, avg(len(words)) AS mean FROM records),
asked AS (
  SELECT DISTINCT search, unnest(regexp_extract_all(lower(search), '[\p{L}\p{Nd}]+')) AS token
  FROM (VALUES ('failed password for root'), ('disk error'), ('Out of memory: killed process'), ('session opened')) s(search)
), postings AS (
  SELECT number, token, count(*) AS uses FROM (SELECT number, unnest(words) AS token FROM records)
  WHERE token IN (SELECT token FROM asked) GROUP BY ALL
), weights AS (
  SELECT token, ln(1 + ((SELECT size FROM totals) - count(*) + 0.5) / (count(*) + 0.5)) AS rarity FROM postings GROUP BY token
), scores AS (
  SELECT search, number, round(sum(rarity * 2.2 * uses / (uses + 1.2 * (0.25 + 0.75 * len(words) / mean))), 6) AS score
  FROM asked JOIN postings USING (token) JOIN weights USING (token) JOIN records USING (number), totals GROUP BY ALL
)
SELECT search, CAST(row_number() OVER (PARTITION BY search ORDER BY score DESC, event_timestamp DESC, hostname NULLS FIRST,
         message NULLS FIRST, log_type NULLS FIRST, program NULLS FIRST) AS INTEGER) AS rank,
       score, event_timestamp, hostname, log_type, program, message
FROM scores JOIN records USING (number) QUALIFY rank <= 10
"""
