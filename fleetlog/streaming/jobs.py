"""Streaming jobs.  Each takes a streaming DataFrame, a sink folder and a checkpoint folder.

The ``(spark, root)`` runners read a table of the given folder as a file stream, run the
query to the end with ``availableNow`` and return the sink's current content, which
equals the batch job over the same rows.
"""

from __future__ import annotations

import datetime as _dt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from fleetlog.config import fresh_dir
from fleetlog.functions import metrics, services
from fleetlog.functions.text import is_error, is_warning
from fleetlog.functions.timefmt import day_of_timestamp_text
from fleetlog.operators import monitor as M
from fleetlog.plans.defaults import TABLES
from fleetlog.sources.tables import TABLES as KNOWN_TABLES
from fleetlog.streaming import sinks


def read_table_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """A table of the folder as a file stream (the schema is taken from the table itself)."""
    if name not in KNOWN_TABLES:
        raise ValueError(f"unknown table {name!r}")
    path = f"{root}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).getFileStatus(place).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)  # a stream reads folders only


# --- staged rows per log type and day ------------------------------------------------------

STAGING_COUNTS_SCHEMA = "log_type string, dt string, stage_count bigint"


def staging_counts(staging: DataFrame) -> DataFrame:
    """Running count of staged rows per log type and day (null day for odd timestamps)."""
    return staging.groupBy("log_type", day_of_timestamp_text(F.col("timestamp")).alias("dt")).agg(
        F.count(F.lit(1)).alias("stage_count")
    )


def stream_staging_counts(spark: SparkSession, root: str, sink: str | None = None, checkpoint: str | None = None) -> DataFrame:
    sink = sink or fresh_dir(spark, "staging-counts")
    checkpoint = checkpoint or fresh_dir(spark, "checkpoint")
    sinks.run_to_end(sinks.start_keyed(staging_counts(read_table_stream(spark, root, "staging")), sink, checkpoint))
    return sinks.read_current(spark, sink, ["log_type", "dt"], STAGING_COUNTS_SCHEMA)


# --- errors and warnings per program in tumbling windows ------------------------------------

ERROR_MONITOR_SCHEMA = "window_start timestamp, program string, window_end timestamp, error_count bigint, warn_count bigint"


def error_monitor(raw: DataFrame, width: _dt.timedelta = _dt.timedelta(minutes=5)) -> DataFrame:
    """Error and warning counts per program in epoch-aligned tumbling windows.

    There is no watermark: a row counts however late it arrives.  State holds one row per
    window and program, as the result does.
    """
    secs = int(width.total_seconds())
    interesting = raw.where(is_error(F.col("severity")) | is_warning(F.col("severity")))
    return (
        interesting.groupBy(F.window("event_timestamp", f"{secs} seconds").alias("w"), "program")
        .agg(
            F.count_if(is_error(F.col("severity"))).alias("error_count"),
            F.count_if(is_warning(F.col("severity"))).alias("warn_count"),
        )
        .select(F.col("w.start").alias("window_start"), "program", F.col("w.end").alias("window_end"), "error_count", "warn_count")
    )


def stream_error_monitor(spark: SparkSession, root: str, sink: str | None = None, checkpoint: str | None = None) -> DataFrame:
    sink = sink or fresh_dir(spark, "error-monitor")
    checkpoint = checkpoint or fresh_dir(spark, "checkpoint")
    sinks.run_to_end(sinks.start_keyed(error_monitor(read_table_stream(spark, root, "raw_logs")), sink, checkpoint))
    out = sinks.read_current(spark, sink, ["window_start", "program"], ERROR_MONITOR_SCHEMA)
    return out.select("window_start", "window_end", "program", "error_count", "warn_count")


# --- current service gauges -------------------------------------------------------------------

SERVICE_STATUS_SCHEMA = "hostname string, service string, ts timestamp, metric string, value int"


def service_status(checks: DataFrame) -> DataFrame:
    """Latest observation per host and service; ties on ts take the lowest gauge value."""
    v = services.gauge_value(F.col("state"))
    return checks.groupBy("hostname", "service").agg(
        F.max_by(F.struct(F.col("ts"), v.alias("value")), F.struct(F.col("ts"), (-v).alias("neg"))).alias("last")
    ).select(
        "hostname",
        "service",
        F.col("last.ts").alias("ts"),
        services.gauge_name(F.col("service")).alias("metric"),
        F.col("last.value").alias("value"),
    )


def stream_service_status(spark: SparkSession, root: str, sink: str | None = None, checkpoint: str | None = None) -> DataFrame:
    sink = sink or fresh_dir(spark, "service-status")
    checkpoint = checkpoint or fresh_dir(spark, "checkpoint")
    sinks.run_to_end(sinks.start_keyed(service_status(read_table_stream(spark, root, "service_checks")), sink, checkpoint))
    return sinks.read_current(spark, sink, ["hostname", "service"], SERVICE_STATUS_SCHEMA)


# --- host metric rollup -------------------------------------------------------------------------

ROLLUP_SCHEMA = (
    "hostname string, metric string, labels string, bucket_start timestamp, samples bigint, "
    "min_value double, avg_value double, max_value double"
)


def metric_rollup(scrapes: DataFrame, width: _dt.timedelta = _dt.timedelta(hours=1)) -> DataFrame:
    """The host dashboard rollup over a stream of scrape lines; late lines count too."""
    samples = M.load_metric_samples(scrapes).where(metrics.is_finite(F.col("value")))
    return M.host_metric_rollup(samples, width)


def stream_host_metric_rollup(spark: SparkSession, root: str, sink: str | None = None, checkpoint: str | None = None) -> DataFrame:
    sink = sink or fresh_dir(spark, "metric-rollup")
    checkpoint = checkpoint or fresh_dir(spark, "checkpoint")
    sinks.run_to_end(sinks.start_keyed(metric_rollup(read_table_stream(spark, root, "metric_scrapes")), sink, checkpoint))
    return sinks.read_current(spark, sink, ["hostname", "metric", "labels", "bucket_start"], ROLLUP_SCHEMA)


# --- silences per source ------------------------------------------------------------------------

SILENCE_OUT = "hostname string, log_type string, from_us bigint, until_us bigint, gap_seconds double, kind string"
SILENCE_SINK = (
    "hostname string, log_type string, silent_from timestamp, silent_until timestamp, gap_seconds double, kind string"
)
SILENCE_STATE = "run_starts array<bigint>, run_ends array<bigint>"


def _merge_runs(runs: list, gap_us: int) -> list:
    """Sort intervals and merge those separated by at most ``gap_us``."""
    out = []
    for start, end in sorted(runs):
        if out and start - out[-1][1] <= gap_us:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def _silences(gap_s: float):
    """Per-source state function over runs of activity.

    State is the source's runs: intervals of instants (epoch microseconds) whose
    consecutive gaps are at most ``gap``.  Only run boundaries matter for silences, so
    state grows with the number of silences, not of events, however busy the source.  An
    event may split a silence however late it arrives, so every batch that touches a source
    writes its silences anew, with a ``mark`` row; readers take the latest.
    """
    gap_us = int(gap_s * 1_000_000)

    def fn(key, pdfs, state):
        host, log_type = key
        runs = []
        if state.exists:
            starts, ends = state.get
            runs = [[int(a), int(b)] for a, b in zip(starts or [], ends or [])]
        for pdf in pdfs:
            ts = pdf["t_us"].dropna().astype("int64").drop_duplicates()
            runs = _merge_runs(runs + [[int(t), int(t)] for t in ts], gap_us)
        rows = [
            (host, log_type, a[1], b[0], (b[0] - a[1]) / 1_000_000, "silence") for a, b in zip(runs, runs[1:])
        ]
        rows.append((host, log_type, None, None, None, "mark"))
        state.update(([r[0] for r in runs], [r[1] for r in runs]))
        yield pd.DataFrame(rows, columns=["hostname", "log_type", "from_us", "until_us", "gap_seconds", "kind"])

    return fn


def silent_stretches(raw: DataFrame, gap: _dt.timedelta = _dt.timedelta(hours=6)) -> DataFrame:
    """Stretches longer than ``gap`` between consecutive distinct instants of each source."""
    events = raw.select("hostname", "log_type", F.unix_micros("event_timestamp").alias("t_us"))
    out = events.groupBy("hostname", "log_type").applyInPandasWithState(
        _silences(gap.total_seconds()), SILENCE_OUT, SILENCE_STATE, "append", GroupStateTimeout.NoTimeout
    )
    return out.select(
        "hostname",
        "log_type",
        F.timestamp_micros("from_us").alias("silent_from"),
        F.timestamp_micros("until_us").alias("silent_until"),
        "gap_seconds",
        "kind",
    )


def read_silences(spark: SparkSession, sink: str) -> DataFrame:
    """The silences that each source's latest batch wrote."""
    rows = spark.read.schema(f"{SILENCE_SINK}, batch_id bigint").parquet(sink)
    latest = rows.where(F.col("kind") == "mark").groupBy("hostname", "log_type").agg(F.max("batch_id").alias("batch_id"))
    current = rows.where(F.col("kind") == "silence").join(latest, ["hostname", "log_type", "batch_id"], "left_semi")
    return current.select("hostname", "log_type", "silent_from", "silent_until", "gap_seconds")


def stream_silent_sources(spark: SparkSession, root: str, gap: _dt.timedelta = _dt.timedelta(hours=6),
                          sink: str | None = None, checkpoint: str | None = None) -> DataFrame:
    sink = sink or fresh_dir(spark, "silences")
    checkpoint = checkpoint or fresh_dir(spark, "checkpoint")
    q = sinks.start_keyed(silent_stretches(read_table_stream(spark, root, "raw_logs"), gap), sink, checkpoint, "append")
    sinks.run_to_end(q)
    return read_silences(spark, sink)


# --- replayed records without double counting ------------------------------------------------------

REPLAY_COLUMNS = "topic string, partition int, offset bigint, broker_ts timestamp, value string"

# Values share this many parts; the state of a part is one compressed table.
REPLAY_PARTS = 1024
REPLAY_STATE = "firsts binary"
_REPLAY_ORDER = ["t_us", "topic", "partition", "offset"]


def _firsts(records: pd.DataFrame) -> pd.DataFrame:
    """The first record of each value and instant, sorted by ``code``, the value's number, and time."""
    return records.sort_values(["code", *_REPLAY_ORDER]).drop_duplicates(["code", "t_us"])


def _packed(records: pd.DataFrame) -> bytes:
    table = pa.table({"value": pa.array(records["value"], pa.string(), from_pandas=True)} | {c: records[c] for c in _REPLAY_ORDER})
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return out.getvalue().to_pybytes()


def _first_within(horizon_s: float):
    """Per part of the values: keep a record unless a kept one with its value is at most ``horizon`` older.

    Times are epoch microseconds (``t_us``), so neither ordering nor state depends on the
    session time zone.  State is each value's first record of each instant.  A late record may
    change which later ones stay, so every batch with a value writes all its kept records
    anew; readers take the latest.
    """
    step = int(horizon_s * 1_000_000)

    def numbered(records):
        return records.assign(code=pd.factorize(records["value"], use_na_sentinel=False)[0])

    def fn(key, pdfs, state):
        new = pd.concat([_firsts(numbered(pdf)) for pdf in pdfs], ignore_index=True)
        old = pa.ipc.open_stream(state.get[0]).read_pandas() if state.exists else new.iloc[:0]
        firsts = numbered(pd.concat([new, old], ignore_index=True) if len(old) else new)
        touched = firsts["code"].to_numpy()[: len(new)].max() + 1  # values are numbered as they come, new ones first
        firsts = _firsts(firsts)
        state.update((_packed(firsts),))
        code, times = firsts["code"].to_numpy(), firsts["t_us"].to_numpy()
        ends = np.searchsorted(code, np.arange(touched), side="right")
        starts = np.r_[0, ends[:-1]]
        keep = starts.tolist()
        # Jump from kept record to kept record: the next one is the first more than the horizon later.
        several = ends - starts > 1
        for start, end in zip(starts[several].tolist(), ends[several].tolist()):
            at = start
            while (at := start + int(np.searchsorted(times[start:end], times[at] + step, side="right"))) < end:
                keep.append(at)
        yield firsts.iloc[keep][["topic", "partition", "offset", "t_us", "value"]]

    return fn


def replay_dedup(records: DataFrame, horizon: _dt.timedelta = _dt.timedelta(hours=24)) -> DataFrame:
    """Drop a record when a kept record with the same value is at most ``horizon`` older.

    There is no watermark: a record counts however late it arrives.  Most values occur once, so
    many of them share a group, and the work grows with the records, not with calls per value.
    """
    part = F.pmod(F.xxhash64("value"), F.lit(REPLAY_PARTS)).alias("part")
    kept = (
        records.select(part, "value", F.unix_micros("broker_ts").alias("t_us"), "topic", "partition", "offset")
        .groupBy("part")
        .applyInPandasWithState(
            _first_within(horizon.total_seconds()),
            "topic string, partition int, offset bigint, t_us bigint, value string",
            REPLAY_STATE,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    return kept.select("topic", "partition", "offset", F.timestamp_micros("t_us").alias("broker_ts"), "value")


def read_replayed(spark: SparkSession, sink: str) -> DataFrame:
    """The kept records that each value's latest batch wrote."""
    rows = spark.read.schema(f"{REPLAY_COLUMNS}, batch_id bigint").parquet(sink)
    rows = rows.withColumn("key", F.struct("value"))  # nulls are equal inside a struct
    latest = rows.groupBy("key").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(latest, ["key", "batch_id"], "left_semi").select("topic", "partition", "offset", "broker_ts", "value")


def stream_replay_dedup(spark: SparkSession, root: str, sink: str | None = None, checkpoint: str | None = None) -> DataFrame:
    sink = sink or fresh_dir(spark, "replay")
    checkpoint = checkpoint or fresh_dir(spark, "checkpoint")
    stream = read_table_stream(spark, root, "topic_records").select("topic", "partition", "offset", "broker_ts", "value")
    sinks.run_to_end(sinks.start_keyed(replay_dedup(stream), sink, checkpoint, "append"))
    return read_replayed(spark, sink)


# Reference SQL (DuckDB dialect, tables as views under their names) for the final result
# of each stream over a whole table; tests compare the jobs with it.

STREAM_STAGING_COUNTS_SQL = """
SELECT log_type,
       CASE WHEN regexp_full_match(substr("timestamp", 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN replace(substr("timestamp", 1, 10), '-', '') END AS dt,
       CAST(count(*) AS BIGINT) AS stage_count
FROM staging GROUP BY ALL
"""

STREAM_ERROR_MONITOR_SQL = """
WITH w AS (
  SELECT to_timestamp(floor(epoch_us(event_timestamp) / 300000000) * 300) AS window_start, program, severity
  FROM raw_logs WHERE severity BETWEEN 0 AND 4
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, program,
       CAST(count_if(severity <= 3) AS BIGINT) AS error_count, CAST(count_if(severity = 4) AS BIGINT) AS warn_count
FROM w GROUP BY ALL
"""

STREAM_SERVICE_STATUS_SQL = """
WITH v AS (SELECT hostname, service, ts, CASE WHEN state = 'active' THEN 1 ELSE 0 END AS value FROM service_checks),
     last AS (SELECT hostname, service, max(ts) AS ts FROM v GROUP BY hostname, service)
SELECT l.hostname, l.service, l.ts, replace(l.service, '-', '_') || '_up' AS metric, min(v.value) AS value
FROM last l JOIN v ON v.hostname = l.hostname AND v.service = l.service AND v.ts = l.ts
GROUP BY l.hostname, l.service, l.ts
"""

STREAM_SILENT_SOURCES_SQL = """
WITH e AS (SELECT DISTINCT hostname, log_type, event_timestamp FROM raw_logs WHERE event_timestamp IS NOT NULL),
     n AS (SELECT *, lead(event_timestamp) OVER (PARTITION BY hostname, log_type ORDER BY event_timestamp) AS nxt FROM e)
SELECT hostname, log_type, event_timestamp AS silent_from, nxt AS silent_until,
       (epoch_us(nxt) - epoch_us(event_timestamp)) / 1e6 AS gap_seconds
FROM n WHERE nxt IS NOT NULL AND epoch_us(nxt) - epoch_us(event_timestamp) > 21600000000
"""
