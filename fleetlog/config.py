"""Record schema, table layout and argument checks shared by every job."""

from __future__ import annotations

import datetime as _dt
import re
import uuid

from pyspark.sql import SparkSession
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The fifteen record columns, in the order a partition insert binds them.
RECORD_COLUMNS: tuple[str, ...] = (
    "hostname",
    "log_type",
    "priority",
    "version",
    "timestamp",
    "program",
    "pid",
    "msgid",
    "structured_data",
    "message",
    "event_timestamp",
    "event_time",
    "priority_int",
    "facility",
    "severity",
)

RECORD_SCHEMA = StructType(
    [
        StructField("hostname", StringType()),
        StructField("log_type", StringType()),
        StructField("priority", StringType()),
        StructField("version", StringType()),
        StructField("timestamp", StringType()),
        StructField("program", StringType()),
        StructField("pid", StringType()),
        StructField("msgid", StringType()),
        StructField("structured_data", StringType()),
        StructField("message", StringType()),
        StructField("event_timestamp", TimestampType()),
        StructField("event_time", StringType()),
        StructField("priority_int", IntegerType()),
        StructField("facility", IntegerType()),
        StructField("severity", IntegerType()),
    ]
)

# The same record plus its day partition, kept as text.
PARTITIONED_RECORD_SCHEMA = StructType(RECORD_SCHEMA.fields + [StructField("dt", StringType())])

STAGING_SCHEMA = StructType([StructField("log_type", StringType()), StructField("timestamp", StringType())])

VALIDATION_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("stage_count", LongType()),
        StructField("raw_count", LongType()),
        StructField("analysis_count", LongType()),
        StructField("dt", StringType()),
    ]
)

# Log types that the collector reads; only the first four have raw and analytics tables.
LOG_TYPES: tuple[str, ...] = ("syslog", "auth", "kern", "dmesg", "dpkg")
TABLED_LOG_TYPES: tuple[str, ...] = ("syslog", "auth", "kern", "dpkg")

# Log file names (a trailing ".1" marks the rotated copy) and the log type each holds.
FILE_LOG_TYPES: dict[str, str] = {
    "syslog": "syslog",
    "auth.log": "auth",
    "kern.log": "kern",
    "dmesg": "dmesg",
    "dpkg.log": "dpkg",
}

# The hosts write local wall time in the business zone: UTC+9 without daylight saving.
BUSINESS_ZONE = "+09:00"

RAW_PREFIX = "raw_"

_DT_RE = re.compile(r"^[0-9]{8}$")
_NAME_RE = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def topic_for(log_type: str) -> str:
    """Topic that carries one log type."""
    return f"system_{log_type}_log"


def check_dt(dt: str) -> str:
    """Return dt if it is an eight-digit calendar date ``yyyyMMdd``; raise otherwise."""
    if not isinstance(dt, str) or not _DT_RE.match(dt):
        raise ValueError(f"dt must be eight digits yyyyMMdd, got {dt!r}")
    try:
        _dt.datetime.strptime(dt, "%Y%m%d")
    except ValueError as exc:
        raise ValueError(f"dt is not a calendar date: {dt!r}") from exc
    return dt


def dt_as_day(dt: str) -> str:
    """``yyyyMMdd`` to the ``yyyy-MM-dd`` prefix that staging timestamps start with."""
    check_dt(dt)
    return f"{dt[0:4]}-{dt[4:6]}-{dt[6:8]}"


def check_table_name(name: str) -> str:
    """Table names become path segments, so only identifier characters are allowed."""
    if not isinstance(name, str) or not _NAME_RE.match(name):
        raise ValueError(f"not a valid table name: {name!r}")
    return name


def analytics_tables(tables) -> list[str]:
    """Configured analytics tables; names of raw tables are skipped, as the daily job does."""
    out = []
    for t in tables:
        check_table_name(t)
        if t.startswith(RAW_PREFIX):
            continue
        if t not in out:
            out.append(t)
    return out


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``; a job never falls back to a machine-local
    folder, so an unset setting is an error.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
    return d.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/fleetlog/{purpose}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever store the path names."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def make_dir(spark: SparkSession, path: str) -> None:
    """Create a folder, in whatever store the path names, unless it exists."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(where)
