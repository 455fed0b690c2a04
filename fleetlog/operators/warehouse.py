"""The raw and analytics layers as partitioned catalog tables, and their maintenance.

``raw_<type>`` tables hold JSON lines and ``<type>`` tables Parquet, both partitioned by
``dt`` (text ``yyyyMMdd``), registered in a database of the session catalog whose
location is the warehouse root.  Promotion is a static-partition ``INSERT OVERWRITE``:
it replaces exactly one day, empties the day when raw has no rows, and a rerun changes
nothing.  Spark plans it as a scan of one pruned partition and a write; no shuffle.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fleetlog.config import (
    PARTITIONED_RECORD_SCHEMA,
    RAW_PREFIX,
    RECORD_COLUMNS,
    RECORD_SCHEMA,
    STAGING_SCHEMA,
    TABLED_LOG_TYPES,
    VALIDATION_SCHEMA,
    analytics_tables,
    check_dt,
    check_table_name,
    path_exists,
)

# Microseconds and the offset survive a JSON round trip with this pattern.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _column_list(columns: Sequence[str] = RECORD_COLUMNS) -> str:
    # Backquotes keep reserved words such as `timestamp` intact.
    return ", ".join(f"`{c}`" for c in columns)


class Warehouse:
    """Raw, analytics, staging and validation tables under one root, in one catalog database.

    The tables outlive the session: a later ``create`` on the same root finds them again, also
    where the session's catalog forgets them.  ``columns`` names the record columns of each
    analytics table, by default all fifteen.  ``landed`` gives the raw and the staging rows if they
    are kept elsewhere: they are read there, and the warehouse's own such tables stay unused.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tables: Iterable[str] = TABLED_LOG_TYPES,
        columns: Mapping[str, Sequence[str]] | None = None,
        landed: tuple[DataFrame, DataFrame] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = analytics_tables(tables)
        self.db = "fleetlog_" + hashlib.sha1(self.root.encode()).hexdigest()[:16]
        self.columns = {t: tuple((columns or {}).get(t, RECORD_COLUMNS)) for t in self.tables}
        self.landed = landed
        for t, names in self.columns.items():
            if len(set(names)) < len(names) or not set(names) <= set(RECORD_COLUMNS):
                raise ValueError(f"unknown or repeated columns for {t}: {names}")

    # --- names and paths ---------------------------------------------------------------

    def raw_name(self, log_type: str) -> str:
        return f"{self.db}.{RAW_PREFIX}{check_table_name(log_type)}"

    def analytics_name(self, log_type: str) -> str:
        return f"{self.db}.{check_table_name(log_type)}"

    @property
    def results_name(self) -> str:
        return f"{self.db}.validation_counts"

    @property
    def staging_name(self) -> str:
        return f"{self.db}.staging"

    @property
    def origins_name(self) -> str:
        """Lists the folders whose analytics rows and results the warehouse has taken over."""
        return f"{self.db}.origins"

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    # --- creation ------------------------------------------------------------------------

    def table_path(self, name: str) -> str:
        """Folder of a table: the database's location plus the table name."""
        return self.path(name.split(".", 1)[1])

    def create(self) -> Warehouse:
        """Register the database and every table, with the partitions that already have a folder."""
        s = self.spark
        s.sql(f"CREATE DATABASE IF NOT EXISTS {self.db} LOCATION '{self.root}'")
        day = PARTITIONED_RECORD_SCHEMA.fields[-1:]
        json = f"json OPTIONS (timestampFormat \"{JSON_TIMESTAMP_FORMAT}\", mode 'FAILFAST')"
        for t in self.tables:
            self._register(self.raw_name(t), PARTITIONED_RECORD_SCHEMA.fields, json)
            self._register(self.analytics_name(t), [RECORD_SCHEMA[c] for c in self.columns[t]] + day)
        self._register(self.results_name, VALIDATION_SCHEMA.fields)
        self._register(self.staging_name, STAGING_SCHEMA.fields)
        self._register(self.origins_name, [StructField("folder", StringType())])
        return self

    def add_table(self, name: str, schema: StructType) -> str:
        """Register a further day-partitioned table, whose last column is ``dt``; returns its full name."""
        self._register(f"{self.db}.{check_table_name(name)}", schema.fields)
        return f"{self.db}.{name}"

    def _register(self, name: str, fields: Sequence[StructField], kind: str = "parquet") -> None:
        if self.spark.catalog.tableExists(name):
            return
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
        days = "PARTITIONED BY (dt)" if fields[-1].name == "dt" else ""
        self.spark.sql(f"CREATE TABLE {name} ({columns}) USING {kind} {days} LOCATION '{self.table_path(name)}'")
        if days and path_exists(self.spark, self.table_path(name)):
            self.repair(name)

    # --- reading -------------------------------------------------------------------------

    def raw(self, log_type: str) -> DataFrame:
        if self.landed is not None:
            return self.landed[0].where(F.col("log_type") == log_type).select(*RECORD_COLUMNS, "dt")
        return self.spark.table(self.raw_name(log_type))

    def analytics(self, log_type: str) -> DataFrame:
        return self.spark.table(self.analytics_name(log_type))

    def all_raw(self) -> DataFrame:
        return _union([self.raw(t) for t in self.tables])

    def all_analytics(self) -> DataFrame:
        """The rows of every analytics table; columns that a table lacks are null."""
        return _union([self.analytics(t).withColumn("log_type", F.lit(t)) for t in self.tables])

    def results(self) -> DataFrame:
        return self.spark.table(self.results_name)

    def staging(self) -> DataFrame:
        return self.spark.table(self.staging_name) if self.landed is None else self.landed[1]

    # --- partitions ------------------------------------------------------------------------

    def repair(self, table: str) -> None:
        """Register partition folders that another writer created (MSCK REPAIR TABLE)."""
        self.spark.sql(f"MSCK REPAIR TABLE {table}")

    def repair_all(self) -> None:
        for t in self.tables:
            self.repair(self.raw_name(t))
            self.repair(self.analytics_name(t))

    def add_partitions(self, table: str, dts: Iterable[str]) -> None:
        """Register empty partitions for the days that lack one; existing ones are untouched."""
        specs = " ".join(f"PARTITION (dt = '{check_dt(d)}')" for d in dict.fromkeys(dts))
        if specs:
            self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {specs}")

    def partitions(self, table: str, label: str) -> DataFrame:
        """``table_name, dt`` for every registered partition of one table."""
        shown = self.spark.sql(f"SHOW PARTITIONS {table}")
        return shown.select(F.lit(label).alias("table_name"), F.regexp_extract("partition", r"^dt=(.*)$", 1).alias("dt"))

    def list_partitions(self) -> DataFrame:
        """Registered partitions of every raw and analytics table."""
        parts = []
        for t in self.tables:
            parts.append(self.partitions(self.raw_name(t), RAW_PREFIX + t))
            parts.append(self.partitions(self.analytics_name(t), t))
        return _union(parts)

    # --- writing ---------------------------------------------------------------------------

    def land_raw(self, records: DataFrame) -> None:
        """Append parsed records to their ``raw_<type>`` tables; other log types are not written.

        Each type is one write of day-partitioned JSON lines, the types in parallel; the
        partition folders are then registered.
        """

        def land(t: str) -> None:
            # REBALANCE lets adaptive execution size the files of each day: a busy day is
            # split over several writers, quiet days are packed together.
            part = records.where(F.col("log_type") == t).select(*RECORD_COLUMNS, "dt").hint("rebalance", "dt")
            part.write.mode("append").partitionBy("dt").option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(
                self.table_path(self.raw_name(t))
            )
            self.repair(self.raw_name(t))

        for_each_table(self.tables, land)

    def load_analytics(self, rows: DataFrame) -> None:
        """Take over existing columnar rows; the days that they cover are replaced, so a rerun is harmless."""

        def load(t: str) -> None:
            self.overwrite_days(self.analytics_name(t), rows.where(F.col("log_type") == t).hint("rebalance", "dt"))

        for_each_table(self.tables, load)

    def take_over(self, folder: str, analytics: DataFrame | None, results: DataFrame) -> None:
        """Fill a new warehouse with earlier analytics rows and results, once; later calls do nothing."""
        if self.spark.table(self.origins_name).isEmpty():
            if analytics is not None:
                self.load_analytics(analytics)
            self.overwrite_days(self.results_name, results)
            self.append_rows(self.origins_name, self.spark.createDataFrame([(folder,)], "folder string"))

    def promote_partition(self, log_type: str, dt: str) -> None:
        """Replace one day of ``<type>`` with that day of ``raw_<type>``; idempotent.

        The static partition spec makes an empty raw day empty the analytics day too;
        rows are copied as they are, with no filter and no deduplication.
        """
        if log_type.startswith(RAW_PREFIX):
            raise ValueError(f"cannot promote a raw table: {log_type}")
        check_dt(dt)
        self.overwrite_partition(self.analytics_name(log_type), dt, self.raw(log_type).where(F.col("dt") == dt))

    def promote_days(self, log_type: str, dts: Sequence[str]) -> None:
        """Promote or backfill several days of one table.

        Days with raw rows are replaced in one dynamic-partition overwrite; days without
        raw rows are emptied with a static overwrite each.
        """
        days = [check_dt(d) for d in dict.fromkeys(dts)]
        if not days:
            return
        raw = self.raw(log_type).where(F.col("dt").isin(days))
        present = {r["dt"] for r in raw.select("dt").distinct().collect()}  # at most len(days) rows
        if present:
            self.overwrite_days(self.analytics_name(log_type), raw.where(F.col("dt").isin(sorted(present))))
        for d in days:
            if d not in present:
                self.promote_partition(log_type, d)

    def overwrite_days(self, table: str, rows: DataFrame) -> None:
        """Replace exactly the days present in ``rows`` of a columnar table.

        The overwrite mode belongs to this write alone, so writes from other threads and the
        session's own setting never meet it.
        """
        cols = self.spark.table(table).columns
        writer = rows.select(*cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("dt").parquet(self.table_path(table))
        self.repair(table)
        self.spark.catalog.refreshTable(table)

    def append_rows(self, table: str, rows: DataFrame) -> None:
        cols = self.spark.table(table).columns
        rows.select(*cols).write.insertInto(table, overwrite=False)

    def overwrite_partition(self, table: str, dt: str, rows: DataFrame) -> None:
        """Replace one day of ``table`` with ``rows`` (static partition overwrite).

        Spark clears the day's files before writing, so an empty ``rows`` empties the day.
        ``rows`` must not read ``table`` itself.
        """
        check_dt(dt)
        view = f"_fleetlog_rows_{abs(hash((table, dt))) % 10**12}"
        cols = [c for c in self.spark.table(table).columns if c != "dt"]
        rows.select(*cols).createOrReplaceTempView(view)
        try:
            self.spark.sql(
                f"INSERT OVERWRITE TABLE {table} PARTITION (dt = '{dt}') SELECT {_column_list(cols)} FROM {view}"
            )
        finally:
            self.spark.catalog.dropTempView(view)

    def expire(self, table: str, cut: _dt.datetime, time: str = "event_timestamp") -> None:
        """Remove the rows of a day-partitioned table whose ``time`` is before ``cut``.

        Days that are wholly older are dropped, days that also hold later rows are rewritten, and
        all others stay untouched.  Deciding takes one row per day, never the rows themselves.
        """
        old = F.coalesce(F.col(time) < F.lit(cut), F.lit(False))
        days = self.spark.table(table).groupBy("dt").agg(F.count_if(old).alias("old"), F.count_if(~old).alias("kept"))
        found = days.where("old > 0").collect()
        shared = [r["dt"] for r in found if r["kept"]]
        if shared:
            staged = self.path("_staging", uuid.uuid4().hex)
            self.spark.table(table).where(F.col("dt").isin(shared) & ~old).write.parquet(staged)
        for r in found:
            kept = self.spark.read.parquet(staged) if r["kept"] else self.spark.createDataFrame([], self.spark.table(table).schema)
            self.overwrite_partition(table, r["dt"], kept.where(F.col("dt") == r["dt"]))
            if not r["kept"]:  # now without rows
                self.spark.sql(f"ALTER TABLE {table} DROP PARTITION (dt = '{r['dt']}')")


def for_each_table(tables: Sequence[str], work: Callable[[str], None], max_parallel: int = 4) -> None:
    """Run one independent Spark job per table from driver threads, so small jobs overlap.

    Spark schedules jobs submitted from several threads side by side; the first failure
    is re-raised after the others finish.
    """
    if len(tables) <= 1:
        for t in tables:
            work(t)
        return
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(tables))) as pool:
        for f in [pool.submit(work, t) for t in tables]:
            f.result()


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def seven_days(anchor: _dt.date, before: int = 3, after: int = 3) -> list[str]:
    """The calendar days from ``anchor - before`` to ``anchor + after`` as ``yyyyMMdd``."""
    return [(anchor + _dt.timedelta(days=i)).strftime("%Y%m%d") for i in range(-before, after + 1)]


def scan_partition(table: DataFrame, log_type: str, dt: str) -> DataFrame:
    """One day of one log type; the ``dt`` and ``log_type`` filters reach the scan."""
    check_dt(dt)
    return table.where((F.col("log_type") == log_type) & (F.col("dt") == dt)).select(*RECORD_COLUMNS, "dt")


def project_schema(records: DataFrame, columns: Sequence = RECORD_COLUMNS) -> DataFrame:
    """The configured record columns (names or Column expressions) in order, without ``dt``."""
    return records.select(*columns)


def unify_logs(raw: DataFrame, analytics: DataFrame) -> DataFrame:
    """Every analytics row, plus raw rows of (log_type, dt) pairs not yet promoted.

    The promoted pairs are one row per type and day, so they are broadcast into the
    anti join and the raw side is filtered where it is scanned.
    """
    promoted = analytics.select("log_type", "dt").distinct()
    pending = raw.join(F.broadcast(promoted), ["log_type", "dt"], "left_anti")
    cols = list(RECORD_COLUMNS) + ["dt"]
    return analytics.select(*cols).unionByName(pending.select(*cols))


def distinct_partitions(raw: DataFrame, analytics: DataFrame) -> DataFrame:
    """``table_name, dt`` for every day each per-type table holds rows of."""
    r = raw.select(F.concat(F.lit(RAW_PREFIX), F.col("log_type")).alias("table_name"), "dt")
    a = analytics.select(F.col("log_type").alias("table_name"), "dt")
    return r.unionByName(a).where(F.col("table_name").isNotNull() & F.col("dt").isNotNull()).distinct()


__all__ = [
    "Warehouse",
    "seven_days",
    "scan_partition",
    "project_schema",
    "unify_logs",
    "distinct_partitions",
    "RECORD_SCHEMA",
]
