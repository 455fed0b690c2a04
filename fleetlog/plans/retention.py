"""Retention over every store that keeps records: topics, metric scrapes, raw and analytics logs."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlog.config import PARTITIONED_RECORD_SCHEMA, fresh_dir
from fleetlog.functions.timefmt import day_in_zone
from fleetlog.operators import warehouse as W
from fleetlog.plans import defaults as D
from fleetlog.sources.tables import read_table

_TOPICS = (
    StructType().add("topic", "string").add("partition", "integer").add("offset", "long")
    .add("broker_ts", "timestamp").add("value", "string").add("dt", "string")
)
_SCRAPES = (
    StructType().add("scraped_at", "timestamp").add("instance", "string").add("job", "string")
    .add("line", "string").add("dt", "string")
)

#: The stores: the column that tells how old a row is, and the columns with the day last.
STORES = {
    "topic_records": ("broker_ts", _TOPICS),
    "metric_scrapes": ("scraped_at", _SCRAPES),
    "raw_logs": ("event_timestamp", PARTITIONED_RECORD_SCHEMA),
    "analytics_logs": ("event_timestamp", PARTITIONED_RECORD_SCHEMA),
}


def enforce_retention(
    spark: SparkSession, root: str | None, as_of: _dt.datetime = D.AS_OF, hours: Mapping[str, float] | None = None,
    stores: str | None = None,
) -> DataFrame:
    """Expire what is older than its store's retention, and report what went and what stays.

    ``hours`` gives the retention per table, 72 by default.  ``stores`` is the folder of the
    day-partitioned stores, by default a new one.  A new store takes over those rows under ``root``
    that stay, so expired ones are never copied.  In a store that exists, old days are dropped, the
    day that holds the limit is rewritten and all others stay untouched; ``root`` isn't read.

    Returns ``table_name``, ``expired_rows``, ``kept_rows`` and ``oldest_kept`` for each table.
    """
    unknown = set(hours or {}) - set(STORES)
    if unknown:
        raise ValueError(f"no such store: {sorted(unknown)}")
    wh = W.Warehouse(spark, stores or fresh_dir(spark, "stores"), ()).create()
    known = {r["folder"] for r in spark.table(wh.origins_name).collect()}  # one row per store
    report = {}

    def enforce(name: str) -> None:
        time, schema = STORES[name]
        cut = as_of - _dt.timedelta(hours=(hours or {}).get(name, 72))
        table = wh.add_table(name, schema)
        rows = spark.table(table) if name in known else read_table(spark, root, name)
        old = F.coalesce(F.col(time) < F.lit(cut), F.lit(False))
        report[name] = rows.agg(F.count_if(old), F.count_if(~old), F.min(F.when(~old, F.unix_micros(time)))).first()
        if name not in known:
            kept = rows.where(~old)
            kept = kept if "dt" in rows.columns else kept.withColumn("dt", day_in_zone(F.col(time), "UTC"))
            wh.overwrite_days(table, kept.hint("rebalance", "dt"))
        elif report[name][0]:
            wh.expire(table, cut, time)

    W.for_each_table(list(STORES), enforce)
    new = [(name,) for name in STORES if name not in known]
    if new:
        wh.append_rows(wh.origins_name, spark.createDataFrame(new, "folder string"))
    counts = [(name, *report[name]) for name in STORES]
    return spark.createDataFrame(counts, "table_name string, expired_rows long, kept_rows long, oldest long").select(
        "table_name", "expired_rows", "kept_rows", F.timestamp_micros("oldest").alias("oldest_kept")
    )


# Reference SQL (DuckDB dialect) for the default parameters.
ENFORCE_RETENTION_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, CAST(count_if({time} < TIMESTAMPTZ '2026-04-28 00:00:00+00') AS BIGINT) AS expired_rows,
  CAST(count_if({time} >= TIMESTAMPTZ '2026-04-28 00:00:00+00') AS BIGINT) AS kept_rows,
  min({time}) FILTER ({time} >= TIMESTAMPTZ '2026-04-28 00:00:00+00') AS oldest_kept FROM {name}"""
    for name, (time, _) in STORES.items()
)
