"""Row-count reconciliation of the staging, raw and analytics layers, and the daily gate.

Each layer is scanned once: the three layers are projected to ``(table_name, dt, layer)``,
unioned, and counted in one aggregation, so Spark does a partial count per task and one
small shuffle of partial counts.  Requested keys are a literal grid of bounded size
(tables x days of the request) that is broadcast into a left join, which zero-fills keys
without rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.config import RECORD_COLUMNS, TABLED_LOG_TYPES, VALIDATION_SCHEMA, check_dt, check_table_name, dt_as_day
from fleetlog.functions.timefmt import day_of_timestamp_text

COUNT_COLUMNS = ("stage_count", "raw_count", "analysis_count")


class ValidationFailed(RuntimeError):
    """The daily gate failed; ``tables`` names what failed."""

    def __init__(self, message: str, tables: Sequence[str]):
        super().__init__(message)
        self.tables = list(tables)


def _check_request(tables: Iterable[str], dts: Iterable[str]) -> tuple[list[str], list[str]]:
    ts = [check_table_name(t) for t in tables]
    ds = [check_dt(d) for d in dts]
    return list(dict.fromkeys(ts)), list(dict.fromkeys(ds))


def _staging_day_filter(days: Sequence[str]) -> Column:
    """OR of ``startswith`` tests: Spark pushes these to the Parquet reader, unlike substr."""
    cond = None
    for d in days:
        c = F.col("timestamp").startswith(dt_as_day(d))
        cond = c if cond is None else (cond | c)
    return cond


def filter_staging_day(staging: DataFrame, log_type: str, dt: str) -> DataFrame:
    """Staging rows of one log type (exact) whose timestamp text starts with the day.

    No time zone is converted: ``2026-04-21T03:00:00+09:00`` belongs to 20260421.
    """
    return staging.where((F.col("log_type") == F.lit(log_type)) & F.col("timestamp").startswith(dt_as_day(dt)))


def _layer_counts(staging: DataFrame, raw: DataFrame, analytics: DataFrame, tables, dts) -> DataFrame:
    """Counts per (table_name, dt) over the three layers, restricted to the request."""
    days = list(dts)
    s = staging.where(F.col("log_type").isin(tables) & _staging_day_filter(days)).select(
        F.col("log_type").alias("table_name"),
        F.regexp_replace(F.substring("timestamp", 1, 10), "-", "").alias("dt"),
        F.lit(0).alias("layer"),
    )
    r = raw.where(F.col("log_type").isin(tables) & F.col("dt").isin(days)).select(
        F.col("log_type").alias("table_name"), "dt", F.lit(1).alias("layer")
    )
    a = analytics.where(F.col("log_type").isin(tables) & F.col("dt").isin(days)).select(
        F.col("log_type").alias("table_name"), "dt", F.lit(2).alias("layer")
    )
    return _count_layers(s.unionByName(r).unionByName(a))


def _count_layers(tagged: DataFrame) -> DataFrame:
    return tagged.groupBy("table_name", "dt").agg(
        F.count_if(F.col("layer") == 0).alias("stage_count"),
        F.count_if(F.col("layer") == 1).alias("raw_count"),
        F.count_if(F.col("layer") == 2).alias("analysis_count"),
    )


def requested_keys(spark: SparkSession, tables: Sequence[str], dts: Sequence[str]) -> DataFrame:
    """The literal grid of requested (table_name, dt) keys; its size is the request's."""
    rows = [(t, d) for t in tables for d in dts]
    return spark.createDataFrame(rows, "table_name string, dt string")


def reconcile_counts(
    staging: DataFrame, raw: DataFrame, analytics: DataFrame, tables: Iterable[str], dts: Iterable[str]
) -> DataFrame:
    """One row of the three layer counts per requested table and day, zeros included."""
    tables, dts = _check_request(tables, dts)
    counts = _layer_counts(staging, raw, analytics, tables, dts)
    keys = F.broadcast(requested_keys(staging.sparkSession, tables, dts))
    return keys.join(counts, ["table_name", "dt"], "left").select(
        "table_name", "dt", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in COUNT_COLUMNS]
    )


def reconcile_all_days(
    staging: DataFrame, raw: DataFrame, analytics: DataFrame, tables: Iterable[str] = TABLED_LOG_TYPES
) -> DataFrame:
    """Counts and a match flag for every tabled log type and every day any layer holds.

    A staging row's day is its timestamp's first ten characters without dashes, when they
    have the form ``dddd-dd-dd``.
    """
    tables = [check_table_name(t) for t in tables]
    s = staging.where(F.col("log_type").isin(tables)).select(
        F.col("log_type").alias("table_name"), day_of_timestamp_text(F.col("timestamp")).alias("dt"), F.lit(0).alias("layer")
    ).where(F.col("dt").isNotNull())
    r = raw.where(F.col("log_type").isin(tables)).select(F.col("log_type").alias("table_name"), "dt", F.lit(1).alias("layer"))
    a = analytics.where(F.col("log_type").isin(tables)).select(
        F.col("log_type").alias("table_name"), "dt", F.lit(2).alias("layer")
    )
    counts = _count_layers(s.unionByName(r).unionByName(a))
    return counts.select(
        "table_name",
        "dt",
        *[F.col(c).cast("long").alias(c) for c in COUNT_COLUMNS],
        ((F.col("stage_count") == F.col("raw_count")) & (F.col("raw_count") == F.col("analysis_count"))).alias("matched"),
    )


def find_stale_days(raw: DataFrame, analytics: DataFrame, columns: Mapping[str, Sequence[str]]) -> DataFrame:
    """``table_name, dt, old_count`` of days whose raw rows aren't what the analytics layer holds.

    ``columns`` names the columns to compare for each log type.  A day's fingerprint is the sum
    of two 64-bit hashes over its rows, so the order of rows doesn't matter but repeats do.  Raw rows
    count for it and analytics rows against it; partial sums meet in one small shuffle.  Days
    without raw rows are never stale, nor are those whose ``dt`` isn't eight digits.
    """
    groups = {}
    for t, names in columns.items():
        groups.setdefault(tuple(names), []).append(t)
    parts = []
    for names, tables in groups.items():
        # hashing skips nulls, so which columns are null is hashed too
        nulls = F.concat(*[F.when(F.isnull(c), "1").otherwise("0") for c in names])
        for layer, sign in ((raw, 1), (analytics, -1)):
            parts.append(layer.where(F.col("log_type").isin(tables) & F.col("dt").rlike("^[0-9]{8}$")).select(
                F.col("log_type").alias("table_name"), "dt", F.lit(sign).alias("sign"),
                *[(F.xxhash64(F.lit(k), nulls, *names).cast("decimal(20,0)") * sign).alias(f"h{k}") for k in (0, 1)],
            ))
    days = reduce(DataFrame.unionByName, parts).groupBy("table_name", "dt").agg(
        F.count_if(F.col("sign") > 0).alias("new"), F.count_if(F.col("sign") < 0).alias("old_count"),
        F.sum("h0").alias("h0"), F.sum("h1").alias("h1"),
    )
    return days.where("new > 0 AND (new <> old_count OR h0 <> 0 OR h1 <> 0)").select("table_name", "dt", "old_count")


def row_differences(raw: DataFrame, analytics: DataFrame, scratch: str, parts: int = 4096) -> DataFrame:
    """The distinct rows that the two layers don't hold equally often, with both numbers of copies.

    Each day's rows are dealt into ``parts`` parts by a hash of the whole row, and the layers are first
    compared by the parts' fingerprints (see ``find_stale_days``).  Only rows of parts that differ are
    then shuffled and compared, column by column.  The differing parts are written to ``scratch``, an
    unused folder, so that Spark knows their size when it joins them.
    """
    columns = [*RECORD_COLUMNS, "dt"]
    nulls = F.concat(*[F.when(F.isnull(c), "1").otherwise("0") for c in columns])
    layers = [
        layer.select(*columns, F.lit(sign).alias("sign"), F.xxhash64(nulls, *columns).alias("hash"))
        .withColumn("part", F.pmod("hash", F.lit(parts))).withColumn("day", F.coalesce("dt", F.lit("")))
        for layer, sign in ((raw, 1), (analytics, -1))
    ]
    rows = layers[0].unionByName(layers[1])
    # within a part, rows that differ but for a chance of 2^-64 have other hashes; a second hash makes that 2^-128
    second = F.xxhash64(F.lit(1), nulls, *columns)
    sums = rows.groupBy("day", "part").agg(
        *[F.sum(h.cast("decimal(20,0)") * F.col("sign")).alias(f"h{k}") for k, h in enumerate((F.col("hash"), second))],
        F.sum("sign").alias("n"),
    )
    sums.where("n <> 0 OR h0 <> 0 OR h1 <> 0").select("day", "part").write.parquet(scratch)
    apart = rows.join(raw.sparkSession.read.parquet(scratch), ["day", "part"], "left_semi")
    copies = apart.groupBy(*columns).agg(
        F.count_if(F.col("sign") > 0).alias("raw_copies"), F.count_if(F.col("sign") < 0).alias("analytics_copies")
    )
    return copies.where("raw_copies <> analytics_copies")


def count_days(staging: DataFrame, raw: DataFrame, analytics: DataFrame, keys: DataFrame) -> DataFrame:
    """The three layer counts of each ``table_name`` and ``dt`` in ``keys``, zeros included."""
    rows = [(r["table_name"], r["dt"]) for r in keys.select("table_name", "dt").collect()]
    tables, days = sorted({t for t, _ in rows}), sorted({d for _, d in rows})
    wanted = F.col("log_type").isin(tables)
    texts = [f"{d[:4]}-{d[4:6]}-{d[6:]}" for d in days]
    layers = [
        staging.where(wanted & F.substring("timestamp", 1, 10).isin(texts)).select(
            F.col("log_type").alias("table_name"), F.translate(F.substring("timestamp", 1, 10), "-", "").alias("dt"), F.lit(0).alias("layer")
        )
    ]
    for n, layer in ((1, raw), (2, analytics)):
        layers.append(layer.where(wanted & F.col("dt").isin(days)).select(F.col("log_type").alias("table_name"), "dt", F.lit(n).alias("layer")))
    counts = _count_layers(reduce(DataFrame.unionByName, layers))
    return keys.select("table_name", "dt").join(counts, ["table_name", "dt"], "left").na.fill(0, list(COUNT_COLUMNS))


def count_staging(staging: DataFrame, log_types: Iterable[str], dt: str) -> DataFrame:
    """Staging rows per requested log type for one day; 0 when there are none."""
    c = reconcile_counts(staging, _empty_layer(staging), _empty_layer(staging), log_types, [dt])
    return c.select(F.col("table_name").alias("log_type"), "stage_count")


def _empty_layer(like: DataFrame) -> DataFrame:
    return like.sparkSession.createDataFrame([], "log_type string, dt string")


def count_partition(layer: DataFrame, tables: Iterable[str], dt: str, column: str) -> DataFrame:
    """Rows of one day per requested table in one layer (raw or analytics); 0 when none."""
    tables, dts = _check_request(tables, [dt])
    counts = (
        layer.where(F.col("log_type").isin(tables) & (F.col("dt") == dts[0]))
        .groupBy(F.col("log_type").alias("table_name"))
        .agg(F.count(F.lit(1)).alias(column))
    )
    keys = F.broadcast(layer.sparkSession.createDataFrame([(t,) for t in tables], "table_name string"))
    return keys.join(counts, "table_name", "left").select(
        "table_name", F.coalesce(F.col(column), F.lit(0)).cast("long").alias(column)
    )


def count_raw(raw: DataFrame, tables: Iterable[str], dt: str) -> DataFrame:
    return count_partition(raw, tables, dt, "raw_count")


def count_analytics(analytics: DataFrame, tables: Iterable[str], dt: str) -> DataFrame:
    return count_partition(analytics, tables, dt, "analysis_count")


def reconcile_verdict(staging: DataFrame, raw: DataFrame, analytics: DataFrame, table: str, dt: str) -> DataFrame:
    """Exactly one row for one table and day with ``PASS`` when the three counts agree."""
    c = reconcile_counts(staging, raw, analytics, [table], [dt])
    same = (F.col("stage_count") == F.col("raw_count")) & (F.col("raw_count") == F.col("analysis_count"))
    return c.select(
        "table_name", "dt", *COUNT_COLUMNS, F.when(same, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("result")
    )


def mismatch_condition() -> Column:
    """True unless all three counts are non-null and equal; three zeros match."""
    same = (F.col("stage_count") == F.col("raw_count")) & (F.col("raw_count") == F.col("analysis_count"))
    return ~F.coalesce(same, F.lit(False))


def find_mismatches(results: DataFrame, dt: str) -> DataFrame:
    """Stored results of one day whose three counts are not all equal (nulls mismatch)."""
    check_dt(dt)
    return results.where((F.col("dt") == dt) & mismatch_condition()).select(*VALIDATION_SCHEMA.fieldNames())


def find_missing_results(results: DataFrame, tables: Iterable[str], dt: str) -> DataFrame:
    """Requested tables with no stored row for exactly that day (null counts are present)."""
    tables, dts = _check_request(tables, [dt])
    present = results.where(F.col("dt") == dts[0]).select("table_name", "dt")
    keys = F.broadcast(requested_keys(results.sparkSession, tables, dts))
    return keys.join(present, ["table_name", "dt"], "left_anti")


def raise_if_rows(df: DataFrame, what: str) -> DataFrame:
    """Gate: fail naming the tables of ``df`` when it has rows.

    Only the failing keys reach the driver, and they are bounded by the request.
    """
    bad = sorted({r["table_name"] for r in df.select("table_name").distinct().collect()})
    if bad:
        raise ValidationFailed(f"{what}: {', '.join(bad)}", bad)
    return df


def read_counts(results: DataFrame, dt: str) -> DataFrame:
    """One day's stored validation rows, unchanged; Spark prunes to that dt partition."""
    check_dt(dt)
    return results.where(F.col("dt") == dt).select(*VALIDATION_SCHEMA.fieldNames())


def merge_counts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored rows whose key is not incoming, plus the incoming rows (last row per key wins).

    ``incoming`` must carry a column ``seq`` giving the order of its rows.
    """
    w_key = ["table_name", "dt"]
    latest = (
        incoming.groupBy(*w_key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in COUNT_COLUMNS]), F.col("seq")).alias("c"))
        .select("table_name", *[F.col("c")[c].alias(c) for c in COUNT_COLUMNS], "dt")
    )
    kept = stored.join(F.broadcast(latest.select(*w_key)), w_key, "left_anti")
    return kept.select(*VALIDATION_SCHEMA.fieldNames()).unionByName(latest.select(*VALIDATION_SCHEMA.fieldNames()))
