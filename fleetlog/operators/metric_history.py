"""Questions about a host's past metrics: percentiles over any time range, and values at an error."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlog.functions import metrics
from fleetlog.functions.timefmt import day_in_zone
from fleetlog.operators.monitor import bucket_start

#: Size of the quantile sketches.  Up to this many values they are exact, beyond it their rank error
#: stays near a quarter of a percent, however many sketches are merged.
SKETCH_SIZE = 1024

SUMMARY_SCHEMA = "hour timestamp, hostname string, metric string, labels string, samples bigint, sketch binary, day string"

#: What is shown beside an error: the metric, and the label that picks one of its series.
READINGS = {
    "load": ("node_load1", {}),
    "memory": ("node_memory_MemAvailable_bytes", {}),
    "disk": ("node_filesystem_avail_bytes", {"mountpoint": "/"}),
}


def hourly_summaries(samples: DataFrame) -> DataFrame:
    """A quantile sketch of the finite values of each series and UTC hour, with the hour's UTC day."""
    finite = samples.where(metrics.is_finite(F.col("value")))
    return (
        finite.groupBy(bucket_start(F.col("ts"), 3600).alias("hour"), "hostname", "metric", metrics.render_labels(F.col("labels")).alias("labels"))
        .agg(F.count("*").alias("samples"), F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"))
        .withColumn("day", day_in_zone(F.col("hour"), "UTC"))
    )


def range_percentiles(summaries: DataFrame, ranges: Sequence[tuple[_dt.datetime, _dt.datetime]]) -> DataFrame:
    """Median, 95th and 99th percentile of each series in each range of whole UTC hours, the end excluded.

    Merged sketches give them; the samples aren't needed.  Each result is one of the values.
    """
    spark = summaries.sparkSession
    for start, end in ranges:
        if any(t.timestamp() % 3600 for t in (start, end)):
            raise ValueError(f"not whole hours: {start} to {end}")
    asked = spark.createDataFrame(list(dict.fromkeys(ranges)), "range_start timestamp, range_end timestamp")
    # days outside all ranges aren't read
    days = F.lit(False)
    if ranges:
        days = F.col("day").between(*[day_in_zone(F.lit(t), "UTC") for t in (min(r[0] for r in ranges), max(r[1] for r in ranges))])
    inside = (F.col("hour") >= F.col("range_start")) & (F.col("hour") < F.col("range_end"))
    merged = (
        summaries.where(days)
        .join(F.broadcast(asked), inside)  # as many rows as ranges asked for
        .groupBy("range_start", "range_end", "hostname", "metric", "labels")
        .agg(F.sum("samples").alias("samples"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    )
    quantile = lambda q: F.kll_sketch_get_quantile_double("sketch", F.lit(q))
    return merged.select(
        "range_start", "range_end", "hostname", "metric", "labels", "samples",
        quantile(0.5).alias("p50"), quantile(0.95).alias("p95"), quantile(0.99).alias("p99"),
    )


def readings_at_errors(errors: DataFrame, samples: DataFrame) -> DataFrame:
    """Each error with its host's latest earlier load, free memory and free disk space, and their times.

    Errors and samples are put in order together, by host and hour, so a busy host is spread over
    many tasks.  What an hour's first errors need comes from a summary with one row per host and
    hour.  A sample at the very time of the error counts, of several the greatest.
    """
    finite = samples.where(metrics.is_finite(F.col("value")))
    keep = F.lit(False)
    found = []
    for name, (metric, labels) in READINGS.items():
        match = F.col("metric") == metric
        for key, value in labels.items():
            match = match & F.coalesce(F.col("labels")[key] == value, F.lit(False))
        keep = keep | match
        found.append(F.when(match, F.struct("ts", "value")).alias(name))
    columns = ["event_timestamp", "program", "severity", "message"]
    rows = finite.where(keep).select("hostname", F.col("ts").alias("at"), *found).unionByName(
        errors.select("hostname", F.col("event_timestamp").alias("at"), F.struct(*columns).alias("error")), allowMissingColumns=True
    ).withColumn("hour", bucket_start(F.col("at"), 3600))
    # structs compare by time, then value; the range takes in all rows of the same time
    so_far = Window.partitionBy("hostname", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("hostname").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy("hostname", "hour").agg(*[F.max(name).alias(name) for name in READINGS])
    before = hours.select("hostname", "hour", *[F.max(name).over(earlier).alias(f"{name}_before") for name in READINGS])
    current = rows.select("hostname", "hour", "error", *[F.max(name).over(so_far).alias(name) for name in READINGS])
    shown = current.where("error IS NOT NULL").join(before, ["hostname", "hour"], "left")
    value = {name: F.coalesce(name, f"{name}_before") for name in READINGS}
    return shown.select(
        "hostname", "error.*",
        value["load"]["value"].alias("load"), value["load"]["ts"].alias("load_at"),
        value["memory"]["value"].alias("memory_free"), value["memory"]["ts"].alias("memory_at"),
        value["disk"]["value"].alias("disk_free"), value["disk"]["ts"].alias("disk_at"),
    )
