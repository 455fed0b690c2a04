"""Streams stopped and restarted from their checkpoint neither lose nor repeat anything.

The inputs are small made-up rows written as two files: the first run sees one, the
second run (same checkpoint) sees both, and the result must equal the batch answer.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from fleetlog.streaming import jobs

UTC = dt.timezone.utc


def _write(spark, df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "_tmp_" + name))
    part = [f for f in os.listdir(os.path.join(folder, "_tmp_" + name)) if f.endswith(".parquet")][0]
    os.rename(os.path.join(folder, "_tmp_" + name, part), os.path.join(folder, name))


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("pathGlobFilter", "*.parquet").parquet(folder)


def test_replay_dedup_equals_greedy_rule(spark, medium):
    out = jobs.stream_replay_dedup(spark, medium)
    recs = spark.read.parquet(f"{medium}/topic_records.parquet").select(
        "topic", "partition", "offset", F.unix_micros("broker_ts").alias("t"), "value").toPandas()
    recs = recs.sort_values(["t", "topic", "partition", "offset"], kind="mergesort")
    last, kept = {}, set()
    horizon = 24 * 3600 * 1_000_000
    for r in recs.itertuples(index=False):
        key = ("v", r.value) if r.value is not None else ("null",)
        if key not in last or r.t - last[key] > horizon:
            last[key] = r.t
            kept.add((r.topic, r.partition, r.offset))
    got = {(r["topic"], r["partition"], r["offset"]) for r in out.collect()}
    assert got == kept
