"""Ranked text search over log records from a stored word index.

The index is a folder of three tables, each partitioned by ``dt``, so a day can be indexed anew
alone:

* ``postings``: for each record and distinct word, how often the word occurs in it, sorted by word;
* ``records``: what a hit shows, found by day and number;
* ``totals``: records and words per day.

A search reads the postings of its own words and the few days that its best hits are from.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlog.config import path_exists
from fleetlog.functions.text import tokens
from fleetlog.operators.search import SEARCH_COLUMNS
from fleetlog.sources.tables import spread

_SCHEMAS = {
    "records": "number bigint, length int, event_timestamp timestamp, hostname string, log_type string, program string, message string, dt string",
    "postings": "token string, uses int, number bigint, length int, event_timestamp timestamp, dt string",
    "totals": "records bigint, words bigint, dt string",
}


def _table(spark: SparkSession, index: str, name: str) -> DataFrame:
    return spark.read.schema(_SCHEMAS[name]).parquet(f"{index.rstrip('/')}/{name}")


def _store(rows: DataFrame, index: str, name: str) -> None:
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("dt").parquet(f"{index.rstrip('/')}/{name}")


def index_exists(spark: SparkSession, index: str) -> bool:
    """Whether an indexing run has got as far as its last table there."""
    return path_exists(spark, f"{index.rstrip('/')}/totals")


def write_index(logs: DataFrame, index: str) -> None:
    """Index the days that ``logs`` holds, replacing these days only; a failed run has to be repeated.

    Words are counted inside each record, so only the finished postings are shuffled, to be sorted
    by word within their day.  Records without a word aren't indexed.
    """
    spark = logs.sparkSession
    words = spread(logs, ("message",)).select(*SEARCH_COLUMNS, "dt", F.size(tokens(F.col("message"))).alias("length"))
    # the numbers are fixed once they are written; the postings then read them
    found = words.where("length > 0").hint("rebalance", "dt").withColumn("number", F.monotonically_increasing_id())
    _store(found, index, "records")
    records = _table(spark, index, "records")
    days = [r["dt"] for r in logs.select("dt").distinct().collect()]
    records = records.where(F.col("dt").isin(days))
    counted = (
        records.withColumn("s", F.array_sort(tokens(F.col("message"))))
        .withColumn("starts", F.expr("filter(sequence(0, size(s) - 1), i -> i = 0 OR s[i] <> get(s, i - 1))"))
        .select(
            "number", "length", "event_timestamp", "dt",
            F.expr("inline(transform(starts, (p, k) -> struct(s[p] AS token, coalesce(get(starts, k + 1), size(s)) - p AS uses)))"),
        )
    )
    _store(counted.hint("rebalance", "dt").sortWithinPartitions("dt", "token"), index, "postings")
    _store(records.groupBy("dt").agg(F.count("*").alias("records"), F.sum("length").alias("words")).coalesce(1), index, "totals")


def ranked_search(spark: SparkSession, index: str, searches: Sequence[str], k: int, scratch: str) -> DataFrame:
    """The ``k`` best records for each search, by the BM25 weights of the search's words in them.

    A rare word weighs more than a common one, and a further occurrence less than the first.
    Equal scores rank the newest record first.  ``scratch`` is an unused folder for the
    best hits' numbers.  Returns ``search``, ``rank``, ``score`` and the records' columns.
    """
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
    words = asked.select("search", F.explode(F.array_distinct(tokens(F.col("search")))).alias("token")).collect()
    found = _table(spark, index, "postings").where(F.col("token").isin(sorted({w["token"] for w in words})))
    holders = {r["token"]: r["count"] for r in found.groupBy("token").count().collect()}  # at most the asked words
    size, total = _table(spark, index, "totals").agg(F.sum("records"), F.sum("words")).first()
    rarity = lambda n: math.log(1 + (size - n + 0.5) / (n + 0.5))
    weights = spark.createDataFrame(
        [(w["search"], w["token"], rarity(holders[w["token"]])) for w in words if w["token"] in holders],
        "search string, token string, rarity double",
    )
    mean = (total or 0) / (size or 1)
    weight = F.expr(f"rarity * 2.2D * uses / (uses + 1.2D * (0.25D + 0.75D * length / {max(mean, 1)!r}D))")
    scores = (
        found.join(F.broadcast(weights), "token")
        .groupBy("search", "dt", "number")
        .agg(F.round(F.sum(weight), 6).alias("score"), F.first("event_timestamp").alias("at"))
    )
    # hits that tie with the last one stay until their other columns are known
    best = Window.partitionBy("search").orderBy(F.desc("score"), F.desc("at"))
    scores.withColumn("place", F.rank().over(best)).where(F.col("place") <= k).drop("place", "at").write.parquet(scratch)
    hits = spark.read.parquet(scratch)
    days = [r["dt"] for r in hits.select("dt").distinct().collect()]
    order = Window.partitionBy("search").orderBy(
        F.desc("score"), F.desc("event_timestamp"), *[F.asc_nulls_first(c) for c in ("hostname", "message", "log_type", "program")]
    )
    return (
        _table(spark, index, "records").where(F.col("dt").isin(days))
        .join(hits, ["dt", "number"])
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("search", "rank", "score", *SEARCH_COLUMNS)
    )
