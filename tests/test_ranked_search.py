"""Ranked search from a stored index: a plain recount on small rows, and what later searches read."""

from __future__ import annotations

import datetime as dt
import math
import re

from pyspark.sql import functions as F

from fleetlog.operators import ranked_search as S
from fleetlog.plans import monitoring
from fleetlog.sources.tables import read_table
from tests.conftest import spark_rows

SCHEMA = "event_timestamp timestamp, hostname string, log_type string, program string, message string, dt string"


def row(second, message, host="h", program="p", day="20260421"):
    return dt.datetime(2026, 4, 21, 3, 0, second), host, "auth", program, message, day


def plain(rows, search, k):
    split = lambda text: re.findall(r"[^\W_]+", (text or "").lower())
    docs = [(r, split(r[4])) for r in rows if split(r[4])]
    mean = sum(len(w) for _, w in docs) / len(docs)
    scored = []
    for r, words in docs:
        score = 0.0
        for w in set(split(search)) & set(words):
            n, f = sum(w in other for _, other in docs), words.count(w)
            score += math.log(1 + (len(docs) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(words) / mean))
        if set(split(search)) & set(words):
            scored.append((round(score, 6), r))
    order = lambda x: (-x[0], -x[1][0].timestamp(), *[(v is not None, v or "") for v in (x[1][1], x[1][4], x[1][2], x[1][3])])
    return [(search, n, score, *r[:5]) for n, (score, r) in enumerate(sorted(scored, key=order)[:k], 1)]


def test_ties_repeats_and_odd_texts(spark, tmp_path):
    rows = [row(1, "disk full"), row(1, "disk full", None), row(1, "disk full", program=None), row(2, "Disk DISK disk full of logs")]
    rows += [row(3, None), row(3, ""), row(3, " -- "), row(4, "Größe über 5GB"), row(5, "disk " * 3000), row(6, "one two", day="20260422")]
    rows += [row(7, f"disk read {n}") for n in range(20)] + [row(8, "same line")] * 15
    index = str(tmp_path / "index")
    S.write_index(spark.createDataFrame(rows, SCHEMA).repartition(3), index)
    searches = ["disk full", "größe 5gb", "Same LINE", "one", "absent", "", "?!", "disk full"]
    got = S.ranked_search(spark, index, searches, 12, str(tmp_path / "hits")).orderBy("search", "rank")
    want = [r for s in sorted(set(searches)) for r in plain(rows, s, 12)]
    assert spark_rows(got) == want
    assert S.ranked_search(spark, index, ["absent"], 5, str(tmp_path / "none")).collect() == []


def test_later_searches_need_the_index_only(spark, small, tmp_path):
    index = str(tmp_path / "index")
    first = spark_rows(monitoring.ranked_log_search(spark, small, index=index))
    later = monitoring.ranked_log_search(spark, None, index=index)
    assert spark_rows(later) == first and len(first) > 10
    assert all(index in f or "best-hits" in f for f in later.inputFiles())


def test_a_day_indexed_later_gives_the_same_answers(spark, small, tmp_path):
    whole, grown = str(tmp_path / "whole"), str(tmp_path / "grown")
    days = sorted(r["dt"] for r in read_table(spark, small, "analytics_logs").select("dt").distinct().collect())
    monitoring.index_logs(spark, small, grown, days[:-5])
    monitoring.index_logs(spark, small, grown, days[-8:])
    ask = lambda index: spark_rows(monitoring.ranked_log_search(spark, small, index=index).orderBy("search", "rank"))
    assert ask(whole) == ask(grown)


def test_only_the_asked_words_are_read(spark, small, tmp_path):
    index = str(tmp_path / "index")
    monitoring.index_logs(spark, small, index)
    found = S._table(spark, index, "postings").where(F.col("token").isin(["disk"]))
    assert "PushedFilters: [IsNotNull(token), EqualTo(token,disk)]" in found._jdf.queryExecution().executedPlan().toString()
