"""Rows without an id are told apart by their texts."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetlog.llm.documents import identified, packed


def test_texts_whose_short_hashes_meet_stay_apart(spark):
    texts = spark.range(400_000).select(F.lit(None).cast("long").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    assert texts.select(F.hash("text")).distinct().count() < 400_000
    for rows in (identified(texts), packed(texts)):
        assert rows.select("doc", "version").distinct().count() == 400_000
    assert identified(texts).where("doc < 9000000000000000000").isEmpty()
