"""The corpus stages on small made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(11)
    prose = lambda n: " ".join(f"word{rng.randrange(10**5)}" for _ in range(n))
    item, shared = prose(15), "This line stands in many documents of the corpus."
    rows = [(i, prose(80) + "\n" + shared, "en", "web", 0) for i in range(10)]
    rows += [(10, rows[3][1].split("\n")[0], "en", "web", 0), (11, "too short", "en", "web", 0), (12, prose(30) + " " + item, "en", "web", 0), (13, None, None, None, None)]
    rows += [rows[5]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, str(tmp_path)).collect()
        kept.append(sorted(r.doc_id for r in out))
        if name != corpus_pipeline.STAGES[-1][0]:
            docs = spark.createDataFrame(out, docs.schema)
            assert set(out[0].asDict()) == {"doc_id", "text", "lang", "source", "n_chars"}
    texts = {r.doc_id: r.text for r in docs.collect()}
    everyone = [*range(6), 5, *range(6, 11), 12]
    assert kept == [everyone, everyone, [*range(10), 12], [*range(10)], [*range(10)]]
    assert [i for i, t in texts.items() if shared in t] == [9]
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()) == [*range(10)]
