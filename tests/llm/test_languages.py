"""Languages of made-up texts that weren't learned from."""

from __future__ import annotations

import random
import zlib

from fleetlog.llm.languages import identify_languages

SYLLABLES = {
    "aa": ["tha", "ing", "she", "wor", "ould", "and"],
    "bb": ["sch", "ung", "ein", "über", "zu", "ich"],
    "cc": ["ção", "lh", "om", "ar", "ente", "qu"],
}
SCHEMA = "doc_id long, text string, lang string, held_out string, score int"


def write(rng, lang, words):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 5))) for _ in range(words))


def test_held_out_texts_odd_texts_and_wrong_labels(spark):
    rng = random.Random(4)
    truth = {i: rng.choice(["aa", "aa", "bb", "cc"]) for i in range(600)}
    texts = {i: write(rng, lang, rng.choice((8, 40, 300))) for i, lang in truth.items()}
    texts |= {i: texts[i].upper() for i in range(0, 600, 10)}
    label = {i: "cc" if i % 50 == 3 else lang for i, lang in truth.items()}  # a few labels are wrong
    rows = [(i, texts[i], label[i], "x", 1) for i in texts]
    odd = {1000: None, 1001: "", 1002: "123 ... !?", 1003: "\n", 1004: "漢字かな交じり文" * 40, 1005: write(rng, "bb", 30000)}
    rows += [(i, text, None, "x", 1) for i, text in odd.items()] + [(None, texts[0], "bb", "x", 1), (3, texts[3], "aa", "x", 1)]
    found = identify_languages(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert len(found) == len(rows)
    by_id = {r["doc_id"]: r for r in found}
    held = [i for i in truth if zlib.crc32(str(i).encode()) % 5 == 0]
    assert all(by_id[i]["held_out"] == (i in set(held)) for i in truth) and by_id[None]["held_out"]
    assert sum(by_id[i]["lang_pred"] == truth[i] for i in held) >= 0.98 * len(held)
    for i in (1000, 1001, 1002, 1003):
        assert (by_id[i]["lang_pred"], by_id[i]["score"], by_id[i]["rejected"]) == ("und", 0, True)
    assert by_id[1004]["rejected"] and by_id[1004]["lang_pred"] in SYLLABLES
    assert by_id[1005]["lang_pred"] == "bb" and not by_id[1005]["rejected"]
    assert all(0 <= r["score"] <= 1 for r in found)
    assert sum(by_id[i]["rejected"] for i in truth) < 0.05 * len(truth)


def test_labels_of_held_out_texts_change_nothing(spark):
    rng = random.Random(6)
    rows = [(i, write(rng, lang := rng.choice(["aa", "bb"]), 30), lang, "x", 1) for i in range(200)]
    other = [(i, t, "zz" if zlib.crc32(str(i).encode()) % 5 == 0 else lang, "y", 2) for i, t, lang, _, _ in rows]
    one, two = (sorted(map(tuple, identify_languages(spark.createDataFrame(x, SCHEMA)).collect())) for x in (rows, other))
    assert one == two


def test_nothing_to_learn_from(spark):
    found = identify_languages(spark.createDataFrame([(1, "some words", None, "x", 1)], SCHEMA)).collect()
    assert [r["lang_pred"] for r in found] == ["und"]
    assert identify_languages(spark.createDataFrame([], SCHEMA)).collect() == []
