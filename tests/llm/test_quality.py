"""Quality counts against plain Python, and the limits of each group."""

from __future__ import annotations

import random
import re
from collections import Counter

from fleetlog.llm.quality import judge_quality


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    seen = Counter(grams)
    repeated = {k + j for k, g in enumerate(grams) if seen[g] > 1 for j in range(8)}
    lines, dup = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in lines
            lines.add(line)
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(repeated), n < 20 or 100 * len(repeated) > 30 * n)


def test_counts_equal_plain_python(documents):
    rng = random.Random(2)
    words = [f"wé{k}" for k in range(30)] + ["#", "a&b", "<p>", "|", "日本"]
    phrase = " ".join(words[:9])
    rows = []
    for i in range(120):
        parts = [phrase if rng.random() < 0.15 else rng.choice(words) for _ in range(rng.randrange(60))]
        rows.append((i, "".join(p + rng.choice((" ", " ", " ", "\n", "\t ", "\x0b", " ")) for p in parts)))
    rows += [(120, None), (121, ""), (122, "\n\n"), (123, "a " * 3000), (124, " lead trail \n lead trail "), (None, phrase * 3), (4, rows[4][1]), (4, rows[5][1])]
    got = judge_quality(documents(rows)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"
    )
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(((i, *counts(t)) for i, t in rows), key=repr)


def test_limits_follow_the_group(spark):
    rng = random.Random(7)
    plain = lambda: " ".join(f"word{rng.randrange(10**6)}" for _ in range(60))
    rows = [(i, plain(), "en", "news") for i in range(50)] + [(i, plain().replace(" ", " | "), "en", "tables") for i in range(50, 100)]
    rows += [(100, plain().replace(" ", " ### "), "en", "news"), (101, plain().replace(" ", " | "), "en", "tables"), (102, plain(), None, None)]
    got = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in got.where("not kept").collect()} == {100}


def test_words_between_separators_go_and_clean_texts_stay(spark):
    rng = random.Random(3)
    plain = lambda size=7: " ".join("x" * rng.randrange(2, size) for _ in range(60))
    rows = [(i, plain(), "en", f"site{i % 3}") for i in range(300)]
    rows += [(300, plain().replace(" ", " | "), "en", "site0"), (301, plain(14), "en", "site1"), (302, "\n".join([plain(), *["More"] * 4, plain()]), "en", "site2")]
    rows += [(303, plain() + " Q&A", "en", "site0"), (304, "\n".join([plain(), "More", "More", plain()]), "en", "site2")]
    got = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in got.where("not kept").collect()} == {300, 301, 302}


def test_empty_table(documents):
    assert judge_quality(documents([])).collect() == []
