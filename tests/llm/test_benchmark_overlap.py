"""Benchmark passages against a plain search for every window of every item."""

from __future__ import annotations

import random
import re

from fleetlog.llm.benchmark_overlap import benchmark_overlap


def words(text):
    text = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def expected(rows, items, window=10):
    out = []
    for i, t in rows:
        w, hit, found = words(t), set(), set()
        for item, text in items:
            x = words(text)
            size = min(window, len(x))
            own = {tuple(x[k : k + size]) for k in range(len(x) - size + 1)} if size else set()
            for s in range(len(w) - size + 1 if size else 0):
                if tuple(w[s : s + size]) in own:
                    hit.update(range(s, s + size))
                    found |= {str(item)} if item is not None else set()
        out.append((i, len(w), len(hit), sorted(found)))
    return sorted(out, key=repr)


def test_equals_plain_search(spark, documents):
    rng = random.Random(5)
    some = lambda n: [rng.choice("ab cd Ef gé ñ 12 x9 Zz".split()) + str(rng.randrange(60)) for _ in range(n)]
    items = [(k, " ".join(some(rng.choice((12, 14, 20, 40))))) for k in range(12)]
    items += [(12, "lone"), (13, "three Short words"), (14, None), (15, "..."), (16, items[2][1]), (None, items[3][1]), (2, items[5][1])]
    rows = []
    for i in range(60):
        parts = some(rng.randrange(30))
        for _ in range(rng.randrange(3)):
            x = (items[rng.randrange(12)][1]).split()
            a = rng.randrange(len(x))
            parts += [rng.choice((str.upper, str))(y) for y in x[a : a + rng.randrange(20)]] + some(2)
        rows.append((i, rng.choice((" ", ", ", "\n")).join(parts)))
    rows += [(60, None), (61, ""), (62, "LONE"), (63, "a three short, WORDS b"), (64, "pad " * 9000 + items[0][1]), (None, items[1][1]), (1, items[1][1]), (1, items[1][1])]
    table = spark.createDataFrame(items, "item_id long, text string")
    got = benchmark_overlap(documents(rows), table).select("doc_id", "n_words", "n_hit", "items").collect()
    assert sorted(map(tuple, got), key=repr) == expected(rows, items)


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_overlap(documents([]), none).collect() == []
    assert [tuple(r)[3:] for r in benchmark_overlap(documents([(1, "a b")]), none).collect()] == [(2, 0, [])]
