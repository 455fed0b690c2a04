"""Fingerprints and groups against direct computation over all pairs."""

from __future__ import annotations

import random
import re

import xxhash

from fleetlog.llm.components import components
from fleetlog.llm.near_duplicates import near_duplicates


def fingerprint(text, shingle=3):
    text = "".join(c.lower() if c.isascii() else c for c in text or "")
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    parts = [" ".join(w[k : k + shingle]) for k in range(len(w) - shingle + 1)] or ([" ".join(w)] if w else [])
    h = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << k for k in range(64) if 2 * sum(x >> k & 1 for x in h) > len(h))


def expected(rows, distance=3):
    codes = [fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (codes[i] ^ codes[j]).bit_count() <= distance and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    out = []
    for (i, _), code, g in zip(rows, codes, group):
        ids = [rows[k][0] for k in range(len(rows)) if group[k] == g and rows[k][0] is not None]
        out.append((i, f"{code:016x}", min(ids, default=None)))
    return sorted(out, key=repr)


def test_equals_all_pairs(documents):
    rng = random.Random(3)
    words = [f"w{k}" for k in range(300)] + ["É", "Ab"]
    rows, base = [], [[rng.choice(words) for _ in range(n)] for n in (1, 2, 3, 40, 200, 400)]
    for i in range(150):
        w = list(rng.choice(base))
        for _ in range(rng.randrange(4)):
            w[rng.randrange(len(w))] = rng.choice(words)
        rows.append((i, rng.choice((" ", "\n ")).join(w)))
    rows += [(150, None), (151, ""), (152, " \t"), (153, "a b " * 9000), (None, rows[3][1]), (None, "only one"), (9, rows[5][1]), (9, rows[9][1])]
    for together in (4096, 3):
        got = near_duplicates(documents(rows), together=together).selectExpr("doc_id", "lower(lpad(hex(fingerprint), 16, '0'))", "component_id")
        assert sorted(map(tuple, got.collect()), key=repr) == expected(rows)


def test_chain_and_star_components(spark):
    links = [(k, k + 1) for k in range(200)] + [(1000, k) for k in range(1001, 1300)] + [(5, 5), (2000, -3)]
    got = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    want = {**dict.fromkeys(range(1, 201), 0), **dict.fromkeys(range(1001, 1300), 1000), 2000: -3}
    assert got == want


def test_empty_table(documents):
    assert near_duplicates(documents([])).collect() == []
