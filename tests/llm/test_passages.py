"""Repeated passages against a direct comparison of all windows."""

from __future__ import annotations

import random
import re

from fleetlog.llm.passages import drop_repeated_passages


def expected(rows, window):
    split = [(i if i is not None else 1 << 62, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, w in split:
        for s in range(len(w) - window + 1):
            key = tuple(w[s : s + window])
            first[key] = min(first.get(key, (i, s)), (i, s))
    out = []
    for (i, w), (doc_id, _) in zip(split, rows):
        gone = set()
        for s in range(len(w) - window + 1):
            if first[tuple(w[s : s + window])] < (i, s):
                gone.update(range(s, s + window))
        out.append((doc_id, " ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone)))
    return sorted(out, key=repr)


def made_up(seed):
    rng = random.Random(seed)
    words = [f"w{k}é" for k in range(400)]
    shared = [[rng.choice(words) for _ in range(rng.choice((5, 8, 9, 30)))] for _ in range(6)]
    rows = []
    for i in range(60):
        parts = []
        for _ in range(rng.randrange(5)):
            parts += rng.choice(shared) if rng.random() < 0.6 else [rng.choice(words) for _ in range(12)]
        rows.append((i, rng.choice([" ", "\t", " \n", "  "]).join(parts)))
    long = " ".join(rng.choice(words) for _ in range(5000))
    return rows + [(60, None), (61, ""), (62, "a " * 500), (63, long), (64, "x " + long), (None, long), (3, rows[4][1]), (3, rows[3][1]), (3, rows[3][1])]


def test_equals_comparison_of_all_windows(documents):
    for seed in range(3):
        rows = made_up(seed)
        got = drop_repeated_passages(documents(rows), window=8, gram=4, width_bits=16).collect()
        assert sorted(map(tuple, got), key=repr) == expected(rows, 8)


def test_full_sketch_loses_nothing(documents):
    rows = made_up(9)
    got = drop_repeated_passages(documents(rows), window=8, gram=4, width_bits=3).collect()
    assert sorted(map(tuple, got), key=repr) == expected(rows, 8)


def test_empty_table(documents):
    assert drop_repeated_passages(documents([])).collect() == []
