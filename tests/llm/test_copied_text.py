"""Copied byte strings against a direct comparison of all strings."""

from __future__ import annotations

import random
from collections import Counter

from fleetlog.llm.copied_text import drop_copied_text


def expected(rows, length):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(b[s : s + length] for _, b in texts for s in range(len(b) - length + 1))
    out = []
    for i, b in texts:
        gone = bytearray(len(b))
        for s in range(len(b) - length + 1):
            if seen[b[s : s + length]] > 1:
                gone[s : s + length] = b"\1" * length
        runs = sum(x and not (k and gone[k - 1]) for k, x in enumerate(gone))
        out.append((i, bytes(x for x, g in zip(b, gone) if not g), len(b), sum(gone), runs))
    return sorted(out, key=repr)


def made_up(seed):
    rng = random.Random(seed)
    letters = "abcdé ñ\n"
    some = lambda n: "".join(rng.choice(letters) for _ in range(n))
    shared = [some(rng.choice((15, 19, 20, 21, 40, 90))) for _ in range(8)]
    rows = [(i, "".join(rng.choice(shared) if rng.random() < 0.6 else some(rng.randrange(40)) for _ in range(rng.randrange(6)))) for i in range(80)]
    long = some(5000)
    return rows + [(80, None), (81, ""), (82, "ab" * 300), (83, long), (84, "x" + long[10:]), (None, rows[7][1]), (5, rows[9][1]), (5, rows[5][1])]


def test_equals_comparison_of_all_strings(documents):
    for seed, together in ((0, 20_000), (1, 3), (2, 1)):
        rows = made_up(seed)
        got = drop_copied_text(documents(rows), length=20, prefix=10, width_bits=16, together=together).collect()
        got = [(r[0], bytes(r[1]), *r[2:]) for r in got]
        assert sorted(got, key=repr) == expected(rows, 20)


def test_empty_table(documents):
    assert drop_copied_text(documents([])).collect() == []
