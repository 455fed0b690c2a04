"""Removals per order against a simulation that runs each of the 120 orders on each document."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from fleetlog.llm.filter_audit import audit_filters

COLUMNS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def failed(text, copy):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = (
        len(words) < 200, 100 * len(set(words)) < 50 * len(words),
        100 * len(re.findall("[A-Z]", text)) > 2 * len(text), bool(re.search(r"[#$%&*|]", text)), copy,
    )
    return {f for f, bad in zip("ABCDE", tests) if bad}


def simulated(rows, labels):
    """Plain run of every order; an id's labels are joined, copies are those of a smaller id."""
    big = 1 << 63
    docs = []
    for i, text, source in rows:
        i = big if i is None else i
        copy = any((big if j is None else j) < i and (t or "") == (text or "") for j, t, _ in rows)
        good, toxic = (any(k == i and x[n] == 1 for k, *x in labels) for n in (0, 1))
        docs.append((source or "", failed(text, copy), good, toxic))
    out = {}
    for part in {d[0] for d in docs}:
        mine = [d for d in docs if d[0] == part]
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = mine
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[1]]
                before = [d for d in mine if f in d[1] and not any(d is x for x in left)]
                left = [d for d in left if f not in d[1]]
                shapley[f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), len(before), sum(d[1] == {f} for d in mine), sum(d[2] for d in gone), sum(d[3] for d in gone)
                ]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return out


def audit(spark, rows, labels):
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, source string, part int, failing string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = audit_filters(docs.repartition(3), marks).collect()
    return {(r["part"], r["filter_order"], r["step"]): [r[c] for c in COLUMNS] for r in found}


def test_every_order_equals_a_plain_run(spark):
    rng = random.Random(5)
    words = [f"w{k}é" for k in range(400)]
    texts = [None, "", "   \n", "#", "Short Text", "a " * 300]
    for _ in range(40):
        text = [rng.choice(words[: rng.choice((40, 400))]) for _ in range(rng.choice((150, 260)))]
        text += ["UPPER CASE"] * rng.choice((0, 0, 30)) + ["|"] * rng.choice((0, 0, 1))
        texts.append(" ".join(text))
    rows = [(i, rng.choice(texts), rng.choice(("web", "books", None))) for i in range(150)]
    rows += [(150 + i, texts[5], "web") for i in range(30)]  # many copies of one text
    rows += [(7, rows[7][1], rows[7][2]), (7, rows[7][1], "books"), (8, "other", "web"), (None, texts[5], None), (None, "alone", "web"), (None, "alone", "web")]
    labels = [(i, rng.choice((0, 1, None)), rng.choice((0, 1))) for i in range(0, 150, 2)] + [(4, 1, 1), (None, 1, 1), (999, 1, 1)]
    got = audit(spark, rows, labels)
    assert len(got) == 3 * 120 * 5
    assert got == simulated(rows, [x for x in labels if x[0] is not None])


def test_no_documents_or_labels(spark):
    assert audit(spark, [], [(1, 1, 0)]) == {}
    rows = [(1, "one two", "web")]
    assert audit(spark, rows, []) == simulated(rows, [])
