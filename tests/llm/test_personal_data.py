"""Personal data on made-up texts; every name, number and address here is invented for the test."""

from __future__ import annotations

import random
import re

from fleetlog.llm.personal_data import KINDS, find_personal_data


def known(text):
    """The known forms, straight from their definitions."""
    text = text or ""
    out = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        out += [(m.start(), 1, m.end())] if all(int(x) <= 255 for x in m[0].split(".")) else []
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = [int(c) for c in m[0] if c.isdigit()]
        total = sum(x if k % 2 == 0 else 2 * x - 9 * (x > 4) for k, x in enumerate(reversed(d)))
        out += [(m.start(), 2, m.end())] if 14 <= len(d) <= 19 and total % 10 == 0 else []
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        out += [(m.start(), 3, m.end())] if 10 <= len(re.sub(r"\D", "", m[0])) <= 15 else []
    return sorted(out)


def test_known_forms(documents):
    rng = random.Random(6)
    parts = ["ann.b", "@", "x-1.example.org", ".", "12", "255", "256", "1.2.3.4", "007", " ", "-", "4111111111111111", "4111 1111 1111 1111", "+1 (017) 555-7713",
             "+", "(", ")", "é", "0" * 5, "\n", "word", "%", "_"]
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.randrange(14)))) for i in range(600)]
    rows += [(600, None), (601, ""), (602, "9" * 4_000), (603, "a" * 4_000), (604, "a@" * 20_000), (None, "x@y.zz"), (3, rows[3][1])]
    got = find_personal_data(documents(rows)).collect()
    found = [(r.doc_id, [tuple(s) for s in r.spans if KINDS[s.kind] != "found"]) for r in got]
    assert sorted(found, key=repr) == sorted(((i, known(t)) for i, t in rows), key=repr)


def test_unseen_identifiers_in_learned_places(documents):
    rows = [(i, f"Please write to me, reach her at +1 555 010 {1000 + i} soon. Built in year 20{i:02d} by 10{i}24x.") for i in range(20)]
    rows += [(20, "You can reach her at ZX-4471-99."), (21, "They live at ZX-4471-99."), (22, "You can reach her at home.")]
    got = {r.doc_id: [tuple(s) for s in r.spans if KINDS[s.kind] == "found"] for r in find_personal_data(documents(rows)).collect()}
    assert got.pop(20) == [(21, 4, 31)]
    assert not any(got.values())


def test_identifiers_in_groups(documents):
    rows = [(i, f"Please write to me, reach her at +1 555 010 {1000 + i} soon.") for i in range(20)]
    values = ["020 7946 0958", "123 45 6789", "(555) 123-4567", "Z1 44 (71)"]
    rows += [(20 + i, f"You can reach her at {v}, 24 hours a day.") for i, v in enumerate(values)]
    rows += [(30, "You can reach her at ZX-4471-99 ann@example.org now.")]
    texts = dict(rows)
    got = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.spans if KINDS[s.kind] == "found"] for r in find_personal_data(documents(rows)).collect()}
    assert {i: v for i, v in got.items() if v} == {20 + i: [v] for i, v in enumerate(values)} | {30: ["ZX-4471-99"]}


def test_empty_table(documents):
    assert find_personal_data(documents([])).collect() == []
