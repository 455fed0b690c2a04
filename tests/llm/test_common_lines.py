"""Common lines against a plain count of the documents that hold each line."""

from __future__ import annotations

import random

from fleetlog.llm.common_lines import drop_common_lines
from fleetlog.llm.documents import sortable_id

SPACE = " \t\n\r\x0b\x0c"


def expected(rows, order, documents=3, shortest=20):
    """``order`` gives rows without an id, which are told apart by their texts, their places after all others."""

    def key(line):
        line = "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))
        return line if len(line) >= shortest else None

    holders = {}
    for i, t in rows:
        for line in (t or "").split("\n"):
            holders.setdefault(key(line), set()).add(i if i is not None else order[t])
    out = []
    for i, t in rows:
        old = (t or "").split("\n")
        me = i if i is not None else order[t]
        new = [x for x in old if key(x) is None or len(holders[key(x)]) < documents or max(holders[key(x)]) == me]
        out.append((i, "\n".join(new), len(old), len(old) - len(new)))
    return sorted(out, key=repr)


def test_equals_plain_count(documents):
    rng = random.Random(1)
    lines = [f"Line {k} éÉ " + "x" * rng.randrange(8, 14) for k in range(25)] + ["", " ", "short"]
    change = [str, str.upper, lambda s: "  " + s, lambda s: s + "\r", lambda s: s + " "]
    rows = [(i, "\n".join(rng.choice(change)(rng.choice(lines)) for _ in range(rng.randrange(1, 9)))) for i in range(50)]
    rows += [(50, None), (51, ""), (52, "\n\n"), (53, (lines[0] + "\n") * 3000), (None, rows[3][1]), (None, rows[4][1]), (4, rows[4][1]), (4, rows[5][1])]
    table = documents(rows)
    order = {r["text"]: r["id"] for r in table.where("doc_id IS NULL").select("text", sortable_id().alias("id")).collect()}
    assert min(order.values()) > 53
    got = drop_common_lines(table).select("row.doc_id", "text", "n_lines", "n_dropped").collect()
    assert sorted(map(tuple, got), key=repr) == expected(rows, order)


def test_rows_without_an_id_are_documents_of_their_own(documents):
    line = "a line that all of them share"
    got = drop_common_lines(documents([(None, f"{line}\n{k}") for k in range(3)])).select("text").collect()
    assert sorted(r["text"].count(line) for r in got) == [0, 0, 1]


def test_empty_table(documents):
    assert drop_common_lines(documents([])).collect() == []
