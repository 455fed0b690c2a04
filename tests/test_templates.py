"""Learned message templates, checked against their laws with a search over all templates."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from fleetlog.operators.templates import learn_message_templates
from fleetlog.plans import incidents

SCHEMA = "log_type string, program string, hostname string, message string, event_timestamp timestamp"
NAMES = "ann bob cid dan eve fay gus".split()


def check_laws(messages, got, spread):
    words = lambda text: [w for w in (text or "").replace("\t", " ").replace("\r", " ").replace("\n", " ").split(" ") if w]
    fits = lambda t, m: len(t) == len(m) and all(a in ("<*>", b) for a, b in zip(t, m))
    digit = lambda w: any(c in "0123456789" for c in w)
    templates = defaultdict(list)
    for r in got:
        templates[r["log_type"], r["program"]].append(r["template"].split(" ") if r["template"] else [])
    want = Counter()
    rows = defaultdict(list)
    for log_type, program, message in messages:
        m = words(message)
        fit = [t for t in templates[log_type, program] if fits(t, m)]
        best = min(fit, key=lambda t: (t.count("<*>"), " ".join(t)))
        want[log_type, program, " ".join(best)] += 1
        for t in fit:
            rows[log_type, program, " ".join(t)].append(m)
    assert want == {(r["log_type"], r["program"], r["template"]): r["records"] for r in got}
    for group, found in templates.items():
        alike = Counter((i, *t[:i], None, *t[i + 1 :]) for t in found for i in range(len(t)))
        assert max(alike.values(), default=0) <= spread
        for t in found:
            assert not any(map(digit, t))
            for i in (i for i, w in enumerate(t) if w == "<*>"):
                seen = {m[i] for m in rows[(*group, " ".join(t))]}
                assert any(map(digit, seen)) or len(seen) > spread


@pytest.mark.parametrize("spread", [5, 2])
def test_laws_hold_on_the_log_messages(spark, medium, spread):
    got = incidents.learn_message_templates(spark, medium, spread).collect()
    logs = spark.read.parquet(f"{medium}/raw_logs.parquet").select("log_type", "program", "message").collect()
    assert len(logs) > 1000
    check_laws([tuple(r) for r in logs], got, spread)


def test_names_vary_and_few_words_stay(spark):
    texts = [f"user {n} logged  {way}" for n in NAMES for way in ("in", "out")] + ["user 7 logged in", "disk full", "disk full", "", None, " \t", "x1"]
    rows = [("auth", p, f"h{i % 3}", t, None) for i, t in enumerate(texts) for p in ("sshd", None)]
    rows += [("auth", None, "h", "word " * 5000 + n, None) for n in NAMES]
    got = learn_message_templates(spark.createDataFrame(rows, SCHEMA)).collect()
    check_laws([(r[0], r[1], r[3]) for r in rows], got, 5)
    assert {r["template"]: r["records"] for r in got if r["program"]} == {
        "user <*> logged in": 8, "user <*> logged out": 7, "disk full": 2, "": 3, "<*>": 1
    }
    assert next(r["hosts"] for r in got if r["template"] == "user <*> logged out") == 3
    assert learn_message_templates(spark.createDataFrame([], SCHEMA)).collect() == []
