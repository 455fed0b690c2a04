"""Sequences of warnings and errors before outages."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from fleetlog.operators import precursors as P

START = dt.datetime(2026, 4, 20, tzinfo=dt.timezone.utc)
WORDS = ("disk full", "link down", "retry 5", "timeout")
PATTERNS = ("disk full", "link down", "retry <*>", "timeout")


def contained(day, sequence):
    at = -1
    for pattern in sequence:
        at = min((t for t, p in day if p == pattern and t > at), default=None)
        if at is None:
            return False
    return True


@pytest.mark.parametrize("longest", [1, 2, 3, 4])
def test_equals_a_search_for_every_sequence(spark, longest):
    rng = random.Random(7)
    days = {f"host{n}": [(rng.randrange(9), rng.randrange(4)) for _ in range(rng.choice((1, 4, 9)))] for n in range(14)}
    logs = [(host, START + dt.timedelta(seconds=t), WORDS[p], 3) for host, day in days.items() for t, p in day]
    eves = {f"host{n}" for n in range(5)}
    checks = [(host, "db", START + dt.timedelta(days=1), "failed") for host in eves]
    got = P.outage_precursors(
        spark.createDataFrame(checks, "hostname string, service string, ts timestamp, state string"),
        spark.createDataFrame(logs, "hostname string, event_timestamp timestamp, message string, severity int"),
        longest, 0.3,
    ).collect()
    want = {}
    for length in range(1, longest + 1):
        for sequence in itertools.product(range(4), repeat=length):
            holds = {host for host, day in days.items() if contained(day, sequence)}
            n, others = len(holds & eves), len(holds - eves)
            if n >= 0.3 * 5 and n * 9 > others * 5:
                want["\n".join(PATTERNS[p] for p in sequence)] = (n, others)
    assert {r["sequence"]: (r["eves"], r["other_days"]) for r in got} == want
    assert len(got) == len(want) > 0


def test_a_busy_days_longer_sequences_are_not_held_in_memory(spark, capsys, monkeypatch):
    """The longer sequences of all days are far more than the records, so only their counts may be grouped."""
    grouped = []
    extended = P._extended

    def watched(*args):
        longer = extended(*args)
        longer.explain()
        plan = capsys.readouterr().out
        grouped.append("Aggregate" in plan[: plan.index("Join")])
        return longer

    monkeypatch.setattr(P, "_extended", watched)
    logs = spark.range(40).select(
        F.lit("host").alias("hostname"), F.timestamp_seconds(F.col("id") + 1_776_700_000).alias("event_timestamp"),
        F.concat(F.lit("part "), F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")).alias("message"), F.lit(3).alias("severity"),
    )
    checks = spark.createDataFrame([("host", "db", dt.datetime(2026, 4, 22, 3, tzinfo=dt.timezone.utc), "failed")],
                                   "hostname string, service string, ts timestamp, state string")
    assert P.outage_precursors(checks, logs).count() == 40 + 40 * 39 // 2 + 40 * 39 * 38 // 6
    assert grouped == [False, False]
