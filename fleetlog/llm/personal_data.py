"""Personal data in texts: known forms, and identifiers that stand where known ones stand."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlog.config import fresh_dir
from fleetlog.llm.documents import identified

# Known forms in the order in which spans that start together are listed.
KINDS = ("email", "ip", "card", "phone", "found")

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match cannot start inside a run of digits: its first digit would have matched before.
_IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Anything with three digits may be an identifier, written in one group or several.
_GROUP = re.compile(r"(?<!\S)[^\s\d]*+\d\S*+")
_DIGIT = re.compile(r"\d")
_BEFORE = re.compile(r"[^\W\d_]+")
_EDGES = ".,;:!?()[]{}<>\"'*#$%&|="


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def _luhn(digits: str) -> bool:
    double = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(double)) % 10 == 0


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of every span of a known form."""
    out = [(a, 0, b) for a, b in _emails(text)]
    out += [
        (m.start(), 1, m.end())
        for m in _IP.finditer(text)
        if all(len(part := g.lstrip("0")) < 4 and int(part or 0) <= 255 for g in m.groups())
    ]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                out.append((m.start(), 2, m.end()))
    if "+" in text:
        out += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(out)


def _context(text: str, start: int) -> str | None:
    """The two words before an identifier, which are its lexical pattern."""
    words = _BEFORE.findall(text[max(0, start - 60) : start].lower())[-2:]
    return " ".join(words) if len(words) == 2 else None


def _candidates(text: str, known: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """Start and end of groups with digits that single spaces join, clear of known spans."""
    runs: list[list[int]] = []
    k = 0
    for m in _GROUP.finditer(text):
        a, b = m.span()
        inner = a + len(m[0]) - len(m[0].lstrip(_EDGES)), a + len(m[0].rstrip(_EDGES))
        while k < len(known) and known[k][2] <= inner[0]:
            k += 1
        if k < len(known) and known[k][0] < inner[1]:
            continue
        if runs and runs[-1][1] == a - 1 and text[a - 1] == " " and text[a - 2] not in ".,;:!?":
            runs[-1][1] = b
        else:
            runs.append([a, b])
    for a, b in runs:
        start = a + len(text[a:b]) - len(text[a:b].lstrip(_EDGES))
        end = start + len(text[start:b].rstrip(_EDGES))
        # a bracket stays if its other half is inside
        if start > a and text[start - 1] == "(" and ")" in text[start:end]:
            start -= 1
        elif end < b and text[end] == ")" and "(" in text[start:end]:
            end += 1
        if end - start > 5 and len(_DIGIT.findall(text, start, end)) > 2:
            yield start, end


def _instances(text: str, known: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, str, str, bool]]:
    """Start, end, pattern, value and seed flag of known spans and of other candidates."""
    for start, _, end in known:
        if pattern := _context(text, start):
            yield start, end, pattern, text[start:end], True
    for start, end in _candidates(text, known):
        if pattern := _context(text, start):
            yield start, end, pattern, text[start:end], False


def find_personal_data(docs: DataFrame, rounds: int = 3, least_values: int = 5, trust: float = 0.7) -> DataFrame:
    """Find personal data in whole texts, and learn from it where unseen identifiers stand.

    Known forms are ``email``, ``ip`` addresses, payment ``card`` numbers (Luhn) and ``phone``
    numbers.  They seed a bootstrap: the two words before a span are its pattern, and every
    other value with three digits or more is a candidate, also if single spaces divide it.  Spark scores the graph of patterns
    and distinct values for ``rounds`` rounds: a pattern by the mean score of its values, a
    candidate by its best pattern, seeds always by one.  Candidates behind a pattern with
    ``least_values`` values or more and a score of ``trust`` or more are ``found``.  Values count
    once however often copies repeat them, and sums combine before each shuffle.

    Returns ``doc_id`` and ``spans``, an array of ``start``, ``kind``, ``end`` (characters, end
    exclusive; ``kind`` indexes ``KINDS``), sorted, for each row.  A null text has none; rows
    repeated with the same ``doc_id`` and text have the same; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
    instance = pa.struct(
        [("start", pa.int32()), ("end", pa.int32()), ("pattern", pa.string()), ("value", pa.string()), ("seed", pa.bool_())]
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, instances = [], []
            for text in batch.column("text"):
                text = text.as_py()
                known = known_spans(text)
                spans.append([dict(zip(("start", "kind", "end"), s)) for s in known])
                instances.append([dict(zip(("start", "end", "pattern", "value", "seed"), x)) for x in _instances(text, known)])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "doc", "version")), pa.array(spans, pa.list_(span)), pa.array(instances, pa.list_(instance))],
                ["doc_id", "doc", "version", "spans", "instances"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {kind}, doc long, version int, spans array<struct<start: int, kind: int, end: int>>,"
        " instances array<struct<start: int, end: int, pattern: string, value: string, seed: boolean>>"
    )
    path = fresh_dir(spark, "personal-data")
    identified(docs).mapInArrow(run, schema).write.parquet(path)
    table = spark.read.schema(schema).parquet(path)

    instances = table.select("doc", "version", F.inline("instances"))
    edges = instances.groupBy("pattern", "value").agg(F.max(F.col("seed").cast("double")).alias("score")).checkpoint()
    scored = edges.groupBy("pattern").agg(F.avg("score").alias("trust"), F.count("*").alias("n")).where(F.col("n") >= least_values)
    for _ in range(rounds - 1):
        best = edges.join(scored, "pattern").groupBy("value").agg(F.max("trust").alias("best"))
        scored = (
            edges.join(best, "value", "left")
            .groupBy("pattern")
            .agg(F.avg(F.expr("greatest(score, coalesce(best, 0))")).alias("trust"), F.count("*").alias("n"))
            .where(F.col("n") >= least_values)
            .checkpoint()
        )
    trusted = scored.where(F.col("trust") >= trust).select("pattern")
    found = (
        instances.where("not seed").join(trusted, "pattern", "left_semi")
        .groupBy("doc", "version")
        .agg(F.collect_set(F.struct("start", F.lit(KINDS.index("found")).alias("kind"), "end")).alias("found"))
    )
    joined = table.select("doc_id", "doc", "version", "spans").join(found, ["doc", "version"], "left")
    return joined.select("doc_id", F.expr("sort_array(CASE WHEN found IS NULL THEN spans ELSE concat(spans, found) END)").alias("spans"))
