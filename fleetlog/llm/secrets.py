"""Credentials in texts: known forms, and values that would be hard to guess."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlog.config import fresh_dir

# Known forms in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "guess")
_ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ASSIGN_WORDS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

# A name with what sets its value off, the words that make the value a likely credential, and the value.
_NAMED = re.compile(r"""(?a)(?<![\w-])([\w-]++)["']?\s{0,9}(?:[:=]{1,2}|\b[iI][sS]\b)\s{0,9}["']?""")
_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_CREDENTIAL = re.compile(r"(?:[a-z]*(?:password|passphrase|passcode|passwd|pwd|secret|token|credential|(?:api|access|private|client)key)|pass|auth|login|pin)s?")
_KEYS = frozenset("api access private client".split())
_VALUE = re.compile(r"""[^\s"']{6,}""")
_CONTEXT_WORDS = ("pass", "pwd", "secret", "token", "credential", "auth", "login", "pin", "key")
# Web addresses without a user, a query or a fragment, and mail addresses: what they say is public.
_ADDRESS = re.compile(r"(?i:[a-z][a-z0-9+.-]*://[^\s?#@]+|(?:mailto:)?[\w.+-]+@[\w-]+(?:\.[\w-]+)+)")

_DATE = re.compile(r"(?:19|20)\d\d[-/._]?(?:0\d|1[0-2])[-/._]?[0-3]\d|[0-3]\d[-/._]?(?:0\d|1[0-2])[-/._]?(?:19|20)\d\d|(?:19|20)\d\d")
_WALKS = ("`1234567890-=", "qwertyuiop[]\\", "asdfghjkl;'", "zxcvbnm,./", "1qaz2wsx3edc4rfv5tgb6yhn7ujm8ik,9ol.0p;/")
_WALKS += tuple(w[::-1] for w in _WALKS)
_SYLLABLE = re.compile(r"[b-df-hj-np-tv-z]{1,2}[aeiouy]{1,2}[b-df-hj-np-tv-z]?")  # in names and words that the corpus has once
_WORD = re.compile(r"[^\W\d_]{3,}")


def guess_cost(value: str, ranks: dict[str, int]) -> float:
    """Decimal logarithm of the guesses that the cheapest way to build ``value`` takes.

    Dynamic programming over segmentations into words (by rank), syllables, dates, repeated
    characters, keyboard walks and single characters tried by brute force.
    """
    low = value.lower()
    dates = {m.span() for m in (_DATE.match(value, k) for k in range(len(value))) if m}
    best = [0.0] + [math.inf] * len(value)
    for end in range(1, len(value) + 1):
        c = value[end - 1]
        single = 1.0 if c.isdigit() else 1.42 if c.isalpha() else 1.52
        best[end] = best[end - 1] + single
        for start in range(max(0, end - 24), end - 2):
            part = low[start:end]
            cost = math.inf
            if part in ranks:
                cost = math.log10(ranks[part] + 1) + (0.3 if value[start:end] != part else 0)
            if part == part[0] * len(part):
                cost = min(cost, math.log10(95 * len(part)))
            if len(part) > 3 and any(part in w for w in _WALKS):
                cost = min(cost, math.log10(94 * len(part)))
            if end - start < 6 and value[start + 1 : end].islower() and _SYLLABLE.fullmatch(part):
                cost = min(cost, 2.0)
            if (start, end) in dates:
                cost = min(cost, 2.1 if end - start == 4 else 4.6)
            best[end] = min(best[end], best[start] + cost + 0.3)
    return best[-1]


def _names_credential(text: str, start: int, end: int) -> bool:
    """Whether a part of the name there, split at capitals and signs, is a credential word.

    "api key" and the like may begin in the word before the name.
    """
    parts = [p.lower() for p in _PARTS.findall(text, start, end)]
    if any(map(_CREDENTIAL.fullmatch, parts)):
        return True
    if parts and parts[0] == "key" and text[start - 1 : start] == " ":
        parts = [text[max(0, start - 20) : start - 1].lower().rpartition(" ")[2], *parts]
    return any(b in ("key", "keys") and a in _KEYS for a, b in zip(parts, parts[1:]))


def _values(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every value after a credential word, but for values inside others."""
    end = 0
    for m in _NAMED.finditer(text):
        a = m.end()
        if a >= end and _names_credential(text, m.start(1), m.end(1)):
            if value := _VALUE.match(text, a):
                end = value.end()
                b = a + len(value[0].rstrip(".,;:!?)]}>"))
                if b - a >= 6 and not _ADDRESS.fullmatch(text, a, b):
                    yield a, b


def _spans(text: str, least: float) -> tuple[list[tuple[int, int, int]], list[tuple[int, int]]]:
    """Start, kind and end of every credential, and the values that known words may make easy to guess."""
    low = text.lower()
    out = []
    if any(w in low for w in _ASSIGN_WORDS):
        out += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 12]
    if "AKIA" in text:
        out += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    out += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    unsure = []
    if any(w in low for w in _CONTEXT_WORDS):
        known = out[:]
        # every 24 characters cost 0.6 or more, so a long value is hard whatever its words
        enough = 24 * (math.ceil(least / 0.6) + 1)
        for a, b in _values(text):
            if any(s <= a and b <= e for s, _, e in known):
                continue
            if b - a > enough:
                out.append((a, 3, b))
            elif guess_cost(text[a:b], {}) >= least:
                unsure.append((a, b))
    return out, unsure


def word_ranks(docs: DataFrame) -> DataFrame:
    """``word`` and ``rank`` of all words of three letters or more that the corpus has twice or more.

    The rank is one more than the number of commoner words.  Words whose counts differ by less
    than a tenth may share one, which keeps the table of counts to rank small in any corpus.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter[str] = Counter()
            for text in batch.column("text"):
                seen.update(_WORD.findall((text.as_py() or "").lower()))
            yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

    words = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = words.where("n > 1").select("word", F.floor(8 * F.log2("n")).alias("level")).checkpoint()
    commoner = Window.orderBy(F.desc("level")).rowsBetween(Window.unboundedPreceding, -1)
    levels = words.groupBy("level").agg(F.count("*").alias("size"))
    ranks = levels.select("level", (F.coalesce(F.sum("size").over(commoner), F.lit(0)) + 1).alias("rank"))
    return words.join(F.broadcast(ranks), "level").select("word", "rank")


def _easy_values(values: DataFrame, ranks: DataFrame, least: float) -> DataFrame:
    """Each distinct ``value`` that takes under ``10**least`` guesses with the ranked words in it."""

    def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column("value").to_pylist():
                runs = _WORD.findall(value.lower())
                found = {w[k : k + n] for w in runs for n in range(3, min(24, len(w)) + 1) for k in range(len(w) - n + 1)}
                yield pa.RecordBatch.from_arrays([pa.array([value] * len(found), pa.string()), pa.array(found, pa.string())], ["value", "word"])

    def easy(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            kept = [r["value"] for r in rows if guess_cost(r["value"], {w["word"]: w["rank"] for w in r["words"]}) < least]
            yield pa.RecordBatch.from_arrays([pa.array(kept, pa.string())], ["value"])

    return (
        values.select("value").distinct().mapInArrow(parts, "value string, word string")
        .join(ranks, "word")
        .groupBy("value").agg(F.collect_list(F.struct("word", "rank")).alias("words"))
        .mapInArrow(easy, "value string")
    )


def find_secrets(docs: DataFrame, least: float = 10.0) -> DataFrame:
    """Find credentials in whole texts.

    Three known forms: ``assign``, a keyword with a value of 12 characters or more; ``access``,
    access key ids; ``hex``, 16 hexadecimal digits or more.  Besides, a value after a name with a
    credential word in it that no known form covers whole is a ``guess`` if guessing it takes ``10**least`` tries or
    more, by the cheapest segmentation into words, dates, repeats, keyboard walks and
    characters.  The words are all that the corpus has twice or more, joined with the few
    values in question, so ordinary words after "the password is" cost little in any language.

    Names are read part by part, so "author" and "shipping" are no credential words.  Plain web and
    mail addresses are no credentials.

    Returns ``doc_id`` and ``spans``, an array of ``start``, ``end`` (characters, end exclusive) and
    ``kind``, sorted by start, then as listed above.  A null text has no spans; rows are
    independent of one another but for the word ranks; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
    unsure = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("value", pa.string())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, values = [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                sure, rest = _spans(text, least)
                spans.append([{"start": a, "kind": k, "end": b} for a, k, b in sure])
                values.append([{"start": a, "end": b, "value": text[a:b]} for a, b in rest])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(spans, pa.list_(span)), pa.array(values, pa.list_(unsure))],
                ["row", "doc_id", "spans", "values"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"row long, doc_id {kind}, spans array<struct<start: int, kind: int, end: int>>,"
        " values array<struct<start: int, end: int, value: string>>"
    )
    path = fresh_dir(spark, "secrets")
    docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(run, schema).write.parquet(path)
    table = spark.read.schema(schema).parquet(path)

    values = table.select("row", F.inline("values"))
    hard = (
        values.join(_easy_values(values, word_ranks(docs), least), "value", "left_anti")
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", F.lit(KINDS.index("guess")).alias("kind"), "end")).alias("hard"))
    )
    spans = F.expr("sort_array(CASE WHEN hard IS NULL THEN spans ELSE concat(spans, hard) END)")
    names = F.array(*map(F.lit, KINDS))
    named = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.get(names, s["kind"]).alias("kind")))
    return table.select("row", "doc_id", "spans").join(hard, "row", "left").select("doc_id", named.alias("spans"))
