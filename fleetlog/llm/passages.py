"""Removal of word passages that already occur earlier in a corpus."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlog.llm import spans
from fleetlog.llm.documents import identified
from fleetlog.llm.sketch import sketch_items

# ``place`` holds the first word's index in its high half and the version in its low half: these
# rows are most of what is shuffled.  Only ranges known to be repeats have an ``end``.
_FOUND = "hash long, gram int, doc long, place long, end int"
_VERSION = 0xFFFFFFFF


def _windows(texts: spans.Texts, values: np.ndarray, window: int, gram: int):
    """Every window's first word, text, hash and smallest gram hash; all gram hashes; texts' first words."""
    starts, ends, first = spans.words(texts)
    hashes = spans.range_hashes(values[texts.data], starts, ends)
    begin, owner = spans.windows(first, window)
    if not len(begin):
        none = np.zeros(0, np.uint64)
        return begin, owner, none, none, none, first
    at = np.arange(len(hashes) - gram + 1)
    grams = spans.range_hashes(hashes, at, at + gram)
    low = spans.minimizers(grams, begin, window - gram + 1)
    return begin, owner, spans.range_hashes(hashes, begin, begin + window), low, grams, first


def drop_repeated_passages(docs: DataFrame, window: int = 20, gram: int = 10, width_bits: int = 27) -> DataFrame:
    """Drop each word in a window of ``window`` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or before it in the same one.
    Windows are judged on the texts as given, not on what is left of them.  Words are what
    ASCII white space separates.

    A count-min sketch first counts, for each window, its gram with the smallest hash.  That
    gram occurs wherever the window does, so the sketch never underestimates a window.  The
    second pass groups only windows that the sketch estimates as repeated, by 96 bits of
    hash, and keeps the earliest.  Of equal windows in one batch only the first is sent on,
    so a passage that a third of the corpus shares makes one row per batch, not per document.

    Returns ``doc_id``, ``text`` (kept words, one space apart), ``n_words`` and ``n_removed``
    for each row.  A null text has no words; a null ``doc_id`` counts as the largest; rows with
    equal ``doc_id`` and text lose the same words; an empty table gives an empty result.
    """
    rows = identified(docs)
    values = spans.byte_values(1)

    def grams(batch: pa.RecordBatch) -> np.ndarray:
        out = [np.zeros(0, np.uint64)]
        for texts in spans.pieces(batch.column("text")):
            begin, _, _, low, hashes, _ = _windows(texts, values, window, gram)
            out.append(hashes[spans.picked(hashes, begin, low, window - gram + 1)] if len(low) else low)
        return np.concatenate(out)

    sketch = docs.sparkSession.sparkContext.broadcast(sketch_items(rows.select("text"), grams, width_bits=width_bits))

    def candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, version = (batch.column(c).to_numpy() for c in ("doc", "version"))
            parts = []
            for texts in spans.pieces(batch.column("text")):
                begin, owner, whole, low, _, first = _windows(texts, values, window, gram)
                may = np.flatnonzero(sketch.value.passes(low))
                start = (begin[may] - first[owner[may]]).astype(np.int32)
                parts.append((low[may], whole[may], (owner[may] + texts.first).astype(np.int32), start))
            if parts:
                yield _settle(*(np.concatenate(x) for x in zip(*parts)), doc, version, window)

    found = rows.select("doc", "version", "text").mapInArrow(candidates, _FOUND)
    earliest = F.min(F.struct("doc", "place")).over(Window.partitionBy("hash", "gram"))
    start = F.expr("cast(shiftright(place, 32) AS int)")
    repeated = found.withColumn("earliest", earliest).where(
        "end IS NOT NULL OR doc > earliest.doc OR shiftright(place, 32) > shiftright(earliest.place, 32)"
    )
    ranges = repeated.groupBy("doc", F.col("place").bitwiseAND(F.lit(_VERSION)).alias("version")).agg(
        F.collect_list(F.when(F.isnull("end"), start)).alias("single"),
        F.collect_list(F.when(F.isnotnull("end"), F.struct(start.alias("start"), "end"))).alias("runs"),
    )

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            single, runs = batch.column("single"), batch.column("runs")
            for texts in spans.pieces(batch.column("text")):
                starts, ends, first = spans.words(texts)
                a, at = _listed(single, texts)
                b, bt = _listed(runs, texts)
                begin = np.r_[a.to_numpy(zero_copy_only=False) + first[at], b.field("start").to_numpy() + first[bt]]
                end = np.r_[a.to_numpy(zero_copy_only=False) + first[at] + window, b.field("end").to_numpy() + first[bt]]
                gone = spans.covered(len(starts), begin.astype(np.int64), end.astype(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(texts.first, len(texts)),
                        _joined(texts, starts, ends, first, ~gone),
                        pa.array(np.diff(first)),
                        pa.array(spans.per_text(gone, first)),
                    ],
                    ["doc_id", "text", "n_words", "n_removed"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        rows.withColumn("version", F.col("version").cast("long").bitwiseAND(F.lit(_VERSION)))
        .join(ranges, ["doc", "version"], "left")
        .select("doc_id", "text", "single", "runs")
        .mapInArrow(cut, f"doc_id {kind}, text string, n_words long, n_removed long")
    )


def _settle(gram, whole, owner, start, doc, version, window) -> pa.RecordBatch:
    """Of equal windows in a batch, the earliest as a row to compare and the rest as known ranges."""
    rank = np.unique(doc, return_inverse=True)[1].astype(np.int32)
    order = np.lexsort((start, rank[owner], whole))
    gram, whole, owner, start = gram[order], whole[order], owner[order], start[order]
    new = np.r_[True, (whole[1:] != whole[:-1]) | (gram[1:] != gram[:-1])][: len(whole)]
    lead = np.flatnonzero(new)[np.cumsum(new) - 1] if len(new) else new
    later = (rank[owner] > rank[owner[lead]]) | (start > start[lead])
    alike = ~new & ~later
    alike[1:] &= version[owner[1:]] == version[owner[:-1]]
    send = ~later & ~alike
    # known repeats: neighbouring starts in one row of the table become one range
    o, s = owner[later], start[later]
    order = np.lexsort((s, o))
    o, s = o[order], s[order]
    head = np.flatnonzero(np.r_[True, (o[1:] != o[:-1]) | (s[1:] > s[:-1] + window)][: len(o)])
    tail = np.r_[head[1:], len(o)][: len(head)] - 1
    own, begin, end = o[head], s[head], s[tail] + window
    sent, at = np.flatnonzero(send), owner[send]
    salt = spans.mix(np.arange(len(own), dtype=np.uint64) + doc[own].astype(np.uint64) * np.uint64(1 << 20))
    place = np.r_[start[sent], begin].astype(np.int64) << 32 | np.r_[version[at], version[own]].astype(np.int64) & _VERSION
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.r_[whole[sent], salt].astype(np.uint64).view(np.int64)),
            pa.array((np.r_[gram[sent], salt].astype(np.uint64) >> np.uint64(32)).astype(np.uint32).view(np.int32)),
            pa.array(np.r_[doc[at], doc[own]]),
            pa.array(place),
            pa.array(np.r_[np.zeros(len(sent), np.int32), end.astype(np.int32)], mask=np.r_[np.ones(len(sent), bool), np.zeros(len(own), bool)]),
        ],
        ["hash", "gram", "doc", "place", "end"],
    )


def _listed(column: pa.Array, texts: spans.Texts) -> tuple[pa.Array, np.ndarray]:
    """The items of a list column's rows that belong to ``texts``, and each item's text."""
    part = column.slice(texts.first, len(texts))
    counts = part.value_lengths().fill_null(0).to_numpy()
    return part.flatten(), np.repeat(np.arange(len(texts)), counts)


def _joined(texts: spans.Texts, starts, ends, first, keep) -> pa.Array:
    """The kept words of each text, one space apart."""
    text = np.repeat(np.arange(len(texts)), np.diff(first))[keep]
    starts, ends = starts[keep], ends[keep]
    more = np.r_[text[1:] == text[:-1], False][: len(text)]
    data = texts.data.copy()
    data[ends[more]] = 0x20
    return spans.select_bytes(texts, data, spans.covered(len(data), starts, ends + more), pa.string())
