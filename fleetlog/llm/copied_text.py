"""Removal of every long byte string that occurs more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlog.config import fresh_dir
from fleetlog.llm import spans
from fleetlog.llm.documents import identified
from fleetlog.llm.sketch import sketch_items

# About so many suffixes of one name are compared together in a task's memory.
TOGETHER = 20_000

_SUFFIXES = "name long, area long, copies int, doc long, version int, start int, end int, body binary"
_REPEATS = "name long, hash long, weight int, doc long, version int, start int, end int"


class _Sampled:
    """The sampled suffixes of some texts, and for each the area that it answers for."""

    def __init__(self, texts: spans.Texts, values: np.ndarray, length: int, prefix: int):
        self.data = values[texts.data]
        self.names = np.zeros(0, np.uint64)
        self.picked = np.zeros(0, np.int64)
        begin, owner = spans.windows(texts.offsets, length)
        if not len(begin):
            return
        at = np.arange(len(self.data) - prefix + 1)
        grams = spans.range_hashes(self.data, at, at + prefix)
        low = spans.minimizers(grams, begin, length - prefix + 1)
        self.picked = grams[spans.picked(grams, begin, low, length - prefix + 1)]
        # strings sample the same suffix until it, the first of its name, starts before them
        left = (low[1:] != low[:-1]) | (owner[1:] != owner[:-1]) | (grams[begin[:-1]] == low[:-1])
        new = np.flatnonzero(np.r_[True, left])
        self.names, self.owner, self.start = low[new], owner[new], begin[new]
        self.count = np.diff(np.r_[new, len(begin)])


def drop_copied_text(
    docs: DataFrame, length: int = 200, prefix: int = 100, width_bits: int = 27, together: int = TOGETHER
) -> DataFrame:
    """Drop each byte in a string of ``length`` bytes that also starts anywhere else.

    Texts are UTF-8 bytes and matches never cross documents.  Every copy goes, the first
    included, overlaps count, and strings are judged on the texts as given.

    Only a content-defined sample of suffixes is ordered, about one in fifty bytes: of the
    suffixes starting in a string of ``length`` bytes, the one whose first ``prefix`` bytes
    hash lowest.  Equal strings sample equal suffixes, so a string can only repeat where its
    suffix's name, that hash, does.

    1. A fixed-size sketch of the names drops suffixes that occur once.
    2. The rest are written to a table.  Where all suffixes of a name have the same
       surroundings, the whole area is copied.
    3. Otherwise Spark sorts the suffixes by name, spilling to disk, and the strings that
       contain each one are induced from it and compared within its name.

    Of equal areas in one batch only the first is sent on.  A name with more than ``together``
    surroundings is compared in several groups, and what these find is summed by string, so
    no group outgrows a task.

    Returns ``doc_id``, ``kept`` (binary: the remaining bytes), ``n_bytes``, ``n_removed`` and
    ``n_spans`` (maximal removed runs) for each row.  A null text has no bytes; rows repeated
    with the same ``doc_id`` and text are copies of one another; an empty table gives an
    empty result.
    """
    rows = identified(docs)
    spark = docs.sparkSession
    values = spans.byte_values(2)

    def names(batch: pa.RecordBatch) -> np.ndarray:
        found = [_Sampled(t, values, length, prefix).picked for t in spans.pieces(batch.column("text"))]
        return np.concatenate([np.zeros(0, np.uint64), *found])

    sketch = spark.sparkContext.broadcast(sketch_items(rows.select("text"), names, width_bits=width_bits))

    def suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, parts = [], []
            for texts in spans.pieces(batch.column("text")):
                s = _Sampled(texts, values, length, prefix)
                may = np.flatnonzero(sketch.value.passes(s.names))
                if len(may):
                    start, end = s.start[may], s.start[may] + s.count[may] + length - 1
                    area = spans.range_hashes(s.data, start, end)
                    row = s.owner[may] + texts.first
                    parts.append((s.names[may], area, row, start, end, texts.offsets[s.owner[may]], np.full(len(may), len(held))))
                    held.append(texts.data)
            if parts:
                yield _first_copies(*(np.concatenate(x) for x in zip(*parts)), held, batch)

    path = fresh_dir(spark, "suffixes")
    sampled = rows.select("doc", "version", "text").mapInArrow(suffixes, _SUFFIXES)
    sampled.write.option("compression", "zstd").parquet(path)
    table = spark.read.schema(_SUFFIXES).parquet(path)
    named = (
        table.where("copies > 0").groupBy("name")
        .agg(
            F.sum("copies").alias("total"),
            (F.min("area") != F.max("area")).alias("mixed"),
            F.ceil(F.count("*") / together).alias("groups"),
        )
        .where("total > 1")
    )
    place = ["doc", "version", "start", "end"]
    settled = table.where("copies = 0").select(*place)
    alike = table.where("copies = 1").join(named.where("not mixed"), "name", "left_semi").select(*place)
    mixed = named.where("mixed").select("name", "groups")
    # the rows carry text: a filter of fixed size keeps most of them out of the join
    chosen = spark.sparkContext.broadcast(
        sketch_items(mixed.select("name"), lambda b: b.column("name").to_numpy().view(np.uint64), least=1, width_bits=width_bits)
    )

    def passing(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(chosen.value.passes(batch.column("name").to_numpy().view(np.uint64))))

    compared = (
        table.where("copies > 0")
        .mapInArrow(passing, _SUFFIXES)
        .join(mixed, "name")
        .selectExpr("name", "pmod(area, groups) AS slot", "groups > 1 AS several", "copies", "doc", "version", "start", "body")
        .repartition("name", "slot")
        .sortWithinPartitions("name", "slot")
        .mapInArrow(lambda batches: _compare(batches, values, length), _REPEATS)
    )
    weight = F.sum("weight").over(Window.partitionBy("name", "hash"))
    induced = compared.withColumn("total", weight).where("total > 1").select("doc", "version", "start", "end")
    ranges = (
        settled.unionByName(alike).unionByName(induced)
        .groupBy("doc", "version").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    )

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in spans.pieces(batch.column("text")):
                part = batch.column("ranges").slice(texts.first, len(texts))
                owner = np.repeat(np.arange(len(texts)), part.value_lengths().fill_null(0).to_numpy())
                start, end = (part.flatten().field(c).to_numpy() + texts.offsets[owner] for c in ("start", "end"))
                gone = spans.covered(len(texts.data), start, end)
                head = gone.copy()
                head[1:] &= ~gone[:-1]
                full = texts.offsets[:-1][np.diff(texts.offsets) > 0]
                head[full] = gone[full]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(texts.first, len(texts)),
                        spans.select_bytes(texts, texts.data, ~gone, pa.binary()),
                        pa.array(np.diff(texts.offsets)),
                        pa.array(spans.per_text(gone, texts.offsets)),
                        pa.array(spans.per_text(head, texts.offsets)),
                    ],
                    ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        rows.join(ranges, ["doc", "version"], "left")
        .select("doc_id", "text", "ranges")
        .mapInArrow(cut, f"doc_id {kind}, kept binary, n_bytes long, n_removed long, n_spans long")
    )


def _first_copies(name, area, row, start, end, offset, piece, held: list[np.ndarray], batch: pa.RecordBatch) -> pa.RecordBatch:
    """One suffix row for each distinct area in a batch, and ranges of areas copied within it.

    Suffix rows count one or two copies; range rows, which need no comparison, count none.
    """
    order = np.lexsort((area, name))
    new = np.flatnonzero(np.r_[True, (name[order[1:]] != name[order[:-1]]) | (area[order[1:]] != area[order[:-1]])])
    copies = np.diff(np.r_[new, len(order)])
    one = order[new]
    known = np.sort(order[np.repeat(copies > 1, copies)])  # in the order of rows and starts
    begin, stop = start[known] - offset[known], end[known] - offset[known]
    head = np.flatnonzero(np.r_[True, (row[known[1:]] != row[known[:-1]]) | (begin[1:] > stop[:-1])][: len(known)])
    tail = np.r_[head[1:], len(known)][: len(head)] - 1
    own = pa.array(np.r_[row[one], row[known[head]]])
    none = np.zeros(len(head), np.int64)
    body = [held[p][a:b].tobytes() for p, a, b in zip(piece[one].tolist(), start[one].tolist(), end[one].tolist())]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.r_[name[one].view(np.int64), none]),
            pa.array(np.r_[area[one].view(np.int64), none]),
            pa.array(np.r_[np.minimum(copies, 2), none].astype(np.int32)),
            batch.column("doc").take(own),
            batch.column("version").take(own),
            pa.array(np.r_[start[one] - offset[one], begin[head]].astype(np.int32)),
            pa.array(np.r_[end[one] - offset[one], stop[tail]].astype(np.int32)),
            pa.array(body + [None] * len(head), pa.binary()),
        ],
        ["name", "area", "copies", "doc", "version", "start", "end", "body"],
    )


def _compare(batches: Iterable[pa.RecordBatch], values: np.ndarray, length: int) -> Iterator[pa.RecordBatch]:
    """Compare the strings around the suffixes of each group; groups follow one another."""
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rest = rows if rest is None else pa.concat_tables([rest, rows])
        name, slot = rest.column("name").to_numpy(), rest.column("slot").to_numpy()
        whole = int(np.argmax((name == name[-1]) & (slot == slot[-1]))) if len(name) else 0
        if whole:
            yield _strings(rest.slice(0, whole), values, length)
            rest = rest.slice(whole)
    if rest is not None and len(rest):
        yield _strings(rest, values, length)


def _strings(rows: pa.Table, values: np.ndarray, length: int) -> pa.RecordBatch:
    """Repeated strings among whole groups of ``rows``, as ranges with weight two.

    Of a group that is one of several for its name, strings seen once are passed on with
    weight one and one of each repeated string with weight two, for the other groups.
    """
    rows = rows.combine_chunks()
    name, slot, several, copies, doc, version, start = (
        rows.column(c).to_numpy() for c in ("name", "slot", "several", "copies", "doc", "version", "start")
    )
    (texts,) = spans.pieces(rows.column("body").chunk(0), limit=1 << 40)
    begin, owner = spans.windows(texts.offsets, length)
    hashes = spans.range_hashes(values[texts.data], begin, begin + length)
    order = np.lexsort((hashes, slot[owner], name[owner]))
    h, o = hashes[order], owner[order]
    new = np.flatnonzero(np.r_[True, (h[1:] != h[:-1]) | (name[o[1:]] != name[o[:-1]]) | (slot[o[1:]] != slot[o[:-1]])])
    total = np.add.reduceat(copies[o], new)
    repeated = np.zeros(len(h), dtype=bool)
    repeated[order] = np.repeat(total > 1, np.diff(np.r_[new, len(h)]))
    tell = order[new]  # one of each string
    tell = tell[several[owner[tell]]]
    # neighbouring repeated strings around one suffix become one range
    r = np.flatnonzero(repeated & (copies[owner] == 1))
    head = np.flatnonzero(np.r_[True, (owner[r[1:]] != owner[r[:-1]]) | (r[1:] != r[:-1] + 1)][: len(r)])
    first, last = r[head], r[np.r_[head[1:], len(r)][: len(head)] - 1]
    salt = spans.mix(np.arange(len(head), dtype=np.uint64) + name[owner[first]].astype(np.uint64)).view(np.int64)
    own = np.r_[owner[tell], owner[first]]
    at = start[own] - texts.offsets[own]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.r_[name[owner[tell]], salt]),
            pa.array(np.r_[hashes[tell].view(np.int64), salt]),
            pa.array(np.r_[np.where(repeated[tell], 2, 1), np.full(len(head), 2)].astype(np.int32)),
            pa.array(doc[own]),
            pa.array(version[own]),
            pa.array((np.r_[begin[tell], begin[first]] + at).astype(np.int32)),
            pa.array((np.r_[begin[tell], begin[last]] + at + length).astype(np.int32)),
        ],
        ["name", "hash", "weight", "doc", "version", "start", "end"],
    )
