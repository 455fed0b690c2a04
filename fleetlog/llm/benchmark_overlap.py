"""Detection of benchmark passages inside training documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlog.llm import spans
from fleetlog.llm.documents import identified
from fleetlog.llm.sketch import sketch_items

_VALUES = spans.byte_values(3)


def _hashed(texts: spans.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words, and each text's first word."""
    data = spans.LOWER[texts.data]
    starts, ends, first = spans.words(texts, spans.LETTER_BYTES)
    return spans.range_hashes(_VALUES[data], starts, ends), first


def _windows(words: np.ndarray, first: np.ndarray, size: int, gram: int):
    """Start, text, fingerprint and hash of every window of ``size`` words.

    The fingerprint is the smallest hash of the ``gram``-word sequences in the window.
    """
    begin, owner = spans.windows(first, size)
    if not len(begin):
        return begin, owner, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    gram = min(gram, size)
    at = np.arange(len(words) - gram + 1)
    grams = spans.range_hashes(words, at, at + gram)
    return begin, owner, spans.minimizers(grams, begin, size - gram + 1), spans.range_hashes(words, begin, begin + size)


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5) -> DataFrame:
    """Find every word of ``docs`` inside a passage of ``window`` words from a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared with A-Z in
    lower case.  An item shorter than the window is one passage as a whole; an item without
    words has none.

    Winnowing keeps the smallest hash of the ``gram``-word sequences in each window as its
    fingerprint, so a shared window always shares its fingerprint.  Windows whose fingerprint
    is in a fixed-size filter of the benchmark's are joined with the benchmark's windows on
    fingerprint and whole window.

    Returns ``doc_id``, ``doc``, ``version``, ``n_words``, ``n_hit`` (words in such passages) and
    ``items`` (their items' ids as sorted strings) for each row.  Null texts have no words,
    null items no passages, and items without an id hit words but are not listed.
    """
    spark = docs.sparkSession
    rows = identified(docs)

    def passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in spans.pieces(batch.column("text")):
                words, first = _hashed(texts)
                sizes = np.minimum(np.diff(first), window)
                for size in np.unique(sizes[sizes > 0]):
                    begin, owner, print_, whole = _windows(words, first, int(size), gram)
                    own = np.flatnonzero(sizes[owner] == size)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(print_[own].view(np.int64)),
                            pa.array(whole[own].view(np.int64)),
                            pa.array(np.full(len(own), size, np.int32)),
                            batch.column("item_id").take(pa.array(owner[own] + texts.first)),
                        ],
                        ["print", "whole", "size", "item_id"],
                    )

    items = (
        benchmark.select(F.col("item_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
        .mapInArrow(passages, "print long, whole long, size int, item_id string")
        .distinct()
    )
    sizes = sorted(r[0] for r in items.select("size").distinct().collect())  # at most ``window`` numbers
    sketch = spark.sparkContext.broadcast(
        sketch_items(items.select("print"), lambda b: b.column("print").to_numpy().view(np.uint64), least=1, width_bits=25)
    )

    def candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in spans.pieces(batch.column("text")):
                words, first = _hashed(texts)
                for size in sizes:
                    begin, owner, print_, whole = _windows(words, first, size, gram)
                    may = np.flatnonzero(sketch.value.passes(print_))
                    at = pa.array(owner[may] + texts.first)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(print_[may].view(np.int64)),
                            pa.array(whole[may].view(np.int64)),
                            pa.array(np.full(len(may), size, np.int32)),
                            batch.column("doc").take(at),
                            batch.column("version").take(at),
                            pa.array((begin[may] - first[owner[may]]).astype(np.int32)),
                        ],
                        ["print", "whole", "size", "doc", "version", "start"],
                    )

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = [np.diff(spans.words(t, spans.LETTER_BYTES)[2]) for t in spans.pieces(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "doc", "version")), pa.array(np.concatenate([np.zeros(0, np.int64), *n]))],
                ["doc_id", "doc", "version", "n_words"],
            )

    found = rows.select("doc", "version", "text").mapInArrow(
        candidates, "print long, whole long, size int, doc long, version int, start int"
    )
    hits = (
        found.join(items, ["print", "whole", "size"])
        .groupBy("doc", "version")
        .agg(
            F.collect_set(F.struct("start", "size")).alias("hits"),
            F.array_sort(F.collect_set("item_id")).alias("items"),
        )
        .withColumn(
            "n_hit",
            F.expr("size(array_distinct(flatten(transform(hits, h -> sequence(h.start, h.start + h.size - 1)))))"),
        )
    )
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        rows.mapInArrow(counted, f"doc_id {kind}, doc long, version int, n_words long")
        .join(hits, ["doc", "version"], "left")
        .select(
            "doc_id", "doc", "version", "n_words",
            F.coalesce(F.col("n_hit").cast("long"), F.lit(0)).alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
    )
