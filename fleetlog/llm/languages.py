"""The language of texts, by the nearest of several centroids for each language."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlog.llm import spans

UNKNOWN = "und"

#: Sequences of two to four bytes are counted in this many buckets.
BUCKETS = 1 << 13
_GRAMS = (2, 3, 4)

#: Texts counted together; a dense table of this many rows bounds a task's memory.
_ROWS = 128
_SIZES = 32

# Digits, punctuation and white space part words; letters and all non-ASCII bytes make them.
_PLAIN = np.where(spans.LETTER_BYTES, np.arange(256), 0x20).astype(np.uint8)
_PLAIN[0x30:0x3A] = 0x20


def _count(texts: spans.Texts) -> np.ndarray:
    """How often each bucket's sequences occur in each text."""
    data = _PLAIN[texts.data]
    owner = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != 0x20) | (data[:-1] != 0x20) | (owner[1:] != owner[:-1])
    data, owner = data[keep].astype(np.uint32), owner[keep]
    places = []
    for size in _GRAMS:
        n = max(len(data) - size + 1, 0)
        code = np.full(n, size, np.uint32)
        for k in range(size):
            code = code * np.uint32(0x01000193) ^ data[k : k + n]
        code = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
        inside = owner[:n] == owner[size - 1 :]
        places.append((owner[:n] * BUCKETS + code)[inside])
    return np.bincount(np.concatenate(places), minlength=len(texts) * BUCKETS).reshape(-1, BUCKETS)


def _counts(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """For runs of texts, the first one's index and their bucket counts; case makes no difference."""
    for first in range(0, len(column), _ROWS):
        for texts in spans.pieces(pc.utf8_lower(column.slice(first, _ROWS))):
            yield first + texts.first, _count(texts)


def _unit(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weighted counts scaled to length one; texts without a sequence stay zero."""
    out = counts * weights
    out /= np.maximum(np.sqrt(np.einsum("ij,ij->i", out, out)), 1e-12)[:, None]
    return out


def _size(counts: np.ndarray) -> np.ndarray:
    """The size class of each text: the logarithm of its number of sequences."""
    return np.minimum(np.log2(counts.sum(1) + 1).astype(int), _SIZES - 1)


def _weights(learned: DataFrame, documents: int) -> np.ndarray:
    """Inverse document frequencies of the buckets over all learned texts."""

    def holders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, counts in _counts(batch.column("text")):
                total += (counts > 0).sum(0)
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total[place])], ["place", "n"])

    found = np.zeros(BUCKETS)
    for place, n in learned.select("text").mapInArrow(holders, "place long, n long").groupBy("place").agg(F.sum("n")).collect():
        found[place] = n
    return (np.log((1 + documents) / (1 + found)) + 1).astype(np.float32)


def _centroids(vectors: np.ndarray, k: int, steps: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``k`` centroids of length one by cosine, and how many vectors each has."""
    places = vectors[np.linspace(0, len(vectors) - 1, min(k, len(vectors))).astype(int)]
    for _ in range(steps):
        near = (vectors @ places.T).argmax(1)
        held = np.bincount(near, minlength=len(places))
        sums = np.stack([vectors[near == j].sum(0) for j in range(len(places))])
        places = np.where(held[:, None] > 0, _unit(sums, np.float32(1)), places)
    return places, held


def _farthest(distance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """For each size class, how far texts of about this size lie from their centroid at most.

    A fifth is added to the 99 % quantile.  Longer texts never get more room than shorter ones.
    """
    out = np.zeros(_SIZES)
    for c in np.unique(size):
        out[c] = 1.2 * np.quantile(distance[abs(size - c) <= 1], 0.99)
    out[size.max() + 1 :] = out[size.max()]
    return np.maximum.accumulate(out[::-1])[::-1]


def identify_languages(
    docs: DataFrame, held_out: Column | None = None, sample: int = 2000, clusters: int = 6, least_share: float = 0.05
) -> DataFrame:
    """Predict the language of every text from centroids learned from ``lang``.

    Texts become counts of short byte sequences, weighted by inverse document frequency and
    scaled to length one.  Each language has up to ``clusters`` centroids, found by k-means in
    about ``sample`` of its texts; frequencies come from all texts that may be learned from.
    Centroids with under ``least_share`` of a language's sample are left out, as they mostly
    gather mislabelled texts.  A text gets the language of the centroid with the greatest
    cosine.

    ``held_out`` says which rows never to learn from, by default those whose CRC-32 of
    ``doc_id`` is divisible by five.  ``lang`` is used for learning only.

    Returns ``doc_id``, ``held_out``, ``lang_pred``, ``score`` (the cosine, 0 to 1) and ``rejected``:
    the text lies farther from its centroid than texts of its size do, so it is probably in
    none of the languages.  A text that is null or has no letter is ``und`` with score 0 and
    rejected; so are all texts if there is nothing to learn from.  Rows without a ``doc_id`` are
    held out by default.
    """
    if held_out is None:
        held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    rows = docs.select("doc_id", "lang", F.coalesce(held_out, F.lit(True)).alias("held_out"), F.coalesce("text", F.lit("")).alias("text"))
    letters = F.col("text").rlike(r"\p{L}")
    learned = rows.where(~F.col("held_out") & F.col("lang").isNotNull() & letters)
    languages = {row["lang"]: row["count"] for row in learned.groupBy("lang").count().collect()}
    weights = _weights(learned, sum(languages.values()))

    def learn(key: tuple[str], group: pd.DataFrame) -> pd.DataFrame:
        column = pa.array(group.sort_values(["spot", "text"])["text"], pa.string())
        parts = [(_unit(counts, weights), _size(counts)) for _, counts in _counts(column)]
        vectors, size = (np.concatenate(x) for x in zip(*parts))
        places, held = _centroids(vectors, clusters)
        places = places[held >= min(least_share * len(vectors), held.max())]
        far = _farthest(1 - (vectors @ places.T).max(1), size)
        return pd.DataFrame({"lang": key[0], "place": list(places), "farthest": [far] * len(places)})

    spot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32))
    chosen = [(F.col("lang") == lang) & (F.col("spot") < int(min(1, sample / n) * (1 << 32))) for lang, n in languages.items()]
    some = learned.withColumn("spot", spot).where(F.coalesce(*[F.when(c, True) for c in chosen], F.lit(False)))
    found = some.groupBy("lang").applyInPandas(learn, "lang string, place array<float>, farthest array<double>")
    found = sorted(found.collect(), key=lambda row: row["lang"]) if languages else []  # a few rows per language
    names = pa.array([row["lang"] for row in found], pa.string())
    places = np.array([row["place"] for row in found], np.float32).reshape(-1, BUCKETS)
    farthest = np.array([row["farthest"] for row in found]).reshape(-1, _SIZES)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score, far = (np.zeros(batch.num_rows, t) for t in (np.int64, float, bool))
            for first, counts in _counts(batch.column("text")):
                cosine = _unit(counts, weights) @ places.T
                at = slice(first, first + len(counts))
                best[at] = cosine.argmax(1)
                score[at] = cosine.max(1).clip(0, 1)
                far[at] = 1 - score[at] > farthest[best[at], _size(counts)]
            lang = pc.if_else(batch.column("letters"), names.take(pa.array(best)), UNKNOWN)
            known = batch.column("letters").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), lang, pa.array(score * known), pa.array(far | ~known)],
                ["doc_id", "held_out", "lang_pred", "score", "rejected"],
            )

    if not found:
        return rows.select(
            "doc_id", "held_out", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected")
        )
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", "held_out", "text", letters.alias("letters")).mapInArrow(
        predict, f"doc_id {kind}, held_out boolean, lang_pred string, score double, rejected boolean"
    )
