"""Count-min sketches of hashed items, built in parts and merged by Spark.

Every part counts its items in ``depth`` rows of ``2**width_bits`` cells.  A cell counts all
items that fall into it, so the smallest of an item's cells never underestimates its count.
Counts stop at two, which is all that "occurs at least twice" needs; merged, a cell is one
bit.  The merged sketch therefore has a fixed size, ``depth * 2**width_bits / 8`` bytes,
whatever the size of the input, and may be broadcast.  A fuller sketch lets more items pass
and never stops one that occurs often enough.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetlog.llm.spans import mix

_BLOCK_BITS = 16


def cells(items: np.ndarray, row: int, width_bits: int) -> np.ndarray:
    """The items' cells in one row of the sketch; rows lie one after another."""
    spot = mix(items + np.uint64(0xA5A5A5A5 * (row + 1))) >> np.uint64(64 - width_bits)
    return spot.astype(np.int64) + (row << width_bits)


class Sketch:
    """Answers whether an item may have been seen often enough; "no" is always right."""

    def __init__(self, bits: np.ndarray, width_bits: int, depth: int):
        self.bits, self.width_bits, self.depth = bits, width_bits, depth

    def passes(self, items: np.ndarray) -> np.ndarray:
        out = np.ones(len(items), dtype=bool)
        for row in range(self.depth):
            at = cells(items, row, self.width_bits)
            out &= (self.bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
        return out


def _count(items: np.ndarray, width_bits: int, depth: int) -> pa.RecordBatch:
    """A part's occupied cells, by block: those hit, and those hit twice or more."""
    at = np.sort(np.concatenate([cells(items, row, width_bits) for row in range(depth)]))
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]]) if len(at) else np.zeros(0, np.int64)
    hit, often = at[first], at[first][np.diff(np.r_[first, len(at)]) > 1]
    blocks = np.unique(hit >> _BLOCK_BITS)

    def packed(x: np.ndarray) -> pa.Array:
        ends = np.searchsorted(x, np.r_[blocks, blocks[-1:] + 1] << _BLOCK_BITS) if len(blocks) else np.zeros(1)
        ends[1:] = np.searchsorted(x, (blocks + 1) << _BLOCK_BITS)
        offsets = (2 * ends).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(blocks), [None, pa.py_buffer(offsets), pa.py_buffer(x.astype(np.uint16))])

    return pa.RecordBatch.from_arrays([pa.array(blocks, pa.int32()), packed(hit), packed(often)], ["block", "hit", "often"])


def _merge(batches: Iterable[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """One bit per cell for each block; the parts of a block follow one another."""
    schema = pa.schema([("block", pa.int32()), ("bits", pa.binary())])
    block, hit, often = None, None, None
    done: list[tuple[int, bytes]] = []

    def flush() -> None:
        done.append((block, np.packbits(hit if least == 1 else often, bitorder="little").tobytes()))

    for batch in batches:
        for b, h, o in zip(*(c.to_pylist() for c in batch.columns)):
            if b != block:
                if block is not None:
                    flush()
                block, hit, often = b, np.zeros(1 << _BLOCK_BITS, bool), np.zeros(1 << _BLOCK_BITS, bool)
            now = np.frombuffer(h, np.uint16)
            often[now[hit[now]]] = True
            often[np.frombuffer(o, np.uint16)] = True
            hit[now] = True
        if len(done) >= 256:
            yield pa.RecordBatch.from_pylist([dict(zip(("block", "bits"), x)) for x in done], schema=schema)
            done = []
    if block is not None:
        flush()
        yield pa.RecordBatch.from_pylist([dict(zip(("block", "bits"), x)) for x in done], schema=schema)


def sketch_items(
    frame: DataFrame, items: Callable[[pa.RecordBatch], np.ndarray], least: int = 2, width_bits: int = 27, depth: int = 2
) -> Sketch:
    """The merged sketch of the items that ``items`` hashes from each batch of ``frame``.

    ``least`` is 1 or 2: the count from which an item passes.
    """

    def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _count(items(batch), width_bits, depth)

    counted = frame.mapInArrow(parts, "block int, hit binary, often binary")
    merged = counted.repartition("block").sortWithinPartitions("block").mapInArrow(
        lambda batches: _merge(batches, least), "block int, bits binary"
    )
    size = 1 << (_BLOCK_BITS - 3)
    bits = np.zeros(((depth << width_bits) >> 3) + size, dtype=np.uint8)
    for block, part in merged.toLocalIterator():
        bits[block * size : (block + 1) * size] = np.frombuffer(part, np.uint8)
    return Sketch(bits, width_bits, depth)
