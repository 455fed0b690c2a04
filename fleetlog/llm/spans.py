"""Vectorised words, hashes and covered spans over the text column of an Arrow batch.

The helpers work on the UTF-8 bytes of many texts at once, so a task spends its time in
numpy rather than in a loop over words.  ASCII white space never occurs inside a multi-byte
character, so splitting bytes and splitting characters give the same words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Texts are processed in pieces of about this many bytes, which bounds a task's memory;
# one longer text is a piece of its own.
PIECE_BYTES = 1 << 18

_WHITE = np.zeros(256, dtype=bool)
_WHITE[[0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20]] = True
#: Bytes of words that white space separates.
WORD_BYTES = ~_WHITE
#: Bytes of words made of ASCII letters, ASCII digits and all non-ASCII characters.
LETTER_BYTES = np.zeros(256, dtype=bool)
LETTER_BYTES[0x30:0x3A] = LETTER_BYTES[0x61:0x7B] = LETTER_BYTES[0x41:0x5B] = LETTER_BYTES[0x80:] = True
#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_STEP = 0x9E3779B97F4A7C15 | 1
_BACK = pow(_STEP, -1, 1 << 64)


class Texts:
    """The bytes of several texts in a row: text i is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first: int):
        self.data, self.offsets, self.first = data, offsets, first

    def __len__(self) -> int:
        return len(self.offsets) - 1


def pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[Texts]:
    """The texts of a string column in pieces of bounded size; null is an empty text."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield Texts(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at], at)
        at = to


def words(texts: Texts, inside: np.ndarray = WORD_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each text's first word (and the total)."""
    member = inside[texts.data]
    full = np.flatnonzero(np.diff(texts.offsets))
    before = np.zeros(len(member), dtype=bool)
    before[1:] = member[:-1]
    before[texts.offsets[full]] = False
    after = np.zeros(len(member), dtype=bool)
    after[:-1] = member[1:]
    after[texts.offsets[full + 1] - 1] = False
    starts = np.flatnonzero(member & ~before)
    return starts, np.flatnonzero(member & ~after) + 1, np.searchsorted(starts, texts.offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit integers in which every input bit counts."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out)


def _power(base: int, size: int) -> np.ndarray:
    """Powers 0 to size - 1 of base modulo 2^64, kept for sizes up to a piece's."""
    if size <= PIECE_BYTES + 1:
        return _powers(base, PIECE_BYTES + 1)[:size]
    return _powers.__wrapped__(base, size)


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each range; equal contents have equal hashes.

    Sums weighted by powers of an odd number make any range one subtraction and one
    product.  The values must be scrambled 64-bit integers.
    """
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power(_STEP, len(values)), out=total[1:])
    out = total[ends]
    out -= total[starts]
    out *= _power(_BACK, len(values) + 1)[starts]
    out += (ends - starts).astype(np.uint64)
    return mix(out)


def byte_values(salt: int) -> np.ndarray:
    """One scrambled 64-bit value for each byte; another salt gives another hash family."""
    return mix(np.arange(1, 257, dtype=np.uint64) + np.uint64(salt * 1000))


def windows(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start index of every run of ``size`` items that lies in one text, and that text's number."""
    count = np.maximum(np.diff(first) - size + 1, 0)
    owner = np.repeat(np.arange(len(count)), count)
    begin = np.cumsum(count) - count
    return np.arange(len(owner)) - np.repeat(begin - first[:-1], count), owner


def _sliding(pick: np.ufunc, values: np.ndarray, span: int) -> np.ndarray:
    """``pick`` over each ``span`` neighbouring values, by windows of doubling width."""
    have = 1
    while have < span:
        step = min(have, span - have)
        values = pick(values[: len(values) - step], values[step:])
        have += step
    return values


def minimizers(grams: np.ndarray, starts: np.ndarray, span: int) -> np.ndarray:
    """The smallest of the ``span`` gram hashes from each start on."""
    return _sliding(np.minimum, grams, span)[starts]


def picked(grams: np.ndarray, starts: np.ndarray, low: np.ndarray, span: int) -> np.ndarray:
    """Positions of the grams that are the smallest for at least one start."""
    asked = np.zeros(len(grams) + span - 1, dtype=np.uint64)
    asked[starts + span - 1] = low
    return np.flatnonzero(_sliding(np.maximum, asked, span) == grams)


def select_bytes(texts: Texts, data: np.ndarray, keep: np.ndarray, kind: pa.DataType) -> pa.Array:
    """One value per text: its bytes of ``data`` where ``keep`` is true."""
    total = np.zeros(len(keep) + 1, dtype=np.int64)
    np.cumsum(keep, out=total[1:])
    offsets = total[texts.offsets].astype(np.int32)
    return pa.Array.from_buffers(kind, len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(data[keep])])


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """True at every index of ``range(size)`` that lies in one of the ranges."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(change[:size]) > 0


def per_text(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Number of true flags in each range ``first[i]:first[i + 1]``."""
    total = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[first])
