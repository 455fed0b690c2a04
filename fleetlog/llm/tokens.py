"""Byte-level BPE token ids for texts, and texts from token ids."""

from __future__ import annotations

import gc
import heapq
import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlog.llm.spans import pieces

# How byte-level BPE vocabularies of this kind split a text before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# Bytes of text whose words are merged together, and words a worker remembers.  Both bound a
# worker's memory; an executor has two workers for each core, one that encodes and one that decodes.
TOGETHER_BYTES = 1_000_000
REMEMBERED = 200_000


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Tokenizer:
    """A byte-level BPE vocabulary in the JSON form of the ``tokenizers`` library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = _byte_letters()
        ids = spec["model"]["vocab"]
        self.bytes = {i: bytes(letters[c] for c in token) for token, i in ids.items()}
        self.byte_ids = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.byte_ids[byte] = ids[letter]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.sides = [(ids[a], ids[b]) for a, b in pairs]
        keys = np.array([a << 32 | b for a, b in self.sides], np.int64)
        self.by_key = np.argsort(keys)
        self.keys = keys[self.by_key]
        self.merged = [ids[a + b] for a, b in pairs]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes |= {i: token.encode() for token, i in self.special.items()}
        names = sorted(self.special, key=len, reverse=True)
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        self.known: dict[str, bytes | None] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of tokens, or -1; marks below zero are no tokens and give no key."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.by_key[at], -1)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word, packed as little-endian unsigned 32-bit integers.

        An index maps each pair of neighbouring tokens to all its positions in all words.
        Pairs are merged in ascending rank, every position at once, and the lists of the
        pairs that a merge makes are extended.  A merge only makes pairs of higher rank, so
        one ascending pass gives what merging each word by itself does.
        """
        data = np.frombuffer(b"".join(words), np.uint8)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        token = np.full(len(data) + len(words) + 1, -1, np.int64)
        token[np.arange(len(data)) + np.repeat(np.arange(len(words)), lengths)] = self.byte_ids[data]
        after, before = np.arange(1, len(token) + 1), np.arange(-1, len(token) - 1)
        after[-1] = len(token) - 1
        rank = self._rank(token[:-1], token[1:])
        at = np.argsort(rank, kind="stable")
        at = at[np.searchsorted(rank[at], 0) :]
        heads = np.flatnonzero(np.r_[True, np.diff(rank[at]) > 0][: len(at)])
        where: dict[int, list[int]] = {int(rank[x[0]]): x.tolist() for x in np.split(at, heads[1:]) if len(x)}
        active = list(where)
        heapq.heapify(active)
        while active:
            now = heapq.heappop(active)
            left, right = self.sides[now]
            at = np.array(where.pop(now))
            at.sort()
            fresh = np.ones(len(at), bool)
            np.not_equal(at[1:], at[:-1], out=fresh[1:])
            at = at[fresh]
            to = after[at]
            at = at[(token[at] == left) & (token[to] == right)]  # else an earlier merge took one of the two
            if left == right and len(at) > 1:  # in a run of one token, every other position starts a pair
                free, chosen = -1, []
                for x, y in zip(at.tolist(), after[at].tolist()):
                    if x != free:
                        chosen.append(x)
                        free = y
                at = np.array(chosen)
            if not len(at):
                continue
            new, to = self.merged[now], after[at]
            token[at], token[to] = new, -2
            beyond = after[to]
            after[at] = beyond
            before[beyond] = at
            spots = np.concatenate([before[at], at])
            made = self._rank(token[spots], token[after[spots]])
            real = made >= 0
            for r, spot in zip(made[real].tolist(), spots[real].tolist()):
                if r not in where:
                    where[r] = []
                    heapq.heappush(active, r)
                where[r].append(spot)
        token = token[:-1]
        left = token[token != -2]
        ends = np.flatnonzero(left == -1)
        packed = left.astype("<u4").tobytes()
        return [packed[4 * (a + 1) : 4 * b] for a, b in zip([-1, *ends[:-1].tolist()], ends.tolist())]

    def _learn(self, chunks: set[str]) -> None:
        """Encode chunks, each a piece of text that starts at a space, and remember them.

        A chunk that is a lone space or ends in white space is no unit by itself: it is
        remembered as None.
        """
        whole = []
        for chunk in chunks:
            if chunk[-1].isspace():
                self.known[chunk] = None
            else:
                whole.append(chunk)
        # chunks that start at a space can be split in one go; a text's first word may start without
        bare = [c for c in whole if c[0] != " "]
        whole = [c for c in whole if c[0] == " "]
        split = SPLIT.findall("".join(whole))
        for chunk in bare:
            split += SPLIT.findall(chunk)
        whole += bare
        words = list(dict.fromkeys(split))
        ids = dict(zip(words, self.merge([w.encode() for w in words]))) if words else {}
        ends = np.cumsum(np.fromiter(map(len, split), np.int64, len(split)))
        last = np.searchsorted(ends, np.cumsum(np.fromiter(map(len, whole), np.int64, len(whole)))) + 1
        coded = list(map(ids.__getitem__, split))
        for chunk, x, y in zip(whole, [0, *last.tolist()], last.tolist()):
            self.known[chunk] = coded[x] if y - x == 1 else b"".join(coded[x:y])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed token ids of each text.

        No token reaches from a visible character into the space after it, so texts are cut
        before single spaces and each distinct piece is encoded once.
        """
        cut = [self._parts(t) for t in texts]
        chunks: set[str] = set()
        for part in chain.from_iterable(cut):
            if isinstance(part, list):
                chunks.update(part)
        new = chunks - self.known.keys()
        if len(self.known) + len(new) > REMEMBERED:  # common words are in every batch, so those of this one stay
            self.known = {c: self.known[c] for c in chunks - new}
        self._learn(new)
        out: list[list[bytes]] = []
        loose: list[tuple[list[bytes], int, list[str]]] = []
        for parts in cut:
            done: list[bytes] = []
            for part in parts:
                if isinstance(part, int):
                    done.append(part.to_bytes(4, "little"))
                    continue
                try:
                    done.append(b"".join(map(self.known.__getitem__, part)))
                except TypeError:  # white space in a row has no ids by itself: such a part is split as a whole
                    loose.append((done, len(done), SPLIT.findall("".join(part))))
                    done.append(b"")
            out.append(done)
        words = list(dict.fromkeys(chain.from_iterable(split for _, _, split in loose)))
        ids = dict(zip(words, self.merge([w.encode() for w in words]))) if words else {}
        for done, k, split in loose:
            done[k] = b"".join(map(ids.__getitem__, split))
        return list(map(b"".join, out))

    def _parts(self, text: str) -> list[list[str] | int]:
        """Chunks of the text between special tokens, and the special tokens' ids."""
        parts = [text]
        if self.special_pattern and any(s in text for s in self.special):
            parts = self.special_pattern.split(text)
        out: list[list[str] | int] = []
        for k, part in enumerate(parts):
            if k % 2:
                out.append(self.special[part])
            elif part:
                first, *rest = part.split(" ")
                out.append([*([first] if first else []), *[" " + r for r in rest]])
        return out

    def decode(self, packed: bytes) -> str:
        """The text of packed token ids; broken characters become U+FFFD."""
        ids = np.frombuffer(packed, "<u4").tolist()
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def tokenizer(path: str) -> Tokenizer:
    """The worker's copy of a vocabulary; each worker reads the file once."""
    return Tokenizer(path)


def vocabulary(path: str | None = None) -> str:
    """A vocabulary file's path; by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_texts(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids``: each text's token ids as packed little-endian unsigned 32-bit integers.

    Special tokens written out in a text become their ids.  A null or empty text has no ids.
    Rows are independent of one another, so repeated rows give repeated results and an empty
    table an empty one.  ``path`` must be readable on every worker.
    """
    path = vocabulary(path)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tokenizer(path)
        gc.disable()  # many small lists and no cycles: collecting them would take a third of the time
        for batch in batches:
            for part in pieces(batch.column("text"), TOGETHER_BYTES):
                at, n = part.first, len(part)
                texts = [t or "" for t in batch.column("text").slice(at, n).to_pylist()]
                ids = pa.array(bpe.encode(texts), pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, n), ids], ["doc_id", "ids"])
        gc.enable()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids binary")


def decode_ids(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """``encoded`` with ``text`` decoded from packed ``ids``; null ids give an empty text."""
    path = vocabulary(path)

    @F.arrow_udf("string")
    def text(ids: pa.Array) -> pa.Array:
        bpe = tokenizer(path)
        return pa.array((bpe.decode(x.as_py() or b"") for x in ids), pa.string())  # ids one by one, not all as objects

    return encoded.withColumn("text", text("ids"))
