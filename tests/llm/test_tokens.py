"""Token ids against the tokenizers library, and the way back to the text."""

from __future__ import annotations

import random

import numpy as np
from tokenizers import Tokenizer as Library

from fleetlog.llm.tokens import Tokenizer, decode_ids, encode_texts, vocabulary


def made_up(n):
    rng = random.Random(4)
    parts = ["the", "Hello", " ", "  ", "\n", "\t", "\r\n", "don't", "we'LL", "'s", "12", "3½", "é", "ñandú", "日本語", "😀", " ", " ",
             "<|endoftext|>", "<|endof", "aaaaaaa", "...", "!?", "\x00", "\x1c", "\x85", "_", "é", "İ", "ſ", "0x1f", "==", "ing", "tion", "٣"]
    return ["".join(rng.choice(parts) + rng.choice(["", "", " "]) for _ in range(rng.randrange(30))) for _ in range(n)]


def test_equals_library_and_decodes_back(documents):
    texts = [*made_up(3000), None, "", " ", "a" * 3000, "word " * 20000, " lead", "trail ", "trail \n", "a\n b"]
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3])]
    want = Library.from_file(vocabulary())
    got = decode_ids(encode_texts(documents(rows))).collect()
    assert len(got) == len(rows)
    by_id = dict(rows)
    for doc_id, ids, text in got:
        source = by_id[doc_id] or ""
        assert np.frombuffer(ids, "<u4").tolist() == want.encode(source, add_special_tokens=False).ids, repr(source)
        assert text == source


def test_empty_table(documents):
    assert decode_ids(encode_texts(documents([]))).collect() == []


def test_remembers_a_bounded_number_of_words():
    """A worker's memory doesn't grow with the different words that it meets."""
    bpe = Tokenizer(vocabulary())
    for first in range(0, 300_000, 100_000):
        text = " ".join(map(str, range(first, first + 100_000)))
        assert bpe.decode(bpe.encode([text])[0]) == text
    assert len(bpe.known) <= 200_000
