"""Credential spans on made-up texts; every credential here is invented for the test."""

from __future__ import annotations

import itertools
import random
import re

from fleetlog.llm.secrets import find_secrets, guess_cost


def known(text):
    """The known forms, straight from their definitions."""
    text = text or ""
    out = []
    for m in re.finditer(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
        out += [(m.start(), 0, m.end(), "assign")] if len(m[2]) >= 12 else []
    for m in re.finditer(r"AKIA[A-Z0-9]+", text):
        out += [(m.start(), 1, m.end(), "access")] if len(m[0]) >= 18 else []
    for m in re.finditer(r"[0-9a-f]+", text):
        out += [(m.start(), 2, m.end(), "hex")] if len(m[0]) >= 16 else []
    return [(a, b, k) for a, _, b, k in sorted(out)]


def test_known_forms(documents):
    rng = random.Random(8)
    parts = ["password", "PassWd", "ſecret", "secret", "toKen", "api_key", "apikey", '"', "'", " ", "  ", ":", "=", "AKIA", "AKIAABCDEFGHIJKLMN", "0123456789abcdef",
             "deadbeef", "Zx9+/_.=-Zx9+/", "short", "é", "\n", "word"]
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.randrange(14)))) for i in range(400)]
    rows += [(400, None), (401, ""), (402, "a" * 200_000), (403, "token=" * 20_000), (None, "token = abcdefghijkl"), (3, rows[3][1])]
    got = find_secrets(documents(rows)).collect()
    found = sorted((r.doc_id, [tuple(s) for s in r.spans if s.kind != "guess"]) for r in got if r.doc_id is not None)
    assert found == sorted((i, known(t)) for i, t in rows if i is not None)
    assert [[tuple(s) for s in r.spans] for r in got if r.doc_id is None] == [[(0, 20, "assign")]]


def test_hard_values_in_context(documents):
    rows = [(i, "the password is something and the wonderful login is elsewhere") for i in range(3)]
    rows += [(3, "my pwd: vR7#kq!2Lz$w, thanks"), (4, "the passphrase is somethingwonderful"), (5, "vR7#kq!2Lz$w alone"), (6, "pin = 19840101")]
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in find_secrets(documents(rows)).collect()}
    assert got == {0: [], 1: [], 2: [], 3: [(8, 20, "guess")], 4: [], 5: [], 6: []}


def test_names_around_the_credential_word_and_long_values(documents):
    hard = "vR7#kq!2Lz$w"
    signed = "eyJ" + "hbGciOi.J9x_" * 60
    texts = [f"DB_PASSWORD={hard}", f"access_token: {hard}", f"SECRET_KEY={hard}", f"my api key is {hard}", f"auth: {signed}", f"auth: secret: {hard}", f"user: login={hard}"]
    got = {r.doc_id: [(s.start, s.end) for s in r.spans if s.kind == "guess"] for r in find_secrets(documents(list(enumerate(texts)))).collect()}
    assert got == {i: [(len(t) - len(signed if signed in t else hard), len(t))] for i, t in enumerate(texts)}


def test_rare_words_are_no_secrets_in_a_large_vocabulary(documents):
    words = ["q" + "".join(c) for c in itertools.islice(itertools.product("bcdfghjklmnpqrstvwxz", repeat=4), 25_000)]
    rows = [(i, " ".join(words)) for i in range(3)] + [(3, "login: thunderstorm"), (4, "a thunderstorm"), (5, "login: thxndvrstyrm")]
    got = {r.doc_id: len(r.spans) for r in find_secrets(documents(rows)).collect()}
    assert got == {0: 0, 1: 0, 2: 0, 3: 0, 4: 0, 5: 1}


def test_cheapest_segmentation():
    ranks = {"horse": 9, "battery": 99}
    assert guess_cost("horsebattery", ranks) < 4 < guess_cost("hqrsebxttery", ranks)
    assert guess_cost("aaaaaaaaaa", {}) < 4 and guess_cost("qwertyuiop", {}) < 4 and guess_cost("20240131", {}) < 6
    assert guess_cost("", {}) == 0


def test_empty_table(documents):
    assert find_secrets(documents([])).collect() == []


def test_names_are_read_part_by_part(spark):
    """Every value is made up for the test."""
    quiet = [
        "opinion: https://example.org/reviews/2026-04-x9", "author: Konstantinopoulos", "shipping: 2x4m-ABX-99817/EU", "login: bartholomew",
        "secretary: Qx7vR2mKp9Lw", "monkey: Qx7vR2mKp9Lw", "token: https://example.org/docs/Qx7vR2mKp9Lw", "auth: someone.else@example.org",
    ]
    loud = [f"{name}: Qx7$vR2mKp9Lw" for name in ("auth", "PIN", "dbPassword", "DB_PASS", "my-api-key", "APIKey", "access key", "the private key", "userPwd")]
    loud += ["token: https://joe:Qx7vR2mKp9Lw@example.org/"]
    docs = spark.createDataFrame(list(enumerate(quiet + loud)), "doc_id long, text string")
    found = {r.doc_id: [docs_text[s.start : s.end] for s in r.spans if s.kind == "guess"] for r in find_secrets(docs).collect() for docs_text in [(quiet + loud)[r.doc_id]]}
    assert [found[k] for k in range(len(quiet))] == [[]] * len(quiet)
    assert [found[k] for k in range(len(quiet), len(found))] == [[text.split(": ")[1]] for text in loud]
