"""Helpers for tests on small made-up documents."""

from __future__ import annotations

import pytest


@pytest.fixture
def documents(spark):
    """Builds a documents table; columns beyond id and text carry names that operators use too."""

    def build(rows):
        rows = [(i, t, "en", "web", None, 7, "x") for i, t in rows]
        schema = "doc_id long, text string, lang string, source string, n_chars long, n_words long, kept string"
        return spark.createDataFrame(rows, schema).repartition(3)

    return build
