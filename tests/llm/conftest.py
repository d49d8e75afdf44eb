"""Helpers for tests of the corpus operators."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text) pairs, with other columns that clash with working names."""
    def build(rows, parts=3):
        schema = "doc_id long, text string, lang string, source string, n_chars long, block int, set_id string"
        full = [(i, t, "en", f"src{(i or 0) % 2}", len(t or ""), 1, "x") for i, t in rows]
        return spark.createDataFrame(full, schema).repartition(parts)
    return build
