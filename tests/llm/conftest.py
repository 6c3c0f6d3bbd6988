"""A small document table, made up for the tests, with the oddities real ones have."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, tokens string"


@pytest.fixture()
def make_docs(spark):
    """Documents from {doc_id: text}; their extra columns clash with names used inside operators."""

    def make(texts):
        rows = list(texts.items()) if isinstance(texts, dict) else texts
        return spark.createDataFrame([(i, t, "en", None, "x") for i, t in rows], DOCUMENTS)

    return make


@pytest.fixture(scope="session")
def prose():
    """prose(seed, n): n invented words, different for each seed."""

    def make(seed: int, n: int) -> str:
        return " ".join(f"w{(seed * 7919 + i * 104729) % 99991}" for i in range(n))

    return make
