"""Helpers for the corpus operators' tests. Texts are made up for the tests."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from texts (or (id, text) pairs)."""

    def build(texts):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string").repartition(3)

    return build


@pytest.fixture
def prose():
    """Random sentences over a small vocabulary, repeatable by seed."""

    def build(seed: int, words: int, vocabulary: int = 2000) -> str:
        rng = random.Random(seed)
        return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))

    return build
