"""Language-model scores: exact counts, proper probabilities, better than frequency."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from corvid.llm.lm import score_texts, train_nce


@pytest.fixture(scope="module")
def texts():
    """Two made-up languages: the words before tell which ones follow."""
    rng, out = random.Random(4), []
    for i in range(300):
        mark = rng.choice("ab")
        out.append((i, " ".join(f"{mark}{min(rng.randrange(60), rng.randrange(60))}{mark}" for _ in range(rng.randrange(1, 80)))))
    return out + [(400, None), (401, ""), (402, "never seen"), (402, "never seen"), (None, "a1a\n a2a"), (403, "a1a " * 5000), (404, "A1a a1A É b2B")]


def test_counts_and_base_scores_match_brute_force(documents, texts):
    docs = documents(texts).selectExpr("*", "doc_id % 4 != 0 as learns", "1 as shard", "2 as id")
    got = sorted(((str(r["id"]), r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 6))
                  for r in score_texts(docs, "learns", classes=32, frequent_words=20, shard_bytes=4000).collect()))
    tokens = {k: [*(t or "").replace("A", "a").replace("B", "b").split(), None] for k, t in enumerate(t for _, t in texts)}
    c = Counter(w for k, (i, _) in enumerate(texts) if i is not None and i % 4 for w in tokens[k])
    n, v = sum(c.values()), len(c)
    want = sorted((str(i), len(tokens[k]), sum(c[w] > 0 for w in tokens[k]), n, round(sum(
        math.log10((c[w] + 0.1) / (n + 0.1 * (v + 1))) for w in tokens[k]), 6)) for k, (i, _) in enumerate(texts))
    assert [x[:4] for x in got] == [x[:4] for x in want]
    assert np.allclose([x[4] for x in got], [x[4] for x in want], atol=1e-5)


def test_context_beats_frequency_on_held_out_texts(documents, texts):
    docs = documents(texts[:300]).selectExpr("*", "doc_id % 4 != 0 as learns")
    rows = [r for r in score_texts(docs, "learns", classes=64, frequent_words=60).collect() if not r["trains"]]
    assert sum(r["score"] for r in rows) > 0.97 * sum(r["base_score"] for r in rows)
    assert all(r["score"] < 0 for r in rows)


def test_noise_contrastive_training_recovers_probabilities():
    rng = np.random.default_rng(0)
    counts = rng.integers(0, 3, (64, 8)) + 200 * np.eye(8)[np.arange(64) % 8][:, ::-1]
    table = train_nce(counts, size=8, steps=400).log10_table()
    assert np.allclose((10 ** table).sum(axis=1), 1, atol=1e-4)
    assert abs(10 ** table - counts / counts.sum(axis=1, keepdims=True)).max() < 0.06


def test_empty_table_and_no_training_texts(documents):
    docs = documents(["one two", "three"]).selectExpr("*", "false as learns")
    assert score_texts(docs.limit(0), "learns").count() == 0
    assert all(r["n_known"] == 0 and r["score"] < 0 for r in score_texts(docs, "learns").collect())
