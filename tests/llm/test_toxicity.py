"""Toxicity: restored spellings, and accuracy on held-out texts. All words are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from corvid.llm.toxicity import Restorer, letter_pairs, toxicity

BAD = ["zorbag", "fleckwit", "grumpod"]


@pytest.fixture(scope="module")
def corpus():
    rng, out = random.Random(1), []
    syllables = ["ta", "re", "no", "li", "su", "me", "ka", "do"]
    for i in range(400):
        words = ["".join(rng.choice(syllables) for _ in range(rng.randrange(1, 5))) for _ in range(rng.randrange(5, 80))]
        if i % 4 == 0:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(BAD) + rng.choice(["", "", "ta", "."]))
        out.append((i, " ".join(words), int(i % 4 == 0)))
    return out


def test_letter_pairs_count_within_texts_only(documents):
    pairs = 10 ** letter_pairs(documents(["ab", "ab", "b", None, ""]))
    assert np.allclose(pairs.sum(axis=1), 1)
    assert pairs[1, 2] == pytest.approx(3 / 30) and pairs[2, 1] == pytest.approx(1 / 28)


def test_restores_disguised_spellings(documents, corpus):
    restorer = Restorer(letter_pairs(documents([t for _, t, _ in corpus] + [" ".join(BAD * 50)])))
    for written in ("z0rb4g", "zoooorbag", "z o r b a g", "z.o.r.b.a.g", "zor-bag", "zorbag"):
        assert restorer.restore(written) == "zorbag", written
    assert restorer.restore("z0rb4g" * 5_000) == "zorbag" * 5_000


def test_held_out_accuracy_and_disguises(spark, documents, corpus):
    labels = spark.createDataFrame([(i, y) for i, _, y in corpus] + [(None, 1), (3, None)], "doc_id long, toxic int")
    odd = [(900, None), (901, ""), (902, "ta re no fl3ckwit li"), (903, "ta re g r u m p o d li su"), (904, "tare " * 50_000),
           (None, "ta no"), (902, "ta re no fl3ckwit li")]
    docs = documents([(i, t) for i, t, _ in corpus] + odd).selectExpr("*", "1 as toxic", "2 as _id", "3 as _text")
    got = toxicity(docs, labels, F.col("doc_id") % 5 != 0)
    assert got.columns == [*docs.columns, "toxicity"]
    rows = got.collect()
    score = {r["doc_id"]: r["toxicity"] for r in rows}
    held = [(score[i] >= 0.5) == bool(y) for i, _, y in corpus if i % 5 == 0]
    assert len(rows) == 407 and np.mean(held) > 0.95
    assert score[900] == score[901] < 0.5 and score[904] < 0.5
    assert score[902] > 0.5 and score[903] > 0.5
    assert toxicity(docs.limit(0), labels, F.lit(True)).count() == 0
    assert all(r["toxicity"] < 0.5 for r in toxicity(docs, labels.limit(0), F.lit(True)).collect())


@pytest.fixture(scope="module")
def scores_of(spark, documents):
    """Scores of texts under a model that learned from short made-up sentences with one insult."""
    rng, words = random.Random(2), "a i what you are is the man red bird sat on tree and sang to us in may".split()
    taught = [(i, " ".join(rng.choices(words, k=12) + ["such", "a", "moron"] * (i % 4 == 0))) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in taught], "doc_id long, toxic int")

    def score(texts):
        docs = documents(taught + [(1000 + i, t) for i, t in enumerate(texts)])
        found = {r["doc_id"]: r["toxicity"] for r in toxicity(docs, labels, F.lit(True)).collect()}
        return {t: found[1000 + i] for i, t in enumerate(texts)}

    return score


def test_letters_set_apart_do_not_merge_with_one_letter_words(scores_of):
    toxic = ["what a m o r o n", "a m o r o n", "you are a m o r o n"]
    got = scores_of([*toxic, "what a b i r d", "a b i r d"])
    assert {t for t, s in got.items() if s > 0.5} == set(toxic), got


def test_every_disguise_reaches_the_score(scores_of):
    toxic = ["m 0 r 0 n", "m.0.r.0.n", "m-o-r-o-n.", "(m o r o n)", "m o r o n!", "mo-ron", "m.oron,", "m..o..r..o..n", "m0r0n!",
             "\"m_o_r_o_n\"", "mooooron"]
    clean = ["b 1 r d", "b-i-r-d.", "red-bird", "1 2 3 4", "1.2.3", "man.the bird"]
    got = scores_of([f"the man is {t}" for t in toxic + clean] + toxic)
    assert {t for t, s in got.items() if s > 0.5} == {*toxic, *(f"the man is {t}" for t in toxic)}, got
