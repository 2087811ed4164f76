"""Language identification: held-out accuracy, backoff and texts without words."""

from __future__ import annotations

import random

import pytest

from corvid.llm.language import identify_languages, learn_languages

# Syllables of three made-up languages.
SYLLABLES = {"xa": "ba ke lo mi", "xb": "éto ura pil sen", "xc": "жук рев ота мин"}


def speak(rng, lang, words):
    return " ".join("".join(rng.choice(SYLLABLES[lang].split()) for _ in range(rng.randrange(1, 5))) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(3)
    rows = [(i, lang, speak(rng, lang, rng.randrange(1, 60))) for i, lang in enumerate(sorted(SYLLABLES) * 40)]
    rows += [(500, None, "ke ke"), (501, "xa", None), (None, "xb", "éto"), (502, "xa", "")]
    return learn_languages(spark.createDataFrame(rows, "doc_id long, lang string, text string"), "lang")


def test_unseen_texts(documents, model):
    rng = random.Random(9)
    want = {i: lang for i, lang in enumerate(sorted(SYLLABLES) * 30)}
    found = identify_languages(documents([(i, speak(rng, lang, 6)) for i, lang in want.items()]), model).collect()
    assert sum(r["lang_pred"] == want[r["doc_id"]] for r in found) >= 0.97 * len(want)
    assert all(0 <= r["score"] <= 1 for r in found)


def test_unknown_words_are_judged_by_their_letters(documents, model):
    texts = ["bakelomibakelomikelo", "ÉTOURAPILSENURAETO!", "x жукревотаминрев q"]
    assert [r["lang_pred"] for r in identify_languages(documents(texts), model).orderBy("doc_id").collect()] == ["xa", "xb", "xc"]


def test_odd_texts(documents, model):
    docs = documents([(1, None), (2, ""), (3, "12 !? \n"), (4, "qqq"), (5, "ke lo " * 50000), (5, "ke lo " * 50000), (6, "éto")])
    found = identify_languages(docs.selectExpr("*", "'x' as lang_pred", "1 as row", "2 as `a b`"), model)
    got = sorted((r["doc_id"], r["lang_pred"], r["score"] > 0, r["a b"]) for r in found.collect())
    assert [g[1] for g in got[:3]] == ["und"] * 3 and not any(g[2] for g in got[:3])
    assert got[3][1] in SYLLABLES and [g[1] for g in got[4:]] == ["xa", "xa", "xb"]


def test_nothing_to_learn_from(documents):
    none = documents(["x"]).selectExpr("*", "cast(null as string) as lang")
    assert [tuple(r) for r in identify_languages(none.drop("lang"), learn_languages(none, "lang")).collect()] == [(0, "x", "und", 0.0)]
    assert identify_languages(none.limit(0), learn_languages(none.limit(0), "lang")).count() == 0
