"""Benchmark passages found through the positional index, against brute force."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from corvid.llm.decontaminate import drop_contaminated, find_phrases


def words_of(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def slow(docs, items, window=13):
    out = {}
    windows = {}
    for name, text in items:
        w = words_of(text)
        for i in range(max(len(w) - window + 1, min(1, len(w)))):
            windows.setdefault(tuple(w[i:i + window]), set()).add(str(name))
    for doc, text in docs:
        w, hit, found = words_of(text), set(), set()
        for phrase, names in windows.items():
            for i in range(len(w) - len(phrase) + 1):
                if tuple(w[i:i + len(phrase)]) == phrase:
                    hit |= set(range(i, i + len(phrase)))
                    found |= names
        out[doc] = (len(w), len(hit), sorted(found))
    return out


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(5)
    say = lambda n, v: " ".join(rng.choice(["The", "of,", "é", "a-b", "x_y"] + [f"w{i}" for i in range(v)]) for _ in range(n))
    items = [(i, say(rng.randrange(14, 40), 60)) for i in range(12)]
    items += [(20, "only four words here"), (21, ""), (22, None), (23, "tiny"), (9, items[0][1])]
    docs = []
    for i in range(60):
        parts = [say(rng.randrange(0, 60), 60)]
        for _ in range(rng.randrange(3)):
            w = rng.choice(items)[1] or ""
            parts += [w if rng.random() < .5 else " ".join(w.split()[2:16]).upper(), say(rng.randrange(1, 30), 60)]
        docs.append((i, " ".join(parts)))
    docs += [(70, None), (71, ""), (72, "the only FOUR words"), (73, "tiny"), (74, "tiny " * 30_000)]
    return docs, items


@pytest.mark.parametrize("block_words", [1_000_000, 60])
def test_matches_brute_force(spark, documents, corpus, block_words):
    docs, items = corpus
    table = spark.createDataFrame(items, "item_id long, text string")
    got = {r["id"]: (r["n_words"], r["n_hit"], r["items"]) for r in
           find_phrases(documents(docs), table, block_words=block_words).collect()}
    assert got == slow(docs, items)


def test_near_matches_tolerate_small_shifts(spark, documents):
    phrase = [f"t{i}" for i in range(13)]
    shifted = phrase[:5] + ["extra"] + phrase[5:]
    docs = documents([" ".join(phrase), " ".join(shifted), " ".join(reversed(phrase))])
    items = spark.createDataFrame([(7, " ".join(phrase))], "item_id long, text string")
    got = {r["id"]: (r["items"], r["near_items"], r["n_hit"]) for r in find_phrases(docs, items).collect()}
    assert got == {0: (["7"], [], 13), 1: ([], ["7"], 0), 2: ([], [], 0)}


def test_near_matches_at_the_start_belong_to_their_own_text(spark, documents):
    phrase = [f"t{i}" for i in range(13)]
    # Told by its rarest word, t1, the phrase would begin before the text.
    docs = documents(["other words", " ".join(["t1", "t0", *phrase[2:], "t0"]), "more words"]).coalesce(1)
    items = spark.createDataFrame([(7, " ".join(phrase))], "item_id long, text string")
    got = {r["id"]: r["near_items"] for r in find_phrases(docs, items).collect()}
    assert got == {0: [], 1: ["7"], 2: []}


def test_dropping_keeps_columns_null_ids_and_clean_documents(spark, documents, prose):
    item = prose(1, 30)
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = documents([(1, item), (2, prose(2, 900) + " " + item), (3, prose(3, 50)), (None, item), (3, prose(3, 50))])
    docs = docs.withColumn("id", F.lit("clash")).withColumn("n_hit", F.lit(0))
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["2", "3", "3", "None"]
    assert drop_contaminated(docs, items.limit(0)).count() == 5
    assert find_phrases(docs.limit(0), items).count() == 0
