"""Removal of repeated passages against brute force."""

from __future__ import annotations

import random

import pytest

from corvid.llm.repeats import remove_repeats


def slow(docs, window):
    owners = {}
    words = [(float("inf") if i is None else i, (t or "").split(), i) for i, t in docs]
    for i, w, _ in words:
        for k in range(len(w) - window + 1):
            run = tuple(w[k:k + window])
            owners[run] = min(i, owners.get(run, i))
    out = []
    for i, w, name in words:
        gone = {k + j for k in range(len(w) - window + 1) if owners[tuple(w[k:k + window])] < i for j in range(window)}
        out.append((str(name), len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out)


@pytest.mark.parametrize("window", [13, 4])
def test_matches_brute_force(documents, window):
    rng = random.Random(window)
    say = lambda n: " ".join(rng.choice(["a", "B", "é"] + [f"w{i}" for i in range(40)]) for _ in range(n))
    passages = [say(rng.randrange(10, 50)) for _ in range(8)]
    docs = [(i, rng.choice([" ", "\n"]).join(rng.choice([rng.choice(passages), say(rng.randrange(20))])
                                             for _ in range(rng.randrange(5)))) for i in range(120)]
    docs += [(200, None), (201, ""), (202, passages[0]), (202, passages[0]), (None, passages[1]), (None, passages[1]),
             (203, "again " * 3000), (204, "again " * 40)]
    rng.shuffle(docs)
    table = documents(docs).selectExpr("*", "1 as shard", "2 as id")
    got = sorted((str(r["id"]), r["n_words"], r["n_removed"], r["kept_text"])
                 for r in remove_repeats(table, window=window, shard_bytes=3000).collect())
    assert got == slow(docs, window)


def test_empty_table(documents):
    assert remove_repeats(documents(["x"]).limit(0)).count() == 0
