"""Periodic runs against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from corvid.llm.periods import PRIME, find_runs, mismatches, periodic_runs


def slow(words, least=24, times=3):
    """Every stretch on which each period holds, with its smallest period."""
    found = {}
    for period in range(1, len(words) // times + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            if not same and start is not None:
                length = i - start + period
                if length >= max(least, times * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def loops(rng, vocabulary, words):
    out = []
    while len(out) < words:
        unit = [rng.randrange(vocabulary) for _ in range(rng.randrange(1, 50))]
        out += [unit[i % len(unit)] for i in range(rng.randrange(1, 8 * len(unit)))]
    return out


@pytest.mark.parametrize("least, times", [(24, 3), (4, 2), (1, 2), (60, 5)])
def test_finds_every_run(least, times):
    rng = random.Random(least)
    for case in range(150):
        words = loops(rng, rng.choice([1, 2, 3, 20]), rng.randrange(1, 300))
        assert [tuple(r) for r in find_runs(np.array(words), least, times).tolist()] == slow(words, least, times)


def test_convolution_is_exact():
    rng = np.random.default_rng(0)
    blocks, windows = rng.integers(0, 1 << 20, (5, 8)), rng.integers(0, 1 << 20, (5, 21))
    want = [[sum((int(a) - int(b)) ** 2 for a, b in zip(x, y[i:])) % int(PRIME) for i in range(14)] for x, y in zip(blocks, windows)]
    assert mismatches(blocks.astype(np.uint64), windows.astype(np.uint64)).tolist() == want


def test_documents(documents):
    rng = random.Random(5)
    texts = [(i, rng.choice([" ", "\n", " \t"]).join(f"wörd{w}" for w in loops(rng, 5, rng.randrange(200)))) for i in range(60)]
    texts += [(90, None), (91, ""), (92, " \n"), (93, "again " * 20000), (93, "again " * 20000), (None, "a b " * 12), (94, "a b " * 12)]
    got = periodic_runs(documents(texts).selectExpr("*", "1 as runs", "2 as id")).collect()
    want = []
    for i, text in texts:
        words = (text or "").split()
        runs = slow(words) if i != 93 else [(0, 20000, 1)]
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        want.append((str(i), len(words), runs, " ".join(w for k, w in enumerate(words) if k not in gone)))
    assert sorted((str(r["id"]), r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed_text"]) for r in got) == sorted(want)
    assert periodic_runs(documents(["x"]).limit(0)).count() == 0
