"""SimHash near-duplicates against brute force over all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from corvid.llm.components import connected_components
from corvid.llm.simhash import (close_fingerprints, drop_near_duplicates, fingerprint,
                                fingerprints, near_duplicates)


def slow_components(nodes, links):
    smallest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(smallest[a], smallest[b])
            changed |= smallest[a] != low or smallest[b] != low
            smallest[a] = smallest[b] = low
    return smallest


def test_fingerprint_is_the_bitwise_majority():
    text = "One two THREE four\tfive  One two three"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text) % (1 << 64) == want
    assert fingerprint(text, chunk=2) == fingerprint(text)
    assert fingerprint("Two words") % (1 << 64) == xxhash.xxh64_intdigest("two words", 42)
    assert fingerprint(None) == fingerprint(" \n") == 0


def test_components_of_chains_stars_and_cycles(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 40)]
    links += [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(45)]
    rng.shuffle(links)
    got = {r["node"]: r["component"] for r in
           connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = slow_components({n for l in links for n in l}, links)
    assert got == {n: c for n, c in want.items() if n in got}
    assert all(n in got for a, b in links if a != b for n in (a, b))
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("bits", [1, 2])
def test_close_fingerprints_connect_as_all_pairs_do(spark, bits):
    rng = random.Random(bits)
    seeds = [rng.getrandbits(64) for _ in range(12)]
    values = set(seeds)
    for _ in range(400):
        v = rng.choice(sorted(values))
        for _ in range(rng.choice((1, 2, 3))):
            v ^= 1 << rng.randrange(64)
        values.add(v)
    signed = [int(np.uint64(v).astype(np.int64)) for v in values]
    pairs = [(a, b) for a in signed for b in signed if a < b and bin((a ^ b) & (1 << 64) - 1).count("1") <= bits]
    links = [tuple(r) for r in close_fingerprints(
        spark.createDataFrame([(v,) for v in signed], "fingerprint long"), bits).collect()]
    assert slow_components(signed, links) == slow_components(signed, pairs)


def test_near_duplicates_match_brute_force(documents, prose):
    base = prose(1, 400)
    texts = [prose(i, 300) for i in range(10)] + [base] * 3
    texts += [" ".join("x" if j == 7 * k else w for j, w in enumerate(base.split())) for k in range(12)]
    texts += [None, "", " ", "tie", "TIE", "long " * 5000]
    docs = documents([(100 - i, t) for i, t in enumerate(texts)]).selectExpr("*", "1 as fingerprint", "2 as id")
    prints = {100 - i: fingerprint(t) for i, t in enumerate(texts)}
    links = [(a, b) for a in prints for b in prints
             if a < b and bin((prints[a] ^ prints[b]) & (1 << 64) - 1).count("1") <= 2]
    got = {r["id"]: r["component_id"] for r in near_duplicates(docs).collect()}
    assert got == slow_components(prints, links)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(got.values()))


def test_empty_table_null_ids_and_repeated_rows(documents):
    assert near_duplicates(documents([(1, "a")]).limit(0)).count() == 0
    docs = documents([(None, "same text here"), (4, "same text here"), (4, "same text here")])
    assert sorted(str(r["component_id"]) for r in near_duplicates(docs).collect()) == ["4", "4", "4"]
    assert drop_near_duplicates(docs).count() == 3
    assert fingerprints(docs).count() == 3
