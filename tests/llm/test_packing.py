"""Packing: exact round trip of all token ids, little padding."""

from __future__ import annotations

import os
import random
import zlib

import pytest
from tokenizers import Tokenizer

from corvid.llm.packing import TokenBytes, pack, pack_histogram, token_pieces


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def ids_of(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


def test_ids_equal_the_tokenizers_own(tokenizer):
    fast, rng = TokenBytes(cached_words=50), random.Random(2)
    parts = [" ", "  ", "\n", "\n\n", "\t", " ", " ", "don't", "it's", "x1", "é", "Ünï", "12", "...", "!?",
             "<|endoftext|>", "word", "words", "the", "\U0001f600", "\x1c", "a'b", "'ll"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randrange(9)))
        want = b"".join(i.to_bytes(4, "little") for i in ids_of(tokenizer, text)[:-1])
        assert fast.encode(text) == want, text


def test_histogram_packing_places_every_piece_once():
    rng = random.Random(1)
    for _ in range(50):
        histogram = {rng.randrange(1, 65): rng.randrange(1, 400) for _ in range(rng.randrange(1, 40))}
        patterns = pack_histogram(histogram, 64)
        placed = {}
        for pattern, count in patterns.items():
            assert sum(pattern) <= 64 and count > 0
            for size in pattern:
                placed[size] = placed.get(size, 0) + count
        assert placed == histogram
    assert pack_histogram({}, 64) == {}
    assert pack_histogram({3: 100}, 64) == {(3,) * 21: 4, (3,) * 16: 1}


def test_sequences_hold_every_id_once(tokenizer, documents, prose):
    texts = [prose(i, 20 + 13 * i) for i in range(80)] + [prose(0, 20)] * 30 + [None, "", "long text " * 4000]
    pairs = [*enumerate(texts), (5, texts[5]), (None, "no id")]
    docs = documents(pairs).selectExpr("*", "1 as length", "2 as id")
    rows = pack(token_pieces(docs, length=256), 256).collect()
    ids = {i: ids_of(tokenizer, t) for i, t in pairs}
    sequences, seen = {}, {}
    for r in rows:
        part = ids[r["id"]][r["start"]:r["start"] + r["length"]]
        assert len(part) == r["length"] and r["doc_tokens"] == len(ids[r["id"]])
        assert zlib.crc32(b"".join(i.to_bytes(4, "little") for i in part)) == r["ids_crc32"]
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        seen[r["id"]] = seen.get(r["id"], 0) + r["length"]
    assert seen == {i: len(x) * (2 if i == 5 else 1) for i, x in ids.items()}
    assert sorted(sequences) == list(range(len(sequences)))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    assert sum(seen.values()) > 0.95 * 256 * len(sequences)
    assert pack(token_pieces(docs.limit(0))).count() == 0
