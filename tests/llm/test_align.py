"""Alignment of two tokenizers against their own full encodings."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from corvid.llm.align import Aligner, align, align_tokens, rate_links

TEXTS = [(0, "The tokenizers' internationalisation, naïve café 12345!"), (1, "  two  blanks\n\nand lines\t\x1c x  "), (2, None), (3, ""),
         (4, "日本語のテキスト 🙂🙂 é"), (5, "<s> <|endoftext|> </s> <unk>"), (6, "a ▁ sign that one side reads as a blank"),
         (7, "the cat " * 4000), (7, "the cat " * 4000), (None, "plain"), (8, " x　y z")]


@pytest.fixture(scope="module")
def encoders():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    return first, SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")


def slow(text, encoders, aligner):
    """Groups and links of a whole text, cut wherever a token of both sides ends."""
    first, second = encoders
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    sides = [[aligner.a_bytes[i] for i in a], [aligner.b_bytes[i] for i in b]]
    if not text or any(b"".join(side) != (" " + text).encode() for side in sides):
        return 0, 0, "", []
    groups, links, group_a, group_b, end_a, end_b = [], [], [], [], 0, 0
    while a or b:
        if end_a <= end_b:
            group_a.append(a.pop(0))
            end_a += len(aligner.a_bytes[group_a[-1]])
        else:
            group_b.append(b.pop(0))
            end_b += len(aligner.b_bytes[group_b[-1]])
        if end_a == end_b:
            groups.append(",".join(map(str, group_a)) + "|" + ",".join(map(str, group_b)))
            links.append((group_a[-1], group_b[-1]))
            group_a, group_b = [], []
    return len(sides[0]), len(sides[1]), ";".join(groups), links


def test_alignment_and_counts_match_whole_encodings(documents, encoders):
    aligner = Aligner()
    want = [(str(i), *slow(text or "", encoders, aligner)) for i, text in TEXTS]
    aligned = align_tokens(documents(TEXTS).selectExpr("*", "1 as links", "2 as id")).checkpoint()
    got = [(str(r["id"]), r["n_a"], r["n_b"], r["groups"]) for r in aligned.collect()]
    assert sorted(got) == sorted(w[:4] for w in want)
    counts = Counter(link for w in want for link in w[4])
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    rated = [(str(r["id"]), r["n_links"], r["n_best"], r["count_sum"]) for r in rate_links(aligned).collect()]
    assert sorted(rated) == sorted((w[0], len(w[4]), sum(counts[x] == best[x[1]] for x in w[4]), sum(counts[x] for x in w[4])) for w in want)
    assert next(w for w in want if w[0] == "6")[1] == 0 and len(aligner.b_bytes) == 32_000


def test_groups_are_the_shortest_shared_stretches():
    assert align([3, 3, 3], [2, 1, 4, 2]) == [(1, 2), (3, 4)]
    assert align([], []) == []


def test_empty_table(documents):
    assert rate_links(align_tokens(documents(["x"]).limit(0))).count() == 0
