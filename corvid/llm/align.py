"""Which tokens of two tokenizers cover the same text.

Places where a token of either ends cut a text into groups: the shortest
stretches that both write with whole tokens.  A link is a pair of tokens that
end together.  The two end at the same byte, so one of them is a suffix of the
other: the vocabularies alone bound the number of different links, and a table
of their counts over a whole corpus stays small.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import accumulate, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from corvid.llm.packing import SPLIT_PATTERN
from corvid.llm.words import pieces

Word = tuple[int, int, str, bytes]
NOTHING: Word = (0, 0, "", b"")
GAP = re.compile(r"(?<=\S) (?=\S)")


def align(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Where each group ends on either side, as numbers of tokens; ``a`` and ``b``
    are the tokens' lengths in bytes, which add up to the same."""
    ends_a, ends_b = dict(zip(accumulate(a), count(1))), dict(zip(accumulate(b), count(1)))
    return [(ends_a[end], ends_b[end]) for end in sorted(ends_a.keys() & ends_b.keys())]


class Aligner:
    """Aligns texts as a byte-level BPE and a sentence-piece BPE write them.

    ``folder`` holds ``byte_bpe_50k.tiktoken`` and ``piece_bpe_32k.model``.  No token
    of either reaches over a single blank between two other characters, so a text
    is aligned word by word, and a common word only once."""

    def __init__(self, folder: str | None = None, cached_words: int = 300_000):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        folder = folder or os.environ["TOKENIZER_DIR"]
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.a = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.a_bytes = {rank: token for token, rank in ranks.items()}
        self.b = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.words: dict[str, Word] = {}
        self.room = cached_words

    def _word(self, word: str, b: list[int]) -> Word | None:
        """Number of tokens on either side, groups and packed links; none if a side
        does not give back the text."""
        a = self.a.encode_ordinary(" " + word)
        bytes_a, bytes_b = [self.a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
        if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + word).encode():
            return None
        ends, names_a, names_b = align(list(map(len, bytes_a)), list(map(len, bytes_b))), list(map(str, a)), list(map(str, b))
        text = ";".join([f"{','.join(names_a[a0:a1])}|{','.join(names_b[b0:b1])}" for (a0, b0), (a1, b1) in pairwise([(0, 0), *ends])])
        return len(a), len(b), text, array("q", [a[x - 1] * len(self.b_bytes) + b[y - 1] for x, y in ends]).tobytes()

    def text(self, text: str) -> Word:
        """As for a word; no tokens if any word of the text has none."""
        words = GAP.split(text) if text else []
        found = list(map(self.words.get, words))
        new = list({word for word, known in zip(words, found) if known is None})
        if new:
            tokens = {word: self._word(word, b) for word, b in zip(new, self.b.encode(new, num_threads=1))}
            if None in tokens.values():
                return NOTHING
            found = [known or tokens[word] for word, known in zip(words, found)]
            if len(self.words) < self.room:
                self.words.update((word, known) for word, known in tokens.items() if len(word) < 100)
        if not found:
            return NOTHING
        n_a, n_b, groups, links = zip(*found)
        return sum(n_a), sum(n_b), ";".join(groups), b"".join(links)


@cache
def shared_aligner(folder: str | None) -> Aligner:
    """One per Python process, so that tasks after the first know the common words."""
    return Aligner(folder)


def align_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: ``id, n_a, n_b, n_groups, groups, links``.

    Texts are read with a blank before them and without special tokens.  ``groups``
    lists the token ids of each group as ``a1,a2|b1``, joined by semicolons; ``links``
    holds one number per pair of tokens that end together, the same for the same
    pair.  Null and empty texts, and those that a tokenizer does not give back byte
    for byte, have no tokens.  Every row gives one row.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = shared_aligner(tokenizer_dir)
        for batch in pieces(batches, "text"):
            n_a, n_b, groups, links = zip(*[aligner.text(t.as_py() or "") for t in batch.column("text")])
            n = np.array([len(x) // 8 for x in links])
            edges = pa.array(np.concatenate([[0], np.cumsum(n)]), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, (n_a, n_b, n, groups)), pa.ListArray.from_arrays(
                edges, pa.array(np.frombuffer(b"".join(links), np.int64)))], names=["id", "n_a", "n_b", "n_groups", "groups", "links"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, "
                                "groups string, links array<long>")


def rate_links(aligned: DataFrame, second_side: int = 32_000) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` and ``count_sum`` in place of ``links``.

    A link's count is how often it occurs in all rows.  ``n_best`` links are the most
    frequent of all that have the same token on the second side, ties included;
    ``count_sum`` adds up the counts.  ``second_side`` is that vocabulary's size.
    The rows are read twice: pass a stored or checkpointed table.
    """
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").count().orderBy("link").toArrow()
    link, count = counts["link"].to_numpy(), counts["count"].to_numpy()
    most = np.zeros(second_side, np.int64)
    np.maximum.at(most, link % second_side, count)
    shared = aligned.sparkSession.sparkContext.broadcast((link, count, count == most[link % second_side]))
    keep = [c for c in aligned.columns if c not in ("links", "n_links", "n_best", "count_sum")]
    rows = aligned.select(F.struct(*keep).alias("row"), "links")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link, count, best = shared.value
        for batch in batches:
            links = batch.column("links")
            at = np.searchsorted(link, links.flatten().to_numpy())
            edges = np.concatenate([[0], np.cumsum([len(x) if x.is_valid else 0 for x in links])])
            sums = [np.diff(np.concatenate([[0], np.cumsum(x)])[edges]) for x in (np.ones_like(at), best[at], count[at])]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *map(pa.array, sums)], names=["row", "n_links", "n_best", "count_sum"])

    found = rows.mapInArrow(run, StructType([rows.schema["row"], *[StructField(c, LongType()) for c in ("n_links", "n_best", "count_sum")]]))
    return found.select("row.*", "n_links", "n_best", "count_sum")
