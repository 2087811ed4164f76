"""Pack tokenised documents into training sequences of a fixed length.

Documents are cut at multiples of the sequence length; what is left of each is
packed by length alone.  The histogram of lengths has at most as many rows as a
sequence has tokens, so the packing is found on the driver in the same time
for any corpus: lengths are placed longest first, each into the emptiest packs
that hold it, and packs of equal content are one pattern with a count.  The
patterns go back to the pieces by each piece's rank among those of its length.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.functions.running import running_totals
from corvid.session import checkpoint_root

# How the byte-level BPE vocabulary splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TokenBytes:
    """Token ids of texts, as little-endian 32-bit integers in bytes.

    ``folder`` holds ``byte_bpe_50k.json`` and the same vocabulary as
    ``byte_bpe_50k.tiktoken``.  No token reaches over a single blank between two
    other characters, so texts are looked up word by word; texts with other
    white space are encoded whole, and texts that name a special token go
    through the JSON tokenizer, which alone knows those.
    """

    def __init__(self, folder: str | None = None, cached_words: int = 400_000):
        import tiktoken
        from tokenizers import Tokenizer

        folder = folder or os.environ["TOKENIZER_DIR"]
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                      special_tokens={})
        self.whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
        special = [t.content for t in self.whole.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.spaces = re.compile(r"\s\s|^\s|\s$")
        self.words: dict[str, bytes] = {}
        self.room = cached_words

    @staticmethod
    def _pack(ids: list[int]) -> bytes:
        return b"".join([i.to_bytes(4, "little") for i in ids])

    def encode(self, text: str) -> bytes:
        if self.special.search(text):
            return self._pack(self.whole.encode(text, add_special_tokens=False).ids)
        if self.spaces.search(text):
            return self._pack(self.fast.encode_ordinary(text))
        first, *words = text.split(" ")
        known, out = self.words.get, [self._pack(self.fast.encode_ordinary(first))]
        for word in words:
            ids = known(word)
            if ids is None:
                ids = self._pack(self.fast.encode_ordinary(" " + word))
                if len(self.words) < self.room:
                    self.words[word] = ids
            out.append(ids)
        return b"".join(out)


def token_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 2048,
                 end_id: int = 1, tokenizer_dir: str | None = None) -> DataFrame:
    """``(id, start, length, ids_crc32, doc_tokens)``: each document's ids, with
    ``end_id`` behind them, cut at multiples of ``length``.  Null texts are
    empty: one piece that holds ``end_id`` alone."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end = TokenBytes(tokenizer_dir), end_id.to_bytes(4, "little")
        for batch in batches:
            which, cut = [], []
            for i, text in enumerate(batch.column(1)):
                ids = tokens.encode(text.as_py() or "") + end
                for at in range(0, len(ids), 4 * length):
                    part = ids[at:at + 4 * length]
                    which.append(i)
                    cut.append((at // 4, len(part) // 4, zlib.crc32(part), len(ids) // 4))
            columns = zip(*cut) if cut else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(which, pa.int64())), *[pa.array(c, pa.int64()) for c in columns]],
                names=["id", "start", "length", "ids_crc32", "doc_tokens"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, start long, length long, "
                                "ids_crc32 long, doc_tokens long")


def pack_histogram(histogram: dict[int, int], capacity: int) -> dict[tuple[int, ...], int]:
    """Patterns (piece lengths, longest first) and how many sequences have each.

    Longest lengths first; each goes to the packs with the least content so far,
    if they have room for it, else to new packs.
    """
    open_packs: dict[int, Counter] = defaultdict(Counter)  # tokens used -> pattern -> packs
    for size in sorted(histogram, reverse=True):
        left, placed = histogram[size], []
        for used in sorted(u for u in open_packs if u + size <= capacity):
            for pattern, packs in list(open_packs[used].items()):
                fits = (capacity - used) // size
                while left and packs:
                    each = min(fits, left)
                    count = min(packs, left // each)
                    placed.append((used + each * size, pattern + (size,) * each, count))
                    open_packs[used][pattern] -= count
                    packs, left = packs - count, left - count * each
            open_packs[used] = +open_packs[used]
            if not open_packs[used]:
                del open_packs[used]
            if not left:
                break
        each = capacity // size
        for n, count in ((each, left // each), (left % each, 1)):
            if n and count:
                placed.append((n * size, (size,) * n, count))
        for used, pattern, count in placed:
            open_packs[used][pattern] += count
    return {p: n for packs in open_packs.values() for p, n in packs.items()}


def pack(pieces: DataFrame, capacity: int = 2048, buckets: int = 256) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces(id, start, length, ...)``.

    Sequence ids count from 0 without gaps, as do the offsets' token ranges in
    each sequence.  Pieces of equal length are interchangeable: repeated rows
    simply take different places.  Ranks are counted in hashed buckets, so one
    length may hold any share of the pieces.
    """
    spark = pieces.sparkSession
    checkpoint_root(spark)
    pieces = pieces.checkpoint()
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    given, slots, sequence = Counter(), [], 0
    for pattern, count in sorted(pack_histogram(histogram, capacity).items(), reverse=True):
        offset = 0
        for size in pattern:
            slots.append((size, given[size] + 1, given[size] + count, sequence - given[size] - 1, offset))
            given[size] += count
            offset += size
        sequence += count
    # At most one row per piece of a pattern, and patterns grow with the number of lengths only.
    table = F.broadcast(spark.createDataFrame(slots, "size long, low long, high long, shift long, offset long"))
    ranked = running_totals(pieces, ["length"], F.pmod(F.xxhash64("id", "start"), F.lit(buckets)),
                            [F.col("id"), F.col("start")], {"rank": F.lit(1).cast("long")})
    return (ranked.join(table, (F.col("length") == F.col("size")) & F.col("rank").between(F.col("low"), F.col("high")))
            .select(*pieces.columns, (F.col("rank") + F.col("shift")).alias("sequence_id"), "offset"))
