"""Exchange of hashed values between groups of documents.

Comparing every word run of a corpus with every other needs each value to meet
its equals.  Sending one row per value would cost more than the texts
themselves, so documents are grouped into shards of even size and values
travel as packed arrays: a shard sends its sorted distinct values cut by range,
one row per range, and each range is compared in one task.  A value that is
common in the corpus arrives once per shard, however many documents hold it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.llm.words import WordBatch, WordHasher, pieces


def shard_texts(docs: DataFrame, id_col: str, text_col: str, shard_bytes: int, *more: str) -> tuple[DataFrame, int]:
    """``(shard, id, text, *more)`` and the number of shards.

    Shards grow in number with the corpus, not in size, and are at least twice as
    many as shuffle partitions: enough to fill those evenly, and few enough that
    the messages between shards and ranges do not outnumber small documents.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    least = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    count = max(least, -(-total // shard_bytes))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"), *more)
    return rows.select(F.pmod(F.xxhash64("id", F.length("text")), F.lit(count)).cast("int").alias("shard"),
                       "id", "text", *more), count


def ordered(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Rows by id, and the ids; a null id comes last, as the largest number."""
    ids = table["id"].fill_null(np.iinfo(np.int64).max).to_numpy()
    order = np.argsort(ids, kind="stable")
    return table.take(pa.array(order)), ids[order]


def word_batches(hasher: WordHasher, table: pa.Table) -> Iterator[tuple[int, WordBatch]]:
    """Words of a shard's texts, a bounded part at a time, with its first row."""
    row = 0
    for part in pieces(iter(table.combine_chunks().to_batches()), "text"):
        yield row, hasher.split(part.column("text"))
        row += part.num_rows


def runs(hasher: WordHasher, table: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every run of ``size`` words in a shard: row, place in its text and hash.
    The last array counts each text's words."""
    rows, places, hashes, counts = [], [], [], []
    for first_row, words in word_batches(hasher, table):
        first, values = hasher.runs(words, size)
        texts = words.texts[first]
        rows.append(texts + first_row)
        places.append(first - words.bounds[texts])
        hashes.append(values)
        counts.append(np.diff(words.bounds))
    none = np.zeros(0, np.int64)
    return (np.concatenate([none, *rows]), np.concatenate([none, *places]),
            np.concatenate([none.view(np.uint64), *hashes]), np.concatenate([none, *counts]))


def grouped(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable sorting order of ``values``, and where each distinct one begins in it."""
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    return order, np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])[:len(values)])


def deal(shard: int, ranges: int, keys: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """One row per range that holds any of the sorted ``keys``, with the parts
    of all columns that belong to it."""
    where = (keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
    edges = np.searchsorted(where, np.arange(ranges + 1, dtype=np.uint64))
    used = np.flatnonzero(np.diff(edges))
    parts = {name: pa.array([values[edges[i]:edges[i + 1]].tobytes() for i in used], pa.binary())
             for name, values in columns.items()}
    return pa.table({"range": pa.array(used.astype(np.int32)), "shard": pa.array(np.full(len(used), shard, np.int32)), **parts})


def received(column: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """All packed values of a column, and the row each came in."""
    parts = [np.frombuffer(x.as_buffer(), dtype) for x in column]
    return (np.concatenate([np.zeros(0, dtype), *parts]),
            np.repeat(np.arange(len(parts)), [len(p) for p in parts]))
