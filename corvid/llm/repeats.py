"""Remove passages that a corpus repeats, word for word.

Every passage of ``window`` words contains a whole block of half that length,
wherever a document's fixed blocks begin.  So it is enough to index each
document's blocks, which do not overlap, and to probe them with every rolling
window of the same length.  Only around hits are passages extended to the exact
repeats of full length, and those are compared across the corpus to find the
document that has each of them first.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from corvid.llm.shards import deal, grouped, ordered, received, runs, shard_texts
from corvid.llm.words import WordHasher


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13,
                   shard_bytes: int = 8 << 20) -> DataFrame:
    """Per document: ``id, n_words, n_removed, kept_text``.

    A word goes if it lies in a run of ``window`` words that also occurs in a
    document with a smaller id; what is left is joined by single spaces.  Runs
    are judged on the texts as given.  Ids are integers.  Rows that repeat an id
    are one document: they do not remove each other's words.  A document without
    an id removes nothing and counts as the last of all.  Null texts are empty.
    """
    texts, count = shard_texts(docs, id_col, text_col, shard_bytes)
    block = (window + 1) // 2

    def block_hits(table: pa.Table) -> tuple:
        """Distinct rolling windows of one block's length, with their marks."""
        table, ids = ordered(table)
        rows, places, hashes, _ = runs(WordHasher(), table, block)
        order, first = grouped(hashes)
        if not len(order):
            return table, ids, rows, places, order, first, hashes, hashes
        last = np.append(first[1:], len(order)) - 1
        several = ids[rows[order[first]]] != ids[rows[order[last]]]
        indexed = np.maximum.reduceat((places[order] % block == 0).astype(np.uint32), first)
        marks = hashes[order[first]].astype(np.uint32) & np.uint32(0xFFFFFFFC) | indexed << np.uint32(1) | several
        return table, ids, rows, places, order, first, hashes[order[first]], marks.astype(np.uint32)

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        *_, hashes, marks = block_hits(table)
        return deal(key[0].as_py(), count, hashes, marks=marks)

    def match(key: tuple, table: pa.Table) -> pa.Table:
        """A window is a hit if it is some document's block and occurs in another."""
        marks, row = received(table["marks"], np.uint32)
        order, first = grouped(marks >> np.uint32(2))
        sizes = np.diff(np.append(first, len(order)))
        hit = (np.bitwise_or.reduceat(marks[order], first) & 2 > 0) & (
            (sizes > 1) | (np.bitwise_or.reduceat(marks[order], first) & 1 > 0))
        hits = np.zeros(len(marks), bool)
        hits[order] = np.repeat(hit, sizes)
        edges = np.searchsorted(row, np.arange(table.num_rows + 1))
        return pa.table({"shard": table["shard"], "range": table["range"], "hits": pa.array(
            [np.packbits(hits[a:b]).tobytes() for a, b in zip(edges, edges[1:])], pa.binary())})

    def extend(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        """Full-length runs around hits, each with the first document that has it."""
        table, ids, rows, places, order, first, hashes, marks = block_hits(table)
        where = (hashes >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)
        bits = dict(zip(answers["range"].to_pylist(), answers["hits"].to_pylist()))
        hits = np.zeros(len(hashes), bool)
        for part in np.unique(where).tolist():
            a, b = np.searchsorted(where, [part, part + 1])
            hits[a:b] = np.unpackbits(np.frombuffer(bits[part], np.uint8), count=b - a)
        hit = np.zeros(len(rows), bool)
        hit[order] = np.repeat(hits, np.diff(np.append(first, len(order))))
        rows13, places13, hashes13, n_words = runs(WordHasher(), table, window)
        # Rolling windows of a text are numbered in a row: count the hits inside each full-length run.
        begins = np.concatenate([[0], np.cumsum(np.maximum(n_words - block + 1, 0))])
        total = np.concatenate([[0], np.cumsum(hit)])
        at = begins[rows13] + places13
        near = np.flatnonzero(total[at + window - block + 1] > total[at])
        rows13, hashes13 = rows13[near], hashes13[near]
        order, first = grouped(hashes13)
        return deal(key[0].as_py(), count, hashes13[order[first]], hashes=hashes13[order[first]],
                    ids=ids[rows13[order[first]]])

    def first_owner(key: tuple, table: pa.Table) -> pa.Table:
        """What each shard has that stands in an earlier document of another."""
        hashes, row = received(table["hashes"], np.uint64)
        ids, _ = received(table["ids"], np.int64)
        order, first = grouped(hashes)
        least = np.minimum.reduceat(ids[order], first)
        late = np.zeros(len(hashes), bool)
        late[order] = ids[order] > np.repeat(least, np.diff(np.append(first, len(order))))
        edges = np.searchsorted(row, np.arange(table.num_rows + 1))
        return pa.table({"shard": table["shard"], "late": pa.array(
            [hashes[a:b][late[a:b]].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())})

    def cut(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        table, ids = ordered(table)
        rows, places, hashes, n_words = runs(WordHasher(), table, window)
        order, first = grouped(hashes)
        late = np.unique(received(answers["late"], np.uint64)[0])
        owner = np.zeros(len(hashes), np.int64)
        owner[order] = np.repeat(ids[rows[order[first]]], np.diff(np.append(first, len(order))))
        found = np.searchsorted(late, hashes)
        gone = ids[rows] > owner
        if len(late):
            gone |= late[np.minimum(found, len(late) - 1)] == hashes
        begins = np.concatenate([[0], np.cumsum(n_words)])
        at = (begins[rows] + places)[gone]
        cover = np.bincount(at, minlength=begins[-1] + 1) - np.bincount(at + window, minlength=begins[-1] + 1)[:begins[-1] + 1]
        removed = np.cumsum(cover)[:begins[-1]] > 0
        total = np.concatenate([[0], np.cumsum(removed)])
        kept = [b" ".join(compress(text.as_buffer().to_pybytes().split(), (~removed[a:b]).tolist()))
                for text, a, b in zip(table["text"], begins, begins[1:])]
        return pa.table({"id": table["id"], "n_words": n_words, "n_removed": total[begins[1:]] - total[begins[:-1]],
                         "kept_text": pa.array(kept, pa.binary()).cast(pa.string())})

    groups = texts.groupBy("shard")
    asked = groups.applyInArrow(ask, "range int, shard int, marks binary")
    hits = asked.groupBy("range").applyInArrow(match, "shard int, range int, hits binary")
    passages = groups.cogroup(hits.groupBy("shard")).applyInArrow(extend, "range int, shard int, hashes binary, ids binary")
    late = passages.groupBy("range").applyInArrow(first_owner, "shard int, late binary")
    return groups.cogroup(late.groupBy("shard")).applyInArrow(
        cut, "id long, n_words long, n_removed long, kept_text string")
