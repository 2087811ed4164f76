"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints that differ in at most ``max_bits`` bits differ in at most
``max_bits`` of their eight bytes, so they share at least ``8 - max_bits``
bytes in place.  The byte-position index therefore posts every fingerprint
under each choice of that many positions: only pairs that reach the minimum
count meet in a posting list, and they are verified by their bit distance.
The bytes left free bound a list's length (65,536 for two bits), however many
documents are near copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.llm.components import connected_components
from corvid.session import checkpoint_root


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42, chunk: int = 1 << 16) -> int:
    """64-bit SimHash of a text's word shingles, as a signed integer.

    A-Z are folded to lower case.  A text of fewer words than ``shingle`` is one
    shingle; a text without words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    votes, total = np.zeros(64, np.int64), len(words) - size + 1
    digest = xxhash.xxh64_digest
    while part := b"".join([digest(s, seed) for s in islice(shingles, chunk)]):
        votes += np.unpackbits(np.frombuffer(part, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > total).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle: int = 3) -> DataFrame:
    """``(id, fingerprint)`` per row of ``docs``; null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())],
                                             names=["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def close_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct values of ``prints(fingerprint)``
    as all pairs within ``max_bits`` bits would: per posting list, each value is
    linked to the smallest one it reaches there."""
    if not 1 <= max_bits <= 2:
        raise ValueError("max_bits must be 1 or 2: more would leave posting lists unbounded")
    free = list(combinations(range(8), max_bits))
    masks = [~sum(0xFF << 8 * k for k in bytes_) & (1 << 64) - 1 for bytes_ in free]
    posts = F.array(*[F.struct(F.lit(i).alias("free"), F.col("fingerprint").bitwiseAND(
        F.lit(int(np.uint64(m).astype(np.int64)))).alias("shared")) for i, m in enumerate(masks)])
    lists = (prints.select("fingerprint", F.explode(posts).alias("post"))
             .groupBy("post.free", "post.shared").agg(F.collect_list("fingerprint").alias("prints"))
             .where(F.size("prints") > 1).select("free", "prints"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = np.full(1 << 8 * max_bits, -1, np.int64)
        bits = [1 << i for i in range(8 * max_bits)]
        flips = bits + ([a | b for a, b in combinations(bits, 2)] if max_bits == 2 else [])
        for batch in batches:
            a, b = [], []
            for which, row in zip(batch.column(0).to_pylist(), batch.column(1)):
                values = np.sort(row.values.to_numpy())
                rest = sum((values >> 8 * k & 0xFF) << 8 * i for i, k in enumerate(free[which]))
                slots[rest] = np.arange(len(values))
                near = [(here := np.flatnonzero(to >= 0), to[here]) for f in flips
                        if (to := slots[rest ^ f]).max() >= 0]
                slots[rest] = -1
                root = _smallest_reached(len(values), near)
                moved = np.flatnonzero(root != np.arange(len(values)))
                a.append(values[moved])
                b.append(values[root[moved]])
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))],
                                                 names=["a", "b"])

    return lists.mapInArrow(run, "a long, b long")


def _smallest_reached(n: int, near: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    root = np.arange(n)
    while True:
        before = root.copy()
        for here, there in near:
            root[here] = np.minimum(root[here], root[there])
        root = root[root]
        if (root == before).all():
            return root


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``(id, fingerprint, component_id)`` per row of ``docs``.

    Documents are linked when their fingerprints differ in ``max_bits`` bits or
    fewer; ``component_id`` is the smallest id reachable over links, the
    document's own included.  Texts without words share fingerprint zero and are
    linked like any others.  Repeated rows each get their row; a null id is
    never the smallest.  Equal fingerprints are merged before the search, so
    exact copies cost nothing there.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, id_col, text_col, shingle).checkpoint()
    groups = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")).checkpoint()
    nodes = connected_components(close_fingerprints(groups, max_bits))
    grouped = (groups.join(nodes, groups["fingerprint"] == nodes["node"], "left")
               .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(found, "fingerprint").select("id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Keep of each group of near-duplicates the document with the smallest id.

    Rows without an id stay, as do rows repeating the id that is kept.
    """
    found = near_duplicates(docs, id_col, text_col, shingle, max_bits)
    extra = found.where("id != component_id").select(F.col("id").alias("_extra_id")).distinct()
    return docs.join(extra, docs[id_col] == extra["_extra_id"], "left_anti")
