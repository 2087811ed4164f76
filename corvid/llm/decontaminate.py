"""Find benchmark passages in a training corpus with a positional inverted index.

The corpus is indexed in blocks of whole documents.  A block's row holds, per
term, the sorted list of its positions; blocks are searched independently, so
no term's postings ever meet in one task, however common the term.  A phrase is
found by intersecting its terms' lists, shifted by their place in the phrase,
starting from the term that is rarest in the block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.llm.words import NOT_ALPHANUMERIC, WordHasher, pieces

# Positions left free between two documents of a block, so that no phrase spans both.
GAP = 64

_INDEX_COLUMNS = "n_words array<long>, terms binary, ends binary, positions binary"
_FOUND = "array<struct<text:int,item:string,exact:boolean>>"


def positional_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     terms: np.ndarray | None = None) -> DataFrame:
    """Postings of ``docs``: one row per block of documents, to search or to store.

    Words are runs of letters, digits and non-ASCII characters; A-Z count as
    lower case.  ``terms`` (word hashes) limits the index to a known vocabulary.
    Null texts have no words but keep their place in the block.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(NOT_ALPHANUMERIC, fold_case=True)
        for batch in pieces(batches, "text"):
            words = hasher.split(batch.column(1))
            places = np.arange(len(words.hashes)) + GAP * words.texts
            hashes = words.hashes
            if terms is not None:
                known = _lookup(terms, hashes) >= 0
                hashes, places = hashes[known], places[known]
            order = np.argsort(hashes, kind="stable")
            hashes = hashes[order]
            ends = np.flatnonzero(np.diff(hashes, append=~hashes[-1:]) != 0) + 1
            yield pa.RecordBatch.from_arrays([
                *[pa.ListArray.from_arrays([0, batch.num_rows], x) for x in (
                    batch.column(0), pa.array(np.diff(words.bounds)))],
                *[pa.array([x.tobytes()], pa.binary()) for x in (
                    hashes[ends - 1], ends.astype(np.int32), places[order].astype(np.int32))],
            ], names=["ids", "n_words", "terms", "ends", "positions"])

    return rows.mapInArrow(run, f"ids array<{rows.schema['id'].dataType.simpleString()}>, {_INDEX_COLUMNS}")


def _lookup(terms: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Place of each wanted value in sorted ``terms``, -1 if absent."""
    if not len(terms):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(terms, wanted), len(terms) - 1)
    return np.where(terms[at] == wanted, at, -1)


@dataclass
class Phrases:
    """Distinct phrases as rows of places in ``terms`` (-1 beyond their end)."""

    terms: np.ndarray
    rows: np.ndarray
    items: list[list[str]]


def phrase_blocks(items: DataFrame, id_col: str, text_col: str, window: int,
                  block_words: int) -> list[Phrases]:
    """Every run of ``window`` words of each item, or the whole item if it is
    shorter, in blocks of about ``block_words`` words."""
    hasher, blocks, phrases, size = WordHasher(NOT_ALPHANUMERIC, fold_case=True), [], {}, 0

    def close() -> None:
        if phrases:
            terms = np.unique(np.concatenate([np.frombuffer(p, np.uint64) for p in phrases]))
            rows = np.full((len(phrases), window), -1)
            for row, phrase in zip(rows, phrases):
                row[:len(phrase) // 8] = np.searchsorted(terms, np.frombuffer(phrase, np.uint64))
            blocks.append(Phrases(terms, rows, [sorted(x) for x in phrases.values()]))

    wanted = items.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.col(text_col).cast("string"))
    for name, text in wanted.toLocalIterator():
        hashes = hasher.split(pa.array([text], pa.string())).hashes
        for i in range(max(len(hashes) - window + 1, min(1, len(hashes)))):
            phrases.setdefault(hashes[i:i + window].tobytes(), set()).add(name)
        size += len(hashes)
        if size >= block_words:
            close()
            phrases, size = {}, 0
    close()
    return blocks


def find_phrases(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_id_col: str = "item_id", item_text_col: str = "text", window: int = 13,
                 slop: int = 2, block_words: int = 1_000_000) -> DataFrame:
    """Per document: ``id, n_words, n_hit, items, near_items``.

    ``n_hit`` counts the words inside any exact occurrence of a window of an
    item; ``items`` are the ids (as text, sorted) of items with such a window.
    ``near_items`` are further items of which a window's terms all occur within
    ``slop`` words of their place.  Items are searched in blocks of about
    ``block_words`` words, one after another over the same index, so their
    number is not limited by a task's memory.  Items without words match
    nothing; a null item id counts as empty text; repeated ids are one item.
    Every row of ``docs`` gives one row, in whatever state its id is.
    """
    if not 1 <= window <= GAP - slop:
        raise ValueError(f"window must be from 1 to {GAP - slop} words")
    blocks = phrase_blocks(items, item_id_col, item_text_col, window, block_words)
    if not blocks:
        blocks = [Phrases(np.zeros(0, np.uint64), np.zeros((0, window), int), [])]
    index = positional_index(docs, id_col, text_col, blocks[0].terms if len(blocks) == 1 else None)
    id_type = index.schema["ids"].dataType.elementType.simpleString()
    index = index.withColumns({"covered": F.lit(b""), "found": F.array().cast(_FOUND)})
    for block in blocks[:-1]:
        index = index.mapInArrow(_searcher(block, slop), index.schema)
    return index.mapInArrow(_searcher(blocks[-1], slop, last=True), (
        f"id {id_type}, n_words long, n_hit long, items array<string>, near_items array<string>"))


def _searcher(phrases: Phrases, slop: int, last: bool = False):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                lengths = row["n_words"].values.to_numpy()
                bases = np.concatenate([[0], np.cumsum(lengths + GAP)])
                covered = np.zeros(bases[-1] + 1, np.int32)
                if old := row["covered"].as_py():
                    covered[:-1] = np.unpackbits(np.frombuffer(old, np.uint8))[:bases[-1]]
                    covered = np.diff(covered, prepend=0)
                found = {(x["text"], x["item"]): x["exact"] for x in row["found"].as_py()}
                terms, ends, positions = (np.frombuffer(row[c].as_py(), t) for c, t in (
                    ("terms", np.uint64), ("ends", np.int32), ("positions", np.int32)))
                for p, at, anchors, exact in _matches(phrases, terms, ends, positions, slop):
                    size = (phrases.rows[p] >= 0).sum()
                    np.add.at(covered, at[exact], 1)
                    np.add.at(covered, at[exact] + size, -1)
                    texts = np.searchsorted(bases, anchors, "right") - 1
                    for text, sure in set(zip(texts.tolist(), exact.tolist())):
                        for item in phrases.items[p]:
                            found[text, item] = sure or found.get((text, item), False)
                inside = np.cumsum(covered[:-1]) > 0
                if last:
                    yield _per_document(row["ids"].values, lengths, bases, inside, found)
                else:
                    state = {"covered": pa.array([np.packbits(inside).tobytes()], pa.binary()),
                             "found": pa.array([[{"text": t, "item": x, "exact": e} for (t, x), e in found.items()]],
                                               batch.schema.field("found").type)}
                    yield pa.RecordBatch.from_arrays(
                        [state.get(n, batch.column(n).slice(i, 1)) for n in batch.schema.names],
                        names=batch.schema.names)

    return run


def _matches(phrases: Phrases, terms: np.ndarray, ends: np.ndarray, positions: np.ndarray,
             slop: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """``(phrase, starts, anchors, exact)``: places where all terms stand within
    ``slop`` words of where the phrase has them, and whether all stand there
    exactly.  An anchor is where the rarest term stands: unlike the start of an
    inexact match, it never lies before its text."""
    at = _lookup(terms, phrases.terms)
    edges = np.concatenate([[0], ends])
    first, last = np.where(at >= 0, edges[at], 0), np.where(at >= 0, edges[at + 1], 0)
    counts = np.where(phrases.rows >= 0, (last - first)[phrases.rows] if len(last) else 0, len(positions) + 1)
    for p in np.flatnonzero((counts > 0).all(axis=1) & (phrases.rows[:, 0] >= 0)):
        starts = anchors = exact = None
        for place in np.argsort(counts[p], kind="stable")[:(phrases.rows[p] >= 0).sum()]:
            term = phrases.rows[p, place]
            posts = positions[first[term]:last[term]]
            if starts is None:
                starts, anchors, exact = posts - place, posts, np.ones(len(posts), bool)
                continue
            want = starts + place
            following = np.searchsorted(posts, want - slop)
            near = posts[np.minimum(following, len(posts) - 1)]
            good = (near >= want - slop) & (near <= want + slop)
            exact &= posts[np.minimum(np.searchsorted(posts, want), len(posts) - 1)] == want
            starts, anchors, exact = starts[good], anchors[good], exact[good]
            if not len(starts):
                break
        if len(starts):
            yield p, starts, anchors, exact


def _per_document(ids: pa.Array, lengths: np.ndarray, bases: np.ndarray, inside: np.ndarray,
                  found: dict[tuple[int, str], bool]) -> pa.RecordBatch:
    total = np.concatenate([[0], np.cumsum(inside)])
    items = {True: [[] for _ in lengths], False: [[] for _ in lengths]}
    for (text, item), exact in sorted(found.items()):
        items[exact][text].append(item)
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(lengths), pa.array(total[bases[:-1] + lengths] - total[bases[:-1]]),
         pa.array(items[True], pa.list_(pa.string())), pa.array(items[False], pa.list_(pa.string()))],
        names=["id", "n_words", "n_hit", "items", "near_items"])


def contaminated(n_hit: str = "n_hit", n_words: str = "n_words"):
    """Whether benchmark passages make up a twentieth of a document or more."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """Documents without those in which benchmark passages weigh a twentieth or
    more.  Rows without an id stay."""
    bad = (find_phrases(docs, items, id_col, **options).where(contaminated())
           .select(F.col("id").alias("_bad_id")).distinct())
    return docs.join(bad, docs[id_col] == bad["_bad_id"], "left_anti")
