"""Language of texts: known words first, shorter and shorter character runs after them.

A word that labelled texts use often is scored by how frequent it is in each
language.  Any other word is scored by its runs of five characters; if none of
them is known either, by its runs of four, and so on down to single characters.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from corvid.llm.words import Powers, mix, pieces

LONGEST = 5  # characters in the longest runs looked up
WORD = LONGEST + 1  # stands for whole words where a run's length is asked
_STEP = 0x9E3779B97F4A7C15


@cache
def _in_words() -> np.ndarray:
    """Whether each code point belongs to words: letters and the marks on them."""
    return np.array([unicodedata.category(chr(c))[0] in "LM" for c in range(0x110000)])


@cache
def _powers() -> Powers:
    return Powers(_STEP)


class Terms:
    """Hashes of the words of many texts and of the character runs in them."""

    def __init__(self, texts: pa.Array):
        lines = "\n".join([(t or "").replace("\n", " ").lower() for t in texts.to_pylist()] + [""])
        points = np.frombuffer(lines.encode("utf-32-le", "surrogatepass"), np.uint32)
        inside = np.concatenate([[False], _in_words()[points], [False]])
        self.starts = np.flatnonzero(inside[1:] & ~inside[:-1])
        self.ends = np.flatnonzero(inside[:-1] & ~inside[1:])
        self.texts = np.searchsorted(np.flatnonzero(points == 10), self.starts)
        # Everything between words counts as the same sign, so that runs tell a word's edges.
        self.codes = mix((np.where(inside[1:-1], points, 0).astype(np.uint64) + np.uint64(1)) * np.uint64(_STEP))

    def words(self) -> np.ndarray:
        return self._hashes(self.starts, self.ends, WORD)

    def runs(self, size: int, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Runs of ``size`` characters in the chosen words with one sign on either
        side of them: the number of the word and the hash of each."""
        first = np.maximum(self.starts[which] - (size > 1), 0)
        last = np.minimum(self.ends[which] + (size > 1), len(self.codes))
        count = np.maximum(last - first - size + 1, 0)
        owner = np.repeat(which, count)
        at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        return owner, self._hashes(at, at + size, size)

    def _hashes(self, starts: np.ndarray, ends: np.ndarray, kind: int) -> np.ndarray:
        """The highest three bits of a hash tell its kind."""
        hashes = mix(_powers().ranges(self.codes, starts, ends)) >> np.uint64(3)
        return (hashes | np.uint64(kind) << np.uint64(61)).view(np.int64)


@dataclass
class LanguageModel:
    """``scores[i, l]``: log frequency of the term ``terms[i]`` in language ``l``,
    among terms of its kind; terms are sorted hashes."""

    languages: list[str]
    prior: np.ndarray
    terms: np.ndarray
    scores: np.ndarray

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.terms, hashes), max(len(self.terms) - 1, 0))
        return at, self.terms[at] == hashes if len(self.terms) else np.zeros(len(hashes), bool)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest language of each text, as its number, and its probability."""
        terms = Terms(texts)
        words = np.zeros((len(terms.starts), len(self.languages)))
        at, known = self._find(terms.words())
        words[known] = self.scores[at[known]]
        left = np.flatnonzero(~known)
        for size in range(LONGEST, 0, -1):
            owner, hashes = terms.runs(size, left)
            at, known = self._find(hashes)
            owner, at = owner[known], at[known]
            found, begins, count = np.unique(owner, return_index=True, return_counts=True)
            if len(found):
                words[found] = np.add.reduceat(self.scores[at], begins) / count[:, None]
                left = np.setdiff1d(left, found, assume_unique=True)
        total = np.tile(self.prior, (len(texts), 1))
        np.add.at(total, terms.texts, words)
        total -= total.max(axis=1, keepdims=True)
        share = np.exp(total)
        best = total.argmax(axis=1)
        return best, share[np.arange(len(best)), best] / share.sum(axis=1)


def _tally(terms: np.ndarray, lang: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct pair of term and language stands first, and its sum of ``n``."""
    order = np.lexsort([lang, terms])
    new = (np.diff(terms[order]) != 0) | (np.diff(lang[order]) != 0)
    begins = np.flatnonzero(np.concatenate([[True], new])[:len(terms)])
    return order[begins], np.add.reduceat(n[order], begins) if len(begins) else n


def learn_languages(docs: DataFrame, lang_col: str, id_col: str = "doc_id", text_col: str = "text",
                    texts_per_language: int = 1000, terms_per_kind: int = 60_000, seed: int = 7) -> LanguageModel:
    """A model from about ``texts_per_language`` texts of each language, or all if fewer.

    The sample is drawn by a hash of the id, so the same rows give the same model.
    Of the words and of each length of runs the ``terms_per_kind`` most frequent that
    occur at least twice are kept, which bounds the model for any sample.  How common
    a language is comes from all texts.  Null texts and null languages teach nothing.
    """
    labelled = docs.select(F.col(id_col).cast("string").alias("id"), F.col(lang_col).cast("string").alias("lang"),
                           F.col(text_col).cast("string").alias("text")).where("lang is not null and text is not null")
    texts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().orderBy("lang").collect()}
    languages, drawn = list(texts), F.lit(None)
    for lang, n in texts.items():
        drawn = F.when(F.col("lang") == lang, F.lit(texts_per_language / n)).otherwise(drawn)
    sample = labelled.where(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 20)) < drawn * (1 << 20)).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {lang: i for i, lang in enumerate(languages)}
        for batch in pieces(batches, "text", 4 << 20):
            terms = Terms(batch.column("text"))
            lang, words = np.array([number[x] for x in batch.column("lang").to_pylist()])[terms.texts], terms.words()
            first, n = _tally(words, lang, np.ones(len(words), np.int64))
            found = [(words[first], lang[first], n)]
            for size in range(1, LONGEST + 1):  # once per distinct word
                at = np.zeros(len(words), np.int64)
                at[first] = n
                owner, hashes = terms.runs(size, first)
                which, total = _tally(hashes, lang[owner], at[owner])
                found.append((hashes[which], lang[owner][which], total))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], names=["term", "lang", "n"])

    counts = sample.mapInArrow(count, "term long, lang long, n long").groupBy("term").pivot(
        "lang", list(range(len(languages)))).agg(F.sum("n")).fillna(0)
    kind = F.shiftrightunsigned("term", 61).alias("kind")
    total = sum((F.col(str(i)) for i in range(len(languages))), F.lit(0)).alias("total")
    frequent = (counts.select("*", kind, total).where("total > 1")
                .withColumn("place", F.row_number().over(Window.partitionBy("kind").orderBy(F.desc("total"), "term")))
                .where(F.col("place") <= terms_per_kind).drop("place", "total").toArrow())
    terms, kinds = frequent["term"].to_numpy(), frequent["kind"].to_numpy().astype(np.int64)
    n = np.stack([frequent[str(i)].to_numpy() for i in range(len(languages))], axis=1) if languages else np.zeros((0, 0))
    sums = np.stack([np.bincount(kinds, column, WORD + 1) for column in n.T], axis=1) if languages else np.zeros((WORD + 1, 0))
    scores = np.log(n + 0.5) - np.log(sums + 0.5 * np.bincount(kinds, minlength=WORD + 1)[:, None] + 1)[kinds]
    prior = np.log([texts[lang] / sum(texts.values()) for lang in languages])
    order = np.argsort(terms)
    return LanguageModel(languages, prior, terms[order], scores[order])


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language.

    Texts that are null or have no letter are ``und`` with score 0, and so are all
    texts if the model knows no language.  Repeated rows stay; columns named like
    the new ones are replaced.
    """
    text = F.col(text_col).cast("string")
    rows = docs.select(F.struct(*[c for c in docs.columns if c not in ("lang_pred", "score")]).alias("row"), text.alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array(model.languages, object)
        for batch in pieces(batches, "text"):
            best, score = model.predict(batch.column("text")) if len(names) else (None, np.zeros(batch.num_rows))
            found = pa.nulls(batch.num_rows, pa.string()) if best is None else pa.array(names[best], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, found, pa.array(score)], names=["row", "text", "lang", "score"])

    found = rows.mapInArrow(run, StructType([*rows.schema, StructField("lang", StringType()), StructField("score", DoubleType())]))
    spoken = F.coalesce(F.rlike("text", F.lit(r"\p{L}")), F.lit(False)) & F.col("lang").isNotNull()
    return found.select("row.*", F.when(spoken, F.col("lang")).otherwise("und").alias("lang_pred"),
                        F.when(spoken, F.col("score")).otherwise(0.0).alias("score"))
