"""Text probabilities under a log-bilinear neural language model.

The model predicts the class of each next token from the two before it.  The
most frequent words are classes of their own; all other words fall into classes
by their ending, and share their class' probability by smoothed frequency.  So
every text gets a proper probability, whatever words it holds.  Word counts,
and the counts of class sequences that train the model, cover all training
texts; the latter are a table of fixed size, on which noise-contrastive
estimation needs no sampling: both of its expectations are exact sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.llm.shards import deal, grouped, received, shard_texts, word_batches
from corvid.llm.words import WordBatch, WordHasher, pieces
from corvid.session import checkpoint_root

# Stands for the end of a text among word hashes.
END = np.uint64(1)


@dataclass
class Classes:
    """Class 0 is the end of a text, then come frequent words, then endings."""

    frequent: np.ndarray
    words: int
    total: int

    def endings(self, words: WordBatch) -> np.ndarray:
        """Classes by the last two letters of each word."""
        last = words.data[words.ends - 1].astype(np.int64) | 32
        before = words.data[np.maximum(words.ends - 2, words.starts)].astype(np.int64) | 32
        return 1 + self.words + (last * 251 + before * 7919) % 65521 % (self.total - 1 - self.words)

    def of(self, words: WordBatch) -> np.ndarray:
        classes = self.endings(words)
        if len(self.frequent):
            order = np.argsort(self.frequent)
            at = np.minimum(np.searchsorted(self.frequent[order], words.hashes), len(order) - 1)
            known = self.frequent[order][at] == words.hashes
            classes[known] = 1 + order[at[known]]
        return classes


def with_ends(values: np.ndarray, bounds: np.ndarray, end: int) -> np.ndarray:
    """``values`` of all words with ``end`` behind each text."""
    return np.insert(values, bounds[1:], end)


def contexts(classes: np.ndarray, ends: np.ndarray, total: int) -> np.ndarray:
    """The two classes before each token as one number; an end stands before a
    text's first word.  ``ends``: places of the end tokens."""
    one = np.concatenate([[0], classes[:-1]])
    two = np.concatenate([[0, 0], classes[:-2]])[:len(classes)]
    two[ends[:-1][ends[:-1] + 2 < len(classes)] + 2] = 0
    two[(ends[:-1] + 1)[ends[:-1] + 1 < len(classes)]] = 0
    return two * total + one


@dataclass
class LogBilinear:
    """Score of a next class: the dot product of its vector with the sum of the
    context classes' vectors, one set of them per place, plus a bias."""

    places: np.ndarray  # (2, classes, size)
    target: np.ndarray  # (classes, size)
    bias: np.ndarray

    def scores(self) -> np.ndarray:
        """Unnormalised log scores of every class after every pair of classes."""
        total = len(self.bias)
        context = (self.places[0][:, None, :] + self.places[1][None, :, :]).reshape(total * total, -1)
        return context @ self.target.T + self.bias

    def log10_table(self) -> np.ndarray:
        """Normalised log10 probabilities, one row per pair of classes."""
        scores = self.scores()
        scores -= scores.max(axis=1, keepdims=True)
        return (scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))) / np.log(10)


def train_nce(counts: np.ndarray, size: int = 24, noise_per_word: int = 5, steps: int = 150, rate: float = 0.05,
              seed: int = 1) -> LogBilinear:
    """Fit to ``counts[context pair, next class]`` by noise-contrastive
    estimation: tell observed classes from ``noise_per_word`` ones drawn by
    frequency.  Vectors are drawn to zero by a standard normal prior, which few
    texts cannot outweigh.  Adam on the whole table, so the result is repeatable."""
    total, rng = counts.shape[1], np.random.default_rng(seed)
    counts = counts.astype(np.float32)
    tokens, seen = max(counts.sum(), 1), counts.sum(axis=1, keepdims=True)
    noise = (counts.sum(axis=0) + 1) / (tokens + total)
    used = np.flatnonzero(seen[:, 0])
    counts, seen = counts[used] / tokens, seen[used] / tokens
    offset, fake = np.log(noise_per_word * noise), noise_per_word * seen * noise
    weights = [rng.normal(0, 0.1, (2, total, size)), rng.normal(0, 0.1, (total, size)), np.log(noise)]
    weights = [w.astype(np.float32) for w in weights]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    two, one = np.divmod(used, total)
    for step in range(1, steps + 1):
        places, target, bias = weights
        context = places[0][two] + places[1][one]
        real = 1 / (1 + np.exp(offset - context @ target.T - bias))
        slope = real * (counts + fake) - counts
        back = slope @ target
        moved = np.zeros_like(places)
        for place, which in enumerate((two, one)):
            order, begins = grouped(which)
            moved[place, which[order[begins]]] = np.add.reduceat(back[order], begins) if len(begins) else 0
        for i, g in enumerate((moved + places / tokens, slope.T @ context + target / tokens, slope.sum(axis=0))):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.99 * second[i] + 0.01 * g * g
            weights[i] = weights[i] - rate * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.99 ** step)) + 1e-9)
    return LogBilinear(*weights)


def class_counts(docs: DataFrame, text_col: str, classes: Classes) -> np.ndarray:
    """How often each class follows each pair of classes, over all texts."""
    total, blocks = classes.total, 32
    cells = total ** 3 // blocks

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, seen = WordHasher(fold_case=True), np.zeros(total ** 3, np.int64)
        for batch in pieces(batches, "text"):
            words = hasher.split(batch.column(0))
            tokens = with_ends(classes.of(words), words.bounds, 0)
            ends = words.bounds[1:] + np.arange(batch.num_rows)
            seen += np.bincount(contexts(tokens, ends, total) * total + tokens, minlength=len(seen))
        at = np.flatnonzero(seen)
        edges = np.searchsorted(at, cells * np.arange(blocks + 1))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(blocks))] + [pa.array(
            [x[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary()) for x in (at, seen[at])], names=["block", "at", "n"])

    def add(key: tuple, table: pa.Table) -> pa.Table:
        at, n = received(table["at"], np.int64)[0], received(table["n"], np.int64)[0]
        sums = np.bincount(at - key[0].as_py() * cells, n, cells).astype(np.float32)
        return pa.table({"block": [key[0].as_py()], "n": [sums.tobytes()]})

    parts = (docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(count, "block long, at binary, n binary")
             .groupBy("block").applyInArrow(add, "block long, n binary"))
    sums = np.zeros((blocks, cells), np.float32)
    for block, n in parts.toLocalIterator():
        sums[block] = np.frombuffer(n, np.float32)
    return sums.reshape(total * total, total)


def score_texts(docs: DataFrame, trains: str, id_col: str = "doc_id", text_col: str = "text", classes: int = 128,
                frequent_words: int = 80, shard_bytes: int = 8 << 20) -> DataFrame:
    """Per document: ``id, trains, n_tokens, n_known, train_tokens, base_score, score``.

    ``trains`` names a boolean column: whether a text teaches the model.  Tokens
    are the words and one end per text.  ``base_score`` is the log10 probability
    by smoothed word frequency alone, ``score`` that of the neural model.
    ``n_known`` tokens occur in training texts, which hold ``train_tokens``.
    A to Z count as lower case.  Null texts are empty, null in ``trains`` is false;
    every row gives one row.
    """
    checkpoint_root(docs.sparkSession)
    rows, count = shard_texts(docs.withColumn("_trains", F.coalesce(F.col(trains), F.lit(False))),
                              id_col, text_col, shard_bytes, "_trains")
    plain = Classes(np.zeros(0, np.uint64), frequent_words, classes)

    def distinct(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct tokens of a shard with their count in training texts and class."""
        hashes, weight, ending = [np.array([END])], [np.zeros(1, np.int64)], [np.zeros(1, np.int64)]
        learns = table["_trains"].to_numpy()
        weight[0][0] = learns.sum()
        for row, words in word_batches(WordHasher(fold_case=True), table):
            order, begins = grouped(words.hashes)
            if len(begins):
                hashes.append(words.hashes[order[begins]])
                weight.append(np.add.reduceat(learns[row:][words.texts[order]].astype(np.int64), begins))
                ending.append(plain.endings(words)[order[begins]])
        hashes, weight, ending = map(np.concatenate, (hashes, weight, ending))
        order, begins = grouped(hashes)
        return hashes[order[begins]], np.add.reduceat(weight[order], begins), ending[order[begins]]

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        hashes, weight, ending = distinct(table)
        return deal(key[0].as_py(), count, hashes, hashes=hashes, n=weight.astype(np.uint32), ending=ending.astype(np.uint8))

    def total(key: tuple, table: pa.Table) -> pa.Table:
        """Counts for each shard in the order it asked; in a row without shard the
        range's most frequent words, and per ending its tokens and distinct words."""
        hashes, row = received(table["hashes"], np.uint64)
        n, ending = received(table["n"], np.uint32)[0].astype(np.int64), received(table["ending"], np.uint8)[0]
        order, begins = grouped(hashes)
        sums = np.add.reduceat(n[order], begins)
        back = np.zeros(len(hashes), np.int64)
        back[order] = np.repeat(sums, np.diff(np.append(begins, len(order))))
        edges = np.searchsorted(row, np.arange(table.num_rows + 1))
        kinds = ending[order[begins]]
        top = np.argsort(-sums, kind="stable")[:frequent_words + 1]
        top = top[sums[top] > 0]
        mass = [np.bincount(kinds, w, classes) for w in (sums, sums > 0)]
        return pa.table({
            "shard": pa.array([*table["shard"].to_pylist(), None], pa.int32()),
            "range": pa.array([*table["range"].to_pylist(), key[0].as_py()], pa.int32()),
            "n": pa.array([*[back[a:b].tobytes() for a, b in zip(edges, edges[1:])], None], pa.binary()),
            "top": pa.array([*[None] * table.num_rows, [{"hash": int(h), "n": int(c), "ending": int(e)} for h, c, e in zip(
                hashes[order[begins]][top].view(np.int64), sums[top], kinds[top])]],
                pa.list_(pa.struct([("hash", pa.int64()), ("n", pa.int64()), ("ending", pa.int64())]))),
            "mass": pa.array([*[None] * table.num_rows, np.concatenate(mass).astype(np.int64).tolist()], pa.list_(pa.int64()))})

    groups = rows.groupBy("shard")
    counted = groups.applyInArrow(ask, "range int, shard int, hashes binary, n binary, ending binary").groupBy("range").applyInArrow(
        total, "shard int, range int, n binary, top array<struct<hash:long,n:long,ending:long>>, mass array<long>").checkpoint()
    top = (counted.where("shard is null").select(F.inline("top")).where(F.col("hash") != int(END))
           .orderBy(F.desc("n"), "hash").limit(frequent_words).collect())
    mass = np.zeros(2 * classes, np.int64)
    for place, n in counted.where("shard is null").select(F.posexplode("mass")).groupBy("pos").agg(F.sum("col")).collect():
        mass[place] = n
    train_tokens, distinct_tokens = int(mass[:classes].sum()), int(mass[classes:].sum())
    for r in top:  # frequent words leave the class of their ending
        mass[[r["ending"], classes + r["ending"]]] -= [r["n"], 1]
    known = Classes(np.array([r["hash"] for r in top], np.int64).view(np.uint64), frequent_words, classes)
    learning = docs.where(F.coalesce(F.col(trains), F.lit(False)))
    model = train_nce(class_counts(learning, text_col, known))

    def score(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        hashes, _, _ = distinct(table)
        answers = answers.sort_by("range")
        counts = received(answers["n"], np.int64)[0]
        table10 = model.log10_table().ravel()
        base = np.log10((counts + 0.1) / (train_tokens + 0.1 * (distinct_tokens + 1)))
        out = [[] for _ in range(4)]
        for _, words in word_batches(WordHasher(fold_case=True), table):
            n = len(words.bounds) - 1
            at = np.searchsorted(hashes, with_ends(words.hashes, words.bounds, END))
            tokens = with_ends(known.of(words), words.bounds, 0)
            ends = words.bounds[1:] + np.arange(n)
            scores = table10[contexts(tokens, ends, classes) * classes + tokens].astype(np.float64)
            rare = np.flatnonzero(tokens > frequent_words)
            kind = tokens[rare]
            scores[rare] += np.log10((counts[at[rare]] + 0.1) / (mass[kind] + 0.1 * (mass[classes + kind] + 1)))
            begins = np.concatenate([[0], ends[:-1] + 1])
            for column, values in zip(out, (np.ones(len(at), np.int64), (counts[at] > 0).astype(np.int64), base[at], scores)):
                column.append(np.add.reduceat(values, begins))
        n_tokens, n_known, base_score, text_score = (np.concatenate(c) for c in out)
        return pa.table({"id": table["id"], "trains": table["_trains"], "n_tokens": n_tokens, "n_known": n_known,
                         "train_tokens": np.full(len(n_tokens), train_tokens), "base_score": base_score, "score": text_score})

    return groups.cogroup(counted.where("shard is not null").groupBy("shard")).applyInArrow(
        score, "id long, trains boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
