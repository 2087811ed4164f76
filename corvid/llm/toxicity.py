"""Toxic texts, also when their words are disguised.

Disguised spellings (digits and signs for letters, letters set apart, letters
repeated) are read back as the output of a noisy channel: every written
character may stand for several letters, for none or for a gap between words,
and the Viterbi path through these choices is the likeliest plain spelling
under a model of the corpus' own letter sequences.  The restored words are scored with the plain ones by
a logistic model of words and word beginnings.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corvid.llm.words import NOT_ALPHANUMERIC, WordHasher, pieces, text_bytes
from corvid.session import checkpoint_root

# Letters that digits and signs are written for.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "#": "h"}
SEPARATORS = " .-_*"
# Three or more single letters, digits or signs set apart.
_SPACED = re.compile(r"(?<![^\W_])[a-z0-9@$!|+(#](?:[ ._*-]{1,3}[a-z0-9@$!|+(#]){2,}(?![^\W_])")
_AROUND = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + " "

# Letter classes of the character model: 0 between words, 1 to 26 letters, 27 any other letter.
CLASSES = 28
# Bytes of text whose features are found at a time, which takes some 80 times as much memory.
PIECE = 1 << 18


def _classes() -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[97:123] = table[65:91] = np.arange(1, 27)
    table[128:] = 27
    return table


def letter_pairs(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Log10 probability of each letter class after another, over all texts."""
    return letter_runs(docs, text_col, 2)


def letter_runs(docs: DataFrame, text_col: str = "text", size: int = 4) -> np.ndarray:
    """Log10 probability of each letter class after the ``size - 1`` before it,
    over all texts.  Rare runs lean on the shorter ones they end with."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, total = _classes(), np.zeros(CLASSES ** size, np.int64)
        for batch in pieces(batches, "text", PIECE):
            data, offsets = text_bytes(batch.column(0))
            n = len(data) - size + 1
            if n < 1:
                continue
            codes, letters = np.zeros(n, np.int64), table[data]
            for i in range(size):
                codes = codes * CLASSES + letters[i:i + n]
            total += np.bincount(codes, minlength=len(total))
            across = np.unique(offsets[1:-1, None] - np.arange(1, size))  # not runs of one text
            across = across[(across >= 0) & (across < n)]
            total -= np.bincount(codes[across], minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["run", "n"])

    rows = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(run, "run long, n long")
    found = rows.groupBy("run").agg(F.sum("n").alias("n")).toArrow()  # 28 ** size rows at most
    counts = np.zeros(CLASSES ** size)
    counts[found["run"].to_numpy()] = found["n"].to_numpy()
    counts, shares = counts.reshape((CLASSES,) * size), np.full(CLASSES, 1 / CLASSES)
    for length in range(2, size + 1):
        seen = counts.sum(axis=tuple(range(size - length)))
        shares = (seen + CLASSES * shares) / (seen.sum(axis=-1, keepdims=True) + CLASSES)
    return np.log10(shares)


class Restorer:
    """Likeliest plain spelling of disguised strings."""

    def __init__(self, runs: np.ndarray):
        self.runs, self.contexts, self.known = runs.ravel().tolist(), CLASSES ** (runs.ndim - 1), {}

    @staticmethod
    def choices(sign: str, times: int, gaps: bool = False) -> list[tuple[str, float]]:
        """What a run of one sign may stand for, with log10 costs."""
        if "a" <= sign <= "z":
            return [(sign, 0.0)] if times == 1 else [(sign, -1.0 if times == 2 else 0.0), (sign * 2, 0.0)]
        if sign in SEPARATORS:
            return [("", 0.0 if times == 1 else -1.0), (" ", 0.0)] if gaps else [("", 0.0)]
        letters = LOOKALIKES.get(sign, "")
        plain = [(x * n, 0.0) for x in letters for n in range(1, min(times, 2) + 1)] or [(sign, 0.0)]
        return plain + [(" ", 0.0)] if gaps and letters and not sign.isdigit() else plain

    def readings(self, written: str) -> str:
        """The likeliest spelling as one word, with and without the signs around
        it, and, if signs stand in between, as several words: 'a b i r d' is read
        as 'abird' and as 'a bird'."""
        bare = written.strip(_AROUND)
        found = {self.restore(written): None, self.restore(bare): None}
        if not bare.isalnum():
            found[self.restore(bare, gaps=True)] = None
        return " ".join(found)

    def restore(self, written: str, gaps: bool = False) -> str:
        """Signs between letters are dropped; with ``gaps`` they may also part words.
        Time grows with the length only; short strings are remembered."""
        if (written, gaps) not in self.known:
            parts: list[str] = []
            best = {0: (0.0, None)}  # last letter classes as one number -> score, letters as a linked list
            for run in re.finditer(r"(.)\1*", written, re.S):
                reached: dict = {}
                for text, cost in self.choices(run[1], len(run[0]), gaps):
                    for last, (score, path) in best.items():
                        score, at = score + cost, last
                        for letter in text:
                            now = at * CLASSES + (ord(letter) - 96 if "a" <= letter <= "z" else 27 if letter > "\x7f" else 0)
                            score, at = score + self.runs[now], now % self.contexts
                        if at not in reached or score > reached[at][0]:
                            reached[at] = (score, (path, text))
                if len(reached) == 1:  # every choice before is settled
                    [(at, (score, path))] = reached.items()
                    parts += self._letters(path)
                    reached = {at: (score, None)}
                best = reached
            _, path = max(best.items(), key=lambda x: x[1][0] + self.runs[x[0] * CLASSES])[1]
            plain = "".join(parts + self._letters(path))
            if len(written) > 200:
                return plain
            if len(self.known) > 100_000:
                self.known.clear()
            self.known[written, gaps] = plain
        return self.known[written, gaps]

    @staticmethod
    def _letters(path: tuple | None) -> list[str]:
        parts = []
        while path:
            path, text = path
            parts.append(text)
        return parts[::-1]


class ToxicFeatures:
    """Hashed words and word beginnings of texts, restored spellings included."""

    def __init__(self, runs: np.ndarray, buckets: int):
        self.hasher, self.restorer, self.buckets = WordHasher(NOT_ALPHANUMERIC, fold_case=True), Restorer(runs), buckets
        self.fold = np.arange(256, dtype=np.uint8)
        self.fold[65:91] += 32
        kinds = np.zeros((4, 256), bool)
        for row, signs in zip(kinds, ("abcdefghijklmnopqrstuvwxyz", "".join(LOOKALIKES), "0123456789", SEPARATORS.strip())):
            row[[ord(c) for c in signs]] = True
        self.letter, self.lookalike, self.digit, self.cut = kinds

    def disguised(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, str]]:
        """``(text, string)`` for everything that may not be spelled plainly."""
        data = self.fold[data]
        if len(data) < 3:
            return
        letter, sign = self.letter[data], self.letter[data] | self.lookalike[data]
        odd = np.zeros(len(data), bool)
        odd[:-1] = (self.lookalike[data[:-1]] & letter[1:]) | (letter[:-1] & self.digit[data[1:]])
        odd[:-2] |= letter[:-2] & (data[:-2] == data[1:-1]) & (data[:-2] == data[2:])
        odd[:-2] |= sign[:-2] & self.cut[data[1:-1]] & sign[2:] & (letter[:-2] | letter[2:])
        blanks = np.union1d(np.flatnonzero((data == 32) | ((data >= 9) & (data <= 13))), offsets)
        at = np.flatnonzero(odd)
        after = np.searchsorted(blanks, at, "right")
        spans = np.unique(np.stack([blanks[after - 1], blanks[np.minimum(after, len(blanks) - 1)]]), axis=1)
        for a, b in spans.T.tolist():
            yield int(np.searchsorted(offsets, a, "right")) - 1, data[a:b].tobytes().decode(errors="replace").strip()
        word = letter | self.digit[data] | (data >= 128)
        before, after = np.append(False, word[:-1]), np.append(word[1:], False)
        inner = offsets[(offsets > 0) & (offsets < len(data))]
        before[inner] = after[inner - 1] = False
        single = np.flatnonzero(sign & ~before & ~after)
        near = single[:-2][single[2:] - single[:-2] <= 8]  # as far apart as the pattern allows
        for text in np.unique(np.searchsorted(offsets, near, "right") - 1).tolist():
            whole = data[offsets[text]:offsets[text + 1]].tobytes().decode(errors="replace")
            for found in _SPACED.finditer(whole):
                if re.search("[a-z]", found[0]):
                    yield text, found[0]

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of texts and their features; a feature may repeat."""
        words = self.hasher.split(texts)
        found = [(t, self.restorer.readings(s)) for t, s in self.disguised(words.data, words.offsets)]
        owner, features = [words.texts], [self._hashed(words)]
        if found:
            more = self.hasher.split(pa.array([s for _, s in found]))
            owner.append(np.array([t for t, _ in found])[more.texts])
            features.append(self._hashed(more))
        return np.tile(np.concatenate(owner), 3), np.concatenate(features, axis=1).ravel()

    def _hashed(self, words) -> np.ndarray:
        """Three rows: whole words, and their first four and five bytes."""
        codes, rows = self.hasher.codes[words.data], [words.hashes]
        for size in (4, 5):
            ends = np.minimum(words.starts + size, words.ends)
            rows.append(self.hasher.bytes.ranges(codes, words.starts, ends) * np.uint64(2 * size + 1))
        return (np.stack(rows) >> np.uint64(20)).astype(np.int64) % self.buckets


def train(docs: DataFrame, labels: DataFrame, runs: np.ndarray, id_col: str, text_col: str, label_col: str,
          buckets: int, max_per_class: int, max_features: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Features, their weights and the intercept of the logistic model.

    Fits on at most ``max_per_class`` labelled rows of each class, chosen by a
    hash of the id.  Counts per feature choose the ``max_features`` that speak
    most for toxic texts; their weights are then fitted together.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("_id")).agg(
        F.max(label_col).cast("int").alias("toxic"))
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return np.zeros(0, int), np.zeros(0), 20.0 if 1 in totals else -20.0
    sample = F.broadcast(known.where("toxic = 1").orderBy(F.xxhash64("_id")).limit(max_per_class).unionByName(
        known.where("toxic = 0").orderBy(F.xxhash64("_id")).limit(max_per_class)))  # bounded by the limits

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = ToxicFeatures(runs, buckets)
        for batch in pieces(batches, "text", PIECE):
            texts, features = made.of(batch.column(1))
            texts, features = np.divmod(np.unique(texts * buckets + features), buckets)
            edges = np.searchsorted(texts, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(edges, pa.array(features))],
                                             names=["toxic", "features"])

    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("_doc"), F.col(text_col).cast("string").alias("text"))
    rows = (texts.join(sample, F.col("_doc") == F.col("_id")).select("toxic", "text")
            .mapInArrow(run, "toxic int, features array<long>")
            .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    size = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(size) < 2:
        return np.zeros(0, int), np.zeros(0), math.log(totals[1] / totals[0])
    share = lambda c, n: (F.col(c) + 0.5) / (n + 1)
    weight = F.log(share("bad", size[1]) / share("good", size[0])) * F.sqrt("bad")
    chosen = (rows.select("toxic", F.explode("features").alias("feature")).groupBy("feature")
              .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
              .where("bad >= 3").select("feature", weight.alias("w")).where("w > 0").orderBy(F.desc("w"), "feature")
              .limit(max_features).select("feature"))
    names = np.array(sorted(r[0] for r in chosen.collect()), np.int64)
    kept = F.broadcast(docs.sparkSession.createDataFrame([(int(n),) for n in names], "feature long"))
    # Compact columns: Python objects for every hit would fill the driver.
    hits = (rows.select("row", "toxic", F.explode("features").alias("feature")).join(kept, "feature")
            .groupBy("row").agg(F.collect_list("feature").alias("features"), F.first("toxic").alias("toxic"))
            .select("toxic", "features").toArrow().combine_chunks())
    toxic = hits["toxic"].to_numpy()
    rest = [size[c] - int((toxic == c).sum()) for c in (0, 1)]
    y, mass = np.append(toxic, [0, 1]).astype(float), np.append(np.ones(len(toxic)), rest)
    row = np.repeat(np.arange(len(toxic)), pc.list_value_length(hits["features"]).to_numpy())
    column = np.searchsorted(names, pc.list_flatten(hits["features"]).to_numpy())
    weights, bias = _fit(y, mass, row, column, len(names))
    return names, weights, bias + math.log(totals[1] / totals[0]) - math.log(size[1] / size[0])


def _fit(y: np.ndarray, mass: np.ndarray, row: np.ndarray, column: np.ndarray, n: int, steps: int = 300,
         penalty: float = 0.3, rate: float = 0.1) -> tuple[np.ndarray, float]:
    """Logistic regression on sparse 0/1 features, by Adam; rows weigh ``mass``."""
    w, first, second = np.zeros(n + 1), np.zeros(n + 1), np.zeros(n + 1)
    for step in range(1, steps + 1):
        z = np.bincount(row, w[column], len(y)) + w[-1]
        error = mass * (1 / (1 + np.exp(-z)) - y)
        slope = np.append(np.bincount(column, error[row], n) + penalty * w[:-1], error.sum()) / mass.sum()
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        w -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return w[:-1], float(w[-1])


def toxicity(docs: DataFrame, labels: DataFrame, trains: Column, id_col: str = "doc_id", text_col: str = "text",
             label_col: str = "toxic", buckets: int = 1 << 20, max_per_class: int = 10_000,
             max_features: int = 5_000) -> DataFrame:
    """``docs`` with ``toxicity``, the probability that a text is toxic.

    ``labels(id, label)`` gives 1 for toxic and 0 for clean texts; only rows for
    which ``trains`` holds teach the model.  Null and empty texts get the score
    of a text without any telling word.  A column named ``toxicity`` is replaced.
    """
    runs = letter_runs(docs, text_col)
    names, weights, bias = train(docs, labels.where(trains), runs, id_col, text_col, label_col, buckets,
                                 max_per_class, max_features)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, table = ToxicFeatures(runs, buckets), np.zeros(buckets)
        table[names] = weights
        for batch in pieces(batches, added, PIECE):
            texts, features = made.of(batch.column(batch.num_columns - 1))
            telling = np.flatnonzero(table[features])
            texts, features = np.divmod(np.unique(texts[telling] * buckets + features[telling]), buckets)
            score = 1 / (1 + np.exp(-bias - np.bincount(texts, table[features], batch.num_rows)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(score)],
                                             names=[*batch.schema.names[:-1], "toxicity"])

    kept = docs.drop("toxicity")
    added = max(kept.columns, key=len) + "_"  # longer than every other name, so none is replaced
    rows = kept.withColumn(added, F.col(text_col).cast("string"))
    return rows.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField("toxicity", T.DoubleType())]))
