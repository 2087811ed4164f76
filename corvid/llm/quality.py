"""Quality rules for texts, learned as a decision list.

Each text is measured once.  Labelled measurements are counted per cell of a
coarse grid, and the list is learned from those counts: a rule grows by the
threshold that best separates bad texts from good ones, is pruned on texts it
did not grow on, and what it covers is set aside before the next rule.  The
result is a Spark conditional expression that anyone can read.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
RUN = 5  # words per window when looking for repeats

FEATURES = ("symbols_per_word", "marks_per_word", "upper_share", "repeat_share", "mean_word_chars")
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", *FEATURES)


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with one column per entry of ``MEASURES``.

    ``n_repeat_words`` counts the words inside five-word windows that occur
    twice or more in the text.  Null and empty texts measure zero throughout.
    Columns named like a measure are replaced.
    """
    others = [c for c in docs.columns if c not in (text_col, *MEASURES)]
    rows = docs.select(F.struct(F.lit(0).alias("_"), *others).alias("doc"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumns({
        "words": F.array_remove(F.split("text", BLANKS), ""),
        "lines": F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))})
    word = lambda i: F.get("words", i)
    rows = rows.select(
        "doc", F.size("words").alias("n"), F.length(F.array_join("words", "")).alias("chars"),
        *[F.length(F.regexp_replace("text", f"[^{kind}]+", "")).alias(name) for name, kind in (
            ("symbols", "#*$%&|<>"), ("marks", "!?"), ("upper", r"\p{Lu}"))],
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("dup_lines"),
        F.transform(F.slice("words", 1, F.greatest(F.size("words") - RUN + 1, F.lit(0))), lambda w, i: F.xxhash64(
            w, *[word(i + k) for k in range(1, RUN)])).alias("windows"))
    ordered = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.withColumn("ordered", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"), ordered))
    same = lambda s, i: s["h"].eqNullSafe(F.get("ordered", i)["h"])
    repeated = F.array_sort(F.transform(F.filter(
        "ordered", lambda s, i: same(s, i - 1) | same(s, i + 1)), lambda s: s["i"]))
    covered = F.aggregate(repeated, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), lambda done, i: F.struct(
        (i + RUN).alias("end"), (done["n"] + RUN - F.greatest(done["end"] - i, F.lit(0))).alias("n")), lambda done: done["n"])
    rows = rows.withColumn("repeats", F.coalesce(covered, F.lit(0)))
    per = lambda a, b: F.when(F.col(b) > 0, F.col(a) / F.col(b)).otherwise(0.0)
    return rows.select(
        *[F.col(f"doc.`{c}`") for c in others],
        *[F.col(a).cast("long").alias(b) for a, b in zip(("n", "chars", "symbols", "dup_lines", "repeats"), MEASURES)],
        *[per(a, b).alias(c) for (a, b), c in zip(
            (("symbols", "n"), ("marks", "n"), ("upper", "chars"), ("repeats", "n"), ("chars", "n")), FEATURES)])


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    cut: float

    def column(self) -> Column:
        return F.col(self.feature) > self.cut if self.above else F.col(self.feature) <= self.cut


def learn_rules(labelled: DataFrame, bad: Column, id_col: str, cuts: int = 8, min_precision: float = 0.9,
                min_covered: int = 10) -> list[list[Condition]]:
    """Rules for bad texts, each a conjunction, from rows with ``FEATURES``.

    Every labelled row counts.  At most ``(cuts + 1) ** 5`` grid cells reach the
    driver, however many rows there are.  Two thirds of the rows, by id, grow
    the rules and the rest prune them.  Rows with a null label are left out; no
    labelled rows, or none that are bad, give no rules.
    """
    rows = labelled.where(bad.isNotNull()).select(
        *FEATURES, bad.alias("bad"), (F.pmod(F.xxhash64(id_col), F.lit(3)) > 0).alias("grows"))
    probs = [i / cuts for i in range(1, cuts)] + [1 - 0.25 / cuts]
    found = rows.approxQuantile(list(FEATURES), probs, 0.005)
    edges = [sorted(set(x)) for x in found]
    cell = [sum([(F.col(f) > e).cast("int") for e in x], F.lit(0)).alias(f"c{i}") for i, (f, x) in enumerate(zip(FEATURES, edges))]
    sums = [F.sum((F.col("bad") == b).cast("int") * (F.col("grows") == g).cast("int")) for g in (True, False) for b in (True, False)]
    cells = [(r[:len(FEATURES)], r[len(FEATURES):]) for r in
             map(tuple, rows.groupBy(*cell).agg(*sums).collect())]

    def holds(where: tuple, rule: list[tuple[int, bool, int]]) -> bool:
        return all((where[f] > k) == above for f, above, k in rule)

    def counts(rule: list, offset: int) -> tuple[int, int]:
        inside = [n for where, n in cells if holds(where, rule)]
        return sum(n[offset] for n in inside), sum(n[offset + 1] for n in inside)

    purity = lambda p, n: (p + 1) / (p + n + 2)
    choices = [(f, above, k) for f, x in enumerate(edges) for k in range(len(x)) for above in (True, False)]
    rules = []
    while True:
        rule, (p, n) = [], counts([], 0)
        while n and p:
            gain, best, result = max(((q * (math.log2(purity(q, m)) - math.log2(purity(p, n))), c, (q, m))
                                      for c in choices for q, m in [counts([*rule, c], 0)]), default=(0, None, None))
            if gain <= 1e-9:
                break
            rule, (p, n) = [*rule, best], result
        while len(rule) > 1 and purity(*counts(rule[:-1], 2)) >= purity(*counts(rule, 2)):
            rule = rule[:-1]
        p, n = (a + b for a, b in zip(counts(rule, 0), counts(rule, 2)))
        if not rule or p < min_covered or p < min_precision * (p + n):
            return rules
        rules.append([Condition(FEATURES[f], above, edges[f][k]) for f, above, k in rule])
        cells = [x for x in cells if not holds(x[0], rule)]


def first_rule(rules: list[list[Condition]]) -> Column:
    """Number (from 1) of the first rule that a text meets, else null."""
    chosen = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        holds = F.lit(True)
        for condition in rule:
            holds = holds & condition.column()
        chosen = F.when(holds, F.lit(number)).otherwise(chosen)
    return chosen
