"""Samples, shuffles and splits: exact sizes, quotas, repeatability."""

from __future__ import annotations

import warnings
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from corvid.functions.allocation import largest_remainder
from corvid.functions.running import running_totals, seeded_rank, value_rank
from corvid.operators import sampling as sp

CLASSES = ["barge", "bison", "crane", "ferret", "glider", "lorry", "moth", "newt", "sloop", "tram"]


def items(spark, per_class: dict[str, int], unlabeled: int = 0):
    rows, i = [], 0
    for c, n in per_class.items():
        for _ in range(n):
            rows.append((i, c))
            i += 1
    rows += [(i + k, None) for k in range(unlabeled)]
    return spark.createDataFrame(rows, "item_id bigint, label string")


def balanced(spark, per: int):
    return items(spark, {c: per for c in CLASSES})


def labels_of(df) -> Counter:
    return Counter(r["label"] for r in df.collect())


def test_equal_quotas(spark):
    out = sp.balanced_sample(balanced(spark, 500), 100, seed=42)
    counts = labels_of(out)
    assert sum(counts.values()) == 100 and set(counts.values()) == {10}


def test_same_seed_same_rows_other_seed_other_rows(spark):
    df = balanced(spark, 200)
    a = [tuple(r) for r in sp.balanced_sample(df, 100, 42).orderBy("position").collect()]
    b = [tuple(r) for r in sp.balanced_sample(df.repartition(7), 100, 42).orderBy("position").collect()]
    c = [tuple(r) for r in sp.balanced_sample(df, 100, 99).orderBy("position").collect()]
    assert a == b
    assert {r[0] for r in a} != {r[0] for r in c}


def test_remainder_goes_to_some_classes(spark):
    counts = labels_of(sp.balanced_sample(balanced(spark, 100), 15, 42))
    assert sum(counts.values()) == 15 and set(counts.values()) <= {1, 2}


def test_fewer_than_classes_warns(spark):
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        out = sp.balanced_sample(balanced(spark, 10), 5, 42)
    assert out.count() == 5
    assert any(issubclass(w.category, sp.ClassBiasedWarning) for w in caught)


def test_oversize_and_none_return_everything(spark):
    assert sp.balanced_sample(balanced(spark, 3), 100, 42).count() == 30
    assert sp.balanced_sample(balanced(spark, 4), None, 42).count() == 40


def test_unlabeled_rows_never_sampled(spark):
    out = sp.balanced_sample(items(spark, {c: 10 for c in CLASSES}, unlabeled=2), 50, 42)
    assert out.count() == 50 and out.where(F.col("label").isNull()).count() == 0


def test_skewed_classes_get_equal_quotas(spark):
    df = items(spark, {"crane": 200, "sloop": 50, "barge": 5, "tram": 5})
    assert set(labels_of(sp.balanced_sample(df, 12, 42)).values()) == {3}


def test_null_classes_dropped(spark):
    df = spark.createDataFrame([(1, "x"), (2, None), (3, "y"), (4, None)], "item_id bigint, label string")
    assert sorted(r[0] for r in sp.balanced_sample(df, 2, 42).collect()) == [1, 3]


def test_empty_and_zero(spark):
    empty = spark.createDataFrame([], "item_id bigint, label string")
    assert sp.balanced_sample(empty, 5, 42).count() == 0
    one = spark.createDataFrame([(1, "x")], "item_id bigint, label string")
    assert sp.balanced_sample(one, 0, 42).count() == 0


def test_top_up_from_pooled_leftovers(spark):
    counts = labels_of(sp.balanced_sample(items(spark, {"a": 1, "b": 10, "c": 10}), 9, 42))
    assert sum(counts.values()) == 9 and counts["a"] == 1 and counts["b"] >= 3 and counts["c"] >= 3


def test_positions_are_a_permutation(spark):
    out = sp.balanced_sample(balanced(spark, 20), 37, 7)
    assert sorted(r["position"] for r in out.collect()) == list(range(1, 38))


def test_largest_remainder_by_hand():
    assert largest_remainder(20, {"a": 50, "b": 30, "c": 20}) == {"a": 10, "b": 6, "c": 4}
    # 0.5 fractions tie: class names decide
    assert largest_remainder(1, {"b": 1, "a": 1}) == {"a": 1, "b": 0}
    with pytest.raises(ValueError):
        largest_remainder(5, {"a": 2})


def test_stratified_split_counts_per_class(spark):
    df = items(spark, {"a": 50, "b": 30, "c": 20})
    out = sp.stratified_split(df, 0.2, 42)
    got = Counter((r["label"], r["role"]) for r in out.collect())
    assert got == {("a", "test"): 10, ("b", "test"): 6, ("c", "test"): 4,
                   ("a", "train"): 40, ("b", "train"): 24, ("c", "train"): 16}
    again = sp.stratified_split(df.repartition(5), 0.2, 42)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, again.collect()))


def test_stratified_split_with_sizes(spark):
    df = items(spark, {"a": 300, "b": 200, "c": 100})
    out = sp.stratified_split_counts(df, 400, 100, 42)
    roles = Counter(r["role"] for r in out.collect())
    assert roles == {"train": 400, "test": 100}
    with pytest.raises(ValueError):
        sp.stratified_split_counts(df, 600, 100, 42)


def test_three_way_split(spark):
    df = items(spark, {"a": 60, "b": 25, "c": 15})
    roles = Counter(r["role"] for r in sp.three_way_split(df, 0.2, 0.2, 42).collect())
    assert roles == {"test": 20, "validation": 20, "train": 60}


def test_running_totals_equal_single_window(spark):
    rows = [(k % 3, float((k * 7919) % 101) / 7.0, k % 5) for k in range(400)]
    df = spark.createDataFrame(rows, "g int, score double, v int").dropDuplicates(["g", "score"])
    got = running_totals(df, ["g"], F.floor(F.col("score")).cast("long"), [F.col("score")], {"s": F.col("v")})
    w = Window.partitionBy("g").orderBy("score").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("s", F.sum("v").over(w))
    assert sorted(map(tuple, got.select("g", "score", "s").collect())) == \
        sorted(map(tuple, want.select("g", "score", "s").collect()))


def test_seeded_and_value_rank_are_exact(spark):
    df = spark.range(0, 3000).select(F.col("id").alias("item_id"), (F.col("id") % 4).alias("g"))
    r = seeded_rank(df, ["g"], "item_id", 5)
    per_group = r.groupBy("g").agg(F.min("rank"), F.max("rank"), F.count("*"), F.count_distinct("rank"))
    for row in per_group.collect():
        assert row[1] == 1 and row[2] == row[3] == row[4]
    v = value_rank(df, [], "item_id", buckets=16)
    assert all(row["rank"] == row["item_id"] + 1 for row in v.collect())


def test_first_rows_by_hash_equal_a_full_ranking(spark):
    df = items(spark, {"a": 9000, "b": 30, "c": 2})
    quota = {"a": 7, "b": 7, "c": 7}
    full = seeded_rank(df, ["label"], "item_id", 42, "r").where("r <= 7").drop("r")
    assert sorted(map(tuple, sp.first_by_hash(df, quota, 42).collect())) == sorted(map(tuple, full.select("item_id", "label").collect()))
    pooled = seeded_rank(df, [], "item_id", 42, "r").where("r <= 11").select("item_id", "label")
    assert sorted(map(tuple, sp.first_by_hash(df, 11, 42).collect())) == sorted(map(tuple, pooled.collect()))
