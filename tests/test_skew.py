"""Hot keys: bucketed running totals, ranks and salted selectors stay exact.

Each input puts most rows under one key, the case the bucketed and salted
forms exist for, and compares them with the plain single-window (or
unsalted) result.
"""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from corvid.functions.running import running_totals, score_bucket_desc, seeded_rank, value_rank
from corvid.functions.seeded import seeded_hash
from corvid.operators.features import highest_confidence, select_custom


def hot_rows(n_hot: int = 3000, n_cold: int = 40, seed: int = 5):
    rng = random.Random(seed)
    rows = []
    for i in range(n_hot + n_cold):
        key = "hot" if i < n_hot else "cold"
        # coarse scores, so many rows tie on the score (ties broken by id)
        rows.append((key, i, rng.choice([0.0, 0.001, 0.01, 0.05, 0.2, 0.5, 0.9, 1.0]), rng.randint(0, 3)))
    return rows


SCHEMA = "key string, id bigint, score double, v bigint"


def test_running_totals_equal_one_window(spark):
    df = spark.createDataFrame(hot_rows(), SCHEMA)
    order = [F.col("score").desc(), F.col("id")]
    got = running_totals(df, ["key"], score_bucket_desc(F.col("score")), order, {"run": F.col("v")})
    plain = df.withColumn("run", F.sum("v").over(
        Window.partitionBy("key").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    assert sorted(got.select("id", "run").collect()) == sorted(plain.select("id", "run").collect())
    # the hot key is cut into several buckets, not one window
    n_buckets = df.where("key = 'hot'").select(score_bucket_desc(F.col("score"))).distinct().count()
    assert n_buckets > 1


def test_seeded_rank_equals_row_number(spark):
    df = spark.createDataFrame(hot_rows(), SCHEMA)
    got = seeded_rank(df, ["key"], "id", 42)
    w = Window.partitionBy("key").orderBy(seeded_hash(42, "id"), F.col("id"))
    plain = df.withColumn("rank", F.row_number().over(w))
    assert sorted(got.select("id", "rank").collect()) == sorted(plain.select("id", "rank").collect())


def test_value_rank_equals_row_number(spark):
    rng = random.Random(9)
    values = rng.sample(range(100000), 2500)
    rows = [("hot" if i < 2400 else "cold", i, float(v), 0) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = value_rank(df, ["key"], "score", buckets=64)
    plain = df.withColumn("rank", F.row_number().over(Window.partitionBy("key").orderBy("score")))
    assert sorted(got.select("id", "rank").collect()) == sorted(plain.select("id", "rank").collect())


FEATURES = "item_id bigint, run_id bigint, label string, confidence float, created_at timestamp"


def test_salted_selector_equals_unsalted(spark):
    rng = random.Random(3)
    rows = [(1, r, rng.choice(["a", "b"]), rng.choice([None, 0.1, 0.5, 0.9]), None) for r in range(2000)]
    rows += [(i, r, "c", 0.3, None) for i in range(2, 6) for r in range(3)]
    df = spark.createDataFrame(rows, FEATURES)
    salted = select_custom(df, highest_confidence, combinable=True, salt_buckets=16)
    whole = select_custom(df, highest_confidence, combinable=False)
    assert sorted(salted.collect()) == sorted(whole.collect())
    best = {r["item_id"]: r["run_id"] for r in salted.collect()}
    # item 1: the lowest run id among its 0.9 rows
    assert best[1] == min(r[1] for r in rows if r[0] == 1 and r[3] == 0.9)


def test_selector_sees_whole_items_across_small_batches(spark):
    rng = random.Random(11)
    rows = [(i % 37 if i % 5 else 1, r, rng.choice(["a", "b"]), rng.choice([None, 0.2, 0.6, 0.7]), None)
            for i, r in enumerate(range(3000))]
    rows += [(None, 9000, "a", 0.5, None), (None, 9001, "b", 0.8, None)]   # a null item is one group
    df = spark.createDataFrame(rows, FEATURES)
    want = {}
    for item, run, _, conf, _ in rows:
        key = (-(conf if conf is not None else float("-inf")), run)
        if item not in want or key < want[item][0]:
            want[item] = (key, run)
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        for kwargs in ({"per_item": True, "combinable": True}, {"per_item": False}, {"per_item": False, "combinable": True},
                       {"combinable": False, "per_item": True}):
            got = {r["item_id"]: r["run_id"] for r in
                   select_custom(df, highest_confidence, salt_buckets=4, **kwargs).collect()}
            assert got == {k: v[1] for k, v in want.items()}, kwargs
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)


def test_scores_crowded_near_one_spread_over_buckets(spark):
    rng = random.Random(2)
    scores = {1.0, 0.5} | {1 - 10 ** -rng.uniform(0.5, 9) for _ in range(1500)}
    df = spark.createDataFrame([("hot", i, s, 1) for i, s in enumerate(scores)], SCHEMA)
    got = running_totals(df, ["key"], score_bucket_desc(F.col("score")), [F.col("score").desc()], {"run": F.col("v")})
    ranked = {s: i for i, s in enumerate(sorted(scores, reverse=True), 1)}
    assert {r["score"]: r["run"] for r in got.select("score", "run").collect()} == ranked
    largest = df.groupBy(score_bucket_desc(F.col("score"))).count().agg(F.max("count")).first()[0]
    assert largest < 20
