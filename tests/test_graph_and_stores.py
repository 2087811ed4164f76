"""Walks without a depth limit, selectors on whole items, stores read back as written."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from corvid.functions.graph import reachable
from corvid.operators.features import select_custom
from corvid.plans import curation, datasets
from corvid.plans.streaming import label_assets_stream
from corvid.sources.tables import read_table

FEATURES = "item_id bigint, run_id bigint, label string, confidence float, created_at timestamp"


def test_reachable_ends_on_cycles(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 4), (9, 1)], "src long, dst long")
    start = spark.createDataFrame([(1,)], "node long")
    assert sorted(r[0] for r in reachable(start, edges).collect()) == [1, 2, 3, 4]


def test_majority_vote_sees_whole_items(spark):
    def majority(rows):
        return rows[rows["label"] == rows["label"].mode()[0]].head(1)

    rows = [(i, r, "a" if r % 5 < 3 else "b", None, None) for i in range(20) for r in range(25)]
    got = select_custom(spark.createDataFrame(rows, FEATURES), majority).collect()
    assert len(got) == 20 and {r["label"] for r in got} == {"a"}


def test_slice_adds_no_dangling_references(spark, tiny_dir, tmp_path):
    datasets.anchored_slice(spark, tiny_dir, out=str(tmp_path))
    items = spark.read.parquet(f"{tmp_path}/features").select(F.col("item_id").alias("asset_id")).distinct()
    lost = items.join(spark.read.parquet(f"{tmp_path}/assets"), "asset_id", "left_anti")
    assert lost.join(read_table(spark, tiny_dir, "assets"), "asset_id", "left_semi").count() == 0


def test_hierarchy_keeps_datasets_without_members(spark, tiny_dir, tmp_path):
    for name in ("terms", "assets"):
        table = read_table(spark, tiny_dir, name)
        table = table.where(~F.col("filename").startswith("train_")) if name == "assets" else table
        table.write.parquet(f"{tmp_path}/in/{name}.parquet")
    for source, count in ((f"{tmp_path}/in", 7), (tiny_dir, 13)):
        curation.build_hierarchy(spark, source, f"{tmp_path}/out{count}")
        assert spark.read.parquet(f"{tmp_path}/out{count}/datasets").count() == count
