"""Samples per side, exports by class, scoring and sweeps on the small catalog."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from corvid.plans import curation, datasets, evaluation
from corvid.sources.tables import Catalog, read_table


def test_budget_is_halved_and_balanced(spark, sf_dir):
    items = {r["item_id"]: r for r in curation.labeled_items(Catalog(spark, sf_dir)).collect()}
    rows = curation.budgeted_sample(spark, sf_dir, budget=21).collect()
    sides = Counter(r["side"] for r in rows)
    for side, n in (("train", 10), ("test", 11)):
        there = Counter(r["label"] for r in items.values() if r["split"] == side)
        assert sides[side] == min(n, sum(there.values()))
        got = Counter(r["label"] for r in rows if r["side"] == side)
        quota = n // len(there)
        assert all(got[c] >= min(quota, size) for c, size in there.items())
    assert all(items[r["item_id"]]["split"] == r["side"] and items[r["item_id"]]["label"] == r["label"] for r in rows)


def test_small_subset_cuts_only_large_sides(spark, sf_dir):
    cat = Catalog(spark, sf_dir)
    sides = spark.createDataFrame(
        [(i, "train", "ab"[i % 2] if i % 10 else None) for i in range(60)] + [(i, "test", None) for i in range(60, 65)],
        "asset_id long, side string, label string")
    rows = curation.small_subset_frame(cat, size=20, sides=sides).collect()
    assert Counter((r["side"], r["label"]) for r in rows) == {("train", "a"): 10, ("train", "b"): 10, ("test", None): 5}


def test_softmax_restores_the_stored_probabilities(spark, sf_dir):
    cat = Catalog(spark, sf_dir)
    names = evaluation.ordered_class_names(cat.terms)
    stored = {}
    for r in cat.predictions.dropDuplicates().collect():
        stored.setdefault((r["run_id"], r["image_rid"]), []).append([r[f"prob_{c}"] for c in names])
    for r in evaluation.softmax_argmax(spark, sf_dir).collect():
        assert any(all(math.isclose(a, b / sum(p), abs_tol=1e-6) for a, b in zip(r["probs"], p))
                   for p in stored[r["run_id"], r["image_rid"]])
        assert r["confidence"] == max(r["probs"]) and r["predicted"] == names[r["probs"].index(r["confidence"])]


def test_export_by_class_is_written_by_role_and_label(spark, tiny_dir):
    rows = datasets.export_by_class(spark, tiny_dir)
    assert rows.count() == rows.select("role", "item_id").distinct().count() > 0
    known = read_table(spark, tiny_dir, "assets").select(F.col("asset_id").alias("item_id"))
    assert rows.join(known, "item_id", "left_anti").count() == 0
    assert {r["role"] for r in rows.select("role").distinct().collect()} <= {"training", "testing"}
    assert rows.where("label is null").count() == 0


def test_cluster_sessions_must_name_a_checkpoint_folder():
    from types import SimpleNamespace

    from corvid.session import checkpoint_root

    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default=None: default))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(session)
