"""File-name labels, vocabulary upkeep, dataset versions and hierarchy walks."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from corvid.operators import datasets as ds
from corvid.operators import labels as lb

TERMS = "vocabulary string, name string, description string, synonyms array<string>, ordinal int"


@pytest.fixture(scope="module")
def terms(spark):
    rows = [("image_class", c, None, syn, i) for i, (c, syn) in enumerate(
        [("cat", ["kitty"]), ("dog", []), ("frog", ["toad"])])]
    return spark.createDataFrame(rows, TERMS)


def assets_of(spark, names):
    return spark.createDataFrame([(i, "Image", n) for i, n in enumerate(names)],
                                 "asset_id bigint, asset_table string, filename string")


def test_label_from_filename(spark, terms):
    names = ["train_frog_42.png", "test_cat_19.png", "random_image.png", "train.png",
             "Train_cat_1.png", "train_CAT_2.png", "val_cat_3.png", "dir/test_dog_4.png"]
    got = {r["filename"]: r["label"] for r in lb.label_from_filename(assets_of(spark, names), terms).collect()}
    assert got == {"train_frog_42.png": "frog", "test_cat_19.png": "cat", "random_image.png": None,
                   "train.png": None, "Train_cat_1.png": None, "train_CAT_2.png": None,
                   "val_cat_3.png": None, "dir/test_dog_4.png": "dog"}


def test_prefix_is_literal(spark, terms):
    sides = lb.partition_by_prefix(assets_of(spark, ["trainXcat_1.png", "train_cat_1.png"]), terms)
    assert [r["side"] for r in sides.collect()] == ["train"]


def test_encode_labels_fails_on_unknown(spark, terms):
    preds = spark.createDataFrame([("cat",), ("wolf",)], "predicted_class string")
    with pytest.raises(PySparkException, match="wolf"):
        lb.encode_labels(preds, terms).collect()


def test_ensure_terms_twice_adds_nothing(spark, terms):
    feats = spark.createDataFrame([(" newt ",), ("cat",), ("",), (None,)], "label string")
    once = lb.ensure_terms(terms, feats)
    added = {r["name"]: r["ordinal"] for r in once.collect() if r["name"] not in ("cat", "dog", "frog")}
    assert added == {"newt": 3}
    assert lb.ensure_terms(once, feats).count() == once.count()


def test_resolve_terms_uses_synonyms(spark, terms):
    feats = spark.createDataFrame([(" Kitty",), ("TOAD",), ("unknown",)], "label string")
    got = {r["raw_label"]: r["term"] for r in lb.resolve_terms(feats, terms).collect()}
    assert got == {" Kitty": "cat", "TOAD": "frog", "unknown": None}


DATASETS = "dataset_id bigint, name string, types array<string>, version_seq bigint"
MEMBERS = "dataset_id bigint, element_table string, element_id bigint, added_in bigint, removed_in bigint"


def test_flatten_nested_splits(spark):
    datasets = spark.createDataFrame([
        (1, "outer", ["Split"], 1), (2, "inner", ["split"], 1), (3, "train", ["Training"], 1),
        (4, "test", ["Testing"], 1), (5, "mixed", ["Split", "Training"], 1), (6, "loop", ["Split"], 1)],
        DATASETS)
    members = spark.createDataFrame([
        (1, "Dataset", 2, 1, None), (1, "Dataset", 5, 1, None), (2, "Dataset", 3, 1, None),
        (2, "Dataset", 4, 1, None), (5, "Dataset", 3, 1, None), (6, "Dataset", 6, 1, None)], MEMBERS)
    leaves = {(r["root_id"], r["leaf_id"], r["leaf_role"]) for r in ds.flatten_splits(datasets, members).collect()}
    assert {(1, 3, "training"), (1, 4, "testing"), (1, 5, "training")} <= leaves
    assert (1, 2, "split") not in leaves
    assert (5, 5, "training") in leaves
    assert (6, 6, "split") in leaves


def slow_leaves(roles, children, root):
    leaves, paths = set(), [[root]]
    while paths:
        path = paths.pop()
        if roles[path[-1]] != "split" or path[-1] in path[:-1]:
            leaves.add((root, path[-1], roles[path[-1]]))
        else:
            paths += [[*path, child] for child in children[path[-1]]]
    return leaves


def test_flatten_splits_with_shared_children_and_cycles(spark):
    # 1 to 24 hang in layers of two that share all children (2 ** 12 paths); 31 to 35 hold cycles.
    children = {n: [n + 2 - (n + 1) % 2, n + 3 - (n + 1) % 2] for n in range(1, 23)} | {23: [50], 24: [50, 51]}
    children |= {31: [32, 33], 32: [33, 50], 33: [34], 34: [32, 35], 35: [35, 51], 36: []}
    roles = {n: "split" for n in children} | {50: "training", 51: "testing"}
    datasets = spark.createDataFrame([(n, "d", [r], 1) for n, r in roles.items()], DATASETS)
    members = spark.createDataFrame([(n, "Dataset", c, 1, None) for n in children for c in children[n]], MEMBERS)
    got = sorted(map(tuple, ds.flatten_splits(datasets, members).collect()))
    assert got == sorted(set().union(*(slow_leaves(roles, children, n) for n in roles)))


def test_members_as_of_intervals(spark):
    members = spark.createDataFrame([
        (1, "Image", 10, 1, None), (1, "Image", 11, 1, 2), (1, "Image", 12, 2, None), (1, "Image", 12, 2, None)],
        MEMBERS)
    at1 = sorted(r["element_id"] for r in ds.members_as_of(members, 1, 1).collect())
    at2 = sorted(r["element_id"] for r in ds.members_as_of(members, 1, 2).collect())
    assert at1 == [10, 11] and at2 == [10, 12]
    diff = {(r["element_id"], r["change"]) for r in ds.version_diff(members, 1, 1, 2).collect()}
    assert diff == {(11, "removed"), (12, "added")}


def test_add_members_twice_adds_nothing(spark):
    members = spark.createDataFrame([(1, "Image", 10, 1, None)], MEMBERS)
    cands = spark.createDataFrame([(10,), (11,)], "element_id bigint")
    once = ds.add_members(members, cands, 1, 1)
    assert {(r["element_id"], r["added_in"]) for r in once.collect()} == {(10, 1), (11, 2)}
    assert ds.add_members(once, cands, 1, 2).count() == once.count()


def test_denormalize_ignores_repeated_and_empty_paths(spark):
    members = spark.createDataFrame([("Image", 10), ("Image", 10), ("Image", 11)],
                                    "element_table string, element_id bigint")
    assets = spark.createDataFrame([(10, "a.png", 5), (10, "a.png", 5)],
                                   "asset_id bigint, filename string, length bigint")
    feats = spark.createDataFrame([], "item_id bigint, run_id bigint, label string, confidence float")
    rows = ds.denormalize(members, assets, feats).collect()
    assert sorted((r[0], r[1]) for r in rows) == [(10, "a.png"), (11, None)]
