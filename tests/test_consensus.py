"""Ensembles and published labels: weights, ties, what publishing again leaves."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from corvid.operators.consensus import ensemble, rescore_runs
from corvid.operators.evaluation import calibration_report
from corvid.plans import consensus
from corvid.plans.evaluation import ordered_class_names
from corvid.sources.tables import Catalog


def test_runs_weigh_the_same_and_ties_go_to_the_first_class(spark):
    nan = float("nan")
    rows = [(1, 7, 0.9, 0.1), (1, 7, 0.9, 0.1), (1, 7, 0.7, 0.3), (2, 7, 0.2, 0.8), (2, 8, 0.5 - 1e-12, 0.5 + 1e-12),
            (3, 8, nan, 0.9), (3, 9, 0.1, 0.9), (4, 9, 0.3, 0.7)]
    predictions = spark.createDataFrame(rows, "run_id long, image_rid long, prob_a double, prob_b double")
    edges = spark.createDataFrame([(50, 1), (50, 2), (50, 2), (50, 3), (60, 3), (60, 99)], "parent_id long, child_id long")
    got = {(r["parent_id"], r["image_rid"]): r for r in ensemble(edges, predictions, ["a", "b"]).collect()}
    assert set(got) == {(50, 7), (50, 8), (50, 9), (60, 9)}
    assert got[50, 7]["probs"] == pytest.approx([0.5, 0.5]) and got[50, 7]["n_runs"] == 2
    assert (got[50, 8]["predicted"], got[50, 8]["n_runs"]) == ("a", 1) and got[60, 9]["predicted"] == "b"


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_ensembles_of_the_catalog(spark, tmp_path, folder, request):
    root, out = request.getfixturevalue(folder), str(tmp_path)
    cat = Catalog(spark, root)
    names = ordered_class_names(cat.terms)
    per_run = defaultdict(set)
    for r in cat.predictions.collect():
        probs = tuple(r[f"prob_{c}"] for c in names)
        if not any(map(math.isnan, probs)):
            per_run[r["run_id"], r["image_rid"]].add(probs)
    want = defaultdict(list)
    for parent, child in {tuple(r) for r in cat.run_edges.collect()}:
        for (run, item), rows in per_run.items():
            if run == child:
                want[parent, item].append([sum(x) / len(rows) for x in zip(*rows)])
    for _ in range(2):  # the second time replaces the first
        got = consensus.ensemble_sweep(spark, root, out).collect()
    assert {(r["parent_id"], r["image_rid"]) for r in got} == set(want)
    for r in got:
        runs = want[r["parent_id"], r["image_rid"]]
        assert r["n_runs"] == len(runs) and r["probs"] == pytest.approx([sum(x) / len(runs) for x in zip(*runs)])
        assert r["confidence"] == max(r["probs"])
        assert r["predicted"] == next(c for c, p in zip(names, r["probs"]) if p >= r["confidence"] - 1e-9)
    store = Catalog(spark, out)
    assert store.features.count() == len(got) and store.runs.count() == len({r["parent_id"] for r in got})
    assert spark.read.option("header", True).csv(f"{out}/prediction_file").count() == len(got)


def test_publishing_labels_again_replaces_them(spark, tmp_path, sf_dir):
    for _ in range(2):
        labels = consensus.consolidate_labels(spark, sf_dir, 77, str(tmp_path)).collect()
    stored = Catalog(spark, str(tmp_path)).features.where("confidence is null and run_id = 77").collect()
    assert {(r["item_id"], r["label"]) for r in stored} == {(r["item_id"], r["label"]) for r in labels} and len(stored) == len(labels)
    apart = spark.read.parquet(f"{tmp_path}/unclassified")
    assert apart.where("lower(trim(label)) != 'unknown'").isEmpty() and not apart.isEmpty()


def test_rescoring_looks_up_labels_by_the_time_of_the_run(spark):
    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    day = lambda n: at + dt.timedelta(days=n)
    runs = spark.createDataFrame([(1, day(5)), (2, day(0)), (3, day(9))], "run_id long, created_at timestamp")
    predictions = spark.createDataFrame(
        [(1, 10, "a"), (1, 10, "a"), (1, 11, "b"), (1, 12, "a"), (1, 13, "a"), (2, 10, "b")],
        "run_id long, image_rid long, predicted_class string")
    rows = spark.createDataFrame(
        [(10, 70, day(5), "a"), (10, 71, day(6), "b"),  # corrected after run 1
         (11, 70, day(1), "a"), (11, 72, day(1), "b"), (11, 72, day(1), "b"),  # of equally new ones the later run's
         (12, 70, day(8), "a"), (13, 70, day(1), None)],
        "item_id long, run_id long, created_at timestamp, term string")
    got = {r["run_id"]: tuple(r)[1:] for r in rescore_runs(runs, predictions, rows).collect()}
    assert got == {1: (2, 100.0, 3, pytest.approx(200 / 3), 2), 2: (0, None, 1, 100.0, 1)}


def test_calibration_bands_begin_exactly_at_tenths(spark):
    nan = float("nan")
    rows = [(1, c, "a", t) for c, t in ((0.3, "a"), (0.7, "a"), (1.0, "b"), (0.95, "a"), (nan, "a"), (1.5, "a"), (-0.1, "a"))]
    rows.append((1, math.nextafter(0.3, 0), "a", "b"))
    matched = spark.createDataFrame(rows, "run_id long, confidence double, predicted_class string, true_label string")
    got = {r["band"]: r for r in calibration_report(matched).collect()}
    assert {b: (r["n"], r["accuracy"]) for b, r in got.items()} == {2: (1, 0.0), 3: (1, 1.0), 7: (1, 1.0), 9: (2, 0.5)}
    assert got[9]["calibration_error"] == pytest.approx((0.3 + 0.7 + 0.3 + 2 * 0.475) / 5)
