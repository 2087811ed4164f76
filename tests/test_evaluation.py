"""Metrics on small hand-built inputs, including undefined values."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from corvid.operators import evaluation as ev

OVR = "run_id bigint, item_id bigint, class string, score double, positive boolean"


def auc_of(spark, positives, negatives, cls="a"):
    rows = [(1, i, cls, s, True) for i, s in enumerate(positives)]
    rows += [(1, 100 + i, cls, s, False) for i, s in enumerate(negatives)]
    counts = ev.score_counts(spark.createDataFrame(rows, OVR))
    return ev.auc(counts, ["run_id", "class"]).collect()[0]["auc"]


def test_auc_by_hand(spark):
    assert auc_of(spark, [0.35, 0.8], [0.1, 0.4]) == pytest.approx(0.75)


def test_auc_ties_count_half(spark):
    assert auc_of(spark, [0.9, 0.5], [0.5, 0.1]) == pytest.approx(0.875)


def test_auc_equals_pair_count(spark):
    rng = random.Random(3)
    pos = [rng.choice([0.1, 0.2, 0.3, 0.5, 0.7]) for _ in range(40)]
    neg = [rng.choice([0.05, 0.1, 0.2, 0.3, 0.5]) for _ in range(55)]
    pairs = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    assert auc_of(spark, pos, neg) == pytest.approx(pairs / (len(pos) * len(neg)))


def test_class_without_positives_is_undefined(spark):
    rows = [(1, 1, "a", 0.9, True), (1, 1, "b", 0.1, False),
            (1, 2, "a", 0.6, True), (1, 2, "b", 0.4, False)]
    ovr = spark.createDataFrame(rows, OVR)
    preds = spark.createDataFrame([(1,)], "run_id bigint")
    counts = ev.score_counts(ovr)
    per_class = {r["class"]: r["auc"] for r in ev.auc_per_class(preds, counts, ["a", "b"]).collect()}
    assert per_class == {"a": None, "b": None}
    assert ev.auc_macro(ev.auc_per_class(preds, counts, ["a", "b"])).collect()[0]["auc_macro"] is None
    assert ev.auc_micro(preds, counts).collect()[0]["auc_micro"] == pytest.approx(1.0)


def test_roc_points_start_at_origin(spark):
    rows = [(1, 1, "a", 0.8, True), (1, 2, "a", 0.4, False), (1, 3, "a", 0.4, True)]
    pts = ev.roc_points(ev.score_counts(spark.createDataFrame(rows, OVR)), ["run_id", "class"])
    got = sorted(((r["threshold"] or 9.0), r["fpr"], r["tpr"]) for r in pts.collect())
    assert got == [(0.4, 1.0, 1.0), (0.8, 0.0, 0.5), (9.0, 0.0, 0.0)]


FEATURES = "item_id bigint, run_id bigint, label string, confidence float, created_at timestamp"


def test_ground_truth_run_compares_ids_as_text(spark):
    import datetime as dt
    t = dt.datetime(2026, 1, 1)
    rows = [(i, 9, "cat", None, t) for i in range(100)] + [(i, 10, "cat", None, t) for i in range(5)]
    df = spark.createDataFrame(rows, FEATURES)
    assert ev.ground_truth_run(df).collect()[0]["run_id"] == 10


def test_predictions_only_give_empty_truth(spark):
    import datetime as dt
    rows = [(1, 5, "cat", 0.4, dt.datetime(2026, 1, 1)), (2, 5, "dog", 0.9, dt.datetime(2026, 1, 1))]
    terms = spark.createDataFrame([("image_class", "cat", 0), ("image_class", "dog", 1)],
                                  "vocabulary string, name string, ordinal int")
    assert ev.ground_truth_labels(spark.createDataFrame(rows, FEATURES), terms).count() == 0


def test_confusion_cells_and_recall(spark):
    preds = spark.createDataFrame([(1,)], "run_id bigint")
    matched = spark.createDataFrame(
        [(1, 1, "a", "a"), (1, 2, "a", "b"), (1, 3, "b", "b")],
        "run_id bigint, item_id bigint, true_label string, predicted_class string")
    cm = ev.confusion_matrix(preds, matched, ["a", "b", "c"])
    assert cm.count() == 9 and sum(r["n"] for r in cm.collect()) == 3
    recall = {(r["true_class"], r["predicted_class"]): r["share"] for r in ev.confusion_recall(cm).collect()}
    assert recall[("a", "a")] == 0.5 and recall[("b", "b")] == 1.0 and recall[("c", "c")] is None


def test_evaluation_summary_has_one_row_when_empty(spark):
    preds = spark.createDataFrame([], "run_id bigint, image_rid bigint")
    truth = spark.createDataFrame([], "item_id bigint, true_label string")
    rows = ev.evaluation_summary(preds, truth, None).collect()
    assert [tuple(r) for r in rows] == [(None, 0, 0, 0)]


def test_evaluation_summary_counts_distinct_runs_and_classes(spark):
    preds = spark.createDataFrame([(1, 5), (1, 6), (2, 5), (None, 7)], "run_id bigint, image_rid bigint")
    truth = spark.createDataFrame([(5, "a"), (6, "a"), (7, "b")], "item_id bigint, true_label string")
    assert tuple(ev.evaluation_summary(preds, truth, 9).collect()[0]) == (9, 3, 2, 2)


CM = "run_id bigint, true_class string, predicted_class string, n bigint"


def test_top_confusions_ranks_mistakes_with_ties(spark):
    cm = spark.createDataFrame([
        (1, "a", "a", 10), (1, "a", "b", 4), (1, "a", "c", 1),
        (1, "b", "a", 4), (1, "b", "b", 0), (1, "b", "c", 0),
        (1, "c", "a", 0), (1, "c", "b", 2), (1, "c", "c", 2),
        (2, "a", "a", 3), (2, "a", "b", 0),                    # no mistakes at all
    ], CM)
    got = [(r["run_id"], r["rank"], r["true_class"], r["predicted_class"], r["n"], r["share"])
           for r in ev.top_confusions(cm, 3).orderBy("run_id", "rank").collect()]
    # (a, b) and (b, a) tie on 4: the true class decides
    assert got == [(1, 1, "a", "b", 4, 4 / 15), (1, 2, "b", "a", 4, 1.0), (1, 3, "c", "b", 2, 0.5)]
    with pytest.raises(ValueError):
        ev.top_confusions(cm, 0)


@pytest.mark.parametrize("seed", [1, 2])
def test_top_confusions_match_brute_force(spark, seed):
    rng = random.Random(seed)
    classes = ["a", "b", "c", "d"]
    rows = [(run, t, p, rng.choice([0, 0, 1, 2, 3, 5])) for run in (1, 2, 3) for t in classes for p in classes]
    want = set()
    for run in (1, 2, 3):
        cells = [(n, t, p) for r, t, p, n in rows if r == run]
        totals = {t: sum(n for n, tt, _ in cells if tt == t) for t in classes}
        mistakes = sorted(((-n, t, p) for n, t, p in cells if t != p and n > 0))
        for i, (neg, t, p) in enumerate(mistakes[:2]):
            want.add((run, i + 1, t, p, -neg, round(-neg / totals[t], 12)))
    got = {(r["run_id"], r["rank"], r["true_class"], r["predicted_class"], r["n"], round(r["share"], 12))
           for r in ev.top_confusions(spark.createDataFrame(rows, CM), 2).collect()}
    assert got and got == want


def test_rows_of_one_class_are_spread_over_tasks(spark):
    """Without size estimates for a broadcast, too, the class list goes to the rows."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    matched = spark.createDataFrame([(1, i, "ab"[i % 2], i / 100, 1 - i / 100) for i in range(100)],
                                    "run_id long, item_id long, true_label string, prob_a double, prob_b double").repartition(4)
    classes = spark.createDataFrame([("a", 1), ("b", 2)], "class string, position int")
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = ev.one_vs_rest(matched, classes).select("class", F.spark_partition_id().alias("task")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(rows) == 200 and all(len({r["task"] for r in rows if r["class"] == c}) == 4 for c in "ab")


def test_scores_stay_in_small_parts_and_are_read_once(spark, capsys):
    """Parts are not merged by the size of the predictions, which become a row per class."""
    preds = spark.createDataFrame([(1, i, "a", i / 400, 1 - i / 400) for i in range(400)],
                                  "run_id long, image_rid long, predicted_class string, prob_a double, prob_b double")
    truth = spark.createDataFrame([(i, "ab"[i % 2]) for i in range(400)], "item_id long, true_label string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        matched = ev.matched_predictions(preds, truth)
        counts = ev.score_counts(ev.one_vs_rest(matched, ev.class_list(truth)))
        for rows, n in ((matched, 400), (counts, 800)):
            parts = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
            assert sum(parts) == n and len(parts) > 30
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    rows = spark.createDataFrame([(1, 1, "a", 0.8, True), (1, 2, "a", 0.4, False)], OVR)
    capsys.readouterr()
    ev.auc(ev.score_counts(rows), ["run_id", "class"]).explain()
    assert capsys.readouterr().out.count("Scan ") == 1


def test_one_long_curve_is_spread_over_tasks(spark):
    """The totals that turn counts into rates do not bring a curve's points into one task."""
    rows = spark.createDataFrame([(1, i, "a", (i + 1) / 401, i % 2 == 0) for i in range(400)], OVR)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pts = ev.roc_points(ev.score_counts(rows), ["run_id", "class"]).where("threshold is not null")
        got = pts.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(got) == 400 and len({r["task"] for r in got}) > 30
    last = min(got, key=lambda r: r["threshold"])
    assert (last["fpr"], last["tpr"]) == (1.0, 1.0)


@pytest.mark.parametrize("keys", [["run_id", "class"], ["run_id"]])
def test_points_are_not_shuffled_after_they_are_counted(spark, capsys, keys):
    """What lies above a range of scores comes as a row of its own, not by a join."""
    rows = spark.createDataFrame([(1, 1, "a", 0.8, True), (1, 2, "a", 0.4, False)], OVR)
    capsys.readouterr()
    ev.roc_points(ev.score_counts(rows), keys).explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and "Exchange" not in plan.split("Union")[0]


def test_odd_predictions_keep_their_points(spark):
    """Without a run there is only a start; null scores come last, repeated ones count together."""
    rows = [(None, 1, "a", 0.9, True), (None, 2, "a", 0.3, False), (1, 1, "a", 0.7, True), (1, 1, "a", 0.7, True),
            (1, 2, "a", None, False), (1, 3, "a", 1.5, False), (2, 1, "a", 0.5, True)]
    want = [(None, None, 0.0, 0.0), (1, None, 0.0, 0.0), (1, 1.5, 0.5, 0.0), (1, 0.7, 0.5, 1.0), (1, None, 1.0, 1.0),
            (2, None, None, None), (2, 0.5, None, None)]
    for keys in (["run_id", "class"], ["run_id"]):
        pts = ev.roc_points(ev.score_counts(spark.createDataFrame(rows, OVR)), keys)
        got = [tuple(r) for r in pts.select("run_id", "threshold", "fpr", "tpr").collect()]
        assert sorted(got, key=str) == sorted(want, key=str)
    assert ev.roc_points(ev.score_counts(spark.createDataFrame([], OVR)), ["run_id"]).count() == 0


def test_scores_used_twice_are_shuffled_once(spark):
    """A curve needs its scores twice, for their ranges and for its points."""
    matched = spark.createDataFrame([(1, 1, "a", 0.8, 0.2), (1, 2, "b", None, 0.6)],
                                    "run_id long, item_id long, true_label string, prob_a double, prob_b double")
    classes = spark.createDataFrame([("a", 1), ("b", 2)], "class string, position int")
    rows = ev.one_vs_rest(matched, classes)
    assert sorted(map(tuple, rows.collect()), key=str) == [
        (1, 1, "a", 0.8, True), (1, 1, "b", 0.2, False), (1, 2, "a", None, False), (1, 2, "b", 0.6, True)]
    pts = ev.roc_points(ev.score_counts(rows), ["run_id", "class"])
    pts.collect()
    final = pts._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    dealt = [line for line in final.splitlines() if "bucket" in line and "REPARTITION_BY_NUM" in line]
    assert len(dealt) == 2 and sum("ReusedExchange" in line for line in dealt) == 1
