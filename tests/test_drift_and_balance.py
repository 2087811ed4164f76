"""Sweep prediction drift and dataset class balance on small hand-built inputs.

The inputs hold the awkward cases: repeated rows, a child run with no run
row, a run that scored only part of the items, a run created at the same
time as another, members removed and re-added, and members without labels.
"""

from __future__ import annotations

import datetime as dt

import pytest

from corvid.operators import datasets as ds
from corvid.operators import evaluation as ev

EDGES = "parent_id bigint, child_id bigint"
RUNS = "run_id bigint, created_at timestamp"
PREDS = "run_id bigint, image_rid bigint, predicted_class string, confidence double"

T0 = dt.datetime(2026, 3, 1)


def at(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


@pytest.fixture()
def sweep(spark):
    edges = spark.createDataFrame([(9, 1), (9, 2), (9, 2), (9, 3), (9, 4), (9, 5)], EDGES)
    # run 5 has no run row; runs 3 and 2 share a creation time (id decides)
    runs = spark.createDataFrame([(1, at(0)), (3, at(5)), (2, at(5)), (4, at(9))], RUNS)
    preds = spark.createDataFrame([
        (1, 10, "a", 0.9), (1, 11, "b", 0.6), (1, 12, "c", 0.5),
        (2, 10, "a", 0.7), (2, 11, "a", 0.8), (2, 11, "a", 0.8),     # repeated row
        (3, 10, "b", 0.4), (3, 10, "c", 0.4), (3, 11, "a", 0.8), (3, 12, "c", 0.6),
        (5, 10, "a", 1.0),
    ], PREDS)
    return edges, runs, preds


def brute_force(edges, runs, preds):
    """Drift rows computed with plain Python from the collected inputs."""
    created = {r["run_id"]: r["created_at"] for r in runs.collect()}
    scored = {r["run_id"] for r in preds.collect()}
    best: dict[tuple, tuple] = {}
    for r in preds.collect():
        key = (r["run_id"], r["image_rid"])
        cand = (r["confidence"], r["predicted_class"])
        best[key] = max(best.get(key, cand), cand)
    children = sorted({(e["parent_id"], e["child_id"]) for e in edges.collect()})
    out = set()
    for parent in {p for p, _ in children}:
        kids = sorted((created[c], c) for p, c in children if p == parent and c in created and c in scored)
        for (_, prev), (_, run) in zip(kids, kids[1:]):
            now = {i: v for (r, i), v in best.items() if r == run}
            before = {i: v for (r, i), v in best.items() if r == prev}
            common = sorted(set(now) & set(before))
            deltas = [now[i][0] - before[i][0] for i in common]
            n_changed = sum(now[i][1] != before[i][1] for i in common)
            out.add((parent, run, prev, len(common), n_changed,
                     round(n_changed / len(common), 9) if common else None,
                     len(set(now) - set(before)), len(set(before) - set(now)),
                     round(sum(deltas) / len(deltas), 9) if deltas else None))
    return out


def test_drift_matches_brute_force(spark, sweep):
    got = {(r["parent_id"], r["run_id"], r["previous_run_id"], r["n_both"], r["n_changed"],
            None if r["changed_share"] is None else round(r["changed_share"], 9),
            r["n_only_current"], r["n_only_previous"],
            None if r["mean_confidence_change"] is None else round(r["mean_confidence_change"], 9))
           for r in ev.prediction_drift(ev.sweep_prediction_pairs(*sweep)).collect()}
    assert got == brute_force(*sweep)
    # order: 1, then 2 (same time as 3, smaller id), then 3; 4 scored nothing, 5 has no run row
    assert {(g[1], g[2]) for g in got} == {(2, 1), (3, 2)}


def test_changes_list_items_whose_class_moved(spark, sweep):
    rows = ev.prediction_changes(ev.sweep_prediction_pairs(*sweep)).collect()
    got = sorted((r["run_id"], r["item_id"], r["previous_class"], r["predicted_class"]) for r in rows)
    # run 3 holds two rows for item 10 with equal confidence: the larger class wins
    assert got == [(2, 11, "b", "a"), (3, 10, "a", "c")]


MEMBERS = "dataset_id bigint, element_table string, element_id bigint, added_in bigint, removed_in bigint"
DATASETS = "dataset_id bigint, name string, version_seq bigint"
TRUTH = "item_id bigint, true_label string"


def test_class_balance_counts_versions_and_quota(spark):
    datasets = spark.createDataFrame([(1, "d", 2)], DATASETS)
    members = spark.createDataFrame([
        (1, "Image", 100, 1, None), (1, "Image", 100, 1, None),      # repeated row
        (1, "Image", 101, 1, 2),                                      # left at version 2
        (1, "Image", 102, 2, None),                                   # joined at version 2
        (1, "Image", 103, 1, 2), (1, "Image", 103, 2, None),          # removed and re-added
        (1, "Image", 104, 1, None),                                   # no label
        (1, "Image", None, 1, None),                                  # names no element
        (1, "Dataset", 7, 1, None),                                   # nested dataset, not an image
    ], MEMBERS)
    truth = spark.createDataFrame([(100, "a"), (101, "b"), (102, "a"), (103, "b")], TRUTH)
    got = {r["class"]: (r["n_current"], r["n_previous"], r["change"], r["quota"], r["gap"])
           for r in ds.class_balance(datasets, members, truth).collect()}
    assert got == {"a": (2, 1, 1, 1, 1), "b": (1, 2, -1, 1, 0), None: (1, 1, 0, None, None)}


def test_parameter_effects_by_hand(spark):
    edges = spark.createDataFrame([(9, 1), (9, 2), (9, 3), (9, 3), (9, 4)], EDGES)
    runs = spark.createDataFrame([
        (1, ["lr=0.1", "epochs=3"]),
        (2, ["lr=0.1", "epochs=5", "epochs=5"]),     # repeated entry counts once
        (3, ["lr=0.2", "note", "=x", "tag=a=b"]),   # no '=', no key, '=' inside the value
        (4, None),
    ], "run_id bigint, overrides array<string>")
    metrics = spark.createDataFrame([(1, 50.0, 0.8), (2, 70.0, 0.8), (3, 40.0, None)],
                                    "run_id bigint, accuracy double, auc_micro double")
    got = {(r["parameter"], r["value"]): (r["n_runs"], r["n_scored"], r["mean_accuracy"],
                                          r["best_auc_micro"], r["best_run_id"])
           for r in ev.parameter_effects(edges, runs, metrics).collect()}
    assert got == {
        ("lr", "0.1"): (2, 2, 60.0, 0.8, 1),            # tie on AUC: the smaller id
        ("lr", "0.2"): (1, 0, 40.0, None, None),
        ("epochs", "3"): (1, 1, 50.0, 0.8, 1),
        ("epochs", "5"): (1, 1, 70.0, 0.8, 2),
        ("tag", "a=b"): (1, 0, 40.0, None, None),
    }


def general_brute_force(edges, runs, preds):
    """Drift rows by plain Python, with null times, classes and confidences."""
    created: dict[int, object] = {}
    for r in runs:
        if r[0] not in created or (r[1] is not None and (created[r[0]] is None or r[1] < created[r[0]])):
            created[r[0]] = r[1]
    scored = {p[0] for p in preds}

    def rank(p):  # most confident first (nulls last), then the larger class (nulls last)
        return (p[3] is None, -(p[3] or 0.0), p[2] is None, [-ord(ch) for ch in (p[2] or "")])

    best = {}
    for p in sorted(preds, key=rank):
        best.setdefault((p[0], p[1]), (p[2], p[3]))
    out = set()
    for parent in {e[0] for e in edges}:
        kids = sorted({c for p, c in edges if p == parent and c in created and c in scored},
                      key=lambda c: (created[c] is None, created[c] or T0, c))
        for prev, run in zip(kids, kids[1:]):
            now = {i: v for (r, i), v in best.items() if r == run}
            before = {i: v for (r, i), v in best.items() if r == prev}
            common = set(now) & set(before)
            changed = sum(now[i][0] != before[i][0] for i in common)
            out.add((parent, run, prev, len(common), changed,
                     len(set(now) - set(before)), len(set(before) - set(now))))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_drift_matches_brute_force_on_random_sweeps(spark, seed):
    import random

    rng = random.Random(seed)
    edges = [(p, c) for p in (90, 91) for c in rng.sample(range(1, 12), 6)]
    edges += edges[:2]                                                     # repeated links
    runs = [(r, rng.choice([None, at(rng.randint(0, 3))])) for r in range(1, 11)]   # run 11 has no row
    preds = [(r, rng.randint(1, 15), rng.choice([None, "a", "b", "c"]), rng.choice([None, 0.2, 0.5, 0.9]))
             for r in range(1, 12) if rng.random() < 0.8 for _ in range(rng.randint(3, 25))]
    preds += preds[:5]                                                     # repeated rows
    got = {(r["parent_id"], r["run_id"], r["previous_run_id"], r["n_both"], r["n_changed"],
            r["n_only_current"], r["n_only_previous"])
           for r in ev.prediction_drift(ev.sweep_prediction_pairs(
               spark.createDataFrame(edges, EDGES), spark.createDataFrame(runs, RUNS),
               spark.createDataFrame(preds, PREDS))).collect()}
    assert got and got == general_brute_force(edges, runs, preds)


@pytest.mark.parametrize("seed", [4, 5])
def test_class_balance_matches_brute_force_on_random_members(spark, seed):
    import random

    rng = random.Random(seed)
    datasets = [(d, f"d{d}", rng.randint(1, 3)) for d in (1, 2, 3)]
    members = []
    for _ in range(300):
        added = rng.randint(1, 3)
        removed = rng.choice([None, None, added + 1, added + 2])
        members.append((rng.randint(1, 4), rng.choice(["Image", "Image", "Dataset"]),
                        rng.choice([None] + list(range(100, 160))), added, removed))
    members += members[:10]                                                  # repeated rows
    truth = [(i, rng.choice("xyz")) for i in range(100, 150)]               # 150..159 unlabeled
    seq = {d: s for d, _, s in datasets}
    label = dict(truth)
    sets: dict[tuple, set] = {}
    for d, table, item, added, removed in members:
        if d not in seq or table != "Image" or item is None:
            continue
        for version, slot in ((seq[d], 0), (seq[d] - 1, 1)):
            if added <= version and (removed is None or version < removed):
                sets.setdefault((d, label.get(item)), (set(), set()))[slot].add(item)
    want = {}
    for d in seq:
        rows = {c: (len(a), len(b)) for (dd, c), (a, b) in sets.items() if dd == d and (a or b)}
        total = sum(n for c, (n, _) in rows.items() if c is not None)
        present = sum(1 for c, (n, _) in rows.items() if c is not None and n > 0)
        for c, (n, p) in rows.items():
            quota = total // present if c is not None and present else None
            want[(d, c)] = (n, p, n - p, quota, None if quota is None else n - quota)
    got = {(r["dataset_id"], r["class"]): (r["n_current"], r["n_previous"], r["change"], r["quota"], r["gap"])
           for r in ds.class_balance(spark.createDataFrame(datasets, DATASETS),
                                     spark.createDataFrame(members, MEMBERS),
                                     spark.createDataFrame(truth, TRUTH)).collect()}
    assert got and got == want
