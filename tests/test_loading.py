"""The loading job: its counts, its tables and what a second or failed load leaves."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from corvid.plans import loading
from corvid.plans.curation import build_hierarchy
from corvid.plans.evaluation import ground_truth_labels
from corvid.sources.tables import Catalog


def contents(spark, root):
    cat = Catalog(spark, root)
    return {t: sorted(map(str, getattr(cat, t).drop("created_at", "duration_s").collect()))
            for t in ("assets", "run_assets", "features", "runs", "datasets", "members", "workflows", "terms")}


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_loads_each_canonical_name_once(spark, tmp_path, folder, request):
    root, out = request.getfixturevalue(folder), str(tmp_path / "catalog")
    source = Catalog(spark, root)
    got = {r["dataset"]: tuple(r)[1:] for r in loading.load_catalog(spark, root, out).collect()}
    classes = {r["ordinal"]: r["name"] for r in source.terms.where("vocabulary = 'image_class'").collect()}
    names, rejected = set(), 0
    for r in source.images.collect():
        split = "test" if r["batch"] == "test_batch" else "train" if r["batch"].startswith("data_batch_") else None
        if split and len(r["data"]) == 3072 and r["label_index"] in classes:
            names.add(f"{split}_{classes[r['label_index']]}_{r['filename'].rpartition('.')[0]}.png")
        else:
            rejected += 1
    assets = [r["filename"] for r in Catalog(spark, out).assets.collect()]
    assert sorted(assets) == sorted(names)
    assert spark.read.parquet(f"{out}/quarantine.parquet").where("reason is not null").count() == rejected
    train = sum(n.startswith("train") for n in names)
    assert len(got) == 13 and got["complete"][:2] == (len(names), 0) and got["split"] == (0, 2, 0)
    assert got["training"] == (train, 0, len({n.split("_")[1] for n in names if n.startswith("train")}))
    assert got["labeled_training"][0] + got["labeled_testing"][0] == train
    assert {r["status"] for r in Catalog(spark, out).runs.collect()} == {"Completed"}
    # The new catalog serves the other jobs.
    assert ground_truth_labels(spark, out).count() == len(names)
    again = build_hierarchy(spark, out, str(tmp_path / "again")).where("child is null").groupBy("dataset").count()
    assert all(got[r["dataset"]][0] == r["count"] for r in again.collect())


def test_second_load_changes_nothing(spark, tmp_path, tiny_dir, monkeypatch):
    out = str(tmp_path / "catalog")
    loading.load_catalog(spark, tiny_dir, out)
    before = contents(spark, out)
    monkeypatch.setattr(loading, "seeded_rank", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        loading.load_catalog(spark, tiny_dir, out)
    failed = Catalog(spark, out).runs.where(F.col("run_id") == loading.INGEST_RUN).collect()
    assert [(r["status"], r["status_detail"]) for r in failed] == [("Failed", "ZeroDivisionError: division by zero")]
    monkeypatch.undo()
    loading.load_catalog(spark, tiny_dir, out)
    assert contents(spark, out) == before


def test_no_images(spark, tmp_path, tiny_dir):
    source = Catalog(spark, tiny_dir)
    source.terms.write.parquet(str(tmp_path / "in/terms.parquet"))
    source.images.limit(0).write.parquet(str(tmp_path / "in/images.parquet"))
    got = loading.load_catalog(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    assert {r["dataset"] for r in got} == {"complete", "split", "training", "testing", "small_split", "small_training", "small_testing"}
    assert all(r["n_images"] == r["n_classes"] == 0 for r in got)
