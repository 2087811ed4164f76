"""Whole jobs on the small catalog: reruns, streaming restarts, training, plan shape."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from corvid.plans import evaluation
from corvid.sources.tables import Catalog, read_table


def test_metrics_plan_stays_in_the_jvm(spark, sf_dir):
    plan = evaluation.metrics_frame(Catalog(spark, sf_dir))._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_export_is_consistent_and_rerun_replaces(spark, tiny_dir):
    from corvid.plans import datasets

    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "export")
    first = sorted(map(tuple, datasets.export_dataset(spark, tiny_dir, out=out).collect()))
    again = sorted(map(tuple, datasets.export_dataset(spark, tiny_dir, out=out).collect()))
    assert first == again and dict(first)["members"] > 0
    t = {n: spark.read.parquet(os.path.join(out, n)) for n in ("members", "assets", "features", "runs")}
    images = t["members"].where("element_table = 'Image'").select(F.col("element_id").alias("asset_id"))
    assert t["assets"].join(images, "asset_id", "left_anti").count() == 0
    assert t["features"].join(t["assets"].select(F.col("asset_id").alias("item_id")),
                              "item_id", "left_anti").count() == 0
    known = read_table(spark, tiny_dir, "runs").select("run_id")
    used = t["features"].select("run_id").distinct().join(known, "run_id", "left_semi")
    assert used.join(t["runs"], "run_id", "left_anti").count() == 0


def test_anchored_slice_is_closed_and_rerun_replaces(spark, tiny_dir):
    from corvid.plans import datasets

    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "slice")
    first = sorted(map(tuple, datasets.anchored_slice(spark, tiny_dir, out=out).collect()))
    again = sorted(map(tuple, datasets.anchored_slice(spark, tiny_dir, out=out).collect()))
    assert first == again and dict(first)["runs"] > 0
    t = {n: spark.read.parquet(os.path.join(out, n)) for n in ("run_assets", "assets", "runs", "workflows")}
    known = read_table(spark, tiny_dir, "assets").select("asset_id")
    linked = t["run_assets"].select("asset_id").join(known, "asset_id", "left_semi")
    assert linked.join(t["assets"], "asset_id", "left_anti").count() == 0
    known_wf = read_table(spark, tiny_dir, "workflows").select("workflow_id")
    used_wf = t["runs"].select("workflow_id").join(known_wf, "workflow_id", "left_semi")
    assert used_wf.join(t["workflows"], "workflow_id", "left_anti").count() == 0
