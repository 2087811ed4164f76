"""Run lineage and catalog audits.

Which run produced which file, which sweep a run belongs to, whether sweeps
completed with their outputs, and whether every foreign key points at a row.
All checks return the offending or summarised rows as DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.functions.text import non_empty

RUN_FILE_KINDS = ("Execution_Asset", "Execution_Metadata")
PREDICTION_FILE = "prediction_probs.csv"


def distinct_assets(assets: DataFrame) -> DataFrame:
    """One row per asset id (rows sharing an id are copies)."""
    return assets.dropDuplicates(["asset_id"])


def latest_parent_run(runs: DataFrame, run_edges: DataFrame) -> DataFrame:
    """The newest run that has children (ties: lowest id); none if no run has any."""
    parents = run_edges.select(F.col("parent_id").alias("run_id")).distinct()
    return (runs.join(parents, "run_id", "left_semi")
            .orderBy(F.col("created_at").desc(), F.col("run_id").asc())
            .limit(1).select("run_id", "created_at"))


def _parent(runs: DataFrame, run_edges: DataFrame, parent: int | None) -> DataFrame:
    if parent is None:
        return latest_parent_run(runs, run_edges).select("run_id")
    return runs.sparkSession.range(1).select(F.lit(parent).cast("long").alias("run_id"))


def children_of(runs: DataFrame, run_edges: DataFrame, parent: int | None = None) -> DataFrame:
    """(parent_id, child_id): distinct children of one parent (default: latest)."""
    p = _parent(runs, run_edges, parent).withColumnRenamed("run_id", "parent_id")
    return run_edges.join(p, "parent_id").select("parent_id", "child_id").distinct()


def child_runs(runs: DataFrame, run_edges: DataFrame, parent: int | None = None) -> DataFrame:
    """A sweep's children, flagging links whose run row is missing."""
    kids = children_of(runs, run_edges, parent)
    r = runs.select(F.col("run_id").alias("child_id"), "status", "workflow_id",
                    F.substring("description", 1, 60).alias("description_head"),
                    F.lit(False).alias("missing"))
    return (kids.join(r, "child_id", "left")
            .select("child_id", "status", "workflow_id", "description_head",
                    F.coalesce("missing", F.lit(True)).alias("missing")).orderBy("child_id"))


def _linked_files(run_assets: DataFrame, assets: DataFrame) -> DataFrame:
    """(run_id, kind, role, asset_id, url) for links to existing run files."""
    a = distinct_assets(assets).select("asset_id", "url")
    return (run_assets.where(F.col("kind").isin(*RUN_FILE_KINDS))
            .select("run_id", "kind", "role", "asset_id").distinct()
            .join(a, "asset_id"))


def run_asset_coverage(runs: DataFrame, run_assets: DataFrame, assets: DataFrame) -> DataFrame:
    """Per run and run-file kind: linked existing files and those with a URL."""
    files = _linked_files(run_assets, assets)
    counts = files.groupBy("run_id", "kind").agg(
        F.count_distinct("asset_id").alias("n_files"),
        F.count_distinct(F.when(non_empty("url"), F.col("asset_id"))).alias("n_with_url"))
    grid = runs.select("run_id", F.explode(F.array(*[F.lit(k) for k in RUN_FILE_KINDS])).alias("kind"))
    return (grid.join(counts, ["run_id", "kind"], "left")
            .select("run_id", "kind", F.coalesce("n_files", F.lit(0)).alias("n_files"),
                    F.coalesce("n_with_url", F.lit(0)).alias("n_with_url")))


def feature_counts(features: DataFrame) -> DataFrame:
    """Feature rows per run as stored (partial counts combine before the shuffle)."""
    return features.groupBy("run_id").agg(F.count("*").alias("n"))


def run_feature_counts(runs: DataFrame, run_edges: DataFrame, features: DataFrame,
                       parent: int | None = None) -> DataFrame:
    """Feature rows of a sweep parent and each child, zeros included."""
    kids = children_of(runs, run_edges, parent)
    ids = (_parent(runs, run_edges, parent)
           .unionByName(kids.select(F.col("child_id").alias("run_id"))).distinct())
    return (ids.join(feature_counts(features), "run_id", "left")
            .select("run_id", F.coalesce("n", F.lit(0)).alias("n")))


def validate_sweep(runs: DataFrame, run_edges: DataFrame, run_assets: DataFrame,
                   assets: DataFrame, features: DataFrame, parent: int | None = None) -> DataFrame:
    """Audit of one sweep (default: the latest): the parent and each child with
    their run files, files with URLs and feature rows."""
    p = _parent(runs, run_edges, parent)
    kids = children_of(runs, run_edges, parent).select(F.col("child_id").alias("run_id"))
    ids = (p.select("run_id", F.lit("parent").alias("role"))
           .unionByName(kids.join(p, "run_id", "left_anti").select("run_id", F.lit("child").alias("role"))))
    files = _linked_files(run_assets, assets).join(ids.select("run_id"), "run_id", "left_semi")
    per_run = files.groupBy("run_id").agg(
        F.count_distinct(F.when(F.col("kind") == "Execution_Asset", F.col("asset_id"))).alias("n_asset_files"),
        F.count_distinct(F.when(F.col("kind") == "Execution_Metadata", F.col("asset_id"))).alias("n_metadata_files"),
        F.count_distinct(F.when(non_empty("url"), F.col("asset_id"))).alias("n_with_url"))
    out = (ids.join(runs.select("run_id", "status"), "run_id", "left")
           .join(per_run, "run_id", "left")
           .join(feature_counts(features).withColumnRenamed("n", "n_features"), "run_id", "left"))
    zero = F.lit(0).cast("long")
    return out.select("run_id", "role", "status",
                      *[F.coalesce(c, zero).alias(c) for c in
                        ("n_asset_files", "n_metadata_files", "n_with_url", "n_features")]).orderBy("run_id")


def sweep_audit(runs: DataFrame, run_edges: DataFrame, run_assets: DataFrame,
                assets: DataFrame, workflows: DataFrame) -> DataFrame:
    """Per sweep parent: children, completion, outputs per child, workflow identity."""
    edges = run_edges.select("parent_id", "child_id").distinct()
    outputs = (run_assets.where(F.col("role") == "Output").select("run_id", "asset_id").distinct()
               .join(distinct_assets(assets).select("asset_id"), "asset_id", "left_semi")
               .groupBy("run_id").agg(F.count("*").alias("n_out")))
    wf = workflows.select("workflow_id", (non_empty("url") & non_empty("checksum")).alias("wf_ok"))
    r = (runs.select(F.col("run_id").alias("child_id"), "status", "workflow_id", F.lit(True).alias("_exists"))
         .join(wf, "workflow_id", "left"))
    kids = (edges.join(r, "child_id", "left")
            .join(outputs.withColumnRenamed("run_id", "child_id"), "child_id", "left"))
    agg = kids.groupBy("parent_id").agg(
        F.count_distinct("child_id").alias("n_children"),
        F.bool_and(F.coalesce(F.col("status") == "Completed", F.lit(False))).alias("all_completed"),
        F.min(F.when(F.col("_exists"), F.coalesce("n_out", F.lit(0))).otherwise(F.lit(0)))
        .cast("long").alias("min_outputs"),
        F.coalesce(F.bool_and(F.when(F.col("_exists"), F.coalesce("wf_ok", F.lit(False)))),
                   F.lit(True)).alias("workflows_ok"))
    return agg.withColumn("passed", (F.col("n_children") >= 2) & F.col("all_completed")
                          & (F.col("min_outputs") >= 2) & F.col("workflows_ok"))


def _dangling(relation: str, child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    values = (child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value"))
              .agg(F.count("*").alias("n")))
    keys = parent.select(F.col(key).alias("value")).distinct()
    return values.join(keys, "value", "left_anti").select(F.lit(relation).alias("relation"), "value", "n")


def dangling_references(features: DataFrame, run_assets: DataFrame, run_edges: DataFrame,
                        members: DataFrame, runs: DataFrame, assets: DataFrame,
                        datasets: DataFrame, workflows: DataFrame) -> DataFrame:
    """Populated foreign keys with no parent row, one row per relation and value.

    Child values are counted before the anti-join, so each join probes
    distinct values only.
    """
    image_members = members.where(F.col("element_table") == "Image")
    dataset_members = members.where(F.col("element_table") == "Dataset")
    parts = [
        _dangling("features.item_id", features, "item_id", assets, "asset_id"),
        _dangling("features.run_id", features, "run_id", runs, "run_id"),
        _dangling("run_assets.run_id", run_assets, "run_id", runs, "run_id"),
        _dangling("run_assets.asset_id", run_assets, "asset_id", assets, "asset_id"),
        _dangling("run_edges.parent_id", run_edges, "parent_id", runs, "run_id"),
        _dangling("run_edges.child_id", run_edges, "child_id", runs, "run_id"),
        _dangling("members.dataset_id", members, "dataset_id", datasets, "dataset_id"),
        _dangling("members.element_id", image_members, "element_id", assets, "asset_id"),
        _dangling("members.element_id", dataset_members, "element_id", datasets, "dataset_id"),
        _dangling("runs.workflow_id", runs, "workflow_id", workflows, "workflow_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("relation", "value").agg(F.sum("n").alias("n"))


def fk_value_counts(table: DataFrame, column: str = "run_id") -> DataFrame:
    """Rows per distinct value of a key column, null included."""
    return table.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))


def run_inputs(runs: DataFrame, run_assets: DataFrame) -> DataFrame:
    """Per run: experiment, sorted overrides, sorted input and output asset ids.

    Links are made distinct before being gathered, so each array holds one
    entry per linked asset.
    """
    links = run_assets.select("run_id", "role", "asset_id").distinct()
    per_run = links.groupBy("run_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("role") == "Input", F.col("asset_id")))).alias("input_assets"),
        F.array_sort(F.collect_list(F.when(F.col("role") == "Output", F.col("asset_id")))).alias("output_assets"))
    empty = F.array().cast("array<bigint>")
    return (runs.select("run_id", "experiment", F.array_sort("overrides").alias("overrides"))
            .join(per_run, "run_id", "left")
            .select("run_id", "experiment", "overrides",
                    F.coalesce("input_assets", empty).alias("input_assets"),
                    F.coalesce("output_assets", empty).alias("output_assets")))


def asset_producer(run_assets: DataFrame, runs: DataFrame) -> DataFrame:
    """Per asset output by an existing run: the earliest such run (ties: lowest id)."""
    outs = run_assets.where(F.col("role") == "Output").select("asset_id", "run_id").distinct()
    r = runs.select("run_id", "created_at", "experiment", "overrides")
    firsts = outs.join(r, "run_id").groupBy("asset_id").agg(
        F.min_by(F.struct("run_id", "experiment", "overrides"),
                 F.struct("created_at", "run_id")).alias("p"))
    return firsts.select("asset_id", "p.run_id", "p.experiment", "p.overrides")


def run_lineage(run_assets: DataFrame, runs: DataFrame, run_edges: DataFrame,
                workflows: DataFrame, assets: DataFrame) -> DataFrame:
    """Per run file: its producer, the producer's sweep parents and workflow."""
    files = (distinct_assets(assets).where(F.col("asset_table").isin(*RUN_FILE_KINDS))
             .select("asset_id", "filename"))
    prod = asset_producer(run_assets, runs).select("asset_id", "run_id")
    parents = (run_edges.select(F.col("child_id").alias("run_id"), "parent_id").distinct()
               .groupBy("run_id").agg(F.array_sort(F.collect_list("parent_id")).alias("parent_ids")))
    wf = (runs.select("run_id", "workflow_id")
          .join(workflows.select("workflow_id", F.col("name").alias("workflow_name"),
                                 F.col("version").alias("workflow_version")), "workflow_id", "left"))
    return (files.join(prod, "asset_id").join(parents, "run_id", "left").join(wf, "run_id", "left")
            .select("asset_id", "filename", "run_id",
                    F.coalesce("parent_ids", F.array().cast("array<bigint>")).alias("parent_ids"),
                    "workflow_name", "workflow_version"))


def prediction_files(run_assets: DataFrame, assets: DataFrame) -> DataFrame:
    """(run_id, asset_id, md5) of prediction files output by a run."""
    files = (distinct_assets(assets).where(F.col("filename") == PREDICTION_FILE)
             .select("asset_id", "md5"))
    return (run_assets.where(F.col("role") == "Output").select("run_id", "asset_id").distinct()
            .join(files, "asset_id"))


def duplicate_outputs(run_assets: DataFrame, assets: DataFrame) -> DataFrame:
    """Checksums shared by the prediction files of two or more runs."""
    pairs = prediction_files(run_assets, assets).select("run_id", "md5").distinct()
    return (pairs.groupBy("md5").agg(F.array_sort(F.collect_list("run_id")).alias("run_ids"),
                                     F.count("*").alias("n_runs"))
            .where(F.col("n_runs") >= 2))


def producing_runs(run_assets: DataFrame, assets: DataFrame, runs: DataFrame) -> DataFrame:
    """Runs that exist and output a prediction file."""
    return (prediction_files(run_assets, assets).select("run_id").distinct()
            .join(runs.select("run_id"), "run_id", "left_semi"))
