"""Jobs that turn several runs into one answer, published as a run of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvid.operators import consensus as cs
from corvid.operators.evaluation import ground_truth_labels
from corvid.operators.models import wide_predictions
from corvid.plans.evaluation import GROUND_TRUTH_CTES, ordered_class_names
from corvid.plans.features import next_run_id
from corvid.session import checkpoint_root, job_dir
from corvid.sources.tables import Catalog


def consolidate_labels(spark: SparkSession, root: str, run_id: int | None = None, out: str | None = None) -> DataFrame:
    """Whole relabeling job: one current class per item from all labeling runs.

    Spellings and synonyms of a class count as that class.  Writes the labels as
    ``features`` of the new run ``run_id`` below ``out``, and rows whose label names no class
    to ``unclassified``.  Rows that the run published before are no input, and publishing
    again replaces them.
    """
    cat = Catalog(spark, root)
    run, target = next_run_id(cat) if run_id is None else run_id, out or job_dir(spark, "consolidate_labels")
    checkpoint_root(spark)
    rows = cs.labeling_rows(cat.features.where(F.col("run_id") != run), cat.terms).checkpoint()
    (rows.where(F.col("term").isNull()).select("item_id", F.col("run_id").alias("source_run"), "label", "created_at")
     .write.mode("overwrite").parquet(f"{target}/unclassified/run_id={run}"))
    labels = cs.consolidate_labels(rows).checkpoint()
    (labels.select("item_id", "label", F.lit(None).cast("float").alias("confidence"), F.current_timestamp().alias("created_at"))
     .write.mode("overwrite").parquet(f"{target}/features.parquet/run_id={run}"))
    return labels


def suspect_labels(spark: SparkSession, root: str) -> DataFrame:
    """Items whose current class most runs contradict in the same way: candidates for a review."""
    cat = Catalog(spark, root)
    labels = cs.consolidate_labels(cs.labeling_rows(cat.features, cat.terms)).select("item_id", "label")
    return cs.suspect_labels(labels, cat.predictions)


def compare_to_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Whether each run of a sweep beats the sweep's first run by more than chance."""
    cat = Catalog(spark, root)
    return cs.compare_to_baseline(cat.run_edges, cat.predictions, ground_truth_labels(cat.features, cat.terms))


def rescore_runs(spark: SparkSession, root: str) -> DataFrame:
    """How far each run's accuracy moved only because labels were added or corrected after it."""
    cat = Catalog(spark, root)
    return cs.rescore_runs(cat.runs, cat.predictions, cs.labeling_rows(cat.features, cat.terms))


def ensemble_sweep(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whole ensemble job: one prediction per sweep and item, published as one new run per sweep.

    Writes ``runs``, ``features`` and the ``prediction_file`` of each new run below ``out``,
    partitioned by run: publishing a sweep again replaces its rows.
    """
    cat, target = Catalog(spark, root), out or job_dir(spark, "ensemble_sweep")
    names = ordered_class_names(cat.terms)
    checkpoint_root(spark)
    merged = cs.ensemble(cat.run_edges, cat.predictions, names).checkpoint()
    # One row per sweep: their new runs follow the last run of the catalog, in the order of the sweeps.
    place = F.row_number().over(Window.orderBy("parent_id")) - 1
    runs = cat.run_edges.select("parent_id").distinct().select("parent_id", (place + next_run_id(cat)).cast("long").alias("run_id"))
    runs = runs.join(merged.select("parent_id").distinct(), "parent_id", "left_semi")

    def write(name: str, rows: DataFrame, kind: str = "parquet") -> None:
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("header", True)
         .partitionBy("run_id").format(kind).save(f"{target}/{name}"))

    write("runs.parquet", runs.select("run_id", F.lit("Completed").alias("status"), F.lit("ensemble").alias("experiment"), F.array(
        F.concat(F.lit("sweep="), F.col("parent_id"))).alias("overrides"), F.current_timestamp().alias("created_at")))
    published = merged.join(runs, "parent_id")
    write("features.parquet", published.select(
        F.col("image_rid").alias("item_id"), "run_id", F.col("predicted").alias("label"),
        F.col("confidence").cast("float").alias("confidence"), F.current_timestamp().alias("created_at")))
    write("prediction_file", wide_predictions(published.withColumnRenamed("image_rid", "source_filename"), F.col("run_id"), names), "csv")
    return merged


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).

_CONSOLIDATED = r"""
spellings AS (
  SELECT lower(regexp_replace(s, '^\s+|\s+$', '', 'g')) AS spelling, min_by(name, ordinal) AS term
  FROM (SELECT name, ordinal, unnest(list_append(synonyms, name)) AS s FROM terms WHERE vocabulary = 'image_class')
  GROUP BY 1),
classified AS (
  SELECT f.item_id, f.run_id, f.created_at, s.term FROM features f
  JOIN spellings s ON lower(regexp_replace(f.label, '^\s+|\s+$', '', 'g')) = s.spelling WHERE f.confidence IS NULL),
consolidated AS (
  SELECT item_id, first(term ORDER BY created_at DESC, run_id DESC, term) AS label,
         count(DISTINCT run_id) AS n_runs, count(DISTINCT term) AS n_classes
  FROM classified GROUP BY item_id)"""

CONSOLIDATE_LABELS_SQL = "WITH " + _CONSOLIDATED + """
SELECT * FROM consolidated"""

SUSPECT_LABELS_SQL = "WITH " + _CONSOLIDATED + """,
votes AS (SELECT image_rid, predicted_class, count(DISTINCT run_id) AS n_votes FROM predictions GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY image_rid ORDER BY n_votes DESC, predicted_class) AS place FROM votes),
runs_of AS (SELECT image_rid, count(DISTINCT run_id) AS n_runs FROM predictions GROUP BY image_rid)
SELECT c.item_id, c.label, r.predicted_class AS suggested_label, o.n_runs, r.n_votes
FROM consolidated c JOIN ranked r ON r.image_rid = c.item_id AND r.place = 1 JOIN runs_of o ON o.image_rid = c.item_id
WHERE r.predicted_class <> c.label AND 2 * r.n_votes > o.n_runs"""

COMPARE_TO_BASELINE_SQL = GROUND_TRUTH_CTES + """,
scored AS (
  SELECT p.run_id, p.image_rid, bool_or(p.predicted_class = t.true_label) AS hit
  FROM predictions p JOIN truth t ON t.item_id = p.image_rid GROUP BY ALL),
links AS (SELECT DISTINCT parent_id, child_id FROM run_edges WHERE child_id IN (SELECT run_id FROM scored)),
pairs AS (SELECT parent_id, child_id, min(child_id) OVER (PARTITION BY parent_id) AS baseline_id FROM links),
counts AS (
  SELECT p.parent_id, p.child_id AS run_id, p.baseline_id, count(b.hit) AS n_items,
         count(*) FILTER (a.hit AND NOT b.hit) AS run_only, count(*) FILTER (b.hit AND NOT a.hit) AS baseline_only
  FROM pairs p JOIN scored a ON a.run_id = p.child_id
  LEFT JOIN scored b ON b.run_id = p.baseline_id AND b.image_rid = a.image_rid
  WHERE p.child_id <> p.baseline_id GROUP BY ALL)
SELECT *, CASE WHEN n_items > 0 THEN 100.0::DOUBLE * (run_only - baseline_only) / n_items END AS gain,
       CASE WHEN run_only + baseline_only > 0 THEN (run_only - baseline_only) / sqrt(run_only + baseline_only) END AS z
FROM counts"""

RESCORE_RUNS_SQL = "WITH " + _CONSOLIDATED + """,
scored AS (
  SELECT p.run_id, r.created_at, p.image_rid, list(DISTINCT p.predicted_class) AS classes
  FROM predictions p JOIN runs r USING (run_id) GROUP BY ALL),
before AS (
  SELECT s.run_id, s.image_rid, first(c.term ORDER BY c.created_at DESC, c.run_id DESC, c.term) AS label
  FROM scored s JOIN classified c ON c.item_id = s.image_rid AND c.created_at <= s.created_at GROUP BY ALL)
SELECT s.run_id, count(b.label) AS n_then,
       100.0::DOUBLE * count(*) FILTER (list_contains(classes, b.label)) / nullif(count(b.label), 0) AS accuracy_then,
       count(c.label) AS n_now,
       100.0::DOUBLE * count(*) FILTER (list_contains(classes, c.label)) / nullif(count(c.label), 0) AS accuracy_now,
       count(*) FILTER (c.label IS NOT NULL AND c.label IS DISTINCT FROM b.label) AS n_changed
FROM scored s LEFT JOIN before b USING (run_id, image_rid) LEFT JOIN consolidated c ON c.item_id = s.image_rid
GROUP BY s.run_id"""

REFERENCE_SQL = {
    "rescore_runs": RESCORE_RUNS_SQL,
    "consolidate_labels": CONSOLIDATE_LABELS_SQL,
    "suspect_labels": SUSPECT_LABELS_SQL,
    "compare_to_baseline": COMPARE_TO_BASELINE_SQL,
}
