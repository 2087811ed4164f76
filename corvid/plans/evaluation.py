"""Evaluation jobs: which run classifies best, and by how much.

All runs are scored in one plan.  Ground truth comes from the feature store,
predictions from the prediction files' content table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.operators import evaluation as ev
from corvid.operators.labels import image_classes
from corvid.session import checkpoint_root, job_dir
from corvid.sources.tables import Catalog

log = logging.getLogger(__name__)


def _truth(cat: Catalog) -> DataFrame:
    return ev.ground_truth_labels(cat.features, cat.terms)


def _ovr(cat: Catalog, truth: DataFrame | None = None) -> DataFrame:
    truth = _truth(cat) if truth is None else truth
    return ev.one_vs_rest(ev.matched_predictions(cat.predictions, truth), ev.class_list(truth))


def _counts(cat: Catalog, truth: DataFrame | None = None) -> DataFrame:
    return ev.score_counts(_ovr(cat, truth))


def feature_source_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per run in the feature store: rows, and rows carrying a confidence."""
    return ev.feature_source_summary(Catalog(spark, root).features)


def ground_truth_run(spark: SparkSession, root: str) -> DataFrame:
    """The run whose feature values serve as ground truth."""
    return ev.ground_truth_run(Catalog(spark, root).features)


def ground_truth_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each item's true class from the ground-truth run."""
    return _truth(Catalog(spark, root))


def duplicate_labels(spark: SparkSession, root: str) -> DataFrame:
    """Items with more than one ground-truth row."""
    return ev.duplicate_labels(Catalog(spark, root).features)


def class_list(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct classes of the ground truth."""
    return ev.class_list(_truth(Catalog(spark, root)))


def join_ground_truth(spark: SparkSession, root: str) -> DataFrame:
    """Per run: matched and total predicted items."""
    cat = Catalog(spark, root)
    return ev.join_ground_truth(cat.predictions, _truth(cat))


def accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Per run: matched samples and percent correct."""
    cat = Catalog(spark, root)
    return ev.accuracy(cat.predictions, _truth(cat))


def calibration_report(spark: SparkSession, root: str) -> DataFrame:
    """How far each run's stated confidence can be trusted, in ten bands."""
    cat = Catalog(spark, root)
    return ev.calibration_report(ev.matched_predictions(cat.predictions, _truth(cat)))


def one_vs_rest(spark: SparkSession, root: str) -> DataFrame:
    """Matched predictions expanded to one row per class."""
    return _ovr(Catalog(spark, root))


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """Per run and class ROC points."""
    pts = ev.roc_points(_counts(Catalog(spark, root)), ["run_id", "class"])
    return pts.select("run_id", "class", "threshold", "fpr", "tpr")


def roc_curve_micro(spark: SparkSession, root: str) -> DataFrame:
    """Per run pooled ROC points."""
    return ev.roc_points(_counts(Catalog(spark, root)), ["run_id"]).select(
        "run_id", "threshold", "fpr", "tpr")


def _per_class(cat: Catalog) -> DataFrame:
    truth = _truth(cat)
    return ev.auc_per_class(cat.predictions, _counts(cat, truth), ev.class_names(truth))


def auc_per_class(spark: SparkSession, root: str) -> DataFrame:
    """Per run and class trapezoid AUC."""
    return _per_class(Catalog(spark, root))


def auc_micro(spark: SparkSession, root: str) -> DataFrame:
    """Per run pooled AUC."""
    cat = Catalog(spark, root)
    return ev.auc_micro(cat.predictions, _counts(cat))


def auc_macro(spark: SparkSession, root: str) -> DataFrame:
    """Per run mean of class AUCs."""
    return ev.auc_macro(_per_class(Catalog(spark, root)))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Dense per-run confusion counts."""
    cat = Catalog(spark, root)
    truth = _truth(cat)
    return ev.confusion_matrix(cat.predictions, ev.matched_predictions(cat.predictions, truth),
                               ev.class_names(truth))


def confusion_recall(spark: SparkSession, root: str) -> DataFrame:
    """Confusion rows normalised by their totals."""
    return ev.confusion_recall(confusion_matrix(spark, root))


def top_confusions(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Per run, the class pairs it confuses most often: which true class is
    most often predicted as which other class, and how large a share of that
    class's items the mistake takes."""
    return ev.top_confusions(confusion_matrix(spark, root), k)


def masked_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Per run cross-entropy and accuracy over labeled items."""
    cat = Catalog(spark, root)
    return ev.masked_evaluation(cat.predictions, _truth(cat))


def rank_runs(spark: SparkSession, root: str) -> DataFrame:
    """Each sweep's children ranked by micro AUC."""
    cat = Catalog(spark, root)
    return ev.rank_runs(cat.run_edges, ev.auc_micro(cat.predictions, _counts(cat)))


def evaluation_summary(spark: SparkSession, root: str) -> DataFrame:
    """The header of an evaluation: which run gave the ground truth, how many
    labels and classes it holds, and how many runs were scored against it."""
    cat = Catalog(spark, root)
    return ev.evaluation_summary(cat.predictions, _truth(cat), ev.ground_truth_run_id(cat.features))


def parameter_effects(spark: SparkSession, root: str) -> DataFrame:
    """Per sweep and parameter value: how the runs with that setting scored,
    so a sweep's parameters can be compared without reading every run."""
    cat = Catalog(spark, root)
    truth = _truth(cat)
    checkpoint_root(spark)
    matched = ev.matched_predictions(cat.predictions, truth).checkpoint()
    counts = ev.score_counts(ev.one_vs_rest(matched, ev.class_list(truth)))
    metrics = ev.matched_accuracy(cat.predictions, matched).join(ev.auc_micro(cat.predictions, counts), "run_id")
    return ev.parameter_effects(cat.run_edges, cat.runs, metrics)


def prediction_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per sweep, items whose predicted class changed from one run to the next."""
    cat = Catalog(spark, root)
    return ev.prediction_changes(ev.sweep_prediction_pairs(cat.run_edges, cat.runs, cat.predictions))


def prediction_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per pair of consecutive sweep runs: how many predictions changed class
    and how confidence moved, showing how sensitive predictions are to the
    parameters the sweep varies."""
    cat = Catalog(spark, root)
    return ev.prediction_drift(ev.sweep_prediction_pairs(cat.run_edges, cat.runs, cat.predictions))


def confidence_filter(spark: SparkSession, root: str, threshold: float = 0.0) -> DataFrame:
    """Predictions at or above a confidence threshold."""
    return ev.confidence_filter(Catalog(spark, root).predictions, threshold)


def confidence_bucket(spark: SparkSession, root: str, low: float = 0.5, high: float = 0.8) -> DataFrame:
    """low / med / high confidence level per prediction."""
    return ev.confidence_bucket(Catalog(spark, root).predictions, low, high)


def ordered_class_names(terms: DataFrame) -> list[str]:
    """Image-class names in ordinal order (the vocabulary is small and fixed)."""
    return [r["name"] for r in image_classes(terms).orderBy("ordinal").collect()]


def softmax_argmax(spark: SparkSession, root: str) -> DataFrame:
    """Probabilities, predicted class and confidence from logits of the stored probabilities."""
    cat = Catalog(spark, root)
    return ev.softmax_argmax(cat.predictions, ordered_class_names(cat.terms))


METRIC_COLUMNS = ["Experiment", "Execution_RID", "Samples", "Accuracy"]


def metrics_frame(cat: Catalog, truth: DataFrame | None = None, matched: DataFrame | None = None,
                  counts: DataFrame | None = None) -> DataFrame:
    """One row of accuracy and AUC metrics per run (not yet written).

    ``truth``, ``matched`` (predictions with their true class) and ``counts``
    may be passed in already materialised, so every metric reads them instead
    of recomputing them.
    """
    truth = _truth(cat) if truth is None else truth
    matched = ev.matched_predictions(cat.predictions, truth) if matched is None else matched
    counts = ev.score_counts(ev.one_vs_rest(matched, ev.class_list(truth))) if counts is None else counts
    classes = ev.class_names(truth)
    per_class = ev.auc_per_class(cat.predictions, counts, classes)
    all_names = ordered_class_names(cat.terms)
    wide = (per_class.groupBy("run_id").pivot("class", all_names)
            .agg(F.first("auc")) if all_names else per_class.select("run_id").distinct())
    acc = ev.matched_accuracy(cat.predictions, matched)
    micro = ev.auc_micro(cat.predictions, counts)
    macro = ev.auc_macro(per_class)
    runs = cat.runs.select("run_id", "experiment")
    out = (acc.join(wide, "run_id", "left").join(micro, "run_id", "left")
           .join(macro, "run_id", "left").join(runs, "run_id", "left"))
    return out.select(
        F.col("experiment").alias("Experiment"),
        F.col("run_id").cast("string").alias("Execution_RID"),
        F.col("n_samples").alias("Samples"),
        F.round("accuracy", 4).alias("Accuracy"),
        *[F.round(F.col(c), 6).cast("double").alias(f"AUC_{c}") for c in all_names],
        F.round("auc_micro", 6).alias("AUC_Micro"),
        F.round("auc_macro", 6).alias("AUC_Macro"))


def metrics_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whole evaluation job: metrics per run, written as one CSV file with a header.

    Before scoring it requires a non-empty ground truth, reports items with
    repeated ground-truth rows and runs whose prediction files are
    byte-identical.  Returns the rows as written.
    """
    from corvid.operators.lineage import duplicate_outputs

    cat = Catalog(spark, root)
    checkpoint_root(spark)
    # The truth (one row per item), the predictions matched to it and the counts
    # per score feed every metric; each is written once to the checkpoint folder.
    run = ev.ground_truth_run_id(cat.features)
    truth = ev.ground_truth_labels(cat.features, cat.terms, run).checkpoint()
    if truth.isEmpty():
        raise ValueError("ground truth is empty: no labeling run without confidences")
    n_dup = ev.duplicate_labels(cat.features, run).count()
    if n_dup:
        log.warning("%d items have repeated ground-truth rows", n_dup)
    dup_files = duplicate_outputs(cat.run_assets, cat.assets).count()
    if dup_files:
        log.warning("%d prediction files are byte-identical across runs", dup_files)
    matched = ev.matched_predictions(cat.predictions, truth).checkpoint()
    counts = ev.score_counts(ev.one_vs_rest(matched, ev.class_list(truth))).checkpoint()
    frame = metrics_frame(cat, truth, matched, counts)
    target = out or job_dir(spark, "metrics_table")
    # One file: the rows (one per run) meet in one writer task, while every
    # stage before the write keeps its full parallelism.
    frame.repartition(1).write.mode("overwrite").option("header", True).csv(target)
    return spark.read.schema(frame.schema).option("header", True).option("enforceSchema", False).csv(target)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names): the
# same results computed by plain single-window SQL, used to test the jobs.

GROUND_TRUTH_CTES = r"""
WITH fsum AS (
  SELECT run_id, count(*) AS num_rows,
         count(*) FILTER (WHERE confidence IS NOT NULL AND NOT isnan(confidence)) AS with_confidence
  FROM features GROUP BY run_id),
gt_run AS (
  SELECT run_id FROM fsum
  ORDER BY with_confidence > 0, CASE WHEN with_confidence > 0 THEN -num_rows ELSE 0 END,
           CAST(run_id AS VARCHAR)
  LIMIT 1),
gt_rows AS (SELECT * FROM features WHERE run_id IN (SELECT run_id FROM gt_run) AND confidence IS NULL),
truth AS (
  SELECT item_id, min(lbl) AS true_label
  FROM (SELECT item_id, lower(regexp_replace(label, '^\s+|\s+$', '', 'g')) AS lbl FROM gt_rows)
  WHERE lbl IN (SELECT name FROM terms WHERE vocabulary = 'image_class')
  GROUP BY item_id HAVING count(DISTINCT lbl) = 1),
classes AS (SELECT DISTINCT true_label AS class FROM truth),
preds AS (SELECT DISTINCT * FROM predictions),
matched AS (SELECT p.*, t.true_label FROM preds p JOIN truth t ON p.image_rid = t.item_id)"""

SCORE_COUNT_CTES = GROUND_TRUTH_CTES + r""",
ovr_raw AS (
  UNPIVOT (SELECT run_id, image_rid, true_label, COLUMNS('^prob_') FROM matched)
  ON COLUMNS('^prob_') INTO NAME col VALUE score),
ovr AS (
  SELECT run_id, image_rid AS item_id, substr(col, 6) AS class, score,
         true_label = substr(col, 6) AS positive
  FROM ovr_raw WHERE substr(col, 6) IN (SELECT class FROM classes)),
sc AS (
  SELECT run_id, class, score, count(*) FILTER (WHERE positive) AS p,
         count(*) FILTER (WHERE NOT positive) AS n
  FROM ovr GROUP BY run_id, class, score),
sc_micro AS (SELECT run_id, score, sum(p) AS p, sum(n) AS n FROM sc GROUP BY run_id, score),
cum AS (
  SELECT *, sum(p) OVER w AS tp, sum(n) OVER w AS fp FROM sc
  WINDOW w AS (PARTITION BY run_id, class ORDER BY score DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
cum_micro AS (
  SELECT *, sum(p) OVER w AS tp, sum(n) OVER w AS fp FROM sc_micro
  WINDOW w AS (PARTITION BY run_id ORDER BY score DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
tot AS (SELECT run_id, class, sum(p) AS pos_total, sum(n) AS neg_total FROM sc GROUP BY run_id, class),
tot_micro AS (SELECT run_id, sum(p) AS pos_total, sum(n) AS neg_total FROM sc GROUP BY run_id),
auc_cls AS (
  SELECT c.run_id, c.class,
         CASE WHEN t.pos_total > 0 AND t.neg_total > 0
              THEN CAST(sum(CAST(c.n AS HUGEINT) * (2 * c.tp - c.p)) AS DOUBLE)
                   / (2.0 * t.pos_total * t.neg_total) END AS auc
  FROM cum c JOIN tot t USING (run_id, class)
  GROUP BY c.run_id, c.class, t.pos_total, t.neg_total),
auc_mic AS (
  SELECT c.run_id,
         CASE WHEN t.pos_total > 0 AND t.neg_total > 0
              THEN CAST(sum(CAST(c.n AS HUGEINT) * (2 * c.tp - c.p)) AS DOUBLE)
                   / (2.0 * t.pos_total * t.neg_total) END AS auc_micro
  FROM cum_micro c JOIN tot_micro t USING (run_id)
  GROUP BY c.run_id, t.pos_total, t.neg_total),
pred_runs AS (SELECT DISTINCT run_id FROM predictions),
per_class AS (
  SELECT r.run_id, k.class, a.auc
  FROM pred_runs r CROSS JOIN classes k LEFT JOIN auc_cls a USING (run_id, class)),
micro AS (SELECT r.run_id, a.auc_micro FROM pred_runs r LEFT JOIN auc_mic a USING (run_id)),
macro AS (
  SELECT run_id, CASE WHEN count(auc) = count(*) AND count(*) > 0 THEN avg(auc) END AS auc_macro
  FROM per_class GROUP BY run_id)"""

FEATURE_SOURCE_SUMMARY_SQL = GROUND_TRUTH_CTES + """
SELECT run_id, num_rows, with_confidence FROM fsum"""

GROUND_TRUTH_RUN_SQL = GROUND_TRUTH_CTES + """
SELECT run_id FROM gt_run"""

GROUND_TRUTH_LABELS_SQL = GROUND_TRUTH_CTES + """
SELECT item_id, true_label FROM truth"""

DUPLICATE_LABELS_SQL = GROUND_TRUTH_CTES + """
SELECT item_id, count(*) AS n_rows, count(DISTINCT label) AS n_labels
FROM gt_rows GROUP BY item_id HAVING count(*) >= 2"""

CLASS_LIST_SQL = GROUND_TRUTH_CTES + """
SELECT class, CAST(row_number() OVER (ORDER BY class) AS INTEGER) AS position FROM classes"""

JOIN_GROUND_TRUTH_SQL = GROUND_TRUTH_CTES + """
SELECT p.run_id, count(DISTINCT CASE WHEN t.item_id IS NOT NULL THEN p.image_rid END) AS matched,
       count(DISTINCT p.image_rid) AS total
FROM preds p LEFT JOIN truth t ON p.image_rid = t.item_id GROUP BY p.run_id"""

ACCURACY_SQL = GROUND_TRUTH_CTES + """
SELECT p.run_id, count(t.true_label) AS n_samples,
       100.0 * count(*) FILTER (WHERE p.predicted_class = t.true_label) / nullif(count(t.true_label), 0)
         AS accuracy
FROM preds p LEFT JOIN truth t ON p.image_rid = t.item_id GROUP BY p.run_id"""

CALIBRATION_REPORT_SQL = GROUND_TRUTH_CTES + """,
bands AS (
  SELECT run_id, CAST(len([k for k in range(1, 10) if confidence >= k / 10::DOUBLE]) AS INT) AS band, count(*) AS n,
         avg(confidence) AS mean_confidence, avg(CAST(predicted_class = true_label AS INT)) AS accuracy
  FROM matched WHERE confidence BETWEEN 0 AND 1 GROUP BY ALL)
SELECT *, sum(n * abs(accuracy - mean_confidence)) OVER (PARTITION BY run_id) / sum(n) OVER (PARTITION BY run_id)
         AS calibration_error
FROM bands"""

ONE_VS_REST_SQL = SCORE_COUNT_CTES + """
SELECT run_id, item_id, class, score, positive FROM ovr"""

CONFUSION_MATRIX_SQL = GROUND_TRUTH_CTES + """,
cells AS (
  SELECT run_id, true_label AS true_class, predicted_class, count(*) AS n
  FROM matched GROUP BY ALL)
SELECT r.run_id, a.class AS true_class, b.class AS predicted_class, coalesce(c.n, 0) AS n
FROM (SELECT DISTINCT run_id FROM predictions) r CROSS JOIN classes a CROSS JOIN classes b
LEFT JOIN cells c ON c.run_id = r.run_id AND c.true_class = a.class AND c.predicted_class = b.class"""

CONFUSION_RECALL_SQL = "WITH cm AS (" + CONFUSION_MATRIX_SQL.replace("\n", "\n  ") + """)
SELECT run_id, true_class, predicted_class,
       n / nullif(sum(n) OVER (PARTITION BY run_id, true_class), 0) AS share
FROM cm"""

TOP_CONFUSIONS_SQL = "WITH cm AS (" + CONFUSION_MATRIX_SQL.replace("\n", "\n  ") + """),
shares AS (
  SELECT *, n / nullif(sum(n) OVER (PARTITION BY run_id, true_class), 0) AS share FROM cm),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY n DESC, true_class, predicted_class) AS rank
  FROM shares WHERE true_class <> predicted_class AND n > 0)
SELECT run_id, CAST(rank AS INTEGER) AS rank, true_class, predicted_class, n, share
FROM ranked WHERE rank <= 3"""

ROC_CURVE_SQL = SCORE_COUNT_CTES + """
SELECT c.run_id, c.class, c.score AS threshold,
       CASE WHEN t.pos_total > 0 AND t.neg_total > 0 THEN c.fp / t.neg_total END AS fpr,
       CASE WHEN t.pos_total > 0 AND t.neg_total > 0 THEN c.tp / t.pos_total END AS tpr
FROM cum c JOIN tot t USING (run_id, class)
UNION ALL
SELECT run_id, class, NULL, CASE WHEN pos_total > 0 AND neg_total > 0 THEN 0.0 END,
       CASE WHEN pos_total > 0 AND neg_total > 0 THEN 0.0 END
FROM tot"""

ROC_CURVE_MICRO_SQL = SCORE_COUNT_CTES + """
SELECT c.run_id, c.score AS threshold,
       CASE WHEN t.pos_total > 0 AND t.neg_total > 0 THEN c.fp / t.neg_total END AS fpr,
       CASE WHEN t.pos_total > 0 AND t.neg_total > 0 THEN c.tp / t.pos_total END AS tpr
FROM cum_micro c JOIN tot_micro t USING (run_id)
UNION ALL
SELECT run_id, NULL, CASE WHEN pos_total > 0 AND neg_total > 0 THEN 0.0 END,
       CASE WHEN pos_total > 0 AND neg_total > 0 THEN 0.0 END
FROM tot_micro"""

AUC_PER_CLASS_SQL = SCORE_COUNT_CTES + """
SELECT run_id, class, auc FROM per_class"""

AUC_MICRO_SQL = SCORE_COUNT_CTES + """
SELECT run_id, auc_micro FROM micro"""

AUC_MACRO_SQL = SCORE_COUNT_CTES + """
SELECT run_id, auc_macro FROM macro"""

RANK_RUNS_SQL = SCORE_COUNT_CTES + """,
edges AS (SELECT DISTINCT parent_id, child_id AS run_id FROM run_edges)
SELECT e.parent_id, e.run_id, m.auc_micro,
       CAST(rank() OVER (PARTITION BY e.parent_id ORDER BY m.auc_micro DESC) AS INTEGER) AS rank
FROM edges e JOIN micro m USING (run_id) WHERE m.auc_micro IS NOT NULL"""

EVALUATION_SUMMARY_SQL = GROUND_TRUTH_CTES + """
SELECT (SELECT run_id FROM gt_run) AS ground_truth_run_id,
       (SELECT count(*) FROM truth) AS n_truth_labels,
       (SELECT count(*) FROM classes) AS n_classes,
       (SELECT count(DISTINCT run_id) FROM predictions) AS n_runs"""

PARAMETER_EFFECTS_SQL = SCORE_COUNT_CTES + r""",
acc AS (
  SELECT p.run_id, 100.0 * count(*) FILTER (WHERE p.predicted_class = t.true_label)
           / nullif(count(t.true_label), 0) AS accuracy
  FROM preds p LEFT JOIN truth t ON p.image_rid = t.item_id GROUP BY p.run_id),
settings AS (
  SELECT DISTINCT run_id, split_part(o, '=', 1) AS parameter, substr(o, strpos(o, '=') + 1) AS value
  FROM (SELECT run_id, unnest(overrides) AS o FROM runs) WHERE strpos(o, '=') > 1),
children AS (SELECT DISTINCT parent_id, child_id AS run_id FROM run_edges),
run_metrics AS (SELECT a.run_id, a.accuracy, m.auc_micro FROM acc a JOIN micro m USING (run_id)),
setting_rows AS (
  SELECT c.parent_id, s.parameter, s.value, c.run_id, r.accuracy, r.auc_micro
  FROM children c JOIN settings s USING (run_id) LEFT JOIN run_metrics r USING (run_id))
SELECT parent_id, parameter, value, count(*) AS n_runs, count(auc_micro) AS n_scored,
       avg(accuracy) AS mean_accuracy, avg(auc_micro) AS mean_auc_micro,
       max(auc_micro) AS best_auc_micro,
       first(run_id ORDER BY auc_micro DESC, run_id) FILTER (WHERE auc_micro IS NOT NULL) AS best_run_id
FROM setting_rows GROUP BY parent_id, parameter, value"""

SWEEP_PAIR_CTES = r"""
WITH created AS (SELECT run_id, min(created_at) AS created_at FROM runs GROUP BY run_id),
children AS (SELECT DISTINCT parent_id, child_id AS run_id FROM run_edges),
ordered AS (
  SELECT c.parent_id, c.run_id,
         lag(c.run_id) OVER (PARTITION BY c.parent_id ORDER BY r.created_at ASC NULLS LAST, c.run_id)
           AS previous_run_id
  FROM children c JOIN created r USING (run_id)
  WHERE c.run_id IN (SELECT run_id FROM predictions)),
sweep_order AS (SELECT * FROM ordered WHERE previous_run_id IS NOT NULL),
best AS (
  SELECT run_id, image_rid, predicted_class, confidence FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, image_rid
                                 ORDER BY confidence DESC NULLS LAST, predicted_class DESC NULLS LAST) AS r
    FROM predictions) WHERE r = 1),
now_side AS (
  SELECT o.parent_id, o.run_id, o.previous_run_id, b.image_rid, b.predicted_class, b.confidence
  FROM best b JOIN sweep_order o USING (run_id)),
before_side AS (
  SELECT o.parent_id, o.run_id, o.previous_run_id, b.image_rid,
         b.predicted_class AS previous_class, b.confidence AS previous_confidence
  FROM best b JOIN sweep_order o ON b.run_id = o.previous_run_id),
pairs AS (
  SELECT coalesce(n.parent_id, p.parent_id) AS parent_id, coalesce(n.run_id, p.run_id) AS run_id,
         coalesce(n.previous_run_id, p.previous_run_id) AS previous_run_id,
         coalesce(n.image_rid, p.image_rid) AS image_rid,
         p.previous_class, n.predicted_class, p.previous_confidence, n.confidence,
         n.run_id IS NOT NULL AS now_in, p.run_id IS NOT NULL AS before_in
  FROM now_side n FULL JOIN before_side p
    ON n.parent_id = p.parent_id AND n.run_id = p.run_id
   AND n.previous_run_id = p.previous_run_id AND n.image_rid = p.image_rid)"""

PREDICTION_CHANGES_SQL = SWEEP_PAIR_CTES + r"""
SELECT parent_id, run_id, previous_run_id, image_rid AS item_id, previous_class, predicted_class,
       previous_confidence, confidence, confidence - previous_confidence AS confidence_change
FROM pairs
WHERE now_in AND before_in AND predicted_class IS DISTINCT FROM previous_class"""

PREDICTION_DRIFT_SQL = SWEEP_PAIR_CTES + r""",
agg AS (
  SELECT parent_id, run_id, previous_run_id,
         count(*) FILTER (WHERE now_in AND before_in) AS n_both,
         count(*) FILTER (WHERE now_in AND before_in
                          AND predicted_class IS DISTINCT FROM previous_class) AS n_changed,
         count(*) FILTER (WHERE NOT before_in) AS n_only_current,
         count(*) FILTER (WHERE NOT now_in) AS n_only_previous,
         avg(confidence - previous_confidence) FILTER (WHERE now_in AND before_in)
           AS mean_confidence_change,
         avg(abs(confidence - previous_confidence)) FILTER (WHERE now_in AND before_in)
           AS mean_abs_confidence_change
  FROM pairs GROUP BY parent_id, run_id, previous_run_id)
SELECT parent_id, run_id, previous_run_id, n_both, n_changed,
       CAST(n_changed AS DOUBLE) / nullif(n_both, 0) AS changed_share,
       n_only_current, n_only_previous, mean_confidence_change, mean_abs_confidence_change
FROM agg"""

METRICS_TABLE_SQL = SCORE_COUNT_CTES + """,
acc AS (
  SELECT p.run_id, count(t.true_label) AS n_samples,
         100.0 * count(*) FILTER (WHERE p.predicted_class = t.true_label)
           / nullif(count(t.true_label), 0) AS accuracy
  FROM preds p LEFT JOIN truth t ON p.image_rid = t.item_id GROUP BY p.run_id),
wide AS (
  SELECT run_id,
         max(auc) FILTER (WHERE class = 'barge') AS AUC_barge,
         max(auc) FILTER (WHERE class = 'bison') AS AUC_bison,
         max(auc) FILTER (WHERE class = 'crane') AS AUC_crane,
         max(auc) FILTER (WHERE class = 'ferret') AS AUC_ferret,
         max(auc) FILTER (WHERE class = 'glider') AS AUC_glider,
         max(auc) FILTER (WHERE class = 'lorry') AS AUC_lorry,
         max(auc) FILTER (WHERE class = 'moth') AS AUC_moth,
         max(auc) FILTER (WHERE class = 'newt') AS AUC_newt,
         max(auc) FILTER (WHERE class = 'sloop') AS AUC_sloop,
         max(auc) FILTER (WHERE class = 'tram') AS AUC_tram
  FROM per_class GROUP BY run_id)
SELECT r.experiment AS Experiment, CAST(a.run_id AS VARCHAR) AS Execution_RID, a.n_samples AS Samples,
       round(a.accuracy, 4) AS Accuracy,
       round(w.AUC_barge, 6) AS AUC_barge, round(w.AUC_bison, 6) AS AUC_bison,
       round(w.AUC_crane, 6) AS AUC_crane, round(w.AUC_ferret, 6) AS AUC_ferret,
       round(w.AUC_glider, 6) AS AUC_glider, round(w.AUC_lorry, 6) AS AUC_lorry,
       round(w.AUC_moth, 6) AS AUC_moth, round(w.AUC_newt, 6) AS AUC_newt,
       round(w.AUC_sloop, 6) AS AUC_sloop, round(w.AUC_tram, 6) AS AUC_tram,
       round(mi.auc_micro, 6) AS AUC_Micro, round(ma.auc_macro, 6) AS AUC_Macro
FROM acc a LEFT JOIN wide w USING (run_id) LEFT JOIN micro mi USING (run_id)
LEFT JOIN macro ma USING (run_id) LEFT JOIN runs r USING (run_id)"""

CONFIDENCE_FILTER_SQL = """
SELECT DISTINCT run_id, image_rid, predicted_class, confidence FROM predictions WHERE confidence >= 0.0"""

CONFIDENCE_BUCKET_SQL = """
SELECT run_id, image_rid,
       CASE WHEN max(confidence) < 0.5 THEN 'low' WHEN max(confidence) < 0.8 THEN 'med' ELSE 'high' END
         AS bucket
FROM predictions GROUP BY run_id, image_rid"""

MASKED_EVALUATION_SQL = GROUND_TRUTH_CTES + """,
j AS (
  SELECT p.run_id, p.predicted_class, t.true_label,
         CASE t.true_label WHEN 'barge' THEN prob_barge WHEN 'bison' THEN prob_bison
           WHEN 'crane' THEN prob_crane WHEN 'ferret' THEN prob_ferret WHEN 'glider' THEN prob_glider
           WHEN 'lorry' THEN prob_lorry WHEN 'moth' THEN prob_moth WHEN 'newt' THEN prob_newt
           WHEN 'sloop' THEN prob_sloop WHEN 'tram' THEN prob_tram END AS p_true
  FROM preds p LEFT JOIN truth t ON p.image_rid = t.item_id)
SELECT run_id, count(true_label) AS n_labeled,
       avg(CASE WHEN true_label IS NOT NULL THEN
             CASE WHEN p_true > 0 THEN -ln(p_true) ELSE 'inf'::DOUBLE END END) AS loss,
       100.0 * count(*) FILTER (WHERE predicted_class = true_label) / nullif(count(true_label), 0)
         AS accuracy
FROM j GROUP BY run_id"""
