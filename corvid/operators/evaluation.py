"""Scoring prediction runs against ground truth.

Ground truth is the feature run without confidences (or, failing that, the
largest prediction run, whose confidence-free rows are then empty).  Every
metric is computed for all runs in one plan, grouped by ``run_id``: matching,
accuracy, one-vs-rest expansion, ROC curves, trapezoid AUCs (per class,
micro, macro) and confusion matrices.

Curves use :func:`corvid.functions.running.running_totals`, whose buckets on
the score keep a run that holds most of the predictions from landing in one
task.  AUC numerators are integer sums, so results do not depend on order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corvid.functions.running import dealt, running_totals, score_bucket_desc
from corvid.functions.text import clean_label
from corvid.operators.labels import image_classes

PROB_PREFIX = "prob_"


def prob_columns(predictions: DataFrame) -> list[str]:
    return [c for c in predictions.columns if c.startswith(PROB_PREFIX)]


def feature_source_summary(features: DataFrame) -> DataFrame:
    """Per run: rows as stored, and rows whose confidence is neither null nor NaN."""
    has_conf = F.col("confidence").isNotNull() & ~F.isnan("confidence")
    return features.groupBy("run_id").agg(
        F.count("*").alias("num_rows"), F.count_if(has_conf).alias("with_confidence"))


def ground_truth_run(features: DataFrame) -> DataFrame:
    """The one run serving as ground truth (none when features is empty).

    Runs without confidences come first; among the others, more rows first;
    then run ids compared as text ('10' before '9').  Ordering the per-run
    summary touches one row per run.
    """
    s = feature_source_summary(features)
    some = F.col("with_confidence") > 0
    return (s.orderBy(some.asc(), F.when(some, -F.col("num_rows")).otherwise(F.lit(0)).asc(),
                      F.col("run_id").cast("string").asc())
            .limit(1).select("run_id"))


def ground_truth_run_id(features: DataFrame) -> int | None:
    """The ground-truth run id as one value on the driver (None when empty)."""
    row = ground_truth_run(features).first()
    return None if row is None else int(row[0])


def ground_truth_rows(features: DataFrame, run: int | None = None) -> DataFrame:
    """Rows of the ground-truth run with a null confidence, as stored.

    The run is resolved first (unless the caller already has it) and applied
    as a literal filter, which reaches the Parquet scan (and prunes run
    partitions of a partitioned store).
    """
    run = ground_truth_run_id(features) if run is None else run
    if run is None:
        return features.limit(0)
    return features.where((F.col("run_id") == F.lit(run).cast("long")) & F.col("confidence").isNull())


def ground_truth_labels(features: DataFrame, terms: DataFrame, run: int | None = None) -> DataFrame:
    """(item_id, true_label): cleaned class names; items with two classes dropped."""
    names = image_classes(terms).select(F.col("name").alias("true_label"))
    rows = (ground_truth_rows(features, run)
            .select("item_id", clean_label("label").alias("true_label"))
            .join(names, "true_label", "left_semi"))
    per_item = rows.groupBy("item_id").agg(
        F.count_distinct("true_label").alias("_n"), F.min("true_label").alias("true_label"))
    return per_item.where(F.col("_n") == 1).select("item_id", "true_label")


def duplicate_labels(features: DataFrame, run: int | None = None) -> DataFrame:
    """Items with two or more ground-truth rows, even when they agree."""
    return (ground_truth_rows(features, run).groupBy("item_id")
            .agg(F.count("*").alias("n_rows"), F.count_distinct("label").alias("n_labels"))
            .where(F.col("n_rows") >= 2))


def class_list(truth: DataFrame) -> DataFrame:
    """Sorted distinct true classes with positions 1..K (bounded by the vocabulary)."""
    classes = truth.select(F.col("true_label").alias("class")).distinct()
    return classes.withColumn("position", F.row_number().over(Window.orderBy("class")).cast("int"))


def class_names(truth: DataFrame) -> list[str]:
    """The class list on the driver: at most the vocabulary size."""
    return [r["class"] for r in class_list(truth).orderBy("position").collect()]


def distinct_predictions(predictions: DataFrame) -> DataFrame:
    """Distinct prediction rows, hash-partitioned by item.

    Partitioning on ``image_rid`` satisfies both the de-duplication and the
    later join with the truth, so the prediction side is shuffled once, and a
    run holding most rows is still spread over all partitions.
    """
    return dealt(predictions, "image_rid").dropDuplicates()


def matched_predictions(predictions: DataFrame, truth: DataFrame) -> DataFrame:
    """Distinct predictions that have ground truth, with ``item_id`` and ``true_label``."""
    t = truth.select(F.col("item_id").alias("image_rid"), "true_label")
    return (distinct_predictions(predictions).join(t, "image_rid")
            .withColumnRenamed("image_rid", "item_id"))


def join_ground_truth(predictions: DataFrame, truth: DataFrame) -> DataFrame:
    """Per run: distinct predicted items, and how many have ground truth."""
    t = truth.select(F.col("item_id").alias("image_rid"), F.lit(True).alias("_hit"))
    joined = distinct_predictions(predictions).join(t, "image_rid", "left")
    return joined.groupBy("run_id").agg(
        F.count_distinct(F.when(F.col("_hit"), F.col("image_rid"))).alias("matched"),
        F.count_distinct("image_rid").alias("total"))


def accuracy(predictions: DataFrame, truth: DataFrame) -> DataFrame:
    """Per run: matched predictions and percent correct (null when none match)."""
    t = truth.select(F.col("item_id").alias("image_rid"), "true_label")
    joined = distinct_predictions(predictions).join(t, "image_rid", "left")
    return joined.groupBy("run_id").agg(
        F.count("true_label").alias("n_samples"),
        (F.lit(100.0) * F.try_divide(F.count_if(F.col("predicted_class") == F.col("true_label")),
                                     F.count("true_label"))).alias("accuracy"))


def calibration_report(matched: DataFrame) -> DataFrame:
    """Per run and tenth of the confidence range: rows, mean confidence and share correct.

    ``calibration_error`` is the run's mean gap between the two, weighted by rows.
    Confidences outside 0 to 1 are left out.  Rows are summed per run and band first,
    so only ten rows of a run meet for its error.
    """
    band = sum((F.col("confidence") >= k / 10).cast("int") for k in range(1, 10))
    bands = matched.where(F.col("confidence").between(0, 1)).groupBy("run_id", band.alias("band")).agg(
        F.count("*").alias("n"), F.avg("confidence").alias("mean_confidence"),
        F.avg((F.col("predicted_class") == F.col("true_label")).cast("double")).alias("accuracy"))
    run = Window.partitionBy("run_id")
    gap = F.col("n") * F.abs(F.col("accuracy") - F.col("mean_confidence"))
    return bands.withColumn("calibration_error", F.sum(gap).over(run) / F.sum("n").over(run))


def matched_accuracy(predictions: DataFrame, matched: DataFrame) -> DataFrame:
    """:func:`accuracy` from predictions already matched to the truth; runs
    without a match come from ``predictions``, of which only the run ids are read."""
    none = F.lit(None).cast("string")
    runs = predictions.select("run_id").distinct().select(
        "run_id", none.alias("true_label"), none.alias("predicted_class"))
    rows = matched.select("run_id", "true_label", "predicted_class").unionByName(runs)
    return rows.groupBy("run_id").agg(
        F.count("true_label").alias("n_samples"),
        (F.lit(100.0) * F.try_divide(F.count_if(F.col("predicted_class") == F.col("true_label")),
                                     F.count("true_label"))).alias("accuracy"))


def one_vs_rest(matched: DataFrame, classes: DataFrame) -> DataFrame:
    """One row per matched prediction and class of the class list.

    Probability columns are matched to classes by name (``prob_<class>``),
    never by position.  The class list is bounded by the vocabulary and is sent to
    every task: dealing the rows by class instead would leave ten tasks to do the rest.
    """
    probs = [c for c in matched.columns if c.startswith(PROB_PREFIX)]
    # stack and not unpivot: Spark does not see that two uses of an unpivoted table in one
    # plan are equal, and would shuffle the rows once for each.
    scores = F.stack(F.lit(len(probs)), *[x for c in probs for x in (F.lit(c[len(PROB_PREFIX):]), F.col(c))])
    long = matched.select("run_id", "item_id", "true_label", scores.alias("class", "score"))
    return (long.join(F.broadcast(classes.select("class")), "class", "left_semi")
            .select("run_id", "item_id", "class", "score",
                    (F.col("true_label") == F.col("class")).alias("positive")))


def score_counts(ovr: DataFrame) -> DataFrame:
    """(run_id, class, bucket, score, p, n): positives and negatives per distinct score.

    Rows are dealt by run, class and :func:`score_bucket_desc`, which is also what a
    curve needs together, so counts, running sums and areas follow without another shuffle.
    """
    rows = ovr.select("run_id", "class", score_bucket_desc(F.col("score")).alias("bucket"), "score", "positive")
    return dealt(rows, "run_id", "class", "bucket").groupBy("run_id", "class", "bucket", "score").agg(
        F.count_if("positive").cast("long").alias("p"),
        F.count_if(~F.col("positive")).cast("long").alias("n"))


def _counts_for(counts: DataFrame, keys: list[str]) -> DataFrame:
    if "class" in keys:
        return counts.select(*keys, "bucket", "score", "p", "n")
    return dealt(counts, *keys, "bucket").groupBy(*keys, "bucket", "score").agg(
        F.sum("p").alias("p"), F.sum("n").alias("n"))


def roc_points(counts: DataFrame, keys: list[str]) -> DataFrame:
    """ROC points per ``keys`` from :func:`score_counts`: one per distinct
    score, descending, plus the (0, 0) start with a null threshold.

    Rates are null when the curve has no positives or no negatives.  Predictions
    without a run have no points but the start.
    """
    curve = running_totals(_counts_for(counts, keys), keys, F.col("bucket"),
                           [F.col("score").desc()], {"tp": F.col("p"), "fp": F.col("n")}, with_starts=True)
    defined = (F.col("tp_total") > 0) & (F.col("fp_total") > 0)
    return curve.select(*keys, F.col("score").alias("threshold"),
                        F.when(defined, F.col("fp") / F.col("fp_total")).alias("fpr"),
                        F.when(defined, F.col("tp") / F.col("tp_total")).alias("tpr"))


def auc(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Trapezoid area under the ROC curve per ``keys``, from :func:`score_counts`.

    ``sum(n * (2*tp - p)) / (2*P*N)`` over distinct scores, which equals the
    share of positive-negative pairs ordered correctly (ties count one half).
    Each bucket of scores is summed by itself; the positives of the buckets above
    it are added per bucket, so the counts are read once.  The numerator is summed
    as a 38-digit decimal so it cannot overflow.
    """
    def exact(c: Column) -> Column:
        return c.cast("decimal(38,0)")

    upto = (Window.partitionBy(*keys, "bucket").orderBy(F.col("score").desc())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    above = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    tp = _counts_for(counts, keys).withColumn("tp", F.sum("p").over(upto))
    buckets = tp.groupBy(*keys, "bucket").agg(
        F.sum(exact(F.col("n")) * exact(F.lit(2) * F.col("tp") - F.col("p"))).alias("_num"),
        F.sum("p").alias("p"), F.sum("n").alias("n"))
    buckets = buckets.withColumn("_above", F.coalesce(F.sum("p").over(above), F.lit(0)))
    out = buckets.groupBy(*keys).agg(
        F.sum(F.col("_num") + exact(F.col("n")) * exact(F.lit(2) * F.col("_above"))).alias("_num"),
        F.sum("p").cast("long").alias("pos_total"), F.sum("n").cast("long").alias("neg_total"))
    value = F.when((F.col("pos_total") > 0) & (F.col("neg_total") > 0),
                   F.col("_num").cast("double") /
                   (F.lit(2.0) * F.col("pos_total").cast("double") * F.col("neg_total").cast("double")))
    return out.select(*keys, value.alias("auc"))


def auc_per_class(predictions: DataFrame, counts: DataFrame, classes: list[str]) -> DataFrame:
    """AUC for every run in ``predictions`` and every class of the class list.

    The run-by-class grid comes from exploding the (vocabulary-bounded)
    class array on each run row.
    """
    arr = F.array(*[F.lit(c) for c in classes]) if classes else F.array().cast("array<string>")
    grid = predictions.select("run_id").distinct().select("run_id", F.explode(arr).alias("class"))
    return grid.join(auc(counts, ["run_id", "class"]), ["run_id", "class"], "left")


def auc_micro(predictions: DataFrame, counts: DataFrame) -> DataFrame:
    """AUC of all of a run's item-class pairs pooled (null with no matches)."""
    runs = predictions.select("run_id").distinct()
    return runs.join(auc(counts, ["run_id"]), "run_id", "left").withColumnRenamed("auc", "auc_micro")


def auc_macro(per_class: DataFrame) -> DataFrame:
    """Plain mean of the class AUCs; null when any is null (or there are none)."""
    return per_class.groupBy("run_id").agg(
        F.when((F.count("auc") == F.count("*")) & (F.count("*") > 0), F.avg("auc")).alias("auc_macro"))


def confusion_matrix(predictions: DataFrame, matched: DataFrame, classes: list[str]) -> DataFrame:
    """Dense per-run counts over every (true, predicted) pair of the class list."""
    arr = F.array(*[F.lit(c) for c in classes]) if classes else F.array().cast("array<string>")
    grid = (predictions.select("run_id").distinct()
            .select("run_id", F.explode(arr).alias("true_class"))
            .select("run_id", "true_class", F.explode(arr).alias("predicted_class")))
    counts = (matched.groupBy("run_id", F.col("true_label").alias("true_class"),
                              F.col("predicted_class"))
              .agg(F.count("*").alias("n")))
    return (grid.join(counts, ["run_id", "true_class", "predicted_class"], "left")
            .select("run_id", "true_class", "predicted_class",
                    F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def confusion_recall(cm: DataFrame) -> DataFrame:
    """Each confusion cell divided by its row total (null for an empty row)."""
    w = Window.partitionBy("run_id", "true_class")
    return cm.select("run_id", "true_class", "predicted_class",
                     F.try_divide(F.col("n").cast("double"), F.sum("n").over(w)).alias("share"))


def masked_evaluation(predictions: DataFrame, truth: DataFrame) -> DataFrame:
    """Per run, over predictions of labeled items only: row-mean cross-entropy and accuracy."""
    t = truth.select(F.col("item_id").alias("image_rid"), "true_label")
    dp = distinct_predictions(predictions)
    probs = prob_columns(predictions)
    by_name = F.create_map(*[x for c in probs for x in (F.lit(c[len(PROB_PREFIX):]), F.col(c))])
    joined = dp.join(t, "image_rid", "left")
    p_true = F.element_at(by_name, F.col("true_label"))
    row_loss = F.when(p_true > 0, -F.log(p_true)).otherwise(F.lit(float("inf")))
    labeled = F.col("true_label").isNotNull()
    return joined.groupBy("run_id").agg(
        F.count_if(labeled).alias("n_labeled"),
        F.avg(F.when(labeled, row_loss)).alias("loss"),
        (F.lit(100.0) * F.try_divide(
            F.count_if(labeled & (F.col("predicted_class") == F.col("true_label"))),
            F.count_if(labeled))).alias("accuracy"))


def softmax_argmax(predictions: DataFrame, ordered_classes: list[str], shift: float = 3.0) -> DataFrame:
    """Probabilities, predicted class and confidence from class logits.

    Logits are the natural logs of the stored probabilities plus ``shift``,
    in class ordinal order; the softmax is computed stably (max subtracted)
    with array functions, and the first largest probability wins ties.
    """
    def logit(c: str):
        p = F.col(f"{PROB_PREFIX}{c}")
        return F.when(p > 0, F.log(p) + F.lit(shift)).otherwise(F.lit(float("-inf")))

    rows = predictions.dropDuplicates()
    z = F.array(*[logit(c) for c in ordered_classes])
    names = F.array(*[F.lit(c) for c in ordered_classes])
    e = F.transform("_z", lambda x: F.exp(x - F.array_max("_z")))
    out = rows.select("run_id", "image_rid", z.alias("_z"))
    out = out.withColumn("_e", e).withColumn(
        "probs", F.transform("_e", lambda x: x / F.aggregate("_e", F.lit(0.0), lambda a, y: a + y)))
    out = out.withColumn("confidence", F.array_max("probs"))
    out = out.withColumn("predicted", F.element_at(names, F.array_position("probs", F.col("confidence")).cast("int")))
    return out.select("run_id", "image_rid", "probs", "predicted", "confidence")


def confidence_filter(predictions: DataFrame, threshold: float = 0.0) -> DataFrame:
    return (predictions.select("run_id", "image_rid", "predicted_class", "confidence")
            .where(F.col("confidence") >= F.lit(threshold)).distinct())


def confidence_bucket(predictions: DataFrame, low: float = 0.5, high: float = 0.8) -> DataFrame:
    """low / med / high level of each (run, item)'s highest confidence."""
    if not low < high:
        raise ValueError("cut points must satisfy low < high")
    best = predictions.groupBy("run_id", "image_rid").agg(F.max("confidence").alias("c"))
    bucket = (F.when(F.col("c") < low, F.lit("low"))
              .when(F.col("c") < high, F.lit("med")).otherwise(F.lit("high")))
    return best.select("run_id", "image_rid", bucket.alias("bucket"))


def rank_runs(run_edges: DataFrame, micro: DataFrame) -> DataFrame:
    """Per sweep parent: children with a micro AUC, ranked highest first (1, 1, 3)."""
    edges = run_edges.select("parent_id", F.col("child_id").alias("run_id")).distinct()
    scored = edges.join(micro.where(F.col("auc_micro").isNotNull()), "run_id")
    w = Window.partitionBy("parent_id").orderBy(F.col("auc_micro").desc())
    return scored.select("parent_id", "run_id", "auc_micro", F.rank().over(w).cast("int").alias("rank"))


def sweep_order(run_edges: DataFrame, runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """(parent_id, run_id, previous_run_id): each scored child of a sweep with
    the scored child created just before it (ties by run id; runs without a
    creation time last).  The first scored child has no predecessor and is
    left out.  The window spans one sweep's children, a run-table-sized set.
    """
    children = run_edges.select("parent_id", F.col("child_id").alias("run_id")).distinct()
    created = runs.groupBy("run_id").agg(F.min("created_at").alias("created_at"))
    scored = predictions.select("run_id").distinct()
    w = Window.partitionBy("parent_id").orderBy(F.col("created_at").asc_nulls_last(), "run_id")
    ordered = children.join(created, "run_id").join(scored, "run_id", "left_semi")
    return (ordered.select("parent_id", "run_id", F.lag("run_id").over(w).alias("previous_run_id"))
            .where(F.col("previous_run_id").isNotNull()))


def item_predictions(predictions: DataFrame) -> DataFrame:
    """One prediction per (run_id, image_rid): the most confident row, then the
    largest class name, when a file holds several rows for one item.

    ``row_number() == 1`` lets Spark cut each group to one row before the
    shuffle as well as after it.
    """
    w = Window.partitionBy("run_id", "image_rid").orderBy(
        F.col("confidence").desc_nulls_last(), F.col("predicted_class").desc_nulls_last())
    return (predictions.select("run_id", "image_rid", "predicted_class", "confidence",
                               F.row_number().over(w).alias("_r"))
            .where(F.col("_r") == 1).drop("_r"))


def sweep_prediction_pairs(run_edges: DataFrame, runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Every item scored by a sweep run or by the run before it, side by side.

    Runs are compared with their predecessor only, so the work is linear in the
    number of runs, not quadratic.  Both sides are keyed by (sweep, run, item),
    so a run holding most predictions is still spread over its items.
    ``_now`` / ``_before`` mark which side scored the item.
    """
    order = sweep_order(run_edges, runs, predictions)
    best = item_predictions(predictions)
    now = best.join(order, "run_id").withColumn("_now", F.lit(True))
    before = (best.select(F.col("run_id").alias("previous_run_id"), "image_rid",
                          F.col("predicted_class").alias("previous_class"),
                          F.col("confidence").alias("previous_confidence"))
              .join(order, "previous_run_id").withColumn("_before", F.lit(True)))
    keys = ["parent_id", "run_id", "previous_run_id", "image_rid"]
    return now.join(before, keys, "full").select(
        *keys, "previous_class", "predicted_class", "previous_confidence", "confidence",
        F.coalesce("_now", F.lit(False)).alias("_now"), F.coalesce("_before", F.lit(False)).alias("_before"))


def prediction_changes(pairs: DataFrame) -> DataFrame:
    """Items scored by both runs of a pair whose predicted class differs."""
    both = F.col("_now") & F.col("_before")
    return (pairs.where(both & ~F.col("predicted_class").eqNullSafe(F.col("previous_class")))
            .select("parent_id", "run_id", "previous_run_id", F.col("image_rid").alias("item_id"),
                    "previous_class", "predicted_class", "previous_confidence", "confidence",
                    (F.col("confidence") - F.col("previous_confidence")).alias("confidence_change")))


def prediction_drift(pairs: DataFrame) -> DataFrame:
    """Per pair of consecutive sweep runs: items both scored, items whose class
    changed (and their share), items only one of them scored, and the mean
    and mean absolute change of confidence over the items both scored."""
    both = F.col("_now") & F.col("_before")
    changed = both & ~F.col("predicted_class").eqNullSafe(F.col("previous_class"))
    delta = F.when(both, F.col("confidence") - F.col("previous_confidence"))
    return (pairs.groupBy("parent_id", "run_id", "previous_run_id").agg(
        F.count_if(both).alias("n_both"),
        F.count_if(changed).alias("n_changed"),
        F.count_if(~F.col("_before")).alias("n_only_current"),
        F.count_if(~F.col("_now")).alias("n_only_previous"),
        F.avg(delta).alias("mean_confidence_change"),
        F.avg(F.abs(delta)).alias("mean_abs_confidence_change"))
        .withColumn("changed_share", F.try_divide(F.col("n_changed").cast("double"), F.col("n_both")))
        .select("parent_id", "run_id", "previous_run_id", "n_both", "n_changed", "changed_share",
                "n_only_current", "n_only_previous", "mean_confidence_change",
                "mean_abs_confidence_change"))


def evaluation_summary(predictions: DataFrame, truth: DataFrame, truth_run: int | None) -> DataFrame:
    """One row: the ground-truth run, its usable labels, the classes they name
    and the runs whose predictions are scored.

    The run ids are reduced to distinct values before the final aggregate, and
    both sides meet in one union-then-aggregate, so the row exists even when
    a side is empty.
    """
    labels = truth.select(F.col("true_label"), F.lit(None).cast("long").alias("run_id"),
                          F.lit(True).alias("_t"))
    runs = (predictions.select("run_id").where(F.col("run_id").isNotNull()).distinct()
            .select(F.lit(None).cast("string").alias("true_label"), "run_id", F.lit(False).alias("_t")))
    return labels.unionByName(runs).agg(
        F.lit(truth_run).cast("long").alias("ground_truth_run_id"),
        F.count_if("_t").alias("n_truth_labels"),
        F.count_distinct("true_label").alias("n_classes"),
        F.count("run_id").alias("n_runs"))


def run_settings(runs: DataFrame) -> DataFrame:
    """Distinct (run_id, parameter, value) from each run's ``key=value``
    overrides, split at the first '='; entries without a key are skipped."""
    o = F.col("_o")
    return (runs.select("run_id", F.explode("overrides").alias("_o"))
            .where(F.instr(o, "=") > 1)
            .select("run_id", F.substring_index(o, "=", 1).alias("parameter"),
                    F.expr("substr(_o, instr(_o, '=') + 1)").alias("value"))
            .distinct())


def parameter_effects(run_edges: DataFrame, runs: DataFrame, run_metrics: DataFrame) -> DataFrame:
    """Per sweep, parameter and value: the children run with that setting, how
    many were scored, their mean accuracy and micro AUC, and the best one.

    ``run_metrics`` holds ``run_id, accuracy, auc_micro`` (one row per run,
    already reduced from the predictions), so this join and aggregate touch
    one row per run and setting.  The best run has the highest micro AUC,
    ties to the smaller id; runs without one are not candidates.
    """
    children = run_edges.select("parent_id", F.col("child_id").alias("run_id")).distinct()
    rows = (children.join(run_settings(runs), "run_id")
            .join(run_metrics.select("run_id", "accuracy", "auc_micro"), "run_id", "left"))
    auc = F.col("auc_micro")
    best = F.when(auc.isNotNull(), F.struct((-auc).alias("a"), F.col("run_id").alias("b")))
    return rows.groupBy("parent_id", "parameter", "value").agg(
        F.count("*").alias("n_runs"),
        F.count(auc).alias("n_scored"),
        F.avg("accuracy").alias("mean_accuracy"),
        F.avg(auc).alias("mean_auc_micro"),
        F.max(auc).alias("best_auc_micro"),
        F.min_by("run_id", best).alias("best_run_id"))


def top_confusions(cm: DataFrame, k: int = 3) -> DataFrame:
    """Per run, the ``k`` most frequent mistakes: off-diagonal confusion cells
    with a count, largest first (ties by true, then predicted class), each
    with its share of the true class's items.

    Both windows span one run's cells, at most the vocabulary squared.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    row_total = F.sum("n").over(Window.partitionBy("run_id", "true_class"))
    cells = cm.withColumn("share", F.try_divide(F.col("n").cast("double"), row_total))
    mistakes = cells.where((F.col("true_class") != F.col("predicted_class")) & (F.col("n") > 0))
    w = Window.partitionBy("run_id").orderBy(F.col("n").desc(), "true_class", "predicted_class")
    return (mistakes.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("run_id", "rank", "true_class", "predicted_class", "n", "share"))
