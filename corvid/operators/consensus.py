"""One answer from several runs: merged labels, votes, ensembles and paired comparisons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvid.functions.text import clean_label
from corvid.operators.labels import class_spellings


def labeling_rows(features: DataFrame, terms: DataFrame) -> DataFrame:
    """Feature rows without a confidence, with the class ``term`` that their label
    spells, or null."""
    rows = features.where(F.col("confidence").isNull()).withColumn("_key", clean_label("label"))
    return rows.join(class_spellings(terms), "_key", "left").drop("_key")


def consolidate_labels(rows: DataFrame) -> DataFrame:
    """(item_id, label, n_runs, n_classes) of :func:`labeling_rows`: the class of each
    item's newest classified row; of equally new ones the later run, then the first name."""
    newest = F.struct(-F.unix_micros("created_at"), -F.col("run_id"), "term")
    return rows.where(F.col("term").isNotNull()).groupBy("item_id").agg(
        F.min_by("term", newest).alias("label"), F.size(F.collect_set("run_id")).cast("long").alias("n_runs"),
        F.size(F.collect_set("term")).cast("long").alias("n_classes"))


def suspect_labels(labels: DataFrame, predictions: DataFrame) -> DataFrame:
    """Items whose ``label`` most runs contradict with one and the same class.

    A run votes once for each class it predicted for an item.  Votes are summed per
    item and class before the labels are looked up."""
    votes = predictions.groupBy("image_rid", "predicted_class").agg(F.collect_set("run_id").alias("runs"))
    first = F.min(F.struct((-F.size("runs")).alias("n"), F.col("predicted_class").alias("class")))
    per_item = votes.groupBy(F.col("image_rid").alias("item_id")).agg(
        first.alias("first"), F.size(F.array_distinct(F.flatten(F.collect_list("runs")))).cast("long").alias("n_runs"))
    n_votes = (-F.col("first.n")).cast("long")
    return (labels.join(per_item, "item_id").where((F.col("first.class") != F.col("label")) & (2 * n_votes > F.col("n_runs")))
            .select("item_id", "label", F.col("first.class").alias("suggested_label"), "n_runs", n_votes.alias("n_votes")))


def rescore_runs(runs: DataFrame, predictions: DataFrame, rows: DataFrame) -> DataFrame:
    """Each run's accuracy by the labels known when it was created and by those known now.

    ``rows`` are :func:`labeling_rows`.  An item's labels form one short history, newest
    first, with one entry per moment; each scored item looks its two labels up there, so
    runs and label rows are never paired.
    """
    first = F.min_by("term", F.struct(-F.col("run_id"), "term"))
    moments = rows.where(F.col("term").isNotNull()).groupBy("item_id", "created_at").agg(first.alias("term"))
    entry = F.struct((-F.unix_micros("created_at")).alias("age"), "term")
    history = moments.groupBy("item_id").agg(F.sort_array(F.collect_list(entry)).alias("history"))
    scored = predictions.groupBy("run_id", F.col("image_rid").alias("item_id")).agg(F.collect_set("predicted_class").alias("classes"))
    scored = scored.join(runs.select("run_id", (-F.unix_micros("created_at")).alias("age")), "run_id")
    known = F.filter("history", lambda x: x["age"] >= F.col("age"))
    both = scored.join(history, "item_id", "left").select(
        "run_id", "classes", F.get(known, F.lit(0))["term"].alias("before"), F.get("history", F.lit(0))["term"].alias("now"))

    def percent(label: str) -> Column:
        return F.try_divide(F.lit(100.0) * F.count_if(F.array_contains("classes", F.col(label))), F.count(label))

    return both.groupBy("run_id").agg(
        F.count("before").alias("n_then"), percent("before").alias("accuracy_then"), F.count("now").alias("n_now"),
        percent("now").alias("accuracy_now"),
        F.count_if(F.col("now").isNotNull() & ~F.col("now").eqNullSafe(F.col("before"))).alias("n_changed"))


def compare_to_baseline(run_edges: DataFrame, predictions: DataFrame, truth: DataFrame) -> DataFrame:
    """Each sweep's runs against its first run, item by item.

    Every run meets only the baseline, so the work grows with the rows, not with pairs
    of runs.  ``z`` is the difference of the two one-sided counts in standard deviations.
    """
    matched = predictions.select("run_id", F.col("image_rid").alias("item_id"), "predicted_class").join(truth, "item_id")
    right = matched.groupBy("run_id", "item_id").agg(F.bool_or(F.col("predicted_class") == F.col("true_label")).alias("right"))
    links = run_edges.select("parent_id", F.col("child_id").alias("run_id")).distinct()
    links = links.join(right.select("run_id").distinct(), "run_id", "left_semi")
    links = links.join(links.groupBy("parent_id").agg(F.min("run_id").alias("baseline_id")), "parent_id")
    base = (links.select("parent_id", "baseline_id").distinct().join(right.withColumnRenamed("run_id", "baseline_id"), "baseline_id")
            .select("parent_id", "item_id", F.col("right").alias("base")))
    both = links.where("run_id != baseline_id").join(right, "run_id").join(base, ["parent_id", "item_id"], "left")
    counts = both.groupBy("parent_id", "run_id", "baseline_id").agg(
        F.count("base").alias("n_items"), F.count_if(F.col("right") & ~F.col("base")).alias("run_only"),
        F.count_if(~F.col("right") & F.col("base")).alias("baseline_only"))
    gain = F.col("run_only") - F.col("baseline_only")
    return counts.select("*", F.try_divide(F.lit(100.0) * gain, F.col("n_items")).alias("gain"),
                         F.try_divide(gain.cast("double"), F.sqrt(F.col("run_only") + F.col("baseline_only"))).alias("z"))


def ensemble(run_edges: DataFrame, predictions: DataFrame, class_names: list[str], tolerance: float = 1e-9) -> DataFrame:
    """(parent_id, image_rid, predicted, confidence, probs, n_runs): per sweep and item
    the mean of its runs' probabilities, each run weighing the same.

    Of classes within ``tolerance`` of the largest mean the first one wins.  Rows
    with a probability that is no number are left out."""
    columns = [f"prob_{c}" for c in class_names]
    rows = predictions.select("run_id", "image_rid", *columns).dropDuplicates()
    for c in columns:
        rows = rows.where(~F.isnan(c))
    per_run = rows.groupBy("run_id", "image_rid").agg(*[F.avg(c).alias(c) for c in columns])
    links = run_edges.select("parent_id", F.col("child_id").alias("run_id")).distinct()
    merged = per_run.join(links, "run_id").groupBy("parent_id", "image_rid").agg(
        F.array(*[F.avg(c) for c in columns]).alias("probs"), F.count("*").alias("n_runs"))
    best = F.array_max("probs")
    first = F.array_position(F.transform("probs", lambda p: p >= best - tolerance), True)
    names = F.array(*map(F.lit, class_names))
    return merged.select("parent_id", "image_rid", F.element_at(names, first.cast("int")).alias("predicted"),
                         best.alias("confidence"), "probs", "n_runs")
