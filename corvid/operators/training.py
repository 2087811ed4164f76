"""Training logs: per-epoch metrics and per-run diagnostics from batch records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PHASES = ("train", "test")


def epoch_metrics(batch_log: DataFrame) -> DataFrame:
    """Per (run, epoch) and phase: mean batch loss and row-weighted accuracy.

    A loss mean is null if any batch loss is NaN or there are no batches; an
    accuracy is null when no labeled rows were seen.
    """
    rows = batch_log.distinct()
    aggs = []
    for p in PHASES:
        in_p = F.col("phase") == p
        loss = F.when(in_p, F.col("loss"))
        n_lab = F.sum(F.when(in_p, F.col("n_labeled")))
        aggs += [
            F.when((F.count_if(in_p & F.isnan("loss")) == 0) & (F.count(loss) > 0),
                   F.avg(loss)).alias(f"{p}_loss"),
            F.when(n_lab > 0, F.lit(100.0) * F.sum(F.when(in_p, F.col("n_correct"))) / n_lab)
            .alias(f"{p}_acc"),
        ]
    return rows.groupBy("run_id", "epoch").agg(*aggs)


def training_diagnostics(metrics: DataFrame, spike_factor: float = 1.5) -> DataFrame:
    """Per run: final accuracies, train-test gap, best test epoch and loss spikes.

    A spike is an epoch whose train loss exceeds the previous epoch's by more
    than ``spike_factor``; epochs with a null loss on either side do not count.
    """
    w = Window.partitionBy("run_id").orderBy("epoch")
    m = metrics.withColumn("_prev", F.lag("train_loss").over(w))
    spike = F.col("train_loss") > F.lit(spike_factor) * F.col("_prev")
    best_key = F.when(F.col("test_acc").isNotNull(), F.struct((-F.col("test_acc")).alias("a"), F.col("epoch")))
    agg = m.groupBy("run_id").agg(
        F.max("epoch").alias("last_epoch"),
        F.max_by(F.struct("train_acc", "test_acc"), "epoch").alias("_final"),
        F.min_by("epoch", best_key).alias("best_epoch"),
        F.count_if(spike).cast("int").alias("n_spikes"))
    return agg.select(
        "run_id", "last_epoch", F.col("_final.train_acc").alias("final_train_acc"),
        F.col("_final.test_acc").alias("final_test_acc"),
        (F.col("_final.train_acc") - F.col("_final.test_acc")).alias("gap"),
        "best_epoch", "n_spikes")
