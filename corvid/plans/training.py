"""Training-log jobs over ``batch_log``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corvid.operators import training as tr
from corvid.sources.tables import Catalog


def epoch_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per run and epoch: mean batch loss and accuracy for train and test."""
    return tr.epoch_metrics(Catalog(spark, root).batch_log)


def training_diagnostics(spark: SparkSession, root: str, spike_factor: float = 1.5) -> DataFrame:
    """Per run: final accuracies, gap, best epoch and loss spikes."""
    return tr.training_diagnostics(tr.epoch_metrics(Catalog(spark, root).batch_log), spike_factor)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).

EPOCH_METRICS_SQL = """
WITH b AS (SELECT DISTINCT * FROM batch_log)
SELECT run_id, epoch,
  CASE WHEN count(*) FILTER (WHERE phase = 'train' AND isnan(loss)) = 0
        AND count(loss) FILTER (WHERE phase = 'train') > 0
       THEN avg(loss) FILTER (WHERE phase = 'train') END AS train_loss,
  CASE WHEN sum(n_labeled) FILTER (WHERE phase = 'train') > 0
       THEN 100.0 * sum(n_correct) FILTER (WHERE phase = 'train')
            / sum(n_labeled) FILTER (WHERE phase = 'train') END AS train_acc,
  CASE WHEN count(*) FILTER (WHERE phase = 'test' AND isnan(loss)) = 0
        AND count(loss) FILTER (WHERE phase = 'test') > 0
       THEN avg(loss) FILTER (WHERE phase = 'test') END AS test_loss,
  CASE WHEN sum(n_labeled) FILTER (WHERE phase = 'test') > 0
       THEN 100.0 * sum(n_correct) FILTER (WHERE phase = 'test')
            / sum(n_labeled) FILTER (WHERE phase = 'test') END AS test_acc
FROM b GROUP BY run_id, epoch"""

TRAINING_DIAGNOSTICS_SQL = "WITH em AS (" + EPOCH_METRICS_SQL + """),
l AS (SELECT *, lag(train_loss) OVER (PARTITION BY run_id ORDER BY epoch) AS prev FROM em)
SELECT run_id, max(epoch) AS last_epoch,
       arg_max_null(train_acc, epoch) AS final_train_acc, arg_max_null(test_acc, epoch) AS final_test_acc,
       arg_max_null(train_acc, epoch) - arg_max_null(test_acc, epoch) AS gap,
       first(epoch ORDER BY test_acc DESC, epoch) FILTER (WHERE test_acc IS NOT NULL) AS best_epoch,
       CAST(count(*) FILTER (WHERE train_loss > 1.5 * prev) AS INTEGER) AS n_spikes
FROM l GROUP BY run_id"""

REFERENCE_SQL = {
    "epoch_metrics": EPOCH_METRICS_SQL,
    "training_diagnostics": TRAINING_DIAGNOSTICS_SQL,
}
