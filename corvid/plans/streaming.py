"""Streaming jobs over the catalog folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corvid.plans.features import next_run_id
from corvid.session import job_dir
from corvid.sources.tables import Catalog, table_path
from corvid.streaming.labels import read_labels, start_label_stream
from corvid.streaming.progress import read_progress, start_progress_stream


def _files(cat: Catalog, table: str) -> tuple[str, str | None]:
    """The folder to watch for a table's files, and a name filter if it is one file."""
    single = any(f.rstrip("/").endswith(f"/{table}.parquet") for f in getattr(cat, table).inputFiles())
    return (cat.root, f"{table}.parquet") if single else (table_path(cat.root, table), None)


def label_assets_stream(spark: SparkSession, root: str, run_id: int | None = None,
                        store: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Label the asset table as a stream until every row present is consumed.

    Returns the labeling run's rows in the feature store.  Passing the same
    ``store`` and ``checkpoint`` again resumes where the last run stopped.  New
    assets must arrive as new files in the table's folder; a table that is one
    single file is read once.
    """
    cat = Catalog(spark, root)
    r = next_run_id(cat) if run_id is None else run_id
    base = job_dir(spark, "label_assets_stream")
    store = store or f"{base}/features"
    checkpoint = checkpoint or f"{base}/checkpoint"
    source, glob = _files(cat, "assets")
    query = start_label_stream(spark, source, cat.terms, r, store, checkpoint, glob=glob)
    query.awaitTermination()
    return read_labels(spark, store, r)


def monitor_training(spark: SparkSession, root: str, checkpoint: str | None = None) -> DataFrame:
    """Follow the training log until every record present is read; return each run's progress.

    Passing the same ``checkpoint`` again resumes where the last run stopped, and
    ``corvid.streaming.progress.read_progress`` reads it at any time in between.
    """
    source, glob = _files(Catalog(spark, root), "batch_log")
    checkpoint = checkpoint or job_dir(spark, "monitor_training")
    start_progress_stream(spark, source, checkpoint, glob=glob).awaitTermination()
    return read_progress(spark, checkpoint)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).

MONITOR_TRAINING_SQL = """
SELECT run_id, max(epoch) AS last_epoch, count(DISTINCT (epoch, phase, batch)) AS n_batches,
       min(CASE WHEN NOT isfinite(loss) THEN epoch END) AS failed_epoch, max(logged_at) AS last_logged
FROM batch_log GROUP BY run_id"""

REFERENCE_SQL = {"monitor_training": MONITOR_TRAINING_SQL}
