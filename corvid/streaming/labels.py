"""Labeling image assets continuously as asset rows arrive.

The asset table is read as a file stream with its declared schema.  Each
micro-batch is labeled from file names (a stream-static join with the small
class vocabulary), reduced to asset ids that the feature store does not yet
hold for the run, and appended.  The feature store itself is the record of
what was labeled, so no per-key state grows inside Spark, and a micro-batch
replayed after a crash finds its rows already written and adds nothing.
Progress is kept in the query's checkpoint; restarting resumes from it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.operators.labels import with_filename_label
from corvid.sources.tables import SCHEMAS

# Columns of the feature store; the run id is a folder name.
STORED = "item_id long, label string, confidence float, run_id long"


def _store_ids(spark: SparkSession, store: str, run_id: int, low: int, high: int) -> DataFrame:
    """Ids the store already holds for the run, within ``[low, high]``.

    The range comes from the micro-batch itself; it reaches the Parquet scan,
    whose row-group statistics then skip stored ids outside it (new assets
    carry ids above the stored ones), so a batch does not read the whole run.
    """
    try:
        stored = spark.read.schema(STORED).parquet(store)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise  # reading a store that exists must not pass for an empty one
        return spark.createDataFrame([], "item_id bigint")
    return (stored.where((F.col("run_id") == run_id) & F.col("item_id").between(low, high))
            .select("item_id"))


def label_batch(batch: DataFrame, terms: DataFrame, run_id: int) -> DataFrame:
    """Label rows of one micro-batch: distinct Image assets with a class."""
    images = (batch.where(F.col("asset_table") == "Image").select("asset_id", "filename")
              .dropDuplicates(["asset_id"]))
    named = with_filename_label(images, terms).where(F.col("label").isNotNull())
    return named.select(F.col("asset_id").alias("item_id"), F.lit(run_id).cast("long").alias("run_id"),
                        "label", F.lit(None).cast("float").alias("confidence"))


def start_label_stream(spark: SparkSession, source: str, terms: DataFrame, run_id: int,
                       store: str, checkpoint: str, glob: str | None = None,
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the labeling stream over the asset files under ``source``.

    Returns the running ``StreamingQuery``; with ``available_now`` it stops by
    itself once every file present at start has been processed.
    """
    reader = spark.readStream.schema(SCHEMAS["assets"])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    assets = reader.parquet(source)
    vocabulary = terms.cache()

    def append(batch: DataFrame, batch_id: int) -> None:
        rows = label_batch(batch, vocabulary, run_id).persist()
        try:
            low, high = rows.agg(F.min("item_id"), F.max("item_id")).first()
            if low is None:
                return
            stored = _store_ids(batch.sparkSession, store, run_id, low, high)
            new = rows.join(stored, "item_id", "left_anti")
            new.write.mode("append").partitionBy("run_id").parquet(store)
        finally:
            rows.unpersist()

    writer = assets.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_labels(spark: SparkSession, store: str, run_id: int) -> DataFrame:
    return (spark.read.schema(STORED).parquet(store).where(F.col("run_id") == run_id)
            .select("item_id", "run_id", "label", "confidence"))
