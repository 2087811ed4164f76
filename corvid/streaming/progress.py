"""Training progress kept up to date while the log still grows.

The log is read as a stream of appended records.  Its state has one entry per
run, epoch, phase and batch, so a repeated record changes nothing, a late one
counts like any other, and a run with very many records is spread over all
tasks.  The state lives in the stream's checkpoint: it can be read at any time,
while the stream runs or after it stopped, and a restart resumes from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corvid.sources.tables import SCHEMAS


def start_progress_stream(spark: SparkSession, source: str, checkpoint: str, glob: str | None = None,
                          max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Follow the log files under ``source``; progress is in ``checkpoint``.

    With ``available_now`` the stream stops by itself once every file present at its
    start has been read, else it goes on waiting for new files.
    """
    reader = spark.readStream.schema(SCHEMAS["batch_log"])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    loss = F.col("loss")
    finite = ~(F.isnan(loss) | F.abs(loss).eqNullSafe(F.lit(float("inf"))))
    batches = reader.parquet(source).groupBy("run_id", "epoch", "phase", "batch").agg(
        F.min(F.coalesce(finite, F.lit(True))).alias("finite"), F.max("logged_at").alias("last_logged"))
    writer = batches.writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_progress(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Per run: ``run_id, last_epoch, n_batches, failed_epoch, last_logged``, as of
    the stream's last finished step.

    ``failed_epoch`` is the first epoch with a loss that is no finite number.
    """
    state = spark.read.format("statestore").load(checkpoint).select("key.*", "value.*")
    finite, logged = state.columns[-2:]
    return state.groupBy("run_id").agg(
        F.max("epoch").alias("last_epoch"), F.count("*").alias("n_batches"),
        F.min(F.when(~F.col(finite), F.col("epoch"))).alias("failed_epoch"), F.max(logged).alias("last_logged"))
