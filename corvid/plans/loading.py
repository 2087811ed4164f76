"""From raw image batches to a new catalog that every other job can read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.functions.running import seeded_rank
from corvid.functions.text import batch_split
from corvid.operators import images as im
from corvid.operators import labels as lb
from corvid.plans.curation import hierarchy_frame, hierarchy_tables
from corvid.plans.runs import recorded_run
from corvid.session import job_dir
from corvid.sources.tables import SCHEMAS, Catalog, table_path

# The two runs of a load, with the workflow of each.
INGEST_RUN, LABELING_RUN = 1, 2
WORKFLOWS = [(INGEST_RUN, "image_ingest", ["Ingest"]), (LABELING_RUN, "filename_labeler", ["Labeling"])]


def split_batches(images: DataFrame, terms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows that can be registered, with their canonical ``name`` and ``label``, and
    all others with the ``reason``."""
    classes = lb.image_classes(terms).select(F.col("name").alias("label"), "ordinal")
    rows = images.join(classes, F.col("label_index") == F.col("ordinal"), "left").drop("ordinal")
    reason = F.coalesce(im.quarantine_reason(), F.when(F.col("label").isNull(), F.lit("no_class")))
    rows = rows.withColumn("reason", reason)
    stem = lb.drop_extension("filename")
    good = rows.where("reason is null").withColumn(
        "name", F.concat(F.concat_ws("_", batch_split("batch"), "label", stem), F.lit(".png")))
    return good.drop("reason"), rows.where("reason is not null").drop("label")


def load_catalog(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whole loading job: a new catalog of registered, labeled images and its datasets.

    Reads ``images`` and ``terms`` below ``root`` and writes a catalog folder ``out``:
    ``assets`` and ``run_assets`` by an ingest run, ``features`` with one label per image by a
    labeling run, the datasets of the curation job with their ``members``, and
    ``quarantine`` with every rejected row and its reason.  Each canonical name becomes one
    image, however many rows have it.  Ids follow from the names and every table is
    replaced as a whole: loading again, also after a stop halfway, gives the same catalog.
    Returns per dataset its own images, child datasets and the classes of its images.
    """
    source, target = Catalog(spark, root), out or job_dir(spark, "load_catalog")

    def write(name: str, rows: DataFrame, *by: str) -> None:
        columns = [F.col(f.name).cast(f.dataType) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                   for f in SCHEMAS[name]]
        rows.select(*columns).write.mode("overwrite").partitionBy(*by).parquet(table_path(target, name))

    write("terms", source.terms)
    write("workflows", spark.createDataFrame(WORKFLOWS, "workflow_id long, name string, types array<string>"))
    new, runs = Catalog(spark, target), table_path(target, "runs")
    with recorded_run(spark, runs, INGEST_RUN, INGEST_RUN, "load_catalog"):
        good, bad = split_batches(source.images, source.terms)
        bad.write.mode("overwrite").parquet(table_path(target, "quarantine"))
        files = im.interleave(good.select("name", "data")).select(
            F.col("name").alias("filename"), F.struct(F.md5("pixels").alias("md5"), F.octet_length("pixels").cast("long").alias("length")).alias("file"))
        files = seeded_rank(files.groupBy("filename").agg(F.min("file").alias("file")), [], "filename", 0, "asset_id")
        write("assets", files.select("asset_id", F.lit("Image").alias("asset_table"), "filename", "file.*",
                                     F.current_timestamp().alias("created_at")))
        write("run_assets", new.assets.select(F.lit(INGEST_RUN).alias("run_id"), "asset_id", F.lit("Image").alias("kind"),
                                              F.lit("Output").alias("role")))
    with recorded_run(spark, runs, LABELING_RUN, LABELING_RUN, "load_catalog"):
        labels = new.assets.select(F.col("asset_id").alias("item_id"), F.lit(LABELING_RUN).alias("run_id"),
                                   F.get(F.split("filename", "_"), 1).alias("label"), F.current_timestamp().alias("created_at"))
        write("features", labels, "run_id")
    datasets, members = hierarchy_tables(hierarchy_frame(new))
    write("datasets", datasets.withColumn("created_at", F.current_timestamp()))
    write("members", members)

    labels = new.features.select(F.col("item_id").alias("element_id"), F.lit("Image").alias("element_table"), "label")
    counts = new.members.join(labels, ["element_table", "element_id"], "left").groupBy("dataset_id").agg(
        F.count_if(F.col("element_table") == "Image").alias("n_images"),
        F.count_if(F.col("element_table") == "Dataset").alias("n_children"), F.count_distinct("label").alias("n_classes"))
    return (new.datasets.join(counts, "dataset_id", "left").fillna(0, ["n_images", "n_children", "n_classes"])
            .select(F.col("name").alias("dataset"), "n_images", "n_children", "n_classes"))
