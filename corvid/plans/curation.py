"""Curation jobs: samples, splits and the dataset hierarchy built from image assets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corvid.operators import labels as lb
from corvid.operators import sampling as sp
from corvid.session import checkpoint_root, job_dir
from corvid.sources.tables import Catalog
from corvid.plans.labels import FILENAME_LABEL_CTES


def labeled_items(cat: Catalog) -> DataFrame:
    """Distinct Image assets with a file-name class: (item_id, split, label)."""
    return (lb.label_from_filename(cat.assets, cat.terms).where(F.col("label").isNotNull())
            .select(F.col("asset_id").alias("item_id"), "split", "label"))


def training_items(cat: Catalog) -> DataFrame:
    """Labeled assets on the train side (by file-name prefix)."""
    return (lb.partition_by_prefix(cat.assets, cat.terms)
            .where((F.col("side") == "train") & F.col("label").isNotNull())
            .select(F.col("asset_id").alias("item_id"), "label"))


def balanced_sample(spark: SparkSession, root: str, n: int | None = 100, seed: int = 42) -> DataFrame:
    """Exact-size class-balanced sample of labeled image assets."""
    items = labeled_items(Catalog(spark, root)).select("item_id", "label")
    return sp.balanced_sample(items, n, seed).select("item_id", "label", "position")


def budgeted_sample(spark: SparkSession, root: str, budget: int | None = 100) -> DataFrame:
    """Half the budget to train (seed 42), the rest to test (seed 43), each balanced."""
    items = labeled_items(Catalog(spark, root))
    n_train = None if budget is None else budget // 2
    n_test = None if budget is None else budget - budget // 2
    sides = []
    for side, n, seed in (("train", n_train, 42), ("test", n_test, 43)):
        s = sp.balanced_sample(items.where(F.col("split") == side).select("item_id", "label"), n, seed)
        sides.append(s.select("item_id", F.lit(side).alias("side"), "label"))
    return sides[0].unionByName(sides[1])


SMALL_SIZE = 500
SIDE_SEEDS = {"train": 42, "test": 43}


def small_subset_frame(cat: Catalog, size: int = SMALL_SIZE, sides: DataFrame | None = None) -> DataFrame:
    if sides is None:
        sides = lb.partition_by_prefix(cat.assets, cat.terms)
    counts = sp.class_sizes(sides, "side")
    parts = []
    for side, seed in SIDE_SEEDS.items():
        rows = sides.where(F.col("side") == side)
        if counts.get(side, 0) < size:
            parts.append(rows.select("asset_id", "side", "label"))
        else:
            s = sp.balanced_sample(rows.select(F.col("asset_id").alias("item_id"), "label"), size, seed)
            parts.append(s.select(F.col("item_id").alias("asset_id"), F.lit(side).alias("side"), "label"))
    return parts[0].unionByName(parts[1])


def small_subset(spark: SparkSession, root: str) -> DataFrame:
    """A balanced 500-asset subset of each side, or the whole side when smaller."""
    return small_subset_frame(Catalog(spark, root))


def stratified_split(spark: SparkSession, root: str, test_fraction: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Seeded stratified 80/20 holdout of the labeled training side."""
    items = training_items(Catalog(spark, root))
    return sp.stratified_split(items, test_fraction, seed).select("item_id", "label", "role")


def stratified_split_counts(spark: SparkSession, root: str, train_size: int = 400,
                            test_size: int = 100, seed: int = 42) -> DataFrame:
    """Seeded stratified split with absolute sizes."""
    items = training_items(Catalog(spark, root))
    return sp.stratified_split_counts(items, train_size, test_size, seed).select("item_id", "label", "role")


def three_way_split(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Seeded stratified 60/20/20 train / validation / test split."""
    items = training_items(Catalog(spark, root))
    return sp.three_way_split(items, 0.2, 0.2, seed).select("item_id", "label", "role")


def seeded_shuffle(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """A repeatable class-mixed order of labeled image assets."""
    items = labeled_items(Catalog(spark, root)).select("item_id", "label")
    return sp.seeded_shuffle(items, seed).select("item_id", "label", "position")


def minibatches(spark: SparkSession, root: str, batch_size: int = 64, seed: int = 42) -> DataFrame:
    """Training batches in seeded order, test batches in id order."""
    cat = Catalog(spark, root)
    items = (lb.partition_by_prefix(cat.assets, cat.terms).where(F.col("label").isNotNull())
             .select(F.col("asset_id").alias("item_id"), F.col("side").alias("role")))
    return sp.minibatches(items, batch_size, seed)


LEAF_TYPES = {"training": ["Training", "Labeled"], "testing": ["Testing", "Labeled"]}
HIERARCHY_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()), T.StructField("types", T.ArrayType(T.StringType())),
    T.StructField("element_table", T.StringType()), T.StructField("element_id", T.LongType()),
    T.StructField("child", T.StringType())])


def hierarchy_frame(cat: Catalog) -> DataFrame:
    """Memberships and links of the curated datasets (not yet written)."""
    # Every dataset below is cut from the same labeled sides: write them once
    # to the checkpoint folder and read them from there.
    checkpoint_root(cat.spark)
    sides = lb.partition_by_prefix(cat.assets, cat.terms).select("asset_id", "side", "label").checkpoint()
    train_items = (sides.where((F.col("side") == "train") & F.col("label").isNotNull())
                   .select(F.col("asset_id").alias("item_id"), "label"))
    small = small_subset_frame(cat, sides=sides)

    def items(name: str, df: DataFrame, id_col: str, types: list[str]) -> DataFrame:
        return df.select(F.lit(name).alias("dataset"),
                         F.array(*[F.lit(t) for t in types]).alias("types"),
                         F.lit("Image").alias("element_table"),
                         F.col(id_col).cast("long").alias("element_id"),
                         F.lit(None).cast("string").alias("child"))

    leaves = [
        items("complete", sides, "asset_id", ["Complete", "Labeled"]),
        items("training", sides.where(F.col("side") == "train"), "asset_id", LEAF_TYPES["training"]),
        items("testing", sides.where(F.col("side") == "test"), "asset_id", LEAF_TYPES["testing"]),
        items("small_training", small.where(F.col("side") == "train"), "asset_id", LEAF_TYPES["training"]),
        items("small_testing", small.where(F.col("side") == "test"), "asset_id", LEAF_TYPES["testing"]),
    ]
    parents = {"split": ("training", "testing"), "small_split": ("small_training", "small_testing")}
    n_train = train_items.count()
    if n_train > 0:
        labeled = sp.stratified_split(train_items, 0.2, 42)
        if n_train >= 500:
            small_labeled = sp.stratified_split_counts(train_items, 400, 100, 42)
        else:
            small_labeled = sp.stratified_split(train_items, 0.2, 123)
        for prefix, df in (("labeled", labeled), ("small_labeled", small_labeled)):
            for role, leaf in (("train", "training"), ("test", "testing")):
                leaves.append(items(f"{prefix}_{leaf}", df.where(F.col("role") == role),
                                    "item_id", LEAF_TYPES[leaf]))
            parents[f"{prefix}_split"] = (f"{prefix}_training", f"{prefix}_testing")
    spark = cat.spark
    links = spark.createDataFrame(
        [(p, ["Split"], "Dataset", None, c) for p, kids in parents.items() for c in kids],
        HIERARCHY_SCHEMA)
    out = links
    for leaf in leaves:
        out = out.unionByName(leaf)
    return out


def hierarchy_tables(memberships: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Tables ``datasets`` and ``members`` of :func:`hierarchy_frame`, all at version 1.
    Datasets without members have a row too."""
    ds_id = F.xxhash64(F.col("dataset"))
    leaf = F.when(F.col("child").endswith("training"), F.array(*map(F.lit, LEAF_TYPES["training"]))).otherwise(
        F.array(*map(F.lit, LEAF_TYPES["testing"])))
    complete = memberships.sparkSession.createDataFrame([("complete", ["Complete", "Labeled"])], "dataset string, types array<string>")
    named = memberships.select("dataset", "types").unionByName(complete).unionByName(
        memberships.where("child is not null").select(F.col("child").alias("dataset"), leaf.alias("types")))
    datasets = named.groupBy("dataset").agg(F.first("types").alias("types")).select(
        ds_id.alias("dataset_id"), F.col("dataset").alias("name"), "types",
        F.lit("1.0.0").alias("version"), F.lit(1).cast("long").alias("version_seq"))
    members = memberships.select(
        ds_id.alias("dataset_id"), "element_table",
        F.coalesce(F.col("element_id"), F.xxhash64(F.col("child"))).alias("element_id"),
        F.lit(1).cast("long").alias("added_in"), F.lit(None).cast("long").alias("removed_in"))
    return datasets, members


def build_hierarchy(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whole curation job: 13 datasets, 8 parent-child links and all memberships.

    Writes ``datasets`` (name, types, version 1) and ``members`` (version 1)
    under ``out`` with overwrite, so a rerun replaces the previous result.
    Returns the memberships as written.
    """
    cat = Catalog(spark, root)
    frame = hierarchy_frame(cat)
    target = out or job_dir(spark, "build_hierarchy")
    frame.write.mode("overwrite").parquet(f"{target}/memberships")
    written = spark.read.schema(HIERARCHY_SCHEMA).parquet(f"{target}/memberships")
    datasets, members = hierarchy_tables(written)
    datasets.write.mode("overwrite").parquet(f"{target}/datasets")
    members.write.mode("overwrite").parquet(f"{target}/members")
    return written


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).

SEEDED_SHUFFLE_SQL = FILENAME_LABEL_CTES + """
SELECT asset_id AS item_id, label,
       row_number() OVER (ORDER BY md5('42:' || CAST(asset_id AS VARCHAR)), asset_id) AS position
FROM named WHERE label IS NOT NULL"""

MINIBATCHES_SQL = FILENAME_LABEL_CTES + """,
items AS (
  SELECT asset_id AS item_id, CASE WHEN starts_with(filename, 'train_') THEN 'train' ELSE 'test' END AS role
  FROM named WHERE label IS NOT NULL AND (starts_with(filename, 'train_') OR starts_with(filename, 'test_'))),
ordered AS (
  SELECT item_id, role,
         CASE WHEN role = 'train'
              THEN row_number() OVER (PARTITION BY role ORDER BY md5('42:' || CAST(item_id AS VARCHAR)), item_id)
              ELSE row_number() OVER (PARTITION BY role ORDER BY item_id) END AS pos
  FROM items)
SELECT role, CAST((pos - 1) // 64 AS INTEGER) AS batch, list(item_id ORDER BY pos) AS item_ids,
       CAST(count(*) AS INTEGER) AS size
FROM ordered GROUP BY role, (pos - 1) // 64"""

REFERENCE_SQL = {
    "seeded_shuffle": SEEDED_SHUFFLE_SQL,
    "minibatches": MINIBATCHES_SQL,
}
