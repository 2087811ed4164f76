"""Labels from file names, vocabulary upkeep and label checks.

Image assets carry their class in the file name: ``<split>_<class>_<stem>.png``.
These operators derive that label, keep the class vocabulary (``terms``) up to
date, map raw label strings to canonical classes and find labels that
disagree with each other or with the file name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corvid.functions.text import (basename, batch_split, clean_label, drop_extension,
                                   non_empty, strip_ws)

IMAGE_CLASS = "image_class"


def image_classes(terms: DataFrame) -> DataFrame:
    """(name, ordinal) of the image-class vocabulary: bounded by the vocabulary."""
    return terms.where(F.col("vocabulary") == IMAGE_CLASS).select("name", "ordinal")


def image_assets(assets: DataFrame) -> DataFrame:
    """One row per Image asset id (rows sharing an id are copies)."""
    return (assets.where(F.col("asset_table") == "Image")
            .select("asset_id", "filename").dropDuplicates(["asset_id"]))


def with_filename_label(df: DataFrame, terms: DataFrame, filename: str = "filename") -> DataFrame:
    """Add ``split`` and ``label`` decoded from ``filename``.

    The base name is split on '_'; it needs three or more parts, a first part
    exactly 'train' or 'test' and a second part exactly equal to a class
    name.  Otherwise both are null.  Case and white space are kept as given.
    """
    parts = F.split(basename(filename), "_")
    candidate = F.when((F.size(parts) >= 3) & F.get(parts, 0).isin("train", "test"),
                       F.get(parts, 1))
    classes = image_classes(terms).select(F.col("name").alias("_cls"))
    out = (df.withColumn("_cand", candidate).withColumn("_split", F.get(parts, 0))
           .join(classes, F.col("_cand") == F.col("_cls"), "left"))
    return (out.withColumn("split", F.when(F.col("_cls").isNotNull(), F.col("_split")))
            .withColumn("label", F.col("_cls"))
            .drop("_cand", "_cls", "_split"))


def label_from_filename(assets: DataFrame, terms: DataFrame) -> DataFrame:
    """(asset_id, filename, split, label) for every distinct Image asset."""
    return with_filename_label(image_assets(assets), terms).select(
        "asset_id", "filename", "split", "label")


def partition_by_prefix(assets: DataFrame, terms: DataFrame) -> DataFrame:
    """Image assets whose name starts with exactly 'train_' or 'test_', with their side.

    ``startswith`` is a literal test; SQL ``LIKE 'train_%'`` would treat '_'
    as a wildcard and admit 'trainX...'.
    """
    labeled = label_from_filename(assets, terms)
    side = (F.when(F.col("filename").startswith("train_"), F.lit("train"))
            .when(F.col("filename").startswith("test_"), F.lit("test")))
    return (labeled.withColumn("side", side).where(F.col("side").isNotNull())
            .select("asset_id", "side", "label"))


def class_distribution(assets: DataFrame, terms: DataFrame) -> DataFrame:
    """Number of labeled Image assets per (split, label)."""
    return (label_from_filename(assets, terms).where(F.col("label").isNotNull())
            .groupBy("split", "label").agg(F.count("*").alias("n")))


def ingest_stats(assets: DataFrame, terms: DataFrame) -> DataFrame:
    """One row: total, train, test, labeled and skipped Image assets."""
    lab = label_from_filename(assets, terms)
    has = F.col("label").isNotNull()
    return lab.agg(
        F.count("*").alias("total"),
        F.count_if(has & (F.col("split") == "train")).alias("train"),
        F.count_if(has & (F.col("split") == "test")).alias("test"),
    ).select("total", "train", "test",
             (F.col("train") + F.col("test")).alias("labeled"),
             (F.col("total") - F.col("train") - F.col("test")).alias("skipped"))


def canonical_filename(images: DataFrame, terms: DataFrame) -> DataFrame:
    """Canonical '<split>_<class>_<stem>.png' for every labeled raw image.

    Rows with a null or out-of-range class index, or a batch that is neither
    a training nor the test batch, are dropped.
    """
    classes = image_classes(terms).select(
        F.col("name").alias("label"), F.col("ordinal").alias("_ord"))
    rows = (images.select("filename", "batch", "label_index").distinct()
            .withColumn("split", batch_split("batch"))
            .where(F.col("split").isNotNull() & F.col("label_index").between(0, 9)))
    out = rows.join(classes, F.col("label_index") == F.col("_ord"))
    return out.select(
        "filename", "split", "label",
        F.concat_ws("_", "split", "label", drop_extension("filename")).alias("_c"),
    ).select("filename", "split", "label", F.concat(F.col("_c"), F.lit(".png")).alias("canonical"))


def missing_files(images: DataFrame, assets: DataFrame, terms: DataFrame) -> DataFrame:
    """Expected canonical names with no asset row of that exact file name."""
    expected = canonical_filename(images, terms).select(F.col("canonical").alias("filename")).distinct()
    return expected.join(assets.select("filename"), "filename", "left_anti")


def attach_labels(images: DataFrame, assets: DataFrame, terms: DataFrame) -> DataFrame:
    """Match raw images to Image assets on (split, stem), attaching the class name."""
    classes = image_classes(terms).select(
        F.col("name").alias("label"), F.col("ordinal").alias("_ord"))
    img = (images.select("filename", "batch", "label_index").distinct()
           .where(F.col("label_index").between(0, 9))
           .withColumn("split", batch_split("batch")).where(F.col("split").isNotNull())
           .join(classes, F.col("label_index") == F.col("_ord"))
           .select(F.col("filename").alias("source_filename"), "split",
                   drop_extension("filename").alias("stem"), "label"))
    ast = (image_assets(assets)
           .select("asset_id",
                   F.substring_index("filename", "_", 1).alias("split"),
                   drop_extension(F.substring_index("filename", "_", -1)).alias("stem")))
    return (img.join(ast, ["split", "stem"])
            .select("asset_id", "source_filename", "split", "label"))


def ensure_terms(terms: DataFrame, features: DataFrame) -> DataFrame:
    """All terms unchanged plus new image classes for unseen trimmed labels.

    New ordinals continue after the largest image-class ordinal, in name
    order.  Candidates already present (exact, case-sensitive) add nothing,
    so applying the result again adds nothing more.
    """
    existing = image_classes(terms)
    candidates = (features.select(strip_ws("label").alias("name"))
                  .where(non_empty("name")).distinct()
                  .join(existing.select("name"), "name", "left_anti"))
    # The largest ordinal is one scalar; new names are ranked among themselves
    # (their number is bounded by the distinct raw label spellings).
    top = existing.agg(F.max("ordinal")).first()[0]
    start = -1 if top is None else int(top)
    numbered = candidates.withColumn(
        "ordinal", (F.lit(start) + F.row_number().over(Window.orderBy("name"))).cast("int"))
    added = numbered.select(
        F.lit(IMAGE_CLASS).alias("vocabulary"), "name",
        F.lit(None).cast("string").alias("description"),
        F.array().cast("array<string>").alias("synonyms"), "ordinal")
    return terms.select("vocabulary", "name", "description", "synonyms", "ordinal").unionByName(added)


def class_spellings(terms: DataFrame) -> DataFrame:
    """(_key, term): every cleaned name and synonym with its class; of several
    classes the lowest ordinal wins."""
    classes = terms.where(F.col("vocabulary") == IMAGE_CLASS)
    return (classes.select("name", "ordinal", F.explode(F.array_prepend("synonyms", F.col("name"))).alias("_sp"))
            .groupBy(clean_label("_sp").alias("_key")).agg(F.min_by("name", "ordinal").alias("term")))


def resolve_terms(features: DataFrame, terms: DataFrame) -> DataFrame:
    """Each distinct raw label mapped to a class through names and synonyms.

    Matching ignores case and surrounding white space; of several matching
    classes the lowest ordinal wins; no match gives null.
    """
    raw = features.select(F.col("label").alias("raw_label")).where(F.col("raw_label").isNotNull()).distinct()
    return (raw.withColumn("_key", clean_label("raw_label"))
            .join(class_spellings(terms), "_key", "left").select("raw_label", "term"))


def encode_labels(predictions: DataFrame, terms: DataFrame) -> DataFrame:
    """Class index (term ordinal) of each distinct predicted class.

    A name outside the vocabulary fails the job with an error naming it.
    """
    classes = image_classes(terms)
    names = predictions.select("predicted_class").distinct()
    joined = names.join(classes, F.col("predicted_class") == F.col("name"), "left")
    checked = F.when(F.col("ordinal").isNull(),
                     F.raise_error(F.concat(F.lit("unknown class name: "),
                                            F.coalesce(F.col("predicted_class"), F.lit("NULL")))))
    return joined.select("predicted_class",
                         F.coalesce(checked.cast("int"), F.col("ordinal")).alias("class_index"))


def decode_labels(df: DataFrame, terms: DataFrame, index_col: str = "class_index",
                  name: str = "class_name") -> DataFrame:
    """Inverse of :func:`encode_labels`: class index back to its name."""
    classes = image_classes(terms).select(F.col("name").alias(name), F.col("ordinal").alias("_o"))
    return df.join(classes, F.col(index_col) == F.col("_o"), "left").drop("_o")


def label_mismatches(features: DataFrame, assets: DataFrame, terms: DataFrame) -> DataFrame:
    """Stored ground-truth labels that differ from the file-name class (nulls equal)."""
    rows = (features.where(F.col("confidence").isNull())
            .select("item_id", "run_id", "label").distinct())
    named = label_from_filename(assets, terms).select(
        F.col("asset_id").alias("item_id"), F.col("label").alias("filename_label"))
    return (rows.join(named, "item_id")
            .where(~F.col("label").eqNullSafe(F.col("filename_label")))
            .select("item_id", "run_id", F.col("label").alias("stored_label"), "filename_label"))


def label_agreement(features: DataFrame, terms: DataFrame) -> DataFrame:
    """Per pair of labeling runs: shared items and items where some labels agree.

    Items are first reduced to a signature (their runs with each run's label
    set) and counted per signature; run pairs are then formed once per
    distinct signature, not once per item.
    """
    names = image_classes(terms).select(F.col("name").alias("label"))
    rows = (features.where(F.col("confidence").isNull())
            .select("item_id", "run_id", clean_label("label").alias("label"))
            .join(names, "label", "left_semi").distinct())
    per_run = rows.groupBy("item_id", "run_id").agg(F.array_sort(F.collect_set("label")).alias("labels"))
    sig = (per_run.groupBy("item_id")
           .agg(F.array_sort(F.collect_list(F.struct("run_id", "labels"))).alias("sig"))
           .where(F.size("sig") >= 2)
           .groupBy("sig").agg(F.count("*").alias("n_items")))
    a = sig.select("sig", "n_items", F.posexplode("sig").alias("pa", "a"))
    pairs = (a.select("n_items", "pa", "a", F.posexplode("sig").alias("pb", "b"))
             .where(F.col("pa") < F.col("pb")))
    return (pairs.groupBy(F.col("a.run_id").alias("run_a"), F.col("b.run_id").alias("run_b"))
            .agg(F.sum("n_items").alias("n_common"),
                 F.sum(F.when(F.arrays_overlap("a.labels", "b.labels"), F.col("n_items"))
                       .otherwise(0)).alias("n_agree")))


def apply_manifest(assets: DataFrame, manifest: DataFrame) -> DataFrame:
    """Set ``description`` from a (filename, description) manifest.

    Every asset whose file name has a non-empty manifest entry gets it, old
    and new alike; others keep their description.
    """
    entries = (manifest.where(non_empty("description"))
               .groupBy("filename").agg(F.max("description").alias("_new")))
    return (assets.join(entries, "filename", "left")
            .withColumn("description", F.coalesce(F.col("_new"), F.col("description")))
            .drop("_new").select(*assets.columns))
