"""Versioned, nested datasets.

``members`` rows hold the versions they belong to as an interval:
``added_in <= seq < removed_in`` (null ``removed_in``: still there).  A
dataset's current members are those at its own ``version_seq``.  Datasets
nest through ``Dataset`` members, forming a DAG that is walked level by
level with joins, each level checkpointed to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corvid.functions.text import clean_label, non_empty
from corvid.session import checkpoint_root

ROLES = ("training", "testing", "split")


def in_version(seq: Column) -> Column:
    """Member rows that belong to version ``seq``."""
    return (F.col("added_in") <= seq) & (F.col("removed_in").isNull() | (seq < F.col("removed_in")))


def dataset_role(datasets: DataFrame) -> DataFrame:
    """(dataset_id, name, role): first of training, testing, split among the
    lower-cased type tags, else 'unknown'."""
    lowered = F.transform(F.coalesce("types", F.array().cast("array<string>")), lambda t: F.lower(t))
    role = F.lit("unknown")
    for r in reversed(ROLES):
        role = F.when(F.array_contains(lowered, r), F.lit(r)).otherwise(role)
    return datasets.select("dataset_id", "name", role.alias("role"))


def members_as_of(members: DataFrame, dataset_id: int, seq: int) -> DataFrame:
    """Distinct (element_table, element_id) of one dataset at version ``seq``."""
    return (members.where((F.col("dataset_id") == dataset_id) & in_version(F.lit(seq)))
            .select("element_table", "element_id").distinct())


def current_members(members: DataFrame, datasets: DataFrame) -> DataFrame:
    """Distinct (dataset_id, element_table, element_id) of every dataset at its
    own version (members of unknown datasets are left out)."""
    seqs = datasets.select("dataset_id", "version_seq")
    return (members.join(seqs, "dataset_id").where(in_version(F.col("version_seq")))
            .select("dataset_id", "element_table", "element_id").distinct())


def version_diff(members: DataFrame, dataset_id: int, seq_a: int, seq_b: int) -> DataFrame:
    """Members that entered ('added') or left ('removed') between two versions."""
    a = members_as_of(members, dataset_id, seq_a).withColumn("_a", F.lit(True))
    b = members_as_of(members, dataset_id, seq_b).withColumn("_b", F.lit(True))
    both = a.join(b, ["element_table", "element_id"], "full")
    change = (F.when(F.col("_a").isNull(), F.lit("added"))
              .when(F.col("_b").isNull(), F.lit("removed")))
    return (both.select("element_table", "element_id", change.alias("change"))
            .where(F.col("change").isNotNull()))


def union_members(members: DataFrame, a: int, b: int) -> DataFrame:
    """Distinct current Image members (removed_in null) of either dataset."""
    return (members.where(F.col("dataset_id").isin(a, b) & (F.col("element_table") == "Image")
                          & F.col("removed_in").isNull())
            .select("element_id").distinct())


def add_members(members: DataFrame, candidates: DataFrame, dataset_id: int, seq: int) -> DataFrame:
    """Members of a dataset plus candidates not yet current, as version ``seq + 1``.

    Existing rows are returned unchanged (repeats kept).  Candidates that are
    current members at ``seq`` are skipped, so adding them again adds nothing.
    """
    own = members.where(F.col("dataset_id") == dataset_id)
    current = (own.where((F.col("element_table") == "Image") & (F.col("added_in") <= seq)
                         & (F.col("removed_in").isNull() | (F.col("removed_in") > seq)))
               .select("element_id"))
    new = (candidates.select(F.col("element_id").cast("long")).distinct()
           .join(current, "element_id", "left_anti")
           .select(F.lit(dataset_id).cast("long").alias("dataset_id"), F.lit("Image").alias("element_table"),
                   "element_id", F.lit(seq + 1).cast("long").alias("added_in"),
                   F.lit(None).cast("long").alias("removed_in")))
    cols = ["dataset_id", "element_table", "element_id", "added_in", "removed_in"]
    return own.select(*cols).unionByName(new)


def dataset_edges(members: DataFrame) -> DataFrame:
    """(parent_id, child_id) links: Dataset members not removed."""
    return (members.where((F.col("element_table") == "Dataset") & F.col("removed_in").isNull())
            .select(F.col("dataset_id").alias("parent_id"), F.col("element_id").alias("child_id"))
            .distinct())


def _endless(links: DataFrame) -> DataFrame:
    """The ``node`` values from which ``links(parent_id, child_id)`` can be followed
    without end: nodes on cycles and those that lead to one."""
    count = links.count()
    while count:
        parents = links.select(F.col("parent_id").alias("child_id")).distinct()
        links = links.join(parents, "child_id", "left_semi").checkpoint()
        before, count = count, links.count()
        if count == before:
            break
    return links.select(F.col("parent_id").alias("node")).distinct()


def flatten_splits(datasets: DataFrame, members: DataFrame,
                   roots: DataFrame | None = None) -> DataFrame:
    """(root_id, leaf_id, leaf_role): Split datasets replaced by their children, recursively.

    Any role other than split is a leaf.  A dataset already on the path is
    not expanded again (so cycles end).  Each level is one join against the
    link table; levels are checkpointed so the plan does not grow with depth.
    Only nodes that lead into a cycle are remembered as a path, so without
    cycles a dataset is expanded once per root, however many parents share it.
    """
    spark = datasets.sparkSession
    checkpoint_root(spark)
    roles = dataset_role(datasets).select(F.col("dataset_id").alias("node"), "role").distinct()
    splits = roles.where("role = 'split'").select(F.col("node").alias("parent_id"))
    edges = dataset_edges(members).join(splits, "parent_id", "left_semi").checkpoint()
    endless = _endless(edges.join(splits.select(F.col("parent_id").alias("child_id")), "child_id", "left_semi"))
    edges = (edges.join(endless.select(F.col("node").alias("parent_id"), F.lit(True).alias("endless")), "parent_id", "left")
             .checkpoint())
    if roots is None:
        roots = datasets.select("dataset_id")
    state = ["root_id", "node", "path"]
    frontier = (roots.select(F.col("dataset_id").alias("root_id"), F.col("dataset_id").alias("node"))
                .distinct().withColumn("path", F.array().cast("array<bigint>")))
    visited = frontier = frontier.checkpoint()
    while True:
        path = F.when(F.col("endless"), F.concat("path", F.array("node"))).otherwise(F.col("path"))
        frontier = (frontier.where(~F.array_contains("path", F.col("node")))
                    .join(edges, F.col("node") == F.col("parent_id"))
                    .select("root_id", F.col("child_id").alias("node"), path.alias("path"))
                    .distinct().join(visited, state, "left_anti").checkpoint())
        if frontier.isEmpty():
            break
        visited = visited.unionByName(frontier).checkpoint()
    # A split met again on its own path stays a leaf.
    return (visited.join(roles, "node", "left").withColumn("role", F.coalesce("role", F.lit("unknown")))
            .where((F.col("role") != "split") | F.array_contains("path", F.col("node")))
            .select("root_id", F.col("node").alias("leaf_id"), F.col("role").alias("leaf_role")).distinct())


def class_subset(current: DataFrame, labels: DataFrame, classes: list[str]) -> DataFrame:
    """Current Image members whose file-name class is one of ``classes``."""
    return (current.where(F.col("element_table") == "Image").select("element_id")
            .join(labels.select(F.col("asset_id").alias("element_id"), "label"), "element_id")
            .where(F.col("label").isin(*classes)).select("element_id", "label"))


def dataset_summary(datasets: DataFrame, members: DataFrame) -> DataFrame:
    """Datasets with types, version and current Image / Dataset member counts."""
    counts = current_members(members, datasets).groupBy("dataset_id").agg(
        F.count_if(F.col("element_table") == "Image").alias("n_images"),
        F.count_if(F.col("element_table") == "Dataset").alias("n_children"))
    zero = F.lit(0).cast("long")
    return (datasets.select("dataset_id", "name", "types", "version")
            .join(counts, "dataset_id", "left")
            .select("dataset_id", "name", "types", "version",
                    F.coalesce("n_images", zero).alias("n_images"),
                    F.coalesce("n_children", zero).alias("n_children")))


def leaf_items(datasets: DataFrame, members: DataFrame, root_id: int,
               roles: tuple[str, ...] = ("training", "testing")) -> DataFrame:
    """(role, item_id): current Image members of the root's leaves, one row per role and item."""
    roots = datasets.sparkSession.range(1).select(F.lit(root_id).cast("long").alias("dataset_id"))
    leaves = (flatten_splits(datasets, members, roots).where(F.col("leaf_role").isin(*roles))
              .select(F.col("leaf_id").alias("dataset_id"), F.col("leaf_role").alias("role")))
    cur = current_members(members, datasets).where(F.col("element_table") == "Image")
    return (cur.join(leaves, "dataset_id")
            .select("role", F.col("element_id").alias("item_id")).distinct())


def labeled_examples(items: DataFrame, truth: DataFrame) -> DataFrame:
    """Training items only when labeled; testing items always (null label when not)."""
    t = truth.select("item_id", F.col("true_label").alias("label"))
    joined = items.join(t, "item_id", "left")
    keep = (F.col("role") == "testing") | ((F.col("role") == "training") & F.col("label").isNotNull())
    return joined.where(keep).select("role", "item_id", "label")


def export_by_class(items: DataFrame, assets: DataFrame, labels: DataFrame) -> DataFrame:
    """(role, label, item_id) of leaf items that exist, 'unknown' for no class."""
    lab = labels.select(F.col("asset_id").alias("item_id"), "label")
    existing = assets.select(F.col("asset_id").alias("item_id")).distinct()
    return (items.join(existing, "item_id", "left_semi").join(lab, "item_id", "left")
            .select("role", F.coalesce("label", F.lit("unknown")).alias("label"), "item_id"))


def fk_closure(current_images: DataFrame, assets: DataFrame, run_assets: DataFrame,
               runs: DataFrame, workflows: DataFrame) -> DataFrame:
    """(table_name, row_id) reachable from Image members: assets, their runs, their workflows."""
    a = (current_images.select(F.col("element_id").alias("asset_id")).distinct()
         .join(assets.select("asset_id").distinct(), "asset_id", "left_semi"))
    r = (run_assets.join(a, "asset_id", "left_semi").select("run_id").distinct()
         .join(runs.select("run_id", "workflow_id"), "run_id"))
    w = (r.select("workflow_id").distinct()
         .join(workflows.select("workflow_id"), "workflow_id", "left_semi"))
    return (a.select(F.lit("assets").alias("table_name"), F.col("asset_id").alias("row_id"))
            .unionByName(r.select(F.lit("runs").alias("table_name"), F.col("run_id").alias("row_id")))
            .unionByName(w.select(F.lit("workflows").alias("table_name"),
                                  F.col("workflow_id").alias("row_id"))))


def denormalize(current_images: DataFrame, assets: DataFrame, features: DataFrame) -> DataFrame:
    """One wide table: each member with its asset row and feature rows (table__column).

    The membership is made distinct first, so a repeated or empty
    association path neither repeats nor removes rows.  Only the members'
    features are made distinct.
    """
    m = current_images.select(F.col("element_id").alias("members__element_id")).distinct()
    a = assets.dropDuplicates(["asset_id"]).select(
        F.col("asset_id").alias("members__element_id"),
        F.col("filename").alias("assets__filename"), F.col("length").alias("assets__length"))
    wanted = m.select(F.col("members__element_id").alias("item_id"))
    f = features.join(wanted, "item_id", "left_semi").distinct().select(
        F.col("item_id").alias("members__element_id"), F.col("run_id").alias("features__run_id"),
        F.col("label").alias("features__label"), F.col("confidence").alias("features__confidence"))
    return m.join(a, "members__element_id", "left").join(f, "members__element_id", "left")


def reconcile(predictions: DataFrame, features: DataFrame) -> DataFrame:
    """Multiset difference of prediction-file rows and stored prediction features."""
    a = (predictions.groupBy("run_id", F.col("image_rid").alias("item_id"),
                             F.col("predicted_class").alias("label"))
         .agg(F.count("*").alias("_na")))
    b = (features.where(F.col("confidence").isNotNull())
         .groupBy("run_id", "item_id", "label").agg(F.count("*").alias("_nb")))
    keys = ["run_id", "item_id", "label"]
    both = a.join(b, [a[k].eqNullSafe(b[k]) for k in keys], "full").select(
        *[F.coalesce(a[k], b[k]).alias(k) for k in keys],
        (F.coalesce("_na", F.lit(0)) - F.coalesce("_nb", F.lit(0))).alias("_d"))
    return (both.where(F.col("_d") != 0)
            .select(*keys, F.when(F.col("_d") > 0, F.lit("only_file")).otherwise(F.lit("only_store")).alias("side"),
                    F.abs("_d").alias("n")))


def dataset_audit(datasets: DataFrame, members: DataFrame, features: DataFrame) -> DataFrame:
    """Labeled datasets: members, unlabeled members, classes and class balance."""
    labeled = datasets.where(F.exists(F.coalesce("types", F.array().cast("array<string>")),
                                      lambda t: F.lower(t) == "labeled")).select("dataset_id")
    cur = (current_members(members, datasets).where(F.col("element_table") == "Image")
           .join(labeled, "dataset_id", "left_semi")
           .select("dataset_id", F.col("element_id").alias("item_id")))
    labels = (features.where(F.col("confidence").isNull())
              .select("item_id", clean_label("label").alias("label"))
              .where(non_empty("label")).distinct())
    ml = cur.join(labels, "item_id", "left")
    per_ds = ml.groupBy("dataset_id").agg(
        F.count_distinct("item_id").alias("n_members"),
        F.count_distinct("label").alias("n_classes"))
    unl = (ml.groupBy("dataset_id", "item_id").agg(F.count("label").alias("_k"))
           .groupBy("dataset_id").agg(F.count_if(F.col("_k") == 0).alias("n_unlabeled")))
    per_class = (ml.where(F.col("label").isNotNull()).groupBy("dataset_id", "label")
                 .agg(F.count_distinct("item_id").alias("_c"))
                 .groupBy("dataset_id").agg(F.min("_c").alias("min_class"), F.max("_c").alias("max_class")))
    zero = F.lit(0).cast("long")
    return (labeled.join(per_ds, "dataset_id", "left").join(unl, "dataset_id", "left")
            .join(per_class, "dataset_id", "left")
            .select("dataset_id", F.coalesce("n_members", zero).alias("n_members"),
                    F.coalesce("n_unlabeled", zero).alias("n_unlabeled"),
                    F.coalesce("n_classes", zero).alias("n_classes"), "min_class", "max_class"))


def class_balance(datasets: DataFrame, members: DataFrame, truth: DataFrame) -> DataFrame:
    """Per dataset and class: image members now and one version earlier, against an even quota.

    Every dataset is read at its own ``version_seq`` and at ``version_seq - 1``
    in one pass over ``members``: each member row carries one flag per
    version.  Rows are joined to the truth on the item first, so the per-item
    de-duplication that follows reuses the join's partitioning, and only the
    small (dataset, class) table is shuffled after that.  Members without
    ground truth form the row whose class is null.  The quota is the labeled
    members now divided evenly (rounded down) over the classes present now;
    ``gap`` is a class's distance from it and ``change`` its movement since
    the previous version.
    """
    seqs = datasets.select("dataset_id", "version_seq").distinct()
    now = F.col("version_seq")
    rows = (members.where((F.col("element_table") == "Image") & F.col("element_id").isNotNull())
            .join(seqs, "dataset_id")
            .select("dataset_id", F.col("element_id").alias("item_id"),
                    F.coalesce(in_version(now), F.lit(False)).alias("_now"),
                    F.coalesce(in_version(now - 1), F.lit(False)).alias("_before")))
    labels = truth.select("item_id", F.col("true_label").alias("class"))
    per_item = (rows.join(labels, "item_id", "left")
                .groupBy("dataset_id", "item_id", "class")
                .agg(F.bool_or("_now").alias("_now"), F.bool_or("_before").alias("_before")))
    counts = (per_item.groupBy("dataset_id", "class")
              .agg(F.count_if("_now").alias("n_current"), F.count_if("_before").alias("n_previous"))
              .where((F.col("n_current") > 0) | (F.col("n_previous") > 0)))
    # The window spans one dataset's class rows: at most the vocabulary plus one.
    w = Window.partitionBy("dataset_id")
    labeled = F.col("class").isNotNull()
    total = F.sum(F.when(labeled, F.col("n_current"))).over(w)
    present = F.count(F.when(labeled & (F.col("n_current") > 0), F.lit(1))).over(w)
    quota = F.when(labeled & (present > 0), F.floor(total / present)).cast("long")
    names = datasets.select("dataset_id", "name", "version_seq").distinct()
    return (counts.withColumn("quota", quota).join(names, "dataset_id")
            .select("dataset_id", "name", "version_seq", "class", "n_current", "n_previous",
                    (F.col("n_current") - F.col("n_previous")).alias("change"), "quota",
                    (F.col("n_current") - F.col("quota")).alias("gap")))


def leakage_audit(datasets: DataFrame, members: DataFrame, assets: DataFrame) -> DataFrame:
    """Pairs of a training and a testing dataset with images in common.

    An index tells for every id and every checksum which training datasets hold it.
    Testing images are looked up there and counted per set of datasets found, so
    pairs are formed once per such set, never per image and never by comparing datasets.
    """
    roles = dataset_role(datasets).where(F.col("role").isin("training", "testing")).select("dataset_id", "role")
    files = assets.groupBy(F.col("asset_id").alias("element_id")).agg(F.min("md5").alias("md5"))
    images = (current_members(members, datasets).where(F.col("element_table") == "Image").join(roles, "dataset_id")
              .join(files, "element_id", "left"))
    training, testing = (images.where(F.col("role") == role) for role in ("training", "testing"))
    by_id = training.groupBy("element_id").agg(F.collect_set("dataset_id").alias("same"))
    by_md5 = training.where("md5 is not null").groupBy("md5").agg(F.collect_set("dataset_id").alias("copies"))
    none = F.array().cast("array<long>")
    found = F.array_sort(F.array_union(F.coalesce("same", none), F.coalesce("copies", none)))
    counts = (testing.join(by_id, "element_id", "left").join(by_md5, "md5", "left")
              .groupBy(F.col("dataset_id").alias("testing_id"), found.alias("found")).agg(F.count("*").alias("n")))
    shared = (counts.select("testing_id", F.explode("found").alias("training_id"), "n")
              .groupBy("training_id", "testing_id").agg(F.sum("n").alias("n_shared")))
    return (shared.join(counts.groupBy("testing_id").agg(F.sum("n").alias("n_test")), "testing_id")
            .select("training_id", "testing_id", "n_test", "n_shared", (F.col("n_shared") / F.col("n_test")).alias("share")))
