"""Dataset jobs: versions, nesting, membership edits, exports and audits.

Jobs that take a dataset default to the dataset the curation job names
``complete`` (lowest id when the name repeats), or ``split`` for jobs that
walk a hierarchy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corvid.functions.graph import reachable
from corvid.operators import datasets as ds
from corvid.operators import labels as lb
from corvid.operators.evaluation import ground_truth_labels
from corvid.plans.evaluation import GROUND_TRUTH_CTES
from corvid.session import job_dir
from corvid.sources.tables import Catalog


def dataset_by_name(cat: Catalog, name: str) -> int:
    """The lowest dataset id with this name (one value on the driver)."""
    row = cat.datasets.where(F.col("name") == name).agg(F.min("dataset_id")).first()
    if row is None or row[0] is None:
        raise ValueError(f"no dataset named {name!r}")
    return int(row[0])


def version_of(cat: Catalog, dataset_id: int) -> int:
    row = cat.datasets.where(F.col("dataset_id") == dataset_id).select("version_seq").first()
    if row is None:
        raise ValueError(f"no dataset {dataset_id}")
    return int(row[0])


def _resolve(cat: Catalog, dataset_id: int | None, default_name: str = "complete") -> int:
    return dataset_by_name(cat, default_name) if dataset_id is None else dataset_id


def dataset_role(spark: SparkSession, root: str) -> DataFrame:
    """Each dataset classified as training, testing, split or unknown."""
    return ds.dataset_role(Catalog(spark, root).datasets)


def members_as_of(spark: SparkSession, root: str, dataset_id: int | None = None,
                  seq: int | None = None) -> DataFrame:
    """A dataset's members at a pinned version (default: its current one)."""
    cat = Catalog(spark, root)
    d = _resolve(cat, dataset_id)
    return ds.members_as_of(cat.members, d, version_of(cat, d) if seq is None else seq)


def version_diff(spark: SparkSession, root: str, dataset_id: int | None = None,
                 seq_a: int = 1, seq_b: int | None = None) -> DataFrame:
    """Members added or removed between two versions of a dataset."""
    cat = Catalog(spark, root)
    d = _resolve(cat, dataset_id)
    return ds.version_diff(cat.members, d, seq_a, version_of(cat, d) if seq_b is None else seq_b)


def union_members(spark: SparkSession, root: str, a: int | None = None, b: int | None = None) -> DataFrame:
    """Current Image members of either of two datasets (default: training and testing)."""
    cat = Catalog(spark, root)
    a = dataset_by_name(cat, "training") if a is None else a
    b = dataset_by_name(cat, "testing") if b is None else b
    return ds.union_members(cat.members, a, b)


# A change of members raises the second number of a version like 1.2.0.
NEXT_VERSION = "concat_ws('.', split_part(version, '.', 1), try_cast(split_part(version, '.', 2) AS INT) + 1, '0')"


def add_members(spark: SparkSession, root: str, dataset_id: int | None = None,
                out: str | None = None) -> DataFrame:
    """Add test-side Image assets to a dataset as a new version.

    Writes the dataset's members and its advanced version under ``out``;
    returns the members as written.
    """
    cat = Catalog(spark, root)
    d = _resolve(cat, dataset_id)
    seq = version_of(cat, d)
    candidates = (lb.image_assets(cat.assets).where(F.col("filename").startswith("test_"))
                  .select(F.col("asset_id").alias("element_id")))
    result = ds.add_members(cat.members, candidates, d, seq)
    target = out or job_dir(spark, "add_members")
    result.write.mode("overwrite").parquet(f"{target}/members")
    written = spark.read.parquet(f"{target}/members")
    added = written.where(F.col("added_in") == seq + 1).limit(1).count()
    new_seq = seq + 1 if added else seq
    (cat.datasets.where(F.col("dataset_id") == d)
     .withColumn("version_seq", F.lit(new_seq).cast("long"))
     .withColumn("version", F.expr(NEXT_VERSION) if added else F.col("version"))
     .write.mode("overwrite").parquet(f"{target}/datasets"))
    return written


def flatten_splits(spark: SparkSession, root: str) -> DataFrame:
    """Every dataset's leaves with Split datasets expanded recursively."""
    cat = Catalog(spark, root)
    return ds.flatten_splits(cat.datasets, cat.members)


def class_subset(spark: SparkSession, root: str, dataset_id: int | None = None,
                 classes: tuple[str, ...] = ("barge", "tram")) -> DataFrame:
    """Current Image members of a dataset whose class is one of ``classes``."""
    cat = Catalog(spark, root)
    d = _resolve(cat, dataset_id)
    cur = ds.members_as_of(cat.members, d, version_of(cat, d))
    return ds.class_subset(cur, lb.label_from_filename(cat.assets, cat.terms), list(classes))


def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    """Datasets with types, version and current member counts."""
    cat = Catalog(spark, root)
    return ds.dataset_summary(cat.datasets, cat.members)


def labeled_examples(spark: SparkSession, root: str, dataset_id: int | None = None) -> DataFrame:
    """Members of a dataset's training and testing leaves joined to their labels."""
    cat = Catalog(spark, root)
    d = _resolve(cat, dataset_id, "split")
    items = ds.leaf_items(cat.datasets, cat.members, d)
    return ds.labeled_examples(items, ground_truth_labels(cat.features, cat.terms))


def export_by_class(spark: SparkSession, root: str, dataset_id: int | None = None,
                    out: str | None = None) -> DataFrame:
    """A dataset's examples laid out by role and class, written partitioned that way."""
    cat = Catalog(spark, root)
    d = _resolve(cat, dataset_id, "split")
    items = ds.leaf_items(cat.datasets, cat.members, d)
    frame = ds.export_by_class(items, cat.assets, lb.label_from_filename(cat.assets, cat.terms))
    target = out or job_dir(spark, "export_by_class")
    frame.write.mode("overwrite").partitionBy("role", "label").parquet(target)
    return spark.read.parquet(target).select("role", "label", "item_id")


def fk_closure(spark: SparkSession, root: str, dataset_id: int | None = None) -> DataFrame:
    """Rows reachable from a dataset's members by foreign keys."""
    cat = Catalog(spark, root)
    d = _resolve(cat, dataset_id)
    cur = ds.members_as_of(cat.members, d, version_of(cat, d)).where(F.col("element_table") == "Image")
    return ds.fk_closure(cur, cat.assets, cat.run_assets, cat.runs, cat.workflows)


def denormalize(spark: SparkSession, root: str, dataset_id: int | None = None) -> DataFrame:
    """One wide table of a dataset's members with asset and feature columns."""
    cat = Catalog(spark, root)
    d = _resolve(cat, dataset_id)
    cur = ds.members_as_of(cat.members, d, version_of(cat, d)).where(F.col("element_table") == "Image")
    return ds.denormalize(cur, cat.assets, cat.features)


def reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Differences between prediction-file rows and stored prediction features."""
    cat = Catalog(spark, root)
    return ds.reconcile(cat.predictions, cat.features)


def dataset_audit(spark: SparkSession, root: str) -> DataFrame:
    """Unlabeled members and class balance of labeled datasets."""
    cat = Catalog(spark, root)
    return ds.dataset_audit(cat.datasets, cat.members, cat.features)


def leakage_audit(spark: SparkSession, root: str) -> DataFrame:
    """Testing datasets whose images, or copies of them, also occur in a training dataset."""
    cat = Catalog(spark, root)
    return ds.leakage_audit(cat.datasets, cat.members, cat.assets)


def class_balance_report(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset and true class: members at the current and the previous
    version, the even quota and each class's gap from it.

    Curated datasets are meant to be class-balanced; a class whose gap or
    change moves between versions shows that curation has drifted.
    """
    cat = Catalog(spark, root)
    return ds.class_balance(cat.datasets, cat.members, ground_truth_labels(cat.features, cat.terms))


EXPORT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                              T.StructField("n_rows", T.LongType())])


def _write_table(spark: SparkSession, target: str, name: str, df: DataFrame) -> DataFrame:
    """Write one exported table and return it as written, so the tables that
    hang from it start from the written rows instead of recomputing them."""
    df.write.mode("overwrite").parquet(f"{target}/{name}")
    return spark.read.parquet(f"{target}/{name}")


def export_dataset(spark: SparkSession, root: str, dataset_id: int | None = None,
                   seq: int | None = None, out: str | None = None,
                   with_files: bool = False) -> DataFrame:
    """Whole export job: a pinned dataset version with its nested datasets and
    related rows, written as a self-contained set of tables.

    Nested datasets are taken at their own current version.  Image bytes are
    left out unless ``with_files``.  Fails when a table comes out empty while
    the table it hangs from is not.  Rerunning overwrites the export.
    """
    cat = Catalog(spark, root)
    d = _resolve(cat, dataset_id)
    s = version_of(cat, d) if seq is None else seq
    pinned = cat.datasets.select(
        "dataset_id", F.when(F.col("dataset_id") == d, F.lit(s)).otherwise(F.col("version_seq")).alias("_seq"))
    in_ver = cat.members.join(pinned, "dataset_id").where(ds.in_version(F.col("_seq")))
    edges = (in_ver.where(F.col("element_table") == "Dataset")
             .select(F.col("dataset_id").alias("src"), F.col("element_id").alias("dst")).distinct())
    start = spark.range(1).select(F.lit(d).cast("long").alias("node"))
    ids = reachable(start, edges).select(F.col("node").alias("dataset_id"))
    target = out or job_dir(spark, "export_dataset")
    # Tables are written in the order they hang from each other; each one is
    # cut from the table written before it, which ends the lineage there.
    written = {"datasets": _write_table(spark, target, "datasets",
                                        cat.datasets.join(ids, "dataset_id", "left_semi"))}
    written["members"] = _write_table(spark, target, "members", (
        in_ver.join(ids, "dataset_id", "left_semi")
        .select("dataset_id", "element_table", "element_id", "added_in", "removed_in")
        .dropDuplicates(["dataset_id", "element_table", "element_id"])))
    image_ids = (written["members"].where(F.col("element_table") == "Image")
                 .select(F.col("element_id").alias("asset_id")).distinct())
    written["assets"] = _write_table(spark, target, "assets", (
        cat.assets.dropDuplicates(["asset_id"]).join(image_ids, "asset_id", "left_semi")))
    written["features"] = _write_table(spark, target, "features", (
        cat.features.join(written["assets"].select(F.col("asset_id").alias("item_id")), "item_id",
                          "left_semi").distinct()))
    written["runs"] = _write_table(spark, target, "runs", (
        cat.runs.join(written["features"].select("run_id").distinct(), "run_id", "left_semi")))
    if with_files:
        matched = (lb.attach_labels(cat.images, written["assets"], cat.terms)
                   .select("asset_id", "source_filename"))
        written["images"] = _write_table(spark, target, "images", (
            cat.images.join(matched.withColumnRenamed("source_filename", "filename"), "filename")))
    counts = {name: df.count() for name, df in written.items()}
    parent_of = {"members": "datasets", "assets": "members", "features": "assets", "runs": "features"}
    for child, parent in parent_of.items():
        if counts[child] == 0 and counts[parent] > 0:
            raise ValueError(f"export of dataset {d}: {child} is empty while {parent} is not")
    return spark.createDataFrame(sorted(counts.items()), EXPORT_SCHEMA)


def anchored_slice(spark: SparkSession, root: str, anchors: list[int] | None = None,
                   out: str | None = None) -> DataFrame:
    """Copy the rows connected to anchor runs into a small consistent catalog.

    Runs are closed over sweep links in both directions; from them the
    slice takes their file links and files, the features of those runs and
    files, and the datasets holding those files.  Runs and datasets reached
    only through features or memberships are terminal: copied, not followed.
    Returns the row count of every written table.
    """
    from corvid.operators.lineage import latest_parent_run

    cat = Catalog(spark, root)
    if anchors is None:
        start = latest_parent_run(cat.runs, cat.run_edges).select(F.col("run_id").alias("node"))
    else:
        start = spark.createDataFrame([(int(a),) for a in anchors], "node bigint")
    links = cat.run_edges.select("parent_id", "child_id").distinct()
    edges = (links.select(F.col("parent_id").alias("src"), F.col("child_id").alias("dst"))
             .unionByName(links.select(F.col("child_id").alias("src"), F.col("parent_id").alias("dst"))))
    run_ids = reachable(start, edges).select(F.col("node").alias("run_id"))
    target = out or job_dir(spark, "anchored_slice")
    # Tables are written in the order they hang from each other; each one is
    # cut from the tables written before it, which ends the lineage there.
    w = {"run_assets": _write_table(spark, target, "run_assets",
                                    cat.run_assets.join(run_ids, "run_id", "left_semi").distinct())}
    asset_ids = w["run_assets"].select("asset_id").distinct()
    w["features"] = _write_table(spark, target, "features", (
        cat.features.join(run_ids, "run_id", "left_semi")
        .unionByName(cat.features.join(asset_ids.withColumnRenamed("asset_id", "item_id"),
                                       "item_id", "left_semi"))
        .distinct()))
    # Features also name files of other runs: those are copied, not followed.
    named = asset_ids.unionByName(w["features"].select(F.col("item_id").alias("asset_id"))).distinct()
    w["assets"] = _write_table(spark, target, "assets",
                               cat.assets.dropDuplicates(["asset_id"]).join(named, "asset_id", "left_semi"))
    all_runs = run_ids.unionByName(w["features"].select("run_id")).distinct()
    w["runs"] = _write_table(spark, target, "runs", cat.runs.join(all_runs, "run_id", "left_semi"))
    w["run_edges"] = _write_table(spark, target, "run_edges", cat.run_edges.join(
        run_ids.withColumnRenamed("run_id", "child_id"), "child_id", "left_semi"))
    w["workflows"] = _write_table(spark, target, "workflows", cat.workflows.join(
        w["runs"].select("workflow_id").distinct(), "workflow_id", "left_semi"))
    w["members"] = _write_table(spark, target, "members", (
        cat.members.where(F.col("element_table") == "Image")
        .join(asset_ids.withColumnRenamed("asset_id", "element_id"), "element_id", "left_semi")))
    w["datasets"] = _write_table(spark, target, "datasets", cat.datasets.join(
        w["members"].select("dataset_id").distinct(), "dataset_id", "left_semi"))
    counts = {name: df.count() for name, df in w.items()}
    return spark.createDataFrame(sorted(counts.items()), EXPORT_SCHEMA)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).  Jobs
# with a dataset parameter use their defaults: 'complete', or 'split' for the
# hierarchy walks, and 'training' / 'testing' for the union.

DATASET_CTES = r"""
WITH RECURSIVE
d AS (SELECT min(dataset_id) AS id FROM datasets WHERE name = 'complete'),
s AS (SELECT version_seq AS seq FROM datasets WHERE dataset_id = (SELECT id FROM d)),
cur AS (
  SELECT DISTINCT element_table, element_id FROM members
  WHERE dataset_id = (SELECT id FROM d) AND added_in <= (SELECT seq FROM s)
    AND (removed_in IS NULL OR (SELECT seq FROM s) < removed_in)),
cur_all AS (
  SELECT DISTINCT m.dataset_id, m.element_table, m.element_id
  FROM members m JOIN datasets x USING (dataset_id)
  WHERE m.added_in <= x.version_seq AND (m.removed_in IS NULL OR x.version_seq < m.removed_in)),
roles AS (
  SELECT dataset_id, name,
         CASE WHEN list_contains(lt, 'training') THEN 'training'
              WHEN list_contains(lt, 'testing') THEN 'testing'
              WHEN list_contains(lt, 'split') THEN 'split' ELSE 'unknown' END AS role
  FROM (SELECT dataset_id, name, list_transform(coalesce(types, []::VARCHAR[]), lambda t: lower(t)) AS lt
        FROM datasets)),
edges AS (
  SELECT DISTINCT dataset_id AS parent_id, element_id AS child_id FROM members
  WHERE element_table = 'Dataset' AND removed_in IS NULL),
walk(root_id, node, path) AS (
  SELECT dataset_id, dataset_id, [dataset_id] FROM datasets
  UNION ALL
  SELECT w.root_id, e.child_id, list_append(w.path, e.child_id)
  FROM walk w JOIN edges e ON e.parent_id = w.node LEFT JOIN roles r ON r.dataset_id = w.node
  WHERE coalesce(r.role, 'unknown') = 'split' AND len(list_filter(w.path, lambda x: x = w.node)) = 1),
flat AS (
  SELECT DISTINCT w.root_id, w.node AS leaf_id, coalesce(r.role, 'unknown') AS leaf_role
  FROM walk w LEFT JOIN roles r ON r.dataset_id = w.node
  WHERE NOT (coalesce(r.role, 'unknown') = 'split' AND len(list_filter(w.path, lambda x: x = w.node)) = 1)),
cls AS (SELECT name FROM terms WHERE vocabulary = 'image_class'),
img AS (SELECT asset_id, any_value(filename) AS filename, any_value(length) AS length
        FROM assets WHERE asset_table = 'Image' GROUP BY asset_id),
parts AS (SELECT asset_id, string_split(regexp_replace(filename, '^.*/', ''), '_') AS p FROM img),
named AS (
  SELECT asset_id,
         CASE WHEN len(p) >= 3 AND p[1] IN ('train', 'test') AND p[2] IN (SELECT name FROM cls)
              THEN p[2] END AS label
  FROM parts)"""

DATASET_ROLE_SQL = DATASET_CTES + """
SELECT dataset_id, name, role FROM roles"""

MEMBERS_AS_OF_SQL = DATASET_CTES + """
SELECT element_table, element_id FROM cur"""

VERSION_DIFF_SQL = DATASET_CTES + """,
v1 AS (
  SELECT DISTINCT element_table, element_id FROM members
  WHERE dataset_id = (SELECT id FROM d) AND added_in <= 1 AND (removed_in IS NULL OR 1 < removed_in))
SELECT element_table, element_id, 'added' AS change FROM (SELECT * FROM cur EXCEPT SELECT * FROM v1)
UNION ALL
SELECT element_table, element_id, 'removed' FROM (SELECT * FROM v1 EXCEPT SELECT * FROM cur)"""

UNION_MEMBERS_SQL = """
SELECT DISTINCT element_id FROM members
WHERE element_table = 'Image' AND removed_in IS NULL
  AND dataset_id IN ((SELECT min(dataset_id) FROM datasets WHERE name = 'training'),
                     (SELECT min(dataset_id) FROM datasets WHERE name = 'testing'))"""

FLATTEN_SPLITS_SQL = DATASET_CTES + """
SELECT root_id, leaf_id, leaf_role FROM flat"""

CLASS_SUBSET_SQL = DATASET_CTES + """
SELECT c.element_id, n.label FROM cur c JOIN named n ON n.asset_id = c.element_id
WHERE c.element_table = 'Image' AND n.label IN ('barge', 'tram')"""

DATASET_SUMMARY_SQL = DATASET_CTES + """
SELECT x.dataset_id, x.name, x.types, x.version,
       count(*) FILTER (WHERE c.element_table = 'Image') AS n_images,
       count(*) FILTER (WHERE c.element_table = 'Dataset') AS n_children
FROM datasets x LEFT JOIN cur_all c USING (dataset_id)
GROUP BY x.dataset_id, x.name, x.types, x.version"""

FK_CLOSURE_SQL = DATASET_CTES + """,
a AS (SELECT DISTINCT element_id AS asset_id FROM cur
      WHERE element_table = 'Image' AND element_id IN (SELECT asset_id FROM assets)),
r AS (SELECT DISTINCT run_id, workflow_id FROM runs
      WHERE run_id IN (SELECT run_id FROM run_assets WHERE asset_id IN (SELECT asset_id FROM a)))
SELECT 'assets' AS table_name, asset_id AS row_id FROM a
UNION ALL SELECT 'runs', run_id FROM r
UNION ALL SELECT 'workflows', workflow_id FROM workflows WHERE workflow_id IN (SELECT workflow_id FROM r)"""

DENORMALIZE_SQL = DATASET_CTES + """,
m AS (SELECT DISTINCT element_id FROM cur WHERE element_table = 'Image'),
a AS (SELECT asset_id, any_value(filename) AS filename, any_value(length) AS length FROM assets GROUP BY asset_id),
f AS (SELECT DISTINCT * FROM features)
SELECT m.element_id AS members__element_id, a.filename AS assets__filename, a.length AS assets__length,
       f.run_id AS features__run_id, f.label AS features__label, f.confidence AS features__confidence
FROM m LEFT JOIN a ON a.asset_id = m.element_id LEFT JOIN f ON f.item_id = m.element_id"""

RECONCILE_SQL = """
WITH a AS (SELECT run_id, image_rid AS item_id, predicted_class AS label, count(*) AS na
           FROM predictions GROUP BY ALL),
b AS (SELECT run_id, item_id, label, count(*) AS nb FROM features WHERE confidence IS NOT NULL GROUP BY ALL),
j AS (SELECT coalesce(a.run_id, b.run_id) AS run_id, coalesce(a.item_id, b.item_id) AS item_id,
             coalesce(a.label, b.label) AS label, coalesce(na, 0) - coalesce(nb, 0) AS diff
      FROM a FULL JOIN b ON a.run_id IS NOT DISTINCT FROM b.run_id
        AND a.item_id IS NOT DISTINCT FROM b.item_id AND a.label IS NOT DISTINCT FROM b.label)
SELECT run_id, item_id, label, CASE WHEN diff > 0 THEN 'only_file' ELSE 'only_store' END AS side,
       abs(diff) AS n
FROM j WHERE diff <> 0"""

DATASET_AUDIT_SQL = DATASET_CTES + r""",
labeled AS (SELECT dataset_id FROM datasets
            WHERE list_contains(list_transform(coalesce(types, []::VARCHAR[]), lambda t: lower(t)), 'labeled')),
mem AS (SELECT dataset_id, element_id AS item_id FROM cur_all
        WHERE element_table = 'Image' AND dataset_id IN (SELECT dataset_id FROM labeled)),
lab AS (SELECT DISTINCT item_id, lower(regexp_replace(label, '^\s+|\s+$', '', 'g')) AS label
        FROM features WHERE confidence IS NULL),
lab2 AS (SELECT * FROM lab WHERE label IS NOT NULL AND label <> ''),
ml AS (SELECT m.dataset_id, m.item_id, l.label FROM mem m LEFT JOIN lab2 l USING (item_id)),
per_item AS (SELECT dataset_id, item_id, count(label) AS k FROM ml GROUP BY ALL),
per_class AS (SELECT dataset_id, label, count(DISTINCT item_id) AS c FROM ml WHERE label IS NOT NULL GROUP BY ALL)
SELECT l.dataset_id,
       (SELECT count(DISTINCT item_id) FROM ml WHERE ml.dataset_id = l.dataset_id) AS n_members,
       (SELECT count(*) FROM per_item p WHERE p.dataset_id = l.dataset_id AND p.k = 0) AS n_unlabeled,
       (SELECT count(DISTINCT label) FROM ml WHERE ml.dataset_id = l.dataset_id) AS n_classes,
       (SELECT min(c) FROM per_class p WHERE p.dataset_id = l.dataset_id) AS min_class,
       (SELECT max(c) FROM per_class p WHERE p.dataset_id = l.dataset_id) AS max_class
FROM labeled l"""

LABELED_EXAMPLES_SQL = (DATASET_CTES.replace("d AS (SELECT min(dataset_id) AS id FROM datasets WHERE name = 'complete')",
                                              "d AS (SELECT min(dataset_id) AS id FROM datasets WHERE name = 'split')")
                        + "," + GROUND_TRUTH_CTES.replace("WITH fsum", "fsum", 1) + """,
leaf_items AS (
  SELECT DISTINCT f.leaf_role AS role, c.element_id AS item_id
  FROM flat f JOIN cur_all c ON c.dataset_id = f.leaf_id
  WHERE f.root_id = (SELECT id FROM d) AND f.leaf_role IN ('training', 'testing')
    AND c.element_table = 'Image')
SELECT i.role, i.item_id, t.true_label AS label
FROM leaf_items i LEFT JOIN truth t USING (item_id)
WHERE i.role = 'testing' OR t.true_label IS NOT NULL""")

CLASS_BALANCE_REPORT_SQL = GROUND_TRUTH_CTES + r""",
flagged AS (
  SELECT m.dataset_id, m.element_id AS item_id,
         coalesce(m.added_in <= x.version_seq
                  AND (m.removed_in IS NULL OR x.version_seq < m.removed_in), false) AS now_in,
         coalesce(m.added_in <= x.version_seq - 1
                  AND (m.removed_in IS NULL OR x.version_seq - 1 < m.removed_in), false) AS before_in
  FROM members m JOIN (SELECT DISTINCT dataset_id, version_seq FROM datasets) x USING (dataset_id)
  WHERE m.element_table = 'Image' AND m.element_id IS NOT NULL),
per_item AS (
  SELECT dataset_id, item_id, bool_or(now_in) AS now_in, bool_or(before_in) AS before_in
  FROM flagged GROUP BY dataset_id, item_id),
counts AS (
  SELECT p.dataset_id, t.true_label AS class,
         count(*) FILTER (WHERE p.now_in) AS n_current,
         count(*) FILTER (WHERE p.before_in) AS n_previous
  FROM per_item p LEFT JOIN truth t USING (item_id)
  GROUP BY p.dataset_id, t.true_label),
kept AS (SELECT * FROM counts WHERE n_current > 0 OR n_previous > 0),
quota AS (
  SELECT dataset_id, sum(n_current) AS labeled, count(*) FILTER (WHERE n_current > 0) AS k
  FROM kept WHERE class IS NOT NULL GROUP BY dataset_id),
with_quota AS (
  SELECT c.*, CASE WHEN c.class IS NOT NULL AND q.k > 0 THEN CAST(q.labeled // q.k AS BIGINT) END AS quota
  FROM kept c LEFT JOIN quota q USING (dataset_id))
SELECT c.dataset_id, x.name, x.version_seq, c.class, c.n_current, c.n_previous,
       c.n_current - c.n_previous AS change, c.quota, c.n_current - c.quota AS gap
FROM with_quota c JOIN (SELECT DISTINCT dataset_id, name, version_seq FROM datasets) x USING (dataset_id)"""

LEAKAGE_AUDIT_SQL = """
WITH roles AS (
  SELECT dataset_id, version_seq, list_transform(types, lambda t: lower(t)) AS tags FROM datasets),
images AS (
  SELECT DISTINCT m.dataset_id, m.element_id, list_contains(r.tags, 'training') AS training, a.md5
  FROM members m JOIN roles r USING (dataset_id) LEFT JOIN (SELECT DISTINCT asset_id, md5 FROM assets) a ON a.asset_id = m.element_id
  WHERE m.element_table = 'Image' AND (list_contains(r.tags, 'training') OR list_contains(r.tags, 'testing'))
    AND m.added_in <= r.version_seq AND (m.removed_in IS NULL OR r.version_seq < m.removed_in)),
shared AS (
  SELECT b.dataset_id AS training_id, a.dataset_id AS testing_id, a.element_id FROM images a JOIN images b ON a.element_id = b.element_id
  WHERE b.training AND NOT a.training
  UNION
  SELECT b.dataset_id, a.dataset_id, a.element_id FROM images a JOIN images b ON a.md5 = b.md5 WHERE b.training AND NOT a.training),
sizes AS (SELECT dataset_id, count(DISTINCT element_id) AS n_test FROM images GROUP BY dataset_id)
SELECT training_id, testing_id, n_test, count(*) AS n_shared, count(*) / n_test AS share
FROM shared JOIN sizes ON dataset_id = testing_id GROUP BY training_id, testing_id, n_test"""

REFERENCE_SQL = {
    "leakage_audit": LEAKAGE_AUDIT_SQL,
    "class_balance_report": CLASS_BALANCE_REPORT_SQL,
    "labeled_examples": LABELED_EXAMPLES_SQL,
    "dataset_role": DATASET_ROLE_SQL,
    "members_as_of": MEMBERS_AS_OF_SQL,
    "version_diff": VERSION_DIFF_SQL,
    "union_members": UNION_MEMBERS_SQL,
    "flatten_splits": FLATTEN_SPLITS_SQL,
    "class_subset": CLASS_SUBSET_SQL,
    "dataset_summary": DATASET_SUMMARY_SQL,
    "fk_closure": FK_CLOSURE_SQL,
    "denormalize": DENORMALIZE_SQL,
    "reconcile": RECONCILE_SQL,
    "dataset_audit": DATASET_AUDIT_SQL,
}
