"""Audit jobs over runs, sweeps, files and foreign keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corvid.operators import lineage as ln
from corvid.sources.tables import Catalog


def latest_parent_run(spark: SparkSession, root: str) -> DataFrame:
    """The newest run that has child runs."""
    cat = Catalog(spark, root)
    return ln.latest_parent_run(cat.runs, cat.run_edges)


def child_runs(spark: SparkSession, root: str, parent: int | None = None) -> DataFrame:
    """A sweep's children (default: the latest sweep), flagging missing run rows."""
    cat = Catalog(spark, root)
    return ln.child_runs(cat.runs, cat.run_edges, parent)


def run_asset_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per run and file kind: linked files and files with a URL."""
    cat = Catalog(spark, root)
    return ln.run_asset_coverage(cat.runs, cat.run_assets, cat.assets)


def run_feature_counts(spark: SparkSession, root: str, parent: int | None = None) -> DataFrame:
    """Feature rows for a sweep parent and each child."""
    cat = Catalog(spark, root)
    return ln.run_feature_counts(cat.runs, cat.run_edges, cat.features, parent)


def validate_sweep(spark: SparkSession, root: str, parent: int | None = None) -> DataFrame:
    """Whole audit job of the latest sweep: parent and children with files and features."""
    cat = Catalog(spark, root)
    return ln.validate_sweep(cat.runs, cat.run_edges, cat.run_assets, cat.assets, cat.features, parent)


def sweep_audit(spark: SparkSession, root: str) -> DataFrame:
    """Pass/fail checks for every sweep."""
    cat = Catalog(spark, root)
    return ln.sweep_audit(cat.runs, cat.run_edges, cat.run_assets, cat.assets, cat.workflows)


def dangling_references(spark: SparkSession, root: str) -> DataFrame:
    """Foreign-key values with no parent row, across the catalog."""
    cat = Catalog(spark, root)
    return ln.dangling_references(cat.features, cat.run_assets, cat.run_edges, cat.members,
                                  cat.runs, cat.assets, cat.datasets, cat.workflows)


def fk_value_counts(spark: SparkSession, root: str, table: str = "features",
                    column: str = "run_id") -> DataFrame:
    """Frequency of each value of a key column (default features.run_id), null included."""
    return ln.fk_value_counts(getattr(Catalog(spark, root), table), column)


def run_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Per run: experiment, overrides, input and output files."""
    cat = Catalog(spark, root)
    return ln.run_inputs(cat.runs, cat.run_assets)


def asset_producer(spark: SparkSession, root: str) -> DataFrame:
    """First run that output each asset, with its experiment and overrides."""
    cat = Catalog(spark, root)
    return ln.asset_producer(cat.run_assets, cat.runs)


def run_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Producer, sweep parents and workflow of every run file."""
    cat = Catalog(spark, root)
    return ln.run_lineage(cat.run_assets, cat.runs, cat.run_edges, cat.workflows, cat.assets)


def duplicate_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Runs whose prediction files are byte-identical."""
    cat = Catalog(spark, root)
    return ln.duplicate_outputs(cat.run_assets, cat.assets)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).

LATEST_PARENT_CTE = """
WITH latest AS (
  SELECT run_id, created_at FROM runs
  WHERE run_id IN (SELECT parent_id FROM run_edges)
  ORDER BY created_at DESC, run_id ASC LIMIT 1),
kids AS (SELECT DISTINCT child_id FROM run_edges WHERE parent_id IN (SELECT run_id FROM latest)),
files AS (
  SELECT DISTINCT ra.run_id, ra.kind, ra.asset_id, a.url
  FROM run_assets ra JOIN (SELECT asset_id, any_value(url) AS url FROM assets GROUP BY asset_id) a
    USING (asset_id)
  WHERE ra.kind IN ('Execution_Asset', 'Execution_Metadata'))"""

LATEST_PARENT_RUN_SQL = LATEST_PARENT_CTE + """
SELECT run_id, created_at FROM latest"""

CHILD_RUNS_SQL = LATEST_PARENT_CTE + """
SELECT k.child_id, r.status, r.workflow_id, substr(r.description, 1, 60) AS description_head,
       r.run_id IS NULL AS missing
FROM kids k LEFT JOIN runs r ON r.run_id = k.child_id"""

RUN_ASSET_COVERAGE_SQL = LATEST_PARENT_CTE + """,
kinds AS (SELECT unnest(['Execution_Asset', 'Execution_Metadata']) AS kind)
SELECT r.run_id, k.kind, count(DISTINCT f.asset_id) AS n_files,
       count(DISTINCT CASE WHEN f.url IS NOT NULL AND f.url <> '' THEN f.asset_id END) AS n_with_url
FROM runs r CROSS JOIN kinds k LEFT JOIN files f ON f.run_id = r.run_id AND f.kind = k.kind
GROUP BY r.run_id, k.kind"""

RUN_FEATURE_COUNTS_SQL = LATEST_PARENT_CTE + """,
ids AS (SELECT run_id FROM latest UNION SELECT child_id FROM kids)
SELECT i.run_id, count(f.run_id) AS n FROM ids i LEFT JOIN features f USING (run_id) GROUP BY i.run_id"""

VALIDATE_SWEEP_SQL = LATEST_PARENT_CTE + """,
ids AS (
  SELECT run_id, 'parent' AS role FROM latest
  UNION ALL SELECT child_id, 'child' FROM kids WHERE child_id NOT IN (SELECT run_id FROM latest)),
nf AS (SELECT run_id, count(*) AS n FROM features GROUP BY run_id)
SELECT i.run_id, i.role, r.status,
       count(DISTINCT f.asset_id) FILTER (WHERE f.kind = 'Execution_Asset') AS n_asset_files,
       count(DISTINCT f.asset_id) FILTER (WHERE f.kind = 'Execution_Metadata') AS n_metadata_files,
       count(DISTINCT f.asset_id) FILTER (WHERE f.url IS NOT NULL AND f.url <> '') AS n_with_url,
       coalesce(any_value(nf.n), 0) AS n_features
FROM ids i LEFT JOIN runs r USING (run_id) LEFT JOIN files f USING (run_id) LEFT JOIN nf USING (run_id)
GROUP BY i.run_id, i.role, r.status"""

SWEEP_AUDIT_SQL = """
WITH edges AS (SELECT DISTINCT parent_id, child_id FROM run_edges),
outs AS (
  SELECT run_id, count(DISTINCT asset_id) AS n_out FROM run_assets
  WHERE role = 'Output' AND asset_id IN (SELECT asset_id FROM assets) GROUP BY run_id),
kids AS (
  SELECT e.parent_id, e.child_id, r.run_id IS NOT NULL AS present, r.status,
         coalesce(w.url, '') <> '' AND coalesce(w.checksum, '') <> '' AS wf_ok,
         CASE WHEN r.run_id IS NULL THEN 0 ELSE coalesce(o.n_out, 0) END AS n_out
  FROM edges e LEFT JOIN runs r ON r.run_id = e.child_id
  LEFT JOIN workflows w ON w.workflow_id = r.workflow_id
  LEFT JOIN outs o ON o.run_id = e.child_id)
SELECT parent_id, count(DISTINCT child_id) AS n_children,
       bool_and(coalesce(status = 'Completed', false)) AS all_completed,
       min(n_out) AS min_outputs,
       coalesce(bool_and(wf_ok) FILTER (WHERE present), true) AS workflows_ok,
       count(DISTINCT child_id) >= 2 AND bool_and(coalesce(status = 'Completed', false))
         AND min(n_out) >= 2 AND coalesce(bool_and(wf_ok) FILTER (WHERE present), true) AS passed
FROM kids GROUP BY parent_id"""

DANGLING_REFERENCES_SQL = """
WITH refs AS (
  SELECT 'features.item_id' AS relation, item_id AS value FROM features
    WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT asset_id FROM assets)
  UNION ALL SELECT 'features.run_id', run_id FROM features
    WHERE run_id IS NOT NULL AND run_id NOT IN (SELECT run_id FROM runs)
  UNION ALL SELECT 'run_assets.run_id', run_id FROM run_assets
    WHERE run_id IS NOT NULL AND run_id NOT IN (SELECT run_id FROM runs)
  UNION ALL SELECT 'run_assets.asset_id', asset_id FROM run_assets
    WHERE asset_id IS NOT NULL AND asset_id NOT IN (SELECT asset_id FROM assets)
  UNION ALL SELECT 'run_edges.parent_id', parent_id FROM run_edges
    WHERE parent_id IS NOT NULL AND parent_id NOT IN (SELECT run_id FROM runs)
  UNION ALL SELECT 'run_edges.child_id', child_id FROM run_edges
    WHERE child_id IS NOT NULL AND child_id NOT IN (SELECT run_id FROM runs)
  UNION ALL SELECT 'members.dataset_id', dataset_id FROM members
    WHERE dataset_id IS NOT NULL AND dataset_id NOT IN (SELECT dataset_id FROM datasets)
  UNION ALL SELECT 'members.element_id', element_id FROM members
    WHERE element_table = 'Image' AND element_id IS NOT NULL
      AND element_id NOT IN (SELECT asset_id FROM assets)
  UNION ALL SELECT 'members.element_id', element_id FROM members
    WHERE element_table = 'Dataset' AND element_id IS NOT NULL
      AND element_id NOT IN (SELECT dataset_id FROM datasets)
  UNION ALL SELECT 'runs.workflow_id', workflow_id FROM runs
    WHERE workflow_id IS NOT NULL AND workflow_id NOT IN (SELECT workflow_id FROM workflows))
SELECT relation, value, count(*) AS n FROM refs GROUP BY relation, value"""

FK_VALUE_COUNTS_SQL = """
SELECT run_id AS value, count(*) AS n FROM features GROUP BY run_id"""

RUN_INPUTS_SQL = """
WITH links AS (SELECT DISTINCT run_id, role, asset_id FROM run_assets)
SELECT r.run_id, r.experiment, list_sort(r.overrides) AS overrides,
       coalesce(list_sort(list(l.asset_id) FILTER (WHERE l.role = 'Input')), []::BIGINT[]) AS input_assets,
       coalesce(list_sort(list(l.asset_id) FILTER (WHERE l.role = 'Output')), []::BIGINT[]) AS output_assets
FROM runs r LEFT JOIN links l USING (run_id)
GROUP BY r.run_id, r.experiment, r.overrides"""

ASSET_PRODUCER_CTE = """
WITH outs AS (SELECT DISTINCT asset_id, run_id FROM run_assets WHERE role = 'Output'),
producer AS (
  SELECT o.asset_id, arg_min(r.run_id, (r.created_at, r.run_id)) AS run_id
  FROM outs o JOIN runs r USING (run_id) GROUP BY o.asset_id)"""

ASSET_PRODUCER_SQL = ASSET_PRODUCER_CTE + """
SELECT p.asset_id, p.run_id, r.experiment, r.overrides FROM producer p JOIN runs r USING (run_id)"""

RUN_LINEAGE_SQL = ASSET_PRODUCER_CTE + """,
files AS (
  SELECT asset_id, any_value(filename) AS filename FROM assets
  WHERE asset_table IN ('Execution_Asset', 'Execution_Metadata') GROUP BY asset_id),
parents AS (
  SELECT child_id AS run_id, list_sort(list(DISTINCT parent_id)) AS parent_ids FROM run_edges GROUP BY child_id)
SELECT f.asset_id, f.filename, p.run_id, coalesce(pa.parent_ids, []::BIGINT[]) AS parent_ids,
       w.name AS workflow_name, w.version AS workflow_version
FROM files f JOIN producer p USING (asset_id) LEFT JOIN parents pa USING (run_id)
LEFT JOIN runs r USING (run_id) LEFT JOIN workflows w ON w.workflow_id = r.workflow_id"""

DUPLICATE_OUTPUTS_SQL = """
WITH files AS (
  SELECT asset_id, any_value(md5) AS md5 FROM assets WHERE filename = 'prediction_probs.csv' GROUP BY asset_id),
pairs AS (
  SELECT DISTINCT ra.run_id, f.md5 FROM run_assets ra JOIN files f USING (asset_id) WHERE ra.role = 'Output')
SELECT md5, list_sort(list(run_id)) AS run_ids, count(*) AS n_runs FROM pairs GROUP BY md5 HAVING count(*) >= 2"""

REFERENCE_SQL = {
    "latest_parent_run": LATEST_PARENT_RUN_SQL,
    "child_runs": CHILD_RUNS_SQL,
    "run_asset_coverage": RUN_ASSET_COVERAGE_SQL,
    "run_feature_counts": RUN_FEATURE_COUNTS_SQL,
    "validate_sweep": VALIDATE_SWEEP_SQL,
    "sweep_audit": SWEEP_AUDIT_SQL,
    "dangling_references": DANGLING_REFERENCES_SQL,
    "fk_value_counts": FK_VALUE_COUNTS_SQL,
    "run_inputs": RUN_INPUTS_SQL,
    "asset_producer": ASSET_PRODUCER_SQL,
    "run_lineage": RUN_LINEAGE_SQL,
    "duplicate_outputs": DUPLICATE_OUTPUTS_SQL,
}
