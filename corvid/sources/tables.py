"""Catalog tables with explicit schemas.

Every table is read with its declared schema, so a file whose columns drift
fails loudly instead of being silently re-typed, and Catalyst can prune
columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D, _F = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.FloatType()
_TS, _B = T.TimestampType(), T.BinaryType()
_STRS = T.ArrayType(T.StringType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Class names of the image vocabulary, in ordinal order, as the prediction
# files name their probability columns (prob_<class>).
PREDICTION_CLASSES = ("barge", "bison", "crane", "ferret", "glider",
                      "lorry", "moth", "newt", "sloop", "tram")

SCHEMAS: dict[str, T.StructType] = {
    "terms": _schema(("term_id", _L), ("vocabulary", _S), ("name", _S), ("description", _S),
                     ("synonyms", _STRS), ("ordinal", _I)),
    "workflows": _schema(("workflow_id", _L), ("name", _S), ("types", _STRS), ("url", _S),
                         ("checksum", _S), ("version", _S)),
    "runs": _schema(("run_id", _L), ("workflow_id", _L), ("status", _S), ("status_detail", _S),
                    ("description", _S), ("duration_s", _D), ("created_at", _TS),
                    ("overrides", _STRS), ("experiment", _S)),
    "run_edges": _schema(("parent_id", _L), ("child_id", _L)),
    "images": _schema(("archive", _S), ("batch", _S), ("position", _I), ("filename", _S),
                      ("label_index", _I), ("data", _B)),
    "assets": _schema(("asset_id", _L), ("asset_table", _S), ("filename", _S), ("length", _L),
                      ("url", _S), ("md5", _S), ("description", _S), ("created_at", _TS)),
    "run_assets": _schema(("run_id", _L), ("asset_id", _L), ("kind", _S), ("role", _S)),
    "features": _schema(("item_id", _L), ("run_id", _L), ("label", _S), ("confidence", _F),
                        ("created_at", _TS)),
    "predictions": _schema(("run_id", _L), ("image_rid", _L), ("predicted_class", _S),
                           ("confidence", _D),
                           *[(f"prob_{c}", _D) for c in PREDICTION_CLASSES]),
    "datasets": _schema(("dataset_id", _L), ("name", _S), ("description", _S), ("types", _STRS),
                        ("version", _S), ("version_seq", _L), ("created_at", _TS)),
    "members": _schema(("dataset_id", _L), ("element_table", _S), ("element_id", _L),
                       ("added_in", _L), ("removed_in", _L)),
    "batch_log": _schema(("run_id", _L), ("epoch", _I), ("phase", _S), ("batch", _I),
                         ("n_rows", _I), ("n_labeled", _I), ("loss", _D), ("n_correct", _I),
                         ("logged_at", _TS)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one catalog table from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Catalog:
    """The catalog tables under one folder, read lazily and at most once each."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
