"""Packed image batch files and archives of them.

A batch file is a pickled dict with byte keys: ``data`` (uint8[N, 3072],
channel-planar), ``labels`` (class indexes) and ``filenames``.  An archive is
a gzip tar holding ``data_batch_*`` files (training), ``test_batch`` and
``batches.meta`` (``label_names``).  Files are listed with Spark's
``binaryFile`` source and decoded on the executors, one file per task
(gzip cannot be split, so parallelism comes from many files).

Unpickling admits only the NumPy types an array needs, never arbitrary
classes.
"""

from __future__ import annotations

import io
import pickle
import posixpath
import tarfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from corvid.functions import pixels as px

_ALLOWED = {
    ("numpy.core.multiarray", "_reconstruct"), ("numpy._core.multiarray", "_reconstruct"),
    ("numpy", "ndarray"), ("numpy", "dtype"), ("numpy.core.multiarray", "scalar"),
    ("numpy._core.multiarray", "scalar"), ("_codecs", "encode"),
}


class ArrayUnpickler(pickle.Unpickler):
    """An unpickler that only rebuilds NumPy arrays, dicts, lists and scalars."""

    def find_class(self, module: str, name: str):
        if (module, name) in _ALLOWED:
            return super().find_class(module, name)
        raise pickle.UnpicklingError(f"refusing to load {module}.{name}")


def load_batch(content: bytes) -> dict:
    return ArrayUnpickler(io.BytesIO(content), encoding="bytes").load()


def _get(d: dict, key: str):
    return d.get(key.encode(), d.get(key))


def batch_rows(content: bytes) -> tuple[np.ndarray, list, list]:
    """(data uint8[N, 3072], labels, filenames) of one batch file."""
    d = load_batch(content)
    data = np.asarray(_get(d, "data"), dtype=np.uint8).reshape(-1, px.IMAGE_BYTES)
    labels = list(_get(d, "labels") or [None] * len(data))
    names = [n.decode() if isinstance(n, bytes) else str(n) for n in (_get(d, "filenames") or [])]
    if len(names) < len(data):
        names += [f"img_{i}.png" for i in range(len(names), len(data))]
    return data, labels, names


BATCH_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("batch", T.StringType()),
    T.StructField("position", T.IntegerType()), T.StructField("filename", T.StringType()),
    T.StructField("label_index", T.IntegerType()), T.StructField("data", T.BinaryType())])


def _batch_record(path: str, batch: str, data: np.ndarray, labels: list, names: list) -> pa.RecordBatch:
    n = len(data)
    return pa.RecordBatch.from_arrays(
        [pa.array([path] * n, pa.string()), pa.array([batch] * n, pa.string()),
         pa.array(np.arange(n, dtype=np.int32)), pa.array(names, pa.string()),
         pa.array([None if v is None else int(v) for v in labels], pa.int32()),
         px.binary_array(data)], schema=pa.schema([(f.name, t) for f, t in zip(
             BATCH_SCHEMA.fields, [pa.string(), pa.string(), pa.int32(), pa.string(), pa.int32(), pa.binary()])]))


def _decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        paths, contents = b.column("path").to_pylist(), b.column("content")
        for i, path in enumerate(paths):
            data, labels, names = batch_rows(contents[i].as_py())
            yield _batch_record(path, posixpath.basename(path), data, labels, names)


def read_image_batches(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """One row per image of every batch file under ``path``."""
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(path).select("path", "content")
    return files.mapInArrow(_decode_files, BATCH_SCHEMA)


ARCHIVE_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType()), T.StructField("split", T.StringType()),
    T.StructField("batch", T.StringType()), T.StructField("position", T.IntegerType()),
    T.StructField("filename", T.StringType()), T.StructField("label_index", T.IntegerType()),
    T.StructField("label", T.StringType()), T.StructField("data", T.BinaryType())])


def archive_split(member: str) -> str | None:
    base = posixpath.basename(member)
    if base.startswith("data_batch_"):
        return "train"
    if base == "test_batch":
        return "test"
    return None


def _expand_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out_schema = pa.schema([("archive", pa.string()), ("split", pa.string()), ("batch", pa.string()),
                            ("position", pa.int32()), ("filename", pa.string()),
                            ("label_index", pa.int32()), ("label", pa.string()), ("data", pa.binary())])
    for b in batches:
        paths, contents = b.column("path").to_pylist(), b.column("content")
        for i, path in enumerate(paths):
            members, names = [], []
            with tarfile.open(fileobj=io.BytesIO(contents[i].as_py()), mode="r:gz") as tar:
                for m in tar.getmembers():
                    if not m.isfile():
                        continue
                    base = posixpath.basename(m.name)
                    if base == "batches.meta":
                        meta = load_batch(tar.extractfile(m).read())
                        names = [n.decode() if isinstance(n, bytes) else str(n)
                                 for n in (_get(meta, "label_names") or [])]
                    elif archive_split(m.name):
                        members.append((base, archive_split(m.name), tar.extractfile(m).read()))
            for base, split, content in members:
                data, labels, files = batch_rows(content)
                n = len(data)
                lab = [None if v is None else int(v) for v in labels]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([posixpath.basename(path)] * n, pa.string()), pa.array([split] * n, pa.string()),
                     pa.array([base] * n, pa.string()), pa.array(np.arange(n, dtype=np.int32)),
                     pa.array(files, pa.string()), pa.array(lab, pa.int32()),
                     pa.array([names[v] if v is not None and 0 <= v < len(names) else None for v in lab],
                              pa.string()),
                     px.binary_array(data)], schema=out_schema)


def read_archives(spark: SparkSession, path: str, glob: str = "*.tar.gz") -> DataFrame:
    """One labeled row per image of every archive under ``path``; ``split`` is
    train for ``data_batch_*`` members and test for ``test_batch``."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
             .select("path", "content"))
    return files.mapInArrow(_expand_archives, ARCHIVE_SCHEMA)
