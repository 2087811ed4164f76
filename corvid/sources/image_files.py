"""Folders of image files, read with Spark's ``image`` source.

The source decodes PNG and JPEG on the executors but stores grey images in one
channel and others in BGR(A) order; all become RGB here.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

IMAGE_ROW_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()), T.StructField("channels", T.IntegerType()),
    T.StructField("pixels", T.BinaryType())])


def to_rgb(raw: bytes, channels: int) -> bytes | None:
    """Interleaved grey, BGR or BGRA pixels as RGB: grey repeats, alpha goes.
    None for a file that could not be decoded (it has no channels)."""
    if channels < 1:
        return None
    pixels = np.frombuffer(raw, dtype=np.uint8).reshape(-1, channels)
    return pixels[:, [0, 0, 0] if channels < 3 else [2, 1, 0]].tobytes()


def _to_rgb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        pixels = [to_rgb(d.as_py(), c.as_py()) for d, c in zip(b.column("bgr"), b.column("channels"))]
        yield pa.RecordBatch.from_arrays(
            [b.column("path"), b.column("height"), b.column("width"),
             pa.array([None if p is None else 3 for p in pixels], pa.int32()), pa.array(pixels, pa.binary())],
            names=["path", "height", "width", "channels", "pixels"])


def read_image_folder(spark: SparkSession, path: str) -> DataFrame:
    """(path, height, width, channels, pixels) with RGB-interleaved pixels.

    A file that cannot be decoded keeps its row, with nothing but its path.
    """
    def size(name: str):
        return F.when(F.col("image.nChannels") > 0, F.col(f"image.{name}")).alias(name)

    img = (spark.read.format("image").load(path)
           .select(F.col("image.origin").alias("path"), size("height"), size("width"),
                   F.col("image.nChannels").alias("channels"),
                   F.col("image.data").alias("bgr")))
    return img.mapInArrow(_to_rgb, IMAGE_ROW_SCHEMA)
