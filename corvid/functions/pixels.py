"""Whole-image byte transforms, vectorised over Arrow batches.

Images are 32x32x3 bytes.  Reordering or scaling 3,072 bytes per row with
per-element SQL array functions is interpreted row by row; here each Arrow
batch becomes one NumPy matrix (rows x 3,072) and is transformed in a single
call, then handed back to the JVM as Arrow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

HEIGHT, WIDTH, CHANNELS = 32, 32, 3
IMAGE_BYTES = HEIGHT * WIDTH * CHANNELS
SLICE_ROWS = 512  # images turned into floats at once, about 6 MB
SCALED = ((np.arange(256) / 255.0 - 0.5) / 0.5).astype(np.float32)


def binary_matrix(arr: pa.Array, width: int) -> np.ndarray:
    """Rows of a binary Arrow array whose values all have ``width`` bytes, as uint8[n, width]."""
    n = len(arr)
    if n == 0:
        return np.zeros((0, width), dtype=np.uint8)
    arr = arr.cast(pa.binary()) if arr.type != pa.binary() else arr
    _, offsets_buf, values_buf = arr.buffers()
    offsets = np.frombuffer(offsets_buf, dtype=np.int32)[arr.offset: arr.offset + n + 1]
    values = np.frombuffer(values_buf, dtype=np.uint8)
    return values[offsets[0]: offsets[-1]].reshape(n, width)


def binary_array(mat: np.ndarray) -> pa.Array:
    """uint8[n, width] back to a binary Arrow array."""
    n, width = mat.shape
    offsets = (np.arange(n + 1, dtype=np.int32) * width)
    return pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(offsets.tobytes()),
                                                   pa.py_buffer(np.ascontiguousarray(mat).tobytes())])


def planar_to_interleaved(mat: np.ndarray, h: int = HEIGHT, w: int = WIDTH, c: int = CHANNELS) -> np.ndarray:
    """out[(y*w+x)*c+k] = in[k*h*w + y*w + x] for every row."""
    return mat.reshape(-1, c, h * w).transpose(0, 2, 1).reshape(-1, h * w * c)


def interleaved_to_planar(mat: np.ndarray, h: int = HEIGHT, w: int = WIDTH, c: int = CHANNELS) -> np.ndarray:
    """Inverse of :func:`planar_to_interleaved`."""
    return mat.reshape(-1, h * w, c).transpose(0, 2, 1).reshape(-1, h * w * c)


def normalized(mat: np.ndarray) -> np.ndarray:
    """Bytes to [-1, 1]: (x/255 - 0.5) / 0.5."""
    return SCALED[mat]


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``SLICE_ROWS``: floats take four times
    the bytes they come from, so whole batches of them would fill a worker."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def float_list_array(mat: np.ndarray) -> pa.Array:
    n, width = mat.shape
    offsets = pa.array(np.arange(n + 1, dtype=np.int32) * width)
    return pa.ListArray.from_arrays(offsets, pa.array(mat.reshape(-1), type=pa.float32()))


def replace_column(batch: pa.RecordBatch, source: str, name: str, values: pa.Array) -> pa.RecordBatch:
    """The batch with ``source`` dropped and ``values`` appended as ``name``."""
    cols = [batch.column(i) for i, f in enumerate(batch.schema) if f.name != source]
    names = [f.name for f in batch.schema if f.name != source]
    return pa.RecordBatch.from_arrays([*cols, values], names=[*names, name])


def map_interleave(source: str, name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            mat = binary_matrix(b.column(source), IMAGE_BYTES)
            yield replace_column(b, source, name, binary_array(planar_to_interleaved(mat)))
    return run


def map_normalize(source: str, name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            mat = binary_matrix(b.column(source), IMAGE_BYTES)
            yield replace_column(b, source, name, float_list_array(normalized(mat)))
    return run


def map_histogram(group: str, source: str):
    """Per batch: how often each byte value occurs in each group and channel."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            mat, groups = binary_matrix(b.column(source), IMAGE_BYTES), b.column(group).to_numpy(zero_copy_only=False)
            for name in set(groups):
                planes = mat[groups == name].reshape(-1, CHANNELS, HEIGHT * WIDTH)
                n = np.stack([np.bincount(planes[:, c].ravel(), minlength=256) for c in range(CHANNELS)])
                channel, value = np.nonzero(n)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(value)), pa.array(channel), pa.array(value), pa.array(
                    n[channel, value])], names=[group, "channel", "value", "n"])
    return run
