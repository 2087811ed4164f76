"""Pixel layouts, quarantine, batch files, archives and prediction files."""

from __future__ import annotations

import io
import os
import pickle
import struct
import tarfile
import tempfile
import zlib

import numpy as np
import pyarrow as pa
import pytest

from corvid.functions import pixels as px
from corvid.sources import batches
from corvid.sources.image_files import read_image_folder

TERMS = "vocabulary string, name string, ordinal int"
IMAGES = "archive string, batch string, position int, filename string, label_index int, data binary"


def test_planar_to_interleaved_by_hand():
    planar = np.arange(12, dtype=np.uint8).reshape(1, 12)
    out = px.planar_to_interleaved(planar, h=2, w=2, c=3)
    assert out.tolist() == [[0, 4, 8, 1, 5, 9, 2, 6, 10, 3, 7, 11]]
    assert px.interleaved_to_planar(out, h=2, w=2, c=3).tolist() == planar.tolist()


def test_large_batches_are_scaled_in_slices():
    """Floats of a few hundred images at most exist at once, however many rows a batch has."""
    mat = np.random.default_rng(0).integers(0, 256, (1300, px.IMAGE_BYTES), dtype=np.uint8)
    batch = pa.RecordBatch.from_arrays([pa.array(range(1300)), px.binary_array(mat)], names=["id", "data"])
    got = list(px.map_normalize("data", "values")(iter([batch, batch.slice(0, 0)])))
    assert max(b.num_rows for b in got) <= px.SLICE_ROWS and [i for b in got for i in b["id"].to_pylist()] == list(range(1300))
    values = np.concatenate([b["values"].flatten().to_numpy() for b in got]).reshape(mat.shape)
    assert (values == ((mat / 255 - 0.5) / 0.5).astype(np.float32)).all()


def _batch(n: int, first_label: int) -> bytes:
    data = np.arange(n * 3072, dtype=np.uint32).astype(np.uint8).reshape(n, 3072)
    return pickle.dumps({b"data": data, b"labels": list(range(first_label, first_label + n)),
                         b"filenames": [f"img_{first_label + i}.png".encode() for i in range(n)],
                         b"batch_label": b"test"})


def test_batch_files_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    with open(os.path.join(folder, "data_batch_1"), "wb") as fh:
        fh.write(_batch(4, 0))
    rows = batches.read_image_batches(spark, folder).orderBy("position").collect()
    assert [r["label_index"] for r in rows] == [0, 1, 2, 3]
    assert [r["filename"] for r in rows] == ["img_0.png", "img_1.png", "img_2.png", "img_3.png"]
    assert all(len(r["data"]) == 3072 for r in rows)


def test_unpickler_refuses_other_classes():
    # made up for the test: a pickle that would build an arbitrary object
    payload = pickle.dumps({"x": __import__("collections").OrderedDict()})
    with pytest.raises(pickle.UnpicklingError):
        batches.load_batch(payload)


def test_archives_split_and_label(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w:gz") as tar:
        members = [("data_batch_1", _batch(2, 0)), ("data_batch_2", _batch(2, 2)), ("test_batch", _batch(2, 4)),
                   ("batches.meta", pickle.dumps({b"label_names": [b"barge", b"bison", b"crane",
                                                                   b"ferret", b"glider", b"lorry"]}))]
        for name, content in members:
            info = tarfile.TarInfo(f"image-batches/{name}")
            info.size = len(content)
            tar.addfile(info, io.BytesIO(content))
    with open(os.path.join(folder, "one.tar.gz"), "wb") as fh:
        fh.write(buf.getvalue())
    rows = batches.read_archives(spark, folder).collect()
    assert sum(r["split"] == "train" for r in rows) == 4 and sum(r["split"] == "test" for r in rows) == 2
    labels = {r["filename"]: r["label"] for r in rows}
    assert labels["img_0.png"] == "barge" and labels["img_2.png"] == "crane" and labels["img_4.png"] == "glider"


def _png(pixels: bytes, channels: int) -> bytes:
    """A picture two pixels wide and one high."""
    def chunk(kind: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

    header = struct.pack(">IIBBBBB", 2, 1, 8, {1: 0, 3: 2, 4: 6}[channels], 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(b"\0" + pixels)) + chunk(b"IEND", b"")


def test_every_image_becomes_rgb_and_unreadable_ones_keep_a_row(spark, tmp_path):
    files = {"grey.png": _png(bytes([7, 9]), 1), "colour.png": _png(bytes([1, 2, 3, 4, 5, 6]), 3),
             "alpha.png": _png(bytes([1, 2, 3, 255, 4, 5, 6, 255]), 4),
             "broken.png": b"made up for the test: not a picture"}
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    got = {os.path.basename(r["path"]): r for r in read_image_folder(spark, str(tmp_path)).collect()}
    assert bytes(got["grey.png"]["pixels"]) == bytes([7, 7, 7, 9, 9, 9])
    assert bytes(got["colour.png"]["pixels"]) == bytes(got["alpha.png"]["pixels"]) == bytes([1, 2, 3, 4, 5, 6])
    assert got["alpha.png"]["channels"] == 3 and (got["alpha.png"]["height"], got["alpha.png"]["width"]) == (1, 2)
    assert tuple(got["broken.png"])[1:] == (None, None, None, None)
