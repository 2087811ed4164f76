"""Shared fixtures: one local Spark session, catalog folders, DuckDB views."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import pytest


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from corvid.session import build_session

    scratch = tempfile.mkdtemp(prefix="run-")
    session = build_session(master="local[4]", shuffle_partitions=8, app_name="corvid-tests",
                            **{"spark.sql.warehouse.dir": f"{scratch}/warehouse"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_dir(), "odd")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(data_dir(), "sf0.001")


CATALOG_TABLES = ["terms", "workflows", "runs", "run_edges", "images", "assets", "run_assets",
                  "features", "predictions", "datasets", "members", "batch_log"]


def duck_connection(root: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in CATALOG_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v):
    """A comparable form of one value (floats kept whole; see ``same``)."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return v
    if isinstance(v, decimal.Decimal):
        return norm(float(v))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _order(x):
    # Floats are ordered by a coarse rounding, so two engines' values that
    # differ in the last bits still sort to the same place.
    if isinstance(x, float):
        x = float(f"{x:.6g}")
    elif isinstance(x, tuple):
        return tuple(_order(y) for y in x)
    return (x is None, str(type(x)), str(x))


def sort_key(row):
    return tuple(_order(x) for x in row)


def same(a, b) -> bool:
    """Equal values; floats equal within a relative 1e-9 (summation order
    differs between engines, so the last bits of a mean may differ)."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    return a == b


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=sort_key)


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, sorted((tuple(norm(v) for v in r) for r in rel.fetchall()), key=sort_key)
