"""Shared fixtures: one local Spark session, data folders from TEST_DATA_DIR, DuckDB comparison."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import pytest

from smogline.session import build_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def mid_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="smogline-tests-")
    session = build_session(
        master="local[4]",
        app_name="smogline-tests",
        shuffle_partitions=8,
        extra={
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places) + 0.0
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def duckdb_rows(sql: str, data_dir: str, tables=("fetch_log", "stations", "geocode_log", "forecast_log",
                                                  "model_specs", "network_weights")):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _sig(v):
    if isinstance(v, float):
        return float(f"{v:.9g}")
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def _row_key(row):
    return tuple((v is None, str(type(v)), _sig(v) if v is not None else 0) for v in row)


def assert_same_bag(df, sql: str, data_dir: str, places: int = 6):
    """The Spark result equals the DuckDB statement as a bag of rows.

    Doubles agree to 6 decimal places, or to 9 significant digits for large
    magnitudes where the summation order of the two engines shows.
    """
    cols, ref = duckdb_rows(sql, data_dir)
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(_norm(v, places) for v in r) for r in df.collect()]
    want = [tuple(_norm(v, places) for v in r) for r in ref]
    cg, cw = Counter(got), Counter(want)
    missing = list((cw - cg).elements())
    extra = list((cg - cw).elements())
    if missing or extra:
        missing.sort(key=_row_key)
        extra.sort(key=_row_key)
        ok = len(missing) == len(extra) and all(
            all(_close(a, b) for a, b in zip(m, e)) for m, e in zip(missing, extra)
        )
        assert ok, f"rows differ; missing {missing[:5]} extra {extra[:5]}"
    return len(got)
