"""Shared fixtures: one local Spark session, the test-table folders and a frame comparison."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

from fairway.session import build_session
from fairway.sources.tables import RAW_TABLES


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        "local[*]", 8,
        **{"spark.sql.warehouse.dir": f"{scratch}/warehouse", "spark.driver.memory": "8g"},
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = f"{tables_dir}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            s = out[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]").astype("int64")
    return out


def _same(a, b, tol: float) -> bool:
    a_null = a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NA or a is pd.NaT
    b_null = b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NA or b is pd.NaT
    if a_null or b_null:
        return a_null and b_null
    if isinstance(a, (float, np.floating)) or isinstance(b, (float, np.floating)):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if isinstance(a, (np.bool_, bool)) or isinstance(b, (np.bool_, bool)):
        return bool(a) == bool(b)
    if isinstance(a, (int, np.integer)) and isinstance(b, (int, np.integer)):
        return int(a) == int(b)
    return a == b


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str], tol: float = 1e-9) -> None:
    """Same rows (matched by key) and the same values in every column of ``actual``."""
    assert set(actual.columns) <= set(expected.columns), set(actual.columns) - set(expected.columns)
    expected = expected[list(actual.columns)]
    actual, expected = _normalise(actual), _normalise(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = actual.sort_values(keys, kind="stable").reset_index(drop=True)
    e = expected.sort_values(keys, kind="stable").reset_index(drop=True)
    bad = []
    for c in actual.columns:
        for i, (x, y) in enumerate(zip(a[c].tolist(), e[c].tolist())):
            if not _same(x, y, tol):
                bad.append((c, i, x, y, a.loc[i, keys].tolist()))
                break
    assert not bad, f"mismatches (column, row, actual, expected, key): {bad[:10]}"
