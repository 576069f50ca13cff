"""Shared fixtures: a local Spark session, the test table folders and a DuckDB checker."""

from __future__ import annotations

import glob
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession


def _root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _root()


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    """Small tables with NULLs, repeated rows and repeated keys."""
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables in the test data folder")
    return path


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="pedalcast-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("pedalcast-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", f"{work}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="pedalcast-run-")


def duck_query(data_dir: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` on DuckDB with every table of ``data_dir`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for p in glob.glob(f"{data_dir}/*.parquet"):
        name = os.path.basename(p)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            df[c] = pd.to_datetime(s, utc=True)
        elif s.dtype == object and s.notna().any() and hasattr(s.dropna().iloc[0], "year"):
            df[c] = pd.to_datetime(s, utc=True)
    return df


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-6, ordered: bool = False) -> None:
    """Same columns and the same multiset of rows; floats within ``rel``."""
    actual, expected = _normalise(actual), _normalise(expected)
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    cols = list(actual.columns)
    if not ordered:
        actual = actual.sort_values(cols, na_position="first").reset_index(drop=True)
        expected = expected.sort_values(cols, na_position="first").reset_index(drop=True)
    for c in cols:
        a, e = actual[c], expected[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(e):
            for x, y in zip(a.tolist(), e.tolist()):
                if _text(x) is None or _text(y) is None:
                    assert _text(x) is None and _text(y) is None, f"{c}: {x} vs {y}"
                else:
                    assert abs(float(x) - float(y)) <= rel * (1 + abs(float(y))), f"{c}: {x} vs {y}"
        else:
            left = [_text(v) for v in a.astype(object)]
            right = [_text(v) for v in e.astype(object)]
            assert left == right, f"column {c} differs"


def _text(v) -> str | None:
    """Comparable text of a cell; every kind of missing value becomes None."""
    if v is None or (not isinstance(v, (list, dict, tuple)) and pd.isna(v)):
        return None
    if isinstance(v, (bool,)) or type(v).__name__ == "bool_":
        return str(bool(v))
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    return str(v)
