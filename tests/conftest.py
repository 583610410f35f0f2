"""Shared fixtures: one local Spark session, the test-data folder and an SQL comparison helper."""

from __future__ import annotations

import decimal
import math
import os
import tempfile

import duckdb
import pytest

from spokewise.schema import TABLE_NAMES
from spokewise.session import local_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="spokewise-tests")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="spokewise-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """The small copy with nulls, repeated rows and repeated keys, when present."""
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        path = os.path.join(data_root(), "sf0.001")
    return path


def duck_frame(folder: str, sql: str):
    """Run ``sql`` in DuckDB over the nine Parquet tables of ``folder`` registered by name."""
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        return ("f", round(v, 6))
    if hasattr(v, "isoformat"):
        return ("t", v.isoformat()[:10])
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, int):
        return ("i", v)
    return ("s", str(v))


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_pandas(pdf):
    out = []
    for rec in pdf.itertuples(index=False):
        out.append(tuple(_norm(None if (v is not None and not isinstance(v, (str, bytes)) and _isna(v)) else v) for v in rec))
    return out


def _isna(v):
    try:
        import pandas as pd

        r = pd.isna(v)
        return bool(r) if isinstance(r, bool) or hasattr(r, "__bool__") else False
    except (TypeError, ValueError):
        return False


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same_rows(spark_df, pdf, ordered: bool = False, float_tol: float = 1e-6):
    """Compare a Spark result with a pandas frame by columns and rows (as a multiset by default)."""
    assert list(spark_df.columns) == list(pdf.columns), (spark_df.columns, list(pdf.columns))
    a = rows_of_spark(spark_df)
    b = rows_of_pandas(pdf)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    if not ordered:
        a = sorted(a, key=_key)
        b = sorted(b, key=_key)
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if x is None or y is None:
                assert x == y, (ra, rb)
            elif x[0] == "f" or y[0] == "f":
                fx = float(x[1])
                fy = float(y[1])
                assert math.isclose(fx, fy, rel_tol=float_tol, abs_tol=float_tol), (ra, rb)
            else:
                assert x == y, (ra, rb)
