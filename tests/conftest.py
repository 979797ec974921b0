"""Shared fixtures: one local SparkSession, the test-data folders and a DuckDB oracle."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest

from weft.session import build_session

TABLES = ["patrons", "tailors", "garment_models", "fabrics", "tailoring_orders", "order_costs", "material_uses",
          "performances", "cast_roles", "spectators", "tickets", "observations", "http_exchanges", "customer", "nation", "region",
          "supplier", "part", "orders", "lineitem", "events", "embeddings", "labels"]


def data_root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="weft-tests-")
    session = build_session("local[4]", "weft-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root() -> str:
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def tiny_root() -> str:
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def odd_root() -> str:
    return data_root("odd")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, date):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same(actual: list[tuple], expected: list[tuple], ordered: bool = False, tol: float = 1e-6):
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} != {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_key)
        expected = sorted(expected, key=_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"row {i}: widths differ {a} vs {e}"
        for x, y in zip(a, e):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert abs(x - y) <= tol * max(1.0, abs(y)), f"row {i}: {a} != {e}"
            else:
                assert x == y, f"row {i}: {a} != {e}"


def compare_with_sql(spark_df, sql: str, root: str, ordered: bool = False, tol: float = 1e-6):
    expected = [tuple(_norm(x) for x in r) for r in duck(root).execute(sql).fetchall()]
    assert_same(rows_of(spark_df), expected, ordered=ordered, tol=tol)
