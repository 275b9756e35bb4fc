"""Shared fixtures: one local Spark session and DuckDB views of the tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table folders comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import math
import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

TABLES = [
    "ivr_calls", "ivr_modules", "ivr_steps", "reviews", "listings", "country_panel",
    "country_snapshot", "sensor_readings", "students", "bootcamps", "region", "nation",
    "customer", "supplier", "part", "orders", "lineitem", "events", "embeddings",
]


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    builder = (
        SparkSession.builder.master("local[8]")
        .appName("quarry-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="quarry-wh-"))
    )
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="quarry-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return str(data_root() / "odd")


def duck(base_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(base_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    try:
        import decimal
        if isinstance(v, decimal.Decimal):
            return float(f"{float(v):.{digits}g}")
    except Exception:
        pass
    return v


def rows_of_spark(df, digits=9):
    return sorted(
        (tuple(_norm(x, digits) for x in r) for r in df.collect()), key=repr
    )


def rows_of_duck(con, sql, digits=9):
    return sorted(
        (tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall()), key=repr
    )


def assert_same_rows(df, con, sql, digits=9):
    """Compare a Spark result with a DuckDB query as multisets of rows,
    doubles rounded to ``digits`` significant digits."""
    got = rows_of_spark(df, digits)
    want = rows_of_duck(con, sql, digits)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if got != want:
        missing = [r for r in want if r not in got][:3]
        extra = [r for r in got if r not in want][:3]
        raise AssertionError(f"rows differ; missing {missing}; extra {extra}")
