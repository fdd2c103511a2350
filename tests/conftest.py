"""Shared fixtures: one local Spark session, test-table folders, and result comparison."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="candleworks-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("candleworks-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, below $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, datetime):
        return v.timestamp()
    if isinstance(v, list):
        return tuple(v)
    return v


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(got_rows, want_rows, rel=1e-9, abs_=1e-12):
    """Compare two row sets ignoring order; doubles within a relative tolerance."""
    got = sorted([tuple(_norm(v) for v in r) for r in got_rows], key=_sort_key)
    want = sorted([tuple(_norm(v) for v in r) for r in want_rows], key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=abs_), (g, w)
            else:
                assert a == b, (g, w)


def duckdb_rows(sql: str, tables_dir: str, tables=("klines", "trades", "kline_pages", "kline_csv_lines", "agg_trades")):
    """Run reference SQL in DuckDB over the Parquet tables registered as views."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    res = con.execute(sql)
    cols = [c[0] for c in res.description]
    return cols, res.fetchall()
