"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the TEST_DATA_DIR
environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from affinity.session import build_session

PROJECT_TABLES = ["route_log", "route_catalog", "climb_ratings", "member_conditions",
                  "member_flags", "condition_labels", "log_deliveries"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="affinity-test-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session("local[4]", "affinity-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.affinity.output.dir": os.path.join(scratch, "out"),
        "spark.driver.memory": "6g",
        "spark.eventLog.enabled": "false",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return os.path.join(data_root(), "sf0.01")


def duck(tables_dir: str):
    import duckdb
    con = duckdb.connect()
    con.execute("set timezone = 'UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    return v


def rows_of(df_rows, places=6):
    return sorted((tuple(_norm(v, places) for v in r) for r in df_rows), key=repr)


def assert_same_rows(spark_df, sql, tables_dir, places=6):
    """The Spark result and the DuckDB result hold the same bag of rows (doubles rounded)."""
    cols = spark_df.columns
    got = rows_of([tuple(r) for r in spark_df.collect()], places)
    con = duck(tables_dir)
    rel = con.sql(sql)
    assert [c.lower() for c in rel.columns] == [c.lower() for c in cols], (rel.columns, cols)
    want = rows_of(rel.fetchall(), places)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert _close(g, w, places), (g, w)


def _close(a, b, places):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if abs(x - y) > 10 ** (-places + 1):
                return False
        elif hasattr(x, "hour") and hasattr(y, "hour"):
            if x.replace(tzinfo=None) != y.replace(tzinfo=None):
                return False
        elif x != y:
            return False
    return True
