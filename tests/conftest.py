"""Shared fixtures: a local Spark session and DuckDB comparison helpers.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = (
        SparkSession.builder.master("local[*]")
        .appName("logbrook-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def sf001(request) -> str:
    """The sf0.01 tables, and their odd-rows copy (nulls, repeats, repeated keys)."""
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture()
def scratch(spark) -> str:
    """A fresh folder under the session's shared folder."""
    from logbrook.session import run_dir

    return run_dir(spark, "test")


def plan_text(df) -> str:
    """The physical plan of a DataFrame, with the joins that Spark starts from."""
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def plans_of(monkeypatch):
    """Lists the plans of the tables that the given modules store from now on."""

    def watch(*modules) -> list[str]:
        plans = []
        for module in modules:
            keep = module.stored
            monkeypatch.setattr(module, "stored", lambda df, name, keep=keep: plans.append(plan_text(df)) or keep(df, name))
        return plans

    return watch


def duck(sql: str, data_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for p in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(p)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple]):
    a = Counter(tuple(_norm(v) for v in r) for r in actual)
    e = Counter(tuple(_norm(v) for v in r) for r in expected)
    missing = e - a
    extra = a - e
    assert not missing and not extra, (
        f"{len(actual)} vs {len(expected)} rows; missing {list(missing.items())[:5]}; "
        f"extra {list(extra.items())[:5]}"
    )
