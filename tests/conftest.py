"""Shared fixtures: one local Spark session, the stored test tables, DuckDB views."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from pricewatch.session import build_session

TABLES = ("search_terms", "products", "price_history", "listings", "listing_pages",
          "dialog_events", "search_requests")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="pricewatch-tests", shuffle_partitions=8)
    if not (session.conf.get("spark.checkpoint.dir", None)
            or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pricewatch-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2 ** 53:
            return int(v)
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, (dt.datetime, dt.date)):
        return pd.Timestamp(v).isoformat()
    if hasattr(v, "tolist"):
        return repr([_value(x) for x in v.tolist()])
    if isinstance(v, (list, tuple)):
        return repr([_value(x) for x in v])
    if isinstance(v, bool):
        return v
    if hasattr(v, "item"):
        return _value(v.item())
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    return sorted((tuple(_value(x) for x in r) for r in pdf.astype(object).values.tolist()),
                  key=repr)


def assert_same_rows(spark_df, sql: str, tables_dir: str) -> None:
    """The Spark result equals the SQL's rows, in any order."""
    got = spark_df.toPandas()
    want = duck(tables_dir).execute(sql).df()
    assert list(got.columns) == list(want.columns)
    a, b = rows_of(got), rows_of(want)
    assert len(a) == len(b)
    assert a == b
