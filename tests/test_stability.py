"""Volatility and survival against their reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from pricewatch.plans import stability
from pricewatch.sources.tables import PRICE_HISTORY

from .conftest import assert_same_rows


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_reference_sql(spark, tables, request):
    path = request.getfixturevalue(tables)
    assert_same_rows(stability.run_price_volatility(spark, path), stability.PRICE_VOLATILITY_SQL, path)
    assert_same_rows(stability.run_stock_survival(spark, path), stability.STOCK_SURVIVAL_SQL, path)


def test_window_ends_and_free_products(spark):
    day = dt.datetime(2025, 9, 1)
    rows = [(1, 10, day, 1), (1, 20, day + dt.timedelta(days=30), 2), (1, 99, day - dt.timedelta(seconds=1), 0),
            (1, None, day + dt.timedelta(days=3), 3), (2, 0, day, 4), (3, 7, day, 5), (3, 7, day, 6), (3, 7, day, 6)]
    got = {r["product_id"]: tuple(r)[1:] for r in stability.price_volatility(
        spark.createDataFrame(rows, PRICE_HISTORY), day + dt.timedelta(days=30)).collect()}
    assert got == {1: (2, 1, 15.0, 5 / 15), 2: (1, 0, 0.0, None), 3: (2, 0, 7.0, 0.0)}
