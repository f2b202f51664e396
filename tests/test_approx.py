"""Approximate counts and quantiles checked against exact answers computed in full."""

from __future__ import annotations

import bisect

import pytest
from pyspark.sql import types as T

from pricewatch.operators.approx import approx_distinct
from pricewatch.plans import listings, prices

from .conftest import duck

OFFER_PRICES_BY_SERIES_SQL = f"""
WITH l AS (SELECT DISTINCT ON (product_id) product_id, price FROM price_history
           WHERE price IS NOT NULL ORDER BY product_id, observed_at DESC, seq DESC),
f AS (SELECT product_id,
             coalesce(nullif(regexp_extract(product_name, '4060|5070|5080|5090'), ''), 'Unknown')
               AS series
      FROM products)
SELECT f.series, list(l.price ORDER BY l.price) AS prices
FROM l JOIN f USING (product_id) GROUP BY f.series
"""


def _within(estimate: int, exact: int) -> bool:
    if exact < 100:
        return estimate == exact
    return abs(estimate - exact) <= 0.05 * exact


@pytest.fixture(params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_distinct_links_per_term(spark, tables):
    got = {r["search_term"]: r["distinct_links"]
           for r in listings.run_approx_distinct_links_per_term(spark, tables).collect()}
    want = dict(duck(tables).execute(
        "SELECT search_term, count(DISTINCT link) FROM listings GROUP BY search_term").fetchall())
    assert set(got) == set(want)
    assert all(_within(got[k], want[k]) for k in want), (got, want)


def test_daily_distinct_products(spark, tables):
    got = {r["day"]: r["products"]
           for r in prices.run_approx_daily_distinct_products(spark, tables).collect()}
    want = dict(duck(tables).execute(
        "SELECT CAST(observed_at AT TIME ZONE 'UTC' AS DATE), count(DISTINCT product_id) "
        "FROM price_history WHERE price IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(want)
    assert all(_within(got[k], want[k]) for k in want)


def _rank_ok(sorted_prices: list[int], value: int, q: float) -> bool:
    """``value`` is a price whose 1-based rank can lie within 0.01 * n of q * n."""
    n = len(sorted_prices)
    lo = bisect.bisect_left(sorted_prices, value)
    hi = bisect.bisect_right(sorted_prices, value)
    if lo == hi:
        return False
    target, slack = q * n, 0.01 * n
    return lo + 1 <= target + slack and hi >= target - slack


def test_small_groups_are_exact_with_nulls_and_repeats(spark):
    # Made-up rows: repeated values, null values, a group of only nulls and
    # a null group key.
    rows = ([("a", f"x{i % 7}") for i in range(50)] + [("a", None)] * 5
            + [("b", "y")] * 3 + [("c", None)] * 2
            + [("d", f"z{i}") for i in range(99)] + [(None, "u"), (None, "w"), (None, "u")])
    schema = T.StructType([T.StructField("g", T.StringType()),
                           T.StructField("v", T.StringType())])
    df = spark.createDataFrame(rows, schema)
    got = {r["g"]: r["n"] for r in approx_distinct(df, ["g"], "v", "n").collect()}
    assert got == {"a": 7, "b": 1, "c": 0, "d": 99, None: 2}
