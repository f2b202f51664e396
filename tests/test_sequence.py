"""Windows over chunks of a key give the same rows as a plain per-key window."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from pricewatch.operators.latest import distinct_by
from pricewatch.operators.sequence import scan_previous
from pricewatch.plans import listings, prices
from pricewatch.plans.common import price_changes
from pricewatch.sources.tables import PRICE_HISTORY, Tables

SPLIT = 6 * 3600 * 1_000_000


def test_previous_price_split_equals_window(spark, odd):
    ph = Tables(spark, odd).price_history
    split = sorted(map(tuple, price_changes(ph, SPLIT).collect()))
    rows = ph.dropDuplicates(["seq"])
    w = Window.partitionBy("product_id").orderBy("observed_at", "seq")
    plain = sorted(map(tuple, rows.select("seq", "product_id", "observed_at", "price",
                                          F.lag("price").over(w).alias("old_price")).collect()))
    assert split == plain


def test_runs_split_equal_unsplit(spark, odd):
    t = Tables(spark, odd)
    a = sorted(map(tuple, prices.price_drop_streaks(t.price_history).collect()))
    b = sorted(map(tuple, prices.price_drop_streaks(t.price_history, SPLIT).collect()))
    assert a == b
    c = sorted(map(tuple, listings.product_name_history(t.listings).collect()))
    d = sorted(map(tuple, listings.product_name_history(t.listings, SPLIT).collect()))
    assert c == d


def test_marker_carry_inclusive(spark):
    df = spark.createDataFrame(
        [(1, i, i % 4 == 0) for i in range(1, 40)] + [(2, 5, False), (2, 6, True)],
        "k bigint, s bigint, m boolean")
    out = scan_previous(df, ["k"], ["s"], F.col("s"), {"s": F.col("s")}, out="p",
                        marker=F.col("m"), inclusive=True, chunk_width=7)
    got = {(r.k, r.s): (r.p.s if r.p else None) for r in out.collect()}
    for (k, s), p in got.items():
        if k == 1:
            assert p == (None if s < 4 else s - s % 4)
    assert got[(2, 5)] is None and got[(2, 6)] == 6


def test_copies_are_dropped_after_the_rows_are_dealt_out(spark, capsys):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "seq bigint, name string")
    once = distinct_by(rows, ["seq"])
    assert sorted(map(tuple, once.collect())) == [(1, "a"), (2, "b")]
    capsys.readouterr()
    once.explain()
    plan = capsys.readouterr().out
    assert "Aggregate" in plan and plan.rfind("Exchange") > plan.rfind("Aggregate")


def test_daily_stats_count_each_sighting_once_without_combining_early(spark, capsys):
    day = dt.datetime(2025, 7, 1, 12)
    history = spark.createDataFrame([(1, 100, day, 1), (1, 100, day, 1), (2, 201, day, 2)], PRICE_HISTORY)
    stats = prices.daily_market_stats(history)
    assert [tuple(r)[1:] for r in stats.collect()] == [(2, 2, 151)]
    capsys.readouterr()
    stats.explain()
    plan = capsys.readouterr().out
    assert plan.rfind("Exchange") > plan.rfind("Aggregate")
