"""Work is dealt out by the size of the tables, and long spans are cut without a detour."""

from __future__ import annotations

import datetime as dt

from pricewatch.operators import latest
from pricewatch.plans import  prices
from pricewatch.session import run_folder
from pricewatch.sources.storage import HistoryStore
from pricewatch.sources.tables import PRICE_HISTORY

DAY = dt.datetime(2025, 7, 1, 12)


def plan_of(df, capsys):
    """The plan as it was before the first run."""
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.split("Initial Plan")[-1]


def test_more_rows_get_more_tasks(spark):
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = spark.range(1000)
    assert latest.tasks_for(rows) == least
    assert latest.tasks_for(rows, rows_per_task=7) == max(least, 143)


def test_daily_stats_are_dealt_out_by_the_number_of_sightings(spark, capsys, monkeypatch):
    monkeypatch.setattr(prices, "tasks_for", lambda stored: 37)
    history = spark.createDataFrame([(1, 100, DAY, 1), (1, 100, DAY, 1), (1, 103, DAY, 3), (2, 201, DAY, 2)], PRICE_HISTORY)
    stats = prices.daily_market_stats(history)
    assert [tuple(r)[1:] for r in stats.collect()] == [(3, 2, 135)]
    assert plan_of(stats, capsys).count(", 37), REPARTITION_BY_NUM") == 2


def test_a_day_of_appended_history_is_not_scattered_over_files(spark):
    store = HistoryStore(spark, run_folder(spark, "history"))
    rows = spark.createDataFrame([(i, 100, DAY + dt.timedelta(days=i % 3), i) for i in range(300)], PRICE_HISTORY)
    store.append(rows.repartition(6), "cards")
    assert len(store.read().inputFiles()) == 3
    assert store.read().count() == 300
