"""History loads write date partitions, and a retried load adds no row."""

from __future__ import annotations

from pricewatch.plans import ingest, prices
from pricewatch.session import run_folder
from pricewatch.sources.storage import HistoryStore
from pricewatch.sources.tables import Tables
from pricewatch.streaming.sessions import advance


def test_retried_append_adds_nothing(spark, odd):
    listings = Tables(spark, odd).listings
    store = HistoryStore(spark, run_folder(spark, "append-test"))
    first = ingest.append_history(store, listings, "b1").count()
    assert first == ingest.append_history(store, listings, "b1").count() == store.read().count() > 0
    assert "observed_date" in store.read().columns


def test_compacted_history_is_stored_by_date(spark, odd):
    history = Tables(spark, odd).price_history
    root = run_folder(spark, "compaction-test")
    rows = prices.write_compacted_history(history, root)
    assert sorted(map(tuple, rows.collect())) == sorted(map(tuple, history.select(*rows.columns).distinct().collect()))
    assert "observed_date" in HistoryStore(spark, root).read().columns


def test_budget_digits_of_any_length():
    state = ("budget", 1, None, None)
    assert advance(state, "message", "9" * 5000, 2, None)[0] == state
    assert advance(state, "message", "0" * 5000 + "7", 2, None)[0] == ("brand", 1, 7, None)
