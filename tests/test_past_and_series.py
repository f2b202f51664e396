"""Prices at past moments, alerts, backtests and the whole refresh."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricewatch.plans import alerts, common, ingest, price_states, prices, refresh
from pricewatch.session import run_folder
from pricewatch.sources.tables import PRICE_HISTORY, PRODUCTS, Tables


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("as_of", ["2025-08-01T00:00:00", "2025-08-01T12:00:00", "2025-11-30T23:59:59", "2026-03-05T00:00:00",
                                   "2025-06-01T06:00:00"])
def test_stored_states_answer_like_the_whole_history(spark, odd, as_of):
    t = Tables(spark, odd)
    states = price_states.PriceStates(spark, run_folder(spark, "states"))
    states.write(t.price_history)
    assert rows(states.latest_prices_as_of(t.price_history, as_of)) == rows(
        common.latest_prices_as_of(t.price_history, as_of))
    assert rows(states.recent_price_drops(t.price_history, t.products, as_of)) == rows(
        prices.recent_price_drops(t.price_history, t.products, as_of))


def test_an_alert_is_the_first_later_sighting_that_fits(spark):
    """Made-up requests: one met at once, one met later, one never."""
    at = lambda day, second=0: dt.datetime(2025, 7, day, 0, 0, second, tzinfo=dt.timezone.utc)
    products = spark.createDataFrame([(1, "MSI RTX 5070 8 ГБ", "l1", None, None), (2, "Palit RTX 5070", "l2", None, None)],
                                     PRODUCTS)
    history = spark.createDataFrame([(1, 500, at(1), 1), (1, 300, at(2, 30), 2), (1, 100, at(2, 20), 3), (2, 200, at(2, 20), 4),
                                     (1, 90, at(25), 5), (1, None, at(26), 6)], PRICE_HISTORY)
    requests = spark.createDataFrame(
        [(1, 7, at(1, 5), "500", "msi", None), (2, 7, at(2, 10), "250", "", ""), (3, 8, at(2, 20), "100", "MSI", "8 ГБ"),
         (4, 8, at(1), "50", "msi", ""), (5, 8, at(1), "5o", "", "")],
        "request_id bigint, user_id bigint, requested_at timestamp, budget_text string, brand string, vram string")
    found = alerts.search_alerts(requests, products, history)
    assert rows(found.select("request_id", "product_id", "price", "brand_label", "vram_label")) == [
        (2, 1, 100, "ЛЮБОЙ БРЕНД", "ЛЮБОЙ ОБЪЕМ")]
    later = alerts.search_alerts(requests.where("request_id = 3").withColumn("budget_text", F.lit("95")), products, history)
    assert rows(later.select("request_id", "price", "brand_label", "vram_label")) == [(3, 90, "MSI", "8 ГБ")]


def test_pages_load_once_after_a_stop_at_any_step(spark, sf0001, monkeypatch):
    t = Tables(spark, sf0001)
    pages = t.listing_pages.limit(3).checkpoint()
    whole = ingest.page_ingest(ingest.Store(spark, run_folder(spark, "pages")), pages, "p1", t.products).count()
    store = ingest.Store(spark, run_folder(spark, "pages"))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(ingest.BatchLog, "record", stop)
        with pytest.raises(RuntimeError):
            ingest.page_ingest(store, pages, "p1", t.products)
    assert store.history.read().count() == 0
    assert ingest.page_ingest(store, pages, "p2", t.products).count() == whole
    assert ingest.page_ingest(store, pages, "p1", t.products).count() == 0
    assert store.history.read().count() == whole


def test_batch_ids_that_look_like_numbers_stay_apart(spark):
    store = ingest.HistoryStore(spark, run_folder(spark, "history"))
    for batch, price in (("1", 10), ("01", 20)):
        store.append(spark.createDataFrame([(5, price, dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc), price)], PRICE_HISTORY),
                     batch)
    assert [r["price"] for r in store.read_batch("1").collect()] == [10]
    assert [r["price"] for r in store.read_batch("01").collect()] == [20]
