"""Catalogue upserts and collector loads: ids, names, idempotence, quarantine."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from pricewatch.plans import catalogue, ingest, listings
from pricewatch.plans.ingest import Store
from pricewatch.session import checkpoint_root
from pricewatch.sources import storage
from pricewatch.sources.tables import LISTINGS, PRODUCTS, Tables

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 6, 1, 12, tzinfo=UTC)


def store(spark) -> Store:
    return Store(spark, f"{checkpoint_root(spark)}/test-store-{uuid.uuid4().hex}")


def cards(spark, rows):
    return spark.createDataFrame(rows, LISTINGS)


def test_upsert_keeps_ids_and_takes_latest_names(spark):
    products = spark.createDataFrame([
        (10, "MSI RTX 4060 old", "https://s/p/1", T0, 5),
        (11, "Palit RTX 4060", "https://s/p/2", None, None),
    ], PRODUCTS)
    batch = cards(spark, [
        ("RTX 4060", "MSI RTX 4060 new", "https://s/p/1", "1 ₽", T0 + dt.timedelta(hours=1), 7),
        ("RTX 4060", "MSI RTX 4060 older", "https://s/p/1", "1 ₽", T0 - dt.timedelta(hours=1), 3),
        ("RTX 4060", "Palit RTX 4060 v2", "https://s/p/2", None, T0, 8),
        ("RTX 4060", "Gainward RTX 4060", "https://s/p/3", "2 ₽", T0, 9),
        ("RTX 4060", "Кабель HDMI", "https://s/p/4", "3 ₽", T0, 10),      # irrelevant
        ("Видеокарта", "RTX 4060 card", "https://s/p/5", "3 ₽", T0, 11),  # one-word term
    ])
    out = {r.link: r for r in catalogue.catalogue_upsert(products, batch).collect()}
    assert set(out) == {"https://s/p/1", "https://s/p/2", "https://s/p/3"}
    assert out["https://s/p/1"].product_id == 10
    assert out["https://s/p/1"].product_name == "MSI RTX 4060 new"
    assert out["https://s/p/2"].product_id == 11 and out["https://s/p/2"].last_seq == 8
    assert out["https://s/p/3"].product_id not in (10, 11)
    again = {r.link: tuple(r) for r in catalogue.catalogue_upsert(
        catalogue.catalogue_upsert(products, batch), batch).collect()}
    assert again == {k: tuple(v) for k, v in out.items()}


def test_late_card_does_not_restore_an_old_name(spark):
    products = spark.createDataFrame([(1, "RTX 5070 new", "https://s/p/1", T0, 100)], PRODUCTS)
    late = cards(spark, [("RTX 5070", "RTX 5070 old", "https://s/p/1", "5 ₽",
                          T0 - dt.timedelta(days=1), 50)])
    row = catalogue.catalogue_upsert(products, late).first()
    assert (row.product_name, row.last_seq) == ("RTX 5070 new", 100)


def test_ingest_twice_appends_nothing_new(spark, sf0001):
    t = Tables(spark, sf0001)
    s = store(spark)
    first = ingest.ingest_listings(s, t.listings, "b1", t.products)
    n = first.count()
    assert n == listings.history_append(t.listings).count()
    catalogue_before = sorted(map(tuple, s.catalogue.read().collect()))
    second = ingest.ingest_listings(s, t.listings, "b1", t.products)
    assert second.count() == n
    assert s.history.read().count() == n
    assert sorted(map(tuple, s.catalogue.read().collect())) == catalogue_before
    ids = s.catalogue.read().select("link", "product_id")
    joined = first.join(ids, ["link", "product_id"], "left_anti")
    assert joined.count() == 0


def test_rejected_cards_are_quarantined(spark):
    s = store(spark)
    products = spark.createDataFrame([], PRODUCTS)
    batch = cards(spark, [
        ("RTX 4060", None, "https://s/p/1", "1 ₽", T0, 1),
        ("RTX 4060", "RTX 4060", None, "1 ₽", T0, 2),
        ("RTX", "RTX 4060", "https://s/p/3", "1 ₽", T0, 3),
        ("RTX 4060", "RTX 5090", "https://s/p/4", "1 ₽", T0, 4),
        ("RTX 4060", "RTX 4060", "https://s/p/5", "нет", T0, 5),
        ("RTX 4060", "RTX 4060", "https://s/p/6", "7 ₽", T0, 6),
    ])
    appended = ingest.ingest_listings(s, batch, "q", products)
    assert [(r.seq, r.price) for r in appended.collect()] == [(6, 7)]
    q = spark.read.parquet(s.quarantine)
    assert sorted(r.status for r in q.collect()) == ["bad_term", "irrelevant", "missing_link",
                                                     "missing_name"]
    assert {r.link for r in s.catalogue.read().collect()} == {"https://s/p/5", "https://s/p/6"}


def test_catalogue_integrity_check_counts_violations(spark):
    bad = spark.createDataFrame([
        (1, "a", "l1", T0, 1), (1, "  ", "l2", None, 2), (2, None, "l2", T0, None),
    ], PRODUCTS)
    got = {r.check_name: r.violations for r in catalogue.catalogue_integrity_check(bad).collect()}
    assert got == {"duplicate_id": 2, "duplicate_link": 2, "blank_name": 2, "partial_mark": 2}


def test_upsert_ids_are_unique_on_stored_tables(spark, sf001):
    t = Tables(spark, sf001)
    out = catalogue.catalogue_upsert(t.products, t.listings)
    assert out.count() == out.select("product_id").distinct().count()
    assert out.count() == out.select("link").distinct().count()
    assert out.where(F.col("product_id").isNull()).count() == 0


def test_page_ingest_appends_valid_priced_cards_once(spark, sf0001):
    from pricewatch.functions.prices import parse_price_text
    from pricewatch.functions.search import is_relevant
    from pricewatch.plans import pages
    t = Tables(spark, sf0001)
    s = store(spark)
    first = ingest.page_ingest(s, t.listing_pages, "p1", t.products)
    extracted = pages.extract_listings(t.listing_pages)
    valid_priced = (extracted
                    .where(is_relevant(F.col("search_term"), F.col("product_name"), F.col("link")))
                    .select("url", "position", "link",
                            parse_price_text(F.col("price_text")).alias("price"), "observed_at")
                    .where(F.col("price").isNotNull()))
    got = sorted(map(tuple, first.select("url", "position", "link", "price", "observed_at")
                     .collect()))
    assert got == sorted(map(tuple, valid_priced.collect()))
    # Every row carries its link's id in the new snapshot; known links keep their old ids.
    published = s.catalogue.read().select("link", "product_id")
    assert first.join(published, ["link", "product_id"], "left_anti").count() == 0
    moved = (t.products.select("link", F.col("product_id").alias("old_id"))
             .join(published, "link").where(F.col("old_id") != F.col("product_id")))
    assert moved.count() == 0
    # A rerun of the same pages appends nothing.
    second = ingest.page_ingest(s, t.listing_pages, "p1", t.products)
    assert second.count() == len(got)
    assert s.history.read().count() == len(got)
    # So does a new batch with the same pages.
    assert ingest.page_ingest(s, t.listing_pages, "p2", t.products).count() == 0
    assert s.history.read().count() == len(got)


def test_a_repaired_row_does_not_hide_a_new_violation(spark):
    old = spark.createDataFrame([(1, "a", "l1", T0, None), (2, "b", "l2", T0, None)], PRODUCTS)
    storage.check_catalogue(old, old)
    swapped = spark.createDataFrame([(1, "a", "l1", T0, 1), (2, "b", "l2", T0, None), (3, " ", "l3", T0, 4),
                                     (4, "d", "l4", None, 7)], PRODUCTS)
    with pytest.raises(storage.CatalogueError, match="'partial_mark': 1"):
        storage.check_catalogue(swapped, old)
    with pytest.raises(storage.CatalogueError):
        storage.check_catalogue(old)
