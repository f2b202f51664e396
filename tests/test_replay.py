"""Replaying cards day by day gives the one-shot upsert, and resumes after a stop."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from pricewatch.plans import catalogue, ingest
from pricewatch.plans.ingest import Store
from pricewatch.session import checkpoint_root
from pricewatch.sources.tables import Tables


def test_replay_equals_single_upsert_and_resumes(spark, odd):
    t = Tables(spark, odd)
    store = Store(spark, f"{checkpoint_root(spark)}/replay-{uuid.uuid4().hex}")
    cutoff = t.listings.agg(F.expr("percentile_approx(unix_micros(observed_at), 0.5)")).first()[0]
    first_half = t.listings.where(F.unix_micros("observed_at") < cutoff)
    ingest.incremental_catalogue_replay(store, t.products, first_half)
    resumed = ingest.incremental_catalogue_replay(store, t.products, t.listings)
    once = catalogue.catalogue_upsert(t.products, t.listings)
    cols = list(catalogue.UPSERT_COLUMNS)
    assert sorted(map(tuple, resumed.select(*cols).collect())) == \
        sorted(map(tuple, once.select(*cols).collect()))


def test_replay_keeps_published_ids_and_survives_days_without_cards(spark, odd):
    t = Tables(spark, odd)
    store = Store(spark, f"{checkpoint_root(spark)}/replay-{uuid.uuid4().hex}")
    nothing = ingest.incremental_catalogue_replay(store, t.products, t.listings.limit(0))
    assert nothing.count() == t.products.count()
    cutoff = t.listings.agg(F.expr("percentile_approx(unix_micros(observed_at), 0.5)")).first()[0]
    first_half = t.listings.where(F.unix_micros("observed_at") < cutoff)
    ingest.incremental_catalogue_replay(store, t.products, first_half)
    # Give the published new links other ids than their links would draw.
    last = max(int(r["path"].rsplit("=")[-1]) for r in spark.read.json(f"{store.root}/daily/_manifest").collect())
    day = f"{store.root}/daily/day={last}"
    rows = spark.read.parquet(day).join(t.products.select("link", F.lit(1).alias("old")), "link", "left")
    moved = rows.withColumn("product_id", F.when(F.col("old").isNull(), -F.col("product_id"))
                            .otherwise(F.col("product_id"))).drop("old").checkpoint()
    moved.write.mode("overwrite").parquet(day)
    resumed = ingest.incremental_catalogue_replay(store, t.products, t.listings)
    assert moved.where("product_id < 0").count() > 0
    assert moved.join(resumed, ["link", "product_id"], "left_anti").count() == 0


def test_replay_keeps_the_blocks_before_a_stop(spark, odd, monkeypatch):
    t = Tables(spark, odd)
    store = Store(spark, f"{checkpoint_root(spark)}/replay-{uuid.uuid4().hex}")
    real, calls = ingest._daily_snapshots, []

    def stop_in_third_block(base, cards):
        calls.append(1)
        if len(calls) == 3:
            raise RuntimeError("stopped")
        return real(base, cards)

    monkeypatch.setattr(ingest, "_daily_snapshots", stop_in_third_block)
    with pytest.raises(RuntimeError, match="stopped"):
        ingest.incremental_catalogue_replay(store, t.products, t.listings, block_days=50)
    published = spark.read.json(f"{store.root}/daily/_manifest").count()
    assert published > 50
    resumed = ingest.incremental_catalogue_replay(store, t.products, t.listings, block_days=50)
    assert spark.read.json(f"{store.root}/daily/_manifest").count() > published
    once = catalogue.catalogue_upsert(t.products, t.listings)
    cols = list(catalogue.UPSERT_COLUMNS)
    assert sorted(map(tuple, resumed.select(*cols).collect())) == \
        sorted(map(tuple, once.select(*cols).collect()))


def test_daily_catalogues_are_right_and_never_shuffled(spark):
    at = "timestamp'2025-06-0{} 10:00:00Z'".format
    base = spark.sql(f"""SELECT * FROM VALUES (1L, 'old a', 'a', {at(1)}, 1L), (2L, 'old b', 'b', {at(3)}, 9L)
                         AS t(product_id, product_name, link, last_seen_at, last_seq)""")
    cards = spark.sql(f"""SELECT * FROM VALUES (2, 'a', 'a2', {at(2)}, 2L), (2, 'a', 'a2', {at(2)}, 2L),
                          (2, 'b', 'late', {at(2)}, 3L), (3, 'c', 'c3', {at(3)}, 4L), (5, 'a', 'a5', {at(5)}, 5L)
                          AS t(day, link, product_name, observed_at, seq)""")
    daily = ingest._daily_snapshots(base, cards)
    assert "Exchange" not in daily._jdf.queryExecution().executedPlan().toString()
    names = {}
    for r in daily.collect():
        names.setdefault(r["day"], {})[r["link"]] = (r["product_name"], r["last_seq"])
    assert names == {2: {"a": ("a2", 2), "b": ("old b", 9)},
                     3: {"a": ("a2", 2), "b": ("old b", 9), "c": ("c3", 4)},
                     5: {"a": ("a5", 5), "b": ("old b", 9), "c": ("c3", 4)}}
