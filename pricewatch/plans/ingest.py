"""Collector loads: validate cards, upsert the catalogue, append priced sightings.

A load runs against a store folder holding the versioned catalogue, the
partitioned history, the quarantine of rejected cards and the batch log. A
batch already in the log is not run again, and a batch that failed half way
leaves no rows that count; its next attempt starts from the published catalogue.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import utc_day
from ..operators.latest import last_per_key
from ..sources.storage import BatchLog, CatalogueStore, HistoryStore, PageLog, write_quarantine
from ..sources.tables import PRODUCTS, Tables
from ..session import checkpoint_root, run_folder, store_folder
from .catalogue import UPSERT_COLUMNS, _newer, latest_cards, new_product_id, publish_merged, repair_id_collisions
from .listings import REJECTS, VALID, card_status, distinct_listings, history_append
from .pages import extract_listings


@dataclass(frozen=True)
class Store:
    """The folders of one collector store."""
    spark: SparkSession
    root: str

    @property
    def catalogue(self) -> CatalogueStore:
        return CatalogueStore(self.spark, f"{self.root}/catalogue")

    @property
    def history(self) -> HistoryStore:
        return HistoryStore(self.spark, f"{self.root}/history", self.batches)

    @property
    def batches(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.root}/batches")

    @property
    def pages(self) -> PageLog:
        return PageLog(self.spark, f"{self.root}/pages", self.batches)

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    def current_catalogue(self, initial: DataFrame | None) -> DataFrame:
        published = self.catalogue.read()
        if published is not None:
            return published
        if initial is None:
            raise RuntimeError("the store has no catalogue and no initial one was given")
        return initial


def ingest_cards(store: Store, cards: DataFrame, batch_id: str, keys: Sequence[str],
                 order: Sequence[str], initial_catalogue: DataFrame | None = None,
                 skip_copies: bool = False) -> DataFrame:
    """Load one batch of distinct cards; returns the history rows it appended.

    ``cards`` has ``search_term, product_name, link, price_text, observed_at``
    plus the ``keys`` that identify a card; ``order`` ranks sightings of a
    link (the latest name wins) and its last column is kept as the mark's
    sequence number. With ``skip_copies`` cards that an earlier batch appended
    are not appended again.
    """
    if store.batches.done(batch_id):
        done = store.history.read_batch(batch_id)
        return done if done is not None else _empty_like(cards, keys)
    # Quarantine, catalogue and history read the checked cards from the shared
    # folder, so pages are parsed once.
    checkpoint_root(store.spark)
    checked = card_status(cards).checkpoint()
    write_quarantine(checked.where(F.col("status").isin(*REJECTS)), store.quarantine, batch_id)
    valid = checked.where(F.col("status").isin(*VALID))

    candidates = latest_cards(valid.select("link", "product_name", *order), tuple(order))
    if order[-1] != "seq":
        candidates = candidates.withColumnRenamed(order[-1], "seq")
    current = store.current_catalogue(initial_catalogue)
    version = (store.catalogue.current_version() or 0) + 1
    published = publish_merged(store.catalogue, current, candidates, version, baseline=current)

    appended = (valid.where(F.col("price").isNotNull())
                .select(*keys, "link", "price", "observed_at")
                .join(published.select("link", "product_id"), "link")
                .select(*keys, "product_id", "link", "price", "observed_at"))
    if skip_copies:
        appended = _without_stored(appended, store.history, keys)
    attempt = uuid.uuid4().hex
    store.history.append(appended, batch_id, attempt)
    store.batches.record(batch_id, attempt)
    done = store.history.read_batch(batch_id)
    if done is None:
        return _empty_like(cards, keys)
    return done.select(*keys, "product_id", "link", "price", "observed_at")


def _without_stored(rows: DataFrame, history: HistoryStore, keys: Sequence[str]) -> DataFrame:
    """The rows whose keys the history doesn't hold yet.

    Copies of a card have equal times, so only the stored days that the rows
    belong to are read.
    """
    stored = history.read()
    if stored is None:
        return rows
    days = [r["day"] for r in rows.select(utc_day(F.col("observed_at")).alias("day")).distinct().collect()]
    known = stored.where(F.col("observed_date").isin(days)).select(*keys)
    return rows.join(known, list(keys), "left_anti").select(*rows.columns)


def _empty_like(cards: DataFrame, keys: Sequence[str]) -> DataFrame:
    return cards.select(*keys, F.lit(None).cast("bigint").alias("product_id"), "link",
                        F.lit(None).cast("bigint").alias("price"), "observed_at").limit(0)


def ingest_listings(store: Store, listings: DataFrame, batch_id: str,
                    initial_catalogue: DataFrame | None = None, skip_copies: bool = False) -> DataFrame:
    """Whole collector load of stored listing rows (keyed by seq)."""
    cards = distinct_listings(listings.select("search_term", "product_name", "link", "price_text",
                                              "observed_at", "seq"))
    return ingest_cards(store, cards, batch_id, ["seq"], ["observed_at", "seq"],
                        initial_catalogue, skip_copies)


def run_ingest_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    store = Store(spark, store_folder(spark, "collector_store", tables_dir))
    return ingest_listings(store, t.listings, "listings", t.products)


def page_ingest(store: Store, pages: DataFrame, batch_id: str,
                initial_catalogue: DataFrame | None = None) -> DataFrame:
    """Whole collector load from stored pages (cards keyed by url and position).

    Pages that an earlier batch loaded are left out before parsing, so the
    same pages under a new batch id append nothing. They are noted before the
    load and count from the moment the batch is finished: after a stop at any
    point, either the whole batch is loaded or none of it shows.
    """
    fresh = store.pages.unseen(pages, batch_id)
    if not store.batches.done(batch_id):
        # Taken down now: the log that decides it is about to change.
        checkpoint_root(store.spark)
        fresh = fresh.checkpoint()
        store.pages.record(fresh, batch_id)
    return ingest_cards(store, extract_listings(fresh), batch_id, ["url", "position"],
                        ["observed_at", "position"], initial_catalogue)


def run_page_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    store = Store(spark, store_folder(spark, "page_store", tables_dir))
    return page_ingest(store, t.listing_pages, "pages", t.products)


def append_history(store: HistoryStore, listings: DataFrame, batch_id: str) -> DataFrame:
    """Append the sightings of a batch of cards to the history and return what is stored of it.

    A retried batch replaces its own rows.
    """
    rows = history_append(listings)
    store.append(rows, batch_id)
    stored = store.read_batch(batch_id)
    return rows if stored is None else stored.select(*rows.columns)


def run_history_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored history rows of all cards, under their links."""
    store = HistoryStore(spark, store_folder(spark, "appended_history", tables_dir))
    return append_history(store, Tables(spark, tables_dir).listings, "listings")


DAY_US = 86_400_000_000
REPLAY_DAYS = 30
# Days whose catalogues one task sorts together when it writes them.
DAYS_AT_ONCE = 3
# Catalogues of neighbouring days are large and alike; they are written once and seldom read.
COMPACT = {"compression": "zstd", "parquet.compression.codec.zstd.level": "9"}


def incremental_catalogue_replay(store: Store, products: DataFrame, listings: DataFrame,
                                 block_days: int = REPLAY_DAYS) -> DataFrame:
    """Apply the cards day by day (UTC days, oldest first) to the starting catalogue.

    Returns the catalogue after the last day and leaves one published
    snapshot per day with valid cards under the store (``daily/day=N``, N
    days since 1970-01-01). Days are worked out, checked and published in
    blocks of ``block_days``, each from the snapshot before it. A stopped
    replay resumes after the last published day; links keep the ids published
    there, and cards of earlier days that came in since still count.
    """
    from ..functions.search import is_relevant
    from ..sources.storage import MANIFEST, _now, _read_if_exists, check_catalogue
    spark = listings.sparkSession
    out = f"{store.root}/daily"
    manifest = _read_if_exists(spark, f"{out}/_manifest", "json", MANIFEST)
    done = None if manifest is None else manifest.agg(F.max("version")).first()[0]

    def snapshot(day: int | None) -> DataFrame:
        if day is None:
            return products.select(*PRODUCTS.fieldNames())
        return spark.read.schema(PRODUCTS).parquet(f"{out}/day={day}")

    relevant = listings.where(is_relevant(F.col("search_term"), F.col("product_name"), F.col("link")))
    day = F.floor(F.unix_micros("observed_at") / F.lit(DAY_US)).cast("int")
    first, last = relevant.agg(F.min(day), F.max(day)).first()
    if last is None:
        return snapshot(done)
    applied = None
    for start in range(first if done is None else done + 1, last + 1, block_days):
        stop = start + block_days
        block = relevant.where(F.col("observed_at") < F.timestamp_micros(F.lit(stop * DAY_US)))
        if applied is not None:
            block = block.where(F.col("observed_at") >= F.timestamp_micros(F.lit(applied * DAY_US)))
        # Copies of a card stay in: only the last card of a link and day counts.
        cards = block.select(F.greatest(day, F.lit(start - 1)).alias("day"), "link", "product_name", "observed_at", "seq")
        applied = stop
        days = [r["day"] for r in cards.where(F.col("day") >= start).select("day").distinct().collect()]
        if not days:
            continue
        (_daily_snapshots(snapshot(done), cards).where(F.col("day") >= start)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**COMPACT)
         .partitionBy("day").parquet(out))
        done = max(days)
        check_catalogue(snapshot(done), products)
        entries = [(d, f"{out}/day={d}", _now()) for d in sorted(days)]
        spark.createDataFrame(entries, MANIFEST).coalesce(1).write.mode("append").json(f"{out}/_manifest")
    return snapshot(done)


def _daily_snapshots(base: DataFrame, cards: DataFrame) -> DataFrame:
    """The catalogue after each day of ``cards``, with the day, starting from ``base``.

    Every link is stored once with its last card of each day, and a day's
    catalogue is read off from that. So the cards and ``base`` are shuffled, but
    never the catalogues of all days, which are many times larger.
    """
    daily = last_per_key(cards, ["day", "link"], ["observed_at", "seq"])
    card = F.struct("day", F.col("product_name").alias("name"), "observed_at", "seq")
    by_link = daily.groupBy("link").agg(F.array_sort(F.collect_list(card)).alias("_cards"))
    merged = (base.select(*PRODUCTS.fieldNames(), F.lit(True).alias("_old")).join(by_link, "link", "full_outer")
              .withColumn("product_id", F.coalesce("product_id", new_product_id(F.col("link")))))
    links = _stored(merged)
    repaired = repair_id_collisions(links, base)
    if repaired is not None:
        links = _stored(repaired)

    def after(some_days: list[int]) -> DataFrame:
        seen = F.try_element_at(F.filter("_cards", lambda c: c["day"] <= F.col("day")), F.lit(-1))
        states = (links.withColumn("day", F.explode(F.lit(some_days))).withColumn("_seen", seen)
                  .where(F.col("_old") | F.col("_seen").isNotNull()))
        take = F.col("_seen").isNotNull() & _newer(F.col("_seen.observed_at"), F.col("_seen.seq"),
                                                   F.col("last_seen_at"), F.col("last_seq"))
        return states.select(
            "product_id", F.when(take, F.col("_seen.name")).otherwise(F.col("product_name")).alias("product_name"), "link",
            F.when(take, F.col("_seen.observed_at")).otherwise(F.col("last_seen_at")).alias("last_seen_at"),
            F.when(take, F.col("_seen.seq")).otherwise(F.col("last_seq")).alias("last_seq"), "day")

    days = sorted(r["day"] for r in links.select(F.explode("_cards.day").alias("day")).distinct().collect())
    return reduce(DataFrame.union, [after(days[i:i + DAYS_AT_ONCE]) for i in range(0, len(days), DAYS_AT_ONCE)])


def _stored(rows: DataFrame) -> DataFrame:
    """The rows, written to the shared folder and read from there."""
    path = run_folder(rows.sparkSession, "replayed_links")
    rows.write.options(**COMPACT).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_incremental_catalogue_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    store = Store(spark, store_folder(spark, "catalogue_replay", tables_dir))
    return incremental_catalogue_replay(store, t.products, t.listings).select(*UPSERT_COLUMNS)
