"""Streaming collector loads: cards into catalogue and history, pages into cards.

Every sink write is keyed by the micro-batch id, so a batch replayed after a
restart neither loses nor repeats rows. Cards delivered twice (same ``seq``) are
recognised in the stored history, so that load keeps no state; cards extracted
from a page delivered twice are dropped in the state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.catalogue import UPSERT_COLUMNS
from ..plans.ingest import Store, ingest_listings
from ..plans.pages import EXTRACTED, EXTRACTED_COLUMNS
from ..sources.html_cards import page_cards
from ..sources.tables import Tables
from ..session import store_folder
from .common import run_available, table_stream


def start_ingest(listings: DataFrame, store: Store, initial_catalogue: DataFrame,
                 checkpoint: str, available_now: bool = True):
    """Ingest each micro-batch of cards as one collector load against ``store``.

    The catalogue each batch merges into is the one earlier batches
    published; names follow the latest (observed_at, seq), so a late batch
    never restores an older name. A copy of a card from an earlier batch adds
    nothing: it is looked for in the stored day that it belongs to.
    """
    def load(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            ingest_listings(store, batch, f"stream-{batch_id}", initial_catalogue, skip_copies=True)
        finally:
            batch.unpersist()

    writer = (listings.writeStream.foreachBatch(load)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the stored cards into a fresh store; returns the final catalogue."""
    root = store_folder(spark, "stream_ingest", tables_dir)
    store = Store(spark, f"{root}/store")
    products = Tables(spark, tables_dir).products
    run_available(start_ingest(table_stream(spark, tables_dir, "listings"), store, products,
                               f"{root}/checkpoint"))
    return store.current_catalogue(products).select(*UPSERT_COLUMNS)


def start_extract_listings(pages: DataFrame, sink: str, checkpoint: str,
                           available_now: bool = True):
    """Extract cards from pages as they arrive and append them to ``sink``.

    The Parquet file sink commits each batch exactly once through its own
    log in the checkpoint; cards of a page delivered twice are dropped by
    (url, position) before the sink.
    """
    cards = page_cards(pages).select("search_term", "url", "observed_at",
                                     F.explode("cards").alias("c"))
    named = cards.where(F.col("c.has_name")).select(
        "url", F.col("c.position").alias("position"), "search_term", "observed_at",
        F.col("c.product_name").alias("product_name"), F.col("c.link").alias("link"),
        F.col("c.price_text").alias("price_text"))
    unique = named.dropDuplicates(["url", "position"]).select(*EXTRACTED_COLUMNS)
    writer = (unique.writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_stream_extract_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = store_folder(spark, "stream_extract_listings", tables_dir)
    run_available(start_extract_listings(table_stream(spark, tables_dir, "listing_pages"),
                                         f"{root}/cards", f"{root}/checkpoint"))
    return spark.read.schema(EXTRACTED).parquet(f"{root}/cards")
