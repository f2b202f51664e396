"""Stored result pages: card extraction and the collector's run report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.html_cards import page_cards
from ..sources.tables import Tables
from ..session import run_folder

EXTRACTED = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("search_term", T.StringType()),
    T.StructField("observed_at", T.TimestampType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("price_text", T.StringType()),
])
EXTRACTED_COLUMNS = tuple(EXTRACTED.fieldNames())


def extract_listings(pages: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per named card per distinct page.

    Pages stored twice are parsed twice but give identical rows, which are
    collapsed on (url, position) after parsing, so only card rows, not page
    bodies, are shuffled for it. ``partitions`` is that of ``page_cards``.
    """
    cards = page_cards(pages, partitions=partitions).select("search_term", "url", "observed_at",
                                     F.explode("cards").alias("c"))
    named = cards.where(F.col("c.has_name")).select(
        "url", F.col("c.position").alias("position"), "search_term", "observed_at",
        F.col("c.product_name").alias("product_name"), F.col("c.link").alias("link"),
        F.col("c.price_text").alias("price_text"))
    return named.dropDuplicates(["url", "position"])


def run_extract_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the stored pages' cards and write them as a listings table."""
    out = run_folder(spark, "extracted_listings")
    extract_listings(Tables(spark, tables_dir).listing_pages).write.parquet(out)
    return spark.read.parquet(out)


def cards_per_term(pages: DataFrame, partitions: int | None = None) -> DataFrame:
    """Pages, cards, named cards and priced cards found per search term."""
    per_page = page_cards(pages, partitions=partitions).select(
        "search_term", "url",
        F.size("cards").alias("cards"),
        F.size(F.filter("cards", lambda c: c["has_name"])).alias("named"),
        F.size(F.filter("cards", lambda c: c["has_name"] & c["has_price"])).alias("priced"))
    distinct_pages = per_page.dropDuplicates(["url"])
    return distinct_pages.groupBy("search_term").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("cards").cast("bigint").alias("cards"),
        F.sum("named").cast("bigint").alias("named_cards"),
        F.sum("priced").cast("bigint").alias("priced_cards"))


def run_cards_per_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cards_per_term(Tables(spark, tables_dir).listing_pages)
