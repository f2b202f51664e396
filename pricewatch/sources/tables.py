"""Declared schemas of the stored tables and their readers.

Every reader passes an explicit schema, so a scan never infers types and a
projection later in the plan prunes the Parquet columns it does not need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SEARCH_TERMS = T.StructType([
    T.StructField("term_id", T.LongType()),
    T.StructField("search_term", T.StringType()),
    T.StructField("enabled", T.BooleanType()),
    T.StructField("added_at", T.TimestampType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("last_seen_at", T.TimestampType()),
    T.StructField("last_seq", T.LongType()),
])

PRICE_HISTORY = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("price", T.LongType()),
    T.StructField("observed_at", T.TimestampType()),
    T.StructField("seq", T.LongType()),
])

LISTINGS = T.StructType([
    T.StructField("search_term", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("price_text", T.StringType()),
    T.StructField("observed_at", T.TimestampType()),
    T.StructField("seq", T.LongType()),
])

LISTING_PAGES = T.StructType([
    T.StructField("search_term", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
    T.StructField("observed_at", T.TimestampType()),
])

DIALOG_EVENTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("seq", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("payload", T.StringType()),
])

SEARCH_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("budget_text", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("vram", T.StringType()),
])

SCHEMAS = {
    "search_terms": SEARCH_TERMS,
    "products": PRODUCTS,
    "price_history": PRICE_HISTORY,
    "listings": LISTINGS,
    "listing_pages": LISTING_PAGES,
    "dialog_events": DIALOG_EVENTS,
    "search_requests": SEARCH_REQUESTS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to the stored tables of one folder: ``Tables(spark, d).products``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
