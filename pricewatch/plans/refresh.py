"""The whole cycle as one job: load cards, refit the price model, publish the scored offers.

A refresh works in a folder of its own. Its catalogue, history, model and offers
come into use together, with the one line that it adds to the list of releases at
the end; until then readers keep the release before it.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.latest import distinct_by, tasks_for
from ..session import store_folder
from ..sources.storage import _now, _read_if_exists
from ..sources.tables import PRICE_HISTORY, PRODUCTS, Tables
from .common import current_offers, one_day
from .deals import MAX_BENEFIT_SHARE
from .ingest import Store, ingest_listings
from .model import MAX_DEPTH, TRAINING_COLUMNS, load_model, predict, train_price_model

RELEASES = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("n_train", T.LongType()),
    T.StructField("n_test", T.LongType()),
    T.StructField("mae", T.DoubleType()),
    T.StructField("published_at", T.TimestampType()),
])
OFFER_COLUMNS = ("link", "product_id", "product_name", "price", "observed_at", "predicted_price", "is_deal")


@dataclass(frozen=True)
class Market:
    """The releases under one folder, and the tables of the latest one.

    ``products`` and ``price_history`` are what the first refresh starts from.
    """
    spark: SparkSession
    root: str
    products: DataFrame
    price_history: DataFrame

    def releases(self) -> DataFrame:
        """One row per release, with the hold-out error of its model."""
        found = _read_if_exists(self.spark, f"{self.root}/releases", "json", RELEASES)
        return self.spark.createDataFrame([], RELEASES) if found is None else found

    def latest(self) -> Row | None:
        return self.releases().orderBy(F.desc("version")).first()

    def catalogue(self) -> DataFrame:
        last = self.latest()
        return self.products if last is None else self.spark.read.schema(PRODUCTS).parquet(f"{last['path']}/catalogue")

    def history(self) -> DataFrame:
        last = self.latest()
        return self.price_history if last is None else self.spark.read.schema(PRICE_HISTORY).parquet(f"{last['path']}/history")

    def offers(self) -> DataFrame | None:
        last = self.latest()
        return None if last is None else self.spark.read.parquet(f"{last['path']}/offers")

    def model_path(self) -> str | None:
        last = self.latest()
        return None if last is None else f"{last['path']}/model"


def score(offers: DataFrame, model_path: str) -> DataFrame:
    """Offers with their fair price, marked as deals where they are fresh and cheap enough.

    Fresh means seen within a day of the latest sighting of any offer.
    """
    newest = offers.agg(F.max("observed_at")).scalar()
    benefit = F.col("predicted_price") - F.col("price")
    deal = ((F.col("observed_at") >= newest - one_day()) & (benefit > 0)
            & (F.try_divide(benefit, F.col("predicted_price")) < MAX_BENEFIT_SHARE))
    return (predict(load_model(model_path), offers).withColumn("is_deal", F.coalesce(deal, F.lit(False)))
            .select(*OFFER_COLUMNS))


def market_refresh(market: Market, listings: DataFrame, batch_id: str, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Load a batch of cards and publish catalogue, history, model and scored offers together.

    Returns the offers now in use. A batch that was released before changes
    nothing. A refresh that stopped half way left only files that no reader
    looks at; running it again takes up the cards already loaded.
    """
    if not market.releases().where(F.col("batch_id") == batch_id).isEmpty():
        return market.offers()
    last = market.latest()
    version = 1 if last is None else last["version"] + 1
    path = f"{market.root}/release={version}-{hashlib.sha1(batch_id.encode()).hexdigest()[:12]}"

    load = Store(market.spark, f"{path}/load")
    appended = ingest_listings(load, listings, batch_id, market.catalogue()).select(*PRICE_HISTORY.fieldNames())
    load.current_catalogue(None).select(*PRODUCTS.fieldNames()).write.mode("overwrite").parquet(f"{path}/catalogue")
    stored = market.history().select(*PRICE_HISTORY.fieldNames()).union(appended)
    history = distinct_by(stored, ["seq"], tasks_for(stored))
    history.write.mode("overwrite").parquet(f"{path}/history")

    catalogue = market.spark.read.schema(PRODUCTS).parquet(f"{path}/catalogue")
    # Stored once: training and scoring would each look up the latest prices again.
    offers = current_offers(catalogue, market.spark.read.schema(PRICE_HISTORY).parquet(f"{path}/history")).checkpoint()
    errors = train_price_model(offers.select(*TRAINING_COLUMNS), f"{path}/model", max_depth).first()
    score(offers, f"{path}/model").write.mode("overwrite").parquet(f"{path}/offers")

    line = (version, batch_id, path, errors["n_train"], errors["n_test"], errors["mae"], _now())
    market.spark.createDataFrame([line], RELEASES).coalesce(1).write.mode("append").json(f"{market.root}/releases")
    return market.offers()


def run_market_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    market = Market(spark, store_folder(spark, "market", tables_dir), t.products, t.price_history)
    return market_refresh(market, t.listings, "listings")
