"""Prices at any past moment without reading the history before its month.

For every month the state at its beginning is stored: each product's latest
priced sighting, and its latest sighting of all. A question about a moment reads
one month's state and the sightings since.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import utc_day
from ..operators.latest import last_per_key
from ..session import store_folder
from ..sources.tables import Tables
from .common import ORDER, moment, one_day
from .prices import falls_since

SIGHTING = ("product_id", "price", "observed_at", "seq")


def _month(time: Column) -> Column:
    return F.trunc(utc_day(time), "month")


def month_states(price_history: DataFrame) -> DataFrame:
    """Each product's last sightings before the beginning of every month up to the one after the last.

    ``priced`` is the latest one with a price and null if there was none;
    ``last`` may lack a price. The history is read once: a product's last
    sightings in a month stand for the months until its next one.
    """
    order, sighting = F.struct(*ORDER), F.struct("price", "observed_at", "seq")
    last = (price_history.groupBy("product_id", _month(F.col("observed_at")).alias("seen"))
            .agg(F.max_by(sighting, F.when(F.col("price").isNotNull(), order)).alias("priced"),
                 F.max_by(sighting, order).alias("last")))
    by_product = Window.partitionBy("product_id").orderBy("seen")
    end = price_history.agg(F.add_months(F.max(_month(F.col("observed_at"))), 1)).scalar()
    held = (last.withColumn("priced", F.last("priced", ignorenulls=True).over(by_product))
            .withColumn("until", F.coalesce(F.lead("seen").over(by_product), end)))
    return held.select("product_id", "priced", "last", F.explode(F.sequence(
        F.add_months("seen", 1), "until", F.expr("INTERVAL 1 MONTH"))).alias("month"))


class PriceStates:
    """The stored states of a history, one partition per month."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, price_history: DataFrame) -> None:
        (month_states(price_history).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month").parquet(self.root))

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.root)

    def before(self, time: Column, kind: str) -> DataFrame:
        """Sightings (``priced`` or ``last``) at the beginning of the month of ``time``.

        A history that ended earlier has its last state in the month after its end.
        """
        month = F.least(_month(time), self.read().agg(F.max("month")).scalar())
        return self.read().where(F.col("month") == month).where(F.col(kind).isNotNull()).select(
            "product_id", f"{kind}.price", f"{kind}.observed_at", f"{kind}.seq")

    def latest_prices_as_of(self, price_history: DataFrame, as_of) -> DataFrame:
        """As ``common.latest_prices_as_of``, from a stored state and the month's sightings."""
        at = moment(as_of)
        since = price_history.where(F.col("price").isNotNull() & F.col("observed_at").between(_month_start(at), at))
        return last_per_key(self.before(at, "priced").union(since.select(*SIGHTING)), ["product_id"], ORDER)

    def recent_price_drops(self, price_history: DataFrame, products: DataFrame, as_of) -> DataFrame:
        """As ``prices.recent_price_drops``, from a stored state and the sightings since."""
        at = moment(as_of)
        start = at - one_day()
        since = price_history.where(F.col("observed_at").between(_month_start(start), at))
        columns = ("seq", "product_id", "observed_at", "price")
        return falls_since(self.before(start, "last").select(*columns), since.select(*columns), products, start)


def _month_start(time: Column) -> Column:
    return F.timestamp_micros(F.unix_date(_month(time)).cast("bigint") * 86_400_000_000)


MONTH_START_PRICES_SQL = """
WITH h AS (SELECT *, CAST(date_trunc('month', observed_at AT TIME ZONE 'UTC') AS DATE) AS seen FROM price_history
           WHERE price IS NOT NULL),
m AS (SELECT CAST(unnest(generate_series((SELECT min(seen) FROM h), (SELECT max(date_trunc('month', observed_at AT TIME ZONE 'UTC'))
             FROM price_history) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS month)
SELECT DISTINCT ON (m.month, h.product_id) m.month, h.product_id, h.price, h.observed_at
FROM m JOIN h ON h.seen < m.month ORDER BY m.month, h.product_id, h.observed_at DESC, h.seq DESC
"""


def run_month_start_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the states of the price history; returns each product's price as every month began."""
    states = PriceStates(spark, store_folder(spark, "price_states", tables_dir))
    states.write(Tables(spark, tables_dir).price_history)
    return states.read().where(F.col("priced").isNotNull()).select(
        "month", "product_id", "priced.price", "priced.observed_at")
