"""How steady prices are and how long products stay on sale."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.latest import distinct_by
from ..operators.sequence import WEEK, scan_previous
from ..sources.tables import Tables
from .common import ORDER, last_observation, priced


def price_volatility(price_history: DataFrame, as_of: datetime | Column, days: int = 30,
                     chunk_width: int = WEEK) -> DataFrame:
    """Price changes and relative spread per product over the ``days`` before ``as_of``.

    Both ends of the window count. ``changes`` compares each priced sighting
    with the one before it; ``spread`` is the standard deviation over the
    mean, null where the mean is 0.
    """
    end = as_of if isinstance(as_of, Column) else F.lit(as_of)
    window = F.col("observed_at").between(end - F.make_dt_interval(F.lit(days)), end)
    rows = distinct_by(priced(price_history).where(window)
                       .select("seq", "product_id", "price", "observed_at"), ["seq"])
    paired = scan_previous(rows, ["product_id"], ORDER, F.unix_micros("observed_at"),
                           {"price": F.col("price")}, out="_prev", chunk_width=chunk_width)
    mean = F.avg("price")
    return paired.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.count_if(F.col("price") != F.col("_prev.price")).alias("changes"),
        mean.alias("mean_price"),
        F.when(mean == 0, None).when(F.min("price") == F.max("price"), 0.0)
        .otherwise(F.stddev_pop("price") / mean).alias("spread"))


PRICE_VOLATILITY_SQL = """
WITH d AS (SELECT DISTINCT ON (seq) * FROM price_history),
a AS (SELECT max(observed_at) AS as_of FROM price_history),
r AS (
  SELECT product_id, price, lag(price) OVER (PARTITION BY product_id ORDER BY observed_at, seq) AS before
  FROM d, a
  WHERE price IS NOT NULL AND observed_at BETWEEN as_of - INTERVAL 30 DAY AND as_of)
SELECT product_id, count(*) AS sightings, count(*) FILTER (price <> before) AS changes,
       avg(price) AS mean_price,
       CASE WHEN avg(price) <> 0 THEN stddev_pop(price) / avg(price) END AS spread
FROM r GROUP BY product_id
"""


def run_price_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volatility over the 30 days before the last sighting."""
    history = Tables(spark, tables_dir).price_history
    return price_volatility(history, last_observation(history))


def stock_survival(price_history: DataFrame) -> DataFrame:
    """Products by the week they were first sighted, and how many were still sighted in each later week.

    A product's weeks are gathered as a set, so its sightings never meet in
    one task; everything after that has at most one row per pair of weeks.
    """
    week = F.date_trunc("week", "observed_at").cast("date")
    weeks = priced(price_history).groupBy("product_id").agg(F.collect_set(week).alias("weeks"))
    seen = (weeks.select(F.array_min("weeks").alias("first_week"), F.explode("weeks").alias("week"))
            .groupBy("first_week", "week").agg(F.count(F.lit(1)).alias("seen")))
    last = seen.agg(F.max("week").alias("last_week"))
    grid = (seen.where(F.col("week") == F.col("first_week")).crossJoin(F.broadcast(last))
            .select("first_week", F.col("seen").alias("products"),
                    F.explode(F.sequence("first_week", "last_week", F.expr("INTERVAL 7 DAYS"))).alias("week")))
    return (grid.join(seen, ["first_week", "week"], "left")
            .select("first_week", "week", "products", F.coalesce("seen", F.lit(0)).alias("still_seen")))


STOCK_SURVIVAL_SQL = """
WITH s AS (SELECT DISTINCT product_id, date_trunc('week', observed_at)::DATE AS week
           FROM price_history WHERE price IS NOT NULL),
f AS (SELECT product_id, min(week) AS first_week FROM s GROUP BY product_id),
p AS (SELECT first_week, count(*) AS products FROM f GROUP BY first_week),
g AS (SELECT first_week, products, unnest(generate_series(first_week, (SELECT max(week) FROM s),
                                                          INTERVAL 7 DAY))::DATE AS week FROM p),
n AS (SELECT first_week, week, count(*) AS seen FROM s JOIN f USING (product_id) GROUP BY first_week, week)
SELECT first_week, week, products, coalesce(seen, 0) AS still_seen FROM g LEFT JOIN n USING (first_week, week)
"""


def run_stock_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock_survival(Tables(spark, tables_dir).price_history)
