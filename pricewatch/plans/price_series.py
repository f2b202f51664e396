"""Prices as series over time: a price for every day, periods on sale, a like-for-like index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import utc_day
from ..functions.titles import series
from ..operators.latest import distinct_by, tasks_for
from ..operators.sequence import scan_previous
from ..sources.tables import Tables
from .common import ORDER, one_day, priced
from .features import TITLE_FEATURES_SQL


def daily_product_prices(price_history: DataFrame) -> DataFrame:
    """Every product's closing price on every day from its first sighting to the last day of all.

    A day with sightings is laid out over the days until the product's next
    one, so no grid of products and days is built. ``sightings`` is 0 on days
    that only carry a price over.
    """
    rows = distinct_by(priced(price_history).select("seq", "product_id", "observed_at", "price"), ["seq"],
                       tasks_for(price_history))
    seen = (rows.groupBy("product_id", utc_day(F.col("observed_at")).alias("day"))
            .agg(F.max_by("price", F.struct(*ORDER)).alias("price"), F.count(F.lit(1)).alias("sightings")))
    # A product has at most one row a day here, however often it was seen.
    following = F.lead("day").over(Window.partitionBy("product_id").orderBy("day"))
    last = priced(price_history).agg(F.max(utc_day(F.col("observed_at")))).scalar()
    held = seen.withColumn("until", F.coalesce(F.date_sub(following, 1), last))
    return (held.withColumn("on", F.explode(F.sequence("day", "until")))
            .select("product_id", F.col("on").alias("day"), "price",
                    F.when(F.col("on") == F.col("day"), F.col("sightings")).otherwise(0).cast("bigint").alias("sightings")))


DAILY_PRODUCT_PRICES_SQL = """
WITH h AS (SELECT DISTINCT ON (seq) *, CAST(observed_at AT TIME ZONE 'UTC' AS DATE) AS day
           FROM price_history WHERE price IS NOT NULL),
d AS (SELECT product_id, day, arg_max(price, (observed_at, seq)) AS price, count(*) AS n FROM h GROUP BY 1, 2),
g AS (SELECT product_id, CAST(unnest(generate_series(min(day), (SELECT max(day) FROM d), INTERVAL 1 DAY)) AS DATE) AS day
      FROM d GROUP BY product_id)
SELECT g.product_id, g.day, d.price, CASE WHEN d.day = g.day THEN d.n ELSE 0 END AS sightings
FROM g ASOF JOIN d ON g.product_id = d.product_id AND g.day >= d.day
"""


def run_daily_product_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_product_prices(Tables(spark, tables_dir).price_history)


def sale_periods(price_history: DataFrame, max_gap: Column | None = None) -> DataFrame:
    """Periods in which a product was seen without a gap of more than ``max_gap`` (a day by default).

    ``days_away`` counts the whole days between the previous period and this
    one. Sightings find the one before them, and then the start of their
    period, by chunks of time, so a product with much of the history is spread
    over tasks.
    """
    gap = one_day() if max_gap is None else max_gap
    rows = distinct_by(priced(price_history).select("seq", "product_id", "observed_at", "price"), ["seq"],
                       tasks_for(price_history))
    time = F.unix_micros("observed_at")
    seen = scan_previous(rows, ["product_id"], ORDER, time, {"observed_at": F.col("observed_at")}, out="_before")
    starts = F.col("_before.observed_at").isNull() | (F.col("observed_at") > F.col("_before.observed_at") + gap)
    begun = scan_previous(seen.withColumn("_starts", starts), ["product_id"], ORDER, time,
                          {"observed_at": F.col("observed_at"), "seq": F.col("seq")}, out="_start",
                          marker=F.col("_starts"), inclusive=True)
    order = F.struct(*ORDER)
    periods = (begun.groupBy("product_id", "_start")
               .agg(F.min("observed_at").alias("started_at"), F.max("observed_at").alias("ended_at"),
                    F.min_by("price", order).alias("first_price"), F.max_by("price", order).alias("last_price"),
                    F.count(F.lit(1)).alias("sightings")))
    by_product = Window.partitionBy("product_id").orderBy("_start")
    away = F.floor((F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(by_product))) / F.lit(86_400_000_000))
    return periods.select("product_id", F.row_number().over(by_product).cast("bigint").alias("period"), "started_at",
                          "ended_at", "first_price", "last_price", "sightings", away.cast("bigint").alias("days_away"))


SALE_PERIODS_SQL = """
WITH h AS (SELECT DISTINCT ON (seq) * FROM price_history WHERE price IS NOT NULL),
g AS (SELECT *, lag(observed_at) OVER w AS before FROM h WINDOW w AS (PARTITION BY product_id ORDER BY observed_at, seq)),
n AS (SELECT *, sum(CASE WHEN before IS NULL OR observed_at > before + INTERVAL 1 DAY THEN 1 ELSE 0 END)
                  OVER (PARTITION BY product_id ORDER BY observed_at, seq) AS period FROM g),
p AS (SELECT product_id, CAST(period AS BIGINT) AS period, min(observed_at) AS started_at, max(observed_at) AS ended_at,
             arg_min(price, (observed_at, seq)) AS first_price, arg_max(price, (observed_at, seq)) AS last_price,
             count(*) AS sightings
      FROM n GROUP BY 1, 2)
SELECT *, CAST(floor((epoch_us(started_at) - epoch_us(lag(ended_at) OVER (PARTITION BY product_id ORDER BY period)))
                     / 86400000000) AS BIGINT) AS days_away
FROM p
"""


def run_sale_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sale_periods(Tables(spark, tables_dir).price_history)


def matched_price_index(products: DataFrame, price_history: DataFrame) -> DataFrame:
    """Weekly price level of each series, every product compared only with itself.

    ``change`` is the geometric mean of the products' price ratios to the week
    before; the index starts at 100 and follows it, standing still in weeks
    without a pair.
    """
    monday = F.date_trunc("week", utc_day(F.col("observed_at"))).cast("date")
    weekly = (price_history.where(F.col("price") > 0).groupBy("product_id", monday.alias("week"))
              .agg(F.max_by("price", F.struct(*ORDER)).alias("price")))
    by_product = Window.partitionBy("product_id").orderBy("week")
    ratio = F.when(F.lag("week").over(by_product) == F.date_sub("week", 7),
                   F.log(F.col("price") / F.lag("price").over(by_product)))
    named = weekly.withColumn("ratio", ratio).join(
        products.select("product_id", series(F.col("product_name")).alias("series")), "product_id")
    known = named.groupBy("series", "week").agg(F.count("ratio").alias("pairs"), F.avg("ratio").alias("log_change"))
    # From here on there is one row per series and week.
    weeks = known.groupBy("series").agg(F.explode(F.sequence(F.min("week"), F.max("week"), F.expr("INTERVAL 7 DAYS"))).alias("week"))
    so_far = Window.partitionBy("series").orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    return (weeks.join(known, ["series", "week"], "left")
            .select("series", "week", F.coalesce("pairs", F.lit(0).cast("bigint")).alias("pairs"),
                    F.exp("log_change").alias("change"),
                    (100 * F.exp(F.coalesce(F.sum("log_change").over(so_far), F.lit(0.0)))).alias("price_index")))


MATCHED_PRICE_INDEX_SQL = f"""
WITH w AS (SELECT h.product_id, f.series, CAST(date_trunc('week', h.observed_at AT TIME ZONE 'UTC') AS DATE) AS week,
                  arg_max(h.price, (h.observed_at, h.seq)) AS price
           FROM price_history h JOIN ({TITLE_FEATURES_SQL}) f USING (product_id) WHERE h.price > 0 GROUP BY 1, 2, 3),
c AS (SELECT a.series, a.week, count(*) AS pairs, avg(ln(a.price / b.price)) AS lc
      FROM w a JOIN w b ON a.product_id = b.product_id AND b.week = a.week - 7 GROUP BY 1, 2),
g AS (SELECT series, CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week
      FROM w GROUP BY series)
SELECT series, week, coalesce(pairs, 0) AS pairs, exp(lc) AS change,
       100 * exp(coalesce(sum(lc) OVER (PARTITION BY series ORDER BY week), 0)) AS price_index
FROM g LEFT JOIN c USING (series, week)
"""


def run_matched_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return matched_price_index(t.products, t.price_history)
