"""Price history jobs: latest prices, changes, drops, summaries, daily statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import utc_day
from ..functions.titles import SERIES, UNKNOWN_SERIES, series
from ..operators.latest import distinct_by, first_per_key, last_per_key, tasks_for
from ..operators.sequence import WEEK, scan_previous
from ..operators.topk import top_k
from ..session import run_folder
from ..sources.storage import HistoryStore
from ..sources.tables import Tables
from .common import (one_day, ORDER, drops, last_observation, latest_prices,
                     latest_prices_as_of, moment, priced, price_changes, rounded_mean, rounded_share)

# -- latest prices -----------------------------------------------------------

LATEST_PRICES_SQL = """
SELECT DISTINCT ON (product_id) product_id, price, observed_at, seq
FROM price_history WHERE price IS NOT NULL
ORDER BY product_id, observed_at DESC, seq DESC
"""


def run_latest_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_prices(Tables(spark, tables_dir).price_history)


LATEST_PRICES_AT_LAST_DAY_SQL = """
SELECT DISTINCT ON (product_id) product_id, price, observed_at, seq
FROM price_history
WHERE price IS NOT NULL
  AND observed_at <= (SELECT max(observed_at) FROM price_history) - INTERVAL 1 DAY
ORDER BY product_id, observed_at DESC, seq DESC
"""


def run_latest_prices_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prices as they stood one day before the last sighting."""
    ph = Tables(spark, tables_dir).price_history
    return latest_prices_as_of(ph, last_observation(ph) - one_day())


# -- price changes and drops -------------------------------------------------

PRICE_CHANGES_SQL = """
WITH h AS (SELECT DISTINCT ON (seq) seq, product_id, observed_at, price FROM price_history)
SELECT seq, product_id, observed_at, price,
       lag(price) OVER (PARTITION BY product_id ORDER BY observed_at, seq) AS old_price
FROM h
"""


def run_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    history = Tables(spark, tables_dir).price_history
    return price_changes(history, tasks=tasks_for(history))


def price_drops(price_history: DataFrame, products: DataFrame, k: int = 5,
                chunk_width: int = WEEK) -> DataFrame:
    """The k largest single falls between consecutive sightings, over all history.

    Falls meet only the catalogue's ids; titles and links are looked up for the
    k largest.
    """
    d = (drops(price_changes(price_history, chunk_width, tasks_for(price_history)))
         .join(products.select("product_id"), "product_id", "left_semi"))
    ranked = top_k(d, [F.col("discount").desc(), F.col("product_id"), F.col("observed_at"),
                       F.col("seq")], k)
    named = products.select("product_id", "product_name", "link").join(F.broadcast(ranked), "product_id")
    return named.orderBy("rank").select("rank", "product_id", "product_name", "old_price",
                         F.col("price").alias("current_price"), "discount", "link", "observed_at")


PRICE_DROPS_SQL = """
WITH h AS (SELECT DISTINCT ON (seq) seq, product_id, observed_at, price FROM price_history),
c AS (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY observed_at, seq) AS old_price FROM h),
d AS (SELECT c.*, p.product_name, p.link, old_price - price AS discount
      FROM c JOIN products p USING (product_id)
      WHERE old_price IS NOT NULL AND price < old_price)
SELECT CAST(row_number() OVER (ORDER BY discount DESC, product_id, observed_at, seq) AS BIGINT) AS rank,
       product_id, product_name, old_price, price AS current_price, discount, link, observed_at
FROM d ORDER BY discount DESC, product_id, observed_at, seq LIMIT 5
"""


def run_price_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return price_drops(t.price_history, t.products)


def largest_drop_per_product(price_history: DataFrame, products: DataFrame,
                             chunk_width: int = WEEK) -> DataFrame:
    """Each catalogue product's largest fall; ties go to the earliest sighting."""
    d = (drops(price_changes(price_history, chunk_width, tasks_for(price_history)))
         .join(products.select("product_id"), "product_id", "left_semi"))
    best = first_per_key(d.withColumn("_neg", -F.col("discount")), ["product_id"],
                         ["_neg", "observed_at", "seq"])
    return best.select("product_id", "old_price", F.col("price").alias("current_price"),
                       "discount", "observed_at", "seq")


LARGEST_DROP_PER_PRODUCT_SQL = """
WITH h AS (SELECT DISTINCT ON (seq) seq, product_id, observed_at, price FROM price_history),
c AS (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY observed_at, seq) AS old_price FROM h),
d AS (SELECT * FROM c WHERE old_price IS NOT NULL AND price < old_price
        AND product_id IN (SELECT product_id FROM products))
SELECT DISTINCT ON (product_id) product_id, old_price, price AS current_price,
       old_price - price AS discount, observed_at, seq
FROM d ORDER BY product_id, old_price - price DESC, observed_at, seq
"""


def run_largest_drop_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return largest_drop_per_product(t.price_history, t.products)


def price_drop_streaks(price_history: DataFrame, chunk_width: int = WEEK) -> DataFrame:
    """Longest run of consecutive falls per product; ties go to the earliest run.

    Runs are found without sending a product's whole history to one task:
    each drop learns whether the row before it was a drop, each run start is
    carried forward to the drops that follow it, and runs are then plain
    groups of (product, start).
    """
    changes = price_changes(price_history, chunk_width, tasks_for(price_history)).withColumn(
        "_drop", F.coalesce(F.col("old_price").isNotNull() & (F.col("price") < F.col("old_price")),
                            F.lit(False)))
    with_prev = scan_previous(changes, ["product_id"], ORDER, F.unix_micros("observed_at"),
                              {"drop": F.col("_drop")}, out="_p", chunk_width=chunk_width)
    starts = with_prev.withColumn(
        "_start", F.col("_drop") & ~F.coalesce(F.col("_p.drop"), F.lit(False)))
    carried = scan_previous(starts, ["product_id"], ORDER, F.unix_micros("observed_at"),
                            {"observed_at": F.col("observed_at"), "seq": F.col("seq"),
                             "old_price": F.col("old_price")},
                            out="_s", marker=F.col("_start"), inclusive=True, chunk_width=chunk_width)
    runs = (carried.where(F.col("_drop"))
            .groupBy("product_id", F.col("_s.observed_at").alias("_start_at"),
                     F.col("_s.seq").alias("start_seq"))
            .agg(F.count(F.lit(1)).alias("streak"),
                 F.max_by(F.struct("seq", "price"), F.struct(*ORDER)).alias("_end"),
                 F.first("_s.old_price").alias("_start_old")))
    best = first_per_key(runs.withColumn("_neg", -F.col("streak")), ["product_id"],
                         ["_neg", "_start_at", "start_seq"])
    return best.select("product_id", "streak", "start_seq", F.col("_end.seq").alias("end_seq"),
                       (F.col("_start_old") - F.col("_end.price")).alias("total_discount"))


PRICE_DROP_STREAKS_SQL = """
WITH h AS (SELECT DISTINCT ON (seq) seq, product_id, observed_at, price FROM price_history),
c AS (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY observed_at, seq) AS old_price FROM h),
f AS (SELECT *, coalesce(old_price IS NOT NULL AND price < old_price, false) AS is_drop FROM c),
g AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY observed_at, seq)
              - row_number() OVER (PARTITION BY product_id, is_drop ORDER BY observed_at, seq) AS grp
      FROM f),
r AS (SELECT product_id, grp, count(*) AS streak,
             arg_min(seq, (observed_at, seq)) AS start_seq,
             arg_max(seq, (observed_at, seq)) AS end_seq,
             arg_min(old_price, (observed_at, seq)) AS first_old,
             arg_max(price, (observed_at, seq)) AS last_price,
             min((observed_at, seq)) AS start_key
      FROM g WHERE is_drop GROUP BY product_id, grp)
SELECT DISTINCT ON (product_id) product_id, CAST(streak AS BIGINT) AS streak, start_seq, end_seq,
       first_old - last_price AS total_discount
FROM r ORDER BY product_id, streak DESC, start_key
"""


def run_price_drop_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_drop_streaks(Tables(spark, tables_dir).price_history)


def recent_price_drops(price_history: DataFrame, products: DataFrame, as_of,
                       chunk_width: int = WEEK) -> DataFrame:
    """Every fall recorded in the day up to ``as_of``; the previous price may be older.

    Of the time before that day only each product's last sighting is needed,
    also one without a price.
    """
    at = moment(as_of)
    rows = price_history.select("seq", "product_id", "observed_at", "price")
    before = last_per_key(rows.where(F.col("observed_at") < at - one_day()), ["product_id"], ORDER)
    return falls_since(before, rows.where(F.col("observed_at").between(at - one_day(), at)), products,
                       at - one_day(), chunk_width)


def falls_since(before: DataFrame, rows: DataFrame, products: DataFrame, start: Column,
                chunk_width: int = WEEK) -> DataFrame:
    """Falls among ``rows`` from ``start`` on; ``before`` has each product's last earlier row."""
    d = (drops(price_changes(before.union(rows), chunk_width)).where(F.col("observed_at") >= start)
         .join(products.select("product_id", "product_name"), "product_id"))
    return d.select("seq", "product_id", "product_name", "old_price",
                    F.col("price").alias("current_price"), "discount", "observed_at")


RECENT_PRICE_DROPS_SQL = """
WITH a AS (SELECT max(observed_at) AS as_of FROM price_history),
h AS (SELECT DISTINCT ON (seq) seq, product_id, observed_at, price FROM price_history
      WHERE observed_at <= (SELECT as_of FROM a)),
c AS (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY observed_at, seq) AS old_price FROM h)
SELECT c.seq, c.product_id, p.product_name, c.old_price, c.price AS current_price,
       c.old_price - c.price AS discount, c.observed_at
FROM c JOIN products p USING (product_id)
WHERE c.old_price IS NOT NULL AND c.price < c.old_price
  AND c.observed_at >= (SELECT as_of FROM a) - INTERVAL 1 DAY
"""


def run_recent_price_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return recent_price_drops(t.price_history, t.products, last_observation(t.price_history))


# -- per-product summaries ---------------------------------------------------

def product_price_summary(price_history: DataFrame) -> DataFrame:
    """Sightings, lowest, highest, first and last price of every priced product."""
    rows = distinct_by(priced(price_history).select("seq", "product_id", "price", "observed_at"),
                       ["seq"], tasks_for(price_history))
    key = F.struct(*ORDER)
    agg = rows.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.min_by(F.struct("price", "observed_at"), key).alias("_first"),
        F.max_by(F.struct("price", "observed_at"), key).alias("_last"))
    return agg.select("product_id", "sightings", "min_price", "max_price",
                      F.col("_first.price").alias("first_price"),
                      F.col("_last.price").alias("last_price"),
                      F.col("_first.observed_at").alias("first_seen"),
                      F.col("_last.observed_at").alias("last_seen"))


PRODUCT_PRICE_SUMMARY_SQL = """
WITH h AS (SELECT DISTINCT ON (seq) seq, product_id, observed_at, price FROM price_history
           WHERE price IS NOT NULL)
SELECT product_id, count(*) AS sightings, min(price) AS min_price, max(price) AS max_price,
       arg_min(price, (observed_at, seq)) AS first_price,
       arg_max(price, (observed_at, seq)) AS last_price,
       min(observed_at) AS first_seen, max(observed_at) AS last_seen
FROM h GROUP BY product_id
"""


def run_product_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_price_summary(Tables(spark, tables_dir).price_history)


def orphan_history(price_history: DataFrame, products: DataFrame) -> DataFrame:
    """History product ids the catalogue does not know."""
    rows = (price_history.join(products.select("product_id"), "product_id", "left_anti")
            .select("product_id", "seq", "price", "observed_at"))
    per_seq = distinct_by(rows, ["seq"])
    return per_seq.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count("price").alias("priced_rows"),
        F.min("observed_at").alias("first_seen"), F.max("observed_at").alias("last_seen"))


ORPHAN_HISTORY_SQL = """
WITH h AS (SELECT DISTINCT ON (seq) * FROM price_history
           WHERE product_id NOT IN (SELECT product_id FROM products))
SELECT product_id, count(*) AS rows, count(price) AS priced_rows,
       min(observed_at) AS first_seen, max(observed_at) AS last_seen
FROM h GROUP BY product_id
"""


def run_orphan_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return orphan_history(t.price_history, t.products)


def history_compaction(price_history: DataFrame) -> DataFrame:
    """Each distinct history row once: rows equal in every column are one row."""
    return price_history.select("seq", "product_id", "price", "observed_at").distinct()


HISTORY_COMPACTION_SQL = """
SELECT DISTINCT seq, product_id, price, observed_at FROM price_history
"""


def write_compacted_history(price_history: DataFrame, root: str) -> DataFrame:
    """Write the compacted history as a new version at ``root`` and return the stored rows.

    Each observation date gets few large files; a date with many rows is split.
    """
    store = HistoryStore(price_history.sparkSession, root)
    rows = history_compaction(price_history)
    store.append(rows.withColumn("observed_date", utc_day(F.col("observed_at"))).hint("rebalance", "observed_date"),
                 "compacted")
    stored = store.read_batch("compacted")
    return rows if stored is None else stored.select(*rows.columns)


def run_history_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_compacted_history(Tables(spark, tables_dir).price_history, run_folder(spark, "compacted_history"))


# -- daily statistics ----------------------------------------------------------

def daily_market_stats(price_history: DataFrame) -> DataFrame:
    """Sightings, products and mean price of each day.

    Sightings are summed up by day and product first, so a day's products are
    counted without holding a day in one task.
    """
    tasks = tasks_for(price_history)
    rows = distinct_by(priced(price_history).select("seq", "product_id", "price", "observed_at"), ["seq"], tasks)
    daily = (rows.select(utc_day(F.col("observed_at")).alias("day"), "product_id", "price")
             .repartition(tasks, "day", "product_id").groupBy("day", "product_id")
             .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("price").cast("decimal(38,0)")).alias("total")))
    return daily.groupBy("day").agg(F.sum("n").alias("sightings"), F.count("product_id").alias("products"),
                                    rounded_share(F.sum("total"), F.sum("n")).alias("avg_price"))


DAILY_MARKET_STATS_SQL = """
WITH h AS (SELECT DISTINCT ON (seq) * FROM price_history WHERE price IS NOT NULL)
SELECT CAST(observed_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS sightings,
       count(DISTINCT product_id) AS products, CAST(round(avg(price)) AS BIGINT) AS avg_price
FROM h GROUP BY 1
"""


def run_daily_market_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_market_stats(Tables(spark, tables_dir).price_history)


def daily_series_price_index(price_history: DataFrame, products: DataFrame) -> DataFrame:
    """Daily price level of each graphics series read from the titles.

    Sightings are summed up by day and product before they meet the catalogue.
    """
    rows = distinct_by(priced(price_history).select("seq", "product_id", "price", "observed_at"),
                       ["seq"], tasks_for(price_history))
    daily = (rows.groupBy(utc_day(F.col("observed_at")).alias("day"), "product_id")
             .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("price").cast("decimal(38,0)")).alias("total"),
                  F.min("price").alias("low"), F.max("price").alias("high")))
    names = products.select("product_id", series(F.col("product_name")).alias("series"))
    return (daily.join(names, "product_id").groupBy("day", "series")
            .agg(F.sum("n").alias("sightings"), rounded_share(F.sum("total"), F.sum("n")).alias("avg_price"),
                 F.min("low").alias("min_price"), F.max("high").alias("max_price")))


DAILY_SERIES_PRICE_INDEX_SQL = f"""
WITH h AS (SELECT DISTINCT ON (seq) * FROM price_history WHERE price IS NOT NULL),
f AS (SELECT product_id,
             coalesce(nullif(regexp_extract(product_name, '{'|'.join(SERIES)}'), ''), '{UNKNOWN_SERIES}') AS series
      FROM products)
SELECT CAST(h.observed_at AT TIME ZONE 'UTC' AS DATE) AS day, f.series, count(*) AS sightings,
       CAST(round(avg(h.price)) AS BIGINT) AS avg_price, min(h.price) AS min_price,
       max(h.price) AS max_price
FROM h JOIN f USING (product_id) GROUP BY 1, 2
"""


def run_daily_series_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return daily_series_price_index(t.price_history, t.products)


def iso_week_start(ts: Column) -> Column:
    """Monday of the UTC ISO week of a timestamp."""
    day = utc_day(ts)
    return F.date_sub(day, F.weekday(day))


def weekly_series_trend(price_history: DataFrame, products: DataFrame) -> DataFrame:
    """Weekly offer price level per graphics series and its change from the week before.

    A product's offer price in a week is its last priced sighting of that
    week (by time, then seq), so a product seen many times counts once and
    a hot product costs one row per map partition and week before the
    shuffle. Per week and series: the number of catalogue products on
    offer, their exact median and lowest price, and the change in median
    from the same series' previous calendar week (null when the series had
    no offers that week). The median's buffer holds one count per distinct
    price, not one entry per row, and is combined on the map side.
    """
    rows = priced(price_history).select("product_id", "price", "observed_at", "seq",
                                        iso_week_start(F.col("observed_at")).alias("week_start"))
    weekly = last_per_key(rows, ["product_id", "week_start"], ORDER)
    names = products.select("product_id", series(F.col("product_name")).alias("series"))
    per_week = (weekly.join(names, "product_id")
                .groupBy("week_start", "series")
                .agg(F.count(F.lit(1)).alias("offers"),
                     F.median("price").alias("median_price"),
                     F.min("price").alias("min_price")))
    # One row per series and week: the window is over the aggregate only.
    w = Window.partitionBy("series").orderBy("week_start")
    follows = F.lag("week_start").over(w) == F.date_sub(F.col("week_start"), 7)
    prev = F.when(follows, F.lag("median_price").over(w))
    return (per_week.withColumn("prev_median_price", prev)
            .select("week_start", "series", "offers", "median_price", "min_price",
                    "prev_median_price",
                    (F.col("median_price") - F.col("prev_median_price")).alias("median_change")))


WEEKLY_SERIES_TREND_SQL = f"""
WITH h AS (SELECT product_id, price, observed_at, seq,
                  CAST(date_trunc('week', observed_at) AS DATE) AS week_start
           FROM price_history WHERE price IS NOT NULL),
l AS (SELECT DISTINCT ON (product_id, week_start) product_id, week_start, price FROM h
      ORDER BY product_id, week_start, observed_at DESC, seq DESC),
f AS (SELECT product_id,
             coalesce(nullif(regexp_extract(product_name, '{'|'.join(SERIES)}'), ''), '{UNKNOWN_SERIES}') AS series
      FROM products),
g AS (SELECT week_start, series, count(*) AS offers, CAST(median(price) AS DOUBLE) AS median_price,
             min(price) AS min_price
      FROM l JOIN f USING (product_id) GROUP BY week_start, series),
p AS (SELECT *, CASE WHEN lag(week_start) OVER (PARTITION BY series ORDER BY week_start) = week_start - 7
                     THEN lag(median_price) OVER (PARTITION BY series ORDER BY week_start) END
                  AS prev_median_price
      FROM g)
SELECT week_start, series, offers, median_price, min_price, prev_median_price,
       median_price - prev_median_price AS median_change
FROM p
"""


def run_weekly_series_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return weekly_series_trend(t.price_history, t.products)


def approx_daily_distinct_products(price_history: DataFrame, exact_below: int = 1000,
                                   rsd: float = 0.01) -> DataFrame:
    """Estimated distinct products priced per day, exact for small days."""
    from ..operators.approx import approx_distinct
    rows = priced(price_history).select(utc_day(F.col("observed_at")).alias("day"), "product_id")
    return approx_distinct(rows, ["day"], "product_id", "products", exact_below, rsd)


def run_approx_daily_distinct_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_daily_distinct_products(Tables(spark, tables_dir).price_history)
