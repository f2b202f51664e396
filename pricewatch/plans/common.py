"""Building blocks shared by the jobs: offers, the as-of moment, price changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.titles import title_feature_columns
from ..operators.latest import distinct_by, last_per_key
from ..operators.sequence import WEEK, scan_previous

ORDER = ("observed_at", "seq")
def one_day() -> Column:
    """A one-day interval."""
    return F.expr("INTERVAL 1 DAY")


def moment(value) -> Column:
    """A timestamp column from a Column, a datetime or an ISO text (UTC)."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return F.lit(value.astimezone(dt.timezone.utc).isoformat()).cast("timestamp")
    if isinstance(value, str):
        text = value if ("+" in value[10:] or value.endswith("Z")) else value + "+00:00"
        return F.lit(text).cast("timestamp")
    raise TypeError(f"cannot use {value!r} as a moment")


def last_observation(price_history: DataFrame) -> Column:
    """The time of the last sighting, as a scalar subquery."""
    return price_history.agg(F.max("observed_at")).scalar()


def priced(price_history: DataFrame) -> DataFrame:
    return price_history.where(F.col("price").isNotNull())


def latest_prices(price_history: DataFrame) -> DataFrame:
    """Each product's latest priced sighting: greatest observed_at, then seq.

    Null prices are dropped first, so an out-of-stock product keeps its last
    price. History ids missing from the catalogue are kept.
    """
    rows = priced(price_history).select("product_id", "price", "observed_at", "seq")
    return last_per_key(rows, ["product_id"], ORDER)


def latest_prices_as_of(price_history: DataFrame, as_of) -> DataFrame:
    """Latest priced sighting per product among sightings up to ``as_of``."""
    return latest_prices(price_history.where(F.col("observed_at") <= moment(as_of)))


def offers(products: DataFrame, latest: DataFrame) -> DataFrame:
    """Catalogue products with their latest price; never-priced ones drop out."""
    return (latest.join(products.select("product_id", "product_name", "link"), "product_id")
            .select("product_id", "product_name", "link", "price", "observed_at", "seq"))


def current_offers(products: DataFrame, price_history: DataFrame) -> DataFrame:
    """Offers with title features: the table searches, stats and scoring read."""
    return (offers(products, latest_prices(price_history))
            .withColumns(title_feature_columns(F.col("product_name"))))


def price_changes(price_history: DataFrame, chunk_width: int = WEEK, tasks: int | None = None) -> DataFrame:
    """Every distinct sighting with the previous sighting's price of its product.

    Rows stored twice (same seq) count once; null prices stay in the chain,
    so a null row gives a null ``old_price`` to the row after it. ``tasks`` is
    the number of tasks that share the rows (see ``tasks_for``).
    """
    rows = distinct_by(price_history.select("seq", "product_id", "observed_at", "price"), ["seq"], tasks)
    with_prev = scan_previous(rows, ["product_id"], ORDER, F.unix_micros("observed_at"),
                              {"price": F.col("price")}, out="_prev", chunk_width=chunk_width, tasks=tasks)
    return with_prev.select("seq", "product_id", "observed_at", "price",
                            F.col("_prev.price").alias("old_price"))


def drops(changes: DataFrame) -> DataFrame:
    """Price changes that are falls, with the discount."""
    return (changes.where(F.col("old_price").isNotNull() & (F.col("price") < F.col("old_price")))
            .withColumn("discount", F.col("old_price") - F.col("price")))


def rounded_mean(col: Column) -> Column:
    """Aggregate: mean of a whole-number column rounded half away from zero; null without values."""
    return rounded_share(F.sum(col.cast("decimal(38,0)")), F.count(col))


def rounded_share(total: Column, n: Column) -> Column:
    """``total`` divided by ``n``, rounded half away from zero; null when ``n`` is 0.

    Computed with integral division, so no floating-point error can move a mean
    of exactly k + 0.5 to the wrong side.
    """
    n = n.cast("decimal(38,0)")
    whole = F.call_function("div", F.abs(total) * 2 + n, n * 2)
    return F.when(n > 0, F.signum(total).cast("bigint") * whole)
