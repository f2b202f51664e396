"""Data-quality reports the price jobs benefit from: outlier prices and link variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.latest import distinct_by, tasks_for
from ..sources.tables import Tables
from .common import priced

# A sighting is an outlier when it is zero, below this share of its product's
# median price, or above this multiple of it.
LOW_SHARE = 0.6
HIGH_MULTIPLE = 5.0


def price_outliers(price_history: DataFrame, low_share: float = LOW_SHARE,
                   high_multiple: float = HIGH_MULTIPLE, accuracy: int = 10_000) -> DataFrame:
    """Priced sightings far from their product's median price.

    The median is an approximate percentile (mergeable sketches, so a hot
    product is summarised map-side like any other); flags are ``zero``,
    ``low`` and ``high``. These rows move the market mean and the model's
    labels, so they are worth checking before stats and training.
    """
    rows = distinct_by(priced(price_history).select("seq", "product_id", "price", "observed_at"),
                       ["seq"], tasks_for(price_history))
    medians = rows.groupBy("product_id").agg(
        F.percentile_approx("price", 0.5, accuracy).alias("median_price"))
    reason = (F.when(F.col("price") == 0, "zero")
              .when(F.col("price") < F.col("median_price") * low_share, "low")
              .when(F.col("price") > F.col("median_price") * high_multiple, "high"))
    return (rows.join(medians, "product_id").withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select("seq", "product_id", "price", "median_price", "observed_at", "reason"))


def run_price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_outliers(Tables(spark, tables_dir).price_history)


def canonical_link(link) -> F.Column:
    """A link without scheme differences, query string, fragment or trailing slash."""
    no_query = F.regexp_replace(link, r"[?#].*\z", "")
    no_scheme = F.regexp_replace(no_query, r"\A[A-Za-z][A-Za-z0-9+.-]*://", "")
    host_lower = F.concat(F.lower(F.regexp_extract(no_scheme, r"\A([^/]*)", 1)),
                          F.regexp_extract(no_scheme, r"\A[^/]*(.*)\z", 1))
    return F.regexp_replace(host_lower, r"/+\z", "")


def link_variants(products: DataFrame, listings: DataFrame) -> DataFrame:
    """Links that name the same page up to scheme, host case or tracking query.

    The catalogue keys on the exact link, so ``http://`` and ``?utm_source=``
    variants become separate products. Links come from the catalogue and
    from collected cards (``product_id`` is null for links only seen on
    cards); each group of two or more links with one canonical form is
    listed, one row per link.
    """
    known = products.select("link", "product_id")
    seen = (listings.where(F.col("link").isNotNull()).select("link").distinct()
            .join(known.select("link"), "link", "left_anti")
            .select("link", F.lit(None).cast("bigint").alias("product_id")))
    keyed = known.unionByName(seen).withColumn("canonical", canonical_link(F.col("link")))
    groups = (keyed.groupBy("canonical").agg(F.count(F.lit(1)).alias("variants"))
              .where(F.col("variants") > 1))
    return keyed.join(groups, "canonical").select("canonical", "link", "product_id", "variants")


def run_link_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return link_variants(t.products, t.listings)


_CANONICAL_SQL = (
    "regexp_replace(lower(regexp_extract(regexp_replace(regexp_replace(link, '[?#].*$', ''), "
    "'^[A-Za-z][A-Za-z0-9+.-]*://', ''), '^([^/]*)', 1)) || regexp_extract(regexp_replace("
    "regexp_replace(link, '[?#].*$', ''), '^[A-Za-z][A-Za-z0-9+.-]*://', ''), '^[^/]*(.*)$', 1), "
    "'/+$', '')")

LINK_VARIANTS_SQL = f"""
WITH a AS (SELECT link, product_id FROM products
           UNION ALL
           SELECT DISTINCT link, CAST(NULL AS BIGINT) FROM listings
           WHERE link IS NOT NULL AND link NOT IN (SELECT link FROM products)),
k AS (SELECT link, product_id, {_CANONICAL_SQL} AS canonical FROM a),
g AS (SELECT canonical, count(*) AS variants FROM k GROUP BY canonical HAVING count(*) > 1)
SELECT k.canonical, k.link, k.product_id, g.variants FROM k JOIN g USING (canonical)
"""
