"""Alerts for stored searches that found nothing: the first later sighting that fits.

Time is cut into slots of a minute. For every filter the lowest price of each
slot is kept, and of each group of 64 slots, 4,096 slots and so on: a tree over
time. A request goes up the tree to the first later group with a price within its
budget and down again to the slot, so it never meets the sightings in between.
Every node lists the lowest prices of its at most 64 children, so a step is one
lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.search import ANY_BRAND, ANY_VRAM, brand_label, vram_label
from ..session import checkpoint_root
from ..sources.tables import Tables
from .common import priced
from .past_offers import found_nothing
from .search import FILTER, GROUP, REQUEST_VALIDATION_SQL, matching_filters, title_groups, validate_requests

SLOT_US = 60_000_000
FAN_OUT = 64
LEVELS = 5              # 64^5 minutes are over two thousand years


def _slot(time: Column) -> Column:
    return F.floor(F.unix_micros(time) / F.lit(SLOT_US)).cast("bigint")


def _above(node: Column, levels: Column | int) -> Column:
    """The node so many levels above."""
    return F.floor(node / F.pow(F.lit(float(FAN_OUT)), levels)).cast("bigint")


def _price_tree(slots: DataFrame) -> DataFrame:
    """Nodes over the lowest prices of slots: ``level``, ``node`` and ``children`` in order of time."""
    lows = (slots.withColumn("level", F.explode(F.sequence(F.lit(1), F.lit(LEVELS))))
            .withColumn("child", _above(F.col("node"), F.col("level") - 1))
            .groupBy(*FILTER, "level", "child").agg(F.min("low").alias("low")))
    return (lows.groupBy(*FILTER, "level", _above(F.col("child"), 1).alias("node"))
            .agg(F.array_sort(F.collect_list(F.struct("child", "low"))).alias("children")))


def _first_slot(requests: DataFrame, tree: DataFrame) -> DataFrame:
    """The first slot after each request's own that has a price within its budget."""
    def first_child(later_than: Column | None = None) -> Column:
        return F.get(F.filter("children", lambda c: (c["low"] <= F.col("max_price")) & (
            F.lit(True) if later_than is None else c["child"] > later_than)), F.lit(0))["child"]

    keys = ["request_id", "max_price", *FILTER]
    # Children on a lower level come earlier than those on a higher one.
    at = (requests.withColumn("level", F.explode(F.sequence(F.lit(1), F.lit(LEVELS))))
          .withColumn("node", _above(F.col("slot"), F.col("level")))
          .join(tree, [*FILTER, "level", "node"])
          .withColumn("node", first_child(_above(F.col("slot"), F.col("level") - 1))).where(F.col("node").isNotNull())
          .groupBy(*keys).agg(F.min(F.struct((F.col("level") - 1).alias("level"), "node")).alias("at"))
          .select(*keys, "at.*"))
    for level in range(LEVELS - 1, 0, -1):
        at = (at.join(tree.where(F.col("level") == level), [*FILTER, "level", "node"], "left")
              .select(*keys, F.when(F.col("level") == level, level - 1).otherwise(F.col("level")).alias("level"),
                      F.coalesce(first_child(), F.col("node")).alias("node")))
    return at.select(*keys, F.col("node").alias("slot"))


def first_fitting_sightings(requests: DataFrame, sightings: DataFrame, members: DataFrame,
                            groups: DataFrame) -> DataFrame:
    """Each request's first sighting after ``requested_at`` that fits its budget and filter.

    ``members`` and ``groups`` say which products match which filters (see
    ``title_groups``). Returns request_id, product_id, price and observed_at; a
    request that is never met gives no row.
    """
    budgets = requests.groupBy(*FILTER).agg(F.max("max_price").alias("most"))
    payable = (sightings.where(F.col("price") <= requests.agg(F.max("max_price")).scalar())
               .withColumn("slot", _slot(F.col("observed_at"))).join(members, "product_id"))
    # Sightings are reduced to one price per group and slot before they meet the filters.
    slots = (payable.groupBy(*GROUP, F.col("slot").alias("node")).agg(F.min("price").alias("price"))
             .join(groups.join(budgets, list(FILTER)), list(GROUP)).where(F.col("price") <= F.col("most"))
             .groupBy(*FILTER, "node").agg(F.min("price").alias("low")))
    tree = _price_tree(slots).checkpoint()

    asked = requests.select("request_id", "max_price", *FILTER, _slot(F.col("requested_at")).alias("slot"))
    # A request's own slot may hold a later sighting too.
    wanted = (asked.unionByName(_first_slot(asked, tree))
              .join(requests.select("request_id", "requested_at"), "request_id")).checkpoint()
    seen = (payable.join(wanted.select("slot").distinct(), "slot", "left_semi").join(groups, list(GROUP)))
    fitting = (wanted.join(seen, [*FILTER, "slot"])
               .where((F.col("observed_at") > F.col("requested_at")) & (F.col("price") <= F.col("max_price"))))
    first = F.min_by(F.struct("product_id", "price", "observed_at"), F.struct("observed_at", "seq"))
    return fitting.groupBy("request_id").agg(first.alias("first")).select("request_id", "first.*")


def search_alerts(requests: DataFrame, products: DataFrame, price_history: DataFrame) -> DataFrame:
    """Requests that found nothing when they were sent, with the first offer that met them later.

    Titles are matched as they stand in the catalogue. ``brand_label`` and
    ``vram_label`` are the filters as a message shows them.
    """
    checkpoint_root(requests.sparkSession)
    checked = validate_requests(requests, "requested_at").where("valid").drop("valid").checkpoint()
    matches = matching_filters(products.select("product_id", "product_name"), checked.select(*FILTER).distinct())
    members, groups = title_groups(matches.select("product_id", *FILTER).checkpoint())
    sightings = priced(price_history).select("product_id", "price", "observed_at", "seq")
    asked = checked.withColumnsRenamed({"request_id": "request", "requested_at": "at"})
    unmet = (found_nothing(asked, sightings, members, groups)
             .withColumnsRenamed({"request": "request_id", "at": "requested_at"})).checkpoint()
    found = first_fitting_sightings(unmet, sightings, members, groups)
    return unmet.join(found, "request_id").select(
        "request_id", "user_id", "product_id", "price", "observed_at",
        brand_label(F.col("brand")).alias("brand_label"), vram_label(F.col("vram")).alias("vram_label"))


SEARCH_ALERTS_SQL = f"""
WITH r AS (SELECT v.*, s.requested_at FROM ({REQUEST_VALIDATION_SQL}) v JOIN search_requests s USING (request_id)
           WHERE v.valid),
h AS (SELECT DISTINCT ON (seq) * FROM price_history WHERE price IS NOT NULL),
m AS (SELECT f.brand, f.vram, p.product_id
      FROM (SELECT DISTINCT brand, vram FROM r) f JOIN products p
        ON p.product_name ILIKE '%' || f.brand || '%' AND p.product_name ILIKE '%' || f.vram || '%'),
x AS (SELECT r.request_id, h.product_id, arg_max(h.price, (h.observed_at, h.seq)) AS price
      FROM r JOIN m USING (brand, vram) JOIN h ON h.product_id = m.product_id AND h.observed_at <= r.requested_at
      GROUP BY 1, 2),
u AS (SELECT * FROM r WHERE NOT EXISTS (
        SELECT 1 FROM x WHERE x.request_id = r.request_id AND x.price <= r.max_price)),
a AS (SELECT u.request_id, arg_min({{'p': h.product_id, 'price': h.price, 'at': h.observed_at}}, (h.observed_at, h.seq)) AS f
      FROM u JOIN m USING (brand, vram)
        JOIN h ON h.product_id = m.product_id AND h.observed_at > u.requested_at AND h.price <= u.max_price
      GROUP BY 1)
SELECT u.request_id, u.user_id, a.f.p AS product_id, a.f.price AS price, a.f."at" AS observed_at,
       CASE WHEN brand = '' THEN '{ANY_BRAND}' ELSE upper(brand) END AS brand_label,
       CASE WHEN vram = '' THEN '{ANY_VRAM}' ELSE vram END AS vram_label
FROM u JOIN a USING (request_id)
"""


def run_search_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return search_alerts(t.search_requests, t.products, t.price_history)
