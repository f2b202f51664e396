"""A daily message for every user: the price falls that fit what they last searched for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.latest import last_per_key
from ..operators.topk import top_k_per_group
from ..session import checkpoint_root
from ..sources.tables import Tables
from .common import ORDER, last_observation, moment, one_day, priced
from .past_offers import covering_nodes
from .search import FILTER, REQUEST_VALIDATION_SQL, matching_filters, validate_requests
from .sessions import SEARCH_SESSIONS_SQL, search_sessions


def latest_searches(requests: DataFrame, events: DataFrame, as_of) -> DataFrame:
    """Each user's last search up to ``as_of``: user_id, max_price, brand, vram.

    Searches are valid stored requests and completed guided dialogs. At equal
    times a dialog wins, then the greater number.
    """
    sent = validate_requests(requests, "requested_at").where("valid").select(
        "user_id", F.col("requested_at").alias("at"), F.lit(0).alias("guided"), F.col("request_id").alias("number"),
        "max_price", *FILTER)
    guided = search_sessions(events).select(
        "user_id", F.col("completed_at").alias("at"), F.lit(1).alias("guided"), F.col("completed_seq").alias("number"),
        "max_price", *FILTER)
    known = sent.unionByName(guided).where(F.col("at") <= moment(as_of))
    return last_per_key(known, ["user_id"], ["at", "guided", "number"]).select("user_id", "max_price", *FILTER)


def fallen_prices(price_history: DataFrame, as_of) -> DataFrame:
    """Products seen within the day up to ``as_of`` that cost less than a day before.

    Both prices come from one pass over the history, so a fall that was undone
    within the day does not show. Returns product_id, old_price, price and
    discount.
    """
    at = moment(as_of)
    day_before = at - one_day()
    newest = F.max(F.when(F.col("observed_at") >= day_before, F.struct(*ORDER, "price")))
    before = F.max(F.when(F.col("observed_at") <= day_before, F.struct(*ORDER, "price")))
    return (priced(price_history).where(F.col("observed_at") <= at)
            .groupBy("product_id").agg(newest.alias("new"), before.alias("old"))
            .where(F.col("new.price") < F.col("old.price"))
            .select("product_id", F.col("old.price").alias("old_price"), F.col("new.price").alias("price"),
                    (F.col("old.price") - F.col("new.price")).alias("discount")))


def drop_digest(requests: DataFrame, events: DataFrame, products: DataFrame, price_history: DataFrame,
                as_of, k: int = 5) -> DataFrame:
    """The k largest falls of the last day that fit each user's latest search.

    The largest falls within a budget are no prefix of the price order. So for
    every filter the k largest falls are kept for each node of a binary tree
    over prices; a budget is made up of a few nodes, and a search takes the
    best of theirs. No search meets every fallen price, and equal searches are
    answered once.
    """
    checkpoint_root(requests.sparkSession)
    searches = latest_searches(requests, events, as_of).checkpoint()
    fallen = (products.select("product_id", "product_name", "link")
              .join(fallen_prices(price_history, as_of), "product_id")).checkpoint()
    top = max(fallen.agg(F.max("price")).first()[0] or 0, 0)

    asked = searches.select("max_price", *FILTER).distinct()
    probes = covering_nodes(asked.withColumn("first", F.lit(0)).withColumn("last", F.least("max_price", F.lit(top))))
    levels = F.sequence(F.lit(0), F.lit(top.bit_length() + 1))
    nodes = (fallen.select("product_id", "price", "discount", F.explode(levels).alias("level"))
             .withColumn("node", F.floor(F.greatest("price", F.lit(0)) / F.pow(F.lit(2.0), "level")).cast("bigint"))
             .join(probes.select("level", "node").distinct(), ["level", "node"], "left_semi"))
    matches = matching_filters(fallen.select("product_id", "product_name"), asked.select(*FILTER).distinct())
    order = [F.desc("discount"), F.asc("product_id")]
    best = top_k_per_group(nodes.join(matches.select("product_id", *FILTER), "product_id"),
                           [*FILTER, "level", "node"], order, k, rank_col="_r")
    answers = top_k_per_group(probes.join(best, [*FILTER, "level", "node"]).select("max_price", *FILTER, "product_id", "discount"),
                              ["max_price", *FILTER], order, k)
    return (searches.join(answers.drop("discount"), ["max_price", *FILTER]).join(fallen, "product_id")
            .select("user_id", "rank", "product_id", "product_name", "old_price", "price", "discount", "link"))


DROP_DIGEST_SQL = f"""
WITH a AS (SELECT max(observed_at) AS as_of FROM price_history),
s AS (SELECT v.user_id, r.requested_at AS "at", 0 AS guided, v.request_id AS number, v.max_price, v.brand, v.vram
      FROM ({REQUEST_VALIDATION_SQL}) v JOIN search_requests r USING (request_id) WHERE v.valid
      UNION ALL
      SELECT user_id, completed_at, 1, completed_seq, max_price, brand, vram FROM ({SEARCH_SESSIONS_SQL})),
u AS (SELECT DISTINCT ON (user_id) * FROM s WHERE "at" <= (SELECT as_of FROM a)
      ORDER BY user_id, "at" DESC, guided DESC, number DESC),
n AS (SELECT DISTINCT ON (product_id) product_id, price FROM price_history
      WHERE price IS NOT NULL
        AND observed_at BETWEEN (SELECT as_of FROM a) - INTERVAL 1 DAY AND (SELECT as_of FROM a)
      ORDER BY product_id, observed_at DESC, seq DESC),
o AS (SELECT DISTINCT ON (product_id) product_id, price AS old_price FROM price_history
      WHERE price IS NOT NULL AND observed_at <= (SELECT as_of FROM a) - INTERVAL 1 DAY
      ORDER BY product_id, observed_at DESC, seq DESC),
f AS (SELECT p.product_id, p.product_name, old_price, price, old_price - price AS discount, p.link
      FROM n JOIN o USING (product_id) JOIN products p USING (product_id) WHERE price < old_price),
m AS (SELECT u.user_id, f.*, row_number() OVER (PARTITION BY u.user_id ORDER BY discount DESC, f.product_id) AS rank
      FROM u JOIN f ON f.price <= u.max_price
        AND f.product_name ILIKE '%' || u.brand || '%' AND f.product_name ILIKE '%' || u.vram || '%')
SELECT user_id, CAST(rank AS BIGINT) AS rank, product_id, product_name, old_price, price, discount, link
FROM m WHERE rank <= 5
"""


def run_drop_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return drop_digest(t.search_requests, t.dialog_events, t.products, t.price_history, last_observation(t.price_history))
