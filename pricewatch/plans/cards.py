"""What a title says about the goods: which links show the same card, and what is no card at all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder
from ..sources.tables import Tables
from .common import latest_prices

CARD = "видеокарта"
# Words that say nothing about which card it is.
FILLERS = (CARD, "geforce")


def card_key(product_name: Column) -> Column:
    """A title's words without case, marks and spaces, up to its first bracket.

    Runs of letters and of digits are words of their own, so ``5070Ti`` and
    ``5070 Ti`` agree.
    """
    title = F.lower(F.substring_index(product_name, "[", 1))
    words = F.regexp_extract_all(title, F.lit(r"\p{L}+|\p{Nd}+"), F.lit(0))
    telling = F.filter(words, lambda w: ~w.isin(*FILLERS))
    return F.array_join(F.transform(telling, lambda w: F.when(w == "gb", F.lit("гб")).otherwise(w)), " ")


def same_card_offers(products: DataFrame, price_history: DataFrame) -> DataFrame:
    """Cards sold under several links, with their cheapest offer and what it saves."""
    named = products.select("product_id", "link", card_key(F.col("product_name")).alias("card")).where(F.col("card") != "")
    cheapest = F.min_by(F.struct("product_id", "link"), F.struct("price", "product_id"))
    return (latest_prices(price_history).select("product_id", "price").join(named, "product_id")
            .groupBy("card").agg(F.count(F.lit(1)).alias("offers"), F.min("price").alias("min_price"),
                                 F.max("price").alias("max_price"), cheapest.alias("cheapest"))
            .where(F.col("offers") >= 2)
            .select("card", "offers", "min_price", "max_price", (F.col("max_price") - F.col("min_price")).alias("saving"),
                    "cheapest.product_id", "cheapest.link"))


SAME_CARD_OFFERS_SQL = r"""
WITH l AS (SELECT DISTINCT ON (product_id) product_id, price FROM price_history
           WHERE price IS NOT NULL ORDER BY product_id, observed_at DESC, seq DESC),
w AS (SELECT product_id, link, regexp_extract_all(lower(split_part(product_name, '[', 1)), '\p{L}+|\p{Nd}+') AS words
      FROM products),
c AS (SELECT product_id, link, array_to_string(list_transform(
             list_filter(words, lambda x: x NOT IN ('видеокарта', 'geforce')),
             lambda x: CASE WHEN x = 'gb' THEN 'гб' ELSE x END), ' ') AS card FROM w)
SELECT card, count(*) AS offers, min(price) AS min_price, max(price) AS max_price, max(price) - min(price) AS saving,
       arg_min(product_id, (price, product_id)) AS product_id, arg_min(link, (price, product_id)) AS link
FROM c JOIN l USING (product_id) WHERE card <> '' GROUP BY card HAVING count(*) >= 2
"""


def run_same_card_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return same_card_offers(t.products, t.price_history)


def kinds_of_goods(products: DataFrame) -> DataFrame:
    """The kind of goods that a title starts with, and whether it is a graphics card.

    Titles start with the kind in Russian; only cards may start with a brand or
    chip name instead.
    """
    word = F.regexp_extract(F.coalesce("product_name", F.lit("")), r"\p{L}+", 0)
    kind = F.when(word.rlike(r"^\p{IsCyrillic}"), F.lower(word))
    is_card = F.when(kind.isNotNull(), kind == CARD).otherwise(word != "")
    return products.select("*", kind.alias("kind"), is_card.alias("is_card"))


CARD_CATALOGUE_SQL = r"""
WITH w AS (SELECT product_id, regexp_extract(product_name, '\p{L}+') AS word FROM products),
k AS (SELECT *, CASE WHEN regexp_matches(word, '^\p{Cyrillic}') THEN lower(word) END AS kind FROM w)
SELECT product_id, kind, CASE WHEN kind IS NULL THEN word <> '' ELSE kind = 'видеокарта' END AS is_card FROM k
"""


def card_catalogue(products: DataFrame, root: str) -> DataFrame:
    """Write cards and other goods to tables of their own under ``root``; returns every product's kind.

    ``cards`` has the columns of the catalogue, so searches and training take it
    in the catalogue's place; ``other_goods`` also tells the kind.
    """
    goods = kinds_of_goods(products)
    goods.where("is_card").select(*products.columns).write.mode("overwrite").parquet(f"{root}/cards")
    goods.where(~F.col("is_card")).drop("is_card").write.mode("overwrite").parquet(f"{root}/other_goods")
    return goods.select("product_id", "kind", "is_card")


def run_card_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return card_catalogue(Tables(spark, tables_dir).products, run_folder(spark, "card_catalogue"))
