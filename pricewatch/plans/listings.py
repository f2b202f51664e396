"""Collected product cards: price parsing, relevance, validation and collector reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.prices import parse_price_text
from ..functions.search import is_relevant, model_token
from ..functions.text import words
from ..operators.approx import approx_distinct
from ..operators.latest import distinct_by
from ..operators.sequence import WEEK, scan_previous
from ..sources.storage import write_quarantine
from ..sources.tables import Tables
from ..session import run_folder
from .common import ORDER

SIX_HOURS_US = 6 * 3600 * 1_000_000


def distinct_listings(listings: DataFrame) -> DataFrame:
    """Listing rows with copies (same seq) collapsed."""
    return distinct_by(listings, ["seq"])


def parsed_prices(listings: DataFrame) -> DataFrame:
    return distinct_listings(listings.select("seq", "price_text")).select(
        "seq", "price_text", parse_price_text(F.col("price_text")).alias("price"))


PARSED_PRICES_SQL = r"""
WITH l AS (SELECT DISTINCT ON (seq) seq, price_text FROM listings),
t AS (SELECT seq, price_text,
        regexp_replace(replace(replace(price_text, '₽', ''), ' ', ''),
                       '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS s
      FROM l)
SELECT seq, price_text,
       CASE WHEN regexp_full_match(s, '[0-9]+') THEN TRY_CAST(s AS BIGINT) END AS price
FROM t
"""


def run_parsed_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsed_prices(Tables(spark, tables_dir).listings)


def relevant_listings(listings: DataFrame) -> DataFrame:
    """Cards whose title contains the model number of the term that found them."""
    return distinct_listings(relevant_rows(listings))


def relevant_rows(listings: DataFrame) -> DataFrame:
    """As ``relevant_listings`` with stored copies kept.

    For jobs that keep one row per key anyway (the latest card per link), so
    copies never reach their result and need no shuffle of their own.
    """
    return (listings.where(is_relevant(F.col("search_term"), F.col("product_name"), F.col("link")))
            .select("seq", "search_term", model_token(F.col("search_term")).alias("model_token"),
                    "product_name", "link", "observed_at"))


_WS_SQL = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]"
_TOKEN_SQL = (f"string_split_regex(regexp_replace(search_term, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g'),"
              f" '{_WS_SQL}+')[2]")

RELEVANT_LISTINGS_SQL = f"""
WITH l AS (SELECT DISTINCT ON (seq) * FROM listings),
t AS (SELECT *, {_TOKEN_SQL} AS model_token FROM l)
SELECT seq, search_term, model_token, product_name, link, observed_at FROM t
WHERE product_name IS NOT NULL AND link IS NOT NULL AND model_token IS NOT NULL
  AND contains(product_name, model_token)
"""


def run_relevant_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return relevant_listings(Tables(spark, tables_dir).listings)


def card_status(cards: DataFrame) -> DataFrame:
    """Add ``status`` (the first failing check, else ok) and the ok price.

    ``missing_name``, ``missing_link``, ``bad_term`` and ``irrelevant`` are
    rejects; ``unpriced`` cards are still valid catalogue sightings.
    """
    token = model_token(F.col("search_term"))
    price = parse_price_text(F.col("price_text"))
    status = (F.when(F.col("product_name").isNull(), "missing_name")
              .when(F.col("link").isNull(), "missing_link")
              .when(token.isNull(), "bad_term")
              .when(~F.col("product_name").contains(token), "irrelevant")
              .when(price.isNull(), "unpriced")
              .otherwise("ok"))
    return cards.withColumn("status", status).withColumn(
        "price", F.when(F.col("status") == "ok", price))


def validate_listings(listings: DataFrame) -> DataFrame:
    """Every distinct card with its validation status."""
    return card_status(distinct_listings(listings))


REJECTS = ("missing_name", "missing_link", "bad_term", "irrelevant")
VALID = ("unpriced", "ok")


def listing_validation(listings: DataFrame) -> DataFrame:
    return validate_listings(listings).select("seq", "search_term", "link", "status", "price")


LISTING_VALIDATION_SQL = f"""
WITH p AS ({PARSED_PRICES_SQL}),
l AS (SELECT DISTINCT ON (seq) * FROM listings),
t AS (SELECT l.*, {_TOKEN_SQL} AS model_token, p.price AS parsed FROM l JOIN p USING (seq)),
s AS (SELECT seq, search_term, link, parsed,
        CASE WHEN product_name IS NULL THEN 'missing_name'
             WHEN link IS NULL THEN 'missing_link'
             WHEN model_token IS NULL THEN 'bad_term'
             WHEN NOT contains(product_name, model_token) THEN 'irrelevant'
             WHEN parsed IS NULL THEN 'unpriced' ELSE 'ok' END AS status FROM t)
SELECT seq, search_term, link, status, CASE WHEN status = 'ok' THEN parsed END AS price FROM s
"""


def run_listing_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify the stored cards and quarantine the rejects."""
    checked = listing_validation(Tables(spark, tables_dir).listings)
    write_quarantine(checked.where(F.col("status").isin(*REJECTS)),
                     run_folder(spark, "listing_quarantine"))
    return checked


def listing_quality_report(listings: DataFrame) -> DataFrame:
    v = validate_listings(listings)
    counts = [F.count(F.when(F.col("status") == s, 1)).alias(s)
              for s in ("missing_name", "missing_link", "bad_term", "irrelevant", "unpriced", "ok")]
    return v.groupBy("search_term").agg(F.count(F.lit(1)).alias("rows"), *counts)


LISTING_QUALITY_REPORT_SQL = f"""
WITH v AS ({LISTING_VALIDATION_SQL})
SELECT search_term, count(*) AS rows,
  count(*) FILTER (WHERE status = 'missing_name') AS missing_name,
  count(*) FILTER (WHERE status = 'missing_link') AS missing_link,
  count(*) FILTER (WHERE status = 'bad_term') AS bad_term,
  count(*) FILTER (WHERE status = 'irrelevant') AS irrelevant,
  count(*) FILTER (WHERE status = 'unpriced') AS unpriced,
  count(*) FILTER (WHERE status = 'ok') AS ok
FROM v GROUP BY search_term
"""


def run_listing_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_quality_report(Tables(spark, tables_dir).listings)


def history_append(listings: DataFrame) -> DataFrame:
    """History rows a batch of cards adds: one per priced relevant sighting.

    Repeated sightings at an unchanged price and cards found by two terms
    are all kept; only copies of one row (same seq) collapse.
    """
    rows = distinct_listings(listings)
    price = parse_price_text(F.col("price_text"))
    return (rows.where(is_relevant(F.col("search_term"), F.col("product_name"), F.col("link")))
            .select("seq", "link", price.alias("price"), "observed_at")
            .where(F.col("price").isNotNull()))


HISTORY_APPEND_SQL = f"""
WITH r AS ({RELEVANT_LISTINGS_SQL}), p AS ({PARSED_PRICES_SQL})
SELECT r.seq, r.link, p.price, r.observed_at FROM r JOIN p USING (seq) WHERE p.price IS NOT NULL
"""


def product_name_history(listings: DataFrame, chunk_width: int = WEEK) -> DataFrame:
    """Runs of consecutive sightings of a link under the same title.

    Each sighting learns the previous title of its link, a changed title
    starts a run, the start is carried to the sightings after it, and runs
    are then ordinary groups; no link's whole history meets in one task.
    """
    rows = distinct_listings(listings.select("seq", "link", "product_name", "observed_at")).where(
        F.col("product_name").isNotNull() & F.col("link").isNotNull())
    chunk = F.unix_micros("observed_at")
    prev = scan_previous(rows, ["link"], ORDER, chunk, {"name": F.col("product_name")},
                         out="_p", chunk_width=chunk_width)
    starts = prev.withColumn("_start", F.col("_p").isNull()
                             | (F.col("_p.name") != F.col("product_name")))
    carried = scan_previous(starts, ["link"], ORDER, chunk,
                            {"seq": F.col("seq"), "observed_at": F.col("observed_at")},
                            out="_s", marker=F.col("_start"), inclusive=True, chunk_width=chunk_width)
    return (carried.groupBy("link", F.col("_s.seq").alias("first_seq"))
            .agg(F.first("product_name").alias("product_name"),
                 F.first("_s.observed_at").alias("first_seen_at"),
                 F.max("observed_at").alias("last_seen_at"),
                 F.count(F.lit(1)).alias("sightings")))


PRODUCT_NAME_HISTORY_SQL = """
WITH l AS (SELECT DISTINCT ON (seq) * FROM listings WHERE product_name IS NOT NULL AND link IS NOT NULL),
p AS (SELECT *, lag(product_name) OVER (PARTITION BY link ORDER BY observed_at, seq) AS prev FROM l),
g AS (SELECT *, sum(CASE WHEN prev IS NULL OR prev <> product_name THEN 1 ELSE 0 END)
              OVER (PARTITION BY link ORDER BY observed_at, seq ROWS UNBOUNDED PRECEDING) AS run FROM p)
SELECT link, arg_min(seq, (observed_at, seq)) AS first_seq, any_value(product_name) AS product_name,
       min(observed_at) AS first_seen_at, max(observed_at) AS last_seen_at, count(*) AS sightings
FROM g GROUP BY link, run
"""


def run_product_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_name_history(Tables(spark, tables_dir).listings)


def multi_term_cards(listings: DataFrame) -> DataFrame:
    """Links shown under two or more search terms.

    Distinct (link, term) pairs are counted first, so a hot link never
    collects its rows in one place.
    """
    rows = distinct_listings(listings.select("seq", "link", "search_term")).where(
        F.col("link").isNotNull())
    per_term = rows.groupBy("link", "search_term").agg(F.count(F.lit(1)).alias("_n"))
    return (per_term.groupBy("link").agg(F.count(F.lit(1)).alias("terms"),
                                         F.sum("_n").alias("sightings"))
            .where(F.col("terms") >= 2))


MULTI_TERM_CARDS_SQL = """
WITH l AS (SELECT DISTINCT ON (seq) * FROM listings WHERE link IS NOT NULL)
SELECT link, count(DISTINCT search_term) AS terms, count(*) AS sightings
FROM l GROUP BY link HAVING count(DISTINCT search_term) >= 2
"""


def run_multi_term_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return multi_term_cards(Tables(spark, tables_dir).listings)


def approx_distinct_links_per_term(listings: DataFrame, exact_below: int = 1000,
                                   rsd: float = 0.01) -> DataFrame:
    rows = listings.select("search_term", "link")
    return approx_distinct(rows, ["search_term"], "link", "distinct_links", exact_below, rsd)


def run_approx_distinct_links_per_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_links_per_term(Tables(spark, tables_dir).listings)


def collector_gaps(search_terms: DataFrame, listings: DataFrame) -> DataFrame:
    """Six-hour UTC windows in which an enabled term yielded no cards.

    The windows of the whole collection span are generated per enabled term
    with ``sequence`` and the windows that did yield cards are removed with
    an anti join against the (term, window) pairs present.
    """
    block = F.floor(F.unix_micros("observed_at") / F.lit(SIX_HOURS_US)).cast("bigint")
    seen = listings.select("search_term", block.alias("block"))
    span = seen.agg(F.min("block").alias("lo"), F.max("block").alias("hi"))
    lo, hi = span.select("lo").scalar(), span.select("hi").scalar()
    terms = search_terms.where(F.col("enabled")).select("search_term").distinct()
    grid = terms.select("search_term", F.explode(F.sequence(lo, hi)).alias("block"))
    present = seen.distinct()
    gaps = grid.join(present, ["search_term", "block"], "left_anti")
    return gaps.select("search_term",
                       F.timestamp_micros(F.col("block") * F.lit(SIX_HOURS_US)).alias("window_start"))


COLLECTOR_GAPS_SQL = """
WITH b AS (SELECT search_term, CAST(floor(epoch_us(observed_at) / 21600000000.0) AS BIGINT) AS block
           FROM listings),
s AS (SELECT min(block) AS lo, max(block) AS hi FROM b),
g AS (SELECT DISTINCT t.search_term, r.block FROM search_terms t,
        (SELECT unnest(range((SELECT lo FROM s), (SELECT hi FROM s) + 1)) AS block) r
      WHERE t.enabled)
SELECT g.search_term, make_timestamptz(g.block * 21600000000) AS window_start
FROM g WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.search_term = g.search_term AND b.block = g.block)
"""


def run_collector_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return collector_gaps(t.search_terms, t.listings)


def term_coverage(listings: DataFrame, products: DataFrame) -> DataFrame:
    """Per search term and six-hour collection run, how much of what it found is known.

    ``relevant_cards`` counts the distinct links among the run's relevant
    cards (a card shown on two pages of one run counts once), ``known_cards``
    those whose exact link is already in the catalogue, and ``known_share``
    their ratio; a falling share means the term is surfacing new stock.
    Repeats of a link within a run, stored copies included, collapse in a
    map-side aggregate before the first shuffle, so no row is shuffled for
    de-duplication alone and a card that fills a large share of the listings
    brings at most one row per term and run to the join with the catalogue.
    """
    block = F.floor(F.unix_micros("observed_at") / F.lit(SIX_HOURS_US)).cast("bigint")
    relevant = is_relevant(F.col("search_term"), F.col("product_name"), F.col("link"))
    cards = (listings.where(relevant)
             .select("search_term", block.alias("block"), "link").distinct())
    known = products.select("link").distinct().withColumn("_known", F.lit(True))
    per_run = (cards.join(known, "link", "left")
               .groupBy("search_term", "block")
               .agg(F.count(F.lit(1)).alias("relevant_cards"),
                    F.count("_known").alias("known_cards")))
    return per_run.select(
        "search_term",
        F.timestamp_micros(F.col("block") * F.lit(SIX_HOURS_US)).alias("run_start"),
        "relevant_cards", "known_cards",
        (F.col("known_cards") / F.col("relevant_cards")).alias("known_share"))


TERM_COVERAGE_SQL = f"""
WITH l AS (SELECT DISTINCT ON (seq) * FROM listings),
t AS (SELECT *, {_TOKEN_SQL} AS model_token FROM l),
r AS (SELECT DISTINCT search_term,
             CAST(floor(epoch_us(observed_at) / 21600000000.0) AS BIGINT) AS block, link
      FROM t WHERE product_name IS NOT NULL AND link IS NOT NULL AND model_token IS NOT NULL
        AND contains(product_name, model_token)),
k AS (SELECT search_term, block, count(*) AS relevant_cards,
             count(*) FILTER (WHERE link IN (SELECT link FROM products)) AS known_cards
      FROM r GROUP BY search_term, block)
SELECT search_term, make_timestamptz(block * 21600000000) AS run_start, relevant_cards,
       known_cards, known_cards / relevant_cards AS known_share
FROM k
"""


def run_term_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return term_coverage(t.listings, t.products)
