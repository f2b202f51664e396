"""The product catalogue: merging collected cards, checking and publishing snapshots."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import WS
from ..operators.latest import last_per_key
from ..sources.tables import PRODUCTS, Tables
from .common import ORDER
from .listings import RELEVANT_LISTINGS_SQL, relevant_rows

CATALOGUE_COLUMNS = tuple(PRODUCTS.fieldNames())
# Column order of upsert results: the natural key first.
UPSERT_COLUMNS = ("link", "product_id", "product_name", "last_seen_at", "last_seq")
_MAX_ID_ROUNDS = 8


def latest_cards(cards: DataFrame, order: tuple[str, ...] = ORDER) -> DataFrame:
    """The latest valid card per link: the upsert candidate."""
    return last_per_key(cards.select("link", "product_name", *order), ["link"], order)


def _newer(seen_at: Column, seq: Column, old_seen: Column, old_seq: Column) -> Column:
    """(seen_at, seq) is later than the stored mark; a missing mark is older than any."""
    return (old_seen.isNull() | (seen_at > old_seen)
            | ((seen_at == old_seen) & F.coalesce(seq > old_seq, F.lit(True))))


def new_product_id(link: Column, round_: int = 0) -> Column:
    """A positive 63-bit id derived from the link (salted by ``round_`` on a retry)."""
    h = F.xxhash64(link) if round_ == 0 else F.xxhash64(link, F.lit(round_))
    return h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def merge_cards(catalogue: DataFrame, candidates: DataFrame, checked: bool = True) -> DataFrame:
    """Full outer merge of the catalogue with one candidate card per link.

    ``candidates`` has ``link, product_name, observed_at, seq``. Existing
    links keep their id; a candidate replaces name and mark only when it is
    later than the stored mark. New links get ``new_product_id``, checked for
    collisions with every other id and re-drawn with a salt if needed.
    """
    c = candidates.select("link", F.col("product_name").alias("_name"),
                          F.col("observed_at").alias("_seen"), F.col("seq").alias("_seq"))
    merged = catalogue.select(*CATALOGUE_COLUMNS).join(c, "link", "full_outer")
    take = F.col("_seen").isNotNull() & _newer(F.col("_seen"), F.col("_seq"),
                                               F.col("last_seen_at"), F.col("last_seq"))
    out = merged.select(
        "link",
        F.col("product_id"),
        F.when(take, F.col("_name")).otherwise(F.col("product_name")).alias("product_name"),
        F.when(take, F.col("_seen")).otherwise(F.col("last_seen_at")).alias("last_seen_at"),
        F.when(take, F.col("_seq")).otherwise(F.col("last_seq")).alias("last_seq"),
    )
    if not checked:
        return out.withColumn("product_id", F.coalesce(F.col("product_id"),
                                                       new_product_id(F.col("link"))))
    return assign_new_ids(out)


def repair_id_collisions(snapshot: DataFrame, previous: DataFrame) -> DataFrame | None:
    """Re-draw the ids of new links that collide in a written snapshot; None if none do.

    Used after writing a snapshot merged with ``checked=False``: the check
    then reads the written rows once instead of recomputing the merge.
    """
    dup = (snapshot.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
           .where(F.col("_n") > 1).select("product_id"))
    if dup.limit(1).count() == 0:
        return None
    new_links = snapshot.join(previous.select("link"), "link", "left_anti")
    clash = new_links.join(dup, "product_id", "left_semi").select("link")
    keep = snapshot.join(clash, "link", "left_anti")
    redo = (snapshot.join(clash, "link", "left_semi")
            .withColumn("product_id", F.lit(None).cast("bigint")))
    return assign_new_ids(keep.unionByName(redo), first_round=1)


def assign_new_ids(rows: DataFrame, first_round: int = 0) -> DataFrame:
    """Fill null ``product_id`` with link-derived ids that no other row uses."""
    old = rows.where(F.col("product_id").isNotNull())
    new = rows.where(F.col("product_id").isNull())
    taken = old.select("product_id")
    for round_ in range(first_round, first_round + _MAX_ID_ROUNDS):
        drawn = new.withColumn("product_id", new_product_id(F.col("link"), round_))
        # An id is unusable when an existing row holds it or two new links drew it.
        clash_old = drawn.join(taken, "product_id", "left_semi")
        clash_new = (drawn.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
                     .where(F.col("_n") > 1).select("product_id"))
        clashes = clash_old.select("product_id").unionByName(clash_new).distinct()
        bad = drawn.join(clashes, "product_id", "left_semi")
        if bad.limit(1).count() == 0:
            return old.unionByName(drawn).select(*rows.columns)
        good = drawn.join(clashes, "product_id", "left_anti")
        old = old.unionByName(good)
        taken = old.select("product_id")
        new = bad.withColumn("product_id", F.lit(None).cast("bigint"))
    raise RuntimeError("could not draw collision-free product ids")


def catalogue_upsert(products: DataFrame, listings: DataFrame) -> DataFrame:
    """Merge relevant cards (priced or not) into the catalogue by exact link."""
    return merge_cards(products, latest_cards(relevant_rows(listings))).select(*UPSERT_COLUMNS)


def publish_merged(store, current: DataFrame, candidates: DataFrame, version: int,
                   baseline: DataFrame | None = None) -> DataFrame:
    """Merge, write, check and publish one catalogue snapshot.

    The merge is written once with link-derived ids for new links; the id
    check then reads the written rows (no second run of the merge), and only
    in the rare case of a collision is a repaired copy written. A version
    already published is returned as it is.
    """
    published = store.current_version()
    if published is not None and version <= published:
        return store.read(version)
    written = store.write(merge_cards(current, candidates, checked=False), version)
    repaired = repair_id_collisions(written, current)
    attempt = 0
    if repaired is not None:
        attempt = 1
        written = store.write(repaired, version, attempt=attempt)
    store.check(written, baseline)
    store.mark_published(version, attempt)
    return written


def run_catalogue_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the stored cards and publish the result as a new snapshot."""
    from ..session import run_folder
    from ..sources.storage import CatalogueStore
    t = Tables(spark, tables_dir)
    store = CatalogueStore(spark, run_folder(spark, "catalogue"))
    candidates = latest_cards(relevant_rows(t.listings))
    published = publish_merged(store, t.products, candidates, version=1, baseline=t.products)
    return published.select(*UPSERT_COLUMNS)


def catalogue_changes(products: DataFrame, upserted: DataFrame) -> DataFrame:
    """Links an upsert adds or renames, for review before publishing."""
    before = products.select("link", F.col("product_name").alias("old_name"))
    after = upserted.select("link", F.col("product_name").alias("new_name"),
                            F.col("last_seen_at").alias("seen_at"))
    j = after.join(before, "link", "left")
    change = F.when(F.col("old_name").isNull(), "new").when(
        F.col("old_name") != F.col("new_name"), "renamed")
    return (j.withColumn("change", change).where(F.col("change").isNotNull())
            .select("link", "change", "old_name", "new_name", "seen_at"))


CATALOGUE_CHANGES_SQL = f"""
WITH r AS ({RELEVANT_LISTINGS_SQL}),
c AS (SELECT DISTINCT ON (link) link, product_name, observed_at, seq FROM r
      ORDER BY link, observed_at DESC, seq DESC),
m AS (SELECT coalesce(p.link, c.link) AS link, p.product_name AS old_name, c.link IS NOT NULL
               AND (p.last_seen_at IS NULL OR c.observed_at > p.last_seen_at
                    OR (c.observed_at = p.last_seen_at AND coalesce(c.seq > p.last_seq, true)))
               AS take,
             c.product_name AS card_name, c.observed_at AS card_seen, p.last_seen_at
      FROM products p FULL JOIN c ON p.link = c.link),
u AS (SELECT link, old_name, CASE WHEN take THEN card_name ELSE old_name END AS new_name,
             CASE WHEN take THEN card_seen ELSE last_seen_at END AS seen_at FROM m)
SELECT link, CASE WHEN old_name IS NULL THEN 'new' ELSE 'renamed' END AS change,
       old_name, new_name, seen_at
FROM u WHERE old_name IS NULL OR old_name <> new_name
"""


def run_catalogue_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return catalogue_changes(t.products, catalogue_upsert(t.products, t.listings))


def catalogue_integrity_check(catalogue: DataFrame) -> DataFrame:
    """Four checks, always present, each with its number of offending rows."""
    ids = catalogue.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    links = catalogue.groupBy("link").agg(F.count(F.lit(1)).alias("n"))
    dup_id = ids.where(F.col("n") > 1).agg(F.sum("n")).scalar()
    dup_link = links.where(F.col("n") > 1).agg(F.sum("n")).scalar()
    blank = catalogue.where(F.col("product_name").isNull()
                            | F.col("product_name").rlike(rf"\A{WS}*\z")).agg(F.count(F.lit(1))).scalar()
    partial = catalogue.where(F.col("last_seen_at").isNull() != F.col("last_seq").isNull()) \
        .agg(F.count(F.lit(1))).scalar()
    checks = F.array(*[F.struct(F.lit(name).alias("check_name"),
                                F.coalesce(v, F.lit(0)).cast("bigint").alias("violations"))
                       for name, v in (("duplicate_id", dup_id), ("duplicate_link", dup_link),
                                       ("blank_name", blank), ("partial_mark", partial))])
    return catalogue.sparkSession.range(1).select(F.explode(checks).alias("c")).select("c.*")


def violating_rows(catalogue: DataFrame) -> DataFrame:
    """The catalogue's rows that break a check, once per check, with its name."""
    rows = catalogue.select(*PRODUCTS.fieldNames())

    def repeated(column: str) -> DataFrame:
        twice = (rows.groupBy(F.col(column).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
                 .where(F.col("_n") > 1))
        return rows.join(twice, F.col(column).eqNullSafe(F.col("_key")), "left_semi")
    blank = F.col("product_name").isNull() | F.col("product_name").rlike(rf"\A{WS}*\z")
    partial = F.col("last_seen_at").isNull() != F.col("last_seq").isNull()
    checks = {"duplicate_id": repeated("product_id"), "duplicate_link": repeated("link"),
              "blank_name": rows.where(blank), "partial_mark": rows.where(partial)}
    return reduce(DataFrame.union, [df.withColumn("check_name", F.lit(name)) for name, df in checks.items()])


CATALOGUE_INTEGRITY_CHECK_SQL = r"""
SELECT 'duplicate_id' AS check_name,
       coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM products GROUP BY product_id) WHERE n > 1), 0)::BIGINT AS violations
UNION ALL SELECT 'duplicate_link',
       coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM products GROUP BY link) WHERE n > 1), 0)::BIGINT
UNION ALL SELECT 'blank_name',
       (SELECT count(*) FROM products WHERE product_name IS NULL
          OR regexp_full_match(product_name, '[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]*'))::BIGINT
UNION ALL SELECT 'partial_mark',
       (SELECT count(*) FROM products WHERE (last_seen_at IS NULL) <> (last_seq IS NULL))::BIGINT
"""


def run_catalogue_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalogue_integrity_check(Tables(spark, tables_dir).products)
