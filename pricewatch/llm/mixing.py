"""Mixing sources to target weights with exact word budgets.

Each source gets a budget from its weight. Its documents are put in random
order by a hash of their id; running word totals tell which documents fall
under the budget. A source asked for more than it holds is passed over whole
as often as needed first. Running totals are distributed: the hash order is
cut into ranges, summed per range, and each range continues where the ones
before it ended.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewatch.llm.common import WORD, plain_text, read_table, stored

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
RANGE_BITS = 12


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Word target per source: source, source_size, target.

    ``sizes`` has ``source`` and ``size``. Sources by code point, the null
    source last, take the weights in turn and share the sum of all sizes. No
    target exceeds ``most_repeats`` times its source's size; what is cut off
    there goes to the others by weight. The caps are met in order of
    cap per weight, so one pass over the sorted sources (one row each) finds
    the sources that reach theirs.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    everything = Window.partitionBy()
    by_cap = Window.orderBy(F.col("_cap") / F.col("_weight"), F.asc_nulls_last("source"))
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    filled = (totals.withColumn("_weight", weight)
              .withColumn("_cap", F.col("source_size") * F.lit(float(most_repeats)))
              .withColumn("_total", F.sum("source_size").over(everything))
              .withColumn("_left", F.sum("_weight").over(everything)
                          - F.coalesce(F.sum("_weight").over(before), F.lit(0.0)))
              .withColumn("_full", F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
                          + F.col("_cap") / F.col("_weight") * F.col("_left") <= F.col("_total")))
    open_weight = F.sum(F.when(~F.col("_full"), F.col("_weight"))).over(everything)
    taken = F.coalesce(F.sum(F.when(F.col("_full"), F.col("_cap"))).over(everything), F.lit(0.0))
    return filled.select(
        "source", "source_size",
        F.when(F.col("_full"), F.col("_cap"))
        .otherwise((F.col("_total") - taken) * F.col("_weight") / open_weight).alias("target"))


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most_repeats: int = MOST_REPEATS,
        range_bits: int = RANGE_BITS, seed: int = 17) -> DataFrame:
    """What the mix takes of each document.

    Takes ``doc_id``, ``source`` and ``text``; other columns are ignored.
    ``taken`` counts words, repeats included: the document at the budget's end
    gives only the words still missing, so a source's sum is its target
    rounded to a whole word. ``copies`` is the same decision in whole
    documents, rounded at that last one. A document without words gives
    none; its copies follow its place in the order. Repeated rows take part
    once per row. The order depends on ``doc_id`` and ``seed`` alone.
    """
    sizes = stored(docs.select("doc_id", "source",
                               F.regexp_count(plain_text(), F.lit(WORD)).cast("bigint").alias("size")),
                   "mix-sizes")
    targets = source_targets(sizes, weights, most_repeats)
    keyed = (sizes.withColumn("_key", F.xxhash64(F.lit(seed), "doc_id"))
             .withColumn("_range", F.shiftrightunsigned("_key", 64 - range_bits)))
    earlier = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (keyed.groupBy("source", "_range").agg(F.sum("size").alias("_sum"))
               .select(F.col("source").alias("_source"), F.col("_range").alias("_r"),
                       F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset")))
    within = (Window.partitionBy("source", "_range").orderBy("_key", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = keyed.withColumn("_within", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = placed.join(offsets, F.col("source").eqNullSafe(F.col("_source"))
                         & (F.col("_range") == F.col("_r")))
    goals = targets.select(F.col("source").alias("_goal_source"), "source_size", "target")
    budget = F.round("target").cast("bigint")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - F.col("_passes") * F.col("source_size") - F.col("_offset") - F.col("_within")
    return (placed.join(goals, F.col("source").eqNullSafe(F.col("_goal_source")))
            .withColumn("_passes", whole.cast("bigint"))
            .withColumn("_rest", rest)
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("_passes") * F.col("size")
                     + F.greatest(F.lit(0), F.least("size", "_rest"))).cast("bigint").alias("taken"),
                    (F.col("_passes") + (F.col("_rest") > F.col("size") / 2).cast("int"))
                    .cast("int").alias("copies")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with their own columns.

    Documents stay whole. A row without an id cannot be looked up in the mix
    and stays once; rows that repeat an id share its number of copies.
    """
    copies = (mix(docs, **options).groupBy(F.col("doc_id").alias("_id"))
              .agg(F.max("copies").alias("_copies")))
    rows = docs.select(F.col("doc_id").alias("_own"), F.struct("*").alias("_row"))
    return (rows.join(copies, F.col("_own") == F.col("_id"), "left")
            .withColumn("_copies", F.coalesce("_copies", F.lit(1)))
            .where(F.col("_copies") > 0)
            .select("_row", F.explode(F.array_repeat(F.lit(True), F.col("_copies"))))
            .select("_row.*"))


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents: sources weigh 5, 2, 1 in turn and share all words."""
    return mix(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")
