"""Placement of documents on storage shards by a hierarchical weighted hash tree.

Shards hang in racks and racks in regions. A document descends the tree: at
each level every child draws a number from the hash of the document id and the
child's name, scaled by the child's weight, and the smallest draw wins. A
child's draw depends on nothing but its own name and weight, so a change of
weight moves documents only into or out of the subtree that changed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewatch.llm.common import plain_text, read_table

RACKS_PER_REGION = 3
SHARDS_PER_RACK = 4
BASE_SHARDS = 24
SLOT_RANGES = 4096


@dataclass(frozen=True)
class Node:
    """A region, rack or shard. A shard has a number and no children."""
    name: str
    weight: float
    shard: int | None = None
    children: Sequence["Node"] = field(default_factory=tuple)


def inner_node(name: str, children: Sequence[Node]) -> Node:
    return Node(name, sum(c.weight for c in children), None, tuple(children))


def shard_tree(n_shards: int) -> Node:
    """A tree of ``n_shards`` equal shards.

    The first 24 fill regions of three racks with four shards each. Every
    further shard forms a region of its own until the tree is laid out anew,
    so it takes its share from all others and nothing moves between them.
    """
    shards = [Node(f"shard-{i}", 1.0, i) for i in range(n_shards)]
    built, late = shards[:BASE_SHARDS], shards[BASE_SHARDS:]
    racks = [inner_node(f"rack-{i // SHARDS_PER_RACK}", built[i:i + SHARDS_PER_RACK])
             for i in range(0, len(built), SHARDS_PER_RACK)]
    regions = [inner_node(f"region-{i // RACKS_PER_REGION}", racks[i:i + RACKS_PER_REGION])
               for i in range(0, len(racks), RACKS_PER_REGION)]
    regions += [inner_node(f"region-of-{s.name}", [inner_node(f"rack-of-{s.name}", [s])])
                for s in late]
    return inner_node("root", regions)


def _draw(key: Column, node: Node) -> Column:
    """An exponential draw with the node's weight as its rate."""
    unit = (F.shiftrightunsigned(F.xxhash64(F.lit(node.name), key), 11) + F.lit(0.5)) / F.lit(2.0 ** 53)
    return -F.log(unit) / F.lit(float(node.weight))


def _chosen(key: Column, children: Sequence[Node]) -> Column:
    """Position of the child with the smallest draw; the earlier one on a tie."""
    if len(children) == 1:
        return F.lit(0)
    draws = F.array(*[F.struct(_draw(key, c).alias("draw"), F.lit(i).alias("i"))
                      for i, c in enumerate(children)])
    return F.array_min(draws)["i"]


def shard_of(key: Column, tree: Node) -> Column:
    """Shard number of a key; children without weight receive nothing."""
    def descend(node: Node) -> Column:
        if node.shard is not None:
            return F.lit(node.shard)
        children = [c for c in node.children if c.weight > 0]
        if len(children) == 1:
            return descend(children[0])
        pick = _chosen(key, children)
        cases = F.element_at(F.transform(F.array(pick), lambda i: reduce(
            lambda out, c: out.when(i == c[0], descend(c[1])),
            list(enumerate(children))[1:],
            F.when(i == 0, descend(children[0])))), 1)
        return cases
    return descend(tree).cast("int")


def place(docs: DataFrame, tree: Node, grown: Node | None = None,
          slot_ranges: int = SLOT_RANGES) -> DataFrame:
    """One row per document with its shard and its slot there.

    Takes ``doc_id`` and ``text`` and ignores other columns. Slots of a shard
    count from 0 without gaps: documents are cut into ``slot_ranges`` hash
    ranges, numbered within each range in parallel, and shifted by the number
    of documents in the shard's earlier ranges. A null text has no bytes. Rows
    without an id all go to one shard, since the id alone decides; repeated
    rows go to the same shard and take a slot each.
    """
    rows = docs.select(
        "doc_id",
        (F.octet_length(plain_text()) + 8).cast("bigint").alias("size"),
        F.crc32(plain_text().cast("binary")).alias("text_crc32"),
        shard_of(F.col("doc_id"), tree).alias("shard"),
        (shard_of(F.col("doc_id"), grown) if grown else F.lit(None).cast("int")).alias("grown_shard"),
        F.pmod(F.xxhash64("doc_id"), F.lit(slot_ranges)).cast("int").alias("_range"))
    earlier = Window.partitionBy("shard").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("shard", "_range").agg(F.count(F.lit(1)).alias("_n"))
               .select("shard", "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")))
    within = Window.partitionBy("shard", "_range").orderBy("doc_id", "text_crc32")
    return (rows.withColumn("_row", F.row_number().over(within))
            .join(offsets, ["shard", "_range"])
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("_offset") + F.col("_row") - 1).alias("slot"), "grown_shard"))


def run_shard_placement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents on 24 shards, and where each would be with a 25th.

    The document id and the number of shards decide (law ``key``).
    """
    placed = place(read_table(spark, tables_dir, "documents"),
                   shard_tree(BASE_SHARDS), shard_tree(BASE_SHARDS + 1))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"),
                         "shard", "slot", "grown_shard")
