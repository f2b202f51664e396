"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

A fingerprint has 64 bits; bit i is set when more than half of the text's
shingle hashes have it set. Two documents are linked when their fingerprints
differ in at most ``max_bits`` bits.

The fingerprints form a binary trie. The join walks pairs of nodes at the same
depth, adds up the bits in which their paths differ, and leaves a pair as soon
as that exceeds ``max_bits``. Spark walks the upper levels on a table of nodes
until both nodes of a pair are small; each such pair of subtrees is then one
row of work, walked to the leaves on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.llm.common import read_table, stored
from pricewatch.llm.components import connected_components
from pricewatch.session import ship_package

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
BITS = 64
LEVEL_BITS = 4
SUBTREE_SIZE = 4096
SHINGLES_AT_ONCE = 16384
_DIRECT_PAIRS = 16


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text as a signed 64-bit number; 0 without words."""
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, n, SHINGLES_AT_ONCE):
        stop = min(n, start + SHINGLES_AT_ONCE)
        hashes = b"".join([xxhash.xxh64_digest(b" ".join(words[i:i + shingle_words]), HASH_SEED)
                           for i in range(start, stop)])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a bigint."""
    def of_batch(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")
    return F.pandas_udf(of_batch, "bigint")(text)


def _stars(n: int, roots: np.ndarray, u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Lowest reachable position of each of n points after adding links u-v."""
    while True:
        low = np.minimum(roots[u], roots[v])
        new = roots.copy()
        np.minimum.at(new, roots[u], low)
        np.minimum.at(new, roots[v], low)
        new = np.minimum(new, new[new])
        if np.array_equal(new, roots):
            return roots
        roots = new


def _close_pairs(a: np.ndarray, b: np.ndarray, depth: int, same: bool,
                 max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of close values in the sorted arrays, found by walking both tries.

    A frontier holds value ranges below node pairs. Ranges that pair up few
    values are compared directly; the others are split at the next bit. Wide
    frontiers are walked in parts, so memory stays bounded.
    """
    one = np.array([0])
    work = [(depth, one, one + len(a), one, one + len(b))]
    while work:
        depth, a0, a1, b0, b1 = work.pop()
        if len(a0) > 1_000_000:
            half = len(a0) // 2
            work += [(depth, a0[:half], a1[:half], b0[:half], b1[:half]),
                     (depth, a0[half:], a1[half:], b0[half:], b1[half:])]
            continue
        size = (a1 - a0) * (b1 - b0)
        direct = (size <= _DIRECT_PAIRS) if depth < BITS else np.ones(len(size), bool)
        if direct.any():
            n, wide = size[direct], (b1 - b0)[direct]
            pair = np.repeat(np.arange(len(n)), n)
            within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            u = a0[direct][pair] + within // wide[pair]
            v = b0[direct][pair] + within % wide[pair]
            near = np.bitwise_count(a[u] ^ b[v]) <= max_bits
            if same:
                near &= u < v
            if near.any():
                yield u[near], v[near]
        if direct.all():
            continue
        a0, a1, b0, b1 = (x[~direct] for x in (a0, a1, b0, b1))
        shift = np.uint64(BITS - 1 - depth)
        middle_a = np.searchsorted(a, (a[a0] >> shift | np.uint64(1)) << shift)
        middle_b = np.searchsorted(b, (b[b0] >> shift | np.uint64(1)) << shift)
        middle_a, middle_b = np.clip(middle_a, a0, a1), np.clip(middle_b, b0, b1)
        halves_a, halves_b = ((a0, middle_a), (middle_a, a1)), ((b0, middle_b), (middle_b, b1))
        parts = [(*halves_a[i], *halves_b[j]) for i in (0, 1) for j in (0, 1)]
        a0, a1, b0, b1 = (np.concatenate([p[k] for p in parts]) for k in range(4))
        keep = (a1 > a0) & (b1 > b0)
        if same:
            keep &= b1 > a0
        a0, a1, b0, b1 = (x[keep] for x in (a0, a1, b0, b1))
        far = depth + 1
        below = np.uint64(BITS - far)
        paths = (a[a0] ^ b[b0]) if far == BITS else (a[a0] ^ b[b0]) >> below
        keep = np.bitwise_count(paths) <= max_bits
        work.append((far, a0[keep], a1[keep], b0[keep], b1[keep]))


def _subtree_links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links between the fingerprints of each pair of subtrees, as stars.

    A dense group gives one link per fingerprint instead of all its pairs;
    what can be reached from where stays the same.
    """
    for batch in batches:
        for row in range(batch.num_rows):
            depth, same = batch["depth"][row].as_py(), batch["a"][row].as_py() == batch["b"][row].as_py()
            a = np.sort(batch["a_values"][row].values.to_numpy(zero_copy_only=False).view(np.uint64))
            b = a if same else np.sort(batch["b_values"][row].values.to_numpy(zero_copy_only=False).view(np.uint64))
            values = a if same else np.concatenate([a, b])
            roots = np.arange(len(values))
            for u, v in _close_pairs(a, b, depth, same, max_bits):
                roots = _stars(len(values), roots, u, v if same else v + len(a))
            linked = np.flatnonzero(roots != np.arange(len(values)))
            if len(linked):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values[linked].view(np.int64)), pa.array(values[roots[linked]].view(np.int64))],
                    names=["u", "v"])


def _node(depth: int | Column) -> Column:
    """The first ``depth`` bits of a fingerprint."""
    return F.shiftrightunsigned("fp", BITS - depth) if depth < BITS else F.col("fp")


def near_links(fingerprints: DataFrame, max_bits: int = MAX_BITS,
               subtree_size: int = SUBTREE_SIZE) -> DataFrame:
    """Links (u, v) that connect all distinct fingerprints (column fp) within ``max_bits`` bits.

    Node pairs go down ``LEVEL_BITS`` levels at a time until both nodes hold at
    most ``subtree_size`` fingerprints, however unevenly they are spread.
    """
    spark = fingerprints.sparkSession
    ship_package(spark)
    pairs = spark.range(1).select(F.lit(0).cast("bigint").alias("a"), F.lit(0).cast("bigint").alias("b"))
    found = None
    for depth in range(LEVEL_BITS, BITS + 1, LEVEL_BITS):
        nodes = stored(fingerprints.groupBy(_node(depth).alias("node")).agg(F.count(F.lit(1)).alias("n")),
                       "trie-nodes")
        up = F.shiftrightunsigned("node", LEVEL_BITS)
        left = nodes.select(up.alias("a"), F.col("node").alias("a_node"), F.col("n").alias("a_n"))
        right = nodes.select(up.alias("b"), F.col("node").alias("b_node"), F.col("n").alias("b_n"))
        down = (pairs.join(left, "a").join(right, "b")
                .where((F.col("a_node") <= F.col("b_node")) | (F.col("a") != F.col("b")))
                .where(F.bit_count(F.col("a_node").bitwiseXOR(F.col("b_node"))) <= max_bits))
        down = stored(down.select(
            F.col("a_node").alias("a"), F.col("b_node").alias("b"),
            (F.greatest("a_n", "b_n") <= subtree_size).alias("small")), "trie-pairs")
        ready = down.where("small").select("a", "b")
        used = ready.select(F.col("a").alias("node")).union(ready.select("b")).distinct()
        trees = (fingerprints.select(_node(depth).alias("node"), "fp").join(used, "node", "left_semi")
                 .groupBy("node").agg(F.collect_list("fp").alias("values")))
        work = (ready.join(trees.select(F.col("node").alias("a"), F.col("values").alias("a_values")), "a")
                .join(trees.select(F.col("node").alias("b"), F.col("values").alias("b_values")), "b")
                .select(F.lit(depth).alias("depth"), "a", "b", "a_values", "b_values")
                .repartition("a", "b"))
        links = work.mapInArrow(lambda batches: _subtree_links(batches, max_bits), "u bigint, v bigint")
        found = links if found is None else found.union(links)
        pairs = down.where(~F.col("small")).select("a", "b")
        if pairs.isEmpty():
            break
    return found


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    subtree_size: int = SUBTREE_SIZE) -> DataFrame:
    """One row per document: doc_id, fp (bigint) and component_id.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document's own included. Takes ``doc_id`` and ``text``; other columns are
    ignored. Texts without words share fingerprint 0 and link like any other.
    Copies meet in one row per distinct fingerprint before anything is
    compared. Ids may be null: a group takes its smallest id that isn't.
    """
    ship_package(docs.sparkSession)
    marked = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp")),
                    "fingerprints")
    distinct = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(near_links(distinct.select("fp"), max_bits, subtree_size))
    rooted = (distinct.join(roots, distinct["fp"] == roots["node"], "left")
              .select("fp", "first_id", F.coalesce("root", "fp").alias("root")))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = rooted.join(groups, "root").select("fp", "component_id")
    return marked.join(components, "fp").select("doc_id", "fp", "component_id")


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the document with the smallest id of each group, with all its columns.

    Rows that are equal in every column count as one. A row without an id
    cannot stand for a group and stays. The removed ids are written down
    first: a join that ends in a table can split the rows of a large group of
    copies over many tasks.
    """
    removed = stored(near_duplicates(docs, **options).where(F.col("doc_id") != F.col("component_id"))
                     .select("doc_id"), "removed-duplicates")
    return docs.join(removed, "doc_id", "left_anti").select(*docs.columns).distinct()


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of every document: 3-word shingles, up to 3 differing bits."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
