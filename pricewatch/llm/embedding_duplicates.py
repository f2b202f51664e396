"""Near-duplicate embeddings by spherical k-means cells and blocked cosine products.

Vectors go to the cell of their nearest centre. Within a cell, vectors that lie
so close around a common point that all of them must be linked to one another
become one ball; every other vector is a ball of its own. Only balls are compared
with each other, so a large group of near copies costs as much as a few vectors.
Where the distance of two balls does not settle whether all or none of their
vectors are linked, the vectors are compared one by one.

A link can cross the border of two cells. A vector near a border therefore also
visits the cell beyond it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.llm.common import read_table, stored
from pricewatch.llm.components import connected_components
from pricewatch.llm.simhash import _stars
from pricewatch.llm.vectors import is_usable, matrix
from pricewatch.session import ship_package

MIN_COSINE = 0.9

# Centres come from a sample of the vectors; their number grows with the table up to a bound.
CELL_VECTORS = 4096
MOST_CELLS = 4096
SAMPLE_PER_CELL = 16
LEAST_SAMPLE = 4096
ROUNDS = 10
# How far beyond a border linked vectors are looked for, in standard deviations of the
# distance at which a link in a random direction crosses it.
REACH = 3.0

BLOCK = 4096
LEAST_BALL = 8
_ROWS_AT_ONCE = 256
# Angles closer to a limit than this are settled by comparing the vectors.
_EPS = 1e-6


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1; their largest component goes first, so none overflows."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def spherical_k_means(vectors: np.ndarray, k: int, rounds: int = ROUNDS) -> np.ndarray:
    """At most ``k`` unit centres of unit vectors.

    The first centres are vectors that are no near copies of each other, so a
    large group of copies gets one centre.
    """
    centres = np.zeros((k, vectors.shape[1]))
    n = 0
    for vector in vectors:
        if n < k and (not n or (centres[:n] @ vector).max() < MIN_COSINE):
            centres[n] = vector
            n += 1
    centres = centres[:n]
    for _ in range(rounds):
        home = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, vectors)
        length = np.linalg.norm(sums, axis=1)
        centres[length > 0] = sums[length > 0] / length[length > 0, None]
    return centres


def _homes(batches: Iterator[pa.RecordBatch], centres: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The cell of every vector."""
    for batch in batches:
        if batch.num_rows:
            vectors = _unit(matrix(batch["embedding"], centres.shape[1]))
            home = np.concatenate([(vectors[i:i + 1024] @ centres.T).argmax(axis=1)
                                   for i in range(0, len(vectors), 1024)])
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["embedding"], pa.array(home, pa.int32())],
                                             names=["vec_id", "embedding", "cell"])


def _tight_groups(vectors: np.ndarray, most: float) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Groups of vectors within the angle ``most`` of a common centre: positions, centre, widest angle."""
    near = math.cos(most)
    neighbours = np.concatenate([(vectors[i:i + _ROWS_AT_ONCE] @ vectors.T >= near).sum(axis=1)
                                 for i in range(0, len(vectors), _ROWS_AT_ONCE)])
    free = np.ones(len(vectors), dtype=bool)
    for start in np.argsort(-neighbours, kind="stable")[:(neighbours >= LEAST_BALL).sum()]:
        if not free[start]:
            continue
        group = np.flatnonzero(free & (vectors @ vectors[start] >= near))
        if len(group) < LEAST_BALL:
            continue
        centre = _unit(vectors[group].sum(axis=0)[None])[0]
        angles = np.arccos(np.clip(vectors[group] @ centre, -1, 1))
        group, angles = group[angles <= most - _EPS], angles[angles <= most - _EPS]
        if len(group) >= LEAST_BALL:
            free[group] = False
            yield group, centre, float(angles.max())


def _balls(table: pa.Table, centres: np.ndarray, min_cosine: float) -> pa.Table:
    """The ball of every vector of a block; the ball's first vector also tells its shape and visits."""
    ids, cell = table["vec_id"].to_numpy(), table["cell"][0].as_py()
    vectors = _unit(matrix(table["embedding"].combine_chunks(), centres.shape[1]))
    ball, size, radius, points = ids.copy(), np.ones(len(ids), np.int64), np.zeros(len(ids)), vectors.copy()
    for group, centre, widest in _tight_groups(vectors, math.acos(min_cosine) / 2):
        first = group[ids[group].argmin()]
        ball[group], size[group], radius[first], points[first] = ids[first], len(group), widest, centre
    first = np.flatnonzero(ball == ids)

    # Of two cells only the later one's vectors visit the other, so no pair meets twice.
    away = centres[cell] - centres[:cell]
    length = np.linalg.norm(away, axis=1)
    beyond = REACH * math.sqrt(1 - min_cosine ** 2) / min_cosine / math.sqrt(centres.shape[1])
    visits = (points[first] @ away.T) <= (beyond + radius[first])[:, None] * length
    lists = np.full(len(ids), None, dtype=object)
    shapes = np.full(len(ids), None, dtype=object)
    for i, visited in zip(first, visits):
        lists[i] = np.flatnonzero(visited)
        if size[i] > 1:
            shapes[i] = points[i]
    return pa.table({
        "vec_id": table["vec_id"], "embedding": table["embedding"], "cell": table["cell"], "ball": pa.array(ball),
        "size": pa.array(size), "radius": pa.array(radius), "centre": pa.array(shapes, pa.list_(pa.float64())),
        "visits": pa.array(lists, pa.list_(pa.int32()))})


def _compare(table: pa.Table, dims: int, min_cosine: float) -> pa.Table:
    """Links between the balls of two blocks (or within one), in three kinds of rows.

    ``n`` linked vectors of a ball, without ``other``; a link to ``other`` that
    keeps together what is linked; a pair to look into, without ``n``.
    """
    left, right = table["left"][0].as_py(), table["right"][0].as_py()
    block, balls = table["block"].to_numpy(), table["ball"].to_numpy()
    points, radius, size = (_unit(matrix(table["point"].combine_chunks(), dims)), table["radius"].to_numpy(),
                            table["size"].to_numpy())
    rows, columns = np.flatnonzero(block == left), np.flatnonzero(block == right)
    limit = math.acos(min_cosine)
    roots, n = np.arange(len(balls)), np.zeros(len(balls), dtype=np.int64)
    open_pairs = []
    if len(rows) and len(columns):
        widest = limit + radius[rows].max() + radius[columns].max() + 2 * _EPS
        least = min(min_cosine, math.cos(min(math.pi, widest)))
        for at in range(0, len(rows), _ROWS_AT_ONCE):
            cosine = points[rows[at:at + _ROWS_AT_ONCE]] @ points[columns].T
            i, j = np.nonzero(cosine >= least)
            cosine, a, b = cosine[i, j], rows[at + i], columns[j]
            if left == right:
                cosine, a, b = cosine[a < b], a[a < b], b[a < b]
            both, angle = radius[a] + radius[b], np.arccos(np.clip(cosine, -1, 1))
            single = (size[a] == 1) & (size[b] == 1)
            sure = np.where(single, cosine >= min_cosine, angle + both <= limit - _EPS)
            unsure = ~single & ~sure & (angle - both <= limit + _EPS)
            open_pairs.append(np.stack([balls[a[unsure]], balls[b[unsure]]]))
            a, b = a[sure], b[sure]
            n += np.bincount(a, size[b], len(n)).astype(np.int64) + np.bincount(b, size[a], len(n)).astype(np.int64)
            roots = _stars(len(balls), roots, a, b)
    counted, linked = np.flatnonzero(n), np.flatnonzero(roots != np.arange(len(roots)))
    pairs = np.concatenate(open_pairs, axis=1) if open_pairs else np.zeros((2, 0), np.int64)
    nothing = lambda k: pa.nulls(k, pa.int64())
    return pa.table({
        "ball": pa.chunked_array([balls[counted], balls[linked], pairs[0]], pa.int64()),
        "other": pa.chunked_array([nothing(len(counted)), pa.array(balls[roots[linked]]), pa.array(pairs[1])]),
        "n": pa.chunked_array([pa.array(n[counted]), pa.array(np.zeros(len(linked), np.int64)),
                               nothing(pairs.shape[1])])})


def _compare_members(table: pa.Table, dims: int, min_cosine: float) -> pa.Table:
    """Links of each vector of two balls to the other ball."""
    ids, first = table["vec_id"].to_numpy(), table["ball"].to_numpy() == table["a"].to_numpy()
    vectors = _unit(matrix(table["embedding"].combine_chunks(), dims))
    n = np.zeros(len(ids), dtype=np.int64)
    rows, columns = np.flatnonzero(first), np.flatnonzero(~first)
    for at in range(0, len(rows), _ROWS_AT_ONCE):
        some = rows[at:at + _ROWS_AT_ONCE]
        linked = vectors[some] @ vectors[columns].T >= min_cosine
        n[some] += linked.sum(axis=1)
        n[columns] += linked.sum(axis=0)
    found = np.flatnonzero(n)
    return pa.table({"a": table["a"].take(found), "b": table["b"].take(found),
                     "vec_id": table["vec_id"].take(found), "n": pa.array(n[found])})


def _cells(vectors: DataFrame, n: int, dims: int) -> np.ndarray:
    """Centres fitted on a bounded sample, the vectors with the lowest hashes of their ids."""
    k = min(MOST_CELLS, max(1, math.ceil(n / CELL_VECTORS)))
    sample = (vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(max(LEAST_SAMPLE, SAMPLE_PER_CELL * k))
              .select("embedding").toArrow()["embedding"].combine_chunks())
    return spherical_k_means(_unit(matrix(sample, dims)), k)


def _block_pairs(balls: DataFrame) -> DataFrame:
    """Every ball once for each pair of blocks of a cell in which it is compared.

    Balls at home in a cell meet one another and its visitors; visitors don't
    meet. The table of block numbers has one row per cell.
    """
    places = balls.select(
        "ball", "point", "radius", "size", F.explode(F.concat(
            F.array(F.struct("cell", F.lit(False).alias("visitor"))),
            F.transform("visits", lambda c: F.struct(c.alias("cell"), F.lit(True).alias("visitor"))))).alias("place"))
    places = places.select("ball", "point", "radius", "size", "place.*")
    blocks = lambda visitor: F.ceil(F.count(F.when(F.col("visitor") == visitor, 1)) / BLOCK).cast("int")
    sizes = places.groupBy("cell").agg(blocks(False).alias("homes"), blocks(True).alias("guests"))
    own = F.pmod(F.xxhash64("ball"), F.when(F.col("visitor"), F.col("guests")).otherwise(F.col("homes"))).cast("int")
    numbered = (places.join(F.broadcast(sizes), "cell").where(F.col("homes") > 0)
                .withColumn("block", F.when(F.col("visitor"), F.col("homes") + own).otherwise(own)))
    met = F.when(F.col("visitor"), F.sequence(F.lit(0), F.col("homes") - 1)) \
        .otherwise(F.sequence(F.lit(0), F.col("homes") + F.col("guests") - 1))
    return (numbered.withColumn("met", F.explode(met))
            .select("cell", F.least("block", "met").alias("left"), F.greatest("block", "met").alias("right"),
                    "block", "ball", "point", "radius", "size"))


def near_duplicates(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    Vectors are linked when their cosine is ``min_cosine`` (above 0) or more.
    ``component_id`` is the smallest vec_id reachable over links, the vector's
    own included, and the vector of that id is kept.

    ``vectors`` has vec_id and embedding; other columns are ignored, and rows
    with equal vec_id count once. Vectors that are null, empty or zero or hold
    a null or non-finite component link with nothing, nor do rows without an
    id. Short vectors count as filled up with zeros. No pair below the limit is
    linked; pairs in different cells can be missed where they lie unusually far
    on both sides of the border.
    """
    ship_package(vectors.sparkSession)
    usable = (F.col("vec_id").isNotNull() & is_usable(F.col("embedding"))
              & F.coalesce(F.exists("embedding", lambda x: x != 0), F.lit(False)))
    rows = stored(vectors.select("vec_id", "embedding").dropDuplicates(["vec_id"]).withColumn("usable", usable), "vectors")
    alone = rows.where(~F.col("usable")).select(
        "vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"),
        F.lit(True).alias("kept"))
    rows = rows.where("usable").select("vec_id", "embedding")
    n, dims = rows.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    if not n:
        return alone
    kind = rows.schema["embedding"].dataType.simpleString()
    centres = _cells(rows, n, dims)

    placed = stored(rows.mapInArrow(lambda batches: _homes(batches, centres),
                                    f"vec_id bigint, embedding {kind}, cell int"), "vector-cells")
    sizes = placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    members = stored(
        placed.join(F.broadcast(sizes), "cell")
        .groupBy("cell", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).alias("block"))
        .applyInArrow(lambda table: _balls(table, centres, min_cosine),
                      f"vec_id bigint, embedding {kind}, cell int, ball bigint, size bigint, radius double, "
                      "centre array<double>, visits array<int>"), "vector-balls")

    balls = members.where(F.col("visits").isNotNull()).select(
        "ball", "cell", "visits", "radius", "size",
        F.coalesce("centre", F.col("embedding").cast("array<double>")).alias("point"))
    found = stored(_block_pairs(balls).groupBy("cell", "left", "right").applyInArrow(
        lambda table: _compare(table, dims, min_cosine), "ball bigint, other bigint, n bigint"), "ball-links")

    pairs = found.where(F.col("n").isNull()).select(F.col("ball").alias("a"), F.col("other").alias("b"))
    sides = pairs.withColumn("ball", F.explode(F.array("a", "b")))
    looked_into = stored(sides.join(members.select("ball", "vec_id", "embedding"), "ball").groupBy("a", "b").applyInArrow(
        lambda table: _compare_members(table, dims, min_cosine), "a bigint, b bigint, vec_id bigint, n bigint"),
        "vector-links")

    links = (found.where(F.col("other").isNotNull() & F.col("n").isNotNull()).select(F.col("ball").alias("u"), F.col("other").alias("v"))
             .union(looked_into.select("a", "b").distinct()))
    roots = connected_components(links)
    of_ball = stored(
        found.where(F.col("other").isNull()).select("ball", "n", F.lit(None).cast("bigint").alias("root"))
        .union(roots.select("node", F.lit(0).cast("bigint"), "root"))
        .groupBy("ball").agg(F.sum("n").alias("ball_links"), F.min("root").alias("root")), "ball-groups")
    of_vector = looked_into.groupBy("vec_id").agg(F.sum("n").alias("own_links"))
    linked = (members.select("vec_id", "ball", "size").join(of_ball, "ball", "left").join(of_vector, "vec_id", "left")
              .select("vec_id", (F.col("size") - 1 + _or_zero("ball_links") + _or_zero("own_links")).alias("n_links"),
                      F.coalesce("root", "ball").alias("component_id")))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id")).union(alone)


def _or_zero(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(0).cast("bigint"))


def run_embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all stored embeddings at a cosine of 0.9."""
    return near_duplicates(read_table(spark, tables_dir, "embeddings"))
