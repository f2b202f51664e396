"""Hard negatives for contrastive training: near vectors that carry another label.

An anchor's positives are the vectors of its own label that score highest with
it. Its negatives are vectors of other labels that score almost, but not quite,
as high as a positive; those above the band are likely to be mislabelled.

Vectors are rounded to whole numbers and all scores are exact inner products.
They are computed on packed candidates: each component of several candidates is
shifted to be positive and put into a field of its own within one wide integer,
so a single multiplication by the anchor's component serves all of them, and the
fields of the sum hold the scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewatch.llm.common import stored
from pricewatch.llm.vectors import is_usable, matrix
from pricewatch.operators.topk import top_k_per_group
from pricewatch.session import ship_package

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
# Per cent of the positive's score that a negative's score must lie between.
BAND = (30, 90)

ANCHORS_AT_ONCE = 16384
CANDIDATES_PER_TASK = 4096
MOST_SPLITS = 64

EXACT_BITS = 53         # whole numbers that a double holds exactly
WIDE_FIELDS = 16        # fields of an integer without a size limit
_CELLS_AT_ONCE = 1 << 22
_NO_LIMIT = 1 << 62


def whole_numbers(vectors: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """Each component times ``scale``, rounded down; Python integers where 64 bits don't suffice."""
    scaled = np.floor(scale * vectors)
    if not scaled.size or np.abs(scaled).max() < 2.0 ** 62:
        return scaled.astype(np.int64)
    return np.array([[int(x) for x in row] for row in scaled], dtype=object)


def packed_scores(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors, anchors by candidates.

    As many fields share an integer as 53 bits hold: then doubles carry the
    integers exactly and the multiplication is an ordinary matrix product.
    Components too large for one such field are packed into Python integers.
    """
    m, (n, dims) = len(anchors), candidates.shape
    if not m or not n or not dims:
        return np.zeros((m, n), dtype=np.int64)
    up_a, up_c = (max(0, -int(x.min())) for x in (anchors, candidates))
    most = dims * (int(anchors.max()) + up_a) * (int(candidates.max()) + up_c)
    width = max(1, most.bit_length())
    fields, kind = (EXACT_BITS // width, np.float64) if width <= EXACT_BITS else (WIDE_FIELDS, object)
    whole = np.int64 if kind is np.float64 else object
    shifted = np.zeros((-(-n // fields) * fields, dims), dtype=whole)
    shifted[:n] = candidates.astype(whole) + up_c
    weights = np.array([1 << (width * k) for k in range(fields)], dtype=whole)
    packed = (shifted.reshape(-1, fields, dims) * weights[None, :, None]).sum(axis=1)
    sums = ((anchors.astype(whole) + up_a).astype(kind) @ packed.astype(kind).T).astype(whole)
    mask = (1 << width) - 1
    raw = np.stack([(sums >> (width * k)) & mask for k in range(fields)], axis=2).reshape(m, -1)[:, :n]
    extra = (up_c * anchors.astype(whole).sum(axis=1)[:, None] + up_a * candidates.astype(whole).sum(axis=1)[None, :]
             + dims * up_a * up_c)
    return (raw - extra).astype(np.int64)


class _Shortlists:
    """The best candidates so far of every (anchor, positive) of one task."""

    def __init__(self, anchors: pa.Table, dims: int, scale: int, k: int, same_label: bool):
        self.k, self.same_label, self.scale, self.dims = k, same_label, scale, dims
        self.vectors = whole_numbers(matrix(anchors["embedding"].combine_chunks(), dims), scale)
        ids, labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
        wanted = anchors["wanted"].combine_chunks()
        self.anchor = np.repeat(np.arange(len(ids)), wanted.value_lengths().to_numpy())
        self.anchor_id, self.label = ids[self.anchor], labels[self.anchor]
        self.positive_id, self.low, self.high = (wanted.flatten().field(name).to_numpy(zero_copy_only=False)
                                                 for name in ("positive_id", "low", "high"))
        self.least = self.low.copy()
        self.group, self.id, self.score = (np.zeros(0, dtype=np.int64) for _ in range(3))

    def offer(self, batch: pa.RecordBatch) -> None:
        ids, labels = batch["vec_id"].to_numpy(), batch["label"].to_numpy()
        vectors = whole_numbers(matrix(batch["embedding"], self.dims), self.scale)
        step = max(1, _CELLS_AT_ONCE // max(1, len(self.anchor)))
        for at in range(0, len(ids), step):
            some = slice(at, at + step)
            scores = packed_scores(self.vectors, vectors[some])[self.anchor]
            fits = ((self.label[:, None] == labels[None, some]) == self.same_label)
            fits &= (scores >= self.least[:, None]) & (scores <= self.high[:, None])
            fits &= self.anchor_id[:, None] != ids[None, some]
            group, place = np.nonzero(fits)
            if len(group):
                self._keep_best(group, ids[some][place], scores[group, place])

    def _keep_best(self, group: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        group, ids, scores = (np.concatenate(x) for x in ((self.group, group), (self.id, ids), (self.score, scores)))
        order = np.lexsort((ids, -scores, group))
        group, ids, scores = group[order], ids[order], scores[order]
        rank = np.arange(len(group)) - np.searchsorted(group, group)
        best = rank < self.k
        self.group, self.id, self.score = group[best], ids[best], scores[best]
        full = rank == self.k - 1
        self.least[group[full]] = scores[full]

    def rows(self) -> pa.RecordBatch:
        columns = [self.anchor_id[self.group], self.positive_id[self.group], self.id, self.score]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                          names=["anchor_id", "positive_id", "vec_id", "score"])


def _search(batches: Iterator[pa.RecordBatch], **options) -> Iterator[pa.RecordBatch]:
    """Shortlists of every task; its anchors come before its candidates."""
    task, anchors, lists = None, [], None
    for batch in batches:
        tasks, is_candidate = batch["task"].to_numpy(), batch["candidate"].to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((tasks[1:] != tasks[:-1]) | (is_candidate[1:] != is_candidate[:-1])) + 1
        for start, stop in zip([0, *cuts], [*cuts, len(tasks)]):
            part = batch.slice(start, stop - start)
            if tasks[start] != task:
                if lists:
                    yield lists.rows()
                task, anchors, lists = tasks[start], [], None
            if not is_candidate[start]:
                anchors.append(part)
            elif anchors or lists:
                if lists is None:
                    lists, anchors = _Shortlists(pa.Table.from_batches(anchors), **options), []
                lists.offer(part)
    if lists:
        yield lists.rows()


def _best(anchors: DataFrame, rows: DataFrame, n_rows: int, n_anchors: int, **options) -> DataFrame:
    """Each anchor's best candidates among all rows, from the shortlists of a grid of tasks.

    Anchors are cut into blocks that fit in memory and candidates into splits;
    every block meets every split in one task, which reads the candidates as a
    stream.
    """
    blocks = max(1, math.ceil(n_anchors / ANCHORS_AT_ONCE))
    splits = min(MOST_SPLITS, max(1, math.ceil(n_rows / CANDIDATES_PER_TASK)))
    block, split = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)), F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(splits))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    columns = ["vec_id", "label", "embedding"]
    asked = (anchors.withColumn("split", every(splits))
             .select((block * splits + F.col("split")).alias("task"), F.lit(False).alias("candidate"),
                     *columns, "wanted"))
    offered = (rows.withColumn("block", every(blocks))
               .select((F.col("block") * splits + split).alias("task"), F.lit(True).alias("candidate"),
                       *columns, F.lit(None).cast(asked.schema["wanted"].dataType).alias("wanted")))
    return (asked.union(offered).repartition(blocks * splits, "task").sortWithinPartitions("task", "candidate")
            .mapInArrow(lambda batches: _search(batches, **options),
                        "anchor_id bigint, positive_id bigint, vec_id bigint, score bigint"))


def mine(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
         band: tuple[int, int] = BAND, scale: int = SCALE) -> DataFrame:
    """Hard negatives of every anchor for each of its best positives.

    ``vectors`` has vec_id, embedding and label; other columns are ignored, and
    rows with equal vec_id count once. Rows without an id, a label or a vector,
    and vectors with a null or non-finite component, take no part. Short
    vectors count as filled up with zeros. ``is_anchor`` is a condition on
    vec_id. Scores are exact; higher ones come first, then smaller ids.

    A positive is one of the first ``positives`` other rows of the anchor's
    label. Its negatives are the first ``negatives`` rows of other labels whose
    score is between the two percentages of ``band`` of the positive's score.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score; a positive without negatives gives no row.
    """
    ship_package(vectors.sparkSession)
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_usable(F.col("embedding"))
    rows = stored(vectors.where(usable).select("vec_id", "label", "embedding").dropDuplicates(["vec_id"]),
                  "labelled-vectors")
    size = rows.agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(is_anchor, 1)).alias("anchors"),
                    F.max(F.size("embedding")).alias("dims")).first()
    options = {"n_rows": size["rows"], "n_anchors": size["anchors"], "dims": size["dims"] or 0, "scale": scale}
    anchors = rows.where(is_anchor)
    everything = F.array(F.struct(F.col("vec_id").alias("positive_id"), F.lit(-_NO_LIMIT).alias("low"),
                                  F.lit(_NO_LIMIT).alias("high")))
    best = _best(anchors.withColumn("wanted", everything), rows, k=positives, same_label=True, **options)
    found = stored(top_k_per_group(best.select("anchor_id", F.col("vec_id").alias("positive_id"), "score"),
                                   ["anchor_id"], [F.desc("score"), F.col("positive_id")], positives), "positives")
    share = lambda percent: F.col("score").cast("decimal(38,0)") * percent / 100
    bounds = F.struct("positive_id", F.ceil(share(band[0])).cast("bigint").alias("low"),
                      F.floor(share(band[1])).cast("bigint").alias("high"))
    wanted = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(bounds).alias("wanted"))
    near = _best(anchors.join(wanted, "vec_id"), rows, k=negatives, same_label=False, **options)
    ranked = top_k_per_group(near.select("anchor_id", "positive_id", F.col("vec_id").alias("negative_id"),
                                         F.col("score").alias("negative_score")),
                             ["anchor_id", "positive_id"], [F.desc("negative_score"), F.col("negative_id")], negatives)
    scores = found.select("anchor_id", "positive_id", F.col("score").alias("positive_score"))
    return (ranked.join(scores, ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id",
                    "positive_score", "negative_score"))
