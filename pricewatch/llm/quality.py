"""Text quality scores from a factorisation machine.

Features of a text are its hashed words and structure statistics (repetition,
letter case, symbols, line and text length), each statistic as one of a few
steps. The model adds a weight per feature and a low-rank interaction for each
pair of features. The sum over all pairs costs no more than one pass over the
features: per factor it is half of (sum of v*x)^2 - sum of (v*x)^2.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.llm.common import read_table
from pricewatch.session import ship_package

WORD_FEATURES = 1 << 16
STEPS = 16
STATISTICS = ("repeats", "distinct", "upper", "symbols", "no_letters", "digits", "word_length",
              "line_length", "words", "characters")
N_FEATURES = WORD_FEATURES + STEPS * len(STATISTICS)
# Share of a text's feature mass that its words carry together; each statistic carries 1.
WORD_MASS = 1.0
THRESHOLD = 0.7
SAMPLE_ROWS = 20_000
BYTES_AT_ONCE = 8_000_000


def slices(texts: pa.Array, at_once: int = BYTES_AT_ONCE) -> Iterator[pa.Array]:
    """Cut an array of texts into parts of about ``at_once`` bytes; a longer text is a part alone."""
    if not len(texts):
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + at_once, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def _word_marks(words: list[str]) -> np.ndarray:
    """Per word: upper case, holds symbols besides closing punctuation, no letters, digits only."""
    marks = np.zeros((len(words), 4))
    for i, w in enumerate(words):
        core = w.rstrip(".,;:?")
        if not core.isalpha():
            marks[i, 1] = not core.isalnum() and core != ""
            marks[i, 2] = w != "" and not any(map(str.isalpha, w))
            marks[i, 3] = core.isdigit()
        marks[i, 0] = len(core) > 1 and core.isupper()
    return marks


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers and values of all texts, one after another, and where each text starts."""
    n = len(texts)
    texts = pc.fill_null(texts.cast(pa.string()), "")
    lists = pc.split_pattern_regex(texts, r"[ \t\n\v\f\r]+")
    offsets = lists.offsets.to_numpy().astype(np.int64)
    offsets -= offsets[0]
    coded = lists.flatten().dictionary_encode()
    vocabulary, index = coded.dictionary.to_pylist(), coded.indices.to_numpy().astype(np.int64)
    count = np.diff(offsets)
    doc = np.repeat(np.arange(n), count)
    pairs, times = np.unique(doc * max(1, len(vocabulary)) + index, return_counts=True)
    pair_doc, pair_word = pairs // max(1, len(vocabulary)), pairs % max(1, len(vocabulary))
    again = np.zeros(len(index), bool)
    again[1:] = (index[1:] == index[:-1]) & (doc[1:] == doc[:-1])
    marks = _word_marks(vocabulary)
    characters = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(float)
    lines = pc.count_substring(texts, "\n").to_numpy(zero_copy_only=False) + 1.0
    words = np.maximum(count, 1)

    def share(per_word: np.ndarray) -> np.ndarray:
        return np.bincount(doc, weights=per_word, minlength=n) / words

    parts = np.stack([
        share(again), np.bincount(pair_doc, minlength=n) / words, *(share(marks[index, k]) for k in range(4)),
        np.minimum(characters / words / 16, 1), np.minimum(np.log2(1 + count / lines) / 12, 1),
        np.minimum(np.log2(1 + count) / 20, 1), np.minimum(np.log2(1 + characters) / 24, 1)], axis=1)
    steps = np.minimum((parts * STEPS).astype(np.int64), STEPS - 1)
    shape = WORD_FEATURES + steps + STEPS * np.arange(len(STATISTICS))

    hashed = pd.util.hash_array(np.array([w.lower() for w in vocabulary], dtype=object), categorize=False)
    numbers = (hashed % WORD_FEATURES).astype(np.int64)[pair_word]
    values = np.sqrt(times)
    norm = np.sqrt(np.bincount(pair_doc, weights=values ** 2, minlength=n))
    values = WORD_MASS * values / norm[pair_doc]

    order = np.argsort(np.concatenate([np.repeat(np.arange(n), len(STATISTICS)), pair_doc]), kind="stable")
    starts = np.concatenate([[0], np.cumsum(np.bincount(pair_doc, minlength=n) + len(STATISTICS))])
    return (np.concatenate([shape.ravel(), numbers])[order],
            np.concatenate([np.ones(n * len(STATISTICS)), values])[order].astype(np.float32), starts)


@dataclass
class FactorisationMachine:
    """Weights of the model; ``train`` fits them, ``probabilities`` scores texts."""
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    @staticmethod
    def train(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rank: int = 8,
              passes: int = 12, rate: float = 0.05, penalty: float = 1e-5, batch: int = 64,
              seed: int = 7) -> "FactorisationMachine":
        """Logistic loss, minimised by mini-batch steps scaled per weight (Adagrad)."""
        rng = np.random.default_rng(seed)
        positive = np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3)
        model = FactorisationMachine(float(np.log(positive / (1 - positive))),
                                     np.zeros(N_FEATURES, np.float32),
                                     rng.normal(0, 0.01, (N_FEATURES, rank)).astype(np.float32))
        seen_linear = np.full(N_FEATURES, 1e-4, np.float32)
        seen_factors = np.full((N_FEATURES, rank), 1e-4, np.float32)
        for _ in range(passes):
            order = rng.permutation(len(rows))
            for start in range(0, len(order), batch):
                part = order[start:start + batch]
                numbers = np.concatenate([rows[i][0] for i in part])
                values = np.concatenate([rows[i][1] for i in part])
                lengths = np.array([len(rows[i][0]) for i in part])
                starts = np.concatenate([[0], np.cumsum(lengths)])
                raw, sums = model._raw(numbers, values, starts)
                error = ((1 / (1 + np.exp(-raw)) - labels[part]) / len(part)).astype(np.float32)
                per_value = np.repeat(error, lengths) * values
                model.bias -= rate * float(error.sum())
                vx = model.factors[numbers] * values[:, None]
                step = per_value[:, None] * (np.repeat(sums, lengths, axis=0) - vx)
                used, where = np.unique(numbers, return_inverse=True)
                grad = np.stack([np.bincount(where, weights=c, minlength=len(used))
                                 for c in (per_value, *step.T)], axis=1).astype(np.float32)
                g = grad[:, 0] + penalty * model.linear[used]
                seen_linear[used] += g * g
                model.linear[used] -= rate * g / np.sqrt(seen_linear[used])
                g = grad[:, 1:] + penalty * model.factors[used]
                seen_factors[used] += g * g
                model.factors[used] -= rate * g / np.sqrt(seen_factors[used])
        return model

    def _raw(self, numbers: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        vx = self.factors[numbers] * values[:, None]
        sums = np.add.reduceat(vx, starts[:-1], axis=0)
        squares = np.add.reduceat(vx * vx, starts[:-1], axis=0)
        linear = np.add.reduceat(self.linear[numbers] * values, starts[:-1])
        return self.bias + linear + 0.5 * (sums ** 2 - squares).sum(axis=1), sums

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        out = [1 / (1 + np.exp(-self._raw(*features(part))[0].astype(float))) for part in slices(texts)]
        return np.concatenate(out) if out else np.zeros(0)


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for part in slices(batch["text"]):
            numbers, values, starts = features(part)
            yield pa.RecordBatch.from_arrays(
                [batch["label"].slice(at, len(part)),
                 pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(numbers, pa.int32())),
                 pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values, pa.float32()))],
                names=["label", "numbers", "values"])
            at += len(part)


def train_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> FactorisationMachine:
    """Fit the model to at most ``sample_rows`` labelled documents.

    The rows with the lowest hash of their id are taken, so reruns agree.
    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 poor); null labels are
    left out. Features are made on the executors; the driver receives a few
    kilobytes per row and fits the weights. Without any label every text gets
    an even score.
    """
    ship_package(docs.sparkSession)
    chosen = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
              .select("doc_id", F.col("quality").cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")
    table = sample.mapInArrow(_feature_rows, "label double, numbers array<int>, values array<float>").toArrow()
    rows, marks = [], []
    for batch in table.to_batches():
        for label, numbers, values in zip(batch["label"], batch["numbers"], batch["values"], strict=True):
            rows.append((numbers.values.to_numpy(), values.values.to_numpy()))
            marks.append(label.as_py())
    order = sorted(range(len(rows)), key=lambda i: (len(rows[i][0]), rows[i][0].tobytes(), marks[i]))
    return FactorisationMachine.train([rows[i] for i in order], np.array([marks[i] for i in order]))


def quality(text: Column, model: FactorisationMachine, spark: SparkSession) -> Column:
    """Probability that a text is good; defined for null and empty texts too, which score alike."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def of_batch(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.probabilities(pa.array(texts, pa.string(), from_pandas=True)))
    return F.pandas_udf(of_batch, "double")(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents whose labels are kept from training, for measuring the model."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _model(spark: SparkSession, tables_dir: str) -> FactorisationMachine:
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    return train_quality_model(read_table(spark, tables_dir, "documents"), labels)


def good_documents(docs: DataFrame, spark: SparkSession, tables_dir: str,
                   threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns."""
    model = _model(spark, tables_dir)
    return (docs.select(F.struct("*").alias("row"), quality(F.col("text"), model, spark).alias("score"))
            .where(F.col("score") >= threshold).select("row.*"))


def run_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; labels of a quarter of the ids are never learnt from."""
    model = _model(spark, tables_dir)
    return (read_table(spark, tables_dir, "documents")
            .select("doc_id", held_out().alias("held_out"), quality(F.col("text"), model, spark).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
