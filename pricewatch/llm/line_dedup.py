"""Removing repeated passages by overlapping windows of three lines.

Paragraphs are often stored as one long line, so a text is laid out in short
lines first: a line ends at a line break or at the end of a sentence, and
sentences of more than 16 words are cut where their own words say so, whatever
stands before them. Every three consecutive lines are hashed. A window that occurs more than
once anywhere keeps its first occurrence, by document id and then position; the
lines under later occurrences are removed. A single common line between
different neighbours therefore stays, a repeated passage goes whole.

A text is laid out once: every window carries the bytes that it covers, and the
removal cuts those out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewatch.llm.common import plain_text, read_table, stored
from pricewatch.session import ship_package

WINDOW_LINES = 3
LINE_WORDS = 16
CUT_REACH = 5
# Texts are laid out together in portions of about this size.
PORTION_BYTES = 4 << 20

_BLANKS = b" \t\n\v\f\r"
_IS_BLANK = np.isin(np.arange(256), list(_BLANKS))
_WORDS_AT_ONCE = 1 << 20


def _mixed(x: np.ndarray) -> np.ndarray:
    """64-bit numbers scattered so that every bit depends on all of theirs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _sums(values: np.ndarray, lengths: np.ndarray, seed: int) -> np.ndarray:
    """A hash of each run of values: their sum, each times a number that its place in the run fixes."""
    first = np.cumsum(lengths) - lengths
    factors = _mixed(np.arange(lengths.max(), dtype=np.uint64) + np.uint64(seed << 40)) | np.uint64(1)
    return np.add.reduceat(values * factors[np.arange(len(values)) - np.repeat(first, lengths)], first)


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    parts = []
    for at in range(0, len(starts), _WORDS_AT_ONCE):
        some = slice(at, at + _WORDS_AT_ONCE)
        span = data[starts[some][0]:ends[some][-1]]
        parts.append(_sums(span[~_IS_BLANK[span]].astype(np.uint64) + np.uint64(1), ends[some] - starts[some], 1))
    return _mixed(np.concatenate(parts))


def text_lines(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lines of a text of bytes: where each begins and ends, and its hash.

    White space inside a line separates words and does not count otherwise.
    Long sentences are cut into lines of about 11 words, 6 at least: a line ends
    after a word whose hash with the next word is the lowest among its
    neighbours. Copies of a passage are so cut alike but for a few words at
    their ends.
    """
    blank = np.concatenate([[True], _IS_BLANK[data], [True]])
    starts, ends = np.flatnonzero(blank[:-1] & ~blank[1:]), np.flatnonzero(~blank[:-1] & blank[1:])
    if not len(starts):
        return starts, ends, np.zeros(0, np.uint64)
    words = _word_hashes(data, starts, ends)
    breaks = np.flatnonzero(data == 10)
    last = np.isin(data[ends - 1], list(b".!?")) | np.append(
        np.searchsorted(breaks, ends[:-1]) < np.searchsorted(breaks, starts[1:]), True)

    sentence_ends = np.flatnonzero(last)
    length = np.diff(sentence_ends, prepend=-1)
    before = np.arange(len(words)) - np.repeat(sentence_ends - length, length)  # words up to this one
    length = np.repeat(length, length)
    pairs = _mixed(words + np.uint64(3) * np.append(words[1:], np.uint64(0)))
    lowest = np.ones(len(pairs), dtype=bool)
    for step in range(1, CUT_REACH + 1):
        lowest[:-step] &= pairs[:-step] <= pairs[step:]
        lowest[step:] &= pairs[step:] <= pairs[:-step]
    last |= (length > LINE_WORDS) & (before > CUT_REACH) & (before < length - CUT_REACH) & lowest

    line_ends = np.flatnonzero(last)
    length = np.diff(line_ends, prepend=-1)
    return starts[line_ends - length + 1], ends[line_ends], _mixed(_sums(words, length, 2))


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[bytes]]]:
    ids, texts, size = [], [], 0
    for batch in batches:
        for key, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary())):
            ids.append(key)
            texts.append(text.as_py())
            size += len(texts[-1])
            if size >= PORTION_BYTES:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _windows(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """Every window of ``n`` lines: its place, the bytes it covers and its hash.

    The bytes begin after the line before the window. The hash has 80 bits: in
    10^12 windows, about one pair agrees by chance.
    """
    for ids, texts in _portions(batches):
        starts, ends, lines = text_lines(np.frombuffer(b"\n".join(texts), np.uint8))
        sizes = np.array([len(t) + 1 for t in texts])
        text_starts = np.cumsum(sizes) - sizes
        owner = np.searchsorted(text_starts, starts, "right") - 1
        count = max(0, len(lines) - n + 1)
        first = np.flatnonzero(owner[:count] == owner[n - 1:]) if count else np.zeros(0, np.int64)
        h1, h2 = np.zeros(len(first), np.uint64), np.ones(len(first), np.uint64)
        for k in range(n):
            h1 = _mixed(h1 * np.uint64(5) + lines[first + k])
            h2 = _mixed(h2 * np.uint64(7) + (lines[first + k] ^ np.uint64(0x9E3779B97F4A7C15)))
        owner_of, origin = owner[first], text_starts[owner[first]]
        opens = np.where((first > 0) & (owner[first - 1] == owner_of), ends[first - 1], origin) - origin
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()).take(pa.array(owner_of)),
             pa.array((first - np.searchsorted(owner, owner_of)).astype(np.int32)), pa.array(opens.astype(np.int32)),
             pa.array((ends[first + n - 1] - origin).astype(np.int32)), pa.array(h1.view(np.int64)),
             pa.array((h2 >> np.uint64(48)).astype(np.uint16).view(np.int16))],
            names=["doc_id", "place", "start", "end", "h1", "h2"])


def repeated_lines(docs: DataFrame, window_lines: int = WINDOW_LINES) -> DataFrame:
    """Ranges to remove: doc_id, start and end (bytes of the text), and n, the lines in it.

    Overlapping and touching windows of a document are merged into one range.
    """
    ship_package(docs.sparkSession)
    windows = stored(docs.where(F.col("doc_id").isNotNull()).select("doc_id", plain_text().alias("text")).mapInArrow(
        lambda batches: _windows(batches, window_lines),
        "doc_id bigint, place int, start int, end int, h1 bigint, h2 smallint"), "line-windows")
    # Written down, so that the join with a very common window can be split over tasks.
    kept = stored(windows.groupBy("h1", "h2")
                  .agg(F.min(F.struct("doc_id", "place")).alias("keep"), F.count(F.lit(1)).alias("n"))
                  .where(F.col("n") > 1).select("h1", "h2", "keep"), "repeated-windows", free_shuffles=True)
    later = (windows.join(kept, ["h1", "h2"]).where(F.struct("doc_id", "place") > F.col("keep"))
             .select("doc_id", "place", "start", "end"))
    by_place = Window.partitionBy("doc_id").orderBy("place")
    starts = F.coalesce(F.col("place") - F.lag("place").over(by_place) > window_lines, F.lit(True))
    return (later.withColumn("_new", starts.cast("int")).withColumn("_range", F.sum("_new").over(by_place))
            .groupBy("doc_id", "_range")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"),
                 (F.max("place") - F.min("place") + window_lines).alias("n")))


def cut_out(text: bytes, ranges: list[tuple[int, int]]) -> bytes:
    """The text without ranges of its bytes; what stood on different lines stays apart."""
    parts, at = [], 0
    for start, end in sorted(ranges):
        parts.append(text[at:start])
        rest = text[end:]
        gap = rest[:len(rest) - len(rest.lstrip(_BLANKS))]
        if start and len(gap) < len(rest) and b"\n" in text[start:end] and b"\n" not in gap:
            parts.append(b"\n")
        at = end
    parts.append(text[at:])
    whole = b"".join(parts)
    return whole.lstrip(_BLANKS) if any(start == 0 for start, _ in ranges) else whole


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"].to_pylist()
        removed = [0] * len(texts)
        for i, gone in enumerate(batch["gone"].to_pylist()):
            if gone:
                texts[i] = cut_out(texts[i].encode("utf-8"), [(r["start"], r["end"]) for r in gone]).decode("utf-8")
                removed[i] = sum(r["n"] for r in gone)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string()), pa.array(removed, pa.int32())],
                                         names=["doc_id", "text", "n_removed"])


def without_repeated_lines(docs: DataFrame, window_lines: int = WINDOW_LINES) -> DataFrame:
    """Every document without its repeated passages: doc_id, text and n_removed, the lines taken out.

    White space around and between words does not count in comparisons, nor do
    blank lines; they go with the passage they stand in. Documents of fewer
    lines than a window, without text or without an id come back unchanged (a
    null text as an empty one). Other columns are dropped. Rows that repeat an
    id count as one document.
    """
    ranges = stored(repeated_lines(docs, window_lines).groupBy("doc_id")
                    .agg(F.collect_list(F.struct("start", "end", "n")).alias("gone")), "repeated-ranges", free_shuffles=True)
    joined = docs.select("doc_id", plain_text().alias("text")).join(ranges, "doc_id", "left")
    return joined.mapInArrow(_cleaned, "doc_id bigint, text string, n_removed int")


def run_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without passages of three and more lines that occurred before."""
    return without_repeated_lines(read_table(spark, tables_dir, "documents"))
