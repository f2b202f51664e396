"""Finding benchmark passages in documents, allowing small edits.

An item of n characters may differ from its copy in a document by k edits. Cut
into k + 1 pieces, at least one piece is then in the document unchanged. One
automaton finds all pieces of a block of items in a single pass over a text;
around each hit the item is compared with Myers' bit-parallel edit distance.
Short items are looked for as they are, between word boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.llm.common import read_table
from pricewatch.session import ship_package

ERROR_RATE = 0.06
MIN_CHARS = 30
MIN_WORDS = 3
BLOCK_CHARS = 4_000_000
_MATCHES = "array<struct<item_id: bigint, distance: int, start: int, end: int>>"
_SPACES = {i: " " for i in (9, 10, 11, 12, 13, 160)}


def folded(text: str) -> str:
    """Lower case and plain spaces, every character keeping its place."""
    low = text.lower()
    if len(low) != len(text):
        low = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    return low.translate(_SPACES)


def best_match(pattern: str, text: str, most: int) -> tuple[int, int] | None:
    """Lowest edit distance of ``pattern`` to any part of ``text``, and the part's end.

    Myers' algorithm: one column of the distance table is two bit vectors of
    vertical steps up and down. None if the distance exceeds ``most``.
    """
    places: dict[str, int] = {}
    for i, c in enumerate(pattern):
        places[c] = places.get(c, 0) | 1 << i
    full, last = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    up, down, score = full, 0, len(pattern)
    best = (score, 0) if score <= most else None
    for end, c in enumerate(text, 1):
        eq = places.get(c, 0)
        flat = eq | down
        across = (((eq & up) + up) ^ up) | eq
        plus, minus = down | ~(across | up) & full, up & across
        score += bool(plus & last) - bool(minus & last)
        plus, minus = plus << 1 & full, minus << 1 & full
        up, down = minus | ~(flat | plus) & full, plus & flat
        if score <= most and (best is None or score < best[0]):
            best = score, end
    return best


def _within_word(text: str, start: int, end: int) -> bool:
    """Whether a part of a text begins or ends inside a word."""
    return any(0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum() for at in (start, end))


class Finder:
    """Looks for a block of items (id, text) in texts."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float = ERROR_RATE, min_chars: int = MIN_CHARS):
        self.min_chars = min_chars
        self.items = [(i, t, int(len(t) * error_rate) if len(t) >= min_chars else 0) for i, t in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text, errors) in enumerate(self.items):
            cuts = [len(text) * k // (errors + 1) for k in range(errors + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces.setdefault(text[start:end], []).append((n, end))
        self.automaton = ahocorasick.Automaton()
        for piece, at in pieces.items():
            self.automaton.add_word(piece, at)
        self.automaton.make_automaton()

    def matches(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """The closest copy of each item in a text: item id, distance, start, end."""
        if not text or not self.items:
            return []
        text = folded(text)
        starts: dict[int, set[int]] = {}
        for last, places in self.automaton.iter(text):
            for n, end in places:
                starts.setdefault(n, set()).add(last + 1 - end)
        return [(self.items[n][0], *hit) for n, at in starts.items() if (hit := self._closest(text, n, sorted(at)))]

    def _closest(self, text: str, n: int, starts: list[int]) -> tuple[int, int, int] | None:
        _, item, errors = self.items[n]
        short = len(item) < self.min_chars
        for start in starts:
            if start >= 0 and text.startswith(item, start) and not (short and _within_word(text, start, start + len(item))):
                return 0, start, start + len(item)
        if short:
            return None
        best = None
        low = high = None
        for start in [*starts, None]:
            if low is not None and (start is None or start - errors > high):
                window = text[low:high]
                if (hit := best_match(item, window, errors)) and (best is None or hit[0] < best[0]):
                    back = best_match(item[::-1], window[:hit[1]][::-1], errors)
                    best = hit[0], low + hit[1] - back[1], low + hit[1]
                low = None
            if start is not None:
                low = max(0, start - errors) if low is None else low
                high = start + len(item) + errors
        return best


def item_blocks(benchmark: DataFrame, min_chars: int = MIN_CHARS, block_chars: int = BLOCK_CHARS,
                min_words: int = MIN_WORDS) -> Iterator[list[tuple[int, str]]]:
    """Benchmark items in blocks of bounded size, each small enough to send to every executor."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").where(F.length("text") > 0).distinct().toLocalIterator():
        text = folded(row["text"]).strip()
        if not text or len(text) < min_chars and len(text.split()) < min_words:
            continue
        block.append((row["item_id"], text))
        size += len(text)
        if size >= block_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def matches_in(text: Column, items: list[tuple[int, str]], spark: SparkSession,
               error_rate: float = ERROR_RATE, min_chars: int = MIN_CHARS) -> Column:
    """Copies of the items in a text column, as an array."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(items)
    made: list[Finder] = []

    def of_batch(texts: pd.Series) -> pd.Series:
        if not made:
            made.append(Finder(shared.value, error_rate, min_chars))
        return pd.Series([made[0].matches(t) for t in texts], dtype=object)
    return F.pandas_udf(of_batch, _MATCHES)(text)


def find_leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE,
               min_chars: int = MIN_CHARS, block_chars: int = BLOCK_CHARS, min_words: int = MIN_WORDS) -> DataFrame:
    """Documents that hold a benchmark item: doc_id, item_id, distance, start, end.

    A copy may differ by ``error_rate`` edits per character; letter case and
    the kind of white space don't count. One row per document and item, for
    the closest copy; start and end are character positions, end exclusive.
    Items under ``min_chars`` characters must stand there without edits, as
    whole words. Such short items are left out if they have fewer than
    ``min_words`` words, since one or two words can't tell a leak from chance;
    with ``min_words=1`` they are looked for too. Null and empty texts hold
    nothing. Items are looked for in blocks, each in one pass over the
    documents. Other columns are ignored and repeated rows each report.
    """
    spark = docs.sparkSession
    found = None
    for block in item_blocks(benchmark, min_chars, block_chars, min_words):
        part = (docs.select("doc_id", F.explode(matches_in(F.col("text"), block, spark, error_rate, min_chars)).alias("m"))
                .select("doc_id", "m.*"))
        found = part if found is None else found.union(part)
    if found is None:
        found = docs.select("doc_id", F.explode(F.array().cast(_MATCHES)).alias("m")).select("doc_id", "m.*")
    return found


def clean_documents(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    spark = docs.sparkSession
    limits = {k: options[k] for k in ("min_chars", "block_chars", "min_words") if k in options}
    options = {k: v for k, v in options.items() if k not in ("block_chars", "min_words")}
    for block in item_blocks(benchmark, **limits):
        docs = (docs.select(F.struct("*").alias("row"), matches_in(F.col("text"), block, spark, **options).alias("m"))
                .where(F.size("m") == 0).select("row.*"))
    return docs


def run_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
