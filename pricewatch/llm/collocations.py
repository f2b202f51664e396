"""Phrases whose words stand together more often than their parts do apart.

Every word of a text begins a suffix, of which the first few words matter. The
suffixes are sent to tasks by ranges of their leading words. A task sorts
pointers to its suffixes by multikey three-way quicksort: the pointers are split
by one word into smaller, equal and greater ones, and the equal part goes on with
the next word. The size of an equal part is how often its phrase occurs, so parts
that are too small for a frequent phrase are left unsorted.

A task's range can begin or end within the suffixes of one phrase. For the few
phrases that its bounds begin with it reports its part of the count, however
small, and the parts are added up afterwards. A phrase that makes up much of all
text is thus spread over many tasks.
"""

from __future__ import annotations

import bisect
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.llm.common import read_table, stored
from pricewatch.operators.topk import top_k_per_group
from pricewatch.session import ship_package

MAX_WORDS = 4
MIN_COUNT = 30
TOP = 2000
# A phrase goes when a longer one around it has this share of its occurrences, in per cent.
COVERED = 80
SCORE_SCALE = 2_000_000
NO_LANG = "und"

# Texts are read in portions of this size, and a range of suffixes comes from about this much text.
PORTION_BYTES = 8 << 20
RANGE_BYTES = 32 << 20
SAMPLES_PER_RANGE = 40
SAMPLE_CHARS = 200
MOST_RANGES = 20_000

# One table lowers A-Z and turns all marks that end a piece into line feeds.
_ENDS = b".,;:!?\x0a\x0b\x0c\x0d"
_PLAIN = bytes(10 if b in _ENDS else b + 32 if 65 <= b <= 90 else b for b in range(256))
_END = b"\xff"          # stands between pieces; no UTF-8 text holds this byte


def _suffixes(data: bytes, words: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct suffixes of a text in sorted order: vocabulary, codes and counts.

    Codes count from 1 in the order of the vocabulary; 0 stands after the end of
    a piece.
    """
    plain = data.translate(_PLAIN).replace(b"\n", b" \xff ").strip()
    if not plain:
        return [], np.empty((0, words), np.int32), np.empty(0, np.int64)
    # Split and coded by Arrow: a Python object for every word would take several times the text.
    whole = pa.Array.from_buffers(pa.large_string(), 1, [None, pa.py_buffer(np.array([0, len(plain)], np.int64)),
                                                         pa.py_buffer(plain)])
    coded = pc.ascii_split_whitespace(whole).flatten().dictionary_encode()
    vocabulary = coded.dictionary.cast(pa.large_binary()).to_pylist()
    order = sorted(range(len(vocabulary)), key=vocabulary.__getitem__)
    vocabulary = [vocabulary[i] for i in order]
    codes = np.empty(len(order), dtype=np.int32)
    codes[order] = np.arange(1, len(order) + 1)
    if vocabulary[-1] == _END:
        vocabulary.pop()
        codes[order[-1]] = 0
    line = np.zeros(len(coded) + words, dtype=np.int32)
    line[:len(coded)] = codes[coded.indices.to_numpy()]
    column = line[:len(coded)]
    begins = column > 0
    rows = np.empty((np.count_nonzero(begins), words), np.int32, order="F")
    for k in range(words):
        column = np.where(column > 0, line[k:k + len(coded)], 0)
        rows[:, k] = column[begins]
    return vocabulary, *_distinct(rows)


def _distinct(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct rows and how often each occurs; ``rows`` is sorted in place."""
    order = np.lexsort(rows.T[::-1])
    new = np.zeros(len(rows), dtype=bool)
    new[:1] = True
    for k in range(rows.shape[1]):
        rows[:, k] = rows[order, k]
        new[1:] |= rows[1:, k] != rows[:-1, k]
    first = np.flatnonzero(new)
    return rows[first], np.diff(first, append=len(rows))


def _pack(vocabulary: list[bytes], rows: np.ndarray, counts: np.ndarray) -> bytes:
    """Suffixes with the words that they use, compressed."""
    used = np.unique(rows)
    used = used[used > 0]
    local = np.searchsorted(used, rows) + 1
    local[rows == 0] = 0
    words = b" ".join([vocabulary[i - 1] for i in used])
    kind = np.uint16 if len(used) < 1 << 16 else np.uint32
    parts = [np.array([len(rows), len(words), kind().itemsize], np.int64).tobytes(), words,
             np.ascontiguousarray(local.T.astype(kind)).tobytes(), counts.astype(np.int64).tobytes()]
    return zstandard.ZstdCompressor(level=1).compress(b"".join(parts))


def _unpack(blob: bytes, width: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    data = zstandard.ZstdDecompressor().decompress(blob)
    n, size, item = np.frombuffer(data, np.int64, 3)
    at = 24 + int(size)
    rows = np.frombuffer(data, f"u{item}", n * width, at).reshape(width, n).T
    return data[24:at].split(), rows, np.frombuffer(data, np.int64, n, at + int(n * width * item))


def _merge(blobs: pa.ChunkedArray, width: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """All packed suffixes under one vocabulary.

    They are unpacked one after the other, once for their words and once for
    their rows, so that only one of them is held beside the result.
    """
    words: set[bytes] = set()
    total = 0
    for blob in blobs:
        used, rows, _ = _unpack(blob.as_py(), width)
        words.update(used)
        total += len(rows)
    vocabulary = sorted(words)
    code = {word: i for i, word in enumerate(vocabulary, 1)}
    merged, counts, at = np.empty((total, width), np.int32, order="F"), np.empty(total, np.int64), 0
    for blob in blobs:
        used, rows, n = _unpack(blob.as_py(), width)
        codes = np.array([0, *(code[word] for word in used)], np.int32)
        for k in range(width):
            merged[at:at + len(rows), k] = codes[rows[:, k]]
        counts[at:at + len(rows)] = n
        at += len(rows)
    return vocabulary, merged, counts


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts of one language joined to portions; a longer text is a portion of its own."""
    held: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary())):
            data = text.as_py()
            if not data:
                continue
            if sizes.get(lang, 0) + len(data) > PORTION_BYTES and sizes.get(lang):
                yield lang, b"\n".join(held.pop(lang))
                sizes[lang] = 0
            held.setdefault(lang, []).append(data)
            sizes[lang] = sizes.get(lang, 0) + len(data)
    for lang, texts in held.items():
        yield lang, b"\n".join(texts)


def _place(vocabulary: list[bytes], rows: np.ndarray, bound: tuple[bytes, ...]) -> int:
    """How many of the sorted suffixes come before ``bound``."""
    low, high = 0, len(rows)
    for k in range(rows.shape[1]):
        word = bound[k] if k < len(bound) else None
        if word is None:
            return low
        code = bisect.bisect_left(vocabulary, word) + 1
        column = rows[low:high, k]
        if code > len(vocabulary) or vocabulary[code - 1] != word:
            return low + int(np.searchsorted(column, code, "left"))
        low, high = low + int(np.searchsorted(column, code, "left")), low + int(np.searchsorted(column, code, "right"))
    return low


def _route(batches: Iterator[pa.RecordBatch], bounds: dict[str, tuple[int, list[tuple[bytes, ...]]]],
           words: int) -> Iterator[pa.RecordBatch]:
    """Packed suffixes of every portion, cut at the bounds of the ranges."""
    for lang, data in _portions(batches):
        vocabulary, rows, counts = _suffixes(data, words)
        first, cuts = bounds.get(lang, (0, []))
        places = [0, *(_place(vocabulary, rows, bound) for bound in cuts), len(rows)]
        parts = [(first + i, _pack(vocabulary, rows[a:b], counts[a:b]))
                 for i, (a, b) in enumerate(zip(places, places[1:])) if b > a]
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(parts), pa.string()), pa.array([p[0] for p in parts], pa.int64()),
             pa.array([p[1] for p in parts], pa.binary())], names=["lang", "range", "suffixes"])


def frequent_prefixes(rows: np.ndarray, counts: np.ndarray, least: int) -> Iterator[tuple[tuple[int, ...], int]]:
    """Every leading part of the coded rows that occurs ``least`` times, by multikey three-way quicksort."""
    work = [(np.arange(len(rows), dtype=np.int32 if len(rows) < 1 << 31 else np.int64), ())]
    while work:
        pointers, prefix = work.pop()
        # The rows as a whole may be too few, or end here.
        if counts[pointers].sum() < least:
            continue
        column = rows[:, len(prefix)][pointers]
        pivot = column[len(column) // 2]
        smaller, equal, greater = pointers[column < pivot], pointers[column == pivot], pointers[column > pivot]
        work += [(part, prefix) for part in (smaller, greater) if len(part)]
        total = int(counts[equal].sum())
        if pivot and total >= least:
            phrase = (*prefix, int(pivot))
            yield phrase, total
            if len(phrase) < rows.shape[1]:
                work.append((equal, phrase))


def _bound_prefixes(vocabulary: list[bytes], rows: np.ndarray, counts: np.ndarray,
                    bounds: list[tuple[bytes, ...]]) -> Iterator[tuple[tuple[int, ...], int]]:
    """How often the leading parts of the range's bounds occur in it, however seldom."""
    for prefix in sorted({bound[:k] for bound in bounds for k in range(1, len(bound) + 1)}):
        codes = [bisect.bisect_left(vocabulary, word) + 1 for word in prefix]
        if all(code <= len(vocabulary) and vocabulary[code - 1] == word for code, word in zip(codes, prefix)):
            total = int(counts[(rows[:, :len(codes)] == codes).all(axis=1)].sum())
            if total:
                yield tuple(codes), total


def _count(table: pa.Table, bounds: dict[str, tuple[int, list[tuple[bytes, ...]]]], words: int,
           least: int) -> pa.Table:
    """Counts of the phrases of one range, and of all its words under the empty phrase."""
    lang, place = table["lang"][0].as_py(), table["range"][0].as_py()
    vocabulary, rows, counts = _merge(table["suffixes"], words)
    first, cuts = bounds.get(lang, (0, []))
    ends = cuts[max(0, place - first - 1):place - first + 1]
    found = dict(frequent_prefixes(rows, counts, least)) | dict(_bound_prefixes(vocabulary, rows, counts, ends))
    phrases = [b" ".join([vocabulary[i - 1] for i in phrase]).decode("utf-8") for phrase in found]
    return pa.table({"lang": pa.array([lang] * (len(found) + 1), pa.string()), "phrase": pa.array(["", *phrases], pa.string()),
                     "words": pa.array([0, *map(len, found)], pa.int32()),
                     "n": pa.array([int(counts.sum()), *found.values()], pa.int64())})


def _ranges(texts: DataFrame, words: int) -> dict[str, tuple[int, list[tuple[bytes, ...]]]]:
    """Bounds that cut each language's suffixes into ranges of similar size.

    They come from a bounded sample of suffixes and decide only where a suffix
    is counted. Returns the number of the first range and the bounds by language.
    """
    size, chars = texts.agg(F.sum(F.octet_length("text")), F.sum(F.char_length("text"))).first()
    ranges = min(MOST_RANGES, math.ceil((size or 0) / RANGE_BYTES))
    if ranges < 2:
        return {}
    # One place in every so many characters of all texts, wherever the first one falls.
    every = max(1, chars // (SAMPLES_PER_RANGE * ranges))
    first = F.pmod(F.xxhash64("text"), F.lit(every))
    places = F.when(first < F.char_length("text"), F.sequence(first, F.char_length("text") - F.lit(1).cast("bigint"), F.lit(every)))
    sample = texts.select("lang", F.explode(places).alias("at"), "text").select(
        "lang", F.substring("text", (F.col("at") + 1).cast("int"), F.lit(SAMPLE_CHARS)).alias("part")).collect()
    found: dict[str, list[tuple[bytes, ...]]] = {}
    for row in sample:
        pieces = row["part"].encode("utf-8").translate(_PLAIN).partition(b" ")[2].split(b"\n")
        leading = next((tuple(p.split()[:words]) for p in pieces if p.split()), None)
        if leading:
            found.setdefault(row["lang"], []).append(leading)
    bounds, first = {}, 0
    for lang, leading in sorted(found.items()):
        leading.sort()
        cuts = sorted(set(leading[SAMPLES_PER_RANGE // 2::SAMPLES_PER_RANGE]))
        bounds[lang] = (first, cuts)
        first += len(cuts) + 1
    return bounds


def phrase_counts(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> DataFrame:
    """Phrases of up to ``max_words`` words that occur ``min_count`` times in a language.

    Returns lang, phrase, words and n; the empty phrase counts all words.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANG)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    bounds = _ranges(texts, max_words)
    routed = texts.mapInArrow(lambda batches: _route(batches, bounds, max_words),
                              "lang string, range bigint, suffixes binary")
    counted = routed.groupBy("lang", "range").applyInArrow(
        lambda table: _count(table, bounds, max_words, min_count), "lang string, phrase string, words int, n bigint")
    return (counted.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= min_count) | (F.col("words") == 0)))


def _part(first: int, last: int):
    """Words ``first`` to ``last`` of a phrase, counted from 1."""
    return F.array_join(F.slice(F.split("phrase", " "), first, last - first + 1), " ")


def _parts(max_words: int, shorter: DataFrame, spans) -> DataFrame:
    """One row for each (first, last) span of words that ``spans`` gives for a phrase's length."""
    return shorter.withColumn("part", F.explode(F.coalesce(*[
        F.when(F.col("words") == n, F.array(*[F.struct(F.lit(a).alias("first"), F.lit(b).alias("last"),
                                                       _part(a, b).alias("text")) for a, b in spans(n)]))
        for n in range(2, max_words + 1) if spans(n)])))


def collocations(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, top: int = TOP,
                 covered: int = COVERED) -> DataFrame:
    """Each language's ``top`` phrases of two to ``max_words`` words by how firmly they hang together.

    A phrase with ``a`` occurrences is cut in two at its weakest place, into
    parts with ``l`` and ``r`` occurrences, and scores a share of ``a`` in
    l + r. Phrases that mostly occur within a longer one are left out.

    ``docs`` has ``text`` and ``lang``; other columns are ignored and repeated
    rows count each time. Null texts count as empty, a null language as
    ``und``. A language without frequent phrases gives no rows. Returns lang,
    rank, phrase, a, l, r, n (all words of the language) and score.
    """
    counts = stored(phrase_counts(docs, max_words, min_count), "phrase-counts")
    phrases = counts.where(F.col("words") >= 2)

    longer = _parts(max_words, phrases, lambda n: [(a, b) for a in range(1, n + 1) for b in range(a + 1, n + 1)
                                                   if b - a + 1 < n])
    around = (longer.groupBy("lang", F.col("part.text").alias("phrase")).agg(F.max("n").alias("longer_n")))
    big = lambda column: F.col(column).cast("decimal(38,0)")
    free = (phrases.join(around, ["lang", "phrase"], "left")
            .where(F.col("longer_n").isNull() | (big("longer_n") * 100 < big("n") * covered))
            .select("lang", "phrase", "words", "n"))

    known = counts.where(F.col("words") > 0).select("lang", F.col("phrase").alias("text"), F.col("n").alias("part_n"))
    halves = (_parts(max_words, free, lambda n: [s for k in range(1, n) for s in ((1, k), (k + 1, n))])
              .select("lang", "phrase", "n", F.col("part.text").alias("text"), (F.col("part.first") == 1).alias("is_left"),
                      F.when(F.col("part.first") == 1, F.col("part.last")).otherwise(F.col("part.first") - 1).alias("cut")))
    sides = (halves.join(known, ["lang", "text"]).groupBy("lang", "phrase", "n", "cut")
             .agg(F.max(F.when(F.col("is_left"), F.col("part_n"))).alias("l"),
                  F.max(F.when(~F.col("is_left"), F.col("part_n"))).alias("r")))
    score = F.call_function("div", big("n") * SCORE_SCALE, big("l") + big("r"))
    weakest = (sides.withColumn("score", score).groupBy("lang", "phrase", F.col("n").alias("a"))
               .agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest")))
    ranked = top_k_per_group(weakest.select("lang", "phrase", "a", "weakest.*"), ["lang"],
                             [F.desc("score"), F.desc("a"), F.col("phrase")], top)
    words = counts.where(F.col("words") == 0).select("lang", "n")
    return ranked.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def run_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The firmest phrases of every language in all documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
