"""Token-id files: one zstandard frame per document and a seek table at the end.

Layout of a file, in order:

* one zstandard frame per document with its token ids, little-endian, two
  bytes each (four when the vocabulary needs them);
* a skippable frame (magic 0x184D2A50) with the id width, the number of
  documents and, compressed, their ids and which of them are null;
* the seek table in the public seekable format (skippable frame 0x184D2A5E):
  compressed size, plain size and checksum of every frame.

Any zstandard tool can read the ids; a reader that wants some documents takes
their frames alone. Files hold ascending, disjoint ranges of document ids.
"""

from __future__ import annotations

import json
import os
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricewatch.llm.common import read_table, stored
from pricewatch.llm.quality import slices
from pricewatch.session import run_folder, ship_package

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
# How the default tokenizer splits texts: endings after an apostrophe, letters, single digits, signs.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
IDS_MAGIC, SEEK_MAGIC, SEEK_FOOTER = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
CACHED_WORDS = 600_000
TEXT_BYTES_AT_ONCE = 16_000_000
_MANIFEST = "part int, path string, documents bigint, tokens bigint"
_DIGESTS = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"


def _split_stop(word: str) -> tuple[str, str]:
    """A word and the full stop or comma after its last letter, which are encoded apart.

    Plain ASCII words are lower-cased, as the tokenizer does itself.
    """
    stop = word[-1:] if word.endswith((".", ",")) and word[-2:-1].isalpha() else ""
    word = word[:-1] if stop else word
    return (word.lower() if word.isascii() and word.isalpha() else word), stop


class WordEncoder:
    """Encodes texts through a tokenizer whose tokens never cross white space.

    Such a tokenizer lower-cases, splits letters from punctuation and gives a
    text the ids of its words in order, so each word is encoded once and then
    looked up. Known words are held in two
    generations of bounded size; common words move on to the younger one.
    """

    def __init__(self, tokenizer_json: str, cached_words: int = CACHED_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.code = "H" if self.width == 2 else "I"
        self.cached_words = cached_words
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _ids_of(self, words: list[str]) -> list[bytes]:
        if len(self.known) > self.cached_words:
            self.known, self.older = {}, self.known
        found = list(map(self.known.get, words))
        new = [i for i, ids in enumerate(found) if ids is None]
        if new:
            parts = [_split_stop(words[i]) for i in new]
            self._learn({part for pair in parts for part in pair if part not in self.known})
            for i, (word, stop) in zip(new, parts):
                found[i] = self.known[word] + self.known[stop]
        return found

    def _learn(self, words: set[str]) -> None:
        """Add the ids of words to the younger generation."""
        self.known.update((w, self.older[w]) for w in words if w in self.older)
        new = [w for w in words if w not in self.older]
        for at in range(0, len(new), 10_000):
            part = new[at:at + 10_000]
            self.known.update((w, array(self.code, coded.ids).tobytes()) for w, coded in zip(
                part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, one after another, and where each text starts."""
        texts = pc.replace_substring(pc.fill_null(texts.cast(pa.string()), ""), "\n", " ")
        lists = pc.split_pattern(texts, " ")
        coded = lists.flatten().dictionary_encode()
        ids = self._ids_of(coded.dictionary.to_pylist())
        size = np.array([len(b) for b in ids], dtype=np.int64) // self.width
        table, begin = np.frombuffer(b"".join(ids), f"<u{self.width}"), np.cumsum(size) - size
        word = coded.indices.to_numpy()
        length = size[word]
        after = np.cumsum(length)
        total = int(after[-1]) if len(after) else 0
        kind = np.int32 if max(total, len(table)) < 1 << 31 else np.int64
        places = np.arange(total, dtype=kind)
        places += np.repeat((begin[word] - (after - length)).astype(kind), length)
        offsets = lists.offsets.to_numpy().astype(np.int64)
        return table[places], np.concatenate([[0], after])[offsets - offsets[0]]


class TextEncoder:
    """Encodes whole texts, with any tokenizer."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, one after another, and where each text starts."""
        plain = pc.fill_null(texts.cast(pa.string()), "").to_pylist()
        ids = [np.array(coded.ids, f"<u{self.width}")
               for coded in self.tokenizer.encode_batch_fast(plain, add_special_tokens=False)]
        return np.concatenate([np.zeros(0, f"<u{self.width}"), *ids]), np.cumsum([0, *map(len, ids)])


def encodes_words_apart(tokenizer_json: str) -> bool:
    """Whether a tokenizer is of the kind that ``WordEncoder`` stands for.

    It must lower-case and split by the pattern of words, digits and signs that
    ``WORD_PATTERN`` gives, so that no token crosses white space.
    """
    parts = json.loads(tokenizer_json)
    steps = [step["type"] for step in (parts.get("normalizer") or {}).get("normalizers", ())]
    splits = (parts.get("pre_tokenizer") or {}).get("pretokenizers", ())
    return steps == ["NFC", "Replace", "Lowercase"] and [s.get("pattern") for s in splits] == [{"Regex": WORD_PATTERN}, None]


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder | TextEncoder:
    """The encoder of this worker process, which serves many partitions in turn."""
    return (WordEncoder if encodes_words_apart(tokenizer_json) else TextEncoder)(tokenizer_json)


def _write_part(batches: Iterator[pa.RecordBatch], folder: str, tokenizer_json: str,
                end_id: int) -> Iterator[pa.RecordBatch]:
    """Write one partition, already in order, as one file and report it.

    Every attempt writes a file of its own name; only the reported one counts,
    so a repeated task cannot leave half a file in the result.
    """
    encoder = _encoder(tokenizer_json)
    kind, compressor = f"<u{encoder.width}", zstandard.ZstdCompressor(level=3)
    part = TaskContext.get().partitionId()
    store, root = fs.FileSystem.from_uri(folder)
    path = f"{root}/part-{part:06d}-{uuid.uuid4().hex}.ids.zst"
    entries, doc_ids, tokens, out = [], [], 0, None
    end = np.array([end_id], kind)
    for batch in batches:
        if not batch.num_rows:
            continue
        if out is None:
            store.create_dir(root, recursive=True)
            out = store.open_output_stream(path, compression=None)
        doc_ids.append(batch["doc_id"])
        for texts in slices(batch["text"], TEXT_BYTES_AT_ONCE):
            ids, starts = encoder.encode(texts)
            for a, b in zip(starts[:-1], starts[1:]):
                plain = np.concatenate([ids[a:b], end]).tobytes()
                frame = compressor.compress(plain)
                out.write(frame)
                entries.append((len(frame), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))
                tokens += int(b - a) + 1
    if out is None:
        return
    ids = pa.chunked_array(doc_ids)
    values = pc.fill_null(ids, 0).to_numpy().astype("<i8").tobytes()
    nulls = np.packbits(ids.is_null().to_numpy()).tobytes()
    names = struct.pack("<II", encoder.width, len(entries)) + compressor.compress(values + nulls)
    out.write(struct.pack("<II", IDS_MAGIC, len(names)) + names)
    entries.append((len(names) + 8, 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF))
    table = np.array(entries, "<u4").tobytes() + struct.pack("<IBI", len(entries), 0x80, SEEK_FOOTER)
    out.write(struct.pack("<II", SEEK_MAGIC, len(table)) + table)
    out.close()
    yield pa.RecordBatch.from_pylist(
        [{"part": part, "path": path, "documents": len(entries) - 1, "tokens": tokens}],
        pa.schema([("part", pa.int32()), ("path", pa.string()), ("documents", pa.int64()), ("tokens", pa.int64())]))


class TokenFile:
    """Reads documents of one file; only the frames asked for are decompressed."""

    def __init__(self, store: fs.FileSystem, path: str):
        self.file = store.open_input_file(path)
        size = self.file.size()
        count, flags, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEK_FOOTER or flags != 0x80:
            raise ValueError(f"{path} has no seek table")
        self.entries = np.frombuffer(self.file.read_at(12 * count, size - 9 - 12 * count), "<u4").reshape(-1, 3)
        self.starts = np.concatenate([[0], np.cumsum(self.entries[:, 0].astype(np.int64))])
        names = self.file.read_at(int(self.entries[-1, 0]) - 8, int(self.starts[-2]) + 8)
        self.width, n = struct.unpack("<II", names[:8])
        plain = zstandard.ZstdDecompressor().decompress(names[8:])
        self.doc_ids = np.frombuffer(plain[:8 * n], "<i8")
        self.nulls = np.unpackbits(np.frombuffer(plain[8 * n:], np.uint8), count=n).astype(bool)

    def __len__(self) -> int:
        return len(self.doc_ids)

    def token_counts(self) -> np.ndarray:
        return self.entries[:-1, 1].astype(np.int64) // self.width

    def ids(self, place: int) -> np.ndarray:
        """Token ids of the document at a place in the file, checked against its checksum."""
        packed, _, checksum = self.entries[place]
        plain = zstandard.ZstdDecompressor().decompress(self.file.read_at(int(packed), int(self.starts[place])))
        if xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != checksum:
            raise ValueError(f"damaged frame {place}")
        return np.frombuffer(plain, f"<u{self.width}")


def tokenizer_text(path: str | None = None) -> str:
    """The tokenizer's definition, from ``path`` or the folder in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int = END_ID) -> DataFrame:
    """Encode all texts and write them under ``folder`` in ascending ``doc_id`` order.

    Returns the list of files: part, path, documents, tokens. Takes ``doc_id``
    and ``text``; a null text is encoded as an empty one, ``end_id`` closes
    every document, rows without an id come first and repeated rows are all
    written. An empty table gives no file.
    """
    ship_package(docs.sparkSession)
    rows = (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
            .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    return stored(rows.mapInArrow(lambda part: _write_part(part, folder, tokenizer_json, end_id), _MANIFEST),
                  "token-file-list")


def read_token_digests(files: DataFrame, folder: str) -> DataFrame:
    """Read every document back from the files: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it; the checksum covers
    the ids as little-endian unsigned 32-bit numbers.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    listed = files.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                file = TokenFile(store, path)
                counts = file.token_counts()
                sums = [zlib.crc32(file.ids(i).astype("<u4").tobytes()) for i in range(len(file))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(file.doc_ids, mask=file.nulls), pa.array(start + np.cumsum(counts) - counts),
                     pa.array(counts), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])
    n_files = max(1, files.count())
    return listed.repartition(n_files).mapInArrow(read, _DIGESTS)


def tokenized(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Write the documents as token files in the shared folder and read their digests back."""
    folder = run_folder(docs.sparkSession, "token-files")
    return read_token_digests(write_token_files(docs, folder, tokenizer_text(tokenizer_path)), folder)


def run_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token files of all documents, read back."""
    return tokenized(read_table(spark, tables_dir, "documents"))
