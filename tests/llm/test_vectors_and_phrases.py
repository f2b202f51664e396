"""Embedding duplicates, hard negatives and phrases against plain loops over made-up rows."""

from __future__ import annotations

import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewatch.llm import collocations, embedding_duplicates, hard_negatives

DIMS = 16
VECTORS = "vec_id bigint, embedding array<double>, label int, score string, ball string, n string"


def beside(rng, vector, cosine):
    """A unit vector at the given cosine to a unit vector."""
    other = rng.normal(size=len(vector))
    other -= (other @ vector) * vector
    return cosine * vector + np.sqrt(1 - cosine ** 2) * other / np.linalg.norm(other)


def made_up_vectors() -> list[tuple]:
    """Single vectors, pairs of every strength, a tight and a loose group, copies and unusable rows."""
    rng = np.random.default_rng(7)
    base = rng.normal(size=(400, DIMS))
    base /= np.linalg.norm(base, axis=1)[:, None]
    rows = [list(v * rng.uniform(0.1, 5)) for v in base]
    rows += [list(beside(rng, base[i], rng.uniform(0.85, 0.95))) for i in range(200)]
    rows += [list(beside(rng, base[300], rng.uniform(0.99, 1))) for _ in range(150)]
    rows += [list(beside(rng, base[301], rng.uniform(0.9, 1))) for _ in range(150)]
    rows += [rows[5], rows[5]]
    rows += [None, [], [0.0] * DIMS, [None, *rows[0][1:]], [float("nan"), *rows[0][1:]], [float("inf"), *rows[0][1:]]]
    rows += [rows[9][:8], [1e300] * DIMS]
    return [(3 * i, row and [None if x is None else float(x) for x in row], None if i % 50 == 3 else int(rng.integers(4)), "x", None, "y") for i, row in enumerate(rows)]


@pytest.fixture(scope="module")
def vectors(spark):
    rows = made_up_vectors()
    return spark.createDataFrame([*rows, rows[0]], VECTORS)


def usable(row) -> bool:
    return row is not None and all(x is not None and np.isfinite(x) for x in row)


def links_and_groups(rows: list[tuple], least: float) -> dict[int, tuple[int, int]]:
    unit = {}
    for key, row, *_ in rows:
        if usable(row) and any(row):
            vector = np.array([*row, *[0.0] * (DIMS - len(row))])
            vector /= np.abs(vector).max()
            unit[key] = vector / np.linalg.norm(vector)
    near = {a: {b for b in unit if a != b and unit[a] @ unit[b] >= least} for a in unit}
    group = {}
    for key in sorted(r[0] for r in rows):
        todo = [] if key in group else [key]
        while todo:
            at = todo.pop()
            if at not in group:
                group[at] = key
                todo += near.get(at, ())
    return {r[0]: (len(near.get(r[0], ())), group[r[0]]) for r in rows}


def test_vectors_link_as_in_a_plain_comparison(vectors):
    found = embedding_duplicates.near_duplicates(vectors).collect()
    expected = links_and_groups(made_up_vectors(), 0.9)
    assert len(found) == len(expected)
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == expected
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found)


def test_many_cells_and_blocks_lose_few_links(vectors, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "CELL_VECTORS", 40)
    monkeypatch.setattr(embedding_duplicates, "BLOCK", 50)
    found = {r["vec_id"]: r["n_links"] for r in embedding_duplicates.near_duplicates(vectors).collect()}
    expected = {k: v[0] for k, v in links_and_groups(made_up_vectors(), 0.9).items()}
    assert all(found[k] <= expected[k] for k in expected)
    assert sum(found.values()) >= 0.98 * sum(expected.values())


def test_vectors_without_any_usable_row(vectors):
    assert embedding_duplicates.near_duplicates(vectors.limit(0)).count() == 0
    rows = embedding_duplicates.near_duplicates(vectors.where(F.col("embedding").isNull())).collect()
    assert [(r["n_links"], r["component_id"] == r["vec_id"], r["kept"]) for r in rows] == [(0, True, True)]


@pytest.mark.parametrize("most", [1, 200, 1 << 27, 1 << 45])
def test_packed_products_are_exact(most):
    rng = np.random.default_rng(most)
    a = rng.integers(-most, most + 1, size=(5, 9))
    c = rng.integers(-(most >> 30) - 3, (most >> 30) + 4, size=(70, 9)) if most > 1 << 30 else \
        rng.integers(-most, most + 1, size=(70, 9))
    assert (hard_negatives.packed_scores(a, c) == (a.astype(object) @ c.T.astype(object)).astype(np.int64)).all()


def plain_negatives(rows: list[tuple], anchor_step: int) -> set[tuple]:
    kept = {r[0]: (np.floor(256 * np.array([*r[1], *[0.0] * (DIMS - len(r[1]))])).astype(int), r[2])
            for r in rows if usable(r[1]) and r[2] is not None}
    out = set()
    for anchor, (vector, label) in kept.items():
        if anchor % anchor_step:
            continue
        score = {k: int(v @ vector) for k, (v, _) in kept.items() if k != anchor}
        ranked = sorted(score, key=lambda k: (-score[k], k))
        for positive in [k for k in ranked if kept[k][1] == label][:5]:
            band = [k for k in ranked if kept[k][1] != label
                    and 30 * score[positive] <= 100 * score[k] <= 90 * score[positive]]
            out |= {(anchor, positive, i, k, score[positive], score[k]) for i, k in enumerate(band[:10], 1)}
    return out


def test_hard_negatives_as_in_a_plain_search(vectors, monkeypatch):
    monkeypatch.setattr(hard_negatives, "CANDIDATES_PER_TASK", 200)
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 20)
    rows = [r for r in made_up_vectors() if not r[1] or 1e300 not in r[1]]
    found = hard_negatives.mine(vectors.where(~F.coalesce(F.array_contains("embedding", 1e300), F.lit(False))),
                                F.col("vec_id") % 12 == 0)
    expected = plain_negatives(rows, 12)
    assert len(expected) > 500
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)
    assert hard_negatives.mine(vectors.limit(0), F.col("vec_id") % 12 == 0).count() == 0


def plain_collocations(rows: list[tuple], least: int) -> set[tuple]:
    counts: dict[str, Counter] = {}
    for text, lang in rows:
        seen = counts.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            seen[()] += len(words)
            seen.update(tuple(words[i:i + k]) for i in range(len(words)) for k in range(1, 5) if i + k <= len(words))
    out = set()
    for lang, seen in counts.items():
        frequent = {p for p, n in seen.items() if len(p) > 1 and n >= least}
        inner = {p[i:j] for p in frequent for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                 if j - i < len(p) and 100 * seen[p] >= 80 * seen[p[i:j]]}
        scored = []
        for p in frequent - inner:
            score, cut = min((2_000_000 * seen[p] // (seen[p[:k]] + seen[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -seen[p], " ".join(p).encode(), seen[p[:cut]], seen[p[cut:]]))
        out |= {(lang, i, p.decode(), -a, left, right, seen[()], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(scored)[:50], 1)}
    return out


def made_up_texts() -> list[tuple]:
    rng = np.random.default_rng(3)
    words = ["New", "york", "city", "hall", "of", "the", "Émile", "a-b", "x y", "\x01", "big", "\U0001f600", "end"]
    ends = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "?!", "\x0c"]
    texts = ["".join(words[i] + ends[j] for i, j in zip(rng.integers(13, size=n), rng.integers(10, size=n)))
             for n in rng.integers(1, 300, size=120)]
    texts += ["new york city hall. " * 3000, "same same same same same " * 500, None, "", " \t\n", "...", "one"]
    return [(t, None if i % 7 == 0 else f"l{i % 2}") for i, t in enumerate(texts)]


@pytest.mark.parametrize("range_bytes", [1 << 25, 2000])
def test_phrases_as_in_a_plain_count(spark, monkeypatch, range_bytes):
    monkeypatch.setattr(collocations, "RANGE_BYTES", range_bytes)
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "text string, lang string, phrase string, n string")
    found = collocations.collocations(docs.repartition(5), min_count=10, top=50)
    assert sorted(tuple(r) for r in found.collect()) == sorted(plain_collocations(rows, 10))
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_words_are_coded_in_little_memory():
    # Made-up text: 300,000 words out of 5,000.
    text = b" ".join(b"word%d" % i for i in np.random.default_rng(5).integers(5000, size=300_000))
    tracemalloc.start()
    try:
        vocabulary, rows, counts = collocations._suffixes(text, 4)
        assert tracemalloc.get_traced_memory()[1] < 20 * len(text)
    finally:
        tracemalloc.stop()
    assert len(vocabulary) == 5000 and counts.sum() == 300_000
