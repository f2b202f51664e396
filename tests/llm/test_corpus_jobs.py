"""Corpus jobs against brute force on small rows, odd ones included.

All texts here are made up for the tests, personal data and card numbers too.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from pricewatch.llm import (decontamination, html_text, line_dedup, mixing, personal_data, quality, sharding, simhash,
                            token_files, weighted_sampling)
from pricewatch.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, source string, size string, shard string, row string, score string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice("the of river stone light carry window green paper seven quiet market old bridge "
                               "letter winter garden glass north evening".split()) + rng.choice(["", "", "s", "ly", "."])
                    for _ in range(n))


LONG = prose(1, 30_000)
TEXTS = [prose(2, 200), prose(2, 200), prose(2, 200) + " more", None, "", " \t\n", "one", "Two words", LONG,
         prose(3, 80) + "\n" + prose(4, 60), "é" * 50 + " straße Ünïcode", prose(5, 300)]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd documents with columns named like the jobs' own; one row is repeated, one has no id."""
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "x", None, "y", "z") for i, t in enumerate(TEXTS)]
    rows += [rows[0], (None, "no id here", "s1", None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def test_shards_have_gapless_slots_and_grow_only_into_the_new_one(docs, empty):
    rows = sharding.place(docs, sharding.shard_tree(24), sharding.shard_tree(25)).collect()
    assert len(rows) == len(TEXTS) + 2
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert all(r["grown_shard"] in (r["shard"], 24) for r in rows)
    assert all(r["text_crc32"] == zlib.crc32((TEXTS[r["doc_id"]] or "").encode())
               for r in rows if r["doc_id"] is not None)
    assert sharding.place(empty, sharding.shard_tree(24)).count() == 0


def number_hash(number: int, seed: int) -> int:
    return xxhash.xxh64_intdigest(struct.pack("<q", number), seed=seed)


def test_shards_as_in_a_plain_descent(spark):
    def shard(doc_id: int, node: sharding.Node) -> int:
        while node.shard is None:
            draws = [(-math.log(((number_hash(doc_id, xxhash.xxh64_intdigest(c.name.encode(), seed=42)) >> 11) + 0.5) / 2 ** 53)
                      / c.weight, i) for i, c in enumerate(node.children)]
            node = node.children[min(draws)[1]]
        return node.shard

    small, grown = sharding.shard_tree(24), sharding.shard_tree(25)
    rows = sharding.place(spark.range(-50, 950).select(F.col("id").alias("doc_id"), F.lit("t").alias("text")), small, grown)
    for r in rows.collect():
        assert (r["shard"], r["grown_shard"]) == (shard(r["doc_id"], small), shard(r["doc_id"], grown))


def test_a_changed_weight_moves_documents_only_through_its_subtree(spark):
    ids = spark.range(4000).select("id")
    tree = sharding.shard_tree(24)
    region = tree.children[0]
    rack = region.children[1]
    heavier = sharding.inner_node(rack.name, [sharding.Node("shard-4", 3.0, 4), *rack.children[1:]])
    changed = sharding.inner_node("root", [sharding.inner_node(region.name, [region.children[0], heavier,
                                                                            region.children[2]]), tree.children[1]])
    rows = ids.select(sharding.shard_of(ids["id"], tree).alias("a"), sharding.shard_of(ids["id"], changed).alias("b"))
    moved = [(r["a"], r["b"]) for r in rows.collect() if r["a"] != r["b"]]
    assert moved and all(b in range(4, 8) or a in range(4, 8) or b < 12 for a, b in moved)
    assert not any(a < 12 <= b for a, b in moved)


def test_mix_meets_targets_and_caps(docs, empty):
    rows = mixing.mix(docs).collect()
    assert len(rows) == len(TEXTS) + 2
    taken, target = Counter(), {}
    for r in rows:
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - t) <= 1 for s, t in target.items())
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in rows))
    assert mixing.mix(empty).count() == 0
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mixed_documents(empty).count() == 0


def test_the_mix_takes_what_a_plain_walk_takes(spark):
    sizes = {i: i * 7 % 23 for i in range(400)}
    rows = [(i, "w " * n, "a" if i % 3 else "b" if i % 2 else None) for i, n in sizes.items()]
    taken = mixing.mix(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    assert len(taken) == len(rows)
    seed = xxhash.xxh64_intdigest(struct.pack("<i", 17), seed=42)
    for source in ("a", "b", None):
        members = sorted((r for r in taken if r["source"] == source), key=lambda r: number_hash(r["doc_id"], seed))
        total = sum(sizes[r["doc_id"]] for r in members)
        passes, left = divmod(math.floor(members[0]["target"] + 0.5), total)
        for r in members:
            size = sizes[r["doc_id"]]
            assert (r["size"], r["source_size"], r["taken"]) == (size, total, passes * size + min(size, left))
            left -= min(size, left)


def test_source_targets_share_what_caps_cut_off(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 90)], "source string, size bigint")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert got["a"] == 30 and got[None] == 270
    assert got["b"] == pytest.approx((2100 - 300) * 2 / 3) and got["c"] == pytest.approx((2100 - 300) / 3)


def near_groups(texts: dict[int, str | None]) -> tuple[dict, dict]:
    prints = {}
    for i, t in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 3]).encode(), 42)
                  for k in range(max(1, len(words) - 2))] if words else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    groups, changed = {i: i for i in texts}, True
    while changed:
        new = {i: min(groups[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 3) for i in texts}
        changed, groups = new != groups, new
    return prints, groups


@pytest.mark.parametrize("subtree_size", [4096, 2])
def test_near_duplicates_equal_brute_force(docs, subtree_size):
    prints, groups = near_groups(dict(enumerate(TEXTS[:8] + TEXTS[9:])))
    part = docs.where("doc_id != 8").selectExpr("if(doc_id > 8, doc_id - 1, doc_id) doc_id", "text", "size")
    got = by_id(simhash.near_duplicates(part, subtree_size=subtree_size))
    assert {i: r["component_id"] for i, r in got.items()} == groups
    assert {i: r["fp"] % (1 << 64) for i, r in got.items()} == prints


def test_one_document_of_each_near_group_stays(docs, empty):
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert len(ids) == len(set(ids)) and 0 in ids and 1 not in ids and None in ids
    assert simhash.without_near_duplicates(empty).count() == 0


def test_trie_join_connects_what_brute_force_connects(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 63, 60, dtype=np.uint64)
    near = [int(b) ^ sum(1 << int(k) for k in rng.choice(64, rng.integers(0, 6), replace=False))
            for b in base for _ in range(6)]
    values = sorted(set(near))
    links = simhash.near_links(spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values], "fp bigint"),
                               subtree_size=16)
    roots = {r["node"] % (1 << 64): r["root"] % (1 << 64) for r in connected_components(links).collect()}
    low = {v: v for v in values}
    changed = True
    while changed:
        new = {v: min(low[w] for w in values if (v ^ w).bit_count() <= 3) for v in values}
        changed, low = new != low, new
    groups = lambda m: {frozenset(v for v in values if m.get(v, v) == r) for r in {m.get(v, v) for v in values}}
    assert groups(roots) == groups(low)


def plain_distance(pattern: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        new = [i]
        for j, t in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (p != t)))
        row = new
    return min(row)


def test_bit_parallel_distance_equals_the_table():
    rng = random.Random(3)
    for _ in range(300):
        pattern = "".join(rng.choice("abc") for _ in range(rng.randint(1, 12)))
        text = "".join(rng.choice("abc") for _ in range(rng.randint(0, 30)))
        hit = decontamination.best_match(pattern, text, 3)
        want = plain_distance(pattern, text)
        assert (hit is None and want > 3) or hit[0] == want


def test_leaks_with_edits_are_found_and_clean_documents_stay(spark, docs, empty):
    item = "A lantern was left beside the mill so that nobody crossing the weir after dark would lose the path."
    edited = item.replace("lantern", "lanterm").replace("dark", "drk").upper()
    rows = [(100, f"{prose(8, 50)} {item} {prose(9, 50)}"), (101, f"{prose(8, 50)}\n{edited}"),
            (102, prose(10, 400)), (103, item[:40]), (104, None), (105, "")]
    tests = spark.createDataFrame([(1, item), (1, item), (2, None), (3, ""), (4, "the")], "item_id bigint, text string")
    texts = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in decontamination.find_leaks(texts, tests).collect()}
    assert set(found) == {(100, 1), (101, 1)}
    assert found[100, 1]["distance"] == 0 and found[101, 1]["distance"] == 2
    assert rows[0][1][found[100, 1]["start"]:found[100, 1]["end"]] == item
    assert {r["doc_id"] for r in decontamination.clean_documents(texts, tests).collect()} == {102, 103, 104, 105}
    assert decontamination.clean_documents(docs, tests).columns == docs.columns
    assert decontamination.find_leaks(docs, tests.where("item_id > 1")).count() == 0
    assert decontamination.find_leaks(empty, tests).count() == 0


def test_short_items_are_found_as_whole_words(spark):
    tests = spark.createDataFrame([(1, "Who built the mill?"), (2, "Ten old ships"), (3, "old ships")],
                                  "item_id bigint, text string")
    texts = spark.createDataFrame([(1, "Q: who built the\nmill? A miller."), (2, "often old ships sail; ten old shipsmen"),
                                   (3, "Often old ships, ten old ships."), (4, "Who build the mill?")],
                                  "doc_id bigint, text string")
    found = sorted(tuple(r) for r in decontamination.find_leaks(texts, tests).collect())
    assert found == [(1, 1, 0, 3, 22), (3, 2, 0, 17, 30)]
    assert {r["doc_id"] for r in decontamination.clean_documents(texts, tests).collect()} == {2, 4}


def test_pair_interactions_equal_the_double_sum():
    rng = np.random.default_rng(1)
    model = quality.FactorisationMachine(0.2, rng.normal(size=quality.N_FEATURES), rng.normal(size=(quality.N_FEATURES, 3)))
    numbers, values, starts = quality.features(pa.array(["a b b c", None, "", "Loud!! NOISE"]))
    raw, _ = model._raw(numbers, values, starts)
    for k in range(4):
        i, x = numbers[starts[k]:starts[k + 1]], values[starts[k]:starts[k + 1]]
        want = model.bias + (model.linear[i] * x).sum() + sum(
            model.factors[i[a]] @ model.factors[i[b]] * x[a] * x[b] for a in range(len(i)) for b in range(a))
        assert raw[k] == pytest.approx(want, rel=1e-4)
    assert raw[1] == raw[2]


def test_quality_on_held_out_documents(spark):
    good = [(i, prose(i, 40 + i % 50), 1) for i in range(300)]
    poor = [(i, " ".join(w.upper() + "!!" for w in prose(i, 40 + i % 50).split()), 0) for i in range(300, 400)]
    rows = spark.createDataFrame(good + poor, "doc_id bigint, text string, quality int")
    model = quality.train_quality_model(rows.drop("quality"), rows.select("doc_id", "quality").where(~quality.held_out()))
    scores = rows.where(quality.held_out()).select("quality", quality.quality(rows["text"], model, spark).alias("p")).collect()
    assert np.mean([(r["p"] >= 0.7) == (r["quality"] == 1) for r in scores]) > 0.95


def test_quality_of_odd_texts(spark, docs, empty):
    model = quality.train_quality_model(empty, spark.createDataFrame([], "doc_id bigint, quality int"))
    scores = [r["p"] for r in docs.select(quality.quality(docs["text"], model, spark).alias("p")).collect()]
    assert len(scores) == len(TEXTS) + 2 and all(0 <= p <= 1 for p in scores)


def test_token_files_round_trip(spark, docs, empty):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    definition = token_files.tokenizer_text()
    tokenizer = Tokenizer.from_str(definition)
    folder = token_files.run_folder(spark, "token-test")
    files = token_files.write_token_files(docs, folder, definition)
    digests = token_files.read_token_digests(files, folder).orderBy("start").collect()
    texts = sorted([(i, t or "") for i, t in enumerate(TEXTS)] + [(0, TEXTS[0]), (-1, "no id here")])
    start = 0
    for (i, text), r in zip(texts, digests, strict=True):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        assert (r["doc_id"], r["start"], r["n_tokens"]) == (None if i < 0 else i, start, len(ids))
        assert r["ids_crc32"] == zlib.crc32(ids.tobytes())
        start += len(ids)
    assert token_files.tokenized(empty).count() == 0


def test_word_encoder_equals_the_tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    definition = token_files.tokenizer_text()
    tokenizer, encoder = Tokenizer.from_str(definition), token_files.WordEncoder(definition, cached_words=5)
    texts = ["It's A.B. end... a,b, c.", "é. É, J̌ İstanbul ΑΣ. 3.5,", "x <|endoftext|>. y z\t\tq\x1cw", "",
             "日本語。 テスト, ok.,", "  two  spaces \n\n", prose(6, 500)]
    for _ in range(2):
        ids, starts = encoder.encode(pa.array(texts))
        for k, text in enumerate(texts):
            assert list(ids[starts[k]:starts[k + 1]]) == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_any_tokenizer_gives_its_own_ids(docs):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    texts = ["It's  A.B.\n\nEnd of it ...", "", None, "Ünïcode 12345", prose(6, 50)]
    for name, apart in (("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)):
        definition = token_files.tokenizer_text(os.path.join(os.environ["TOKENIZER_DIR"], name))
        assert token_files.encodes_words_apart(definition) == apart
        ids, starts = token_files._encoder(definition).encode(pa.array(texts))
        whole = Tokenizer.from_str(definition)
        assert [list(ids[a:b]) for a, b in zip(starts, starts[1:])] == [
            whole.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_text_around_the_article_of_a_main_part_stays():
    long = "<p>" + "Many words of the article itself stand here. " * 8 + "</p>"
    page = ("<body><nav><a>Menu</a></nav><main><h1>The title</h1><p>A lead.</p><p>By A. Writer</p>"
            f"<div class='ad'>Buy</div><article>{long}{long}</article></main></body>")
    blocks = html_text.main_text(page).split("\n\n")
    assert blocks[:3] == ["The title", "A lead.", "By A. Writer"] and len(blocks) == 5


def test_items_of_one_word_are_found_on_demand(spark):
    docs = spark.createDataFrame([(1, "say xylophone now"), (2, "xylophones")], "doc_id bigint, text string")
    items = spark.createDataFrame([(7, "Xylophone")], "item_id bigint, text string")
    assert decontamination.find_leaks(docs, items).count() == 0
    assert [r["doc_id"] for r in decontamination.find_leaks(docs, items, min_words=1).collect()] == [1]
    assert [r["doc_id"] for r in decontamination.clean_documents(docs, items, min_words=1).collect()] == [2]


def lines_of(text: str) -> list[bytes]:
    """Each line of a text with the white space before it."""
    data = text.encode()
    _, ends, _ = line_dedup.text_lines(np.frombuffer(data, np.uint8))
    return [data[a:b] for a, b in zip([0, *ends], ends)]


def test_repeated_passages_go_and_single_lines_stay(spark, docs, empty):
    a, b, c, d, e = (prose(s, 12).replace(".", "") for s in range(20, 25))
    rows = [(1, f"{a}\n{b}\n{c}\n{d}"), (2, f"x\n{a}\n\n{b}\n{c}\n{d}\ny"), (3, f"{a}\n{e}\n{b}"), (4, f"{a}\n{b}"),
            (5, None), (6, f"{e}\n{e}\n{e}\n{e}\n{e}")]
    got = by_id(line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")))
    assert got[1]["text"] == rows[0][1] and got[3]["text"] == rows[2][1] and got[4]["text"] == rows[3][1]
    assert got[2]["text"] == "x\ny" and got[2]["n_removed"] == 4
    assert got[5]["text"] == "" and got[6]["text"] == e
    # Passages within long lines: whole sentences, and one sentence of 60 words.
    told = f"{a}. {b}! {c}."
    endless = prose(30, 60).replace(".", "")
    rows = [(1, f"One. {told} Two.\n{endless}"), (2, f"Three. {told} Four.\nFive."), (3, f"Six. {a}. {b}!\n{c}. Seven."),
            (4, f"Eight.\n{endless}"), (5, f"{told}\nNine. {a}. {b}! Ten."), (6, " \n \t")]
    got = by_id(line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")))
    assert [got[i]["text"] for i in range(1, 7)] == [
        rows[0][1], "Three. Four.\nFive.", "Six.\n Seven.", "Eight.", f"Nine. {a}. {b}! Ten.", " \n \t"]
    assert line_dedup.without_repeated_lines(empty).count() == 0
    assert all(b"".join(lines_of(t)).split() == t.encode().split() for t in TEXTS if t)
    assert set(by_id(line_dedup.without_repeated_lines(docs))) == {*range(len(TEXTS)), None}


def test_repeated_passages_go_whatever_stands_before_them(spark):
    passage = prose(31, 120).replace(".", "")
    rows = [(0, passage)] + [(i, f"{prose(40 + i, i).replace('.', '')} {passage} {prose(60 + i, 9)}") for i in range(1, 16)]
    got = by_id(line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")))
    assert got[0]["text"] == passage
    assert all(len(got[i]["text"].split()) < i + 9 + 60 for i in range(1, 16))
    for long in (" ".join(f"w{i}" for i in range(100_000)), "same " * 1000):
        lines = lines_of(long)
        assert b"".join(lines).split() == long.encode().split()
        assert max(len(line.split()) for line in lines) < 60


def test_repeated_passages_as_in_a_plain_search(spark):
    """Made-up texts of short sentences that share passages, against a search by the words themselves."""
    rng = random.Random(5)
    sentences = [" ".join(rng.choices("red sky over old harbour while boats wait for rain".split(), k=rng.randint(1, 9)))
                 + rng.choice(".!?") for _ in range(40)]
    passages = [rng.choices(sentences, k=rng.randint(3, 7)) for _ in range(6)]
    rows = []
    for i in range(60):
        parts = [s for _ in range(rng.randint(0, 6)) for s in (rng.choice(passages) if rng.random() < 0.4 else
                                                               [rng.choice(sentences), f"number {rng.random()}."])]
        rows.append((i, "".join(p + rng.choice([" ", "\n", "  ", " \n\n"]) for p in parts)))
    places: dict[tuple, tuple[int, int]] = {}
    expected = {}
    for i, text in rows:
        lines = [line.split() for line in re.split(r"(?<=[.!?])\s+|\n", text) if line.strip()]
        gone = set()
        for at in range(len(lines) - 2):
            if places.setdefault(tuple(map(tuple, lines[at:at + 3])), (i, at)) != (i, at):
                gone |= {at, at + 1, at + 2}
        expected[i] = ([w for at, line in enumerate(lines) if at not in gone for w in line], len(gone))
    got = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4))
    assert {r["doc_id"]: (r["text"].split(), r["n_removed"]) for r in got.collect()} == expected
    assert sum(n for _, n in expected.values()) > 100


def test_fingerprint_likeness_follows_weighted_jaccard(spark, docs, empty):
    texts = {i: (prose(i // 2, 150), prose(i // 2, 100 + i) + " " + prose(99 - i, i)) for i in range(60)}
    rows = spark.createDataFrame([(i, *t) for i, t in texts.items()], "doc_id bigint, text string, edited string")
    near = weighted_sampling.likeness(F.col("signature"), F.col("edited_signature"))
    error = []
    for i, r in by_id(weighted_sampling.version_signatures(rows, ["doc_id"]).select("doc_id", near.alias("near"))).items():
        x, y = (Counter(t.split()) for t in texts[i])
        error.append(r["near"] - sum((x & y).values()) / sum((x | y).values()))
    assert len(error) == 60 and abs(np.mean(error)) < 0.03 and np.sqrt(np.mean(np.square(error))) < 0.13
    odd = by_id(weighted_sampling.version_signatures(
        docs.where("doc_id > 0").withColumn("edited", F.col("text")), ["doc_id"]))
    assert len(odd) == len(TEXTS) - 1 and all(r["signature"] == r["edited_signature"] for r in odd.values())
    assert odd[3]["signature"] == odd[4]["signature"] != odd[1]["signature"]
    assert weighted_sampling.version_signatures(empty.withColumn("edited", F.col("text")), ["doc_id"]).count() == 0


def test_personal_data_equals_plain_patterns(spark, docs, empty):
    texts = ["mail a.b@c.example.org, or x@y.zz_q@w.vv and a@b", "1.2.3.4.5 300.1.1.1 0001.2.3.255 1.2.3",
             "card 4111 1111 1111 1111 and 4111-1111-1111-1112, 12345678901234567890", "+1 (017) 555-7713. +12 34",
             "é😀 +44 20 7946 0958 é a@b.cc", "9" * 50_000 + " " + "a." * 20_000, "IBAN GB82 WEST 1234 5698 7654 32 ok",
             "tel 0171 555 7713", "", None, "4111111111111111 4111111111111111",
             "Call me, tel (212) 555-7713"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = by_id(personal_data.find_personal_data(rows))

    def luhn(s: str) -> bool:
        return sum(sum(map(int, str(int(c) * (1 + i % 2)))) for i, c in enumerate(reversed(s))) % 10 == 0
    plain = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(d := re.sub(r"\D", "", m)) <= 19 and luhn(d)),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub(r"\D", "", m)) <= 15)}
    for i, text in enumerate(texts):
        if i == 5:
            continue
        for kind, (pattern, valid) in plain.items():
            want = [(m.start(), m.end()) for m in re.finditer(pattern, text or "") if valid(m[0])]
            assert [(s["start"], s["end"]) for s in got[i][kind]] == want, (i, kind)
    assert len(got[6]["iban"]) == 1 and len(got[7]["local_phone"]) == 1 and not got[3]["local_phone"]
    assert [(s["start"], s["end"]) for s in got[11]["local_phone"]] == [(13, 27)]
    assert personal_data.find_personal_data(docs).count() == len(TEXTS) + 2
    assert personal_data.find_personal_data(empty).count() == 0


PAGE = """<html><head><title>T</title><style>p{}</style><script>var a="<p>no</p>";</script></head><body>
<nav><ul><li><a href=x>Home</a></li><li><a>News</a></li></ul></nav><div class="ad">Buy this very good thing now.</div>
<article><header>By A</header><h1>On   mills</h1><p><b>First &amp; longest paragraph of the article, with
 many words in it.<br><p>Short.</p><ul><li>One point of the list</li></ul><form>Sign up <input></form>
<p>The end of the article follows here &eacute;.</p><div class="comments"><p>Reader says a lot of words about it.</p></div>
</article><aside>Also read that</aside><footer>&copy; site</footer></body></html>"""


def test_main_text_of_pages(spark):
    want = ("On mills\n\nFirst & longest paragraph of the article, with many words in it.\n\nShort.\n\n"
            "One point of the list\n\nThe end of the article follows here é.")
    assert html_text.main_text(PAGE) == want
    assert [html_text.main_text(x) for x in (None, "", "<p>", "<!-- a --><nav>x</nav>")] == [""] * 4
    assert html_text.main_text("<div><p>Plain page with text</p>") == "Plain page with text"
    long = " ".join(["word"] * 200)
    cut = f"<article><p>{long}</p><div class='ad'>Buy</div><p>a</p><p>b</p><p>c</p><p>d</p><p>e</p><p>f</p><p>g</p></article>"
    assert html_text.main_text(cut) == "\n\n".join([long, *"abcdefg"])
    assert html_text.main_text("<article>" * 2000 + "deep " * 5000) == ("deep " * 5000).strip()
    pages = spark.createDataFrame([(1, "u", PAGE, "x"), (2, None, None, None)], "page_id bigint, url string, html string, text string")
    assert [r["n_chars"] for r in html_text.extract_pages(pages).orderBy("page_id").collect()] == [len(want), 0]


def test_text_goes_on_after_a_left_out_part():
    body, closing = [f"{k} " + "word " * 60 for k in range(6)], ["Closing line of forty characters, as here."] * 3
    paragraphs = lambda texts: "".join(f"<p>{t}</p>" for t in texts)
    want = "\n\n".join(t.strip() for t in body + closing)
    for left_out in ("<div class='ad'>Buy</div>", "<aside>Also</aside>", "<form>Sign up</form>"):
        for part in ("{}", "<body><div>{}</div></body>"):
            assert html_text.main_text(part.format(paragraphs(body) + left_out + paragraphs(closing))) == want
    links = "<div>" + "<a>Link</a> " * 9 + "</div>"
    assert html_text.main_text(f"<div>{paragraphs(body)}</div><nav>x</nav>{links * 4}") == "\n\n".join(t.strip() for t in body)


def test_marked_names_hide_neither_articles_nor_their_sections():
    story = "<p>The story of the mill is told here.</p>"
    text = "The story of the mill is told here."
    for wrapper in ("content-sidebar-wrap", "has-sidebar", "sidebar", "widget"):
        for tag in ("article", "main"):
            assert html_text.main_text(f"<div class='{wrapper}'><{tag}>{story}</{tag}></div>") == text
    teaser = "<article><p>Read on</p></article>"
    assert text in html_text.main_text(f"<div class='widget'><main>{story}</main></div>{teaser}")
    sections = "<section id='related-work'><p>Work of others.</p></section><h2 id='social-impact'>Impact</h2><h2 id='notice'>Notice</h2>"
    assert html_text.main_text(f"<article>{story}{sections}</article>") == f"{text}\n\nWork of others.\n\nImpact\n\nNotice"
    for name in ("ad", "ad-slot", "post-comments", "comment-list", "site-header", "share-buttons", "x related"):
        other = f"<div class='{name}'><p>Something else.</p><article>A reader's words.</article></div>"
        assert html_text.main_text(f"<article>{story}{other}{story}</article>{other}") == f"{text}\n\n{text}"


def test_every_stage_of_the_pipeline_takes_effect(spark, sf0001):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    written = corpus_pipeline.run(spark, sf0001).orderBy("start").collect()
    assert written and written[0]["start"] == 0
    assert all(a["start"] + a["n_tokens"] == b["start"] for a, b in zip(written, written[1:]))
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    good = quality.good_documents(docs, spark, sf0001).checkpoint()
    group = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(good).collect()}
    kept = {r["doc_id"] for r in written}
    assert kept <= group.keys()
    assert len({group[i] for i in kept}) == len(kept)
    benchmark = spark.read.parquet(f"{sf0001}/benchmark.parquet")
    assert not kept & {r["doc_id"] for r in decontamination.find_leaks(good, benchmark).collect()}
    copies = Counter(r["doc_id"] for r in written)
    assert max(copies.values()) <= mixing.MOST_REPEATS
