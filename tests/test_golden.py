"""Small hand-built markets and texts with known answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricewatch.functions.prices import group_thousands, parse_price_text
from pricewatch.functions.search import model_token
from pricewatch.functions.titles import title_feature_columns
from pricewatch.plans import common, prices
from pricewatch.sources.tables import PRICE_HISTORY, PRODUCTS

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


@pytest.fixture()
def small_market(spark):
    products = spark.createDataFrame([
        (1, "MSI GeForce RTX 4060 VENTUS 8 ГБ", "https://shop.example/product/1", None, None),
        (2, "Palit RTX 4060 Ti Dual 16 ГБ", "https://shop.example/product/2", None, None),
        (3, "GIGABYTE RTX 5070 EAGLE 12ГБ", "https://shop.example/product/3", None, None),
        (4, "ASUS RTX 5090 ROG, 48 ГБ", "https://shop.example/product/4", None, None),
        (5, "Gainward RTX 5070Ti Phoenix", "https://shop.example/product/5", None, None),
        (6, "ZOTAC RTX 5080 SOLID 16 ГБ", "https://shop.example/product/6", None, None),
    ], PRODUCTS)
    history = spark.createDataFrame([
        (1, 40000, ts("2024-01-01 12:00:00"), 1),
        (1, 30000, ts("2024-01-05 12:00:00"), 2),
        (1, 35000, ts("2024-01-10 09:00:00"), 3),
        (2, 50000, ts("2024-01-01 12:00:00"), 4),
        (2, 45000, ts("2024-01-09 12:00:00"), 5),
        (3, 60000, ts("2024-01-10 10:00:00"), 6),
        (3, 58000, ts("2024-01-10 10:00:00"), 7),
        (4, 250000, ts("2024-01-02 12:00:00"), 8),
        (4, 250000, ts("2024-01-09 11:59:59"), 9),
        (5, 60005, ts("2024-01-10 11:00:00"), 10),
    ], PRICE_HISTORY)
    return products, history


AS_OF = "2024-01-10 12:00:00"


def test_latest_prices(small_market):
    _, history = small_market
    got = {r.product_id: r.price for r in common.latest_prices(history).collect()}
    assert got == {1: 35000, 2: 45000, 3: 58000, 4: 250000, 5: 60005}


def test_price_drops(small_market):
    products, history = small_market
    got = [(r.product_id, r.discount) for r in
           prices.price_drops(history, products).orderBy("rank").collect()]
    assert got == [(1, 10000), (2, 5000), (3, 2000)]


TITLES = [
    ("MSI GeForce RTX 4060 VENTUS 8 ГБ", "MSI", "4060", 0, 8),
    ("Palit RTX 4060 Ti Dual 16 ГБ", "Palit", "4060", 1, 16),
    ("GIGABYTE RTX 5070 EAGLE 12ГБ", "Gigabyte", "5070", 0, 12),
    ("Gainward RTX 5070Ti Phoenix", "Other", "5070", 0, 8),
    ("ASUS RTX 5090 vs MSI 4060 32 ГБ", "MSI", "5090", 0, 32),
    ("zotac RTX 3050 6 гб", "ZOTAC", "Unknown", 0, 8),
    ("KFA2 RTX 5070 Ti, 16 GB", "KFA2", "5070", 0, 8),
    ("Ноутбук ASUS 32 ГБ RTX 5080 16 ГБ", "ASUS", "5080", 0, 32),
    ("Colorful N50800 12 ГБ TI", "Colorful", "5080", 1, 12),
    ("", "Other", "Unknown", 0, 8),
    ("ti", "Other", "Unknown", 1, 8),
    ("MSI 99999999999 ГБ", "MSI", "Unknown", 0, 8),
]


def test_title_features(spark):
    df = spark.createDataFrame([(t,) for t, *_ in TITLES], "product_name string")
    got = df.withColumns(title_feature_columns(F.col("product_name"))).collect()
    assert [(r.product_name, r.brand, r.series, r.is_ti, r.vram_gb) for r in got] == TITLES


PRICE_TEXTS = [
    ("32 999 ₽", 32999), ("45 000₽\n", 45000), ("0 ₽", 0), ("32 999 ₽ 35 999", 3299935999),
    ("32 999 ₽\n35 999", None), ("32 999 ₽", None), ("от 32 999 ₽", None),
    ("1 299,50 ₽", None), ("-5", None), ("", None), (None, None), ("１２３", None),
    ("99999999999999999999", None), ("  \t 77 ₽  ", 77), ("Нет в наличии", None),
]


def test_price_text(spark):
    df = spark.createDataFrame(PRICE_TEXTS, "t string, want bigint")
    got = df.select("want", parse_price_text(F.col("t")).alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_model_token(spark):
    df = spark.createDataFrame([("RTX 5070 Ti",), (" rtx  4070 ",), ("Видеокарта",), ("",)], "t string")
    assert [r[0] for r in df.select(model_token(F.col("t"))).collect()] == ["5070", "4070", None, None]


def test_group_thousands(spark):
    df = spark.createDataFrame([(0,), (999,), (1000,), (1299999,)], "p bigint")
    got = [r[0] for r in df.select(group_thousands(F.col("p"))).collect()]
    assert got == ["0", "999", "1 000", "1 299 999"]


def test_price_outliers_flags(spark):
    from pricewatch.plans.quality import price_outliers
    history = spark.createDataFrame(
        [(1, p, ts("2024-01-01 00:00:00") + dt.timedelta(hours=i), i)
         for i, p in enumerate([100, 100, 100, 100, 0, 50, 1000, 100, None])],
        PRICE_HISTORY)
    got = {(r.seq, r.reason) for r in price_outliers(history).collect()}
    assert got == {(4, "zero"), (5, "low"), (6, "high")}


def test_canonical_links(spark):
    from pricewatch.plans.quality import canonical_link
    df = spark.createDataFrame([("https://Shop.Example/p/1/",), ("http://shop.example/p/1?utm_source=x",),
                                ("https://shop.example/p/1#top",), ("https://shop.example/p/2",)], "link string")
    got = [r[0] for r in df.select(canonical_link(F.col("link"))).collect()]
    assert got == ["shop.example/p/1"] * 3 + ["shop.example/p/2"]
