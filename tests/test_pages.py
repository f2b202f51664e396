"""Card extraction from stored pages: layout rules, odd markup, and a round trip."""

from __future__ import annotations

import datetime as dt
import html as html_lib

from pyspark.sql import functions as F

from pricewatch.plans import pages
from pricewatch.sources.html_cards import parse_cards
from pricewatch.sources.tables import LISTING_PAGES

BASE = "https://shop.example/search"

PAGE = """
<div class="catalog-products">
<div class="catalog-product wide">
  <a class="catalog-product__name" href="/product/1"><span>MSI RTX 4060 8 ГБ</span></a>
  <div class="product-buy__price">32&nbsp;999 ₽</div>
</div>
<div class="catalog-product"><a class="catalog-product__name" href="/product/2">Palit RTX 4060 Ti</a></div>
<div class="catalog-product">
  <a class="catalog-product__name" href="/product/3">Кабель HDMI</a>
  <div class="product-buy__price">499 ₽</div>
</div>
<div class="catalog-product"><div class="product-buy__price">1 ₽</div></div>
<!-- <div class="catalog-product"><a class="catalog-product__name" href="/x">old</a></div> -->
<script>var s = '<div class="catalog-product"><a class="catalog-product__name">js</a></div>';</script>
</div>
"""


def test_cards_follow_the_layout():
    cards = parse_cards(PAGE, BASE)
    assert [c["position"] for c in cards] == [1, 2, 3, 4]
    assert [c["product_name"] for c in cards] == ["MSI RTX 4060 8 ГБ", "Palit RTX 4060 Ti",
                                                   "Кабель HDMI", None]
    assert cards[0]["link"] == "https://shop.example/product/1"
    assert cards[0]["price_text"] == "32 999 ₽"
    assert cards[1]["price_text"] is None
    assert [c["has_name"] for c in cards] == [True, True, True, False]


def test_truncated_card_is_dropped():
    cut = PAGE[: PAGE.index("Кабель")]
    cards = parse_cards(cut, BASE)
    assert [c["position"] for c in cards] == [1, 2]


def test_nested_markup_and_entities():
    page = ('<div class="catalog-product"><a class="catalog-product__name" href="p?a=1&amp;b=2">'
            '<span>ASUS <b>RTX</b>&nbsp; 5090 &quot;ROG&quot;</span>\n </a>'
            '<div class="product-buy__price"><s>99 ₽</s>89 ₽</div></div>'
            '<div class="catalog-products"><a class="catalog-product__name">not a card</a></div>')
    cards = parse_cards(page, "https://shop.example/a/b")
    assert len(cards) == 1
    assert cards[0]["product_name"] == 'ASUS RTX 5090 "ROG"'
    assert cards[0]["link"] == "https://shop.example/a/p?a=1&b=2"
    assert cards[0]["price_text"] == "99 ₽89 ₽"


def test_card_inside_a_card():
    page = ('<div class="catalog-product"><div class="catalog-product">'
            '<a class="catalog-product__name" href="/1">inner</a></div>'
            '<a class="catalog-product__name" href="/2">outer</a>'
            '<div class="product-buy__price">5 ₽</div></div>')
    outer, inner = parse_cards(page, BASE)
    assert (outer["position"], inner["position"]) == (1, 2)
    # The first title inside the outer card is the inner card's.
    assert outer["product_name"] == inner["product_name"] == "inner"
    assert (outer["price_text"], inner["price_text"]) == ("5 ₽", None)


def test_title_inside_the_price_and_price_inside_the_title():
    title, price = '<a class="catalog-product__name" href="/1">MSI {}</a>', '<div class="product-buy__price">9 ₽ {}</div>'
    page = "".join(f'<div class="catalog-product">{x}</div>' for x in (
        price.format(title.format("")), title.format(price.format(""))))
    assert [(c["product_name"], c["price_text"]) for c in parse_cards(page, BASE)] == [
        ("MSI", "9 ₽ MSI"), ("MSI 9 ₽", "9 ₽")]


def _render(rows) -> str:
    body = "".join(
        f'<div class="catalog-product"><a class="catalog-product__name" href="{html_lib.escape(link)}">'
        f"{html_lib.escape(name)}</a>"
        + (f'<div class="product-buy__price">{html_lib.escape(price)}</div>' if price else "")
        + "</div>\n"
        for name, link, price in rows)
    return f'<div class="catalog-products">{body}</div>'


def test_round_trip_through_rendered_pages(spark):
    when = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    page_rows = [
        [("MSI RTX 4060 <OC>", "https://shop.example/p/1", "32 999 ₽"),
         ("Palit  RTX 5070", "https://shop.example/p/2", None)],
        [("Zotac & Co RTX 5080", "https://shop.example/p/3", "100 ₽")],
    ]
    pages_df = spark.createDataFrame(
        [("RTX 4060", f"{BASE}?p={i}", _render(rows), when) for i, rows in enumerate(page_rows)]
        + [("RTX 4060", f"{BASE}?p=0", _render(page_rows[0]), when)],   # the same page stored twice
        LISTING_PAGES)
    got = sorted((r.url, r.position, r.product_name, r.link, r.price_text)
                 for r in pages.extract_listings(pages_df).collect())
    want = sorted((f"{BASE}?p={i}", j + 1, " ".join(name.split()), link, price)
                  for i, rows in enumerate(page_rows) for j, (name, link, price) in enumerate(rows))
    assert got == want


def test_cards_per_term_counts_distinct_pages(spark):
    when = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    pages_df = spark.createDataFrame(
        [("RTX 4060", BASE + "?p=1", PAGE, when), ("RTX 4060", BASE + "?p=1", PAGE, when),
         ("RTX 5090", BASE + "?p=2", "<p>Ничего не найдено</p>", when)], LISTING_PAGES)
    got = {r.search_term: (r.pages, r.cards, r.named_cards, r.priced_cards)
           for r in pages.cards_per_term(pages_df).collect()}
    assert got == {"RTX 4060": (1, 4, 3, 2), "RTX 5090": (1, 0, 0, 0)}


def test_stored_pages_extract(spark, sf0001):
    df = pages.run_extract_listings(spark, sf0001)
    assert df.count() > 0
    assert df.where(F.col("link").isNull() | ~F.col("link").startswith("http")).count() == 0
    assert df.groupBy("url", "position").count().where("count > 1").count() == 0


def test_a_worker_gets_pages_in_small_batches_and_parses_each_once(spark, capsys):
    stored = spark.createDataFrame([("RTX 4060", BASE, PAGE, dt.datetime(2025, 7, 1))], LISTING_PAGES)
    pages.extract_listings(stored).explain()
    plan = capsys.readouterr().out
    assert plan.count("BatchEvalPython") == 1 and "InPandas" not in plan


def test_counting_cards_parses_each_page_once(spark, capsys):
    stored = spark.createDataFrame([("RTX 4060", BASE, PAGE, dt.datetime(2025, 7, 1))], LISTING_PAGES)
    pages.cards_per_term(stored).explain()
    plan = capsys.readouterr().out
    assert plan.count("BatchEvalPython") == 1 and "InPandas" not in plan
