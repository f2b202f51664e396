"""Product cards read from stored search result pages.

A page is parsed with the standard library's HTML parser inside a Python
function: pages stay on the executors that read them, and each page becomes
one row holding the list of its cards. Spark's XML functions cannot
read real-world HTML, and no other HTML library is needed for this layout.

A card is an element whose class list holds ``catalog-product`` as a whole
word. Its title and link come from the first ``a.catalog-product__name``
inside it, its price text from the first ``div.product-buy__price``. Text is
the element's text nodes joined in document order, entities decoded, white
space runs (no-break spaces included) collapsed to one space and trimmed;
links are made absolute against the page URL. Markup in comments and
scripts is not parsed as elements, and a card whose closing tag never comes
(a truncated page) is dropped.
"""

from __future__ import annotations

from html.parser import HTMLParser
from urllib.parse import urljoin

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_package

CARD_CLASS = "catalog-product"
NAME_CLASS = "catalog-product__name"
PRICE_CLASS = "product-buy__price"

# Elements that never have a closing tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split())

CARD = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("price_text", T.StringType()),
    T.StructField("has_name", T.BooleanType()),
    T.StructField("has_price", T.BooleanType()),
])

PAGE_CARDS = T.StructType([
    T.StructField("search_term", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("observed_at", T.TimestampType()),
    T.StructField("cards", T.ArrayType(CARD)),
])


def _clean(parts: list[str]) -> str:
    return " ".join("".join(parts).split())


class _CardParser(HTMLParser):
    """Collects complete cards with their title link, href and price text.

    Cards may hold cards, and a title or price block may hold the other: each
    open element knows the card and the text that end with it.
    """

    def __init__(self, classes: tuple[str, str, str]):
        super().__init__(convert_charrefs=True)
        self.card_class, self.name_class, self.price_class = classes
        self.stack: list[tuple[str, dict | None, list[str] | None]] = []
        self.cards: list[dict] = []
        self.open_cards: list[dict] = []
        self.texts: list[list[str]] = []
        self.count = 0

    @staticmethod
    def _classes(attrs) -> list[str]:
        for key, value in attrs:
            if key == "class" and value:
                return value.split()
        return []

    def handle_starttag(self, tag, attrs):
        if tag in VOID_ELEMENTS:
            return
        classes = self._classes(attrs)
        part = ("name" if tag == "a" and self.name_class in classes
                else "price" if tag == "div" and self.price_class in classes else None)
        waiting = [c for c in self.open_cards if c[part] is None] if part else []
        text = [] if waiting else None
        for c in waiting:
            c[part] = text
            if part == "name":
                c["href"] = dict(attrs).get("href")
        if waiting:
            self.texts.append(text)
        card = None
        if self.card_class in classes:
            self.count += 1
            card = {"position": self.count, "name": None, "href": None, "price": None}
            self.open_cards.append(card)
        self.stack.append((tag, card, text))

    def handle_startendtag(self, tag, attrs):
        if tag not in VOID_ELEMENTS:
            self.handle_starttag(tag, attrs)
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in VOID_ELEMENTS or all(t != tag for t, _, _ in self.stack):
            return
        # Close up to the matching open element, as browsers do for unclosed children.
        while True:
            top, card, text = self.stack.pop()
            if text is not None:
                self.texts.pop()
            if card is not None:
                self.cards.append(self.open_cards.pop())
            if top == tag:
                break

    def handle_data(self, data):
        for text in self.texts:
            text.append(data)


def parse_cards(html: str | None, base_url: str | None,
                classes: tuple[str, str, str] = (CARD_CLASS, NAME_CLASS, PRICE_CLASS)) -> list[dict]:
    """Complete cards of one page, in document order."""
    if not html:
        return []
    parser = _CardParser(classes)
    parser.feed(html)
    out = []
    for c in sorted(parser.cards, key=lambda c: c["position"]):
        href = c["href"]
        link = urljoin(base_url or "", href) if href is not None else None
        out.append({
            "position": c["position"],
            "product_name": None if c["name"] is None else _clean(c["name"]),
            "link": link,
            "price_text": None if c["price"] is None else _clean(c["price"]),
            "has_name": c["name"] is not None,
            "has_price": c["price"] is not None,
        })
    return out


def page_cards(pages: DataFrame, classes: tuple[str, str, str] = (CARD_CLASS, NAME_CLASS,
                                                                  PRICE_CLASS),
               partitions: int | None = None) -> DataFrame:
    """One row per stored page with the list of its complete cards.

    Pages are parsed where they are read, so page bodies are not shuffled. For
    a few large files that the scan cannot split, ``partitions`` deals the
    pages out over that many tasks first.
    """

    ship_package(pages.sparkSession)
    # Rows reach a plain function a hundred at a time, so a worker never holds
    # more pages than that. Marked so that no filter makes Spark parse a page twice.
    cards = F.udf(lambda html, url: parse_cards(html, url, classes), PAGE_CARDS["cards"].dataType,
                  useArrow=False).asNondeterministic()
    rows = pages.select("search_term", "url", "observed_at", "html")
    if partitions:
        rows = rows.repartition(partitions, "url")
    return rows.select("search_term", "url", "observed_at", cards("html", "url").alias("cards"))
