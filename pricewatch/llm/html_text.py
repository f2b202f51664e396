"""Main text of web pages by the ratio of text to tags.

The standard parser streams a page's events. Every block (heading, paragraph,
list item, ...) is a line with its text and its number of tags. The ratio of
text to tags is smoothed with a Gaussian over neighbouring lines; runs of
lines that rise above a threshold are the content. Lines inside menus,
headers, footers, sidebars, notices, adverts, forms and comments are left out
and end a run, unless the text goes on in the same part of the page. A marked
article is one run, with the text of the main part around it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.llm.common import read_table
from pricewatch.session import ship_package

BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split())
SKIPPED = frozenset("""aside button datalist dialog footer form head header iframe menu nav noscript object
    script select style svg template textarea title""".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Names in a class, id or role that mark a part as something else than the article:
# such words alone or with words that say nothing of the content ("ad-slot", not "related-work").
_MARK = (r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|disqus|footer|header|masthead|"
         r"menu|modal|nav\w*|newsletter|notice|popup|promo\w*|related|repl(?:y|ies)|share|sharing|sidebar|social|sponsor\w*|"
         r"subscribe|toolbar|widget)")
_NEUTRAL = (r"(?:\d+|area|articles?|bar|block|body|bottom|box|buttons?|consent|container|form|global|icons?|inner|items?|left|"
            r"links?|list|main|outer|page|panel|posts?|primary|right|secondary|section|site|slot|thread|top|unit|wrap|wrapper)")
MARKED = re.compile(rf"(?<!\S)(?:{_NEUTRAL}[_-]+)*{_MARK}(?:[_-]+(?:{_MARK}|{_NEUTRAL}))*(?!\S)", re.I)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Blocks that divide a page into parts; the others stand within a text.
PARTS = frozenset("html body div section center details fieldset td".split())
SIGMA = 1.5
THRESHOLD = 0.5


class PageLines(HTMLParser):
    """Collects the lines of a page: text, number of tags, run number and place.

    The place is 2 in an article, 1 in an article that stands in a part marked
    as something else, and 0 outside.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, int]] = []
        self.open: list[tuple[str, bool, bool, int, int]] = []
        self.runs: dict[int, int] = {}
        self.skipping = self.marked = self.freed = self.articles = self.parts = self.tags = 0
        self.parted = False
        self.led: set[int] = set()
        self.text: list[str] = []

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            part = self.open[-1][3] if self.open else 0
            if part not in self.runs:
                self.runs[part] = part if self.parted or not self.lines else self.lines[-1][2]
            self.parted = False
            self.lines.append((text, max(1, self.tags), self.runs[part],
                               0 if not self.articles else 1 if self.freed else 2))
        self.text, self.tags = [], 0

    def _end_run(self) -> None:
        """End the line, and the run unless the part of the page it stands in goes on."""
        self.end_line()
        self.parted = True

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.end_line()
        self.tags += 1
        if tag == "br":
            self.text.append(" ")
        if tag in EMPTY:
            return
        # The id of a heading, or of a section of an article, is a target for links and names its topic.
        named = ("class", "role") if tag in HEADINGS or tag == "section" and self.articles else ("class", "id", "role")
        marks = " ".join(v for k, v in attrs if k in named and v)
        skipped = tag in SKIPPED
        marked = not skipped and tag not in ("html", "body", "article", "main") and bool(MARKED.search(marks))
        article = tag in ("article", "main") and not self.skipping
        if skipped or marked or article:
            self._end_run()
        # An article is read even where a marked part holds it.
        freed = self.marked if article else 0
        self.skipping += skipped
        self.marked += marked - freed
        self.freed += freed if tag == "article" else 0
        self.articles += article
        part = self.open[-1][3] if self.open else 0
        if tag == "article" and self._leads(part):
            self.led.add(part)
        elif article or tag in PARTS and not self.articles:
            self.parts += 1
            part = self.parts
        self.open.append((tag, skipped, article, part, marked - freed))

    def _leads(self, part: int) -> bool:
        """Whether an article that opens here is the first of the main part around it.

        Its title or lead may stand in the main part, so the two share a run.
        """
        around = next((tag for tag, _, article, _, _ in reversed(self.open) if article), None)
        return around == "main" and part not in self.led and not (self.skipping or self.marked or self.freed)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in EMPTY:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.end_line()
        self.tags += 1
        if tag not in BLOCKS and tag not in SKIPPED:
            # An inline tag closes nothing beyond its own block.
            for k in range(len(self.open) - 1, -1, -1):
                if self.open[k][0] == tag:
                    self._close(k)
                    return
                if self.open[k][0] in BLOCKS:
                    return
            return
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                self._close(k)
                return

    def _close(self, place: int) -> None:
        for tag, skipped, article, _, marked in self.open[place:]:
            if skipped or article or marked:
                self._end_run()
            self.skipping -= skipped
            self.articles -= article
            self.marked -= marked
            self.freed += min(marked, 0) if tag == "article" else 0
        del self.open[place:]

    def handle_data(self, data):
        if not self.skipping and not self.marked:
            self.text.append(data)

    def close(self):
        super().close()
        self.end_line()


def smoothed(values: np.ndarray, sigma: float = SIGMA) -> np.ndarray:
    """Gaussian average over neighbouring lines."""
    reach = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    weights = np.convolve(np.ones(len(values)), kernel)[reach:reach + len(values)]
    return np.convolve(values, kernel)[reach:reach + len(values)] / weights


def main_text(html: str | None) -> str:
    """The article of a page, a blank line between its blocks; empty without any text.

    A run of lines counts as content when its smoothed ratio of text to tags
    reaches a share of the page's highest. It is taken whole, so short
    paragraphs of an article stay. Where the page marks its article, runs
    outside it are left out. Articles within comments, sidebars and the like
    are taken where the page has no other.
    """
    if not html:
        return ""
    page = PageLines()
    page.feed(html)
    page.close()
    if not page.lines:
        return ""
    place = max(x[3] for x in page.lines)
    lines = [x for x in page.lines if x[3] == place]
    ratio = smoothed(np.array([len(text) / tags for text, tags, _, _ in lines]))
    content = {run for (_, _, run, _), r in zip(lines, ratio) if r >= THRESHOLD * ratio.max()}
    return "\n\n".join(text for text, _, run, _ in lines if run in content)


def page_text(html: Column, spark: SparkSession) -> Column:
    """Main text of a column of pages."""
    ship_package(spark)

    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(main_text, na_action=None).astype(object)
    return F.pandas_udf(of_batches, "string")(html)


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page; null and empty pages have an empty text."""
    return (pages.select("page_id", "url", page_text(F.col("html"), pages.sparkSession).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("bigint")))


def run_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all stored pages."""
    return extract_pages(read_table(spark, tables_dir, "pages"))
