"""Extract the main text of web pages by the text and punctuation on each tag path.

Running text stands on few tag paths, and each node there holds much text
with much punctuation; menus and notices spread little text over many nodes.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyflow.llm.columns import pack, unpack
from tidyflow.sources.tables import read_table

#: Elements without content, which have no end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand inside a line of text.
INLINE = set(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
    "select small span strike strong sub sup textarea time tt u var".split()
)
#: Elements that may stand in the page's head; any other ends it, as its end tag may be left out.
IN_HEAD = set("base link meta noscript script style template title".split())
#: Elements that never hold article text.
LEFT_OUT = set(
    "head title script style noscript template nav footer aside button select textarea input iframe object "
    "svg canvas audio video menu dialog".split()
)
#: Words in class, id or role that mark page furniture, adverts, notices and reader comments.
FURNITURE = set(
    "ad ads adbox advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies discussion disqus footer gdpr header login masthead menu "
    "modal nav navbar navigation newsletter notice notices pagination pager popup promo related replies search "
    "share sharing sidebar signup skip social sponsor sponsored sponsors subscribe subscription toolbar widget".split()
)
#: Of these, the words for what readers wrote, which can be longer than the article.
REPLIES = set("comment comments discussion disqus replies".split())
#: Words that make a class name speak of a layout or a state, such as has-sidebar or comments-open.
STATES = set("closed disabled enabled has hide no open show with without".split())
#: Words that make a header the article's own, such as entry-header.
OF_ARTICLE = set("article content entry post story".split())
#: Elements that hold a whole article, whatever their class.
ARTICLE = {"article", "main"}
#: An element that ends an open one of these when it starts.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
LISTS = {"ul", "ol", "dl", "table"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PUNCTUATION = re.compile(r"[.,;:!?…。、，؛،]")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")


@dataclass
class Element:
    tag: str
    number: int
    left_out: bool
    ends_text: bool


@dataclass
class Block:
    """A run of text that no block element interrupts."""

    path: tuple[str, ...]
    inside: tuple[int, ...]
    text: str
    linked: int


@dataclass
class Page:
    blocks: list[Block] = field(default_factory=list)
    articles: set[int] = field(default_factory=set)
    named: dict[int, set[str]] = field(default_factory=dict)


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.page = Page()
        self.open: list[Element] = []
        self.parts: list[str] = []
        self.linked = 0
        self.count = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            outer = [e for e in self.open if e.tag not in INLINE]
            self.page.blocks.append(
                Block(tuple(e.tag for e in outer), tuple(e.number for e in outer), text, self.linked)
            )
        self.parts, self.linked = [], 0

    def close_from(self, place: int) -> None:
        if any(e.ends_text for e in self.open[place:]):
            self.end_block()
        del self.open[place:]

    def is_left_out(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in LEFT_OUT or tag == "header" and not self.in_article():
            return True
        values = dict(attrs)
        return "hidden" in values or values.get("aria-hidden") == "true"

    def in_article(self) -> bool:
        return any(e.tag in ARTICLE for e in self.open)

    def furniture_words(self, tag: str, attrs: list[tuple[str, str | None]]) -> set[str]:
        """The words in the element's names that mark furniture."""
        within = self.in_article()
        if tag in ARTICLE and not within or tag in ("html", "body") or tag in INLINE:
            return set()
        values, found = dict(attrs), {"form"} & {tag}
        for name in " ".join(values.get(a) or "" for a in ("class", "id", "role")).split():
            parts = {part.lower() for part in NAME_PART.findall(name)}
            if not parts & STATES:
                found |= parts & FURNITURE - ({"header"} if within or parts & OF_ARTICLE else set())
        return found

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open and self.open[-1].tag == "head" and tag not in IN_HEAD:
            self.close_from(len(self.open) - 1)
        if tag in VOID:
            self.parts.append(" " if tag != "wbr" else "")
            return
        within = bool(self.open and self.open[-1].left_out)
        ends_text = tag not in INLINE and not within
        if ends_text:
            self.end_block()
            ended = ENDS.get(tag, set()) | {"p"}
            for place in range(len(self.open) - 1, -1, -1):
                if self.open[place].tag in ended:
                    self.close_from(place)
                    break
                if self.open[place].tag not in INLINE and (tag not in ENDS or self.open[place].tag in LISTS):
                    break
        self.count += 1
        left_out = within or self.is_left_out(tag, attrs)
        if not left_out and (words := self.furniture_words(tag, attrs)):
            self.page.named[self.count] = words
        self.open.append(Element(tag, self.count, left_out, ends_text))
        if tag in ARTICLE and not left_out:
            self.page.articles.add(self.count)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for place in range(len(self.open) - 1, -1, -1):
            if self.open[place].tag == tag:
                self.close_from(place)
                return
            if tag in INLINE and self.open[place].tag not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1].tag == "head" and data.strip():
            self.close_from(len(self.open) - 1)
        if self.open and self.open[-1].left_out:
            return
        self.parts.append(data)
        if any(e.tag == "a" for e in self.open):
            self.linked += len("".join(data.split()))


def read_page(html: str | None) -> Page:
    """The page's blocks of text in order, without those that can't be article text."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    drop_furniture(reader.page)
    return reader.page


def drop_furniture(page: Page) -> None:
    """Drop the blocks in elements named as furniture, unless an element holds the article.

    Names alone can't tell, as layouts are named after what stands in them.
    An element holds the article if most of the page's running text is in
    it, or the largest article element, if that is no mere teaser.  Readers'
    comments go first, and only if they leave some other text.
    """
    for replies in (True, False):
        held: dict[int, int] = defaultdict(int)
        total = 0
        for block in page.blocks:
            own = max(len(block.text) - block.linked, 0)
            total += own
            for number in block.inside:
                held[number] += own
        article = max(page.articles, key=lambda n: held[n], default=0)
        around = next((b.inside[: b.inside.index(article) + 1] for b in page.blocks if article in b.inside), ())
        if replies or held[article] < total / 4:
            around = ()
        most = (0.9 if replies else 0.5) * total
        dropped = {
            n for n, words in page.named.items() if bool(words & REPLIES) == replies and held[n] <= most and n not in around
        }
        page.blocks = [b for b in page.blocks if dropped.isdisjoint(b.inside)]


def path_scores(blocks: list[Block]) -> np.ndarray:
    """Per block, text and punctuation per node of its tag path, smoothed along the page and fused."""
    sums: dict[tuple[str, ...], np.ndarray] = defaultdict(lambda: np.zeros(3))
    for block in blocks:
        own = len(block.text) - block.linked
        sums[block.path] += (max(own, 0), len(PUNCTUATION.findall(block.text)), 1)
    ratios = np.array([sums[b.path][:2] / sums[b.path][2] for b in blocks])
    padded = np.pad(ratios, ((1, 1), (0, 0)), mode="edge")
    smooth = (padded[:-2] + 2 * padded[1:-1] + padded[2:]) / 4
    return smooth[:, 0] * (1 + smooth[:, 1])


def main_text(html: str | None) -> str:
    """The article's blocks, one per line.

    Blocks whose path scores at least half the mean, weighted by length, are
    content, wherever they stand; only an article element excludes what is in
    none.  The innermost section that holds nearly all content, or the article
    element around it, adds its other blocks.  Headings go with the content
    they stand before, and a main heading before the section belongs to it.
    Outside article elements, lists of links before the content are menus.
    """
    page = read_page(html)
    if not page.blocks:
        return ""
    blocks = page.blocks
    scores = path_scores(blocks)
    lengths = np.array([len(b.text) for b in blocks])
    chosen = scores >= np.average(scores, weights=lengths) / 2
    held: dict[int, int] = defaultdict(int)
    for block, is_content, length in zip(blocks, chosen, lengths, strict=True):
        for number in (block.inside[:-1] if is_content else ()):
            held[number] += length
    enough = 0.9 * lengths[chosen].sum()
    section = max((n for n, size in held.items() if size >= enough), default=0)
    around = next((b.inside for b in blocks if section in b.inside), ())
    section = next((n for n in around if n in page.articles and n <= section), section)
    links: dict[tuple[str, ...], list[int]] = defaultdict(lambda: [0, 0, 0])
    for b in blocks:
        links[b.path] = [x + y for x, y in zip(links[b.path], (1, b.linked, len("".join(b.text.split()))), strict=True)]
    is_menu = {path for path, (nodes, linked, chars) in links.items() if nodes >= 3 and linked >= 0.9 * chars}
    first = int(chosen.argmax())
    kept, heads, begun = [], [], False
    for place, block in enumerate(blocks):
        within = not section or section in block.inside
        begun |= within
        if within:
            keep = section in page.articles or place > first or block.path not in is_menu
        else:
            of_article = section not in page.articles or not page.articles.isdisjoint(block.inside)
            keep = chosen[place] and of_article and block.path not in is_menu
        if keep or not begun and block.path[-1:] == ("h1",):
            kept += [*heads, block.text]
            heads = []
        elif block.path[-1:] and block.path[-1] in HEADINGS:
            heads.append(block.text)
        else:
            heads = []
    return "\n".join(kept)


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``main_text``, the page's article, to each page.

    Pages are parsed whole, each on its own.  A null or empty page, or one
    without an article, gets an empty text.
    """

    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text)

    packed = pack(pages, html=html_col).withColumn("main_text", F.pandas_udf(extract, "string")("html"))
    return unpack(packed, pages.columns, ["main_text"], html=html_col)


def page_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: its address, main text and the text's length."""
    pages = extract_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars")
    )
