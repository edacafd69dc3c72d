"""Main text of web pages by composite text density.

Every block element of a page has a density: its characters per tag, lowered
where many of them are in links. Articles are made of dense blocks side by side,
so the element whose children have the greatest sum of densities holds the
article. The lowest density on the way from the page's body to it is what other
parts of the page must reach to belong to the article too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Elements that never hold text of an article.
DROPPED = set("script style template noscript head title nav footer aside form button select textarea iframe object svg canvas audio video dialog menu".split())
# Values of the attribute role with the same meaning.
DROPPED_ROLES = set("navigation banner contentinfo complementary search form menu menubar dialog alert".split())
# Words in class and id that mark adverts, notices, comments and the like, wherever they stand.
NOISE = set("ad ads adv advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent gdpr notice popup modal newsletter "
            "subscribe subscription comment comments disqus replies share sharing social related recommended breadcrumb breadcrumbs pagination login signup".split())
# Words that mark what is around the article; within it, or together with one of OWN, they name its own parts.
FRAME = set("nav navbar navigation menu header masthead footer sidebar aside toolbar topbar".split())
OWN = {"article", "post", "entry", "story"}
ARTICLE = ("article", "main")
HEADINGS = ("h1", "h2")
# Elements that start a new block of text. All others are inline: they neither end a block nor count as tags, links excepted.
BLOCKS = set("article main section header hgroup div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr td th "
             "blockquote pre figure figcaption address details summary fieldset center hr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# The start of the first ends an open element of the second kind, unless one of the third is nearer.
IMPLIED_ENDS = {"li": ("li", "ul ol"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr", "table"), "td": ("td th", "tr table"), "th": ("td th", "tr table")}
# Pages that a task turns into one batch of texts.
BATCH_PAGES = 500
# Elements whose content is text up to their own end tag.
RAW = set("script style title textarea iframe xmp noembed noframes".split())
# Comment, declaration, end tag or start tag. Each goes on to the end of the page if it is not closed, so no character is read twice.
TAG = re.compile(r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*+(?:>|\Z)|</([a-z][^\s/>]*+)[^>]*+(?:>|\Z)
    |<([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)""", re.S | re.I | re.X)
ATTRIBUTE = re.compile(r"""([^\s"'/=]++)(?:\s*+=\s*+("[^"]*+|'[^']*+|[^\s"']++))?+""")
SPACE = re.compile(r"\s+")
NAMES = re.compile(r"[a-z]+")


@dataclass(eq=False)
class Element:
    """A block element: which texts of the page are in it, and how much of what."""

    tag: str
    parent: Element | None
    first: int
    last: int = 0
    characters: int = 0
    linked: int = 0
    tags: int = 0
    links: int = 0
    density: float = 0.0
    children: list[Element] = field(default_factory=list)

    def path(self) -> Iterator[Element]:
        """The element and all that it is in."""
        at: Element | None = self
        while at is not None:
            yield at
            at = at.parent

    def all(self) -> list[Element]:
        """The element and all that are in it, outer ones first."""
        found = [self]
        for element in found:
            found.extend(element.children)
        return found


def is_noise(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    """Whether an element is no part of an article, by its name, role, class and id."""
    if tag in ARTICLE and not in_article:
        return False
    if tag in DROPPED or (tag == "header" and not in_article) or "hidden" in attributes or attributes.get("role", "").lower() in DROPPED_ROLES:
        return True
    names = set(NAMES.findall(f"{attributes.get('class')} {attributes.get('id')}".lower()))
    return bool(names & NOISE) or (not in_article and bool(names & FRAME) and not names & OWN)


class Page:
    """Reads a page into block elements and the texts between their tags; noise is left out."""

    def __init__(self, html: str) -> None:
        self.body = self.at = Element("body", None, 0)
        self.open: Counter[str] = Counter()
        self.texts: list[list[str]] = [[]]
        # The block in which an open link began.
        self.link: Element | None = None
        # The open element that is left out, and the tags open in it.
        self.noise = ""
        self.in_noise: Counter[str] = Counter()
        self.read(html)
        self.end(self.body)

    def read(self, html: str) -> None:
        at = 0
        while found := TAG.search(html, at):
            self.add_text(html[at:found.start()])
            at = found.end()
            end, start, attributes = found.groups()
            if end:
                self.end_tag(end.lower())
            elif start:
                tag = start.lower()
                self.start_tag(tag, attributes)
                if tag in RAW:
                    close = re.compile(f"</{tag}(?=[\\s/>])", re.I).search(html, at)
                    at = close.start() if close else len(html)
        self.add_text(html[at:])

    def break_text(self) -> None:
        if self.texts[-1]:
            self.texts.append([])

    def end(self, element: Element) -> None:
        """Close an open element and all that are open in it."""
        self.break_text()
        while True:
            closed = self.at
            closed.last = len(self.texts) - 1
            if closed is self.link:
                self.link = None
            if closed.parent is not None:
                self.open[closed.tag] -= 1
                self.at = closed.parent
            if closed is element:
                return

    def end_implied(self, tag: str) -> None:
        """Close what the start of a block ends without an end tag."""
        if self.at.tag == "p":
            self.end(self.at)
        ended, within = (names.split() for names in IMPLIED_ENDS.get(tag, ("", "")))
        if any(self.open[name] for name in ended):
            for element in self.at.path():
                if element.tag in ended:
                    self.end(element)
                if element.tag in ended or element.tag in within:
                    return

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag == "body":
            self.noise = ""
        if tag in ("html", "body"):
            return
        if self.noise:
            self.in_noise[tag] += tag not in VOID
            return
        if tag in BLOCKS:
            self.end_implied(tag)
            self.break_text()
        known = {k.lower(): v.strip("\"'") for k, v in ATTRIBUTE.findall(attributes)}
        if is_noise(tag, known, self.open["article"] + self.open["main"] > 0):
            if tag not in VOID:
                self.noise, self.in_noise = tag, Counter([tag])
        elif tag == "br":
            self.add_text(" ")
        elif tag == "a":
            self.at.links += 1
            self.at.tags += 1
            self.link = self.at
        elif tag in BLOCKS and tag not in VOID:
            self.at.children.append(Element(tag, self.at, len(self.texts) - 1))
            self.at = self.at.children[-1]
            self.open[tag] += 1

    def end_tag(self, tag: str) -> None:
        if self.noise and self.in_noise[tag]:
            self.in_noise[tag] -= 1
            if tag == self.noise and not self.in_noise[tag]:
                self.noise = ""
        elif tag == "a" and not self.noise:
            self.link = None
        elif self.open[tag]:
            # Ends also an element that was to be left out but never closed.
            self.noise = ""
            self.end(next(x for x in self.at.path() if x.tag == tag))

    def add_text(self, text: str) -> None:
        if self.noise or not text:
            return
        text = unescape(text)
        self.texts[-1].append(text)
        n = len(text) - text.count(" ")
        self.at.characters += n
        if self.link is not None:
            self.at.linked += n


def measure(body: Element) -> None:
    """Set the density of every element from what it and those in it hold."""
    everything = body.all()
    for x in reversed(everything[1:]):
        x.parent.characters += x.characters
        x.parent.linked += x.linked
        x.parent.tags += x.tags + 1
        x.parent.links += x.links
    linked_share = body.linked / max(body.characters, 1)
    for x in everything:
        if x.characters:
            tags, links, linked, free = (max(v, 1) for v in (x.tags, x.links, x.linked, x.characters - x.linked))
            base = log(x.characters / free * linked + linked_share * x.characters + e)
            x.density = x.characters / tags * log(x.characters / linked * tags / links, base)


def main_elements(body: Element) -> list[Element]:
    """The elements that together hold the article, in page order."""
    measure(body)
    best = max(body.all(), key=lambda x: sum(c.density for c in x.children) if x.children else x.density)
    path = list(best.path())
    # A page that marks its article has all of it, short parts too.
    for tag in ARTICLE:
        marked = [x for x in path if x.tag == tag]
        if marked:
            return marked[-1:]
    threshold = min(x.density for x in path)
    chosen = []
    for x, inner in zip(path[1:], path):
        at = x.children.index(inner)
        chosen += [c for i, c in enumerate(x.children) if i != at and (c.density >= threshold or (i < at and c.tag in HEADINGS))]
    return sorted([best, *chosen], key=lambda x: x.first)


def main_text(html: str) -> str:
    """The article of a page as plain text, one line per block; empty if there is none."""
    page = Page(html)
    blocks = (SPACE.sub(" ", "".join(text)).strip() for x in main_elements(page.body) for text in page.texts[x.first:x.last])
    return "\n".join(b for b in blocks if b)


def extract_main_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of pages (page_id, url, html, ...).

    text: the article without menus, headers, footers, sidebars, notices,
    adverts, forms, scripts and comments. Character references are decoded,
    white space within a block is one space, and blocks are lines. n_chars: its
    code points.

    A null, empty or text-free page has an empty text. Repeated rows each get a
    result; other columns are ignored; an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, BATCH_PAGES) for at in range(0, batch.num_rows, BATCH_PAGES)):
                texts = [main_text(html or "") for html in part.column(2).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return (pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
            .mapInArrow(run, "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_texts(spark.read.parquet(f"{sf_dir}/pages.parquet"))
