"""The main text of web pages, found by a vote of each host's pages.

Pages of one host mostly share a template, so the place of the article is decided
per host, not per page:

1. Every page scores its containers by the text they hold, and votes for each
   container's path: the tags and classes from the top of the page down, with digits
   and repeated steps generalised.
2. Spark sums the votes of each host and path.  The path with most votes wins.
3. Every page is read again, and the text below its elements on the winning path is
   taken.  A page without such text, or without a host, uses its own best path.

Menus, footers, sidebars, notices, adverts, forms, scripts and reader comments are
left out wherever they stand, told by tag, role and class names.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.llm.tables import map_batches, stored
from saleslake.llm.url_filter import host_of

#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are part of the text around them.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter q rp rt ruby s samp"
    " small span strike strong sub sup time tt u var wbr".split()
)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that hold a piece of text, not a whole one.
TEXT_TAGS = HEADINGS | set("blockquote dd dt li p pre td th tr".split())
#: Elements whose content is never text of an article.
JUNK_TAGS = set(
    "aside audio button canvas dialog embed footer head iframe menu nav noscript object script select style svg"
    " template textarea title video".split()
)
#: Words in an element's class, id or role that say the same.
JUNK_WORDS = set(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent cookie"
    " cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination popup"
    " promo promotion related replies respond search share sharing sidebar social sponsor sponsored subscribe toolbar"
    " contentinfo complementary".split()
)
#: Opening one of these ends an open element of the other kinds, as their end tags are optional.
CLOSES = {
    **{tag: {"li"} for tag in ("li",)},
    **{tag: {"dt", "dd"} for tag in ("dt", "dd")},
    **{tag: {"td", "th"} for tag in ("td", "th")},
    "tr": {"tr", "td", "th"},
}
#: How much an element's own text counts more where its tag or class names an article.
TAG_WEIGHT = {"article": 2.0, "main": 1.5}
CLASS_WEIGHT = 1.2
TEXT_WORDS = set("article content entry post story text".split())
#: A step up from the text costs this share of the score, so that the innermost of equal containers wins.
STEP = 0.95
#: Votes are shares of the page's best score to this power, so that only close rivals get much of a vote.
SHARPNESS = 4
#: Elements further down count as part of the last one.
DEEPEST = 500


@dataclass
class Element:
    """An element that can hold blocks of text."""

    parent: int
    tag: str
    path: str
    weight: float
    #: Left out with all below it, unless ``holds_title``.
    junk: bool
    holds_title: bool = False
    depth: int = 0


@dataclass
class Block:
    """A stretch of text between two block boundaries."""

    element: int
    text: str
    heading: bool
    links: int


@dataclass
class Page:
    elements: list[Element] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)


def _words(attributes: list[tuple[str, str | None]]) -> tuple[set[str], str]:
    """Words in class, id and role, and the class names with digits generalised."""
    values = {k: v or "" for k, v in attributes if k in ("class", "id", "role")}
    spaced = re.sub(r"([a-z])([A-Z])", r"\1 \2", " ".join(values.values()))
    names = ".".join(re.sub(r"[0-9]+", "#", values.get("class", "")).split())
    return set(re.split(r"[^a-z]+", spaced.lower())), names


class _Reader(HTMLParser):
    """Reads a page into elements and blocks of text; tolerates missing and stray end tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.page = Page([Element(-1, "", "", 1.0, False)])
        self.open = [0]
        self.text: list[str] = []
        self.link_text = 0
        self.in_link = False

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            top = self.open[-1]
            self.page.blocks.append(Block(top, text, self.page.elements[top].tag in HEADINGS, self.link_text))
        self.text, self.link_text = [], 0

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag in INLINE:
            if tag == "br":
                self.text.append(" ")
            self.in_link = tag == "a" or self.in_link
            return
        self._end_block()
        if tag in VOID:
            return
        elements = self.page.elements
        if elements[self.open[-1]].tag == "p" or elements[self.open[-1]].tag in CLOSES.get(tag, ()):
            self.open.pop()
            if tag == "tr" and elements[self.open[-1]].tag == "tr":
                self.open.pop()
        parent = elements[self.open[-1]]
        words, names = _words(attributes) if attributes else (set(), "")
        if tag in ("h1", "main") and not words & JUNK_WORDS:
            up = self.open[-1]
            while up >= 0 and not elements[up].holds_title:
                elements[up].holds_title = True
                up = elements[up].parent
        junk = tag in JUNK_TAGS or (bool(words & JUNK_WORDS) and tag not in ("html", "body", "main"))
        if parent.depth >= DEEPEST and not junk:
            return
        step = f"{tag}.{names}" if names else tag
        # Classes of the whole page tell pages apart, not places within them.
        same = tag in ("html", "body") or parent.path.endswith("/" + step)
        path = parent.path if same else f"{parent.path}/{step}"
        weight = TAG_WEIGHT.get(tag, CLASS_WEIGHT if words & TEXT_WORDS else 1.0)
        elements.append(Element(self.open[-1], tag, path, weight, junk, depth=parent.depth + 1))
        self.open.append(len(elements) - 1)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.in_link = self.in_link and tag != "a"
            return
        self._end_block()
        elements = self.page.elements
        for k in range(len(self.open) - 1, 0, -1):
            if elements[self.open[k]].tag == tag:
                del self.open[k:]
                return

    def handle_data(self, data: str) -> None:
        self.text.append(data)
        if self.in_link:
            self.link_text += len(data)


def read_page(html: str) -> Page:
    """The page's elements and the blocks of text that may belong to an article."""
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader._end_block()
    page = reader.page
    elements = page.elements
    # What is below an element that is left out is left out too, but a marked wrapper around the
    # page's title holds more than its name says.
    out, header, article = [False], [False], [False]
    for e in elements[1:]:
        wrapper = e.holds_title and e.tag not in ("nav", "footer", "aside", "head")
        out.append(out[e.parent] or (e.junk and not wrapper))
        header.append(header[e.parent] or e.tag == "header")
        article.append(article[e.parent] or e.tag in ("article", "main"))
    # Of a header, only an article's own headings are text.
    page.blocks = [
        b for b in page.blocks if not out[b.element] and (not header[b.element] or (b.heading and article[b.element]))
    ]
    # Some pages stand in one large form, so only forms with less than half of the text are left out.
    size = [0] * len(elements)
    for b in page.blocks:
        size[b.element] += len(b.text)
    for k in range(len(elements) - 1, 0, -1):
        size[elements[k].parent] += size[k]
    small_form = [False]
    for k, e in enumerate(elements[1:], 1):
        small_form.append(small_form[e.parent] or (e.tag == "form" and 2 * size[k] < size[0]))
    page.blocks = [b for b in page.blocks if not small_form[b.element]]
    return page


def path_scores(page: Page) -> dict[str, float]:
    """The score of each container path, as a share of the page's best."""
    elements = page.elements
    own = [0.0] * len(elements)
    for b in page.blocks:
        own[b.element] += max(0, len(b.text) - 2 * b.links)
    scores: dict[str, float] = {}
    for k in range(len(own) - 1, -1, -1):
        e = elements[k]
        # Of elements within each other on one path, the outermost counts.
        if own[k] > 0 and (k == 0 or e.path != elements[e.parent].path) and e.tag not in TEXT_TAGS:
            scores[e.path] = scores.get(e.path, 0.0) + own[k] * e.weight
            own[k] *= STEP
        if k:
            own[e.parent] += own[k]
    best = max(scores.values(), default=0.0)
    return {path: score / best for path, score in scores.items()}


def text_below(page: Page, path: str) -> str:
    """The blocks below all elements on ``path``, in page order."""
    inside = [path == ""]
    for e in page.elements[1:]:
        inside.append(inside[e.parent] or e.path == path)
    return "\n\n".join(b.text for b in page.blocks if inside[b.element])


def main_text(html: str, path: str | None) -> str:
    """The main text of a page whose host has chosen ``path``."""
    page = read_page(html)
    text = text_below(page, path) if path is not None else ""
    if not text:
        scores = path_scores(page)
        best = max(scores, key=lambda p: (scores[p], p), default=None)
        text = text_below(page, best) if best is not None else "\n\n".join(b.text for b in page.blocks)
    return text


def host_paths(pages: DataFrame) -> DataFrame:
    """Each host's winning path: ``host, path``."""

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tally: dict[tuple[str, str], float] = {}
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1)):
                for path, share in path_scores(read_page(html.as_py())).items():
                    tally[host, path] = tally.get((host, path), 0.0) + share**SHARPNESS
            if tally:
                hosts, paths = zip(*tally)
                # Whole numbers add up to the same sum in any order.
                points = [round(v * 1_000_000) for v in tally.values()]
                yield pa.record_batch([pa.array(hosts), pa.array(paths), pa.array(points)], names=["host", "path", "points"])

    rows = pages.where("host <> '' AND html IS NOT NULL").select("host", "html")
    points = map_batches(rows, votes, "host string, path string, points long")
    sums = points.groupBy("host", "path").agg(F.sum("points").alias("points"))
    return sums.groupBy("host").agg(F.max_by("path", F.struct("points", "path")).alias("path"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of each page: ``page_id, url, text``.

    ``pages`` needs ``page_id, url, html``; other columns are ignored.  Blocks of text
    come in page order, joined by an empty line.  Inside a block, white space is one space.

    A null or empty page, and one without main text, has an empty text.  Repeated rows are
    returned as often as they occur; each votes.  An empty table gives an empty result.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "", path.as_py()) for html, path in zip(batch.column(2), batch.column(3))]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    pages = pages.select("page_id", "url", "html", F.coalesce(host_of(F.col("url")), F.lit("")).alias("host"))
    chosen = stored(host_paths(pages), "host_paths")
    placed = pages.join(chosen, "host", "left").select("page_id", "url", "html", "path")
    return map_batches(placed, extract, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string")
