"""Main text of web pages, told from page furniture by a style tree of each site.

The document trees of a site's pages are merged: elements with the same path of tags and classes are one node.
For each node two entropies over the site's pages are measured, where pages with the same text count once.
Content that differs from page to page is important, content that comes again is furniture; and a node whose
children are laid out in many ways is likelier to hold articles than one that always looks the same.  Branches
of low importance are cut from each page, also inside articles, where only headings always stay with the text
around them.

What an element says about itself weighs in.  Navigation, footers and the like have no importance.  Names such
as ``sidebar`` are weaker evidence, as are forms: an element that holds most of a page's text is its layout,
whatever it is called, except for reader comments.  An ``article`` or ``main`` is never furniture itself.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.url_filter import url_host
from marquee.llm.words import slices, whole_hashes
from marquee.sources.tables import stored

LEAST_IMPORTANCE = 0.3
CONTENT_WEIGHT = 0.9
# So many pages with texts and layouts of their own are taken to exist beside those seen, so that the evidence
# for furniture grows with the number of pages.
UNSEEN_PAGES = 4
# An article or named element with less of a page's text is a teaser or furniture, one with more is the page.
TEASER_SHARE = 0.25
LAYOUT_SHARE = 0.5
# Browsers, too, put what is nested deeper next to each other.
MOST_DEPTH = 512
_SLICE_BYTES = 2 << 20
_MOST_NODES = 1 << 16

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_SILENT = frozenset("script style noscript template head title svg math iframe object canvas audio video".split())
_FURNITURE = frozenset("nav footer aside button select textarea menu dialog".split())
_MAIN = frozenset(("article", "main"))
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
# Words in class, id and role that name page furniture.
_FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies consent "
    "disqus footer masthead menu nav navbar navigation newsletter notice notices pagination popup promo promotion related "
    "replies share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
_COMMENT_NAMES = frozenset("comment comments disqus replies".split())
# A name with one of these tells the state of a page, such as "has-sidebar" or "comments-closed".
_STATES = frozenset("closed disabled enabled has hidden no none off on open with without".split())
# Elements of running text are what they contain, so "share-price" is no button to share.
_PROSE = frozenset(("p", "blockquote", "pre", "td", "th", *_HEADINGS))
# Which open elements a start tag closes when their end tags are left out, and where the search for them stops.
_CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
           "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
           "option": ({"option"}, {"select"})}
_NAME_PARTS = re.compile(r"[a-z]+")


@dataclass
class Region:
    """An element that may be furniture, with how much text it holds."""

    above: Region | None
    comments: bool
    size: int = 0

    def is_furniture(self, page_size: int) -> bool:
        """Whether this region or one around it is furniture on a page with so much text."""
        region: Region | None = self
        while region:
            if region.comments or region.size < LAYOUT_SHARE * page_size:
                return True
            region = region.above
        return False


@dataclass
class Element:
    """An open element: the nodes of the style tree that lead to it, and what its markup says about it.

    ``branches`` are those of the nodes with which its text may be cut.
    """

    tag: str
    nodes: tuple[int, ...] = ()
    branches: tuple[int, ...] = ()
    furniture: bool = False
    region: Region | None = None
    main: str = ""
    heading: bool = False
    children: list[str] = field(default_factory=list)


@dataclass
class Block:
    """Text between two block boundaries, with the nodes of all elements around it.

    It goes with any of ``branches``: the elements around it, but in an article only those below the article.
    ``main`` is the outermost ``main`` or ``article`` around it.
    """

    text: str
    nodes: tuple[int, ...]
    branches: tuple[int, ...]
    furniture: bool
    region: Region | None
    main: str


class _Nodes(dict):
    """Numbers of the nodes in a style tree, by the node above and the kind of element: 64-bit digests of paths."""

    def __missing__(self, place: tuple[int, str]) -> int:
        above, kind = place
        if len(self) >= _MOST_NODES:
            self.clear()
        digest = hashlib.blake2b(kind.encode("utf-8", "replace"), digest_size=8, key=above.to_bytes(8, "big", signed=True))
        number = self[place] = int.from_bytes(digest.digest(), "big", signed=True)
        return number


_NODES = _Nodes()


class PageParser(HTMLParser):
    """Collects a page's text blocks and, for each element, the sequence of its children."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("")]
        self.blocks: list[Block] = []
        self.layouts: list[tuple[int, str]] = []
        self.text: list[str] = []
        self.silent = 0

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text = []
        if not text:
            return
        top = self.open[-1]
        self.blocks.append(Block(text, top.nodes, top.branches, top.furniture, top.region, top.main))
        region = None if top.furniture else top.region
        while region:
            region.size += len(text)
            region = region.above

    def _pop(self) -> None:
        if self.open[-1].tag in _BLOCKS:
            self._end_block()
        element = self.open.pop()
        self.silent -= element.tag in _SILENT
        if element.nodes is not self.open[-1].nodes:
            self.layouts.append((element.nodes[-1], ",".join(dict.fromkeys(element.children))))

    def _close(self, tags: set[str] | frozenset[str], stops: set[str] | frozenset[str]) -> None:
        """Close the nearest open element of ``tags``, unless one of ``stops`` is around it."""
        for place in range(len(self.open) - 1, 0, -1):
            if self.open[place].tag in tags:
                while len(self.open) > place:
                    self._pop()
                return
            if self.open[place].tag in stops:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID:
            self.text.append("" if tag == "wbr" else " ")
            if tag == "hr":
                self._end_block()
            return
        if tag == "body":
            self._close({"head"}, set())
        if tag in _BLOCKS:
            self._close({"p"}, _BLOCKS - {"p"})
            self._end_block()
        if tag in _CLOSES:
            self._close(*_CLOSES[tag])
        above = self.open[-1]
        element = Element(tag, above.nodes, above.branches, above.furniture or tag in _FURNITURE, above.region,
                          above.main or tag * (tag in _MAIN), above.heading or tag in _HEADINGS)
        named = {key: value or "" for key, value in attrs if key in ("class", "id", "role")}
        # Text-level elements are no nodes of their own, so that unclosed ones don't pile up.
        if (tag in _BLOCKS or tag in _SILENT) and len(above.nodes) < MOST_DEPTH:
            kind = ".".join([tag, *_NAME_PARTS.findall(named.get("class", "").lower())])
            above.children.append(kind)
            node = _NODES[above.nodes[-1] if above.nodes else 0, kind]
            element.nodes = (*above.nodes, node)
            if not (element.main and element.heading):
                element.branches = (*above.branches, node)
        if tag in _MAIN:
            element.branches, element.heading = (), False
        names = self._names(tag, " ".join(named.values()))
        if names or tag == "form" or (tag == "header" and not above.main):
            element.region = Region(above.region, bool(names & _COMMENT_NAMES))
        self.open.append(element)
        self.silent += tag in _SILENT

    def _names(self, tag: str, names: str) -> set[str]:
        """Words for page furniture in the names of an element."""
        if tag in _PROSE or tag in _MAIN or tag in ("html", "body"):
            return set()
        found = set()
        for name in names.lower().split():
            parts = set(_NAME_PARTS.findall(name))
            if not parts & _STATES:
                found |= parts & _FURNITURE_NAMES
        return found

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in _VOID:
            return
        self._close({tag}, set() if tag in _BLOCKS else _BLOCKS)

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.text.append(data)

    def finish(self) -> None:
        """Close everything that is still open, as a browser does at the end of a page."""
        self.close()
        while len(self.open) > 1:
            self._pop()
        self._end_block()
        size = sum(len(block.text) for block in self.blocks if not block.furniture)
        for block in self.blocks:
            block.furniture = block.furniture or (block.region is not None and block.region.is_furniture(size))


def parse_page(html: str) -> PageParser:
    """Parse a whole page."""
    parser = PageParser()
    parser.feed(html)
    parser.finish()
    return parser


def _hashes(texts: list[str]) -> np.ndarray:
    return whole_hashes(pa.array(texts, pa.large_string())).view(np.int64)


def _style_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each page a digest of its text and its nodes: each alone, with each text below it, and with its layouts."""
    for batch in slices(batches, "html", _SLICE_BYTES):
        nodes: list[int] = []
        features: list[str] = []
        is_text: list[bool | None] = []
        copies: list[str] = []
        edges = [0]
        for html in batch.column("html"):
            page = parse_page(html.as_py() or "")
            found = dict.fromkeys((node, block.text, True) for block in page.blocks if not block.furniture for node in block.nodes)
            found |= dict.fromkeys((node, layout, False) for node, layout in page.layouts)
            found |= dict.fromkeys((node, "", None) for node, _ in page.layouts)
            for node, feature, text in found:
                nodes.append(node)
                features.append(feature)
                is_text.append(text)
            edges.append(len(nodes))
            copies.append("\n\n".join(block.text for block in page.blocks if not block.furniture))
        columns = {"node": pa.array(nodes, pa.int64()), "feature": pa.array(_hashes(features)), "is_text": pa.array(is_text, pa.bool_())}
        yield pa.record_batch({"page": batch.column("page"), "host": batch.column("host"), "copy": pa.array(_hashes(copies)), "found": pa.ListArray.from_arrays(
            pa.array(edges, pa.int32()), pa.StructArray.from_arrays(list(columns.values()), list(columns)))})


def site_furniture(parsed: DataFrame) -> DataFrame:
    """``(host, node)``: the nodes of low importance in each site's style tree.

    The importance of content is one minus its mean entropy: a text on one page has none, a text on all
    pages that have the node has 1.  The importance of presentation is the entropy of a node's layouts.  Both
    are near 1 on few pages, whatever they show.
    """
    # Copies of a page say nothing about what its site repeats.
    distinct = stored(parsed.groupBy("host", "copy").agg(F.min("found").alias("found")), "distinct-pages")
    found = distinct.select("host", F.explode("found").alias("one")).select("host", "one.*")
    counted = found.groupBy("host", "node", "is_text", "feature").agg(F.count("*").alias("times"))

    def repeated(kind: Column) -> Column:
        """Mean logarithm of how many pages share a text or a layout."""
        times = F.when(kind, F.col("times"))
        return F.coalesce(F.sum(times * F.log("times")) / F.sum(times), F.lit(0.0))

    entropy = (counted.groupBy("host", "node").agg(
        F.sum(F.when(F.col("is_text").isNull(), F.col("times"))).alias("pages"), repeated(F.col("is_text")).alias("repetition"),
        repeated(~F.col("is_text")).alias("sameness")).where("pages > 1"))
    certainty = F.col("pages") / (F.col("pages") + UNSEEN_PAGES) / F.log("pages")
    content = 1 - F.col("repetition") * certainty
    presentation = 1 - F.col("sameness") * certainty
    importance = CONTENT_WEIGHT * content + (1 - CONTENT_WEIGHT) * presentation
    return entropy.where(importance < LEAST_IMPORTANCE).select("host", "node")


def _main_part(blocks: list[Block]) -> Callable[[Block], bool]:
    """Which blocks belong to the main part: those in ``main``, else in articles, unless these are just teasers."""
    if any(block.main == "main" for block in blocks):
        return lambda block: block.main == "main"
    marked = sum(len(block.text) for block in blocks if block.main)
    articles = marked > 0 and marked >= TEASER_SHARE * sum(len(block.text) for block in blocks)
    return lambda block: bool(block.main) == articles


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html", _SLICE_BYTES):
        texts = []
        for html, furniture in zip(batch.column("html"), batch.column("furniture")):
            blocks = [block for block in parse_page(html.as_py() or "").blocks if not block.furniture]
            main = _main_part(blocks)
            cut = set(furniture.as_py() or ())
            blocks = [block for block in blocks if main(block) and not cut.intersection(block.branches)]
            texts.append("\n\n".join(block.text for block in blocks))
        yield pa.record_batch({"page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string())})


def main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text of each whole page: its blocks in order, joined by empty lines.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.  White space inside a block
    becomes one space and character references are decoded.  Returns ``page_id``, ``url`` and ``text``, which
    is empty for null or empty pages and for pages without main text.  Pages without a host share one style
    tree, a site with few pages is judged by its markup alone, and repeated rows give equal texts.
    """
    named = (pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host"))
             .withColumn("page", F.xxhash64("host", "html")))
    parsed = stored(named.select("page", "host", "html").mapInArrow(
        _style_nodes, "page long, host string, copy long, found array<struct<node: long, feature: long, is_text: boolean>>"), "page-nodes")
    nodes = parsed.select("page", "host", F.explode(F.array_distinct("found.node")).alias("node"))
    # As a written table its size is known, so a small one is broadcast and no page has to move.
    furniture = stored(nodes.join(site_furniture(parsed), ["host", "node"], "left_semi")
                       .groupBy("page").agg(F.collect_set("node").alias("furniture")), "page-furniture")
    return (named.join(furniture, "page", "left").select("page_id", "url", "html", "furniture")
            .mapInArrow(_extract, "page_id long, url string, text string"))
