"""Extract the main text of web pages by a minimum cut between content and boilerplate.

A page becomes a row of text blocks.  A linear classifier gives each block a score from its words,
its share of link text and the elements it lies in.  The score is what it costs to label the block
against its looks; labelling neighbours differently costs as well, the more the closer they are in
the document tree.  The labelling of least total cost is a minimum cut, found by maximum flow, so a
short line amid an article stays, and a long notice amid menus goes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atrium.llm.staging import pieces, read_documents
from atrium.session import ship_package

# Quotes only enclose a value right after an equals sign, as in browsers.
_MARKUP = re.compile(r"""<!--(?:-?>|.*?--!?>|.*\Z)
    |<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attrs>(?:[^>"'=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+|["'])*+)(?:>|\Z)
    |<[!?/][^>]*+(?:>|\Z)""", re.S | re.X)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements whose content is plain text up to their end tag, none of it shown as text of the page.
RAW = {"script", "style", "title", "textarea", "noscript", "iframe", "noembed", "noframes", "xmp"}
# Elements that aren't text, or controls of a form.
UNSEEN = {"template", "svg", "select", "button", "datalist", "object", "canvas", "audio", "video", "map", "dialog"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt",
          "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr",
          "html", "legend", "li", "main", "menu", "nav", "ol", "p", "pre", "search", "section", "summary", "table", "tbody",
          "td", "tfoot", "th", "thead", "tr", "ul"}
# An element of the first kind ends an open one of these, unless one of the last kind lies between.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
        "a": ({"a"}, {"table"})}

# The classifier's weights: what an element, a word of its class, id or role, and the text itself say for content.
ELEMENTS = {"article": 5.0, "main": 3.0, "p": 1.0, "blockquote": 1.0, "pre": 1.0, "li": -0.5, "td": -0.5, "th": -0.5,
            "nav": -12.0, "footer": -12.0, "aside": -12.0, "form": -12.0, "menu": -12.0, "search": -12.0, "header": -12.0}
CONTENT_NAMES = {"article", "content", "entry", "main", "post", "story", "text"}
BOILERPLATE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "alert", "alertdialog", "banner", "breadcrumb",
    "breadcrumbs", "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "copyright",
    "discussion", "disqus", "footer", "gdpr", "login", "masthead", "menu", "menubar", "modal", "nav", "navbar", "navigation",
    "newsletter", "notice", "overlay", "pager", "pagination", "popup", "promo", "promotion", "recommended", "related",
    "replies", "reply", "respond", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored",
    "subscribe", "toolbar", "widget"}
CONTENT_NAME, BOILERPLATE_NAME = 1.5, -12.0
BIAS, PER_DOUBLING, MOST_DOUBLINGS, LINK_SHARE = -2.5, 1.0, 5, -6.0
# Cost of telling neighbours apart: shared between the steps from one to the other in the document tree.
SMOOTHNESS = 3.0
# Elements nested deeper than this are read as siblings, as browsers do.
DEEPEST = 512
UNIT = 64  # capacities are whole numbers of this part


@dataclass
class Element:
    tag: str
    score: float = 0.0
    unseen: bool = False
    depth: int = 0
    parent: Element | None = None
    last_block: int = -1  # the latest block that lies directly in it


@dataclass
class Block:
    within: Element
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def score(self, text: str) -> float:
        words = text.count(" ") + 1
        return (self.within.score + BIAS + PER_DOUBLING * min(words.bit_length(), MOST_DOUBLINGS)
                + LINK_SHARE * min(1.0, self.linked / len(text)))


def element_score(tag: str, attrs: str, parent: Element) -> tuple[float, bool]:
    """What an element adds to the score of its blocks, and whether it is hidden."""
    score, hidden = ELEMENTS.get(tag, 0.0), tag in UNSEEN
    if tag == "header" and parent.score > 0:
        score = 0.0  # an article's own heading
    if attrs and tag not in ("html", "body"):
        names = set()
        for name, value in _ATTRIBUTE.findall(attrs):
            name = name.lower()
            if name in ("class", "id", "role"):
                names.update(x.lower() for x in _NAME_PARTS.findall(value))
            elif name == "hidden" or name == "style" and "display:none" in value.replace(" ", "").lower():
                hidden = True
        if names & BOILERPLATE_NAMES:
            score += BOILERPLATE_NAME if not (tag in ("h1", "header") and parent.score > 0) else 0.0
        elif names & CONTENT_NAMES:
            score += CONTENT_NAME
    return score, hidden


def read_blocks(html: str) -> list[Block]:
    """The page's runs of text that no block element interrupts, blank ones included."""
    top = here = Element("")
    block, blocks, at, end = Block(top), [], 0, len(html)
    links = 0

    def leave(element: Element) -> Element:
        nonlocal links
        links -= sum(e.tag == "a" for e in _upto(here, element))
        return element.parent

    while at < end:
        found = _MARKUP.search(html, at)
        start = found.start() if found else end
        if start > at and not here.unseen:
            text = unescape(html[at:start])
            block.parts.append(text)
            if links:
                block.linked += len(text.strip())
        if not found:
            break
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            block.parts.append(" ")
        if tag in BLOCKS and not here.unseen:
            if block.parts:
                blocks.append(block)
            block = None
        if found["end"]:
            open_ = next((e for e in _upto(here, top) if e.tag == tag), None)
            if open_:
                here = leave(open_)
        elif tag in RAW:
            close = re.compile(f"</{re.escape(tag)}(?=[\\s/>])", re.I).search(html, at)
            at = close.start() if close else end
        elif tag not in EMPTY:
            kinds, limits = ENDS.get(tag) or (({"p"}, BLOCKS - {"p"}) if tag in BLOCKS else ((), ()))
            for e in _upto(here, top) if kinds else ():
                if e.tag in kinds:
                    here = leave(e)
                if e.tag in kinds or e.tag in limits:
                    break
            if here.depth == DEEPEST:
                here = leave(here)
            score, hidden = element_score(tag, found["attrs"], here)
            here = Element(tag, here.score + score, here.unseen or hidden, here.depth + 1, here)
            links += tag == "a"
        if block is None:
            block = Block(here)
    return blocks + [block] if block.parts else blocks


def _upto(here: Element, last: Element) -> list[Element]:
    """The open elements from the innermost to ``last``, without the page itself."""
    out = []
    while here.parent:
        out.append(here)
        if here is last:
            break
        here = here.parent
    return out


def steps_between(a: Element, b: Element) -> int:
    """Steps from one element to the other in the document tree."""
    steps = 0
    while a is not b:
        if a.depth >= b.depth:
            a = a.parent
        else:
            b = b.parent
        steps += 1
    return steps


def minimum_cut(scores: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Label each node True or False so that the sum of two costs is least: |score| for every node whose label
    isn't its score's sign, and the weight of every edge (node, node, weight) between unlike nodes.

    Flow runs from nodes of positive score to those of negative score, by shortest paths first, until none is left.
    """
    source, sink = [max(s, 0) for s in scores], [max(-s, 0) for s in scores]
    out, to, room = [[] for _ in scores], [], []
    for a, b, weight in edges:
        for x, y in ((a, b), (b, a)):
            out[x].append(len(to))
            to.append(y)
            room.append(weight)
    while True:
        level = {i: 0 for i, s in enumerate(source) if s}
        queue, meets = list(level), False
        for u in queue:
            meets = meets or sink[u] > 0
            for e in out[u]:
                if room[e] and to[e] not in level:
                    level[to[e]] = level[u] + 1
                    queue.append(to[e])
        if not meets:
            return [i in level for i in range(len(scores))]
        tried = [0] * len(scores)
        for start in [i for i, s in enumerate(source) if s]:
            u, path = start, []
            while source[start]:
                if sink[u]:
                    flow = min(source[start], sink[u], *(room[e] for e in path))
                    source[start] -= flow
                    sink[u] -= flow
                    for e in path:
                        room[e] -= flow
                        room[e ^ 1] += flow
                    u, path = start, []
                elif tried[u] < len(out[u]):
                    e = out[u][tried[u]]
                    if room[e] and level.get(to[e]) == level[u] + 1:
                        path.append(e)
                        u = to[e]
                    else:
                        tried[u] += 1
                elif path:
                    u = to[path.pop() ^ 1]
                    tried[u] += 1
                else:
                    break


def main_text(html: str | None) -> str:
    """The content blocks of a page in their order, an empty line between them; white space inside a block is one space."""
    blocks = [(b, text) for b in read_blocks(html or "") if (text := " ".join("".join(b.parts).split()))]
    edges = []
    for i, (block, _) in enumerate(blocks):
        # The block before, and the one before within the same section, past whatever was put in between.
        before = {i - 1} if i else set()
        section = block.within.parent or block.within
        if section.last_block >= 0:
            before.add(section.last_block)
        section.last_block = i
        edges += [(j, i, int(UNIT * SMOOTHNESS / (1 + steps_between(blocks[j][0].within, block.within)))) for j in before]
    content = minimum_cut([round(UNIT * block.score(text)) for block, text in blocks], edges)
    return "\n\n".join(text for (_, text), kept in zip(blocks, content) if kept)


def extract_main_text(pages: DataFrame, html_col: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the main text in column ``name`` in place of the HTML.

    Pages without main text, null and empty ones included, get an empty text.  Each row stands for itself, so
    repeated rows, null ids and empty tables need no care.  A column already called ``name`` is replaced.
    """
    ship_package(pages.sparkSession)
    rest = [c for c in pages.columns if c.lower() not in (html_col.lower(), name.lower())]
    schema = pages.select(*rest).schema.add(name, "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, "_html"):
                texts = pa.array([main_text(h) for h in batch.column("_html").to_pylist()], pa.string())
                yield pa.record_batch([*(batch.column(i) for i in range(len(rest))), texts], names=[*rest, name])

    return pages.select(*rest, F.col(html_col).alias("_html")).mapInArrow(run, schema)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page, with its length."""
    pages = read_documents(spark, sf_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.char_length("text").cast("bigint"))
