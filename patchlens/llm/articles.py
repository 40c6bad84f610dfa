"""The main text of web pages, found by scoring the tree of each page.

Every paragraph gives points for its length and its commas to the elements
around it, fewer the farther they are. An element's points are discounted by the
share of its text that stands in links. The best element and those siblings that
also hold text make up the article. Page furniture (menus, adverts, comments and
so on) is taken out first, by tag and by class, id and role.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Elements that are never part of the text.
FURNITURE = frozenset("template head nav footer aside form button select svg canvas audio video object dialog menu".split())
#: Elements whose content is not markup; none of it is text to read.
RAW = frozenset("script style noscript title textarea iframe".split())
#: Words in a class, id or role that name page furniture.
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices popup modal overlay newsletter "
    "subscribe subscription signup nav navbar navigation menu menus breadcrumb breadcrumbs sidebar widget widgets footer masthead header comment comments disqus respond reply replies "
    "discussion share sharing social related recommended toolbar pagination pager search login complementary contentinfo dialog alert".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold one paragraph, whose points go to the element around them.
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 li td th dt dd pre blockquote figcaption caption summary address".split())
#: Elements that another one of the same row ends, and what they can't reach across.
ROWS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
#: How many elements around a paragraph get points, from how many characters on it counts fully, and the share that a sibling needs of the best points.
LEVELS, SHORT, SIBLING = 5, 25, 0.2
#: More of an element's text than this in links makes it a list of links.
LINKED = 0.5


TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+)>""")
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+)))?""")


def markup(html: str) -> Iterator[tuple[str, str, str]]:
    """A page's tags as ``<`` or ``/``, name and attributes, and the text between as two blanks and the text.

    As in browsers, a comment, a tag or an element with raw content that never
    ends takes the rest of the page. The page is read once, however broken it is.
    """
    at = 0
    while at < len(html):
        start = html.find("<", at)
        if start != at:
            yield "", "", unescape(html[at:] if start < 0 else html[at:start])
        if start < 0:
            return
        if html.startswith("<!--", start):
            ended = html.find("-->", start + 2)
            at = ended + 3 if ended >= 0 else len(html)
        elif found := TAG.match(html, start):
            at, tag = found.end(), found[2].lower()
            if tag in RAW and not found[1]:
                ended = re.compile(f"</{tag}[^>]*>", re.IGNORECASE).search(html, at)
                at = ended.end() if ended else len(html)
            elif tag not in RAW:
                yield found[1] or "<", tag, found[3]
        elif html[start + 1 : start + 2].isalpha() or html[start + 1 : start + 2] in ("!", "?", "/"):
            at = html.find(">", start) + 1 or len(html)
        else:
            yield "", "", "<"
            at = start + 1


class Page:
    """A page's elements in order, each with its parent, and its text in blocks."""

    def __init__(self, html: str):
        #: Per element: tag, place of its parent, whether its names call it furniture, whether it can't be text, whether it is in a link.
        self.tags, self.parents, self.named, self.dropped, self.linked = ["html"], [0], [False], [False], [False]
        self.open, self.count = [0], {}
        #: Pieces of text: block, element, characters.
        self.pieces: list[tuple[int, int, str]] = []
        #: The innermost element of each block that is not inline.
        self.holders = [0]
        for kind, tag, rest in markup(html):
            if not kind:
                self.add(rest)
            elif tag in VOID:
                if tag == "br":
                    self.add(" ")
                elif tag == "hr":
                    self.new_block()
            elif kind == "/":
                self.end(tag)
            else:
                self.start(tag, rest)

    def new_block(self) -> None:
        holder = next(i for i in reversed(self.open) if self.tags[i] not in INLINE)
        if self.pieces and self.pieces[-1][0] == len(self.holders) - 1:
            self.holders.append(holder)
        else:
            self.holders[-1] = holder

    def leave(self, depth: int) -> None:
        """End all open elements from a depth on."""
        for i in self.open[depth:]:
            self.count[self.tags[i]] -= 1
        del self.open[depth:]

    def depth_of(self, ended: set[str], within: frozenset[str] | set[str] = frozenset()) -> int | None:
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in ended:
                return depth
            if tag in within:
                return None
        return None

    def start(self, tag: str, attributes: str) -> None:
        if tag not in INLINE:
            if self.count.get("p"):
                self.leave(self.depth_of({"p"}))
            elif tag in ROWS and (depth := self.depth_of(*ROWS[tag])):
                self.leave(depth)
        parent, named, hidden = self.open[-1], False, False
        if attributes.strip(" /"):
            told = {name.lower(): unescape(a or b or c) for name, a, b, c in ATTRIBUTE.findall(attributes)}
            hidden = "hidden" in told or told.get("aria-hidden") == "true" or "display:none" in told.get("style", "").replace(" ", "").lower()
            names = re.sub("(?<=[a-z])(?=[A-Z])", " ", " ".join([told.get(name, "") for name in ("class", "id", "role")]))
            named = tag not in ("html", "body", "main") and not FURNITURE_NAMES.isdisjoint(re.findall("[a-z]+", names.lower()))
        self.named.append(named)
        # An article's own header holds its title.
        self.dropped.append(self.dropped[parent] or hidden or tag in FURNITURE or tag == "header" and not self.count.get("article"))
        self.linked.append(self.linked[parent] or tag == "a")
        self.tags.append(tag)
        self.parents.append(parent)
        self.open.append(len(self.tags) - 1)
        self.count[tag] = self.count.get(tag, 0) + 1
        if tag not in INLINE:
            self.new_block()

    def end(self, tag: str) -> None:
        if self.count.get(tag):
            self.leave(self.depth_of({tag}))
        if tag not in INLINE:
            self.new_block()

    def add(self, text: str) -> None:
        if not self.dropped[self.open[-1]]:
            self.pieces.append((len(self.holders) - 1, self.open[-1], text))

    def blocks(self, by_name: bool) -> list[tuple[int, str, int]]:
        """Element, text and number of linked characters of each block that is not furniture."""
        dropped = self.dropped
        if by_name:
            whole = [tag in ("article", "main") and not named for tag, named in zip(self.tags, self.named)]
            for i in range(len(whole) - 1, 0, -1):
                whole[self.parents[i]] |= whole[i]
            dropped = []
            for named, parent, holds in zip(self.named, self.parents, whole):
                dropped.append(bool(dropped) and dropped[parent] or named and not holds)
        found: dict[int, list[tuple[int, str]]] = {}
        for block, element, data in self.pieces:
            if not dropped[element]:
                found.setdefault(block, []).append((element, data))
        rows = []
        for block, pieces in found.items():
            text = " ".join("".join([data for _, data in pieces]).split())
            if text:
                rows.append((self.holders[block], text, min(len(text), sum(len(data) for element, data in pieces if self.linked[element]))))
        return rows


def main_text(html: str) -> str:
    """The text of a page's article, one line for each block; empty if it has none."""
    page = Page(html)
    blocks = page.blocks(True) or page.blocks(False)
    if not blocks:
        return ""
    parents, size = page.parents, len(page.parents)
    points, length, linked = [0.0] * size, [0] * size, [0] * size
    for holder, text, links in blocks:
        length[holder] += len(text)
        linked[holder] += links
        worth = (1 + text.count(",") if len(text) >= SHORT else 0) + min(len(text) / 100, 3)
        at = parents[holder] if page.tags[holder] in PARAGRAPHS else holder
        for level in range(1, LEVELS + 1):
            points[at] += worth / level
            if at == 0:
                break
            at = parents[at]
    for i in range(size - 1, 0, -1):
        length[parents[i]] += length[i]
        linked[parents[i]] += linked[i]
    points = [own * (1 - links / max(1, all_)) for own, links, all_ in zip(points, linked, length)]
    best = max(range(size), key=lambda i: (points[i], i))
    around = best
    while around and page.tags[around] != "article":
        around = parents[around]
    best = around or best
    parent = parents[best]

    def belongs(i: int) -> bool:
        return i == best or best != 0 and parents[i] == parent and linked[i] <= LINKED * length[i] and (points[i] >= SIBLING * points[best] or page.tags[i] in PARAGRAPHS)

    inside = [best == 0]
    for i in range(1, size):
        inside.append(inside[parents[i]] or belongs(i))
    loose = best != 0 and page.tags[best] != "article"
    return "\n".join([text for holder, text, links in blocks if inside[holder] or loose and holder == parent and links <= LINKED * len(text)])


def article(html: Column) -> Column:
    """The main text of each page; a null page has an empty one."""

    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py() or "") for page in pages], pa.string())

    return texts(html)


def with_articles(pages: DataFrame, html: str = "html", text: str = "article") -> DataFrame:
    """The pages with their main text in a further column, which replaces one of that name.

    A null, empty or textless page has an empty text. Repeated rows stay, and an
    empty table stays empty.
    """
    return pages.withColumn(text, article(F.col(html)))
