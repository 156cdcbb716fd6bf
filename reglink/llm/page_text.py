"""Main text of web pages by composite text density.

Elements that never hold the article (scripts, menus, forms, footers, sidebars, readers'
comments, and those whose class or id names notices or adverts) are left out. Other than
for comments, a class or id does not count where the element holds a marked article or,
on pages without one, at least half of the text: it then names the layout of a wrapper.
Every other element gets its characters per tag, adjusted for the share of link text.
The element whose children's densities have the largest sum holds the text, and the
whole article around it counts where one is marked. Elsewhere the least density on the
way from it to the body is the threshold: blocks beside it belong to the text if they
reach it, or if they are headlines or hold paragraphs, however short; bars of mere
links or loose words don't.

Blocks keep their page order; white space inside one becomes one space. Null and empty
pages, and pages without text, give an empty string. Broken markup is skipped up to its
next ``>``, or to the end of the page if there is none.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reglink.llm.batches import text_blocks
from reglink.runtime import spread

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
SKIPPED = set("script style noscript template head title nav footer aside form button select textarea iframe svg canvas object dialog menu".split())
# A class, id or role that as a whole names something other than the article: "site-footer", but not "has-sidebar".
_SIDE = (
    r"(?:ads?|advert[a-z]*|sponsor[a-z]*|promo[a-z]*|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe|nav[a-z]*|menu|"
    r"breadcrumbs?|sidebar|footer|related|share|sharing|social|complementary|contentinfo)")
_PART = r"(?:site|page|post|posts|main|top|bottom|left|right|primary|secondary|area|section|container|wrapper|wrap|inner|box|block|bar|list|item|items|links?|buttons?|icons?|widget|form|thread|slot|unit|space|zone|placement|label|[0-9]+(?:x[0-9]+)?)"
_COMMENT = r"(?:comments?|repl(?:y|ies)|respond|disqus|user|reader)"
SIDE_NAME = re.compile(rf"(?:{_PART}[_-]+)*{_SIDE}(?:[_-]+(?:{_SIDE}|{_PART}))*", re.I)
COMMENT_NAME = re.compile(rf"(?=.*(?:comment|repl|respond|disqus))(?:{_PART}[_-]+)*{_COMMENT}(?:[_-]+(?:{_COMMENT}|{_PART}))*", re.I)
ARTICLE = {"article", "main"}
PROSE = set("p h1 h2 h3 h4 h5 h6 blockquote pre figcaption".split())
# Start tags that end an open paragraph or an open item of the same list, table or definition.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
HOLDERS = {"ul", "ol", "dl", "table", "body", "article", "main", "div", "section"}
COMMENT_END = re.compile("--!?>")


class Element:
    __slots__ = ("tag", "parent", "skipped", "side", "comment", "inside", "holds_article", "prose", "text", "chars", "tags", "link_chars", "link_tags", "first", "last", "density", "total")

    def __init__(self, tag: str, parent: Element | None, skipped: bool, first: int):
        self.tag, self.parent, self.skipped, self.first, self.last = tag, parent, skipped, first, first
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0
        self.side = self.holds_article = False
        self.comment = parent is not None and parent.comment
        self.prose = tag in PROSE
        self.inside = parent is not None and (parent.inside or parent.tag in ARTICLE)
        self.text = 0


class PageParser(HTMLParser):
    """Elements in page order, and the page's text cut at the borders of blocks (None)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.pieces: list[str | None] = []
        self.comments_end = True
        self.root = Element("body", None, False, 0)
        self.elements, self.open = [self.root], [self.root]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            while self.open[-1].tag == "head" or self.open[-1].parent and self.open[-1].parent.tag == "head":
                self._close()
            return
        if tag not in INLINE:
            self.pieces.append(None)
            closes = CLOSED_BY.get(tag, {"p"} if tag not in VOID or tag == "hr" else set())
            for k in range(len(self.open) - 1, 0, -1):
                if self.open[k].tag in closes:
                    while len(self.open) > k:
                        self._close()
                    break
                if self.open[k].tag in HOLDERS:
                    break
        if tag in VOID:
            self.open[-1].tags += 1
            if tag == "br":
                self.pieces.append(" ")
            return
        parent = self.open[-1]
        element = Element(tag, parent, parent.skipped or tag in SKIPPED or any(k == "hidden" for k, _ in attrs), len(self.pieces))
        element.skipped |= tag == "header" and not element.inside
        names = [name for k, v in attrs if v and k in ("class", "id", "role") for name in v.split()]
        element.comment |= any(map(COMMENT_NAME.fullmatch, names))
        element.side = tag not in ARTICLE and any(map(SIDE_NAME.fullmatch, names))
        self.open.append(element)
        self.elements.append(self.open[-1])

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.pieces.append(None)
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag == tag:
                while len(self.open) > k:
                    self._close()
                return
            if tag in INLINE and self.open[k].tag not in INLINE:
                return

    def _skip(self, start: int) -> int:
        """Where the markup that begins at ``start`` ends; the whole page has been fed."""
        return self.rawdata.find(">", start) + 1 or len(self.rawdata)

    def parse_comment(self, i: int, report: bool = True) -> int:
        end = COMMENT_END.search(self.rawdata, i + 2) if self.comments_end else None
        self.comments_end = end is not None
        return end.end() if end else self._skip(i)

    def parse_html_declaration(self, i: int) -> int:
        return self.parse_comment(i) if self.rawdata.startswith("<!--", i) else self._skip(i)

    def parse_starttag(self, i: int) -> int:
        end = super().parse_starttag(i) if self.rawdata.find(">", i) >= 0 else -1
        return end if end >= 0 else self._skip(i)

    def parse_endtag(self, i: int) -> int:
        end = super().parse_endtag(i)
        return end if end >= 0 else self._skip(i)

    def handle_data(self, data: str) -> None:
        element = self.open[-1]
        if not element.skipped:
            self.pieces.append(data)
            element.chars += len(data.strip())
            element.text = element.chars

    def _close(self) -> None:
        self.open.pop().last = len(self.pieces)

    def _leave_out_sides(self) -> None:
        """Skip elements by their names, unless they hold the article."""
        marked = False
        for e in reversed(self.elements[1:]):
            if e.text:
                e.parent.text += e.text
                article = e.tag in ARTICLE and not e.inside and not e.comment
                e.parent.holds_article |= article or e.holds_article
                marked |= article
        for e in self.elements[1:]:
            if e.parent.skipped:
                e.skipped = True
            elif not e.skipped and (e.comment or e.side and not e.holds_article and (marked or 2 * e.text < self.root.text)):
                e.skipped = True
                self.blank(e)

    def _count(self) -> None:
        """Add the characters and tags of every element to its parent."""
        for e in reversed(self.elements[1:]):
            if e.tag == "a":
                e.link_chars, e.link_tags = e.chars, e.tags + 1
            elif e.tag == "h1":
                # A headline often links to its own page.
                e.link_chars = e.link_tags = 0
            if not e.skipped:
                e.parent.prose |= e.prose
                e.parent.chars += e.chars
                e.parent.tags += e.tags + 1
                e.parent.link_chars += e.link_chars
                e.parent.link_tags += e.link_tags

    def blank(self, element: Element) -> None:
        """Take out an element's text, but not the borders of its blocks."""
        for i in range(element.first, element.last):
            self.pieces[i] = self.pieces[i] and ""

    def finish(self) -> None:
        self.close()
        while len(self.open) > 1:
            self._close()
        self.root.last = len(self.pieces)
        self._leave_out_sides()
        self._count()


def density(e: Element, page_link_share: float) -> float:
    """Characters per tag, lowered where much of the text is in links."""
    if not e.chars:
        return 0.0
    plain = max(1, e.chars - e.link_chars)
    base = math.log(e.chars / plain * e.link_chars + page_link_share * e.chars + math.e)
    ratio = e.chars / max(1, e.link_chars) * max(1, e.tags) / max(1, e.link_tags)
    return e.chars / max(1, e.tags) * math.log(max(ratio, 1.0)) / math.log(max(base, 1.0) + 1)


def main_text(html: str | None) -> str:
    page = PageParser()
    page.feed(html or "")
    page.finish()
    share = page.root.link_chars / max(1, page.root.chars)
    for e in page.elements:
        if not e.skipped:
            e.density = density(e, share)
            if e.parent and e.tag not in INLINE:
                e.parent.total += e.density
    best = max((e for e in page.elements if not e.skipped), key=lambda e: e.total)
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    marked = next((e for e in reversed(path) if e.tag in ARTICLE), None)
    if not marked and best.total:
        above = set(path[1:])
        beside = [e for e in page.elements if not e.skipped and e.parent in above and e not in above and e is not best and e.tag not in INLINE]
        threshold = min(e.density for e in path)
        for e in beside:
            if 2 * e.link_chars > e.chars or not e.prose and e.density < threshold:
                page.blank(e)
    whole = marked or page.root
    blocks, current = [], []
    for piece in [*page.pieces[whole.first : whole.last], None]:
        if piece is not None:
            current.append(piece)
        elif current:
            blocks.append(" ".join("".join(current).split()))
            current = []
    return "\n".join(filter(None, blocks))


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``pages(page_id, url, html)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "html"):
            texts = [main_text(h) for h in block.column("html").to_pylist()]
            columns = [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays([block.column("page_id"), block.column("url"), *columns], ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long"), "url", "html")
    return spread(rows).mapInArrow(run, "page_id long, url string, text string, n_chars long")
