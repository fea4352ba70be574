"""Layout-aware rendering of web pages as plain text.

A small tree builder supplies the end tags that HTML lets authors leave out.  The tree is then rendered by the
rules a browser applies: hidden parts are skipped, white space collapses, blocks start on lines of their own,
list items get their marks, and the cells of a table are aligned in columns.  All visible text is kept.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("head title script style template noscript iframe object svg canvas datalist".split())
#: Blocks, and those that an empty line sets apart.
BLOCKS = frozenset("address article aside blockquote dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html body legend li main nav ol optgroup option p pre section summary table ul".split())
SPACED = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
#: What may stand in the head; anything else ends it, because its end tag may be left out.
HEAD_PARTS = frozenset("base link meta noscript script style template title".split())
#: Open elements that a start tag ends, and the elements that shield those around them.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "tbody": {"thead", "tbody", "tr", "td", "th"}, "tfoot": {"thead", "tbody", "tr", "td", "th"}, "body": {"head"},
}
SHIELDS = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "option": {"select"}}
#: Parts of a table, and the elements that each stands directly in.
SECTIONS = frozenset(["thead", "tbody", "tfoot"])
PARENTS = dict.fromkeys(SECTIONS, {"table"}) | {"tr": {"table", *SECTIONS}} | dict.fromkeys(["td", "th"], {"table", "tr", *SECTIONS})
#: Elements nested deeper than this stand side by side in the tree.
DEEPEST = 200
INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
#: Where blocks inside a pre element begin and end.
EDGES = re.compile(r"\n?\r+")
SPACES = re.compile(r"[ \t\n\f\r]+")


class Element:
    """A node with its tag, attributes and children (elements and strings)."""

    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: dict[str, str | None]):
        self.tag, self.attributes, self.children = tag, attributes, []

    def visible(self) -> bool:
        """Whether neither the tag nor its attributes hide the element."""
        hidden = self.tag in HIDDEN or "hidden" in self.attributes or self.tag == "input" and self.attributes.get("type") == "hidden"
        return not hidden and not INVISIBLE.search(self.attributes.get("style") or "")


class TreeBuilder(HTMLParser):
    """Builds the element tree, with implied end tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("", {})]
        # Below the deepest level: open elements by tag, a hidden one among them, and what is open inside that.
        self.deep: Counter[str] = Counter()
        self.hidden: str | None = None
        self.inside: Counter[str] = Counter()

    def _close(self, tags: set[str], shields: set[str]) -> None:
        """End the outermost open element among ``tags`` that no shield encloses."""
        place = None
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in shields:
                break
            if self.open[i].tag in tags:
                place = i
        if place:
            del self.open[place:]

    def handle_starttag(self, tag, attrs):
        """Open an element after ending those that it implies the end of."""
        if self.hidden:
            ended = self.hidden in ENDED_BY.get(tag, {"p"} if tag in BLOCKS else ())
            if not ended or any(self.inside[shield] for shield in SHIELDS.get(tag, {"table"})):
                self.inside[tag] += tag not in VOID
                return
            self.hidden = None
        if self.open[-1].tag == "head" and tag not in HEAD_PARTS:
            self.open.pop()
        if tag in ENDED_BY:
            self._close(ENDED_BY[tag], SHIELDS.get(tag, {"table"}))
        elif tag in BLOCKS:
            self._close({"p"}, {"table", "td", "th", "button", "object"})
        if tag in PARENTS:
            self._enter_table(tag)
        element = Element(tag, dict(attrs))
        self.open[-1].children.append(element)
        if tag in VOID:
            return
        if len(self.open) < DEEPEST:
            self.open.append(element)
        elif element.visible():
            self.deep[tag] += 1
        else:
            self.hidden, self.inside = tag, Counter()

    def _enter_table(self, tag: str) -> None:
        """End what stands open between a part of a table and its parent, and supply the row that a cell lacks."""
        place = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i].tag in PARENTS[tag]), None)
        if place:
            del self.open[place + 1 :]
            if tag in ("td", "th") and self.open[-1].tag != "tr":
                self.handle_starttag("tr", [])

    def handle_startendtag(self, tag, attrs):
        """A slash does not end an element that is not void."""
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        """Close the innermost open element of this name; others are ignored."""
        if self.hidden:
            if self.inside[tag]:
                self.inside[tag] -= 1
                return
            if tag == self.hidden or self.deep[tag] or any(element.tag == tag for element in self.open):
                ended, self.hidden = self.hidden, None
                if tag == ended:
                    return
        if self.deep[tag]:
            self.deep[tag] -= 1
            if tag in BLOCKS:
                self.open[-1].children.append(Element("br", {}))
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                break
            if self.open[i].tag in ("td", "th", "table") and tag not in ("table", "tr", "tbody", "thead", "tfoot"):
                break

    def handle_data(self, data):
        """Add text to the innermost open element; text ends the head."""
        if self.hidden:
            return
        if self.open[-1].tag == "head" and data.strip():
            self.open.pop()
        self.open[-1].children.append(data)


class Page:
    """Collects rendered lines."""

    def __init__(self):
        self.lines, self.line, self.gap = [], "", False

    def text(self, data: str) -> None:
        """Add running text; white space collapses."""
        data = SPACES.sub(" ", data)
        self.line += data.lstrip(" ") if not self.line or self.line[-1] in " \n" else data

    def end_line(self, spaced: bool = False) -> None:
        """Finish the current line, if it holds anything, and ask for an empty line before the next."""
        if self.line.strip(" "):
            if self.gap and self.lines:
                self.lines.append("")
            self.lines.append(self.line.rstrip(" "))
            self.gap = False
        self.line = ""
        self.gap |= spaced


def _parts(element: Element) -> tuple[list[Element], list[Element | str]]:
    """Visible rows of a table or section, without those of tables inside it, and everything else it holds."""
    rows, others = [], []
    for child in element.children:
        if isinstance(child, Element) and child.tag in ("tr", *SECTIONS):
            inner = ([child], []) if child.tag == "tr" else _parts(child)
            if child.visible():
                rows += inner[0]
                others += [" ", *inner[1], " "]
        else:
            others.append(child)
    return rows, others


def _table(element: Element, page: Page) -> None:
    """Captions and stray content as blocks, then the rows with cells padded to their column's width."""
    rows, others = _parts(element)
    for child in others:
        _render(child, page)
    page.end_line()
    table = []
    for row in rows:
        cells = []
        for child in row.children:
            if isinstance(child, Element) and child.visible():
                text = " ".join(line for line in _lines(child) if line)
                if not text and child.tag not in ("td", "th"):
                    continue
                cells.append(text)
                cells += [""] * (min(int(span), 100) - 1 if (span := child.attributes.get("colspan") or "1").isdecimal() and len(span) < 5 else 0)
            elif isinstance(child, str) and child.strip():
                cells.append(SPACES.sub(" ", child).strip())
        table.append(cells)
    widths = [max(len(row[i]) for row in table if i < len(row)) for i in range(max(map(len, table), default=0))]
    for row in table:
        page.line = "  ".join(cell.ljust(min(width, 60)) for cell, width in zip(row, widths, strict=False))
        page.end_line()


def _preformatted(node: Element | str) -> str:
    """Visible text inside a pre element with its white space; blocks stand between carriage returns."""
    if isinstance(node, str):
        return node.replace("\r\n", "\n").replace("\r", "\n")
    if not node.visible():
        return ""
    if node.tag == "br":
        return "\n"
    if node.tag == "img":
        return node.attributes.get("alt") or ""
    if node.tag in ("table", "ul", "ol"):
        page = Page()
        _render(node, page)
        return "\r" + "\n".join(page.lines) + "\r"
    text = "".join(map(_preformatted, node.children))
    return f"\r{text}\r" if node.tag in BLOCKS else text


def _render(node: Element | str, page: Page) -> None:
    if isinstance(node, str):
        page.text(node)
        return
    if not node.visible():
        return
    tag = node.tag
    if tag == "br":
        page.end_line()
    elif tag == "img":
        page.text(node.attributes.get("alt") or "")
    elif tag == "pre":
        page.end_line(spaced=True)
        text = EDGES.sub("\n", "".join(map(_preformatted, node.children)))
        for line in text.strip("\n").split("\n"):
            page.line = line
            page.end_line(spaced=not line.strip())
        page.end_line(spaced=True)
    elif tag in BLOCKS:
        page.end_line(spaced=tag in SPACED)
        if tag == "table":
            _table(node, page)
        else:
            _children(node, page)
        page.end_line(spaced=tag in SPACED)
    else:
        _children(node, page)


def _children(node: Element, page: Page) -> None:
    """Render an element's children; items of a list are marked and indented."""
    number = 0
    for child in node.children:
        if node.tag in ("ul", "ol") and isinstance(child, Element) and child.tag == "li" and child.visible():
            number += 1
            mark = f"{number}. " if node.tag == "ol" else "- "
            page.end_line()
            for i, line in enumerate(line for line in _lines(child) if line):
                page.line = (mark if i == 0 else " " * len(mark)) + line
                page.end_line()
        else:
            _render(child, page)


def _lines(element: Element) -> list[str]:
    """Lines of an element's content on its own."""
    page = Page()
    _children(element, page)
    page.end_line()
    return page.lines


def render_html(html: str) -> str:
    """Visible text of a page; an empty or fully hidden page gives an empty text."""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return "\n".join(_lines(builder.open[0]))


def visible_text(html: Column) -> Column:
    """Visible text of each whole page; null stays null."""

    @F.arrow_udf("string")
    def render(pages: pa.Array) -> pa.Array:
        return pa.array([None if page is None else render_html(page) for page in pages.to_pylist()], pa.string())

    return render(html)
