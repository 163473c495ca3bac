"""All visible text of HTML pages, laid out as a reader sees it.

A tree builder closes and opens the tags that HTML lets authors leave out.  The
renderer then walks the tree, skips what a browser does not show, and writes
blocks on lines of their own, paragraphs with a blank line between them, lists
with markers and indents, and tables with aligned columns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
                  r"""|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>""", re.DOTALL)
_ATTRIBUTE = re.compile(r"""([^\s/>=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>]*+))?""")
_HIDING = re.compile(r"(?<![\w-])(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.I)
_NUMBER = re.compile(r"""["']?\s*(-?\d{1,9})""")
_SPACES = re.compile(r"[ \t\n\f\r]+")

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_UNSHOWN = set("head script style template noscript iframe object audio video canvas datalist title".split())
_RAW = set("script style title textarea xmp noframes iframe noscript".split())
_IN_HEAD = set("base link meta title style script noscript template html head".split())
_SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr".split())
_BLOCK = _SPACED | set("address article aside body center dd details dialog div dt fieldset figcaption footer form "
                       "header hgroup html legend li main menu nav section summary caption optgroup option".split())
_ROWS = {"thead", "tbody", "tfoot"}
#: Parts of drawings and formulas that are not drawn themselves.
_UNDRAWN = set("desc metadata defs symbol annotation annotation-xml".split())
#: A start tag ends these open elements, as far out as one of the limits.
_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}), **{t: ({*_ROWS, "caption"}, {"table"}) for t in _ROWS},
}
_P_LIMITS = {"td", "th", "table", "button", "caption"}
#: Deeper elements become siblings, as in browsers.
_DEEPEST = 200
#: Columns are padded to their longest line up to this many characters.
ALIGNED_WIDTH = 40


class Element:
    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.attributes, self.children = tag, attributes, []


def _end(stack: list[Element], tags: set[str], limits: set[str]) -> None:
    for i in range(len(stack) - 1, 0, -1):
        if stack[i].tag in tags:
            del stack[i:]
            return
        if stack[i].tag in limits:
            return


def parse(html: str) -> Element:
    """The element tree of a page, with implied tags in place."""
    root = Element("html")
    stack, at, size = [root], 0, len(html)

    def text(part: str) -> None:
        if part:
            if stack[-1].tag == "head" and not part.isspace():
                stack.pop()
            stack[-1].children.append(unescape(part) if "&" in part else part)

    tags_end = html.rfind(">") + 1  # what opens after it never closes
    while at < size:
        found = _TAG.search(html, at, tags_end) if at < tags_end else None
        if not found:
            text(re.split("<[!?]", html[at:], maxsplit=1)[0])
            break
        text(html[at:found.start()])
        if found[0].startswith("<!--") and not found[0].endswith("-->"):
            break
        at = found.end()
        tag = (found[2] or found[5] or "").lower()
        if not tag:
            continue
        if found[1] or found[4]:
            if tag == "br":
                stack[-1].children.append(Element("br"))
            elif tag not in ("html", "body"):
                _end(stack, {tag}, set() if tag == "table" else {"table"} if tag in _ROWS | {"tr"} else {"td", "th"})
            continue
        if tag in ("html", "body"):
            _end(stack, {"head"}, set())
            continue
        if stack[-1].tag == "head" and tag not in _IN_HEAD:
            stack.pop()
        if tag in _BLOCK:
            _end(stack, {"p"}, _P_LIMITS)
        if tag in _ENDS:
            _end(stack, *_ENDS[tag])
        if tag in ("td", "th") and stack[-1].tag in _ROWS | {"table"}:
            stack[-1].children.append(Element("tr"))
            stack.append(stack[-1].children[-1])
        element = Element(tag, found[3] or found[6] or "")
        drawn = any(e.tag in ("svg", "math") for e in stack) or tag in ("svg", "math")
        if drawn and tag in _UNDRAWN:
            element.attributes = "hidden " + element.attributes
        closed = drawn and element.attributes.endswith("/")
        stack[-1].children.append(element)
        if closed:
            continue
        if tag in _RAW:
            close = re.compile(f"</{re.escape(tag)}(?=[\\s/>])[^>]*>?", re.I).search(html, at)
            inner, at = (html[at:close.start()], close.end()) if close else (html[at:], size)
            element.children.append(unescape(inner) if tag == "textarea" else inner)
        elif tag not in _VOID and len(stack) < _DEEPEST:
            stack.append(element)
    return root


class _Lines:
    """Finished lines, and the inline text of the line being written."""

    def __init__(self):
        self.lines: list[str] = []
        self.inline: list[str] = []

    def flush(self) -> None:
        if self.inline:
            text = _SPACES.sub(" ", "".join(self.inline))
            self.inline = []
            if text.strip(" \v"):
                self.lines += [line.strip(" ") for line in text.removesuffix(" ").removesuffix("\v").split("\v")]

    def blank(self) -> None:
        if self.lines and self.lines[-1]:
            self.lines.append("")

    def done(self) -> list[str]:
        self.flush()
        while self.lines and not self.lines[-1]:
            self.lines.pop()
        return self.lines


def _plain(element: Element) -> str:
    return "".join(c if isinstance(c, str) else "\n" if c.tag == "br" else _plain(c) if _shown(c) else ""
                   for c in element.children)


def _named(attributes: str) -> dict[str, str]:
    """Attributes by name; of repeated ones the first counts."""
    return {name.lower(): value for name, value in reversed(_ATTRIBUTE.findall(attributes))}


def _number(element: Element, name: str) -> int:
    """The number that an attribute holds, 1 if there is none."""
    found = _NUMBER.match(_named(element.attributes).get(name, ""))
    return int(found[1]) if found else 1


def _hidden(attributes: str) -> bool:
    named = _named(attributes)
    return "hidden" in named or bool(_HIDING.search(named.get("style", "")))


def _shown(element: Element) -> bool:
    return element.tag not in _UNSHOWN and not (element.attributes and _hidden(element.attributes))


def _span(cell: Element, kind: str) -> int:
    return min(max(1, _number(cell, kind)), 999)


def _placed(parent: Element, tags: set[str], through: set[str], out: _Lines) -> list[Element]:
    """The rows of a table or the cells of a row; whatever else stands between them is written to ``out``."""
    found = []
    for child in parent.children:
        if isinstance(child, str):
            _render_text(child, out)
        elif _shown(child):
            if child.tag in tags:
                found.append(child)
            elif child.tag in through or any(isinstance(c, Element) and c.tag in tags for c in child.children):
                found += _placed(child, tags, through, out)
            else:
                _render(child, out)
    return found


def _table(table: Element, out: _Lines) -> None:
    rows = [_placed(row, {"td", "th"}, {"form"}, out) for row in _placed(table, {"tr"}, _ROWS | {"form"}, out)]
    out.flush()
    taken: dict[int, int] = {}  # rows that a cell above still covers, by column
    grid, widths = [], {}
    for row in rows:
        column, cells = 0, {}
        for cell in row:
            while taken.get(column, 0) > 0:
                column += 1
            wide, tall = _span(cell, "colspan"), _span(cell, "rowspan")
            cells[column] = _block_lines(cell)
            if wide == 1:
                fitting = [len(line) for line in cells[column] if len(line) <= ALIGNED_WIDTH]
                widths[column] = max([widths.get(column, 0), *fitting])
            for c in range(column, column + wide):
                taken[c] = tall
            column += wide
        taken = {c: n - 1 for c, n in taken.items() if n > 1}
        grid.append(cells)
    for cells in grid:
        for i in range(max(map(len, cells.values()), default=0)):
            line, place = "", 0
            for column in range(max(cells) + 1):
                part = cells[column][i] if column in cells and i < len(cells[column]) else ""
                if part:
                    line = line.ljust(place) + part
                place += widths.get(column, 0) + 2
                line += "  " if part else ""
            out.lines.append(line.rstrip())


def _list(element: Element, out: _Lines) -> None:
    number = _number(element, "start")
    for child in element.children:
        if isinstance(child, str):
            _render_text(child, out)
        elif _shown(child):
            if child.tag != "li":
                _render(child, out)
                continue
            out.flush()
            marker = f"{number}. " if element.tag == "ol" else "- "
            number += 1
            lines = _block_lines(child)
            out.lines += [(marker if i == 0 else " " * len(marker) if line else "") + line for i, line in enumerate(lines)]
    out.flush()


def _render_text(text: str, out: _Lines) -> None:
    out.inline.append(text.replace("\v", " "))


def _render(element: Element, out: _Lines) -> None:
    """Write a shown element; inline elements go on with the line of their parent."""
    tag = element.tag
    if tag == "br":
        out.inline.append("\v")
        return
    if tag == "text":
        out.inline.append(" ")
    block = tag in _BLOCK
    if block:
        out.flush()
        if tag in _SPACED:
            out.blank()
    if tag == "table":
        _table(element, out)
    elif tag in ("ul", "ol", "menu"):
        _list(element, out)
    elif tag in ("pre", "textarea"):
        out.flush()
        out.lines += _plain(element).removeprefix("\n").rstrip("\n").split("\n")
    else:
        for child in element.children:
            if isinstance(child, str):
                _render_text(child, out)
            elif _shown(child):
                _render(child, out)
    if block:
        out.flush()
        if tag in _SPACED:
            out.blank()


def _block_lines(element: Element) -> list[str]:
    out = _Lines()
    for child in element.children:
        if isinstance(child, str):
            _render_text(child, out)
        elif _shown(child):
            _render(child, out)
    return out.done()


def visible_text(html: str | None) -> str:
    """The visible text of one page; empty for a null or empty page."""
    return "\n".join(_block_lines(parse(html))).replace("\xa0", " ") if html else ""


def page_texts(pages: DataFrame, id_column: str = "page_id", html_column: str = "html") -> DataFrame:
    """``(id_column, text)`` for every row, repeated rows and rows without an id included."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                texts = [visible_text(html.as_py()) for html in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], names=[id_column, "text"])

    return (pages.select(F.col(id_column).cast("long"), F.col(html_column).cast("string"))
            .mapInArrow(extract, f"`{id_column}` long, text string"))
