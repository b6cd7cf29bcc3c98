"""The text of web pages as a reader sees it: blocks, lists and aligned tables.

Two steps per page: a tree builder that closes the tags authors leave open, and a
renderer that walks the tree once.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser
from unicodedata import east_asian_width

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from marketlane.session import ship_package

# Elements without content, and those whose content is never shown.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
HIDDEN = {"head", "script", "style", "template", "noscript", "iframe", "object", "svg", "canvas", "datalist", "title", "audio", "video"}
# Elements that start on a line of their own; those in SPACED keep a blank line around them.
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "legend",
    "li", "main", "menu", "nav", "ol", "option", "p", "pre", "section", "summary", "table", "tbody", "tfoot", "thead", "tr", "ul",
}
SPACED = {"blockquote", "dl", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "ol", "p", "pre", "table", "ul"}
# An opening tag ends these open elements, unless an element of the second set lies between.
_ROW_GROUP = {"thead", "tbody", "tfoot"}
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "tr": ({"tr", "td", "th", "caption", "colgroup"}, {"table"}),
    "td": ({"td", "th", "caption", "colgroup"}, {"table", "tr"}),
    "th": ({"td", "th", "caption", "colgroup"}, {"table", "tr"}),
    **dict.fromkeys(_ROW_GROUP, (_ROW_GROUP | {"tr", "td", "th", "caption", "colgroup"}, {"table"})),
    "body": ({"head"}, set()),
}
# Elements that can stand in a head; any other one, or text, ends it.
IN_HEAD = {"base", "basefont", "bgsound", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
# Elements in which a slash at the end of a tag closes it; elsewhere it means nothing.
SELF_CLOSING = {"svg", "math"}
MAX_DEPTH = 200
# Rows taken by a table cell that goes down to the end of its table.
MOST_ROWS = 65_534


class Node:
    """An element with its attributes, and its children in order: text or nodes."""

    __slots__ = ("tag", "attrs", "children", "hidden")

    def __init__(self, tag: str, attrs: dict[str, str | None]) -> None:
        self.tag, self.attrs, self.children = tag, attrs, []
        self.hidden = False  # itself or an element around it

    def visible(self) -> bool:
        """Whether the element's tag, attributes and inline style let it be seen."""
        if self.tag in HIDDEN or "hidden" in self.attrs or self.attrs.get("aria-hidden") == "true":
            return False
        if self.tag == "input" or (self.tag == "dialog" and "open" not in self.attrs):
            return False
        style = "".join((self.attrs.get("style") or "").lower().split())
        return "display:none" not in style and "visibility:hidden" not in style


class TreeBuilder(HTMLParser):
    """Builds the tree of a page however badly its tags are nested."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("html", {})
        self.open = [self.root]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html",):
            return
        if tag in IMPLIED_ENDS:
            self._end(*IMPLIED_ENDS[tag])
        if tag in BLOCKS:
            self._end({"p"}, {"table", "td", "th", "li", "div", "button", "object"})
        if tag not in IN_HEAD:
            self._end_head()
        if tag in ("td", "th") and self.open[-1].tag in {"table", *_ROW_GROUP}:
            self.handle_starttag("tr", [])
        node = Node(tag, dict(attrs))
        node.hidden = self.open[-1].hidden or not node.visible()
        self.open[-1].children.append(node)
        # Deeper elements become children of the deepest allowed one, so that nothing is lost.
        # Hidden ones are opened at any depth, as what they hold must stay hidden.
        if tag not in VOID and (node.hidden or len(self.open) < MAX_DEPTH):
            self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        before = self.open[-1]
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.open[-1] is not before and any(node.tag in SELF_CLOSING for node in self.open):
            self.open.pop()

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("html", "body"):
            self._end({tag}, {"table"} if tag != "table" else set(), nearest=True)

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        self.open[-1].children.append(data)

    def _end_head(self) -> None:
        """Close the head if what follows would stand directly in it."""
        if self.open[-1].tag == "head":
            self.open.pop()

    def _end(self, tags: set[str], limits: set[str], nearest: bool = False) -> None:
        """Close the outermost or nearest open element of ``tags`` inside the nearest of ``limits``."""
        found = None
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                found = depth
                if nearest:
                    break
            elif self.open[depth].tag in limits:
                break
        if found:
            del self.open[found:]


class Renderer:
    """Collects lines; white space collapses and blocks are set apart as a browser does it."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = False

    def text(self, data: str) -> None:
        """Add running text, one space for any white space."""
        if not data.strip():
            if data and self.line and not self.line[-1].endswith(" "):
                self.line.append(" ")
            return
        start = " " if data[0].isspace() and self.line and not self.line[-1].endswith(" ") else ""
        self.line.append(start + " ".join(data.split()) + (" " if data[-1].isspace() else ""))

    def end_line(self, gap: bool = False) -> None:
        """End the line, if it has text; with ``gap`` the next one follows a blank line."""
        line = "".join(self.line).strip()
        self.line = []
        if line:
            self.add([line])
        self.gap |= gap

    def add(self, lines: list[str]) -> None:
        """Add finished lines as they are."""
        if self.gap and self.lines:
            self.lines.append("")
        self.gap = False
        self.lines += lines

    def node(self, node: Node) -> None:
        """Render one element and what it holds."""
        if not node.visible():
            return
        tag = node.tag
        if tag == "br":
            line = "".join(self.line).strip()
            self.line = []
            self.add([line])
        elif tag == "img":
            self.text(node.attrs.get("alt") or "")
        elif tag == "pre":
            self.end_line(gap=True)
            self.add(_plain(node).strip("\n").split("\n"))
            self.gap = True
        elif tag == "table":
            self.end_line(gap=True)
            self.add(_table(node))
            self.gap = True
        elif tag in ("ul", "ol", "menu", "dl", "blockquote"):
            self.end_line(gap=tag in SPACED)
            self.add(_indented(node))
            self.gap |= tag in SPACED
        else:
            if tag in BLOCKS:
                self.end_line(gap=tag in SPACED)
            self.children(node)
            if tag in BLOCKS:
                self.end_line(gap=tag in SPACED)
            elif tag in ("td", "th"):
                self.text(" ")

    def children(self, node: Node) -> None:
        for child in node.children:
            if isinstance(child, str):
                self.text(child)
            else:
                self.node(child)


def _lines(node: Node) -> list[str]:
    """The lines of what an element holds."""
    inner = Renderer()
    inner.children(node)
    inner.end_line()
    return inner.lines


def _plain(node: Node) -> str:
    """Text with its white space kept, for preformatted elements."""
    return "".join(
        child if isinstance(child, str) else "\n" if child.tag == "br" else _plain(child) if child.visible() else ""
        for child in node.children
    )


def _indented(node: Node) -> list[str]:
    """A list with its marks, or a quotation, set in from the left."""
    out: list[str] = []
    count = _number(node, "start", 1)
    loose = Node(node.tag, {})
    for child in [*node.children, None]:
        item = isinstance(child, Node) and child.tag in ("li", "dt", "dd")
        if child is not None and not item:
            loose.children.append(child)
            continue
        out += [f"  {line}" if line else line for line in _lines(loose)]
        loose.children = []
        if child is None or not child.visible():
            continue
        mark = {"li": f"{count}. " if node.tag == "ol" else "- ", "dt": "", "dd": "  "}[child.tag]
        count += child.tag == "li"
        lines = _lines(child) or [""]
        out += [mark + lines[0], *(" " * len(mark) + line if line else line for line in lines[1:])]
    return out


def _rows(node: Node) -> Iterator[Node]:
    """Rows of a table in order, also inside row groups."""
    for child in node.children:
        if isinstance(child, Node) and child.visible():
            if child.tag == "tr":
                yield child
            elif child.tag in _ROW_GROUP:
                yield from _rows(child)


def _outside(node: Node) -> Iterator[Node | str]:
    """What a table holds beside its rows, also inside row groups."""
    for child in node.children:
        if isinstance(child, str) or child.tag not in {"tr", *_ROW_GROUP}:
            yield child
        elif child.tag in _ROW_GROUP and child.visible():
            yield from _outside(child)


def _width(text: str) -> int:
    """Columns a text takes in a fixed-width font."""
    return len(text) if text.isascii() else sum(2 if east_asian_width(c) in "WF" else 1 for c in text)


def _table(node: Node) -> list[str]:
    """A table with its columns aligned; text outside the cells comes first."""
    outside = Node("div", {})
    outside.children = list(_outside(node))
    grid: list[dict[int, list[str]]] = []
    # Columns that cells of earlier rows still take, and for how many rows.
    taken: list[tuple[int, int, int]] = []
    for row in _rows(node):
        cells: dict[int, list[str]] = {}
        at, opened = 0, []
        for cell in row.children:
            wide = high = 1
            if isinstance(cell, Node) and cell.visible():
                lines = _lines(cell) if cell.tag in ("td", "th") else _lines(_wrapped(cell))
                wide = max(1, _number(cell, "colspan", 1))
                high = _number(cell, "rowspan", 1) or MOST_ROWS
            elif isinstance(cell, str) and cell.strip():
                lines = [" ".join(cell.split())]
            else:
                continue
            while after := next((end for start, end, _ in taken if start <= at < end), 0):
                at = after
            cells[at] = lines
            if high > 1:
                opened.append((at, at + wide, high - 1))
            at += wide
        taken = [(start, end, rows - 1) for start, end, rows in taken if rows > 1] + opened
        grid.append(cells)
    # Columns in which no cell starts take no room.
    widths = dict.fromkeys(sorted({at for cells in grid for at in cells}), 0)
    for cells in grid:
        for at in list(cells)[:-1]:
            widths[at] = max([widths[at], *map(_width, cells[at])])
    out = _lines(outside)
    for cells in grid:
        shown = [(cells.get(at, []), width) for at, width in widths.items() if cells and at <= max(cells)]
        for k in range(max(map(len, cells.values()), default=0)):
            texts = [(lines[k] if k < len(lines) else "", width) for lines, width in shown]
            out.append("  ".join(text + " " * (width - _width(text)) for text, width in texts).rstrip())
    return out


def _number(node: Node, name: str, default: int) -> int:
    """A whole number given as an attribute; longer ones than nine digits do not count."""
    value = node.attrs.get(name) or ""
    return int(value) if value.isascii() and value.isdigit() and len(value) < 10 else default


def _wrapped(node: Node) -> Node:
    outer = Node("td", {})
    outer.children.append(node)
    return outer


def html_to_text(html: str | None) -> str:
    """All visible text of a page; null and empty pages give an empty text."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    page = Renderer()
    page.node(builder.root)
    page.end_line()
    return "\n".join(page.lines).strip("\n")


def render_pages(pages: DataFrame) -> DataFrame:
    """Add ``text``, the visible text of the column ``html``, to all rows.

    Kept are blank lines between paragraphs and the like, list marks, and table columns.
    Left out are elements that a browser hides by their tag, their attributes or their
    inline style.  An existing column ``text`` is replaced.
    """
    ship_package(pages.sparkSession)
    out = pages.drop("text")
    schema = T.StructType([*out.schema.fields, T.StructField("text", T.StringType())])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                part = batch.slice(at, 100)
                texts = pa.array([html_to_text(page.as_py()) for page in part.column("html")], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], names=names)

    return out.mapInArrow(run, schema)
