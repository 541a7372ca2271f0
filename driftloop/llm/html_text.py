"""Render the visible text of web pages as a reader sees it laid out.

Tags build the tree of open elements, with the end tags that authors may leave out implied.
Each element is laid out when it closes: paragraphs and headings stand apart, list items have
their mark, the cells of a table line up in columns, preformatted text keeps its spaces.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HIDDEN = {"head", "script", "style", "template", "noscript", "title", "iframe", "object", "svg", "datalist"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "pre", "blockquote", "table", "figure", "fieldset"}
BLOCKS = SPACED | {"address", "article", "aside", "body", "caption", "dd", "details", "dialog", "div", "dt", "figcaption", "footer",
                   "form", "header", "hr", "html", "li", "main", "nav", "option", "section", "summary", "tr", "tbody", "thead", "tfoot"}
FOREIGN = {"svg", "math"}
CELLS = {"td", "th"}
# A table with one of these in a cell lays out a page.
LAYOUT = {"table", "h1", "h2", "h3", "h4", "h5", "h6", "article", "aside", "footer", "form", "header", "main", "nav", "section"}
# What may stand in <head>, and what hides such tags from it; anything else begins the body.
IN_HEAD = {"html", "head", "base", "link", "meta", "title", "style", "script", "noscript", "template"}
CLOSED_IN_HEAD = {"title", "style", "script", "noscript", "template"}
# An element that opens closes the nearest open element of the first set, unless one of the second lies between.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "td": (CELLS, {"tr", "table"}), "th": (CELLS, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}), "thead": ({"thead", "tbody"}, {"table"}), "tfoot": ({"thead", "tbody"}, {"table"}),
}
SPACE = re.compile(r"[ \t\n\r\f]+")
UNSEEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
WIDEST = 60


class Element:
    """An open element: loose text, and finished blocks as (lines, blank lines around)."""

    def __init__(self, tag: str, hidden: bool = False, exact: bool = False, span: int = 1, down: int = 1):
        self.tag, self.hidden, self.exact, self.span, self.down, self.number, self.layout = tag, hidden, exact, span, down, 1, False
        self.parts: list[str | tuple[list[str], int]] = []
        self.rows: list[list[tuple[list[str], int, int]]] = []

    def lines(self) -> list[str]:
        out: list[str] = []
        loose: list[str] = []
        gap = 0

        def flush() -> None:
            nonlocal gap
            text = "".join(loose)
            if self.exact:
                found = [line.rstrip() for line in text.replace("\r\n", "\n").replace("\v", "\n").strip("\n").split("\n")]
            else:
                found = [SPACE.sub(" ", line).strip(" ") for line in text.split("\v")]
            if any(found):
                out.extend([""] * (gap if out else 0))
                out.extend(found[:-1] if not found[-1] else found)
                gap = 0
            loose.clear()

        for part in self.parts:
            if isinstance(part, str):
                loose.append(part)
                continue
            flush()
            lines, space = part
            if lines:
                out.extend([""] * (max(gap, space) if out else 0))
                out.extend(lines)
            gap = max(space, 0 if lines else gap)
        flush()
        return out


def _aligned(rows: list[list[tuple[list[str], int, int]]]) -> list[list[tuple[list[str], int]]]:
    """Rows of cells and their widths, with empty cells where one from a row above reaches down."""
    out, reaching = [], {}
    for row in rows:
        cells, at, below = [], 0, {}
        for lines, span, down in row:
            while reaching.get(at):
                cells.append(([], 1))
                at += 1
            cells.append((lines, span))
            if down > 1:
                below |= {column: down - 1 for column in range(at, at + span)}
            at += span
        out.append(cells)
        reaching = {column: left - 1 for column, left in reaching.items() if left > 1} | below
    return out


def _table(rows: list[list[tuple[list[str], int, int]]], layout: bool = False) -> list[str]:
    """Rows of cells in columns, or all cells below each other if the table only lays out a page.

    Lines of over ``WIDEST`` characters don't widen their column; what follows in the row moves to the right.
    """
    rows = [row for row in _aligned(rows) if any(lines for lines, _ in row)]
    if layout:
        return [line for row in rows for lines, _ in row for line in lines]
    widths: list[int] = []
    for row in rows:
        at = 0
        for lines, span in row:
            widths.extend([0] * (at + span - len(widths)))
            if span == 1:
                widths[at] = max([widths[at], *(len(line) for line in lines if len(line) <= WIDEST)])
            at += span
    out = []
    for row in rows:
        for i in range(max(len(lines) for lines, _ in row)):
            at, line = 0, ""
            for lines, span in row:
                text = lines[i] if i < len(lines) else ""
                line += (text + "  ").ljust(sum(widths[at:at + span]) + 2 * span)
                at += span
            out.append(line.rstrip())
    return out


class Page(HTMLParser):
    """Lays out a page while it is read."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("html")]
        self.count: Counter[str] = Counter()

    def _push(self, element: Element) -> None:
        self.open.append(element)
        self.count[element.tag] += 1

    def _find(self, tags: set[str], stop: set[str]) -> int:
        """Place of the nearest open element of ``tags`` that none of ``stop`` hides; 0 if there is none."""
        if not any(map(self.count.__getitem__, tags)):
            return 0
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                return depth
            if self.open[depth].tag in stop:
                return 0
        return 0

    def _close(self, depth: int) -> None:
        while depth and len(self.open) > depth:
            done, outer = self.open.pop(), self.open[-1]
            self.count[done.tag] -= 1
            if done.hidden:
                continue
            if done.tag in LAYOUT and self._find(CELLS, {"table", "caption"}):
                next(e for e in reversed(self.open) if e.tag in ("table", "html")).layout = True
            if done.tag in CELLS:
                row = next((e for e in reversed(self.open) if e.tag in ("tr", "table")), outer)
                row.rows = row.rows or [[]]
                row.rows[-1].append((done.lines(), done.span, done.down))
            elif done.tag == "tr":
                table = next((e for e in reversed(self.open) if e.tag == "table"), None)
                loose = done.lines()
                if table is None:
                    outer.parts.append((loose + _table(done.rows), 0))
                else:
                    table.rows += [[(loose, 1, 1)]] * bool(loose) + done.rows
            elif done.tag in BLOCKS or (done.exact and not outer.exact):
                lines = done.lines()
                if done.tag == "table":
                    lines += _table(done.rows, done.layout)
                if done.tag in ("li", "dd", "blockquote") and lines:
                    mark = {"li": f"{done.number}. " if done.number else "- ", "dd": "  ", "blockquote": "> "}[done.tag]
                    rest = mark if done.tag == "blockquote" else " " * len(mark)
                    lines = [(rest if i else mark) + line if line else "" for i, line in enumerate(lines)]
                nested = done.tag in ("ul", "ol") and self.count["li"] > 0
                outer.parts.append((lines, int(done.tag in SPACED and not nested)))
            else:
                outer.parts += done.parts

    def _end_head(self) -> None:
        if self.open[-1].hidden:
            self._close(self._find({"head"}, CLOSED_IN_HEAD))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        if tag in BLOCKS:
            self._close(self._find({"p"}, CELLS | {"table", "button"}))
        if tag in IMPLIED:
            self._close(self._find(*IMPLIED[tag]))
        outer, given = self.open[-1], dict(attrs)
        if tag == "br":
            outer.parts.append("\v")
        elif tag == "hr":
            outer.parts.append(([], 1))
        if tag in VOID:
            return
        if tag in CELLS and not self._find({"tr"}, {"table"}):
            self._push(Element("tr", outer.hidden))
        hidden = outer.hidden or tag in HIDDEN or "hidden" in given or bool(UNSEEN.search(given.get("style") or ""))
        span, down = (min(int(n), 1000) if n.isdecimal() and int(n) else 1 for n in ((given.get(name) or "1").strip() for name in ("colspan", "rowspan")))
        exact = outer.exact or tag in ("pre", "textarea")
        new = Element(tag, hidden, exact, span, down)
        if tag == "li":
            ordered = next((e for e in reversed(self.open) if e.tag in ("ul", "ol")), None)
            new.number = ordered.number if ordered and ordered.tag == "ol" else 0
            if ordered:
                ordered.number += 1
        self._push(new)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # Only drawings and formulas, and what is in them, can end with the tag that begins them.
        if tag not in FOREIGN and not self._find(FOREIGN, set()):
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("html", "body"):
            self._close(self._find({tag}, set() if tag in CELLS | {"tr", "table", "tbody", "thead", "tfoot"} else CELLS))

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and SPACE.sub("", data):
            self._end_head()
        top = self.open[-1]
        if top.hidden:
            return
        top.parts.append(data if top.exact else data.replace("\v", " "))


def page_text(html: str | None) -> str:
    """The visible text of one page; empty for null or blank pages."""
    page = Page()
    page.feed(html or "")
    page.close()
    page._close(1)
    return "\n".join(page.open[0].lines())


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the visible text of column ``html``, to each row in place of ``html``.

    Everything a browser would show is kept: navigation and footers too. Null pages give an
    empty text. An earlier column ``text`` is replaced.
    """
    rest = [c for c in pages.columns if c not in ("html", "text")]

    def render(batches):
        for batch in batches:
            texts = pa.array([page_text(html.as_py()) for html in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([*map(batch.column, rest), texts], [*rest, "text"])

    chosen = pages.select(*rest, F.col("html").cast("string").alias("text"))
    return pages.select(*rest, F.col("html").cast("string").alias("html")).mapInArrow(render, chosen.schema)
