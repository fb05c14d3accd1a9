"""Render the visible text of web pages with the layout that readers see."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonara.session import ship_code
from sonara.sources.tables import read_table

# Markup that is still open at the end of the page takes the rest with it, as in browsers, so no text is scanned twice.
# Quotes count only after an equals sign.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)""", re.S)
STYLE = re.compile(r"""\bstyle\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
HIDING = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)""", re.I)
QUOTED = re.compile(r"""=\s*(?:"[^"]*"|'[^']*')""")
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style title textarea noscript template iframe noframes".split())
IN_HEAD = frozenset("base basefont bgsound link meta title noscript noframes style script template".split())
INVISIBLE = frozenset("head script style title noscript template iframe noframes datalist select option".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure".split())
BLOCKS = SPACED | frozenset("""address article aside body caption center dd details dialog div dt fieldset figcaption footer form header
hr html legend li main menu nav section summary tr tbody thead tfoot""".split())
LISTS = frozenset(("ul", "ol", "menu"))
# A start tag ends these open elements, up to the nearest of the elements behind the bar.
IMPLIED = {
    "li": ("li", LISTS), "dt": ("dt dd", {"dl"}), "dd": ("dt dd", {"dl"}), "tr": ("tr td th caption", {"table"}),
    "td": ("td th", {"tr", "table"}), "th": ("td th", {"tr", "table"}), "option": ("option", {"select"}),
    "thead": ("thead tbody tfoot tr td th caption", {"table"}), "tbody": ("thead tbody tfoot tr td th caption", {"table"}),
    "tfoot": ("thead tbody tfoot tr td th caption", {"table"}), "body": ("head", {"html"}),
}
SCOPES = frozenset("table td th button".split())
# Table cells longer than this do not widen their column, so padding stays in proportion to the page.
COLUMN = 40
TABLE_PARTS = frozenset("table tr tbody thead tfoot".split())
IN_TABLE = TABLE_PARTS | frozenset("caption col colgroup td th".split())


@dataclass
class Flow:
    """Text laid out so far, and the line breaks or space that the next word needs."""

    parts: list[str] = field(default_factory=list)
    breaks: int = 0
    space: bool = False

    def need(self, breaks: int) -> None:
        self.breaks = max(self.breaks, breaks)

    def write(self, text: str, keep: bool = False) -> None:
        words = [text] if keep and text else re.split(r"[ \t\n\r\f]+", text)
        if not any(words):
            self.space = self.space or bool(text)
            return
        gap = "\n" * self.breaks if self.breaks else " " if (self.space or not words[0]) else ""
        self.parts.append((gap if self.parts else "") + " ".join(w for w in words if w))
        self.breaks, self.space = 0, not keep and not words[-1]

    def text(self) -> str:
        return "".join(self.parts)


@dataclass
class Element:
    tag: str
    visible: bool
    flow: Flow
    depth: int = 0
    items: int = 0
    rows: list[list[str]] = field(default_factory=list)


def in_line(cell: str) -> str:
    """A cell of at most two short lines as one line; one that holds more keeps its layout."""
    flat = " ".join(cell.split())
    return cell if "\n" in cell and (len(flat) > COLUMN or len(list(filter(None, cell.split("\n")))) > 2) else flat


def aligned(rows: list[list[str]]) -> str:
    """Table rows with their columns padded to one width.

    Where a cell holds several lines (paragraphs, a list, another table), the cells of its row stand below one another.
    """
    rows = [[in_line(cell) for cell in row] for row in rows]
    stacked = [any("\n" in cell for cell in row) for row in rows]
    widths = [0] * max(map(len, rows), default=0)
    for row in (row for row, high in zip(rows, stacked) if not high):
        for k, cell in enumerate(row):
            if widths[k] < len(cell) <= COLUMN:
                widths[k] = len(cell)
    lines = [
        "\n\n".join(filter(None, row)) + "\n" if high else "  ".join(cell.ljust(widths[k]) for k, cell in enumerate(row)).rstrip()
        for row, high in zip(rows, stacked)]
    return "\n".join(lines).rstrip("\n")


class Page:
    """Builds the tree of one page and lays out each element when it ends."""

    def __init__(self) -> None:
        self.open = [Element("", True, Flow())]
        # Where each tag is open, so that deep pages need no search through all open elements.
        self.places: defaultdict[str, list[int]] = defaultdict(list)

    def _push(self, element: Element) -> None:
        self.places[element.tag].append(len(self.open))
        self.open.append(element)

    def _pop(self) -> None:
        element = self.open.pop()
        self.places[element.tag].pop()
        self._finish(element)

    def _table(self) -> int:
        """Place of the innermost open table, or 0."""
        return self.places["table"][-1] if self.places["table"] else 0

    def _leave_head(self) -> None:
        """Both </head> and <body> may be left out, so whatever cannot stand in a head ends it."""
        if self.open[-1].tag == "head":
            self._pop()

    def _host(self) -> Element:
        """The element that lays out new content: what stands in a table but in no cell goes in front of the table."""
        if self.open[-1].tag in TABLE_PARTS and self._table():
            return self.open[self._table() - 1]
        return self.open[-1]

    def text(self, text: str) -> None:
        blank = not unescape(text).strip(" \t\n\r\f")
        if not blank:
            self._leave_head()
        top = self._host()
        if top.visible and not (blank and self.open[-1].tag in TABLE_PARTS):
            top.flow.write(unescape(text), bool(self.places["pre"]) and ("\n" in text or "  " in text))

    def start(self, tag: str, attributes: str) -> None:
        if self.open[-1].tag == "head" and tag in ("html", "head"):
            return
        if tag not in IN_HEAD:
            self._leave_head()
        names, stops = IMPLIED.get(tag, ("p", SCOPES) if tag in BLOCKS else ("", ()))
        if names:
            self._close(names.split(), stops)
        if tag == "table" and self.open[-1].tag in TABLE_PARTS:
            self._close(["table"], ())
        top = self.open[-1] if tag in IN_TABLE else self._host()
        style = STYLE.search(attributes)
        hidden = bool(style and HIDING.search(next(filter(None, style.groups()), ""))) or bool(HIDDEN.search(QUOTED.sub("=", attributes)))
        visible = top.visible and tag not in INVISIBLE and not hidden
        if tag == "br" and visible:
            top.flow.breaks += 1
        if tag in VOID:
            if tag == "hr" and visible:
                top.flow.need(1)
            return
        element = Element(tag, visible, top.flow, top.depth + (tag in LISTS))
        if visible:
            if tag in ("td", "th", "table"):
                element.flow = Flow()
            elif tag in BLOCKS:
                top.flow.need(2 if tag in SPACED and not (tag in LISTS and top.depth) else 1)
            if tag == "li":
                top.items += 1
                element.flow.write("  " * (top.depth - 1) + (f"{top.items}." if top.tag == "ol" else "-"), keep=True)
                element.flow.space = True
            elif tag == "tr":
                (self.open[self._table()] if self._table() else top).rows.append([])
        self._push(element)

    def end(self, tag: str) -> None:
        if tag == "p" and not self.places["p"]:
            self.start("p", "")
        self._close([tag], SCOPES - {tag} if tag not in TABLE_PARTS | {"body", "html"} else ())

    def _close(self, names: list[str], stops) -> None:
        """End the outermost element named, with all inside it, but none beyond an element of ``stops``."""
        last_stop = max((self.places[tag][-1] for tag in stops if self.places[tag] and tag not in names), default=0)
        if len(names) == 1:
            found = self.places[names[0]][-1:]
        else:
            found = [at[k] for at in (self.places[tag] for tag in names) if (k := bisect_right(at, last_stop)) < len(at)]
        if found and min(found) > last_stop:
            while len(self.open) > min(found):
                self._pop()

    def _finish(self, element: Element) -> None:
        above = self.open[-1]
        if not element.visible:
            return
        if element.tag in ("td", "th"):
            table = self.open[self._table()]
            if not self._table():
                above.flow.write(element.flow.text() + " ")
            else:
                table.rows = table.rows or [[]]
                table.rows[-1].append(element.flow.text())
        elif element.tag == "table":
            laid = "\n".join(filter(None, (element.flow.text(), aligned([r for r in element.rows if r]))))
            above.flow.need(2)
            above.flow.write(laid, keep=True)
            above.flow.need(2)
        elif element.tag in BLOCKS:
            element.flow.need(2 if element.tag in SPACED and not (element.tag in LISTS and element.depth > 1) else 1)

    def finish(self) -> str:
        while len(self.open) > 1:
            self._pop()
        return self.open[0].flow.text().replace("\xa0", " ")


def render(html: str | None) -> str:
    """All visible text of a page; broken markup is read as browsers read it, as far as tags can be told."""
    html, page, done = html or "", Page(), 0
    match = MARKUP.search(html)
    while match:
        page.text(html[done : match.start()])
        done = match.end()
        if match[2]:
            tag = match[2].lower()
            if match[1]:
                page.end(tag)
            else:
                page.start(tag, match[3])
                if tag in RAW:
                    close = re.compile(rf"</{re.escape(tag)}\b[^>]*+(?:>|\Z)", re.I).search(html, done)
                    inner = html[done : close.start() if close else len(html)]
                    page.text(inner)
                    page.end(tag)
                    done = close.end() if close else len(html)
        match = MARKUP.search(html, done)
    page.text(html[done:])
    return page.finish()


def _render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.drop(columns="html").assign(text=[render(h) for h in batch["html"]])


def page_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every page.

    Hidden elements, scripts, styles and the head are left out. Paragraphs,
    headings, lists and tables stand apart by a blank line, other blocks by a line
    break; list items carry a dash or number, table cells are aligned. A cell with
    several blocks keeps their layout. A null or empty page gives an empty text. Repeated
    rows stay, and very long pages take time and room in proportion to their length.
    """
    ship_code(pages.sparkSession)
    rows = pages.select("page_id", "url", "html")
    return rows.mapInPandas(_render, f"page_id {rows.schema['page_id'].dataType.simpleString()}, url string, text string")


def page_text_job(spark: SparkSession, tables: str) -> DataFrame:
    """The visible text of all pages."""
    return page_text(read_table(spark, tables, "pages")).withColumn("n_chars", F.length("text"))
