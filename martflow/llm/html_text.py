"""Extract the visible text of web pages, laid out as in a text browser."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate, count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column

from martflow.llm.arrays import make_struct_array
from martflow.llm.html_style import StyleSheet
from martflow.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    TABLE_PART_TAGS,
    Element,
    parse_html,
)
from martflow.llm.texts import map_texts

CELL_GAP = 2
MAX_ALIGNED_CELL_WIDTH = 80
MAX_ALIGNED_POSITION = 400
MAX_CELL_SPAN = 100

# Browser defaults: tags that are hidden, surrounded by blank lines, or preformatted.
_HIDDEN_TAGS = frozenset(
    """audio canvas datalist desc iframe metadata noembed noframes noscript rp script style
    template title video""".split()
)
_BLANK_LINE_TAGS = (
    HEADING_TAGS | LIST_TAGS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_PREFORMATTED_TAGS = frozenset("listing pre textarea xmp".split())
_NEW_LINE_TAGS = BLOCK_TAGS | TABLE_PART_TAGS | {"option"}

_SPACES = re.compile(r"[ \t\n\f\r]+")
_NUMBER = re.compile(r"\s*(-?[0-9]{1,9})")


def extract_page_text(html: Column | str) -> Column:
    """Return a struct column with each page's ``title`` and all its visible ``text``.

    Block elements start a new line, and blank lines surround paragraphs, headings, lists and tables.
    List items get a bullet or number and are indented by depth, and table columns are aligned.
    Scripts, styles, comments, soft hyphens and content hidden by attributes or the page's embedded
    ``StyleSheet`` are dropped. Linked style sheets aren't fetched.

    Any string is accepted, however long, deeply nested or malformed. Null and empty pages produce
    empty text, and a missing title is null. The result depends only on the input page.
    """

    def render_batch(pages: pa.Array) -> pa.StructArray:
        titles, texts = zip(*map(render_page, pages.to_pylist()))
        return make_struct_array(title=pa.array(titles, pa.string()), text=texts)

    return map_texts(render_batch, html, "title string, text string")


def render_page(markup: str) -> tuple[str | None, str]:
    """Return the title and visible text of a single page."""
    root = parse_html(
        markup.removeprefix("\ufeff").replace("\r\n", "\n").replace("\0", "")
    )
    titles = (
        _SPACES.sub(" ", title).strip() for title in _iter_raw_texts(root, "title")
    )
    style = _Style(StyleSheet(_iter_raw_texts(root, "style")))
    return next(titles, None), "\n".join(_render_lines(root, style))


class _Style(NamedTuple):
    """An element's computed style. ``gap`` is 0 for inline, 1 for a new line and 2 for a blank line."""

    sheet: StyleSheet
    gap: int = 0
    visible: bool = True
    verbatim: bool = False
    in_item: bool = False


class _TextWriter:
    """Text buffer that defers spaces and line breaks to avoid leading and trailing whitespace."""

    def __init__(self) -> None:
        self._parts: list[str] = []
        self._breaks, self._space = 0, ""

    def lines(self) -> list[str]:
        return (
            [line.rstrip() for line in "".join(self._parts).split("\n")]
            if self._parts
            else []
        )

    def gap(self, breaks: int) -> None:
        self._breaks = max(self._breaks, breaks)

    def line_break(self) -> None:
        self._breaks += 1

    def words(self, text: str) -> None:
        text = _SPACES.sub(" ", text)
        self._space = " " if text.startswith(" ") else self._space
        self.verbatim(text.strip(" "))
        self._space = " " if text.endswith(" ") else self._space

    def verbatim(self, text: str) -> None:
        text = text.replace("\N{SOFT HYPHEN}", "")
        content = text.rstrip("\n")
        if content:
            separator = ("\n" * self._breaks or self._space) if self._parts else ""
            self._parts.append(separator + content.replace("\xa0", " "))
            self._breaks, self._space = 0, ""
        self._breaks += len(text) - len(content)

    def block(self, lines: Iterable[str], marker: str = "") -> None:
        self.gap(1)
        if text := ("\n" + " " * len(marker)).join(lines):
            self.verbatim(marker + text)
        self.gap(1)


def _compute_style(element: Element, parent_style: _Style) -> _Style | None:
    """Return the element's computed style, or None if its entire subtree is hidden."""
    tag, attributes = element.tag, element.attributes
    properties = parent_style.sheet.properties(element)
    display = properties.get("display", "")
    if (
        tag in _HIDDEN_TAGS
        or display == "none"
        or (tag == "dialog" and "open" not in attributes)
    ):
        return None
    if display.startswith("inline"):
        gap = 0
    elif tag in _BLANK_LINE_TAGS and not (tag in LIST_TAGS and parent_style.in_item):
        gap = 2
    else:
        gap = int(tag in _NEW_LINE_TAGS or display in ("block", "flex", "grid"))
    visibility_flags = {"visible": True, "hidden": False, "collapse": False}
    return _Style(
        parent_style.sheet,
        gap,
        visibility_flags.get(properties.get("visibility"), parent_style.visible),
        parent_style.verbatim
        or tag in _PREFORMATTED_TAGS
        or properties.get("white-space", "").startswith("pre"),
        parent_style.in_item or tag == "li",
    )


def _iter_visible_children(
    element: Element, style: _Style
) -> Iterator[tuple[Element | str, _Style]]:
    is_collapsed = element.tag == "details" and "open" not in element.attributes
    for index, child in enumerate(element.children):
        if isinstance(child, str):
            if style.visible and not is_collapsed:
                strip_leading_newline = index == 0 and element.tag in _PREFORMATTED_TAGS
                yield (
                    child.removeprefix("\n") if strip_leading_newline else child
                ), style
        elif (not is_collapsed or child.tag == "summary") and (
            child_style := _compute_style(child, style)
        ):
            yield child, child_style


def _render_lines(element: Element, style: _Style) -> list[str]:
    _write_children(writer := _TextWriter(), element, style)
    return writer.lines()


def _write_children(writer: _TextWriter, element: Element, style: _Style) -> None:
    item_number = (
        _parse_int_attribute(element, "start", 1) - 1 if element.tag == "ol" else None
    )
    for child, child_style in _iter_visible_children(element, style):
        if item_number is not None and not isinstance(child, str) and child.tag == "li":
            item_number = _parse_int_attribute(child, "value", item_number + 1)
        _write(
            writer,
            child,
            child_style,
            "* " if item_number is None else f"{item_number}. ",
        )


def _write(
    writer: _TextWriter, node: Element | str, style: _Style, marker: str = "* "
) -> None:
    if isinstance(node, str):
        (writer.verbatim if style.verbatim else writer.words)(node)
        return
    writer.gap(style.gap)
    if node.tag == "br":
        writer.line_break()
    elif node.tag == "table":
        writer.block(_align_table_rows(list(_rows(writer, node, style))))
    elif node.tag in ("blockquote", "dd", "li") and style.gap:
        writer.block(_render_lines(node, style), marker if node.tag == "li" else "  ")
    else:
        _write_children(writer, node, style)
    writer.gap(style.gap)


class _Cell(NamedTuple):
    lines: list[str]
    columns: int
    rows: int


def _rows(
    writer: _TextWriter, element: Element, style: _Style
) -> Iterator[list[_Cell]]:
    """Yield a table's rows. The caption and any content outside cells are written before the table."""
    cells = []
    for child, child_style in _iter_visible_children(element, style):
        if isinstance(child, str) or child.tag in ("caption", "table"):
            _write(writer, child, child_style)
        elif child.tag in CELL_TAGS:
            colspan = min(
                max(_parse_int_attribute(child, "colspan", 1), 1), MAX_CELL_SPAN
            )
            cells.append(
                _Cell(
                    _render_lines(child, child_style),
                    colspan,
                    _parse_int_attribute(child, "rowspan", 1),
                )
            )
        elif child.tag in TABLE_PART_TAGS or child.tag == "form":
            yield from _rows(writer, child, child_style)
        else:
            _write(writer, child, child_style)
    if cells:
        yield cells


def _align_table_rows(rows: list[list[_Cell]]) -> Iterator[str]:
    """Yield the table's lines, padding cells so that the columns are left-aligned.

    An oversized cell, such as one in a page layout table, shifts only its own row.
    """
    grid = []
    widths = defaultdict(int)
    occupied_until = {}
    for row, cells in enumerate(rows):
        column, grid_row = 0, []
        for cell in cells:
            column = next(
                candidate
                for candidate in count(column)
                if occupied_until.get(candidate, 0) <= row
            )
            grid_row.append((column, cell.lines))
            width = (
                min(
                    max(map(_display_width, cell.lines), default=0),
                    MAX_ALIGNED_CELL_WIDTH,
                )
                + CELL_GAP
            )
            for spanned_column in range(
                column, min(column + cell.columns, MAX_ALIGNED_POSITION)
            ):
                widths[spanned_column] = max(
                    widths[spanned_column], -(-width // cell.columns)
                )
                occupied_until[spanned_column] = row + cell.rows
            column += cell.columns
        grid.append(grid_row)
    column_starts = list(
        accumulate((widths[column] for column in range(len(widths))), initial=0)
    )
    for grid_row in grid:
        line_parts = defaultdict(list)
        line_widths = defaultdict(int)
        for column, lines in grid_row:
            start = min(column_starts[min(column, len(widths))], MAX_ALIGNED_POSITION)
            for line_index, line in enumerate(lines):
                padding = max(
                    start - line_widths[line_index],
                    CELL_GAP if line_widths[line_index] else 0,
                )
                line_parts[line_index].append(" " * padding + line)
                line_widths[line_index] += padding + _display_width(line)
        yield from map("".join, line_parts.values())


def _display_width(line: str) -> int:
    """Return the monospace width, counting wide East Asian characters as 2 and combining marks as 0."""
    if line.isascii():
        return len(line)
    base_chars = (char for char in line if not unicodedata.combining(char))
    return sum(1 + (unicodedata.east_asian_width(char) in "WF") for char in base_chars)


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _NUMBER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _iter_raw_texts(element: Element, tag: str) -> Iterator[str]:
    """Yield the text of the page's title or style elements, skipping media-specific ones."""
    if element.tag == tag and element.attributes.get("media", "").lower() in (
        "",
        "all",
        "screen",
    ):
        yield "".join(element.children)
    elif element.tag not in ("svg", "template"):
        for child in element.children:
            if not isinstance(child, str):
                yield from _iter_raw_texts(child, tag)
