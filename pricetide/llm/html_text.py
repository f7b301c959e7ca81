"""Visible text extraction from HTML, with the layout of a text-mode browser."""

import re
import unicodedata
from collections.abc import Iterator
from itertools import zip_longest
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from pricetide.llm.columns import Results, annotate
from pricetide.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    TABLE_PART_TAGS,
    Element,
    Page,
)

# Tags that default browser style sheets hide, separate with line breaks, preformat or indent.
_HIDDEN_TAGS = frozenset(
    "audio canvas datalist defs desc metadata rp template video".split()
)
_BLANK_LINE_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | {"blockquote", "dl", "figure", "hr", "p", "pre", "table", "xmp"}
)
_PREFORMATTED_TAGS = frozenset({"pre", "textarea", "xmp"})
_INDENTED_TAGS = frozenset({"blockquote", "dd"})
_LINE_BREAK_TAGS = BLOCK_TAGS | TABLE_PART_TAGS | {"option"}

_BLOCK_DISPLAYS = frozenset(
    {"block", "flex", "grid", "list-item", "table", "table-row"}
)
_COLUMN_GAP = "  "
# Wider cells overflow instead of widening their column, which would pad all the other rows.
_MAX_COLUMN_WIDTH = 60
_MAX_CELL_SPAN = 100

_WHITESPACE_PATTERN = re.compile(r"[ \t\n\r\f]+")
_CSS_DECLARATION_PATTERN = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space|text-align)\s*:\s*([\w-]+)"
)
_CSS_TOKEN_PATTERN = re.compile(r"([^{}]*+)([{}]|\Z)")
_CSS_IGNORED_PATTERN = re.compile(
    r"/\*.*?(?:\*/|\Z)|@(?:charset|import)[^;]*+;?", re.DOTALL
)


def extract_visible_text(pages: DataFrame) -> DataFrame:
    """Add or replace ``text`` with the visible text of ``html``, in one pass without a shuffle.

    Block elements get their own lines, and paragraphs and headings are surrounded by blank lines.
    List items keep their bullets, numbering and nesting, table cells are aligned in columns, and
    preformatted text is preserved. The head, scripts and comments are dropped, as is anything
    hidden by an attribute, an inline style, or a CSS rule with a simple tag, class or ID selector.

    Returns one row per input row, and duplicates get identical results. A null or empty page
    produces an empty string. Malformed markup is parsed leniently and never raises. Pages are
    never truncated, regardless of length or nesting depth. Empty input produces an empty result.
    """

    def render_chunk(chunk: pa.RecordBatch) -> Results:
        sources = chunk["html"].cast(pa.binary()).fill_null(b"").to_pylist()
        return {"text": [render(source.decode(errors="replace")) for source in sources]}

    return annotate(pages, render_chunk, "text string", ["html"])


def render(html: str) -> str:
    """Return the visible text of an HTML page."""
    page = Page(html.replace("\r\n", "\n"))
    return "\n".join(_Layout(page.style_sheets).lines_of(page.root, _Style()))


class _Style(NamedTuple):
    """Style properties inherited by an element's children."""

    visible: bool = True
    preformatted: bool = False
    in_list: bool = False


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]
    alignment: str


class _LineBuffer:
    """Accumulates output lines, deferring spaces and line breaks until more text follows."""

    def __init__(self):
        self._parts: list[str] = []
        self._space_owed, self._breaks_owed = False, 0

    def add_words(self, text: str) -> None:
        if "  " in text or not text.isprintable():
            text = _WHITESPACE_PATTERN.sub(" ", text)
        self._space_owed |= text.startswith(" ")
        self.add_verbatim(text.strip(" "))
        self._space_owed |= text.endswith(" ")

    def add_verbatim(self, text: str) -> None:
        if text:
            if self._parts:
                self._parts.append("\n" * self._breaks_owed or " " * self._space_owed)
            self._parts.append(text)
            self._space_owed, self._breaks_owed = False, 0

    def add_break(self) -> None:
        self._breaks_owed += 1

    def set_apart(self, n_breaks: int) -> None:
        self._breaks_owed = max(self._breaks_owed, n_breaks)

    def lines(self) -> list[str]:
        return "".join(self._parts).split("\n") if self._parts else []


class _Layout:
    """Renders the elements of one page as lines of text."""

    def __init__(self, style_sheets: list[str]):
        self._rules: dict[str, dict[str, str]] = {}
        for sheet in style_sheets:
            for selectors, body in _iter_unconditional_rules(sheet):
                if declarations := _CSS_DECLARATION_PATTERN.findall(body.lower()):
                    for selector in selectors.split(","):
                        self._rules.setdefault(selector.strip(), {}).update(
                            declarations
                        )

    def lines_of(self, element: Element, style: _Style) -> list[str]:
        """Render an element's children into a new buffer and return its lines."""
        buffer = _LineBuffer()
        self._add_children(buffer, element, style)
        return buffer.lines()

    def _declarations(self, element: Element) -> dict[str, str] | None:
        """Return an element's CSS properties, or None if it is not displayed."""
        tag, attributes = element.tag, element.attributes
        if tag in _HIDDEN_TAGS or "hidden" in attributes:
            return None
        if tag == "dialog" and "open" not in attributes:
            return None
        properties = {}
        if self._rules:
            classes = ("." + name for name in attributes.get("class", "").split())
            for selector in (tag, *classes, "#" + attributes.get("id", "")):
                properties |= self._rules.get(selector, {}) | self._rules.get(
                    tag + selector, {}
                )
        if "style" in attributes:
            properties.update(
                _CSS_DECLARATION_PATTERN.findall(attributes["style"].lower())
            )
        return None if properties.get("display") == "none" else properties

    def _shown(
        self, parent: Element, style: _Style
    ) -> Iterator[tuple[Element | str, dict, _Style]]:
        """Yield each displayed child with its CSS properties and computed style."""
        is_collapsed = parent.tag == "details" and "open" not in parent.attributes
        for child in parent.children:
            if isinstance(child, str):
                if style.visible and not is_collapsed:
                    yield child, {}, style
            elif not is_collapsed or child.tag == "summary":
                properties = self._declarations(child)
                if properties is not None:
                    yield child, properties, _inherit_style(
                        style, child.tag, properties
                    )

    def _add_children(
        self, buffer: _LineBuffer, parent: Element, style: _Style
    ) -> None:
        item_number = (
            _parse_int_attribute(parent, "start", 1) - 1 if parent.tag == "ol" else 0
        )
        for child, properties, child_style in self._shown(parent, style):
            marker = "- "
            if parent.tag == "ol" and not isinstance(child, str) and child.tag == "li":
                item_number = _parse_int_attribute(child, "value", item_number + 1)
                marker = f"{item_number}. "
            self._add(buffer, child, properties, child_style, marker)

    def _add(
        self,
        buffer: _LineBuffer,
        node: Element | str,
        properties: dict,
        style: _Style,
        marker: str = "- ",
    ) -> None:
        if isinstance(node, str):
            (buffer.add_verbatim if style.preformatted else buffer.add_words)(node)
            return
        n_breaks = _count_surrounding_breaks(node.tag, properties.get("display"), style)
        buffer.set_apart(n_breaks)
        if node.tag == "br":
            buffer.add_break()
        elif node.tag == "table":
            self._add_table(buffer, node, style)
        elif node.tag == "li" and n_breaks:
            buffer.add_verbatim(
                _apply_hanging_indent(marker, self.lines_of(node, style))
            )
        elif node.tag in _INDENTED_TAGS and n_breaks:
            buffer.add_verbatim(_apply_hanging_indent("  ", self.lines_of(node, style)))
        elif node.tag in _PREFORMATTED_TAGS:
            buffer.add_verbatim("\n".join(self.lines_of(node, style)).strip("\n"))
        elif node.children:
            self._add_children(buffer, node, style)
        buffer.set_apart(n_breaks)

    def _table_parts(
        self,
        buffer: _LineBuffer,
        parent: Element,
        style: _Style,
        tags: frozenset[str] | set[str],
    ) -> Iterator[tuple[Element, dict, _Style]]:
        """Yield an element's rows or cells, writing captions and other content above the table."""
        for child, properties, child_style in self._shown(parent, style):
            if isinstance(child, str) or child.tag in ("caption", "table"):
                self._add(buffer, child, properties, child_style)
            elif child.tag in tags:
                yield child, properties, child_style
            else:
                buffer.set_apart(child.tag in _LINE_BREAK_TAGS)
                yield from self._table_parts(buffer, child, child_style, tags)

    def _add_table(self, buffer: _LineBuffer, table: Element, style: _Style) -> None:
        grid, rowspan_ends = [], {}
        for row, _, row_style in self._table_parts(buffer, table, style, {"tr"}):
            cells, column = [], 0
            for cell, properties, cell_style in self._table_parts(
                buffer, row, row_style, CELL_TAGS
            ):
                while rowspan_ends.get(column, 0) > len(grid):
                    column += 1
                colspan = min(
                    max(_parse_int_attribute(cell, "colspan", 1), 1), _MAX_CELL_SPAN
                )
                end_row = len(grid) + min(
                    _parse_int_attribute(cell, "rowspan", 1), _MAX_CELL_SPAN
                )
                rowspan_ends |= dict.fromkeys(range(column, column + colspan), end_row)
                alignment = properties.get(
                    "text-align", cell.attributes.get("align", "")
                ).lower()
                cells.append(
                    _Cell(column, colspan, self.lines_of(cell, cell_style), alignment)
                )
                column += colspan
            grid.append(cells)
        buffer.set_apart(1)
        buffer.add_verbatim("\n".join(_align_table_columns(grid)))


def _iter_unconditional_rules(sheet: str) -> Iterator[tuple[str, str]]:
    """Yield the selectors and body of each CSS rule not nested in an at-rule such as ``@media``."""
    depth, selectors = 0, ""
    for text, brace in _CSS_TOKEN_PATTERN.findall(_CSS_IGNORED_PATTERN.sub("", sheet)):
        if brace == "{":
            depth, selectors = depth + 1, text
        elif depth:
            if depth == 1:
                yield selectors, text
            depth, selectors = depth - 1, ""


def _inherit_style(style: _Style, tag: str, properties: dict[str, str]) -> _Style:
    if not properties and tag != "li" and tag not in _PREFORMATTED_TAGS:
        return style
    visibility = properties.get("visibility")
    return _Style(
        visibility == "visible"
        or style.visible
        and visibility not in ("hidden", "collapse"),
        style.preformatted
        or tag in _PREFORMATTED_TAGS
        or "pre" in properties.get("white-space", ""),
        style.in_list or tag == "li",
    )


def _count_surrounding_breaks(tag: str, display: str | None, style: _Style) -> int:
    if display and display.startswith("inline"):
        return 0
    if tag in _BLANK_LINE_TAGS and not (style.in_list and tag in LIST_TAGS):
        return 2
    return int(tag in _LINE_BREAK_TAGS or display in _BLOCK_DISPLAYS)


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _apply_hanging_indent(marker: str, lines: list[str]) -> str:
    """Prefix the first line with ``marker`` and indent the remaining lines to match."""
    continuation_lines = (line and " " * len(marker) + line for line in lines[1:])
    return "\n".join([marker + lines[0], *continuation_lines]) if lines else ""


def _display_width(line: str) -> int:
    """Return the terminal width, counting wide East Asian characters as 2, combining marks as 0."""
    if line.isascii():
        return len(line)
    base_chars = (char for char in line if not unicodedata.combining(char))
    return sum(1 + (unicodedata.east_asian_width(char) in "WF") for char in base_chars)


def _align_table_columns(grid: list[list[_Cell]]) -> Iterator[str]:
    """Yield the lines of a table, with columns aligned across all rows."""
    gap, offsets = len(_COLUMN_GAP), [0]
    for cell in sorted(
        (cell for row in grid for cell in row), key=lambda c: c.column + c.span
    ):
        offsets += offsets[-1:] * (cell.column + cell.span + 1 - len(offsets))
        if cell.lines:
            width = min(max(map(_display_width, cell.lines)), _MAX_COLUMN_WIDTH)
            offsets[-1] = max(offsets[-1], offsets[cell.column] + width + gap)
    for row in grid:
        for texts in zip_longest(*(cell.lines for cell in row), fillvalue=""):
            parts, line_width = [], 0
            for cell, text in zip(row, texts):
                if text:
                    start = offsets[cell.column]
                    end = offsets[cell.column + cell.span] - gap
                    padding = max(end - start - _display_width(text), 0)
                    start += {"right": padding, "center": padding // 2}.get(
                        cell.alignment, 0
                    )
                    parts.append(
                        " " * max(start - line_width, gap if parts else 0) + text
                    )
                    line_width += _display_width(parts[-1])
            yield "".join(parts)
