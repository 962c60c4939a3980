"""Render the visible content of web pages as plain text. Pages are rendered independently, so there is no shuffle."""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.llm.html_style import PendingSteps, StyleSheets
from docketry.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    Element,
    parse,
)
from docketry.llm.rows import sanitize_text, with_struct_fields
from docketry.llm.words import iter_text_slices

# Elements that a browser hides or replaces with other content.
_HIDDEN_TAGS = frozenset(
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title
    video""".split()
)
_PREFORMATTED_TAGS = frozenset("listing pre textarea xmp".split())

# Blocks surrounded by blank lines; other blocks only start a new line.
_BLANK_LINE_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | frozenset("blockquote dl figure hr listing p pre table xmp".split())
)
_LINE_BREAK_TAGS = BLOCK_TAGS | frozenset("caption legend optgroup option".split())
_INDENTED_TAGS = frozenset("blockquote dd".split())

# Maximum padding spaces per page. Padding can grow quadratically with page size and exceed the row size limit.
MAX_PADDING = 50_000_000

# The HTML standard clamps colspan to this value.
_MAX_CELL_SPAN = 1000
_CELL_SEPARATOR = " | "

_SPACE_RUN = re.compile("  +")
_LINE_START = re.compile("\n(?!\n)")

# An element's layout generator yields child generators, each of which must be exhausted before it resumes.
_Layout = Iterator["_Layout"]

# Roman numerals by value.
_ROMAN_NUMERALS = dict(
    zip(
        [1000, 900, 500, 400, 100, 90, 50, 40, 10, 9, 5, 4, 1],
        "m cm d cd c xc l xl x ix v iv i".split(),
    )
)


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    value = element.attributes.get(attribute, "").strip()
    return int(value) if re.fullmatch("-?[0-9]{1,9}", value) else default


def _format_list_counter(number: int, list_type: str) -> str:
    """Format an item number as letters or Roman numerals according to the list's ``type``, falling back to decimal."""
    label = ""
    if list_type in ("a", "A"):
        while number > 0:
            number, letter = divmod(number - 1, 26)
            label = chr(ord("a") + letter) + label
    elif list_type in ("i", "I") and 0 < number < 4000:
        for value, numeral in _ROMAN_NUMERALS.items():
            count, number = divmod(number, value)
            label += numeral * count
    return (label.upper() if list_type.isupper() else label) or str(number)


def display_width(text: str) -> int:
    """Return the number of columns the text occupies in a fixed-width font."""
    if text.isascii():
        return len(text)
    return sum(
        0 if unicodedata.combining(c) else 1 + (unicodedata.east_asian_width(c) in "WF")
        for c in text
    )


class _PaddingBudget:
    """Tracks how many padding spaces a page may still use."""

    def __init__(self, n_spaces: int):
        self._left = n_spaces

    def take(self, n_spaces: int) -> bool:
        if within_budget := n_spaces <= self._left:
            self._left -= n_spaces
        return within_budget


class _TextBuffer:
    """An output buffer. Spaces, line breaks and list markers are deferred until text follows, so they collapse."""

    def __init__(self, padding: _PaddingBudget):
        self._parts = []
        self._breaks = 0
        self._space = False
        self._padding = padding
        self._margin = 0
        self._markers = []

    def separate(self, n_breaks: int) -> None:
        if not self._markers:
            self._breaks = max(self._breaks, n_breaks)

    def line_break(self, n_breaks: int = 1) -> None:
        self.separate(self._breaks + n_breaks)

    def indent(self, marker: str) -> None:
        """Start a block with the marker on its first line and a hanging indent of the marker's width."""
        self._markers.append(marker)
        self._margin += len(marker)

    def unindent(self, marker: str) -> None:
        self._margin -= len(marker)
        if self._markers:
            self._markers.pop()
        else:
            self._breaks = 0

    def _write(self, text: str) -> None:
        if self._parts:
            self._parts.append("\n" * self._breaks or " " * self._space)
        if self._markers or self._breaks and self._margin:
            markers = "".join(self._markers)
            self._parts.append(
                markers.rjust(self._margin)
                if self._padding.take(self._margin)
                else markers
            )
            self._markers.clear()
        self._parts.append(text)
        self._breaks, self._space = 0, False

    def verbatim(self, text: str) -> None:
        rest = text.lstrip("\n")
        self.line_break(len(text) - len(rest))
        if lines := rest.rstrip("\n"):
            should_indent = self._margin and self._padding.take(
                self._margin * lines.count("\n")
            )
            self._write(
                _LINE_START.sub("\n" + " " * self._margin, lines)
                if should_indent
                else lines
            )
            self.line_break(len(rest) - len(lines))

    def words(self, text: str) -> None:
        text = text.replace("\n", " ").replace("\t", " ").replace("\f", " ")
        if "  " in text:
            text = _SPACE_RUN.sub(" ", text)
        self._space |= text.startswith(" ")
        if stripped := text.strip(" "):
            self._write(stripped)
        self._space |= text.endswith(" ")

    def text(self) -> str:
        return "".join(self._parts)


def _assign_cell_columns(
    rows: list[list[tuple[Element, str]]],
) -> Iterator[list[tuple[int, int, list[str]]]]:
    """Yield each row's cells as tuples of start column, exclusive end column and text lines."""
    occupied = bytearray()
    spans_by_last_row = defaultdict(list)
    for row_no, row in enumerate(rows):
        end, cells = 0, []
        for cell, text in row:
            column = (
                free_column
                if (free_column := occupied.find(0, end)) >= 0
                else max(end, len(occupied))
            )
            end = column + min(
                max(_get_int_attribute(cell, "colspan", 1), 1), _MAX_CELL_SPAN
            )
            cells.append((column, end, text.split("\n")))
            if (rowspan := _get_int_attribute(cell, "rowspan", 1) or len(rows)) > 1:
                occupied += bytes(max(end - len(occupied), 0))
                occupied[column:end] = b"\1" * (end - column)
                spans_by_last_row[row_no + rowspan - 1].append((column, end))
        for column, end in spans_by_last_row.pop(row_no, ()):
            occupied[column:end] = bytes(end - column)
        yield cells


def _format_table(
    rows: list[list[tuple[Element, str]]], padding: _PaddingBudget
) -> list[str]:
    """Format a table as lines of text, aligning each cell with the columns it spans."""
    # Each column's offset is set by the widest cell that ends just before it.
    grid = list(filter(None, _assign_cell_columns(rows)))
    offsets = defaultdict(int)
    for column, end, lines in sorted(
        (cell for cells in grid for cell in cells), key=lambda cell: cell[1]
    ):
        offsets[end] = max(
            offsets[end],
            offsets[column] + max(map(display_width, lines)) + len(_CELL_SEPARATOR),
        )
    heights = [max(len(lines) for _, _, lines in cells) for cells in grid]
    if not padding.take(
        sum(height * offsets[cells[-1][0]] for cells, height in zip(grid, heights))
    ):
        return [_CELL_SEPARATOR.join(text for _, text in row) for row in rows]

    output = []
    for cells, height in zip(grid, heights):
        for line_no in range(height):
            parts, line_width = [], 0
            for column, _, lines in cells:
                gap = (
                    _CELL_SEPARATOR.rjust(offsets[column] - line_width)
                    if column
                    else ""
                )
                text = lines[line_no] if line_no < len(lines) else ""
                parts += gap, text
                line_width += len(gap) + display_width(text)
            if (line := "".join(parts)).strip(_CELL_SEPARATOR):
                output.append(line.rstrip())
    return output


class _Renderer:
    def __init__(self, sheets: list[str], max_padding: int):
        self._sheets = StyleSheets(sheets)
        self._padding = _PaddingBudget(max_padding)

    def page(self, body: Element) -> str:
        """Render a page as text. The body is always shown, since pages hide it only until their scripts have run."""
        _, pending = self._sheets.enter(
            body, self._sheets.enter(Element("html"), PendingSteps())[1]
        )
        buffer = _TextBuffer(self._padding)
        # Use an explicit stack so that deeply nested pages do not hit the recursion limit.
        stack = [self._fill(buffer, body, {"awaited": pending})]
        while stack:
            if child_layout := next(stack[-1], None):
                stack.append(child_layout)
            else:
                stack.pop()
        return buffer.text()

    def _style(self, element: Element, inherited: dict) -> dict:
        """Compute the element's style, with pending selector steps in ``awaited``. All but ``display`` is inherited."""
        tag, attributes = element.tag, element.attributes
        if (
            tag in _HIDDEN_TAGS
            or "hidden" in attributes
            or tag == "dialog"
            and "open" not in attributes
        ):
            return {"display": "none"}
        cascaded, pending = self._sheets.enter(element, inherited["awaited"])
        style = {**inherited, "display": "", "awaited": pending}
        if tag in _PREFORMATTED_TAGS:
            style["white-space"] = "pre"
        style.update(cascaded)
        return style

    def _shown(
        self, parent: Element, inherited: dict
    ) -> Iterator[tuple[Element | str, dict]]:
        """Yield each displayed child with its style."""
        children = parent.children
        if parent.tag == "details" and "open" not in parent.attributes:
            children = [
                child
                for child in children
                if not isinstance(child, str) and child.tag == "summary"
            ]
        for child in children:
            if isinstance(child, str):
                if inherited.get("visibility") not in ("hidden", "collapse"):
                    yield child, inherited
            elif (style := self._style(child, inherited))["display"] != "none":
                yield child, style

    def _parts(self, parent: Element, style: dict, tags) -> list[tuple[Element, dict]]:
        return [
            part
            for part in self._shown(parent, style)
            if not isinstance(part[0], str) and part[0].tag in tags
        ]

    def _fill(self, buffer: _TextBuffer, parent: Element, inherited: dict) -> _Layout:
        step = -1 if "reversed" in parent.attributes else 1
        is_ordered = parent.tag == "ol"
        number = is_ordered and _get_int_attribute(
            parent,
            "start",
            len(self._parts(parent, inherited, ("li",))) if step < 0 else 1,
        )
        for child, style in self._shown(parent, inherited):
            if isinstance(child, str):
                (
                    buffer.verbatim
                    if style.get("white-space", "").startswith("pre")
                    else buffer.words
                )(child)
            elif child.tag == "br":
                buffer.line_break()
            elif _is_inline(child.tag, style["display"]):
                yield self._fill(buffer, child, style)
            elif child.tag == "li" and is_ordered:
                number = _get_int_attribute(child, "value", number)
                yield self._block(
                    buffer,
                    child,
                    style,
                    _format_list_counter(number, parent.attributes.get("type", "1"))
                    + ". ",
                )
                number += step
            else:
                yield self._block(
                    buffer,
                    child,
                    style,
                    "- " if child.tag == "li" else "  " * (child.tag in _INDENTED_TAGS),
                )

    def _block(
        self, buffer: _TextBuffer, element: Element, style: dict, marker: str
    ) -> _Layout:
        tag = element.tag
        n_breaks = (
            2
            if tag in _BLANK_LINE_TAGS and not (tag in LIST_TAGS and "in-list" in style)
            else 1
        )
        if tag in LIST_TAGS:
            style["in-list"] = "yes"
        buffer.separate(n_breaks)
        if tag == "table":
            yield self._table(buffer, element, style)
        elif marker or tag in _PREFORMATTED_TAGS:
            buffer.indent(marker)
            yield self._fill(buffer, element, style)
            buffer.unindent(marker)
        else:
            yield self._fill(buffer, element, style)
        buffer.separate(n_breaks)

    def _table(self, buffer: _TextBuffer, table: Element, style: dict) -> _Layout:
        groups = [
            group
            for tag in ("thead", "tbody", "tfoot")
            for group in self._parts(table, style, (tag,))
        ]
        grid = [
            self._parts(*row, CELL_TAGS)
            for group in groups
            for row in self._parts(*group, ("tr",))
        ]
        rows = []
        for cells in self._parts(table, style, ("caption",)), *grid:
            rows.append([])
            for cell, cell_style in cells:
                yield self._fill(
                    cell_buffer := _TextBuffer(self._padding), cell, cell_style
                )
                rows[-1].append((cell, cell_buffer.text()))
        captions = [text for _, text in rows.pop(0)]
        texts = [text for row in rows for _, text in row]
        # Multi-paragraph cells indicate a layout table rather than a data table, and read better in sequence.
        if any("\n\n" in text for text in texts):
            buffer.verbatim("\n\n".join(filter(None, captions + texts)))
        else:
            buffer.verbatim(
                "\n".join(filter(None, captions + _format_table(rows, self._padding)))
            )


def _is_inline(tag: str, display: str) -> bool:
    return (
        display.startswith(("inline", "contents"))
        and tag != "table"
        or not display
        and tag not in _LINE_BREAK_TAGS
    )


def render(html: str, max_padding: int = MAX_PADDING) -> str:
    """Return all text that a browser would display for the page."""
    root, sheets = parse(html)
    return _Renderer(sheets, max_padding).page(root)


def extract_text(
    pages: DataFrame, html_col: str = "html", max_padding: int = MAX_PADDING
) -> DataFrame:
    """Add a ``text`` column with each page's visible text, replacing any existing column of that name.

    Whitespace collapses as in a browser. Paragraphs and headings are separated by blank lines, list items are indented
    and bulleted or numbered, and table cells are aligned in columns. Scripts, comments, the head, and anything hidden
    by the ``hidden`` attribute, inline styles or style sheets are dropped; menus and footers are visible and are kept.

    There is no limit on page length, nesting depth or table width. Padding is capped at ``max_padding`` spaces so that
    the result fits in a single value: a page over the cap keeps all its text and lines but gets no further padding.

    Malformed markup is repaired, never rejected. A null or empty page produces an empty string. Rows are rendered
    independently, so duplicate rows and empty input need no special handling.
    """

    @F.arrow_udf("string")
    def render_pages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for html_batch in iter_text_slices(batches):
            yield pa.array(
                (render(html, max_padding) for html in html_batch.to_pylist()),
                pa.string(),
            )

    return with_struct_fields(
        pages, F.struct(render_pages(sanitize_text(html_col)).alias("text"))
    )
