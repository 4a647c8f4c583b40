"""Extract the visible text of HTML pages, with a layout similar to a text-mode browser's.

Block elements start new lines, and paragraphs, headings and tables are separated by a blank line.
List items get bullets or numbers and a hanging indent, table cells are aligned in columns, and
preformatted text keeps its whitespace.
"""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count, repeat
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcast.llm.html_tree import BLOCKS, CELLS, HEADINGS, LISTS, Element, build_tree
from flowcast.llm.tables import map_rows

# Cap padding so that pathological pages cannot inflate the output. Text is never truncated.
MAX_INDENT = 40
MAX_COLUMN_WIDTH = 80
MAX_TABLE_WIDTH = 400
MAX_SPAN = 64

_COLUMN_GAP = 2
_CHUNK_BYTES = 4 << 20
_MARGIN_TAGS = (
    HEADINGS | LISTS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_LINE_BREAK_TAGS = BLOCKS | {"caption", "option", "textarea", "tr"}
_BLOCK_DISPLAYS = frozenset("block flex grid list-item table table-row".split())
_PREFORMATTED = frozenset("listing pre textarea xmp".split())
_INDENTS = {"blockquote": 2, "dd": 2}
_WHITE_SPACE = re.compile(r"[ \t\n\f]+")


class _TextBuffer:
    """Buffer for the completed lines and the current line of a page or table cell."""

    def __init__(self):
        self.lines: list[str] = []
        self.pending: list[str] = []
        self.indent, self.marker = 0, ""
        self.wants_gap = self.is_preformatted = False

    def end_line(self) -> bool:
        """Flush the current line and return whether it contained any non-whitespace text."""
        text = "".join(self.pending)
        self.pending.clear()
        if not text or text.isspace():
            return False
        if self.is_preformatted:
            lines = text.strip("\n").split("\n")
        else:
            is_normalized = "  " not in text and text.isprintable()
            lines = [
                (text if is_normalized else _WHITE_SPACE.sub(" ", text)).strip(" ")
            ]
        if self.wants_gap and self.lines:
            self.lines.append("")
        for line in lines:
            self.lines.append(
                (self.marker.rjust(min(self.indent, MAX_INDENT)) + line).rstrip(" ")
            )
            self.marker = ""
        self.wants_gap = False
        return True


class _Cell(NamedTuple):
    lines: list[str]
    columns: int
    rows: int
    align: str


def _number(element: Element, attribute: str, default: int) -> int:
    digits = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(digits[1]) if digits else default


def _display_width(line: str) -> int:
    """Return a line's display width, counting wide characters as 2 and combining marks as 0."""
    if line.isascii():
        return len(line)
    spacing_chars = (
        char for char in line if unicodedata.category(char) not in ("Mn", "Me", "Cf")
    )
    return sum(
        1 + (unicodedata.east_asian_width(char) in ("W", "F")) for char in spacing_chars
    )


def _assign_cell_columns(rows: list[list[_Cell]]) -> list[list[tuple[int, _Cell]]]:
    """Pair each cell with its start column, skipping columns occupied by rowspans from above."""
    occupied_until: dict[int, int] = defaultdict(int)
    positioned_rows = []
    for row_idx, row in enumerate(rows):
        positioned_rows.append([])
        column = 0
        for cell in row:
            while occupied_until[column] > row_idx:
                column += 1
            positioned_rows[-1].append((column, cell))
            occupied_until |= dict.fromkeys(
                range(column, column + cell.columns), row_idx + cell.rows
            )
    return positioned_rows


def _render_table_lines(rows: list[list[_Cell]]) -> Iterator[str]:
    """Yield the lines of a table, sizing each column to fit its cells."""
    positioned_rows = _assign_cell_columns(rows)
    col_offsets = [0]
    for start_col, cell in sorted(
        chain(*positioned_rows), key=lambda entry: entry[0] + entry[1].columns
    ):
        col_offsets += [col_offsets[-1]] * (
            start_col + cell.columns + 1 - len(col_offsets)
        )
        width = min(
            max(map(_display_width, cell.lines), default=-_COLUMN_GAP), MAX_COLUMN_WIDTH
        )
        col_offsets[-1] = min(
            max(col_offsets[-1], col_offsets[start_col] + width + _COLUMN_GAP),
            MAX_TABLE_WIDTH,
        )

    for row in positioned_rows:
        line_parts = defaultdict(list)
        line_widths = defaultdict(int)
        for start_col, cell in row:
            cell_width = (
                col_offsets[start_col + cell.columns]
                - col_offsets[start_col]
                - _COLUMN_GAP
            )
            for line_idx, line in enumerate(cell.lines):
                width = _display_width(line)
                free_width = max(cell_width - width, 0)
                start = col_offsets[start_col] + {
                    "right": free_width,
                    "center": free_width // 2,
                }.get(cell.align, 0)
                padding = max(
                    start - line_widths[line_idx],
                    _COLUMN_GAP if line_widths[line_idx] else 0,
                )
                line_parts[line_idx].append(" " * padding + line)
                line_widths[line_idx] += padding + width
        yield from map("".join, line_parts.values())


class _Renderer:
    """Text renderer whose handlers open an element, yield its children to render, and close it."""

    def __init__(self):
        self.canvas = _TextBuffer()
        self.numberings: list[Iterator[int | None]] = []
        self.tables: list[list[list[_Cell]]] = []

    def render(self, root: Element) -> str:
        stack = [iter(root.children)]
        while stack:
            node = next(stack[-1], None)
            if node is None:
                stack.pop()
            elif isinstance(node, str):
                self.canvas.pending.append(node)
            else:
                stack.append(self.element(node))
        self.canvas.end_line()
        return "\n".join(self.canvas.lines)

    def element(self, element: Element) -> Iterator[Element | str]:
        tag = element.tag
        display = element.style.get("display", "")
        if tag in CELLS:
            return self.cell(element)
        if tag == "br" and self.canvas.is_preformatted:
            return iter("\n")
        if tag == "br":
            self.canvas.wants_gap = not self.canvas.end_line()
        elif display.startswith("inline") and tag not in ("table", "tr"):
            return iter(element.children)
        elif tag in _LINE_BREAK_TAGS or display in _BLOCK_DISPLAYS:
            return self.block(element)
        return iter(element.children)

    def block(self, element: Element) -> Iterator[Element | str]:
        canvas, tag = self.canvas, element.tag
        has_margin = tag in _MARGIN_TAGS and not (tag in LISTS and self.numberings)
        canvas.end_line()
        canvas.wants_gap |= has_margin
        saved_state = canvas.indent, canvas.is_preformatted
        canvas.indent += _INDENTS.get(tag, 0)
        if tag in _PREFORMATTED or element.style.get("white-space", "").startswith(
            "pre"
        ):
            canvas.is_preformatted = True

        if tag in LISTS:
            counter = count(_number(element, "start", 1))
            self.numberings.append(counter if tag == "ol" else repeat(None))
            yield from element.children
            self.numberings.pop()
        elif tag == "li":
            yield from self.item(element)
        elif tag == "table":
            yield from self.table(element)
        else:
            if tag == "tr":
                self.tables[-1].append([])
            yield from element.children

        canvas.end_line()
        canvas.wants_gap |= has_margin
        canvas.indent, canvas.is_preformatted = saved_state

    def item(self, element: Element) -> Iterator[Element | str]:
        number = next(self.numberings[-1]) if self.numberings else None
        if number is not None:
            number = _number(element, "value", number)
            self.numberings[-1] = count(number + 1)
        self.canvas.marker = "* " if number is None else f"{number}. "
        self.canvas.indent += len(self.canvas.marker)
        yield from element.children
        self.canvas.end_line()
        self.canvas.marker = ""

    def table(self, element: Element) -> Iterator[Element | str]:
        """Render a table, placing its caption and any text outside the cells before the rows."""
        self.tables.append([])
        yield from element.children
        self.canvas.end_line()
        self.canvas.is_preformatted = True
        yield "\n".join(_render_table_lines(self.tables.pop()))

    def cell(self, element: Element) -> Iterator[Element | str]:
        parent_canvas, self.canvas = self.canvas, _TextBuffer()
        yield from element.children
        self.canvas.end_line()
        raw_spans = (_number(element, name, 1) for name in ("colspan", "rowspan"))
        spans = (min(max(span, 1), MAX_SPAN) for span in raw_spans)
        align = element.style.get("text-align") or element.attributes.get("align", "")
        self.tables[-1][-1].append(_Cell(self.canvas.lines, *spans, align))
        self.canvas = parent_canvas


def render_page(page: str) -> str:
    page = (
        page.removeprefix("\N{BOM}")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    return _Renderer().render(build_tree(page))


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with a ``text`` column of visible text, without a shuffle.

    Scripts, styles, templates, comments and content hidden by the ``hidden`` attribute or CSS are
    omitted. Rules in the page's embedded stylesheets apply if they select a single tag, class or
    ID. Malformed markup is repaired, and there is no limit on page length or nesting depth.

    Null and empty pages produce an empty string. Every input row, including duplicates, produces
    one output row with its other columns unchanged, nulls included; an existing ``text`` column is
    overwritten. An empty input produces an empty DataFrame.
    """

    def render_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [render_page(page or "") for page in batch["text"].to_pylist()]
        return batch.drop_columns("text").append_column("text", pa.array(texts))

    html_df = (
        pages.drop("text").withColumn("text", F.make_valid_utf8("html")).drop("html")
    )
    return map_rows(html_df, render_batch, _CHUNK_BYTES)
