"""Extract visible text from HTML, rendering blocks, lists and aligned tables like a text-mode browser."""

import re
from collections.abc import Iterable, Iterator
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame

from marketloom.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    SELECT_TAGS,
    PREFORMATTED_TAGS,
    ROW_GROUP_TAGS,
    TABLE_PART_TAGS,
    Element,
    parse,
)
from marketloom.llm.tasks import map_blocks

# Block elements rendered with a blank line before and after.
SPACED_BLOCK_TAGS = (
    HEADING_TAGS | LIST_TAGS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
CELL_SEPARATOR = " | "
# These two limits cap padding and never truncate text: wider cells overflow and wider spans are not fully padded.
MAX_COLUMN_WIDTH = 60
MAX_SPANNED_COLUMNS = 100

_WHITESPACE_RE = re.compile(r"[\t\n\f][ \t\n\f]*| [ \t\n\f]+")
_INTEGER_RE = re.compile(r"\s*(-?[0-9]{1,9})")


def extract_text(pages: DataFrame, id_column: str = "page_id") -> DataFrame:
    """Return each page's integer id and the visible ``text`` extracted from its ``html`` column.

    Null or empty HTML yields empty text, and malformed HTML is repaired as in a browser. Each page is rendered
    independently and in full, regardless of length or depth. Null ids and duplicate rows pass through. No shuffle occurs.
    """

    def render_batch(batch: pa.RecordBatch) -> tuple:
        return batch["id"], [render_text(html) for html in batch["html"].to_pylist()]

    html_df = pages.select(id_column, "html").toDF("id", "html")
    html_df = html_df.selectExpr(
        "CAST(id AS bigint) AS id",
        "make_valid_utf8(coalesce(CAST(html AS string), '')) AS html",
    )
    return map_blocks(html_df, "html", render_batch, "id bigint, text string").toDF(
        id_column, "text"
    )


def render_text(html: str) -> str:
    """Render one HTML page as plain text."""
    source = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    return "\n".join(
        _Flow(preformatted=False, in_list=False).lay_out(parse(source).children)
    )


class _Flow:
    """Flow layout for one block. Inline text is buffered until a block element or line break ends the line."""

    def __init__(self, preformatted: bool, in_list: bool):
        self._preformatted = preformatted
        self._in_list = in_list
        self._lines: list[str] = []
        self._inline: list[str] = []

    def lay_out(self, nodes: Iterable[Element | str]) -> list[str]:
        """Render ``nodes`` as lines of text, trimming leading and trailing blank lines."""
        self._add(nodes)
        self._end_line()
        non_empty_indices = [index for index, line in enumerate(self._lines) if line]
        return (
            self._lines[non_empty_indices[0] : non_empty_indices[-1] + 1]
            if non_empty_indices
            else []
        )

    def _add(self, nodes: Iterable[Element | str]) -> None:
        for node in nodes:
            if isinstance(node, str):
                self._inline.append(node)
            elif node.tag == "br":
                if not self._end_line():
                    self._leave_space()
            elif (
                node.tag in BLOCK_TAGS
                or node.tag in TABLE_PART_TAGS
                or node.tag in SELECT_TAGS
                or node.tag in PREFORMATTED_TAGS
            ):
                needs_blank_line = node.tag in SPACED_BLOCK_TAGS and not (
                    self._in_list and node.tag in LIST_TAGS
                )
                self._end_line()
                self._leave_space(needs_blank_line)
                self._lines += self._block(node)
                self._leave_space(needs_blank_line)
            else:
                self._add(node.children)

    def _end_line(self) -> bool:
        text, self._inline = "".join(self._inline), []
        if not self._preformatted:
            text = _WHITESPACE_RE.sub(" ", text).strip(" ")
        if text:
            self._lines += [
                line.rstrip() for line in text.replace("\xa0", " ").split("\n")
            ]
        return bool(text)

    def _leave_space(self, needs_blank_line: bool = True) -> None:
        if needs_blank_line and self._lines and self._lines[-1]:
            self._lines.append("")

    def _inside(self, element: Element) -> "_Flow":
        return _Flow(
            self._preformatted or element.tag in PREFORMATTED_TAGS,
            self._in_list or element.tag in LIST_TAGS,
        )

    def _block(self, element: Element) -> list[str]:
        if element.tag in LIST_TAGS:
            return self._list(element)
        if element.tag == "table":
            return self._table(element)
        children = element.children
        if element.tag == "details" and "open" not in element.attributes:
            children = [child for child in children if _has_tag(child, {"summary"})]
        lines = self._inside(element).lay_out(children)
        return (
            _indent_lines(lines, "  ") if element.tag in ("blockquote", "dd") else lines
        )

    def _list(self, element: Element) -> list[str]:
        lines = []
        item_number = _get_int_attribute(element, "start", 1) - 1
        for child in element.children:
            marker = "  "
            if _has_tag(child, {"li"}):
                item_number = _get_int_attribute(child, "value", item_number + 1)
                marker = f"{item_number}. " if element.tag == "ol" else "* "
            lines += _indent_lines(self._inside(element).lay_out([child]), marker)
        return lines

    def _table(self, table: Element) -> list[str]:
        """Render the caption and any other non-cell content, followed by the rows."""
        non_cell_nodes, grid, rowspan_ends = [], [], {}
        for row in _rows(table, non_cell_nodes):
            cells = []
            for cell in row:
                while rowspan_ends.get(len(cells), 0) > len(grid):
                    cells.append([])
                columns = range(
                    len(cells),
                    min(
                        len(cells) + _get_int_attribute(cell, "colspan", 1),
                        MAX_SPANNED_COLUMNS,
                    ),
                )
                rowspan_ends.update(
                    dict.fromkeys(
                        columns, len(grid) + _get_int_attribute(cell, "rowspan", 1)
                    )
                )
                cells.append(
                    [line for line in self._inside(cell).lay_out(cell.children) if line]
                )
                cells += [[] for _ in columns[1:]]
            grid.append(cells)
        return self._inside(table).lay_out(non_cell_nodes) + _align_table_columns(grid)


def _rows(
    parent: Element, non_cell_nodes: list[Element | str]
) -> Iterator[list[Element]]:
    """Yield the cells of each row in a table or row group, appending all other nodes to ``non_cell_nodes``."""
    for child in parent.children:
        if _has_tag(child, ROW_GROUP_TAGS):
            yield from _rows(child, non_cell_nodes)
        elif _has_tag(child, {"tr"}):
            non_cell_nodes += [
                node for node in child.children if not _has_tag(node, CELL_TAGS)
            ]
            yield [node for node in child.children if _has_tag(node, CELL_TAGS)]
        else:
            non_cell_nodes.append(child)


def _align_table_columns(grid: list[list[list[str]]]) -> list[str]:
    """Render rows of multiline cells as text lines, padding each cell to its column width."""
    lines = [parts for cells in grid for parts in zip_longest(*cells, fillvalue="")]
    widths: dict[int, int] = {}
    for parts in lines:
        for column, part in enumerate(parts):
            if widths.get(column, 0) < len(part) <= MAX_COLUMN_WIDTH:
                widths[column] = len(part)
    return [
        CELL_SEPARATOR.join(
            part.ljust(widths.get(column, 0)) for column, part in enumerate(parts)
        ).rstrip()
        for parts in lines
    ]


def _indent_lines(lines: list[str], marker: str) -> list[str]:
    return [
        (" " * len(marker) if index else marker) + line if line else ""
        for index, line in enumerate(lines)
    ]


def _has_tag(node: Element | str, tags) -> bool:
    return isinstance(node, Element) and node.tag in tags


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER_RE.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
