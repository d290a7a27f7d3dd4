"""Extract the visible text of web pages, laid out as in a text browser.

Block elements start new lines, and blank lines surround paragraphs, headings, lists and tables.
List items get markers, nested content is indented, and table cells are aligned in columns.
Visibility depends on tags and their ``hidden``, ``open`` and ``style`` attributes; style sheets and
scripts are not evaluated. Each page is rendered within its input partition, without a shuffle.
"""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from dialtally.llm.batches import make_text_udf
from dialtally.llm.corpus import read_corpus_table
from dialtally.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    TABLE_PART_TAGS,
    Element,
    parse_html,
)

COLUMN_GAP = 2
# Wider cells are rendered in full but do not widen their column further. Larger colspans are capped.
MAX_COLUMN_WIDTH = 60
MAX_COLUMN_SPAN = 100

_INVISIBLE_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style "
    "template title video".split()
)
_LINE_BREAK_TAGS = BLOCK_TAGS | TABLE_PART_TAGS | {"option", "textarea"}
_BLANK_LINE_TAGS = (
    HEADING_TAGS | LIST_TAGS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_PREFORMATTED_TAGS = frozenset(("listing", "plaintext", "pre", "textarea", "xmp"))
_INDENTS = {"blockquote": "  ", "dd": "  "}
_COLLAPSIBLE_SPACE_PATTERN = re.compile(r"[ \t\n\f]{2,}|[\t\n\f]")
_CSS_DECLARATION_PATTERN = re.compile(
    r"(?:^|;)\s*(display|visibility|white-space)\s*:\s*([\w-]+)"
)
_INTEGER_PATTERN = re.compile(r"\s*-?[0-9]{1,9}")


def _parse_style(element: Element) -> dict[str, str]:
    style = element.attributes.get("style")
    return dict(_CSS_DECLARATION_PATTERN.findall(style.lower())) if style else {}


def _is_rendered(node: Element | str) -> bool:
    return isinstance(node, str) or not (
        node.tag in _INVISIBLE_TAGS
        or "hidden" in node.attributes
        or (node.tag == "dialog" and "open" not in node.attributes)
        or _parse_style(node).get("display") == "none"
    )


def _get_rendered_children(element: Element) -> list[Element | str]:
    children = list(filter(_is_rendered, element.children))
    if element.tag == "details" and "open" not in element.attributes:
        return [child for child in children if _get_tag(child) == "summary"][:1]
    return children


def _get_tag(node: Element | str) -> str | None:
    return None if isinstance(node, str) else node.tag


def _is_visible(element: Element, parent_visible: bool) -> bool:
    visibility = _parse_style(element).get("visibility")
    return (
        visibility == "visible"
        or parent_visible
        and visibility not in ("hidden", "collapse")
    )


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER_PATTERN.match(element.attributes.get(attribute) or "")
    return int(match[0]) if match else default


def _display_width(line: str) -> int:
    if line.isascii():
        return len(line)
    n_wide = sum(unicodedata.east_asian_width(character) in "WF" for character in line)
    return len(line) + n_wide - sum(map(bool, map(unicodedata.combining, line)))


class _BlockBox:
    """Accumulates a block's lines, buffering inline text until a line break or another block."""

    def __init__(self) -> None:
        self._lines: list[str] = []
        self._line: list[str] = []
        self._blank_due = False

    def add_text(self, text: str, preformatted: bool) -> None:
        if preformatted:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._line.append(line)
                self.end_line(even_if_empty=True)
        else:
            text = _COLLAPSIBLE_SPACE_PATTERN.sub(" ", text)
            if not self._line or self._line[-1].endswith(" "):
                text = text.removeprefix(" ")
        if text:
            self._line.append(text)

    def end_line(self, even_if_empty: bool = False) -> None:
        line = "".join(self._line).replace("\xa0", " ").rstrip(" \t")
        self._line.clear()
        if line or even_if_empty and self._lines and not self._blank_due:
            self._append([line])

    def add_block(self, lines: list[str], has_margin: bool) -> None:
        self.end_line()
        self._blank_due |= has_margin
        if lines:
            self._append(lines)
            self._blank_due = has_margin

    def _append(self, lines: list[str]) -> None:
        if self._blank_due and self._lines and self._lines[-1]:
            self._lines.append("")
        self._blank_due = False
        self._lines += lines

    def lines(self) -> list[str]:
        self.end_line()
        while self._lines and not self._lines[-1]:
            self._lines.pop()
        return self._lines


def _render_lines(
    element: Element, visible: bool, preformatted: bool = False
) -> list[str]:
    box = _BlockBox()
    _add_children(box, element, visible, preformatted)
    return box.lines()


def _iter_list_items(element: Element) -> Iterator[Element]:
    """Yield a list's rendered items, descending into wrapper elements but not nested lists."""
    for child in _get_rendered_children(element):
        if _get_tag(child) == "li":
            yield child
        elif isinstance(child, Element) and child.tag not in LIST_TAGS:
            yield from _iter_list_items(child)


def _number_list_items(ordered_list: Element) -> None:
    items = list(_iter_list_items(ordered_list))
    step = -1 if "reversed" in ordered_list.attributes else 1
    number = _get_int_attribute(ordered_list, "start", 1 if step > 0 else len(items))
    for item in items:
        item.number = _get_int_attribute(item, "value", number)
        number = item.number + step


def _list_marker(element: Element) -> str:
    if element.tag != "li":
        return _INDENTS.get(element.tag, "")
    return "* " if element.number is None else f"{element.number}. "


def _add_children(
    box: _BlockBox, parent: Element, visible: bool, preformatted: bool
) -> None:
    if parent.tag == "ol":
        _number_list_items(parent)
    for child in _get_rendered_children(parent):
        if isinstance(child, str):
            box.add_text(child if visible else " ", preformatted)
        else:
            _add_element(box, child, parent, visible, preformatted)


def _add_element(
    box: _BlockBox, element: Element, parent: Element, visible: bool, preformatted: bool
) -> None:
    tag, style = element.tag, _parse_style(element)
    visible = _is_visible(element, visible)
    preformatted |= tag in _PREFORMATTED_TAGS or style.get(
        "white-space", ""
    ).startswith("pre")
    display = style.get("display", "block" if tag in _LINE_BREAK_TAGS else "inline")
    has_margin = tag in _BLANK_LINE_TAGS and not (
        tag in LIST_TAGS and parent.tag == "li"
    )
    if tag == "br":
        box.end_line(even_if_empty=True)
    elif tag == "table":
        box.add_block(_render_table(element, visible), has_margin)
    elif display.startswith("inline") or display == "contents":
        _add_children(box, element, visible, preformatted)
    elif marker := _list_marker(element):
        lines = _render_lines(element, visible, preformatted)
        indented_lines = [line and " " * len(marker) + line for line in lines[1:]]
        box.add_block(
            [marker + line for line in lines[:1]] + indented_lines, has_margin
        )
    else:
        box.add_block([], has_margin)
        _add_children(box, element, visible, preformatted)
        box.add_block([], has_margin)


def _collect_table_rows(
    parent: Element, visible: bool, rows: list[list], caption_box: _BlockBox
) -> None:
    """Append each row's ``(cell, lines)`` pairs to ``rows``.

    Captions and other content outside cells go to ``caption_box``, which is rendered above the table.
    """
    for child in _get_rendered_children(parent):
        if isinstance(child, str):
            caption_box.add_text(child if visible else " ", False)
        elif child.tag in CELL_TAGS and parent.tag == "tr":
            rows[-1].append((child, _render_lines(child, _is_visible(child, visible))))
        elif child.tag == "tr" or child.tag in ROW_GROUP_TAGS:
            rows += [[]] if child.tag == "tr" else []
            _collect_table_rows(child, _is_visible(child, visible), rows, caption_box)
        else:
            _add_element(caption_box, child, parent, visible, False)


def _render_table(table: Element, visible: bool) -> list[str]:
    rows, caption_box = [], _BlockBox()
    _collect_table_rows(table, visible, rows, caption_box)
    next_free_row, cell_lines = defaultdict(int), []
    for row, cells in enumerate(rows):
        column = 0
        for cell, lines in cells:
            while next_free_row[column] > row:
                column += 1
            end_column = column + min(
                max(_get_int_attribute(cell, "colspan", 1), 1), MAX_COLUMN_SPAN
            )
            end_row = row + _get_int_attribute(cell, "rowspan", 1)
            next_free_row.update(dict.fromkeys(range(column, end_column), end_row))
            cell_lines += [
                (row, line_idx, column, end_column, line)
                for line_idx, line in enumerate(lines)
                if line
            ]
            column = end_column

    # Size the narrowest spans first; a wider span adds any missing width to its last column.
    widths = [0] * len(next_free_row)
    for _, _, column, end_column, line in sorted(
        cell_lines, key=lambda entry: entry[3] - entry[2]
    ):
        required_width = min(_display_width(line), MAX_COLUMN_WIDTH) + COLUMN_GAP
        widths[end_column - 1] += max(
            required_width - sum(widths[column:end_column]), 0
        )
    offsets = [0, *accumulate(widths)]
    line_parts = defaultdict(list)
    line_widths = defaultdict(int)
    for row, line_idx, column, _, line in sorted(cell_lines):
        padding = max(
            offsets[column] - line_widths[row, line_idx],
            COLUMN_GAP if line_parts[row, line_idx] else 0,
        )
        line_parts[row, line_idx].append(" " * padding + line)
        line_widths[row, line_idx] += padding + _display_width(line)
    return caption_box.lines() + ["".join(parts) for parts in line_parts.values()]


def render_html(html: str) -> str:
    """Return the visible text of an HTML page."""
    return "\n".join(_render_lines(parse_html(html), visible=True))


def _render_batch(pages: pa.Array) -> list[str]:
    return [render_html(html or "") for html in pages.to_pylist()]


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with a ``text`` column containing each page's visible text.

    Pages are rendered in full regardless of length, nesting depth or malformed markup. Null or
    empty HTML yields an empty string. Duplicate rows and other columns are preserved, but an
    existing ``text`` column is overwritten. Empty input returns an empty DataFrame.
    """
    render_udf = make_text_udf(lambda: _render_batch, "string")
    return pages.withColumn("text", render_udf("html")).drop("html")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visible text of every page, preserving its layout."""
    texts_df = extract_text(read_corpus_table(spark, data_dir, "pages"))
    return texts_df.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )
