"""Extract all visible text from HTML pages, using a text browser's layout.

Block elements start a new line, and paragraphs, headings, lists and tables are separated by a blank
line. List items are indented and prefixed with a bullet or number. Table cells are padded into
columns. Whitespace is collapsed except in preformatted text. Boilerplate is not removed.

A cell wider than 60 characters is wrapped at spaces, unless it is the last in its row. Longer
words, nested tables and preformatted text widen their column instead. As in HTML, `rowspan` stops
at the end of the row group and `colspan` is capped at 1,000. Indents are capped at 40 characters.

Hidden content is skipped: scripts, styles and similar elements, closed dialogs and details, the
`hidden` attribute, and `display: none` or `visibility: hidden`, set either inline or by an
unconditional CSS rule in the page with a single tag, class or id selector.

- A null page gives null text, and an empty or fully hidden page gives an empty string.
- Pages are rendered in full regardless of length or nesting depth. Malformed markup is repaired,
  and invalid UTF-8 is replaced with U+FFFD.
- Rows are rendered independently, so ids, ties and duplicate rows do not matter. Empty input gives
  empty output.
- Other columns pass through, except that an existing column with the output name is overwritten.
"""

from __future__ import annotations

import itertools
import re
import textwrap
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from clickspark.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    LIST_TAGS,
    PARAGRAPH_TAGS,
    ROW_GROUP_TAGS,
    Element,
    Page,
)

# Elements whose content a browser does not show.
_HIDDEN_TAGS = frozenset(
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style
    template title video""".split()
)
_PREFORMATTED_TAGS = frozenset("pre textarea xmp".split())
_LINE_BLOCK_TAGS = BLOCK_TAGS | {"caption", "option"}
_INDENTED_TAGS = frozenset("blockquote dd".split())

# These limits keep padding small. Text is never truncated.
_MAX_INDENT, _WRAP_WIDTH = 40, 60
# The HTML standard clamps colspan to this value.
_MAX_COLSPAN = 1000
_CELL_SEPARATOR = " | "

_SPACES = re.compile(r"[ \t\n\r\f]+")
_NUMBER = re.compile(r"\s*(-?[0-9]{1,9})")
_STYLE = re.compile(r"(?<![\w-])(display|visibility)\s*:\s*([\w-]+)")
_CSS_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)


def extract_text(
    pages: DataFrame, html_col: str = "html", text_col: str = "text"
) -> DataFrame:
    """Add `text_col` with the visible text of `html_col`. Does not require a shuffle."""

    @arrow_udf("string")
    def render(sources: pa.Array) -> pa.Array:
        texts = (
            extract_visible_text(source.as_py()) if source.is_valid else None
            for source in sources
        )
        return pa.array(texts, pa.string(), size=len(sources))

    return pages.withColumn(text_col, render(make_valid_utf8(html_col)))


def extract_visible_text(source: str) -> str:
    """Return the visible text of one HTML page."""
    page, buffer = Page(source), _TextBuffer()
    # Each generator yields its children's generators, so deep nesting does not grow the call stack.
    stack = [_PageRenderer(page.style_sheets).element(page.root, buffer, True, False)]
    while stack:
        if (child_generator := next(stack[-1], None)) is None:
            stack.pop()
        else:
            stack.append(child_generator)
    return "\n".join(buffer.finished_lines())


class _TextBuffer:
    """Accumulates output lines, deferring line breaks and list markers until text follows them."""

    def __init__(self) -> None:
        self.indent, self.marker = 0, ""
        self._verbatim_lines: set[int] = set()
        self._lines: list[list[str]] = []
        self._line_ends, self._space = 0, False

    def gap(self, n_newlines: int) -> None:
        self._line_ends = max(self._line_ends, n_newlines)

    def line_break(self) -> None:
        self._line_ends += 1

    def words(self, text: str) -> None:
        if "  " in text or not text.isprintable():
            text = _SPACES.sub(" ", text)
        self._space |= text.startswith(" ")
        if stripped := text.strip(" "):
            self._put(stripped)
            self._space = text.endswith(" ")

    def verbatim(self, lines: list[str]) -> None:
        for line_idx, line in enumerate(lines):
            self._line_ends += line_idx > 0
            if line:
                self._put(line)
                self._verbatim_lines.add(len(self._lines) - 1)

    def finished_lines(self) -> list[str]:
        return ["".join(line).replace("\xa0", " ").rstrip() for line in self._lines]

    def wrapped_lines(self) -> list[str]:
        lines = []
        for line_idx, line in enumerate(self.finished_lines()):
            if len(line) <= _WRAP_WIDTH or line_idx in self._verbatim_lines:
                lines.append(line)
            else:
                lines += textwrap.wrap(
                    line,
                    _WRAP_WIDTH,
                    subsequent_indent=" "
                    * min(len(line) - len(line.lstrip(" ")), _MAX_INDENT),
                    break_long_words=False,
                    break_on_hyphens=False,
                )
        return lines

    def _put(self, text: str) -> None:
        if self._line_ends or not self._lines:
            self._lines += [[]] * (self._line_ends - 1 if self._lines else 0)
            self._lines.append([self.marker.rjust(min(self.indent, _MAX_INDENT))])
        elif self._space:
            self._lines[-1].append(" ")
        self._lines[-1].append(text)
        self._line_ends, self._space, self.marker = 0, False, ""


class _PageRenderer:
    """Renders one page's elements into a text buffer using generators."""

    def __init__(self, style_sheets: list[str]) -> None:
        self._rules = _parse_css_rules(style_sheets)
        self._numbering: list[Iterator[int] | None] = []

    def element(
        self, element: Element, buffer: _TextBuffer, visible: bool, verbatim: bool
    ) -> Iterator:
        tag, children = element.tag, element.children
        if (visible := self._visibility(element, visible)) is None:
            return
        if tag == "br":
            buffer.line_break()
        elif tag == "details" and "open" not in element.attributes:
            children = [
                child for child in children if getattr(child, "tag", "") == "summary"
            ]
        elif tag in _PREFORMATTED_TAGS and children and isinstance(children[0], str):
            children = [children[0].removeprefix("\n"), *children[1:]]
        is_nested_list = tag in LIST_TAGS and self._numbering
        n_newlines = (
            2
            if tag in PARAGRAPH_TAGS and not is_nested_list
            else int(tag in _LINE_BLOCK_TAGS)
        )
        indent = buffer.indent
        verbatim = verbatim or tag in _PREFORMATTED_TAGS
        buffer.gap(n_newlines)
        if tag in LIST_TAGS:
            start = _get_int_attribute(element, "start", 1)
            self._numbering.append(itertools.count(start) if tag == "ol" else None)
        elif tag == "li":
            buffer.marker = self._item_marker(element)
            buffer.indent += len(buffer.marker)
        elif tag in _INDENTED_TAGS:
            buffer.indent += 2

        if tag == "table":
            yield self._table(element, buffer, visible)
        else:
            yield from self._content(children, buffer, visible, verbatim)

        if tag in LIST_TAGS:
            self._numbering.pop()
        elif tag == "li":
            buffer.marker = ""
        buffer.indent = indent
        buffer.gap(n_newlines)

    def _content(
        self, children: list, buffer: _TextBuffer, visible: bool, verbatim: bool
    ) -> Iterator:
        for child in children:
            if not isinstance(child, str):
                yield self.element(child, buffer, visible, verbatim)
            elif visible and verbatim:
                buffer.verbatim(child.split("\n"))
            elif visible:
                buffer.words(child)

    def _item_marker(self, item: Element) -> str:
        if not self._numbering or self._numbering[-1] is None:
            return "- "
        number = _get_int_attribute(item, "value", next(self._numbering[-1]))
        self._numbering[-1] = itertools.count(number + 1)
        return f"{number}. "

    def _table(self, table: Element, buffer: _TextBuffer, visible: bool) -> Iterator:
        rows: list[list[tuple[Element, _TextBuffer]]] = []
        group_starts: set[int] = set()
        yield self._table_part(table, rows, group_starts, buffer, visible)
        buffer.gap(1)
        buffer.verbatim(_format_table(rows, group_starts))

    def _table_part(
        self,
        part: Element,
        rows: list,
        group_starts: set[int],
        buffer: _TextBuffer,
        visible: bool,
    ) -> Iterator:
        """Collect the cells. Captions and non-cell content precede the table, as in a browser."""
        for child in part.children:
            tag = getattr(child, "tag", "")
            if tag != "tr" and tag not in CELL_TAGS and tag not in ROW_GROUP_TAGS:
                yield self._content([child], buffer, visible, False)
            elif (child_visible := self._visibility(child, visible)) is None:
                continue
            elif tag in CELL_TAGS:
                yield self._content(
                    child.children, cell_buffer := _TextBuffer(), child_visible, False
                )
                rows[-1].append((child, cell_buffer))
            elif tag == "tr":
                rows.append([])
                yield self._table_part(child, rows, group_starts, buffer, child_visible)
            else:
                group_starts.add(len(rows))
                yield self._table_part(child, rows, group_starts, buffer, child_visible)
                group_starts.add(len(rows))

    def _visibility(self, element: Element, inherited: bool) -> bool | None:
        """Return whether the element's own text is visible, or None to skip its entire subtree."""
        tag, attributes = element.tag, element.attributes
        is_closed_dialog = tag == "dialog" and "open" not in attributes
        if tag in _HIDDEN_TAGS or "hidden" in attributes or is_closed_dialog:
            return None
        if not self._rules and "style" not in attributes:
            return inherited
        classes = [f".{name}" for name in attributes.get("class", "").split()]
        style: dict[str, str] = {}
        for selectors in ([tag], classes, [f"#{attributes.get('id', '')}"]):
            matched_rules = (
                rule for selector in selectors for rule in self._rules.get(selector, ())
            )
            for _, declarations in sorted(matched_rules):
                style.update(declarations)
        style.update(_STYLE.findall(attributes.get("style", "").lower()))
        if style.get("display") == "none":
            return None
        visibility_map = {"visible": True, "hidden": False, "collapse": False}
        return visibility_map.get(style.get("visibility"), inherited)


def _parse_css_rules(style_sheets: list[str]) -> dict[str, list]:
    """Map selectors to (position, visibility declarations) for each rule outside an @-block."""
    parts = re.split(r"([{}])", _CSS_COMMENT.sub("", " ".join(style_sheets)))
    rules, depth = {}, 0
    for pos in range(1, len(parts), 2):
        depth = depth + 1 if parts[pos] == "{" else max(0, depth - 1)
        if (
            parts[pos] == "{"
            and depth == 1
            and (declarations := _STYLE.findall(parts[pos + 1].lower()))
        ):
            for selector in parts[pos - 1].rpartition(";")[2].split(","):
                rules.setdefault(selector.strip(), []).append((pos, declarations))
    return rules


def _format_table(
    rows: list[list[tuple[Element, _TextBuffer]]], group_starts: set[int]
) -> list[str]:
    """Format a table as text lines, shifting cells past slots occupied by a rowspan or colspan."""
    grid, widths, occupied_until = [], {}, {}
    for row_idx, row in enumerate(rows):
        if row_idx in group_starts:
            occupied_until.clear()
        column, cells = 0, []
        for cell, content in row:
            while occupied_until.get(column, 0) > row_idx:
                cells.append((column, 1, []))
                column += 1
            colspan, rowspan = (
                _get_int_attribute(cell, name, 1) for name in ("colspan", "rowspan")
            )
            colspan = max(1, min(colspan, _MAX_COLSPAN))
            rowspan = rowspan or len(rows)
            is_last_cell = cell is row[-1][0]
            lines = (
                content.finished_lines() if is_last_cell else content.wrapped_lines()
            )
            width = max(map(len, lines), default=0)
            # The last cell in a row may overflow, since there are no later cells to misalign.
            width = min(width, _WRAP_WIDTH) if is_last_cell else width
            for col_idx in range(column, column + colspan):
                widths[col_idx] = max(widths.get(col_idx, 0), -(-width // colspan))
                occupied_until[col_idx] = row_idx + rowspan
            cells.append((column, colspan, lines))
            column += colspan
        grid.append(cells)

    table_lines = []
    for cells in grid:
        cell_widths = [
            sum(widths[i] for i in range(start, start + span))
            + len(_CELL_SEPARATOR) * (span - 1)
            for start, span, _ in cells
        ]
        for texts in map(
            list, itertools.zip_longest(*(cell[2] for cell in cells), fillvalue="")
        ):
            while texts and not texts[-1]:
                texts.pop()
            table_lines.append(_CELL_SEPARATOR.join(map(str.ljust, texts, cell_widths)))
    return table_lines


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _NUMBER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
