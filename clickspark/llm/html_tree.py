"""Parse real-world HTML into an element tree, inferring omitted optional tags.

The parser follows the HTML standard's rules for which element a text node belongs to. It never
fails, uses no recursion, and runs in time linear in the page size regardless of nesting depth.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Collection

# Tag names, grouped by how the HTML standard's parsing and rendering sections treat them.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
PARAGRAPH_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | frozenset("blockquote dl figure hr p pre table xmp".split())
)
BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    """address article aside center dd details dialog div dt fieldset figcaption footer form header
    hgroup legend li main nav search section summary""".split()
)
CELL_TAGS = frozenset("td th".split())
ROW_GROUP_TAGS = frozenset("tbody tfoot thead".split())
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "colgroup", "tr"}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = (
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_FOREIGN_TAGS = frozenset("math svg".split())
_SCOPES = CELL_TAGS | {"button", "caption", "object", "table", "template"}
_INLINE_SCOPES = BLOCK_TAGS | _SCOPES
_ITEM_SCOPES = _INLINE_SCOPES - {"address", "div", "p"}

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _INLINE_SCOPES),
    "dd": ({"dd", "dt"}, _ITEM_SCOPES),
    "dt": ({"dd", "dt"}, _ITEM_SCOPES),
    "li": ({"li"}, _ITEM_SCOPES),
    "optgroup": ({"optgroup"}, {"select"}),
    "option": ({"option"}, {"select"}),
    "rp": ({"rp", "rt"}, {"ruby"}),
    "rt": ({"rp", "rt"}, {"ruby"}),
}

_MARKUP = re.compile(
    r"""<(?: (/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
           | !--(?:-?>|.*?(?:--!?>|\Z))
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
# Capture at most eight digits: that already exceeds the Unicode range, and `int` raises on
# thousands of digits.
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Element:
    """An HTML element with a tag and attributes. Its `children` are elements and strings."""

    def __init__(self, tag: str, attributes: str = "") -> None:
        self.tag = tag
        self.attributes: dict[str, str] = {}
        self.children: list[Element | str] = []
        for name, *values in _ATTRIBUTE.findall(attributes) if attributes else ():
            self.attributes.setdefault(name.lower(), "".join(values))


class Page:
    """A parsed page: its `root` element and the text of its `style_sheets`."""

    def __init__(self, source: str) -> None:
        self.root, self.style_sheets = Element(""), []
        self._open = [self.root]
        self._depths: dict[str, list[int]] = defaultdict(list)
        source = source.replace("\r\n", "\n").replace("\0", "").removeprefix("\N{BOM}")
        pos = 0
        while markup := _MARKUP.search(source, pos):
            if markup.start() > pos:
                self._add_text(source[pos : markup.start()])
            (is_end_tag, tag, attributes), pos = markup.groups(""), markup.end()
            tag = tag.lower()
            if is_end_tag:
                self._end_tag(tag)
            elif tag:
                self._start_tag(tag, attributes)
                if tag in _RAW_TEXT_ENDS and self._open[-1].tag == tag:
                    start = pos
                    pos = _RAW_TEXT_ENDS[tag].search(source, pos).start()
                    self._add_text(source[start:pos])
                    if tag == "style":
                        self.style_sheets.append(source[start:pos])
        self._add_text(source[pos:])

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text))
        self._open[-1].children.append(text)

    def _start_tag(self, tag: str, attributes: str) -> None:
        # <head> can be ignored: its valid children are hidden anyway, and others start the body.
        if tag == "head" or (tag in _TABLE_PART_TAGS and "table" not in self._depths):
            return
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close(("p",), _SCOPES)
            if tag in HEADING_TAGS and self._open[-1].tag in HEADING_TAGS:
                self._close_from(len(self._open) - 1)
        elif tag in _TABLE_PART_TAGS:
            self._enter_table_part(tag)
        self._push(Element(tag, attributes))
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and self._depth_of(_FOREIGN_TAGS)
        ):
            self._close_from(len(self._open) - 1)

    def _enter_table_part(self, tag: str) -> None:
        parent_tags = {"table"}
        if tag == "tr" or tag in CELL_TAGS:
            parent_tags |= ROW_GROUP_TAGS | ({"tr"} - {tag})
        self._close_from(self._depth_of(parent_tags) + 1)
        if tag in CELL_TAGS and self._open[-1].tag != "tr":
            self._push(Element("tr"))

    def _end_tag(self, tag: str) -> None:
        if tag in ("body", "html"):
            return
        if tag == self._open[-1].tag:
            self._close_from(len(self._open) - 1)
        elif tag == "table" or tag in _TABLE_PART_TAGS:
            self._close((tag,), ("table",))
        elif tag in _INLINE_SCOPES:
            if (
                not self._close(
                    HEADING_TAGS if tag in HEADING_TAGS else (tag,), _SCOPES
                )
                and tag == "p"
            ):
                self._open[-1].children.append(Element(tag))
        elif tag == "br":
            self._open[-1].children.append(Element(tag))
        else:
            self._close((tag,), _INLINE_SCOPES)

    def _push(self, element: Element) -> None:
        self._open[-1].children.append(element)
        self._depths[element.tag].append(len(self._open))
        self._open.append(element)

    def _depth_of(self, tags: Collection[str]) -> int:
        """Return the depth of the innermost open element matching `tags`, or 0 if there is none."""
        max_depth = 0
        for tag in tags:
            if tag in self._depths:
                max_depth = max(max_depth, self._depths[tag][-1])
        return max_depth

    def _close(self, tags: Collection[str], scopes: Collection[str]) -> bool:
        depth = self._depth_of(tags)
        if is_in_scope := depth > 0 and depth >= self._depth_of(scopes):
            self._close_from(depth)
        return is_in_scope

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            tag = self._open.pop().tag
            self._depths[tag].pop()
            if not self._depths[tag]:
                del self._depths[tag]
