"""Parse real-world HTML into an element tree, tolerating omitted and misnested tags."""

import re
from html import unescape
from itertools import pairwise

# As in browsers, elements nested deeper than this become siblings. No text is lost.
MAX_DEPTH = 128

# Element categories from the HTML standard's tree construction algorithm.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset(("td", "th"))
ROW_GROUP_TAGS = frozenset(("tbody", "tfoot", "thead"))
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "colgroup", "tr"}
BLOCK_TAGS = HEADING_TAGS.union(
    LIST_TAGS,
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption "
    "figure footer form header hgroup hr legend li listing main nav p plaintext pre search section "
    "summary table xmp".split(),
)
_FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small span strike strong tt u".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
# Invisible elements that XHTML and SVG write as <tag/>. Left open, they would hide what follows.
_SELF_CLOSING_TAGS = frozenset(
    "audio canvas defs desc iframe metadata script style title video".split()
)
_SCOPES = CELL_TAGS.union(
    "applet button caption marquee noscript object table template".split()
)
_ITEM_SCOPES = (_SCOPES | BLOCK_TAGS) - {"address", "div", "p"}
_INLINE_SCOPES = _SCOPES | BLOCK_TAGS
_TABLE_SCOPES = frozenset(("table", "template"))
_TABLE_STRUCTURE_TAGS = ROW_GROUP_TAGS | {"colgroup", "table", "tr"}
# Start tag -> (tags it implicitly closes, scope boundaries). Only the nearest match is closed.
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _INLINE_SCOPES),
    "li": ({"li"}, _ITEM_SCOPES),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _ITEM_SCOPES)),
    **dict.fromkeys(("optgroup", "option"), ({"option"}, {"select"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, {"ruby"})),
}
# End patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes plaintext script style textarea title xmp".split()
}

# A tag, comment or declaration. Unterminated markup consumes the remaining input to avoid rescans.
_MARKUP_PATTERN = re.compile(
    r"""<(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"?|'[^']*'?)?)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<[!?/][^>]*>?",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)|'([^']*)|(\S*)))?["']?"""
)
# int() rejects thousands of digits, so truncate to eight, which is already outside the Unicode range.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Element:
    """An HTML element with a tag, attributes and children (elements or strings).

    ``number`` is set on the items of an ordered list when the list is rendered.
    """

    __slots__ = ("tag", "attributes", "children", "number")

    def __init__(self, tag: str, attributes: dict[str, str]) -> None:
        self.tag = tag
        self.attributes = attributes
        self.children = []
        self.number = None


class _TreeBuilder:
    def __init__(self) -> None:
        self.body = Element("body", {})
        self._open = [self.body]

    def _end_nearest(self, tags, scopes) -> list[Element]:
        """Close the nearest open element in ``tags``, stopping the search at any tag in ``scopes``.

        Return the closed element and its open descendants, or an empty list if nothing matches.
        """
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self._open[depth].tag
            if tag in tags:
                closed = self._open[depth:]
                del self._open[depth:]
                return closed
            if tag in scopes:
                break
        return []

    def _end_formatting(self, tag: str) -> None:
        """Close a formatting element and reparent any blocks open inside it, as in ``<b><p></b>``.

        The blocks stay open. Their existing children are wrapped in a copy of the formatting
        element, since its attributes may hide them.
        """
        closed = self._end_nearest((tag,), _SCOPES)
        blocks = [
            parent.children.pop()
            for parent, child in pairwise(closed)
            if child.tag in BLOCK_TAGS
        ]
        for block in blocks:
            wrapper = Element(tag, closed[0].attributes)
            wrapper.children, block.children = block.children, [wrapper]
            self._start(block)

    def _start(self, element: Element) -> None:
        del self._open[MAX_DEPTH:]
        self._open[-1].children.append(element)
        if element.tag not in _VOID_TAGS:
            self._open.append(element)

    def _make_room_in_table(self, tag: str) -> None:
        """Close open elements up to a valid parent for ``tag``, adding a row if a cell needs one."""
        parent_tags = {"table", *(ROW_GROUP_TAGS if tag == "tr" else ())}
        if tag in CELL_TAGS:
            parent_tags = _TABLE_STRUCTURE_TAGS - {"colgroup"}
        while self._open[-1].tag not in parent_tags:
            self._open.pop()
        if tag in CELL_TAGS and self._open[-1].tag != "tr":
            self._start(Element("tr", {}))

    def _in_table(self) -> bool:
        scopes = (
            element.tag
            for element in reversed(self._open)
            if element.tag in _TABLE_SCOPES
        )
        return next(scopes, None) == "table"

    def start_tag(self, tag: str, attributes: dict[str, str]) -> None:
        # Head content is already invisible by tag, so a single root element is enough.
        if tag in ("html", "head", "body"):
            return
        if tag in _IMPLIED_END_TAGS:
            self._end_nearest(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._end_nearest(("p",), _SCOPES)
            if tag in HEADING_TAGS and self._open[-1].tag in HEADING_TAGS:
                self._open.pop()
        elif tag in TABLE_PART_TAGS and self._in_table():
            self._make_room_in_table(tag)
        self._start(Element(tag, attributes))

    def end_tag(self, tag: str) -> None:
        if tag == "br" or tag == "p" and not self._end_nearest(("p",), _SCOPES):
            self._open[-1].children.append(Element(tag, {}))
        elif tag in HEADING_TAGS:
            self._end_nearest(HEADING_TAGS, _SCOPES)
        elif tag in TABLE_PART_TAGS or tag in _SCOPES:
            self._end_nearest((tag,), () if tag == "template" else _TABLE_SCOPES)
        elif tag in _FORMATTING_TAGS:
            self._end_formatting(tag)
        elif tag != "p":
            self._end_nearest((tag,), _SCOPES)

    def text(self, text: str) -> None:
        if text:
            self._open[-1].children.append(text)


def _unescape_text(text: str) -> str:
    return (
        unescape(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", text)) if "&" in text else text
    )


def _parse_attributes(source: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first value of any duplicate name."""
    return {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(source)[::-1]
    }


def parse_html(html: str) -> Element:
    """Parse a page or fragment into a ``body`` element, decoding character references in its text."""
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    builder, pos = _TreeBuilder(), 0
    while markup := _MARKUP_PATTERN.search(html, pos):
        builder.text(_unescape_text(html[pos : markup.start()]))
        pos, (slash, name, attributes) = markup.end(), markup.groups("")
        tag = name.lower()
        if slash:
            builder.end_tag(tag)
        elif tag:
            builder.start_tag(tag, _parse_attributes(attributes))
            if tag in _SELF_CLOSING_TAGS and attributes.endswith("/"):
                builder.end_tag(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                content = html[
                    pos : _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
                ]
                builder.text(_unescape_text(content) if tag == "textarea" else content)
                pos += len(content)
    builder.text(_unescape_text(html[pos:]))
    return builder.body
