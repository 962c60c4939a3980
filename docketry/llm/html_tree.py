"""A lenient HTML tree builder that infers the end tags and table elements that are optional in the HTML standard."""

import re
from collections import defaultdict

from docketry.operators.markup import decode_entities

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("ul ol menu dir".split())
ROW_GROUP_TAGS = frozenset("thead tbody tfoot".split())
CELL_TAGS = frozenset("td th".split())

# Block-level elements, which start on a new line and implicitly close an open paragraph.
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | frozenset(
        """address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form header
    hgroup hr li listing main nav p pre search section summary table xmp""".split()
    )
)

# End-tag patterns for elements whose content is raw text rather than markup.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.I | re.A)
    for tag in "iframe noembed noframes noscript script style textarea title xmp".split()
}

# Self-closing syntax applies only to these elements and their descendants.
_FOREIGN_TAGS = "svg", "math"

_TABLE_STRUCTURE_TAGS = ROW_GROUP_TAGS | {"table", "tr"}
_TABLE_PART_TAGS = ROW_GROUP_TAGS | CELL_TAGS | {"caption", "tr"}
_SCOPE_TAGS = CELL_TAGS | {"button", "caption", "object", "table", "template"}
_ITEM_SCOPE_TAGS = _SCOPE_TAGS | BLOCK_TAGS - {"address", "div", "p"}

# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search for them.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _ITEM_SCOPE_TAGS),
    "a": ({"a"}, _SCOPE_TAGS | BLOCK_TAGS),
    "option": ({"option"}, _SCOPE_TAGS | {"select"}),
    "optgroup": ({"option", "optgroup"}, _SCOPE_TAGS | {"select"}),
    "table": ({"table"}, _SCOPE_TAGS),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _ITEM_SCOPE_TAGS)),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, _SCOPE_TAGS | {"ruby"})),
}

# Matches a tag, comment or declaration. No alternative can fail once started, so matching is linear on any input.
_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.S,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*+=\s*+(?:"([^"]*)"?|'([^']*)'?|(\S*)))?"""
)


class Element:
    """A node whose children are elements and strings."""

    __slots__ = "tag", "attributes", "children"

    def __init__(self, tag: str, attributes: dict[str, str] | None = None):
        self.tag = tag
        self.attributes = attributes or {}
        self.children = []


# Stack placeholder for a closed element whose descendants are still open.
_CLOSED_SENTINEL = Element("")


class _TreeBuilder:
    """Maintains the stack of open elements, indexed by tag so that operations do not slow down with nesting depth."""

    def __init__(self):
        self.open = [Element("body")]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._inline_depths: list[int] = []

    def _innermost(self, tags) -> int:
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))], default=0
        )

    def _find(self, tags, scope) -> int:
        """Return the depth of the innermost open element in scope with one of the tags, or 0 if there is none."""
        depth = self._innermost(tags)
        return (
            0
            if 0 < depth < len(self.open) - 1 and self._innermost(scope) > depth
            else depth
        )

    def _enter(self, element: Element) -> None:
        self._depths[element.tag].append(len(self.open))
        if element.tag not in BLOCK_TAGS:
            self._inline_depths.append(len(self.open))
        self.open.append(element)

    def _leave(self, depth: int) -> None:
        """Close the element at ``depth`` and all its descendants."""
        while len(self.open) > depth or self.open[-1] is _CLOSED_SENTINEL:
            if (element := self.open.pop()) is not _CLOSED_SENTINEL:
                self._depths[element.tag].pop()
                if element.tag not in BLOCK_TAGS:
                    self._inline_depths.pop()

    def _leave_inline(self, depth: int) -> None:
        """Close the inline element at ``depth``, leaving any block elements inside it open."""
        while self._inline_depths and self._inline_depths[-1] >= depth:
            inline_depth = self._inline_depths.pop()
            self._depths[self.open[inline_depth].tag].pop()
            self.open[inline_depth] = _CLOSED_SENTINEL
        self._leave(len(self.open))

    def _close(self, tags, scope) -> bool:
        if depth := self._find(tags, scope):
            self._leave(depth)
        return depth > 0

    def _push(self, element: Element) -> None:
        self.open[-1].children.append(element)
        self._enter(element)

    def add(self, node: Element | str) -> None:
        """Append a node to the current element. Table content outside any cell is inserted before the table."""
        parent = self.open[-1]
        if parent.tag in _TABLE_STRUCTURE_TAGS:
            siblings = self.open[self._innermost(("table",)) - 1].children
            siblings.insert(len(siblings) - 1, node)
        else:
            parent.children.append(node)

    def _start_table_part(self, element: Element) -> None:
        """Open a row group, row or cell at the correct depth in the innermost table, creating any missing ancestors."""
        if not (table_depth := self._find(("table",), ("template",))):
            return
        ancestors = (
            ("tbody", "tr")
            if element.tag in CELL_TAGS
            else ("tbody",) if element.tag == "tr" else ()
        )
        for depth, tag in enumerate(ancestors, table_depth + 1):
            if depth >= len(self.open) or self.open[depth].tag not in (
                ROW_GROUP_TAGS if tag == "tbody" else (tag,)
            ):
                self._leave(depth)
                self._push(Element(tag))
        self._leave(table_depth + 1 + len(ancestors))
        self._push(element)

    def start(self, element: Element, self_closing: bool) -> None:
        tag = element.tag
        if tag in _TABLE_PART_TAGS:
            return self._start_table_part(element)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close(("p",), _SCOPE_TAGS)
        if tag in HEADING_TAGS and self.open[-1].tag in HEADING_TAGS:
            self._leave(len(self.open) - 1)
        self.add(element)
        if tag not in VOID_TAGS and not (
            self_closing and (tag in _FOREIGN_TAGS or self._innermost(_FOREIGN_TAGS))
        ):
            self._enter(element)

    def end(self, tag: str) -> None:
        if self.open[-1].tag == tag:
            self._leave(len(self.open) - 1)
        elif tag in _TABLE_PART_TAGS or tag == "table":
            self._close((tag,), ("table", "template"))
        elif tag in BLOCK_TAGS or tag in _SCOPE_TAGS:
            scope = (
                ()
                if tag == "template"
                else _SCOPE_TAGS | LIST_TAGS if tag == "li" else _SCOPE_TAGS
            )
            if (
                not self._close(HEADING_TAGS if tag in HEADING_TAGS else (tag,), scope)
                and tag == "p"
            ):
                self.add(Element(tag))
        elif tag == "br":
            self.add(Element(tag))
        elif depth := self._find((tag,), _SCOPE_TAGS):
            self._leave_inline(depth)


def parse(html: str) -> tuple[Element, list[str]]:
    """Return the page's element tree, with head and body merged, and its style sheets. Accepts any string."""
    builder, sheets, position = _TreeBuilder(), [], 0
    html = (
        html.removeprefix("\N{BYTE ORDER MARK}")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    while markup := _MARKUP_PATTERN.search(html, position):
        if markup.start() > position:
            builder.add(decode_entities(html[position : markup.start()]))
        position = markup.end()
        closing, tag, raw_attributes = markup.groups()
        if (
            not tag
            or (tag := tag.lower()) in ("html", "head")
            or closing
            and tag == "body"
        ):
            continue
        if closing:
            builder.end(tag)
            continue
        attribute_matches = (
            reversed(_ATTRIBUTE_PATTERN.findall(raw_attributes))
            if raw_attributes
            else ()
        )
        element = Element(
            tag, {name.lower(): "".join(value) for name, *value in attribute_matches}
        )
        if tag == "body":
            builder.open[0].attributes = element.attributes | builder.open[0].attributes
            continue
        builder.start(element, raw_attributes.endswith("/"))
        if tag in _RAW_TEXT_END_PATTERNS and builder.open[-1] is element:
            start = position
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
            raw_text = html[start:position]
            element.children.append(
                decode_entities(raw_text) if tag == "textarea" else raw_text
            )
            if tag == "style" and element.attributes.get("media", "all") in (
                "all",
                "screen",
            ):
                sheets += element.children
    builder.add(decode_entities(html[position:]))
    return builder.open[0], sheets
