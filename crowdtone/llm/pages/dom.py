"""Parse HTML into a tree of block elements whose leaves are runs of visible text."""

import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

TEXT = "#text"

# HTML elements grouped by how they are rendered and closed.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object rp select svg template "
    "video".split()
)
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p "
    "pre search section summary table tbody td tfoot th thead tr ul".split()
)
_FORMATTING_TAGS = frozenset("b big code em font i s small strike strong tt u".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "a": ({"a"}, _BLOCK_TAGS),
}
_NAMING_ATTRIBUTES = frozenset(["class", "id", "role", "itemprop", "aria-label"])
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Matches a tag, comment or declaration, even if truncated by the end of the input.
_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
# No code point has this many digits, and Python's int() raises on thousands of digits.
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(slots=True)
class Node:
    """A block element or a text node, where `linked` counts the characters of `text` in links.

    `names` holds the values of naming attributes such as class, id and role.
    """

    tag: str
    parent: int
    depth: int
    names: str = ""
    text: str = ""
    linked: int = 0


def parse(html: str) -> list[Node]:
    """Return a page's nodes in document order, root first. Never raises on malformed markup.

    Character references are decoded and whitespace is collapsed. Content that a browser does not
    render as text, such as scripts, controls and hidden elements, is dropped.
    """
    builder = _TreeBuilder()
    html = _OVERSIZED_CHARREF_PATTERN.sub("\ufffd", html)
    pos = 0
    while markup := _MARKUP_PATTERN.search(html, pos):
        if markup.start() > pos:
            builder.add_text(unescape(html[pos : markup.start()]))
        (closing_slash, tag, attributes), pos = markup.groups(""), markup.end()
        tag = tag.lower()
        is_self_closing = attributes.endswith("/")
        if closing_slash:
            builder.end_element(tag)
        elif tag in _RAW_TEXT_END_PATTERNS:
            pos = (
                pos
                if is_self_closing
                else _RAW_TEXT_END_PATTERNS[tag].search(html, pos).end()
            )
        elif tag not in ("", "html", "head", "body") and not (
            is_self_closing and tag in _HIDDEN_TAGS
        ):
            builder.start_element(tag, attributes)
    builder.add_text(unescape(html[pos:]))
    builder.finish_text()
    return builder.nodes


class _OpenElement(NamedTuple):
    """An open element, with its block's node index and the inline element names in that block."""

    tag: str
    block: int
    shown: bool
    linked: bool
    inline_names: str


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes = [Node("body", -1, 0)]
        self._stack = [_OpenElement("", 0, shown=True, linked=False, inline_names="")]
        self._open: Counter[str] = Counter()
        self._run: list[str] = []
        self._linked = 0
        self._run_names: set[str] = set()

    def start_element(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._close({"p"}, _HIDDEN_TAGS)
            if self._stack[-1].shown:
                self.finish_text()
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag == "br":
            self.add_text(" ")
        if tag in _VOID_TAGS:
            return
        _, block_id, is_visible, in_link, inline_names = self._stack[-1]
        names, is_hidden = _read_attributes(attributes) if attributes else ("", False)
        is_visible = is_visible and tag not in _HIDDEN_TAGS and not is_hidden
        if is_visible and tag in _BLOCK_TAGS:
            self.nodes.append(
                Node(
                    tag, block_id, self.nodes[block_id].depth + 1, names or inline_names
                )
            )
            block_id = len(self.nodes) - 1
            inline_names = ""
            names = ""
        self._stack.append(
            _OpenElement(
                tag, block_id, is_visible, in_link or tag == "a", inline_names or names
            )
        )
        self._open[tag] += 1

    def end_element(self, tag: str) -> None:
        # The end tag of a misnested formatting element must not close a block.
        self._close(
            _HEADING_TAGS if tag in _HEADING_TAGS else {tag},
            _BLOCK_TAGS if tag in _FORMATTING_TAGS else (),
        )
        if self._run and (tag in _BLOCK_TAGS or tag == "br"):
            self.add_text(" ")

    def add_text(self, data: str) -> None:
        _, _, is_visible, in_link, inline_names = self._stack[-1]
        if is_visible:
            self._run.append(data)
            if char_count := len(data.strip()):
                self._linked += char_count * in_link
                self._run_names.add(inline_names)

    def finish_text(self) -> None:
        """Flush the text buffered since the last block boundary into a leaf node."""
        if not self._run:
            return
        if text := " ".join("".join(self._run).split()):
            block_id = self._stack[-1].block
            names = self._run_names.pop() if len(self._run_names) == 1 else ""
            depth = self.nodes[block_id].depth + 1
            self.nodes.append(
                Node(TEXT, block_id, depth, names, text, min(self._linked, len(text)))
            )
        self._run, self._linked, self._run_names = [], 0, set()

    def _close(self, tags: Collection[str], boundary_tags: Collection[str]) -> None:
        """Pop the stack through the innermost match in `tags`, unless a boundary tag comes first."""
        if not any(map(self._open.get, tags)):
            return
        level = len(self._stack) - 1
        while (tag := self._stack[level].tag) not in tags:
            if tag in boundary_tags:
                return
            level -= 1
        while len(self._stack) > level:
            if self._stack[-1].block != self._stack[-2].block:
                self.finish_text()
            self._open[self._stack.pop().tag] -= 1


def _read_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's naming attribute values (class, id, etc.) and whether it is hidden."""
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(
        [value for name, value in values.items() if name in _NAMING_ATTRIBUTES]
    )
    return names, "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
