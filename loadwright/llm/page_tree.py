"""HTML parsing into a tree of block elements and their visible text.

Text with sibling blocks gets its own node. Parsing is lenient, as in a browser: tags may be
unclosed or closed twice, and the page may be truncated at any point and any depth.
"""

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

TEXT, ROOT = "#text", "#root"

# Void elements, inline elements, and elements whose content is never extracted as text.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture
    q ruby s samp small span strike strong sub sup time tt u var""".split()
)
_IGNORED_TAGS = set(
    "audio button canvas datalist object rp rt select svg template video".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_DOCUMENT_TAGS = {"html", "head", "body"}

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:-->|\Z))
      | ({"|".join(_RAW_TEXT_TAGS)})(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z))
      | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
      | [!?/][^>]*+>?
    )""",
    re.I | re.S | re.X | re.A,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Node(NamedTuple):
    """A tree node. Nodes are stored in document order, so parents precede their children."""

    parent: int
    depth: int
    tag: str
    attributes: str = ""
    text: str = ""
    link_chars: int = 0


def parse_page(html: str) -> list[Node]:
    builder = _TreeBuilder()
    parts = iter(_MARKUP.split(html))
    builder.add_text(next(parts))
    for _, closing_slash, tag, attributes, text in zip(*[parts] * 5):
        if tag and (tag := tag.lower()) not in _DOCUMENT_TAGS:
            if closing_slash:
                builder.end(tag)
            else:
                builder.start(tag, attributes)
        if text:
            builder.add_text(text)
    return builder.finish()


def parse_attributes(attributes: str) -> dict[str, str]:
    """Parse a start tag's attributes, lowercasing names and values."""
    return {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }


def _is_hidden(attributes: str) -> bool:
    if "hidden" not in (lowercased := attributes.lower()) and "none" not in lowercased:
        return False
    values = parse_attributes(lowercased)
    return "hidden" in values or bool(_HIDDEN_STYLE.search(values.get("style", "")))


class _OpenElement(NamedTuple):
    """An open element, with the node index and tag of its nearest non-inline ancestor-or-self."""

    tag: str
    node: int
    enclosing: str
    unseen: bool


class _TreeBuilder:
    def __init__(self):
        self.nodes = [Node(0, 0, ROOT)]
        self._open = [_OpenElement(ROOT, 0, ROOT, False)]
        self._counts = defaultdict(int)
        self._pieces, self._link_chars = [], 0

    def add_text(self, text: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append(unescape(text))
            if self._counts["a"]:
                self._link_chars += len(text.strip())

    def _end_text(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._add_node(TEXT, "", text, min(self._link_chars, len(text)))
            self._pieces, self._link_chars = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or tag in _IGNORED_TAGS and attributes.endswith("/"):
            if tag in ("br", "hr"):
                self.add_text(" ")
            return
        is_block = tag not in _INLINE_TAGS and tag not in _IGNORED_TAGS
        if tag == "a" and self._open[-1].tag == "a":
            self._close()
        while is_block and self._open[-1].enclosing in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._close()

        _, node_index, enclosing_tag, is_hidden = self._open[-1]
        is_hidden = (
            is_hidden
            or tag in _IGNORED_TAGS
            or bool(attributes)
            and _is_hidden(attributes)
        )
        if is_block and not is_hidden:
            self._end_text()
            node_index = self._add_node(tag, attributes)
        self._open.append(
            _OpenElement(
                tag,
                node_index,
                enclosing_tag if tag in _INLINE_TAGS else tag,
                is_hidden,
            )
        )
        self._counts[tag] += 1

    def end(self, tag: str) -> None:
        if not self._counts[tag]:
            if tag in ("p", "br"):
                self.add_text(" ")
            return
        while self._open[-1].tag != tag:
            if tag in _INLINE_TAGS and self._open[-1].tag not in _INLINE_TAGS:
                # An inline end tag never closes a block; the inline element closes with its parent.
                self._counts[tag] -= 1
                return
            self._close()
        self._close()

    def finish(self) -> list[Node]:
        while len(self._open) > 1:
            self._close()
        self._end_text()
        return self.nodes

    def _close(self) -> None:
        if (node_index := self._open[-1].node) != self._open[-2].node:
            self._end_text()
            if len(self.nodes) == node_index + 2 and self.nodes[-1].text:
                self.nodes[node_index:] = [
                    Node(*self.nodes[node_index][:4], *self.nodes[-1][4:])
                ]
        tag = self._open.pop().tag
        self._counts[tag] = max(self._counts[tag] - 1, 0)

    def _add_node(self, *fields) -> int:
        parent = self._open[-1].node
        self.nodes.append(Node(parent, self.nodes[parent].depth + 1, *fields))
        return len(self.nodes) - 1
