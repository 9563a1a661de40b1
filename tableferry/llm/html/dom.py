"""A lenient, single-pass HTML parser that builds a tree of a page's visible text blocks."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

# Matches comments, raw text elements, tags and declarations. Any of them may be unclosed.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(script|style|title|textarea|iframe|noembed|noframes)(?![^\s/>])
      (?:[^<>]*+(?<=/)>|.*?(?:</\1(?![^\s/>])[^>]*+>?|\Z))
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Block-level elements, void elements, and elements that render no prose.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas noscript object select svg template video".split()
)
_CONTROL_TAGS = frozenset(["button", "input", "select"])
# The open blocks that each start tag implicitly closes. Any block also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

TEXT_RUN = "#text"


@dataclass
class Node:
    """A block containing text. In document order, its subtree is itself and the next ``size - 1``.

    Only leaves have ``text``. ``names`` holds the class, id, role and itemprop attribute values. A
    text run between blocks inherits them from its enclosing inline element, if there is only one.
    ``controls`` counts the form controls whose nearest ancestor node is this one.
    """

    tag: str
    names: str
    parent: int
    depth: int
    size: int = 1
    text: str = ""
    link_chars: int = 0
    inline_tags: int = 0
    controls: int = 0


def parse(html: str) -> list[Node]:
    """Return a page's nodes in document order, root first, or none if it has no visible text."""
    builder, offset = _TreeBuilder(), 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > offset:
            builder.add_text(html[offset : markup.start()])
        offset = markup.end()
        _, closing, tag, attributes = markup.groups()
        if closing:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.add_text(html[offset:])
    builder.close_from(0)
    return builder.nodes


@dataclass
class _OpenElement:
    """An element not yet closed. ``block`` is the stack index of the innermost open block."""

    tag: str
    names: str
    block: int
    hidden: bool
    node: int = -1
    controls: int = 0


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes: list[Node] = []
        self._open = [_OpenElement("#root", "", 0, False)]
        self._places = defaultdict(list, {"#root": [0]})
        self._pieces: list[str] = []
        self._run_names: set[str] = set()
        self._in_link = False
        self._link_chars = self._inline_tags = 0

    def add_text(self, raw: str) -> None:
        if (current := self._open[-1]).hidden:
            return
        self._pieces.append(text := unescape(raw))
        if visible_chars := len(text.strip()):
            self._link_chars += visible_chars * self._in_link
            self._run_names.add(
                current.names if current.block < len(self._open) - 1 else ""
            )

    def start(self, tag: str, attributes: str) -> None:
        if tag in _CONTROL_TAGS:
            self._open[self._open[-1].block].controls += 1
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and tag != "a" and attributes.endswith("/")
        ):
            if tag == "br":
                self.add_text(" ")
            elif tag == "hr":
                self._end_run()
            return
        names, hidden = _read_attributes(attributes) if attributes else ("", False)
        parent_block = self._open[self._open[-1].block]
        # A custom element, such as <site-footer>, is a block unless it appears within inline text.
        is_custom = "-" in tag and parent_block.tag != "p" and not self._run_names
        if is_block := tag in _BLOCK_TAGS or is_custom:
            names = f"{tag} {names}" if is_custom else names
            while self._open[self._open[-1].block].tag in _IMPLIED_END_TAGS.get(
                tag, ("p",)
            ):
                self.close_from(self._open[-1].block)
            self._end_run()
        else:
            self._inline_tags += 1
            self._in_link |= tag == "a"
            names = names or (
                "" if self._open[-1] is parent_block else self._open[-1].names
            )
        index, parent = len(self._open), self._open[-1]
        block = index if is_block else parent.block
        self._places[tag].append(index)
        self._open.append(
            _OpenElement(
                tag, names, block, hidden or parent.hidden or tag in _IGNORED_TAGS
            )
        )

    def end(self, tag: str) -> None:
        """Close the innermost open ``tag``. A misnested formatting tag never closes a block."""
        self._in_link &= tag != "a"
        if indices := self._places.get(tag):
            index = indices[-1]
            element = self._open[indices[-1]]
            if element.block == index or element.hidden or index > self._open[-1].block:
                self.close_from(index)
        elif tag == "p":
            self._end_run()

    def close_from(self, index: int) -> None:
        if self._open[-1].block >= index:
            self._end_run()
        while len(self._open) > index:
            element = self._open.pop()
            self._places[element.tag].pop()
            self._in_link &= element.tag != "a"
            if element.node >= 0:
                node = self.nodes[element.node]
                if (
                    len(self.nodes) == element.node + 2
                    and self.nodes[-1].tag == TEXT_RUN
                ):
                    run = self.nodes.pop()
                    node.text, node.link_chars = run.text, run.link_chars
                    node.inline_tags = run.inline_tags
                node.size, node.controls = (
                    len(self.nodes) - element.node,
                    element.controls,
                )
            elif element.controls and self._open:
                self._open[self._open[-1].block].controls += element.controls

    def _end_run(self) -> None:
        """Flush the text since the last block boundary to a leaf, creating any missing ancestors."""
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            index, pending_blocks = self._open[-1].block, []
            while index >= 0 and self._open[index].node < 0:
                pending_blocks.append(self._open[index])
                index = self._open[index - 1].block if index else -1
            parent = self._open[index].node if index >= 0 else -1
            depth = self.nodes[parent].depth + 1 if parent >= 0 else 0
            for element in reversed(pending_blocks):
                element.node = len(self.nodes)
                self.nodes.append(Node(element.tag, element.names, parent, depth))
                parent, depth = element.node, depth + 1
            names = self._run_names.pop() if len(self._run_names) == 1 else ""
            markup_counts = min(self._link_chars, len(text)), self._inline_tags
            self.nodes.append(
                Node(TEXT_RUN, names, parent, depth, 1, text, *markup_counts)
            )
        self._pieces, self._run_names, self._link_chars, self._inline_tags = (
            [],
            set(),
            0,
            0,
        )


def _read_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's joined class, id, role and itemprop values, and whether it is hidden."""
    names, hidden = [], False
    for key, value in _ATTRIBUTE.findall(attributes):
        key = key.lower()
        if key in ("class", "id", "role", "itemprop"):
            names.append(value.strip("\"'"))
        elif key == "hidden" or (key == "style" and _HIDING_STYLE.search(value)):
            hidden = True
    return " ".join(names), hidden
