"""Parse a web page into a tree of block-level elements whose leaves hold consecutive text blocks."""

from __future__ import annotations

import json
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import TypeVar

Branching = TypeVar("Branching")

# HTML tags, grouped by their role in text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe label noscript object script select style svg template textarea title"
    " video".split()
)
PROSE_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre table tbody td tfoot"
    " th thead tr ul".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ITEM_TAGS = frozenset("caption dd dt figcaption li tbody td tfoot th thead tr".split())
_CONTAINER_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header legend main menu nav search section"
    " summary".split()
)
# Maps a start tag to the open elements it implicitly closes, and the scope boundaries that stop it from closing them.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
}
_NAMING_ATTRIBUTES = {"class": "", "id": "#", "role": "", "itemprop": ""}

# Matches one word of a class or id, whether in camelCase, snake_case or kebab-case.
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_CHAR_REFERENCE = re.compile(r"&#([0-9]{8,})")
_DIGITS = re.compile(r"\d+")


class Node:
    """An element with ``children``, or a run of matching sibling elements merged into one leaf of text ``blocks``.

    ``names`` holds the element's classes, ``#``-prefixed id, role and itemprop. Nodes from different pages can be
    aligned if they have the same ``label``: the tag plus, for a container, the first of its names with digits removed.
    """

    def __init__(
        self,
        tag: str,
        names: str,
        blocks: list[str],
        link_chars: int,
        children: list[Node],
    ):
        self.tag = tag
        self.names = names
        self.blocks = blocks
        self.link_chars = link_chars
        self.children = children
        self.label = (
            f"{tag} {_DIGITS.sub('', names.partition(' ')[0])}"
            if names and tag not in PROSE_TAGS
            else tag
        )

    def is_like(self, other: Node) -> bool:
        """Return whether two nodes from the same page have the same tag and names."""
        return self.tag == other.tag and self.names == other.names


def parse_page(html: str) -> Node:
    """Parse HTML into a tree, dropping scripts, styles, form controls, hidden elements and elements without text."""
    builder = _TreeBuilder()
    # HTMLParser rejects unknown marked sections, which browsers treat as comments. It also rejects character references
    # with thousands of digits. Truncating them is safe: eight significant digits already exceed the Unicode range.
    sanitized = _LONG_CHAR_REFERENCE.sub(
        lambda match: f"&#0{match[1].lstrip('0')[:8]}", html
    ).replace("<![", "<! [")
    builder.feed(sanitized.removeprefix("\N{BYTE ORDER MARK}"))
    return builder.finish()


def walk(root: Branching) -> Iterator[Branching]:
    """Traverse any tree of nodes with ``children`` in document order (pre-order), without a recursion limit."""
    stack = [root]
    while stack:
        yield (node := stack.pop())
        stack += reversed(node.children)


def pack_tree(root: Node) -> bytes:
    """Serialize a tree as compressed JSON, listing nodes in document order with their child counts."""
    nodes = [
        (node.tag, node.names, node.blocks, node.link_chars, len(node.children))
        for node in walk(root)
    ]
    return zlib.compress(json.dumps(nodes, ensure_ascii=False).encode(), 1)


def unpack_tree(packed: bytes) -> Node:
    """Deserialize the output of ``pack_tree``."""
    stack: list[Node] = []
    for *fields, n_children in reversed(json.loads(zlib.decompress(packed))):
        stack.append(Node(*fields, [stack.pop() for _ in range(n_children)]))
    return stack[0]


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._path = [Node("body", "", [], 0, [])]
        self._open: list[tuple[str, str]] = []
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars = self._n_unseen = 0

    def finish(self) -> Node:
        if not re.match(r"<[a-zA-Z/!?]", self.rawdata):
            self.close()
        while self._open:
            self._pop()
        self._end_block()
        return self._path[0]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr") and not self._n_unseen:
                self._end_block()
            return
        is_block = tag in PROSE_TAGS or tag in _CONTAINER_TAGS
        self._end_implied(tag, is_block)
        attributes = {name: value or "" for name, value in attrs}
        if (
            self._n_unseen
            or tag in _NON_CONTENT_TAGS
            or attributes
            and _is_hidden(attributes)
        ):
            kind, self._n_unseen = "unseen", self._n_unseen + 1
        elif not is_block:
            kind = "inline"
        else:
            self._end_block()
            kind = "node"
        if kind == "node":
            names = " ".join(
                prefix + attributes[name]
                for name, prefix in _NAMING_ATTRIBUTES.items()
                if attributes.get(name)
            )
            self._path.append(Node(tag, names.strip(), [], 0, []))
        self._depths[tag].append(len(self._open))
        self._open.append((tag, kind))

    def handle_endtag(self, tag: str) -> None:
        """Close an element. Inline end tags never close a block, so misnested formatting leaves blocks intact."""
        closes_blocks = (
            tag in PROSE_TAGS or tag in _CONTAINER_TAGS or tag in _NON_CONTENT_TAGS
        )
        while self._depths[tag] and (
            closes_blocks or self._open[-1][1] in ("inline", "unseen")
        ):
            if self._pop() == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._n_unseen:
            self._pieces.append(data)
            if self._depths["a"]:
                self._link_chars += len(data.strip())

    def _end_implied(self, tag: str, is_block: bool) -> None:
        if self._n_unseen and any(self._depths[name] for name in _NON_CONTENT_TAGS):
            return
        if is_block or tag == "a":
            self.handle_endtag("p" if is_block else "a")
        closable_tags, scope_tags = _IMPLIED_END_TAGS.get(tag, ((), ()))
        innermost = (
            (self._depths[name][-1], name)
            for name in (*closable_tags, *scope_tags)
            if self._depths[name]
        )
        if (
            closable_tags
            and (nearest := max(innermost, default=(0, None))[1]) in closable_tags
        ):
            self.handle_endtag(nearest)

    def _pop(self) -> str:
        tag, kind = self._open.pop()
        self._depths[tag].pop()
        if kind == "unseen":
            self._n_unseen -= 1
        elif kind == "node":
            self._end_block()
            node = self._path.pop()
            if len(node.children) == 1 and not node.children[0].tag:
                node = Node(
                    node.tag,
                    node.names,
                    node.children[0].blocks,
                    node.children[0].link_chars,
                    [],
                )
            if node.blocks or node.children:
                self._add(node)
        return tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self._add(Node("", "", [text], min(self._link_chars, len(text)), []))
        self._pieces, self._link_chars = [], 0

    def _add(self, node: Node) -> None:
        siblings = self._path[-1].children
        if (
            siblings
            and siblings[-1].blocks
            and node.blocks
            and siblings[-1].is_like(node)
        ):
            siblings[-1].blocks += node.blocks
            siblings[-1].link_chars += node.link_chars
        else:
            siblings.append(node)


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    )
