"""Lenient HTML parser for locating a page's rows and cells. Runs inside the extraction tasks of ``sources.html``.

Elements nest as written: a start tag never implicitly closes an element, an end tag closes everything up to the
nearest open element of the same name (or is ignored if there is none), and end of input closes all open elements.
Comments, scripts and styles are skipped. Elements are identified by the index of their start tag; no DOM is built.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

from tablewright.functions.text import WHITE_SPACE

# HTML void elements, which have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?: (?!(?:script|style)[\s/>])
             (/?[a-z][^\s/>]*+)                                         # a tag's name,
             ([^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?)?+[^>=]*+)*+) >     # its attributes,
             (?: (?<!/>) ([^<]*+) </(?=[a-z])\1> )?                     # and plain text up to its end tag
           | !--.*?(?:-->|\Z)
           | script[\s/>].*?(?:</script\s*>|\Z)
           | style[\s/>].*?(?:</style\s*>|\Z)
           | /?[a-z].*                                                  # a tag that the page's end cuts off
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_SELECTOR_STEP_PATTERN = re.compile(r"([A-Za-z][\w-]*)?((?:\.[\w-]+)*)")

SelectorSteps = list[tuple[str, frozenset[str]]]


def parse_selector(selector: str) -> SelectorSteps:
    """Parse a CSS selector such as ``body > div.row`` into ``(tag, classes)`` steps. An empty tag matches any tag."""
    steps = [
        _SELECTOR_STEP_PATTERN.fullmatch(step.strip()) for step in selector.split(">")
    ]
    if not all(step and step[0] for step in steps):
        raise ValueError(
            f"a selector is made of tags, classes and '>' steps, unlike {selector!r}"
        )
    return [
        ((step[1] or "").lower(), frozenset(step[2].split(".")[1:])) for step in steps
    ]


def iter_tag_attributes(tag: str, html: str) -> Iterator[dict[str, str]]:
    """Yield the attributes of each element with the given tag, in document order. The page is scanned lazily."""
    return (
        _parse_attributes(match[2])
        for match in _MARKUP_PATTERN.finditer(html)
        if (match[1] or "").lower() == tag
    )


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }


class ElementIndex:
    """An index of the start and end positions of every element in a page."""

    def __init__(self, html: str):
        tokens = _MARKUP_PATTERN.split(html)
        self._tags = tags = [tag and tag.lower() for tag in tokens[1::4]]
        self._attributes = tokens[2::4]
        self._plain_content = tokens[3::4]
        self._text_after = tokens[4::4]
        self.elements = elements = defaultdict(list)
        self._parents = parents = [None] * len(tags)
        self._ends = ends = list(range(len(tags)))
        open_by_tag, innermost = defaultdict(list), None
        for idx, (tag, plain_content) in enumerate(zip(tags, self._plain_content)):
            if tag is None:
                continue
            if tag[0] != "/":
                elements[tag].append(idx)
                parents[idx] = innermost
                if (
                    plain_content is None
                    and tag not in _VOID_TAGS
                    and not self._closes_itself(idx)
                ):
                    open_by_tag[tag].append(idx)
                    ends[idx], innermost = len(tags), idx
            elif open_stack := open_by_tag[tag[1:]]:
                parent = parents[open_stack[-1]]
                while innermost != parent:
                    ends[open_by_tag[tags[innermost]].pop()] = idx
                    innermost = parents[innermost]

    def select(self, steps: SelectorSteps) -> list[int]:
        """Return the elements that match a selector, in document order."""
        tag = steps[-1][0]
        candidates = (
            self.elements[tag]
            if tag
            else sorted(idx for indices in self.elements.values() for idx in indices)
        )
        return [idx for idx in candidates if self._matches(idx, steps)]

    def inside(self, element: int, tag: str) -> list[int]:
        """Return the descendants of ``element`` that have the given tag, in document order."""
        indices = self.elements[tag]
        return indices[
            bisect_right(indices, element) : bisect_right(indices, self._ends[element])
        ]

    def text(self, element: int, strip_pieces: bool) -> str:
        """Return an element's unescaped, stripped text. With ``strip_pieces``, each text node is also stripped."""
        if (plain_content := self._plain_content[element]) is not None:
            return unescape(plain_content).strip(WHITE_SPACE)
        text_nodes = [
            unescape(node).strip(WHITE_SPACE if strip_pieces else "")
            for idx in range(element, self._ends[element])
            for node in (self._plain_content[idx], self._text_after[idx])
            if node
        ]
        return "".join(text_nodes).strip(WHITE_SPACE)

    def _closes_itself(self, element: int) -> bool:
        attributes = self._attributes[element]
        return attributes.endswith("/") and _ATTRIBUTE_PATTERN.sub(
            "", attributes
        ).endswith("/")

    def _matches(self, element: int | None, steps: SelectorSteps) -> bool:
        for tag, classes in reversed(steps):
            if (
                element is None
                or tag not in ("", self._tags[element])
                or not classes <= self._classes(element)
            ):
                return False
            element = self._parents[element]
        return True

    def _classes(self, element: int) -> set[str]:
        return set(
            unescape(
                _parse_attributes(self._attributes[element]).get("class", "")
            ).split()
        )
