"""Extracts the article text from web pages using a wrapper induced for their host.

Slot statistics are the primary signal. The article is the region whose slots hold the most prose that varies across
pages. Within it, constant text is treated as template unless it is a heading or a cell belonging to varying content.
Boilerplate that varies is detected by its tag, link density, or structure and position. Names (classes, ids and
roles) are only tie-breakers, and never cause the host's main slot or an article section to be removed.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Sequence

from tablewright.llm.page_tree import (
    HEADING_TAGS,
    ITEM_TAGS,
    NAME_WORD,
    PROSE_TAGS,
    Node,
    walk,
)
from tablewright.llm.wrapper import Slot, induce_wrapper

# Tags, and words in classes, ids and roles, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies dialog footer masthead menu modal nav navigation newsletter notice pager"
    " pagination popup promo related replies share sharing sidebar social sponsor sponsored subscribe widget".split()
)
# Generic words in names that only describe an element's position or container type.
_LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box buttons container inline left links list main page panel post posts right"
    " section site slot top wrap wrapper".split()
)
_FURNITURE, _LAYOUT = (
    "|".join(sorted(words)) for words in (_BOILERPLATE_WORDS, _LAYOUT_WORDS)
)
_BOILERPLATE_NAME_PATTERN = re.compile(
    f"(?:{_LAYOUT})*(?:{_FURNITURE})(?:{_FURNITURE}|{_LAYOUT})*"
)
_NON_LETTERS = re.compile(r"[\W\d_]+")

_SINGLE_LINK_TAGS = frozenset("p h2 h3 h4 h5 h6 li td".split())
_MAX_BYLINE_CHARS = 80


def extract_articles(
    pages: Sequence[Node], rotating: Collection[int] = ()
) -> list[str]:
    """Extract the main text of pages from one host, one block per line. Passes ``rotating`` to ``induce_wrapper``."""
    slots = induce_wrapper(pages, rotating)
    return [
        "\n".join(
            _extract_content_blocks(
                _locate(_remove_boilerplate(_measure_page(page, slots)))
            )
        )
        for page in pages
    ]


class _MeasuredNode:
    """A page node annotated with text statistics relative to the host's wrapper."""

    def __init__(self, node: Node, slot: Slot, parent: _MeasuredNode | None):
        self.node = node
        self.slot = slot
        self.parent = parent
        self.tag = node.tag
        self.children: list[_MeasuredNode] = []
        self.previous: _MeasuredNode | None = None
        self.is_article = node.tag == "article" or "articleBody" in node.names
        self.is_main = node.tag == "main" or not {"main", "#main"}.isdisjoint(
            node.names.split()
        )
        is_layout_cell = node.tag == "td" and bool(node.children)
        is_plain_text = not node.names and (
            node.blocks or [len(child.blocks) for child in node.children] == [1]
        )
        self.is_prose = (
            bool(is_plain_text or node.tag in PROSE_TAGS) and not is_layout_cell
        )

    def measure(self) -> None:
        """Aggregate statistics from the node's text blocks or its children. Children must be measured first."""
        node, slot = self.node, self.slot
        self.chars, self.link_chars = sum(map(len, node.blocks)), node.link_chars
        non_rotating_blocks = (
            text for text in node.blocks if text not in slot.rotated_by_host
        )
        self.varying = sum(
            len(text) for text in non_rotating_blocks if not slot.is_constant(text)
        )
        # The slot's typical content outweighs a single page with a short article; constant text only breaks ties.
        base_weight = (
            self.varying / 4 + slot.varying_chars + self.chars / 100
            if node.blocks
            else 0
        )
        # ``flow`` is the weight of the prose directly in this node, excluding nested containers.
        self.weight = self.flow = base_weight * (
            1 - self.link_chars / max(self.chars, 1)
        )
        self.has_headline, self.has_landmark, self.titles = (
            self.tag == "h1",
            self.tag == "main",
            set(),
        )
        prev_child = None
        for child in self.children:
            child.previous, prev_child = prev_child, child
            self.chars += child.chars
            self.link_chars += child.link_chars
            self.varying += child.varying
            self.weight += child.weight
            self.flow += child.flow if child.is_prose else 0
            self.has_headline |= child.has_headline
            self.has_landmark |= child.has_landmark
            self.titles |= child.titles
        self.has_landmark |= self.is_article and self.has_headline
        # ``titles`` holds the heading tags of headlines other than the site name.
        if self.tag in ("h1", "h2") and (self.varies or self.varying > self.link_chars):
            self.titles.add(self.tag)
        is_heading = self.tag in HEADING_TAGS
        children = self.children
        self.opening = children[0].opening if children and not is_heading else self
        self.is_caption = (
            is_heading or bool(children) and all(child.is_caption for child in children)
        )

    @property
    def varies(self) -> bool:
        """Whether comparison with other pages confirms that the text is specific to this page."""
        return bool(self.varying) and self.slot.n_pages > 1

    @property
    def follows_headline(self) -> bool:
        return (
            self.previous is not None
            and self.previous.has_headline
            and 4 * self.previous.weight < self.weight
        )


def _measure_page(page: Node, slots: dict[Node, Slot]) -> _MeasuredNode:
    parts = [_MeasuredNode(page, slots[page], None)]
    for part in parts:
        part.children = [
            _MeasuredNode(child, slots[child], part) for child in part.node.children
        ]
        parts += part.children
    for part in reversed(parts):
        part.measure()
    return parts[0]


def _remove_boilerplate(page: _MeasuredNode) -> _MeasuredNode:
    containers = [(page, False)]
    for part, in_article in containers:
        kept, later_sections = [], set()
        for child in reversed(part.children):
            is_section = (
                child.opening.tag in HEADING_TAGS
                and (child.tag, child.opening.tag) in later_sections
            )
            if not (
                _is_boilerplate_element(child, page, in_article)
                or not is_section
                and _is_boilerplate_by_name(child, page)
            ):
                kept.append(child)
                later_sections.add((child.tag, child.opening.tag))
        part.children = kept[::-1]
        containers += [
            (node, in_article or node.is_article or node.tag == "main")
            for node in kept
            if node.children
        ]
    for part, _ in reversed(containers):
        part.children = [child for child in part.children if child.chars]
        part.measure()
    return page


def _is_boilerplate_element(
    part: _MeasuredNode, page: _MeasuredNode, in_article: bool
) -> bool:
    """Check whether a node has a boilerplate tag and neither wraps the article nor holds its headline."""
    if part.tag not in _BOILERPLATE_TAGS or part.has_landmark:
        return False
    if part.tag == "header":
        return not (
            part.has_headline and in_article or "h1" in part.titles and part.varies
        )
    return not (part.has_headline and (in_article or 2 * part.weight > page.weight))


def _is_boilerplate_by_name(part: _MeasuredNode, page: _MeasuredNode) -> bool:
    """Check whether a node's classes, id or role identify it as boilerplate.

    A name made up only of boilerplate and layout words, like ``comment-list``, matches unless the wrapper places the
    article there. A class that also has other words, like ``user-comments``, matches only minor containers and lists.
    Ids like ``related-work`` are often generated from a heading, so they match only containers without prose markup.
    """
    names = part.node.names
    if (
        not names
        or part.has_landmark
        or part.is_caption
        or "h1" in part.titles
        and part.varies
    ):
        return False
    is_dominant = (
        2 * part.slot.content > page.slot.content or 2 * part.weight > page.weight
    )
    if any(map(_is_boilerplate_name, names.split())):
        starts_article_body = (
            part.follows_headline and not part.previous.has_landmark and part.varies
        )
        return not (is_dominant and (part.has_headline or starts_article_body))
    if is_dominant or part.is_article or part.tag in PROSE_TAGS - {"ul", "ol"}:
        return False
    lacks_prose_markup = part.tag != "section" and part.opening.tag not in PROSE_TAGS
    hints = " ".join(
        name for name in names.split() if lacks_prose_markup or not name.startswith("#")
    )
    return not _BOILERPLATE_WORDS.isdisjoint(map(str.lower, NAME_WORD.findall(hints)))


def _is_boilerplate_name(name: str) -> bool:
    return bool(_BOILERPLATE_NAME_PATTERN.fullmatch(_NON_LETTERS.sub("", name.lower())))


def _locate(page: _MeasuredNode) -> list[_MeasuredNode]:
    """Return the sibling nodes that make up the article."""
    body = _find_main_content(page)
    if body.is_article and body.has_headline:
        return [body]
    while (
        body.parent
        and not body.is_main
        and not body.has_headline
        and _is_article_fragment(body)
    ):
        body = body.parent
    title_tag = "h1" if "h1" in page.titles else "h2"
    top = body
    while (
        top.parent
        and not top.is_article
        and not _find_preceding_headline(top, title_tag)
    ):
        top = top.parent
    if body.opening.tag == title_tag or body.has_headline or not top.parent:
        top = body
    if not top.parent:
        return [top]
    siblings = top.parent.children
    section_indices = [
        i
        for i, part in enumerate(siblings)
        if part is top or _are_sibling_sections(part, top)
    ]
    first = section_indices[0]
    last = section_indices[-1]
    if headline := _find_preceding_headline(siblings[first], title_tag):
        first = siblings.index(headline)
        while last + 1 < len(siblings) and (
            siblings[last + 1].tag in PROSE_TAGS
            or _start_with_same_heading(siblings[last + 1], top)
        ):
            last += 1
    return siblings[first : last + 1]


def _find_main_content(page: _MeasuredNode) -> _MeasuredNode:
    """Return the node whose slots have the most varying prose, or its enclosing article. Landmarks only add a boost."""
    articles = {None: None}
    in_main = {None: False}
    best = (-1.0, page)
    parts = list(walk(page))
    has_one_article = sum(part.is_article for part in parts) == 1
    for part in parts:
        is_article_root = part.is_article and (part.has_headline or has_one_article)
        article = articles[part] = part if is_article_root else articles[part.parent]
        in_main[part] = part.is_main or in_main[part.parent]
        boost = (8 if in_main[part] else 1) * (
            1 if article is None else 8 if article.has_headline else 3
        )
        if (score := boost * _content_score(part)) > best[0]:
            best = score, article or part
    return best[1]


def _content_score(part: _MeasuredNode) -> float:
    """Return a node's prose weight, tripled if it follows the headline so that it outranks long reader comments."""
    return (
        3 * part.flow
        if part.follows_headline or part.has_headline and part.children
        else part.flow
    )


def _are_sibling_sections(part: _MeasuredNode, other: _MeasuredNode) -> bool:
    """Check whether two siblings have matching markup, beyond both being generic containers."""
    is_distinctive = (
        bool(part.node.names)
        or part.tag == "section"
        or other.has_headline
        and "h1" in part.titles
    )
    return is_distinctive and part.node.is_like(other.node) and not part.is_article


def _start_with_same_heading(part: _MeasuredNode, other: _MeasuredNode) -> bool:
    return (
        part.tag == other.tag and part.opening.tag == other.opening.tag in HEADING_TAGS
    )


def _is_article_fragment(part: _MeasuredNode) -> bool:
    """Check whether a node is only a large fragment of an article that continues in its siblings."""
    prose_siblings = (
        sibling
        for sibling in part.parent.children
        if sibling is not part and sibling.tag in PROSE_TAGS
    )
    return (
        not part.is_article
        and 10 * sum(sibling.weight for sibling in prose_siblings) > part.weight
    )


def _find_preceding_headline(part: _MeasuredNode, tag: str) -> _MeasuredNode | None:
    """Return the nearest preceding sibling with a headline other than the site name, unless the node has its own."""
    sibling = None if part.has_headline else part.previous
    while sibling and tag not in sibling.titles:
        sibling = sibling.previous
    return sibling


def _extract_content_blocks(region: list[_MeasuredNode]) -> list[str]:
    """Return the text blocks in the region that are article content.

    A heading or label is dropped only if at least two of these apply: it is constant across pages, no content
    follows it, or its text is a boilerplate name.
    """
    nodes = [node for part in region for node in walk(part)]
    trust_wrapper = _has_distinct_articles([part for part in nodes if part.node.blocks])
    blocks = list(
        _iter_text_blocks(
            region,
            _find_comment_section(region, max(nodes, key=_content_score)),
            trust_wrapper,
        )
    )
    content_blocks, next_tag = [], None
    for tag, text, is_template in reversed(blocks):
        is_empty_section = (
            next_tag is None or next_tag in HEADING_TAGS and next_tag <= tag
        )
        is_boilerplate_heading = (
            tag in HEADING_TAGS and tag != "h1" and _is_boilerplate_name(text)
        )
        if sum((is_template, is_empty_section, is_boilerplate_heading)) < 2:
            content_blocks.append(text)
            next_tag = tag
    return content_blocks[::-1]


def _has_distinct_articles(leaves: list[_MeasuredNode]) -> bool:
    """Check whether the pages hold different articles. Text shared by near-duplicates is not evidence of a template."""
    headline_slots = [leaf.slot for leaf in leaves if leaf.tag == "h1"]
    if any(
        len(slot.texts) > 2 and not any(map(slot.is_constant, slot.texts))
        for slot in headline_slots
    ):
        return True
    varying_chars = sum(max(leaf.varying, leaf.slot.varying_chars) for leaf in leaves)
    return varying_chars > sum(leaf.chars - leaf.varying for leaf in leaves)


def _iter_text_blocks(
    region: list[_MeasuredNode], comments: _MeasuredNode | None, trust_wrapper: bool
) -> Iterator[tuple[str, str, bool]]:
    """Yield each block's tag, its text, and whether it is a constant heading or label.

    Menus, template containers and template paragraphs are skipped. Lists and tables with any content are kept intact.
    """
    stack = [(part, False) for part in reversed(region)]
    while stack:
        part, in_item = stack.pop()
        if (
            part is comments
            or _is_standalone_box(part)
            and (_is_menu(part) or trust_wrapper and _is_template_box(part))
        ):
            continue
        for text in part.node.blocks:
            is_template = (
                trust_wrapper and not in_item and _is_template_text(part, text)
            )
            is_label = (
                not part.tag
                and part.previous is None
                and part.parent.varying
                and not part.parent.has_headline
            )
            if not is_template or part.is_caption or is_label:
                yield part.tag, text, is_template
        is_content = part.varying > 0 and not part.has_headline
        stack += [
            (child, in_item or is_content and child.tag in ITEM_TAGS)
            for child in reversed(part.children)
        ]


def _is_template_text(leaf: _MeasuredNode, text: str) -> bool:
    """Check whether nearly all pages repeat the text in the same slot. A few articles may share text by chance."""
    return (
        leaf.slot.texts[text] > 1
        and leaf.slot.texts[text] >= 0.95 * leaf.parent.slot.n_pages
    )


def _is_standalone_box(part: _MeasuredNode) -> bool:
    is_separate = bool(part.node.names) or not (part.is_prose or part.tag in PROSE_TAGS)
    is_item = part.tag in ITEM_TAGS and not part.children
    return is_separate and not (
        is_item or part.is_caption or part.has_headline or part.is_article
    )


def _is_menu(container: _MeasuredNode) -> bool:
    return (
        container.link_chars > 0.8 * container.chars
        and container.tag not in _SINGLE_LINK_TAGS
    )


def _is_template_box(container: _MeasuredNode) -> bool:
    """Check whether a container holds only template text, or has a constant caption that marks it as boilerplate."""
    return (
        not container.varying
        or _has_constant_caption(container)
        and _is_boilerplate_name(container.opening.node.blocks[0])
    )


def _has_constant_caption(container: _MeasuredNode) -> bool:
    opening = container.opening
    return (
        opening.parent is container
        and len(opening.node.blocks) == 1
        and not opening.varying
    )


def _find_comment_section(
    region: list[_MeasuredNode], body: _MeasuredNode
) -> _MeasuredNode | None:
    """Find the reader comments without relying on class names.

    They are the last container after the body, if it has a boilerplate heading or consists of entries with bylines.
    """
    body_and_ancestors, part = set(), body
    while part:
        body_and_ancestors.add(part)
        part = part.parent
    last = region[-1]
    while last in body_and_ancestors and last.children:
        last = last.children[-1]
    if (
        last in body_and_ancestors
        or not _is_standalone_box(last)
        or last.previous is None
        or last.previous.has_headline
    ):
        return None
    if last.previous.is_caption:
        return (
            last
            if any(map(_is_boilerplate_name, last.previous.opening.node.blocks))
            else None
        )
    entries = [child for child in last.children if not child.is_caption]
    while len(entries) == 1 and not _has_byline(entries[0]):
        entries = entries[0].children
    is_entry_list = len(entries) > 1 or bool(entries) and _has_constant_caption(last)
    # Numbered steps in a final article section have the same structure as comments, but their labels are constant.
    is_section = _start_with_same_heading(last, last.previous) and not any(
        entry.opening.varies for entry in entries[:1]
    )
    return (
        last
        if is_entry_list and not is_section and all(map(_has_byline, entries))
        else None
    )


def _has_byline(entry: _MeasuredNode) -> bool:
    if len(entry.children) < 2 or entry.tag in PROSE_TAGS - {"li"}:
        return False
    first = entry.children[0]
    is_label = not first.is_caption and (
        bool(first.node.names) or first.tag not in PROSE_TAGS
    )
    return (
        is_label and first.chars <= _MAX_BYLINE_CHARS and 2 * first.chars < entry.chars
    )
