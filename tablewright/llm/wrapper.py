"""Wrapper induction: infer the template shared by a set of pages from one host.

Pages are aligned into a single tree of slots using simple tree matching. Text that repeats in a slot across pages
is classified as template, and the rest as content. ``article`` uses the wrapper to extract each page's content.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

from xxhash import xxh64_intdigest

from tablewright.llm.page_tree import (
    HEADING_TAGS,
    ITEM_TAGS,
    NAME_WORD,
    PROSE_TAGS,
    Node,
    walk,
)
from tablewright.llm.tree_matching import match_trees


class Slot:
    """A node in the wrapper tree, with the number of pages that contain it and the page count of each of its texts.

    ``content`` is the total length, across all pages, of page-unique text in this slot and its descendants.
    """

    def __init__(self, label: str, names: str = ""):
        self.label = label
        self.names = names
        self.n_pages = 0
        self.content = 0.0
        self.children: list[Slot] = []
        self.texts: Counter[str] = Counter()
        self.rotated_by_host: set[str] = set()

    def is_constant(self, text: str) -> bool:
        """Return whether the text appears in this slot on most of its pages, or is one of a few rotating values."""
        return self.texts[text] > 1 and (
            2 * self.texts[text] > self.n_pages or self._rotates
        )

    @cached_property
    def varying_chars(self) -> float:
        """The mean number of characters of page-unique text in this slot, per page."""
        unique_texts = (
            text
            for text, n_pages in self.texts.items()
            if n_pages == 1 and text not in self.rotated_by_host
        )
        return sum(map(len, unique_texts)) / max(self.n_pages, 1)

    @cached_property
    def _rotates(self) -> bool:
        return 2 * len(self.texts) <= self.texts.total()


class _Box(NamedTuple):
    """A ``node`` or one ``block`` of a leaf, with hashes of its path (``place``) and its path plus text (``box``)."""

    place: int
    box: int
    node: Node
    block: str | None


def induce_wrapper(
    pages: Sequence[Node], rotating_boxes: Collection[int] = ()
) -> dict[Node, Slot]:
    """Map every page node to its slot. ``rotating_boxes`` holds the ``list_boxes`` box hashes that the host rotates."""
    wrapper = Slot("body")
    slots = {}
    unique_pages = _deduplicate_pages(pages)
    for page in pages:
        _merge_into_wrapper(wrapper, page, slots, page in unique_pages)
        for leaf, text in (
            _iter_rotating_blocks(page, rotating_boxes) if rotating_boxes else ()
        ):
            slots[leaf].rotated_by_host.add(text)
    for slot in reversed(list(walk(wrapper))):
        slot.content = slot.varying_chars * slot.n_pages + sum(
            child.content for child in slot.children
        )
    return slots


def list_boxes(pages: Sequence[Node]) -> set[tuple[int, int, int]]:
    """Return ``(place, box, article)`` hashes for counting boxes across a host. Duplicate pages share ``article``."""
    article_hashes = {
        page: _hash(fingerprint)
        for page, fingerprint in _page_fingerprints(pages).items()
    }
    return {
        (box.place, box.box, article_hashes[page])
        for page in pages
        for box in _iter_boxes(page)
    }


def _merge_into_wrapper(
    wrapper: Slot, page: Node, slots: dict[Node, Slot], update_counts: bool
) -> None:
    """Assign each node to a slot. Unmatched children get new slots, inserted after their last matched sibling's."""
    stack = [(wrapper, page, match_trees(wrapper, page))]
    while stack:
        slot, node, mapping = stack.pop()
        slots[node] = slot
        if update_counts:
            slot.n_pages += 1
            slot.texts.update(set(node.blocks))
        matches = {
            child_idx: (slot_idx, submapping)
            for slot_idx, child_idx, submapping in mapping
        }
        merged = []
        cursor = 0
        for child_idx, child in enumerate(node.children):
            slot_idx, submapping = matches.get(child_idx, (None, []))
            if slot_idx is None:
                merged.append(Slot(child.label, child.names))
            else:
                merged += slot.children[cursor : (cursor := slot_idx + 1)]
            stack.append((merged[-1], child, submapping))
        slot.children = merged + slot.children[cursor:]


def _hash(text: str) -> int:
    return xxh64_intdigest(text.encode()) - 2**63


def _iter_boxes(page: Node) -> Iterator[_Box]:
    """Yield the boxes (candidate boilerplate regions) of a page.

    Headings, cells and list items repeat across the articles of any large host, so they only count as part of a box.
    A leaf may span several consecutive boxes, so each of its blocks is treated as a separate box.
    """
    nodes = list(walk(page))
    digests = {}
    leaf_tags = {}
    path_hashes = {page: 0}
    for node in reversed(nodes):
        digests[node] = str(
            _hash("\n".join([*node.blocks, *map(digests.get, node.children)]))
        )
        leaf_tags[node] = set().union(*map(leaf_tags.get, node.children)) or {node.tag}
    for parent in (node for node in nodes if node.children):
        segment_counts: Counter[str] = Counter()
        for node in parent.children:
            segment = " ".join(
                [node.tag, *NAME_WORD.findall(node.names.partition(" ")[0])]
            )
            segment_counts[segment] += 1
            path_hash = path_hashes[node] = _hash(
                f"{path_hashes[parent]} {segment} {segment_counts[segment]}"
            )
            is_box = node.tag not in ITEM_TAGS and (
                node.names or node.children and node.tag not in PROSE_TAGS
            )
            if (
                is_box
                and "h1" not in leaf_tags[node]
                and not leaf_tags[node] <= HEADING_TAGS
            ):
                for block in node.blocks or [None]:
                    yield _Box(
                        path_hash,
                        _hash(f"{path_hash}\n{block or digests[node]}"),
                        node,
                        block,
                    )


def _iter_rotating_blocks(
    page: Node, rotating_boxes: Collection[int]
) -> Iterator[tuple[Node, str]]:
    matched_boxes = [box for box in _iter_boxes(page) if box.box in rotating_boxes]
    yield from ((box.node, box.block) for box in matched_boxes if box.block)
    subtree_nodes = {box.node for box in matched_boxes if not box.block}
    for node in walk(page):
        if node in subtree_nodes:
            subtree_nodes.update(node.children)
            yield from ((node, text) for text in node.blocks)


def _deduplicate_pages(pages: Sequence[Node]) -> set[Node]:
    """Keep one page per fingerprint, so duplicates do not make their article text look like template."""
    return set(
        {
            fingerprint: page for page, fingerprint in _page_fingerprints(pages).items()
        }.values()
    )


def _page_fingerprints(pages: Sequence[Node]) -> dict[Node, str]:
    """Fingerprint each page for deduplication, using its longest block that occurs on at most half of the pages."""
    page_texts = {
        page: {text for node in walk(page) for text in node.blocks} for page in pages
    }
    doc_freq = Counter(text for texts in page_texts.values() for text in texts)
    rare_texts = {
        page: [
            (len(text), text)
            for text in page_texts[page]
            if 2 * doc_freq[text] <= len(pages)
        ]
        for page in pages
    }
    return {page: max(rare_texts[page], default=(0, ""))[1] for page in pages}
