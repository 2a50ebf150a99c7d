"""Wrapper induction: learn the DOM structure shared by a site's pages and locate their articles.

Pages are aligned with the wrapper by simple tree matching (Yang, 1991), and unmatched nodes are
inserted into it (Zhai and Liu, 2005). A slot whose text repeats across pages is part of the
template. The article is the region of the wrapper where non-template text is concentrated.
"""

import string
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import chain
from typing import NamedTuple

from tripflow.llm.dom import TextBlock, Element, Page

# The percentage of a slot's texts that must repeat, or of its pages that must contain one text.
TEMPLATE_PERCENT = 80
# Above this fraction of previously seen main text, a page is a duplicate, not template evidence.
COPY_SHARE = 0.6
MAX_LINK_SHARE = 0.6
# Weight multiplier for text next to a headline or inside an <article> element.
HEADLINE_WEIGHT = 3
# Digits in element names, as in "post-71", vary between pages.
_STRIP_DIGITS = str.maketrans("", "", string.digits)
# Small sibling groups with these tags are layout containers, not list items, unless names match.
_LAYOUT_TAGS = ("div", "section", "table", "td", "tr")
_MAX_LAYOUT_PARTS = 4


class Shape(NamedTuple):
    """The structure of an element, with each group of similar children collapsed into one."""

    label: tuple[str, str]
    children: tuple["Shape", ...]


@dataclass(eq=False)
class Slot:
    """A node of the wrapper tree. ``matches`` caches the slots matched to each shape's children."""

    label: tuple[str, str]
    parent: "Slot | None" = None
    children: list["Slot"] = field(default_factory=list)
    matches: dict[Shape, list["Slot"]] = field(default_factory=dict)

    @property
    def tag(self) -> str:
        return self.label[0]

    def lineage(self) -> Iterator["Slot"]:
        """Yield this slot and its ancestors."""
        slot = self
        while slot:
            yield slot
            slot = slot.parent


def _matching_table(slots: Sequence[Slot], shapes: Sequence[Shape]) -> list[list[int]]:
    """Build the dynamic programming table of maximum ordered matching sizes for all prefix pairs."""
    table = [[0] * (len(shapes) + 1)]
    for slot in slots:
        prev_row, row = table[-1], [0]
        for column, shape in enumerate(shapes):
            row.append(
                max(
                    row[-1],
                    prev_row[column + 1],
                    prev_row[column] + matched_nodes(slot, shape),
                )
            )
        table.append(row)
    return table


def matched_nodes(slot: Slot, shape: Shape) -> int:
    """Return the size of the largest level- and order-preserving matching (simple tree matching)."""
    if slot.label != shape.label:
        return 0
    return 1 + _matching_table(slot.children, shape.children)[-1][-1]


def _match_child_slots(slot: Slot, shapes: Sequence[Shape]) -> list[Slot]:
    """Return the child of ``slot`` matched to each shape, inserting new children as needed."""
    labels = {shape.label for shape in shapes}
    candidates = [child for child in slot.children if child.label in labels]
    table = _matching_table(candidates, shapes)
    row = len(candidates)
    matched, position = [], len(slot.children)
    for column in range(len(shapes), 0, -1):
        while row and table[row][column] == table[row - 1][column]:
            row -= 1
        if table[row][column] > table[row][column - 1]:
            row -= 1
            position = slot.children.index(candidates[row])
        else:
            slot.children.insert(position, Slot(shapes[column - 1].label, slot))
        matched.append(slot.children[position])
    return matched[::-1]


def _group_similar_children(
    element: Element, shapes: dict[Element, Shape]
) -> list[list[Element]]:
    children = [child for child in element.children if not child.furniture]
    shape_counts = Counter(shapes[child] for child in children)
    groups = {}
    for child in children:
        is_layout = (
            child.tag in _LAYOUT_TAGS
            and shape_counts[shapes[child]] <= _MAX_LAYOUT_PARTS
        )
        layout_key = (child.name or child) if is_layout else None
        groups.setdefault((shapes[child], layout_key), []).append(child)
    return list(groups.values())


def _align_page(page: Page, root: Slot) -> dict[Element, Slot]:
    """Align a page with the wrapper tree and return the slot for each element."""
    elements, shapes, groups = page.elements(), {}, {}
    for element in reversed(elements):
        groups[element] = (
            _group_similar_children(element, shapes) if element.children else []
        )
        child_shapes = tuple(shapes[group[0]] for group in groups[element])
        shapes[element] = Shape(
            (element.tag, element.name.translate(_STRIP_DIGITS)), child_shapes
        )
    slots = {page.root: root}
    for element in filter(groups.get, elements):
        slot, shape = slots[element], shapes[element]
        if shape not in slot.matches:
            slot.matches[shape] = _match_child_slots(slot, shape.children)
        for group, child_slot in zip(groups[element], slot.matches[shape]):
            slots.update(dict.fromkeys(group, child_slot))
    return slots


class Wrapper:
    """The shared structure and template learned from a sample of one site's pages."""

    def __init__(self, pages: Sequence[Page]):
        root = Slot(("", ""))
        self._slots = {page: _align_page(page, root) for page in pages}
        self._filled = {
            page: [(self._slots[page][block.element], block) for block in page.blocks]
            for page in pages
        }
        main_slot = self._fullest_slot()
        self._learn_template(self._without_copies(pages, main_slot), main_slot)
        self._prose = self._mean_prose(pages)

    def _fullest_slot(self) -> Slot | None:
        """Return the slot with the most distinct non-link text, after weighting."""
        distinct_blocks = {
            (slot, block.text): block for slot, block in chain(*self._filled.values())
        }
        char_counts = Counter()
        for (slot, text), block in distinct_blocks.items():
            char_counts[slot] += len(text) - block.link_chars
        scores = {
            slot: chars * _slot_weight(slot.parent or slot)
            for slot, chars in char_counts.items()
        }
        return max(scores, key=scores.get, default=None)

    def _without_copies(
        self, pages: Sequence[Page], main_slot: Slot | None
    ) -> list[Page]:
        """Drop near-duplicate pages, based on their text in ``main_slot``."""
        seen, unique_pages = set(), []
        for page in pages:
            texts = {
                block.text for slot, block in self._filled[page] if slot is main_slot
            }
            if sum(map(len, texts & seen)) <= COPY_SHARE * sum(map(len, texts)):
                unique_pages.append(page)
            seen |= texts
        return unique_pages

    def _learn_template(self, pages: Sequence[Page], main_slot: Slot | None) -> None:
        """Identify slots dominated by repeated text or links, and static text in other slots."""
        text_page_counts, slot_page_counts, excess_links, excess_repeats = (
            Counter() for _ in range(4)
        )
        for page in pages:
            text_page_counts.update(
                {(slot, block.text) for slot, block in self._filled[page]}
            )
            slot_page_counts.update({slot for slot, _ in self._filled[page]})
            for slot, block in self._filled[page]:
                excess_links[slot] += block.link_chars - MAX_LINK_SHARE * len(
                    block.text
                )
        for (slot, _), count in text_page_counts.items():
            excess_repeats[slot] += count * (100 * (count > 1) - TEMPLATE_PERCENT)
        recurring_slots = {
            slot
            for slot, count in slot_page_counts.items()
            if excess_repeats[slot] >= 0
            and slot is not main_slot
            and (count > 2 or slot.tag != "h1")
        }
        nav_slots = {
            slot
            for slot in slot_page_counts
            if excess_links[slot] > 0 and slot.tag != "h1"
        }
        self._template_slots = recurring_slots | nav_slots
        self._template_texts = {
            (slot, text)
            for (slot, text), count in text_page_counts.items()
            if count > 2 and 100 * count >= TEMPLATE_PERCENT * slot_page_counts[slot]
        }

    def _content(self, page: Page) -> list[tuple[Slot, TextBlock]]:
        return [
            (slot, block)
            for slot, block in self._filled[page]
            if slot not in self._template_slots
            and (slot, block.text) not in self._template_texts
        ]

    def _mean_prose(self, pages: Sequence[Page]) -> dict[Slot, float]:
        """Return each slot's mean content score per element, halving text weight per nesting level."""
        element_counts = Counter()
        direct_chars = Counter()
        scores = Counter()
        for page in pages:
            element_counts.update(self._slots[page].values())
            block_counts = Counter(block.element for block in page.blocks)
            for slot, block in self._content(page):
                is_paragraph = block.element.tag == "p" or (
                    block_counts[block.element] == 1 and not block.element.children
                )
                container = slot.parent if is_paragraph and slot.parent else slot
                direct_chars[container] += len(block.text) - block.link_chars
        for container, chars in direct_chars.items():
            for distance, slot in enumerate(container.lineage()):
                scores[slot] += chars * _slot_weight(container) / 2**distance
        return {slot: scores[slot] / count for slot, count in element_counts.items()}

    def _parts(self, page: Page, region: Slot) -> set[Slot]:
        """Return ``region`` and, if it is named or a section, siblings with the same tag and name."""
        slots = self._slots[page]
        first = next(element for element, slot in slots.items() if slot is region)
        if not (first.name or first.tag == "section"):
            return {region}
        siblings = (other for other in first.parent.children if other.tag == first.tag)
        return {
            slots[other]
            for other in siblings
            if other.name == first.name and not other.furniture
        }

    def article(self, page: Page) -> list[str]:
        """Extract the non-template article and lead blocks from one of the wrapper's own pages."""
        region = max(self._slots[page].values(), key=self._prose.get)
        region = next(
            (slot for slot in region.lineage() if slot.tag == "article"), region
        )
        content = self._content(page)
        regions = self._parts(page, region)
        article_slots = {
            slot for slot in dict(content) if not regions.isdisjoint(slot.lineage())
        }
        body = [(slot, block) for slot, block in content if slot in article_slots]
        if body and all(slot.tag != "h1" for slot in article_slots):
            body = _find_lead_blocks(content[: content.index(body[0])], region) + body
        return [block.text for _, block in body]


def _slot_weight(slot: Slot) -> int:
    has_headline = slot.parent and any(child.tag == "h1" for child in slot.children)
    return (
        HEADLINE_WEIGHT
        if has_headline or any(ancestor.tag == "article" for ancestor in slot.lineage())
        else 1
    )


def _find_lead_blocks(
    preceding: list[tuple[Slot, TextBlock]], region: Slot
) -> list[tuple[Slot, TextBlock]]:
    """Return the last headline before ``region``.

    If the two share a non-root parent, the blocks between them are included too.
    """
    for index in reversed(range(len(preceding))):
        slot = preceding[index][0]
        if slot.tag == "h1":
            shares_parent = slot.parent is region.parent and region.parent.parent
            return preceding[index:] if shares_parent else [preceding[index]]
    return []
