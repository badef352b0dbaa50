"""Extract the tag paths of a page and compute layout features from its markup.

A *container* is an element that groups blocks, and a *region* is the set of containers with the same tag path. Tags and
class names only affect a region's weights, and nothing is filtered out here: a weight shared by the whole page cancels
out, and enough text outweighs any name. :mod:`starfit.llm.html_text` scores the paths and selects the content.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from itertools import accumulate
from typing import NamedTuple

from starfit.llm.html_blocks import (
    AD_KEYWORDS,
    CONTAINER_TAGS,
    HEADING_LEVELS,
    Block,
    Element,
    parse_page,
)

LAYOUT_TYPE = (
    "struct<blocks: array<struct<text: string, link_chars: int, path: int, region: int, is_heading: boolean, "
    "leads_to: int, is_label: boolean>>, regions: array<struct<n_boxes: int, weight: double, stature: double, "
    "title_pull: double, solidity: double, title: int, first: int, text_first: int, text_end: int, end: int, "
    "outer_first: int, outer_end: int, seclusion: double>>>"
)

# Tags, and keywords in a class, id or role, that indicate boilerplate, followed by keywords that indicate an article.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}
_BOILERPLATE_KEYWORDS = AD_KEYWORDS | set(
    "alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "related replies reply search share sharing sidebar social subscribe toolbar widget".split()
)
_ARTICLE_KEYWORDS = {"article", "entry", "post", "story"}

_ROOT_TAGS = ("", "body")
_BOILERPLATE_WEIGHT = 1 / 16
_ARTICLE_BOOST = 4.0
# Decay length of title proximity, in characters of intervening text. A link block counts as a third of this.
_TITLE_RANGE = 150
_LONG_ARTICLE_CHARS = 600
_MIN_PARAGRAPH_CHARS = 80
_MIN_MENU_LINKS = 4
# ``solidity`` values for repeated containers that look like article sections, and like teasers or comments.
_SECTIONS, _RECORDS = 1 / 4, 1 / 100


class BlockRow(NamedTuple):
    """A block with the zero-based indices of its root-to-leaf tag path and its region.

    For a heading, ``leads_to`` is the index of the text block it introduces, if any. ``is_label`` is set if that text
    is in a different container.
    """

    text: str
    link_chars: int
    path: int
    region: int
    is_heading: bool
    leads_to: int | None
    is_label: bool


class RegionRow(NamedTuple):
    """Layout features of a region, computed before its text is scored. All positions are block indices.

    :param weight: below 1 inside tags or class names that suggest boilerplate.
    :param stature: a boost, above 1 for the page's first ``article`` element.
    :param title_pull: title proximity from 0 to 1: how closely the region's text follows the page title, divided by
        the number of headings at the title's level.
    :param solidity: below 1 for containers that may be standalone items rather than parts of an article: repeated
        containers, or a single paragraph with a byline, a row of links or a button.
    :param title: the index of the page title, if it could be this region's title.
    :param first: the start of that title, or else of the first container. The region's own text spans ``text_first``
        to ``text_end``, and its last container ends at ``end``. End indices are exclusive.
    :param outer_first: the start of the enclosing element, which ends at ``outer_end``.
    :param seclusion: from 0 to 1, how tightly the enclosing element wraps the region and excludes the page's menus.
    """

    n_boxes: int
    weight: float
    stature: float
    title_pull: float
    solidity: float
    title: int | None
    first: int
    text_first: int
    text_end: int
    end: int
    outer_first: int
    outer_end: int
    seclusion: float


def describe_layout(html: str) -> tuple[list[BlockRow], list[RegionRow]]:
    """Return a page's blocks, in document order, and its regions, matching the :data:`LAYOUT_TYPE` schema."""
    blocks, elements = parse_page(html)
    return _Layout(blocks, elements).rows() if blocks else ([], [])


@dataclass(slots=True, eq=False)
class _Container:
    """An element that groups blocks. ``texts`` holds the indices of its non-heading blocks outside nested containers."""

    element: Element
    weight: float = 1.0
    in_article: bool = False
    in_main: bool = False
    texts: list[int] = field(default_factory=list)


class _PrefixSum:
    """Prefix sums of a per-block value, for range queries."""

    def __init__(self, values: Iterable[float]):
        self._totals = list(accumulate(values, initial=0))

    def between(self, first: int, end: int = -1) -> float:
        return self._totals[end] - self._totals[first]


class _Layout:
    def __init__(self, blocks: list[Block], elements: list[Element]):
        self._blocks, self._elements = blocks, elements
        self._ranks = [HEADING_LEVELS.get(block.element.tag, 0) for block in blocks]
        self._is_link = [2 * block.link_chars > len(block.text) for block in blocks]
        self._plain_chars = _PrefixSum(
            len(block.text) - block.link_chars for block in blocks
        )
        self._menu_chars = _PrefixSum(
            block.link_chars * is_link for block, is_link in zip(blocks, self._is_link)
        )
        self._links, self._main_headings = _PrefixSum(self._is_link), _PrefixSum(
            level == 1 for level in self._ranks
        )
        self._paragraphs = _PrefixSum(
            len(block.text) >= _MIN_PARAGRAPH_CHARS for block in blocks
        )

        self._box_of = {elements[0]: _Container(elements[0])}
        for element in elements[1:]:
            self._box_of[element] = self._box_for(element, self._box_of[element.parent])
        self._boxes = [self._box_of[block.element] for block in blocks]
        for index, container in enumerate(self._boxes):
            if not self._ranks[index]:
                container.texts.append(index)
        self._articles = [element for element in elements if element.tag == "article"]
        self._title, self._n_of_rank = self._likeliest_title(), Counter(self._ranks)
        self._distance = _PrefixSum(
            map(self._length_seen_from_title, range(len(blocks)))
        )

    def rows(self) -> tuple[list[BlockRow], list[RegionRow]]:
        path_ids, element_paths = {}, {None: None}
        for element in self._elements:
            path_key = (
                element_paths[element.parent],
                element.tag,
                element.classes,
                self._shape(element),
            )
            element_paths[element] = path_ids.setdefault(path_key, len(path_ids))
        containers_by_path = defaultdict(list)
        for container in dict.fromkeys(self._boxes):
            containers_by_path[element_paths[container.element]].append(container)
        region_indices = {
            container: i
            for i, group in enumerate(containers_by_path.values())
            for container in group
        }
        paths = dict.fromkeys(element_paths[block.element] for block in self._blocks)
        path_indices = {path: i for i, path in enumerate(paths)}

        rows, next_text = [], None
        for index, block in reversed(list(enumerate(self._blocks))):
            heading_fields = (
                self._role_of_heading(index, next_text)
                if self._ranks[index]
                else (False, None, False)
            )
            path, region = (
                path_indices[element_paths[block.element]],
                region_indices[self._boxes[index]],
            )
            rows.append(
                BlockRow(block.text, block.link_chars, path, region, *heading_fields)
            )
            next_text = next_text if self._ranks[index] else index
        return rows[::-1], list(map(self._region, containers_by_path.values()))

    def _box_for(self, element: Element, parent: _Container) -> _Container:
        """Return a new container for the element, or ``parent`` if the element does not start one.

        Container tags inside an article are only for layout, and a table cell with one block is data, not a column.
        A list item is a container only if it is a standalone item, such as a comment.
        """
        tag = element.tag
        weight = self._weight(element, parent)
        is_data_cell = tag in ("td", "th") and element.end - element.first == 1
        is_container = (tag in CONTAINER_TAGS and not is_data_cell) or (
            tag == "li" and self._is_note(element)
        )
        if weight == 1 and tag != "article" and (parent.in_article or not is_container):
            return parent
        context_flags = (
            parent.in_article or tag == "article",
            parent.in_main or tag == "main",
        )
        return _Container(element, max(parent.weight * weight, 1e-100), *context_flags)

    def _weight(self, element: Element, parent: _Container) -> float:
        """Return the element's weight, which is below 1 for likely boilerplate.

        A keyword match is penalized less if most words in the element's names are not boilerplate keywords, or if the
        element contains a main heading and its text.
        """
        in_content = (
            parent.in_article
            or parent.in_main
            or not element.words.isdisjoint(_ARTICLE_KEYWORDS)
        )
        is_reply = element.tag == "article" and parent.in_article
        span = (element.first, element.end)
        is_form = element.has_field and element.tag == "div" and self._is_brief(element)
        if (
            element.tag in _BOILERPLATE_TAGS
            or is_reply
            or is_form
            or (element.tag == "header" and not in_content)
        ):
            return _BOILERPLATE_WEIGHT
        if not (
            matches := (element.words & _BOILERPLATE_KEYWORDS)
            - {"header" if in_content else ""}
        ):
            return 1.0
        has_main_text = (
            self._main_headings.between(*span) > 0
            and self._plain_chars.between(*span) > 2 * _TITLE_RANGE
        )
        return _BOILERPLATE_WEIGHT ** (
            0.5 ** (has_main_text + (2 * len(matches) < len(element.words)))
        )

    def _is_brief(self, element: Element) -> bool:
        span = (element.first, element.end)
        return self._paragraphs.between(*span) <= 1 and not self._main_headings.between(
            *span
        )

    def _is_note(self, element: Element) -> bool:
        """Return whether the element is at most one paragraph with a button, a row of links or a linked byline.

        Class names are ignored. A code listing with a button, or a section with a heading and a few links, does not
        count.
        """
        first_block = self._blocks[element.first]
        n_links = self._links.between(element.first + 1, element.end)
        if first_block.element.tag == "pre" or not self._is_brief(element):
            return False
        if self._ranks[element.first]:
            return n_links >= _MIN_MENU_LINKS
        has_byline = (
            first_block.link_chars > 0
            and len(first_block.text) < _MIN_PARAGRAPH_CHARS
            and element.end - element.first > 1
        )
        return element.has_button or has_byline or n_links > 0

    def _shape(self, element: Element) -> tuple | None:
        """Return the extra part of a path key. Each article is unique, and containers with no class are keyed by content."""
        if (container := self._box_of[element]).element is not element:
            return None
        if element.tag == "article":
            return (element,)
        if element.classes or not container.texts:
            return (container.weight,)
        longest = max(
            (self._blocks[index] for index in container.texts),
            key=lambda block: len(block.text),
        )
        is_single_root_block = (
            len(container.texts) == 1 and (element.parent or element).tag in _ROOT_TAGS
        )
        return (
            container.weight,
            self._is_headed(container),
            longest.element.tag,
            is_single_root_block,
            self._is_note(element),
        )

    def _is_headed(self, container: _Container) -> bool:
        return (
            1 <= self._ranks[container.element.first] <= 3
            and not self._is_link[container.element.first]
        )

    def _likeliest_title(self) -> int | None:
        """Return the index of the best title, favoring headings that are high-level, first of their level and above text."""
        headings = [(index, level) for index, level in enumerate(self._ranks) if level][
            ::-1
        ]
        first_by_level = {level: index for index, level in headings}
        ends = [len(self._blocks)] * 7
        scores = {}
        for index, level in headings:
            section_chars = min(
                self._plain_chars.between(index, min(ends[: level + 1])),
                _LONG_ARTICLE_CHARS,
            )
            prior = (
                (1.5 if index == first_by_level[level] else 1)
                * (0.5 if self._is_link[index] else 1)
                / level
            )
            scores[index], ends[level] = (
                prior
                * math.sqrt(1 + section_chars)
                * self._boxes[index].weight ** 0.25,
                index,
            )
        return max(reversed(scores), key=scores.get, default=None)

    def _length_seen_from_title(self, index: int) -> float:
        if self._title is None or self._ranks[index]:
            return 0
        length = (
            _TITLE_RANGE / 3 if self._is_link[index] else len(self._blocks[index].text)
        )
        return length * min(
            1, self._boxes[index].weight / self._boxes[self._title].weight
        )

    def _role_of_heading(
        self, index: int, next_text: int | None
    ) -> tuple[bool, int | None, bool]:
        container = self._boxes[index]
        introduces_text = next_text is not None and (
            next_text == index + 1 or self._nearness(container, next_text) >= 0.5
        )
        is_label = (
            next_text is not None
            and next_text < container.element.end
            and not (container.texts and container.texts[-1] > index)
        )
        return True, next_text if introduces_text else None, is_label

    def _surroundings(
        self, element: Element, first: int, end: int
    ) -> tuple[int, int, float]:
        """Return the span and ``seclusion`` of the nearest ancestor that strictly contains the given block span."""
        ancestor = element.parent
        proximity = 1 / _ARTICLE_BOOST if element.tag == "article" else 1.0
        while ancestor and ancestor.tag not in _ROOT_TAGS and proximity > 0.01:
            if ancestor.end >= end and (ancestor.first, ancestor.end) != (first, end):
                span_chars = self._menu_chars.between(first, end)
                ancestor_chars = self._menu_chars.between(ancestor.first, ancestor.end)
                page_chars = self._menu_chars.between(0)
                return (
                    ancestor.first,
                    ancestor.end,
                    proximity
                    * (
                        1
                        - (ancestor_chars - span_chars) / (page_chars - span_chars + 1)
                    ),
                )
            ancestor = ancestor.parent
            proximity = proximity / 3
        return first, end, 0.0

    def _nearness(self, container: _Container, index: int) -> float:
        if container.element.first <= index < container.element.end:
            return 1.0
        first, end, seclusion = self._surroundings(
            container.element, container.element.first, container.element.end
        )
        return seclusion * (first <= index < end)

    def _region(self, containers: list[_Container]) -> RegionRow:
        element = containers[0].element
        text_indices = [index for container in containers for index in container.texts]
        first = element.first
        end = containers[-1].element.end
        text_first, text_end = (
            (text_indices[0], text_indices[-1] + 1) if text_indices else (end, end)
        )
        title, title_proximity = None, 0.0
        if self._title is not None and self._title < text_end:
            next_text = next(
                (index for index in text_indices if index > self._title), end - 1
            )
            proximity = self._nearness(self._boxes[self._title], next_text)
            n_same_level = self._n_of_rank[self._ranks[self._title]]
            title_proximity = (
                proximity
                * math.exp(
                    -self._distance.between(self._title, next_text) / _TITLE_RANGE
                )
                / n_same_level
            )
            has_own_title = self._title < first and self._is_headed(containers[0])
            if (
                proximity >= 0.5
                and not has_own_title
                and self._links.between(self._title, next_text) < _MIN_MENU_LINKS
            ):
                title = self._title
        article_boost = (
            _ARTICLE_BOOST / min(len(self._articles), 2)
            if self._articles[:1] == [element]
            else 1.0
        )
        spans = (
            first if title is None else min(first, title),
            text_first,
            text_end,
            end,
        )
        weights = (
            containers[0].weight,
            article_boost,
            title_proximity,
            self._solidity(containers, text_indices, title_proximity),
        )
        return RegionRow(
            len(containers),
            *weights,
            title,
            *spans,
            *self._surroundings(element, first, end),
        )

    def _solidity(
        self,
        containers: list[_Container],
        text_indices: list[int],
        title_proximity: float,
    ) -> float:
        element = containers[0].element
        if element.tag == "article":
            if element is not self._articles[0]:
                return _RECORDS
            own_chars, *other_chars = (
                self._plain_chars.between(article.first, article.end)
                for article in self._articles
            )
            return 1.0 if own_chars > sum(other_chars) else _RECORDS
        if element.tag == "section":
            return 1.0
        if len(containers) == 1:
            # A paragraph with a byline directly below the title is the article's lead, so it is not penalized.
            return _RECORDS if title_proximity < 0.5 and self._is_note(element) else 1.0
        n_paragraphs = sum(
            len(self._blocks[index].text) >= _MIN_PARAGRAPH_CHARS
            for index in text_indices
        )
        return (
            _SECTIONS
            if all(map(self._is_headed, containers))
            or n_paragraphs >= 2 * len(containers)
            else _RECORDS
        )
