"""Extract named features for each token of an HTML page.

Text tokens get features from their line (the text between two block tags) and their enclosing
container. Tag tokens get features from their name and the adjacent lines. Landmarks and class
names are ordinary features: they adjust a score and never remove text directly.
"""

import re
from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

from repcadence.llm.html_tokens import (
    BLOCK_TAGS,
    COMMENTS,
    CONTAINER_TAGS,
    FURNITURE,
    HEADING_TAGS,
    HINTED,
    LANDMARK_TAGS,
    INLINE_TAGS,
    STORY,
    TEXT_BLOCK_TAGS,
    Page,
    Token,
)

Features = tuple[str, ...]

_BLOCK_KINDS = {"p": "paragraph", "pre": "paragraph", "blockquote": "quotation"}
_BLOCK_KINDS |= dict.fromkeys(HEADING_TAGS, "heading") | dict.fromkeys(
    ("td", "th"), "cell"
)
_BLOCK_KINDS |= dict.fromkeys(("li", "dt", "dd", "figcaption"), "item")
_LINE_LENGTH_BOUNDS = (4, 10, 25, 60)
_LINE_LENGTH_LABELS = (
    "tiny line",
    "short line",
    "medium line",
    "long line",
    "very long line",
)
_COPYRIGHT_PATTERN = re.compile("©|[Cc]opyright|rights reserved")
# Elements that some sites wrap around a whole page.
_WRAPPER_TAGS = {"form", "div", "section", "article"}

# Each feature's contribution, before training, to the log-odds that a token is main content.
PRIOR_WEIGHTS = {
    **{
        "in paragraph": 2,
        "in heading": 2,
        "in quotation": 2,
        "in item": 0.5,
        "in layout": -1,
    },
    **dict(zip(_LINE_LENGTH_LABELS, (-1, -0.5, 0, 0.7, 1.5))),
    **{"line of links": -3.5, "container of links": -1.5, "small print": -2},
    **{"container has most words": 2, "container has few words": -1},
    **{"before title": -3, "under title": 1.5},
    **{"in landmark": 6, "beside landmark": -8},
    **{"in small landmark": 5, "beside small landmark": -3},
    **{STORY: 1.5, HINTED: -2.5, FURNITURE: -30},
    "tag": -2,
    **{f"<{name}>": 5 for name in TEXT_BLOCK_TAGS | INLINE_TAGS | {"br", "wbr"}},
    **{f"<{name}>": 2.5 for name in ("a", "tr", "td", "th", "img")},
    **{"tag after heading": 2, "tag after paragraph": 0.7, "tag before paragraph": 0.7},
    **{"tag under title": 2, "tag in landmark": 11, "tag in small landmark": 11},
    **{"tag beside landmark": -4, "tag beside small landmark": -1},
}


class PageLayout:
    """Word counts and structure of a page. List attributes are indexed by element.

    Content words are those outside links and boilerplate (``FURNITURE``). ``start`` is where the
    article is expected to begin: the title if it is an ``h1``, otherwise the title's container,
    since paragraphs may precede a lower-level heading.
    """

    def __init__(self, page: Page):
        self._elements = elements = page.elements
        self.block = [0]
        self.container = [0]
        self.is_link = [False]
        for index, (name, parent, _) in enumerate(elements[1:], start=1):
            self.block.append(index if name in BLOCK_TAGS else self.block[parent])
            self.container.append(
                index if name in CONTAINER_TAGS else self.container[parent]
            )
            self.is_link.append(name == "a" or self.is_link[parent])

        self.links, self._titles, self._prose = ([0] * len(elements) for _ in range(3))
        for token in page.tokens:
            if token.words:
                self._words_like(token.element)[token.element] += token.words
        self.signs = self._inherited_signs()
        self.words = self._free_totals(
            [a + b for a, b in zip(self._titles, self._prose)]
        )
        self.links = self._free_totals(self.links)
        self.title, self.under_title = self._title()
        self.start = (
            self.title if self._is_top(self.title) else self.container[self.title or 0]
        )
        self.landmark, self.in_landmark = self._landmark()

    def kind(self, element: int) -> str:
        return _BLOCK_KINDS.get(self._elements[self.block[element]].name, "layout")

    def holds_most(self, element: int) -> bool:
        return 2 * self.words[element] >= self.words[0]

    def _is_top(self, heading: int | None) -> bool:
        return self._elements[heading or 0].name == "h1"

    def _words_like(self, element: int) -> list[int]:
        if self.kind(element) == "heading":
            return self._titles
        return self.links if self.is_link[element] else self._prose

    def _totals(
        self, counts: list[int], propagates: list[bool] | None = None
    ) -> list[int]:
        """Roll counts up the tree, stopping at elements where ``propagates`` is false."""
        totals = list(counts)
        for index in range(len(totals) - 1, 0, -1):
            if propagates is None or propagates[index]:
                totals[self._elements[index].parent] += totals[index]
        return totals

    def _free_totals(self, counts: list[int]) -> list[int]:
        content_counts = [
            0 if category == FURNITURE else count
            for count, category in zip(counts, self.signs)
        ]
        return self._totals(content_counts)

    def _around(self, element: int | None) -> Iterator[int]:
        """Yield an element's ancestors, innermost first."""
        while element:
            yield (element := self._elements[element].parent)

    def _inside(self, root: int | None) -> list[bool]:
        in_subtree = [root == 0]
        for index, element in enumerate(self._elements[1:], start=1):
            in_subtree.append(index == root or in_subtree[element.parent])
        return in_subtree

    def _wrappers(self) -> set[int]:
        """Return the elements that are classified as boilerplate but actually wrap the article.

        An element with a class such as "content-sidebar-wrap" must contain an ``h1`` or landmark
        and at least as much prose as the rest of the page (four times as much if the rest also
        looks like an article). A form needs to meet only one of the two conditions, unless the
        rest of the page has comparable evidence of being the article.
        """
        elements = self._elements
        is_content = [
            category not in (FURNITURE, COMMENTS) for _, _, category in elements
        ]
        may_wrap = [
            name in _WRAPPER_TAGS and category == FURNITURE
            for name, _, category in elements
        ]
        marker_counts = self._totals(
            [name in ("h1", *LANDMARK_TAGS) for name, _, _ in elements]
        )
        propagates = [
            content or candidate and markers
            for content, candidate, markers in zip(is_content, may_wrap, marker_counts)
        ]
        wrapped_prose = self._totals(self._prose, propagates)
        content_prose = self._totals(self._prose, is_content)
        landmarks = [
            name in LANDMARK_TAGS and prose
            for (name, _, _), prose in zip(elements, content_prose)
        ]
        headings = [
            name in HEADING_TAGS and content_prose[parent]
            for name, parent, _ in elements
        ]
        has_landmark = self._totals(landmarks, is_content)[0]
        has_article = has_landmark or self._totals(headings, is_content)[0]

        def is_wrapper(index: int) -> bool:
            has_enough_prose = wrapped_prose[index] >= content_prose[0] * (
                4 if has_article else 1
            )
            meets_form_rule = (
                marker_counts[index]
                and not has_article
                or has_enough_prose
                and not has_landmark
            )
            return (
                marker_counts[index]
                and has_enough_prose
                or elements[index].name == "form"
                and meets_form_rule
            )

        return {
            index
            for index, candidate in enumerate(may_wrap)
            if candidate and wrapped_prose[index] and is_wrapper(index)
        }

    def _inherited_signs(self) -> list[str | None]:
        """Return each element's own or inherited category. Inherited boilerplate takes priority."""
        categories, wrappers = [None], self._wrappers()
        for index, (name, parent, category) in enumerate(self._elements[1:], start=1):
            if name == "main":
                categories.append(None)
            elif categories[parent] == FURNITURE or category == COMMENTS:
                categories.append(FURNITURE)
            else:
                categories.append(
                    None if index in wrappers else category or categories[parent]
                )
        return categories

    def _title(self) -> tuple[int | None, list[bool]]:
        """Return the first highest-level heading and a mask of the elements in its section.

        The section is the innermost ancestor with at least an eighth of the page's prose, so a
        byline alone does not qualify. If that covers the whole page, the innermost ancestor with
        any prose is used. A heading below ``h1`` with very little prose is treated as the heading
        of a side box, not as the title.
        """
        headings = [
            (name, index)
            for index, (name, _, _) in enumerate(self._elements)
            if name in HEADING_TAGS and self.words[index]
        ]
        title = min(headings)[1] if headings else None
        prose = self._free_totals(self._prose)
        ancestors = [element for element in self._around(title) if prose[element]]
        if ancestors and not self._is_top(title) and prose[ancestors[0]] < prose[0] / 8:
            return None, self._inside(None)
        sections = [
            element
            for element in ancestors
            if prose[0] / 8 <= prose[element] < prose[0]
        ]
        return title, self._inside(next(iter(sections + ancestors), None))

    def _landmark(self) -> tuple[int | None, list[bool]]:
        """Return the ``article`` or ``main`` that marks the content, if any, and its subtree mask.

        A candidate must contain the ``h1`` title or at least half of the content words, which
        excludes teasers. Among equally ranked candidates, the innermost is chosen.
        """
        title_ancestors = set(self._around(self.title))
        candidates = []
        for index, (name, _, _) in enumerate(self._elements):
            if name in LANDMARK_TAGS and self.words[index]:
                has_title = index in title_ancestors and self._is_top(self.title)
                if has_title or self.holds_most(index):
                    candidates.append(
                        (name == "article", has_title, -self.words[index], index)
                    )
        landmark = max(candidates)[-1] if candidates else None
        return landmark, self._inside(landmark)


@dataclass(slots=True, eq=False)
class _Line:
    words: int = 0
    link_words: int = 0
    is_small_print: bool = False
    kind: str = "edge"

    @property
    def is_links(self) -> bool:
        return 2 * self.link_words > self.words and self.kind != "heading"


def _iter_token_lines(tokens: list[Token], layout: PageLayout) -> Iterator[_Line]:
    """Yield each token's line. Line counts are final only once the iterator is exhausted."""
    line = _Line()
    for token in tokens:
        if token.tag in BLOCK_TAGS:
            line = _Line()
        elif token.words:
            line.words += token.words
            line.link_words += token.words * layout.is_link[token.element]
            line.is_small_print |= bool(_COPYRIGHT_PATTERN.search(token.text))
            line.kind = layout.kind(token.element)
        yield line


def _forward_fill_kinds(lines: Iterator[_Line | None]) -> Iterator[str]:
    """Yield the kind of the most recent non-null line at each position."""
    kind = "edge"
    for line in lines:
        if line:
            kind = "links" if line.is_links else line.kind
        yield kind


def extract_token_features(page: Page) -> list[tuple[Token, Features]]:
    """Return tokens with their features, keeping only the outermost tags of boilerplate."""
    layout = PageLayout(page)
    categories = layout.signs
    page_words = layout.words[0]
    tokens = [
        token
        for token in page.tokens
        if not token.tag or categories[token.element] != FURNITURE
    ]
    lines = list(_iter_token_lines(tokens, layout))
    content_lines = [
        line if token.words and categories[token.element] != FURNITURE else None
        for token, line in zip(tokens, lines)
    ]
    prev_kinds = _forward_fill_kinds(content_lines)
    next_kinds = reversed([*_forward_fill_kinds(reversed(content_lines))])
    container_words = Counter()
    container_lines = defaultdict(set)
    for token, line in zip(tokens, content_lines):
        if line and not layout.is_link[token.element]:
            container_words[layout.container[token.element]] += token.words
            container_lines[layout.container[token.element]].add(line)
    title_position = next(
        (token.position for token in tokens if 0 < token.edge == layout.start), -1
    )
    size_prefix = (
        "" if layout.landmark and layout.holds_most(layout.landmark) else "small "
    )

    def iter_position_features(token: Token) -> Iterator[str]:
        if token.position < title_position:
            yield "before title"
        elif layout.under_title[token.element]:
            yield "under title"
        elif layout.title:
            has_multiple_lines = (
                len(container_lines[layout.container[token.element]]) > 1
            )
            yield "in further section" if has_multiple_lines else "past title"
        if layout.landmark:
            yield f"{'in' if layout.in_landmark[token.element] else 'beside'} {size_prefix}landmark"

    def iter_text_features(token: Token, line: _Line) -> Iterator[str]:
        container = layout.container[token.element]
        category = categories[token.element]
        word_share = container_words[container] / max(page_words, 1)
        yield from (
            "words",
            f"in {line.kind}",
            _LINE_LENGTH_LABELS[bisect(_LINE_LENGTH_BOUNDS, line.words)],
        )
        yield from iter_position_features(token)
        flags = {
            "line of links": line.is_links,
            "container of links": layout.links[container] > layout.words[container],
            "small print": line.is_small_print,
            "container has most words": word_share >= 1 / 2,
            "container has few words": word_share < 1 / 8,
            category: category and not (category == HINTED and word_share > 1 / 2),
        }
        yield from (name for name, is_set in flags.items() if is_set)

    def build_features(
        token: Token, line: _Line, prev_kind: str, next_kind: str
    ) -> Features:
        if not token.tag:
            return tuple(iter_text_features(token, line)) if token.words else ()
        name = FURNITURE if categories[token.edge] == FURNITURE else token.tag
        context = (
            f"after {prev_kind}",
            f"before {next_kind}",
            *iter_position_features(token),
        )
        return "tag", f"<{name}>", *(f"tag {feature}" for feature in context)

    return list(zip(tokens, map(build_features, tokens, lines, prev_kinds, next_kinds)))
