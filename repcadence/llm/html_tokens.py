"""Parse possibly malformed HTML into an element tree and a sequence of tag and text tokens."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Tag names grouped by their role in a page.
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCK_TAGS = HEADING_TAGS | set(
    "p blockquote pre ul ol li dl dt dd figcaption".split()
)
INLINE_TAGS = set(
    "b i u s em strong span code sub sup small mark abbr cite q time".split()
)
LANDMARK_TAGS = {"main", "article"}
_BOILERPLATE_BLOCK_TAGS = set("nav header footer aside form menu dialog".split())
_BOILERPLATE_TAGS = _BOILERPLATE_BLOCK_TAGS | set(
    "button select label svg template audio video canvas object".split()
)
CONTAINER_TAGS = (LANDMARK_TAGS | _BOILERPLATE_BLOCK_TAGS).union(
    "html body section div figure table caption tr td th details summary address center"
    " fieldset".split()
)
BLOCK_TAGS = TEXT_BLOCK_TAGS | CONTAINER_TAGS
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_KNOWN_TAGS = BLOCK_TAGS | INLINE_TAGS | _VOID_TAGS | {"a"}

# Categories inferred from an element's name, class, id or role, in increasing order of precedence:
# possible boilerplate, article content, boilerplate and reader comments.
HINTED, STORY, FURNITURE, COMMENTS = SIGNS = "hinted", "story", "furniture", "comments"

# Class name keywords for reader comments, other boilerplate, articles and neutral layout terms.
_COMMENT_WORDS = set("comment comments commentlist reply replies respond".split())
_BOILERPLATE_WORDS = _COMMENT_WORDS | set(
    "ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu"
    " breadcrumb breadcrumbs pagination header masthead footer contentinfo sidebar complementary"
    " widget related share social cookie cookies consent notice alert popup modal newsletter"
    " subscribe signup".split()
)
_ARTICLE_WORDS = set("article post entry story".split())
_NEUTRAL_WORDS = set(
    "area bar block body bottom box buttons col column container content form icons inline inner"
    " item items left links list main outer panel posts articles stories primary right secondary"
    " section slot text thread title top unit wrap wrapper".split()
)
# A class such as "has-sidebar" describes the page's layout or topic, not the element.
_MODIFIER_WORDS = {"has", "with", "without", "no", "tag", "category"}

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<closing>/?)(?P<name>[a-z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)
    | \Z""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_LABEL_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Python refuses to parse integers with thousands of digits, and no code point is that large.
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")


class Element(NamedTuple):
    """An HTML element, with the index of its ``parent`` and a category (``sign``) in ``SIGNS``."""

    name: str
    parent: int
    sign: str | None


class Token(NamedTuple):
    """A tag or text run starting at offset ``position`` in the markup, with its ``words`` count.

    ``element`` is the index of the enclosing element. ``edge`` is the index of the element that a
    tag opens or closes.
    """

    tag: str | None
    words: int
    text: str
    position: int
    element: int
    edge: int


class Page(NamedTuple):
    """A parsed page: ``elements`` in document order after a synthetic root, and ``tokens``."""

    elements: list[Element]
    tokens: list[Token]

    def disguised(self, tag_names: set[str]) -> "Page":
        """Return a copy with all categories cleared and the given tags replaced by ``div``."""
        replacements = dict.fromkeys(tag_names, "div")
        return Page(
            [
                Element(replacements.get(name, name), parent, None)
                for name, parent, _ in self.elements
            ],
            [Token(replacements.get(tag, tag), *rest) for tag, *rest in self.tokens],
        )

    def in_paragraphs(self) -> "Page":
        """Return a copy with each text run directly inside a container wrapped in a ``p``."""
        elements, tokens = list(self.elements), []
        for token in self.tokens:
            if token.words and elements[token.element].name in CONTAINER_TAGS:
                tag = Token("p", 0, " ", token.position, token.element, len(elements))
                tokens += [tag, token._replace(element=tag.edge, edge=tag.edge), tag]
                elements.append(Element("p", token.element, None))
            else:
                tokens.append(token)
        return Page(elements, tokens)


def _classify_label(label: str, in_article: bool) -> str | None:
    """Classify a class, id or role value by its last non-neutral word.

    For example, "related-posts" is boilerplate but "related-work" is not. An article's own header
    contains its title, so it is not treated as the page header.
    """
    words = [word.lower() for word in _LABEL_WORD_PATTERN.findall(label)]
    if in_article or _ARTICLE_WORDS.intersection(words):
        words = [word for word in words if word != "header"]
    keywords = [word for word in words if word not in _NEUTRAL_WORDS]
    if not keywords or _MODIFIER_WORDS.intersection(keywords):
        return None
    if keywords[-1] in _BOILERPLATE_WORDS:
        return COMMENTS if keywords[-1] in _COMMENT_WORDS else FURNITURE
    if _BOILERPLATE_WORDS.intersection(keywords):
        return HINTED
    return STORY if keywords[-1] in _ARTICLE_WORDS else None


def _classify_element(name: str, attributes: str, in_article: bool) -> str | None:
    categories = (
        [FURNITURE]
        if name in _BOILERPLATE_TAGS and not (in_article and name == "header")
        else []
    )
    for attribute, value in (
        _ATTRIBUTE_PATTERN.findall(attributes) if name not in ("html", "body") else ()
    ):
        match attribute.lower():
            case "hidden":
                categories.append(FURNITURE)
            case "style" if re.search(r"display:\s*none", value, re.IGNORECASE):
                categories.append(FURNITURE)
            case "id" if name == "section" and in_article:
                # An article section is often named after its topic, such as "cookies".
                category = _classify_label(value, in_article)
                categories.append(HINTED if category == FURNITURE else category)
            case "class" | "id" | "role" if name not in HEADING_TAGS:
                categories += (
                    _classify_label(label, in_article) for label in value.split()
                )
    return max(filter(None, categories), key=SIGNS.index, default=None)


class _TreeBuilder:
    """Build the element tree incrementally, with a ``stack`` of open elements, innermost last."""

    def __init__(self):
        self.elements = [Element("body", 0, None)]
        self.stack = [0]
        self._open_names = Counter()
        self._in_story = [False]

    def close(self, name: str) -> int:
        """Close the innermost open ``name`` element and its descendants, and return its index."""
        while self._open_names[name]:
            closed = self.stack.pop()
            self._open_names[self.elements[closed].name] -= 1
            if self.elements[closed].name == name:
                return closed
        return self.stack[-1]

    def open(self, name: str, attributes: str) -> int:
        """Close any elements that cannot contain this one, then add it and return its index."""
        if name in BLOCK_TAGS:
            self.close("p")
        if name in ("a", "li") and self.elements[self.stack[-1]].name == name:
            self.close(name)
        parent, index = self.stack[-1], len(self.elements)
        category = _classify_element(name, attributes, self._in_story[parent])
        self.elements.append(Element(name, parent, category))
        self._in_story.append(
            self._in_story[parent] or name in LANDMARK_TAGS or category == STORY
        )
        if not (
            name in _VOID_TAGS or attributes.endswith("/") and name not in _KNOWN_TAGS
        ):
            self.stack.append(index)
            self._open_names[name] += 1
        return index


def parse_page(html: str | None) -> Page:
    """Parse HTML, skipping scripts, styles and comments. Null input produces no tokens."""
    tree, tokens, position = _TreeBuilder(), [], 0
    for markup in _MARKUP_PATTERN.finditer(html or ""):
        if markup.start() > position:
            text = html[position : markup.start()]
            text = (
                unescape(_OVERSIZED_CHAR_REF_PATTERN.sub("�", text))
                if "&" in text
                else text
            )
            parent = tree.stack[-1]
            tokens.append(
                Token(None, len(text.split()), text, position, parent, parent)
            )
        position = markup.end()
        if not (name := (markup["name"] or "").lower()):
            continue
        if markup["closing"]:
            tag_element = tree.close(name)
            parent = tree.stack[-1]
        else:
            tag_element = tree.open(name, markup["attributes"])
            parent = tree.elements[tag_element].parent
        tag = name if name in _KNOWN_TAGS else "other"
        is_separator = name in BLOCK_TAGS or name in ("br", "hr")
        tokens.append(
            Token(tag, 0, " " * is_separator, markup.start(), parent, tag_element)
        )
    return Page(tree.elements, tokens)
