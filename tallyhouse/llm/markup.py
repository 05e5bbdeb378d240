"""Tokenize an HTML page into a flat sequence of tags and text runs, each with the features used to weight it.

Malformed markup is parsed much as browsers parse it, in time linear in the page length.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import cache, lru_cache
from html import unescape
from typing import NamedTuple

# Token kinds. BORDER is a tag of a block that is separate from the surrounding prose. MARK is a tag of a main element
# or of an article with a headline. All other tags are INNER.
WORDS, INNER, BORDER, MARK = "words", "inner", "border", "mark"
# The feature name shared by all prose blocks except headings, and the minimum word count of a prose container.
PROSE = "prose"
_PROSE_WORDS = 15
# Roles. FURNITURE is the boilerplate that sites put around and between articles.
PLAIN, LINK, FURNITURE = "plain", "link", "furniture"
# Plain elements that are explicitly marked as the article, and those whose class, id or role only suggests it.
_ARTICLE, _CONTENT = "article", "content"
# Sentinel text for a tag that separates blocks.
BLOCK_BREAK = "\0"

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = frozenset("article body center div main td".split())
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr html li menu nav ol p pre section summary table tbody tfoot th thead tr ul".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th".split())
_MENU_TAGS = frozenset("center div dl ol section table td ul".split())
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select svg template".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Keywords in a class, id or role that indicate boilerplate. Names match whole words; stems also match substrings.
_BOILERPLATE_NAMES = frozenset(
    "ad ads adbox adslot alert complementary consent contentinfo copyright dialog disqus foot gdpr header masthead "
    "modal nav navbar navigation notice pager pagination popup related replies reply search share sharing side "
    "signup social subscribe toolbar topbar topnav widget".split()
)
_BOILERPLATE_STEMS = "advert|banner|breadcrumb|comment(?!ar)|cookie|footer|menu|newsletter|promo|sidebar|sponsor"
_CONTENT_NAMES = frozenset("article content entry main post story".split())
# Words that make a name describe the layout rather than the element's role, as in "has-sidebar".
_LAYOUT_MODIFIERS = frozenset("has no with without category tag".split())

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<unread>script|style|title|textarea|noscript|iframe)(?=[\s>/]).*?(?:</(?P=unread)\s*>|\Z)
      | (?P<closes>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | [!?][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# No code point has more than seven digits, and Python refuses to parse an integer with several thousand.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_MAX_CACHED_ATTRIBUTES_LENGTH = 200


class Feature(NamedTuple):
    """The properties that determine a token's weight. ``name`` is the tag name, such as ``/p``, or the text's block."""

    kind: str
    role: str
    is_tag: bool
    name: str


class Token(NamedTuple):
    """A tag, of size 1, or a run of ``size`` words."""

    feature: Feature
    size: int
    text: str


class Page(NamedTuple):
    """A page's tokens and, if the markup identifies an article, a mask of the tokens inside it."""

    tokens: list[Token]
    marked: list[bool] | None


@dataclass(slots=True, eq=False)
class _Element:
    name: str
    role: str
    parent: _Element | None
    block: _Element | None = None
    article: _Element | None = None
    content: _Element | None = None
    kind: str = INNER
    wraps_article: bool = False
    has_blocks: bool = False
    own_words: int = 0
    prose: int = 0
    prose_around: int = 0
    links_below: int = 0
    unlinked_words_below: int = 0


_RawToken = tuple[_Element, str | None, int, str]

_cached_feature = cache(Feature)


def read_page(html: str, as_example: bool = False) -> Page:
    """Tokenize a page. Comments, scripts, styles and the title produce no tokens.

    Tags inside an article or content wrapper are never borders. With ``as_example``, the wrapper serves as
    the training label instead, and its contents get the features they would have without it.
    """
    elements, raw_tokens = _parse_elements(html.replace(BLOCK_BREAK, ""))
    _resolve_roles(elements)
    _count_prose_words(elements)
    _resolve_kinds(elements, heed_wrappers=not as_example)

    tokens = []
    lead_in_indices = _find_lead_in_tokens(raw_tokens)
    for index, (element, tag, size, text) in enumerate(raw_tokens):
        if tag:
            feature = _cached_feature(
                INNER if index in lead_in_indices else element.kind,
                element.role,
                True,
                tag,
            )
        else:
            is_prose = (
                element.prose_around >= _PROSE_WORDS
                and element.block.name not in _HEADINGS
            )
            feature = _cached_feature(
                WORDS, element.role, False, PROSE if is_prose else element.block.name
            )
        tokens.append(Token(feature, size, text))
    return Page(tokens, _get_article_mask(elements, raw_tokens))


def _parse_elements(html: str) -> tuple[list[_Element], list[_RawToken]]:
    """Return the elements in document order and an (element, tag name or None, size, text) tuple per token."""
    current = _Element("", PLAIN, None)
    current.block = current
    elements, raw_tokens, open_counts, offset = [current], [], Counter(), 0

    def add_text(raw_text: str) -> None:
        text = (
            unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", raw_text))
            if "&" in raw_text
            else raw_text
        )
        size = len(text.split())
        current.own_words += size
        raw_tokens.append((current, None, size, text))

    def add_tag(element: _Element, prefix: str = "") -> None:
        if element.block is element:
            raw_tokens.append((element, prefix + element.name, 1, BLOCK_BREAK))
        else:
            raw_tokens.append(
                (element, "inline", 1, " " if element.name == "br" else "")
            )

    def close_element(name: str) -> None:
        nonlocal current
        while open_counts[name]:
            closed, current = current, current.parent
            open_counts[closed.name] -= 1
            if closed.name == name:
                add_tag(closed, "/")
                return

    for tag in _MARKUP_PATTERN.finditer(html):
        if tag.start() > offset:
            add_text(html[offset : tag.start()])
        offset, name = tag.end(), (tag["name"] or "").lower()
        if tag["closes"]:
            close_element(name)
        elif name:
            if name in _BLOCK_TAGS:
                close_element("p")
            if name == "a" or (
                name in _IMPLICITLY_CLOSED_TAGS
                and current.block.name in _IMPLICITLY_CLOSED_TAGS
            ):
                close_element(name if name == "a" else current.block.name)
            element = _open_element(name, tag["attributes"], current)
            elements.append(element)
            add_tag(element)
            if name not in _VOID_TAGS and (
                name == "a" or not tag["attributes"].endswith("/")
            ):
                current = element
                open_counts[name] += 1
    add_text(html[offset:])
    return elements, raw_tokens


def _open_element(name: str, attributes: str, parent: _Element) -> _Element:
    role = (
        _cached_declared_role
        if len(attributes) <= _MAX_CACHED_ATTRIBUTES_LENGTH
        else _get_declared_role
    )(name, attributes)
    if parent.block.name == "pre":
        # In code blocks, a class such as "comment" is only syntax highlighting.
        role = PLAIN
    elif role == _ARTICLE and parent.article and parent.article.name == "article":
        # Per the HTML standard, a nested article is a comment on the outer article.
        role = FURNITURE if name == "article" else PLAIN
    element = _Element(name, role, parent, parent.block, parent.article, parent.content)
    if name in _BLOCK_TAGS:
        element.block = element
    if name in _BLOCK_TAGS or name == "br":
        parent.block.has_blocks = True
    if role == _ARTICLE:
        element.role, element.article, element.wraps_article = (
            PLAIN,
            element,
            name != "article",
        )
    elif role == _CONTENT:
        element.role, element.content = PLAIN, element
    if name == "h1" and element.article:
        element.article.wraps_article = True
    return element


def _get_declared_role(name: str, attributes: str) -> str:
    attrs = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    if name in ("html", "body"):
        return PLAIN
    if (
        name == "main"
        or attrs.get("role") == "main"
        or attrs.get("itemprop") == "articleBody"
    ):
        return _ARTICLE
    if (
        name in _BOILERPLATE_TAGS
        or "hidden" in attrs
        or "display:none" in attrs.get("style", "").replace(" ", "")
    ):
        return FURNITURE
    # A heading's class and id describe its topic rather than its role.
    labels = (
        []
        if name in _HEADINGS
        else " ".join(attrs.get(key, "") for key in ("class", "id", "role")).split()
    )
    word_sets = [
        {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", label)}
        for label in labels
    ]
    words = {
        word
        for word_set in word_sets
        if not word_set & _LAYOUT_MODIFIERS
        for word in word_set
    }
    if words & _BOILERPLATE_NAMES or re.search(_BOILERPLATE_STEMS, " ".join(words)):
        return FURNITURE
    if name == "article":
        return _ARTICLE
    if name in _CONTAINER_TAGS and words & _CONTENT_NAMES:
        return _CONTENT
    return LINK if name == "a" and "href" in attrs else PLAIN


_cached_declared_role = lru_cache(maxsize=4096)(_get_declared_role)


def _resolve_roles(elements: list[_Element]) -> None:
    """Classify link lists as boilerplate menus, keep article wrappers plain, and propagate roles to descendants."""
    for element in reversed(elements[1:]):
        parent = element.parent
        unlinked_words = element.own_words + element.unlinked_words_below
        if element.wraps_article:
            element.role, parent.wraps_article = PLAIN, True
        elif element.name in _MENU_TAGS and element.links_below > max(
            2, unlinked_words
        ):
            element.role = FURNITURE
        if element.role == LINK:
            parent.links_below += 1
        elif element.role == PLAIN:
            parent.links_below += element.links_below
            parent.unlinked_words_below += unlinked_words

    for element in elements[1:]:
        # A headline inherits its article's role, even when it is nested in the article's header.
        inherited_role = (
            element.article
            if element.name == "h1" and element.article
            else element.parent
        ).role
        if element.role != FURNITURE and inherited_role != PLAIN:
            element.role = inherited_role


def _count_prose_words(elements: list[_Element]) -> None:
    """Count the plain words in each element, excluding nested containers that have their own blocks."""
    for element in reversed(elements):
        element.prose += element.own_words if element.role == PLAIN else 0
        if element.parent is None or (
            element.name in _CONTAINER_TAGS and element.has_blocks
        ):
            element.prose_around = element.prose
        else:
            element.parent.prose += element.prose


def _resolve_kinds(elements: list[_Element], heed_wrappers: bool) -> None:
    """Classify text containers and boilerplate blocks as borders, unless embedded in longer text (e.g. a table).

    Containers that only wrap other containers are not borders, so deep nesting doesn't split the text.
    """
    for element in elements[1:]:
        parent = element.parent
        if element.prose_around < parent.prose_around:
            element.prose_around = parent.prose_around
        if element.wraps_article and element.name in ("article", "main"):
            kind = MARK
            word_count = element.own_words + element.unlinked_words_below
        elif heed_wrappers and (parent.article or parent.content):
            continue
        elif element.prose and element.name in _CONTAINER_TAGS:
            kind, word_count = BORDER, element.prose
        elif element.role == FURNITURE != parent.role and element.block is element:
            kind, word_count = BORDER, 0
        else:
            continue
        if parent.prose_around < max(word_count, _PROSE_WORDS):
            element.kind = kind


def _find_lead_in_tokens(raw_tokens: list[_RawToken]) -> set[int]:
    """Return the token indices from each headline to the longest text in its wrapper before the next headline."""
    indices = set()
    wrapper = None
    start = 0
    longest = 0
    for index, (element, tag, size, _) in enumerate(raw_tokens):
        if tag == "h1" and element.role != FURNITURE:
            wrapper = (
                None
                if element.parent.name in ("", "html", "body")
                else element.article or element.parent
            )
            start, longest = index, 0
        elif tag:
            wrapper = None if element is wrapper else wrapper
        elif (
            wrapper
            and size
            and element.role == PLAIN
            and (longest < _PROSE_WORDS or longest < element.prose_around)
        ):
            indices.update(range(start, index))
            start, longest = index, element.prose_around
    return indices


def _get_article_mask(
    elements: list[_Element], raw_tokens: list[_RawToken]
) -> list[bool] | None:
    """Return a mask of the tokens inside the element marked as the page's article, or None if there is none.

    A main element or an article with a headline takes precedence. Any other article may be just a
    teaser, so it must contain over a third of the page's plain words.
    """
    word_counts: Counter[_Element | None] = Counter()
    for element in elements:
        if element.own_words and element.role == PLAIN:
            word_counts[element.article] += element.own_words
    article = max(
        filter(None, word_counts),
        key=lambda elem: (elem.wraps_article, word_counts[elem]),
        default=None,
    )
    if article is None or not (
        article.wraps_article or 3 * word_counts[article] > word_counts.total()
    ):
        return None
    article_elements = {article}
    for element in elements:
        if element.parent in article_elements:
            article_elements.add(element)
    return [
        element in article_elements
        and (element is not article if tag else element.role != FURNITURE)
        for element, tag, _, _ in raw_tokens
    ]
