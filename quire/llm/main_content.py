"""Main content extraction for pages whose site template has already been removed.

Ads, comments and teasers vary between pages, so frequency counts cannot detect them. They are
identified by their markup and by their position outside the article element.

Inside an ``<article>``, class names and IDs are weak signals: ``discussion`` may be a section, and
``widget`` the entire body. Only unambiguous boilerplate markers apply there, and the rest is left
to frequency-based detection.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

from quire.llm.html_tree import (
    BLOCK_TAGS,
    HEADING_TAGS,
    PROSE_TAGS,
    Element,
    get_ancestors,
    parse_attributes,
    get_subtree,
)

CONTENT_TAGS = frozenset({"article", "main"})
_BOILERPLATE_TAGS = frozenset(
    "nav aside footer menu dialog button select label svg template object video audio"
    " canvas".split()
)
# Words in IDs, classes and roles that indicate boilerplate around an article.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo banner"
    " nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar masthead"
    " header footer contentinfo sidebar complementary widget related recommended share sharing"
    " social comment comments reply replies discussion cookie cookies consent gdpr notice alert"
    " popup modal dialog newsletter subscribe signup login search copyright".split()
)
# Exact class names and roles that never mark article content, followed by ad-specific words.
_STRONG_BOILERPLATE_NAMES = frozenset(
    "navigation banner complementary contentinfo dialog search breadcrumb breadcrumbs pagination"
    " sidebar comments comment-list comments-area comment-form related-posts related-articles"
    " share-buttons social-share newsletter cookie-banner cookie-notice".split()
)
_ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement adsbygoogle sponsored".split()
)
# Classes such as "has-sidebar" or "tag-cookies" describe the article, not a page component.
_DESCRIPTIVE_CLASS_PATTERN = re.compile(
    r"(?<![\w-])(?:has|no|with|tag|category)[-_]\S*"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_DISPLAY_NONE_PATTERN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
# IDs and classes on these tags, and on descendants of the literal tags, describe content rather
# than layout.
_LITERAL_TAGS = frozenset({"pre", "code", "blockquote"})
_SELF_NAMED_TAGS = HEADING_TAGS | {"thead", "tr", "th"}
_LINK_LIST_TAGS = (BLOCK_TAGS - PROSE_TAGS - CONTENT_TAGS) | {"ul", "ol", "td"}
_CONTAINER_TAGS = (BLOCK_TAGS - PROSE_TAGS) | {"table", "tbody", "tr", "td"}
_MENU_LINK_DENSITY = 0.7
_WHOLE_ARTICLE_RATIO = 0.9


@dataclass(slots=True)
class _ContentStats:
    """Content statistics for an element's subtree, excluding deleted descendants."""

    chars: int = 0
    link_chars: int = 0
    links: int = 0
    has_title: bool = False
    has_heading: bool = False
    has_main: bool = False


def _compute_content_stats(elements: list[Element]) -> dict[Element, _ContentStats]:
    """Aggregate content statistics bottom-up, marking link lists as deleted in the same pass."""
    stats = {element: _ContentStats() for element in elements}
    for element in reversed(elements):
        element_stats, tag = stats[element], element.tag
        for child in element.children:
            if isinstance(child, str):
                element_stats.chars += len(child.strip())
        if tag == "a":
            element_stats.link_chars, element_stats.links = element_stats.chars, 1
        elif tag in HEADING_TAGS:
            element_stats.has_heading, element_stats.has_title = (
                True,
                element_stats.has_title or tag == "h1",
            )
        elif tag == "main" or tag == "article" and element_stats.has_title:
            element_stats.has_main = True
        elif (
            element_stats.links > 1
            and tag in _LINK_LIST_TAGS
            and not element_stats.has_title
        ):
            element.deleted |= (
                element_stats.link_chars >= _MENU_LINK_DENSITY * element_stats.chars
            )
        if element.parent and not element.deleted:
            parent_stats = stats[element.parent]
            parent_stats.chars += element_stats.chars
            parent_stats.link_chars += element_stats.link_chars
            parent_stats.links += element_stats.links
            parent_stats.has_title |= element_stats.has_title
            parent_stats.has_heading |= element_stats.has_heading
            parent_stats.has_main |= element_stats.has_main
    return stats


def _remaining(elements: list[Element]) -> list[Element]:
    """Propagate deletions to descendants and return the root plus all remaining elements."""
    for element in elements[1:]:
        element.deleted |= element.parent.deleted
    return [elements[0], *(element for element in elements[1:] if not element.deleted)]


def _is_hidden(attributes: dict[str, str]) -> bool:
    if "hidden" in attributes or attributes.get("aria-hidden", "").lower() == "true":
        return True
    return "style" in attributes and bool(
        _DISPLAY_NONE_PATTERN.search(attributes["style"])
    )


def _words(names: str) -> set[str]:
    return set(
        map(
            str.lower,
            _NAME_WORD_PATTERN.findall(_DESCRIPTIVE_CLASS_PATTERN.sub("", names)),
        )
    )


def _is_in_article_boilerplate(
    element: Element, element_stats: _ContentStats, attributes: dict[str, str]
) -> bool:
    if element.tag == "header":
        return not element_stats.has_heading
    names = f"{attributes.get('class', '')} {attributes.get('role', '')}"
    markers = _STRONG_BOILERPLATE_NAMES.intersection(
        names.lower().split()
    ) or _ADVERT_WORDS & _words(names)
    return element.tag == "form" or bool(markers) or attributes.get("id") == "comments"


def _is_page_boilerplate(
    element: Element,
    element_stats: _ContentStats,
    page_stats: _ContentStats,
    attributes: dict[str, str],
) -> bool:
    names = " ".join(attributes.get(name, "") for name in ("id", "class", "role"))
    markers = _BOILERPLATE_WORDS & _words(names) | {element.tag} & {"header", "form"}
    if not markers or element_stats.has_main:
        return False
    if markers == {"header"} and element.block.tag in {*CONTENT_TAGS, "section"}:
        return not element_stats.has_heading
    has_most_text = 2 * element_stats.chars > page_stats.chars
    # Some sites wrap the whole page in a form, or in a block named after its sidebar.
    if (
        markers <= {"form", "sidebar"}
        and has_most_text
        and element_stats.has_title == page_stats.has_title
    ):
        return False
    return element.tag == "header" or not (element_stats.has_title and has_most_text)


def _remove_boilerplate(stats: dict[Element, _ContentStats]) -> None:
    (_, page_stats), *descendants = stats.items()
    in_article, in_literal = set(), set()
    for element, element_stats in descendants:
        tag, parent = element.tag, element.parent
        if tag == "article" or parent in in_article:
            in_article.add(element)
        if tag in _LITERAL_TAGS or parent in in_literal:
            in_literal.add(element)
        if tag in _BOILERPLATE_TAGS:
            element.deleted |= tag != "footer" or element not in in_literal
        elif element.attributes or tag in ("header", "form"):
            attributes = parse_attributes(element)
            if _is_hidden(attributes):
                element.deleted = True
            elif element in in_literal or tag in _SELF_NAMED_TAGS:
                continue
            elif parent in in_article:
                element.deleted |= _is_in_article_boilerplate(
                    element, element_stats, attributes
                )
            else:
                element.deleted |= _is_page_boilerplate(
                    element, element_stats, page_stats, attributes
                )


def _find_article_by_text(stats: dict[Element, _ContentStats]) -> Element:
    """Find the container with the most direct text, expanded to its title and similar siblings."""
    root, *elements = stats
    block_parents = {element.block for element in elements if element.tag in BLOCK_TAGS}
    direct_chars = Counter({root: stats[root].chars})
    sibling_chars = Counter()
    container_of = {root: root}
    for element in elements:
        container_of[element] = parent_container = container_of[element.parent]
        if element in block_parents and element.tag in _CONTAINER_TAGS:
            container_of[element] = element
            direct_chars[element] = stats[element].chars
            direct_chars[parent_container] -= stats[element].chars
            sibling_chars[element.parent, element.tag, element.attributes] += stats[
                element
            ].chars

    def is_whole_article(element: Element) -> bool:
        total_chars = sibling_chars[element.parent, element.tag, element.attributes]
        return stats[element].chars >= _WHOLE_ARTICLE_RATIO * total_chars

    ancestors = [
        e for e in get_ancestors(max(direct_chars, key=direct_chars.get)) if e in stats
    ]
    titled_ancestors = [element for element in ancestors if stats[element].has_title]
    return next(filter(is_whole_article, titled_ancestors or ancestors))


def _find_article_by_markup(
    stats: dict[Element, _ContentStats], page_stats: _ContentStats
) -> Element | None:
    for tag in ("article", "main"):
        candidates = [element for element in stats if element.tag == tag]
        best = max(
            candidates, key=lambda e: (stats[e].has_title, stats[e].chars), default=None
        )
        if best and (
            stats[best].has_title or 2 * stats[best].chars >= page_stats.chars
        ):
            return best
        if len(candidates) == 1 and not page_stats.has_title:
            return best
    return None


def find_article(elements: list[Element]) -> Element:
    """Mark boilerplate as deleted in the tree and return the element containing the article."""
    stats = _compute_content_stats(_remaining(elements))
    _remove_boilerplate(stats)
    stats = _compute_content_stats(_remaining(list(stats)))
    candidate = _find_article_by_markup(stats, stats[elements[0]])
    if candidate is None:
        return _find_article_by_text(stats)
    if candidate.tag == "main" and stats[candidate].has_title:
        return _find_article_by_text(
            {e: stats[e] for e in get_subtree(candidate, elements)}
        )
    return candidate
