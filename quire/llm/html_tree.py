"""A lenient, non-recursive HTML parser that builds an element tree in linear time."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level tags that hold prose. BLOCK_TAGS adds the page layout containers.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol li dl dt dd table caption thead tbody tfoot tr td th figure figcaption"
    " address summary hr".split()
)
BLOCK_TAGS = PROSE_TAGS | frozenset(
    "div section article main header footer nav aside form fieldset details dialog menu center"
    " hgroup".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SELF_CLOSING_SUFFIXES = (" /", '"/', "'/")
_IMPLIED_TAGS = frozenset("html head body".split())
# Maps a start tag to the open blocks it implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | [!?][^>]*+>?
      | (script|style|title|textarea|iframe|noscript)(?=[\s/>])(?:[^>]*/>|.*?(?:</\1\s*>|\Z))
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Python rejects int conversion of thousands of digits, and eight already exceed the max code point.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False, repr=False)
class Element:
    """An HTML element with text and element children. ``block`` is its nearest block ancestor."""

    tag: str
    attributes: str = ""
    parent: Element | None = None
    block: Element | None = None
    children: list[Element | str] = field(default_factory=list)
    deleted: bool = False


def parse_attributes(element: Element) -> dict[str, str]:
    """Return the attributes keyed by lowercase name, keeping the first of any duplicates."""
    matches = reversed(_ATTRIBUTE_PATTERN.findall(element.attributes))
    return {name.lower(): "".join(value) for name, *value in matches}


def _nearest_block(element: Element) -> Element:
    return element if element.tag in BLOCK_TAGS else element.block


def parse_html(html: str) -> list[Element]:
    """Return a synthetic root and its descendants in document order, without scripts or styles."""
    current = Element("div")
    elements, open_by_tag = [current], defaultdict(list)

    def close_element(element: Element) -> None:
        nonlocal current
        while current is not element.parent:
            current = open_by_tag[current.tag].pop().parent

    text, *parts = _MARKUP_PATTERN.split(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html))
    current.children.append(unescape(text))
    for _, closing_slash, name, attributes, text in zip(*[iter(parts)] * 5):
        tag = name and name.lower()
        if closing_slash and open_by_tag[tag]:
            # An inline end tag does not close a block that was opened inside the inline element.
            if tag in BLOCK_TAGS or open_by_tag[tag][-1].block is _nearest_block(
                current
            ):
                close_element(open_by_tag[tag][-1])
        elif tag and not closing_slash and tag not in _IMPLIED_TAGS:
            if tag in BLOCK_TAGS:
                tags_to_close = _IMPLICITLY_CLOSED_TAGS.get(tag, ())
                while (
                    block := _nearest_block(current)
                ).tag == "p" or block.tag in tags_to_close:
                    close_element(block)
            element = Element(tag, attributes, current, _nearest_block(current))
            current.children.append(element)
            elements.append(element)
            if tag not in _VOID_TAGS and not f" {attributes}".endswith(
                _SELF_CLOSING_SUFFIXES
            ):
                open_by_tag[tag].append(current := element)
        if text:
            current.children.append(unescape(text))
    return elements


def get_ancestors(element: Element) -> list[Element]:
    """Return the element followed by its ancestors, up to the root."""
    ancestors = [element]
    while ancestors[-1].parent:
        ancestors.append(ancestors[-1].parent)
    return ancestors


def get_subtree(root: Element, elements: list[Element]) -> list[Element]:
    """Return the root and its descendants in document order, skipping deleted subtrees."""
    subtree = {root: None}
    for element in elements:
        if element.parent in subtree and not element.deleted:
            subtree[element] = None
    return list(subtree)


def iter_text_blocks(root: Element) -> Iterator[str]:
    """Yield the text of each non-deleted block in document order, with whitespace collapsed."""
    fragments, stack = [], [None, root]
    while stack:
        node = stack.pop()
        if node is None:
            if fragments and (text := " ".join("".join(fragments).split())):
                yield text
            fragments.clear()
        elif isinstance(node, str):
            fragments.append(node)
        else:
            children = () if node.deleted else reversed(node.children)
            breaks_line = node.tag in BLOCK_TAGS or node.tag == "br"
            stack.extend((None, *children, None) if breaks_line else children)
