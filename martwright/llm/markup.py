"""HTML parsing into a well-formed tree of block elements and text blocks.

Inline markup is flattened into the surrounding text. Scripts, styles and comments are stripped, and
unclosed tags are closed where a browser would close them.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass, field
from html import unescape

TEXT = "#text"

# Tags beyond this depth still end a text block, but do not create an element.
MAX_DEPTH = 100

HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})

# Page layout elements and text content elements, respectively.
CONTAINERS = frozenset("article center div form main section table tbody td tr".split())
PROSE = HEADINGS.union(
    "address blockquote caption dd dl dt figcaption figure li ol p pre th ul".split()
)

# Tags that indicate boilerplate or non-text content.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg video".split()
)

_ELEMENTS = (
    CONTAINERS
    | PROSE
    | BOILERPLATE_TAGS
    | {"details", "fieldset", "hgroup", "summary", "tfoot", "thead"}
)
_BREAKS = frozenset({"body", "br", "head", "hr", "html"})

# Maps a tag to the open siblings it implicitly closes and the ancestors that bound the search for them.
_SIBLINGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(iframe|noscript|script|style|template|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
      | <[!?][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(slots=True)
class Node:
    """An element or text block. ``label`` combines the tag with its class, id and role tokens."""

    tag: str
    label: str
    children: list[Node] = field(default_factory=list)
    text: str = ""
    linked: int = 0


def parse_html(html: str) -> Node:
    """Parse HTML into a tree, decoding entities, collapsing whitespace and counting ``linked`` characters per block."""
    root = Node("body", "body")
    stack = [root]
    text_parts = []
    link_chars = 0
    in_link = False
    # Each match gives four groups, followed by the text after it. A sentinel closing tag flushes the last block.
    tokens = [*_MARKUP_PATTERN.split(html), None, "/", "body", ""]
    for text, closing, tag, attributes in zip(
        tokens[::5], tokens[2::5], tokens[3::5], tokens[4::5]
    ):
        if text:
            text_parts.append(unescape(text))
            link_chars += in_link * len(text_parts[-1].strip())
        tag = tag and tag.lower()
        if tag == "a":
            in_link = not closing and "href" in attributes.lower()
        if tag not in _ELEMENTS and tag not in _BREAKS:
            continue
        if block := " ".join("".join(text_parts).split()):
            stack[-1].children.append(
                Node(TEXT, TEXT, text=block, linked=min(link_chars, len(block)))
            )
            in_link = in_link and not closing
        text_parts, link_chars = [], 0
        if closing:
            _close_element(stack, HEADINGS if tag in HEADINGS else {tag}, ())
        elif tag in _ELEMENTS and not (
            tag in BOILERPLATE_TAGS and attributes.endswith("/")
        ):
            _open_element(
                stack,
                Node(tag, ".".join([tag, *_extract_attribute_tokens(attributes)])),
            )
    return root


def _open_element(stack: list[Node], element: Node) -> None:
    if stack[-1].tag in HEADINGS or stack[-1].tag == "p":
        if element.tag not in ("button", "select", "svg"):
            stack.pop()
    if element.tag in _SIBLINGS:
        _close_element(stack, *_SIBLINGS[element.tag])
    if len(stack) < MAX_DEPTH:
        stack[-1].children.append(element)
        stack.append(element)


def _close_element(
    stack: list[Node], tags: Collection[str], scope_tags: Collection[str]
) -> None:
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].tag in scope_tags:
            return
        if stack[depth].tag in tags:
            del stack[depth:]
            return


def _extract_attribute_tokens(attributes: str) -> list[str]:
    """Return the class, id and role tokens, plus ``hidden`` for hidden elements. Digits are dropped."""
    tokens = set()
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            tokens.update(part.lower() for part in _NAME_PART_PATTERN.findall(value))
        elif (
            name == "hidden" or name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            tokens.add("hidden")
    return sorted(tokens)
