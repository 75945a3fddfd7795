"""Main content extraction using the slots of a host's wrapper (its inferred page template).

The wrapper provides signals that a single page cannot: which text is static across pages, which slots
contain links, which sections are lists of records such as comments, and where most of the dynamic
text appears. Tag and class names are used only when they explicitly identify an element's role.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

from martwright.llm.markup import (
    CONTAINERS,
    BOILERPLATE_TAGS,
    HEADINGS,
    PROSE,
    TEXT,
    Node,
)
from martwright.llm.wrappers import Term, get_node_label

# Class, id and role tokens that mark an element as boilerplate.
BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer header hidden masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies share sharing sidebar social sponsor sponsored subscribe widget""".split()
)

# Number of identical occurrences needed to treat text as part of the template.
MIN_STATIC_OCCURRENCES = 3

_ARTICLE_TAGS = frozenset({"article", "main"})


@dataclass(slots=True)
class _Match:
    """A candidate content node and its wrapper term, weighted by its expected amount of dynamic text."""

    node: Node
    term: Term
    parts: list[_Match]
    weight: float
    is_record: bool = False

    def walk(self) -> Iterator[_Match]:
        yield self
        for part in self.parts:
            yield from part.walk()

    def find(self, tag: str) -> _Match | None:
        return next((match for match in self.walk() if match.node.tag == tag), None)


def extract_main_blocks(page: Node, wrapper: Term | None) -> list[str]:
    """Return the article's text blocks in document order. If no wrapper is given, infer one from the page."""
    wrapper = wrapper or Term.of(page)
    root = _match(page, wrapper, wrapper)
    return (
        list(_iter_text_blocks(root, _find_content_region(root), inside=False))
        if root
        else []
    )


def _match(
    node: Node,
    term: Term,
    wrapper: Term,
    in_article: bool = False,
    in_duplicate: bool = False,
) -> _Match | None:
    """Align the node with its wrapper term, dropping known boilerplate."""
    is_static = term.literal is not None and term.seen >= MIN_STATIC_OCCURRENCES
    # An article duplicated on every page of a host is static, but that does not make it part of the template.
    in_duplicate = in_duplicate or is_static and _contains_article(term, wrapper)
    is_template = is_static and not in_duplicate
    if node.tag == TEXT:
        return _Match(node, term, [], 0 if is_template else _mean_non_link_chars(term))
    is_article_prose = in_article and node.label in PROSE
    if is_template and not is_article_prose or _is_link_list(node, term):
        return None

    terms_by_label, in_article = {
        subterm.label: subterm for subterm in term.terms
    }, in_article or node.tag in _ARTICLE_TAGS
    aligned = (
        (child, terms_by_label.get(get_node_label(child)) or Term.of(child))
        for child in node.children
    )
    parts = [
        part
        for child, subterm in aligned
        if (part := _match(child, subterm, wrapper, in_article, in_duplicate))
    ]
    match = _Match(
        node, term, parts, _expected_weight(term, parts), _is_record(node, term)
    )
    if node.tag not in BOILERPLATE_TAGS and BOILERPLATE_NAMES.isdisjoint(
        node.label.split(".")[1:]
    ):
        return match
    # A boilerplate name does not exclude an element containing the whole article, or an article's headline.
    if (
        match.find("main")
        or match.find("h1")
        and 2 * match.weight > _mean_non_link_chars(wrapper)
    ):
        return match
    return match.find("h1") if in_article and "header" in node.label else None


def _contains_article(term: Term, wrapper: Term) -> bool:
    """Check whether the term is the whole page, contains an article or main tag, or has an h1 and most of the text."""
    tags = {re.match(r"[#\w]+", subterm.label)[0] for subterm in term.walk()}
    has_most_text = 2 * _mean_non_link_chars(term) > _mean_non_link_chars(wrapper)
    return (
        term is wrapper
        or not tags.isdisjoint(_ARTICLE_TAGS)
        or "h1" in tags
        and has_most_text
    )


def _mean_non_link_chars(term: Term) -> float:
    """Return the mean number of non-link characters per occurrence of the term."""
    return (term.characters - term.linked) / term.seen


def _expected_weight(parent: Term, parts: list[_Match]) -> float:
    """Sum one weight per child label, scaled by its mean frequency on the host's pages. Records count only once."""
    weights: dict[str, float] = {}
    for part in parts:
        multiplier = 1 if part.is_record else max(1, part.term.seen / parent.seen)
        weights[part.term.label] = max(
            weights.get(part.term.label, 0), part.weight * multiplier
        )
    return sum(weights.values())


def _is_link_list(node: Node, term: Term) -> bool:
    """Check whether the slot is mostly links and has no h1 or container child, so it can be dropped entirely."""
    if 2 * term.linked <= term.characters or node.tag in {
        "body",
        *HEADINGS,
        *_ARTICLE_TAGS,
    }:
        return False
    return not any(
        child.tag in CONTAINERS or child.tag == "h1" for child in node.children
    )


def _is_record(node: Node, term: Term) -> bool:
    """Check whether the node is a repeated multi-field record rather than a text section or nested list."""
    has_fields = (
        term.repeated and node.tag in ("article", "div", "li") and len(term.terms) > 1
    )
    return has_fields and not any(
        child.tag in HEADINGS or child.tag in ("ol", "ul") for child in node.children
    )


def _find_content_region(root: _Match) -> _Match:
    """Find the page's article element, falling back to the innermost container with most of the dynamic text."""
    articles = [match for match in root.walk() if match.node.tag == "article"]
    region = root.find("main") or root
    if articles:
        article = max(
            articles,
            key=lambda match: (
                bool(match.find("h1")),
                not match.is_record,
                match.weight,
            ),
        )
        if (
            article.find("h1")
            or not region.find("h1")
            or 2 * article.weight >= region.weight
        ):
            return article
    while region is root or not any(part.node.tag == "h1" for part in region.parts):
        containers = [part for part in region.parts if part.node.tag in CONTAINERS]
        candidate = max(containers, key=lambda match: match.weight, default=None)
        if candidate is None or 2 * candidate.weight <= region.weight:
            break
        has_paragraphs = any(
            part.node.label == "p" and part.term.repeated for part in region.parts
        )
        if (has_paragraphs and region is not root) or sum(
            part.term is candidate.term for part in containers
        ) > 1:
            break
        region = candidate
    return region


def _iter_text_blocks(match: _Match, region: _Match, inside: bool) -> Iterator[str]:
    """Yield the region's text blocks and the page's headline.

    Records are skipped unless they make up at least half of the region or the region is an article element.
    """
    inside = (
        inside or match is region or match.node.tag == "h1" and not region.find("h1")
    )
    if inside and match.node.text:
        yield match.node.text
    for part in match.parts:
        if not (
            inside
            and part.is_record
            and region.node.tag != "article"
            and 2 * part.weight < region.weight
        ):
            yield from _iter_text_blocks(part, region, inside)
