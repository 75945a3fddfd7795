"""Wrapper induction: infer union-free regular expressions that describe all pages of a host.

A wrapper is initialised from one page and generalised by aligning each further page with it (following
Crescenzi, Mecca and Merialdo, "RoadRunner", 2001). A text mismatch produces a text slot, a tag missing
on one side produces an optional term, and a recurrence of an earlier tag produces a repeated group.
A page is itself a wrapper, so partial wrappers from different tasks merge in the same way.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from dataclasses import astuple, dataclass, field

from martwright.llm.markup import CONTAINERS, TEXT, Node

MAX_TERMS = 1000

_QUANTIFIERS = {
    (False, False): "",
    (False, True): "+",
    (True, False): "?",
    (True, True): "*",
}


@dataclass(slots=True)
class Term:
    """A text node, or an element with a sequence of child ``terms``. Labels are unique among siblings.

    ``literal`` is the checksum of constant text, or None for a variable slot. Adjacent terms linked by
    ``joins_next`` repeat as one group. Counts are totals over all ``seen`` instances, including nested text.
    """

    label: str
    seen: int = 1
    characters: int = 0
    linked: int = 0
    literal: int | None = None
    optional: bool = False
    repeated: bool = False
    joins_next: bool = False
    terms: list[Term] = field(default_factory=list)

    @classmethod
    def of(cls, node: Node) -> Term:
        """Build a wrapper from a single page or subtree."""
        if node.tag == TEXT:
            return cls(
                TEXT, 1, len(node.text), node.linked, zlib.crc32(node.text.encode())
            )
        term = cls(get_node_label(node), seen=0, literal=0)
        child_terms = [cls.of(child) for child in node.children]
        for child_term in child_terms:
            term.characters += child_term.characters
            term.linked += child_term.linked
            term.literal = zlib.crc32(child_term.literal.to_bytes(4), term.literal)
        term._align(child_terms)
        term.seen = 1
        return term

    def absorb(self, other: Term) -> None:
        """Merge ``other``, which must have the same label, into this term, generalising it to match both."""
        self._align(other.terms)
        self.seen += other.seen
        self.characters += other.characters
        self.linked += other.linked
        self.optional |= other.optional
        self.repeated |= other.repeated
        if self.literal != other.literal:
            self.literal = None

    def walk(self) -> Iterator[Term]:
        """Yield this term and all its descendants in pre-order."""
        yield self
        for term in self.terms:
            yield from term.walk()

    def prune(self) -> None:
        """Drop terms seen only once in excess of ``MAX_TERMS``; they can be rebuilt from their page's structure.

        Terms seen more than once are always retained, even if they exceed the limit.
        """
        terms = list(self.walk())
        if len(terms) > MAX_TERMS:
            retained_ids = set(map(id, self._needed()))
            prunable_ids = [id(term) for term in terms if id(term) not in retained_ids]
            retained_ids.update(prunable_ids[: max(0, MAX_TERMS - len(retained_ids))])
            for term in terms:
                term.terms = [
                    child for child in term.terms if id(child) in retained_ids
                ]

    def pattern(self) -> str:
        """Format the expression as a readable string, such as ``ul[li[#slot]+]?``."""
        groups = []
        for group in _group_terms(self.terms):
            sequence = " ".join(term.pattern() for term in group)
            groups.append(f"({sequence})+" if group[1:] else sequence)
        text = "#slot" if self.literal is None else "#fixed"
        body = text if self.label == TEXT else f"{self.label}[{' '.join(groups)}]"
        return body + _QUANTIFIERS[self.optional, self.repeated]

    def to_json(self) -> str:
        """Serialise the term to JSON as nested lists of field values."""
        return json.dumps(astuple(self), separators=(",", ":"))

    @classmethod
    def from_json(cls, text: str) -> Term:
        """Deserialise a term from the output of ``to_json``."""

        def build_term(values: list) -> Term:
            return cls(*values[:-1], [build_term(child) for child in values[-1]])

        return build_term(json.loads(text))

    def _needed(self, in_fixed_subtree: bool = False) -> Iterator[Term]:
        """Yield this term and the descendants that extraction requires and cannot rebuild from a page."""
        yield self
        in_fixed_subtree = (
            in_fixed_subtree or self.seen > 1 and self.literal is not None
        )
        for index, term in enumerate(self.terms):
            # A fixed term is classified by all its nested tags, and a repeated term by whether it has multiple fields.
            if term.seen > 1 or in_fixed_subtree or self.repeated and index < 2:
                yield from term._needed(in_fixed_subtree)

    def _align(self, incoming: list[Term]) -> None:
        """Align ``incoming`` with this term's children and resolve each mismatch."""
        repeated_groups = [
            [term.label for term in group]
            for group in _group_terms(incoming)
            if group[1:]
        ]
        labels = [term.label for term in self.terms]
        seen_labels = set()
        cursor = 0
        for term in incoming:
            if term.label in labels:
                index = labels.index(term.label)
                self.terms[index].absorb(term)
                self.terms[index].repeated |= term.label in seen_labels
                self._skip(cursor, index)
                self._loop(index, cursor)
            else:
                index = cursor
                term.joins_next = index > 0 and self.terms[index - 1].joins_next
                term.optional |= self.seen > 0 or term.joins_next
                self.terms.insert(index, term)
                labels.insert(index, term.label)
            seen_labels.add(term.label)
            cursor = index + 1
        self._skip(cursor, len(labels))
        for group_labels in repeated_groups:
            indices = [labels.index(label) for label in group_labels]
            self._loop(min(indices), max(indices) + 1)

    def _skip(self, start: int, end: int) -> None:
        for term in self.terms[start:end]:
            term.optional = True

    def _loop(self, start: int, end: int) -> None:
        """Mark a range of two or more terms as a repeated group in which every term is optional."""
        if end - start > 1:
            self._skip(start, end)
            for term in self.terms[start : end - 1]:
                term.joins_next = True


def get_node_label(node: Node) -> str:
    """Return the label used to align a node with a term. Unnamed containers are distinguished by their first descendants."""
    label = node.label
    for _ in range(3):
        if node.label not in CONTAINERS or not node.children:
            break
        node = node.children[0]
        label += f">{node.label}"
    return label


def _group_terms(terms: list[Term]) -> Iterator[list[Term]]:
    group = []
    for term in terms:
        group.append(term)
        if not term.joins_next or term is terms[-1]:
            yield group
            group = []
