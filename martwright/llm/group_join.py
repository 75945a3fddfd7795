"""Inner loop of the grouped prefix join: filter group pairs, expand them to document pairs and verify those.

Documents with the same size and prefix form a group and share the same candidates (Bouros, Ge and
Mamoulis, "Spatio-Textual Similarity Joins", 2012). A task indexes the groups in one bounded block of
documents (``hosts``, the build side) and streams other documents (``visitors``, the probe side) against
the index. It returns either match counts or only the edges that connect separate components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, groupby, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from martwright.llm.arrays import (
    Batches,
    find_sorted,
    from_binary,
    lengths_to_offsets,
    ranges,
)
from martwright.llm.components import EDGE_SCHEMA
from martwright.llm.frames import map_batches
from martwright.sources.scratch import materialise

_BUILD_ROWS_PER_STEP = 32
_ROWS_PER_BATCH = 100_000

_Pairs = Iterator[tuple[int, int]]


class _Member(NamedTuple):
    block: int
    is_visitor: bool
    label: int
    copies: int
    group: int
    size: int
    shared: int
    prefix: np.ndarray
    shingles: np.ndarray


def verify_blocks(members: DataFrame, percent: int, among_hosts: bool) -> DataFrame:
    """Return edges (``EDGE_SCHEMA``) between the labels of similar documents in the same block.

    ``members`` has the columns block, is_visitor, label, copies, group, size, shared, prefix and shingles.
    Probe rows are compared with their block's build rows. If ``among_hosts`` is set, build rows are also
    compared with each other. Documents with the same label are already connected and are not compared.
    """
    return _scan_blocks(
        members,
        percent,
        partial(_find_block_edges, among_hosts=among_hosts),
        EDGE_SCHEMA,
    )


def count_matches_in_blocks(members: DataFrame, percent: int) -> DataFrame:
    """Return ``label`` and ``links`` per probe row and block.

    ``links`` is the sum of ``copies`` over all similar build rows with a different label.
    """
    return _scan_blocks(
        members, percent, _count_block_matches, "label bigint, links bigint"
    )


def _scan_blocks(
    members: DataFrame,
    percent: int,
    scan_func: Callable[[_BlockIndex, Iterator[_Member]], _Pairs],
    schema: str,
) -> DataFrame:
    """Index each block's build rows, then apply ``scan_func`` to the index and the block's probe rows."""
    column_names = StructType.fromDDL(schema).names

    def scan_block(block: Iterator[_Member]) -> _Pairs:
        join_sides = groupby(block, attrgetter("is_visitor"))
        hosts = _BlockIndex(list(next(join_sides)[1]), percent)
        return scan_func(
            hosts, chain.from_iterable(visitors for _, visitors in join_sides)
        )

    def scan_partition(batches: Batches) -> Batches:
        blocks = groupby(_iter_members(batches), attrgetter("block"))
        rows = chain.from_iterable(scan_block(block) for _, block in blocks)
        while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(np.array(batch_rows, np.int64).T), column_names)

    partitioned = (
        members.select(*_Member._fields)
        .repartition("block")
        .sortWithinPartitions("block", "is_visitor", "group")
    )
    # Materialise to end the stage, so a downstream Python step does not double the worker processes per task.
    return materialise(map_batches(partitioned, scan_partition, schema))


def _find_block_edges(
    hosts: _BlockIndex, visitors: Iterator[_Member], among_hosts: bool
) -> _Pairs:
    if among_hosts:
        for index, (build_row, candidates) in enumerate(
            hosts.with_candidates(iter(hosts.members))
        ):
            yield from hosts.link(
                build_row, int(hosts.labels[index]), candidates[candidates < index]
            )
    for probe_row, candidates in hosts.with_candidates(visitors):
        yield from hosts.link(probe_row, probe_row.label, candidates)


def _count_block_matches(hosts: _BlockIndex, visitors: Iterator[_Member]) -> _Pairs:
    copy_counts = np.array([build_row.copies for build_row in hosts.members])
    for probe_row, candidates in hosts.with_candidates(visitors):
        if len(unconnected := candidates[hosts.labels[candidates] != probe_row.label]):
            yield probe_row.label, int(
                copy_counts[hosts.similar(probe_row, unconnected)].sum()
            )


class _BlockIndex:
    """An inverted index over a block's group prefixes that also tracks each build row's component label."""

    def __init__(self, members: list[_Member], percent: int) -> None:
        self.members, self.percent = members, percent
        self.labels = np.array([member.label for member in members])
        self.sizes = np.array([member.size for member in members])
        _, group_starts, inverse = np.unique(
            [member.group for member in members], return_index=True, return_inverse=True
        )
        self.first_of_group = group_starts[inverse]
        tokens = np.concatenate([members[start].prefix for start in group_starts])
        order = np.argsort(tokens)
        self.tokens = tokens[order]
        self.owners = np.repeat(
            group_starts, [len(members[start].prefix) for start in group_starts]
        )[order]
        self.reaches = np.concatenate(
            [self._reaches(members[start]) for start in group_starts]
        )[order]

    def with_candidates(
        self, members: Iterator[_Member]
    ) -> Iterator[tuple[_Member, np.ndarray]]:
        """Yield each member with the indices of its candidate build rows. The filters run once per group."""
        for _, group in groupby(members, attrgetter("group")):
            first = next(group)
            starts = np.searchsorted(self.tokens, first.prefix)
            counts = np.searchsorted(self.tokens, first.prefix, "right") - starts
            hits = ranges(starts, counts)
            hit_groups = self.owners[hits]
            passes_filters = (first.size <= self.reaches[hits]) & (
                self.sizes[hit_groups] <= np.repeat(self._reaches(first), counts)
            )
            is_candidate = np.zeros(len(self.members), np.bool_)
            is_candidate[hit_groups[passes_filters]] = True
            candidates = np.flatnonzero(is_candidate[self.first_of_group])
            yield from ((member, candidates) for member in chain([first], group))

    def link(self, member: _Member, label: int, candidates: np.ndarray) -> _Pairs:
        """Merge the member's component with those of similar candidates, yielding one edge per merge.

        Candidates are verified in small batches, skipping any that are already connected to the member.
        """
        while len(candidates := candidates[self.labels[candidates] != label]):
            batch = candidates[:_BUILD_ROWS_PER_STEP]
            candidates = candidates[_BUILD_ROWS_PER_STEP:]
            label, *labels_to_merge = sorted(
                {label, *self.labels[self.similar(member, batch)].tolist()}
            )
            for old_label in labels_to_merge:
                self.labels[self.labels == old_label] = label
                yield old_label, label

    def similar(self, member: _Member, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose exact Jaccard similarity to the member meets the threshold.

        ``candidates`` must not be empty.
        """
        candidate_shingles = np.concatenate(
            [self.members[index].shingles for index in candidates]
        )
        is_shared = find_sorted(member.shingles, candidate_shingles) >= 0
        sizes = self.sizes[candidates]
        overlaps = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return candidates[
            100 * overlaps >= self.percent * (member.size + sizes - overlaps)
        ]

    def _reaches(self, member: _Member) -> np.ndarray:
        """Return the maximum candidate size for a first match at each prefix token (length and positional filter)."""
        remaining = member.shared - np.arange(len(member.prefix))
        return remaining * (100 + self.percent) // self.percent - member.size


def _iter_members(batches: Batches) -> Iterator[_Member]:
    for batch in batches:
        scalars = [batch[name].to_pylist() for name in _Member._fields[:-2]]
        shingles, offsets = from_binary(batch["shingles"], "i8")
        prefixes = np.split(
            batch["prefix"].values.to_numpy(), batch["prefix"].offsets.to_numpy()
        )[1:-1]
        yield from map(_Member, *scalars, prefixes, np.split(shingles, offsets[1:-1]))
