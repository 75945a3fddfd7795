"""Test the bin-packing lower bound against the optimum, and packed sequences against the documents' token IDs."""

from collections import defaultdict
from itertools import accumulate, pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from martwright.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    tokenize_and_split,
    bin_count_lower_bound,
    pack_pieces,
)
from martwright.llm.tokens import TOKEN_DTYPE, resolve_vocabulary_path
from tests.comparing import assert_rows_equal, sort_rows, collect_sorted_rows
from tests.feeds import create_df
from tests.llm.corpora import documents, generate_text, with_conflicting_columns


def min_bin_count(lengths, capacity, free_space=()):
    if not lengths:
        return len(free_space)
    first, *rest = lengths
    options = [
        (*free_space[:i], free - first, *free_space[i + 1 :])
        for i, free in enumerate(free_space)
        if free >= first
    ]
    return min(
        min_bin_count(rest, capacity, option)
        for option in {*options, (*free_space, capacity - first)}
    )


def create_pieces_df(spark, lengths):
    return create_df(
        spark,
        "doc_id bigint, piece int, length bigint",
        [(doc_id, 0, size) for doc_id, size in enumerate(lengths)],
    )


def validate_and_count_sequences(packed_df, capacity):
    sequences = defaultdict(list)
    for row in packed_df.collect():
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert (
            list(offsets) == list(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= capacity
        )
    return len(sequences)


@settings(deadline=None, derandomize=True, max_examples=300)
@given(
    st.integers(1, 30).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity),
            st.lists(st.integers(1, capacity), min_size=1, max_size=8),
        )
    )
)
def test_optimum_is_between_lower_bound_and_best_fit(case):
    capacity = case[0]
    lengths = np.array(sorted(case[1], reverse=True))
    bins, _ = pack_best_fit(lengths, capacity)
    optimum = min_bin_count(list(lengths), capacity)
    assert np.bincount(bins, lengths).max() <= capacity
    assert (
        lengths.sum() / capacity
        <= bin_count_lower_bound(lengths, capacity)
        <= optimum
        <= bins.max() + 1
    )


@pytest.mark.parametrize(
    ("lengths", "bound"), [([51] * 10, 10), ([34] * 10, 5), ([70] * 4 + [31] * 6, 6)]
)
def test_lower_bound_is_tighter_than_total_length_bound(lengths, bound):
    assert (
        bin_count_lower_bound(np.array(lengths), 100) == bound > -(-sum(lengths) // 100)
    )


def test_best_fit_selects_fullest_bin():
    bins, offsets = pack_best_fit(np.array([7, 4, 4, 2]), 10)
    assert bins.tolist() == [0, 1, 1, 1] and offsets.tolist() == [0, 0, 4, 8]


def test_exchanges_reduce_sequence_count_and_are_deterministic(spark):
    rng = Random(0)
    pieces = create_pieces_df(spark, [rng.randint(15, 60) for _ in range(3000)])
    packed_df = pack_pieces(pieces, 100, partition_pieces=100)
    assert validate_and_count_sequences(packed_df, 100) < validate_and_count_sequences(
        pack_pieces(pieces, 100, 100, exchanges=0), 100
    )
    assert_rows_equal(packed_df.select(pieces.columns), collect_sorted_rows(pieces))
    assert_rows_equal(
        pack_pieces(pieces.repartition(3), 100, partition_pieces=100),
        collect_sorted_rows(packed_df),
    )


def test_packing_preserves_duplicate_rows_and_extra_columns(spark):
    pieces = with_conflicting_columns(create_pieces_df(spark, [10] * 900)).withColumns(
        {"doc_id": lit(1), "offset": lit("old")}
    )
    packed_df = pack_pieces(pieces, 10, partition_pieces=100)
    assert validate_and_count_sequences(packed_df, 10) == 900
    assert_rows_equal(packed_df.select("row", "certified").distinct(), [("row", True)])


def test_piece_exceeding_capacity_raises(spark):
    with pytest.raises(PythonException, match="from 1 to 10"):
        pack_pieces(create_pieces_df(spark, [11]), 10)


def test_sequences_contain_exactly_the_document_token_ids(spark):
    rng = Random(0)
    vocabulary_path = resolve_vocabulary_path("word_bpe_49k.json")
    texts = [
        None,
        "",
        "a " * 63,
        "a " * 64,
        generate_text(rng, 20_000),
        *(generate_text(rng, rng.randint(1, 40)) for _ in range(50)),
    ]
    rows = [*enumerate(texts), (5, texts[5]), (None, "no id")]
    tokenizer = Tokenizer.from_file(vocabulary_path)
    encoded = [
        (doc_id, [*tokenizer.encode(text or "").ids, 1]) for doc_id, text in rows
    ]
    expected = [
        (doc_id, start, ids[start : start + 64])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 64)
    ]

    packed_df = pack_pieces(
        tokenize_and_split(
            documents(spark, rows), vocabulary_path, end_id=1, capacity=64
        ),
        64,
    )
    expected_metadata = [
        (doc_id, start // 64, start, len(ids)) for doc_id, start, ids in expected
    ]
    assert_rows_equal(
        packed_df.select("doc_id", "piece", "start", "length"), expected_metadata
    )
    sequences = assemble_sequences(packed_df).collect()
    assert len(sequences) == validate_and_count_sequences(packed_df, 64)
    actual = [
        (doc_id, np.frombuffer(sequence.token_ids, TOKEN_DTYPE)[start:end].tolist())
        for sequence in sequences
        for doc_id, (start, end) in zip(
            sequence.doc_ids, pairwise([*sequence.offsets, None])
        )
    ]
    assert sort_rows(actual) == sort_rows((doc_id, ids) for doc_id, _, ids in expected)
