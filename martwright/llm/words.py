"""Split batches of text into hashed words without allocating a Python object per word."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martwright.llm.arrays import (
    GOLDEN_RATIO_64,
    from_binary,
    lengths_to_offsets,
    ranges,
    offsets_to_row_indices,
    mix64,
)


def build_word_byte_table(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(bool(re.match(pattern, bytes([value]))) for value in range(256))


# Both tables treat every non-ASCII character as part of a word.
NOT_SPACE = build_word_byte_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = build_word_byte_table(rb"[0-9a-z\x80-\xFF]")

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Flattened words of a batch of texts: each word's 64-bit hash and its byte span in the concatenated texts."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def split_words(texts: pa.Array, byte_table: bytes) -> Words:
    """Lowercase ASCII letters and split texts into maximal runs of the word bytes defined by ``byte_table``."""
    data, text_offsets = from_binary(pc.ascii_lower(texts))
    padded = data.tobytes() + bytes(8)
    is_word_byte = np.frombuffer(padded.translate(byte_table), np.bool_, len(data))
    continues_word = np.zeros(len(data) + 1, np.bool_)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return Words(
        _hash_spans(padded, starts, ends - starts),
        np.searchsorted(starts, text_offsets),
        starts,
        ends,
    )


def hash_shingles(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each row's ``width``-word shingles, in order, and the row offsets.

    A row with fewer words produces a single shingle of all its words, and an empty row produces none.
    """
    lengths = np.diff(offsets)
    padded_hashes = np.zeros(len(hashes) + (len(lengths) + 1) * width, np.uint64)
    padded_hashes[np.arange(len(hashes)) + offsets_to_row_indices(offsets) * width] = (
        hashes
    )
    window_hashes = padded_hashes[:-width].copy()
    for shift in range(1, width):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes += padded_hashes[shift : shift - width]
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    return mix64(
        window_hashes[ranges(offsets[:-1] + np.arange(len(lengths)) * width, counts)]
    ), lengths_to_offsets(counts)


def _hash_spans(padded: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash spans in 8-byte blocks. Most words fit in one block; all remaining blocks are hashed in one vectorised pass."""
    blocks = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_indices = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_indices] - 1) // 8
    block_offsets = 8 * ranges(np.ones_like(extra_block_counts), extra_block_counts)
    block_lengths = np.minimum(
        np.repeat(lengths[long_indices], extra_block_counts) - block_offsets, 8
    )
    block_hashes = mix64(
        blocks[np.repeat(starts[long_indices], extra_block_counts) + block_offsets]
        & _LOW_BYTE_MASKS[block_lengths]
    )
    hashes[long_indices] += np.add.reduceat(
        mix64(block_hashes + block_offsets.view(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_offsets(extra_block_counts)[:-1],
    )
    return hashes + lengths.view(np.uint64) * GOLDEN_RATIO_64
