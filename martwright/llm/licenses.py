"""Licence notice detection using an exact containment join between text blocks and templates.

A block ends at an empty line or at a line that ends a sentence, so hard-wrapped sentences are not
split. Tokens are word bigrams. The first pass counts the corpus blocks containing each template
token and ranks the tokens by ascending frequency. The second pass probes the template prefixes in
that order, applies the length and positional filters, and verifies the remaining candidates. The
filters produce no false negatives: every block that meets the containment threshold is found.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from martwright.llm.arrays import (
    Batches,
    find_sorted,
    from_binary,
    lengths_to_offsets,
    ranges,
    reduce_rows,
    offsets_to_row_indices,
    rebatch_by_text_size,
)
from martwright.llm.frames import map_batches, text_or_empty
from martwright.llm.license_texts import PHRASES, TEMPLATES
from martwright.llm.words import ALPHANUMERIC, Words, hash_shingles, split_words

FINDINGS_SCHEMA = """
    doc_id bigint,
    n_words bigint,
    phrases array<struct<label: string, word: bigint>>,
    notices array<struct<label: string, word: bigint, n_words: bigint, template: bigint, containment: double>>
"""

_WORDS_PER_TOKEN = 2


def scan_licenses(
    docs: DataFrame,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    percent: int = 80,
) -> DataFrame:
    """Scan ``docs`` (doc_id, text) for the given (label, text) pairs, returning one ``FINDINGS_SCHEMA`` row per input row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Word positions
    are zero-based. The ``phrases`` column lists every exact phrase match, and ``notices`` lists every
    block containing at least ``percent`` percent of a template's tokens. Both are sorted by position,
    then by the order of the given pairs. The templates are serialised with every task.

    Texts of any length are scanned in full, and a null text has no words. Rows with duplicate or null
    ids are scanned normally, extra columns are ignored, and empty input produces empty output.
    """
    if not 1 <= percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    texts = docs.select(col("doc_id").cast("long"), text_or_empty())
    phrase_labels, phrase_words = _tokenise_labelled_texts(phrases)
    template_labels, template_words = _tokenise_labelled_texts(templates)
    index = _index_templates(texts, template_words, percent)

    def scan_batches(batches: Batches) -> Batches:
        for chunk in rebatch_by_text_size(batches):
            words, block_offsets = _split_words_and_blocks(chunk["text"])
            positions, phrase_ids = _find_phrase_positions(words, phrase_words)
            block_ids, template_ids, containment = index.join(words, block_offsets)
            details = {
                "n_words": np.diff(block_offsets)[block_ids],
                "template": template_ids,
                "containment": containment,
            }
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_words": np.diff(words.offsets),
                    "phrases": _group_findings_by_text(
                        words, positions, phrase_labels.take(phrase_ids), {}
                    ),
                    "notices": _group_findings_by_text(
                        words,
                        block_offsets[block_ids],
                        template_labels.take(template_ids),
                        details,
                    ),
                }
            )

    return map_batches(texts, scan_batches, FINDINGS_SCHEMA)


@dataclass(frozen=True)
class _TemplateIndex:
    """Templates as sets of token ranks (rarest first), with an inverted index from prefix ranks to templates."""

    vocabulary: np.ndarray
    ranks: np.ndarray
    sets: np.ndarray
    set_offsets: np.ndarray
    needed: np.ndarray
    postings: np.ndarray
    posting_offsets: np.ndarray

    def join(
        self, words: Words, block_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the block id, template id and containment of every pair that meets the threshold."""
        token_blocks, ranks = _token_sets(
            words, block_offsets, self.vocabulary, self.ranks
        )
        ends = np.searchsorted(token_blocks, token_blocks, "right")
        sizes = ends - np.searchsorted(token_blocks, token_blocks)
        remaining = ends - np.arange(len(token_blocks))

        posting_counts = np.diff(self.posting_offsets)[ranks]
        token_indices = np.repeat(np.arange(len(ranks)), posting_counts)
        template_ids = self.postings[
            ranges(self.posting_offsets[ranks], posting_counts)
        ]
        passes_length_filter = sizes[token_indices] >= self.needed[template_ids]
        passes_position_filter = remaining[token_indices] >= self.needed[template_ids]
        candidates = np.stack([token_blocks[token_indices], template_ids])[
            :, passes_length_filter & passes_position_filter
        ]
        block_ids, template_ids = np.unique(candidates, axis=1)

        lengths = np.diff(self.set_offsets)[template_ids]
        probe_keys = (
            np.repeat(block_ids, lengths) << 32
            | self.sets[ranges(self.set_offsets[template_ids], lengths)]
        )
        is_present = find_sorted(token_blocks << 32 | ranks, probe_keys) >= 0
        overlaps = reduce_rows(
            np.add, is_present.astype(np.int64), lengths_to_offsets(lengths)
        )
        is_match = overlaps >= self.needed[template_ids]
        return (
            block_ids[is_match],
            template_ids[is_match],
            (overlaps / lengths)[is_match],
        )


def _index_templates(
    texts: DataFrame, templates: Words, percent: int
) -> _TemplateIndex:
    vocabulary = np.unique(
        hash_shingles(templates.hashes, templates.offsets, _WORDS_PER_TOKEN)[0]
    )
    ranks = np.argsort(np.argsort(_block_frequencies(texts, vocabulary), kind="stable"))
    template_ids, token_sets = _token_sets(
        templates, templates.offsets, vocabulary, ranks
    )
    set_offsets = np.searchsorted(template_ids, np.arange(len(templates.offsets)))
    min_overlaps = -(-np.diff(set_offsets) * percent // 100)
    in_prefix = (
        set_offsets[template_ids + 1] - np.arange(len(token_sets))
        >= min_overlaps[template_ids]
    )
    postings = template_ids[in_prefix][np.argsort(token_sets[in_prefix])]
    posting_offsets = lengths_to_offsets(
        np.bincount(token_sets[in_prefix], minlength=len(vocabulary))
    )
    return _TemplateIndex(
        vocabulary,
        ranks,
        token_sets,
        set_offsets,
        min_overlaps,
        postings,
        posting_offsets,
    )


def _block_frequencies(texts: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Count the blocks containing each vocabulary token across all texts."""
    token_ids = np.arange(len(vocabulary))

    def count_batches(batches: Batches) -> Batches:
        counts = np.zeros_like(token_ids)
        for chunk in rebatch_by_text_size(batches):
            np.add.at(
                counts,
                _token_sets(
                    *_split_words_and_blocks(chunk["text"]), vocabulary, token_ids
                )[1],
                1,
            )
        yield pa.record_batch(
            {"token": token_ids[counts > 0], "blocks": counts[counts > 0]}
        )

    # Collects at most one row per template token.
    totals = dict(
        map_batches(texts, count_batches, "token bigint, blocks bigint")
        .groupBy("token")
        .sum("blocks")
        .collect()
    )
    return np.array([totals.get(token_id, 0) for token_id in token_ids.tolist()])


def _token_sets(
    words: Words, block_offsets: np.ndarray, vocabulary: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (block, token rank) pairs. Out-of-vocabulary tokens cannot match and are skipped."""
    tokens, offsets = hash_shingles(words.hashes, block_offsets, _WORDS_PER_TOKEN)
    token_ids = find_sorted(vocabulary, tokens)
    known_indices = np.flatnonzero(token_ids >= 0)
    pairs = np.unique(
        (np.searchsorted(offsets, known_indices, "right") - 1) << 32
        | ranks[token_ids[known_indices]]
    )
    return pairs >> 32, pairs & 0xFFFFFFFF


def _split_words_and_blocks(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the words and the word offsets of the block boundaries."""
    words = split_words(texts, ALPHANUMERIC)
    data = from_binary(texts)[0]
    line_ends = np.flatnonzero(data == ord("\n"))
    last_byte_indices = (
        line_ends - 1 - (data.take(line_ends - 1, mode="clip") == ord("\r"))
    )
    block_ends = line_ends[
        np.isin(data.take(last_byte_indices, mode="clip"), list(b".!?\n"))
    ]
    return words, np.union1d(np.searchsorted(words.starts, block_ends), words.offsets)


def _find_phrase_positions(
    words: Words, phrases: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word position and phrase id of each match, sorted. Matches never span texts."""
    matches = [np.empty((2, 0), np.int64)]
    for phrase_id in np.unique(offsets_to_row_indices(phrases.offsets)):
        phrase = phrases.hashes[
            phrases.offsets[phrase_id] : phrases.offsets[phrase_id + 1]
        ]
        starts = np.flatnonzero(words.hashes == phrase[0])
        starts = starts[
            starts + len(phrase)
            <= words.offsets[np.searchsorted(words.offsets, starts, "right")]
        ]
        starts = starts[
            (words.hashes[starts[:, None] + np.arange(len(phrase))] == phrase).all(
                axis=1
            )
        ]
        matches.append(np.stack([starts, np.full_like(starts, phrase_id)]))
    starts, phrase_ids = np.unique(np.hstack(matches), axis=1)
    return starts, phrase_ids


def _group_findings_by_text(
    words: Words,
    positions: np.ndarray,
    labels: pa.Array,
    details: dict[str, np.ndarray],
) -> pa.ListArray:
    """Group findings into one list per text. ``positions`` must be sorted indices into the words of all texts."""
    offsets = np.searchsorted(positions, words.offsets)
    findings = pa.record_batch(
        {
            "label": labels,
            "word": positions - words.offsets[offsets_to_row_indices(offsets)],
        }
        | details
    )
    return pa.ListArray.from_arrays(offsets, findings.to_struct_array())


def _tokenise_labelled_texts(
    pairs: Sequence[tuple[str, str]],
) -> tuple[pa.Array, Words]:
    labels, texts = (
        pa.array([pair[index] for pair in pairs], pa.string()) for index in (0, 1)
    )
    return labels, split_words(texts, ALPHANUMERIC)
