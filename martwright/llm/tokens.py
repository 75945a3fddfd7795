"""Tokenize text using a vocabulary file from the ``tokenizers`` library.

Most tokenizers pre-tokenize text into words before applying merges, and most words repeat. Each worker
therefore splits its texts at the tokenizer's word boundaries, encodes each distinct fragment once, and
assembles the ids with NumPy. This gives the same ids as encoding the whole text, at a fraction of the cost.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from martwright.llm.arrays import (
    Batches,
    from_binary,
    lengths_to_offsets,
    ranges,
    rebatch_by_text_size,
    to_binary,
)
from martwright.llm.sharing import PortableBroadcast

# Token ids are serialised as little-endian unsigned 32-bit integers.
TOKEN_DTYPE = np.dtype("<u4")

_CHUNK_BYTES = 1 << 21
_REMEMBERED_FRAGMENTS = 400_000
_MAX_CACHED_LENGTH = 40
_FRAGMENTS_PER_CALL = 256

# A Unicode noncharacter, reserved for internal use.
_SEPARATOR = "\uffff"

# Every four-character sequence of the character classes that tokenizers distinguish.
_PROBE_TEXT = "".join(map("".join, product("sA1.'é \n", repeat=4)))


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """A tokenizer with a bounded fragment cache. Special token strings in the input are encoded as plain text."""

    def __init__(self, tokenizer: Tokenizer, end_id: int) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.add_special_tokens([_SEPARATOR])
        self._tokenizer, self._end_id = tokenizer, end_id
        self._special_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._known: dict[str, bytes] = {}
        self._may_cut = _supports_fragment_encoding(tokenizer)

    def encode(
        self, batches: Batches
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield document ids, token ids and offsets for (doc_id, text) batches, appending the end id to each text."""
        # Each Spark task has only one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for chunk in rebatch_by_text_size(batches, _CHUNK_BYTES):
            ids, offsets = self._encode_texts(chunk["text"])
            yield chunk["doc_id"], np.insert(
                ids, offsets[1:], self._end_id
            ), offsets + np.arange(len(offsets))

    def _encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = from_binary(texts)
        is_boundary = (
            _word_boundary_mask(data)
            if self._may_cut
            else np.zeros(len(data) + 1, np.bool_)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = to_binary(data, boundaries).dictionary_encode()
        encoded = self._look_up(
            fragments.dictionary.view(pa.string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        ids, offsets = from_binary(pa.array(encoded, pa.binary()), TOKEN_DTYPE)
        indices = fragments.indices.to_numpy()
        lengths = np.diff(offsets).take(indices)
        return (
            ids.take(ranges(offsets.take(indices), lengths)),
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, text_offsets)],
        )

    def _look_up(self, fragments: list[str]) -> list[bytes]:
        encoded = list(map(self._known.get, fragments))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        for start in range(0, len(cache_misses), _FRAGMENTS_PER_CALL):
            indices = cache_misses[start : start + _FRAGMENTS_PER_CALL]
            uncached = [fragments[index] for index in indices]
            cache_has_capacity = len(self._known) < _REMEMBERED_FRAGMENTS
            for index, fragment, ids in zip(
                indices, uncached, self._encode_each(uncached)
            ):
                encoded[index] = ids
                if cache_has_capacity and len(fragment) <= _MAX_CACHED_LENGTH:
                    self._known[fragment] = ids
        return encoded

    def _encode_each(self, fragments: list[str]) -> list[bytes]:
        """Encode fragments as one delimited string for speed, or separately if unsafe (e.g. they contain a special token)."""
        concatenated = "".join(fragments)
        if not self._may_cut or any(
            token in concatenated for token in self._special_tokens
        ):
            return [
                ids.tobytes() for ids in self._call(fragments, special_as_text=True)
            ]
        (ids,) = self._call([_SEPARATOR.join(fragments)], special_as_text=False)
        # No real token id ends in byte 0xFF, so the split only matches at the start of a separator.
        ids[ids == self._tokenizer.token_to_id(_SEPARATOR)] = np.iinfo(TOKEN_DTYPE).max
        return ids.tobytes().split(b"\xff" * TOKEN_DTYPE.itemsize)

    def _call(self, texts: list[str], special_as_text: bool) -> list[np.ndarray]:
        self._tokenizer.encode_special_tokens = special_as_text
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, TOKEN_DTYPE) for encoding in encodings]


def broadcast_encoder(
    spark: SparkSession, vocabulary_path: str, end_id: int
) -> PortableBroadcast[Encoder]:
    """Broadcast an encoder (a few megabytes) so that executors do not need access to the vocabulary file."""
    return PortableBroadcast(
        spark, Encoder(Tokenizer.from_file(vocabulary_path), end_id)
    )


def _supports_fragment_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether a text and its fragments pre-tokenize identically. If not, texts must be encoded whole."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    has_added_words = any(
        token.normalized or not token.special for token in added_tokens
    )
    if tokenizer.pre_tokenizer is None or has_added_words:
        return False

    def pre_tokenize(text: str) -> list[str]:
        normalised = (
            text
            if tokenizer.normalizer is None
            else tokenizer.normalizer.normalize_str(text)
        )
        return [
            word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalised)
        ]

    probe = _PROBE_TEXT.encode()
    boundaries = [
        0,
        *np.flatnonzero(_word_boundary_mask(np.frombuffer(probe, np.uint8))),
        len(probe),
    ]
    return pre_tokenize(_PROBE_TEXT) == [
        word
        for start, end in pairwise(boundaries)
        for word in pre_tokenize(probe[start:end].decode())
    ]


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets where adjacent ASCII characters indicate a word boundary."""
    is_visible = (data > ord(" ")) & (data <= ord("~"))
    is_space = data == ord(" ")
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_punctuation = (data >= ord("!")) & (data <= ord("/")) & (data != ord("'"))
    is_boundary = np.zeros(len(data) + 1, np.bool_)
    is_boundary[1:-1] = (
        is_visible[:-1] & (is_space | (data == ord("\n")))[1:]
        | is_letter[:-1] & is_punctuation[1:]
    )
    # 0xC3 to 0xDF are the lead bytes of U+00C0 to U+07FF, a range that contains no whitespace.
    is_boundary[:-2] |= (
        is_space[:-1] & (is_visible | (data >= 0xC3) & (data <= 0xDF))[1:]
    )
    return is_boundary
