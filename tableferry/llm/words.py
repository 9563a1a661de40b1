"""Vectorized tokenization of text batches into flat arrays, avoiding per-word Python loops."""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

# Word character classes. Both match all non-ASCII bytes, so multi-byte characters are never split.
NON_SPACE = r"[^\x20\x09-\x0D]"
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts, where word ``i`` is ``data[starts[i]:ends[i]]``.

    Text ``t`` spans the bytes from ``offsets[t]`` to ``offsets[t + 1]``, and the words from
    ``bounds[t]`` to ``bounds[t + 1]``.
    """

    data: bytes
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, char_class: str = NON_SPACE) -> TokenizedTexts:
        """Tokenize non-null texts into maximal runs of ``char_class``."""
        data, offsets = to_utf8_buffer(texts)
        word_bytes = set(b"".join(re.findall(char_class.encode(), bytes(range(256)))))
        in_word = np.frombuffer(
            data.translate(bytes(byte in word_bytes for byte in range(256))), bool
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~(in_word[:-1] & in_word[1:])
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def values(self) -> pa.Array:
        byte_offsets = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return split_at_offsets(self.data, byte_offsets).take(
            np.arange(0, len(byte_offsets) - 1, 2)
        )

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words and each word's index into them."""
        encoded = self.values().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        vocabulary, word_ids = self.vocabulary()
        return hash_words(to_object_array(vocabulary.cast(pa.large_binary())))[word_ids]

    def run_starts(self, length: int) -> np.ndarray:
        """Return the start index of every n-gram of ``length`` words that fits within one text."""
        remaining = np.repeat(self.bounds[1:], self.counts()) - np.arange(
            len(self.starts)
        )
        return np.flatnonzero(remaining >= length)

    def character_spans(
        self, text_index: int, word_starts, word_ends
    ) -> tuple[list[int], list[int]]:
        """Convert word ranges in one text to code point ranges."""
        start, end = self.offsets[text_index : text_index + 2]
        encoded = np.frombuffer(self.data, np.uint8)[start:end]
        char_offsets = np.flatnonzero((encoded & 0xC0) != 0x80) + start
        byte_starts = self.starts[
            self.bounds[text_index] + np.asarray(word_starts, int)
        ]
        byte_ends = self.ends[self.bounds[text_index] + np.asarray(word_ends, int) - 1]
        return (
            char_offsets.searchsorted(byte_starts).tolist(),
            char_offsets.searchsorted(byte_ends).tolist(),
        )


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes and each text's start offset, plus the final end offset."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def split_at_offsets(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy array of the strings between consecutive byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def to_object_array(values: pa.Array) -> np.ndarray:
    """Convert strings or bytes to Python objects; several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False)


def hash_words(words: Collection[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` values starting at each position, or fewer at the end of the array."""
    combined = hashes.copy()
    for offset in range(1, length):
        combined[:-offset] *= HASH_BASE
        combined[:-offset] += hashes[offset:]
    return combined


def ranges_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def mask_to_ranges(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximal half-open ranges where the mask is true."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def to_list_array(values, offsets: np.ndarray) -> pa.Array:
    """Build a list array with one list per pair of consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(
    matrix: np.ndarray, null_mask: np.ndarray | None = None
) -> pa.Array:
    """Convert each matrix row to a list, with null elements where ``null_mask`` is true."""
    values = pa.array(
        matrix.ravel(), mask=None if null_mask is None else null_mask.ravel()
    )
    return to_list_array(values, np.arange(len(matrix) + 1) * matrix.shape[1])
