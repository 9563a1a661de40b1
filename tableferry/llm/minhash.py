"""Shingle sets, MinHash signatures, and exact and approximate Jaccard similarity checks."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_remove,
    floor,
    lit,
    xxhash64,
    zip_with,
)

from tableferry.llm.batches import map_slices
from tableferry.llm.words import (
    TokenizedTexts,
    to_list_array,
    matrix_to_list_array,
    rolling_hashes,
)

# Probability that the signature check rejects a pair whose similarity is exactly the threshold.
_FALSE_NEGATIVE_RATE = 1e-9
# Every hash function scans a slice's shingles, so they should fit in the CPU cache.
_SLICE_BYTES = 2**18


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for texts whose shingle sets have Jaccard similarity of at least ``min_percent``.

    A shingle is ``shingle_words`` consecutive words (or all words of a shorter text) with A-Z
    lowercased, stored as a 64-bit hash. A pair with similarity s has no matching band with
    probability ``(1 - s ** band_rows) ** bands``: by default 5 in 100 million at the threshold.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 32
    band_rows: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.bands, self.band_rows) < 1:
            raise ValueError("shingle_words, bands and band_rows must be positive")
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must be from 1 to 100")

    def sketches(self, texts: DataFrame) -> DataFrame:
        """Compute ``n_shingles``, ``digest`` and ``signature`` for each ``(doc_id, text)`` row."""
        schema = "doc_id long, n_shingles long, digest binary, signature array<int>"
        return map_slices(texts, self._sketch, schema, _SLICE_BYTES)

    def sets(self, texts: DataFrame) -> DataFrame:
        """Compute the set of ``shingles`` and its ``digest`` for each ``(doc_id, text)`` row."""
        schema = "doc_id long, digest binary, shingles array<long>"
        return map_slices(texts, self._spell_out, schema)

    def buckets(self, signature: Column) -> Column:
        """Return one LSH bucket key per signature band."""
        rows = self.band_rows
        bands = (
            F.slice(signature, band * rows + 1, rows) for band in range(self.bands)
        )
        return array(
            *(xxhash64(lit(band_id), band) for band_id, band in enumerate(bands))
        )

    def signatures_agree(self, left: Column, right: Column) -> Column:
        """Reject only pairs with too few matching MinHash values to plausibly be similar."""
        n_hashes = self.bands * self.band_rows
        threshold = self.min_percent / 100
        binomial_pmf = (
            math.comb(n_hashes, k) * threshold**k * (1 - threshold) ** (n_hashes - k)
            for k in range(n_hashes + 1)
        )
        min_matches = sum(
            cdf <= _FALSE_NEGATIVE_RATE for cdf in accumulate(binomial_pmf)
        )
        return (
            F.size(array_remove(zip_with(left, right, lambda a, b: a == b), False))
            >= min_matches
        )

    def sets_agree(self, left: Column, right: Column) -> Column:
        """Check exact Jaccard similarity, deriving the union size from the intersection size."""
        overlap = F.size(array_intersect(left, right)).cast("long")
        total_size = F.size(left).cast("long") + F.size(right)
        return overlap * (100 + self.min_percent) >= total_size * self.min_percent

    def largest_partner(self, size: Column, max_overlap: Column) -> Column:
        """Return the maximum size of a set similar to one of ``size``, given ``max_overlap``."""
        return floor(max_overlap * (100 + self.min_percent) / self.min_percent) - size

    def _shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = TokenizedTexts.of(pc.ascii_lower(texts))
        hashes = words.hashes()
        length = self.shingle_words
        shingles = rolling_hashes(hashes, length)
        return [
            (
                _sorted_unique(shingles[start : stop - length + 1])
                if stop - start >= length
                else rolling_hashes(hashes[start:stop], length)[:1]
            )
            for start, stop in pairwise(words.bounds.tolist())
        ]

    def _spell_out(self, docs: pa.RecordBatch) -> list:
        sets = self._shingle_sets(docs["text"])
        shingles = to_list_array(
            np.concatenate(sets).view(np.int64), np.cumsum([0, *map(len, sets)])
        )
        return [docs["doc_id"], list(map(_digest, sets)), shingles]

    def _sketch(self, docs: pa.RecordBatch) -> list:
        """Compute MinHash signatures using strongly universal multiply-add-shift hashing."""
        sets = self._shingle_sets(docs["text"])
        sizes = np.array(list(map(len, sets)))
        non_empty = np.flatnonzero(sizes)
        offsets = (np.cumsum(sizes) - sizes)[non_empty]
        keys = np.concatenate(sets) >> np.uint64(32)
        hashed = np.empty_like(keys)
        min_hashes = np.zeros((self.bands * self.band_rows, len(sets)), np.uint64)
        for i, row in enumerate(min_hashes):
            multiplier, addend = np.frombuffer(
                xxhash.xxh3_128_digest(b"%d" % i, self.seed), "<u8"
            )
            np.add(np.multiply(keys, multiplier, out=hashed), addend, out=hashed)
            row[non_empty] = np.minimum.reduceat(hashed, offsets)
        signatures = matrix_to_list_array(
            (min_hashes.T >> np.uint64(32)).astype(np.int32)
        )
        return [docs["doc_id"], sizes, list(map(_digest, sets)), signatures]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))]


def _digest(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())
