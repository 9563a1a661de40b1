"""Compute corpus-wide sums by key and return them to each block that contains the key.

Shuffling one row per n-gram would cost several times the size of the text. Instead, each block
pre-aggregates its keys and sends one packed row to each shard, a range of the 64-bit key space.
Keys are hashes and appear once per block, so frequent words don't skew the shards. Replies
preserve the key order of the request, so they omit the keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tableferry.llm.batches import arrow_schema, as_table

REQUEST_SCHEMA = "block long, shard int, keys binary, columns array<binary>"
_REPLY_SCHEMA = "block long, shard int, columns array<binary>, seen long, once long, twice long, total long"


class KeyGroups(NamedTuple):
    """Sorted distinct keys, the index of each key's first occurrence, and the inverse indices."""

    keys: np.ndarray
    firsts: np.ndarray
    places: np.ndarray


def group(hashes: np.ndarray) -> KeyGroups:
    """Group hashes like ``np.unique``, but about twice as fast by sorting values, not indices.

    The low bits of each hash are replaced with its index before sorting. This orders all but the
    few hashes that differ only in those bits, and a stable sort fixes the rest in linear time.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    tagged = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    tagged.sort()
    order = (tagged & index_mask).view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = order[sorted_hashes.argsort(kind="stable")]
        sorted_hashes = hashes[order]
    is_group_start = np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
    inverse = np.empty(len(hashes), np.int32)
    inverse[order] = np.cumsum(is_group_start, dtype=np.int32) - 1
    return KeyGroups(sorted_hashes[is_group_start], order[is_group_start], inverse)


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers with zstd after splitting them into byte planes."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    return bytes([width]) + zstandard.compress(np.ascontiguousarray(planes), 1)


def unpack(packed: bytes) -> np.ndarray:
    width = packed[0]
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        width, -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.view("<i8").ravel()


def build_requests(
    block: int, keys: np.ndarray, columns: Sequence[np.ndarray], n_shards: int
) -> list:
    """Partition a block's sorted, distinct keys and values by shard, as ``REQUEST_SCHEMA`` columns."""
    shard_ids = (keys >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)
    bounds = [0, *(np.flatnonzero(np.diff(shard_ids)) + 1), len(keys)]
    parts = [slice(start, end) for start, end in zip(bounds, bounds[1:])]
    return [
        [block] * len(parts),
        [int(shard_ids[part.start]) for part in parts],
        [pack(np.diff(keys[part], prepend=np.uint64(0))) for part in parts],
        [[pack(column[part]) for column in columns] for part in parts],
    ]


def aggregate_requests(requests: DataFrame) -> DataFrame:
    """Sum each column by key and return one reply per request.

    A key with a positive sum in the first column is *owned* by exactly one of the blocks that
    contain it, so distinct keys can be counted across blocks. Each reply also summarizes its owned
    keys: how many are ``seen``, how many occur exactly ``once`` or ``twice``, and their ``total``.
    """
    schema = arrow_schema(_REPLY_SCHEMA)
    return requests.groupBy("shard").applyInArrow(
        lambda shard: _build_replies(schema, shard), _REPLY_SCHEMA
    )


def read_replies(replies: pa.Table) -> list[np.ndarray]:
    """Return one block's summed columns in key order, followed by a mask of the keys it owns."""
    rows = replies.sort_by("shard")["columns"].to_pylist()
    *sums, is_owned = (
        np.concatenate([unpack(part) for part in column]) for column in zip(*rows)
    )
    return [*sums, is_owned.astype(bool)]


def _build_replies(schema: pa.Schema, requests: pa.Table) -> pa.Table:
    # Sort so that a retried task assigns the same owners regardless of input row order.
    requests = requests.sort_by("block")
    keys = [np.cumsum(unpack(deltas)) for deltas in requests["keys"].to_pylist()]
    split_points = np.cumsum([len(part) for part in keys])[:-1]
    distinct_keys, first_indices, inverse = group(np.concatenate(keys).view(np.uint64))
    sums = []
    for column in zip(*requests["columns"].to_pylist()):
        key_totals = np.zeros(len(distinct_keys), np.int64)
        np.add.at(
            key_totals, inverse, np.concatenate([unpack(part) for part in column])
        )
        sums.append(key_totals[inverse])
    is_owned = np.zeros(len(inverse), bool)
    is_owned[first_indices] = sums[0][first_indices] > 0
    by_request = zip(*(np.split(column, split_points) for column in (*sums, is_owned)))
    owned_counts = np.split(sums[0] * is_owned, split_points)
    columns = [
        requests["block"].combine_chunks(),
        requests["shard"].combine_chunks(),
        [[pack(part) for part in parts] for parts in by_request],
        [np.count_nonzero(part) for part in owned_counts],
        [np.count_nonzero(part == 1) for part in owned_counts],
        [np.count_nonzero(part == 2) for part in owned_counts],
        [part.sum() for part in owned_counts],
    ]
    return as_table(columns, schema)
