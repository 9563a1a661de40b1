"""Hash expressions for comparing, partitioning and sampling rows."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    count,
    lit,
    pmod,
    sha2,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import StructField

from tableferry.functions.names import column
from tableferry.functions.values import serialize_nested

_LANE_BITS = 16
_SAMPLE_BUCKETS = 1_000_000


def row_hash(fields: Iterable[StructField], seed: int = 0) -> Column:
    """Return a 64-bit hash of the given columns.

    Spark's hash skips nulls, so each value is prefixed with an is-null flag. Nested values are
    hashed as JSON, which keeps their nulls distinguishable.
    """
    inputs = (
        expr
        for field in fields
        for expr in (column(field.name).isNull(), serialize_nested(field))
    )
    return xxhash64(lit(seed), *inputs)


def row_digest(fields: Sequence[StructField]) -> list[Column]:
    """Return a 128-bit row hash as two 64-bit columns, making accidental collisions negligible."""
    return [row_hash(fields, seed).alias(f"digest_{seed}") for seed in (1, 2)]


def content_fingerprint(fields: Sequence[StructField]) -> Column:
    """Return an aggregate checksum that matches for groups with the same multiset of rows.

    Row digests are summed, so the result is independent of row order and file layout but sensitive
    to duplicates (which would cancel out under XOR). Summing in 16-bit lanes avoids overflowing
    64-bit integers for up to 2**47 rows.
    """
    lane_sums = [
        F.sum(shiftright(digest_part, shift).bitwiseAND(2**_LANE_BITS - 1))
        for digest_part in row_digest(fields)
        for shift in range(0, 64, _LANE_BITS)
    ]
    return sha2(concat_ws(":", count("*"), *lane_sums), 256)


def in_sample(key: Column, fraction: float, seed: int) -> Column:
    """Return whether a key is in a deterministic sample, based on a hash of the key and seed."""
    bucket = pmod(xxhash64(lit(seed), key), _SAMPLE_BUCKETS)
    return key.isNotNull() & (bucket < fraction * _SAMPLE_BUCKETS)
