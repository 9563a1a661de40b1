"""Joins and per-key aggregations that tolerate heavily skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    octet_length,
    struct,
)

from tableferry.functions.hashing import row_digest, row_hash
from tableferry.functions.names import column, quote

# Broadcast thresholds, checked against the measured size of the data.
BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 32 * 2**20


def skew_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split a hot key across tasks.

    Spark splits a skewed join partition only if both inputs come directly from a shuffle and
    nothing downstream relies on the join's partitioning. An aggregate or another join on the same
    key, before or after, silently disables this. Wrapping the keys in an identity expression that
    is opaque to the planner keeps it enabled, and costs nothing when a small side is broadcast.
    """

    def mask_partitioning(input_df: DataFrame) -> DataFrame:
        return input_df.withColumns(
            {key: greatest(column(key), column(key)) for key in keys}
        )

    return mask_partitioning(
        mask_partitioning(df).join(mask_partitioning(lookup), list(keys), how)
    )


def shuffled_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``skew_join`` as a sort-merge join, for when both sides grow with the data.

    By default, Spark decides whether to broadcast from file sizes. Repeated strings can be 100x
    larger in memory than on disk, so it could collect millions of rows to the driver.
    """
    return skew_join(df, lookup.hint("merge"), keys, how)


def broadcast_if_small(
    lookup: DataFrame, max_rows: int = BROADCAST_ROWS, max_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Broadcast a lookup if its row count and size as text, measured on the executors, are small.

    A lookup over either limit is returned unchanged, for a shuffle join. The join evaluates the
    lookup again, so materialize it first if it is expensive to compute.
    """
    size_bytes = coalesce(F.sum(octet_length(struct("*").cast("string"))), lit(0))
    (is_small,) = lookup.select(
        (count("*") <= max_rows) & (size_bytes <= max_bytes)
    ).first()
    return broadcast(lookup) if is_small else lookup


def null_safe_join_condition(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[Column]:
    """Build a join condition on ``keys`` that treats nulls as equal."""
    return [left[quote(key)].eqNullSafe(right[quote(key)]) for key in keys]


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest full row for each key by ``order_by``, with nulls sorting lowest.

    Ties are broken by the remaining columns in schema order, so the result is deterministic. Using
    an aggregate rather than a window means each task shuffles only one row per key.
    """
    tiebreakers = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_row = F.max(struct(*map(column, (*order_by, *tiebreakers)))).alias(
        "latest_row"
    )
    latest_df = df.groupBy(*map(column, keys)).agg(latest_row)
    return latest_df.select(*map(column, keys), "latest_row.*").select(
        *map(column, df.columns)
    )


def deduplicate_and_select(
    df: DataFrame, *output_columns: str, gather_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate rows on all columns, then select ``output_columns``.

    The other columns are only needed to distinguish rows, so their digest is shuffled instead of
    their values. Duplicates are removed map-side before the shuffle.

    ``gather_by`` repartitions by a subset of the output columns, so a subsequent aggregation on them
    needs no extra shuffle. Duplicates are then removed only after the shuffle.
    """
    other_fields = [field for field in df.schema if field.name not in output_columns]
    columns = [column(name) for name in output_columns]
    hashed_df = df.select(*columns, *row_digest(other_fields))
    if gather_by:
        hashed_df = hashed_df.repartition(*map(column, gather_by))
    return hashed_df.distinct().select(*columns)


def find_new_rows(
    incoming: DataFrame, existing: DataFrame, max_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Return the distinct rows of ``incoming`` that are not in ``existing``, with nulls equal.

    If ``incoming`` is small, its row hashes are broadcast to filter out non-matching existing rows
    before the shuffle. Either way, the remaining rows are compared exactly in a single shuffle.
    """
    incoming = incoming.to(existing.schema)
    if incoming.count() <= max_rows:
        hash_expr = row_hash(existing.schema)
        incoming_hashes = broadcast(incoming.select(hash_expr.alias("arrived_mark")))
        existing = existing.join(
            incoming_hashes, hash_expr == col("arrived_mark"), "left_semi"
        )
    combined_df = incoming.withColumn("is_new", lit(True)).union(
        existing.withColumn("is_new", lit(False))
    )
    flagged_df = combined_df.groupBy(*map(column, existing.columns)).agg(
        bool_and("is_new").alias("is_new")
    )
    return flagged_df.filter("is_new").drop("is_new")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
