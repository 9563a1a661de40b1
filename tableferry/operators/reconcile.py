"""Source-to-target reconciliation, from cheap partition totals to column-level differences.

The two sides are unioned and aggregated rather than joined. This needs a single shuffle of partial
aggregates, is null-safe, and avoids join fan-out on duplicate keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tableferry.functions.hashing import content_fingerprint
from tableferry.functions.names import column
from tableferry.functions.values import as_text, sum_amounts


def compare_partition_totals(
    source: DataFrame, target: DataFrame, partition_by: Sequence[str], amount_col: str
) -> DataFrame:
    """Compare row counts and the sum of a decimal column per partition, adding a ``verdict``."""
    scale = source.schema[amount_col].dataType.scale
    side_filters = {"source": col("is_source"), "target": ~col("is_source")}
    counts = (
        count_if(condition).alias(f"{side}_rows")
        for side, condition in side_filters.items()
    )
    amounts = coalesce(column(amount_col), lit(0))
    sums = (
        sum_amounts(when(condition, amounts).otherwise(0), scale).alias(
            f"{side}_amount"
        )
        for side, condition in side_filters.items()
    )
    verdict = (
        when(col("target_rows") == 0, "missing_in_target")
        .when(col("source_rows") == 0, "only_in_target")
        .when(col("source_rows") != col("target_rows"), "count_differs")
        .when(col("source_amount") != col("target_amount"), "amount_differs")
        .otherwise("matched")
    )
    return (
        _union_source_and_target(source, target, [*partition_by, amount_col])
        .groupBy(*map(column, partition_by))
        .agg(*counts, *sums)
        .withColumn("verdict", verdict)
    )


def compute_partition_checksums(
    df: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    """Compute the ``row_count`` and content ``checksum`` of each partition.

    Each side can compute this where its data is stored and send only the result. Checksums are
    comparable when both sides have the same column names and types, regardless of column order.
    """
    fields = [df.schema[name] for name in sorted(df.columns)]
    return df.groupBy(*map(column, partition_by)).agg(
        count("*").alias("row_count"), content_fingerprint(fields).alias("checksum")
    )


def compare_partition_checksums(
    source: DataFrame, target: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    """Return both sides' row counts and checksums per partition, with a ``matched`` flag."""
    checksums = _union_source_and_target(
        compute_partition_checksums(source, partition_by),
        compute_partition_checksums(target, partition_by),
        [*partition_by, "row_count", "checksum"],
    )
    aggregates = []
    for side, condition in {
        "source": col("is_source"),
        "target": ~col("is_source"),
    }.items():
        aggregates += [
            F.sum(when(condition, col("row_count")).otherwise(0)).alias(f"{side}_rows"),
            F.max(when(condition, col("checksum"))).alias(f"{side}_checksum"),
        ]
    matched = col("source_checksum").eqNullSafe(col("target_checksum"))
    return (
        checksums.groupBy(*map(column, partition_by))
        .agg(*aggregates)
        .withColumn("matched", matched)
    )


def row_differences(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between source and target, with both counts."""
    return (
        _union_source_and_target(source, target, source.columns)
        .groupBy(*map(column, source.columns))
        .agg(
            count_if("is_source").alias("source_copies"),
            count_if(~col("is_source")).alias("target_copies"),
        )
        .filter(col("source_copies") != col("target_copies"))
    )


def column_mismatches(
    source: DataFrame,
    target: DataFrame,
    key: str,
    version_col: str,
    compare_columns: Sequence[str],
) -> DataFrame:
    """Return one row per mismatched column for keys on both sides, with both values as strings.

    Each side's latest row per key is compared, ordered by ``version_col`` then ``compare_columns``.
    """
    row_struct = struct(*map(column, (version_col, *compare_columns)))
    latest_df = (
        _union_source_and_target(source, target, [key, version_col, *compare_columns])
        .filter(column(key).isNotNull())
        .groupBy(column(key))
        .agg(
            F.max(when(col("is_source"), row_struct)).alias("source_row"),
            F.max(when(~col("is_source"), row_struct)).alias("target_row"),
        )
        .filter(col("source_row") != col("target_row"))
    )

    def diff_column(name: str) -> Column:
        source_value = col("source_row")[name]
        target_value = col("target_row")[name]
        mismatch = struct(
            lit(name).alias("column_name"),
            as_text(source_value, source.schema[name].dataType).alias("source_value"),
            as_text(target_value, source.schema[name].dataType).alias("target_value"),
        )
        return when(~source_value.eqNullSafe(target_value), mismatch)

    return latest_df.select(
        column(key), inline(array_compact(array(*map(diff_column, compare_columns))))
    )


def find_orphan_keys(
    children: DataFrame,
    copied_parents: DataFrame,
    source_parents: DataFrame,
    key: str,
    selected: Column,
    totals: Sequence[Column],
) -> DataFrame:
    """Return one row for each foreign key in ``children`` that is missing from ``copied_parents``.

    ``cause`` is ``not_copied`` if a source parent matches the transfer's filter ``selected``,
    ``filtered_out`` if none does, and null if the source has no such parent. All three inputs are
    reduced to one row per key before joining, so hot keys cause neither skew nor fan-out.
    """
    child_totals = (
        children.filter(column(key).isNotNull()).groupBy(column(key)).agg(*totals)
    )
    cause = when(bool_or(selected), "not_copied").otherwise("filtered_out")
    causes = source_parents.groupBy(column(key)).agg(cause.alias("cause"))
    copied_keys = copied_parents.select(column(key)).distinct()
    return child_totals.join(copied_keys, [key], "left_anti").join(
        causes, [key], "left"
    )


def _union_source_and_target(
    source: DataFrame, target: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    columns = [column(name) for name in column_names]
    return source.select(*columns, lit(True).alias("is_source")).union(
        target.select(*columns, lit(False))
    )
