"""Profile data skew across read slices and target partitions before running a transfer."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    size,
    spark_partition_id,
    struct,
    transform,
    try_divide,
    when,
)

from tableferry.functions.hashing import row_hash
from tableferry.functions.names import column
from tableferry.functions.values import as_text
from tableferry.operators.partitions import stored_partition_values
from tableferry.plans.slices import PredicateSlices, RangeSlices

# A quantile sketch of this size has a rank error of about 0.02% and uses at most 400 kB.
_QUANTILE_SKETCH_SIZE = 16_384

# 2**14 registers give distinct counts a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14

# The error of a frequent-items sketch is at most 3 * total rows / counters. This many counters per
# potential hot key keep the error below 1/15 of the threshold.
_COUNTERS_PER_HOT_VALUE = 45

_SKETCH_MERGE_TASKS = 256


def slice_profile(df: DataFrame, key: str, num_slices: int) -> DataFrame:
    """Profile an equal-width range split on ``key``, returning one row per non-empty slice."""
    lower, upper, total = df.agg(
        F.min(column(key)), F.max(column(key)), count("*")
    ).first()
    labelled_df = RangeSlices.even(key, lower, upper, num_slices).label(df)
    return labelled_df.groupBy("slice_no").agg(
        count("*").alias("row_count"),
        F.min(column(key)).alias("min_id"),
        F.max(column(key)).alias("max_id"),
        try_divide(count("*"), lit(total)).alias("row_share"),
    )


def slice_sizes(df: DataFrame, slices: PredicateSlices) -> DataFrame:
    """Return the ``slice_no``, ``condition`` and ``row_count`` of each non-empty slice."""
    sizes_df = slices.label(df).groupBy("slice_no").agg(count("*").alias("row_count"))
    condition = lit(slices.conditions())[col("slice_no")]
    return sizes_df.select("slice_no", condition.alias("condition"), "row_count")


def slice_coverage(df: DataFrame, slices: PredicateSlices) -> DataFrame:
    """Count rows by the predicates they match, showing which would be dropped or duplicated."""
    match_columns = {
        f"match_{slice_no}": match for slice_no, match in enumerate(slices.matches())
    }
    matched_slices = array_compact(array(*match_columns))
    num_matches = size(matched_slices)
    verdict = (
        when(num_matches == 0, "lost")
        .when(num_matches == 1, "once")
        .otherwise("repeated")
    )
    return (
        df.withColumns(match_columns)
        .groupBy(*match_columns)
        .agg(count("*").alias("row_count"))
        .select(
            when(num_matches == 0, "none")
            .otherwise(array_join(matched_slices, ","))
            .alias("matched_slices"),
            verdict.alias("verdict"),
            "row_count",
            (col("row_count") * num_matches).alias("rows_delivered"),
        )
    )


def quantile_boundaries(df: DataFrame, key: str, num_slices: int) -> list[int]:
    """Return ``num_slices - 1`` integer key values that split the rows into roughly equal slices.

    Every boundary occurs in the data, and a frequent value may repeat. The list is empty if there
    are no non-null keys. A KLL sketch preserves all 64 bits of an ID, whereas
    ``percentile_approx`` converts to double.
    """
    if num_slices < 2:
        return []
    sketch = kll_sketch_agg_bigint(column(key), _QUANTILE_SKETCH_SIZE)
    merged_sketch = kll_merge_agg_bigint("sketch_0", _QUANTILE_SKETCH_SIZE)
    ranks = lit([i / num_slices for i in range(1, num_slices)])
    (boundaries,) = (
        _partial_sketches(df.filter(column(key).isNotNull()), [sketch])
        .agg(when(count("*") > 0, kll_sketch_get_quantile_bigint(merged_sketch, ranks)))
        .first()
    )
    return boundaries or []


def estimate_partition_cardinality(
    df: DataFrame, candidates: Sequence[Sequence[str]]
) -> DataFrame:
    """Estimate the partition count for each candidate set of partition columns in one scan."""
    stored_df = stored_partition_values(
        df, sorted({name for names in candidates for name in names})
    )
    sketches = (
        hll_sketch_agg(
            row_hash(df.schema[name] for name in names), _DISTINCT_SKETCH_BITS
        )
        for names in candidates
    )
    estimates = (
        struct(
            lit(",".join(names)).alias("partition_columns"),
            hll_sketch_estimate(hll_union_agg(f"sketch_{index}")).alias(
                "estimated_partitions"
            ),
            coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        )
        for index, names in enumerate(candidates)
    )
    merged_df = _partial_sketches(stored_df, sketches).agg(
        array(*estimates).alias("estimates")
    )
    return merged_df.select(inline("estimates"))


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.015
) -> DataFrame:
    """Find each column's values, including null, that occur in about ``min_share`` or more of rows.

    A single scan builds a frequent-items sketch per column, so the long tail of rare keys is never
    shuffled. The estimation error is less than ``min_share / 15`` of the total row count.
    """
    top_k = math.ceil(1 / min_share)
    num_counters = lit(top_k * _COUNTERS_PER_HOT_VALUE)

    def estimate_frequent_items(index: int, name: str) -> Column:
        merged_sketch = call_function(
            "approx_top_k_combine", f"sketch_{index}", num_counters
        )
        return transform(
            call_function("approx_top_k_estimate", merged_sketch, lit(top_k)),
            lambda estimate: struct(
                lit(name).alias("column_name"),
                as_text(estimate["item"], df.schema[name].dataType).alias("key_value"),
                estimate["count"].alias("estimated_rows"),
            ),
        )

    sketches = (
        call_function("approx_top_k_accumulate", column(x), num_counters)
        for x in columns
    )
    return (
        _partial_sketches(df, sketches)
        # Unlike a global aggregate, this returns no row for an empty table, which has no sketch.
        .groupBy(lit(True))
        .agg(
            concat(
                *(estimate_frequent_items(*entry) for entry in enumerate(columns))
            ).alias("frequent"),
            F.sum("row_count").alias("total_rows"),
        )
        .select(inline("frequent"), "total_rows")
        .filter(col("estimated_rows") >= min_share * col("total_rows"))
    )


def _partial_sketches(df: DataFrame, sketches: Iterable[Column]) -> DataFrame:
    """Pre-aggregate ``sketch_0``, ... and ``row_count`` into at most ``_SKETCH_MERGE_TASKS`` rows.

    A global aggregate would send every task's sketches, possibly a million, to a single task.
    """
    sketch_columns = (
        sketch.alias(f"sketch_{index}") for index, sketch in enumerate(sketches)
    )
    merge_bucket = spark_partition_id() % _SKETCH_MERGE_TASKS
    return df.groupBy(merge_bucket).agg(*sketch_columns, count("*").alias("row_count"))
