"""Source table profiling, to help choose keys, data types and a refresh window."""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    inline,
    isnotnull,
    length,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import StringType

from tableferry.functions.hashing import row_digest
from tableferry.functions.names import column
from tableferry.functions.values import as_text, serialize_nested
from tableferry.session import session_with, small_frame

# Enough shuffle partitions to keep each one small; adaptive execution coalesces them into tasks.
_MIN_BUCKETS = 1000

_TASK_BYTES = "8m"


def profiling_session(spark: SparkSession) -> SparkSession:
    """Return a copy of the session tuned for reading a large table for ``profile_columns``.

    A task keeps every distinct value it sees in memory, which can take 50x its input size. That is
    gigabytes at Spark's default partition sizes, so this session uses more, smaller tasks. File
    splits are determined by the session that reads the files and can't be changed afterwards.
    """
    num_partitions = max(
        _MIN_BUCKETS, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    settings = {
        "spark.sql.files.maxPartitionBytes": _TASK_BYTES,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _TASK_BYTES,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
    }
    return session_with(spark, settings)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row, null and exact distinct counts, min, max and max string length.

    The source is scanned once, regardless of the number of columns. Values are counted in their
    native type before the shuffle, and only the min and max are converted to strings. Nested values
    are profiled as JSON. Read large tables in a ``profiling_session`` to limit task memory.
    """
    flat_df = df.select(
        *(serialize_nested(field).alias(field.name) for field in df.schema)
    )
    dtypes = dict.fromkeys(field.dataType for field in flat_df.schema)
    # Unpivot into one value column per data type; each cell populates only the one for its type.
    value_columns = {f"value_{index}": dtype for index, dtype in enumerate(dtypes)}

    def build_cell_struct(name: str) -> Column:
        column_type = flat_df.schema[name].dataType
        values = (
            (column(name) if dtype == column_type else lit(None).cast(dtype)).alias(
                value_col
            )
            for value_col, dtype in value_columns.items()
        )
        return struct(lit(name).alias("column_name"), *values)

    def aggregate_as_text(agg_func: Callable[[str], Column]) -> Column:
        return coalesce(
            *(
                as_text(agg_func(value_col), dtype)
                for value_col, dtype in value_columns.items()
            )
        )

    unpivoted_df = flat_df.select(
        inline(array(*map(build_cell_struct, flat_df.columns)))
    )
    value_counts = unpivoted_df.groupBy(*unpivoted_df.columns).agg(
        count("*").alias("copies")
    )
    placeholder_rows = [(name, 0) for name in flat_df.columns]
    placeholder_df = small_frame(
        df.sparkSession, placeholder_rows, "column_name string, copies bigint"
    )
    has_value = reduce(operator.or_, map(isnotnull, value_columns))
    string_columns = [
        value_col
        for value_col, dtype in value_columns.items()
        if isinstance(dtype, StringType)
    ]
    return (
        value_counts.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum(when(has_value, 0).otherwise(col("copies"))).alias("null_count"),
            count_if(has_value).alias("distinct_count"),
            aggregate_as_text(F.min).alias("min_value"),
            aggregate_as_text(F.max).alias("max_value"),
            F.max(length(coalesce(*string_columns, lit(None).cast("string")))).alias(
                "max_length"
            ),
        )
    )


def find_duplicate_keys(df: DataFrame, key: str, version_col: str) -> DataFrame:
    """Find duplicate keys and report whether keeping the latest version would resolve them.

    ``kind`` is ``exact_repeat`` if all rows are identical, ``revised`` if one distinct row has the
    latest version, and ``ambiguous`` if several do. Null versions sort oldest. Rows are compared by
    a digest of the remaining columns to avoid shuffling long strings.
    """
    other_fields = [
        field for field in df.schema if field.name not in (key, version_col)
    ]
    distinct_rows = (
        df.filter(column(key).isNotNull())
        .groupBy(column(key), column(version_col), *row_digest(other_fields))
        .agg(count("*").alias("form_copies"))
    )
    version_stats = distinct_rows.groupBy(column(key), column(version_col)).agg(
        F.sum("form_copies").alias("copies"), count("*").alias("forms")
    )
    latest_distinct_count = coalesce(
        max_by("forms", column(version_col)), F.sum("forms")
    )
    duplicate_kind = (
        when(F.sum("forms") == 1, "exact_repeat")
        .when(latest_distinct_count == 1, "revised")
        .otherwise("ambiguous")
    )
    return (
        version_stats.groupBy(column(key))
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum("forms").alias("version_count"),
            F.max(column(version_col)).alias(f"last_{version_col}"),
            duplicate_kind.alias("kind"),
        )
        .filter(col("row_count") > 1)
    )


def arrival_lag(df: DataFrame, event_date_col: str, written_at_col: str) -> DataFrame:
    """Return the distribution of days from event to write, with the cumulative share of rows.

    The cumulative window sees one row per lag value, so its size is bounded by the date range.
    """
    lag = datediff(column(written_at_col).cast("date"), column(event_date_col))
    window = Window.partitionBy(col("lag_days").isNull())
    cumulative_share = F.sum("row_count").over(window.orderBy("lag_days")) / F.sum(
        "row_count"
    ).over(window)
    return (
        df.groupBy(lag.alias("lag_days"))
        .agg(
            count("*").alias("row_count"),
            count_distinct(column(event_date_col)).alias("date_count"),
        )
        .withColumn(
            "covered_share", when(col("lag_days").isNotNull(), cumulative_share)
        )
    )
