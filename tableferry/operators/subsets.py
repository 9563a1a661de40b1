"""Extract referentially consistent subsets of related tables and quarantine invalid rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from tableferry.functions.names import column
from tableferry.operators.joins import skew_join
from tableferry.sinks.catalog import Table
from tableferry.sinks.fanout import OutputTable, fan_out


def semi_join(left_df: DataFrame, right_df: DataFrame, join_key: str) -> DataFrame:
    """Return rows whose join key is in ``right_df``, keeping duplicates. Null keys never match."""
    keys_df = right_df.select(column(join_key)).distinct()
    matched_df = skew_join(
        left_df.filter(column(join_key).isNotNull()), keys_df, [join_key], "left_semi"
    )
    return matched_df.select(*map(column, left_df.columns))


def convert_or_quarantine(
    df: DataFrame,
    conversions: Mapping[str, Column],
    required: Mapping[str, str],
    table: Table,
    quarantine: Table,
) -> None:
    """Convert column types and quarantine rows that fail conversion, in a single pass.

    ``conversions`` replace columns and must return null for invalid values. ``required`` maps each
    ``reject_reason`` to a column that must be non-null after conversion; the first failed check is
    reported. Quarantined rows keep each converted column's source value as ``<column>_original``.
    """
    original_columns = {f"{name}_original": column(name) for name in conversions}
    reject_reason = coalesce(
        *(when(column(name).isNull(), reason) for reason, name in required.items())
    )
    is_rejected = col("reject_reason").isNotNull()
    validated_df = (
        df.withColumns({**conversions, **original_columns})
        .withColumn("reject_reason", reject_reason)
        .withColumns(
            {name: when(is_rejected, column(name)) for name in original_columns}
        )
    )
    fan_out(
        validated_df,
        [(is_rejected, OutputTable(quarantine))],
        rest=OutputTable(table, df.columns),
    )
