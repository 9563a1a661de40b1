"""Target table maintenance: schema evolution, partition recovery and metadata reports."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, col, count, count_if, lit
from pyspark.sql.types import StructField, StructType

from tableferry.functions.names import column, quote
from tableferry.operators.joins import union_all
from tableferry.plans.spec import WriteMode
from tableferry.session import small_frame
from tableferry.sinks import gate
from tableferry.sinks.catalog import Table
from tableferry.sinks.writes import align_columns, insert_into, write_table

log = logging.getLogger(__name__)


def append_with_schema_evolution(
    df: DataFrame, table: Table, allow_new_columns: bool = False
) -> list[str]:
    """Append to an existing table by column name and return the names of any added columns.

    With ``allow_new_columns``, new columns are added after the existing ones, using the incoming
    types. Otherwise the transfer is rejected with an error that lists them.
    """
    gate.check_exists(table)
    if not allow_new_columns:
        gate.check_columns(df.schema, table)
    new_fields = gate.missing_fields(df.schema, table)
    new_columns = [field.name for field in new_fields]
    gate.check_same_columns(df.columns, table.read().columns + new_columns, table)
    if new_fields:
        log.warning(
            "%s lacks columns %s, which are being added", table, ", ".join(new_columns)
        )
        _add_columns(table, new_fields)
    insert_into(align_columns(df, table), table)
    return new_columns


def recover_partitions(table: Table) -> DataFrame:
    """Register partition directories under a table's location without modifying data files.

    Returns one row per registered partition, with its values, whether this call ``recovered`` it,
    and the ``row_count`` visible to readers.
    """
    partitions_before_df = table.partitions()
    table.register_partitions()
    partition_columns = [column(name) for name in partitions_before_df.columns]
    dfs_by_origin = {
        "before": partitions_before_df,
        "after": table.partitions(),
        "rows": table.read(),
    }
    tagged_df = union_all(
        df.select(*partition_columns, lit(origin).alias("seen_in"))
        for origin, df in dfs_by_origin.items()
    )
    return tagged_df.groupBy(*partition_columns).agg(
        bool_and(col("seen_in") != "before").alias("recovered"),
        count_if(col("seen_in") == "rows").alias("row_count"),
    )


def describe_columns(tables: Sequence[Table]) -> DataFrame:
    """Return one row per column with its catalog definition and its table's row count."""
    definitions = []
    for table in tables:
        partition_by = table.layout().partition_by
        definitions += [
            (table.name, name, ordinal, data_type, name in partition_by)
            for ordinal, (name, data_type) in enumerate(table.read().dtypes, start=1)
        ]
    columns_df = small_frame(
        tables[0].spark,
        definitions,
        "table_name string, column_name string, ordinal int, data_type string, "
        "is_partition boolean",
    )
    row_counts_df = totals_by_name(
        {table.name: table.read().select() for table in tables},
        "table_name",
        "table_rows",
    )
    return columns_df.join(row_counts_df, "table_name")


def totals_by_name(
    dfs_by_name: Mapping[str, DataFrame],
    name_column: str,
    count_column: str,
    *aggregates: Column,
) -> DataFrame:
    """Return the row count and ``aggregates`` for each named DataFrame, including empty ones.

    The DataFrames must have the same columns, and the aggregates must ignore nulls, as most do.
    """
    combined_df = union_all(
        df.withColumns({name_column: lit(name), "is_row": lit(True)})
        for name, df in dfs_by_name.items()
    )
    names_df = small_frame(
        combined_df.sparkSession, zip(dfs_by_name), f"{quote(name_column)} string"
    )
    return (
        combined_df.unionByName(names_df, allowMissingColumns=True)
        .groupBy(name_column)
        .agg(count("is_row").alias(count_column), *aggregates)
    )


def _add_columns(table: Table, fields: Sequence[StructField]) -> None:
    """Add columns to a table's schema in place, falling back to a full rewrite.

    The Hive metastore rejects adding a type that Hive does not support, such as ``timestamp_ntz``,
    to a table that has only Hive-compatible types.
    """
    try:
        table.add_columns(fields)
    except AnalysisException as error:
        if "types incompatible" not in str(error):
            raise
        log.warning("The catalog can't extend %s in place, so it is rewritten", table)
        existing_df, layout = table.read(), table.layout()
        evolved_df = existing_df.to(
            StructType([*existing_df.schema, *fields]).toNullable()
        )
        write_table(
            evolved_df,
            table,
            WriteMode.OVERWRITE,
            layout.partition_by,
            layout.file_format,
        )
