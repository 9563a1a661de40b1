"""Write to catalog tables. Each write scans its input once and counts rows in the same pass."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tableferry.errors import SchemaMismatch, TargetExists
from tableferry.functions.names import quote
from tableferry.plans.spec import WriteMode
from tableferry.sinks import gate
from tableferry.sinks.catalog import Table
from tableferry.sinks.formats import with_format_checks
from tableferry.sinks.spreading import counted_write
from tableferry.sinks.staging import exists_or_restore, replacing
from tableferry.workspace import scratch_space

# insertInto ignores this setting as a writer option and would overwrite the whole table.
_OVERWRITE_MODE_KEY = "spark.sql.sources.partitionOverwriteMode"


class RowCounts(NamedTuple):
    """Rows read and written. The counts differ only when ignore mode skips an existing target."""

    read: int
    written: int


def write_table(
    rows: DataFrame,
    table: Table,
    mode: WriteMode | str | None = WriteMode.OVERWRITE,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> RowCounts:
    """Write a snappy-compressed catalog table, creating the table and its database if needed.

    If the table exists, overwrite replaces its data, schema and partitioning; append inserts by
    column name; ignore skips the write; error raises. A failed write leaves the table unchanged.
    """
    mode = WriteMode.parse(mode)
    partition_by = gate.selected_partition_columns(rows.columns, partition_by)
    keep_existing = mode is not WriteMode.OVERWRITE
    if not (exists_or_restore(table) and keep_existing):
        ordered_columns = [
            name for name in rows.columns if name not in partition_by
        ] + partition_by
        with replacing(
            table, rows.schema, partition_by, file_format, keep_existing
        ) as staging_table:
            count = _insert(
                rows.selectExpr(*map(quote, ordered_columns)),
                staging_table,
                partition_by,
            )
        return RowCounts(count, count)
    check_write(rows.columns, table, mode, partition_by)
    if mode is WriteMode.IGNORE:
        return RowCounts(rows.count(), 0)
    count = _insert(align_columns(rows, table), table, partition_by)
    return RowCounts(count, count)


def check_write(
    columns: Sequence[str],
    table: Table,
    mode: WriteMode,
    partition_by: Sequence[str] = (),
) -> None:
    """Run the same validation as ``write_table`` without writing any data."""
    gate.selected_partition_columns(columns, partition_by)
    if mode is WriteMode.ERROR and table.exists():
        raise TargetExists(f"{table} exists already")
    if mode is WriteMode.APPEND and table.exists():
        gate.check_partitioning(partition_by, table.layout().partition_by, table)
        gate.check_same_columns(columns, table.read().columns, table)


def insert_into(rows: DataFrame, table: Table, overwrite: bool = False) -> int:
    """Insert by position into an existing table, keeping its definition, and return the row count.

    ``overwrite`` replaces only the partitions present in ``rows``, or all data if the table is
    unpartitioned. Pass ``align_columns(rows, table)`` to match columns by name.
    """
    gate.check_exists(table)
    schema = table.read().schema
    layout = table.layout()
    if len(rows.columns) != len(schema):
        raise SchemaMismatch(
            f"{table} has {len(schema)} columns, not {len(rows.columns)}"
        )
    rows = rows.toDF(*schema.names)
    if not overwrite:
        return _insert(rows, table, layout.partition_by)
    return (
        replace_partitions(rows, table) if layout.partition_by else rewrite(rows, table)
    )


def rewrite(rows: DataFrame, table: Table) -> int:
    """Overwrite a table's data, matching columns by name and keeping its definition and properties.

    ``rows`` may be derived from the table itself. External and bucketed tables cannot be swapped,
    so they are overwritten in place from a copy materialized in shared scratch space.
    """
    rows = align_columns(rows, table)
    layout = table.layout()
    if layout.external or layout.bucketed:
        with scratch_space(table.spark, outlives_errors=True) as scratch:
            return _insert(
                scratch.keep(rows), table, layout.partition_by, overwrite="static"
            )
    definition = table.read().schema, layout.partition_by, layout.file_format
    options = {name: value for name, value in layout.options.items() if name != "path"}
    with replacing(table, *definition, options=options) as staging_table:
        staging_table.set_properties(table.properties())
        return _insert(rows, staging_table, layout.partition_by)


def replace_partitions(rows: DataFrame, table: Table, gather: bool = True) -> int:
    """Overwrite only the partitions present in ``rows``, matching columns by name.

    Set ``gather=False`` to skip the rebalance shuffle when writing only one or two partitions.
    """
    gate.check_exists(table)
    if not (partition_by := table.layout().partition_by):
        raise SchemaMismatch(f"{table} has no partitions to replace")
    return _insert(
        align_columns(rows, table),
        table,
        partition_by if gather else (),
        overwrite="dynamic",
    )


def create_if_absent(
    schema: StructType,
    table: Table,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> bool:
    """Create an empty table from ``schema`` if it doesn't exist. Return whether it was created."""
    if exists_or_restore(table):
        return False
    table.create(
        schema, gate.selected_partition_columns(schema.names, partition_by), file_format
    )
    return True


def align_columns(rows: DataFrame, table: Table) -> DataFrame:
    """Reorder columns to match the table, raising if the column sets differ."""
    target_columns = table.read().columns
    gate.check_same_columns(rows.columns, target_columns, table)
    return rows.selectExpr(*map(quote, target_columns))


def _insert(
    rows: DataFrame,
    table: Table,
    gather_by: Sequence[str],
    overwrite: str | None = None,
) -> int:
    """Insert rows by position and return the row count.

    ``overwrite`` is ``dynamic`` to replace the affected partitions or ``static`` to replace all.
    """
    count = counted_write(
        with_format_checks(rows, table.layout().file_format),
        lambda writer: writer.insertInto(table.identifier, overwrite is not None),
        gather_by,
        {_OVERWRITE_MODE_KEY: overwrite} if overwrite else {},
    )
    table.refresh()
    return count
