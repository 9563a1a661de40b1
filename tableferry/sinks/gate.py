"""Schema validation against a target table. Checks use only metadata and run before any write."""

from collections.abc import Sequence

from pyspark.sql.types import StructField, StructType

from tableferry.errors import SchemaMismatch, TargetMissing
from tableferry.sinks.catalog import Table
from tableferry.sinks.staging import exists_or_restore


def missing_fields(source_schema: StructType, table: Table) -> list[StructField]:
    """Return source fields missing from an existing target, by exact name and ignoring types."""
    if not table.exists():
        return []
    target_columns = set(table.read().columns)
    return [field for field in source_schema if field.name not in target_columns]


def check_columns(
    source_schema: StructType, table: Table, check_types: bool = False
) -> None:
    """Validate that an existing target has every source column, optionally checking types.

    Extra target columns are allowed.
    """
    if missing := missing_fields(source_schema, table):
        raise SchemaMismatch(
            f"{table} lacks columns: {', '.join(field.name for field in missing)}"
        )
    if check_types and table.exists():
        target_types = dict(table.read().dtypes)
        source_types = {
            field.name: field.dataType.simpleString() for field in source_schema
        }
        if mismatched := [
            name for name, dtype in source_types.items() if dtype != target_types[name]
        ]:
            details = (
                f"{name} is {target_types[name]}, not {source_types[name]}"
                for name in mismatched
            )
            raise SchemaMismatch(f"in {table}, {'; '.join(details)}")


def check_exists(table: Table) -> None:
    """Raise if the table is missing and cannot be restored from an interrupted swap."""
    if not exists_or_restore(table):
        raise TargetMissing(f"{table} doesn't exist")


def check_partitioning(
    partition_by: Sequence[str], actual: Sequence[str], table: Table
) -> None:
    """Validate that the requested partition columns match the table's."""
    if _lowercase_names(partition_by) != _lowercase_names(actual):
        raise SchemaMismatch(
            f"{table} is partitioned by {list(actual)}, not {list(partition_by)}"
        )


def check_same_columns(
    source_columns: Sequence[str], target_columns: Sequence[str], table: Table
) -> None:
    """Validate that source and target have the same column names, ignoring order and case."""
    if sorted(_lowercase_names(source_columns)) != sorted(
        _lowercase_names(target_columns)
    ):
        raise SchemaMismatch(
            f"{table} has columns {list(target_columns)}, not {list(source_columns)}"
        )


def selected_partition_columns(
    columns: Sequence[str], partition_by: Sequence[str]
) -> list[str]:
    """Resolve partition columns to their casing in ``columns``, raising if any is missing."""
    column_lookup = dict(zip(_lowercase_names(columns), columns))
    if missing := [name for name in partition_by if name.lower() not in column_lookup]:
        raise SchemaMismatch(f"partition columns aren't selected: {', '.join(missing)}")
    return [column_lookup[name] for name in _lowercase_names(partition_by)]


def _lowercase_names(names: Sequence[str]) -> list[str]:
    return [name.lower() for name in names]
