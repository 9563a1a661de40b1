"""Appends that are safe to retry after a crash or to run concurrently with other writers.

Rows are staged in a hidden directory under the table's location, which readers ignore, and then
renamed into the table, with each new partition moved as a whole. Data is written only once. The
table's partitions must be stored under its location, which is the default.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tableferry.errors import SchemaMismatch, TargetReplacedError
from tableferry.sinks import gate
from tableferry.sinks.catalog import StorageLayout, Table
from tableferry.sinks.formats import with_format_checks
from tableferry.sinks.spreading import counted_write
from tableferry.sinks.writes import align_columns, create_if_absent
from tableferry.storage import StoragePath

_DELIVERIES_FOLDER = ".deliveries"


def append_once(
    rows: DataFrame,
    table: Table,
    key: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> int:
    """Append by column name, at most once per idempotency ``key``, and return the row count.

    A retry commits any remaining staged files without rereading the source, so rows are appended
    exactly once regardless of where the first call was interrupted. The emptied staging directory
    is kept as a commit marker.
    """
    partition_by = gate.selected_partition_columns(rows.columns, partition_by)
    create_if_absent(rows.schema, table, partition_by, file_format)
    layout = table.layout()
    gate.check_partitioning(partition_by, layout.partition_by, table)
    deliveries_dir = _deliveries_path(table, layout)
    name = hashlib.sha256(key.encode()).hexdigest()
    pending_dir = deliveries_dir / "pending" / name
    if not (pending_dir.exists() or (deliveries_dir / name).exists()):
        with (deliveries_dir / "pending").temporary_folder() as staging_dir:
            row_count = _write_files(rows, table, layout, staging_dir / "rows")
            partitions = (staging_dir / "rows").partition_folders(len(partition_by))
            (staging_dir / "row_count").write_text(str(row_count))
            (staging_dir / "partitions").write_text(json.dumps(partitions))
            staging_dir.move_to(pending_dir)
    if pending_dir.exists():
        _commit_delivery(name, table, layout)
    return int((deliveries_dir / name / "row_count").read_text())


def commit_pending_deliveries(table: Table) -> None:
    """Complete every ``append_once`` that was interrupted mid-commit, regardless of its key."""
    layout = table.layout()
    for name in (_deliveries_path(table, layout) / "pending").names():
        if name.isalnum():
            _commit_delivery(name, table, layout)


def append_concurrently(rows: DataFrame, table: Table) -> int:
    """Append by column name to a table that other applications may be appending to concurrently.

    Regular appends to a table share a temporary directory that the first writer to finish deletes.
    """
    layout = table.layout()
    with _deliveries_path(table, layout).temporary_folder() as staging_dir:
        row_count = _write_files(rows, table, layout, staging_dir / "rows")
        # There is no crash recovery here, so register partitions before moving any files in.
        table.add_partition_folders(
            (staging_dir / "rows").partition_folders(len(layout.partition_by))
        )
        (staging_dir / "rows").merge_into(StoragePath.at(table.spark, layout.location))
    table.refresh()
    return row_count


def _deliveries_path(table: Table, layout: StorageLayout) -> StoragePath:
    return StoragePath.at(table.spark, layout.location) / _DELIVERIES_FOLDER


def _write_files(
    rows: DataFrame, table: Table, layout: StorageLayout, folder: StoragePath
) -> int:
    """Write rows to a staging directory using the table's schema, format and partitioning."""
    if layout.bucketed:
        raise SchemaMismatch(
            f"{table} is bucketed, so files can't be added to it from outside"
        )
    if (StoragePath.at(table.spark, layout.location) / "_spark_metadata").exists():
        raise SchemaMismatch(
            f"{table} belongs to Spark's file sink, which hides all other files"
        )
    options = {name: value for name, value in layout.options.items() if name != "path"}
    row_count = counted_write(
        with_format_checks(
            align_columns(rows, table).to(table.read().schema), layout.file_format
        ),
        lambda writer: writer.options(**options).save(
            str(folder), layout.file_format, partitionBy=list(layout.partition_by)
        ),
        layout.partition_by,
    )
    if not (table.exists() and table.layout() == layout and folder.exists()):
        raise TargetReplacedError(
            f"{table} was replaced while rows were being written for it"
        )
    return row_count


def _commit_delivery(name: str, table: Table, layout: StorageLayout) -> None:
    """Move a delivery's files into the table and mark it committed. Each step is idempotent."""
    deliveries_dir = _deliveries_path(table, layout)
    pending_dir = deliveries_dir / "pending" / name
    (pending_dir / "rows").merge_into(StoragePath.at(table.spark, layout.location))
    table.add_partition_folders(json.loads((pending_dir / "partitions").read_text()))
    table.refresh()
    pending_dir.move_to(deliveries_dir / name)
