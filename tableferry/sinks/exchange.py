"""Partition exchange: write several partitions in one pass, then commit them one at a time.

Rows are written to a staging table in the target's database, and whole partition directories are
then renamed into the target. Data is written only once.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from tableferry.errors import format_error
from tableferry.functions.names import column
from tableferry.sinks.catalog import NULL_PARTITION, Table
from tableferry.sinks.writes import replace_partitions
from tableferry.storage import StoragePath

log = logging.getLogger(__name__)


def supports_partition_exchange(table: Table) -> bool:
    """Return whether the table is managed, unbucketed and partitioned by exactly one column."""
    layout = table.layout()
    return len(layout.partition_by) == 1 and not (layout.external or layout.bucketed)


@contextmanager
def table_beside(table: Table) -> Iterator[Table]:
    """Yield an empty staging table with the same definition as ``table``, and drop it on exit."""
    staging_table = table.sibling(f"{table.name}__next_{uuid.uuid4().hex[:12]}")
    table.spark.sql(f"CREATE TABLE {staging_table.identifier} LIKE {table.identifier}")
    try:
        yield staging_table
    finally:
        try:
            table.spark.sql(f"DROP TABLE {staging_table.identifier}")
        except Exception as error:
            log.warning("%s is left over: %s", staging_table, format_error(error))


def move_partition(
    staging_table: Table, table: Table, partition_date: str | None
) -> None:
    """Move the partition for ``partition_date`` (yyyy-MM-dd) from the staging table to ``table``.

    If the partition already exists, e.g. after an interrupted run, overwrite it with the staged
    rows instead.
    """
    layout = table.layout()
    (partition_col,) = layout.partition_by
    partition_path = f"{partition_col}={partition_date or NULL_PARTITION}"
    staging_dir = (
        StoragePath.at(table.spark, staging_table.layout().location) / partition_path
    )
    target_dir = StoragePath.at(table.spark, layout.location) / partition_path
    is_registered = (partition_path,) in table.spark.sql(
        f"SHOW PARTITIONS {table.identifier}"
    ).collect()
    if staging_dir.exists() and not (is_registered or target_dir.exists()):
        staging_dir.move_to(target_dir)
        table.add_partition_folders([partition_path])
        table.refresh()
    else:
        replace_partitions(
            staging_table.read().filter(
                column(partition_col).eqNullSafe(partition_date)
            ),
            table,
            gather=False,
        )
