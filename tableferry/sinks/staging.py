"""Replace a table by swapping in a fully written staging table.

Spark's built-in overwrite drops the old table before reading the source, so a failed read would
lose the existing data. Here, rows are written to a staging table that is then renamed to the
target. The data is written only once and may be derived from the table it replaces.
"""

import logging
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql.types import StructType

from tableferry.errors import TargetExists, format_error
from tableferry.functions.names import quote, text_literal
from tableferry.sinks.catalog import Table

log = logging.getLogger(__name__)


@contextmanager
def replacing(
    target: Table,
    schema: StructType,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
    only_if_absent: bool = False,
    options: Mapping[str, str] | None = None,
    salvage: Callable[[Table], None] | None = None,
) -> Iterator[Table]:
    """Yield an empty staging table that replaces ``target`` on success and is dropped on failure.

    ``salvage`` is called with the old table once it can no longer receive writes. The old table is
    dropped only if that callback succeeds.
    """
    staging_table, backup_table = _get_staging_tables(target, uuid.uuid4().hex[:12])
    staging_table.create(schema, partition_by, file_format, options)
    try:
        yield staging_table
        target_existed = target.exists()
        if target_existed and only_if_absent:
            raise TargetExists(f"{target} was created by someone else in the meantime")
        if target_existed:
            target.rename_to(backup_table)
        staging_table.rename_to(target)
    except BaseException:
        if backup_table.exists() and not target.exists():
            backup_table.rename_to(target)
        _drop_quietly(staging_table)
        raise
    if target_existed:
        if salvage is not None:
            salvage(backup_table)
        _drop_quietly(backup_table)


def exists_or_restore(target: Table) -> bool:
    """Return whether a table exists, first rolling back any swap interrupted between renames.

    Without this recovery, an append would treat the table as new and recreate it without its data.
    """
    if target.exists():
        return True
    spark = target.spark
    database = quote(target.database)
    if not spark.catalog.databaseExists(database):
        return False
    pattern = text_literal(f"{re.escape(target.name)}__old_*")
    for row in spark.sql(f"SHOW TABLES IN {database} LIKE {pattern}").collect():
        staging_table, backup_table = _get_staging_tables(
            target, row.tableName.rpartition("_")[2]
        )
        if staging_table.exists():
            log.warning(
                "Restoring %s from %s; %s is left over",
                target,
                backup_table,
                staging_table,
            )
            backup_table.rename_to(target)
            return True
    return False


def _get_staging_tables(target: Table, swap_id: str) -> tuple[Table, Table]:
    staging_table = target.sibling(f"{target.name}__new_{swap_id}")
    return staging_table, target.sibling(f"{target.name}__old_{swap_id}")


def _drop_quietly(table: Table) -> None:
    """Drop a table, only logging failures so that cleanup cannot change the write's outcome."""
    try:
        table.spark.sql(f"DROP TABLE IF EXISTS {table.identifier}")
    except Exception as error:
        log.warning("%s is left over: %s", table, format_error(error))
