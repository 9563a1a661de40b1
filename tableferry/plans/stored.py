"""Job configurations stored in a table, with one row per transfer.

The table has the columns ``spec_id``, ``job_id``, ``source_db``, ``source_table``, ``target_db``,
``target_table``, ``column_list``, ``row_filter``, ``partition_cols``, ``write_mode``,
``batch_size``, ``parallelism`` and ``enable_audit``. Names are case-insensitive.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    size,
    substring_index,
    transform,
)

from tableferry.plans.spec import (
    WRITE_MODE_NAMES,
    Job,
    ReadLimits,
    Selection,
    Transfer,
    WriteMode,
)
from tableferry.sources.base import Source

log = logging.getLogger(__name__)


class StoredJob(NamedTuple):
    """A job and the ``spec_id`` of each of its transfers."""

    job: Job
    spec_ids: list[int]


def stored_job(
    specs: DataFrame,
    job_id: str,
    source: Source,
    place_target: Callable[[str], str] = str,
    **job_kwargs: object,
) -> StoredJob:
    """Load a job from its entries in ``spec_id`` order, passing ``job_kwargs`` to ``Job``.

    ``place_target`` maps a lowercased ``target_db`` to the output database, e.g. for a test run.
    If no entries match ``job_id``, log a warning and return an empty job.
    """
    transfers, spec_ids = [], []
    for entry in (
        specs.filter(col("job_id") == job_id).orderBy("spec_id").toLocalIterator()
    ):
        transfers.append(
            _entry_to_transfer(entry, place_target(entry.target_db.lower()))
        )
        spec_ids.append(entry.spec_id)
    if not transfers:
        log.warning("No stored entry belongs to job %r, so it copies nothing", job_id)
    return StoredJob(Job(job_id, source, transfers, **job_kwargs), spec_ids)


def table_key(database: Column, table: Column) -> Column:
    """Build a table's join key. Unlike a dotted name, it can't collide with another table's."""
    return concat_ws(".", length(database), database, table)


def entry_key(side: str) -> Column:
    """Return the lowercased table key of an entry's ``"source"`` or ``"target"``."""
    return table_key(lower(f"{side}_db"), lower(f"{side}_table"))


def table_name(side: str) -> Column:
    """Return the lowercased ``database.table`` of an entry's ``"source"`` or ``"target"``."""
    return lower(concat(f"{side}_db", lit("."), f"{side}_table"))


def listed_columns() -> Column:
    """Return an entry's column list with nulls removed."""
    return array_compact("column_list")


def selects_all() -> Column:
    """Return whether an entry's column list is empty or contains ``*``."""
    return (size("column_list") == 0) | array_contains(listed_columns(), "*")


def output_names() -> Column:
    """Return each listed column's output name: its alias, or the full expression if unaliased."""
    return transform(listed_columns(), lambda expr: substring_index(expr, " AS ", -1))


def is_overwrite_mode() -> Column:
    """Return whether an entry's write mode resolves to overwrite, as null and unknown modes do."""
    other_modes = [
        name
        for name, mode in WRITE_MODE_NAMES.items()
        if mode is not WriteMode.OVERWRITE
    ]
    return coalesce(~lower("write_mode").isin(other_modes), lit(True))


def _entry_to_transfer(entry: Row, database: str) -> Transfer:
    columns = [name for name in entry.column_list if name is not None]
    return Transfer(
        Selection(entry.source_table, columns, entry.row_filter, entry.source_db),
        target=f"{database}.{entry.target_table}",
        mode=entry.write_mode,
        partition_by=[name for name in entry.partition_cols or () if name is not None],
        limits=ReadLimits(max(entry.parallelism, 1), max(entry.batch_size, 1)),
        audited=entry.enable_audit,
    )
