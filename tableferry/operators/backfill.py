"""Resumable backfill of historical data in monthly chunks."""

from __future__ import annotations

import logging
import operator
from collections.abc import Callable, Mapping
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    lit,
    spark_partition_id,
)

from tableferry.errors import format_error
from tableferry.functions.names import column
from tableferry.functions.times import month_start
from tableferry.operators.joins import null_safe_join_condition
from tableferry.operators.progress import ProgressLog
from tableferry.session import small_frame, with_settings
from tableferry.sinks.catalog import Table
from tableferry.sinks.exchange import (
    move_partition,
    table_beside,
    supports_partition_exchange,
)
from tableferry.sinks.writes import create_if_absent, replace_partitions

log = logging.getLogger(__name__)

# The first day of a month as yyyy-MM-dd, or None for rows with a null date.
Month = str | None

# Maximum months per scan. Limits open files per task and the work lost if the process is killed.
_MONTHS_PER_SCAN = 12

# Parquet's default write buffer size for one file, split here across a task's open files.
_BUFFER_BYTES = 128 * 2**20


def backfill_by_month(
    rows: DataFrame, table: Table, date_column: str, progress: ProgressLog
) -> None:
    """Start or resume a backfill into a table partitioned by ``month_start``.

    Months are copied oldest first, with null dates last. Each is read with a date range filter that
    can be pushed down to the source, and overwrites its own partition. Writes are idempotent, so an
    interrupted month is safely copied again, even if it was written but not yet recorded.

    If the source isn't clustered by date, each month would need a full scan. In that case one scan
    writes up to twelve months to a staging table, and each partition is moved and recorded
    separately. If the process is killed partway, the unrecorded months are read again.

    Every attempt lists the source's months again, so newly added months are also copied.
    """
    source_df = rows.withColumn("month_start", month_start(column(date_column)))
    create_if_absent(source_df.schema, table, ["month_start"])
    completed = progress.recorded()
    scan_fractions = _get_month_scan_fractions(source_df)
    pending = [month for month in scan_fractions if str(month) not in completed]
    attempt = progress.begin_attempt() if pending else None

    def record_month(month: Month) -> None:
        progress.record(str(month), month=month, attempt=attempt)

    for offset in range(0, len(pending), _MONTHS_PER_SCAN):
        months = pending[offset : offset + _MONTHS_PER_SCAN]
        _copy_months(
            source_df, table, column(date_column), months, scan_fractions, record_month
        )


def backfill_status(table: Table, progress: ProgressLog, *totals: Column) -> DataFrame:
    """Return ``finished_in_attempt``, ``row_count`` and ``totals`` for each month in the table."""
    attempts = small_frame(
        table.spark,
        [(entry["month"], entry["attempt"]) for entry in progress.recorded().values()],
        "month_start string, finished_in_attempt int",
    ).withColumn("month_start", col("month_start").cast("date"))
    stats = (
        table.read().groupBy("month_start").agg(count("*").alias("row_count"), *totals)
    )
    return stats.join(
        attempts, null_safe_join_condition(stats, attempts, ["month_start"]), "left"
    ).select(stats["month_start"], "finished_in_attempt", *stats.columns[1:])


def _get_month_scan_fractions(source_df: DataFrame) -> dict[Month, float]:
    """Map each non-empty month, in copy order, to the fraction of read tasks that contain it.

    The fraction estimates the cost of reading that month alone. Only one row per month is collected
    to the driver, regardless of the source's size.
    """
    month_stats = (
        source_df.select("month_start", spark_partition_id().alias("task"))
        .groupBy("month_start")
        .agg(count_distinct("task").alias("tasks"), F.max("task").alias("last_task"))
        .selectExpr(
            "string(month_start) AS month",
            "unix_date(month_start) AS day",
            "tasks",
            "last_task",
        )
        .collect()
    )
    month_stats.sort(key=lambda row: (row.day is None, row.day))
    total_tasks = 1 + max((row.last_task for row in month_stats), default=0)
    return {row.month: row.tasks / total_tasks for row in month_stats}


def _copy_months(
    source_df: DataFrame,
    table: Table,
    day: Column,
    months: list[Month],
    scan_fractions: Mapping[Month, float],
    record: Callable[[Month], None],
) -> None:
    """Copy and record each month, sharing one scan if separate reads would cost over two scans.

    If the shared scan fails, the months are bisected and each half is retried in order. A failing
    month is eventually read alone and raises its error after all earlier months have completed.
    """
    if sum(
        scan_fractions[month] for month in months
    ) <= 2 or not supports_partition_exchange(table):
        for month in months:
            _write_months(source_df, table, day, [month])
            record(month)
        return
    with ExitStack() as stack:
        try:
            staging_table = stack.enter_context(table_beside(table))
            _write_months(
                with_settings(source_df, _concurrent_writer_settings(len(months))),
                staging_table,
                day,
                months,
            )
        except Exception as error:
            if "SPARK_JOB_CANCELLED" in str(error):
                raise
            log.warning(
                "Could not read %d months at once: %s", len(months), format_error(error)
            )
        else:
            for month in months:
                move_partition(staging_table, table, month)
                record(month)
            return
    midpoint = len(months) // 2
    for half in (months[:midpoint], months[midpoint:]):
        _copy_months(source_df, table, day, half, scan_fractions, record)


def _write_months(
    source_df: DataFrame, table: Table, day: Column, months: list[Month]
) -> None:
    batch_df = source_df.filter(
        reduce(operator.or_, (_in_month(day, month) for month in months))
    )
    row_count = replace_partitions(batch_df, table, gather=False)
    month_labels = ", ".join(month or "the rows without a date" for month in months)
    log.info("Copied %d rows of %s for %s", row_count, table, month_labels)


def _concurrent_writer_settings(num_files: int) -> dict[str, str]:
    """Return settings that let a task keep ``num_files`` files open instead of sorting its rows."""
    return {
        "spark.sql.maxConcurrentOutputFileWriters": str(num_files + 1),
        "parquet.block.size": str(_BUFFER_BYTES // num_files),
    }


def _in_month(day: Column, month: Month) -> Column:
    if month is None:
        return day.isNull()
    start_date = lit(month).cast("date")
    return (day >= start_date) & (day < add_months(start_date, 1))
