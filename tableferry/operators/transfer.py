"""Run transfers as ad hoc table copies, multi-table jobs or resumable jobs."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if
from pyspark.sql.types import StructType

from tableferry.audit.log import AuditLog
from tableferry.errors import ConfigError, TransferError, format_error
from tableferry.functions.times import utc_now
from tableferry.functions.values import strict_cast
from tableferry.operators.progress import ProgressLog
from tableferry.operators.results import JobReport, TransferResult
from tableferry.plans.slices import Bounds
from tableferry.plans.spec import Job, ReadLimits, Transfer, WriteMode
from tableferry.session import run_concurrently, workers
from tableferry.sinks.catalog import Table
from tableferry.sinks.delivery import append_once
from tableferry.sinks.gate import check_columns
from tableferry.sinks.spreading import preserve_read_parallelism
from tableferry.sinks.staging import exists_or_restore
from tableferry.sinks.writes import RowCounts, write_table
from tableferry.sources.base import Source
from tableferry.sources.tables import CatalogSource

log = logging.getLogger(__name__)

Writer = Callable[[DataFrame, Table, Transfer], RowCounts]


def copy_table(
    spark: SparkSession,
    source: Source,
    transfer: Transfer,
    limits: ReadLimits = ReadLimits(),
) -> int:
    """Copy one table on request and return the rows selected.

    There is no check of column names and no audit record, and errors reach the caller.
    """
    target = Table.named(spark, transfer.target)
    rows = _read(spark, source, transfer, limits)
    counts = _write(_repartition_for_write(rows, source, transfer), target, transfer)
    log.info(
        "Copied %s to %s: %d rows read, %d written",
        transfer.selection.table,
        target,
        *counts,
    )
    return counts.read


def run_job(spark: SparkSession, job: Job) -> JobReport:
    """Run a job's transfers in order. A failure leaves its target unchanged and the job continues.

    In every write mode, incoming column names are first validated against an existing target.
    Each transfer's audit record is written in the background while the next transfer runs.
    """
    with workers(spark, 1) as submit:

        def run_transfer(index: int, transfer: Transfer) -> TransferResult:
            slice_observation = Observation() if transfer.slices else None
            result = _try_transfer(spark, job, transfer, _write, slice_observation)
            submit(_write_audit_record, spark, job, transfer, result)
            return _with_target_count(spark, job, transfer, result)

        return _run_transfers(spark, job, run_transfer)


def resume_job(spark: SparkSession, job: Job, progress: ProgressLog) -> JobReport:
    """Start or resume a job run that can be interrupted without losing or duplicating data.

    Transfers marked complete in ``progress`` are skipped and report their recorded results.
    Failed transfers are retried. Appends and audit records are keyed by run and step, so a transfer
    interrupted between writing and checkpointing does not write twice.

    If an earlier transfer to the same target failed, a transfer is deferred to the next attempt,
    because retrying the earlier one could overwrite its rows.
    """
    checkpoints = progress.recorded()
    steps = [
        f"{transfer_no}-{transfer.selection.table}-{transfer.target}"
        for transfer_no, transfer in enumerate(job.transfers, start=1)
    ]
    attempt = None if checkpoints.keys() >= set(steps) else progress.begin_attempt()
    failed_targets = set()

    def write_step(
        step: str, rows: DataFrame, target: Table, transfer: Transfer
    ) -> RowCounts:
        if str(target).lower() in failed_targets:
            raise TransferError(
                f"an earlier transfer into {target} has to succeed first"
            )
        return _write_idempotently(rows, target, transfer, progress, step)

    def run_transfer(index: int, transfer: Transfer) -> TransferResult:
        step = steps[index]
        if step in checkpoints:
            return TransferResult.from_facts(checkpoints[step])
        result = replace(
            _try_transfer(spark, job, transfer, partial(write_step, step)),
            attempt=attempt,
        )
        _write_audit_record(
            spark, job, transfer, result, progress.key(step) if result.success else None
        )
        result = _with_target_count(spark, job, transfer, result)
        if result.success:
            progress.record(step, **result.facts())
        else:
            failed_targets.add(result.target_table.lower())
        return result

    return _run_transfers(spark, job, run_transfer)


def get_target_table(spark: SparkSession, job: Job, transfer: Transfer) -> Table:
    """Return the target table for one of a job's transfers."""
    return Table.named(spark, transfer.target, job.target_database)


def read_source_rows(spark: SparkSession, job: Job, transfer: Transfer) -> DataFrame:
    """Read the source rows selected by one of a job's transfers."""
    return _read(spark, job.source, transfer, job.limits)


def with_declared_types(rows: DataFrame, transfer: Transfer) -> DataFrame:
    """Cast columns to the types declared in the transfer."""
    if transfer.column_types is None:
        return rows
    declared_schema = StructType.fromDDL(transfer.column_types)
    if missing_columns := [
        name for name in declared_schema.names if name not in rows.columns
    ]:
        raise ConfigError(
            f"columns with a declared type aren't selected: {', '.join(missing_columns)}"
        )
    return rows.withColumns(
        {
            field.name: strict_cast(rows.schema[field.name], field.dataType)
            for field in declared_schema
        }
    )


def _read(
    spark: SparkSession,
    source: Source,
    transfer: Transfer,
    limits: ReadLimits,
    slice_observation: Observation | None = None,
) -> DataFrame:
    """Read a transfer's rows, using its slices if set. ``slice_observation`` counts rows per slice."""
    limits = transfer.limits or limits
    slices = transfer.slices
    if slices is None:
        return with_declared_types(
            source.read(spark, transfer.selection, limits), transfer
        )
    slices = slices.ranges() if isinstance(slices, Bounds) else slices
    rows = source.read_slices(spark, transfer.selection, slices, limits)
    data_columns = rows.columns[1:]
    rows = rows.toDF(
        "slice_no", *(f"column_{index}" for index in range(len(data_columns)))
    )
    if slice_observation is not None:
        slice_numbers = range(len(slices.conditions()))
        counts = (
            count_if(col("slice_no") == slice_no).alias(str(slice_no))
            for slice_no in slice_numbers
        )
        rows = rows.observe(slice_observation, *counts)
    return with_declared_types(rows.drop("slice_no").toDF(*data_columns), transfer)


def _repartition_for_write(
    rows: DataFrame, source: Source, transfer: Transfer
) -> DataFrame:
    """Rebalance a throttled read for more write parallelism. Partitioned writes already shuffle."""
    if source.throttled or transfer.slices:
        rows = preserve_read_parallelism(rows)
    return (
        rows.hint("rebalance")
        if source.throttled and not transfer.partition_by
        else rows
    )


def _run_transfers(
    spark: SparkSession,
    job: Job,
    run_transfer: Callable[[int, Transfer], TransferResult],
) -> JobReport:
    """Run a job's transfers, preserving the order of those that share a target.

    If the job reads a database it also writes to, all transfers run sequentially, because one may
    depend on another's output.
    """
    results, started_at = {}, utc_now()

    def run_in_order(entries: list[tuple[int, Transfer]]) -> None:
        for index, transfer in entries:
            results[index] = run_transfer(index, transfer)

    if job.tables_at_once == 1 or _reads_target_database(spark, job):
        run_in_order(list(enumerate(job.transfers)))
    else:
        transfers_by_target = defaultdict(list)
        for index, transfer in enumerate(job.transfers):
            transfers_by_target[
                str(get_target_table(spark, job, transfer)).lower()
            ].append((index, transfer))
        run_concurrently(
            spark, run_in_order, transfers_by_target.values(), job.tables_at_once
        )
    report = JobReport(
        job.job_id, [results[index] for index in sorted(results)], started_at
    )
    log.log(logging.WARNING if report.failures else logging.INFO, "%s", report)
    return report


def _reads_target_database(spark: SparkSession, job: Job) -> bool:
    if not isinstance(job.source, CatalogSource):
        return False
    databases = (
        transfer.selection.database or job.source.database for transfer in job.transfers
    )
    source_databases = {
        (name or spark.catalog.currentDatabase()).lower() for name in databases
    }
    return any(
        get_target_table(spark, job, transfer).database.lower() in source_databases
        for transfer in job.transfers
    )


def _try_transfer(
    spark: SparkSession,
    job: Job,
    transfer: Transfer,
    write: Writer,
    slice_observation: Observation | None = None,
) -> TransferResult:
    target = get_target_table(spark, job, transfer)

    def validate_and_write() -> RowCounts:
        rows = _read(spark, job.source, transfer, job.limits, slice_observation)
        if exists_or_restore(target):
            check_columns(rows.schema, target, job.check_types)
        return write(
            _repartition_for_write(rows, job.source, transfer), target, transfer
        )

    result = TransferResult.of(transfer.selection.table, target, validate_and_write)
    if slice_observation is not None and result.rows_transferred:
        counts = {
            int(slice_no): row_count
            for slice_no, row_count in slice_observation.get.items()
        }
        result = replace(
            result, slice_rows=[counts[slice_no] for slice_no in sorted(counts)]
        )
    log.log(logging.INFO if result.success else logging.ERROR, "%s", result)
    return result


def _write_audit_record(
    spark: SparkSession,
    job: Job,
    transfer: Transfer,
    result: TransferResult,
    key: str | None = None,
) -> None:
    if job.audit_table is not None and transfer.audited:
        AuditLog(Table.named(spark, job.audit_table)).record(job, transfer, result, key)


def _with_target_count(
    spark: SparkSession, job: Job, transfer: Transfer, result: TransferResult
) -> TransferResult:
    try:
        return (
            result.measured(get_target_table(spark, job, transfer))
            if job.count_targets
            else result
        )
    except Exception as error:
        log.warning("%s can't be counted: %s", result.target_table, format_error(error))
        return result


def _write(rows: DataFrame, target: Table, transfer: Transfer) -> RowCounts:
    return write_table(
        rows, target, transfer.mode, transfer.partition_by, transfer.file_format
    )


def _write_idempotently(
    rows: DataFrame, target: Table, transfer: Transfer, progress: ProgressLog, step: str
) -> RowCounts:
    """Write rows, making append and error modes safe to retry. Overwrite and ignore already are."""
    if transfer.mode is WriteMode.APPEND:
        key = progress.key(step)
        row_count = append_once(
            rows, target, key, transfer.partition_by, transfer.file_format
        )
        return RowCounts(row_count, row_count)
    if transfer.mode is WriteMode.ERROR:
        ownership_marker = f"{step}-claimed"
        if ownership_marker in progress.recorded():
            # This run owns the table, so a retry must not fail because it already exists.
            transfer = replace(transfer, mode=WriteMode.OVERWRITE)
        elif not target.exists():
            progress.record(ownership_marker)
    return _write(rows, target, transfer)
