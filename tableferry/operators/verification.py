"""Read-only job checks: dry runs and source-to-target reconciliation."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tableferry.errors import format_error
from tableferry.operators.joins import union_all
from tableferry.operators.partitions import as_stored
from tableferry.operators.reconcile import compare_partition_checksums, row_differences
from tableferry.operators.transfer import read_source_rows, get_target_table
from tableferry.plans.spec import Job, ReadLimits, Transfer, WriteMode
from tableferry.session import run_concurrently, small_frame
from tableferry.sinks import gate
from tableferry.sinks.catalog import StorageLayout, Table
from tableferry.sinks.writes import align_columns, check_write


def dry_run(spark: SparkSession, job: Job) -> DataFrame:
    """Report what each transfer would do if the job ran now, without writing anything.

    ``action`` is ``create``, the effective write mode, or ``fail`` with a ``problem``. Each
    transfer is validated against the target state that earlier transfers would produce. Sources are
    read in their current state, and only counts are fetched unless a transfer defines slices.
    """

    def count_rows(entry: tuple[Transfer, _DryRunResult]) -> tuple:
        transfer, (action, problem) = entry
        if problem is not None:
            return action, None, None, problem
        try:
            total_rows, selected_rows = job.source.row_counts(
                spark, transfer.selection
            ).first()
            if transfer.slices is not None:
                selected_rows = read_source_rows(spark, job, transfer).count()
        except Exception as error:
            return "fail", None, None, format_error(error)
        return action, total_rows, selected_rows, None

    entries = zip(job.transfers, _simulate_transfers(spark, job, from_nothing=False))
    results = run_concurrently(spark, count_rows, entries, job.tables_at_once)
    return _build_transfer_report(
        spark, job, results, "action string, total_rows bigint, selected_rows bigint"
    )


def verify_job(spark: SparkSession, job: Job) -> DataFrame:
    """Check that each target contains the rows the job currently selects, including duplicates.

    An overwritten target must equal the last overwrite plus any later appends. Both sides are
    reduced to checksums map-side, so no rows are shuffled. An append-only target must contain the
    appended rows, and ignore mode guarantees no rows. Transfers to the same target share a result,
    except that an invalid transfer is not ``matched`` and has a ``problem``.
    """
    outcomes = _simulate_transfers(spark, job, from_nothing=True)
    valid_by_target = defaultdict(list)
    for transfer, outcome in zip(job.transfers, outcomes):
        if outcome.problem is None:
            valid_by_target[_target_key(spark, job, transfer)].append(transfer)

    def try_reconcile(transfers: list[Transfer]) -> tuple:
        try:
            return *_reconcile_target(spark, job, transfers), None
        except Exception as error:
            return None, None, False, format_error(error)

    results_by_target = dict(
        zip(
            valid_by_target,
            run_concurrently(
                spark, try_reconcile, valid_by_target.values(), job.tables_at_once
            ),
        )
    )
    results = [
        (
            (None, None, False, problem)
            if problem
            else results_by_target[_target_key(spark, job, transfer)]
        )
        for transfer, (_, problem) in zip(job.transfers, outcomes)
    ]
    return _build_transfer_report(
        spark, job, results, "source_rows bigint, target_rows bigint, matched boolean"
    )


class _DryRunResult(NamedTuple):
    action: str
    problem: str | None = None


@dataclass(frozen=True)
class _SimulatedTable(Table):
    """An empty stub of a table's state after earlier transfers. Exists only if it has a schema."""

    schema: StructType | None = None
    partition_by: Sequence[str] = ()

    def exists(self) -> bool:
        return self.schema is not None

    def read(self) -> DataFrame:
        return small_frame(self.spark, [], self.schema.toNullable())

    def layout(self) -> StorageLayout:
        return StorageLayout(
            "", tuple(self.partition_by), "", {}, external=False, bucketed=False
        )


def _simulate_transfers(
    spark: SparkSession, job: Job, from_nothing: bool
) -> list[_DryRunResult]:
    """Apply a real run's validation to each transfer in order, using schemas only."""
    simulated_targets, outcomes = {}, []
    for transfer in job.transfers:
        catalog_table = get_target_table(spark, job, transfer)
        key = _target_key(spark, job, transfer)
        missing_table = _SimulatedTable(
            spark, catalog_table.database, catalog_table.name
        )
        target = simulated_targets.get(
            key, missing_table if from_nothing else catalog_table
        )
        try:
            source_df = read_source_rows(
                spark, job, replace(transfer, limits=ReadLimits(1))
            )
            gate.check_columns(source_df.schema, target, job.check_types)
            check_write(source_df.columns, target, transfer.mode, transfer.partition_by)
            action = transfer.mode.value if target.exists() else "create"
            if action == "append":
                align_columns(source_df, target).to(target.read().schema)
        except Exception as error:
            outcomes.append(_DryRunResult("fail", format_error(error)))
            continue
        if action in ("create", "overwrite"):
            simulated_targets[key] = replace(
                missing_table,
                schema=source_df.schema,
                partition_by=transfer.partition_by,
            )
        outcomes.append(_DryRunResult(action))
    return outcomes


def _reconcile_target(
    spark: SparkSession, job: Job, transfers: list[Transfer]
) -> tuple[int, int, bool]:
    """Return a target's expected row count, its actual row count and whether the data matches."""
    target = get_target_table(spark, job, transfers[0])
    gate.check_exists(target)
    actual_df, effective_transfers, is_replaced = target.read(), [], False
    for transfer in transfers:
        if transfer.mode in (WriteMode.OVERWRITE, WriteMode.ERROR):
            effective_transfers, is_replaced = [transfer], True
        elif transfer.mode is WriteMode.APPEND:
            effective_transfers.append(transfer)
    source_dfs = (
        as_stored(read_source_rows(spark, job, transfer), target)
        for transfer in effective_transfers
    )
    expected_df = union_all([actual_df.limit(0), *source_dfs])
    comparison = compare_partition_checksums(
        expected_df, actual_df, partition_by=[]
    ).first()
    matched = comparison.matched
    if not (matched or is_replaced):
        missing_df = row_differences(expected_df, actual_df).filter(
            "source_copies > target_copies"
        )
        matched = not effective_transfers or missing_df.isEmpty()
    return comparison.source_rows, comparison.target_rows, matched


def _target_key(spark: SparkSession, job: Job, transfer: Transfer) -> str:
    return str(get_target_table(spark, job, transfer)).lower()


def _build_transfer_report(
    spark: SparkSession, job: Job, results: list[tuple], columns_ddl: str
) -> DataFrame:
    rows = (
        (
            transfer_no,
            transfer.selection.table,
            get_target_table(spark, job, transfer).name,
            *result,
        )
        for transfer_no, (transfer, result) in enumerate(
            zip(job.transfers, results), start=1
        )
    )
    schema = f"transfer_no int, table_name string, target_table string, {columns_ddl}, problem string"
    return small_frame(spark, rows, schema)
