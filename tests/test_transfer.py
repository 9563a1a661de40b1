"""Tests for transfer jobs: isolation, ordering, auditing, restarts, dry runs and verification."""

import getpass
from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException

from tableferry import (
    AuditLog,
    Bounds,
    CatalogSource,
    Job,
    ParquetFolder,
    PredicateSlices,
    ProgressLog,
    Selection,
    Transfer,
    copy_table,
    dry_run,
    resume_job,
    run_job,
    verify_job,
    write_table,
)
from tableferry.functions.times import utc_now
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    data_files,
    crash_when,
    table_names,
)

SCHEMA = "id int, zone string"
ROWS = [(1, "a"), (1, "a"), (2, ""), (None, None)]
FULL_SELECTION = Selection("orders")
INVALID_SELECTION = Selection("orders", ["id", "absent"])


@pytest.fixture
def source(frame, tmp_path):
    frame(ROWS, SCHEMA).coalesce(1).write.parquet(str(tmp_path / "orders.parquet"))
    return ParquetFolder(str(tmp_path))


@pytest.fixture
def audit(table):
    return AuditLog(table.sibling("audit"))


@pytest.fixture
def job_of(source, database, audit):
    def build_job(*transfers, **overrides):
        job = Job("nightly", source, transfers, database, audit_table=str(audit.table))
        return replace(job, **overrides)

    return build_job


@pytest.fixture
def progress(spark, tmp_path):
    return ProgressLog(spark, str(tmp_path / "progress"))


def test_transfer_failures_are_isolated(spark, job_of, database):
    job = job_of(
        Transfer(INVALID_SELECTION, "a"),
        Transfer(Selection("absent"), "b"),
        Transfer(Selection("order*"), "c"),
        Transfer(Selection("orders", where=" "), "d"),
        Transfer(FULL_SELECTION, "e", column_types="zone int"),
        Transfer(FULL_SELECTION, "f", column_types="absent int"),
        Transfer(FULL_SELECTION, "no such name!"),
        Transfer(FULL_SELECTION, "good"),
        audit_table=None,
        count_targets=True,
    )
    report = run_job(spark, job)
    assert [result.target_rows for result in report.results] == [None] * 7 + [4]
    assert all(failure.error_message for failure in report.failures)
    assert "a value of zone is no int" in report.results[4].error_message
    assert (len(report.failures), report.total_rows, report.exit_code) == (7, 4, 1)
    assert table_names(spark, database) == {"good"}


@pytest.mark.parametrize("mode", ["overwrite", "append", "ignore"])
def test_job_validates_column_names_in_every_write_mode(
    spark, frame, job_of, table, mode
):
    write_table(frame([(9,)], "id int"), table)
    (result,) = run_job(
        spark, job_of(Transfer(FULL_SELECTION, table.name, mode), audit_table=None)
    ).results
    assert "lacks columns: zone" in result.error_message
    assert_same_rows(table.read(), [(9,)])


def test_target_count_failure_does_not_abort_job(spark, job_of, table):
    table.create(spark.range(1).schema)
    # Simulate a corrupt Parquet file.
    (table.database_folder() / table.name / "part.parquet").write_text(
        "no Parquet at all"
    )
    job = job_of(
        Transfer(FULL_SELECTION, table.name, "error"),
        Transfer(FULL_SELECTION, "good"),
        count_targets=True,
    )
    assert [result.target_rows for result in run_job(spark, job).results] == [None, 4]


def test_copy_table_skips_column_validation_and_propagates_errors(
    spark, frame, source, table
):
    write_table(frame([(9,)], "id int"), table)
    assert copy_table(spark, source, Transfer(FULL_SELECTION, str(table))) == 4
    with pytest.raises(AnalysisException, match="absent"):
        copy_table(spark, source, Transfer(INVALID_SELECTION, str(table)))
    assert_same_rows(table.read(), ROWS)


def test_each_audited_transfer_writes_one_audit_record(spark, job_of, audit):
    subset = Selection("orders", ["id", "zone"], "id = 1")
    job = job_of(
        Transfer(subset, "a"),
        Transfer(INVALID_SELECTION, "b"),
        Transfer(FULL_SELECTION, "c", audited=False),
    )
    started_at = utc_now()
    succeeded, failed, _ = run_job(spark, job).results
    assert started_at < succeeded.ended_at < failed.ended_at < utc_now()

    def build_record(result, *selection):
        metadata = ("nightly", "orders", result.ended_at, "source", "target")
        outcome = (result.rows_transferred, result.duration_ms, result.success)
        return *metadata, *outcome, result.error_message, getpass.getuser(), *selection

    records = [
        build_record(succeeded, "id = 1", "id,zone"),
        build_record(failed, None, "id,absent"),
    ]
    assert_same_rows(audit.read(), records)


def test_audit_write_failure_only_logs_warning(spark, frame, job_of, audit, caplog):
    write_table(frame([], "something_else int"), audit.table)
    assert run_job(spark, job_of(Transfer(FULL_SELECTION, "a"))).exit_code == 0
    assert "No audit record was written" in caplog.text


def test_concurrent_transfers_preserve_order_per_target(spark, job_of, table, audit):
    job = job_of(
        Transfer(FULL_SELECTION, "target"),
        Transfer(FULL_SELECTION, "other"),
        Transfer(Selection("orders", where="id = 2"), "TARGET"),
        Transfer(FULL_SELECTION, "target", "append"),
        tables_at_once=4,
    )
    assert [result.rows_transferred for result in run_job(spark, job).results] == [
        4,
        4,
        1,
        4,
    ]
    assert_same_rows(table.read(), [(2, ""), *ROWS])
    assert audit.read().count() == 4


def test_dependent_catalog_transfers_run_in_order(spark, frame, job_of, table):
    write_table(frame(ROWS, SCHEMA), table.sibling("orders"))
    chain = Transfer(FULL_SELECTION, "between"), Transfer(
        Selection("between"), table.name
    )
    job = job_of(
        *chain, source=CatalogSource(table.database), tables_at_once=2, audit_table=None
    )
    assert run_job(spark, job).exit_code == 0
    assert_same_rows(table.read(), ROWS)


@pytest.mark.parametrize("mode", ["append", "error", "overwrite"])
@pytest.mark.parametrize("stopped_in", [AuditLog, ProgressLog])
def test_interrupted_job_resumes_without_duplicating_rows(
    spark, job_of, table, audit, progress, monkeypatch, mode, stopped_in
):
    first = table.sibling("first")
    job = job_of(
        Transfer(FULL_SELECTION, first.name, "append"),
        Transfer(FULL_SELECTION, table.name, mode),
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            stopped_in,
            "record",
            crash_when(stopped_in.record, lambda *_: table.exists()),
        )
        resume_job(spark, job, progress)
    files_before = data_files(first)
    report = resume_job(spark, job, progress)
    assert [(result.attempt, result.rows_transferred) for result in report.results] == [
        (1, 4),
        (2, 4),
    ]
    assert resume_job(spark, job, progress) == report
    assert data_files(first) == files_before
    assert_same_rows(table.read(), ROWS)
    assert_same_rows(audit.read().select("success"), [(True,), (True,)])


def test_run_with_new_progress_log_appends_again(spark, job_of, table, tmp_path):
    job = job_of(Transfer(FULL_SELECTION, table.name, "append"), audit_table=None)
    for run_id in ("monday", "tuesday"):
        resume_job(spark, job, ProgressLog(spark, str(tmp_path / run_id)))
    assert_same_rows(table.read(), ROWS * 2)


def test_retried_overwrite_does_not_lose_subsequent_append(
    spark, frame, source, job_of, table, progress
):
    transfers = Transfer(Selection("late"), table.name), Transfer(
        FULL_SELECTION, table.name, "append"
    )
    job = job_of(*transfers, audit_table=None)
    assert len(resume_job(spark, job, progress).failures) == 2
    frame([(7, "z")], SCHEMA).write.parquet(f"{source.path}/late.parquet")
    assert resume_job(spark, job, progress).exit_code == 0
    assert_same_rows(table.read(), [(7, "z"), *ROWS])


def test_dry_run_predicts_results_without_writing(spark, frame, job_of, table):
    write_table(frame([], SCHEMA), table)
    job = job_of(
        Transfer(Selection("orders", where="id = 1"), "new"),
        Transfer(FULL_SELECTION, table.name, "append"),
        Transfer(FULL_SELECTION, table.name, "append", ["zone"]),
        Transfer(FULL_SELECTION, table.name, "error"),
        Transfer(INVALID_SELECTION, "new"),
    )
    predicted = dry_run(spark, job).collect()
    assert table_names(spark, table.database) == {table.name}
    assert [row.action for row in predicted] == [
        "create",
        "append",
        "fail",
        "fail",
        "fail",
    ]
    actual = run_job(spark, replace(job, audit_table=None)).results
    assert [(row.selected_rows or 0, row.problem) for row in predicted] == [
        (result.rows_transferred, result.error_message) for result in actual
    ]


def test_verify_job_accounts_for_appends(spark, frame, job_of, table):
    write_table(frame([(9, "earlier")], SCHEMA), table)
    subset = Selection("orders", where="id = 1")
    job = job_of(
        Transfer(FULL_SELECTION, "both"),
        Transfer(subset, "both", "append"),
        Transfer(FULL_SELECTION, table.name, "append"),
    )
    assert not any(row.matched for row in verify_job(spark, job).collect())
    run_job(spark, job)
    results = [row[3:6] for row in verify_job(spark, job).collect()]
    assert results == [(6, 6, True), (6, 6, True), (4, 5, True)]


def test_invalid_slices_do_not_affect_other_transfers(spark, job_of, table):
    job = job_of(
        Transfer(FULL_SELECTION, "reversed", slices=Bounds("id", 5, 1, 2)),
        Transfer(FULL_SELECTION, "invalid", slices=PredicateSlices(["absent = 1"])),
        Transfer(
            FULL_SELECTION,
            table.name,
            partition_by=["id"],
            slices=Bounds("id", "0", "6", 3),
        ),
    )
    results = run_job(spark, job).results
    assert [result.success for result in results] == [False, False, True]
    assert results[-1].slice_rows == [3, 1, 0]
    assert_same_rows(table.read().select("id", "zone"), ROWS)


def test_verify_job_detects_modified_empty_and_missing_targets(
    spark, frame, job_of, table
):
    write_table(frame(ROWS, SCHEMA), table.sibling("equal"), partition_by=["zone"])
    write_table(frame([*ROWS[1:], (1, "A")], SCHEMA), table.sibling("edited"))
    write_table(frame([], SCHEMA), table.sibling("emptied"))
    job = job_of(
        *(
            Transfer(FULL_SELECTION, name)
            for name in ("equal", "edited", "emptied", "absent")
        )
    )
    assert [row[3:] for row in verify_job(spark, job).collect()] == [
        (4, 4, True, None),
        (4, 4, False, None),
        (4, 0, False, None),
        (None, None, False, f"{table.sibling('absent')} doesn't exist"),
    ]
