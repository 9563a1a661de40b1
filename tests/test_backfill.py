"""Test how many source scans a backfill runs and the resulting state when months share a scan."""

from datetime import date

import pytest

from tableferry import ProgressLog, Table
from tableferry.operators import backfill
from tableferry.storage import StoragePath
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    data_files,
    crash_when,
    table_names,
)

SCHEMA = "id int, day date"
MONTHS = [date(2024, month, 1) for month in range(1, 5)]


@pytest.fixture
def progress(spark, tmp_path):
    return ProgressLog(spark, str(tmp_path / "progress"))


@pytest.fixture
def writes(monkeypatch):
    """Record the number of rows written by each source scan."""
    row_counts = []
    original_write = backfill.replace_partitions

    def spy_write(*args, **kwargs):
        row_counts.append(original_write(*args, **kwargs))
        return row_counts[-1]

    monkeypatch.setattr(backfill, "replace_partitions", spy_write)
    return row_counts


def test_mixed_months_share_one_scan_and_preserve_edge_case_rows(
    spark, frame, table, progress, writes
):
    days = [*MONTHS, date(1, 1, 1), date(9999, 12, 31), None]
    source_df = frame(
        [(row_id, day) for day in days for row_id in (1, 1, None)], SCHEMA
    ).coalesce(1)
    backfill.backfill_by_month(source_df, table, "day", progress)
    assert writes == [21]
    assert_same_rows(table.read().drop("month_start"), source_df)
    expected = [(day and day.replace(day=1), 1, 3) for day in days]
    assert_same_rows(backfill.backfill_status(table, progress), expected)
    assert table_names(spark, table.database) == {table.name}


def test_date_clustered_source_is_read_month_by_month(spark, table, progress, writes):
    source_df = spark.range(4, numPartitions=4).selectExpr(
        "id", "make_date(2024, id + 1, 9) AS day"
    )
    backfill.backfill_by_month(source_df, table, "day", progress)
    assert writes == [1, 1, 1, 1]


def test_external_table_is_written_in_place(frame, table, progress, writes, tmp_path):
    source_df = frame(enumerate(MONTHS), SCHEMA).coalesce(1)
    schema = frame([], f"{SCHEMA}, month_start date").schema
    table.create(schema, ["month_start"], options={"path": str(tmp_path / "external")})
    backfill.backfill_by_month(source_df, table, "day", progress)
    assert writes == [1, 1, 1, 1]
    assert_same_rows(table.read().drop("month_start"), source_df)


@pytest.mark.parametrize("step", ["move", "list", "record"])
def test_crash_preserves_completed_months(
    spark, frame, table, progress, monkeypatch, step
):
    def references_march(*args):
        return any("2024-03-01" in str(arg) for arg in args)

    cls, method_name, predicate = {
        "move": (StoragePath, "move_to", references_march),
        "list": (
            Table,
            "add_partition_folders",
            lambda *_: references_march(*data_files(table)),
        ),
        "record": (ProgressLog, "record", references_march),
    }[step]
    source_df = frame(enumerate([*MONTHS, None]), SCHEMA).coalesce(1)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            cls, method_name, crash_when(getattr(cls, method_name), predicate)
        )
        backfill.backfill_by_month(source_df, table, "day", progress)
    assert set(progress.recorded()) == {"2024-01-01", "2024-02-01"}
    assert table.read().filter("id > 2").isEmpty()
    completed_files = {
        file for file in data_files(table).items() if not references_march(file)
    }

    backfill.backfill_by_month(source_df, table, "day", progress)
    assert_same_rows(table.read().drop("month_start"), source_df)
    assert completed_files < data_files(table).items()
    assert table_names(spark, table.database) == {table.name}


def test_cancelled_scan_is_not_retried(spark, frame, table, progress, monkeypatch):
    attempts = []

    def raise_cancelled(df, *_, **__):
        attempts.append(df)
        raise RuntimeError("[SPARK_JOB_CANCELLED] Job 1 cancelled")

    monkeypatch.setattr(backfill, "replace_partitions", raise_cancelled)
    source_df = frame(enumerate(MONTHS), SCHEMA).coalesce(1)
    with pytest.raises(RuntimeError):
        backfill.backfill_by_month(source_df, table, "day", progress)
    assert (len(attempts), table_names(spark, table.database)) == (1, {table.name})
