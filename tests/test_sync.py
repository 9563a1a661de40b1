"""Tests that sync operators are safe to rerun and leave unaffected data unchanged."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from tableferry import ProgressLog, SchemaMismatch, write_table
from tableferry.operators import backfill, upkeep
from tableferry.workspace import materialize
from tests.support import assert_same_rows, data_files

VERSIONS_SCHEMA = "id int, version int, text string"


def test_schema_evolution_adds_columns_only_when_allowed(frame, table):
    write_table(frame([(1, "a")], "id int, zone string"), table, partition_by=["zone"])
    now = datetime(2024, 1, 1)
    evolved_df = frame([(now, "b", 2)], "at timestamp_ntz, zone string, id int")
    with pytest.raises(SchemaMismatch, match="lacks columns: at"):
        upkeep.append_with_schema_evolution(evolved_df, table)
    assert upkeep.append_with_schema_evolution(
        evolved_df, table, allow_new_columns=True
    ) == ["at"]
    assert_same_rows(
        table.read().select("id", "zone", "at"), [(1, "a", None), (2, "b", now)]
    )


def test_recover_partitions_registers_directories_without_modifying_files(frame, table):
    schema = "id int, zone string"
    write_table(frame([(1, "a")], schema), table, partition_by=["zone"])
    frame([(2, "b"), (3, None)], schema).write.parquet(
        table.layout().location, "append", "zone"
    )
    files_before = data_files(table)
    assert table.read().count() == 1
    expected = [("a", False, 1), ("b", True, 1), (None, True, 1)]
    assert_same_rows(upkeep.recover_partitions(table), expected)
    assert upkeep.recover_partitions(table).filter("recovered").isEmpty()
    assert data_files(table) == files_before


def test_backfill_resumes_from_incomplete_month(spark, frame, table, tmp_path):
    months = [date(2021 + offset // 12, offset % 12 + 1, 1) for offset in range(8, 40)]
    february = date(2024, 2, 1)
    progress = ProgressLog(spark, str(tmp_path))
    df = materialize(frame(enumerate(months * 2), "id int, day date"))
    error = raise_error(lit("the source broke off"))
    is_last_february_row = col("id") == len(months) + months.index(february)
    failing_df = df.withColumn(
        "id", when(is_last_february_row, error).otherwise(col("id"))
    )
    with pytest.raises(PySparkException, match="broke off"):
        backfill.backfill_by_month(failing_df, table, "day", progress)
    assert_same_rows(table.read().drop("month_start"), df.filter(col("day") < february))
    files_after_failure = data_files(table)

    full_df = df.union(frame([(-1, date(1970, 1, 31)), (-2, None)], df.schema))
    backfill.backfill_by_month(full_df, table, "day", progress)
    files_after_resume = data_files(table)
    backfill.backfill_by_month(
        full_df.withColumn("id", error.cast("int")), table, "day", progress
    )
    assert (
        data_files(table).items()
        == files_after_resume.items()
        > files_after_failure.items()
    )
    assert_same_rows(table.read().drop("month_start"), full_df)
    assert_same_rows(
        backfill.backfill_status(table, progress),
        [(month, 1 if month < february else 2, 2) for month in months]
        + [(date(1970, 1, 1), 2, 1), (None, 2, 1)],
    )
