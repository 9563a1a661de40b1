"""Tests for append and fan-out writes under retries, crashes, task failures and concurrency."""

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from tableferry import SchemaMismatch, Table, write_table
from tableferry.session import run_concurrently
from tableferry.sinks.delivery import append_concurrently, append_once
from tableferry.sinks.fanout import OutputTable, fan_out
from tableferry.storage import StoragePath
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    with_failing_task,
    data_files,
    settings,
    crash_when,
    table_names,
)

SCHEMA = "id int, Zone string, floor int"
ROWS = [(1, "a", 1), (1, "a", 1), (2, "b/c=%", 1), (3, None, None), (4, "it's", 2)]
PARTITION_COLUMNS = ["Zone", "floor"]


def test_append_once_is_idempotent_without_rereading_source(frame, table):
    df = frame(ROWS, SCHEMA)
    assert append_once(df, table, "monday", PARTITION_COLUMNS) == 5
    assert append_once(with_failing_task(df), table, "monday", PARTITION_COLUMNS) == 5
    assert append_once(df, table, "tuesday", PARTITION_COLUMNS) == 5
    assert_same_rows(table.read(), ROWS * 2)
    assert table.partition_count() == 4


def test_append_once_resumes_after_crash_during_renames(frame, table, monkeypatch):
    df = frame(ROWS, SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        failing_move = crash_when(
            StoragePath.move_to, lambda path, _: "Zone=a" in str(path)
        )
        patch.setattr(StoragePath, "move_to", failing_move)
        append_once(df, table, "monday", PARTITION_COLUMNS)
    assert append_once(with_failing_task(df), table, "monday", PARTITION_COLUMNS) == 5
    assert_same_rows(table.read(), ROWS)


def test_failed_append_can_be_retried_with_same_idempotency_key(frame, table):
    df = frame(ROWS, SCHEMA)
    with pytest.raises(PySparkException, match="broke off"):
        append_once(with_failing_task(df), table, "monday")
    assert table.read().isEmpty()
    append_once(df, table, "monday")
    assert_same_rows(table.read(), ROWS)


def test_concurrent_appends_preserve_all_rows(spark, frame, table):
    df = frame(ROWS, SCHEMA)
    table.create(df.withColumn("id", col("id").cast("bigint")).schema, ["floor"])
    run_concurrently(spark, lambda _: append_concurrently(df, table), range(4))
    assert_same_rows(table.read(), ROWS * 4)


def test_concurrent_append_rejects_bucketed_table(spark, frame, table):
    spark.sql(
        f"CREATE TABLE {table} ({SCHEMA}) USING parquet CLUSTERED BY (id) INTO 2 BUCKETS"
    )
    with pytest.raises(SchemaMismatch, match="bucketed"):
        append_concurrently(frame(ROWS, SCHEMA), table)


@pytest.mark.parametrize("partition_by", [[], ["odd"]])
def test_task_retries_do_not_duplicate_rows_or_inflate_counts(
    spark, table, partition_by
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("this executor is lost")

    df = spark.range(1000, numPartitions=2).mapInArrow(fail_first_attempt, "id bigint")
    counts = write_table(
        df.selectExpr("id", "id % 2 AS odd"), table, partition_by=partition_by
    )
    assert counts == (1000, 1000)
    assert_same_rows(table.read().select("id"), zip(range(1000)))


def test_fan_out_writes_each_row_to_first_matching_route(frame, table):
    low_table, mid_table, empty_table = map(table.sibling, ["low", "some", "none"])
    routes = [
        (col("id") < limit, OutputTable(target))
        for limit, target in [(2, low_table), (3, mid_table), (3, empty_table)]
    ]
    fan_out(frame(zip([1, 1, 2, 3, None]), "id int"), routes, OutputTable(table))
    for target, ids in {
        low_table: [1, 1],
        mid_table: [2],
        empty_table: [],
        table: [3, None],
    }.items():
        assert_same_rows(target.read(), zip(ids))


def test_writes_support_special_characters_in_database_location(
    spark, frame, database, tmp_path
):
    spark.sql(f"CREATE DATABASE {database}_odd LOCATION '{tmp_path}/50% of a+b'")
    table = Table(spark, f"{database}_odd", "target")
    df = frame([(1,)], "id int")
    fan_out(df, [], OutputTable(table))
    append_once(df, table, "monday")
    assert_same_rows(table.read(), [(1,), (1,)])
    assert [folder.name for folder in tmp_path.iterdir()] == ["50% of a+b"]


def test_failed_fan_out_leaves_tables_unchanged(spark, frame, table):
    write_table(frame([(0,)], "id int"), table)
    routes = [(col("id") < 2, OutputTable(table.sibling("low")))]
    with pytest.raises(PySparkException, match="broke off"):
        fan_out(
            with_failing_task(frame(zip([1, 2]), "id int")), routes, OutputTable(table)
        )
    assert table_names(spark, table.database) == {table.name}
    assert_same_rows(table.read(), [(0,)])


@pytest.mark.parametrize("write", ["fan out", "append"])
def test_rename_count_scales_with_tables_and_partitions_not_files(
    spark, table, monkeypatch, write
):
    renames = []
    monkeypatch.setattr(
        StoragePath,
        "move_to",
        crash_when(StoragePath.move_to, lambda *args: renames.append(args)),
    )
    df = spark.range(60).selectExpr("id", "id % 2 AS odd")
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        if write == "fan out":
            fan_out(
                df,
                [(col("odd") == 1, OutputTable(table.sibling("odd")))],
                OutputTable(table),
            )
        else:
            append_once(df, table, "monday", ["odd"])
    assert len(data_files(table)) >= 30
    assert len(renames) == (2 if write == "fan out" else 6)
