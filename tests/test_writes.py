"""Tests for write modes, partitioning, file formats and atomicity of rejected or failed writes."""

from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from tableferry import (
    SchemaMismatch,
    Table,
    TargetExists,
    TargetMissing,
    TransferError,
    create_if_absent,
    insert_into,
    replace_partitions,
    write_table,
)
from tableferry.sinks import formats, gate, writes
from tableferry.sinks.writes import rewrite
from tests.awkward import TEXTS
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    with_failing_task,
    data_files,
    crash_when,
    table_names,
)

SCHEMA = "id int, zone string"
EXISTING_ROWS = [(1, "a"), (1, "a"), (2, "b"), (3, None)]
NEW_ROWS = [(4, "b"), (5, "c")]


@pytest.fixture
def filled(frame, table):
    """Return a table populated with ``EXISTING_ROWS`` and partitioned by zone."""
    write_table(frame(EXISTING_ROWS, SCHEMA), table, partition_by=["zone"])
    return table


@pytest.mark.parametrize(
    ("mode", "counts", "held"),
    [
        (None, (2, 2), NEW_ROWS),
        ("Append", (2, 2), EXISTING_ROWS + NEW_ROWS),
        ("ignore", (2, 0), EXISTING_ROWS),
    ],
)
def test_write_modes_on_existing_table(frame, filled, mode, counts, held):
    reordered_df = frame(NEW_ROWS, SCHEMA).select("zone", "id")
    assert write_table(reordered_df, filled, mode, ["ZONE"]) == counts
    assert_same_rows(filled.read(), held)
    assert_same_rows(filled.partitions(), {(zone,) for _, zone in held})
    assert table_names(filled.spark, filled.database) == {filled.name}


def test_rejected_writes_leave_files_unchanged(frame, filled):
    files_before = data_files(filled)
    df = frame(NEW_ROWS, SCHEMA)
    invalid_writes = [
        (TargetExists, df, "error", ["zone"]),
        (TargetExists, df, "ErrorIfExists", ["zone"]),
        (SchemaMismatch, df, "append", []),
        (SchemaMismatch, df.selectExpr("id AS key", "zone"), "append", ["zone"]),
        (SchemaMismatch, df, "overwrite", ["absent"]),
    ]
    for expected_error, input_df, mode, partition_by in invalid_writes:
        with pytest.raises(expected_error):
            write_table(input_df, filled, mode, partition_by)
    assert data_files(filled) == files_before


@pytest.mark.parametrize(
    "write",
    [
        pytest.param(lambda df, table: write_table(df, table), id="overwrite"),
        pytest.param(
            lambda df, table: write_table(df, table, "append", ["zone"]), id="append"
        ),
        pytest.param(
            lambda df, table: write_table(df, table.sibling("new")), id="create"
        ),
        replace_partitions,
        rewrite,
    ],
)
def test_source_failure_leaves_target_and_catalog_unchanged(frame, filled, write):
    with pytest.raises(PySparkException, match="broke off"):
        write(with_failing_task(frame(NEW_ROWS, SCHEMA)), filled)
    assert_same_rows(filled.read(), EXISTING_ROWS)
    assert table_names(filled.spark, filled.database) == {filled.name}


def test_crash_during_table_swap_restores_original_table(frame, filled, monkeypatch):
    failing_rename = crash_when(
        Table.rename_to, lambda table, target: "__new_" in table.name
    )
    monkeypatch.setattr(Table, "rename_to", failing_rename)
    with pytest.raises(SimulatedCrash):
        write_table(frame(NEW_ROWS, SCHEMA), filled)
    assert_same_rows(filled.read(), EXISTING_ROWS)


def test_next_write_restores_table_after_interrupted_swap(frame, filled):
    filled.sibling("target__new_0a1b").create(filled.read().schema)
    filled.rename_to(filled.sibling("target__old_0a1b"))
    write_table(frame(NEW_ROWS, SCHEMA), filled, "append", ["zone"])
    assert_same_rows(filled.read(), EXISTING_ROWS + NEW_ROWS)


def test_first_append_does_not_replace_concurrently_created_table(
    frame, filled, monkeypatch
):
    monkeypatch.setattr(writes, "exists_or_restore", lambda table: False)
    with pytest.raises(TargetExists, match="in the meantime"):
        write_table(frame(NEW_ROWS, SCHEMA), filled, "append")
    assert_same_rows(filled.read(), EXISTING_ROWS)


def test_backup_table_drop_failure_only_logs_warning(
    spark, frame, filled, monkeypatch, caplog
):
    run_sql = spark.sql
    monkeypatch.setattr(
        spark, "sql", lambda sql: run_sql(sql.replace("DROP TABLE", "CAN'T DROP"))
    )
    assert write_table(frame(NEW_ROWS, SCHEMA), filled) == (2, 2)
    assert "is left over" in caplog.text
    assert_same_rows(filled.read(), NEW_ROWS)


def test_create_at_non_empty_location_fails_and_preserves_files(frame, table):
    location = str(table.database_folder() / table.name)
    frame(EXISTING_ROWS, SCHEMA).write.parquet(location)
    with pytest.raises((TargetExists, PySparkException)):
        write_table(frame(NEW_ROWS, SCHEMA), table)
    assert not table.exists()
    assert_same_rows(table.spark.read.parquet(location), EXISTING_ROWS)


def test_overwrite_can_read_from_its_own_target(filled):
    write_table(filled.read().filter("id > 1"), filled)
    assert_same_rows(filled.read(), EXISTING_ROWS[2:])
    assert filled.partition_count() == 0


def test_write_table_creates_missing_database(spark, frame, database):
    table = Table.named(spark, f"{database}_more.Mixed_Case")
    assert write_table(frame([], SCHEMA), table, "error") == (0, 0)
    assert table.read().columns == ["id", "zone"]


def test_dynamic_partition_overwrite_preserves_other_partitions(spark, frame, filled):
    other_files = {
        name: ts for name, ts in data_files(filled).items() if "zone=b" not in name
    }
    assert (
        insert_into(frame(NEW_ROWS, "key int, area string"), filled, overwrite=True)
        == 2
    )
    assert_same_rows(filled.read(), [(1, "a"), (1, "a"), (3, None), *NEW_ROWS])
    assert data_files(filled).items() > other_files.items()
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode", None) is None


def test_insert_into_resolves_columns_by_position_and_requires_compatible_table(
    frame, table
):
    with pytest.raises(TargetMissing):
        insert_into(frame(NEW_ROWS, SCHEMA), table)
    write_table(frame([("a", "b")], "x string, y string"), table)
    with pytest.raises(SchemaMismatch):
        insert_into(frame([("c",)], "x string"), table)
    insert_into(frame([("c", "d")], "y string, x string"), table)
    assert_same_rows(table.read().select("x", "y"), [("a", "b"), ("c", "d")])


@pytest.mark.parametrize(
    "clause", ["", "CLUSTERED BY (id) INTO 2 BUCKETS", "LOCATION '{}'"]
)
def test_rewrite_preserves_table_definition(spark, frame, table, tmp_path, clause):
    spark.sql(
        f"CREATE TABLE {table} (id bigint COMMENT 'the key', zone string) USING parquet "
        f"OPTIONS (compression 'snappy') PARTITIONED BY (zone) {clause.format(tmp_path)} "
        "TBLPROPERTIES (team = 'sales')"
    )
    insert_into(frame(EXISTING_ROWS, SCHEMA), table)
    definition = table.layout(), table.read().schema
    assert rewrite(table.read().filter("id = 2"), table) == 1
    assert_same_rows(table.read(), [(2, "b")])
    assert (table.layout(), table.read().schema) == definition
    assert table.properties()["team"] == "sales"


def test_rewrite_preserves_storage_options(spark, frame, table):
    spark.sql(
        f"CREATE TABLE {table} ({SCHEMA}) USING csv OPTIONS (sep '|', header 'false')"
    )
    layout = table.layout()
    rewrite(frame(NEW_ROWS, SCHEMA), table)
    assert table.layout() == layout
    assert_same_rows(spark.read.text(layout.location), zip(["4|b", "5|c"]))


@pytest.mark.parametrize("value", ["day", "array(named_struct('on', map(1, day)))"])
def test_orc_write_rejects_dates_in_gregorian_cutover_gap(frame, table, value):
    df = frame(zip([None, *(date(1582, 10, day) for day in (4, 10, 15))]), "day date")
    valid_df = df.filter("day IS DISTINCT FROM DATE '1582-10-10'").selectExpr(
        f"{value} AS value"
    )
    write_table(valid_df, table, file_format="orc")
    with pytest.raises(PySparkException, match="ORC can't hold"):
        write_table(df.selectExpr(f"{value} AS value"), table, file_format="orc")
    assert_same_rows(table.read(), valid_df)


def test_create_if_absent_leaves_existing_table_unchanged(frame, filled):
    schema = frame([], "other string, day date").schema
    assert not create_if_absent(schema, filled)
    assert_same_rows(filled.read(), EXISTING_ROWS)
    assert create_if_absent(schema, new_table := filled.sibling("new"), ["other"])
    assert (new_table.read().columns, new_table.read().count()) == (["day", "other"], 0)


def test_check_columns_is_case_sensitive_and_optionally_validates_types(frame, filled):
    gate.check_columns(frame([], "id string").schema, filled)
    gate.check_columns(frame([], "id int").schema, filled, check_types=True)
    with pytest.raises(SchemaMismatch, match="lacks columns: ID, extra"):
        gate.check_columns(frame([], "ID int, zone string, extra int").schema, filled)
    with pytest.raises(SchemaMismatch, match="id is int, not string"):
        gate.check_columns(frame([], "id string").schema, filled, check_types=True)


def test_partitions_with_special_characters_can_be_listed_and_dropped(frame, table):
    zones = [
        "a/b",
        "a=b",
        "50%",
        "a+b c ",
        "it's",
        "back\\slash",
        "${x}",
        "A",
        "a",
        None,
    ]
    write_table(frame(enumerate(zones), SCHEMA), table, partition_by=["zone"])
    assert_same_rows(table.partitions(), zip(zones))
    table.drop_partitions([{"zone": zone} for zone in zones if zone != "a"])
    assert_same_rows(table.read(), [(8, "a")])
    table_dir = Path(urlparse(table.layout().location).path)
    assert [partition_dir.name for partition_dir in table_dir.glob("zone=*")] == [
        "zone=a"
    ]


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_all_file_formats_round_trip_losslessly(frame, table, file_format):
    rows = [(text, datetime(2024, 3, 10, 2, 30, 0, 1)) for text in TEXTS] + [
        (None, None)
    ]
    write_table(
        frame(rows, "text string, at timestamp_ntz"), table, file_format=file_format
    )
    assert_same_rows(table.read(), rows)
    assert all(file_format in name and "snappy" in name for name in data_files(table))


def test_write_csv_rejects_single_column(frame, tmp_path):
    with pytest.raises(TransferError, match="blank line"):
        formats.write_csv(frame([(None,)], "text string"), str(tmp_path / "out"))
