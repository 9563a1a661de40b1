"""Test CLI commands, their output and their exit codes."""

import json

import pytest

from tableferry import AuditLog, Table, write_table
from tableferry.cli import main
from tests.audit_records import audit_log, failure_record, record
from tests.support import assert_same_rows, sql_rows, sql_value, table_names


@pytest.fixture
def configure(tmp_path, small_dir, database):
    """Return a function that writes a job config with one product catalog transfer per column list."""

    def write_config(*column_lists):
        tables = [
            {"source": "product_catalog", "target": f"copy_{index}", "columns": columns}
            for index, columns in enumerate(column_lists)
        ]
        transfer = {"batchSize": 10, "parallelism": 2, "enableAudit": True}
        config = {
            "job": {"id": "nightly"},
            "source": {"folder": small_dir},
            "target": {"hive": {"database": database}},
            "tables": tables,
            "transfer": transfer | {"auditTable": f"{database}.audit"},
        }
        (tmp_path / "job.json").write_text(json.dumps(config))
        return f"--config={tmp_path / 'job.json'}"

    return write_config


def test_job_supports_dry_run_execution_resume_and_verify(configure, tmp_path, capsys):
    config_arg = configure(["*"])
    assert [main([command, config_arg]) for command in ("dry-run", "verify")] == [0, 1]
    assert [
        main(["run", config_arg, f"--progress={tmp_path / 'run'}"]) for _ in range(2)
    ] == [0, 0]
    assert "1 of 1 transfers succeeded" in capsys.readouterr().out
    assert main(["verify", config_arg]) == 0


def test_table_failure_appears_in_exit_code_report_and_audit(
    configure, database, capsys
):
    config_arg = configure(["colour"], ["title"])
    assert main(["dry-run", config_arg]) == 1
    assert main(["run", config_arg]) == 1
    assert "copy_0 failed after" in capsys.readouterr().out
    for filter_arg in ("--job=nightly", "--table=product_catalog", "--days=1"):
        assert main(["audit", f"--audit-table={database}.audit", filter_arg]) == 0
        assert "product_catalog" in capsys.readouterr().out
    assert main(["audit", f"--audit-table={database}.audit", "--compact"]) == 0
    assert "file_count" in capsys.readouterr().out


def test_copy_selects_all_columns_and_overwrites_by_default(small_dir, table, capsys):
    source_args = [
        f"--source-folder={small_dir}",
        "--source-table=core.product_catalog",
    ]
    assert [
        main(["copy", *source_args, f"--target-table={table}"]) for _ in range(2)
    ] == [0, 0]
    products = sql_rows(small_dir, "SELECT * FROM product_catalog")
    assert f"{len(products)} rows selected" in capsys.readouterr().out
    assert_same_rows(table.read(), products)


@pytest.mark.parametrize(
    "slicing",
    [
        ["--slice=region < 'C'", "--slice=region >= 'C' OR region IS NULL"],
        ["--split-column=txn_id", "--bounds", "100", "200"],
    ],
)
def test_copy_accepts_custom_read_partitioning(small_dir, table, slicing):
    source_args = [f"--source-folder={small_dir}", "--source-table=ledger_entries"]
    assert main(["copy", *source_args, f"--target-table={table}", *slicing]) == 0
    assert_same_rows(table.read(), sql_rows(small_dir, "SELECT * FROM ledger_entries"))


def test_job_history_output_is_not_truncated(spark, table, capsys):
    AuditLog(table).append(
        audit_log(spark, [failure_record(minute, "x" * 200) for minute in range(150)])
    )
    assert main(["audit", f"--audit-table={table}", "--job=job"]) == 0
    assert capsys.readouterr().out.count("x" * 200) == 150


def test_migrate_skips_views_and_continues_after_table_failure(
    spark, frame, table, tmp_path
):
    source_df = frame([(1, "a"), (2, None)], "id int, zone string")
    target_db = f"{table.database}_copy"
    write_table(source_df, table, partition_by=["zone"])
    spark.sql(f"CREATE VIEW {table}_view AS SELECT 1 AS one")
    # This file is corrupted on purpose.
    (tmp_path / "part.parquet").write_text("not Parquet")
    spark.sql(
        f"CREATE TABLE {table.sibling('bad')} (id int) USING parquet LOCATION '{tmp_path}'"
    )
    database_args = [
        f"--source-database={table.database}",
        f"--target-database={target_db}",
    ]
    assert main(["migrate", *database_args, f"--audit-table={target_db}.audit"]) == 1
    assert table_names(spark, target_db) == {"audit", table.name}
    assert Table(spark, target_db, table.name).layout().partition_by == ("zone",)
    assert_same_rows(Table(spark, target_db, table.name).read(), source_df)


@pytest.mark.parametrize(
    ("arguments", "rows"),
    [
        (
            [
                "stream",
                "--schema=job_id string, duration_ms bigint",
                "--filter=duration_ms > 1",
            ],
            2,
        ),
        (["stream", "--schema=job_id string", "--distinct"], 1),
        (
            [
                "stream",
                "--schema=job_id string, duration_ms bigint",
                "--upsert-by=job_id",
            ],
            1,
        ),
        (["monitor", "stats"], 3),
    ],
)
def test_streaming_commands_process_available_landing_files(
    spark, table, tmp_path, arguments, rows
):
    log_df = audit_log(spark, [record(60 * n, duration_ms=n) for n in (1, 2, 3)])
    log_df.write.parquet(str(tmp_path / "landing"))
    location_args = [
        f"--landing={tmp_path / 'landing'}",
        f"--checkpoint={tmp_path / 'checkpoint'}",
    ]
    assert main([*arguments, *location_args, f"--target-table={table}"]) == 0
    assert table.read().count() == rows


def test_builtin_job_writes_to_given_database_and_output_path(
    spark, small_dir, database, tmp_path
):
    location_args = [
        f"--data={small_dir}",
        f"--database={database}",
        f"--output={tmp_path / 'out'}",
    ]
    assert main(["job", "product_catalog_transfer", *location_args]) == 0
    product_count = sql_value(small_dir, "SELECT count(*) FROM product_catalog")
    assert Table(spark, database, "product_catalog").read().count() == product_count
    assert spark.read.parquet(str(tmp_path / "out")).count() == product_count


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["run", "--config=absent.toml"],
        ["copy", "--source-table=a", "--target-table=b"],
        ["copy", "--source-catalog", "--target-table=b"],
        ["copy", "--source-catalog", "--source-table=a"],
        ["job", "no_such_job", "--data=."],
        ["job", "audit_job_history", "--data=.", "--database=x"],
    ],
)
def test_invalid_arguments_exit_with_code_two(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2
