"""Tests for cost drivers on large clusters: scans, shuffles, file counts and shared storage."""

import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, concat_ws, lit, sha2

from tableferry import (
    ConfigError,
    ParquetFolder,
    ReadLimits,
    Selection,
    Transfer,
    copy_table,
    write_table,
)
from tableferry.jobs import audit_reports, config_checks, read_planning, reconciliation
from tableferry.plans import preflight
from tableferry.session import with_settings
from tableferry.sinks.spreading import preserve_read_parallelism
from tableferry.storage import StoragePath
from tableferry.streaming.runner import StreamRun
from tableferry.streaming.transfers import stream_append
from tableferry.workspace import materialize, scratch_space, shared_folder
from tests.support import (
    data_files,
    executed_plan,
    plan_text,
    collect_with_task_counts,
    settings,
)


def test_parquet_read_pushes_down_filter_and_prunes_columns(spark, small_dir):
    selection = Selection("customer_profiles", ["name"], "region = 'REGION_B'")
    plan = executed_plan(ParquetFolder(small_dir).read(spark, selection))
    assert "EqualTo(region,REGION_B)" in plan
    assert "ReadSchema: struct<name:string,region:string>" in plan


def test_read_limits_apply_only_to_throttled_sources(spark, tmp_path):
    spark.range(60, numPartitions=6).write.parquet(str(tmp_path / "numbers.parquet"))

    def count_partitions(throttled):
        source = ParquetFolder(str(tmp_path), throttled)
        return source.read(
            spark, Selection("numbers"), ReadLimits(2)
        ).rdd.getNumPartitions()

    with settings(spark, {"spark.sql.files.minPartitionNum": "6"}):
        assert (
            count_partitions(throttled=True),
            count_partitions(throttled=False),
        ) == (2, 6)


@pytest.mark.parametrize(
    ("job", "scans", "shuffles"),
    [
        (read_planning.range_read_fixed_bounds, 1, 0),
        (read_planning.predicate_sliced_read, 1, 0),
        (read_planning.predicate_coverage_check, 1, 1),
        (read_planning.hot_key_detection, 1, 2),
        (read_planning.source_column_profile, 1, 2),
        (read_planning.partition_column_cardinality, 1, 2),
        (reconciliation.reconcile_partition_counts, 2, 1),
        (reconciliation.reconcile_row_diff, 2, 1),
        (reconciliation.reconcile_column_mismatches, 2, 1),
        (audit_reports.audit_table_history, 1, 0),
    ],
)
def test_jobs_have_expected_scan_and_shuffle_counts(
    spark, small_dir, job, scans, shuffles
):
    plan = executed_plan(job(spark, small_dir))
    assert (plan.count("FileScan"), plan.count("Exchange ")) == (scans, shuffles)


@pytest.mark.parametrize(
    "job",
    [
        audit_reports.audit_job_runs,
        audit_reports.audit_failure_streaks,
        audit_reports.audit_peak_concurrency,
        audit_reports.audit_column_exposure,
        read_planning.duplicate_key_report,
    ],
)
def test_shuffles_exclude_long_text_columns(spark, small_dir, job):
    shuffles = re.findall("Exchange .*", executed_plan(job(spark, small_dir)))
    assert shuffles and not re.search(
        "error_message|memo|SinglePartition", " ".join(shuffles)
    )


def test_column_profile_task_count_scales_with_input_size(spark, tmp_path):
    digests = (sha2(concat_ws("-", "id", lit(salt)), 512) for salt in range(4))
    df = spark.range(80_000, numPartitions=8).select(concat(*digests).alias("memo"))
    df.write.parquet(
        str(tmp_path / "customer_transactions.parquet"), compression="none"
    )
    serial_conf = {
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.shuffle.partitions": "1",
    }
    with settings(spark, serial_conf):
        original_conf = spark.conf.getAll
        profile_df = read_planning.source_column_profile(spark, str(tmp_path))
        rows, (scan_tasks, aggregate_tasks, _) = collect_with_task_counts(profile_df)
        assert spark.conf.getAll == original_conf
    assert [row[:4] for row in rows] == [("memo", 80_000, 0, 80_000)]
    assert scan_tasks >= 5 and aggregate_tasks >= 5


def test_job_runs_report_scans_audit_log_once(spark, small_dir):
    assert "ReusedExchange" in executed_plan(
        audit_reports.audit_job_runs(spark, small_dir)
    )


def test_write_table_scans_source_once(spark, table):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    df = spark.range(100, numPartitions=1).mapInArrow(count_rows, "id bigint")
    write_table(df.selectExpr("id", "id % 2 AS odd"), table, partition_by=["odd"])
    assert rows_read.value == 100


@pytest.mark.parametrize("streamed", [False, True])
def test_write_splits_only_skewed_partitions_across_tasks(
    spark, table, tmp_path, streamed
):
    zone = "if(id % 3 = 0, 0, id % 20)"
    df = spark.range(90_000, numPartitions=10).selectExpr(
        "xxhash64(id) AS n", f"{zone} AS zone"
    )
    small_task_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.files.minPartitionNum": "10",
        "spark.sql.shuffle.partitions": "200",
    }
    with settings(spark, small_task_conf):
        if streamed:
            landing = str(tmp_path / "landing")
            run = StreamRun(str(tmp_path / "checkpoint"))
            df.write.parquet(landing)
            stream_df = run.read(spark, landing, df.schema)
            stream_append(stream_df, table, run, ["zone"]).awaitTermination()
        else:
            write_table(df, table, partition_by=["zone"])
    file_counts = Counter(name.partition("/")[0] for name in data_files(table))
    assert file_counts.pop("zone=0") >= 4
    assert set(file_counts.values()) == {1}


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    (file_path,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_with_settings_inherits_session_conf_without_mutating_it(spark):
    key = "spark.sql.sources.partitionOverwriteMode"
    with settings(
        spark, {"spark.sql.session.timeZone": "Asia/Tokyo", "fs.made.up": "yes"}
    ):
        original_conf = spark.conf.getAll
        df = with_settings(spark.range(3), {key: "dynamic"})
        assert spark.conf.getAll == original_conf
        assert df.sparkSession.conf.getAll == original_conf | {key: "dynamic"}
    assert df.count() == 3
    assert not any(entry.isTemporary for entry in spark.catalog.listTables())


def test_throttled_read_does_not_limit_write_parallelism(spark, table, tmp_path):
    spark.range(200_000, numPartitions=6).write.parquet(
        str(tmp_path / "numbers.parquet")
    )
    source = ParquetFolder(str(tmp_path), throttled=True)
    df = preserve_read_parallelism(
        source.read(spark, Selection("numbers"), ReadLimits(1))
    )
    assert "Coalesce 1" in plan_text(df.hint("rebalance"))
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}):
        with settings(
            spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
        ):
            copy_table(
                spark, source, Transfer(Selection("numbers"), str(table)), ReadLimits(1)
            )
    assert len(data_files(table)) > 4


def test_freshness_report_does_not_shuffle_error_messages(spark, small_dir):
    df = audit_reports.audit_table_freshness(spark, small_dir)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = spark._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", plan)
    assert shuffle_inputs and "error_message" not in " ".join(shuffle_inputs)


def test_schema_gate_report_uses_two_joins(spark, small_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = executed_plan(config_checks.schema_gate_report(spark, small_dir))
    assert (plan.count("FileScan"), plan.count("Join "), plan.count("- Exchange ")) == (
        2,
        2,
        4,
    )


@pytest.mark.parametrize(
    ("check", "expected"),
    [
        (preflight.spec_problems, [(1, "unknown_column", "nightly")]),
        (preflight.read_plans, [(1, "id", "int", "range", 4)]),
        (preflight.gate_verdicts, [(1, "rejected", "fax", False)]),
        (
            preflight.type_drift,
            [("core.users", "mart.users", "age", "int", None, "source_only")],
        ),
        (preflight.uncopied_columns, [("core.users", "age", "int", 1)]),
    ],
)
def test_preflight_checks_avoid_automatic_broadcast_joins(
    spark, frame, check, expected
):
    specs_df = frame(
        [
            (
                1,
                "nightly",
                "core",
                "users",
                "mart",
                "users",
                ["id", "fax"],
                None,
                [],
                "append",
                4,
            )
        ],
        "spec_id long, job_id string, source_db string, source_table string, target_db string, "
        "target_table string, column_list array<string>, row_filter string, "
        "partition_cols array<string>, write_mode string, parallelism int",
    )
    catalog_columns = [("core", "id"), ("core", "age"), ("mart", "id")]
    catalog_df = frame(
        [(database, "users", name, "int") for database, name in catalog_columns],
        "db_name string, table_name string, column_name string, data_type string",
    )
    result_df = check(specs_df, catalog_df)
    assert result_df.collect() == expected
    assert "Broadcast" not in plan_text(result_df)


def test_scratch_space_deletes_intermediate_results_on_exit(spark):
    with scratch_space(spark) as scratch:
        intermediate_df, metrics = scratch.measure(
            spark.range(4).repartition(2), F.sum("id")
        )
        assert (intermediate_df.count(), metrics) == (4, [6])
    assert not StoragePath.at(spark, scratch.folder).exists()
