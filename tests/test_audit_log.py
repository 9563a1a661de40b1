"""Test that appends and compaction preserve all audit records, and cover report edge cases."""

from collections import Counter
from datetime import UTC, date, timedelta

import pytest
from pyspark.sql.functions import lit, octet_length, repeat

from tableferry import AuditLog, Table, TransferError
from tableferry.audit import reports, timelines
from tableferry.audit.log import AUDIT_SCHEMA
from tableferry.sinks import delivery
from tests.audit_records import START, audit_log, failure_record, record
from tests.support import assert_same_rows, data_files, table_names

MARCH_OFFSET_MINUTES = 60 * 24 * 60


@pytest.fixture
def audit(table):
    return AuditLog(table)


def at(minute):
    return START + timedelta(minutes=minute)


def test_compaction_preserves_records_and_allows_further_appends(spark, audit):
    batch_df = audit_log(
        spark, [record(), record(), failure_record(MARCH_OFFSET_MINUTES, None)]
    )
    audit.append(batch_df)
    audit.append(batch_df)
    audit.compact()
    assert len(data_files(audit.table)) == 2
    audit.append(batch_df)
    audit.append(batch_df, key="once")
    audit.append(batch_df, key="once")
    audit.compact()
    assert_same_rows(audit.read(), batch_df.collect() * 4)
    assert_same_rows(
        audit.months().select(
            "month_start", "row_count", "failure_count", "file_count"
        ),
        [(date(2024, 1, 1), 8, 0, 1), (date(2024, 3, 1), 4, 4, 1)],
    )


def test_compaction_splits_identical_records_across_files_by_row_count(spark, audit):
    audit.append(
        audit_log(
            spark,
            [record()] * 900 + [record(MARCH_OFFSET_MINUTES + n) for n in range(20)],
        )
    )
    audit.compact(rows_per_file=200)
    files_per_partition = Counter(
        name.partition("/")[0] for name in data_files(audit.table)
    )
    assert files_per_partition == {
        "month_start=2024-01-01": 5,
        "month_start=2024-03-01": 1,
    }


def test_compaction_splits_large_records_across_files_by_size(spark, audit):
    # 3,000 synthetic messages of 100 kB each exceed the default size limit for one file.
    failures_df = audit_log(spark, [failure_record(0)] * 3000)
    audit.append(failures_df.withColumn("error_message", repeat(lit("é"), 50_000)))
    audit.append(audit_log(spark, [record(MARCH_OFFSET_MINUTES)] * 3000))
    audit.compact()
    assert_same_rows(
        audit.months().select("month_start", "row_count", "file_count"),
        [(date(2024, 1, 1), 3000, 2), (date(2024, 3, 1), 3000, 1)],
    )
    assert audit.read().filter(octet_length("error_message") == 100_000).count() == 3000


@pytest.mark.parametrize("moment", ["create", "rename_to"])
def test_compaction_preserves_concurrent_append(spark, audit, monkeypatch, moment):
    audit.append(audit_log(spark, [record(0)]))
    original_method = getattr(Table, moment)

    def append_then_call_original(*args):
        monkeypatch.undo()
        audit.append(audit_log(spark, [record(1)]))
        original_method(*args)

    for append_count in (1, 2):
        monkeypatch.setattr(Table, moment, append_then_call_original)
        audit.compact()
        assert_same_rows(
            audit.read(), audit_log(spark, [record(0), *[record(1)] * append_count])
        )
    assert table_names(spark, audit.table.database) == {audit.table.name}


def test_append_is_retried_after_concurrent_compaction(spark, audit, monkeypatch):
    audit.append(audit_log(spark, [record(0)]))

    def write_then_compact(*args):
        monkeypatch.undo()
        count = delivery.counted_write(*args)
        audit.compact()
        return count

    monkeypatch.setattr(delivery, "counted_write", write_then_compact)
    audit.append(audit_log(spark, [record(1)]))
    assert_same_rows(audit.read(), audit_log(spark, [record(0), record(1)]))


def test_compaction_rolls_back_on_row_count_mismatch(spark, audit, monkeypatch):
    audit.append(audit_log(spark, [record(0), record(1)]))
    monkeypatch.setattr(
        "tableferry.audit.log._one_task_per_file", lambda df, _: df.limit(1)
    )
    with pytest.raises(TransferError, match="has 2 rows, its new copy 1"):
        audit.compact()
    assert audit.read().count() == 2


def test_timezone_aware_table_is_written_and_read_in_utc(spark, audit):
    columns = AUDIT_SCHEMA.toDDL().replace("TIMESTAMP_NTZ", "TIMESTAMP")
    spark.sql(f"CREATE TABLE {audit.table} ({columns}) USING parquet")
    log_df = audit_log(spark, [record()])
    audit.append(log_df)
    assert_same_rows(audit.read(), log_df)
    (stored_seconds,) = (
        audit.table.read().selectExpr("unix_seconds(transfer_timestamp)").first()
    )
    assert stored_seconds == START.replace(tzinfo=UTC).timestamp()


def test_history_reports_prevent_sql_injection_and_sort_newest_first(spark):
    payload = "x' OR '1' = '1"
    records = [
        record(minute, job_id=payload, table_name=payload) for minute in (2, 3, 1)
    ] + [record(9)]
    log_df = audit_log(spark, records)
    assert [row[2] for row in reports.job_history(log_df, payload).collect()] == [
        at(3),
        at(2),
        at(1),
    ]
    assert [row[2] for row in reports.table_history(log_df, payload, 2).collect()] == [
        at(3),
        at(2),
    ]


def test_stats_start_at_midnight_and_sort_by_transfer_count_descending(spark):
    records = [
        record(-0.001),
        record(0),
        *(failure_record(n, table_name="z") for n in (1, MARCH_OFFSET_MINUTES)),
    ]
    stats_df = reports.transfer_stats(
        audit_log(spark, records), days=3, today=date(2024, 1, 4)
    )
    assert stats_df.collect() == [
        ("z", 2, 0, 1000, 0, 2),
        ("table", 1, 100, 1000, 1, 0),
    ]


def test_records_with_null_empty_and_unknown_cluster_are_each_ranked(spark):
    log_df = audit_log(
        spark, [record(source_cluster=name) for name in (None, None, "", "unknown")]
    )
    ranked_df = reports.slowest_transfers(log_df).select("source_cluster", "place")
    assert_same_rows(ranked_df, [("unknown", rank) for rank in (1, 2, 3)])


def test_gap_equal_to_session_timeout_does_not_end_run(spark):
    log_df = audit_log(
        spark, [record(minute, duration_ms=0) for minute in (0, 10, 20.001)]
    )
    runs_df = timelines.sessionize_job_runs(log_df).select(
        "run_start", "transfer_count"
    )
    assert_same_rows(runs_df, [(at(0), 2), (at(20.001), 1)])


def test_back_to_back_transfers_do_not_overlap(spark):
    log_df = audit_log(spark, [record(minute, duration_ms=60_000) for minute in (1, 2)])
    assert timelines.compute_peak_concurrency(log_df).first()[2:] == (2, 1, at(0))
