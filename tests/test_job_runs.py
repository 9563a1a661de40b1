"""Tests for sessionizing job runs from time-bucket aggregates: shuffle volume and edge cases."""

from datetime import timedelta

from tableferry.audit import timelines
from tests.audit_records import START, audit_log, failure_record, record
from tests.support import assert_same_rows, plan_text, shuffle_stats


def test_records_are_read_and_shuffled_once(spark, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)
    materialized_dfs = []
    materialize = timelines.materialize

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    def spy_on_materialize(df):
        materialized_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr(timelines, "materialize", spy_on_materialize)
    records = [
        record(60 * hour + 1, table_name=f"t{n}")
        for hour in range(5)
        for n in range(200)
    ]
    audit_df = audit_log(spark, records)
    runs_df = timelines.sessionize_job_runs(
        audit_df.mapInArrow(count_rows, audit_df.schema.toNullable())
    )
    assert [run.table_count for run in runs_df.collect()] == [200] * 5
    assert rows_read.value == len(records)
    assert "Broadcast" not in plan_text(runs_df)
    rows_shuffled = sum(
        count for df in [*materialized_dfs, runs_df] for _, count in shuffle_stats(df)
    )
    assert rows_shuffled < 1.1 * len(records)


def test_edge_case_records_are_counted_consistently_in_short_and_long_runs(spark):
    def make_run_records(job_id, end_minute):
        records = [
            *[
                failure_record(1, table_name="retried"),
                record(end_minute, table_name="retried"),
            ]
            * 2,
            record(1, table_name="relapsed"),
            failure_record(end_minute, table_name="relapsed"),
            failure_record(1, table_name=None),
            failure_record(end_minute, table_name=None),
            failure_record(end_minute, None, table_name=None),
            record(end_minute, table_name="", success=None, rows_transferred=None),
        ]
        return [row | {"job_id": job_id, "duration_ms": -5} for row in records]

    end_minutes = {"short": 2, "long": 11, None: 11}
    records = [
        row
        for job_id, end in end_minutes.items()
        for row in make_run_records(job_id, end)
    ]
    audit_df = audit_log(spark, [*records, record(transfer_timestamp=None)])
    expected = [
        (
            job_id,
            START + timedelta(minutes=1),
            START + timedelta(minutes=end),
            8,
            4,
            5,
            1,
            200,
        )
        for job_id, end in end_minutes.items()
    ]
    assert_same_rows(timelines.sessionize_job_runs(audit_df), expected)
