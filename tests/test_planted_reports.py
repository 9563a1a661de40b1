"""Tests for reports on small synthetic datasets with handwritten expected rows."""

from datetime import date, timedelta
from itertools import accumulate

from tableferry.audit import compliance, incidents, timelines
from tableferry.plans import preflight
from tests.audit_records import START, audit_log, failure_record, record
from tests.support import assert_same_rows

DAY = 24 * 60
SECONDS_PER_DAY = 60 * DAY


def make_run_records(job_id, days):
    return [record(day * DAY, job_id=job_id, duration_ms=0) for day in days]


def timestamp_for_day(day):
    return START + timedelta(day)


def make_specs(frame, *specs):
    rows = [
        (spec_id, "job", "db", source, "db", target, columns, True)
        for spec_id, (source, target, columns) in enumerate(specs)
    ]
    return frame(
        rows,
        "spec_id bigint, job_id string, source_db string, source_table string, target_db string, "
        "target_table string, column_list array<string>, enable_audit boolean",
    )


def test_missed_runs_include_stopped_jobs_and_skipped_runs_but_not_irregular_jobs(
    spark,
):
    records = [
        *make_run_records("dead", range(20)),
        *make_run_records("skipped", set(range(61)) - {30}),
        *make_run_records("weekdays", (day for day in range(61) if day % 7 < 5)),
        *make_run_records("irregular", accumulate([1, 1, 4, 1, 2, 1, 5] * 4)),
        *make_run_records("young", range(3)),
    ]
    assert_same_rows(
        timelines.find_missed_runs(audit_log(spark, records), as_of=date(2024, 3, 1)),
        [
            (
                "dead",
                timestamp_for_day(19),
                None,
                41 * SECONDS_PER_DAY,
                SECONDS_PER_DAY,
            ),
            (
                "skipped",
                timestamp_for_day(29),
                timestamp_for_day(31),
                2 * SECONDS_PER_DAY,
                SECONDS_PER_DAY,
            ),
        ],
    )


def test_failure_impact_counts_each_downstream_table_once(spark, frame):
    edges = ["ab", "bc", "bd", "ce", "de", "eb", "xy", "pq"]
    records = [record(0, table_name="A"), *[failure_record(1, table_name="a")] * 2]
    records += [failure_record(2, table_name="a"), failure_record(0, table_name="x")]
    records += [failure_record(0, table_name="p"), record(1, table_name="p")]
    specs_df = make_specs(frame, *((source, target, []) for source, target in edges))
    assert_same_rows(
        compliance.compute_failure_impact(audit_log(spark, records), specs_df),
        [(0, "job", "db.b", START, 2, 3), (6, "job", "db.y", None, 1, 0)],
    )


def test_uncopied_columns_exclude_columns_referenced_by_any_spec(frame):
    specs_df = make_specs(
        frame,
        ("Orders", "one", ["ID", "net + tax AS note"]),
        ("orders", "two", ["id"]),
        ("shops", "three", ["*"]),
    )
    columns = {
        "orders": ["id", "net", "tax", "note"],
        "shops": ["id"],
        "unread": ["id"],
    }
    catalog_df = frame(
        [
            ("db", table, name, "int")
            for table, names in columns.items()
            for name in names
        ],
        "db_name string, table_name string, column_name string, data_type string",
    )
    uncopied_df = preflight.uncopied_columns(specs_df, catalog_df)
    assert_same_rows(
        uncopied_df.select("source_name", "column_name", "spec_count"),
        [("db.orders", "note", 2)],
    )


def test_incidents_are_grouped_by_root_cause_ignoring_stack_frames(spark):
    messages = [
        "Job aborted\n\tat one.frame\nCaused by: disk 3 is full",
        "Job aborted\n\tat other.frame\n\tin deeper.frame\nCaused by: disk 7 is full",
        "Job aborted\n\tat one.frame\nCaused by: login refused",
    ]
    audit_df = audit_log(
        spark, [failure_record(minute, text) for minute, text in enumerate(messages)]
    )
    rows = incidents.assign_incidents(audit_df).orderBy("transfer_timestamp").collect()
    assert rows[0].incident_id == rows[1].incident_id != rows[2].incident_id
