"""Tests that streams handle restarts, replayed micro-batches and arbitrarily late data."""

import os
import shutil
from datetime import date, timedelta
from itertools import count

import pytest

from tableferry import TargetExists, write_table
from tableferry.sinks.versions import get_versions_table
from tableferry.streaming import monitors, transfers
from tableferry.streaming.runner import StreamRun
from tests.audit_records import START, audit_log, failure_record, record
from tests.support import assert_same_rows, data_files

MINUTES_PER_YEAR = 365 * 24 * 60


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that lands, processes and replays a batch, simulating a pre-commit crash."""
    landing = tmp_path / "landing"
    checkpoint = tmp_path / "checkpoint"
    batch_ids = count()

    def run_stream(df, start_query):
        run = StreamRun(str(checkpoint))
        start_query(run.read(spark, str(landing), df.schema), run).awaitTermination()

    def land_and_replay(df, start_query):
        batch_id = next(batch_ids)
        df.coalesce(1).write.parquet(str(landing / str(batch_id)))
        run_stream(df, start_query)
        (checkpoint / "commits" / str(batch_id)).unlink()
        (checkpoint / "commits" / f".{batch_id}.crc").unlink()
        run_stream(df, start_query)

    return land_and_replay


def test_stream_append_writes_exactly_once_and_preserves_duplicates(
    frame, table, deliver
):
    def start_query(df, run):
        return transfers.stream_append(df, table, run, ["day"])

    first_batch = [(1, date(2024, 3, 1)), (1, date(2024, 3, 1))]
    late_batch = [(1, date(2024, 3, 1)), (2, date(1970, 1, 1)), (None, None)]
    deliver(frame(first_batch, "id int, day date"), start_query)
    assert_same_rows(table.read(), first_batch)
    deliver(frame(late_batch, "id int, day date"), start_query)
    assert_same_rows(table.read(), first_batch + late_batch)


def test_running_stream_processes_backlog_in_multiple_batches(spark, table, tmp_path):
    spark.range(30, numPartitions=3).write.parquet(str(tmp_path / "landing"))
    run = StreamRun(
        str(tmp_path / "checkpoint"), interval="10 milliseconds", batch_bytes=1
    )
    stream_df = run.read(spark, str(tmp_path / "landing"), "id bigint")
    query = transfers.stream_append(stream_df, table, run)
    query.processAllAvailable()
    assert query.isActive
    query.stop()
    assert [
        batch.numInputRows for batch in query.recentProgress if batch.numInputRows
    ] == [10] * 3
    assert_same_rows(table.read(), zip(range(30)))


@pytest.mark.parametrize("partition_by", [[], ["zone"]])
def test_stream_distinct_deduplicates_across_batches(
    frame, table, deliver, partition_by
):
    def start_query(df, run):
        return transfers.stream_distinct(df, table, run, partition_by)

    batch_1 = [(1, "a"), (1, "a"), (None, None), (2, "b"), (5, "")]
    batch_2 = [(1, "a"), (1, "A"), (None, None), (None, "a"), (5, "")]
    for rows in (batch_1, batch_2):
        deliver(frame(rows, "id int, zone string"), start_query)
    expected = {
        (n, (zone or None) if partition_by else zone) for n, zone in batch_1 + batch_2
    }
    assert_same_rows(table.read(), expected)


def test_stream_append_preserves_existing_rows_and_registers_partitions(
    frame, table, deliver
):
    existing_rows = [(1, "a"), (2, "b")]
    new_rows = [(3, "b"), (4, "c"), (5, None)]
    write_table(
        frame(existing_rows, "id int, zone string"), table, partition_by=["zone"]
    )
    deliver(
        frame(new_rows, "id int, zone string"),
        lambda df, run: transfers.stream_append(df, table, run, ["zone"]),
    )
    assert_same_rows(table.read(), existing_rows + new_rows)
    assert_same_rows(table.partitions(), zip(["a", "b", "c", None]))


def test_stream_upsert_ignores_stale_versions_and_rewrites_only_to_compact(
    frame, table, deliver
):
    schema = "id int, version int, text string"
    quarantine = table.sibling("quarantine")

    def start_query(df, run):
        return transfers.stream_upsert(df, table, run, ["id"], ["version"], quarantine)

    initial_rows = {n: (n, 5, "first") for n in range(20_000)}
    deliver(frame([*initial_rows.values(), (None, 1, "keyless")], schema), start_query)
    deliver(frame([(1, 4, "late")], schema), start_query)
    assert get_versions_table(table).read().count() <= len(initial_rows) + 1
    files_before = data_files(get_versions_table(table))
    updated_rows = {n: (n, 6, None) for n in range(0, 20_000, 20)}
    deliver(frame(updated_rows.values(), schema), start_query)
    assert_same_rows(table.read(), (initial_rows | updated_rows).values())
    assert_same_rows(quarantine.read(), [(None, 1, "keyless")])
    assert files_before.items() < data_files(get_versions_table(table)).items()


def test_stream_upsert_rejects_existing_unversioned_table(frame, table, tmp_path):
    write_table(df := frame([(1, 1)], "id int, version int"), table)
    with pytest.raises(TargetExists, match="target__versions"):
        transfers.stream_upsert(df, table, StreamRun(str(tmp_path)), ["id"], [], table)


def test_hourly_stats_aggregate_late_records_by_event_time(spark, table, deliver):
    def start_query(audit_df, run):
        return monitors.stream_hourly_stats(audit_df, table, run)

    deliver(
        audit_log(spark, [record(0), record(60), record(MINUTES_PER_YEAR)]), start_query
    )
    deliver(
        audit_log(spark, [record(0), failure_record(59.999, duration_ms=2000)]),
        start_query,
    )
    assert_same_rows(
        monitors.hourly_stats(table),
        [
            (START, "north", "south", 3, 1, 200, 50.0),
            (START + timedelta(hours=1), "north", "south", 1, 0, 100, 100.0),
            (START + timedelta(days=365), "north", "south", 1, 0, 100, 100.0),
        ],
    )


def test_later_successes_clear_alerts_in_their_windows(spark, table, deliver):
    def start_query(audit_df, run):
        return monitors.stream_failure_windows(audit_df, table, run)

    def build_alerts(*hour_offsets):
        return [
            ("north", START - timedelta(hours=hours), 3, 3, START)
            for hours in hour_offsets
        ]

    deliver(audit_log(spark, [failure_record(0)] * 3), start_query)
    assert_same_rows(monitors.current_alerts(table), build_alerts(0, 1, 2, 3, 4, 5))
    deliver(audit_log(spark, [record(120)] * 3), start_query)
    assert_same_rows(monitors.current_alerts(table), build_alerts(4, 5))
