"""Tests that skew-resistant joins and window operators return correct results and split hot keys."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, repeat

from tableferry.operators import joins, ordered
from tests.support import assert_same_rows, executed_plan, settings

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_PARTITION_SETTINGS = NO_AUTOMATIC_BROADCAST | {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.shuffle.partitions": "40",
}
EDGE_CASE_ROWS = [
    ("a", None, 1),
    (None, "a", 1),
    ("a", "", 1),
    ("", "a", 1),
    (None, None, None),
]


def minute(count):
    return datetime(2024, 3, 10) + timedelta(minutes=count)


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    lookup_df = spark.range(100).groupBy(col("id").alias("key")).count()

    def sum_by_key(joined_df):
        return joined_df.groupBy("key").agg(F.sum("id"), F.sum("count"))

    with settings(spark, SMALL_PARTITION_SETTINGS):
        baseline_df = sum_by_key(df.join(lookup_df, ["key"], "left"))
        skew_join_df = sum_by_key(joins.skew_join(df, lookup_df, ["key"], "left"))
        assert "skew=true" not in executed_plan(baseline_df)
        assert "skew=true" in executed_plan(skew_join_df)
        assert_same_rows(skew_join_df, baseline_df)


@pytest.mark.parametrize(("max_rows", "is_broadcast"), [(3, True), (2, False)])
def test_lookup_is_broadcast_only_within_row_limit(spark, max_rows, is_broadcast):
    with settings(spark, NO_AUTOMATIC_BROADCAST):
        joined_df = spark.range(10).join(
            joins.broadcast_if_small(spark.range(3), max_rows), "id"
        )
        assert ("Broadcast" in executed_plan(joined_df)) == is_broadcast
        assert_same_rows(joined_df, zip(range(3)))


def test_lookup_over_byte_limit_is_not_broadcast(spark):
    lookup_df = spark.range(3).withColumn("memo", repeat(lit("x"), 400))
    with settings(spark, NO_AUTOMATIC_BROADCAST):
        joined_df = spark.range(10).join(
            joins.broadcast_if_small(lookup_df, max_bytes=1000), "id"
        )
        assert "Broadcast" not in executed_plan(joined_df)


@pytest.mark.parametrize(("max_rows", "is_broadcast"), [(10, True), (9, False)])
def test_finds_same_new_rows_with_and_without_broadcast(
    spark, frame, max_rows, is_broadcast
):
    incoming_df = frame(EDGE_CASE_ROWS * 2, "a string, b string, n int")
    existing_rows = [
        EDGE_CASE_ROWS[0],
        EDGE_CASE_ROWS[4],
        EDGE_CASE_ROWS[4],
        ("z", "z", 1),
    ]
    existing_df = frame(existing_rows, "a string, b string, n long")
    with settings(spark, NO_AUTOMATIC_BROADCAST):
        new_df = joins.find_new_rows(incoming_df, existing_df, max_rows)
        assert ("Broadcast" in executed_plan(new_df)) == is_broadcast
        assert_same_rows(new_df, EDGE_CASE_ROWS[1:4])


def test_deduplication_removes_only_exact_duplicates(frame):
    df = frame(EDGE_CASE_ROWS * 3, "a string, b string, n int")
    assert_same_rows(joins.deduplicate_and_select(df, "n"), [(1,)] * 4 + [(None,)])


def test_latest_per_key_keeps_whole_row_and_breaks_ties_on_other_columns(frame):
    df = frame(
        [
            ("z", 1, None),
            (None, 1, 2),
            ("b", 1, 1),
            ("a", 2, 1),
            ("b", 2, 1),
            (None, None, None),
        ],
        "`the.text` string, id int, version int",
    )
    latest_df = joins.latest_per_key(df, ["id"], ["version"])
    assert_same_rows(latest_df, [(None, 1, 2), ("b", 2, 1), (None, None, None)])


@pytest.mark.parametrize("count", [1, 3])
def test_lag_values_span_sparse_and_dense_time_buckets(frame, count):
    rng, expected = random.Random(1), []
    for key in (1, 5, 40, 90, 400):
        times = sorted(rng.sample(range(600), key))
        padded = [None] * count + times
        expected += [
            (key, minute(t), t, padded[n : n + count][::-1])
            for n, t in enumerate(times)
        ]
    df = frame([row[:3] for row in expected], "key int, at timestamp_ntz, value int")
    assert_same_rows(
        ordered.with_lag_values(df, ["key"], "at", "value", count), expected
    )


def test_sessionization_matches_sequential_interval_merge(frame):
    rng = random.Random(2)
    starts = [(rng.randrange(3), rng.randrange(1500)) for _ in range(200)]
    intervals = [
        (key, start, start + rng.choice([0, 1, 9, 45])) for key, start in starts
    ]
    sessions = defaultdict(list)
    for key, start, end in sorted(intervals):
        if (
            not sessions[key]
            or start > max(prev_end for _, prev_end in sessions[key][-1]) + 10
        ):
            sessions[key].append([])
        sessions[key][-1].append((start, end))
    expected = [
        (key, *map(minute, (*interval, session[0][0])))
        for key in sessions
        for session in sessions[key]
        for interval in session
    ]
    df = frame(
        [row[:3] for row in expected], "key int, a timestamp_ntz, b timestamp_ntz"
    )
    assert_same_rows(
        ordered.with_sessions(df, ["key"], "a", "b", gap_minutes=10), expected
    )
