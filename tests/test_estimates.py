"""Tests that approximation and sampling jobs stay within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tableferry import RangeSlices
from tableferry.jobs import audit_reports, copies, read_planning
from tableferry.jobs.warehouse import RECENT_HOME_PAYMENTS
from tableferry.operators import skew
from tests.support import sql_rows, sql_value


@pytest.fixture(params=["sf0.1", "awkward", "empty"])
def data_dir(request, tables_at):
    """Use the largest scale factor, since sketches are exact on small inputs."""
    return tables_at(request.param)


def values_of(data_dir, expression, table="customer_transactions"):
    return [
        value for (value,) in sql_rows(data_dir, f"SELECT {expression} FROM {table}")
    ]


def assert_is_quantile(value, sorted_values, quantile, error):
    lower_rank = bisect_left(sorted_values, value)
    upper_rank = bisect_right(sorted_values, value)
    tolerance = error * len(sorted_values) + 1
    assert lower_rank < upper_rank, "the value doesn't occur"
    assert (
        lower_rank - tolerance
        <= quantile * len(sorted_values)
        <= upper_rank + tolerance
    )


def test_split_points_are_quantiles_and_slices_cover_each_row_once(spark, data_dir):
    ids = values_of(data_dir, "customer_id")
    sorted_ids = sorted(value for value in ids if value is not None)
    split_points = dict(read_planning.balanced_split_points(spark, data_dir).collect())
    assert list(split_points) == (list(range(1, 20)) if sorted_ids else [])
    assert list(split_points.values()) == sorted(split_points.values())
    for slice_number, upper_id in split_points.items():
        assert_is_quantile(upper_id, sorted_ids, slice_number / 20, error=0.001)
    conditions = RangeSlices.ending_at(
        "customer_id", list(split_points.values())
    ).conditions()
    match_count_expr = " + ".join(f"if({condition}, 1, 0)" for condition in conditions)
    assert values_of(data_dir, match_count_expr) == [1] * len(ids)


def test_balanced_slices_have_exact_row_counts_and_bounded_skew(spark, data_dir):
    count_query = (
        f"SELECT count(*) FROM customer_transactions WHERE {RECENT_HOME_PAYMENTS.where}"
    )
    total = sql_value(data_dir, count_query)
    slices = read_planning.balanced_slice_profile(spark, data_dir).collect()
    assert len(slices) <= 20 and sum(row.row_count for row in slices) == total
    for row in slices:
        condition = row.condition.replace("`", '"')
        assert sql_value(data_dir, f"{count_query} AND ({condition})") == row.row_count
        assert total < 1000 or row.row_count < 2 * total / 20


def test_partition_cardinality_estimates_are_within_five_percent(spark, data_dir):
    estimates = read_planning.partition_column_cardinality(spark, data_dir).collect()
    assert len(estimates) == 6
    for columns, estimate, row_count in estimates:
        projection = ", ".join(
            f"nullif(CAST({name} AS VARCHAR), '')" for name in columns.split(",")
        )
        combinations = sql_rows(
            data_dir, f"SELECT {projection} FROM customer_transactions"
        )
        assert estimate == pytest.approx(len(set(combinations)), rel=0.05, abs=2)
        assert row_count == len(combinations)


def test_detects_all_hot_keys_and_excludes_infrequent_keys(spark, data_dir):
    results = read_planning.hot_key_detection(spark, data_dir).collect()
    for column in ("customer_id", "product_key", "transaction_date"):
        counts = Counter(values_of(data_dir, f"CAST({column} AS VARCHAR)"))
        hot_keys = {row.key_value: row for row in results if row.column_name == column}
        total = counts.total()
        assert {
            value for value, count in counts.items() if count >= 0.02 * total
        } <= hot_keys.keys()
        for value, row in hot_keys.items():
            assert row.total_rows == total <= 100 * counts[value]
            assert row.estimated_rows == pytest.approx(counts[value], abs=0.005 * total)


def test_sketches_merged_across_partitions_stay_within_error_bounds(spark):
    key_expr = (
        "CASE WHEN id % 50 = 0 THEN 7 WHEN id >= 4000 THEN 4611686018427387904 + id END"
    )
    df = spark.range(200_000, numPartitions=10).selectExpr(f"{key_expr} AS key")
    hot_keys = {
        row.key_value: row.estimated_rows
        for row in skew.find_hot_keys(df, ["key"]).collect()
    }
    assert hot_keys == pytest.approx({"7": 4000, None: 3920}, abs=200)
    sorted_keys = sorted(value for (value,) in df.dropna().collect())
    (median,) = skew.quantile_boundaries(df, "key", 2)
    assert_is_quantile(median, sorted_keys, 0.5, error=0.001)
    estimate = (
        skew.estimate_partition_cardinality(df, [["key"]]).first().estimated_partitions
    )
    assert estimate == pytest.approx(len(set(sorted_keys)), rel=0.05)


def test_duration_percentiles(spark, data_dir):
    query = "SELECT table_name, list(duration_ms) FROM transfer_audit_log WHERE success GROUP BY 1"
    durations = {name: sorted(values) for name, values in sql_rows(data_dir, query)}
    result = audit_reports.audit_duration_percentiles(spark, data_dir).collect()
    assert sorted(row.table_name for row in result) == sorted(durations)
    for name, count, *percentiles in result:
        assert (count, percentiles[-1]) == (len(durations[name]), durations[name][-1])
        assert percentiles == sorted(percentiles)
        for value, quantile in zip(percentiles, (0.5, 0.95, 0.99)):
            assert_is_quantile(value, durations[name], quantile, error=0.005)


def test_sample_includes_all_rows_for_ten_percent_of_customers(spark, data_dir):
    profile_counts = Counter(values_of(data_dir, "customer_id", "customer_profiles"))
    payment_counts = Counter(values_of(data_dir, "customer_id"))
    sample = copies.sampled_customer_transfer(spark, data_dir).collect()
    assert all(
        row == (row[0], profile_counts[row[0]], payment_counts[row[0]])
        for row in sample
    )
    ids = sorted(profile_counts.keys() - {None})
    sampled_ids = {row.customer_id for row in sample}
    assert sampled_ids <= set(ids)
    for subset in (ids, ids[: len(ids) // 2], ids[len(ids) // 2 :]):
        tolerance = 1.5 * math.sqrt(len(subset)) + 1
        assert len(sampled_ids.intersection(subset)) == pytest.approx(
            len(subset) / 10, abs=tolerance
        )


def test_sample_depends_on_seed_and_grows_with_fraction(spark, small_dir):
    def get_sampled_ids(**kwargs):
        sample_df = copies.sampled_customer_transfer(spark, small_dir, **kwargs)
        return {row.customer_id for row in sample_df.collect()}

    assert get_sampled_ids(seed=1) != get_sampled_ids() < get_sampled_ids(fraction=0.5)
