"""Read-only jobs that profile source tables and plan partitioned reads."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tableferry.jobs.warehouse import (
    HOME_PROFILES,
    RECENT_HOME_BOOKINGS,
    RECENT_HOME_PAYMENTS,
    load,
)
from tableferry.operators import profiling, skew
from tableferry.operators.joins import union_all
from tableferry.plans.slices import PredicateSlices, RangeSlices
from tableferry.plans.spec import Selection
from tableferry.session import small_frame
from tableferry.sources.tables import ParquetFolder

log = logging.getLogger(__name__)

SLICE_COUNT = 20


def source_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the source for the number of rows each planned transfer would copy."""
    source = ParquetFolder(data_dir)
    products = Selection("product_catalog")
    selections = [RECENT_HOME_PAYMENTS, HOME_PROFILES, RECENT_HOME_BOOKINGS, products]
    return union_all(
        source.row_counts(spark, selection).select(
            lit(selection.table).alias("table_name"), "*"
        )
        for selection in selections
    )


def source_key_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each split key's min and max after filtering, or nulls if no rows match."""
    source = ParquetFolder(data_dir)
    bounds_queries = [
        (RECENT_HOME_PAYMENTS, "customer_id"),
        (HOME_PROFILES, "customer_id"),
        (Selection("ledger_entries", where="region = 'Z'"), "txn_id"),
        (Selection("product_catalog"), "product_key"),
        (Selection("customer"), "c_nationkey"),
    ]
    return union_all(
        source.bounds(spark, selection, key).select(
            lit(selection.table).alias("table_name"),
            lit(key).alias("column_name"),
            col("min_value").cast("bigint"),
            col("max_value").cast("bigint"),
        )
        for selection, key in bounds_queries
    )


def range_slice_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the skew from splitting recent payments into equal-width customer ID ranges."""
    payments = load(spark, data_dir, RECENT_HOME_PAYMENTS)
    return skew.slice_profile(payments, "customer_id", SLICE_COUNT)


def balanced_slice_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicate and size of each slice in a balanced read of recent payments.

    A customer with enough payments to fill several slices is split further by payment ID.
    """
    slices = ParquetFolder(data_dir).balanced_slices(
        spark, RECENT_HOME_PAYMENTS, SLICE_COUNT
    )
    return skew.slice_sizes(load(spark, data_dir, RECENT_HOME_PAYMENTS), slices)


def balanced_split_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customer ID boundaries that split all payments into roughly equal slices.

    The slice predicates, which cover every row exactly once, are logged for use in a sliced read.
    """
    payments = load(spark, data_dir, "customer_transactions")
    boundaries = skew.quantile_boundaries(payments, "customer_id", SLICE_COUNT)
    log.info(
        "Balanced slices: %s",
        RangeSlices.ending_at("customer_id", boundaries).conditions(),
    )
    return small_frame(
        spark, enumerate(boundaries, start=1), "cut_no int, upper_id bigint"
    )


def range_read_fixed_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all payments in fixed date ranges; out-of-range rows go to the first or last slice."""
    selection = Selection(
        "customer_transactions", ["transaction_id", "amount", "transaction_date"]
    )
    slices = RangeSlices.even(
        "transaction_date", date(2024, 1, 1), date(2024, 3, 1), SLICE_COUNT
    )
    return ParquetFolder(data_dir).read_slices(spark, selection, slices)


def predicate_sliced_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read settled payments using region predicates that have both overlaps and gaps."""
    selection = Selection(
        "customer_transactions",
        ["transaction_id", "amount", "region"],
        "status = 'SETTLED'",
    )
    predicates = [
        "region = 'REGION_A'",
        "region IN ('REGION_B', 'REGION_C')",
        "region IN ('REGION_C', 'REGION_D')",
        "region IS NULL",
    ]
    return ParquetFolder(data_dir).read_slices(
        spark, selection, PredicateSlices(predicates)
    )


def predicate_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the payments that a proposed list of slice predicates would miss or duplicate."""
    predicates = [
        "transaction_date < '2024-01-01'",
        "transaction_date BETWEEN '2024-01-01' AND '2024-02-01'",
        "transaction_date >= '2024-02-01' AND region = 'REGION_B'",
        "transaction_date >= '2024-02-01' AND region <> 'REGION_B'",
    ]
    payments = load(spark, data_dir, "customer_transactions")
    return skew.slice_coverage(payments, PredicateSlices(predicates))


def hot_key_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers, products and dates that would overload one slice or partition."""
    payments = load(spark, data_dir, "customer_transactions")
    return skew.find_hot_keys(
        payments, ["customer_id", "product_key", "transaction_date"]
    )


def partition_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the payments target's partition count for each candidate partitioning scheme."""
    candidates = [
        ["region"],
        ["transaction_date"],
        ["region", "status"],
        ["transaction_date", "region"],
        ["customer_id"],
        ["transaction_date", "product_key"],
    ]
    return skew.estimate_partition_cardinality(
        load(spark, data_dir, "customer_transactions"), candidates
    )


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every payment column to help choose keys, partition columns and target types."""
    payments = load(
        profiling.profiling_session(spark), data_dir, "customer_transactions"
    )
    return profiling.profile_columns(payments)


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate payment IDs and whether keeping the latest update resolves each one."""
    payments = load(spark, data_dir, "customer_transactions")
    return profiling.find_duplicate_keys(payments, "transaction_id", "updated_at")


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure payment arrival lag to size the lookback window for incremental runs."""
    payments = load(spark, data_dir, "customer_transactions")
    return profiling.arrival_lag(payments, "transaction_date", "updated_at")
