"""Read-only jobs that reconcile the replicas against the home region's source rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from tableferry.functions.values import sum_amounts
from tableferry.jobs.warehouse import HOME_PAYMENTS, IN_HOME_REGION, load
from tableferry.operators import reconcile


def reconcile_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and replica row counts and total amounts per date (the cheapest check)."""
    return reconcile.compare_partition_totals(
        *_load_source_and_replica(spark, data_dir), ["transaction_date"], "amount"
    )


def reconcile_partition_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and replica checksums per date to detect changes that totals miss."""
    checksums = reconcile.compare_partition_checksums(
        *_load_source_and_replica(spark, data_dir), ["transaction_date"]
    )
    return checksums.drop("source_rows", "target_rows")


def reconcile_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an exact diff of the replica's missing and extra payment rows."""
    return reconcile.row_differences(*_load_source_and_replica(spark, data_dir))


def reconcile_column_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return column mismatches between source and replica for each payment's latest version."""
    compare_cols = ["customer_id", "amount", "transaction_date", "status"]
    source, replica = _load_source_and_replica(spark, data_dir)
    return reconcile.column_mismatches(
        source, replica, "transaction_id", "updated_at", compare_cols
    )


def replica_orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with replicated payments but no replicated profile, and report the cause."""
    totals = [
        count("*").alias("transaction_rows"),
        sum_amounts("amount").alias("total_amount"),
    ]
    return reconcile.find_orphan_keys(
        children=load(spark, data_dir, "replica_transactions"),
        copied_parents=load(spark, data_dir, "replica_profiles"),
        source_parents=load(spark, data_dir, "customer_profiles"),
        key="customer_id",
        selected=expr(IN_HOME_REGION),
        totals=totals,
    ).fillna("unknown_customer", ["cause"])


def _load_source_and_replica(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, HOME_PAYMENTS), load(
        spark, data_dir, "replica_transactions"
    )
