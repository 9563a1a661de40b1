"""Audit history and summary reports. Names are compared as literals, not interpolated into SQL."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    lit,
    lower,
    percentile_approx,
    pmod,
    row_number,
    sort_array,
    spark_partition_id,
    split,
    struct,
    trim,
    when,
)

from tableferry.audit.columns import (
    JOB_TABLE,
    ROUTE,
    normalize_cluster,
    error_signature,
    failed,
    route_columns,
)
from tableferry.functions.times import utc_now
from tableferry.functions.values import rows_per_second
from tableferry.operators.joins import (
    broadcast_if_small,
    skew_join,
    deduplicate_and_select,
)
from tableferry.workspace import materialize

_BUCKETS_PER_RANK = 25


def table_history(audit_df: DataFrame, table_name: str, limit: int = 100) -> DataFrame:
    """Return a table's latest records, breaking ties deterministically on the other columns."""
    tiebreak_cols = [name for name in audit_df.columns if name != "transfer_timestamp"]
    records_df = audit_df.filter(col("table_name") == table_name)
    return records_df.orderBy(desc("transfer_timestamp"), *tiebreak_cols).limit(limit)


def job_history(audit_df: DataFrame, job_id: str) -> DataFrame:
    """Return all records for a job, newest first.

    Ties are broken by input partition id, so the sort can split a skewed timestamp across tasks.
    """
    records_df = audit_df.filter(col("job_id") == job_id).withColumn(
        "reader", spark_partition_id()
    )
    return records_df.orderBy(desc("transfer_timestamp"), "reader").drop("reader")


def transfer_stats(
    audit_df: DataFrame, days: int = 30, today: date | None = None
) -> DataFrame:
    """Aggregate transfers per table since midnight ``days`` days ago, busiest table first."""
    cutoff_date = (today or utc_now().date()) - timedelta(days)
    return (
        audit_df.filter(
            col("transfer_timestamp") >= lit(cutoff_date).cast("timestamp_ntz")
        )
        .groupBy("table_name")
        .agg(
            count("*").alias("transfer_count"),
            F.sum("rows_transferred").alias("total_rows"),
            avg("duration_ms").alias("avg_duration_ms"),
            count_if("success").alias("success_count"),
            count_if(failed()).alias("failure_count"),
        )
        .orderBy(desc("transfer_count"), "table_name")
    )


def job_metrics(audit_df: DataFrame) -> DataFrame:
    """Return table, transfer, failure and row counts, total duration and throughput per job."""
    return (
        audit_df.groupBy("job_id")
        .agg(
            count_distinct("table_name").alias("tables_processed"),
            count("*").alias("transfer_count"),
            count_if(failed()).alias("failure_count"),
            F.sum("rows_transferred").alias("total_rows"),
            F.sum("duration_ms").alias("total_duration_ms"),
        )
        .withColumn(
            "rows_per_second",
            rows_per_second(col("total_rows"), col("total_duration_ms")),
        )
    )


def slowest_transfers(audit_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` slowest successful transfers per route, counting duplicates once.

    A first pass over a few columns hashes each route's durations into buckets and takes each
    bucket's maximum. The ``top_n``-th largest maximum is a close lower bound for the result, so
    only a few records per route are shuffled. Routes with fewer non-empty buckets are not pruned.
    """
    successful_df = audit_df.filter("success")
    duration = col("duration_ms")
    bucket = pmod(F.hash(duration), top_n * _BUCKETS_PER_RANK)
    lower_bound = get(sort_array(collect_list("longest"), asc=False), top_n - 1)
    bounds_df = (
        successful_df.groupBy(*route_columns(), bucket)
        .agg(F.max(duration).alias("longest"))
        .groupBy(struct(*ROUTE).alias("route"))
        .agg(lower_bound.alias("floor"))
    )
    keyed_df = successful_df.withColumn("route", struct(*route_columns()))
    candidates_df = skew_join(
        keyed_df, broadcast_if_small(materialize(bounds_df)), ["route"]
    )
    candidates_df = candidates_df.filter(
        col("floor").isNull() | (duration >= col("floor"))
    )
    output_cols = [*JOB_TABLE, "transfer_timestamp", "rows_transferred", "duration_ms"]
    sort_cols = [duration.desc(), "transfer_timestamp", *JOB_TABLE, "rows_transferred"]
    return (
        candidates_df.distinct()
        .select(*route_columns(), *output_cols)
        .withColumn(
            "place", row_number().over(Window.partitionBy(*ROUTE).orderBy(*sort_cols))
        )
        .filter(col("place") <= top_n)
        .select(*ROUTE, "place", *output_cols)
        .withColumn(
            "rows_per_second", rows_per_second(col("rows_transferred"), duration)
        )
    )


def duration_percentiles(audit_df: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Return the p50, p95, p99 and maximum duration of successful transfers per table.

    Percentiles are approximate, with a relative rank error of at most ``1 / accuracy``.
    """
    percentiles = (50, 95, 99)
    quantiles = percentile_approx(
        "duration_ms", [pct / 100 for pct in percentiles], accuracy
    )
    return (
        audit_df.filter("success")
        .groupBy("table_name")
        .agg(
            count("*").alias("transfer_count"),
            *(quantiles[i].alias(f"p{pct}_ms") for i, pct in enumerate(percentiles)),
            F.max("duration_ms").alias("max_ms"),
        )
    )


def error_signatures(audit_df: DataFrame) -> DataFrame:
    """Group failures by error signature and count the affected jobs and tables."""
    per_table_df = (
        audit_df.filter(failed())
        .groupBy(error_signature().alias("signature"), *JOB_TABLE)
        .agg(
            count("*").alias("failures"),
            F.min("transfer_timestamp").alias("first_at"),
            F.max("transfer_timestamp").alias("last_at"),
        )
    )
    return per_table_df.groupBy("signature").agg(
        F.sum("failures").alias("failure_count"),
        count_distinct("job_id").alias("job_count"),
        count_distinct("table_name").alias("table_count"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )


def column_exposure(audit_df: DataFrame, monitored_cols: Sequence[str]) -> DataFrame:
    """Report which clusters received each monitored column, how often and by how many accounts.

    Transfers that selected all columns or have no recorded column list may have included any
    column, and are reported under ``*``. Duplicate records count once.
    """
    selected_cols = split(trim(lower("columns_selected")), " *, *")
    is_wildcard = selected_cols.isNull() | array_contains(selected_cols, "*")
    matched_cols = array_intersect(
        lit([name.lower() for name in monitored_cols]), selected_cols
    )
    exposed_col = explode(when(is_wildcard, lit(["*"])).otherwise(matched_cols))
    exposures_df = audit_df.filter("success").withColumn("column_name", exposed_col)
    transfer_cols = [
        "target_cluster",
        "table_name",
        "transfer_timestamp",
        "rows_transferred",
    ]
    return (
        deduplicate_and_select(
            exposures_df, *transfer_cols, "executed_by", "column_name"
        )
        .groupBy(normalize_cluster("target_cluster"), "table_name", "column_name")
        .agg(
            count("*").alias("transfer_count"),
            F.sum("rows_transferred").alias("total_rows"),
            count_distinct("executed_by").alias("account_count"),
            F.min("transfer_timestamp").alias("first_at"),
            F.max("transfer_timestamp").alias("last_at"),
        )
    )
