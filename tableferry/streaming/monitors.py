"""Streaming metrics and alerts over audit records.

Running aggregates are kept in Spark's state store, with one entry per window and cluster. State
grows with time rather than record volume, so arbitrarily late records can still be counted. Each
micro-batch emits cumulative totals for the windows it updated. The target, a ``sinks.versions``
view, selects the row with the highest transfer count per key, which makes replays idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.streaming import StreamingQuery

from tableferry.audit.columns import ROUTE, normalize_cluster, failed, route_columns
from tableferry.functions.values import rows_per_second
from tableferry.sinks.catalog import Table
from tableferry.sinks.versions import add_versions, create_latest_view
from tableferry.streaming.runner import StreamRun


def stream_hourly_stats(
    records: DataFrame, table: Table, run: StreamRun
) -> StreamingQuery:
    """Maintain hourly transfer counts, failure counts, row totals and throughput per route."""
    throughput = rows_per_second(F.sum("rows_transferred"), F.sum("duration_ms"))
    hourly_df = (
        records.groupBy(F.window("transfer_timestamp", "1 hour"), *route_columns())
        .agg(
            count("*").alias("transfer_count"),
            count_if(failed()).alias("failure_count"),
            F.sum("rows_transferred").alias("total_rows"),
            throughput.alias("rows_per_second"),
        )
        .select(col("window.start").alias("hour_start"), "*")
        .drop("window")
    )
    return _upsert_aggregates(hourly_df, table, run, "hour_start", ROUTE)


def hourly_stats(table: Table) -> DataFrame:
    """Return the metrics written so far by ``stream_hourly_stats``."""
    return table.read()


def stream_failure_windows(
    records: DataFrame,
    table: Table,
    run: StreamRun,
    hours: int = 6,
    min_failures: int = 3,
) -> StreamingQuery:
    """Track windows, sliding hourly, where a source cluster had at least ``min_failures`` failures.

    Failure counts never decrease, so no retractions are needed. ``current_alerts`` applies the
    failure rate threshold.
    """
    window = F.window("transfer_timestamp", f"{hours} hours", "1 hour")
    windows_df = (
        records.groupBy(normalize_cluster("source_cluster"), window)
        .agg(
            count("*").alias("transfer_count"),
            count_if(failed()).alias("failure_count"),
            F.max(when(failed(), col("transfer_timestamp"))).alias("last_failure_at"),
        )
        .filter(col("failure_count") >= min_failures)
        .withColumn("window", col("window.start"))
        .withColumnRenamed("window", "window_start")
    )
    return _upsert_aggregates(
        windows_df, table, run, "window_start", ["source_cluster"]
    )


def current_alerts(table: Table) -> DataFrame:
    """Return tracked windows with a failure rate above 50%. Later successes can clear an alert."""
    return table.read().filter("failure_count * 2 > transfer_count")


def _upsert_aggregates(
    aggregates_df: DataFrame,
    table: Table,
    run: StreamRun,
    time_column: str,
    keys: Sequence[str],
) -> StreamingQuery:
    create_latest_view(
        aggregates_df.schema, table, [time_column, *keys], ["transfer_count"]
    )
    return run.into_table(
        aggregates_df, table, lambda batch_df, target, _: add_versions(batch_df, target)
    )
