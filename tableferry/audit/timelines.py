"""Time-series audit reports: runs, gaps, failure streaks, volume anomalies and peak concurrency.

The log may be skewed towards one job, table or cluster. As in ``operators.ordered``, records are
therefore sorted within time slots first, and only per-slot aggregates are sorted across a key.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bool_and,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    expr,
    greatest,
    inline,
    lead,
    lit,
    percentile,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from tableferry.audit.columns import JOB_TABLE, normalize_cluster, failed
from tableferry.functions.times import milliseconds, slot_start, utc_now
from tableferry.operators.joins import deduplicate_and_select
from tableferry.operators.ordered import session_starts, with_lag_values, with_sessions
from tableferry.workspace import materialize

RUN_GAP_MINUTES = 10


def sessionize_job_runs(
    log: DataFrame, gap_minutes: int = RUN_GAP_MINUTES
) -> DataFrame:
    """Sessionize each job's transfers into runs, split at gaps longer than ``gap_minutes``.

    ``unrecovered_tables`` counts tables with no success in the run. Records are deduplicated.

    The log is scanned and shuffled once into per-slot summaries, materialized in shared storage.
    Single-slot runs need no further aggregation; only multi-slot runs are shuffled by table name.
    """
    # Force a sort-merge join: the summaries grow with the log, so they must not be broadcast
    # even if their files are small.
    summaries = materialize(_aggregate_job_slots(log, gap_minutes)).hint("merge")
    slots = with_sessions(
        summaries, ["job_id"], "started", "run_end", gap_minutes, count_slots=True
    ).withColumnRenamed("session_start", "run_start")
    multi_slot_runs = _merge_slots(slots.filter("session_slots > 1"))
    return multi_slot_runs.union(
        slots.filter("session_slots = 1").select(*multi_slot_runs.columns)
    )


def find_missed_runs(
    log: DataFrame, as_of: date | None = None, factor: float = 1.75, min_gaps: int = 5
) -> DataFrame:
    """Find gaps between a job's runs that are much longer than its usual cadence.

    A run that never starts logs no failure, so it can only be detected as a gap. The gap from a
    job's last run to ``as_of`` (default: now) is included, with a null ``next_run_at``. A gap is
    reported if it exceeds both ``factor`` times the median and the outlier threshold
    ``p85 + 3 * (p85 - median)``, which avoids false positives for irregular jobs and weekends.
    Jobs with fewer than ``min_gaps`` completed gaps have no known cadence and are skipped.
    """
    job_window = Window.partitionBy("job_id")
    run_start = col("session_start")
    next_start = lead(run_start).over(job_window.orderBy(run_start))
    gap_end = coalesce(next_start, lit(str(as_of or utc_now())).cast("timestamp_ntz"))
    gap = col("gap_seconds")
    median_gap = col("usual_gap_seconds")
    completed_gap = when(col("next_run_at").isNotNull(), gap)
    # Runs are at least minutes apart, so the log's time range bounds each window partition's size.
    p85 = percentile(completed_gap, 0.85).over(job_window)
    transfers = log.withColumn("started", _start_time())
    return (
        session_starts(
            transfers, ["job_id"], "started", "transfer_timestamp", RUN_GAP_MINUTES
        )
        .select(
            "job_id",
            run_start.alias("last_run_at"),
            next_start.alias("next_run_at"),
            (gap_end - run_start).cast("bigint").alias("gap_seconds"),
        )
        .withColumn("usual_gap_seconds", F.median(completed_gap).over(job_window))
        .withColumns(
            {
                "gaps": count(completed_gap).over(job_window),
                "fence": p85 + 3 * (p85 - median_gap),
            }
        )
        .filter(
            (col("gaps") >= min_gaps)
            & (gap > median_gap * factor)
            & (gap > col("fence"))
        )
        .drop("gaps", "fence")
    )


def find_failure_streaks(
    log: DataFrame, min_failures: int = 2, slot_width: str = "1 hour"
) -> DataFrame:
    """Find streaks of consecutive failures per job and table, with each streak's recovery time.

    Failures sort before successes when timestamps tie. Records are deduplicated.
    """
    end_time = col("transfer_timestamp")
    outcome_cols = [*JOB_TABLE, "transfer_timestamp", "success"]
    # Successes aren't counted, so null out their other columns to deduplicate them by timestamp.
    failure_details = {
        name: when(failed(), col(name))
        for name in log.columns
        if name not in outcome_cols
    }
    records = deduplicate_and_select(log.withColumns(failure_details), *outcome_cols)
    partial_streaks = records.select(
        *JOB_TABLE,
        slot_start(end_time, slot_width).alias("slot"),
        when(failed(), end_time).alias("first_failure_at"),
        when(failed(), end_time).alias("last_failure_at"),
        failed().cast("bigint").alias("failure_count"),
        when(~failed(), end_time).alias("recovered_at"),
    )
    # A streak between two successes in the same slot is complete. It keeps its slot value so that
    # the cross-slot merge leaves it unchanged.
    is_complete = (col("successes_before") > 0) & col("recovered_at").isNotNull()
    slot_streaks = (
        _merge_partial_streaks(partial_streaks)
        .filter(~is_complete | (col("failure_count") >= min_failures))
        .withColumn("slot", when(is_complete, col("slot")))
    )
    streaks = _merge_partial_streaks(slot_streaks).filter(
        col("failure_count") >= min_failures
    )
    return streaks.drop("slot", "successes_before")


def find_volume_anomalies(
    log: DataFrame, lookback: int = 7, factor: int = 3
) -> DataFrame:
    """Find successful transfers with row counts over ``factor`` times above or below the median.

    The rolling median covers the previous ``lookback`` observations. Records with the same job,
    table and timestamp form one observation, using their maximum row count.
    """
    observations = (
        log.filter("success")
        .groupBy(*JOB_TABLE, "transfer_timestamp")
        .agg(F.max("rows_transferred").alias("rows_transferred"))
    )
    row_count, median = (
        col(name).cast("decimal(20)") for name in ("rows_transferred", "usual_rows")
    )
    anomaly_type = when(row_count * factor < median, "drop").when(
        row_count > median * factor, "spike"
    )
    return (
        with_lag_values(
            observations, JOB_TABLE, "transfer_timestamp", "rows_transferred", lookback
        )
        .filter(col("previous")[lookback - 1].isNotNull())
        .withColumn("usual_rows", sort_array("previous")[lookback // 2])
        .withColumn("kind", anomaly_type)
        .filter(col("kind").isNotNull())
        .drop("previous")
    )


def compute_peak_concurrency(log: DataFrame) -> DataFrame:
    """Compute each source cluster's daily peak concurrency and when it was first reached.

    A transfer is active over ``[start, end)``. Records are deduplicated. Concurrency is a running
    sum of start and end events, computed within ten-minute slots first and then across slots.
    """
    end_time = col("transfer_timestamp")
    events = array(
        struct(
            (end_time - milliseconds(col("duration_ms"))).alias("at"),
            lit(1).alias("step"),
        ),
        struct(end_time.alias("at"), lit(-1).alias("step")),
    )
    timed_transfers = log.filter(col("duration_ms") > 0)
    deltas = (
        deduplicate_and_select(
            timed_transfers, "source_cluster", "transfer_timestamp", "duration_ms"
        )
        .select(normalize_cluster("source_cluster"), inline(events))
        .groupBy("source_cluster", "at")
        .agg(F.sum("step").alias("change"), count_if(col("step") > 0).alias("starts"))
        .withColumn("slot", slot_start("at", "10 minutes"))
    )
    slot_window = Window.partitionBy("source_cluster", "slot").orderBy("at")
    slots = (
        deltas.withColumn("rise", F.sum("change").over(slot_window))
        .groupBy("source_cluster", "slot")
        .agg(
            F.sum("change").alias("change"),
            F.sum("starts").alias("starts"),
            F.min(when(col("starts") > 0, expr("struct(-rise AS drop, at)"))).alias(
                "peak"
            ),
        )
    )
    cluster_window = Window.partitionBy("source_cluster").orderBy("slot")
    active_at_slot_start = F.sum("change").over(cluster_window) - col("change")
    peak = F.min(expr("struct(peak.drop - carried AS drop, peak.at)"))
    return (
        slots.withColumn("carried", active_at_slot_start)
        .filter(col("starts") > 0)
        .groupBy("source_cluster", col("slot").cast("date").alias("start_date"))
        .agg(
            F.sum("starts").alias("transfers_started"),
            (-peak["drop"]).alias("peak_transfers"),
            peak["at"].alias("peak_at"),
        )
    )


def _start_time() -> Column:
    """Return a transfer's start time, clamping negative durations (e.g. a clock reset) to zero."""
    return col("transfer_timestamp") - milliseconds(greatest("duration_ms", lit(0)))


def _aggregate_job_slots(log: DataFrame, gap_minutes: int) -> DataFrame:
    """Compute run metrics per job and ``gap_minutes``-wide slot, assigning slots by start time.

    ``tables`` lists the slot's table names, with unrecovered tables first.
    """
    transfer_cols = [
        *JOB_TABLE,
        "transfer_timestamp",
        "duration_ms",
        "rows_transferred",
        "success",
    ]
    slotted_log = log.withColumn(
        "slot", slot_start(_start_time(), f"{gap_minutes} minutes")
    )
    transfers = deduplicate_and_select(
        slotted_log, "slot", *transfer_cols, gather_by=["job_id", "slot"]
    )
    # collect_set drops nulls, so wrap the name in a struct to preserve them.
    table_struct = struct("table_name")
    recovered = collect_set(when(failed(), None).otherwise(table_struct))["table_name"]
    unrecovered = array_except(
        collect_set(when(failed(), table_struct))["table_name"], recovered
    )
    tables = concat(unrecovered, recovered)
    summaries = transfers.groupBy("job_id", "slot").agg(
        F.min(_start_time()).alias("started"),
        F.max("transfer_timestamp").alias("run_end"),
        count("*").alias("transfer_count"),
        size(tables).cast("bigint").alias("table_count"),
        count_if(failed()).alias("failure_count"),
        size(unrecovered).cast("bigint").alias("unrecovered_tables"),
        F.sum("rows_transferred").alias("total_rows"),
        tables.alias("tables"),
    )
    return summaries.drop("slot")


def _merge_slots(slots: DataFrame) -> DataFrame:
    """Aggregate slots into runs, grouping by table first to distribute long runs across tasks."""
    # Take a slot's totals from its first exploded row only, to avoid double counting.
    totals = (
        F.sum(when(col("place") == 0, col(name))).alias(name)
        for name in ("transfer_count", "failure_count", "total_rows")
    )
    table_summaries = (
        slots.select("*", posexplode("tables").alias("place", "table_name"))
        .groupBy(*JOB_TABLE, "run_start")
        .agg(
            F.max("run_end").alias("run_end"),
            bool_and(col("place") < col("unrecovered_tables")).alias("is_unrecovered"),
            *totals,
        )
    )
    return table_summaries.groupBy("job_id", "run_start").agg(
        F.max("run_end").alias("run_end"),
        F.sum("transfer_count").alias("transfer_count"),
        count("*").alias("table_count"),
        F.sum("failure_count").alias("failure_count"),
        count_if("is_unrecovered").alias("unrecovered_tables"),
        F.sum("total_rows").alias("total_rows"),
    )


def _merge_partial_streaks(partial_streaks: DataFrame) -> DataFrame:
    """Merge consecutive partial streaks within each ``slot``, ending each streak at a success."""
    prior_window = (
        Window.partitionBy(*JOB_TABLE, "slot")
        .orderBy(
            coalesce("recovered_at", "last_failure_at"), col("recovered_at").isNotNull()
        )
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_streaks.withColumn(
            "successes_before", count("recovered_at").over(prior_window)
        )
        .groupBy(*JOB_TABLE, "slot", "successes_before")
        .agg(
            F.min("first_failure_at").alias("first_failure_at"),
            F.max("last_failure_at").alias("last_failure_at"),
            F.sum("failure_count").alias("failure_count"),
            F.max("recovered_at").alias("recovered_at"),
        )
    )
