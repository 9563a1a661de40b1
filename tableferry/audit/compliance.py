"""Two-way reconciliation between the audit log and the stored transfer specs.

Audit records are matched to specs on job id (exact) and source table (case-insensitive).
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, col, count, lit, lower, when

from tableferry.audit.columns import JOB_TABLE, failed
from tableferry.functions.times import utc_now
from tableferry.operators.joins import skew_join, deduplicate_and_select
from tableferry.plans.lineage import count_downstream_tables
from tableferry.plans.stored import table_name
from tableferry.workspace import materialize

_SPEC_KEY = ["job_id", "source"]


def find_noncompliant_transfers(audit_df: DataFrame, specs_df: DataFrame) -> DataFrame:
    """Summarize successful transfers that match no current spec, by job, table and ``finding``.

    The log is pre-aggregated by job, table, filter and column list to shrink the join inputs.
    Specs are deduplicated on the join keys so that multiple matches cannot fan out a record.
    """
    configured_df = specs_df.select(
        "job_id",
        lower("source_table").alias("source"),
        coalesce("row_filter", lit("")).alias("filter"),
        array_join("column_list", ",").alias("columns"),
    )
    logged_df = (
        audit_df.filter("success")
        .groupBy(*JOB_TABLE, "filter_applied", "columns_selected")
        .agg(
            count("*").alias("transfers"),
            F.sum("rows_transferred").alias("rows"),
            F.max("transfer_timestamp").alias("last_at"),
        )
        .withColumns(
            {
                "source": lower("table_name"),
                "filter": coalesce("filter_applied", lit("")),
                "columns": coalesce("columns_selected", lit("")),
            }
        )
    )
    unmatched_df = skew_join(
        logged_df, configured_df.distinct(), configured_df.columns, "left_anti"
    )
    for flag, join_keys in {
        "has_entry": _SPEC_KEY,
        "has_filter": [*_SPEC_KEY, "filter"],
    }.items():
        spec_keys_df = (
            configured_df.select(*join_keys).distinct().withColumn(flag, lit(True))
        )
        unmatched_df = skew_join(unmatched_df, spec_keys_df, join_keys, "left")
    finding = (
        when(col("has_entry").isNull(), "not_configured")
        .when(
            col("filter_applied").isNull() & col("columns_selected").isNull(),
            "not_recorded",
        )
        .when(col("has_filter").isNull(), "filter_differs")
        .otherwise("columns_differ")
    )
    return unmatched_df.groupBy(*JOB_TABLE, finding.alias("finding")).agg(
        F.sum("transfers").alias("transfer_count"),
        F.sum("rows").alias("total_rows"),
        F.max("last_at").alias("last_at"),
    )


def compute_freshness(
    audit_df: DataFrame,
    specs_df: DataFrame,
    stale_after_days: int = 30,
    today: date | None = None,
) -> DataFrame:
    """Return each audited spec's last attempt, last success, failures since then, and ``state``.

    Records are deduplicated by hash, which avoids shuffling the error messages.
    """
    cutoff_date = (today or utc_now().date()) - timedelta(stale_after_days)
    ended_at = col("transfer_timestamp")
    last_success = col("last_success_at")
    records_df = audit_df.withColumn("source", lower("table_name"))
    latest_df = records_df.groupBy(*_SPEC_KEY).agg(
        F.max(ended_at).alias("last_attempt_at"),
        F.max(when(col("success"), ended_at)).alias("last_success_at"),
    )
    failures_df = deduplicate_and_select(
        records_df.filter(failed()), *_SPEC_KEY, "transfer_timestamp"
    )
    unresolved_df = (
        skew_join(failures_df, latest_df, _SPEC_KEY)
        .filter(~last_success.eqNullSafe(col("last_attempt_at")))
        .filter(last_success.isNull() | (ended_at > last_success))
        .groupBy(*_SPEC_KEY)
        .agg(count("*").alias("failures_since"))
    )
    audited_specs_df = specs_df.filter("enable_audit").select(
        "spec_id", "job_id", lower("source_table").alias("source")
    )
    state = (
        when(col("last_attempt_at").isNull(), "never_run")
        .when(last_success.isNull(), "never_succeeded")
        .when(last_success < lit(cutoff_date).cast("timestamp_ntz"), "stale")
        .otherwise("fresh")
    )
    return skew_join(
        audited_specs_df,
        latest_df.join(unresolved_df, _SPEC_KEY, "left"),
        _SPEC_KEY,
        "left",
    ).select(
        "spec_id",
        "last_attempt_at",
        "last_success_at",
        coalesce("failures_since", lit(0)).alias("failures_since"),
        state.alias("state"),
    )


def compute_failure_impact(audit_df: DataFrame, specs_df: DataFrame) -> DataFrame:
    """Return audited specs that have failed since their last success, with their downstream impact.

    ``downstream_tables`` counts the other tables that depend on the target and go stale with it.
    """
    failing_df = compute_freshness(audit_df, specs_df).filter("failures_since > 0")
    targets_df = specs_df.select(
        "spec_id", "job_id", table_name("target").alias("upstream")
    )
    failing_df = materialize(failing_df.join(targets_df, "spec_id"))
    downstream_df = count_downstream_tables(specs_df, failing_df.select("upstream"))
    return skew_join(failing_df, downstream_df, ["upstream"], "left").select(
        "spec_id",
        "job_id",
        col("upstream").alias("target_name"),
        "last_success_at",
        "failures_since",
        coalesce("downstream_tables", lit(0)).alias("downstream_tables"),
    )
