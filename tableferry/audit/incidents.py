"""Group failed transfers across jobs into incidents with a common cause.

Failures can share an incident if they have the same source cluster and ``cause``. The cause is a
hash of the full error message that ignores stack frames and numbers but keeps quoted names, which
identify the affected object. A missing cluster is inferred when all other failures with that cause
that log a cluster agree on it. Failures are then grouped as follows:

* An outage is a period in which a cause affects significantly more tables than expected. The
  baseline rate is estimated per cluster and cause, so constant background errors are not outages.
* Other failures are grouped by job and table since the last success. A persistent fault is thus a
  single incident even if its job runs weekly, and unrelated failures are not merged into it.

Records are aggregated by hour before sorting, so window sizes are bounded by the log's time span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    lag,
    least,
    lit,
    log,
    md5,
    nullif,
    regexp_replace,
    struct,
    to_json,
    trim,
    when,
)

from tableferry.audit.columns import (
    JOB_TABLE,
    UNKNOWN_CLUSTER,
    normalize_cluster,
    error_first_line,
    failed,
)
from tableferry.functions.times import epoch_hour
from tableferry.operators.joins import skew_join
from tableferry.workspace import materialize

_CAUSE_KEY = ["source_cluster", "cause"]

# An hour is a spike if a cause's failure rate reaches this multiple of its baseline, or 50%.
_FAILURE_SPIKE_FACTOR = 10
_MAX_GAP_HOURS = 6

# Matches an indented stack trace line. These can differ between failures with the same cause.
_STACK_FRAME = r"\n[ \t]++(?:at|in|File|\.\.\.) [^\n]*+"


def assign_incidents(audit_df: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Return one row per failed transfer, with its ``incident_id`` and ``is_outage`` flag.

    A transfer is identified by job, table and timestamp. ``alpha`` is the significance level: the
    accepted probability, per cluster and cause, of a false-positive outage anywhere in the log.
    """
    records_df = audit_df.withColumns(
        {
            "source_cluster": normalize_cluster("source_cluster"),
            "hour": epoch_hour("transfer_timestamp"),
        }
    )
    failures_df = materialize(_get_failed_transfers(records_df))
    outages_df = _find_outage_hours(
        _find_spike_hours(records_df, failures_df), failures_df, alpha
    )
    enriched_df = skew_join(failures_df, outages_df, [*_CAUSE_KEY, "hour"], "left")
    enriched_df = skew_join(
        enriched_df, _find_last_success_hours(records_df), [*JOB_TABLE, "hour"]
    )
    is_outage = col("onset").isNotNull()
    streak_key = when(~is_outage, struct(*JOB_TABLE, "last_good_hour"))
    incident_key = to_json(struct(*_CAUSE_KEY, "onset", streak_key.alias("own_fault")))
    return enriched_df.select(
        *JOB_TABLE,
        "transfer_timestamp",
        *_CAUSE_KEY,
        "headline",
        md5(incident_key).alias("incident_id"),
        is_outage.alias("is_outage"),
    )


def summarize_incidents(assigned_df: DataFrame) -> DataFrame:
    """Return one row per incident, with its time range, counts and ``scope`` of impact."""
    scope = (
        when(col("job_count") > 1, "several_jobs")
        .when(col("table_count") > 1, "one_job")
        .when(col("failure_count") > 1, "one_table")
        .otherwise("one_transfer")
    )
    return (
        assigned_df.groupBy("incident_id", *_CAUSE_KEY)
        .agg(
            F.min("headline").alias("headline"),
            F.min("transfer_timestamp").alias("incident_start"),
            F.max("transfer_timestamp").alias("incident_end"),
            count("*").alias("failure_count"),
            count_distinct("job_id").alias("job_count"),
            count_distinct("table_name").alias("table_count"),
        )
        .withColumn("scope", scope)
    )


def _get_failed_transfers(records_df: DataFrame) -> DataFrame:
    """Return failed transfers with their cause, inferring missing clusters where unambiguous."""
    failures_df = records_df.filter(failed()).withColumn("cause", _cause_hash())
    logged_cluster = nullif("source_cluster", lit(UNKNOWN_CLUSTER))
    unique_cluster = when(
        F.min(logged_cluster) == F.max(logged_cluster), F.min(logged_cluster)
    )
    cluster_lookup_df = (
        failures_df.groupBy("cause").agg(unique_cluster.alias("home")).dropna()
    )
    transfers_df = (
        failures_df.groupBy(*JOB_TABLE, "transfer_timestamp", "hour")
        .agg(
            F.min(struct(*_CAUSE_KEY, error_first_line().alias("headline"))).alias(
                "origin"
            )
        )
        .select("*", "origin.*")
    )
    return (
        skew_join(transfers_df, cluster_lookup_df, ["cause"], "left")
        .withColumn(
            "source_cluster", coalesce(logged_cluster, "home", "source_cluster")
        )
        .drop("origin", "home")
    )


def _find_spike_hours(records_df: DataFrame, failures_df: DataFrame) -> DataFrame:
    """Return each cause's spike hours and adjacent hours, grouped into periods by ``onset``.

    ``expected`` is the failure count for the whole period at the baseline rate. ``chances`` is the
    number of hours in the log in which a period could have started.
    """
    hour_keys = ["source_cluster", "hour"]
    cluster_window = Window.partitionBy("source_cluster")
    traffic_df = (
        records_df.filter("success")
        .select(*hour_keys)
        .union(failures_df.select(*hour_keys))
        .groupBy(*hour_keys)
        .agg(count("*").alias("transfers"))
        .withColumn("so_far", F.sum("transfers").over(cluster_window.orderBy("hour")))
        .withColumn("in_all", F.sum("transfers").over(cluster_window))
    )
    cause_window = Window.partitionBy(*_CAUSE_KEY)
    ordered_window = cause_window.orderBy("hour")
    period_window = Window.partitionBy(*_CAUSE_KEY, "onset")
    rate = col("rate")
    hour = col("hour")
    transfers = col("transfers")
    is_spike = col("strikes") >= transfers * least(
        rate * _FAILURE_SPIKE_FACTOR, lit(0.5)
    )
    is_same_period = hour - lag(hour).over(ordered_window) <= _MAX_GAP_HOURS
    period_transfers = F.max("so_far").over(period_window) - F.min(
        col("so_far") - transfers
    ).over(period_window)
    hourly_failures_df = failures_df.groupBy(*_CAUSE_KEY, "hour").agg(
        count("*").alias("strikes")
    )
    return (
        skew_join(hourly_failures_df, traffic_df, hour_keys)
        .withColumn("rate", F.sum("strikes").over(cause_window) / col("in_all"))
        .withColumn("chances", count("*").over(cause_window))
        .withColumn(
            "near_trouble", bool_or(is_spike).over(ordered_window.rangeBetween(-1, 1))
        )
        .filter("near_trouble")
        .withColumn("onset", when(is_same_period, None).otherwise(hour))
        .withColumn("onset", F.max("onset").over(ordered_window))
        .select(
            *_CAUSE_KEY,
            "hour",
            "onset",
            "chances",
            (rate * period_transfers).alias("expected"),
        )
    )


def _find_outage_hours(
    spikes_df: DataFrame, failures_df: DataFrame, alpha: float
) -> DataFrame:
    """Return the hours of periods that affect significantly more distinct tables than expected.

    The test is a Chernoff bound on a Poisson count, Bonferroni-corrected for ``chances`` tests.
    """
    period_keys = [*_CAUSE_KEY, "onset"]
    spikes_df = materialize(spikes_df)
    observed = col("tables_hit")
    expected = col("expected")
    test_statistic = observed * log(observed / expected) - observed + expected
    outages_df = (
        skew_join(failures_df, spikes_df, [*_CAUSE_KEY, "hour"])
        .groupBy(*period_keys, "expected", "chances")
        .agg(count_distinct(*JOB_TABLE).alias("tables_hit"))
        .filter(
            (observed > 1)
            & (observed > expected)
            & (test_statistic > log(col("chances") / alpha))
        )
    )
    return spikes_df.join(outages_df, period_keys, "left_semi").select(
        *period_keys, "hour"
    )


def _find_last_success_hours(records_df: DataFrame) -> DataFrame:
    """For each job, table and hour with a failure, find the latest earlier hour with a success."""
    preceding_window = Window.partitionBy(*JOB_TABLE).orderBy("hour")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        records_df.groupBy(*JOB_TABLE, "hour")
        .agg(bool_or("success").alias("any_good"), bool_or(failed()).alias("any_bad"))
        .withColumn(
            "last_good_hour",
            F.max(when(col("any_good"), col("hour"))).over(preceding_window),
        )
        .filter("any_bad")
        .drop("any_good", "any_bad")
    )


def _cause_hash() -> Column:
    """Hash the error message, dropping stack frames and normalizing spacing and unquoted numbers."""
    message = regexp_replace(coalesce("error_message", lit("")), _STACK_FRAME, "")
    normalized = trim(regexp_replace(message, r"\s++", " "))
    return md5(regexp_replace(normalized, r"\G((?:\B'[^']*+'|[^0-9])*+)[0-9]++", "$1#"))
