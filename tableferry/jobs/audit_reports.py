"""Reports and models built on the audit log of all transfer jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tableferry.audit import capacity, compliance, incidents, reports, risk, timelines
from tableferry.jobs.warehouse import load

# The last day of the reporting quarter and the first day of the prediction period.
REPORTING_DATE = date(2024, 3, 31)
PREDICTION_START = date(2024, 3, 1)

PERSONAL_COLUMNS = ("name", "email", "phone")


def audit_table_history(
    spark: SparkSession, data_dir: str, table_name: str = "customer_transactions"
) -> DataFrame:
    """Return the 100 most recent transfers of a source table across all jobs."""
    return reports.table_history(_load_audit_log(spark, data_dir), table_name)


def audit_job_history(
    spark: SparkSession, data_dir: str, job_id: str = "regional-sync"
) -> DataFrame:
    """Return all transfers logged by a job, newest first."""
    return reports.job_history(_load_audit_log(spark, data_dir), job_id)


def audit_transfer_stats(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DATE
) -> DataFrame:
    """Aggregate transfers, rows, mean duration and outcomes per table over the last 30 days."""
    return reports.transfer_stats(
        _load_audit_log(spark, data_dir), days=30, today=today
    )


def audit_job_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each job's totals and overall throughput across its full history."""
    return reports.job_metrics(_load_audit_log(spark, data_dir))


def audit_slowest_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten slowest successful transfers per cluster pair, to prioritize tuning."""
    return reports.slowest_transfers(_load_audit_log(spark, data_dir))


def audit_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, p95, p99 and maximum duration per table, for setting timeouts."""
    return reports.duration_percentiles(_load_audit_log(spark, data_dir))


def audit_error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group error messages by signature and report the frequency and scope of each."""
    return reports.error_signatures(_load_audit_log(spark, data_dir))


def audit_column_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where PII columns (name, email and phone) were copied, for privacy review."""
    return reports.column_exposure(_load_audit_log(spark, data_dir), PERSONAL_COLUMNS)


def audit_spec_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logged transfers that don't match the current specs, and report how they differ."""
    specs = load(spark, data_dir, "transfer_specs")
    return compliance.find_noncompliant_transfers(
        _load_audit_log(spark, data_dir), specs
    )


def audit_table_freshness(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DATE
) -> DataFrame:
    """Report each audited spec's last success, flagging its target as stale after 30 days."""
    specs = load(spark, data_dir, "transfer_specs")
    return compliance.compute_freshness(
        _load_audit_log(spark, data_dir), specs, stale_after_days=30, today=today
    )


def failing_transfer_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List currently failing specs with their downstream table counts, to prioritize fixes."""
    return compliance.compute_failure_impact(
        _load_audit_log(spark, data_dir), load(spark, data_dir, "transfer_specs")
    )


def audit_job_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each job's runs and outcomes by sessionizing the log, which has no run ID."""
    return timelines.sessionize_job_runs(_load_audit_log(spark, data_dir))


def audit_missed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find past or ongoing gaps in a job's runs that are much longer than its usual cadence."""
    return timelines.find_missed_runs(
        _load_audit_log(spark, data_dir), as_of=REPORTING_DATE
    )


def audit_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of two or more consecutive failures per job and table, with recovery times."""
    return timelines.find_failure_streaks(_load_audit_log(spark, data_dir))


def audit_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful transfers with unusually low or high row counts."""
    return timelines.find_volume_anomalies(_load_audit_log(spark, data_dir))


def audit_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent transfers per source cluster and day."""
    return timelines.compute_peak_concurrency(_load_audit_log(spark, data_dir))


def route_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fixed overhead and per-row cost for each cluster pair, to predict durations."""
    return capacity.fit_route_durations(_load_audit_log(spark, data_dir))


def transfer_volume_forecast(
    spark: SparkSession, data_dir: str, start: date = PREDICTION_START
) -> DataFrame:
    """Forecast daily row counts for each recurring transfer over the coming week."""
    return capacity.forecast_volumes(_load_audit_log(spark, data_dir), start)


def transfer_failure_risk(
    spark: SparkSession, data_dir: str, start: date = PREDICTION_START
) -> DataFrame:
    """Return the failure probability and actual outcome of each transfer from ``start`` onwards."""
    return risk.predict_failure_risk(_load_audit_log(spark, data_dir), start)


def failure_incident_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each failed transfer to an incident."""
    return incidents.assign_incidents(_load_audit_log(spark, data_dir))


def failure_incident_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per incident, so on-call engineers see one outage instead of each failure."""
    return incidents.summarize_incidents(failure_incident_clusters(spark, data_dir))


def _load_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "transfer_audit_log")
