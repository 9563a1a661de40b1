"""Streaming jobs that ingest warehouse data from Parquet files in a landing directory.

Each function starts a stream, or resumes it from the run's checkpoint, and returns its query.
"""

from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tableferry.audit.log import AUDIT_SCHEMA
from tableferry.functions.times import month_start
from tableferry.jobs.warehouse import PAYMENT_COLUMNS, RECENT_HOME_PAYMENTS
from tableferry.sinks.catalog import Table
from tableferry.sources.tables import apply_selection
from tableferry.streaming import monitors, transfers
from tableferry.streaming.runner import StreamRun

PAYMENT_SCHEMA = """
    transaction_id bigint, customer_id bigint, amount decimal(12,2), transaction_date date,
    region string, status string, updated_at timestamp_ntz, product_key bigint, memo string
"""
PROFILE_SCHEMA = """
    customer_id bigint, name string, email string, region string, created_date date,
    status string, updated_at timestamp_ntz
"""


def copy_recent_payments(
    landing_dir: str, target: Table, run: StreamRun
) -> StreamingQuery:
    """Append this year's home-region payments to a table partitioned by date."""
    payments = run.read(target.spark, landing_dir, PAYMENT_SCHEMA)
    recent_payments = apply_selection(payments, RECENT_HOME_PAYMENTS)
    return transfers.stream_append(recent_payments, target, run, ["transaction_date"])


def copy_distinct_payments(
    landing_dir: str, target: Table, run: StreamRun
) -> StreamingQuery:
    """Append each payment version once, deduplicating redelivered rows.

    Late-arriving payments spread a batch over about thirty dates, so monthly partitions produce far
    fewer files than daily ones, with only slightly more rows to scan for duplicates.
    """
    payments = run.read(target.spark, landing_dir, PAYMENT_SCHEMA)
    month = month_start(col("transaction_date")).alias("month_start")
    payments_with_month = payments.select(*PAYMENT_COLUMNS, month)
    return transfers.stream_distinct(payments_with_month, target, run, ["month_start"])


def upsert_latest_profiles(
    landing_dir: str, target: Table, run: StreamRun
) -> StreamingQuery:
    """Upsert each customer's latest profile. Rows with a null ID go to ``<target>_quarantine``."""
    updates = run.read(target.spark, landing_dir, PROFILE_SCHEMA)
    quarantine = target.sibling(f"{target.name}_quarantine")
    return transfers.stream_upsert(
        updates, target, run, ["customer_id"], ["updated_at"], quarantine
    )


def update_hourly_stats(
    landing_dir: str, target: Table, run: StreamRun
) -> StreamingQuery:
    """Aggregate audit records by hour and route for ``monitors.hourly_stats``."""
    audit_records = run.read(target.spark, landing_dir, AUDIT_SCHEMA)
    return monitors.stream_hourly_stats(audit_records, target, run)


def monitor_outages(landing_dir: str, target: Table, run: StreamRun) -> StreamingQuery:
    """Track six-hour windows with three or more failures for ``monitors.current_alerts``."""
    audit_records = run.read(target.spark, landing_dir, AUDIT_SCHEMA)
    return monitors.stream_failure_windows(
        audit_records, target, run, hours=6, min_failures=3
    )
