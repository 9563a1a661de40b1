"""Multi-table transfer jobs. A failure in one table does not stop the others."""

from __future__ import annotations

from dataclasses import replace
from functools import cache
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from tableferry.audit.log import AuditLog
from tableferry.configured import open_job
from tableferry.functions.times import utc_now
from tableferry.functions.values import rows_per_second
from tableferry.jobs.warehouse import (
    HOME_PROFILES,
    IN_HOME_REGION,
    SOURCE_TABLES,
    get_or_seed_table,
    load_job_config,
    load,
    target_table,
    build_warehouse_job,
)
from tableferry.operators.transfer import run_job
from tableferry.operators.upkeep import totals_by_name
from tableferry.operators.verification import dry_run, verify_job
from tableferry.plans.spec import Job, Selection, Transfer
from tableferry.plans.stored import StoredJob, stored_job
from tableferry.session import run_concurrently, small_frame
from tableferry.sinks.catalog import Table
from tableferry.sources.tables import ParquetFolder
from tableferry.workspace import new_database


def configured_transfer_job(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Run the audited three-table job in ``home_region.toml`` and return metrics per target."""
    results = run_job(spark, _load_configured_job(spark, data_dir, database)).to_frame(
        spark
    )
    return results.select(
        "table_name",
        "success",
        "rows_transferred",
        "target_rows",
        "target_partitions",
        "error_message",
        "duration_ms",
    )


def verified_transfer_job(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Load the ``home_region.toml`` tables concurrently, then verify each against its source."""
    job = _load_configured_job(spark, data_dir, database)
    job = replace(job, tables_at_once=len(job.transfers), count_targets=False)
    run_job(spark, job)
    return verify_job(spark, job)


def spec_driven_transfer_job(
    spark: SparkSession, data_dir: str, job_id: str = "month-end"
) -> DataFrame:
    """Run a job from ``transfer_specs`` against empty databases and return each spec's result.

    Each configured target database is mapped to a new sandbox database, so the run shows which
    specs are invalid or conflict with each other.
    """
    job, spec_ids = _create_sandbox_job(spark, data_dir, job_id, count_targets=True)
    outcomes = (
        (
            spec_id,
            r.table_name,
            r.success,
            r.rows_transferred,
            r.target_rows,
            r.error_message,
        )
        for spec_id, r in zip(spec_ids, run_job(spark, job).results, strict=True)
    )
    return small_frame(
        spark,
        outcomes,
        "spec_id bigint, table_name string, success boolean, rows_transferred bigint, "
        "target_rows bigint, error_message string",
    )


def transfer_job_dry_run(
    spark: SparkSession, data_dir: str, job_id: str = "month-end"
) -> DataFrame:
    """Report how many rows each spec in a stored job would transfer, or why it would fail."""
    source = ParquetFolder(data_dir, only=SOURCE_TABLES)
    specs = load(spark, data_dir, "transfer_specs")
    job, spec_ids = stored_job(specs, job_id, source, tables_at_once=8)
    id_lookup = small_frame(
        spark, enumerate(spec_ids, start=1), "transfer_no int, spec_id bigint"
    )
    return (
        id_lookup.join(dry_run(spark, job), "transfer_no")
        .drop("transfer_no")
        .orderBy("spec_id")
    )


def metered_transfer_job(
    spark: SparkSession, data_dir: str, job_id: str = "regional-sync"
) -> DataFrame:
    """Run a stored job's transfers concurrently and return row counts, timings and throughput.

    Returns one row per table plus a job-level row with a null ``spec_id``. The job's duration is
    wall-clock time, not the sum of the table durations.
    """
    job, spec_ids = _create_sandbox_job(spark, data_dir, job_id, tables_at_once=4)
    report = run_job(spark, job)
    metrics = [
        (
            spec_id,
            r.table_name,
            1,
            r.rows_transferred,
            r.started_at,
            r.ended_at,
            r.duration_ms,
        )
        for spec_id, r in zip(spec_ids, report.results, strict=True)
    ]
    metrics.append(
        (None, None, len(metrics), report.total_rows, *report.span, report.wall_ms)
    )
    return small_frame(
        spark,
        metrics,
        "spec_id bigint, table_name string, tables_processed bigint, rows_read bigint, "
        "started_at timestamp_ntz, ended_at timestamp_ntz, duration_ms bigint",
    ).select(
        "spec_id",
        "table_name",
        "tables_processed",
        "rows_read",
        col("rows_read").alias("rows_transferred"),
        "started_at",
        "ended_at",
        "duration_ms",
        rows_per_second(col("rows_read"), col("duration_ms")).alias("rows_per_second"),
    )


def sliced_transfer_job(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Run ``sliced.toml``, where each transfer defines its slices, and count rows per slice."""
    job = _load_configured_job(spark, data_dir, database, "sliced.toml")
    rows = []
    for transfer, result in zip(
        job.transfers, run_job(spark, job).results, strict=True
    ):
        row_counts = result.slice_rows or [0] * len(transfer.slices.conditions())
        rows += [
            (result.table_name, *entry, result.target_rows)
            for entry in enumerate(row_counts)
        ]
    schema = "table_name string, slice_no int, slice_rows bigint, target_rows bigint"
    return small_frame(spark, rows, schema)


def transfer_job_summary(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Run a job that selects a missing source column, and return its totals and status."""
    transfers = [
        Transfer(
            Selection("customer_transactions", where="region = 'REGION_A'"),
            "payments_a",
        ),
        Transfer(
            Selection("customer_profiles", ["customer_id", "fax_number"]), "fax_numbers"
        ),
        Transfer(
            Selection("customer_transactions", where="region = 'REGION_B'"),
            "payments_b",
        ),
        Transfer(Selection("product_catalog"), "products"),
    ]
    job = build_warehouse_job(
        "summary-run", data_dir, database or new_database(spark), transfers
    )
    return run_job(spark, job).summary(spark)


def transfer_job_audit_trail(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Run an audited job with one failing transfer, and return the audit records it added.

    The audit table is seeded from ``transfer_audit_log`` if it does not exist. Records are filtered
    by timestamp to exclude earlier runs of the same job.
    """
    audit = AuditLog(target_table(spark, database, "transfer_audit_log"))
    get_or_seed_table(audit.table, data_dir, "transfer_audit_log")
    amounts = Selection(
        "customer_transactions", ["transaction_id", "amount"], IN_HOME_REGION
    )
    transfers = [
        Transfer(amounts, "payment_amounts"),
        Transfer(
            Selection("customer_profiles", ["customer_id", "fax_number"]), "fax_numbers"
        ),
        Transfer(Selection("product_catalog"), "products"),
    ]
    job = build_warehouse_job("audited-run", data_dir, audit.table.database, transfers)
    started_at = utc_now()
    run_job(spark, job)
    during_run = col("transfer_timestamp").between(str(started_at), str(utc_now()))
    return audit.read().filter((col("job_id") == job.job_id) & during_run)


def write_mode_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare write modes by copying the home region's profiles with each one.

    Each mode, including an invalid one, runs against a missing target and a target seeded from the
    replica. The ten transfers are independent and run concurrently.
    """
    database = new_database(spark)
    modes = ["overwrite", "APPEND", "ignore", "error", "refresh"]
    scenarios = {
        f"{mode}_{target_existed}".lower(): (mode, target_existed)
        for mode, target_existed in product(modes, (False, True))
    }

    def run_scenario(name: str) -> tuple:
        mode, target_existed = scenarios[name]
        if target_existed:
            get_or_seed_table(
                Table(spark, database, name), data_dir, "replica_profiles"
            )
        transfer = Transfer(HOME_PROFILES, name, mode)
        job = build_warehouse_job(
            name, data_dir, database, [transfer], audit_table=None
        )
        (result,) = run_job(spark, job).results
        return name, mode, target_existed, result.success, result.rows_transferred

    outcomes = small_frame(
        spark,
        run_concurrently(spark, run_scenario, scenarios),
        "target string, write_mode string, target_existed boolean, success boolean, "
        "rows_transferred bigint",
    )
    target_counts = totals_by_name(
        {name: Table(spark, database, name).read() for name in scenarios},
        "target",
        "target_rows",
        count_distinct("customer_id").alias("target_customers"),
    )
    return outcomes.join(target_counts, "target").drop("target")


def _load_configured_job(
    spark: SparkSession,
    data_dir: str,
    database: str | None,
    file: str = "home_region.toml",
) -> Job:
    config = load_job_config(file, database or new_database(spark))
    config.setdefault("source", {})["folder"] = data_dir
    return open_job(spark, config)


def _create_sandbox_job(
    spark: SparkSession, data_dir: str, job_id: str, **settings: object
) -> StoredJob:
    """Load a stored job, mapping each configured target database to a new sandbox database."""
    return stored_job(
        load(spark, data_dir, "transfer_specs"),
        job_id,
        ParquetFolder(data_dir, only=SOURCE_TABLES),
        place_target=cache(lambda configured_name: new_database(spark)),
        audit_table=f"{new_database(spark)}.transfer_audit_log",
        **settings,
    )
