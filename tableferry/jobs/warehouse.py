"""Shared definitions and helpers for the job tables, each stored as ``<folder>/<name>.parquet``.

Sources: ``customer_transactions`` and ``customer_profiles``, with one row per payment or customer
version; ``product_catalog``; and ``ledger_entries``, from a system that stores values as strings.
Existing replicas of the home region's rows: ``replica_transactions`` and ``replica_profiles``.
Transfer metadata: ``transfer_specs``, ``catalog_columns`` and ``transfer_audit_log``.

Sources and replicas have no key constraints; any value may be null and any row may be duplicated.
"""

from __future__ import annotations

import tomllib
from collections.abc import Sequence
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from tableferry.errors import TransferError
from tableferry.operators.transfer import run_job
from tableferry.plans.spec import Job, Selection, Transfer, WriteMode
from tableferry.sinks.catalog import Table
from tableferry.sinks.writes import write_table
from tableferry.sources.tables import ParquetFolder
from tableferry.workspace import new_database

SOURCE_TABLES = (
    "customer_transactions",
    "customer_profiles",
    "product_catalog",
    "ledger_entries",
)

# Columns included in the replicas.
PAYMENT_COLUMNS = (
    "transaction_id",
    "customer_id",
    "amount",
    "transaction_date",
    "region",
    "status",
    "updated_at",
)
PROFILE_COLUMNS = ("customer_id", "name", "email", "region", "created_date")

IN_HOME_REGION = "region = 'REGION_B'"
HOME_PAYMENTS = Selection("customer_transactions", PAYMENT_COLUMNS, IN_HOME_REGION)
HOME_PROFILES = Selection("customer_profiles", PROFILE_COLUMNS, IN_HOME_REGION)
RECENT_HOME_PAYMENTS = Selection(
    "customer_transactions",
    ("customer_id", "transaction_id", "amount", "transaction_date", "region"),
    f"{IN_HOME_REGION} AND transaction_date >= '2024-01-01'",
)
RECENT_HOME_BOOKINGS = Selection(
    "ledger_entries",
    ("txn_id", "customer_id", "amount", "txn_date"),
    "txn_date >= '2024-01-01' AND region = 'B'",
)


def load(spark: SparkSession, data_dir: str, selection: str | Selection) -> DataFrame:
    """Read a full table by name, or the rows and columns specified by a ``Selection``."""
    source = ParquetFolder(data_dir)
    return (
        source.table(spark, selection)
        if isinstance(selection, str)
        else source.read(spark, selection)
    )


def target_table(spark: SparkSession, database: str | None, name: str) -> Table:
    """Return a table reference in ``database``, or in a new sandbox database if none is given."""
    return Table(spark, database or new_database(spark), name)


def get_or_seed_table(
    table: Table, data_dir: str, seed_name: str, partition_by: Sequence[str] = ()
) -> Table:
    """Return the catalog table, seeding it from the ``seed_name`` table if it does not exist."""
    if not table.exists():
        write_table(
            load(table.spark, data_dir, seed_name),
            table,
            WriteMode.IGNORE,
            partition_by,
        )
    return table


def load_job_config(filename: str, database: str) -> dict:
    """Load a bundled job config targeting ``database``. The caller must set the source."""
    config = tomllib.loads(resources.files(__package__).joinpath(filename).read_text())
    config["target"] = {"hive": {"database": database}}
    config["transfer"]["auditTable"] = f"{database}.transfer_audit_log"
    return config


def build_warehouse_job(
    job_id: str, data_dir: str, database: str, transfers: Sequence[Transfer], **settings
) -> Job:
    """Build a job from ``data_dir`` to ``database``, which holds the audit table by default."""
    settings = {"audit_table": f"{database}.transfer_audit_log"} | settings
    return Job(job_id, ParquetFolder(data_dir), transfers, database, **settings)


def transfer_and_read(
    spark: SparkSession, data_dir: str, database: str | None, transfer: Transfer
) -> DataFrame:
    """Run a single transfer and return the target rows. Raise ``TransferError`` on failure."""
    table = target_table(spark, database, transfer.target)
    report = run_job(
        spark, build_warehouse_job(table.name, data_dir, table.database, [transfer])
    )
    if report.failures:
        raise TransferError(str(report))
    return table.read()
