"""Copy tables between warehouses with Spark, keep the copies in sync, and audit the transfers."""

from tableferry.audit.log import AuditLog
from tableferry.errors import (
    ConfigError,
    LoginError,
    SchemaMismatch,
    TargetExists,
    TargetMissing,
    TransferError,
)
from tableferry.operators.migration import migrate_database, migration_job
from tableferry.operators.progress import ProgressLog
from tableferry.operators.results import JobReport, TransferResult
from tableferry.operators.transfer import copy_table, resume_job, run_job
from tableferry.operators.verification import dry_run, verify_job
from tableferry.plans.slices import Bounds, PredicateSlices, RangeSlices
from tableferry.plans.spec import Job, ReadLimits, Selection, Transfer, WriteMode
from tableferry.plans.stored import stored_job
from tableferry.sinks.catalog import Table
from tableferry.sinks.writes import (
    create_if_absent,
    insert_into,
    replace_partitions,
    write_table,
)
from tableferry.sources.tables import CatalogSource, ParquetFolder

__all__ = [
    "AuditLog",
    "Bounds",
    "CatalogSource",
    "ConfigError",
    "Job",
    "JobReport",
    "LoginError",
    "ParquetFolder",
    "PredicateSlices",
    "ProgressLog",
    "RangeSlices",
    "ReadLimits",
    "SchemaMismatch",
    "Selection",
    "Table",
    "TargetExists",
    "TargetMissing",
    "Transfer",
    "TransferError",
    "TransferResult",
    "WriteMode",
    "copy_table",
    "create_if_absent",
    "dry_run",
    "insert_into",
    "migrate_database",
    "migration_job",
    "replace_partitions",
    "resume_job",
    "run_job",
    "stored_job",
    "verify_job",
    "write_table",
]
