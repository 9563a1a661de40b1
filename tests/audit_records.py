"""Helpers for building synthetic audit logs in tests."""

from datetime import datetime, timedelta

from tableferry.audit.log import AUDIT_SCHEMA
from tableferry.session import small_frame

START = datetime(2024, 1, 1)


def record(minute: float = 0, **overrides) -> dict:
    """Build a successful transfer record at ``START`` + ``minute`` minutes, with ``overrides``."""
    defaults = {
        "job_id": "job",
        "table_name": "table",
        "transfer_timestamp": START + timedelta(minutes=minute),
        "source_cluster": "north",
        "target_cluster": "south",
        "rows_transferred": 100,
        "duration_ms": 1000,
        "success": True,
    }
    return defaults | overrides


def failure_record(minute: float, message: str | None = "Broken", **overrides) -> dict:
    return record(
        minute, success=False, rows_transferred=0, error_message=message, **overrides
    )


def audit_log(spark, records):
    rows = ([entry.get(name) for name in AUDIT_SCHEMA.names] for entry in records)
    return small_frame(spark, rows, AUDIT_SCHEMA)
