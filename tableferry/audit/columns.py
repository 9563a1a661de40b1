"""Column expressions shared by the audit reports."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    trim,
)

ROUTE = ["source_cluster", "target_cluster"]
JOB_TABLE = ["job_id", "table_name"]
UNKNOWN_CLUSTER = "unknown"


def normalize_cluster(col_name: str) -> Column:
    """Replace null or empty values in a cluster column with ``unknown``."""
    return coalesce(nullif(col(col_name), lit("")), lit(UNKNOWN_CLUSTER)).alias(
        col_name
    )


def route_columns() -> list[Column]:
    """Return the normalized source and target cluster columns."""
    return [normalize_cluster(col_name) for col_name in ROUTE]


def failed() -> Column:
    return ~col("success")


def error_first_line() -> Column:
    """Return the trimmed first line of the error message, or ``Unknown error`` if null or empty."""
    line = trim(regexp_extract("error_message", r"\A[^\r\n]*", 0))
    return coalesce(nullif(line, lit("")), lit("Unknown error"))


def error_signature() -> Column:
    """Return the error's first line with quoted names masked as ``?`` and numbers as ``#``."""
    return regexp_replace(
        regexp_replace(error_first_line(), "'[^']*'", "?"), "[0-9]+", "#"
    )
