"""Ready-made jobs on a payments warehouse, whose tables ``jobs.warehouse`` describes.

Each is a function of a session and the folder that holds the tables, and returns a DataFrame. Jobs
that write also take a ``database``. Without one they make a trial run in a new database under the
cluster's shared folder. ``sql/<job>.sql`` states a job's result in DuckDB's SQL, where SQL can; the
tests hold the two against each other. The continuous jobs are apart, in ``jobs.streams``.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from tableferry.jobs import (
    audit_reports,
    config_checks,
    copies,
    multi_table,
    read_planning,
    reconciliation,
)

_MODULES = (
    multi_table,
    copies,
    read_planning,
    reconciliation,
    config_checks,
    audit_reports,
)


def get_available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """All jobs by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def result_sql() -> dict[str, str]:
    """By job name, the SQL that states its result over views named after the tables."""
    files = resources.files(__name__).joinpath("sql").iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }
