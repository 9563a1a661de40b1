"""Whole-database migration, with tables discovered from the source catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.errors import ConfigError
from tableferry.functions.names import quote
from tableferry.operators.results import TransferResult
from tableferry.operators.transfer import run_job
from tableferry.plans.spec import Job, Selection, Transfer
from tableferry.session import small_frame
from tableferry.sinks.catalog import Table
from tableferry.sources.tables import CatalogSource


def migration_job(
    spark: SparkSession, source: str, target: str, **job_options: object
) -> Job:
    """Build a job that copies every table in database ``source`` to database ``target``.

    Target tables are overwritten and use the source's partitioning. Views are skipped.
    ``job_options`` are passed through to ``Job``.
    """
    if source.lower() == target.lower():
        raise ConfigError(f"database {source!r} can't be migrated onto itself")
    if not spark.catalog.databaseExists(quote(source)):
        raise ConfigError(f"there is no database {source!r}")
    tables, views = (
        {
            row[1]
            for row in spark.sql(f"SHOW {kind} IN {quote(source)}").collect()
            if not row[2]
        }
        for kind in ("TABLES", "VIEWS")
    )
    layouts = {
        name: Table(spark, source, name).layout() for name in sorted(tables - views)
    }
    transfers = [
        Transfer(Selection(name), name, partition_by=layout.partition_by)
        for name, layout in layouts.items()
    ]
    return Job(
        f"migrate-{source}", CatalogSource(source), transfers, target, **job_options
    )


def migrate_database(
    spark: SparkSession, source: str, target: str, **job_options
) -> DataFrame:
    """Run a ``migration_job`` and return a summary row for each target table."""

    def build_summary_row(result: TransferResult) -> tuple:
        table = Table(spark, target, result.table_name)
        schema_info = (None, None)
        if result.target_rows is not None:
            schema_info = (
                len(table.read().columns),
                ",".join(table.layout().partition_by) or None,
            )
        counts = result.rows_transferred, result.target_rows
        return (
            result.table_name,
            result.success,
            *counts,
            *schema_info,
            result.target_partitions,
        )

    report = run_job(
        spark, migration_job(spark, source, target, count_targets=True, **job_options)
    )
    return small_frame(
        spark,
        map(build_summary_row, report.results),
        "table_name string, success boolean, rows_transferred bigint, target_rows bigint, "
        "column_count int, partition_columns string, target_partitions bigint",
    )
