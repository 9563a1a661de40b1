"""Copy tables between warehouses, and report on what was copied."""

from __future__ import annotations

import csv
import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tableferry import jobs
from tableferry.adhoc import build_copy_parser, run_copy, split_list
from tableferry.audit import reports
from tableferry.audit.log import AUDIT_SCHEMA, AuditLog
from tableferry.configured import open_job
from tableferry.errors import ConfigError, LoginError
from tableferry.operators.migration import migrate_database
from tableferry.operators.progress import ProgressLog
from tableferry.operators.transfer import resume_job, run_job
from tableferry.operators.verification import dry_run, verify_job
from tableferry.plans.config import (
    credentials_from_config,
    job_from_config,
    read_config,
)
from tableferry.plans.spec import DEFAULT_AUDIT_TABLE, Job, Selection
from tableferry.sinks.catalog import Table
from tableferry.sources.tables import apply_selection
from tableferry.streaming import monitors, transfers
from tableferry.streaming.runner import DEFAULT_BATCH_BYTES, StreamRun

_MONITORS = {
    "stats": monitors.stream_hourly_stats,
    "alerts": monitors.stream_failure_windows,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code (1 on failure). Config and login errors exit with 2."""
    parser = _build_parser()
    request = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tableferry").setLevel(logging.INFO)
    try:
        return request.command(request) or 0
    except (ConfigError, LoginError) as error:
        parser.error(str(error))


def _run(request: Namespace) -> int:
    spark, job = _load_session_and_job(request)
    if request.progress is None:
        report = run_job(spark, job)
    else:
        report = resume_job(spark, job, ProgressLog(spark, request.progress))
    print(report)
    return report.exit_code


def _dry_run(request: Namespace) -> int:
    plan_df = dry_run(*_load_session_and_job(request))
    _output_result(plan_df, request)
    return 0 if plan_df.filter("action = 'fail'").isEmpty() else 1


def _verify(request: Namespace) -> int:
    verification_df = verify_job(*_load_session_and_job(request))
    _output_result(verification_df, request)
    return 0 if verification_df.filter("NOT matched").isEmpty() else 1


def _copy(request: Namespace) -> None:
    row_count = run_copy(_get_or_create_session(request, request.source_table), request)
    print(
        f"{row_count} rows selected from {request.source_table} for {request.target_table}"
    )


def _migrate(request: Namespace) -> int:
    databases = request.source_database, request.target_database
    options = {
        "audit_table": request.audit_table,
        "tables_at_once": request.tables_at_once,
    }
    result_df = migrate_database(
        _get_or_create_session(request, request.source_database), *databases, **options
    )
    _output_result(result_df, request)
    return 0 if result_df.filter("NOT success").isEmpty() else 1


def _stream(request: Namespace) -> None:
    source_df, table, run = _prepare_stream(request)
    selected_df = apply_selection(
        source_df, Selection(request.landing, request.columns, request.filter)
    )
    if request.upsert_by:
        quarantine = table.sibling(f"{table.name}_quarantine")
        key_cols = request.upsert_by
        version_cols = request.version
        query = transfers.stream_upsert(
            selected_df, table, run, key_cols, version_cols, quarantine
        )
    elif request.distinct:
        query = transfers.stream_distinct(selected_df, table, run, request.partition_by)
    else:
        query = transfers.stream_append(selected_df, table, run, request.partition_by)
    query.awaitTermination()


def _monitor(request: Namespace) -> None:
    _MONITORS[request.figures](*_prepare_stream(request)).awaitTermination()


def _audit(request: Namespace) -> None:
    audit_log = AuditLog(
        Table.named(_get_or_create_session(request, "audit"), request.audit_table)
    )
    if request.compact:
        audit_log.compact()
        result_df = audit_log.months()
    elif request.table is not None:
        result_df = reports.table_history(
            audit_log.read(), request.table, request.limit
        )
    elif request.job is not None:
        result_df = reports.job_history(audit_log.read(), request.job)
    else:
        result_df = reports.transfer_stats(audit_log.read(), request.days)
    _output_result(result_df, request)


def _job(request: Namespace) -> None:
    job = jobs.get_available_jobs()[request.name]
    options = {} if request.database is None else {"database": request.database}
    if not options.keys() <= inspect.signature(job).parameters.keys():
        raise ConfigError(f"{request.name} takes no database")
    _output_result(
        job(_get_or_create_session(request, request.name), request.data, **options),
        request,
    )


def _load_session_and_job(request: Namespace) -> tuple[SparkSession, Job]:
    """Return the session and job, validating the config before starting a session and cluster."""
    config = read_config(request.config)
    spark_conf = credentials_from_config(config).session_settings()
    spark = _get_or_create_session(request, job_from_config(config).job_id, spark_conf)
    return spark, open_job(spark, config)


def _prepare_stream(request: Namespace) -> tuple[DataFrame, Table, StreamRun]:
    spark = _get_or_create_session(request, request.target_table)
    run = StreamRun(request.checkpoint, request.every, request.batch_bytes)
    source_df = run.read(spark, request.landing, request.schema)
    return source_df, Table.named(spark, request.target_table), run


def _output_result(result_df: DataFrame, request: Namespace) -> None:
    """Print the result as untruncated TSV, one partition at a time, or write it to Parquet."""
    if request.output is None:
        writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
        writer.writerow(result_df.columns)
        writer.writerows(result_df.toLocalIterator())
    else:
        result_df.write.parquet(request.output)


def _get_or_create_session(
    request: Namespace, app_suffix: str, spark_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session, or create one backed by the cluster's Hive metastore.

    The Spark UI is opt-in because it exposes filter predicates to anyone who can reach it.
    """
    spark_conf = {"spark.ui.enabled": request.spark_ui, **(spark_conf or {})}
    builder = SparkSession.builder.appName(f"tableferry {app_suffix}").config(
        map=spark_conf
    )
    return SparkSession.getActiveSession() or builder.enableHiveSupport().getOrCreate()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tableferry", description=__doc__)
    parser.add_argument(
        "--spark-ui", action="store_true", help="serve Spark's web page"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler, help_text: str, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        subparser.set_defaults(command=handler)
        return subparser

    config, output, landing = _build_parent_parsers()

    run = add_command("run", _run, "run a configured job of many tables", config)
    run.add_argument(
        "--progress", metavar="PATH", help="a shared folder; reuse it to resume"
    )
    add_command(
        "dry-run", _dry_run, "tell what a configured job would do", config, output
    )
    add_command(
        "verify",
        _verify,
        "compare a configured job's targets with its source",
        config,
        output,
    )
    add_command("copy", _copy, "copy one table", build_copy_parser(add_help=False))

    migrate = add_command(
        "migrate", _migrate, "copy every table of a catalog database", output
    )
    migrate.add_argument("--source-database", required=True)
    migrate.add_argument("--target-database", required=True)
    migrate.add_argument("--audit-table", default=DEFAULT_AUDIT_TABLE)
    migrate.add_argument("--tables-at-once", type=int, default=4, help="4 by default")

    stream = add_command(
        "stream", _stream, "copy files into a table as they land", landing
    )
    stream.add_argument(
        "--schema", required=True, metavar="DDL", help="the columns of the files"
    )
    stream.add_argument(
        "--columns", type=split_list, default=["*"], help="comma-separated SQL"
    )
    stream.add_argument("--filter", help="an SQL condition")
    stream.add_argument(
        "--distinct", action="store_true", help="append each distinct row once"
    )
    write_mode = stream.add_mutually_exclusive_group()
    write_mode.add_argument(
        "--partition-by", type=split_list, default=[], metavar="COLUMNS"
    )
    write_mode.add_argument(
        "--upsert-by", type=split_list, metavar="KEYS", help="keep the newest rows"
    )
    stream.add_argument(
        "--version", type=split_list, default=[], help="what makes a row newer"
    )

    monitor = add_command(
        "monitor", _monitor, "keep figures on audit records as they land", landing
    )
    monitor.add_argument("figures", choices=_MONITORS)
    monitor.set_defaults(schema=AUDIT_SCHEMA)

    audit = add_command("audit", _audit, "query or compact the audit table", output)
    audit.add_argument("--audit-table", default=DEFAULT_AUDIT_TABLE)
    audit.add_argument(
        "--limit", type=int, default=100, help="for --table; 100 by default"
    )
    audit_mode = audit.add_mutually_exclusive_group()
    audit_mode.add_argument(
        "--table", help="the latest LIMIT transfers of this source table"
    )
    audit_mode.add_argument("--job", help="all transfers of this job")
    audit_mode.add_argument(
        "--days", type=int, default=30, help="totals by table (the default)"
    )
    audit_mode.add_argument(
        "--compact", action="store_true", help="merge small files by month"
    )

    job = add_command("job", _job, "run a ready-made job by name", output)
    job.add_argument(
        "name",
        choices=jobs.get_available_jobs(),
        metavar="NAME",
        help="one of %(choices)s",
    )
    job.add_argument(
        "--data", required=True, metavar="PATH", help="the folder of Parquet tables"
    )
    job.add_argument(
        "--database", help="where to write; a new trial database by default"
    )
    return parser


def _build_parent_parsers() -> tuple[ArgumentParser, ArgumentParser, ArgumentParser]:
    config, output, landing = (ArgumentParser(add_help=False) for _ in range(3))
    config.add_argument("--config", required=True, metavar="FILE")
    output.add_argument(
        "--output", metavar="PATH", help="write all rows to a new Parquet folder"
    )
    landing.add_argument(
        "--landing", required=True, metavar="PATH", help="where Parquet arrives"
    )
    landing.add_argument("--target-table", required=True, metavar="[DATABASE.]TABLE")
    landing.add_argument(
        "--checkpoint", required=True, metavar="PATH", help="reuse it to resume"
    )
    landing.add_argument(
        "--every", metavar="INTERVAL", help="without it, stop once caught up"
    )
    landing.add_argument(
        "--batch-bytes",
        type=int,
        default=DEFAULT_BATCH_BYTES,
        help="the most that a batch takes",
    )
    return config, output, landing
