"""Append-only audit table with one record per finished transfer, successful or failed."""

from __future__ import annotations

import logging
import threading
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    convert_timezone,
    count,
    count_distinct,
    count_if,
    current_timezone,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tableferry.errors import TargetReplacedError, TransferError, format_error
from tableferry.functions.times import month_start
from tableferry.operators.joins import broadcast_if_small, skew_join
from tableferry.operators.results import TransferResult
from tableferry.plans.spec import Job, Transfer
from tableferry.session import small_frame
from tableferry.sinks.catalog import Table
from tableferry.sinks.delivery import append_concurrently, append_once
from tableferry.sinks.staging import exists_or_restore, replacing
from tableferry.sinks.writes import create_if_absent
from tableferry.sources.security import current_user
from tableferry.workspace import scratch_space

log = logging.getLogger(__name__)

_table_creation_lock = threading.Lock()

# Audit record columns, in table order. The timestamp is the transfer's end time, in UTC.
AUDIT_SCHEMA = StructType(
    [
        StructField("job_id", StringType()),
        StructField("table_name", StringType()),
        StructField("transfer_timestamp", TimestampNTZType()),
        StructField("source_cluster", StringType()),
        StructField("target_cluster", StringType()),
        StructField("rows_transferred", LongType()),
        StructField("duration_ms", LongType()),
        StructField("success", BooleanType()),
        StructField("error_message", StringType()),
        StructField("executed_by", StringType()),
        StructField("filter_applied", StringType()),
        StructField("columns_selected", StringType()),
    ]
)


@dataclass(frozen=True)
class AuditLog:
    """An audit table, unpartitioned when created and partitioned by month after compaction."""

    table: Table

    def read(self) -> DataFrame:
        """Return all records with the columns of ``AUDIT_SCHEMA``."""
        exists_or_restore(self.table)
        records_df = self.table.read().select(*AUDIT_SCHEMA.names)
        if _has_zoned_timestamps(records_df.schema):
            utc_ts = convert_timezone(None, lit("UTC"), "transfer_timestamp")
            return records_df.withColumn("transfer_timestamp", utc_ts)
        return records_df

    def record(
        self,
        job: Job,
        transfer: Transfer,
        result: TransferResult,
        key: str | None = None,
    ) -> None:
        """Append a record for a finished transfer. Passing a ``key`` makes the write idempotent.

        The transfer has already ended at this point, so a failed write only logs a warning.
        """
        spark = self.table.spark
        selection = transfer.selection
        record = (
            job.job_id,
            selection.table,
            result.ended_at,
            job.source_cluster,
            job.target_cluster,
            result.rows_transferred,
            result.duration_ms,
            result.success,
            result.error_message,
            current_user(spark),
            selection.where,
            ",".join(selection.columns) or None,
        )
        try:
            self.append(small_frame(spark, [record], AUDIT_SCHEMA), key)
        except Exception as error:
            log.warning(
                "No audit record was written for %s: %s", result, format_error(error)
            )

    def append(self, records_df: DataFrame, key: str | None = None) -> None:
        """Append records, creating the table and its database if they do not exist."""
        try:
            self._append(records_df, key)
        except TargetReplacedError:
            log.info("%s was compacted meanwhile; appending again", self.table)
            self._append(records_df, key)

    def _append(self, records_df: DataFrame, key: str | None) -> None:
        with _table_creation_lock:
            create_if_absent(AUDIT_SCHEMA, self.table)
        schema = self.table.read().schema
        partition_by = ["month_start"] if "month_start" in schema.names else []
        if partition_by:
            records_df = _with_month(records_df)
        if _has_zoned_timestamps(schema):
            local_ts = convert_timezone(
                lit("UTC"), current_timezone(), "transfer_timestamp"
            )
            records_df = records_df.withColumn("transfer_timestamp", local_ts)
        if key is None:
            append_concurrently(records_df, self.table)
        else:
            append_once(records_df, self.table, key, partition_by)

    def compact(
        self, rows_per_file: int = 5_000_000, bytes_per_file: int = 256 * 2**20
    ) -> None:
        """Compact the small files left by appends into a few files per monthly partition.

        Each month is split evenly into files of up to about ``rows_per_file`` records and
        ``bytes_per_file`` uncompressed bytes; a month below both limits gets a single file. Each
        task writes one file, so task size is bounded regardless of error message length.

        Concurrent appends are safe. The files present at the start are compacted and their row
        count is verified. Files added before the swap are copied before the old table is dropped.
        """
        exists_or_restore(self.table)
        self.table.refresh()
        with scratch_space(self.table.spark) as scratch:
            snapshot_df = self._with_origin().groupBy("file").count()
            snapshot_df, (expected_count,) = scratch.measure(
                snapshot_df, coalesce(F.sum("count"), lit(0))
            )
            files_df = broadcast_if_small(snapshot_df.select("file"))

            def append_late_records(old_table: Table) -> None:
                late_df = skew_join(
                    AuditLog(old_table)._with_origin(), files_df, ["file"], "left_anti"
                )
                if old_table.read().count() != expected_count:
                    self.append(late_df.select(*AUDIT_SCHEMA.names))

            records_df = _with_month(
                skew_join(self._with_origin(), files_df, ["file"], "left_semi")
            )
            file_count = _estimate_file_count(rows_per_file, bytes_per_file)
            repartitioned_df = _one_task_per_file(records_df, file_count).drop(
                "file", "row"
            )
            with replacing(
                self.table,
                repartitioned_df.schema,
                ["month_start"],
                salvage=append_late_records,
            ) as new_table:
                repartitioned_df.write.insertInto(new_table.identifier)
                if (actual_count := new_table.read().count()) != expected_count:
                    raise TransferError(
                        f"{self.table} has {expected_count} rows, its new copy {actual_count}"
                    )

    def _with_origin(self) -> DataFrame:
        """Return all records with their table-relative ``file`` path and ``row`` index in it."""
        file_path = regexp_extract(
            "_metadata.file_path", r"(/month_start=[^/]*)?/[^/]*$", 0
        )
        return self.read().withColumns(
            {"file": file_path, "row": col("_metadata.row_index")}
        )

    def months(self) -> DataFrame:
        """Return record, failure and file counts, rows transferred and time range per month."""
        return (
            _with_month(self._with_origin())
            .groupBy("month_start")
            .agg(
                count("*").alias("row_count"),
                count_if(~col("success")).alias("failure_count"),
                F.sum("rows_transferred").alias("total_rows"),
                F.min("transfer_timestamp").alias("first_at"),
                F.max("transfer_timestamp").alias("last_at"),
                count_distinct("file").alias("file_count"),
            )
        )


def _with_month(records_df: DataFrame) -> DataFrame:
    return records_df.withColumn("month_start", month_start(col("transfer_timestamp")))


def _estimate_file_count(rows_per_file: int, bytes_per_file: int) -> Column:
    """Estimate the file count for a group of records, assuming eight bytes per non-string value."""
    string_cols = [
        field.name for field in AUDIT_SCHEMA if isinstance(field.dataType, StringType)
    ]
    string_bytes = sum(
        coalesce(octet_length(col_name), lit(0)) for col_name in string_cols
    )
    total_bytes = F.sum(string_bytes + 8 * (len(AUDIT_SCHEMA) - len(string_cols)))
    return ceil(greatest(count("*") / rows_per_file, total_bytes / bytes_per_file))


def _one_task_per_file(records_df: DataFrame, file_count: Column) -> DataFrame:
    """Repartition so each month has its own tasks, as many as the ``file_count`` aggregate gives.

    Records are assigned by a hash of their source file and row index. This spreads even identical
    records and is deterministic across task retries. Those two columns need not be shuffled.
    """
    position_hash = xxhash64("file", "row")
    task_exprs, num_tasks = [], 0
    for month, num_files in records_df.groupBy("month_start").agg(file_count).collect():
        in_month = col("month_start").eqNullSafe(month)
        task_exprs.append(when(in_month, num_tasks + pmod(position_hash, num_files)))
        num_tasks += num_files
    if not num_tasks:
        return records_df
    assigned_df = records_df.withColumn("task", coalesce(*task_exprs).cast("int"))
    return assigned_df.repartitionById(num_tasks, "task").drop("task")


def _has_zoned_timestamps(schema: StructType) -> bool:
    """Check for time-zone-aware timestamps. Tables defined through Hive lack ``TIMESTAMP_NTZ``."""
    return isinstance(schema["transfer_timestamp"].dataType, TimestampType)
