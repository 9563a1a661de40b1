"""Streaming writes to a catalog table in append, deduplicate or upsert mode."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tableferry.operators.joins import latest_per_key, find_new_rows
from tableferry.operators.partitions import rows_near, stored_partition_values
from tableferry.operators.sync import lacks_key
from tableferry.sinks.catalog import Table
from tableferry.sinks.delivery import append_once
from tableferry.sinks.versions import add_versions, create_latest_view
from tableferry.sinks.writes import create_if_absent
from tableferry.streaming.runner import StreamRun
from tableferry.workspace import scratch_space


def stream_append(
    df: DataFrame, table: Table, run: StreamRun, partition_by: Sequence[str] = ()
) -> StreamingQuery:
    """Append every row exactly once, without using a state store.

    The target is a regular catalog table: existing rows are preserved, new partitions are
    registered, and other writers are allowed. Each micro-batch is grouped by the partition
    columns, so it writes only one or a few files per partition.
    """
    create_if_absent(df.schema, table, partition_by)

    def append_batch(batch_df: DataFrame, target: Table, batch_key: str) -> None:
        append_once(batch_df, target, batch_key, partition_by)

    return run.into_table(df, table, append_batch)


def stream_distinct(
    df: DataFrame, table: Table, run: StreamRun, partition_by: Sequence[str]
) -> StreamingQuery:
    """Append each distinct row once, dropping duplicates no matter how late they arrive.

    A state store would have to hold a full copy of the table, so each micro-batch is deduplicated
    against the target instead. Only the batch's partitions are scanned, and within them only files
    that overlap its ID and time ranges. For this pruning to be effective, the partitioning or one
    of those columns should correlate with arrival time.
    """
    create_if_absent(df.schema, table, partition_by)

    def append_new_rows(batch_df: DataFrame, target: Table, batch_key: str) -> None:
        with scratch_space(target.spark) as scratch:
            staged_df = scratch.keep(batch_df)
            append_once(
                find_new_rows(staged_df, rows_near(staged_df, target)),
                target,
                batch_key,
                partition_by,
            )

    return run.into_table(
        stored_partition_values(df, partition_by), table, append_new_rows
    )


def stream_upsert(
    df: DataFrame,
    table: Table,
    run: StreamRun,
    keys: Sequence[str],
    version: Sequence[str],
    quarantine: Table,
) -> StreamingQuery:
    """Upsert the latest row per key by ``version``, breaking ties on other columns in table order.

    The target is a view (see ``sinks.versions``), so the cost of a micro-batch depends only on its
    own size. Taking the maximum row is order-independent and idempotent, which makes late data and
    replays safe. Rows with an incomplete key are written to ``quarantine`` exactly once.
    """
    create_latest_view(df.schema, table, keys, version)

    def upsert_batch(batch_df: DataFrame, target: Table, batch_key: str) -> None:
        if not (missing_key_df := batch_df.filter(lacks_key(keys))).isEmpty():
            append_once(
                missing_key_df, replace(quarantine, spark=target.spark), batch_key
            )
        add_versions(
            latest_per_key(batch_df.filter(~lacks_key(keys)), keys, version), target
        )

    return run.into_table(df, table, upsert_batch)
