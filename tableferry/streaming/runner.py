"""Shared streaming helpers for file sources, triggers and micro-batch table writes."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tableferry.sinks.catalog import Table
from tableferry.storage import StoragePath

BatchWriter = Callable[[DataFrame, Table, str], None]

DEFAULT_BATCH_BYTES = 32 * 2**30


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location (on shared storage) and trigger settings for a streaming query.

    Without an ``interval``, the query processes all available data and stops, like a scheduled job.
    ``batch_bytes`` splits a backlog into micro-batches of approximately that size.
    """

    checkpoint: str
    interval: str | None = None
    batch_bytes: int = DEFAULT_BATCH_BYTES

    def read(
        self, spark: SparkSession, landing_path: str, schema: StructType | str
    ) -> DataFrame:
        """Stream Parquet files recursively from a landing directory, using an explicit schema.

        ``maxFileAge`` is raised because by default Spark skips files over a week old on arrival.
        """
        reader = spark.readStream.schema(schema)
        reader = reader.options(recursiveFileLookup=True, maxFileAge="36500d")
        return reader.option("maxBytesPerTrigger", self.batch_bytes).parquet(
            landing_path
        )

    def writer(self, df: DataFrame) -> DataStreamWriter:
        writer = df.writeStream.option("checkpointLocation", self.checkpoint)
        if self.interval is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)

    def query_id(self, spark: SparkSession) -> str:
        """Return a started query's ID, which is stable across restarts from the same checkpoint."""
        return json.loads(
            (StoragePath.at(spark, self.checkpoint) / "metadata").read_text()
        )["id"]

    def into_table(
        self, df: DataFrame, table: Table, write_batch: BatchWriter
    ) -> StreamingQuery:
        """Call ``write_batch(batch_df, table, key)`` with each micro-batch's new or updated rows.

        ``key`` is an idempotency key: stable on replay and unique across all batches and streams.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Each streaming query has its own session, with separate settings and file listings.
            spark = batch_df.sparkSession
            write_batch(
                batch_df,
                replace(table, spark=spark),
                f"{self.query_id(spark)}/{batch_id}",
            )
            table.refresh()

        return self.writer(df).outputMode("update").foreachBatch(process_batch).start()
