"""Rebalance rows across write tasks and output files, and count the rows written.

Without a shuffle, every task would write a file to every partition. Rebalancing colocates each
partition's rows, coalesces small partitions into one task and splits skewed ones across tasks.
The same strategy applies to writes of any size. The session's ``advisoryPartitionSizeInBytes``
controls task size, and ``maxRecordsPerFile`` caps the rows per file.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, Observation
from pyspark.sql.functions import count

from tableferry.functions.names import column
from tableferry.session import with_settings

_MAX_RECORDS_PER_FILE_KEY = "spark.sql.files.maxRecordsPerFile"
_MIN_PARTITION_SIZE_KEY = "spark.sql.adaptive.coalescePartitions.minPartitionSize"

# Use enough hash buckets that few partitions collide with a skewed one and get split along with it.
_MIN_BUCKETS = 1000

_DEFAULT_MAX_RECORDS_PER_FILE = 10_000_000


def preserve_read_parallelism(df: DataFrame) -> DataFrame:
    """Stop the optimizer from dropping a read parallelism limit directly before a shuffle."""
    return df.observe(f"read_{uuid.uuid4().hex}", count("*"))


def rebalance_by_partition(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance the DataFrame by its partition columns, if any."""
    if not partition_by:
        return df
    num_buckets = max(
        _MIN_BUCKETS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.hint("rebalance", num_buckets, *map(column, partition_by))


def counted_write(
    df: DataFrame,
    save: Callable[[DataFrameWriter], None],
    partition_by: Sequence[str] = (),
    settings: Mapping[str, str] | None = None,
) -> int:
    """Rebalance by partition, call ``save`` with the writer and return the number of rows written.

    Rows are counted after the shuffle, in the final stage, where Spark counts a retried task once.
    ``settings`` apply only to this write.
    """
    max_records = df.sparkSession.conf.get(
        _MAX_RECORDS_PER_FILE_KEY, str(_DEFAULT_MAX_RECORDS_PER_FILE)
    )
    # Per-file overhead dominates for small partitions, so spread them across all cores.
    coalesce_settings = {_MIN_PARTITION_SIZE_KEY: "1k"} if partition_by else {}
    settings = {
        _MAX_RECORDS_PER_FILE_KEY: max_records,
        **coalesce_settings,
        **(settings or {}),
    }
    output_df = with_settings(rebalance_by_partition(df, partition_by), settings)
    observation = Observation()
    save(output_df.observe(observation, count("*").alias("rows")).write)
    return observation.get["rows"]
