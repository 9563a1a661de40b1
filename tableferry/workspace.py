"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Whatever is kept here outlives any executor, unlike cached or locally checkpointed data.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tableferry.errors import ConfigError
from tableferry.functions.names import quote, text_literal
from tableferry.session import with_settings
from tableferry.storage import StoragePath

# Shuffle files are never reused once a step is written, so delete them without waiting for GC.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ConfigError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tableferry-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/tableferry/{prefix}-{uuid.uuid4().hex}"


def new_database(spark: SparkSession) -> str:
    """Create an empty database in the shared directory to isolate a run from real tables."""
    name = f"trial_{uuid.uuid4().hex[:16]}"
    location = new_folder(spark, "database")
    spark.sql(f"CREATE DATABASE {quote(name)} LOCATION {text_literal(location)}")
    return name


def materialize(
    rows: DataFrame, folder: str | None = None, **options: str
) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back to truncate its lineage.

    Parquet is used instead of ``checkpoint()`` so that Spark plans downstream joins from the actual
    data size. A checkpoint inherits a size estimate that multiplies with every join.
    ``options`` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    folder = folder or new_folder(spark, "rows")
    rows.write.options(**options).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@dataclass(frozen=True)
class ScratchSpace:
    """Temporary storage for intermediate results. The final result must not read from it."""

    folder: str
    settings: Mapping[str, str]

    def keep(self, rows: DataFrame) -> DataFrame:
        """Like ``materialize``, but the files are deleted along with the scratch space."""
        return self.measure(rows)[0]

    def measure(self, rows: DataFrame, *metrics: Column) -> tuple[DataFrame, list]:
        """Materialize a DataFrame and return it with the metrics observed during the write."""
        df = with_settings(rows, {**_SHUFFLE_CLEANUP_SETTINGS, **self.settings})
        observation = Observation()
        if metrics:
            df = df.observe(
                observation, *(col.alias(f"_{i}") for i, col in enumerate(metrics))
            )
        folder = f"{self.folder}/{uuid.uuid4().hex}"
        df.write.parquet(folder)
        materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(folder)
        return materialized_df, list(observation.get.values()) if metrics else []


@contextmanager
def scratch_space(
    spark: SparkSession,
    settings: Mapping[str, str] | None = None,
    outlives_errors: bool = False,
) -> Iterator[ScratchSpace]:
    """Yield a scratch space whose writes run with ``settings``, and delete it on exit.

    Set ``outlives_errors`` to retain it after a failure, when it may hold the only copy of some rows.
    """
    root = StoragePath.at(spark, f"{shared_folder(spark)}/tableferry")
    with root.temporary_folder(outlives_errors) as folder:
        yield ScratchSpace(str(folder), settings or {})
