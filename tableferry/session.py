"""Helpers for working with a caller-owned Spark session."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Outcome = TypeVar("Outcome")


def session_with(spark: SparkSession, conf: Mapping[str, str]) -> SparkSession:
    """Clone the session with config overrides, for settings that have no writer option.

    Setting them on the caller's session would affect other threads that use it.
    """
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in conf.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def with_settings(rows: DataFrame, conf: Mapping[str, str]) -> DataFrame:
    """Lazily rebind a DataFrame to a cloned session with the given config overrides, if any."""
    if not conf:
        return rows
    spark = rows.sparkSession
    view_name = f"handed_over_{uuid.uuid4().hex}"
    rows.createTempView(view_name)
    try:
        return session_with(spark, conf).table(view_name)
    finally:
        spark.catalog.dropTempView(view_name)


def small_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a small collection of tuples, such as a job's results.

    Converting through Arrow embeds the rows in the query plan, so no Python workers are started.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@contextmanager
def workers(spark: SparkSession, count: int) -> Iterator[Callable[..., Future]]:
    """Yield a thread pool's ``submit(action, *args)`` function and wait for all actions on exit.

    The threads inherit the caller's job group and scheduler pool, so cancellation applies to them.
    """
    with ThreadPoolExecutor(count) as pool:

        def submit(action: Callable, *args: object) -> Future:
            return pool.submit(inheritable_thread_target(spark)(action), *args)

        yield submit


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Outcome],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Outcome]:
    """Run independent Spark actions concurrently, so straggler tasks don't leave the cluster idle.

    Results are returned in input order. On error, actions that haven't started are cancelled.
    """
    with workers(spark, max_workers) as submit:
        futures = [submit(action, item) for item in items]
        try:
            return [future.result() for future in futures]
        finally:
            for future in futures:
                future.cancel()
