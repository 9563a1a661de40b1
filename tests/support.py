"""Test helpers for comparing results, inspecting query plans and files, and injecting faults."""

import math
import uuid
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

import duckdb
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit, raise_error


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            if path.stem in sql:
                connection.execute(
                    f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'"
                )
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return run_sql(data_dir, sql)[1]


def sql_value(data_dir: str, sql: str):
    return sql_rows(data_dir, sql)[0][0]


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset so comparisons ignore order but count duplicates."""
    return Counter(
        map(_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_same_rows(actual, expected) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    assert (
        not expected - actual
    ), f"missing, beside the unexpected {list(actual - expected)[:3]}"
    assert not actual - expected, "unexpected"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    columns, rows = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_same_rows(df, rows)


def data_files(table) -> dict[str, int]:
    """Map the relative path of each non-hidden file in a table to its modification time."""
    table_dir = Path(urlparse(table.layout().location).path)
    files = {
        path.relative_to(table_dir): path
        for path in table_dir.rglob("*")
        if path.is_file()
    }
    return {
        str(relative_path): path.stat().st_mtime_ns
        for relative_path, path in files.items()
        if not any(part.startswith((".", "_")) for part in relative_path.parts)
    }


def table_names(spark, database: str) -> set[str]:
    return {row.tableName for row in spark.sql(f"SHOW TABLES IN {database}").collect()}


def executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return plan_text(df)


def plan_text(df: DataFrame) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )


def shuffle_stats(df: DataFrame) -> list[tuple[set[str], int]]:
    """Run the query and return the column names and row count written by each shuffle."""

    def iter_shuffles(node):
        if node.nodeName() == "Exchange":
            records_written = node.metrics().apply("shuffleRecordsWritten").value()
            yield set(node.schema().fieldNames()), records_written
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from iter_shuffles(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            yield from iter_shuffles(node.plan())
        for index in range(node.children().size()):
            yield from iter_shuffles(node.children().apply(index))

    df.collect()
    return list(iter_shuffles(df._jdf.queryExecution().executedPlan()))


def collect_with_task_counts(df: DataFrame) -> tuple[list[Row], list[int]]:
    """Return the query's rows and the task count of each job's final stage."""
    sc = df.sparkSession.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        rows = df.collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, sorted(tracker.getJobIdsForGroup(job_group)))
    return rows, [tracker.getStageInfo(max(job.stageIds)).numTasks for job in jobs]


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session configuration."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedCrash(BaseException):
    """Simulates a killed process. Not an Exception, which the library would convert into a result."""


def crash_when(func, predicate):
    """Wrap ``func`` to raise ``SimulatedCrash`` when its positional arguments satisfy ``predicate``."""

    def wrapper(*args, **kwargs):
        if predicate(*args):
            raise SimulatedCrash
        return func(*args, **kwargs)

    return wrapper


def with_failing_task(df: DataFrame) -> DataFrame:
    """Append a partition whose task fails when it is read."""
    error_expr = raise_error(lit("the source broke off")).isNull()
    failing_df = df.sparkSession.range(1, numPartitions=1).filter(error_expr).select()
    return df.unionByName(failing_df, allowMissingColumns=True)


def _hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (Row, tuple, list)):
        return tuple(map(_hashable, value))
    if isinstance(value, bytearray):
        return bytes(value)
    return "NaN" if isinstance(value, float) and math.isnan(value) else value
