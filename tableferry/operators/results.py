"""Transfer results and job reports."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tableferry.errors import format_error
from tableferry.functions.times import utc_now
from tableferry.session import small_frame
from tableferry.sinks.catalog import Table
from tableferry.sinks.writes import RowCounts

_RESULT_SCHEMA = """
    table_name string, target_table string, success boolean, rows_transferred bigint,
    rows_written bigint, duration_ms bigint, rows_per_second double, error_message string,
    attempt int, target_rows bigint, target_partitions bigint
"""
_SUMMARY_SCHEMA = """
    job_id string, successful bigint, failed bigint, total_rows bigint, total_duration_ms bigint,
    failed_tables string, exit_code int
"""


@dataclass(frozen=True)
class TransferResult:
    """The outcome of one transfer.

    ``rows_transferred`` counts the rows selected from the source, and ``rows_written`` the rows
    written to the target; both are 0 on failure. ``target_rows`` and ``target_partitions`` are null
    until measured. ``slice_rows`` holds the row count of each of the transfer's own slices, if
    ``run_job`` transferred any rows.
    """

    table_name: str
    target_table: str
    rows_transferred: int
    rows_written: int
    duration_ms: int
    error_message: str | None = None
    attempt: int = 1
    target_rows: int | None = None
    target_partitions: int | None = None
    slice_rows: Sequence[int] | None = None
    ended_at: datetime = field(default_factory=utc_now)

    @classmethod
    def of(
        cls, table_name: str, target: Table, write: Callable[[], RowCounts]
    ) -> TransferResult:
        """Run and time a write, converting any exception to a failed result with its message."""
        start_time = time.monotonic()
        try:
            counts, message = write(), None
        except Exception as error:
            counts, message = RowCounts(0, 0), format_error(error)
        elapsed_ms = int((time.monotonic() - start_time) * 1000)
        return cls(
            table_name, str(target), counts.read, counts.written, elapsed_ms, message
        )

    @classmethod
    def from_facts(cls, data: Mapping) -> TransferResult:
        """Deserialize a result from the output of ``facts()``."""
        return cls(**{**data, "ended_at": datetime.fromisoformat(data["ended_at"])})

    def facts(self) -> dict:
        """Return this result as a JSON-serializable dict."""
        return asdict(self) | {"ended_at": self.ended_at.isoformat()}

    @property
    def started_at(self) -> datetime:
        return self.ended_at - timedelta(milliseconds=self.duration_ms)

    @property
    def success(self) -> bool:
        return self.error_message is None

    @property
    def rows_per_second(self) -> float:
        return _rows_per_second(self.rows_transferred, self.duration_ms)

    def measured(self, target: Table) -> TransferResult:
        """Return this result with the current row and partition counts, if the target exists."""
        if not target.exists():
            return self
        row_count = target.read().count()
        partition_count = target.partition_count()
        return replace(self, target_rows=row_count, target_partitions=partition_count)

    def __str__(self) -> str:
        label = f"{self.table_name} -> {self.target_table}"
        if not self.success:
            return f"{label} failed after {self.duration_ms} ms: {self.error_message}"
        return (
            f"{label}: {self.rows_transferred} rows read, {self.rows_written} written "
            f"in {self.duration_ms} ms ({self.rows_per_second:.0f} rows/s)"
        )


@dataclass(frozen=True)
class JobReport:
    """A job's results in job order, one per transfer even when transfers share a source.

    ``total_duration_ms`` is the sum of the transfer durations. When transfers run concurrently it
    exceeds ``wall_ms``, the job's wall-clock time, which is used to compute overall throughput.
    """

    job_id: str
    results: Sequence[TransferResult]
    started_at: datetime = field(default_factory=utc_now, compare=False)
    ended_at: datetime = field(default_factory=utc_now, compare=False)

    @property
    def failures(self) -> list[TransferResult]:
        return [result for result in self.results if not result.success]

    @property
    def exit_code(self) -> int:
        return 1 if self.failures else 0

    @property
    def total_rows(self) -> int:
        return sum(result.rows_transferred for result in self.results)

    @property
    def total_duration_ms(self) -> int:
        return sum(result.duration_ms for result in self.results)

    @property
    def span(self) -> tuple[datetime, datetime]:
        """The job's start and end times, including transfers completed in earlier attempts."""
        runs = [self, *self.results]
        return min(run.started_at for run in runs), max(run.ended_at for run in runs)

    @property
    def wall_ms(self) -> int:
        start, end = self.span
        return max(0, (end - start) // timedelta(milliseconds=1))

    @property
    def rows_per_second(self) -> float:
        return _rows_per_second(self.total_rows, self.wall_ms)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per transfer."""
        schema = StructType.fromDDL(_RESULT_SCHEMA)
        rows = (
            [getattr(result, name) for name in schema.names] for result in self.results
        )
        return small_frame(spark, rows, schema)

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return one row of totals, with the failed transfers' source tables and the exit code."""
        totals = (
            self.job_id,
            len(self.results) - len(self.failures),
            len(self.failures),
            self.total_rows,
            self.total_duration_ms,
            ",".join(result.table_name for result in self.failures),
            self.exit_code,
        )
        return small_frame(spark, [totals], _SUMMARY_SCHEMA)

    def __str__(self) -> str:
        header = (
            f"Job {self.job_id}: {len(self.results) - len(self.failures)} of {len(self.results)} "
            f"transfers succeeded, {self.total_rows} rows in {self.wall_ms} ms "
            f"({self.rows_per_second:.0f} rows/s); their times sum to {self.total_duration_ms} ms"
        )
        return "\n  ".join([header, *map(str, self.failures)])


def _rows_per_second(row_count: int, duration_ms: int) -> float:
    return row_count * 1000 / duration_ms if duration_ms > 0 else 0.0
