"""Sources that Spark scans directly, with predicate pushdown and column pruning."""

import re
from abc import abstractmethod
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from tableferry.errors import ConfigError
from tableferry.functions.names import quote
from tableferry.plans.slices import Slices, split_candidates
from tableferry.plans.spec import ReadLimits, Selection
from tableferry.sources.base import Source


class FileScanSource(Source):
    """A source whose files Spark splits by size, so parallel reads need no split column."""

    @abstractmethod
    def table(
        self, spark: SparkSession, name: str, database: str | None = None
    ) -> DataFrame:
        """Return the full table as a DataFrame."""

    def select(self, spark: SparkSession, selection: Selection) -> DataFrame:
        return apply_selection(
            self.table(spark, selection.table, selection.database), selection
        )

    def read(
        self,
        spark: SparkSession,
        selection: Selection,
        limits: ReadLimits = ReadLimits(),
    ) -> DataFrame:
        return self.select(spark, selection)

    def read_slices(
        self,
        spark: SparkSession,
        selection: Selection,
        slices: Slices,
        limits: ReadLimits = ReadLimits(),
    ) -> DataFrame:
        """Assign slice numbers in a single scan instead of scanning once per slice."""
        return slices.label(self.read(spark, selection, limits))

    def _keys(self, spark: SparkSession, selection: Selection) -> list[str]:
        schema = self.select(spark, selection).schema
        return [
            quote(field.name)
            for field in split_candidates(schema, selection.split_column)
        ]

    def _tally(
        self,
        spark: SparkSession,
        selection: Selection,
        keys: list[str],
        bucket_expr: str,
        predicate: str,
    ) -> DataFrame:
        df = self.select(spark, selection).filter(predicate)
        bound_exprs = (
            expr(f"{agg_func}({key})") for key in keys for agg_func in ("min", "max")
        )
        return df.groupBy(expr(bucket_expr).cast("bigint")).agg(
            count("*"), *bound_exprs
        )


@dataclass(frozen=True)
class ParquetFolder(FileScanSource):
    """A database stored as ``<path>/<table>.parquet`` files or directories with lowercase names.

    ``throttled`` caps reads at the job's parallelism to protect storage serving another cluster.
    Otherwise, all executors read. ``only`` is an optional allowlist of table names.
    """

    path: str
    throttled: bool = False
    only: Collection[str] | None = None

    def table(
        self, spark: SparkSession, name: str, database: str | None = None
    ) -> DataFrame:
        # Table names come from config, so reject glob patterns and path traversal.
        is_allowed = self.only is None or name.lower() in self.only
        if not (is_allowed and re.fullmatch(r"[\w-]+", name)):
            raise ConfigError(f"the source has no table {name!r}")
        return spark.read.parquet(f"{self.path}/{name.lower()}.parquet")

    def read(
        self,
        spark: SparkSession,
        selection: Selection,
        limits: ReadLimits = ReadLimits(),
    ) -> DataFrame:
        df = self.select(spark, selection)
        return df.coalesce(limits.parallelism) if self.throttled else df


@dataclass(frozen=True)
class CatalogSource(FileScanSource):
    """A source that reads tables from the session catalog."""

    database: str | None = None

    def table(
        self, spark: SparkSession, name: str, database: str | None = None
    ) -> DataFrame:
        parts = filter(None, (database or self.database, name))
        return spark.table(".".join(map(quote, parts)))


def apply_selection(df: DataFrame, selection: Selection) -> DataFrame:
    """Apply the selection's filter, then its projection, to a batch or streaming DataFrame."""
    if selection.where is not None:
        df = df.filter(selection.where)
    return df.selectExpr(*selection.expressions)
