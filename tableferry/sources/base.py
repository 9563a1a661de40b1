"""Base interface for data sources."""

from abc import ABC, abstractmethod
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tableferry.plans.balance import balanced_conditions
from tableferry.plans.slices import ALL_ROWS_PREDICATE, PredicateSlices, Slices
from tableferry.plans.spec import ReadLimits, Selection


class Source(ABC):
    """A data source with projection and predicate pushdown. All returned DataFrames are lazy."""

    # Whether read parallelism is capped below the available write parallelism.
    throttled = False

    @abstractmethod
    def select(self, spark: SparkSession, selection: Selection) -> DataFrame:
        """Evaluate a selection as a single query."""

    @abstractmethod
    def read(
        self,
        spark: SparkSession,
        selection: Selection,
        limits: ReadLimits = ReadLimits(),
    ) -> DataFrame:
        """Read a selection in bulk using the source's own partitioning strategy."""

    @abstractmethod
    def read_slices(
        self,
        spark: SparkSession,
        selection: Selection,
        slices: Slices,
        limits: ReadLimits = ReadLimits(),
    ) -> DataFrame:
        """Read a selection using the given slices, adding a leading ``slice_no`` column."""

    def row_counts(self, spark: SparkSession, selection: Selection) -> DataFrame:
        """Return one row with ``total_rows`` and ``selected_rows``, counted at the source."""
        condition = ALL_ROWS_PREDICATE if selection.where is None else selection.where
        count_exprs = [
            "COUNT(*) AS total_rows",
            f"COUNT(CASE WHEN ({condition}\n) THEN 1 END) AS selected_rows",
        ]
        counts_df = self.select(
            spark, replace(selection, columns=count_exprs, where=None)
        )
        return counts_df.select(
            *(col(name).cast("bigint") for name in counts_df.columns)
        )

    def bounds(self, spark: SparkSession, selection: Selection, key: str) -> DataFrame:
        """Return one row with a source expression's ``min_value`` and ``max_value`` after filtering."""
        bound_exprs = [f"MIN({key}) AS min_value", f"MAX({key}) AS max_value"]
        return self.select(spark, replace(selection, columns=bound_exprs))

    def balanced_slices(
        self, spark: SparkSession, selection: Selection, max_slices: int
    ) -> PredicateSlices:
        """Plan up to ``max_slices`` slices of similar row count, fetching only small aggregates."""
        keys = self._keys(spark, selection)

        def probe(bucket_expr: str, predicate: str) -> list:
            return self._tally(spark, selection, keys, bucket_expr, predicate).collect()

        return PredicateSlices(balanced_conditions(probe, keys, max_slices))

    @abstractmethod
    def _keys(self, spark: SparkSession, selection: Selection) -> list[str]:
        """Return selected columns usable for range splits, best first, quoted for the source."""

    @abstractmethod
    def _tally(
        self,
        spark: SparkSession,
        selection: Selection,
        keys: list[str],
        bucket_expr: str,
        predicate: str,
    ) -> DataFrame:
        """Return per-bucket row counts and key bounds for a ``balance.Probe`` of the selection."""
