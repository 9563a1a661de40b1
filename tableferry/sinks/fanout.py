"""Write to multiple tables in a single pass over one source."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, when
from pyspark.sql.types import StructType

from tableferry.sinks.catalog import Table
from tableferry.sinks.staging import replacing
from tableferry.storage import StoragePath


@dataclass(frozen=True, eq=False)
class OutputTable:
    """A target table and the columns in its schema (all columns by default)."""

    table: Table
    columns: Sequence[str] | None = None


def fan_out(
    df: DataFrame, routes: Sequence[tuple[Column, OutputTable]], rest: OutputTable
) -> None:
    """Overwrite Parquet tables, routing each row to exactly one of them.

    Each row goes to the first matching route, or to ``rest`` if none matches. Separate filtered
    writes would scan the source once per table, and could duplicate or lose rows if the source
    changed between scans. Instead, one partitioned write with no shuffle creates a directory per
    table, and each is moved into place with a single rename. No table is replaced until all are
    staged. Tables that receive no rows are created empty.

    Columns omitted from ``OutputTable.columns`` are hidden but still written to the data files.
    """
    outputs = [output for _, output in routes] + [rest]
    route_cases = (
        when(condition, index) for index, (condition, _) in enumerate(routes)
    )
    routed_df = df.withColumn("outlet_no", coalesce(*route_cases, lit(len(routes))))
    rest.table.create_database()
    with rest.table.database_folder().temporary_folder() as temp_dir, ExitStack() as stack:
        routed_df.write.parquet(
            str(temp_dir / "rows"), partitionBy="outlet_no", compression="snappy"
        )
        for index, output in enumerate(outputs):
            schema = StructType(
                [df.schema[name] for name in output.columns or df.columns]
            )
            staging_table = stack.enter_context(replacing(output.table, schema))
            staging_dir = StoragePath.at(
                df.sparkSession, staging_table.layout().location
            )
            if (partition_dir := temp_dir / "rows" / f"outlet_no={index}").exists():
                partition_dir.take_place_of(staging_dir)
