"""Merge-on-read upserts that expose the latest row per key at the cost of an append.

Updating scattered keys in place would rewrite nearly every file. Instead, new rows are appended to
``<name>__versions``, and the ``<name>`` view selects the highest version per key. Compaction
removes superseded rows once the appended rows outnumber those left by the last compaction. This
limits read amplification to about 2x and keeps write amplification bounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tableferry.errors import TargetExists
from tableferry.functions.names import quote
from tableferry.sinks.catalog import Table
from tableferry.sinks.delivery import append_concurrently
from tableferry.sinks.writes import create_if_absent, rewrite


def get_versions_table(view: Table) -> Table:
    """Return the view's backing table."""
    return view.sibling(f"{view.name}__versions")


def create_latest_view(
    schema: StructType, view: Table, keys: Sequence[str], version_columns: Sequence[str]
) -> None:
    """Create the view and its backing table. The remaining columns break version ties, in order."""
    spark = view.spark
    versions_table = get_versions_table(view)
    if view.exists() and spark.catalog.getTable(view.identifier).tableType != "VIEW":
        raise TargetExists(
            f"{view} is a plain table; rename it to {versions_table} to keep its rows"
        )
    create_if_absent(schema, versions_table)
    order_by = [
        *version_columns,
        *(name for name in schema.names if name not in (*keys, *version_columns)),
    ]
    latest_expr = f"max(struct({', '.join(map(quote, order_by))}))"
    columns = (
        quote(name) if name in keys else f"{latest_expr}.{quote(name)} AS {quote(name)}"
        for name in schema.names
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {view.identifier} AS SELECT {', '.join(columns)} "
        f"FROM {versions_table.identifier} GROUP BY {', '.join(map(quote, keys))}"
    )


def add_versions(df: DataFrame, view: Table) -> None:
    """Idempotently upsert rows into the view, compacting as needed. Assumes a single writer."""
    versions_table = get_versions_table(view)
    properties = versions_table.properties()
    added_count = int(properties.get("added_rows", 0)) + append_concurrently(
        df, versions_table
    )
    base_count = int(properties.get("settled_rows", 0))
    if not base_count:
        added_count, base_count = 0, added_count
    elif added_count > base_count:
        added_count = 0
        base_count = rewrite(view.read(), versions_table)
    versions_table.set_properties(
        {"added_rows": str(added_count), "settled_rows": str(base_count)}
    )
