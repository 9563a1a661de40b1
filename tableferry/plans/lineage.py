"""Derive table lineage, column lineage and execution order from stored transfer specs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, exists, lit, lower, struct, when

from tableferry.operators.graph import (
    all_shortest_paths,
    distances_from,
    longest_paths,
    reachable_counts,
)
from tableferry.operators.joins import skew_join
from tableferry.plans.stored import entry_key, listed_columns, selects_all, table_name


def downstream_tables(specs_df: DataFrame) -> DataFrame:
    """Return every upstream/downstream table pair with the minimum ``hops`` between them.

    ``is_origin`` is true when no other table feeds the upstream table.
    """
    paths_df = all_shortest_paths(_lineage_edges(specs_df))
    non_root_df = (
        paths_df.filter("hops = 1")
        .select(col("downstream").alias("upstream"))
        .distinct()
    )
    flagged_df = skew_join(
        paths_df, non_root_df.withColumn("is_fed", lit(True)), ["upstream"], "left"
    )
    return flagged_df.select(
        "upstream", "downstream", "hops", col("is_fed").isNull().alias("is_origin")
    )


def count_downstream_tables(specs_df: DataFrame, tables_df: DataFrame) -> DataFrame:
    """Count the ``downstream_tables`` of each ``upstream`` in ``tables_df`` that has any."""
    return reachable_counts(_lineage_edges(specs_df), tables_df).withColumnRenamed(
        "reached", "downstream_tables"
    )


def trace_column_lineage(
    specs_df: DataFrame, origin: str, column_name: str
) -> DataFrame:
    """Return the tables a column of ``origin`` propagates to, with a shortest path's last edge.

    A spec propagates the column if it selects all columns, the column itself, or an alias of that
    name. Filters and write modes are ignored, as the goal is to find every table that may have it.
    """
    origin, column_name = origin.lower(), column_name.lower()
    selects_column = exists(
        listed_columns(),
        lambda expr: (lower(expr) == column_name)
        | lower(expr).endswith(f" as {column_name}"),
    )
    edges_df = _lineage_edges(specs_df.filter(selects_all() | selects_column)).filter(
        col("downstream") != origin
    )
    distances_df = distances_from(edges_df, origin).withColumnRenamed(
        "node", "upstream"
    )
    hops = when(col("upstream") == origin, 1).otherwise(col("distance") + 1).cast("int")
    last_edge = struct(
        "hops", col("spec_id").alias("via_spec_id"), col("upstream").alias("via_table")
    )
    return (
        skew_join(edges_df, distances_df, ["upstream"], "left")
        .withColumn("hops", hops)
        .filter(col("hops").isNotNull())
        .groupBy(col("downstream").alias("table_name"))
        .agg(F.min(last_edge).alias("last_link"))
        .select("table_name", "last_link.*")
    )


def dependency_waves(specs_df: DataFrame) -> DataFrame:
    """Assign each spec a ``wave`` so that it runs after every spec that writes its source.

    Specs in or downstream of a cycle are ``blocked`` and have no wave. The graph uses tables as
    nodes, because linking specs directly would create writers * readers edges per table.

    A spec that copies a table onto itself does not depend on itself, but delays the table's other
    readers by one wave. Two such specs on the same table depend on each other and form a cycle.
    """
    transfers_df = specs_df.select(
        "spec_id",
        "job_id",
        entry_key("source").alias("upstream"),
        entry_key("target").alias("downstream"),
    ).withColumn("onto_itself", (col("upstream") == col("downstream")).cast("int"))
    writer_counts_df = transfers_df.groupBy(col("downstream").alias("upstream")).agg(
        count("*").alias("writers"), F.sum("onto_itself").alias("self_copies")
    )
    delay = coalesce("self_copies", lit(0)) - col("onto_itself")
    transfers_df = skew_join(
        transfers_df, writer_counts_df, ["upstream"], "left"
    ).withColumn("delay", delay)
    edges_df = transfers_df.filter("onto_itself = 0 OR delay > 0").withColumn(
        "length", col("delay") + 1
    )
    depths_df = longest_paths(edges_df).select(
        col("node").alias("upstream"), "depth", col("depth").isNull().alias("blocked")
    )
    is_blocked = coalesce("blocked", lit(False))
    return skew_join(transfers_df, depths_df, ["upstream"], "left").select(
        "spec_id",
        "job_id",
        when(~is_blocked, coalesce("depth", lit(0)) + col("delay"))
        .cast("int")
        .alias("wave"),
        is_blocked.alias("blocked"),
        (coalesce("writers", lit(0)) - col("onto_itself")).alias("dependency_count"),
    )


def _lineage_edges(specs_df: DataFrame) -> DataFrame:
    return specs_df.select(
        "spec_id",
        table_name("source").alias("upstream"),
        table_name("target").alias("downstream"),
    )
