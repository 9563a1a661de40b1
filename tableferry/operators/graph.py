"""Path algorithms on a directed graph of ``(upstream, downstream)`` edges, using iterative joins.

Traversing one edge at a time would need one Spark job per edge of the longest path, so most
operators here double the distance covered on each iteration. All of them materialize each iteration
to shared storage, so losing an executor only recomputes part of one iteration.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    nullif,
    struct,
    when,
)

from tableferry.operators.joins import skew_join, union_all
from tableferry.workspace import materialize, scratch_space

# Path lengths keep doubling on a cycle, so cap them above any real length to avoid overflow.
_INFINITE_LENGTH = 2**60

_EDGE_COLUMNS = ["upstream", "downstream"]


def all_shortest_paths(edges: DataFrame) -> DataFrame:
    """Return every pair of distinct nodes connected by a path, with the minimum ``hops``.

    Once all pairs up to a given distance are known, any path up to twice as long is a prefix of
    exactly that distance followed by a known path. Each path is therefore built once rather than
    once per split point. Each iteration writes only the newly discovered pairs.
    """
    unique_edges = (
        edges.select(*_EDGE_COLUMNS).filter("upstream != downstream").distinct()
    )
    levels = [materialize(unique_edges.withColumn("hops", lit(1)))]
    max_hops = 1
    while not (prefixes := levels[-1].filter(col("hops") == max_hops)).isEmpty():
        known_paths = union_all(levels)
        candidates = (
            _join_paths(prefixes, known_paths)
            .groupBy(*_EDGE_COLUMNS)
            .agg((F.min("hops") + max_hops).alias("hops"))
        )
        levels.append(
            materialize(candidates.join(known_paths, _EDGE_COLUMNS, "left_anti"))
        )
        max_hops *= 2
    return union_all(levels)


def reachable_counts(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Count the nodes ``reached`` from each ``upstream`` in ``origins`` that has outgoing edges.

    Path doubling would need the paths between all nodes. This runs a breadth-first search from the
    origins instead, one hop per iteration, so its cost scales with the reachable subgraph.
    """
    with scratch_space(edges.sparkSession) as scratch:
        edges = scratch.keep(
            edges.select(*_EDGE_COLUMNS).filter("upstream != downstream").distinct()
        )
        frontier, levels = (
            skew_join(edges, origins.distinct(), ["upstream"], "left_semi"),
            [],
        )
        while True:
            frontier, (frontier_size,) = scratch.measure(frontier, count("*"))
            levels.append(frontier)
            visited = union_all(levels)
            if not frontier_size:
                return materialize(
                    visited.groupBy("upstream").agg(count("*").alias("reached"))
                )
            frontier = (
                _join_paths(frontier, edges)
                .distinct()
                .join(visited, _EDGE_COLUMNS, "left_anti")
            )


def distances_from(edges: DataFrame, origin: str) -> DataFrame:
    """Return each other ``node`` reachable from ``origin``, with its ``distance`` in hops."""
    initial_paths = edges.filter(col("downstream") != origin).select(
        col("downstream").alias("node"),
        nullif("upstream", lit(origin)).alias("parent"),
        lit(1).cast("bigint").alias("length"),
    )
    is_complete = col("parent").isNull()
    convergence_metrics = [
        count_if(is_complete),
        F.sum(when(is_complete, col("length"))),
    ]
    paths = _contract_paths(initial_paths, F.min, convergence_metrics)
    return paths.filter(is_complete).select("node", col("length").alias("distance"))


def longest_paths(edges: DataFrame) -> DataFrame:
    """Return the longest path to each ``node`` as ``depth``, with edges weighted by ``length``.

    The depth is null on or downstream of a cycle. Nodes with no incoming edges are omitted.
    """
    initial_paths = edges.select(
        col("downstream").alias("node"),
        col("upstream").alias("parent"),
        col("length").cast("bigint"),
    )
    paths = _contract_paths(
        initial_paths, F.max, [count("parent")], start_anywhere=True
    )
    return paths.groupBy("node").agg(
        when(count("parent") == 0, F.max("length")).alias("depth")
    )


def _join_paths(prefixes: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Join each prefix to the suffixes that start at its end node, keeping the suffix columns."""
    prefixes = prefixes.selectExpr("upstream", "downstream AS via")
    joined = skew_join(prefixes, suffixes.withColumnRenamed("upstream", "via"), ["via"])
    return joined.filter("upstream != downstream").drop("via")


def _contract_paths(
    paths: DataFrame,
    agg_func: Callable[[Column], Column],
    convergence_metrics: list[Column],
    start_anywhere: bool = False,
) -> DataFrame:
    """Extend ``(node, parent, length)`` paths upstream until ``convergence_metrics`` stop changing.

    A path with a null parent is complete; any other is open and can be extended from ``parent``.
    """
    previous_metrics = None
    with scratch_space(paths.sparkSession) as scratch:
        while True:
            merged = paths.groupBy("node", "parent").agg(
                agg_func(col("length")).alias("length")
            )
            paths, (open_count, *metrics) = scratch.measure(
                merged, count("parent"), *convergence_metrics
            )
            if open_count == 0 or metrics == previous_metrics:
                return materialize(paths)
            paths, previous_metrics = _pointer_jump(paths, start_anywhere), metrics


def _pointer_jump(paths: DataFrame, start_anywhere: bool) -> DataFrame:
    """Run one iteration of pointer jumping, which never increases the number of open paths.

    An open path is combined with its parent's complete path. It also advances to the grandparent if
    there is exactly one, is dropped if there is none, and stays unchanged if there are several.
    """
    is_open = col("parent").isNotNull()
    parents = paths.groupBy("node").agg(
        F.max(when(~is_open, col("length"))).alias("complete"),
        count("parent").alias("branches"),
        F.max("parent").alias("grandparent"),
        F.max(when(is_open, col("length"))).alias("step"),
    )
    joined = skew_join(
        paths.filter(is_open),
        parents.withColumnRenamed("node", "parent"),
        ["parent"],
        "left",
    )
    complete_length = (
        coalesce("complete", lit(0)) if start_anywhere else col("complete")
    )
    null_parent = lit(None).cast(paths.schema["parent"].dataType)

    def extend_path(parent: Column, extra_length: Column) -> Column:
        length = least(col("length") + extra_length, lit(_INFINITE_LENGTH))
        return struct(parent.alias("parent"), length.alias("length"))

    successors = array(
        when(complete_length.isNotNull(), extend_path(null_parent, complete_length)),
        when(col("branches") == 1, extend_path(col("grandparent"), col("step"))).when(
            col("branches") > 1, extend_path(col("parent"), lit(0))
        ),
    )
    extended_paths = joined.select("node", inline(successors)).filter(
        col("length").isNotNull()
    )
    return paths.filter(~is_open).unionByName(extended_paths)
