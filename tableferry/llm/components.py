"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Neither
step adds edges. A node's neighbours are aggregated to their minimum and joined back rather than
collected into a list, so even a very high-degree node is spread over many tasks.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from tableferry.operators.joins import skew_join
from tableferry.workspace import ScratchSpace


def connected_components(pairs: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each ``node`` in the ``(one, other)`` pairs to its ``component``.

    A component is identified by its smallest node, which is itself omitted from the result. Pairs
    with a null endpoint are ignored.
    """
    edges = pairs.filter(col("one") != col("other")).select(
        greatest("one", "other").alias("high"), least("one", "other").alias("low")
    )
    for star_step in cycle([_large_star, _small_star]):
        unconverged, (count,) = scratch.measure(
            _find_unconverged_nodes(edges), F.count("*")
        )
        if not count:
            break
        edges = scratch.keep(star_step(edges, unconverged))
    return edges.toDF("node", "component")


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return each ``node`` that is not a star's centre or leaf, with its ``least`` neighbour.

    Only these nodes cause edges to change, so the join input shrinks with each step.
    """
    endpoints = edges.selectExpr("high AS node", "low").union(
        edges.selectExpr("low", "NULL")
    )
    nodes = endpoints.groupBy("node").agg(
        F.min("low").alias("least"), F.count("*").alias("degree")
    )
    return nodes.filter("least IS NOT NULL AND degree > 1").drop("degree")


def _large_star(edges: DataFrame, unsettled: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = skew_join(edges, unsettled.toDF("low", "least"), ["low"], "left")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame, unsettled: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of those neighbours."""
    joined = skew_join(edges, unsettled.toDF("high", "least"), ["high"], "left")
    high = when(col("low") > col("least"), col("low")).otherwise(col("high"))
    return joined.select(
        high.alias("high"), coalesce("least", "low").alias("low")
    ).distinct()
