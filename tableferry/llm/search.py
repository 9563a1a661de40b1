"""Exact top-k inner product search using a pivot-based distance index.

As in iDistance (Jagadish et al., 2005), each vector is keyed by its nearest pivot and its distance
to it. A pivot's vectors are sorted by that distance and split into annuli, and the triangle
inequality gives an upper bound on the scores in each annulus. A query first searches one shard of
its nearest pivot (its home shard) to get a score threshold. It then searches the remaining shards,
pruning pivots and annuli whose upper bound is below that threshold.

Pruning only affects performance, so results are exact for any choice of pivots. On unclustered
data little is pruned, and the search degrades to multiplying every query block by every shard.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tableferry.llm.batches import with_batch_columns, map_slices
from tableferry.llm.words import to_list_array
from tableferry.operators.joins import skew_join
from tableferry.workspace import materialize, scratch_space

_ANNULUS_VECTORS = 256
_QUERY_BLOCK_BYTES = 2**19
# Relative tolerance for bounds: distances lose half their precision to floating-point cancellation.
_TOLERANCE = 1e-6
# Each shard is a single row of several megabytes, and readers load a whole row group into memory.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.row.count.limit": "8"}


@dataclass(frozen=True)
class _Shells:
    """Sets of vectors between two radii around a pivot, with norms of at most ``longest``."""

    pivots: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    longest: np.ndarray

    def best_scores(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the inner product for each (query, shell) pair."""
        query_norms = np.linalg.norm(queries, axis=1, keepdims=True)
        distances = _distances(queries, self.pivots)
        gap = np.maximum(np.maximum(distances - self.outer, self.inner - distances), 0)
        distance_bounds = (query_norms**2 + self.longest**2 - gap**2) / 2
        offset_bounds = queries @ self.pivots.T + query_norms * self.outer
        bounds = np.minimum(
            np.minimum(distance_bounds, offset_bounds), query_norms * self.longest
        )
        return bounds + _TOLERANCE * (query_norms + self.longest + self.outer) ** 2


@dataclass(frozen=True)
class PivotIndex:
    """Vector index stored as ``shards`` of bounded size, with per-pivot statistics for pruning."""

    shards: DataFrame
    cells: _Shells
    shard_counts: np.ndarray
    number_type: str

    def search(self, queries: DataFrame, k: int, exclude_own: bool = True) -> DataFrame:
        """Return up to ``k`` vectors with the highest inner product for each query.

        Queries follow the same schema and cleaning rules as indexed vectors. ``exclude_own``
        excludes the vector with the same id as the query. The output columns are ``query_id``,
        ``rank`` (1-based), ``vec_id`` and ``score``. Ties are broken by ascending ``vec_id``.
        """
        if k < 1:
            raise ValueError("k must be positive")
        if self.number_type == "long" and _element_type(queries) != "long":
            raise TypeError("an index of integer vectors takes integer queries")
        look_up = partial(self._look_up, k, exclude_own)
        with scratch_space(queries.sparkSession) as scratch:
            assigned_df = scratch.keep(
                _assign_pivots(
                    _clean_vectors(queries, self.number_type), self.cells.pivots
                )
            )
            home_hits_df = materialize(
                look_up(assigned_df.withColumn("floor", lit(-np.inf)), home=True)
            )
            thresholds_df = home_hits_df.groupBy(col("query_id").alias("vec_id")).agg(
                when(count("*") >= k, F.min("score")).cast("double").alias("floor")
            )
            assigned_df = materialize(
                assigned_df.join(thresholds_df, "vec_id", "left").fillna(
                    {"floor": -np.inf}
                )
            )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        rank = row_number().over(rank_window)
        ranked_df = home_hits_df.union(look_up(assigned_df, home=False)).withColumn(
            "rank", rank
        )
        return ranked_df.filter(col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def _look_up(
        self, k: int, exclude_own: bool, queries: DataFrame, home: bool
    ) -> DataFrame:
        """Return each query's top-k hits in its home shard, or in each other candidate shard."""
        query_type = (
            f"struct<vec_id: long, vector: array<{self.number_type}>, floor: double>"
        )
        query_blocks_df = map_slices(
            queries.select("pivot", struct("vec_id", "vector", "floor").alias("query")),
            partial(_route_queries, self.cells, self.shard_counts, home),
            f"pivot int, shards array<int>, queries array<{query_type}>",
            _QUERY_BLOCK_BYTES,
        )
        routed_df = query_blocks_df.select(
            "pivot", explode("shards").alias("shard"), "queries"
        )
        # Hint a sort-merge join: Spark estimates the exploded rows to be as small as the input
        # queries, and would otherwise broadcast them regardless of their actual size.
        return map_slices(
            skew_join(routed_df.hint("merge"), self.shards, ["pivot", "shard"]),
            partial(_search_shard, self.cells.pivots, k, exclude_own),
            f"query_id long, vec_id long, score {self.number_type}",
            slice_bytes=0,
        )


def build_index(
    vectors: DataFrame,
    pivots: int = 32,
    sample_rows: int = 4096,
    shard_rows: int = 8192,
) -> PivotIndex:
    """Build a pivot index over ``(vec_id, vector)`` rows.

    Pivots are fitted by k-means on at most ``sample_rows`` rows, sampled by a hash of their id. A
    pivot with more than ``shard_rows`` vectors is hash-partitioned into multiple shards. Integer
    vectors get exact 64-bit scores; all other vectors get double-precision scores.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the lexicographically greatest vector. Shorter vectors are treated
    as zero-padded. Other columns are ignored, and searching an empty index returns no rows.
    """
    number_type = _element_type(vectors)
    with scratch_space(vectors.sparkSession) as scratch:
        valid_df, (row_count, dim) = scratch.measure(
            _clean_vectors(vectors, number_type), count("*"), F.max(size("vector"))
        )
        downsampled_df = valid_df.filter(
            _hash_bucket(lit(max(1, row_count // (2 * sample_rows)))) == 0
        )
        sample = (
            downsampled_df.orderBy(F.hash("vec_id"), "vec_id")
            .limit(sample_rows)
            .toArrow()
        )
        centroids = _k_means(
            _to_matrix(sample["vector"].combine_chunks(), dim or 0), pivots
        )
        assigned_df = scratch.keep(_assign_pivots(valid_df, centroids))
        agg_exprs = count("*"), F.min("distance"), F.max("distance"), F.max("length")
        pivot_stats = np.zeros((len(agg_exprs), len(centroids)))
        for pivot, *values in assigned_df.groupBy("pivot").agg(*agg_exprs).collect():
            pivot_stats[:, pivot] = values
        shard_counts = np.ceil(pivot_stats[0] / shard_rows).astype(int)
        shard = _hash_bucket(lit(shard_counts)[col("pivot")]).cast("int").alias("shard")
        members = sort_array(
            collect_list(struct("distance", "vec_id", "length", "vector"))
        )
        packed_df = assigned_df.groupBy("pivot", shard).agg(members.alias("members"))
        shards_df = materialize(packed_df, **_SMALL_ROW_GROUP_OPTIONS)
    return PivotIndex(
        shards_df, _Shells(centroids, *pivot_stats[1:]), shard_counts, number_type
    )


def _element_type(vectors: DataFrame) -> str:
    (field,) = vectors.select("vector").schema
    return "long" if isinstance(field.dataType.elementType, IntegralType) else "double"


def _hash_bucket(num_buckets: Column) -> Column:
    return pmod(xxhash64("vec_id"), num_buckets)


def _clean_vectors(vectors: DataFrame, number_type: str) -> DataFrame:
    typed_df = vectors.selectExpr(
        "CAST(vec_id AS long)", f"CAST(vector AS array<{number_type}>)"
    )
    is_finite = forall("vector", lambda value: F.abs(value.cast("double")) < np.inf)
    valid_df = typed_df.filter(isnotnull("vec_id") & is_finite)
    return valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _assign_pivots(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    def assign_batch(batch: pa.RecordBatch) -> list:
        points = _to_matrix(batch["vector"], pivots.shape[1]).astype(float)
        nearest = _distances(points, pivots).argmin(axis=1)
        residuals = points - pivots[nearest]
        return [
            nearest,
            np.linalg.norm(residuals, axis=1),
            np.linalg.norm(points, axis=1),
        ]

    return with_batch_columns(
        vectors,
        [col("vector")],
        assign_batch,
        "pivot int, distance double, length double",
    )


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Stack vectors into a matrix, zero-padding or truncating each row to ``dim`` columns.

    Truncation does not affect scores, as the extra components would only be multiplied by zeros.
    """
    sizes = pc.list_value_length(vectors).to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=dim)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix[:, :dim]


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ pivots.T
        + (pivots**2).sum(axis=1)
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _k_means(
    sample: np.ndarray, num_clusters: int, num_iterations: int = 8
) -> np.ndarray:
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    sample = sample.astype(float)
    centroids = sample[:num_clusters].copy()
    for _ in range(num_iterations):
        nearest = _distances(sample, centroids).argmin(axis=1)
        for cluster in np.unique(nearest):
            centroids[cluster] = sample[nearest == cluster].mean(axis=0)
    return centroids


def _route_queries(
    cells: _Shells, shard_counts: np.ndarray, home: bool, block: pa.RecordBatch
) -> list:
    """Group a block's queries by the shards they need to search.

    If ``home`` is true, route each query to its home shard, which is one shard of its nearest
    pivot. Otherwise, route it to all other candidate shards.
    """
    queries = block["query"]
    home_pivots = block["pivot"].to_numpy()
    home_shards = queries.field("vec_id").to_numpy() % np.maximum(
        shard_counts[home_pivots], 1
    )
    query_vectors = _to_matrix(queries.field("vector"), cells.pivots.shape[1]).astype(
        float
    )
    candidate_mask = (
        cells.best_scores(query_vectors) >= queries.field("floor").to_numpy()[:, None]
    )
    routes = []
    for pivot in np.flatnonzero(shard_counts):
        shards = np.arange(shard_counts[pivot])
        query_mask = candidate_mask[:, pivot]
        pivot_home_shards = np.where(home_pivots == pivot, home_shards, -1)
        for home_shard in np.unique(pivot_home_shards[query_mask]):
            query_indices = np.flatnonzero(
                query_mask & (pivot_home_shards == home_shard)
            )
            routes.append(
                (pivot, shards[(shards == home_shard) == home], query_indices)
            )
    nonempty_routes = [route for route in routes if len(route[1])]
    if not nonempty_routes:
        return [[], [], []]
    pivots, shards, query_groups = map(list, zip(*nonempty_routes))
    offsets = np.cumsum([0, *map(len, query_groups)])
    return [
        pivots,
        shards,
        to_list_array(queries.take(np.concatenate(query_groups)), offsets),
    ]


def _search_shard(
    pivots: np.ndarray, k: int, exclude_own: bool, visit: pa.RecordBatch
) -> list:
    """Return each query's top-k hits in one shard.

    Annuli are scanned in descending order of mean upper bound. A query skips any annulus whose
    bound is below its current score threshold.
    """
    queries = visit["queries"].flatten()
    members = visit["members"].flatten()
    query_ids, vec_ids = (
        side.field("vec_id").to_numpy() for side in (queries, members)
    )
    dim = pivots.shape[1]
    radii = members.field("distance").to_numpy()
    query_vectors, vectors = (
        _to_matrix(side.field("vector"), dim) for side in (queries, members)
    )
    annulus_starts = np.arange(0, len(members), _ANNULUS_VECTORS)
    annuli = _Shells(
        pivots[visit["pivot"].to_numpy()],
        radii[annulus_starts],
        np.maximum.reduceat(radii, annulus_starts),
        np.maximum.reduceat(members.field("length").to_numpy(), annulus_starts),
    )
    upper_bounds = annuli.best_scores(query_vectors.astype(float))
    # Running top-k scores per query, initialized to its threshold. Column 0 holds the minimum.
    top_scores = np.repeat(queries.field("floor").to_numpy()[:, None], k, axis=1)
    candidates = [(query_ids[:0], vec_ids[:0], vectors.ravel()[:0])]
    for annulus in np.argsort(-upper_bounds.mean(axis=0)):
        active = np.flatnonzero(upper_bounds[:, annulus] >= top_scores[:, 0])
        if not len(active):
            continue
        annulus_slice = slice(
            annulus_starts[annulus], annulus_starts[annulus] + _ANNULUS_VECTORS
        )
        scores = _inner_products(query_vectors[active], vectors[annulus_slice])
        eligible = (query_ids[active, None] != vec_ids[annulus_slice]) | (
            not exclude_own
        )
        merged_scores = np.hstack(
            [top_scores[active], np.where(eligible, scores, -np.inf)]
        )
        top_scores[active] = np.partition(merged_scores, -k, axis=1)[:, -k:]
        rows, columns = np.nonzero(eligible & (scores >= top_scores[active, :1]))
        hits = (
            query_ids[active[rows]],
            vec_ids[annulus_slice][columns],
            scores[rows, columns],
        )
        candidates.append(_top_k(k, *hits))
    return _top_k(k, *map(np.concatenate, zip(*candidates)))


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products, using much faster float math for integers when exact."""
    left = queries.astype(float)
    right = vectors.astype(float)
    magnitude_bound = np.abs(left).sum(axis=1).max() * np.abs(right).max(initial=0)
    return (
        (left @ right.T).astype(queries.dtype)
        if magnitude_bound < 2**53
        else queries @ vectors.T
    )


def _top_k(
    k: int, query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray
) -> list:
    order = np.lexsort((vec_ids, -scores, query_ids))
    sorted_query_ids = query_ids[order]
    top_indices = order[
        np.arange(len(order)) - sorted_query_ids.searchsorted(sorted_query_ids) < k
    ]
    return [query_ids[top_indices], vec_ids[top_indices], scores[top_indices]]
