"""Check the pivot index against brute-force inner product search."""

import numpy as np
import pytest

from tableferry.llm.search import build_index
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows


def top_k_by_brute_force(points, query_ids, k):
    for query_id in query_ids:
        ranked = sorted(
            (-score, vec_id) for vec_id, score in enumerate(points @ points[query_id])
        )
        neighbours = [
            (vec_id, -score.item()) for score, vec_id in ranked if vec_id != query_id
        ]
        yield from (
            (query_id, rank, *hit) for rank, hit in enumerate(neighbours[:k], start=1)
        )


def clustered(count):
    rng = np.random.default_rng(0)
    centroids = rng.integers(-200, 200, (10, 6))
    return centroids[rng.integers(0, 10, count)] + rng.integers(-9, 9, (count, 6))


def with_ties(count):
    points = np.random.default_rng(1).integers(-2, 3, (count, 5))
    points[::3] = [2, 0, 1, 0, 2]
    points[5::50] *= 40
    return points


def huge(count):
    return np.random.default_rng(2).integers(-3, 4, (count, 3)) + 10**9


@pytest.mark.parametrize("make", [clustered, with_ties, huge])
def test_search_matches_brute_force(frame, make):
    points = make(3000)
    vectors_df = frame(enumerate(points.tolist()), "vec_id long, vector array<long>")
    vectors_df = with_conflicting_columns(
        vectors_df, "pivot", "distance", "floor", "score"
    )
    index = build_index(vectors_df, pivots=4, sample_rows=200, shard_rows=700)
    result_df = index.search(vectors_df.filter("vec_id % 20 = 0"), k=7)
    assert_same_rows(
        result_df, list(top_k_by_brute_force(points, range(0, 3000, 20), 7))
    )
    assert max(len(shard.members) for shard in index.shards.collect()) < 800


def test_upper_bounds_hold_and_prune_most_clusters(frame):
    points = clustered(1000).astype(float)
    index = build_index(
        frame(enumerate(points.tolist()), "vec_id long, vector array<double>")
    )
    bounds = index.cells.best_scores(points[:50])
    scores = np.sort(points[:50] @ points.T)
    assert (bounds.max(axis=1) >= scores[:, -1]).all()
    assert (bounds < scores[:, -10:-9]).mean() > 0.6


def test_search_ignores_invalid_and_duplicate_rows(frame):
    rows = [(1, [1.0, 1.0]), (1, [1.0, 1.0]), (2, [0.5]), (None, [9.0, 9.0]), (3, None)]
    rows += [(4, [float("nan"), 1.0]), (5, [None, 1.0]), (6, [float("-inf"), 1.0])]
    vectors_df = frame(rows, "vec_id long, vector array<double>")
    result_df = build_index(vectors_df).search(vectors_df, k=5, exclude_own=False)
    assert_same_rows(
        result_df, [(1, 1, 1, 2.0), (1, 2, 2, 0.5), (2, 1, 1, 0.5), (2, 2, 2, 0.25)]
    )
