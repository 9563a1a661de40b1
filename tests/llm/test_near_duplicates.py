"""Tests for MinHash clusters against connected components from exact Jaccard similarity."""

import random
from itertools import combinations

from tableferry.llm.components import connected_components
from tableferry.llm.minhash import MinHash
from tableferry.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tableferry.workspace import scratch_space
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    lower_ascii,
    random_words,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows


def min_reachable_ids(edges):
    min_ids = {node: node for edge in edges for node in edge}
    while pending_edges := [
        edge for edge in edges if min_ids[edge[0]] != min_ids[edge[1]]
    ]:
        for src, dst in pending_edges:
            min_ids[src] = min_ids[dst] = min(min_ids[src], min_ids[dst])
    return min_ids


def clusters_by_brute_force(rows, shingle_size):
    def build_shingles(words):
        starts = range(max(len(words) - shingle_size, 0) + 1)
        return {tuple(words[start : start + shingle_size]) for start in starts} - {()}

    shingle_sets = [
        (doc_id, build_shingles(words_of(lower_ascii(text)))) for doc_id, text in rows
    ]
    pairs = combinations(
        [entry for entry in shingle_sets if entry[0] is not None and entry[1]], 2
    )
    edges = [(a, b) for (a, x), (b, y) in pairs if 100 * len(x & y) >= 80 * len(x | y)]
    min_ids = min_reachable_ids(edges)
    return [
        (key, len(shingles), min_ids.get(key, key), min_ids.get(key, key) == key)
        for key, shingles in shingle_sets
    ]


def edge_case_corpus():
    """Build near-threshold clusters, a transitive chain, shared boilerplate and edge-case rows."""
    rng, texts = random.Random(0), []
    for cluster in range(4):
        for variant in range(60):
            words = random_words(cluster, 90)
            for _ in range(rng.randrange(5)):
                words[rng.randrange(0, 90, 6)] = rng.choice(["edit", f"own{variant}"])
            texts.append(words)
    texts += [random_words(10, 400)[shift : shift + 100] for shift in range(0, 300, 9)]
    texts += [
        random_words(11, 60) + random_words(100 + seed, seed % 30) for seed in range(90)
    ]
    texts += [random_words(12, 14)[:count] for count in (14, 12)] + [
        random_words(13, 13)[:n] for n in (13, 11)
    ]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one one",
        "école École",
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    return [
        *rows,
        rows[0],
        (None, texts[0]),
        (rows[1][0], texts[-1]),
        (-(2**63), texts[70]),
    ]


def test_clusters_match_brute_force_components(documents):
    rows = edge_case_corpus()
    docs_df = with_conflicting_columns(
        documents(rows), "bucket", "component", "kept", "digest", "signature"
    )
    assert_same_rows(cluster_near_duplicates(docs_df), clusters_by_brute_force(rows, 5))


def test_keeps_one_row_per_cluster_with_all_columns(documents):
    text = " ".join(random_words(0, 50))
    rows = [
        (5, text),
        (2, f"{text} end"),
        (2, f"{text} end"),
        (7, None),
        (8, None),
        (None, text),
    ]
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(documents(rows), "row", "kept", "place")
    )
    extra_values = ("own row", "own kept", "own place")
    assert_same_rows(deduped_df, [(*row, *extra_values) for row in rows[2:]])


def test_signatures_estimate_jaccard_similarity(documents):
    words = random_words(0, 604, 10**9)
    docs_df = documents([(1, " ".join(words[:454])), (2, " ".join(words[150:]))])
    sig_a, sig_b = (
        row.signature for row in MinHash(bands=256).sketches(docs_df).collect()
    )
    assert 0.45 < sum(a == b for a, b in zip(sig_a, sig_b)) / len(sig_a) < 0.55


def test_connected_components_handles_chains_and_hubs(spark, frame):
    rng = random.Random(1)
    chain = rng.sample(range(100), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((300, leaf) for leaf in range(200, 400)),
        (1, None),
    ]
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(120)]
    min_ids = min_reachable_ids(set(edges) - {(1, None)})
    expected = [(node, min_id) for node, min_id in min_ids.items() if node != min_id]
    with scratch_space(spark) as scratch:
        components_df = connected_components(
            frame(edges, "one long, other long"), scratch
        )
        assert_same_rows(components_df, expected)
