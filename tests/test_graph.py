"""Tests for shortest paths and dependency waves against pure-Python reference implementations.

Covers long chains, cycles, diamonds and random graphs.
"""

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from tableferry.operators import graph
from tableferry.plans import lineage
from tableferry.workspace import ScratchSpace
from tests.support import assert_same_rows


def chain_edges(prefix, num_edges):
    return list(pairwise(f"{prefix}{n}" for n in range(num_edges + 1)))


def random_edges(prefix, num_nodes, num_edges, acyclic):
    rng = random.Random(prefix)
    pairs = (rng.choices(range(num_nodes), k=2) for _ in range(num_edges))
    return [
        tuple(f"{prefix}{n}" for n in (sorted(pair) if acyclic else pair))
        for pair in pairs
    ]


EDGES = [
    *chain_edges("long", 21),
    *chain_edges("ring", 5),
    ("ring5", "ring0"),
    ("ring3", "below"),
    *[("twice", "twice")] * 2,
    ("twice", "after_twice"),
    ("once", "once"),
    ("once", "after_once"),
    *random_edges("dag", 14, 25, acyclic=True),
    *random_edges("any", 30, 36, acyclic=False),
    *[("start", f"{prefix}0") for prefix in ("long", "ring", "dag", "any")],
    ("long2", "long9"),
]


def hops_from(origin):
    adjacency = defaultdict(set)
    for upstream, downstream in EDGES:
        adjacency[upstream].add(downstream)
    hops, queue = {origin: 0}, [origin]
    for node in queue:
        for neighbor in adjacency[node] - hops.keys():
            hops[neighbor] = hops[node] + 1
            queue.append(neighbor)
    return {node: count for node, count in hops.items() if node != origin}


@pytest.fixture
def links(frame):
    return frame(EDGES, "upstream string, downstream string")


def test_all_shortest_paths(links):
    origins = {upstream for upstream, _ in EDGES}
    expected = [
        (origin, *node_hops)
        for origin in origins
        for node_hops in hops_from(origin).items()
    ]
    assert_same_rows(graph.all_shortest_paths(links), expected)


@pytest.mark.parametrize("origin", ["start", "ring2", "absent"])
def test_single_source_distances(links, origin):
    assert_same_rows(graph.distances_from(links, origin), hops_from(origin).items())


def test_reachable_counts_for_selected_origins(frame, links):
    origins_df = frame(zip(["ring2", "dag1", "dag1", "below"]), "upstream string")
    counts_df = graph.reachable_counts(links, origins_df)
    assert_same_rows(
        counts_df, [(node, len(hops_from(node))) for node in ("ring2", "dag1")]
    )


def test_dependency_waves_match_topological_levels(frame):
    deps = {
        spec_id: {
            dep_id
            for dep_id, edge in enumerate(EDGES)
            if edge[1] == source and dep_id != spec_id
        }
        for spec_id, (source, _) in enumerate(EDGES)
    }
    waves, wave = {}, 0
    while ready := [i for i in deps if i not in waves and deps[i] <= waves.keys()]:
        waves, wave = waves | dict.fromkeys(ready, wave), wave + 1
    specs_df = frame(
        [
            (spec_id, "job", "db", edge[0], "DB", edge[1])
            for spec_id, edge in enumerate(EDGES)
        ],
        "spec_id int, job_id string, source_db string, source_table string, target_db string, "
        "target_table string",
    )
    expected = [(i, "job", waves.get(i), i not in waves, len(deps[i])) for i in deps]
    assert_same_rows(lineage.dependency_waves(specs_df), expected)


def test_iteration_count_is_logarithmic_in_chain_length(frame, monkeypatch):
    calls, measure = [], ScratchSpace.measure
    monkeypatch.setattr(
        ScratchSpace, "measure", lambda *args: calls.append(1) or measure(*args)
    )
    edges_df = frame(chain_edges("n", 120), "upstream string, downstream string")
    assert_same_rows(
        graph.distances_from(edges_df, "n0"), [(f"n{n}", n) for n in range(1, 121)]
    )
    assert 0 < len(calls) <= 8
