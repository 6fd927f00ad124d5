"""Tests for graph operators against brute-force results on deep, cyclic and skewed graphs."""

from collections import defaultdict

import pytest
from termloom.operators.components import (
    connected_components,
    strongly_connected_components,
)
from termloom.operators.pagerank import pagerank
from termloom.operators.propagation import HOPS_PER_PASS, shortest_distances
from termloom.operators.staging import ScratchTable
from tests.support.graphs import (
    chain_edges,
    distances,
    random_edges,
    all_pairs_distances,
)
from tests.support.tables import assert_same_rows, create_dataframe

EDGE_SCHEMA = "source string, target string"


def collect_components(df):
    members = defaultdict(set)
    for node, component in df.collect():
        members[component].add(node)
    return {frozenset(nodes) for nodes in members.values() if len(nodes) > 1}


def mutually_reaching(edges):
    reachable = all_pairs_distances(edges)
    components = {
        frozenset(b for b in reachable[a] if a in reachable[b]) for a in reachable
    }
    return {component for component in components if len(component) > 1}


def test_shortest_distances_converges_in_few_passes_on_long_chain(spark, monkeypatch):
    store_calls = []
    original_store = ScratchTable.store
    monkeypatch.setattr(
        ScratchTable,
        "store",
        lambda *args: store_calls.append(args) or original_store(*args),
    )

    edges = (
        chain_edges(600)
        + [("c500", "c450"), ("c5", "c300"), ("c0", "1")]
        + random_edges(2, 30, 50)
    )
    distances_df = shortest_distances(
        create_dataframe(spark, "node string", [("c600",)]),
        create_dataframe(spark, EDGE_SCHEMA, edges),
    )
    assert dict(distances_df.collect()) == distances(edges, ["c600"])
    assert len(store_calls) < 600 / HOPS_PER_PASS / 4


def test_connected_components(spark):
    zigzag = [
        (f"z{n}", f"z{n + offset}") for n in range(1, 80, 2) for offset in (-1, 1)
    ]
    star = [("hub", f"s{n}") for n in range(50)]
    ring = chain_edges(16, "r") + [("r0", "r16")]
    edges = random_edges(3, 90, 60) + chain_edges(100) + zigzag + star + ring
    expected = mutually_reaching(edges + [edge[::-1] for edge in edges])
    assert (
        collect_components(
            connected_components(create_dataframe(spark, EDGE_SCHEMA, edges))
        )
        == expected
    )


def test_strongly_connected_components(spark):
    ring = chain_edges(30, "r") + [("r0", "r30")]
    linked_pairs = [*map(tuple, ["ab", "ba", "bm", "mc", "cd", "dc"]), ("d", "r1")]
    edges = random_edges(4, 40, 55) + ring + linked_pairs
    assert collect_components(
        strongly_connected_components(create_dataframe(spark, EDGE_SCHEMA, edges))
    ) == mutually_reaching(edges)


def test_pagerank_matches_reference_power_iteration(spark):
    nodes = [str(number) for number in range(30)]
    edges = [(a, b) for a, b in random_edges(5, 25, 40) if a != b]
    targets = {node: [b for a, b in edges if a == node] or nodes for node in nodes}
    scores = dict.fromkeys(nodes, 1 / 30)
    for _ in range(7):
        scores = {
            node: 0.2 / 30
            + 0.8
            * sum(scores[a] / len(targets[a]) for a in nodes if node in targets[a])
            for node in nodes
        }
    nodes_df = create_dataframe(spark, "node string", [(node,) for node in nodes])
    ranks_df = pagerank(
        nodes_df, create_dataframe(spark, EDGE_SCHEMA, edges), iterations=7, damping=0.8
    )
    assert_same_rows(ranks_df, list(scores.items()))
