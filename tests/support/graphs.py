"""Small graph generators and brute-force reference algorithms."""

from __future__ import annotations

import random
from collections import defaultdict


def random_edges(seed, n_nodes, n_edges):
    """Generate distinct random edges, allowing self-loops and cycles."""
    rng = random.Random(seed)
    edges = {
        (str(rng.randrange(n_nodes)), str(rng.randrange(n_nodes)))
        for _ in range(n_edges)
    }
    return sorted(edges)


def chain_edges(length, prefix="c"):
    """Return a chain of edges from node ``i + 1`` to node ``i``, ending at ``c0`` by default."""
    return [(f"{prefix}{i + 1}", f"{prefix}{i}") for i in range(length)]


def distances(edges, start_nodes):
    """Return the minimum hop count from any start node to each reachable node, using BFS."""
    successors = defaultdict(list)
    for source, target in edges:
        successors[source].append(target)
    distance_by_node = dict.fromkeys(start_nodes, 0)
    queue = list(distance_by_node)
    for node in queue:
        for target in successors[node]:
            if target not in distance_by_node:
                distance_by_node[target] = distance_by_node[node] + 1
                queue.append(target)
    return distance_by_node


def all_pairs_distances(edges):
    """Return the distance from each node to every reachable node, including itself."""
    return {
        node: distances(edges, [node])
        for node in {endpoint for edge in edges for endpoint in edge}
    }
