"""PageRank with a fixed number of iterations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.operators.joins import (
    join,
    filter_not_null,
    union_tables,
    with_group_aggregates,
)
from termloom.operators.parallel import stage_all
from termloom.operators.staging import stage

_HOPS_PER_PASS = 4


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the ``score`` of each ``node`` by power iteration from a uniform distribution.

    ``edges`` holds distinct node pairs as ``source`` and ``target``. Dangling nodes (those without
    outgoing edges) distribute their score across all nodes, so scores sum to 1.

    Each iteration adds a uniform teleport mass to all nodes and moves earlier mass one hop. It is
    therefore enough to propagate a unit mass through the graph once, with one join and one sum per
    hop over only the nodes it still reaches, and to weight the hops afterwards. This avoids a
    global aggregation in every iteration.
    """
    unit_mass, edges = stage_all(
        nodes.selectExpr("node", "1D AS mass", "0 AS age"), edges
    )
    transitions = with_group_aggregates(
        edges, "source", (damping / F.count("*")).alias("share")
    )
    transitions = filter_not_null(
        stage(transitions.withColumnRenamed("source", "node")), "target"
    )

    pass_results = [unit_mass]
    for start in range(0, iterations, _HOPS_PER_PASS):
        hops = [pass_results[-1].filter(f"age = {start}")]
        for hop in range(start + 1, min(start + _HOPS_PER_PASS, iterations) + 1):
            contributions = join(hops[-1], transitions, "node").groupBy("target")
            hops.append(
                contributions.agg(F.expr("sum(mass * share)"), F.lit(hop)).toDF(
                    *unit_mass.columns
                )
            )
        pass_results.append(stage(union_tables(hops[1:])))

    masses = union_tables(pass_results)
    mass_by_hop = dict(masses.groupBy("age").sum("mass").collect())
    weight = F.get(F.lit(_teleport_masses(mass_by_hop, iterations)[::-1]), F.col("age"))
    return masses.groupBy("node").agg(F.sum(weight * F.col("mass")).alias("score"))


def _teleport_masses(mass_by_hop: Mapping[int, float], iterations: int) -> list[float]:
    """Return the per-node teleport mass that brings the total score to 1 in each iteration."""
    masses: list[float] = []
    for iteration in range(iterations + 1):
        propagated = sum(
            mass * mass_by_hop.get(iteration - i, 0.0) for i, mass in enumerate(masses)
        )
        masses.append((1 - propagated) / mass_by_hop.get(0, 1.0))
    return masses
