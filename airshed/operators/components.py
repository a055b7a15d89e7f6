"""Connected components by alternating star contractions.

See Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. The number of
iterations grows with the logarithm of a component's size, not with its diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.operators.balance import lookup_join
from airshed.session import materialize


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(
        F.expr("min(other) smallest"), F.expr("count(*) degree")
    )


def _contract_edges(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step, relinking each node's neighbours to the minimum.

    A large component's edges concentrate on its smallest node, so both joins salt skewed keys.
    """
    reversed_edges = edges.selectExpr("other AS node", "node AS other")
    large_star_edges = lookup_join(reversed_edges, min_neighbours, ["node"]).selectExpr(
        "other AS node", "least(smallest, node) AS other"
    )
    return (
        lookup_join(
            large_star_edges,
            materialize(_find_min_neighbours(large_star_edges)),
            ["node"],
        )
        .selectExpr("IF(other = smallest, node, other) AS node", "smallest AS other")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in the edge list (``node``, ``other``) with its component's smallest node."""
    edges = materialize(
        edges.filter("node <> other")
        .selectExpr("greatest(node, other) AS node", "least(node, other) AS other")
        .distinct()
    )
    while True:
        min_neighbours = materialize(_find_min_neighbours(_symmetrize_edges(edges)))
        # Converged when every component is a star: any node with a smaller neighbour has degree 1.
        if not min_neighbours.filter("smallest < node AND degree > 1").count():
            return min_neighbours.selectExpr(
                "node", "least(smallest, node) AS component"
            )
        edges = materialize(_contract_edges(edges, min_neighbours))
