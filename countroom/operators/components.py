"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

In each iteration, every node picks the lowest-hash node in its neighbourhood as its
representative, and the graph is contracted onto the representatives. The graph shrinks by a
constant factor per iteration regardless of its shape, so even a long chain takes a logarithmic
number of iterations. Adjacency lists are never collected.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from countroom.scratch import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` of the edges ``(a, b)`` with its ``component``, named by a member node."""
    edges = materialize(edges.select("a", "b"))
    mappings = []
    for iteration in count():
        representatives = materialize(_choose_representatives(edges, iteration))
        mappings.append(representatives)
        previous_edges = edges
        edges = materialize(_contract_edges(edges, representatives))
        release(previous_edges)
        if edges.isEmpty():
            release(edges)
            break

    labels = mappings.pop()
    while mappings:
        final_labels = labels.toDF("hub", "final_hub")
        labels = mappings.pop().join(final_labels, "hub", "left")
        labels = labels.select("node", coalesce("final_hub", "hub").alias("hub"))
    return labels.toDF("node", "component")


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = array("a", "b")
    neighbours = edges.select(explode(endpoints).alias("node"), "a", "b").select(
        "node", explode(endpoints).alias("option")
    )
    neighbour_hash = xxhash64(lit(seed), "option")
    return neighbours.groupBy("node").agg(min_by("option", neighbour_hash).alias("hub"))


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    return (
        edges.join(representatives.toDF("a", "hub_a"), "a")
        .join(representatives.toDF("b", "hub_b"), "b")
        .filter(col("hub_a") != col("hub_b"))
        .select(
            least("hub_a", "hub_b").alias("a"), greatest("hub_a", "hub_b").alias("b")
        )
        .distinct()
    )
