"""Traverse linked chains by pointer doubling, which takes log2(n) joins for n links."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit

from countroom.operators.components import connected_components
from countroom.scratch import materialize, release


def traverse_chains(links: DataFrame) -> DataFrame:
    """From every ``node``, follow ``next`` until it is null or would revisit a node.

    ``next`` must be null or another row's ``node``. Returns each ``node`` with the ``length`` of
    its path in nodes and the ``last`` node on that path.
    """
    initial_paths = materialize(
        links.select(
            "node",
            lit(1).cast("bigint").alias("length"),
            col("node").alias("last"),
            "next",
        )
    )
    paths, has_cycles = _run_pointer_doubling(initial_paths)
    if has_cycles:
        # All unterminated paths have reached a cycle, and their pointers cover every cycle node.
        cycle_links = initial_paths.join(
            paths.select(col("next").alias("node")), "node", "semi"
        )
        cycle_paths = _resolve_cycles(cycle_links)
        paths, _ = _run_pointer_doubling(
            materialize(
                initial_paths.join(cycle_paths, "node", "anti").unionByName(
                    cycle_paths, True
                )
            )
        )
    return paths.drop("next")


def _run_pointer_doubling(paths: DataFrame) -> tuple[DataFrame, bool]:
    """Extend each unterminated path with the path from its ``next`` node, until convergence.

    The number of distinct ``next`` nodes decreases with every iteration unless all are on cycles.
    """
    previous_frontier_size = None
    while True:
        frontier_size = paths.agg(count_distinct("next")).first()[0]
        if frontier_size in (0, previous_frontier_size):
            return paths, frontier_size > 0
        successors = paths.toDF("next", "onward_length", "onward_last", "onward_next")
        extended = paths.join(successors, "next").select(
            "node", col("length") + col("onward_length"), "onward_last", "onward_next"
        )
        previous_paths = paths
        paths = materialize(paths.filter(col("next").isNull()).union(extended))
        if previous_frontier_size is not None:
            release(previous_paths)
        previous_frontier_size = frontier_size


def _resolve_cycles(cycle_links: DataFrame) -> DataFrame:
    """Return each cycle node's path, which spans the cycle and ends at the node's predecessor."""
    cycles = connected_components(
        cycle_links.select(col("node").alias("a"), col("next").alias("b"))
    )
    lengths = cycles.groupBy("component").agg(count("*").alias("length"))
    predecessors = cycle_links.select(
        col("next").alias("node"), col("node").alias("last")
    )
    return (
        cycles.join(lengths, "component")
        .join(predecessors, "node")
        .select("node", "length", "last")
    )
