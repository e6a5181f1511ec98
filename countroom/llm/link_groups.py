"""Label each connected component of a graph of ids with its minimum id."""

from collections.abc import Iterator
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, coalesce, col, collect_set, explode

from countroom.llm.joins import lookup_join
from countroom.operators.components import connected_components
from countroom.scratch import materialize, materialize_and_clean_up

EDGES_PER_TASK = 1_000_000


def link_groups(edges: DataFrame, links_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """Map each ``doc_id`` in the edges ``(a, b)`` to its minimum reachable id, ``component_id``.

    Each task computes local components in memory, about ``links_per_task`` edges at a time. Local
    components that share a node are then connected by cross edges. Up to ``links_per_task`` cross
    edges are merged in a single task, and more by distributed contraction, with the same result.
    """

    def compute_components() -> DataFrame:
        # A retried task may emit different edges for a component, so a shuffle must not mix attempts.
        local_components = materialize(
            _find_partition_components(
                materialize(edges.select("a", "b")), links_per_task
            )
        )
        local_labels = local_components.groupBy("doc_id").agg(
            collect_set("component_id").alias("leaders")
        )
        members = materialize(local_labels.withColumn("node", array_min("leaders")))
        label_pairs = members.select("node", explode("leaders")).toDF("a", "b")
        cross_edges = materialize(label_pairs.filter(col("a") != col("b")))
        if not (count := cross_edges.count()):
            return members.select("doc_id", col("node").alias("component_id"))
        merged = (
            _find_partition_components(cross_edges.coalesce(1))
            if count <= links_per_task
            else _contract_graph(cross_edges)
        )
        min_ids = merged.toDF("node", "smallest")
        labelled = lookup_join(
            members.drop("leaders"), min_ids, "node", "left", spread_by="doc_id"
        )
        return labelled.select(
            "doc_id", coalesce("smallest", "node").alias("component_id")
        )

    return materialize_and_clean_up(compute_components)


def min_reachable_nodes(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the minimum node reachable from each node over the undirected edges ``(a, b)``."""
    labels = np.arange(num_nodes)
    while (is_unmerged := labels[a] != labels[b]).any():
        a = labels[a[is_unmerged]]
        b = labels[b[is_unmerged]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
    return labels


def _find_partition_components(edges: DataFrame, chunk_size: float = inf) -> DataFrame:
    """Find connected components within each partition, about ``chunk_size`` edges at a time."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]))
            if sum(endpoints.shape[1] for endpoints in buffer) >= chunk_size:
                yield _find_batch_components(np.hstack(buffer))
                buffer = []
        if buffer:
            yield _find_batch_components(np.hstack(buffer))

    return edges.mapInArrow(label_partition, "doc_id bigint, component_id bigint")


def _find_batch_components(endpoints: np.ndarray) -> pa.RecordBatch:
    ids, nodes = np.unique(endpoints.ravel(), return_inverse=True)
    labels = min_reachable_nodes(*nodes.reshape(2, -1), len(ids))
    return pa.record_batch({"doc_id": ids, "component_id": ids[labels]})


def _contract_graph(edges: DataFrame) -> DataFrame:
    members = materialize(connected_components(edges))
    min_ids = members.groupBy("component").agg(F.min("node").alias("component_id"))
    labelled = lookup_join(members, min_ids, "component", spread_by="node")
    return labelled.select(col("node").alias("doc_id"), "component_id")
