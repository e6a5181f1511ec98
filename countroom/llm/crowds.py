"""Plan the remaining exact comparisons for dense regions ("crowds") of an LSH forest.

Once the forest's neighbours are verified, most dense regions fall within one connected component
and need no further work. In the rest, only cross-component pairs can add an edge. Documents are
assigned to bounded-size cells so that every such pair shares a cell, without enumerating the pairs.
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from countroom.llm.arrays import to_list_array
from countroom.llm.joins import lookup_join
from countroom.llm.shingles import ShingleSimilarity
from countroom.llm.tasks import map_text_batches
from countroom.operators.skew import task_count
from countroom.scratch import materialize

# Approximate maximum shingles per block; each text counts as at least `_MIN_WEIGHT`. If tasks
# would otherwise be idle, blocks shrink to as few as `_MIN_BLOCK_SIZE` members.
BLOCK_SHINGLES = 256 * 1024
_MIN_WEIGHT = 256
_MIN_BLOCK_SIZE = 100


def build_candidate_cells(
    dense_regions: DataFrame,
    groups: DataFrame,
    texts: DataFrame,
    similarity: ShingleSimilarity,
) -> DataFrame:
    """Return ``(cell, doc_id)`` rows for dense region members that could link two ``groups``."""
    members = lookup_join(dense_regions, groups, "doc_id", "left")
    members = members.withColumn("component_id", coalesce("component_id", "doc_id"))
    # Different trees produce nearly identical dense regions, so merge regions that have the same
    # minimum component ID.
    mixed_regions = (
        members.groupBy("region")
        .agg(F.min("component_id").alias("crowd"), F.max("component_id").alias("last"))
        .filter(col("crowd") < col("last"))
    )
    members = lookup_join(
        members, mixed_regions.drop("last"), "region", spread_by="doc_id"
    )
    members = materialize(members.drop("region").distinct())

    large_regions = (
        members.groupBy("crowd")
        .agg(_total_weight())
        .filter(col("weight") > BLOCK_SHINGLES)
    )
    weighted_members = lookup_join(
        members, large_regions, "crowd", "left", spread_by="doc_id"
    )
    is_large = col("weight").isNotNull()
    if not weighted_members.filter(is_large).isEmpty():
        candidates = _filter_by_shared_shingles(
            weighted_members.filter(is_large).drop("weight"), texts, similarity
        )
        members = materialize(
            weighted_members.filter(~is_large).drop("weight").unionByName(candidates)
        )
    return _build_block_pairs(members)


def _total_weight() -> Column:
    return F.sum(greatest("size", lit(_MIN_WEIGHT))).alias("weight")


def _filter_by_shared_shingles(
    members: DataFrame, texts: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Drop members that share too few shingles with others to reach the similarity threshold.

    This runs in linear time and prunes dense regions caused only by shared boilerplate.
    """

    def compute_shingle_sets(batch: pa.Array) -> pa.Array:
        hashes, bounds = similarity.sets(batch)
        return to_list_array(hashes.view("int64"), bounds)

    shingle_sets = lookup_join(
        texts, members.select("doc_id"), "doc_id", "semi"
    ).select(
        "doc_id",
        xxhash64("doc_id", "text").alias("holder"),
        map_text_batches(compute_shingle_sets, "text", "array<bigint>").alias(
            "shingles"
        ),
    )
    shingle_sets = materialize(shingle_sets.withColumn("size", F.size("shingles")))
    unshared_counts = (
        shingle_sets.select("holder", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("holder").alias("holder"), F.max("holder").alias("last"))
        .filter(col("holder") == col("last"))
        .groupBy("holder")
        .count()
    )
    shared_counts = (
        shingle_sets.select("doc_id", "holder", "size")
        .join(unshared_counts, "holder", "left")
        .groupBy("doc_id")
        .agg(F.max(col("size") - coalesce("count", lit(0))).alias("shared"))
    )
    max_overlap, size = col("shared"), col("size")
    members = lookup_join(members, shared_counts, "doc_id").filter(
        similarity.reached(max_overlap, size, max_overlap)
    )
    min_sizes = members.groupBy("crowd").agg(F.min(size).alias("smallest"))
    members = lookup_join(members, min_sizes, "crowd", spread_by="doc_id")
    return members.filter(similarity.reached(max_overlap, size, col("smallest"))).drop(
        "shared", "smallest"
    )


def _build_block_pairs(members: DataFrame) -> DataFrame:
    """Hash each dense region into blocks, and pair every outer block with every other block.

    Outer blocks hold the members outside the region's largest component by weight.
    """
    max_parallel_blocks = lit(2 * math.isqrt(task_count(members.sparkSession)))

    def count_blocks(weight: Column, count: Column) -> Column:
        parallel_blocks = least(ceil(count / _MIN_BLOCK_SIZE), max_parallel_blocks)
        return greatest(ceil(weight / BLOCK_SHINGLES), parallel_blocks)

    largest = F.max(struct("weight", "count", "component_id"))
    largest_stats = largest["weight"], largest["count"]
    block_counts = (
        members.groupBy("crowd", "component_id")
        .agg(_total_weight(), F.count("*").alias("count"))
        .groupBy("crowd")
        .agg(
            largest["component_id"].alias("heaviest"),
            count_blocks(
                F.sum("weight") - largest_stats[0], F.sum("count") - largest_stats[1]
            ).alias("outer"),
            count_blocks(*largest_stats).alias("inner"),
        )
        .filter(col("outer") > 0)
    )
    n_outer = col("outer")
    n_inner = col("inner")
    doc_hash = xxhash64("doc_id")
    is_outer = col("component_id") != col("heaviest")
    partner_blocks = sequence(
        lit(0), when(is_outer, n_outer + n_inner).otherwise(n_outer) - 1
    )
    assignments = lookup_join(
        members, block_counts, "crowd", spread_by="doc_id"
    ).select(
        "crowd",
        "doc_id",
        when(is_outer, pmod(doc_hash, n_outer))
        .otherwise(n_outer + pmod(doc_hash, n_inner))
        .alias("block"),
        explode(partner_blocks).alias("partner"),
    )
    cell = xxhash64("crowd", least("block", "partner"), greatest("block", "partner"))
    return assignments.filter(col("block") != col("partner")).select(
        cell.alias("cell"), "doc_id"
    )
