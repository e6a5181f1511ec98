"""Approximate nearest neighbours by inner product, with a forest of random-projection trees.

The forest is built on a bounded sample, with its depth sized for the full table, and every row is
then assigned to one leaf per tree. A query probes leaves from a priority queue across all trees.
Rows and queries are co-partitioned by branch into tiles of bounded size, where the rows in a
query's leaves are reranked by exact score. The leaf budget per query is calibrated by measuring
recall against brute force on a sample of queries. Queries with too few results are retried with a
larger budget.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count_if,
    desc,
    exists,
    explode,
    forall,
    inline_outer,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from countroom.llm.arrays import (
    to_list_array,
    to_matrix,
    to_struct_array,
    sizes_to_bounds,
    segment_ids,
    rows_as_lists,
    run_bounds,
)
from countroom.llm.corpus import deterministic_uniform, read_table
from countroom.llm.joins import lookup_join
from countroom.llm.projection_forest import (
    TREES_PER_GROUP,
    ProjectionForest,
    iter_shared_leaves,
)
from countroom.llm.shortlist import Shortlist
from countroom.llm.tasks import map_groups, share
from countroom.scratch import materialize, materialize_with_counts, release

QUERY_ID_STRIDE = 20

_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_NEIGHBOUR_LIST_SCHEMA = (
    "query_id bigint, query_variant bigint, "
    "vec_ids array<bigint>, variants array<bigint>, scores array<double>"
)
_GROUND_TRUTH_SCHEMA = "vec_id bigint, leaves array<bigint>, trial bigint, score double"
_QUERY_KEY = ["query_id", "query_variant"]
_MIN_SAMPLES_PER_NODE = 16
_BUDGET_GROWTH_FACTOR = 4


class Hits(NamedTuple):
    """Scored query-row pairs. ``variant`` distinguishes vectors sharing an id, and is otherwise 0."""

    query_id: np.ndarray
    query_variant: np.ndarray
    vec_id: np.ndarray
    variant: np.ndarray
    score: np.ndarray

    def take(self, selection: np.ndarray | slice) -> "Hits":
        """Select pairs by index array, boolean mask or slice."""
        return Hits(*(column[selection] for column in self))

    def query_bounds(self) -> np.ndarray:
        """Return the boundary offsets of each query's pairs, which must be contiguous."""
        return run_bounds(self.query_id, self.query_variant)


@dataclass(frozen=True)
class SearchConfig:
    """Configuration for a ``k``-nearest-neighbour search.

    The forest is built on a sample of at most ``sample_values`` vector components in total, which
    also bounds its size. The target leaf size is ``leaf_rows`` regardless of table size, and large
    branches are split into tiles of about ``tile_rows``. The leaf budget is the smallest that
    achieves ``recall`` on ``trial_queries`` sampled queries.
    """

    k: int = 20
    recall: float = 0.97
    trees: int = 8
    leaf_rows: int = 512
    tile_rows: int = 10_000
    sample_values: int = 2**22
    trial_queries: int = 256


def find_nearest_neighbours(
    rows: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for the rows nearest to each query.

    Both inputs have ``vec_id`` and ``embedding``; other columns are ignored. A query never matches
    its own id and gets all other rows if there are fewer than ``k``. Ties go to the smaller id.
    Rows are excluded if their id is null, or their vector is null, zero, or has a null or
    non-finite component. If either input is empty, so is the result.

    Vectors of different dimensions have no inner product, so each dimension is searched separately.
    Duplicate rows count once. Different vectors with the same id are all candidates and, as
    queries, each get their own ranking.
    """
    rows, queries = (
        _with_variants(_filter_valid_embeddings(df)) for df in (rows, queries)
    )
    dim_col = size("embedding")
    results = [
        _search(
            rows.filter(dim_col == dim), queries.filter(dim_col == dim), dim, config
        )
        for (dim,) in rows.select(dim_col)
        .intersect(queries.select(dim_col).distinct())
        .collect()
    ]
    release(rows, queries)
    return reduce(
        DataFrame.union,
        results or [rows.sparkSession.createDataFrame([], _RESULT_SCHEMA)],
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 embeddings by inner product, using every 20th id as a query."""
    rows = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        rows, rows.filter(col("vec_id") % QUERY_ID_STRIDE == 0)
    )


def _search(
    rows: DataFrame, queries: DataFrame, dim: int, config: SearchConfig
) -> DataFrame:
    # Ties go to the smaller id, so only the first k + 1 copies of a vector can appear in a result.
    rows = _limit_duplicate_vectors(rows, config.k + 1)
    num_rows = rows.count()
    _, sample = _sample_vectors(
        rows, num_rows, max(1, config.sample_values // dim), dim
    )
    depth = _depth_for_leaves(num_rows / config.leaf_rows)
    sampled_depth = min(depth, _depth_for_leaves(len(sample) / _MIN_SAMPLES_PER_NODE))
    forest = ProjectionForest.grow(
        sample, config.trees, sampled_depth, depth - sampled_depth
    )
    broadcast_forest = share(forest)

    @arrow_udf("array<bigint>")
    def assign_leaves(embeddings: pa.Array) -> pa.Array:
        return rows_as_lists(
            broadcast_forest.value.leaves(_embeddings_to_matrix(embeddings, dim))
        )

    index = materialize(rows.withColumn("leaves", assign_leaves("embedding")))
    release(rows)
    num_pending, results = queries.count(), []
    trials = _sample_vectors(queries, num_pending, config.trial_queries, dim)
    budget = _estimate_leaf_budget(forest, index, *trials, config)
    while True:
        tiles = _build_tiles(
            broadcast_forest,
            index,
            _assign_query_leaves(broadcast_forest, queries, dim, budget),
            config.tile_rows,
        )
        ranked = _merge_top_k(_rerank_tiles(tiles, dim, config.k), config.k)
        ranked, counts = materialize_with_counts(ranked, full=col("rank") == config.k)
        num_pending -= counts["full"]
        is_exhaustive = budget > config.trees * (forest.width - 1)
        if not num_pending or is_exhaustive:
            return reduce(DataFrame.unionByName, results, ranked).drop("query_variant")
        completed_keys = ranked.filter(col("rank") == config.k).select(_QUERY_KEY)
        results.append(ranked.join(completed_keys, _QUERY_KEY, "semi"))
        queries = queries.join(
            completed_keys.toDF("vec_id", "variant"), ["vec_id", "variant"], "anti"
        )
        budget *= _BUDGET_GROWTH_FACTOR


def _depth_for_leaves(num_leaves: float) -> int:
    return math.ceil(math.log2(max(num_leaves, 1)))


def _filter_valid_embeddings(rows: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return rows.filter(is_valid).select(col("vec_id").cast("long"), "embedding")


def _with_variants(rows: DataFrame) -> DataFrame:
    """Deduplicate rows and add ``variant``. Only rows with a duplicate id are shuffled."""
    rows = materialize(rows.withColumn("variant", lit(0).cast("long")))
    duplicate_ids = materialize(rows.groupBy("vec_id").count().filter(col("count") > 1))
    if duplicate_ids.isEmpty():
        return rows
    unique_id_rows, duplicate_id_rows = (
        lookup_join(rows, duplicate_ids, "vec_id", how, spread_by="embedding")
        for how in ("anti", "semi")
    )
    variant_rows = duplicate_id_rows.distinct().withColumn(
        "variant", xxhash64("embedding")
    )
    return materialize(unique_id_rows.union(variant_rows))


def _limit_duplicate_vectors(rows: DataFrame, max_copies: int) -> DataFrame:
    """Keep each vector's first ``max_copies`` rows. Only vectors that may have more are shuffled."""
    hashed = rows.withColumn("hash", xxhash64("embedding"))
    frequent_hashes = materialize(
        hashed.groupBy("hash").count().filter(col("count") > max_copies)
    )
    if frequent_hashes.isEmpty():
        return rows
    within_limit, over_limit = (
        lookup_join(hashed, frequent_hashes, "hash", how, spread_by="vec_id")
        for how in ("anti", "semi")
    )
    row_number = F.row_number().over(
        Window.partitionBy("hash", "embedding").orderBy("vec_id")
    )
    capped = over_limit.withColumn("place", row_number).filter(
        col("place") <= max_copies
    )
    return materialize(within_limit.union(capped.drop("place")).drop("hash"))


def _sample_vectors(
    rows: DataFrame, num_rows: int, max_rows: int, dim: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample the ids and vectors of 1 to ``max_rows`` rows, independently of partitioning."""
    sample_key = deterministic_uniform(col("vec_id").bitwiseXOR(col("variant")))
    sample = (
        rows.filter(sample_key * num_rows < max_rows + 32)
        .sort(sample_key, "vec_id")
        .limit(max_rows)
        .toArrow()
    )
    return sample["vec_id"].to_numpy(), _embeddings_to_matrix(
        sample["embedding"].combine_chunks(), dim
    )


def _embeddings_to_matrix(embeddings: pa.Array, dim: int) -> np.ndarray:
    return to_matrix(embeddings, dim).astype(np.float64)


def _estimate_leaf_budget(
    forest: ProjectionForest,
    index: DataFrame,
    trial_ids: np.ndarray,
    trials: np.ndarray,
    config: SearchConfig,
) -> int:
    """Estimate how many leaves the trial queries must probe to reach the target recall."""

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows = batch["vec_id"].to_numpy(), _embeddings_to_matrix(
                batch["embedding"], trials.shape[1]
            )
            shortlist = Shortlist(trial_ids, trials, *rows, config.k)
            shortlist.offer([(np.arange(len(trials)), np.arange(len(batch)))])
            trial_idx, row_idx, scores = shortlist.scored()
            columns = {name: batch[name].take(row_idx) for name in ("vec_id", "leaves")}
            yield pa.record_batch(columns | {"trial": trial_idx, "score": scores})

    scored = index.mapInArrow(search_brute_force, _GROUND_TRUTH_SCHEMA)
    rank = F.row_number().over(
        Window.partitionBy("trial").orderBy(desc("score"), "vec_id")
    )
    ground_truth = (
        scored.withColumn("rank", rank).filter(col("rank") <= config.k).toArrow()
    )
    if not ground_truth.num_rows:
        return 1
    row_leaves = to_matrix(ground_truth["leaves"].combine_chunks(), config.trees)
    target_leaves = [
        row_leaves[ground_truth["trial"].to_numpy() == trial_idx]
        for trial_idx in range(len(trials))
    ]
    budget = max_visits = config.trees
    while budget >= max_visits:
        max_visits *= _BUDGET_GROWTH_FACTOR
        visit_ranks = [
            _first_visit_ranks(forest.visits(trial), leaves, max_visits)
            for trial, leaves in zip(trials, target_leaves)
        ]
        budget = int(
            np.quantile(np.concatenate(visit_ranks), config.recall, method="higher")
        )
    return budget


def _first_visit_ranks(
    visits: Iterator[int], row_leaves: np.ndarray, max_visits: int
) -> list[int]:
    """Return the 1-based rank of the first visit to any of each row's leaves, or ``max_visits``."""
    rank_by_leaf = {
        leaf: rank for rank, leaf in enumerate(islice(visits, max_visits), start=1)
    }
    return [
        min(rank_by_leaf.get(leaf, max_visits) for leaf in leaves)
        for leaves in row_leaves.tolist()
    ]


def _assign_query_leaves(
    broadcast_forest: Broadcast, queries: DataFrame, dim: int, budget: int
) -> DataFrame:
    """Add a ``leaves`` column with the first ``budget`` leaves to probe for each query."""

    @arrow_udf("array<bigint>")
    def probe_leaves(embeddings: pa.Array) -> pa.Array:
        queues = map(
            broadcast_forest.value.visits, _embeddings_to_matrix(embeddings, dim)
        )
        leaves = [np.fromiter(islice(visits, budget), np.int64) for visits in queues]
        return pa.array(leaves, pa.list_(pa.int64()))

    return materialize(queries.withColumn("leaves", probe_leaves("embedding")))


def _build_tiles(
    broadcast_forest: Broadcast, index: DataFrame, probes: DataFrame, tile_rows: int
) -> DataFrame:
    """Assign ``branch`` and ``tile`` so each query-row pair in a branch shares exactly one tile."""

    @arrow_udf("array<struct<branch: bigint, mask: bigint>>")
    def assign_branches(leaves: pa.Array) -> pa.Array:
        leaf_lists = leaves.flatten().to_numpy(), sizes_to_bounds(
            leaves.value_lengths().to_numpy()
        )
        branch, mask, bounds = broadcast_forest.value.branches(*leaf_lists)
        return to_list_array(to_struct_array(branch=branch, mask=mask), bounds)

    is_query = col("is_query")
    row_blocks = col("row_blocks")
    query_blocks = col("query_blocks")
    queries = probes.withColumn("is_query", lit(True))
    combined = index.withColumn("is_query", lit(False)).unionByName(queries)
    with_branches = combined.select("*", inline_outer(assign_branches("leaves")))
    block_counts = with_branches.groupBy("branch").agg(
        ceil(count_if(~is_query) / tile_rows).alias("row_blocks"),
        ceil(count_if(is_query) / tile_rows).alias("query_blocks"),
    )
    block_id = pmod(
        xxhash64("vec_id", "variant"),
        when(is_query, query_blocks).otherwise(row_blocks),
    )
    query_tiles = sequence(block_id * row_blocks, (block_id + 1) * row_blocks - 1)
    row_tiles = sequence(
        block_id, block_id + (query_blocks - 1) * row_blocks, row_blocks
    )
    tile = explode(when(is_query, query_tiles).otherwise(row_tiles)).alias("tile")
    with_blocks = lookup_join(
        with_branches,
        block_counts.filter(row_blocks * query_blocks > 0),
        "branch",
        spread_by="vec_id",
    )
    return with_blocks.select(
        "branch", tile, "mask", "is_query", "vec_id", "variant", "embedding"
    )


def _rerank_tiles(tiles: DataFrame, dim: int, k: int) -> DataFrame:
    def rerank(batch: pa.RecordBatch, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
        tile_hits = [
            _search_tile(batch[start:end], dim, k) for start, end in pairwise(bounds)
        ]
        top_k = _best(tile_hits, k)
        runs = top_k.query_bounds()
        columns = [
            *top_k.take(runs[:-1])[:2],
            *(to_list_array(column, runs) for column in top_k[2:]),
        ]
        yield pa.record_batch(
            columns, [field.split()[0] for field in _NEIGHBOUR_LIST_SCHEMA.split(",")]
        )

    return map_groups(tiles, ["branch", "tile"], rerank, _NEIGHBOUR_LIST_SCHEMA)


def _merge_top_k(neighbour_lists: DataFrame, k: int) -> DataFrame:
    """Merge each query's neighbour lists in a streaming pass, retaining only its top k."""

    def to_ranked_batch(hits: Hits) -> pa.RecordBatch:
        columns = [
            hits.query_id,
            (_rank_hits(hits) + 1).astype(np.int32),
            hits.vec_id,
            hits.score,
        ]
        names = ["query_id", "rank", "vec_id", "score", "query_variant"]
        return pa.record_batch([*columns, hits.query_variant], names)

    def merge_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in filter(len, batches):
            query_keys = batch.select([0, 1]).take(
                batch["vec_ids"].value_parent_indices()
            )
            hit_columns = [
                *query_keys.columns,
                *(column.flatten() for column in batch.columns[2:]),
            ]
            top_k = _best(
                [*pending, Hits(*(column.to_numpy() for column in hit_columns))], k
            )
            last_query_start = top_k.query_bounds()[-2]
            yield to_ranked_batch(top_k.take(slice(last_query_start)))
            pending = [top_k.take(slice(last_query_start, None))]
        yield from map(to_ranked_batch, pending)

    partitioned = neighbour_lists.repartition(*_QUERY_KEY).sortWithinPartitions(
        _QUERY_KEY
    )
    return partitioned.mapInArrow(
        merge_lists, f"{_RESULT_SCHEMA}, query_variant bigint"
    )


def _search_tile(tile: pa.RecordBatch, dim: int, k: int) -> Hits:
    """Return each query's top-k candidates among the rows that share a leaf with it."""

    def extract_arrays(is_query: bool) -> tuple[np.ndarray, ...]:
        subset = tile.filter(pc.equal(tile["is_query"], is_query))
        columns = (subset[name].to_numpy() for name in ("vec_id", "variant", "mask"))
        return *columns, _embeddings_to_matrix(subset["embedding"], dim)

    query_ids, query_variants, query_masks, queries = extract_arrays(True)
    row_ids, row_variants, row_masks, rows = extract_arrays(False)
    shortlist = Shortlist(query_ids, queries, row_ids, rows, k)
    for tree in range(TREES_PER_GROUP):
        shortlist.offer(iter_shared_leaves(query_masks, row_masks, tree))
    query_idx, row_idx, scores = shortlist.scored()
    return Hits(
        query_ids[query_idx],
        query_variants[query_idx],
        row_ids[row_idx],
        row_variants[row_idx],
        scores,
    )


def _best(partial_hits: list[Hits], k: int) -> Hits:
    """Return each query's top k distinct hits in rank order."""
    hits = Hits(*map(np.concatenate, zip(*partial_hits)))
    sort_keys = (
        hits.query_id,
        hits.query_variant,
        -hits.score,
        hits.vec_id,
        hits.variant,
    )
    hits = hits.take(np.lexsort(sort_keys[::-1]))
    hits = hits.take(run_bounds(*hits[:4])[:-1])
    return hits.take(_rank_hits(hits) < k)


def _rank_hits(hits: Hits) -> np.ndarray:
    bounds = hits.query_bounds()
    return np.arange(len(hits.score)) - bounds[segment_ids(bounds)]
