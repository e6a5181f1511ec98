"""Test nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from countroom.llm.corpus import read_table
from countroom.llm.neighbours import (
    SearchConfig,
    embedding_neighbours,
    find_nearest_neighbours,
)
from countroom.llm.projection_forest import ProjectionForest
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows


def table(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )


def generate_clustered_vectors(rng, count, dim):
    centres = rng.normal(size=(30, dim))
    return centres[rng.integers(30, size=count)] + rng.normal(size=(count, dim))


def brute_force(vectors: dict, query_ids, k):
    def get_top_k(query_id):
        scores = (np.array(list(vectors.values())) * vectors[query_id]).sum(axis=1)
        candidates = sorted(
            (-score, vec_id)
            for vec_id, score in zip(vectors, scores)
            if vec_id != query_id
        )
        return [
            (query_id, i + 1, vec_id, -score)
            for i, (score, vec_id) in enumerate(candidates[:k])
        ]

    return [row for query_id in query_ids for row in get_top_k(query_id)]


def assert_recall(actual, vectors, query_ids, k):
    expected, actual = brute_force(vectors, query_ids, k), sorted(actual.collect())
    assert [row[:2] for row in actual] == sorted(row[:2] for row in expected)
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    for row in actual:
        assert row.score == pytest.approx(
            np.dot(vectors[row.query_id], vectors[row.vec_id])
        )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)


def test_recall_with_deep_trees_varying_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(30, 16))[rng.integers(30, size=3_000)]
    points += rng.normal(size=points.shape)
    points *= rng.uniform(0.5, 2, (3_000, 1))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = table(spark, list(vectors.items()))
    config = SearchConfig(k=10, leaf_rows=32, tile_rows=16, trial_queries=60)
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id < 300"), config
    )
    assert_recall(neighbours_df, vectors, range(300), 10)


def test_traversal_visits_each_leaf_once_starting_with_query_leaves():
    points = np.random.default_rng(2).normal(size=(512, 8))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    forest = ProjectionForest.grow(points, trees=3, depth=4)
    leaves = forest.leaves(points)
    visit_order = list(forest.visits(points[0]))
    assert set(np.bincount(leaves.ravel())) == {32}
    assert sorted(visit_order) == list(range(48)) and visit_order[:3] == list(leaves[0])


def test_leaf_sizes_stay_bounded_when_dataset_exceeds_sample():
    points = generate_clustered_vectors(np.random.default_rng(5), 2**18, 32)
    for lower_levels in (1, 4, 7):
        forest = ProjectionForest.grow(
            points[:512], trees=4, depth=5, lower_levels=lower_levels
        )
        leaves = forest.leaves(points[: 64 * forest.width]).ravel()
        leaf_size_per_point = np.bincount(leaves)[leaves]
        assert leaf_size_per_point.mean() < 4 * 64
        assert (
            forest.lower_directions.size + forest.lower_medians.size
            < forest.directions.size
        )


def test_traversal_includes_lower_levels():
    points = np.random.default_rng(6).normal(size=(512, 8))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    forest = ProjectionForest.grow(points[:64], trees=3, depth=2, lower_levels=4)
    visit_order = list(forest.visits(points[-1]))
    assert sorted(visit_order) == list(range(192)) and visit_order[:3] == list(
        forest.leaves(points)[-1]
    )


def test_recall_with_deep_trees_built_from_small_sample(spark):
    vectors = dict(
        enumerate(
            generate_clustered_vectors(np.random.default_rng(7), 4_000, 16).tolist()
        )
    )
    vectors_df = table(spark, list(vectors.items()))
    config = SearchConfig(k=10, leaf_rows=16, sample_values=64 * 16, trial_queries=60)
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id < 200"), config
    )
    assert_recall(neighbours_df, vectors, range(200), 10)


def test_retries_queries_with_fewer_than_k_candidates(spark):
    vectors_df = table(
        spark,
        list(
            enumerate(
                generate_clustered_vectors(np.random.default_rng(8), 600, 8).tolist()
            )
        ),
    )
    config = SearchConfig(k=12, recall=0.01, leaf_rows=16, sample_values=32 * 8)
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id < 50"), config
    )
    expected_ranks = [
        (query_id, rank) for query_id in range(50) for rank in range(1, 13)
    ]
    assert neighbours_df.columns == ["query_id", "rank", "vec_id", "score"]
    assert_same_rows(neighbours_df.select("query_id", "rank"), expected_ranks)


@pytest.mark.parametrize("depth", [6, 3, 1])
def test_points_share_a_leaf_iff_bitmasks_overlap_in_same_branch(depth):
    points = np.random.default_rng(3).normal(size=(1_024, 8))
    forest = ProjectionForest.grow(points, trees=8, depth=depth, lower_levels=6 - depth)
    leaves = forest.leaves(points)
    branch, mask, offsets = forest.branches(
        leaves.ravel(), np.arange(len(points) + 1) * 8
    )
    assert set(np.diff(offsets)) == {2}

    branch = branch.reshape(-1, 2)
    mask = mask.reshape(-1, 2)
    masks_overlap = (branch[:, None] == branch) & (mask[:, None] & mask != 0)
    assert np.array_equal(
        masks_overlap.any(axis=2), (leaves[:, None] == leaves).any(axis=2)
    )


def test_small_input_returns_all_neighbours_and_skips_invalid_rows(spark):
    vectors = {4: [1.0, 0.0], -2: [1.0, 5.0], 7: [1.0, 0.0], 9: [-3.0, 1.0]}
    edge_cases = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [*vectors.items(), *enumerate(edge_cases, 20), (None, [1.0, 1.0])]
    rows = table(spark, [*rows, (4, [1.0, 0.0])])
    assert_same_rows(
        find_nearest_neighbours(rows, rows), brute_force(vectors, vectors, 20)
    )
    single_row_df = rows.filter("vec_id = 7")
    assert find_nearest_neighbours(single_row_df, single_row_df).collect() == []


def test_handles_mixed_dimensions_and_multiple_vectors_per_id(spark):
    rng = np.random.default_rng(4)
    points = [
        rng.integers(1, 4, dim).astype(float) for dim in [2] * 20 + [3] * 60 + [5]
    ]
    vectors = sorted({(i % 7, tuple(point.tolist())) for i, point in enumerate(points)})
    expected = []
    for query_id, query in vectors:
        candidates = (
            row for row in vectors if row[0] != query_id and len(row[1]) == len(query)
        )
        top_k = sorted(
            (-np.dot(query, vector), vec_id) for vec_id, vector in candidates
        )[:4]
        expected += [
            (query_id, i + 1, vec_id, -score) for i, (score, vec_id) in enumerate(top_k)
        ]
    vectors_df = table(
        spark, [(vec_id, list(vector)) for vec_id, vector in vectors * 2]
    )
    assert_same_rows(
        find_nearest_neighbours(
            vectors_df, vectors_df, SearchConfig(k=4, tile_rows=16)
        ),
        expected,
    )


def test_query_on_sample_and_empty_tables(spark, large_sample_dir, empty_dir):
    vectors_df = read_table(spark, large_sample_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    vectors = dict(vectors_df.collect())
    query_ids = [vec_id for vec_id in vectors if vec_id % 20 == 0]
    assert_recall(embedding_neighbours(spark, large_sample_dir), vectors, query_ids, 20)
    assert embedding_neighbours(spark, empty_dir).collect() == []
