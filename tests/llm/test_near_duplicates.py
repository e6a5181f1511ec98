"""Test near-duplicate grouping against brute-force pairwise comparison."""

import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from countroom.llm import crowds
from countroom.llm.link_groups import link_groups
from countroom.llm.lsh_forest import LSHForest
from countroom.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicates,
    near_duplicate_groups,
)
from countroom.llm.shingles import ShingleSimilarity
from countroom.llm.tasks import map_groups
from countroom.plain_sql import plain_sql
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


def brute_force(texts):
    def extract_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }

    shingle_sets, component_ids = list(map(extract_shingles, texts)), list(
        range(len(texts))
    )
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        if (
            set_a
            and component_ids[a] != component_ids[b]
            and 4 * len(set_a & set_b) >= 3 * len(set_a | set_b)
        ):
            min_id, max_id = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return [
        (i, len(shingle_sets[i]), component_ids[i], i == component_ids[i])
        for i in range(len(texts))
    ]


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice([[], ["typo"], [f"w{rng.random()}"]])
    return " ".join(words)


def test_dense_clusters_chains_and_edge_cases_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(crowds, "BLOCK_SHINGLES", 8_000)
    rng = random.Random(1)
    chain_words = generate_text(1, 400).split()
    cluster = [
        apply_random_edits(generate_text(2, 100), rng, rng.randint(1, 6))
        for _ in range(400)
    ]
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    boilerplate = [
        f"{generate_text(3, 30)} {generate_text(seed, 8)}" for seed in range(100, 200)
    ]
    words = generate_text(4, 45).split()
    threshold_cases = [" ".join(words[:34]), " ".join(words[:44]), " ".join(words[11:])]
    texts = [*EDGE_CASE_TEXTS * 2, *cluster, *chain, *boilerplate, *threshold_cases]
    texts += [*["A b", "a\nB"] * 150, "é b", "É b", "a b c"]
    rng.shuffle(texts)
    assert_same_rows(find_near_duplicates(documents(spark, texts)), brute_force(texts))


def test_root_hash_collision_rate_matches_theory():
    word_lists = [generate_text(seed, 74).split() for seed in range(500)]
    texts = [
        " ".join(part) for words in word_lists for part in (words[:64], words[10:])
    ]
    roots, _ = LSHForest().labels(*ShingleSimilarity().sets(pa.array(texts)))
    collision_counts = (roots[::2] == roots[1::2]).sum(axis=1)
    collision_prob = (50 / 70) ** 4
    assert collision_counts.mean() == pytest.approx(32 * collision_prob, rel=0.05)
    assert collision_counts.var() == pytest.approx(
        32 * collision_prob * (1 - collision_prob), rel=0.2
    )


def test_only_oversized_buckets_use_longer_prefixes():
    roots = np.array([1, 2, 2, 2, 3, 3, 3, 3, 3, 3, 4])
    suffixes = np.array([0, 1, 2, 3, 5, 5, 5, 6, 6, 7, 0]) << 48 | np.arange(11) << 32
    batches = LSHForest().read(
        ShingleSimilarity(), roots, suffixes, np.arange(11), np.full(11, 9)
    )
    candidates = pa.Table.from_batches(batches).to_pandas()
    pairs = candidates[candidates.doc_id != candidates.neighbour][
        ["doc_id", "neighbour", "depth", "sure"]
    ]
    small_bucket_pairs = [(1, 2, 4, True), (1, 3, 4, True), (2, 3, 4, True)]
    large_bucket_pairs = [
        (4, 5, 5),
        (4, 6, 5),
        (5, 6, 5),
        (6, 7, 4),
        (7, 8, 5),
        (8, 9, 4),
    ]
    assert_same_rows(
        pairs.itertuples(index=False),
        small_bucket_pairs + [(*pair, False) for pair in large_bucket_pairs],
    )


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    text = generate_text(1, 60)
    other_text = generate_text(2, 60)
    ids = [5, 3, 3, 8, None, 9]
    texts = [text, f"{text} more", f"{text} more", other_text, other_text, None]
    docs = documents(spark, texts, ids)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(None,), (3,), (8,), (9,)]


def test_duplicate_rows_and_ids_do_not_inflate_group_sizes(spark, monkeypatch):
    def map_groups_spy(members, key, *args):
        max_group_sizes.append(
            members.groupBy(key).count().agg(F.max("count")).first()[0] or 0
        )
        return map_groups(members, key, *args)

    text = generate_text(1, 60)
    other_text = generate_text(2, 60)
    max_group_sizes = []
    monkeypatch.setattr("countroom.llm.near_duplicates.map_groups", map_groups_spy)
    rows = [
        (9, f"{text} more"),
        (9, other_text),
        (3, other_text),
        (None, text),
        (4, None),
        (4, None),
    ]
    rows += [(9, generate_text(seed, 5)) for seed in range(10, 1_000)]
    duplicates_df = spark.range(100_000).select(lit(7), lit(text))
    docs = spark.createDataFrame(rows, "doc_id long, text string").union(duplicates_df)
    actual = (
        find_near_duplicates(docs).groupBy("doc_id", "component_id").sum("n_shingles")
    )
    expected = [
        (None, None, 56),
        (3, 3, 56),
        (4, 4, 0),
        (7, 3, 5_600_000),
        (9, 3, 57 + 56 + 990),
    ]
    assert collect_sorted_rows(actual) == expected and max(max_group_sizes) == 2


@pytest.mark.parametrize("links_per_task", [0, 100])
def test_connected_components_are_independent_of_task_count(spark, links_per_task):
    edges = spark.createDataFrame(
        [(9, 4), (4, 7), (7, -2), (5, 6), (6, 5)], "a long, b long"
    )
    expected = [(-2, -2), (4, -2), (5, 5), (6, 5), (7, -2), (9, -2)]
    assert collect_sorted_rows(link_groups(edges, links_per_task)) == expected


def test_merges_chain_and_star_components_across_tasks(spark):
    chain = random.Random(2).sample(range(40), 40)
    leaves = range(100, 200)
    edges = [*pairwise(chain), *((200, leaf) for leaf in leaves), (301, 300)]
    expected = {0: chain, 100: [*leaves, 200], 300: [300, 301]}
    assert_same_rows(
        link_groups(spark.createDataFrame(edges, "a long, b long"), links_per_task=20),
        [
            (member, component_id)
            for component_id, members in expected.items()
            for member in members
        ],
    )


@pytest.mark.parametrize("links_per_task", [1, 1_000])
def test_coalesces_only_cross_partition_edges(spark, monkeypatch, links_per_task):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    chain = session.range(0, 400, numPartitions=4).selectExpr("id AS a", "id + 1 AS b")
    coalesced_row_counts = []
    original_coalesce = type(chain).coalesce

    def coalesce_spy(df, num_partitions):
        coalesced_row_counts.append(df.count())
        return original_coalesce(df, num_partitions)

    monkeypatch.setattr(type(chain), "coalesce", coalesce_spy)
    assert collect_sorted_rows(link_groups(chain, links_per_task)) == [
        (member, 0) for member in range(401)
    ]
    assert coalesced_row_counts == ([3] if links_per_task >= 3 else [])


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, plain_sql(near_duplicate_groups))[1]
    assert_same_rows(near_duplicate_groups(spark, sample_dir), expected)
