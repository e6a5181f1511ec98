"""Test distributed algorithms against brute force, with thresholds lowered to force splitting."""

import math
import random
from datetime import datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    least,
    lit,
    min_by,
    nullif,
    spark_partition_id,
    when,
)

from countroom.functions import geo
from countroom.operators import edit_distance, ordering, proximity, skew
from countroom.operators.chains import traverse_chains
from countroom.operators.components import connected_components
from countroom.plain_sql import plain_sql
from countroom.reports.audits import audit_booth_sample, booth_outliers
from countroom.reports.geography import nearest_booths, venue_clusters
from countroom.reports.history import booth_report_times
from countroom.reports.standings import area_margins
from countroom.reports.sync_log import sync_health
from countroom.tables import BOOTH_DETAILS
from tests.support import assert_same_rows, collect_sorted_rows, run_sql, write_table


@pytest.mark.parametrize(
    "query",
    [sync_health, area_margins, booth_report_times, audit_booth_sample, booth_outliers],
)
def test_splitting_large_groups_preserves_results(
    spark, sample_dir, monkeypatch, query
):
    monkeypatch.setattr(ordering, "GROUP_ROWS_PER_TASK", 2)
    assert_same_rows(query(spark, sample_dir), run_sql(sample_dir, plain_sql(query))[1])


def test_running_aggregates_span_range_partitions_of_skewed_group(spark, monkeypatch):
    monkeypatch.setattr(ordering, "GROUP_ROWS_PER_TASK", 100)
    df = spark.range(5000).select((col("id") % 10 == 0).alias("cold"), "id")
    result_df = ordering.with_preceding_aggregates(
        df,
        ["cold"],
        ["id"],
        total=ordering.running_sum(col("id")),
        early=ordering.running_max(when(col("id") < 15, col("id"))),
    )
    expected = []
    for is_cold in (False, True):
        total, early_max = 0, None
        for row_id in (
            row_id for row_id in range(5000) if (row_id % 10 == 0) == is_cold
        ):
            expected.append((is_cold, row_id, total, early_max))
            total = total + row_id
            early_max = row_id if row_id < 15 else early_max
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = spark.range(300).select("id", nullif(least("id", lit(4)), lit(1)).alias("key"))
    lookup_df = spark.createDataFrame(
        [(0, 1), (4, 2), (4, 3), (None, 4)], "key long, value int"
    )
    joined_df = skew.salted_join(df, lookup_df, ["key"], ["id"], how)
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))


def test_salted_join_never_broadcasts_replicated_lookup(spark, plan_of):
    df = spark.range(10**9).select("id", (col("id") % 7).alias("key"))
    small_lookup_plan, large_lookup_plan = (
        plan_of(
            skew.salted_join(df, spark.range(size).toDF("key"), ["key"], ["id"], "left")
        )
        for size in (10**5, 10**7)
    )
    assert "Broadcast" in small_lookup_plan and "_salt" not in small_lookup_plan
    assert "Broadcast" not in large_lookup_plan and "_salt" in large_lookup_plan


def test_expanding_join_distributes_hot_key_and_preserves_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TILE", 20)
    left_df, right_df = (
        spark.range(size).select(
            least("id", lit(5)).alias("key"), col("id").alias(name)
        )
        for name, size in (("left", 300), ("right", 70))
    )
    joined_df = skew.expanding_join(left_df, right_df, ["key"])
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    row_counts = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(row_counts) < 0.5 * sum(row_counts)


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(600), 600)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, 1001 + leaf) for leaf in range(200)),
        (-1, -1),
    ]
    labelled_df = connected_components(
        spark.createDataFrame(edges * 2, "a long, b long")
    )
    components_df = labelled_df.groupBy("component").agg(
        F.min("node"), F.max("node"), F.count("*")
    )
    assert collect_sorted_rows(components_df.drop("component")) == [
        (-1, -1, 1),
        (0, 599, 600),
        (1000, 1200, 201),
    ]


def test_traverse_chains_handles_long_chains_and_cycles(spark):
    rng = random.Random(2)
    links = {node: node - 1 if node else None for node in range(150)}
    links |= {200 + node: 200 + (node + 1 if node < 59 else 23) for node in range(60)}
    links |= {300 + node: 300 + rng.randrange(80) for node in range(80)} | {
        400: 400,
        401: 400,
    }
    expected = []
    for start in links:
        visited = [start]
        while links[visited[-1]] not in (None, *visited):
            visited.append(links[visited[-1]])
        expected.append((start, len(visited), visited[-1]))
    result_df = traverse_chains(
        spark.createDataFrame(list(links.items()), "node long, next long")
    )
    assert_same_rows(result_df, expected)


def levenshtein(first: str, second: str) -> int:
    row = list(range(len(second) + 1))
    for i, char in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, other_char in enumerate(second, 1):
            row.append(
                min(
                    prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char != other_char)
                )
            )
    return row[-1]


@pytest.mark.parametrize("names_per_block", [12, 10_000])
def test_find_closest_names_matches_brute_force(spark, monkeypatch, names_per_block):
    monkeypatch.setattr(edit_distance, "NAMES_PER_BLOCK", names_per_block)
    rng = random.Random(3)

    def generate_names() -> list[tuple[int, str]]:
        words = (
            "".join(rng.choices("ABCDEŌ館𝔸", k=rng.randint(1, 8))) for _ in range(320)
        )
        templates = ("{}", "{} STATE SCHOOL", "MOUNT {} HALL")
        return sorted(
            {(rng.random() < 0.1, rng.choice(templates).format(word)) for word in words}
        )

    probes, lookup, expected = generate_names(), generate_names(), []
    for group, name in probes:
        distances = {
            match: levenshtein(name, match) for key, match in lookup if key == group
        }
        min_distance = min(distances.values())
        matches = [
            match
            for match, distance in distances.items()
            if distance == min_distance <= 3
        ]
        expected += [(group, name, match, min_distance) for match in matches]
    assert {row[-1] for row in expected} == {0, 1, 2, 3}
    dfs = (
        spark.createDataFrame(rows, "group boolean, name string")
        for rows in (probes, lookup)
    )
    assert_same_rows(edit_distance.find_closest_names(*dfs, ["group"], 3), expected)


def scatter(rng, count, latitude, longitude, metres) -> list[tuple[float, float]]:
    degrees = metres / 111_000
    return [
        (
            latitude + rng.uniform(-degrees, degrees),
            longitude + rng.uniform(-degrees, degrees),
        )
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def crowded_map(tmp_path_factory) -> str:
    """Synthetic booths: duplicate points, dense clusters, a long chain, a pole and the date line."""
    rng = random.Random(4)
    points = [
        *[(-27.5, 153.0)] * 40,
        *scatter(rng, 120, -27.5, 153.0, 4),
        *scatter(rng, 40, -27.5, 153.00058, 4),
        *scatter(rng, 250, -27.52, 153.02, 400),
        *scatter(rng, 60, -27.5, 153.0, 40_000),
        *((-30 + step * 0.0004 + rng.uniform(0, 4e-5), 150.0) for step in range(70)),
        *((90 - rng.uniform(0, 0.001), rng.uniform(-180, 180)) for _ in range(15)),
        *(
            (rng.uniform(5, 5.001), side * rng.uniform(179.9995, 180))
            for side in (-1, 1) * 8
        ),
        *(
            point
            for pair, side in product(range(25), (0, 1))
            for point in scatter(
                rng, 12, 1 + pair + side * 0.0004, 45 + side * 0.0004, 7
            )
        ),
    ]
    rows = [
        {"detail_id": index, "election_id": 1 + (index % 9 == 0), "area_id": index % 5}
        | {"booth_id": -index, "fetched_at": datetime(2020, 1, 1)}
        | {
            "latitude": Decimal(f"{latitude:.8f}"),
            "longitude": Decimal(f"{longitude:.8f}"),
        }
        for index, (latitude, longitude) in enumerate(rng.sample(points, len(points)))
    ]
    folder = tmp_path_factory.mktemp("map")
    write_table(folder, BOOTH_DETAILS, rows)
    return str(folder)


@pytest.mark.parametrize("query", [nearest_booths, venue_clusters])
def test_spatial_queries_match_reference_sql_on_dense_data(
    spark, crowded_map, monkeypatch, query
):
    monkeypatch.setattr(proximity, "SITES_PER_CUBE", 6)
    assert_same_rows(
        query(spark, crowded_map), run_sql(crowded_map, plain_sql(query))[1]
    )


def test_knn_avoids_all_pairs_comparison_between_dense_clusters(spark, monkeypatch):
    monkeypatch.setattr(proximity, "SITES_PER_CUBE", 16)
    rng = random.Random(5)
    probes = scatter(rng, 1500, 0.001, 30, 30)
    sites = scatter(rng, 1500, 0.001, 30.001, 30)
    probes_df, sites_df = (
        spark.createDataFrame(
            [(1, index, *point) for index, point in enumerate(points)],
            f"group int, {side}_no int, latitude double, longitude double",
        ).select("group", f"{side}_no", geo.make_point().alias(side))
        for side, points in (("probe", probes), ("site", sites))
    )
    pairs_df = proximity.find_knn_candidates(probes_df, sites_df, ["group"], 1, 500)
    assert pairs_df.count() < 0.03 * len(probes) * len(sites)
    expected = [
        (
            probe_no,
            min(
                range(len(sites)), key=lambda site_no: math.dist(point, sites[site_no])
            ),
        )
        for probe_no, point in enumerate(probes)
    ]
    assert_same_rows(
        pairs_df.groupBy("probe_no").agg(min_by("site_no", "metres")), expected
    )


def test_sparse_left_join_matches_unsalted_join_on_hot_and_null_keys(
    spark, monkeypatch
):
    monkeypatch.setattr("countroom.operators.skew.ROWS_PER_SALT", 5)
    keys = [1] * 40 + [2, 3, None] * 9
    df = spark.createDataFrame(
        [(key, i) for i, key in enumerate(keys)], "key long, id long"
    )
    lookup_df = spark.createDataFrame(
        [(1, "hot"), (2, "warm"), (None, "no")], "key long, note string"
    )
    joined_df = skew.sparse_left_join(df, lookup_df, ["key"], ["id"])
    assert_same_rows(joined_df, df.join(lookup_df, "key", "left"))
