"""Test the physical plan properties that job performance at scale depends on."""

import re

import pytest

from countroom.operators.validation import validate_archives
from countroom.plans.upkeep import build_validity_periods, read_periods, write_periods
from countroom.reports import (
    history,
    listings,
    parties,
    results,
    snapshot_changes,
    snapshots,
)
from countroom.reports.audits import last_digit_audit
from countroom.sources.election_data import ElectionData
from tests.odd_tables import write_edge_case_tables
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def at_scale(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.mark.parametrize(
    "query",
    [
        snapshots.feed_vote_facts,
        snapshots.feed_booths,
        snapshot_changes.area_declarations,
    ],
)
def test_snapshots_are_parsed_once_in_jvm(spark, sample_dir, plan_of, query):
    plan = plan_of(query(spark, sample_dir))
    assert plan.count("from_xml(") == 1
    assert "Python" not in plan and "Arrow" not in plan


def test_filtering_validated_archives_does_not_repeat_parsing(
    spark, sample_dir, plan_of
):
    archives_df = ElectionData(spark, sample_dir).feed_archives
    plan = plan_of(validate_archives(archives_df).filter("reason IS NULL"))
    assert plan.count("from_xml(") == plan.count("MapInArrow") == 1


def test_booth_summary_scans_and_aggregates_history_once(at_scale, sample_dir, plan_of):
    plan = plan_of(results.booth_summary(at_scale, sample_dir))
    assert plan.count("vote_updates.parquet") == 1 and "loaded_at" not in plan
    assert "partial_max_by" in plan and "SortAggregate" not in plan


@pytest.mark.parametrize("query", [results.results_as_of, history.count_progress])
def test_history_is_aggregated_before_shuffle(at_scale, sample_dir, plan_of, query):
    stages = plan_of(query(at_scale, sample_dir)).split("Exchange ")
    scan_stages = [stage for stage in stages if "vote_updates.parquet" in stage]
    assert scan_stages and all(
        "HashAggregate" in stage.splitlines()[1] for stage in scan_stages
    )


def test_results_as_of_is_unchanged_without_broadcast(spark, at_scale, tmp_path):
    data_dir = write_edge_case_tables(tmp_path, seed=5)
    assert_same_rows(
        *(results.results_as_of(session, data_dir) for session in (at_scale, spark))
    )


def test_areas_are_repartitioned_before_exploding_syncs(at_scale, sample_dir, plan_of):
    plan = plan_of(history.count_progress(at_scale, sample_dir))
    last_shuffle = re.search(
        r"Exchange .*", plan.partition("Generate explode(sync_no")[2]
    )[0]
    assert "area_id" in last_shuffle and "REPARTITION_BY_NUM" in last_shuffle


def test_feed_areas_prunes_booths_and_candidates_from_schema(
    spark, sample_dir, plan_of
):
    plan = plan_of(snapshots.feed_areas(spark, sample_dir))
    assert "StructField(district" in plan and not re.search(
        r"StructField\((booth|candidate)", plan
    )


def test_vote_type_filter_is_pushed_down(at_scale, sample_dir, plan_of):
    assert "EqualTo(vote_type,1)" in plan_of(last_digit_audit(at_scale, sample_dir))


@pytest.mark.parametrize(
    "query",
    [
        results.booth_summary,
        results.results_as_of,
        history.count_progress,
        history.lead_changes,
        history.stale_overwrites,
    ],
)
def test_election_is_not_broadcast_or_shuffled_to_one_partition(
    at_scale, sample_dir, plan_of, query
):
    plan = plan_of(query(at_scale, sample_dir))
    assert not re.search(r"hashpartitioning\(election_id#\d+L, \d+\)", plan)
    assert not re.search("Broadcast|Cartesian|SinglePartition", plan)


@pytest.mark.parametrize(
    "query", [listings.feed_fetch_if_new, parties.party_top_booths]
)
def test_top_n_applies_partial_limit_before_shuffle(spark, sample_dir, plan_of, query):
    assert re.search("WindowGroupLimit .* Partial", plan_of(query(spark, sample_dir)))


def test_read_periods_prunes_partitions_by_election_bucket(
    at_scale, sample_dir, tmp_path, plan_of
):
    path = str(tmp_path / "periods")
    write_periods(
        build_validity_periods(ElectionData(at_scale, sample_dir).vote_updates), path
    )
    election_df = read_periods(at_scale, path, election_id=2)
    assert re.search(
        r"PartitionFilters: \[.*election_bucket#\d+L = 2", plan_of(election_df)
    )
    assert_same_rows(
        election_df, read_periods(at_scale, path).filter("election_id = 2")
    )
