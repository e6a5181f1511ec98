"""Tabular views of the stored XML snapshots.

These reports do not validate the data: duplicates are preserved and invalid numbers become null.
Only malformed XML documents yield no records.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    explode_outer,
    flatten,
    lit,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from countroom.functions.numbers import sums, parse_unsigned_int
from countroom.keys import ELECTION_KEY, VOTE_TYPE_PRIMARY, SYNC_KEY, VOTE_TYPE_TCP
from countroom.operators.records import (
    explode_records,
    parse_snapshot_records,
    explode_votes,
)
from countroom.operators.votes import filter_by_vote_type
from countroom.sources.election_data import ElectionData
from countroom.sources.snapshots import get_children, get_first_text, parse_snapshots
from countroom.sources.xml_paths import count_xml_paths


def feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one nested row per snapshot with its party codes, areas, booths and primary votes."""
    return outline_snapshots(ElectionData(spark, data_dir).feed_snapshots)


def feed_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's generation time as raw text and as a wall-clock timestamp."""
    parsed = parse_snapshots(ElectionData(spark, data_dir).feed_snapshots, parts=())
    return parsed.select(*SYNC_KEY, "generated_text", "updated")


def feed_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's districts or wards, with enrolment, progress and declaration."""
    return dimension_rows(ElectionData(spark, data_dir).feed_snapshots, "areas").drop(
        "has_counted"
    )


def feed_booths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the booths in each snapshot."""
    return dimension_rows(ElectionData(spark, data_dir).feed_snapshots, "booths")


def feed_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidates in each snapshot."""
    return dimension_rows(ElectionData(spark, data_dir).feed_snapshots, "candidates")


def feed_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parties in each snapshot."""
    return dimension_rows(ElectionData(spark, data_dir).feed_snapshots, "parties")


def feed_vote_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return primary and TCP vote counts per snapshot, booth and candidate."""
    return vote_facts(ElectionData(spark, data_dir).feed_snapshots)


def primary_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first-preference vote counts in each snapshot."""
    return filter_by_vote_type(feed_vote_facts(spark, data_dir), VOTE_TYPE_PRIMARY)


def tcp_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's two-candidate-preferred counts, which are null for non-finalists."""
    return filter_by_vote_type(feed_vote_facts(spark, data_dir), VOTE_TYPE_TCP)


def feed_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every element and attribute path in the snapshots to detect schema drift."""
    return profile_paths(ElectionData(spark, data_dir).feed_snapshots)


def vote_facts(snapshots: DataFrame, any_depth: bool = False) -> DataFrame:
    """Extract primary and TCP counts per booth and candidate; ``doc_pos`` gives document order."""
    parsed = parse_snapshot_records(snapshots, ["counts"], any_depth, in_pieces=True)
    return explode_votes(parsed, *SYNC_KEY).select(
        *SYNC_KEY,
        "doc_pos",
        "vote_type",
        "area_id",
        "booth_id",
        "candidate_id",
        "votes",
    )


def dimension_rows(
    snapshots: DataFrame, dimension: str, any_depth: bool = False
) -> DataFrame:
    """Return one row per record of ``areas``, ``booths``, ``candidates`` or ``parties``."""
    parsed = parse_snapshot_records(snapshots, [dimension], any_depth, in_pieces=True)
    return explode_records(parsed, dimension, *SYNC_KEY).drop("doc_pos")


def outline_snapshots(snapshots: DataFrame, any_depth: bool = False) -> DataFrame:
    """Return raw party codes and nested areas in document order; both are null for malformed XML."""

    def build_booth_struct(booth: Column) -> Column:
        vote_nodes = get_children(booth, "boothCandidate")
        raw_primary_votes = transform(
            vote_nodes, lambda node: get_first_text(node, "primaryVotes")
        )
        return struct(
            booth["_id"].alias("id"), raw_primary_votes.alias("primary_votes")
        )

    def build_area_struct(area: Column) -> Column:
        return struct(
            area["_number"].alias("number"),
            get_children(area, "candidate")["_ballotName"].alias("ballot_names"),
            transform(get_children(area, "booth"), build_booth_struct).alias("booths"),
        )

    def array_if_well_formed(values: Column) -> Column:
        return when(col("well_formed"), coalesce(values, array()))

    return parse_snapshots(snapshots, any_depth=any_depth).select(
        *SYNC_KEY,
        "well_formed",
        array_if_well_formed(col("party_nodes._code")).alias("party_codes"),
        array_if_well_formed(transform("area_nodes", build_area_struct)).alias("areas"),
    )


def summarize_areas(snapshots: DataFrame, any_depth: bool = False) -> DataFrame:
    """Return the document position, record counts and vote totals of each area in each snapshot.

    This is the quickest way to check that a feed with an unfamiliar layout is parsed completely.
    """
    parsed = parse_snapshots(snapshots, any_depth=any_depth)
    party_count = (
        zeroifnull(array_size("party_nodes")).cast("bigint").alias("party_count")
    )
    areas = parsed.select(
        *SYNC_KEY, "updated", party_count, posexplode_outer("area_nodes")
    )
    area = col("col")
    booths = get_children(area, "booth")
    vote_nodes = flatten(
        transform(booths, lambda booth: get_children(booth, "boothCandidate"))
    )

    def sum_votes(tag: str) -> Column:
        votes = transform(
            vote_nodes, lambda node: parse_unsigned_int(get_first_text(node, tag))
        )
        return aggregate(
            array_compact(votes), lit(0).cast("bigint"), lambda acc, x: acc + x
        )

    return areas.filter(col("pos").isNotNull()).select(
        *SYNC_KEY,
        (col("pos").cast("bigint") + 1).alias("area_pos"),
        parse_unsigned_int(area["_number"]).alias("area_id"),
        "updated",
        "party_count",
        size(get_children(area, "candidate")).cast("bigint").alias("candidate_count"),
        size(booths).cast("bigint").alias("booth_count"),
        sum_votes("primaryVotes").alias("primary_votes"),
        sum_votes("n2cpVotes").alias("tcp_votes"),
    )


def profile_paths(snapshots: DataFrame) -> DataFrame:
    """Count occurrences, documents and elections per ``area_word`` and XML path."""
    path_key = ["area_word", "node_path"]
    path_counts = explode_outer(count_xml_paths(col("xml_text"))).alias(
        "node_path", "occurrences"
    )
    return (
        snapshots.select("area_word", *ELECTION_KEY, path_counts)
        .filter(col("node_path").isNotNull())
        .groupBy(*path_key, *ELECTION_KEY)
        .agg(*sums("occurrences"), count("*").alias("document_count"))
        .groupBy(path_key)
        .agg(*sums("occurrences", "document_count"), count("*").alias("election_count"))
    )
