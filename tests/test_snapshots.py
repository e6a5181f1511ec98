"""Test queries over stored snapshots against a sequential pure-Python reference model."""

from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from countroom.operators.records import parse_snapshot_records
from countroom.operators.validation import results_fault, setup_fault
from countroom.plans.rebuild import snapshot_replay, store_rebuild
from countroom.reports import snapshots as reports
from countroom.reports.snapshot_changes import (
    area_declarations,
    snapshot_dimension_changes,
)
from countroom.tables import FEED_SNAPSHOTS
from tests.feed_model import Snapshot, StoreModel
from tests.feeds import FIRST_SNAPSHOT, SNAPSHOT_VARIANTS, make_edge_case_snapshots
from tests.support import assert_same_rows, read_table, write_table


@pytest.fixture(scope="module", params=["sample", "odd"])
def data_dir(request, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir
    folder = tmp_path_factory.mktemp("odd")
    write_table(folder, FEED_SNAPSHOTS, make_edge_case_snapshots())
    return str(folder)


@pytest.fixture(scope="module")
def snapshots(data_dir) -> list[tuple[tuple[int, int], Snapshot]]:
    return sorted(
        (
            (row["election_id"], row["sync_no"]),
            Snapshot(row["xml_text"], row["area_word"]),
        )
        for row in read_table(data_dir, FEED_SNAPSHOTS)
    )


@pytest.fixture(params=["whole", "in tiny pieces"])
def any_size(request, monkeypatch):
    if request.param != "whole":
        monkeypatch.setattr("countroom.sources.flattening.PIECE_BYTES", 64)


def test_snapshot_variants_report_expected_validation_errors(spark):
    documents_df = spark.createDataFrame(
        [(name, "district", xml) for name, (xml, _, _) in SNAPSHOT_VARIANTS.items()],
        "name string, area_word string, xml_text string",
    )
    errors_df = parse_snapshot_records(documents_df).select(
        "name", setup_fault(), results_fault()
    )
    assert_same_rows(
        errors_df, [(name, *errors) for name, (_, *errors) in SNAPSHOT_VARIANTS.items()]
    )


def test_parsed_records_are_independent_of_case_sensitivity_and_parse_mode(spark):
    def collect_records(session, **options):
        documents_df = session.createDataFrame(
            [
                (name, "district", xml)
                for name, (xml, _, _) in SNAPSHOT_VARIANTS.items()
            ],
            "name string, area_word string, xml_text string",
        )
        return (
            parse_snapshot_records(documents_df, **options)
            .drop("area_nodes", "party_nodes")
            .collect()
        )

    case_sensitive_session = spark.newSession()
    expected = collect_records(spark)
    case_sensitive_session.conf.set("spark.sql.caseSensitive", "true")
    assert_same_rows(collect_records(case_sensitive_session), expected)
    assert_same_rows(collect_records(spark, any_depth=True), expected)


def test_any_depth_parsing_finds_nested_elements_in_multiple_locations(spark):
    inner = '<x><districts><district number="7"/></districts></x>'
    nested_xml = (
        FIRST_SNAPSHOT.replace(
            "<generationDateTime>", "<a>" * 300 + "<generationDateTime>"
        )
        .replace(
            "</parties>", "</parties>" + "</a>" * 300 + "<b><parties><party/></parties>"
        )
        .replace(
            "</district>",
            f"{inner}</district></districts><district/></b><districts>",
            1,
        )
    )
    documents_df = spark.createDataFrame(
        [(1, 1, "district", nested_xml)], FEED_SNAPSHOTS.schema
    )
    areas_df = reports.summarize_areas(documents_df, any_depth=True).filter(
        "hour(updated) = 19"
    )
    expected = [
        (1, 1, 6, 3, 2, 255, 205),
        (2, 7, 6, 0, 0, 0, 0),
        (3, 2, 6, 4, 2, 145, 142),
    ]
    assert_same_rows(areas_df.drop("election_id", "sync_no", "updated"), expected)


@pytest.mark.parametrize("dimension", ["areas", "booths", "candidates", "parties"])
def test_dimension_reports(spark, data_dir, snapshots, dimension):
    expected = [
        (*key, *row)
        for key, snapshot in snapshots
        for row in getattr(snapshot, dimension)
    ]
    assert_same_rows(getattr(reports, f"feed_{dimension}")(spark, data_dir), expected)


def test_feed_header(spark, data_dir, snapshots):
    expected = [
        (*key, snapshot.time_text, snapshot.updated) for key, snapshot in snapshots
    ]
    assert_same_rows(reports.feed_header(spark, data_dir), expected)


def test_feed_vote_facts(spark, data_dir, snapshots, any_size):
    expected = [
        (*key, position, vote_type, *count[:3], count[2 + vote_type])
        for key, snapshot in snapshots
        for position, count in enumerate(snapshot.counts, 1)
        for vote_type in (1, 2)
    ]
    assert_same_rows(reports.feed_vote_facts(spark, data_dir), expected)
    assert_same_rows(reports.primary_votes(spark, data_dir), expected[0::2])
    assert_same_rows(reports.tcp_votes(spark, data_dir), expected[1::2])


def test_feed_scan(spark, data_dir, snapshots, any_size):
    def summarize_booth(booth):
        counts = booth.findall("boothCandidates/boothCandidate")
        return booth.get("id"), [count.findtext("primaryVotes") for count in counts]

    def summarize_area(area):
        names = [
            candidate.get("ballotName")
            for candidate in area.findall("candidates/candidate")
        ]
        return (
            area.get("number"),
            names,
            list(map(summarize_booth, area.findall("booths/booth"))),
        )

    def summarize_snapshot(snapshot):
        codes = [party.get("code") for party in snapshot.root.findall("parties/party")]
        areas = list(map(summarize_area, snapshot.area_elements))
        return (True, codes, areas) if snapshot.well_formed else (False, None, None)

    expected = [(*key, *summarize_snapshot(snapshot)) for key, snapshot in snapshots]
    assert_same_rows(reports.feed_scan(spark, data_dir), expected)


def test_feed_path_profile(spark, data_dir, snapshots):
    def iter_paths(element, prefix=""):
        yield from (f"{prefix}@{name.split('}')[-1]}" for name in element.attrib)
        for child in element:
            yield prefix + child.tag
            yield from iter_paths(child, f"{prefix}{child.tag}/")

    counts_by_path = defaultdict(dict)
    for key, snapshot in snapshots:
        for path, count in Counter(iter_paths(snapshot.root)).items():
            counts_by_path[snapshot.word, path][key] = count
    expected = [
        (
            *path,
            sum(counts.values()),
            len(counts),
            len({election for election, _ in counts}),
        )
        for path, counts in counts_by_path.items()
    ]
    assert_same_rows(reports.feed_path_profile(spark, data_dir), expected)


def test_snapshot_dimension_changes(spark, data_dir, snapshots):
    def index_records(snapshot):
        dimensions = (("booth", snapshot.booths), ("candidate", snapshot.candidates))
        return {
            (dimension, *row[:2]): row for dimension, rows in dimensions for row in rows
        }

    accepted = [
        (key, index_records(snapshot))
        for key, snapshot in snapshots
        if not snapshot.fault("setup")
    ]
    expected = [
        (
            *key,
            *record,
            "added" if record not in old else "altered" if record in new else "removed",
        )
        for (old_key, old), (key, new) in pairwise(accepted)
        for record in old | new
        if old_key[0] == key[0] and old.get(record) != new.get(record)
    ]
    assert {row[-1] for row in expected} == {"added", "altered", "removed"}
    assert_same_rows(snapshot_dimension_changes(spark, data_dir), expected)


def test_area_declarations(spark, data_dir, snapshots):
    declarations_by_area = defaultdict(list)
    for (election, sync_no), snapshot in snapshots:
        for area_id, *_, name in [] if snapshot.fault("setup") else snapshot.areas:
            if name or (election, area_id) in declarations_by_area:
                declarations_by_area[election, area_id].append((sync_no, name))
    expected = [
        (
            *area,
            *history[0],
            history[-1][1],
            sum(old[1] != new[1] for old, new in pairwise(history)),
        )
        for area, history in declarations_by_area.items()
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(area_declarations(spark, data_dir), expected)


@pytest.mark.parametrize("sync_no", [2, 999])
def test_snapshot_replay(spark, data_dir, snapshots, sync_no):
    expected = [
        (key[0], *fact, votes)
        for key, snapshot in snapshots
        if key[1] == sync_no and not snapshot.fault("results")
        for fact, votes in snapshot.facts.items()
    ]
    assert_same_rows(snapshot_replay(spark, data_dir, sync_no), expected)


def test_store_rebuild(spark, data_dir, snapshots, any_size):
    model = StoreModel()
    for (election, _), snapshot in snapshots:
        if not snapshot.fault("setup"):
            model.setups[election] = snapshot
        if not snapshot.fault("results"):
            model.upsert(election, snapshot)
    assert_same_rows(store_rebuild(spark, data_dir), model.detail_rows())
