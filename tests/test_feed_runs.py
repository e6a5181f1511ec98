"""Check archive queries against a plain Python reference model that loads archives sequentially."""

import hashlib
from collections import Counter

import pytest

from countroom import tables
from countroom.plans import feed_runs
from countroom.reports.archives import archive_expand, duplicate_archives
from countroom.streaming.archives import stream_results_load
from tests.feed_model import StoreModel, read_zip_files
from tests.feeds import make_edge_case_archives
from tests.odd_tables import write_edge_case_tables
from tests.support import assert_same_rows, read_table, running_ahead, write_table

QUERIES = [
    feed_runs.archive_validation,
    feed_runs.setup_load,
    feed_runs.results_load,
    stream_results_load,
    feed_runs.feed_run_booth_report,
    feed_runs.ward_feed_run,
    feed_runs.sync_log_append,
    feed_runs.results_load_incremental,
    feed_runs.dimension_refresh,
    feed_runs.load_restart_recovery,
    archive_expand,
    duplicate_archives,
]


@pytest.fixture(scope="module", params=["sample", "odd"])
def data_dir(request, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir
    edge_case_dir = tmp_path_factory.mktemp("odd")
    write_table(edge_case_dir, tables.FEED_ARCHIVES, make_edge_case_archives())
    return write_edge_case_tables(edge_case_dir, seed=3)


@pytest.fixture(scope="module")
def rows_from(spark, data_dir):
    with running_ahead(spark, data_dir, QUERIES) as get_rows:
        yield get_rows


@pytest.fixture
def archives(data_dir):
    return read_table(data_dir, tables.FEED_ARCHIVES)


def test_archive_validation(rows_from, archives):
    reasons = StoreModel().load(archives).reasons
    expected = [
        (a["archive_id"], a["election_id"], reasons[a["archive_id"]]) for a in archives
    ]
    assert_same_rows(rows_from(feed_runs.archive_validation), expected)


def test_setup_load(rows_from, archives):
    expected = []
    for election, setup in StoreModel().load(archives).setups.items():
        expected += [
            (election, "area", str(row[0]), row[1], row[4]) for row in setup.areas
        ]
        expected += [
            (election, "party", code, name, code) for code, name in setup.parties
        ]
        for entity_type, rows in (
            ("booth", setup.booths),
            ("candidate", setup.candidates),
        ):
            expected += [
                (election, entity_type, f"{row[0]}/{row[1]}", row[2], row[3])
                for row in rows
            ]
    assert_same_rows(rows_from(feed_runs.setup_load), expected)


def test_results_load(rows_from, archives):
    expected = [row[:-1] for row in StoreModel().load(archives).result_rows()]
    assert_same_rows(rows_from(feed_runs.results_load), expected)


def test_stream_results_load(rows_from, archives):
    expected = StoreModel().load(archives).result_rows()
    assert_same_rows(rows_from(stream_results_load), expected)


def test_feed_run_booth_report(rows_from, archives):
    expected = StoreModel().load(archives).booth_rows()
    assert_same_rows(rows_from(feed_runs.feed_run_booth_report), expected)


def test_ward_feed_run(rows_from, archives):
    result = rows_from(feed_runs.ward_feed_run)
    assert list(result[0].asDict())[:3] == ["election_id", "ward_id", "ward"]
    assert_same_rows(
        result, StoreModel().load(archives, area_word="ward").detail_rows()
    )


def test_sync_log_append(rows_from, data_dir, archives):
    model = StoreModel()
    for row in sorted(
        read_table(data_dir, tables.SYNCS), key=lambda row: row["sync_no"]
    ):
        model.last_sync[row["election_id"]] = row["sync_no"]
        model.log.append((*row.values(), None))
    assert_same_rows(rows_from(feed_runs.sync_log_append), model.load(archives).log)


def test_results_load_incremental(rows_from, data_dir, archives):
    model = StoreModel()
    updates = read_table(data_dir, tables.VOTE_UPDATES)
    for row in sorted(updates, key=lambda row: (row["sync_no"], row["row_pos"])):
        key = tuple(row[name] for name in tables.RESULTS.key)
        first_loaded_at = (
            model.results[key][1] if key in model.results else row["loaded_at"]
        )
        model.results[key] = (row["votes"], first_loaded_at, None)
    existing_votes = {key: votes for key, (votes, _, _) in model.results.items()}

    def classify_change(key, votes):
        if key not in existing_votes:
            return "inserted"
        return "unchanged" if existing_votes[key] == votes else "updated"

    merged = model.load(archives).results.items()
    expected = [
        (*key, votes, loaded_at, classify_change(key, votes))
        for key, (votes, loaded_at, _) in merged
    ]
    assert {row[-1] for row in expected} == {"inserted", "updated", "unchanged"}
    assert_same_rows(rows_from(feed_runs.results_load_incremental), expected)


def test_dimension_refresh(rows_from, data_dir, archives):
    setups = StoreModel().load(archives).setups
    area_counts = [
        Counter(
            (row["election_id"], row["area_id"]) for row in read_table(data_dir, table)
        )
        for table in (tables.BOOTHS, tables.CANDIDATES)
    ]
    expected = [
        (
            *row.values(),
            *(counts[row["election_id"], row["area_id"]] for counts in area_counts),
            False,
        )
        for row in read_table(data_dir, tables.AREAS)
        if row["election_id"] not in setups
    ]
    for election, setup in setups.items():
        area_counts = [
            Counter(row[0] for row in rows) for rows in (setup.booths, setup.candidates)
        ]
        for row in setup.areas:
            expected.append(
                (election, *row, *(counts[row[0]] for counts in area_counts), True)
            )
    assert_same_rows(rows_from(feed_runs.dimension_refresh), expected)


def test_load_restart_recovery(rows_from, archives):
    model, expected = StoreModel().load(archives), []
    for election, sync_no, _, _, archive_id in model.log:
        facts = model.sent[archive_id]
        totals = [
            sum(n or 0 for key, n in facts.items() if key[-1] == vote_type)
            for vote_type in (1, 2)
        ]
        expected.append((election, sync_no, archive_id, len(facts), *totals))
    assert_same_rows(rows_from(feed_runs.load_restart_recovery), expected)


def test_archive_expand(rows_from, archives):
    expected = []
    for row in archives:
        entries = [
            (
                position,
                name,
                len(data),
                hashlib.sha256(data).hexdigest(),
                name == "publicResults.xml",
            )
            for position, (name, data) in enumerate(
                (read_zip_files(row["zip_bytes"]) or {}).items(), 1
            )
        ]
        expected += [
            (row["archive_id"], *e) for e in entries or [(0, None, None, None, False)]
        ]
    assert_same_rows(rows_from(archive_expand), expected)


def test_duplicate_archives(rows_from, archives):
    original_ids, expected = {}, []
    for row in sorted(archives, key=lambda row: (row["arrived_at"], row["archive_id"])):
        snapshot = (read_zip_files(row["zip_bytes"]) or {}).get("publicResults.xml")
        original_id = original_ids.setdefault(
            (row["election_id"], snapshot), row["archive_id"]
        )
        if snapshot is not None and original_id != row["archive_id"]:
            expected.append(
                (
                    row["archive_id"],
                    row["election_id"],
                    original_id,
                    len(row["zip_bytes"]),
                )
            )
    assert expected
    assert_same_rows(rows_from(duplicate_archives), expected)
