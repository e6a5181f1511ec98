"""Check store contents after sequential, failed and repeated loads."""

import os
import re
from dataclasses import replace
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from countroom import tables
from countroom.functions.parties import PartyColumns
from countroom.operators.records import piece_records
from countroom.operators.results import RESULT_COLUMNS
from countroom.operators.sync_heads import heads_of
from countroom.operators.validation import validate_and_materialize_archives
from countroom.operators.votes import current_votes
from countroom.plans.feed_runs import log_archives, screen_archives
from countroom.plans.load import load_archives, plan_load, run_feed
from countroom.plans.rebuild import SKIPPED_SNAPSHOTS, rebuild_elections
from countroom.reports.history import sync_change_counts
from countroom.reports.results import booth_summary
from countroom.sources.archives import unpack_snapshots
from countroom.sources.landing import land_archives, read_downloads, read_receipts
from countroom.store.parquet import TableChange, Store
from countroom.store.views import publish_views, get_view_names
from tests.feed_model import StoreModel
from tests.feeds import (
    FIRST_SNAPSHOT,
    ZIP_VARIANTS,
    SECOND_SNAPSHOT,
    make_archive,
    booth,
    count,
    make_edge_case_archives,
    with_element,
    zipped,
)
from tests.support import assert_same_rows, collect_sorted_rows


def make_archives_df(spark, *archives):
    return spark.createDataFrame(list(archives), tables.FEED_ARCHIVES.schema)


def load(store, *archives):
    load_archives(store, make_archives_df(store.spark, *archives))


def test_published_views_reflect_interleaved_setup_and_results_loads(spark, store):
    first_hall = (1, 1, 100, 80, 0, 0, 30, 210, 120, 85, 205)
    second_hall = (1, 1, 110, 78, 0, 0, 30, 218, 135, 0, 135)
    postal = (1, 2, 20, 25, 0, 0, 0, 45, 0, 0, 0)
    mobile = (1, 3, 5, 0, 0, 0, 0, 5, 5, 0, 5)
    club = (2, 1, 0, 50, 10, 15, 70, 145, 0, 60, 142)
    # Mode and snapshot, then row counts for the four dimensions, the results and the detail view.
    steps = [
        ("setup", FIRST_SNAPSHOT, [2, 4, 7, 5, 0, 0], "25.50", []),
        (
            "results",
            FIRST_SNAPSHOT,
            [2, 4, 7, 5, 20, 20],
            "25.50",
            [first_hall, postal, club],
        ),
        (
            "results",
            SECOND_SNAPSHOT,
            [2, 4, 7, 5, 22, 20],
            "25.50",
            [second_hall, postal, club],
        ),
        ("setup", SECOND_SNAPSHOT, [1, 2, 3, 2, 22, 8], "40.00", [second_hall, mobile]),
        ("results", FIRST_SNAPSHOT, [1, 2, 3, 2, 22, 8], "40.00", [first_hall, mobile]),
    ]
    views = publish_views(store)
    for archive_id, (mode, xml, row_counts, counted, expected_totals) in enumerate(
        steps, 1
    ):
        load(store, make_archive(archive_id, mode, zipped(xml)))
        stored_dfs = [
            *map(store.read, (*tables.DIMENSIONS, tables.RESULTS)),
            spark.table(views.detail),
        ]
        assert [df.count() for df in stored_dfs] == row_counts
        assert store.read(tables.AREAS).filter(
            "area_id = 1"
        ).first().counted == Decimal(counted)
        totals = spark.table(views.per_booth).drop(
            "election_id", "area_name", "booth_name"
        )
        assert collect_sorted_rows(totals) == expected_totals

    assert collect_sorted_rows(store.read(tables.SYNCS), "sync_no") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]
    first_loaded = {
        (row.booth_id, row.last_update.minute) for row in stored_dfs[-2].collect()
    }
    assert first_loaded == {(1, 2), (2, 2), (3, 3)}
    assert store.read(tables.VOTE_TYPES).count() == 2

    assert_same_rows(booth_summary(spark, store.root), spark.table(views.per_booth))
    changes = sync_change_counts(spark, store.root).select(
        "sync_no", "inserted", "withdrawn"
    )
    assert collect_sorted_rows(changes) == [(2, 20, 0), (3, 2, 1), (5, 0, 0)]

    publish_views(store, PartyColumns(primary=("LNP",), tcp=()))
    hall = spark.table(views.per_booth).filter("booth_id = 1")
    assert collect_sorted_rows(hall, *hall.columns[5:]) == [(80, 130, 210, 205)]


def test_rejected_archives_are_quarantined_once_and_not_loaded(spark, store):
    load(store, make_archive(1, "setup", zipped(SECOND_SNAPSHOT)))
    invalid_zips = [(data, reason) for data, reason in ZIP_VARIANTS.values() if reason]
    archives = [
        make_archive(archive_id, "setup", data)
        for archive_id, (data, _) in enumerate(invalid_zips, 2)
    ]
    load(store, *archives)
    version = store.version
    load(store, *archives)
    assert store.version == version
    screen_archives(store, make_archives_df(spark, *archives))

    assert_same_rows(
        store.read(tables.QUARANTINE).select("zip_bytes", "reason"), invalid_zips
    )
    assert store.read(tables.SYNCS).count() == store.read(tables.AREAS).count() == 1


@pytest.mark.parametrize(("any_depth", "booths"), [(False, 0), (True, 4)])
def test_nested_elements_load_only_when_any_depth_is_enabled(
    spark, store, any_depth, booths
):
    nested_xml = FIRST_SNAPSHOT.replace("<parties>", "<event><parties>")
    nested_xml = nested_xml.replace("<districts>", "<contest><districts>")
    nested_xml = nested_xml.replace("</districts>", "</districts></contest></event>")
    load_archives(
        store,
        make_archives_df(spark, make_archive(1, "setup", zipped(nested_xml))),
        any_depth=any_depth,
    )
    assert store.read(tables.BOOTHS).count() == booths
    assert collect_sorted_rows(store.read(tables.QUARANTINE), "reason") == [
        ("no_container",)
    ] * (not any_depth)


def test_archive_logging_is_idempotent(spark, store):
    for last_id in (2, 3, 3):
        archives = (
            make_archive(archive_id, "test", zipped(FIRST_SNAPSHOT))
            for archive_id in range(1, last_id + 1)
        )
        log_archives(
            store, make_archives_df(spark, make_archive(0, "test", None), *archives)
        )
    assert collect_sorted_rows(store.read(tables.SYNCS), "sync_no", "archive_id") == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]


def test_empty_setup_overwrites_dimensions_but_stale_setup_does_not(store):
    load(
        store,
        make_archive(1, "setup", zipped(FIRST_SNAPSHOT)),
        make_archive(2, "setup", zipped(FIRST_SNAPSHOT), election=2),
    )
    load(
        store,
        make_archive(9, "setup", zipped(with_element("districts", "<districts/>"))),
    )
    load(store, make_archive(5, "setup", zipped(SECOND_SNAPSHOT)))
    assert collect_sorted_rows(store.read(tables.AREAS), "election_id", "area_id") == [
        (2, 1),
        (2, 2),
    ]
    assert store.read(tables.SYNCS).count() == 4


def test_load_scans_sync_log_once_with_election_filter(
    spark, store, monkeypatch, plan_of
):
    def make_election_archive(archive_id, election, mode):
        return make_archive(archive_id, mode, zipped(FIRST_SNAPSHOT), election)

    def read_spy(table, within=None):
        df = original_read(table, within)
        if table in (tables.SYNCS, tables.SYNC_HEADS):
            scans.append(
                (table.name, *re.findall(r"EqualTo\(election_id,(\d+)", plan_of(df)))
            )
        return df

    load(
        store,
        make_election_archive(1, 1, "setup"),
        make_election_archive(2, 1, "results"),
        make_election_archive(3, 2, "results"),
    )
    original_read, scans = store.read, []
    with monkeypatch.context() as patch:
        patch.setattr(store, "read", read_spy)
        load(
            store,
            make_election_archive(3, 2, "results"),
            make_election_archive(4, 2, "setup"),
            make_election_archive(5, 2, "results"),
        )
    assert scans == [("syncs", "2"), ("sync_heads", "2")]
    heads = store.read(tables.SYNC_HEADS)
    assert collect_sorted_rows(heads, "last_sync_no", "last_setup.archive_id") == [
        (2, 1),
        (3, 4),
    ]
    assert_same_rows(heads, heads_of(store.read(tables.SYNCS)))


def test_load_continues_sync_log_and_backfills_missing_heads(spark, store):
    sync_log = spark.createDataFrame(
        [(1, 7), (2, 3)], "election_id bigint, sync_no bigint"
    )
    store.commit(TableChange(replace(tables.SYNCS, summary=None), sync_log))
    assert not store.has(tables.SYNC_HEADS)
    load(store, make_archive(1, "test", zipped(FIRST_SNAPSHOT)))
    assert collect_sorted_rows(
        store.read(tables.SYNC_HEADS), "election_id", "last_sync_no"
    ) == [(1, 8), (2, 3)]


def test_archives_are_validated_and_counted_in_one_job(spark):
    archives = make_archives_df(
        spark,
        make_archive(1, "setup", zipped(FIRST_SNAPSHOT)),
        make_archive(2, "setup", b""),
    )
    spark.sparkContext.setJobGroup("judging", "")
    try:
        _, metrics = validate_and_materialize_archives(
            archives, rejected=col("reason").isNotNull()
        )
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert metrics == {"rejected": 1}
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("judging")) == 1


def test_load_failure_before_commit_leaves_tables_unchanged(spark, store):
    load(store, make_archive(1, "results", zipped(SECOND_SNAPSHOT)))
    before = [collect_sorted_rows(store.read(table)) for table in tables.LOADER_TABLES]
    uncommitted = make_archives_df(
        spark,
        make_archive(2, "results", zipped(FIRST_SNAPSHOT)),
        make_archive(3, "setup", zipped(FIRST_SNAPSHOT)),
    )
    store.write_files(*plan_load(store, uncommitted))

    reopened = Store(spark, store.root)
    assert [
        collect_sorted_rows(reopened.read(table)) for table in tables.LOADER_TABLES
    ] == before
    load(reopened, make_archive(2, "results", zipped(SECOND_SNAPSHOT)))
    assert reopened.read(tables.RESULTS).count() == 8
    assert reopened.read(tables.VOTE_UPDATES).count() == 16
    assert len(reopened.unused_folders()) == 8


def test_run_feed_filters_by_election_mode_and_area_word(spark, tmp_path):
    landing_dir = str(tmp_path / "landing area")
    root = tmp_path / "store"
    ward_zip = zipped(FIRST_SNAPSHOT.replace("district", "ward"))
    archives = make_archives_df(
        spark,
        make_archive(1, "setup", ward_zip, word="ward"),
        make_archive(2, "results", ward_zip, word="ward"),
        make_archive(3, "setup", ward_zip, election=2, word="ward"),
        make_archive(4, "setup", zipped(FIRST_SNAPSHOT), election=3),
        make_archive(5, "results", None, word="ward"),
    )
    land_archives(archives, landing_dir)
    land_archives(archives, landing_dir)

    store = run_feed(spark, landing_dir, str(root), [1, 3], "setup", "ward")
    assert collect_sorted_rows(store.read(tables.SYNCS), "archive_id") == [(1,)]
    store = run_feed(spark, landing_dir, str(root))
    assert collect_sorted_rows(store.read(tables.SYNCS), "archive_id") == [
        (1,),
        (2,),
        (3,),
    ]
    assert collect_sorted_rows(
        store.read(tables.QUARANTINE), "archive_id", "reason"
    ) == [(5, "bad_zip")]

    for name in ("wards", "booths", "candidates", "results"):
        assert "ward_id" in pq.read_schema(next((root / name).rglob("*.parquet"))).names
    for view in get_view_names(store):
        assert spark.table(view).columns[1:3] == ["ward_id", "ward"]
    with pytest.raises(ValueError, match="district"):
        Store(spark, str(root), "district")


def test_downloads_land_once_per_mode_unless_modified(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")

    def land_and_count_receipts(mode):
        land_archives(
            read_downloads(spark, f"{tmp_path}/*.*", 7, "district", mode), landing_dir
        )
        return read_receipts(spark, landing_dir).count()

    for name in ("17.zip", "public.zip", "notes.txt"):
        (tmp_path / name).write_bytes(zipped(FIRST_SNAPSHOT))
    assert [
        land_and_count_receipts(mode) for mode in ("setup", "results", "results")
    ] == [2, 4, 4]
    os.utime(tmp_path / "public.zip", (1e9, 1e9))
    assert land_and_count_receipts("results") == 5


def test_missing_file_is_retried_on_next_run(spark, store, tmp_path, caplog):
    archives = make_archives_df(
        spark,
        *(
            make_archive(archive_id, "test", zipped(FIRST_SNAPSHOT))
            for archive_id in (1, 2)
        ),
    )
    land_archives(archives, str(tmp_path))
    receipts = read_receipts(spark, str(tmp_path))
    with_missing_file = receipts.withColumn(
        "file_path", F.replace("file_path", lit("2.zip"), lit("x.zip"))
    )
    load_archives(store, with_missing_file.union(with_missing_file))
    assert collect_sorted_rows(store.read(tables.SYNCS), "archive_id") == [(1,)]
    assert store.read(tables.QUARANTINE).isEmpty()
    assert "1 archives could not be found" in caplog.text
    assert collect_sorted_rows(store.read(tables.PENDING_RECEIPTS), "archive_id") == [
        (2,)
    ]
    load_archives(store, receipts)
    assert collect_sorted_rows(store.read(tables.SYNCS), "archive_id") == [(1,), (2,)]
    assert store.is_blank(tables.PENDING_RECEIPTS)


def test_chunked_snapshot_load_matches_unchunked_load(
    spark, store, tmp_path, monkeypatch
):
    isolated_archives = (
        archive | {"election_id": archive["archive_id"]}
        for archive in make_edge_case_archives()
    )
    archives = make_archives_df(spark, *isolated_archives)
    load_archives(store, archives)
    monkeypatch.setattr("countroom.sources.flattening.PIECE_BYTES", 64)
    assert unpack_snapshots(archives).count() > 2 * archives.count()
    chunked_store = Store(spark, str(tmp_path / "cut"))
    load_archives(chunked_store, archives)
    for table in tables.LOADER_TABLES:
        assert_same_rows(chunked_store.read(table), store.read(table))


def test_snapshot_chunks_are_parsed_by_multiple_tasks(store, monkeypatch):
    partition_ids = set()

    def piece_records_spy(chunks, parts):
        rows = chunks.select(spark_partition_id(), "xml_text").collect()
        partition_ids.update(partition_id for partition_id, text in rows if text)
        return piece_records(chunks, parts)

    monkeypatch.setattr("countroom.sources.flattening.PIECE_BYTES", 64)
    monkeypatch.setattr(
        "countroom.operators.validation.piece_records", piece_records_spy
    )
    booth_xml = booth(1, "Hall", "PB", count(1, 5, None))
    areas_xml = "".join(
        f'<district number="{n}"><booths>{booth_xml}</booths></district>'
        for n in range(30)
    )
    timestamp_xml = "<generationDateTime>2020-10-31T19:00:00</generationDateTime>"
    snapshot = f"<feed>{timestamp_xml}<districts>{areas_xml}</districts></feed>"
    load(store, make_archive(1, "results", zipped(snapshot)))
    assert len(partition_ids) > 1
    assert store.read(tables.RESULTS).filter("votes = 5").count() == 30


def test_rebuild_overwrites_given_elections_and_records_skipped_snapshots(spark, store):
    def rebuild(*snapshots):
        rows = [
            (election, sync_no, "district", xml) for election, sync_no, xml in snapshots
        ]
        rebuild_elections(
            store, spark.createDataFrame(rows, tables.FEED_SNAPSHOTS.schema)
        )

    rebuild((1, 1, FIRST_SNAPSHOT), (1, 2, None), (2, 1, FIRST_SNAPSHOT))
    for _ in range(2):
        rebuild(
            (1, 1, SECOND_SNAPSHOT), (1, 3, SECOND_SNAPSHOT.replace(">110<", ">n/a<"))
        )
    for table, row_counts in (
        (tables.RESULTS, [(1, 8), (2, 20)]),
        (tables.BOOTHS, [(1, 2), (2, 4)]),
    ):
        assert (
            collect_sorted_rows(store.read(table).groupBy("election_id").count())
            == row_counts
        )
    assert collect_sorted_rows(store.read(SKIPPED_SNAPSHOTS)) == [
        (1, 3, "results", "bad_number")
    ]
    assert store.read(tables.SYNCS).isEmpty()


counts = st.builds(
    count, st.integers(1, 2), st.integers(0, 9), st.none() | st.integers(0, 9)
)
booths = st.builds(
    lambda booth_id, vote_counts: booth(booth_id, "Hall", "PB", *vote_counts),
    st.integers(1, 2),
    st.lists(counts, min_size=1, max_size=3),
)
arrivals = st.tuples(
    st.lists(booths, min_size=1, max_size=2), st.integers(0, 3), st.booleans()
)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(st.lists(arrivals, min_size=6, max_size=12))
def test_any_batching_matches_sequential_load(spark, tmp_path_factory, arrivals):
    batches = {False: [], True: []}
    for archive_id, (booth_elements, minute, is_late) in enumerate(arrivals):
        xml = with_element("booths", f"<booths>{''.join(booth_elements)}</booths>")
        batches[is_late].append(
            make_archive(archive_id, "results", zipped(xml), minute=minute)
        )
    store = Store(spark, str(tmp_path_factory.mktemp("store")))
    for batch in batches.values():
        load(store, *batch)
    expected = StoreModel().load(batches[False] + batches[True]).result_rows()
    stored = store.read(tables.RESULTS).select(*RESULT_COLUMNS, "last_sent.archive_id")
    assert_same_rows(stored, expected)
    from_history = current_votes(store.read(tables.VOTE_UPDATES))
    assert_same_rows(from_history, stored.select(from_history.columns))
