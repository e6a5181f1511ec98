"""Tests for retries, sync withdrawals, compaction, persistent views and exports."""

import json
import re
from collections import Counter

import pytest

from countroom import tables
from countroom.operators.votes import current_votes
from countroom.plain_sql import statement
from countroom.plans.compaction import compare_tables, store_compaction
from countroom.plans.corrections import (
    WITHDRAWN_SYNCS,
    quarantine_retry,
    retry_archives,
    withdraw_syncs,
)
from countroom.plans.election_views import election_views_publish
from countroom.plans.load import load_archives, run_feed
from countroom.plans.rebuild import rebuild_elections
from countroom.plans.site_export import (
    DOCUMENT_SCHEMA,
    export_documents,
    read_documents,
)
from countroom.plans.upkeep import ensure_tables
from countroom.sources.landing import land_archives
from countroom.store.lasting_views import (
    publish_election_views,
    publish_persistent_views,
)
from countroom.store.parquet import Store
from countroom.store.views import publish_views
from tests.feed_model import Snapshot, StoreModel, read_zip_files
from tests.feeds import FIRST_SNAPSHOT, SECOND_SNAPSHOT, make_archive, zipped
from tests.support import (
    assert_same_rows,
    read_table,
    collect_sorted_rows,
    run_sql,
    running_ahead,
)


@pytest.fixture(scope="module")
def rows_from(spark, sample_dir):
    queries = [quarantine_retry, store_compaction, election_views_publish]
    with running_ahead(spark, sample_dir, queries) as get_rows:
        yield get_rows


def make_archives_df(spark, *archives):
    return spark.createDataFrame(list(archives), tables.FEED_ARCHIVES.schema)


def assert_votes(store, *snapshots):
    """Assert that current votes in results and history match loading only these snapshots in order."""
    expected_votes = {
        key: n
        for xml in snapshots
        for key, n in Snapshot(xml, "district").facts.items()
    }
    current_votes_df = current_votes(store.read(tables.VOTE_UPDATES))
    for df in (
        current_votes_df,
        store.read(tables.RESULTS).select(current_votes_df.columns),
    ):
        assert_same_rows(
            df, [(1, *key, votes) for key, votes in expected_votes.items()]
        )


def test_retry_matches_initial_load_with_correct_settings(rows_from, sample_dir):
    def get_rejection_reason(row):
        files = read_zip_files(row["zip_bytes"])
        if files is None or "publicResults.xml" not in files:
            return "bad_zip" if files is None else "no_snapshot"
        return Snapshot(files["publicResults.xml"], row["area_word"]).fault(
            row["run_mode"]
        )

    def correct_settings(row):
        other_area_word = {"district": "ward", "ward": "district"}[row["area_word"]]
        area_word = (
            other_area_word
            if get_rejection_reason(row) == "no_container"
            else row["area_word"]
        )
        return row | {
            "run_mode": row["run_mode"].strip(" ").lower(),
            "area_word": area_word,
        }

    original_archives = read_table(sample_dir, tables.FEED_ARCHIVES)
    original_archives.sort(key=lambda row: (row["arrived_at"], row["archive_id"]))
    corrected_archives = list(map(correct_settings, original_archives))
    key_counts = Counter()
    vote_totals = Counter()
    for *_, vote_count, _, archive_id in (
        StoreModel().load(corrected_archives).result_rows()
    ):
        key_counts[archive_id] += 1
        vote_totals[archive_id] += vote_count or 0
    latest_setup_ids = {
        row["election_id"]: row["archive_id"]
        for row in corrected_archives
        if row["run_mode"] == "setup" and not get_rejection_reason(row)
    }
    expected = [
        (
            original_id := old["archive_id"],
            old["election_id"],
            old != new,
            get_rejection_reason(old),
            get_rejection_reason(new),
        )
        + (
            key_counts[original_id],
            vote_totals[original_id],
            original_id in latest_setup_ids.values(),
        )
        for old, new in zip(original_archives, corrected_archives)
    ]
    assert any(row[2] for row in expected)
    assert_same_rows(rows_from(quarantine_retry), expected)


def test_compaction_preserves_rows_and_reduces_file_count(rows_from, sample_dir):
    rows = rows_from(store_compaction)
    assert all(
        row.rows_before == row.rows_after and not row.changed_rows for row in rows
    )
    assert all(row.files_after == 1 <= row.files_before for row in rows)
    results_stats = [row for row in rows if row.table_name == "results"]
    assert results_stats[0].files_before >= 8
    select_list = "election_id, count(*), sum(n), count(*) - count(votes)"
    sql = f"SELECT {select_list} FROM ({statement('current_votes')}) GROUP BY 1"
    actual = [
        (row.election_id, row.rows_after, row.vote_sum, row.null_votes)
        for row in results_stats
    ]
    assert_same_rows(actual, run_sql(sample_dir, sql)[1])


def test_persistent_view_totals_match_reports(rows_from, sample_dir):
    rows = rows_from(election_views_publish)
    _, expected = run_sql(
        sample_dir,
        f"""
        SELECT election_id, 'results', count(area_id), sum(if(vote_type = 1, ifnull(votes, 0), 0)),
               sum(if(vote_type = 2, ifnull(votes, 0), 0))
        FROM elections LEFT JOIN ({statement("results_detail")}) USING (election_id) GROUP BY 1
        UNION ALL
        SELECT election_id, 'results_booth', count(area_id), ifnull(sum(fp_votes), 0),
               ifnull(sum(tcp_votes), 0)
        FROM elections LEFT JOIN ({statement("booth_summary")}) USING (election_id) GROUP BY 1
        """,
    )
    assert_same_rows([row[:2] + row[4:] for row in rows], expected)
    area_columns = sorted(row.view_columns[:2] for row in rows if row.view_name)
    assert area_columns == [["district_id", "district"]] * 2 + [["ward_id", "ward"]] * 2


def test_compare_tables_counts_duplicates_and_nulls(spark):
    before_df, after_df = (
        spark.createDataFrame(
            [(1, votes) for votes in counts], "election_id bigint, votes int"
        )
        for counts in ([5, 5, None, 7], [5, None, 8, 8])
    )
    assert collect_sorted_rows(compare_tables(before_df, after_df)) == [
        (1, 4, 4, 4, 21, 1)
    ]


def test_late_retry_preserves_newer_results_until_they_are_withdrawn(spark, store):
    mislabelled_archive = make_archive(
        1, "results", zipped(FIRST_SNAPSHOT), word="ward"
    )
    ignored_archive = make_archive(3, "Setup", zipped(FIRST_SNAPSHOT))
    corrupt_archive = make_archive(4, "Results", b"")
    newer_archive = make_archive(2, "results", zipped(SECOND_SNAPSHOT))
    load_archives(
        store,
        make_archives_df(
            spark, mislabelled_archive, newer_archive, ignored_archive, corrupt_archive
        ),
    )
    corrected_df = make_archives_df(
        spark,
        mislabelled_archive | {"area_word": "district"},
        ignored_archive | {"run_mode": "setup"},
        corrupt_archive | {"run_mode": "results"},
    )
    for _ in range(2):
        retry_archives(store, corrected_df)
        assert store.version == 2
    assert collect_sorted_rows(store.read(tables.SYNCS), "sync_no", "archive_id") == [
        (1, 2),
        (2, 1),
        (3, 3),
    ]
    assert collect_sorted_rows(store.read(tables.QUARANTINE), "run_mode", "reason") == [
        ("results", "bad_zip")
    ]
    assert store.read(tables.AREAS).count() == 2
    assert_votes(store, FIRST_SNAPSHOT, SECOND_SNAPSHOT)

    for _ in range(2):
        withdraw_syncs(
            store, spark.createDataFrame([(1, 1, "stale")], WITHDRAWN_SYNCS.schema)
        )
        assert collect_sorted_rows(store.read(WITHDRAWN_SYNCS)) == [(1, 1, "stale")]
    assert_votes(store, FIRST_SNAPSHOT)
    assert store.read(tables.SYNCS).count() == 3


def test_withdrawing_archives_restores_rebuilt_counts(spark, store):
    def withdraw(sync_no):
        withdraw_syncs(
            store, spark.createDataFrame([(1, sync_no, "x")], WITHDRAWN_SYNCS.schema)
        )

    snapshot_rows = [
        (1, 1, "district", FIRST_SNAPSHOT),
        (1, 5, "district", FIRST_SNAPSHOT),
    ]
    rebuild_elections(
        store, spark.createDataFrame(snapshot_rows, tables.FEED_SNAPSHOTS.schema)
    )
    rebuilt_rows = collect_sorted_rows(store.read(tables.RESULTS))
    load_archives(
        store,
        make_archives_df(
            spark,
            *(make_archive(n, "results", zipped(SECOND_SNAPSHOT)) for n in (1, 2)),
        ),
    )
    store.compact(tables.RESULTS)
    withdraw(2)
    assert store.read(tables.RESULTS).filter("last_sent.archive_id = 1").count() == 8
    withdraw(1)
    assert collect_sorted_rows(store.read(tables.RESULTS)) == rebuilt_rows

    version_before = store.version
    with pytest.raises(ValueError, match="Sync 5 of election 1"):
        withdraw(5)
    assert store.version == version_before


def test_persistent_views_scan_catalog_tables_and_merge_only_uncompacted_data(
    spark, store, plan_of, monkeypatch
):
    def uses_merge_on_read(view_name):
        view_df = spark.newSession().table(view_name)
        assert all(path.endswith(".parquet") for path in view_df.inputFiles())
        assert set(re.findall(r"FileScan (\w+ \w+)", plan_of(view_df))) == {
            "parquet spark_catalog"
        }
        return "max_by" in plan_of(view_df)

    views = publish_persistent_views(store)
    assert spark.table(views.detail).collect() == []
    initial_archives = [
        make_archive(1, "setup", zipped(FIRST_SNAPSHOT)),
        make_archive(2, "results", zipped(FIRST_SNAPSHOT)),
    ]
    load_archives(store, make_archives_df(spark, *initial_archives))
    later_archives_df = make_archives_df(
        spark, make_archive(3, "results", zipped(SECOND_SNAPSHOT))
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(store, "_move_views", lambda: 1 / 0)
        load_archives(store, later_archives_df)
    assert collect_sorted_rows(spark.table(views.per_booth), "fp_votes") == [
        (45,),
        (145,),
        (210,),
    ]
    load_archives(Store(spark, store.root), later_archives_df)
    assert all(map(uses_merge_on_read, views))
    store.compact(tables.RESULTS)
    assert not any(map(uses_merge_on_read, views))
    assert collect_sorted_rows(spark.table(views.per_booth), "fp_votes") == [
        (45,),
        (145,),
        (218,),
    ]


def test_run_feed_publishes_persistent_views_when_catalog_is_persistent(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("countroom.plans.load.outlives_application", lambda _: True)
    council_zip = zipped(FIRST_SNAPSHOT.replace("district", "ward"))
    archives = (
        make_archive(*id_and_mode, council_zip, word="ward")
        for id_and_mode in enumerate(("setup", "results"))
    )
    land_archives(make_archives_df(spark, *archives), str(tmp_path))
    run_feed(
        spark, str(tmp_path), f"{tmp_path}/store", area_word="ward", prefix="council"
    )
    totals_df = spark.newSession().table("vw_council_results_booth")
    assert collect_sorted_rows(totals_df, "ward_id", "fp_votes") == [
        (1, 45),
        (1, 210),
        (2, 145),
    ]


def test_dropped_or_replaced_views_are_not_republished(spark, store):
    views = publish_persistent_views(store)
    spark.sql(f"DROP VIEW {views.detail}")
    spark.sql(f"CREATE OR REPLACE VIEW {views.per_booth} AS SELECT 7 AS own")
    ensure_tables(store)
    assert not spark.catalog.tableExists(views.detail)
    assert collect_sorted_rows(spark.table(views.per_booth)) == [(7,)]


def test_election_view_reflects_later_loads_by_another_writer(spark, tmp_path):
    def load_snapshot(archive_id, xml):
        archives = [
            make_archive(archive_id, "setup", zipped(xml)),
            make_archive(archive_id + 1, "results", zipped(xml)),
        ]
        load_archives(Store(spark, str(tmp_path)), make_archives_df(spark, *archives))

    load_snapshot(1, FIRST_SNAPSHOT)
    store = Store(spark, str(tmp_path), prefix="lasting")
    temp_views = publish_views(store)
    publish_persistent_views(store)
    prefixes = enumerate(
        ["Qld_15", "twice", "TWICE", "no way", "lasting", "unasked"], start=1
    )
    elections_df = spark.createDataFrame(
        [(*id_and_prefix, "ward") for id_and_prefix in prefixes],
        "election_id long, prefix string, area_word string",
    )
    assert list(publish_election_views(store, elections_df, range(1, 6))) == [1]

    load_snapshot(3, SECOND_SNAPSHOT)
    view_df = spark.newSession().table("vw_qld_15_results_booth")
    assert collect_sorted_rows(view_df, "ward_id", "booth_id", "fp_votes") == [
        (1, 1, 218),
        (1, 3, 5),
    ]
    store.refresh()
    assert_same_rows(view_df, spark.table(temp_views.per_booth).drop("election_id"))
    assert store.unused_folders() == []


def test_export_overwrites_previous_export(spark, tmp_path):
    for areas in ([(1, 1, "Old"), (1, 2, "Gone")], [(1, 1, ' "Ō" '), (33, 1, None)]):
        documents = [(*area, 0, "", [], []) for area in areas]
        export_documents(
            spark.createDataFrame(documents, DOCUMENT_SCHEMA), str(tmp_path)
        )
    assert_same_rows(read_documents(spark, str(tmp_path)), documents)
    assert_same_rows(read_documents(spark, str(tmp_path), 33), documents[1:])
    lines = [
        line
        for path in tmp_path.rglob("*.json")
        for line in path.read_bytes().splitlines()
    ]
    assert [len(json.loads(line)) for line in lines] == [7] * 4
