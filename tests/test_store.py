"""Test commits, compaction, detail page merges and the shared scratch folder."""

import re
from dataclasses import replace
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from countroom import tables
from countroom.plans import enrich
from countroom.plans.upkeep import ensure_tables, results_upsert, upsert_votes
from countroom.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    release,
    create_scratch_folder,
    scratch_scope,
    materialize_and_clean_up,
)
from countroom.sources.election_data import ElectionData
from countroom.store import parquet
from countroom.store.catalog import drop_stale_tables
from countroom.store.parquet import (
    TableChange,
    ConcurrentCommitError,
    Store,
    create_scratch_store,
)
from countroom.streaming.jobs import define_upsert_table
from tests.support import assert_same_rows, collect_sorted_rows

NOTES = define_upsert_table("notes", "election_id bigint, note string", ["election_id"])


def notes(spark, *rows):
    return TableChange(NOTES, spark.createDataFrame(list(rows), NOTES.schema))


def test_ensure_tables_is_idempotent(store):
    ensure_tables(store)
    ensure_tables(store)
    assert store.version == 1 and store.has(tables.SYNCS) and store.has(tables.RESULTS)
    vote_types = collect_sorted_rows(store.read(tables.VOTE_TYPES), "vote_type", "type")
    assert vote_types == [(1, "primary"), (2, "tcp")]


def test_failed_write_aborts_entire_commit(spark, store):
    failing_df = spark.range(1).select(
        raise_error("lost").cast("bigint").alias("election_id")
    )
    with pytest.raises(PySparkException):
        store.commit(
            notes(spark, (1, "kept back")), TableChange(tables.SYNCS, failing_df)
        )
    assert not store.has(NOTES) and not Store(spark, store.root).has(NOTES)


def test_concurrent_commit_is_rejected(spark, store):
    concurrent_store = Store(spark, store.root)
    store.commit(notes(spark, (1, "first")))
    with pytest.raises(ConcurrentCommitError):
        concurrent_store.commit(notes(spark, (1, "second")))
    assert collect_sorted_rows(Store(spark, store.root).read(NOTES)) == [(1, "first")]


def test_reads_are_snapshot_isolated_and_refresh_updates_views(spark, store):
    store.commit(notes(spark, (1, "old"), (2, "same")))
    store.register(NOTES)
    snapshot_df = store.read(NOTES)
    Store(spark, store.root).commit(notes(spark, (1, None)))
    store.refresh()
    assert collect_sorted_rows(snapshot_df) == [(1, "old"), (2, "same")]
    assert collect_sorted_rows(spark.table("test_notes")) == [(1, None), (2, "same")]


def test_tiered_compaction_merges_folders_without_deleting_them(
    spark, store, monkeypatch
):
    monkeypatch.setattr(parquet, "FOLDERS_PER_TIER", 2)
    expected = {}
    for commit_no in range(1, 8):
        upserts = {commit_no % 3: f"note {commit_no}", 10 + commit_no: "own"}
        deletes = [9 + commit_no] if commit_no % 3 == 0 else []
        deletes_df = spark.createDataFrame(
            [(key,) for key in deletes], "election_id bigint"
        )
        store.commit(
            replace(
                notes(spark, *upserts.items()), replaces=deletes_df if deletes else None
            )
        )
        expected = {
            key: note for key, note in expected.items() if key not in deletes
        } | upserts
        assert collect_sorted_rows(store.read(NOTES)) == sorted(expected.items())

    reopened = Store(spark, store.root)
    folders = {
        Path(uri).parent
        for uri in reopened.read(NOTES).inputFiles()
        if "/notes/" in uri
    }
    assert reopened.version == 11 and len(folders) == 3
    unused = reopened.unused_folders()
    assert len(unused) == 8 and all(Path(urlparse(uri).path).is_dir() for uri in unused)


def test_upserts_are_idempotent_and_order_independent(
    spark, sample_dir, store, tmp_path
):
    updates_df = ElectionData(spark, sample_dir).vote_updates
    for remainder in (2, 0, 1, 2):
        upsert_votes(store, updates_df.filter(col("sync_no") % 3 == remainder))
    single_batch_store = Store(spark, str(tmp_path / "at_once"))
    upsert_votes(single_batch_store, updates_df)
    assert_same_rows(
        store.read(tables.RESULTS), single_batch_store.read(tables.RESULTS)
    )


@pytest.mark.parametrize(
    ("table", "pages", "merge", "unmatched", "known", "unknown"),
    [
        (
            tables.BOOTHS,
            tables.BOOTH_DETAILS,
            enrich.merge_booth_details,
            enrich.UNMATCHED_BOOTH_DETAILS,
            {"booth_id": 1},
            {"booth_id": 2},
        ),
        (
            tables.CANDIDATES,
            tables.CANDIDATE_DETAILS,
            enrich.merge_candidate_details,
            enrich.UNMATCHED_CANDIDATE_DETAILS,
            {"ballot_name": "ÉLAN"},
            {"ballot_name": "ELAN"},
        ),
    ],
)
def test_page_merges_are_idempotent_and_quarantine_unmatched_rows(
    spark, store, table, pages, merge, unmatched, known, unknown
):
    base_row = dict.fromkeys(tables.CANDIDATES.key, 1) | {
        "fetched_at": datetime(2020, 1, 1)
    }
    store.commit(
        TableChange(table, spark.createDataFrame([base_row | known], table.schema))
    )
    page_rows = [
        base_row | known | {"detail_id": 7},
        base_row | unknown | {"detail_id": 8},
    ] * 2
    for _ in range(2):
        merge(store, spark.createDataFrame(page_rows, pages.schema))
        assert collect_sorted_rows(store.read(table), "detail_id") == [(7,)]
        assert collect_sorted_rows(store.read(unmatched), "detail_id") == [(8,)]
    merge(store, spark.createDataFrame([], pages.schema))
    assert collect_sorted_rows(store.read(table), "detail_id") == [(7,)]


def test_page_merges_are_order_independent(spark, tmp_path):
    booth = {"election_id": 1, "area_id": 1, "booth_id": 1}

    def make_pages_df(year, detail_id):
        page = booth | {
            "fetched_at": datetime(year, 1, 1),
            "detail_id": detail_id,
            "total": year,
        }
        unmatched_page = page | {"booth_id": year, "detail_id": -detail_id}
        return spark.createDataFrame(
            [page, unmatched_page], tables.BOOTH_DETAILS.schema
        )

    for step in (1, -1):
        store = Store(spark, str(tmp_path / str(step)))
        store.commit(
            TableChange(
                tables.BOOTHS, spark.createDataFrame([booth], tables.BOOTHS.schema)
            )
        )
        for pages_df in [make_pages_df(2020, 9), make_pages_df(2021, 3)][::step]:
            enrich.merge_booth_details(store, pages_df)
        assert collect_sorted_rows(store.read(tables.BOOTHS), "detail_id", "total") == [
            (3, 2021)
        ]
        assert collect_sorted_rows(
            store.read(enrich.UNMATCHED_BOOTH_DETAILS), "detail_id"
        ) == [(-9,), (-3,)]


@pytest.mark.parametrize("changed", [2, 50_000])
def test_upsert_does_not_rewrite_or_shuffle_stored_rows(spark, store, plan_of, changed):
    def make_change(start, end, note):
        return TableChange(
            NOTES, spark.range(start, end).toDF("election_id").withColumn("note", note)
        )

    store.commit(make_change(0, 50_000, lit("old")))
    original_files = set(store.read(NOTES).inputFiles())
    store.commit(make_change(-1, changed - 1, lit(None)))
    df = Store(spark.newSession(), store.root).read(NOTES)
    assert original_files < set(df.inputFiles())
    assert "Bucketed: true" in plan_of(df) and "Exchange" not in plan_of(df)
    assert collect_sorted_rows(df.groupBy("note").count()) == [
        (None, changed),
        ("old", 50_001 - changed),
    ]


def test_upserted_results_are_read_without_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(results_upsert(spark, sample_dir))
    assert "Aggregate" in plan and "Exchange" not in plan


def test_commit_rebuckets_table_with_too_few_buckets(spark, store, plan_of):
    unbucketed = replace(NOTES, merge=None)
    for note in ("first", "second"):
        store.commit(replace(notes(spark, (1, note), (2, note)), table=unbucketed))
    assert collect_sorted_rows(store.read(NOTES)) == [(1, "second"), (2, "second")]
    store.commit(notes(spark, (2, "third")))
    assert "SelectedBucketsCount: 4 out of 4" in plan_of(store.read(NOTES))
    assert collect_sorted_rows(store.read(NOTES)) == [(1, "second"), (2, "third")]


def test_catalog_entries_are_stateless_and_stale_entries_are_dropped(spark, tmp_path):
    def list_entries(root):
        catalog_tables = spark.catalog.listTables(pattern="countroom_files_notes*")
        return [
            table.name for table in catalog_tables if table.description.startswith(root)
        ]

    store = Store(spark, str(tmp_path / "o'brien's store"))
    with scratch_scope():
        scratch_store = create_scratch_store(spark)
        for target in (store, scratch_store):
            target.commit(notes(spark, (1, "kept")))
            assert collect_sorted_rows(target.read(NOTES)) == [
                (1, "kept")
            ] and list_entries(target.root)
    drop_stale_tables(spark)
    assert list_entries(scratch_store.root) == []
    [name] = list_entries(store.root)
    spark.sql(f"DROP TABLE {name}")
    assert collect_sorted_rows(store.read(NOTES)) == [(1, "kept")]


def test_filter_on_hundreds_of_elections_is_pushed_down(spark, store, plan_of):
    store.commit(notes(spark, *((election_id, "note") for election_id in range(5_000))))
    keys = [(election_id,) for election_id in (*range(0, 600, 3), *range(4_000, 4_100))]
    df = store.read(NOTES, within=spark.createDataFrame(keys, "election_id bigint"))
    assert re.search(r"PushedFilters: \[In\(election_id", plan_of(df))
    assert collect_sorted_rows(df, "election_id") == keys


def test_compaction_preserves_rows_and_allows_later_commits(spark, store):
    for commit_no in range(3):
        store.commit(notes(spark, (1, f"note {commit_no}"), (10 + commit_no, "own")))
    before = collect_sorted_rows(store.read(NOTES))
    for _ in range(2):
        store.compact(NOTES)
        assert (
            collect_sorted_rows(store.read(NOTES)) == before
            and store.file_count(NOTES) == 1
        )
    store.commit(notes(spark, (1, "later")))
    assert collect_sorted_rows(store.read(NOTES)) == [(1, "later"), *before[1:]]


def test_cleanup_deletes_intermediates_and_release_deletes_only_scratch_tables(
    spark, sample_dir
):
    def all_exist(files):
        return all(Path(urlparse(uri).path).exists() for uri in files)

    def build():
        intermediate_files.extend(
            (intermediate_df := materialize(spark.range(3))).inputFiles()
        )
        return intermediate_df

    intermediate_files = []
    source_df = ElectionData(spark, sample_dir).syncs
    result_df = materialize_and_clean_up(build)
    assert result_df.count() == 3 and not all_exist(intermediate_files)
    release(result_df, source_df)
    assert not all_exist(result_df.inputFiles()) and all_exist(source_df.inputFiles())


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_SETTING, str(tmp_path))
    files = materialize(session.range(3)).inputFiles()
    assert files and all(str(tmp_path) in uri for uri in files)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_files = materialize(outer_df).inputFiles()
    assert outer_df.count() == 3
    assert not any(Path(urlparse(uri).path).exists() for uri in scoped_files)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "table")
