"""Tests for streaming job output between micro-batches, with a restart before each batch."""

import time
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from countroom import tables
from countroom.cli import main
from countroom.keys import RESULT_KEY
from countroom.sources.election_data import ElectionData
from countroom.store.parquet import Store
from countroom.streaming import archives, counts, monitors
from countroom.streaming.archives import start_loader
from countroom.streaming.jobs import ROCKSDB_STATE_CONF, split_replay_batches
from tests.feeds import FIRST_SNAPSHOT, SECOND_SNAPSHOT, make_archive, zipped
from tests.support import collect_sorted_rows

ELECTION_NIGHT = datetime(2020, 10, 31, 18)


class FileStreamSource:
    def __init__(self, spark, directory, table):
        directory.mkdir()
        self._spark = spark
        self._path = str(directory)
        self._schema = table.schema
        self.stream = spark.readStream.schema(table.schema).parquet(self._path)

    def send(self, *rows):
        df = self._spark.createDataFrame(list(rows), self._schema)
        df.write.mode("append").parquet(self._path)


@pytest.fixture
def votes(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "votes", tables.VOTE_UPDATES)


@pytest.fixture
def syncs(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "syncs", tables.SYNCS)


def make_vote_update(sync_no, candidate_id, vote_count, vote_type=2):
    return (
        1,
        sync_no,
        63 * candidate_id + vote_type,
        1,
        1,
        candidate_id,
        vote_type,
        vote_count,
        ELECTION_NIGHT,
    )


def sync(sync_no, offset_minutes=0):
    return (
        1,
        sync_no,
        None,
        ELECTION_NIGHT + timedelta(minutes=offset_minutes),
        None,
        None,
    )


class LandingFolder:
    """A landing folder where a receipt can arrive before its archive file."""

    def __init__(self, spark, directory):
        self.path = str(directory)
        self._receipts = FileStreamSource(
            spark, directory / "receipts", tables.RECEIPTS
        )

    def announce(self, archive_id, run_mode="results", **overrides):
        self._receipts.send(
            make_archive(archive_id, run_mode, None)
            | {"file_path": self.uri(archive_id)}
            | overrides
        )

    def uri(self, file_stem):
        return self._file(file_stem).as_uri()

    def deliver(self, file_stem, xml):
        temp_file = self._file(file_stem).with_suffix(".draft")
        temp_file.write_bytes(zipped(xml))
        temp_file.rename(self._file(file_stem))

    def _file(self, file_stem):
        return Path(self.path) / f"{file_stem}.zip"


def get_logged_and_pending_ids(store):
    reopened_store = Store(store.spark, store.root)
    dfs = map(reopened_store.read, (tables.SYNCS, tables.PENDING_RECEIPTS))
    return [
        [archive_id for (archive_id,) in collect_sorted_rows(df, "archive_id")]
        for df in dfs
    ]


def test_late_file_is_loaded_exactly_once_after_restart(spark, store, tmp_path):
    def run_loader():
        start_loader(Store(spark, store.root), landing.path).awaitTermination()
        store.refresh()
        return get_logged_and_pending_ids(store)

    landing = LandingFolder(spark, tmp_path)
    for archive_id in (1, 2, 3):
        landing.announce(archive_id)
    landing.deliver(2, SECOND_SNAPSHOT)
    for _ in range(2):
        assert run_loader() == [[2], [1, 3]] and store.version == 1

    landing.deliver(1, FIRST_SNAPSHOT)
    landing.deliver(3, "<cut")
    for _ in range(2):
        assert run_loader() == [[1, 2], []] and store.version == 2
    assert collect_sorted_rows(
        store.read(tables.QUARANTINE), "archive_id", "reason"
    ) == [(3, "bad_xml")]
    archive_counts_df = (
        store.read(tables.RESULTS).groupBy("last_sent.archive_id").count()
    )
    assert collect_sorted_rows(archive_counts_df) == [(1, 14), (2, 8)]


def test_each_archive_is_loaded_once_regardless_of_receipt_file_paths(
    spark, store, tmp_path
):
    landing = LandingFolder(spark, tmp_path)
    arrival_times = [ELECTION_NIGHT + timedelta(hours=n) for n in range(3)]
    for file_stem in ("shared", "mirror", "spare"):
        landing.deliver(file_stem, FIRST_SNAPSHOT)
    landing.announce(
        1, "setup", file_path=landing.uri("shared"), arrived_at=ELECTION_NIGHT
    )
    landing.announce(2, file_path=landing.uri("shared"), arrived_at=ELECTION_NIGHT)
    for file_stem, arrived_at in zip(("lost", "spare", "mirror"), arrival_times):
        landing.announce(3, file_path=landing.uri(file_stem), arrived_at=arrived_at)

    start_loader(store, landing.path).awaitTermination()
    assert get_logged_and_pending_ids(store) == [[1, 2, 3], []]
    sync_log = collect_sorted_rows(store.read(tables.SYNCS), "sync_no", "loaded_at")
    assert sync_log == [(1, ELECTION_NIGHT), (2, ELECTION_NIGHT), (3, arrival_times[1])]
    (_, first_count), (_, second_count) = collect_sorted_rows(
        store.read(tables.VOTE_UPDATES).groupBy("sync_no").count()
    )
    assert first_count == second_count


def test_receipt_with_invalid_path_stays_pending_and_can_be_corrected(
    spark, store, tmp_path
):
    def run_loader():
        start_loader(store, landing.path).awaitTermination()
        return get_logged_and_pending_ids(store)

    landing = LandingFolder(spark, tmp_path)
    for archive_id, path in enumerate(
        [None, "1.zip", "unknown:/1.zip", tmp_path.as_uri()], 1
    ):
        landing.announce(archive_id, "test", file_path=path)
    assert run_loader() == [[], [1, 2, 3, 4]]
    landing.announce(1, "test")
    assert run_loader() == [[], [1, 2, 3, 4]]
    landing.deliver(1, FIRST_SNAPSHOT)
    assert run_loader() == [[1], [2, 3, 4]]


def test_loader_can_start_before_landing_folder_exists(store, tmp_path):
    start_loader(store, str(tmp_path / "landing")).awaitTermination()
    assert store.version == 0


def test_polling_loader_detects_late_file_without_new_receipts(spark, store, tmp_path):
    def wait_for_commit(version):
        deadline = time.monotonic() + 120
        while store.version < version and time.monotonic() < deadline:
            query.awaitTermination(1)
        return get_logged_and_pending_ids(store)

    landing = LandingFolder(spark, tmp_path)
    landing.announce(1, "test")
    query = start_loader(store, landing.path, every="1 second")
    try:
        assert wait_for_commit(1) == [[], [1]]
        landing.deliver(1, FIRST_SNAPSHOT)
        assert wait_for_commit(2) == [[1], []]
    finally:
        query.stop()


def test_load_is_skipped_while_pending_files_are_missing(
    spark, store, tmp_path, monkeypatch
):
    landing = LandingFolder(spark, tmp_path)
    load_calls = []
    for archive_id in (1, 2):
        landing.announce(archive_id)
    start_loader(store, landing.path).awaitTermination()

    def record_load_call(_, receipts_df, *args):
        load_calls.append(collect_sorted_rows(receipts_df, "archive_id"))

    monkeypatch.setattr(archives, "load_archives", record_load_call)
    start_loader(store, landing.path).awaitTermination()
    landing.deliver(2, FIRST_SNAPSHOT)
    start_loader(store, landing.path).awaitTermination()
    assert load_calls == [[(2,)]]


def test_abandoned_receipt_is_quarantined_and_can_be_retried(
    spark, store, tmp_path, capsys
):
    landing = LandingFolder(spark, tmp_path)
    for archive_id in (1, 2):
        landing.announce(archive_id)
    start_loader(store, landing.path).awaitTermination()

    second_arrival = make_archive(2, "results", None)["arrived_at"].isoformat()
    for moved_count in (1, 0):
        main(["pending", store.root, "--abandon-before", second_arrival])
        assert f"moved to quarantine: {moved_count}." in capsys.readouterr().out
    store.refresh()
    assert collect_sorted_rows(
        store.read(tables.QUARANTINE), "archive_id", "reason"
    ) == [(1, "missing_file")]
    assert get_logged_and_pending_ids(store) == [[], [2]]

    landing.deliver(1, FIRST_SNAPSHOT)
    main(["retry", landing.path, store.root, "--archives", "1"])
    store.refresh()
    assert (
        get_logged_and_pending_ids(store) == [[1], [2]]
        and store.read(tables.QUARANTINE).isEmpty()
    )
    assert store.read(tables.RESULTS).count() == 20


def test_leaderboard_applies_newer_syncs_and_ignores_stale_updates(store, votes):
    def update_leaderboard(*rows):
        votes.send(*rows)
        counts.start_leaderboard(store, votes.stream).awaitTermination()
        return collect_sorted_rows(
            store.read(counts.LEADERBOARD), "last_sync_no", "leader_id", "lead_votes"
        )

    assert update_leaderboard(
        make_vote_update(2, 1, 50), make_vote_update(2, 2, 40)
    ) == [(2, 1, 10)]
    assert update_leaderboard(
        make_vote_update(3, 2, 70), make_vote_update(1, 1, 999)
    ) == [(3, 2, 20)]
    assert update_leaderboard(
        make_vote_update(4, 1, None), make_vote_update(4, 2, 0)
    ) == [(4, None, None)]


def test_alerts_open_and_clear(store, votes):
    def update_alerts(*rows):
        votes.send(*rows)
        (query := counts.start_drop_alerts(store, votes.stream)).awaitTermination()
        assert (
            "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics
        )
        assert not any(
            store.spark.conf.get(conf_key, None) for conf_key in ROCKSDB_STATE_CONF
        )
        alerts_df = counts.get_open_alerts(store)
        return collect_sorted_rows(
            alerts_df, "votes", "peak_votes", "peak_sync_no", "shortfall"
        )

    assert update_alerts(make_vote_update(2, 1, 100), make_vote_update(3, 1, 91)) == []
    assert update_alerts(make_vote_update(4, 1, None)) == [(None, 100, 2, 100)]
    assert update_alerts(make_vote_update(5, 1, 100)) == []
    assert update_alerts(make_vote_update(1, 1, 110)) == [(100, 110, 1, 10)]


def test_late_sync_merges_two_sessions(store, syncs):
    def update_sessions(*rows):
        syncs.send(*rows)
        monitors.start_polling_monitor(store, syncs.stream).awaitTermination()
        return [
            row[-2] for row in collect_sorted_rows(monitors.get_polling_sessions(store))
        ]

    assert update_sessions(sync(1, 0), sync(3, 120), sync(4, 180.001)) == [1, 1, 1]
    assert update_sessions(sync(2, 60)) == [3, 1]


def test_sync_monitor_accepts_votes_and_log_entries_in_either_order(
    store, votes, syncs
):
    def update_statuses():
        monitors.start_sync_monitor(
            store, votes.stream, syncs.stream
        ).awaitTermination()
        return [
            row[-1] for row in collect_sorted_rows(monitors.get_sync_statuses(store))
        ]

    votes.send(make_vote_update(1, 1, 5, vote_type=1))
    syncs.send(sync(2))
    assert update_statuses() == ["unlogged", "no_votes"]
    votes.send(
        make_vote_update(2, 1, 5, vote_type=1),
        make_vote_update(2, 1, 5),
        make_vote_update(2, 1, 5),
    )
    syncs.send(sync(1))
    assert update_statuses() == ["incomplete", "complete"]


def test_batch_that_fails_after_commit_is_not_double_counted(store, votes, monkeypatch):
    original_commit = store.commit

    def commit_and_fail(*changes):
        original_commit(*changes)
        raise ConnectionError("lost before the batch was marked as done")

    votes.send(make_vote_update(1, 1, 5), make_vote_update(1, 2, None))
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="marked as done"
    ):
        patch.setattr(store, "commit", commit_and_fail)
        monitors.start_volume_monitor(store, votes.stream).awaitTermination()
    votes.send(make_vote_update(1, 1, 5), make_vote_update(2, 1, 0))
    monitors.start_volume_monitor(store, votes.stream).awaitTermination()
    assert collect_sorted_rows(monitors.get_load_windows(store)) == [
        (1, ELECTION_NIGHT, 3, 2, 1, 1)
    ]


def test_concurrent_polling_jobs_can_share_a_store(store, votes):
    votes.send(make_vote_update(1, 1, 50), make_vote_update(2, 1, 5))
    start_fns = (
        counts.start_leaderboard,
        counts.start_drop_alerts,
        monitors.start_volume_monitor,
    )
    queries = [
        start_fn(store, votes.stream, every="1 second") for start_fn in start_fns
    ]
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    for table in (counts.LEADERBOARD, counts.DROP_ALERTS, monitors.LOAD_VOLUME):
        assert not store.read(table).isEmpty()


def test_replay_spreads_keys_across_batches_and_includes_late_rows(spark, sample_dir):
    history_df = ElectionData(spark, sample_dir).vote_updates
    batches = [
        batch_df.toPandas()
        for batch_df in split_replay_batches(history_df, "loaded_at")
    ]
    assert sum(map(len, batches)) == history_df.count()
    first_syncs, second_syncs, third_syncs = (
        batch.groupby(RESULT_KEY).sync_no for batch in batches
    )
    assert first_syncs.max().index.isin(third_syncs.max().index).mean() > 0.5
    assert (first_syncs.max() - second_syncs.min() > 0).any()
