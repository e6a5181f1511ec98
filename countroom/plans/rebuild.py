"""Backfill or replay from retained snapshots, without the source archives. No syncs are logged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from countroom.keys import ELECTION_KEY, RESULT_KEY, RESULTS_MODE, SETUP_MODE, SYNC_KEY
from countroom.operators.labels import label_results
from countroom.operators.records import (
    piece_records,
    parse_snapshot_records,
    explode_votes,
)
from countroom.operators.results import reduce_to_results
from countroom.operators.validation import VALIDATED_PARTS, validate_snapshots
from countroom.operators.votes import infer_update_sort_key
from countroom.plans.load import plan_missing_tables, plan_dimension_overwrite
from countroom.scratch import create_scratch_folder, scratch_scope
from countroom.sources.election_data import ElectionData
from countroom.sources.snapshot_files import read_snapshot_files, write_snapshot_files
from countroom.store.parquet import TableChange, Store, create_scratch_store
from countroom.tables import AREAS, BOOTHS, CANDIDATES, RESULTS, Table

SKIPPED_SNAPSHOTS = Table(
    "skipped_snapshots",
    "election_id bigint, sync_no bigint, run_mode string, reason string",
)


def store_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a store from all retained snapshots and return its labelled results."""
    store = create_scratch_store(spark)
    rebuild_elections(store, ElectionData(spark, data_dir).feed_snapshots)
    return label_results(*map(store.read, (RESULTS, AREAS, BOOTHS, CANDIDATES)))


def snapshot_replay(spark: SparkSession, data_dir: str, sync_no: int = 2) -> DataFrame:
    """Write retained snapshots as XML, replay one sync per election, and return its vote counts."""
    snapshot_dir = create_scratch_folder(spark, "snapshots")
    write_snapshot_files(ElectionData(spark, data_dir).feed_snapshots, snapshot_dir)
    store = create_scratch_store(spark)
    replay_sync(store, snapshot_dir, sync_no)
    return store.read(RESULTS).select(*RESULT_KEY, "votes")


def rebuild_elections(
    store: Store, snapshots: DataFrame, any_depth: bool = False
) -> None:
    """Overwrite the dimensions and results of every election in ``snapshots`` in one commit.

    Each snapshot is validated for both run modes. Dimensions come from the latest snapshot valid
    for setup, and votes from all snapshots valid for results. Validation failures are recorded in
    `SKIPPED_SNAPSHOTS`. Elections without snapshots are unchanged.
    """
    parsed = parse_snapshot_records(snapshots, any_depth=any_depth, in_pieces=True)
    validated = validate_snapshots(parsed, SETUP_MODE, RESULTS_MODE)
    skipped = validated.unpivot(
        SYNC_KEY, [SETUP_MODE, RESULTS_MODE], "run_mode", "reason"
    ).dropna()
    setups = validated.filter(col(SETUP_MODE).isNull())
    latest_setups = setups.groupBy(ELECTION_KEY).agg(F.max("sync_no").alias("sync_no"))
    # Row positions within a document always fit in the sort key, so only check the sync numbers.
    sort_key = infer_update_sort_key(validated.withColumn("row_pos", lit(0)))
    results = reduce_to_results(
        _extract_vote_updates(validated.filter(col(RESULTS_MODE).isNull())), sort_key
    )
    store.commit(
        *plan_missing_tables(store),
        *plan_dimension_overwrite(setups.join(latest_setups, SYNC_KEY, "semi")),
        TableChange(RESULTS, results, replaces=validated),
        TableChange(SKIPPED_SNAPSHOTS, skipped, replaces=validated),
    )


def replay_sync(
    store: Store, snapshot_dir: str, sync_no: int, any_depth: bool = False
) -> None:
    """Upsert vote counts from the XML snapshots for ``sync_no``, skipping invalid files.

    Replayed counts keep their original sync order, so they never overwrite those of later syncs.
    Large files are parsed in chunks, and an error in any chunk invalidates the whole file.
    """
    chunks = read_snapshot_files(store.spark, snapshot_dir, sync_no, any_depth)
    with scratch_scope():
        validated = validate_snapshots(
            piece_records(chunks, VALIDATED_PARTS[RESULTS_MODE]), RESULTS_MODE
        )
        updates = _extract_vote_updates(validated.filter(col(RESULTS_MODE).isNull()))
        store.commit(
            TableChange(RESULTS, reduce_to_results(updates, order=col("row_pos")))
        )


def _extract_vote_updates(snapshots: DataFrame) -> DataFrame:
    """Extract vote rows, using the feed timestamp because the original load time is unavailable."""
    return explode_votes(snapshots, *SYNC_KEY, "updated").withColumnRenamed(
        "updated", "loaded_at"
    )
