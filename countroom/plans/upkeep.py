"""Bootstrap a store, backfill it from existing history, and compact that history."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    every,
    inline,
    lead,
    struct,
)

from countroom.keys import ELECTION_KEY, RESULT_KEY
from countroom.operators.results import RESULT_COLUMNS, reduce_to_results
from countroom.operators.steps import compute_vote_deltas
from countroom.operators.votes import is_packable, update_sort_key
from countroom.plans.load import plan_missing_tables
from countroom.scratch import create_scratch_folder
from countroom.sources.election_data import ElectionData
from countroom.store.buckets import create_bucketed_writer, filter_by_election
from countroom.store.parquet import TableChange, Store, create_scratch_store
from countroom.tables import RESULTS, SYNCS, VOTE_TYPES

_PERIODS_SCHEMA = (
    "election_id bigint, area_id bigint, booth_id bigint, candidate_id bigint, vote_type int, "
    "from_sync bigint, until_sync bigint, votes int, times_sent bigint, election_bucket bigint"
)


def store_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate a store, rerun table creation, and return row counts per election."""
    data = ElectionData(spark, data_dir)
    store = create_scratch_store(spark)
    ensure_tables(store)
    store.commit(
        TableChange(SYNCS, data.syncs),
        TableChange(RESULTS, reduce_to_results(data.vote_updates)),
    )
    ensure_tables(store)
    return count_stored_rows(store, data.elections)


def results_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the vote history in two batches, earlier syncs first, and read the table back."""
    updates = ElectionData(spark, data_dir).vote_updates
    mean_sync_no, all_packable = updates.agg(
        avg("sync_no"), every(is_packable())
    ).first()
    is_first_batch = col("sync_no") <= (mean_sync_no or 0)
    sort_key = update_sort_key(all_packable)
    store = create_scratch_store(spark)
    upsert_votes(store, updates.filter(is_first_batch), sort_key)
    upsert_votes(store, updates.filter(~is_first_batch), sort_key)
    return store.read(RESULTS).select(RESULT_COLUMNS)


def history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the vote history into validity periods, write them, and read the table back."""
    path = f"{create_scratch_folder(spark, 'history')}/periods"
    write_periods(
        build_validity_periods(ElectionData(spark, data_dir).vote_updates), path
    )
    return read_periods(spark, path)


def ensure_tables(store: Store) -> None:
    """Create the sync log, results and vote type tables if they do not exist."""
    store.commit(*plan_missing_tables(store))


def upsert_votes(
    store: Store, updates: DataFrame, sort_key: Column | None = None
) -> None:
    """Upsert ``updates`` into the results table. No rows are deleted."""
    store.commit(
        TableChange(
            RESULTS, reduce_to_results(updates, sort_key, store.bucket_columns(RESULTS))
        )
    )


def count_stored_rows(store: Store, elections: DataFrame) -> DataFrame:
    """Return the result and sync log row counts for each election and stored vote type."""
    vote_types = store.read(VOTE_TYPES).agg(collect_list(struct("*"))).scalar()
    vote_type_key = [*ELECTION_KEY, "vote_type"]
    result_counts = (
        store.read(RESULTS).groupBy(vote_type_key).agg(count("*").alias("result_rows"))
    )
    sync_counts = (
        store.read(SYNCS).groupBy(ELECTION_KEY).agg(count("*").alias("sync_rows"))
    )
    return (
        elections.select(*ELECTION_KEY, vote_types.alias("types"))
        .select(*ELECTION_KEY, inline("types"))
        .join(result_counts, vote_type_key, "left")
        .join(sync_counts, ELECTION_KEY, "left")
        .fillna(0, ["result_rows", "sync_rows"])
    )


def build_validity_periods(updates: DataFrame) -> DataFrame:
    """Collapse consecutive equal values of each result key into one period (SCD Type 2).

    A period runs from ``from_sync`` (inclusive) to ``until_sync`` (exclusive), which is null for
    the current value. ``times_sent`` counts the syncs that sent the value.
    """
    is_first = col("previous_sync_no").isNull()
    is_changed = ~col("votes").eqNullSafe(col("previous_votes"))
    period_starts = compute_vote_deltas(updates).filter(is_first | is_changed)
    history_window = Window.partitionBy(RESULT_KEY).orderBy("sync_no")
    return period_starts.select(
        *RESULT_KEY,
        col("sync_no").alias("from_sync"),
        lead("sync_no").over(history_window).alias("until_sync"),
        "votes",
        (col("sends_left") - lead("sends_left", 1, 0).over(history_window)).alias(
            "times_sent"
        ),
    )


def write_periods(periods: DataFrame, path: str) -> None:
    """Write periods to a new directory, partitioned by election bucket for per-election reads."""
    create_bucketed_writer(periods).parquet(path)


def read_periods(
    spark: SparkSession, path: str, election_id: int | None = None
) -> DataFrame:
    """Read the validity periods, optionally filtered to one election with partition pruning."""
    return filter_by_election(
        spark.read.schema(_PERIODS_SCHEMA).parquet(path), election_id
    )
