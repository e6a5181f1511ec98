"""Streaming monitors for load volume, polling gaps and sync completeness.

Resent rows must be deduplicated however late they arrive. Storing every row would make the
streaming state as large as the history, so row positions are tracked in a bitmap of 64-bit words.
Setting a bit is idempotent, and words are partially aggregated before the shuffle.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lag,
    lit,
    shiftright,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from countroom.functions.numbers import sums
from countroom.functions.times import period_start, seconds_between
from countroom.keys import ELECTION_KEY, VOTE_TYPE_PRIMARY, SYNC_KEY, VOTE_TYPE_TCP
from countroom.sources.election_data import ElectionData
from countroom.store.parquet import Store, create_scratch_store
from countroom.streaming.jobs import replay, start_upserts, define_upsert_table

WINDOW_MINUTES = 15
SESSION_GAP_MINUTES = 60

LOAD_VOLUME = define_upsert_table(
    "load_volume",
    "election_id bigint, sync_no bigint, window_start timestamp_ntz, word bigint, "
    "row_count int, positive_rows int, null_rows int",
    [*SYNC_KEY, "window_start", "word"],
)
POLLING_PERIODS = define_upsert_table(
    "polling_periods",
    "election_id bigint, period timestamp_ntz, started_at timestamp_ntz, ended_at timestamp_ntz, "
    "sync_count bigint, newest_update timestamp_ntz",
    [*ELECTION_KEY, "period"],
)
SYNC_ARRIVALS = define_upsert_table(
    "sync_arrivals",
    "election_id bigint, sync_no bigint, word bigint, is_logged boolean, updated timestamp_ntz, "
    "primary_rows int, tcp_rows int",
    [*SYNC_KEY, "word"],
)


def stream_load_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the vote history through the volume monitor and return its 15-minute windows."""
    updates = ElectionData(spark, data_dir).vote_updates
    store = create_scratch_store(spark)
    history_df = updates.select(*SYNC_KEY, "row_pos", "votes", "loaded_at")
    replay(partial(start_volume_monitor, store), "loaded_at", history_df)
    return get_load_windows(store)


def stream_polling_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the sync log through the polling monitor and return its sessions."""
    store = create_scratch_store(spark)
    replay(
        partial(start_polling_monitor, store),
        "loaded_at",
        ElectionData(spark, data_dir).syncs,
    )
    return get_polling_sessions(store)


def stream_sync_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the vote history and the sync log together and return each sync's status."""
    data = ElectionData(spark, data_dir)
    store = create_scratch_store(spark)
    history_df = data.vote_updates.select(
        *SYNC_KEY, "row_pos", "vote_type", "loaded_at"
    )
    replay(partial(start_sync_monitor, store), "loaded_at", history_df, data.syncs)
    return get_sync_statuses(store)


def start_volume_monitor(
    store: Store, updates: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that counts distinct vote rows per load window, for `get_load_windows`."""
    window_start = period_start(col("loaded_at"), WINDOW_MINUTES).alias("window_start")
    volume_df = updates.groupBy(*SYNC_KEY, window_start, _bitmap_word_index()).agg(
        _count_distinct_rows(lit(True)).alias("row_count"),
        _count_distinct_rows(col("votes") > 0).alias("positive_rows"),
        _count_distinct_rows(col("votes").isNull()).alias("null_rows"),
    )
    return start_upserts(store, LOAD_VOLUME, volume_df, every)


def get_load_windows(store: Store) -> DataFrame:
    """Return the current row and sync counts per election and load window."""
    return (
        store.read(LOAD_VOLUME)
        .groupBy(*ELECTION_KEY, "window_start")
        .agg(
            *sums("row_count"),
            count_distinct("sync_no").alias("sync_count"),
            *sums("positive_rows", "null_rows"),
        )
    )


def start_polling_monitor(
    store: Store, syncs: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that aggregates the sync log by period, for `get_polling_sessions`.

    Each period is a tumbling window as long as the session gap. All its syncs therefore belong to
    one session, and sessionization needs only the first and last.
    """
    period = period_start(col("loaded_at"), SESSION_GAP_MINUTES).alias("period")
    periods_df = syncs.groupBy(*ELECTION_KEY, period).agg(
        F.min("loaded_at").alias("started_at"),
        F.max("loaded_at").alias("ended_at"),
        count("*").alias("sync_count"),
        F.max("updated").alias("newest_update"),
    )
    return start_upserts(store, POLLING_PERIODS, periods_df, every)


def get_polling_sessions(store: Store) -> DataFrame:
    """Return each election's polling sessions so far. A late sync can merge two sessions.

    Each window partition has one row per hour of polling, regardless of the polling frequency.
    """
    election_window = Window.partitionBy(ELECTION_KEY).orderBy("period")
    gap_seconds = seconds_between(
        lag("ended_at").over(election_window), col("started_at")
    )
    return (
        store.read(POLLING_PERIODS)
        .withColumn("follows_gap", gap_seconds > SESSION_GAP_MINUTES * 60)
        .withColumn("session", count_if("follows_gap").over(election_window))
        .groupBy(*ELECTION_KEY, "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *sums("sync_count"),
            F.max("newest_update").alias("newest_update"),
        )
        .drop("session")
    )


def start_sync_monitor(
    store: Store, updates: DataFrame, syncs: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that aggregates vote rows and log entries by sync, for `get_sync_statuses`.

    The streams are unioned rather than joined, so either side may arrive first or not at all.
    """
    logged_df = syncs.select(*SYNC_KEY, "updated", lit(True).alias("is_logged"))
    arrivals_df = (
        updates.select(*SYNC_KEY, "row_pos", "vote_type")
        .unionByName(logged_df, allowMissingColumns=True)
        .groupBy(*SYNC_KEY, _bitmap_word_index())
        .agg(
            F.max("is_logged").alias("is_logged"),
            F.max("updated").alias("updated"),
            _count_distinct_rows(col("vote_type") == VOTE_TYPE_PRIMARY).alias(
                "primary_rows"
            ),
            _count_distinct_rows(col("vote_type") == VOTE_TYPE_TCP).alias("tcp_rows"),
        )
    )
    return start_upserts(store, SYNC_ARRIVALS, arrivals_df, every)


def get_sync_statuses(store: Store) -> DataFrame:
    """Classify each sync as ``unlogged``, ``no_votes``, ``incomplete`` or ``complete``."""
    primary_rows = col("primary_rows")
    tcp_rows = col("tcp_rows")
    status = (
        when(col("is_logged").isNull(), "unlogged")
        .when(primary_rows + tcp_rows == 0, "no_votes")
        .when(primary_rows != tcp_rows, "incomplete")
        .otherwise("complete")
    )
    return (
        store.read(SYNC_ARRIVALS)
        .groupBy(SYNC_KEY)
        .agg(
            F.max("is_logged").alias("is_logged"),
            F.max("updated").alias("updated"),
            *sums("primary_rows", "tcp_rows"),
        )
        .withColumn("status", status)
        .drop("is_logged")
    )


def _bitmap_word_index() -> Column:
    return shiftright("row_pos", 6).alias("word")


def _count_distinct_rows(condition: Column) -> Column:
    """Count the distinct row positions that match ``condition`` within one bitmap word."""
    bit_mask = expr("shiftleft(1L, int(row_pos & 63))")
    return bit_count(bit_or(when(condition, bit_mask).otherwise(0)))
