"""Streaming reports over vote count updates."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, lit, max_by, struct, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from countroom.keys import AREA_KEY, BOOTH_KEY, CANDIDATE_KEY, RESULT_KEY
from countroom.operators.labels import summarize_booths
from countroom.operators.leaders import get_top_two
from countroom.operators.results import reduce_to_results
from countroom.operators.skew import reuse_area_partitioning
from countroom.operators.votes import vote_type_aggregates
from countroom.scratch import materialize
from countroom.sources.election_data import ElectionData
from countroom.store.parquet import TableChange, Store, create_scratch_store
from countroom.streaming.jobs import (
    ROCKSDB_STATE_CONF,
    replay,
    start_job,
    define_upsert_table,
)
from countroom.tables import RESULTS, Table

BOOTH_REPORT = define_upsert_table(
    "booth_report",
    "election_id bigint, area_id bigint, area_name string, booth_id bigint, booth_name string, "
    "fp_alp bigint, fp_lnp bigint, fp_grn bigint, fp_onp bigint, fp_oth bigint, fp_votes bigint, "
    "tcp_alp bigint, tcp_lnp bigint, tcp_votes bigint",
    BOOTH_KEY,
)
LEADERBOARD = define_upsert_table(
    "leaderboard",
    "election_id bigint, area_id bigint, last_sync_no bigint, primary_votes bigint, "
    "leader_id bigint, lead_votes bigint",
    AREA_KEY,
)
DROP_ALERTS = define_upsert_table(
    "drop_alerts",
    "election_id bigint, area_id bigint, booth_id bigint, candidate_id bigint, vote_type int, "
    "votes int, peak_votes int, peak_sync_no bigint, shortfall bigint, is_open boolean",
    RESULT_KEY,
)


def stream_booth_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the vote history through the streaming booth report and return the final report."""
    data = ElectionData(spark, data_dir)
    store = create_scratch_store(spark)
    start_query = partial(
        start_booth_report, store, data.areas, data.booths, data.candidates
    )
    replay(start_query, "loaded_at", data.vote_updates)
    return store.read(BOOTH_REPORT)


def stream_area_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the vote history through the streaming leaderboard and return its final state."""
    data = ElectionData(spark, data_dir)
    store = create_scratch_store(spark)
    replay(partial(start_leaderboard, store), "loaded_at", data.vote_updates)
    return store.read(LEADERBOARD)


def stream_count_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the vote history through the count drop alert job and return the open alerts."""
    data = ElectionData(spark, data_dir)
    store = create_scratch_store(spark)
    replay(partial(start_drop_alerts, store), "loaded_at", data.vote_updates)
    return get_open_alerts(store)


def start_booth_report(
    store: Store,
    areas: DataFrame,
    booths: DataFrame,
    candidates: DataFrame,
    updates: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Start a job that maintains the results and `BOOTH_REPORT` (party totals per booth)."""
    build_report = partial(
        summarize_booths, areas=areas, booths=booths, candidates=candidates
    )
    return _start_report(store, BOOTH_REPORT, build_report, updates, every)


def start_leaderboard(
    store: Store, updates: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a job that maintains the results and `LEADERBOARD` (leader and margin per area)."""
    return _start_report(store, LEADERBOARD, _build_leaderboard, updates, every)


def start_drop_alerts(
    store: Store, updates: DataFrame, min_shortfall: int = 10, every: str | None = None
) -> StreamingQuery:
    """Open an alert when a count is ``min_shortfall`` or more below its peak; close on recovery."""
    votes = col("votes")
    # Break ties between equal peaks by earliest sync_no; bitwise NOT reverses its sort order.
    peak = F.max(struct(votes, bitwise_not("sync_no").alias("inverted_sync_no")))
    counts_df = updates.groupBy(RESULT_KEY).agg(
        max_by(votes, struct("sync_no", "row_pos")).alias("votes"),
        peak["votes"].alias("peak_votes"),
        bitwise_not(peak["inverted_sync_no"]).alias("peak_sync_no"),
    )
    shortfall = col("peak_votes").cast("bigint") - zeroifnull(votes)
    counts_df = counts_df.withColumns(
        {"shortfall": shortfall, "is_open": shortfall >= min_shortfall}
    )

    def process_batch(batch_df: DataFrame) -> None:
        open_alerts_df = get_open_alerts(store).select(
            *RESULT_KEY, lit(True).alias("was_open")
        )
        alerts_df = batch_df.join(open_alerts_df, RESULT_KEY, "left").filter(
            col("is_open") | col("was_open")
        )
        store.commit(TableChange(DROP_ALERTS, alerts_df))

    return start_job(
        store, DROP_ALERTS.name, counts_df, process_batch, every, ROCKSDB_STATE_CONF
    )


def get_open_alerts(store: Store) -> DataFrame:
    """Return the open alerts for counts that are below their peak or have been withdrawn."""
    return store.read(DROP_ALERTS).filter("is_open").drop("is_open")


def _start_report(
    store: Store,
    table: Table,
    build_report: Callable[[DataFrame], DataFrame],
    updates: DataFrame,
    every: str | None,
) -> StreamingQuery:
    """Upsert each micro-batch into the results, then recompute the report for the affected keys.

    A report takes the latest value of each count and then sums them. Spark cannot chain these two
    aggregations without a watermark, so the results table holds the intermediate state. It is
    bucketed by area and reports aggregate within an area, so each count is shuffled only once, on
    ingestion. The report table uses the same bucketing and is written without another shuffle.
    """

    def process_batch(batch_df: DataFrame) -> None:
        store.commit(
            TableChange(
                RESULTS,
                reduce_to_results(batch_df, dealt_by=AREA_KEY),
                bucket_by=AREA_KEY,
            )
        )
        affected_keys_df = materialize(batch_df.select(*table.key).distinct())
        with reuse_area_partitioning(store.spark):
            report_df = build_report(store.read(RESULTS, within=affected_keys_df))
            store.commit(TableChange(table, report_df, bucket_by=AREA_KEY))

    return start_job(store, table.name, updates, process_batch, every)


def _build_leaderboard(results: DataFrame) -> DataFrame:
    totals_df = results.groupBy(CANDIDATE_KEY).agg(
        *vote_type_aggregates(), F.max("last_sent.sync_no").alias("sync_no")
    )
    area_window = Window.partitionBy(AREA_KEY)
    return get_top_two(
        totals_df,
        AREA_KEY,
        F.max("sync_no").over(area_window).alias("last_sync_no"),
        F.sum("primary_votes").over(area_window).alias("primary_votes"),
    )
