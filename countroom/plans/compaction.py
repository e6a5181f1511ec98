"""Validate compaction: fragment a store with batch loads, compact it, and compare every table."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, max_by, zeroifnull

from countroom.functions.numbers import sum_where
from countroom.keys import AREA_KEY, ELECTION_KEY, RESULT_KEY, SYNC_KEY
from countroom.operators.results import reduce_to_results
from countroom.operators.skew import task_count, tune_partitions_for
from countroom.operators.timeline import with_phase
from countroom.operators.votes import infer_update_sort_key
from countroom.sources.election_data import ElectionData
from countroom.store.parquet import TableChange, Store, create_scratch_store
from countroom.tables import AREAS, BOOTHS, CANDIDATES, RESULTS, SYNCS, VOTE_UPDATES

_TABLES = {
    "areas": AREAS,
    "booths": BOOTHS,
    "candidates": CANDIDATES,
    "syncs": SYNCS,
    "history": VOTE_UPDATES,
    "results": RESULTS,
}


def store_compaction(spark: SparkSession, data_dir: str, loads: int = 8) -> DataFrame:
    """Report pre- and post-compaction row counts, file counts and diffs per table and election."""
    store = create_scratch_store(spark)
    load_in_batches(store, ElectionData(spark, data_dir), loads)
    before = {
        table: (store.read(table), store.file_count(table))
        for table in _TABLES.values()
    }
    store.compact(*_TABLES.values())

    def build_table_report(table_name: str) -> DataFrame:
        table = _TABLES[table_name]
        before_df, files_before = before[table]
        return compare_tables(before_df, store.read(table)).select(
            lit(table_name).alias("table_name"),
            "*",
            lit(files_before).cast("bigint").alias("files_before"),
            lit(store.file_count(table)).cast("bigint").alias("files_after"),
        )

    return reduce(DataFrame.union, map(build_table_report, _TABLES))


def load_in_batches(store: Store, data: ElectionData, loads: int) -> None:
    """Load the dimension tables, then each election's syncs in order across ``loads`` commits.

    Vote rows are shuffled once, to bucket them by area. The history and results tables both keep
    that bucketing, so deriving, compacting and comparing them does not reshuffle those rows.
    """
    store.commit(
        *(TableChange(table, data.read(table)) for table in (AREAS, BOOTHS, CANDIDATES))
    )
    log_df = data.syncs.withColumn("logged", lit(True))
    is_log_row = col("logged").isNotNull()
    combined_df = data.vote_updates.unionByName(log_df, allowMissingColumns=True)
    sort_key = infer_update_sort_key(data.vote_updates)
    is_vote = col("row_pos").isNotNull()
    with tune_partitions_for(data.vote_updates):
        phased_df = with_phase(
            combined_df, col("sync_no"), loads, [*SYNC_KEY, *RESULT_KEY]
        )
        for phase in range(loads):
            batch_df = phased_df.filter(col("phase") == phase)
            with _cached(
                _get_latest_per_sync(batch_df.filter(~is_log_row))
            ) as latest_df:
                rows = latest_df.unionByName(
                    batch_df.filter(is_log_row), allowMissingColumns=True
                )
                results_df = reduce_to_results(
                    latest_df.filter(is_vote), sort_key, dealt_by=()
                )
                store.commit(
                    TableChange(SYNCS, rows.filter(~is_vote).hint("rebalance")),
                    TableChange(
                        VOTE_UPDATES, latest_df.filter(is_vote), bucket_by=AREA_KEY
                    ),
                    TableChange(RESULTS, results_df, bucket_by=AREA_KEY),
                )


def compare_tables(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return per-election row counts, unmatched row counts and any vote totals in ``after_df``."""
    rows_before = col("rows_before")
    rows_after = col("rows_after")
    union_df = before_df.withColumn("is_after", lit(False)).union(
        after_df.select("*", lit(True))
    )
    row_counts_df = union_df.groupBy(before_df.columns).agg(
        count_if(~col("is_after")).alias("rows_before"),
        count_if("is_after").alias("rows_after"),
    )
    vote_sum = null_votes = lit(None).cast("bigint")
    if "votes" in after_df.columns:
        vote_sum = zeroifnull(F.sum(col("votes") * rows_after))
        null_votes = sum_where(col("votes").isNull(), rows_after)
    return row_counts_df.groupBy(ELECTION_KEY).agg(
        F.sum(rows_before).alias("rows_before"),
        F.sum(rows_after).alias("rows_after"),
        F.sum(F.abs(rows_before - rows_after)).alias("changed_rows"),
        vote_sum.alias("vote_sum"),
        null_votes.alias("null_votes"),
    )


def _get_latest_per_sync(updates_df: DataFrame) -> DataFrame:
    """Return the latest row for each result key in each sync, partitioned by area."""
    partitioned_df = updates_df.repartition(
        task_count(updates_df.sparkSession), *AREA_KEY
    )
    return partitioned_df.groupBy(*RESULT_KEY, "sync_no").agg(
        F.max("row_pos").alias("row_pos"),
        *(
            max_by(col_name, "row_pos").alias(col_name)
            for col_name in ("votes", "loaded_at")
        ),
    )


@contextmanager
def _cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` for the block. Unlike writing a copy, this preserves partitioning."""
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()
