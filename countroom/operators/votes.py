"""Derive current and point-in-time vote counts from the update history.

Feeds send running totals, and every sync resends its keys. A later row replaces an earlier one
even if its value is lower or null, so counts are never summed across syncs.
"""

from collections.abc import Sequence
from datetime import time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    date_add,
    max_by,
    shiftleft,
    struct,
    zeroifnull,
)

from countroom.functions.numbers import sum_where
from countroom.functions.times import combine_date_time
from countroom.keys import (
    AREA_KEY,
    BOOTH_KEY,
    ELECTION_KEY,
    VOTE_TYPE_PRIMARY,
    RESULT_KEY,
    VOTE_TYPE_TCP,
)
from countroom.operators.skew import fits_broadcast, salted_join

# Default cut-off time on polling day: three hours into the count.
ELECTION_NIGHT_CUT_OFF = time(21)

# Below this many primary votes, a booth's vote shares are mostly noise.
MIN_BOOTH_VOTES = 100


def packed_sort_key(sync_no: Column, row_pos: Column) -> Column:
    """Pack a 31-bit sync number and a 32-bit row position into an order-preserving bigint."""
    return shiftleft(sync_no.cast("bigint"), 32) + row_pos


def infer_update_sort_key(updates: DataFrame) -> Column:
    """Return a sort key that orders ``updates`` by sync number, then row position.

    Spark can use hash aggregation with a numeric key, but a struct requires sort aggregation,
    which takes twice as long. The pair is therefore packed whenever all rows allow it. On Parquet,
    that check is answered from row group statistics.
    """
    return update_sort_key(all_packable=updates.filter(~is_packable()).count() == 0)


def is_packable() -> Column:
    """Check whether a row's sync number and position are in range for `packed_sort_key`."""
    return col("sync_no").between(0, 2**31 - 1) & col("row_pos").between(0, 2**32 - 1)


def update_sort_key(all_packable: bool) -> Column:
    """Return the same key as `infer_update_sort_key`, using a precomputed `is_packable` check."""
    sync_no = col("sync_no")
    row_pos = col("row_pos")
    return (
        packed_sort_key(sync_no, row_pos) if all_packable else struct(sync_no, row_pos)
    )


def current_votes(updates: DataFrame) -> DataFrame:
    """Return the latest ``votes`` for each result key."""
    return updates.groupBy(RESULT_KEY).agg(
        max_by("votes", infer_update_sort_key(updates)).alias("votes")
    )


def votes_on_polling_day(
    updates: DataFrame, elections: DataFrame, cut_off: time = ELECTION_NIGHT_CUT_OFF
) -> DataFrame:
    """Return ``votes`` and ``sync_no`` for each result key as of ``cut_off`` on polling day.

    If the polling days can be broadcast, rows loaded later are filtered out as they are read.
    Otherwise, the history is pre-aggregated before any shuffle to each key's latest row per daily
    cut-off. Polling days are then joined by area, and the final step reuses that partitioning.
    """
    loaded_at = col("loaded_at")
    polling_days = elections.select(*ELECTION_KEY, "polling_day")
    load_date = loaded_at.cast("date")
    effective_date = date_add(
        load_date, (loaded_at > combine_date_time(load_date, cut_off)).cast("int")
    )
    history = updates.withColumns(
        {"counts_from": effective_date, "sent": infer_update_sort_key(updates)}
    )
    latest_aggs = max_by("votes", "sent").alias("votes"), F.max("sync_no").alias(
        "sync_no"
    )
    if fits_broadcast(polling_days):
        joined = history.join(broadcast(polling_days), ELECTION_KEY)
    else:
        daily_latest = history.groupBy(*RESULT_KEY, "counts_from").agg(
            *latest_aggs, F.max("sent").alias("sent")
        )
        area_days = salted_join(
            updates.select(AREA_KEY).distinct(), polling_days, ELECTION_KEY, ["area_id"]
        )
        joined = daily_latest.join(area_days, AREA_KEY)
    return (
        joined.filter(col("counts_from") <= col("polling_day"))
        .groupBy(RESULT_KEY)
        .agg(*latest_aggs)
    )


def filter_by_vote_type(df: DataFrame, *vote_types: int) -> DataFrame:
    """Return the rows with one of the given vote types."""
    return df.filter(col("vote_type").isin(*vote_types))


def primary_counts(results: DataFrame) -> DataFrame:
    """Return the primary results, replacing null ``votes`` with 0."""
    return filter_by_vote_type(results, VOTE_TYPE_PRIMARY).withColumn(
        "votes", zeroifnull("votes")
    )


def get_large_booth_counts(
    results: DataFrame, min_votes: int = MIN_BOOTH_VOTES
) -> DataFrame:
    """Return `primary_counts` plus ``booth_votes`` for booths totalling at least ``min_votes``."""
    booth_total = F.sum("votes").over(Window.partitionBy(BOOTH_KEY))
    counts = primary_counts(results).withColumn("booth_votes", booth_total)
    return counts.filter(col("booth_votes") >= min_votes)


def vote_type_aggregates(value_col: str = "votes") -> list[Column]:
    """Build the sums ``primary_<value_col>`` and ``tcp_<value_col>``, treating null as 0."""
    return [
        sum_where(col("vote_type") == VOTE_TYPE_PRIMARY, col(value_col)).alias(
            f"primary_{value_col}"
        ),
        sum_where(col("vote_type") == VOTE_TYPE_TCP, col(value_col)).alias(
            f"tcp_{value_col}"
        ),
    ]


def sum_votes_by(results: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return total ``primary_votes`` and ``tcp_votes`` per ``key``."""
    return results.groupBy(*key).agg(*vote_type_aggregates())
