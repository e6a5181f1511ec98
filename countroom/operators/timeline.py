"""Running totals as of each sync.

Totals are cumulative sums of per-sync deltas. Few counts change in any one sync, so most of the
history is filtered out before aggregation, and the full state at a sync is never reconstructed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    shiftright,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from countroom.functions.numbers import sums
from countroom.keys import ELECTION_KEY, SYNC_KEY
from countroom.operators.skew import salted_join, summary_join, task_count
from countroom.operators.steps import compute_vote_deltas
from countroom.operators.votes import vote_type_aggregates

# Sync numbers that differ only in this many low bits are collected into the same array.
_BLOCK_BITS = 8


def sum_gains_by(updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return ``primary_gain`` and ``tcp_gain`` per ``key`` and sync, where a count changed."""
    deltas = compute_vote_deltas(updates).filter(col("gain") != 0)
    return deltas.groupBy(*key, "sync_no").agg(*vote_type_aggregates("gain"))


def cumulative_sum(value: Column | str, key: Sequence[str]) -> Column:
    """Sum ``value`` per key up to the current sync. Expects one row per key and sync."""
    window = Window.partitionBy(*key).orderBy("sync_no")
    return zeroifnull(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0))
    )


def with_every_sync(df: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Pair each row of ``df`` with every ``sync_no`` of its election in ``updates``.

    The output is far larger than either input, so syncs are joined as arrays and exploded only
    after the rows are repartitioned by ``key`` into a fixed number of partitions.
    """
    sync_blocks = (
        updates.select(SYNC_KEY)
        .distinct()
        .groupBy(*ELECTION_KEY, shiftright("sync_no", _BLOCK_BITS).alias("block"))
        .agg(collect_list("sync_no").alias("sync_no"))
    )
    joined = salted_join(df, sync_blocks, ELECTION_KEY, spread_by=key)
    repartitioned = joined.repartition(task_count(df.sparkSession), *key, "block")
    return repartitioned.withColumn("sync_no", explode("sync_no")).drop("block")


def expand_syncs_since_first(updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Pair each ``key`` in ``updates`` with its election's syncs, starting at the key's first."""
    first_syncs = updates.groupBy(*key).agg(F.min("sync_no").alias("first_sync"))
    expanded = with_every_sync(first_syncs, updates, key)
    return expanded.filter(col("sync_no") >= col("first_sync")).select(*key, "sync_no")


def with_phase(
    df: DataFrame, order_col: Column, num_phases: int, salt_cols: Sequence[str]
) -> DataFrame:
    """Add ``phase``, the row's equal-width bin within its election's range of ``order_col``.

    ``order_col`` is numeric or a timestamp. Timestamp arithmetic is slow, so timestamp bin
    boundaries are computed once per election and each row is only compared against them.
    """
    if isinstance(df.select(order_col).schema[0].dataType, NumericType):
        order_col, start, end = (
            order_col.cast("double"),
            col("first_tick"),
            col("last_tick"),
        )
        bounds = {"first_tick": F.min(order_col), "last_tick": F.max(order_col)}
        progress = zeroifnull(try_divide(order_col - start, end - start))
        phase = least(floor(num_phases * progress), lit(num_phases - 1))
    else:
        start, end = F.min(order_col), F.max(order_col)
        bounds = {
            f"phase_{i}": when(end > start, start + (end - start) * i / num_phases)
            for i in range(num_phases)
        }
        reached_phases = (
            when(order_col >= col(name), i) for i, name in enumerate(bounds)
        )
        phase = greatest(lit(0), *reached_phases).cast("bigint")
    bounds_df = df.groupBy(ELECTION_KEY).agg(
        *(bound.alias(name) for name, bound in bounds.items())
    )
    joined = summary_join(df, bounds_df, ELECTION_KEY, salt_cols)
    return joined.select(*df.columns, phase.alias("phase"))


def compute_running_totals(
    extra_syncs: DataFrame, deltas: DataFrame, key: Sequence[str], **totals: str
) -> DataFrame:
    """Compute running totals at each sync in ``deltas`` or ``extra_syncs``.

    ``totals`` maps each output column name to the column of ``deltas`` to accumulate.
    """
    per_sync = deltas.unionByName(extra_syncs, allowMissingColumns=True)
    per_sync = per_sync.groupBy(*key, "sync_no").agg(*sums(*totals.values()))
    total_cols = (
        cumulative_sum(delta_col, key).alias(name) for name, delta_col in totals.items()
    )
    return per_sync.select(*key, "sync_no", *total_cols)
