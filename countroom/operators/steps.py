"""Compute vote deltas between successive syncs of each result key.

The history is by far the largest table, and sorting all of it by key would dominate the cost.
Before the shuffle, eight consecutive syncs of a key are therefore packed into one row with a
slot per sync, which also deduplicates rows. Only these blocks are shuffled and sorted, and
they are exploded again before the next aggregation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_get,
    col,
    explode,
    expr,
    get,
    lag,
    lit,
    max_by,
    when,
    zeroifnull,
)

from countroom.keys import RESULT_KEY

_SLOTS_PER_BLOCK = 8


def compute_vote_deltas(updates: DataFrame) -> DataFrame:
    """Return one row per result key and sync containing it, with that sync's final ``votes``.

    Also adds ``previous_sync_no``, ``previous_votes``, the vote delta ``gain`` (treating null as
    0), and ``sends_left``, the number of syncs containing the key from this one onwards.
    Spark optimizes away the sort if none of these columns is used.
    """
    slot_mask, slot = col("sent"), col("slot")
    key_window = Window.partitionBy(RESULT_KEY).orderBy("first_sync")
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = key_window.rowsBetween(Window.unboundedPreceding, 0)
    sync_count = F.sum(bit_count(slot_mask))
    last_sync_no, last_votes = _last_set_slot(slot_mask)
    blocks = _pack_sync_blocks(updates).withColumns(
        {
            "carried_sync_no": lag(last_sync_no).over(key_window),
            "carried_votes": lag(last_votes).over(key_window),
            "later_sends": sync_count.over(full_window)
            - sync_count.over(running_window),
        }
    )

    slots = blocks.withColumn("slot", explode(lit(list(range(_SLOTS_PER_BLOCK)))))
    preceding_mask = expr("sent & (shiftleft(1, slot) - 1)")
    in_block_sync_no, in_block_votes = _last_set_slot(preceding_mask)
    previous_sync_no = when(preceding_mask > 0, in_block_sync_no).otherwise(
        col("carried_sync_no")
    )
    previous_votes = when(preceding_mask > 0, in_block_votes).otherwise(
        col("carried_votes")
    )
    unpacked = slots.filter(bit_get(slot_mask, slot) == 1).select(
        *RESULT_KEY,
        (col("first_sync") + slot).alias("sync_no"),
        get("values", slot).alias("votes"),
        previous_sync_no.alias("previous_sync_no"),
        previous_votes.alias("previous_votes"),
        (bit_count(slot_mask - preceding_mask) + col("later_sends")).alias(
            "sends_left"
        ),
    )
    delta = zeroifnull("votes").cast("bigint") - zeroifnull("previous_votes")
    return unpacked.withColumn("gain", delta)


def _pack_sync_blocks(updates: DataFrame) -> DataFrame:
    """Pack each key's updates into blocks of consecutive syncs starting at ``first_sync``.

    ``values`` holds the latest count in each slot, and ``sent`` is a bitmask of the slots in use.
    """
    slot = col("slot")
    latest_per_slot = (
        max_by("votes", when(slot == index, col("row_pos")))
        for index in range(_SLOTS_PER_BLOCK)
    )
    return (
        updates.withColumn(
            "slot", col("sync_no").bitwiseAND(_SLOTS_PER_BLOCK - 1).cast("int")
        )
        .groupBy(*RESULT_KEY, (col("sync_no") - slot).alias("first_sync"))
        .agg(
            array(*latest_per_slot).alias("values"),
            expr("bit_or(shiftleft(1, slot)) AS sent"),
        )
    )


def _last_set_slot(slot_mask: Column) -> tuple[Column, Column]:
    """Return the sync number and value for the highest set bit in ``slot_mask``."""
    highest_slot = sum(
        (slot_mask >= 2**index).cast("int") for index in range(1, _SLOTS_PER_BLOCK)
    )
    return col("first_sync") + highest_slot, get("values", highest_slot)
