"""Sync numbering and feed health reports derived from the sync log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when, zeroifnull

from countroom.functions.times import seconds_between
from countroom.keys import ELECTION_KEY, SYNC_KEY
from countroom.operators.ordering import running_max, with_preceding_aggregates
from countroom.sources.election_data import ElectionData


def next_sync_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sync number to assign to each election's next download."""
    data = ElectionData(spark, data_dir)
    return get_next_sync_numbers(data.elections, data.syncs)


def sync_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sync's load delay, polling interval and status (e.g. fresh, repeat or stale)."""
    return assess_syncs(ElectionData(spark, data_dir).syncs)


def get_next_sync_numbers(elections: DataFrame, syncs: DataFrame) -> DataFrame:
    """Compute ``next_sync`` as the sync count plus one; after sequence gaps it may be ``already_used``."""
    next_syncs = elections.join(
        syncs.groupBy(ELECTION_KEY).count(), ELECTION_KEY, "left"
    ).select(*ELECTION_KEY, (zeroifnull("count") + 1).alias("next_sync"))
    existing_syncs = syncs.select(*SYNC_KEY, lit(True)).toDF(
        *next_syncs.columns, "already_used"
    )
    return next_syncs.join(existing_syncs, next_syncs.columns, "left").fillna(
        {"already_used": False}
    )


def assess_syncs(syncs: DataFrame) -> DataFrame:
    """Compare each sync with the previous sync and the high watermark of earlier feed timestamps."""
    updated = col("updated")
    loaded_at = col("loaded_at")
    high_watermark = col("newest_before")
    syncs_with_previous = with_preceding_aggregates(
        syncs.select(*SYNC_KEY, updated, loaded_at),
        ELECTION_KEY,
        ["sync_no"],
        newest_before=running_max(updated),
        previous=running_max(struct("sync_no", loaded_at)),
    )
    status = (
        when(updated.isNull(), "unknown")
        .when(high_watermark.isNull(), "first")
        .when(updated > high_watermark, "fresh")
        .when(updated == high_watermark, "repeat")
        .otherwise("stale")
    )
    return syncs_with_previous.select(
        *SYNC_KEY,
        status.alias("status"),
        seconds_between(updated, loaded_at).alias("delay_seconds"),
        seconds_between(col("previous.loaded_at"), loaded_at).alias("gap_seconds"),
        (col("sync_no") - col("previous.sync_no") - 1).alias("missing_before"),
    )
