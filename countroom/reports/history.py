"""Reports on how vote counts changed across syncs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    explode,
    lag,
    lead,
    sequence,
    when,
)

from countroom.functions.numbers import safe_divide
from countroom.functions.times import seconds_between
from countroom.keys import (
    AREA_KEY,
    BOOTH_KEY,
    CANDIDATE_KEY,
    ELECTION_KEY,
    VOTE_TYPE_PRIMARY,
    RESULT_KEY,
    SYNC_KEY,
    VOTE_TYPE_TCP,
)
from countroom.operators.leaders import get_top_two
from countroom.operators.ordering import running_sum, with_preceding_aggregates
from countroom.operators.skew import salted_join, sparse_left_join
from countroom.operators.steps import compute_vote_deltas
from countroom.operators.timeline import (
    expand_syncs_since_first,
    sum_gains_by,
    cumulative_sum,
    compute_running_totals,
)
from countroom.operators.votes import filter_by_vote_type
from countroom.scratch import materialize
from countroom.sources.election_data import ElectionData


def sync_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the results each sync inserted, raised, lowered, filled, withdrew or left unchanged."""
    return count_changes(ElectionData(spark, data_dir).vote_updates)


def count_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each area's counting progress per sync, since the stored percentage goes stale."""
    data = ElectionData(spark, data_dir)
    return trace_progress(data.vote_updates, data.areas)


def lead_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sync at which an area's leading candidate changed."""
    return find_lead_changes(ElectionData(spark, data_dir).vote_updates)


def booth_report_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booth's first report time per vote type, and its reporting order."""
    return get_booth_report_times(ElectionData(spark, data_dir).vote_updates)


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts overwritten by an older snapshot that arrived out of order."""
    data = ElectionData(spark, data_dir)
    return find_stale_overwrites(data.vote_updates, data.syncs)


def count_changes(updates: DataFrame) -> DataFrame:
    """Count each sync's keys by change type, relative to their previous values."""
    old_votes = col("previous_votes")
    new_votes = col("votes")
    has_previous = col("previous_sync_no").isNotNull()
    change_conditions = {
        "inserted": ~has_previous,
        "raised": new_votes > old_votes,
        "lowered": new_votes < old_votes,
        "filled": has_previous & old_votes.isNull() & new_votes.isNotNull(),
        "withdrawn": old_votes.isNotNull() & new_votes.isNull(),
        "unchanged": has_previous & new_votes.eqNullSafe(old_votes),
    }
    counts = (
        count_if(condition).alias(name) for name, condition in change_conditions.items()
    )
    return (
        compute_vote_deltas(updates)
        .groupBy(SYNC_KEY)
        .agg(count("*").alias("sent_keys"), *counts)
    )


def trace_progress(updates: DataFrame, areas: DataFrame) -> DataFrame:
    """Return running totals per area and sync of its election, even for syncs omitting the area."""
    primary_after = cumulative_sum("primary_gain", BOOTH_KEY)
    primary_before = primary_after - col("primary_gain")
    deltas = sum_gains_by(updates, BOOTH_KEY).withColumn(
        "reporting_gain",
        (primary_after > 0).cast("int") - (primary_before > 0).cast("int"),
    )
    progress = compute_running_totals(
        expand_syncs_since_first(updates, AREA_KEY),
        deltas,
        AREA_KEY,
        primary_votes="primary_gain",
        tcp_votes="tcp_gain",
        booths_reporting="reporting_gain",
    )
    return (
        progress.join(areas.select(*AREA_KEY, "enrolment"), AREA_KEY, "left")
        .withColumn(
            "percent_counted", safe_divide(100 * col("primary_votes"), "enrolment")
        )
        .drop("enrolment")
    )


def find_lead_changes(updates: DataFrame) -> DataFrame:
    """Find changes of leader per area, ignoring the initial lead and syncs with no leader."""
    # A step is a sync that changed one of an area's totals. Each candidate's total is
    # forward-filled from the step that set it to the step before their next change.
    area_window = Window.partitionBy(AREA_KEY)
    deltas = sum_gains_by(filter_by_vote_type(updates, VOTE_TYPE_TCP), CANDIDATE_KEY)
    steps = deltas.withColumn("step", dense_rank().over(area_window.orderBy("sync_no")))
    next_step = lead("step").over(Window.partitionBy(CANDIDATE_KEY).orderBy("sync_no"))
    periods = steps.withColumns(
        {
            "tcp_votes": cumulative_sum("tcp_gain", CANDIDATE_KEY),
            "last_step": coalesce(next_step - 1, F.max("step").over(area_window)),
        }
    )
    standings = periods.withColumn(
        "step", explode(sequence("step", "last_step"))
    ).withColumn(
        "sync_no", F.max("sync_no").over(Window.partitionBy(*AREA_KEY, "step"))
    )
    leaders = get_top_two(
        standings.filter(col("tcp_votes") > 0), [*AREA_KEY, "sync_no"]
    ).select(
        *AREA_KEY,
        "sync_no",
        lag("leader_id").over(area_window.orderBy("sync_no")).alias("old_leader_id"),
        col("leader_id").alias("new_leader_id"),
        "lead_votes",
    )
    return leaders.filter(col("old_leader_id") != col("new_leader_id"))


def get_booth_report_times(updates: DataFrame) -> DataFrame:
    """Return when each booth first sent a positive count, even if it was later withdrawn."""
    first_report_aggs = (
        F.min(
            when((col("vote_type") == vote_type) & (col("votes") > 0), col("loaded_at"))
        )
        for vote_type in (VOTE_TYPE_PRIMARY, VOTE_TYPE_TCP)
    )
    booths = materialize(
        updates.groupBy(BOOTH_KEY)
        .agg(*first_report_aggs)
        .toDF(*BOOTH_KEY, "primary_at", "tcp_at")
    )

    # Rank distinct timestamps, since booths that report at the same time share a rank.
    timestamp_key = [*ELECTION_KEY, "primary_at"]
    timestamp_counts = booths.dropna(subset="primary_at").groupBy(timestamp_key).count()
    timestamp_counts = with_preceding_aggregates(
        timestamp_counts,
        ELECTION_KEY,
        ["primary_at"],
        earlier=running_sum(col("count")),
    )
    return sparse_left_join(booths, timestamp_counts, timestamp_key, BOOTH_KEY).select(
        *booths.columns,
        seconds_between(col("primary_at"), col("tcp_at")).alias("tcp_lag_seconds"),
        (col("earlier") + 1).alias("report_order"),
    )


def find_stale_overwrites(updates: DataFrame, syncs: DataFrame) -> DataFrame:
    """Find changes made by a sync whose feed timestamp precedes that of the sync it overwrote."""
    sync_times = syncs.select(*SYNC_KEY, "updated")
    previous_sync_times = sync_times.toDF(
        *ELECTION_KEY, "previous_sync_no", "previous_updated"
    )
    changes = compute_vote_deltas(updates).filter(
        ~col("votes").eqNullSafe(col("previous_votes"))
    )
    timestamped_changes = salted_join(changes, sync_times, SYNC_KEY, BOOTH_KEY)
    return (
        salted_join(
            timestamped_changes,
            previous_sync_times,
            [*ELECTION_KEY, "previous_sync_no"],
            BOOTH_KEY,
        )
        .filter(col("updated") < col("previous_updated"))
        .select(
            *RESULT_KEY,
            "sync_no",
            "previous_sync_no",
            col("previous_votes").alias("old_votes"),
            col("votes").alias("new_votes"),
            seconds_between(col("updated"), col("previous_updated")).alias(
                "seconds_older"
            ),
        )
    )
