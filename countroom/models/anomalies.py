"""Detect anomalous vote counts with a model trained on past corrections.

A report is a count changed by a sync, including changes to zero or null. Labels come only from
later counts for the same key: a report was wrong if its increase or decrease was later reversed.
This excludes booths that simply count more ballots, and recounts for a different TCP pair. The
model is trained on earlier elections and uses point-in-time features to avoid data leakage.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    first,
    greatest,
    lag,
    last,
    lit,
    log,
    log1p,
    percentile,
    sqrt,
    unix_date,
    when,
)

from countroom.functions.numbers import sums
from countroom.functions.parties import MAIN_PARTIES
from countroom.keys import (
    AREA_KEY,
    BOOTH_KEY,
    CANDIDATE_KEY,
    ELECTION_KEY,
    RESULT_KEY,
    SYNC_KEY,
    VOTE_TYPE_TCP,
)
from countroom.models.fitting import NUM_FOLDS, fit_logistic_regression, logistic
from countroom.operators.labels import with_booth_type, with_party
from countroom.operators.ordering import with_row_number
from countroom.operators.skew import (
    reuse_area_partitioning,
    salted_join,
    task_count,
    tune_partitions_for,
)
from countroom.operators.steps import compute_vote_deltas
from countroom.scratch import materialize, materialize_and_clean_up
from countroom.sources.election_data import ElectionData

# A correction is material if it meets both the vote difference and the log ratio threshold.
MATERIAL_VOTES = 10
MATERIAL_LOG_RATIO = 0.25

ORDINARY_BOOTH = "PB"


def count_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reported count with its error probability and recheck rank.

    ``recheck_rank`` starts at 1 within each sync. ``corrected`` is the observed label, and is null
    if no later sync has confirmed or replaced the report.
    """
    data = ElectionData(spark, data_dir)
    return score_reports(
        data.vote_updates, data.booths, data.candidates, data.elections
    )


def assign_holdout_elections(elections: DataFrame, updates: DataFrame) -> DataFrame:
    """Return elections with votes, flagging the latest 20% and undated ones as ``held_out``."""
    elections_with_votes = (
        updates.select(ELECTION_KEY).distinct().join(elections, ELECTION_KEY, "left")
    )
    elections_with_votes = materialize(
        elections_with_votes.select(
            *ELECTION_KEY, unix_date("polling_day").alias("day")
        )
    )
    training_cut_off = elections_with_votes.agg(
        percentile("day", 1 - 1 / NUM_FOLDS)
    ).scalar()
    held_out = coalesce(col("day") > training_cut_off, lit(True))
    return elections_with_votes.select(*ELECTION_KEY, held_out.alias("held_out"))


def score_reports(
    updates: DataFrame, booths: DataFrame, candidates: DataFrame, elections: DataFrame
) -> DataFrame:
    """Train a correction classifier on elections that are not ``held_out``; score all reports."""
    with tune_partitions_for(updates):
        return materialize_and_clean_up(
            lambda: _rank_reports(updates, booths, candidates, elections)
        )


def _rank_reports(
    updates: DataFrame, booths: DataFrame, candidates: DataFrame, elections: DataFrame
) -> DataFrame:
    reports = _with_correction_history(
        _repartition_by_area(_build_report_features(updates))
    )
    # Spark badly underestimates the size of these tables after column pruning and would broadcast
    # them. With a shuffle hash join, each task holds only the rows for its own areas.
    booths, candidates = (df.hint("shuffle_hash") for df in (booths, candidates))
    reports = with_booth_type(with_party(reports, candidates), booths)
    holdout_flags = assign_holdout_elections(elections, updates)
    with reuse_area_partitioning(updates.sparkSession):
        reports = materialize(
            salted_join(reports, holdout_flags, ELECTION_KEY, BOOTH_KEY)
        )

    votes = col("count")
    booth_votes = col("booth_votes")
    is_decrease = votes < col("previous_count")
    log_odds_ratio = col("surprise")
    log_odds_ratio_change = F.abs(log_odds_ratio - col("previous_surprise"))
    vote_type_mismatch = F.abs(log(booth_votes) - log("other_type_votes"))
    is_tcp = col("vote_type") == VOTE_TYPE_TCP
    features = [
        greatest(log_odds_ratio, lit(0.0)),
        greatest(-log_odds_ratio, lit(0.0)),
        sqrt(F.abs(log_odds_ratio)),
        sqrt(log_odds_ratio_change),
        col("previous_surprise").isNull(),
        is_decrease,
        is_decrease & is_tcp,
        votes == 0,
        col("votes").isNull(),
        col("votes").isNull() & (booth_votes > 0),
        col("is_return"),
        sqrt(vote_type_mismatch),
        vote_type_mismatch.isNull(),
        log(votes),
        log(booth_votes),
        is_tcp,
        when(is_tcp, F.abs(log_odds_ratio)),
        col("booth_type") == ORDINARY_BOOTH,
        col("party").isin(*MAIN_PARTIES.tcp),
    ]
    train_df = reports.filter(~col("held_out")).dropna(subset="corrected")
    probability = fit_logistic_regression(train_df, features, col("corrected"))
    score = (
        logistic(F.abs(log_odds_ratio)) * 2 - 1 if probability is None else probability
    )

    scored_reports = reports.select(
        *RESULT_KEY,
        "sync_no",
        "votes",
        "previous_votes",
        "held_out",
        "corrected",
        score.alias("score"),
    ).withColumn("urgency", -col("score"))
    sort_columns = ["urgency", "area_id", "booth_id", "candidate_id", "vote_type"]
    return with_row_number(scored_reports, SYNC_KEY, sort_columns, "recheck_rank").drop(
        "urgency"
    )


def _build_report_features(updates: DataFrame) -> DataFrame:
    """Return each report with its booth totals and ``surprise``, as of the report's sync.

    ``count`` is the vote count with null as 0. ``surprise`` is the log odds ratio of the
    candidate's share at this booth versus the rest of the area, or 0 if either side has no votes.
    """
    votes = col("count")
    previous_count = col("previous_count")
    vote_history = compute_vote_deltas(_repartition_by_area(updates)).select(
        *RESULT_KEY,
        "sync_no",
        "votes",
        "previous_votes",
        greatest("votes", lit(0)).alias("count"),
        greatest("previous_votes", lit(0)).alias("previous_count"),
        (col("sends_left") > 1).alias("is_followed"),
    )
    vote_history = materialize(vote_history.filter((votes > 0) | (previous_count > 0)))

    booth_votes = F.sum(votes).over(
        Window.partitionBy(*BOOTH_KEY, "sync_no", "vote_type")
    )
    all_type_votes = F.sum(votes).over(Window.partitionBy(*BOOTH_KEY, "sync_no"))
    # Both windows' partition keys include the booth key, so they can share one shuffle.
    reports = (
        vote_history.repartition(*BOOTH_KEY)
        .withColumns(
            {
                "booth_votes": booth_votes,
                "other_type_votes": all_type_votes - booth_votes,
            }
        )
        .filter(votes != previous_count)
    )

    join_key = [*CANDIDATE_KEY, "vote_type", "sync_no"]
    area_votes = F.sum(votes).over(
        Window.partitionBy(*AREA_KEY, "vote_type", "sync_no")
    )
    totals = (
        vote_history.groupBy(join_key)
        .agg(*sums("count"))
        .select(
            *join_key, votes.alias("candidate_votes"), area_votes.alias("area_votes")
        )
    )
    other_booth_votes = col("area_votes") - col("booth_votes")
    booth_log_odds = _log_odds(votes, col("booth_votes"))
    baseline_log_odds = _log_odds(col("candidate_votes") - votes, other_booth_votes)
    log_odds_ratio = when(
        (other_booth_votes > 0) & (votes > 0), booth_log_odds - baseline_log_odds
    ).otherwise(0.0)
    return reports.join(totals, join_key).withColumn("surprise", log_odds_ratio)


def _with_correction_history(reports: DataFrame) -> DataFrame:
    """Add lag features from a key's earlier reports and the ``corrected`` label from later ones."""
    votes = col("count")
    log_odds_ratio = col("surprise")
    history_window = Window.partitionBy(RESULT_KEY).orderBy("sync_no")
    descending_window = Window.partitionBy(RESULT_KEY).orderBy(desc("sync_no"))
    lookahead_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)

    def is_corrected_by(later_count: Column) -> Column:
        return (
            (F.abs(later_count - votes) >= MATERIAL_VOTES)
            & (F.abs(log1p(later_count) - log1p(votes)) >= MATERIAL_LOG_RATIO)
            & ((later_count < votes) == (col("previous_count") < votes))
        )

    # Check both the next and the final count, so a later error is not labelled as a correction.
    final_count, next_count = (
        agg_func(when(votes > 0, votes), ignorenulls=True).over(lookahead_window)
        for agg_func in (first, last)
    )
    corrected = coalesce(
        is_corrected_by(next_count) & is_corrected_by(final_count), lit(False)
    )
    return reports.withColumns(
        {
            "corrected": when(col("is_followed"), corrected),
            "previous_surprise": lag(log_odds_ratio).over(history_window),
            # Reverting to the value from two reports ago is usually a correction, not an error.
            "is_return": votes == lag(votes, 2).over(history_window),
        }
    )


def _repartition_by_area(rows: DataFrame) -> DataFrame:
    """Co-locate each area's rows so partition contents do not depend on the input file layout."""
    return rows.repartition(task_count(rows.sparkSession), *AREA_KEY)


def _log_odds(votes: Column, total: Column) -> Column:
    """Return the log odds of a vote share, with additive smoothing of 0.5 to keep it finite."""
    return log((votes + 0.5) / (total - votes + 0.5))
