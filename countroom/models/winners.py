"""Predict each candidate's win probability from a partial count."""

from collections.abc import Sequence
from datetime import time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    lead,
    lit,
    when,
    zeroifnull,
)

from countroom.functions.numbers import safe_divide
from countroom.functions.parties import MAIN_PARTIES
from countroom.functions.text import normalize_code
from countroom.keys import AREA_KEY, BALLOT_KEY, CANDIDATE_KEY
from countroom.models.fitting import fit_logistic_regression, is_holdout
from countroom.operators.labels import key_by_candidate_id
from countroom.operators.votes import (
    ELECTION_NIGHT_CUT_OFF,
    sum_votes_by,
    votes_on_polling_day,
)
from countroom.reports.reconciliation import match_declared_candidates
from countroom.scratch import materialize
from countroom.sources.election_data import ElectionData


def early_winner_model(
    spark: SparkSession, data_dir: str, cut_off: time = ELECTION_NIGHT_CUT_OFF
) -> DataFrame:
    """Return each candidate's win probability as of election night, for areas since declared."""
    data = ElectionData(spark, data_dir)
    early_votes = votes_on_polling_day(data.vote_updates, data.elections, cut_off)
    return predict_winners(early_votes, data.areas, data.candidates)


def predict_winners(
    early_votes: DataFrame, areas: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return one prediction per candidate in each declared area with primary votes by the cut-off."""
    winners = match_declared_candidates(areas, candidates).dropna(subset="declared_id")
    early_share = safe_divide(
        "primary_votes", F.sum("primary_votes").over(Window.partitionBy(AREA_KEY))
    )
    candidate_votes = (
        key_by_candidate_id(candidates, "ballot_position", "party", "sitting")
        .join(sum_votes_by(early_votes, CANDIDATE_KEY), CANDIDATE_KEY, "left")
        .fillna(0, ["primary_votes", "tcp_votes"])
        .join(winners, AREA_KEY)
        .withColumns(
            {
                "held_out": is_holdout(),
                "won": col("ballot_position") == col("declared_id"),
                "early_share": early_share,
            }
        )
        .dropna(subset="early_share")
    )
    probabilities = with_win_probability(candidate_votes, AREA_KEY)
    return probabilities.select(
        *BALLOT_KEY, "held_out", "won", "early_share", "probability"
    )


def with_win_probability(
    candidate_votes: DataFrame,
    contest_key: Sequence[str],
    extra_features: Sequence[Column] = (),
) -> DataFrame:
    """Add a ``probability`` of winning that sums to 1 over the candidates of each contest.

    ``candidate_votes`` must have ``primary_votes``, ``tcp_votes``, ``party``, ``sitting``,
    ``held_out`` and ``won`` (null where unknown). ``extra_features`` may reference these columns
    and those from `build_candidate_features`. With no training data, probabilities are
    proportional to primary votes.
    """
    features = build_candidate_features(contest_key)
    candidate_votes = materialize(candidate_votes.withColumns(features))
    training = candidate_votes.filter(~col("held_out")).dropna(subset="won")
    fitted = fit_logistic_regression(
        training, [*map(col, features), *extra_features], col("won")
    )
    score = greatest("primary_votes", lit(1)) if fitted is None else fitted
    total_score = F.sum("probability").over(Window.partitionBy(*contest_key))
    scored = candidate_votes.withColumn("probability", score)
    return scored.withColumn("probability", col("probability") / total_score).drop(
        *features
    )


def build_candidate_features(contest_key: Sequence[str]) -> dict[str, Column]:
    """Build feature columns from a candidate's current vote counts and ballot details."""
    contest_window = Window.partitionBy(*contest_key)
    party = normalize_code("party")

    def lead_margin(vote_column: str) -> Column:
        """Return the lead over the top opponent as a share of all votes; negative if behind."""
        rank_window = contest_window.orderBy(desc(vote_column))
        max_preceding = F.max(vote_column).over(
            rank_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        opponent_votes = coalesce(
            max_preceding, lead(vote_column).over(rank_window), lit(0)
        )
        return zeroifnull(
            safe_divide(
                col(vote_column) - opponent_votes,
                F.sum(vote_column).over(contest_window),
            )
        )

    def party_share(code: str) -> Column:
        votes = F.sum(when(party == code, col("primary_votes"))).over(contest_window)
        return safe_divide(votes, F.sum("primary_votes").over(contest_window))

    # Each minor party's preferences help one of the two main parties and hurt the other.
    first_party, second_party = MAIN_PARTIES.tcp
    party_sign = (
        when(party == first_party, 1).when(party == second_party, -1).otherwise(0)
    )
    minor_parties = [
        code for code in MAIN_PARTIES.primary if code not in MAIN_PARTIES.tcp
    ]
    return {
        "primary_lead": lead_margin("primary_votes"),
        "tcp_lead": lead_margin("tcp_votes"),
        "is_sitting": normalize_code("sitting") == "TRUE",
        "is_main_party": party_sign != 0,
        **{
            f"help_from_{code.lower()}": party_sign * party_share(code)
            for code in minor_parties
        },
    }
