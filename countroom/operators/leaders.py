"""Find leading candidates, ranked by two-candidate-preferred (TCP) votes only."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, desc, lead, row_number, when, zeroifnull

from countroom.keys import AREA_KEY, CANDIDATE_KEY, VOTE_TYPE_TCP
from countroom.operators.labels import with_party
from countroom.operators.votes import filter_by_vote_type, sum_votes_by


def tcp_totals(results: DataFrame) -> DataFrame:
    """Sum ``tcp_votes`` per candidate across all booths, keeping only positive totals."""
    totals = sum_votes_by(filter_by_vote_type(results, VOTE_TYPE_TCP), CANDIDATE_KEY)
    return totals.filter(col("tcp_votes") > 0).drop("primary_votes")


def is_leader() -> Column:
    """Return whether a candidate leads the area. Expects one ``tcp_votes`` row per candidate."""
    return (row_number().over(_tcp_rank_window(AREA_KEY)) == 1) & (col("tcp_votes") > 0)


def get_top_two(
    totals: DataFrame, contest_key: Sequence[str], *extra_cols: Column
) -> DataFrame:
    """Return each contest's top two candidates by ``tcp_votes``, breaking ties by lower id.

    The result has one row per contest with ``leader_id``, ``leader_votes``, ``runner_up_id``,
    ``runner_up_votes``, the margin as ``lead_votes``, and any ``extra_cols``. The leader or
    runner-up columns are null if there is no positive total at that rank.
    """
    rank_window = _tcp_rank_window(contest_key)
    has_votes = col("tcp_votes") > 0
    candidate_id = when(has_votes, col("candidate_id"))
    votes = when(has_votes, col("tcp_votes"))
    ranked = totals.select(
        *contest_key,
        *extra_cols,
        row_number().over(rank_window).alias("place"),
        candidate_id.alias("leader_id"),
        votes.alias("leader_votes"),
        lead(candidate_id).over(rank_window).alias("runner_up_id"),
        lead(votes).over(rank_window).alias("runner_up_votes"),
    )
    margin = col("leader_votes") - zeroifnull("runner_up_votes")
    return (
        ranked.filter(col("place") == 1).drop("place").withColumn("lead_votes", margin)
    )


def get_area_leads(results: DataFrame) -> DataFrame:
    """Apply `get_top_two` to the totals across all booths, for each area that has a leader."""
    return get_top_two(tcp_totals(results), AREA_KEY)


def get_leading_parties(results: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the leading candidate's ``party`` for each area that has a leader."""
    leaders = get_area_leads(results).select(
        *AREA_KEY, col("leader_id").alias("candidate_id")
    )
    return with_party(leaders, candidates).select(*AREA_KEY, "party")


def _tcp_rank_window(contest_key: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*contest_key).orderBy(desc("tcp_votes"), "candidate_id")
