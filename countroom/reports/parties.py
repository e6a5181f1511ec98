"""First-preference results by party. Candidates without a known party are grouped under ''."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, when

from countroom.functions.numbers import safe_divide, sums
from countroom.keys import AREA_KEY, CANDIDATE_KEY, ELECTION_KEY
from countroom.operators.labels import with_booth_type, with_party
from countroom.operators.votes import (
    MIN_BOOTH_VOTES,
    primary_counts,
    get_large_booth_counts,
)
from countroom.sources.election_data import ElectionData


def party_vote_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each party's votes and vote share per area, per election and across all elections."""
    data = ElectionData(spark, data_dir)
    return roll_up_parties(data.results, data.candidates)


def booth_type_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each party's vote share by booth type (ordinary, early, postal, etc.)."""
    data = ElectionData(spark, data_dir)
    return share_by_booth_type(data.results, data.booths, data.candidates)


def party_top_booths(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return each party's top booths by vote share in each election."""
    data = ElectionData(spark, data_dir)
    return find_top_booths(data.results, data.candidates, top)


def roll_up_parties(results: DataFrame, candidates: DataFrame) -> DataFrame:
    """Sum party votes at the ``area``, ``election`` and ``all`` levels; rolled-up IDs are null."""
    totals = with_party(
        primary_counts(results).groupBy(CANDIDATE_KEY).agg(*sums("votes")), candidates
    )
    grouped = totals.groupingSets(
        [[*AREA_KEY, "party"], [*ELECTION_KEY, "party"], ["party"]], *AREA_KEY, "party"
    )
    level = (
        when(col("area_id").isNotNull(), "area")
        .when(col("election_id").isNotNull(), "election")
        .otherwise("all")
    )
    share = safe_divide("votes", F.sum("votes").over(Window.partitionBy(AREA_KEY)))
    return grouped.agg(*sums("votes"), count("*").alias("candidate_count")).select(
        level.alias("level"), "*", share.alias("share")
    )


def share_by_booth_type(
    results: DataFrame, booths: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Sum party votes per booth type, with shares of the booth type total and the party total."""
    labelled = with_party(with_booth_type(primary_counts(results), booths), candidates)
    totals = labelled.groupBy(*ELECTION_KEY, "booth_type", "party").agg(*sums("votes"))
    booth_type_total = F.sum("votes").over(
        Window.partitionBy(*ELECTION_KEY, "booth_type")
    )
    party_total = F.sum("votes").over(Window.partitionBy(*ELECTION_KEY, "party"))
    return totals.withColumns(
        {
            "type_share": safe_divide("votes", booth_type_total),
            "party_share": safe_divide("votes", party_total),
        }
    )


def find_top_booths(
    results: DataFrame,
    candidates: DataFrame,
    top: int = 10,
    min_votes: int = MIN_BOOTH_VOTES,
) -> DataFrame:
    """Return each party's ``top`` booths by vote share, among those with at least ``min_votes``."""
    shares = (
        with_party(get_large_booth_counts(results, min_votes), candidates)
        .filter(col("party") != "")
        .groupBy(*ELECTION_KEY, "party", "area_id", "booth_id", "booth_votes")
        .agg(*sums("votes"))
        .filter(col("votes") > 0)
        .withColumn("share", col("votes") / col("booth_votes"))
    )
    # Spark applies the top-N limit per task before the shuffle, so this scales to large elections.
    rank_window = Window.partitionBy(*ELECTION_KEY, "party").orderBy(
        desc("share"), desc("votes"), "area_id", "booth_id"
    )
    rank = row_number().over(rank_window).alias("booth_rank")
    ranked = shares.select(
        *ELECTION_KEY, "party", rank, "area_id", "booth_id", "votes", "share"
    )
    return ranked.filter(col("booth_rank") <= top)
