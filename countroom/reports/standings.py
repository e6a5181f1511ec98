"""Current standings for candidates, areas and seats."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, every, rank, when

from countroom.functions.numbers import safe_divide, sums
from countroom.functions.text import normalize_code, null_to_empty
from countroom.keys import AREA_KEY, BOOTH_KEY, CANDIDATE_KEY, ELECTION_KEY
from countroom.operators.labels import key_by_candidate_id
from countroom.operators.leaders import get_area_leads, get_top_two, get_leading_parties
from countroom.operators.ordering import with_row_number
from countroom.operators.skew import salted_join
from countroom.operators.votes import sum_votes_by
from countroom.scratch import materialize
from countroom.sources.election_data import ElectionData


def candidate_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's vote totals across booths, with primary share and rank in the area."""
    data = ElectionData(spark, data_dir)
    return rank_candidates(data.results, data.candidates)


def area_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's leader and runner-up, ranked by ascending margin within each election."""
    return rank_margins(ElectionData(spark, data_dir).results)


def seat_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of seats each party has won or leads in, and whether it has a majority."""
    data = ElectionData(spark, data_dir)
    return tally_seats(data.results, data.areas, data.candidates)


def preference_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each finalist's preference gain and whether it overturned a primary vote deficit."""
    return measure_preference_gains(ElectionData(spark, data_dir).results)


def rank_candidates(results: DataFrame, candidates: DataFrame) -> DataFrame:
    """Rank all candidates with results, known or not, by primary votes per area. Ties share a rank."""
    area_window = Window.partitionBy(AREA_KEY)
    labelled_totals = sum_votes_by(results, CANDIDATE_KEY).join(
        key_by_candidate_id(candidates, "ballot_name", "party"), CANDIDATE_KEY, "left"
    )
    return labelled_totals.select(
        *CANDIDATE_KEY,
        "ballot_name",
        "party",
        "primary_votes",
        "tcp_votes",
        safe_divide("primary_votes", F.sum("primary_votes").over(area_window)).alias(
            "primary_share"
        ),
        rank().over(area_window.orderBy(desc("primary_votes"))).alias("primary_rank"),
    )


def rank_margins(results: DataFrame) -> DataFrame:
    """Rank areas by margin, including only those where at least two candidates have TCP votes."""
    contested_areas = materialize(
        get_area_leads(results).filter(col("runner_up_id").isNotNull())
    )
    ranked = with_row_number(
        contested_areas, ELECTION_KEY, ["lead_votes", "area_id"], "closeness_rank"
    )
    pair_votes = col("leader_votes") + col("runner_up_votes")
    return ranked.select(
        *AREA_KEY,
        "leader_id",
        "leader_votes",
        "runner_up_id",
        "runner_up_votes",
        col("lead_votes").alias("margin_votes"),
        safe_divide("leader_votes", pair_votes).alias("leader_share"),
        col("closeness_rank").cast("int"),
    )


def tally_seats(
    results: DataFrame, areas: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Count seats per party, using the declared party if declared and the leading party otherwise."""
    is_declared = null_to_empty("declared_name") != ""
    seat_party = when(is_declared, normalize_code("declared_party")).otherwise(
        col("party")
    )
    # Unassigned seats are grouped under a null party, so they still count towards the seat total.
    seat_counts = (
        areas.join(get_leading_parties(results, candidates), AREA_KEY, "left")
        .groupBy(*ELECTION_KEY, seat_party.alias("party"))
        .agg(
            count_if(is_declared).alias("declared_seats"),
            count_if(~is_declared).alias("leading_seats"),
            count("*").alias("seats"),
        )
    )
    total_seats = F.sum("seats").over(Window.partitionBy(ELECTION_KEY))
    return seat_counts.withColumn("majority", 2 * col("seats") > total_seats).dropna(
        subset="party"
    )


def measure_preference_gains(results: DataFrame) -> DataFrame:
    """Compare finalists' TCP and primary votes at booths where exactly those two have TCP votes."""
    counts = materialize(sum_votes_by(results, [*BOOTH_KEY, "candidate_id"]))
    finalist_pairs = get_top_two(
        counts.groupBy(CANDIDATE_KEY).agg(*sums("tcp_votes")), AREA_KEY
    ).dropna()

    booth_window = Window.partitionBy(BOOTH_KEY)
    is_finalist = col("candidate_id").isin(col("leader_id"), col("runner_up_id"))
    counts_with_totals = counts.withColumn(
        "booth_votes", F.sum("primary_votes").over(booth_window)
    )
    finalist_counts = (
        salted_join(
            counts_with_totals.filter(col("tcp_votes") > 0),
            finalist_pairs,
            AREA_KEY,
            ["booth_id"],
        )
        .withColumn(
            "is_pair",
            every(is_finalist).over(booth_window)
            & (count("*").over(booth_window) == 2),
        )
        .filter("is_pair")
    )
    finalist_totals = finalist_counts.groupBy(CANDIDATE_KEY).agg(
        *sums("primary_votes", "tcp_votes", "booth_votes")
    )

    primary = col("primary_votes")
    tcp = col("tcp_votes")
    area_window = Window.partitionBy(AREA_KEY)
    pair_primary = F.sum(primary).over(area_window)
    pair_tcp = F.sum(tcp).over(area_window)
    return finalist_totals.select(
        *CANDIDATE_KEY,
        primary,
        tcp,
        (tcp - primary).alias("gained"),
        safe_divide(tcp - primary, col("booth_votes") - pair_primary).alias(
            "flow_share"
        ),
        ((2 * primary < pair_primary) & (2 * tcp > pair_tcp)).alias("from_behind"),
    )
