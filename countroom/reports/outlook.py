"""Reports on undecided seats, swings and seat-vote disproportionality."""

from datetime import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    first,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    when,
    zeroifnull,
)

from countroom.functions.numbers import safe_divide, sum_where, sums
from countroom.functions.text import null_to_empty
from countroom.keys import AREA_KEY, BOOTH_KEY, CANDIDATE_KEY, ELECTION_KEY
from countroom.operators.details import get_latest_booth_details
from countroom.operators.labels import with_party
from countroom.operators.leaders import get_area_leads, is_leader, tcp_totals
from countroom.operators.votes import (
    ELECTION_NIGHT_CUT_OFF,
    sum_votes_by,
    votes_on_polling_day,
)
from countroom.sources.election_data import ElectionData


def seats_in_doubt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return areas where uncounted votes could overturn the lead, with the share required."""
    data = ElectionData(spark, data_dir)
    return find_undecided_seats(
        data.results, data.areas, data.booths, data.booth_details
    )


def late_count_shift(
    spark: SparkSession, data_dir: str, cut_off: time = ELECTION_NIGHT_CUT_OFF
) -> DataFrame:
    """Compute each area's shift towards its current leader since election night."""
    data = ElectionData(spark, data_dir)
    night_votes = votes_on_polling_day(data.vote_updates, data.elections, cut_off)
    return compare_with_election_night(data.results, night_votes)


def two_party_pendulum(
    spark: SparkSession, data_dir: str, max_swing: int = 10
) -> DataFrame:
    """Count the seats ALP and LNP would each lead under uniform swings of whole points."""
    data = ElectionData(spark, data_dir)
    return apply_uniform_swing(data.results, data.candidates, max_swing)


def seat_vote_disproportionality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each election's seat shares deviate from its primary vote shares."""
    data = ElectionData(spark, data_dir)
    return measure_disproportionality(data.results, data.candidates)


def find_undecided_seats(
    results: DataFrame, areas: DataFrame, booths: DataFrame, booth_details: DataFrame
) -> DataFrame:
    """Find areas whose lead is no larger than their enrolment minus settled ballots.

    Ballots are settled if they are informal, or belong to a booth with a TCP count, where they
    went to a finalist or exhausted. A booth is outstanding if it has no TCP count, or fewer votes
    than its web page reports. An area with no outstanding booths is decided regardless of turnout.

    ``needed_share`` is the share of the remaining votes the runner-up needs to tie. Areas without
    a leader or a valid enrolment cannot be assessed and are excluded.
    """
    primary = zeroifnull("primary_votes")
    tcp = zeroifnull("tcp_votes")
    formal = greatest(primary, tcp)
    informal = greatest("informal", lit(0))
    progress = (
        booths.select(BOOTH_KEY)
        .join(sum_votes_by(results, BOOTH_KEY), BOOTH_KEY, "full")
        .join(
            get_latest_booth_details(booth_details, "formal", "informal"),
            BOOTH_KEY,
            "left",
        )
        .groupBy(AREA_KEY)
        .agg(
            (sum_where(tcp > 0, formal) + sum_where(primary > 0, informal)).alias(
                "settled"
            ),
            count_if((tcp <= 0) | (col("formal") > formal)).alias("outstanding_booths"),
        )
    )
    uncounted = col("enrolment") - col("settled")
    lead = col("lead_votes")
    return (
        get_area_leads(results)
        .join(areas, AREA_KEY)
        .join(progress, AREA_KEY)
        .filter((col("outstanding_booths") > 0) & (uncounted > 0) & (lead <= uncounted))
        .select(
            *AREA_KEY,
            "leader_id",
            "runner_up_id",
            lead,
            uncounted.alias("uncounted_voters"),
            safe_divide(uncounted + lead, 2 * uncounted).alias("needed_share"),
            "outstanding_booths",
            (null_to_empty("declared_name") != "").alias("is_declared"),
        )
    )


def compare_with_election_night(
    results: DataFrame, night_votes: DataFrame
) -> DataFrame:
    """Compare the current leader's TCP share with their share on election night.

    Only areas that had a leader at both times are included.
    """
    night_totals = tcp_totals(night_votes).withColumnRenamed("tcp_votes", "night_votes")
    joined_totals = (
        tcp_totals(results).join(night_totals, CANDIDATE_KEY, "full").fillna(0)
    )
    area_window = Window.partitionBy(AREA_KEY)
    night_leader = first("candidate_id").over(
        area_window.orderBy(desc("night_votes"), "candidate_id")
    )
    shares = joined_totals.select(
        *AREA_KEY,
        when(is_leader(), col("candidate_id")).alias("leader_id"),
        night_leader.alias("night_leader_id"),
        safe_divide("night_votes", F.sum("night_votes").over(area_window)).alias(
            "night_share"
        ),
        safe_divide("tcp_votes", F.sum("tcp_votes").over(area_window)).alias("share"),
    )
    return shares.dropna().withColumn(
        "shift", 100 * (col("share") - col("night_share"))
    )


def apply_uniform_swing(
    results: DataFrame, candidates: DataFrame, max_swing: int = 10
) -> DataFrame:
    """Apply each ``swing`` towards ALP to every ALP-LNP contest. Ties count for neither party."""
    votes, party = col("tcp_votes"), col("party")
    contests = (
        with_party(tcp_totals(results), candidates)
        .groupBy(AREA_KEY)
        .agg(
            sum_where(party == "ALP", votes).alias("alp"),
            sum_where(party == "LNP", votes).alias("lnp"),
            count("*").alias("finalists"),
        )
        .filter((least("alp", "lnp") > 0) & (col("finalists") == 2))
    )
    # ALP's share plus the swing, minus 50%, scaled to integers so that ties are exact.
    alp, lnp = col("alp"), col("lnp")
    alp_margin = 50 * (alp - lnp) + col("swing") * (alp + lnp)
    return (
        contests.withColumn("swing", explode(sequence(lit(-max_swing), lit(max_swing))))
        .groupBy(*ELECTION_KEY, "swing")
        .agg(
            count_if(alp_margin > 0).alias("alp_seats"),
            count_if(alp_margin < 0).alias("lnp_seats"),
        )
    )


def measure_disproportionality(results: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute the Gallagher index and the effective number of parties by votes and by seats.

    Only areas with a leader are included. Candidates without a party are treated as one group.
    """
    has_leader = F.max("tcp_votes").over(Window.partitionBy(AREA_KEY)) > 0
    party_totals = (
        with_party(sum_votes_by(results, CANDIDATE_KEY), candidates)
        .withColumns({"is_leader": is_leader(), "has_leader": has_leader})
        .filter("has_leader")
        .groupBy(*ELECTION_KEY, "party")
        .agg(*sums("primary_votes"), count_if("is_leader").alias("seats"))
    )
    election_window = Window.partitionBy(ELECTION_KEY)
    shares = party_totals.withColumns(
        {
            "vote_share": safe_divide(
                "primary_votes", F.sum("primary_votes").over(election_window)
            ),
            "seat_share": safe_divide("seats", F.sum("seats").over(election_window)),
        }
    )
    vote_share = col("vote_share")
    seat_share = col("seat_share")
    return (
        shares.dropna()
        .groupBy(ELECTION_KEY)
        .agg(
            *sums("seats"),
            (100 * sqrt(F.sum((vote_share - seat_share) ** 2) / 2)).alias(
                "gallagher_index"
            ),
            (1 / F.sum(vote_share**2)).alias("parties_by_votes"),
            (1 / F.sum(seat_share**2)).alias("parties_by_seats"),
        )
    )
