"""Reports on candidate success rates and careers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    avg,
    col,
    collect_list,
    count,
    count_if,
    get,
    size,
    sort_array,
    struct,
)

from countroom.functions.text import normalize_code, normalize_name
from countroom.keys import AREA_KEY, BALLOT_KEY, CANDIDATE_KEY, ELECTION_KEY
from countroom.operators.details import with_candidate_details
from countroom.operators.labels import key_by_candidate_id
from countroom.operators.leaders import is_leader
from countroom.operators.skew import salted_join
from countroom.operators.votes import sum_votes_by
from countroom.sources.election_data import ElectionData


def candidate_success_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate candidate outcomes by gender, incumbency and first position on the ballot."""
    data = ElectionData(spark, data_dir)
    return success_by_trait(data.results, data.candidates)


def candidate_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return people who contested several elections in a jurisdiction, with their party history."""
    data = ElectionData(spark, data_dir)
    return trace_careers(
        build_candidacies(data.candidates, data.candidate_details, data.elections)
    )


def success_by_trait(results: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute a cube over the three traits for known candidates in areas that have a leader."""
    # Unknown candidates still count towards an area's vote total and may be its leader.
    traits = key_by_candidate_id(candidates, "ballot_position", "gender", "sitting")
    candidate_totals = traits.join(
        sum_votes_by(results, CANDIDATE_KEY), CANDIDATE_KEY, "full"
    ).fillna(0, ["primary_votes", "tcp_votes"])
    area_window = Window.partitionBy(AREA_KEY)
    enriched = candidate_totals.withColumns(
        {
            "gender": normalize_code("gender"),
            "sitting": normalize_code("sitting") == "TRUE",
            "top_of_ballot": col("ballot_position")
            == F.min("ballot_position").over(area_window),
            "is_leader": is_leader(),
            "has_leader": F.max("tcp_votes").over(area_window) > 0,
            "area_votes": F.sum("primary_votes").over(area_window),
        }
    )
    has_results = col("has_leader") & (col("area_votes") > 0)
    return (
        enriched.filter(col("ballot_position").isNotNull() & has_results)
        .cube("gender", "sitting", "top_of_ballot")
        .agg(
            count("*").alias("candidate_count"),
            count_if("is_leader").alias("leader_count"),
            avg(col("primary_votes") / col("area_votes")).alias("mean_share"),
        )
    )


def build_candidacies(
    candidates: DataFrame, candidate_details: DataFrame, elections: DataFrame
) -> DataFrame:
    """Return candidates with normalized names and party, plus jurisdiction and polling day."""
    election_dates = elections.select(*ELECTION_KEY, "jurisdiction_id", "polling_day")
    enriched = with_candidate_details(candidates, candidate_details)
    return salted_join(
        enriched, election_dates, ELECTION_KEY, ["area_id"], "left"
    ).withColumns(
        {
            "surname": normalize_name("surname"),
            "givennames": normalize_name("givennames"),
            "party": normalize_code("party"),
        }
    )


def trace_careers(candidacies: DataFrame) -> DataFrame:
    """Group `build_candidacies` rows into multi-election careers by jurisdiction and full name."""
    person_key = ["jurisdiction_id", "surname", "givennames"]
    sorted_candidacies = sort_array(
        collect_list(struct("polling_day", *BALLOT_KEY, "party"))
    )
    careers = (
        candidacies.dropna(subset=[*person_key, "polling_day"])
        .groupBy(person_key)
        .agg(sorted_candidacies.alias("runs"))
    )
    parties = col("runs.party")
    party_changes = F.filter(
        parties, lambda party, index: party != get(parties, index - 1)
    )
    return careers.select(
        *person_key,
        size(array_distinct("runs.election_id")).cast("bigint").alias("election_count"),
        array_min("runs.polling_day").alias("first_day"),
        array_max("runs.polling_day").alias("last_day"),
        parties.alias("parties"),
        size(party_changes).cast("bigint").alias("party_changes"),
    ).filter(col("election_count") > 1)
