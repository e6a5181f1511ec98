"""Join vote counts to the name and party dimensions from an election's latest setup.

These dimensions grow with the data, so they get no broadcast hint. Spark broadcasts a side
when it is small enough and shuffles on the full composite key otherwise.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr

from countroom.functions.parties import MAIN_PARTIES, PartyColumns
from countroom.functions.text import normalize_code
from countroom.keys import (
    AREA_KEY,
    BOOTH_KEY,
    CANDIDATE_KEY,
    VOTE_TYPE_PRIMARY,
    VOTE_TYPE_TCP,
)
from countroom.operators.votes import filter_by_vote_type

# The vote type lookup table: code, short name and description.
VOTE_TYPE_ROWS = (
    (VOTE_TYPE_PRIMARY, "primary", "primary votes for polling place"),
    (VOTE_TYPE_TCP, "tcp", "two candidate preferred for polling place"),
)

DETAIL_COLUMNS = [
    *AREA_KEY,
    "area_name",
    "booth_id",
    "booth_name",
    "ballot_position",
    "ballot_name",
    "party",
    "vote_type",
    "type",
    "votes",
]


def vote_types(spark: SparkSession) -> DataFrame:
    """Return the lookup table of vote types: primary and two-candidate-preferred."""
    values_sql = ", ".join(map(repr, VOTE_TYPE_ROWS))
    return spark.sql(
        f"VALUES {values_sql} AS vote_types (vote_type, type, description)"
    )


def key_by_candidate_id(candidates: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` along with the candidate join key used by the vote tables."""
    return candidates.select(
        *AREA_KEY, col("ballot_position").alias("candidate_id"), *columns
    )


def with_party(df: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add the candidate's ``party`` in upper case, or '' if the party or candidate is missing."""
    joined = df.join(key_by_candidate_id(candidates, "party"), CANDIDATE_KEY, "left")
    return joined.withColumn("party", normalize_code("party"))


def with_booth_type(df: DataFrame, booths: DataFrame) -> DataFrame:
    """Add ``booth_type`` in upper case, or '' if the type or booth is missing."""
    joined = df.join(booths.select(*BOOTH_KEY, "booth_type"), BOOTH_KEY, "left")
    return joined.withColumn("booth_type", normalize_code("booth_type"))


def label_results(
    results: DataFrame, areas: DataFrame, booths: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Join results to their labels, dropping rows with no matching area, booth or candidate."""
    candidate_labels = key_by_candidate_id(
        candidates, "ballot_position", "ballot_name", "party"
    )
    return (
        results.join(broadcast(vote_types(results.sparkSession)), "vote_type")
        .join(candidate_labels, CANDIDATE_KEY)
        .join(_booth_labels(areas, booths), BOOTH_KEY)
        .select(DETAIL_COLUMNS)
    )


def summarize_booths(
    results: DataFrame,
    areas: DataFrame,
    booths: DataFrame,
    candidates: DataFrame,
    parties: PartyColumns = MAIN_PARTIES,
) -> DataFrame:
    """Aggregate party totals per booth over the rows that `label_results` returns.

    Names are joined after aggregation, so the party code is the only text shuffled with
    the vote counts.
    """
    party_codes = key_by_candidate_id(
        candidates, normalize_code("party").alias("party_code")
    )
    totals = (
        filter_by_vote_type(results, VOTE_TYPE_PRIMARY, VOTE_TYPE_TCP)
        .join(party_codes, CANDIDATE_KEY)
        .groupBy(BOOTH_KEY)
        .agg(*map(expr, parties.sums()))
    )
    return totals.join(_booth_labels(areas, booths), BOOTH_KEY).select(
        *AREA_KEY,
        "area_name",
        "booth_id",
        "booth_name",
        *totals.drop(*BOOTH_KEY).columns,
    )


def _booth_labels(areas: DataFrame, booths: DataFrame) -> DataFrame:
    return booths.select(*BOOTH_KEY, "booth_name").join(
        areas.select(*AREA_KEY, "area_name"), AREA_KEY
    )
