"""Link booths across elections by fuzzy name matching, since their ids and spellings change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, struct

from countroom.functions.text import normalize_name
from countroom.keys import AREA_KEY, BOOTH_KEY, ELECTION_KEY
from countroom.operators.edit_distance import find_closest_names
from countroom.operators.places import shift_to_next_elections
from countroom.operators.skew import skew_join, salted_join
from countroom.scratch import materialize
from countroom.sources.election_data import ElectionData


def booth_name_matching(
    spark: SparkSession, data_dir: str, max_distance: int = 3
) -> DataFrame:
    """Link each booth to the booth of the previous election with the most similar name."""
    data = ElectionData(spark, data_dir)
    return match_booth_names(data.booths, data.elections, max_distance)


def match_booth_names(
    booths: DataFrame, elections: DataFrame, max_distance: int = 3
) -> DataFrame:
    """Match by edit distance, breaking ties by same area, then lowest area and booth ids.

    The search runs over distinct names, so a name shared by many areas is looked up only once.
    """
    name_key = [*ELECTION_KEY, "name"]
    booth_names = booths.select(
        *BOOTH_KEY, normalize_name("booth_name").alias("name")
    ).dropna()
    previous_booths = materialize(
        shift_to_next_elections(booth_names, elections, ["area_id", "booth_id"])
        .groupBy(*AREA_KEY, "name")
        .agg(F.min("booth_id").alias("booth_id"))
    )
    previous_names = materialize(
        previous_booths.groupBy(name_key).agg(
            F.min(struct("area_id", "booth_id")).alias("lowest")
        )
    )
    searchable = salted_join(
        booth_names,
        previous_names.select(ELECTION_KEY).distinct(),
        ELECTION_KEY,
        BOOTH_KEY,
        "semi",
    )
    query_names = searchable.select(name_key).distinct()
    matches = materialize(
        find_closest_names(
            query_names, previous_names.select(name_key), ELECTION_KEY, max_distance
        )
    )

    any_area_matches = (
        matches.join(
            previous_names.withColumnRenamed("name", "match"), [*ELECTION_KEY, "match"]
        )
        .groupBy(name_key)
        .agg(
            F.min("lowest").alias("anywhere"), F.min("distance").alias("edit_distance")
        )
    )
    same_area_matches = (
        skew_join(booth_names, matches, name_key, BOOTH_KEY)
        .drop("booth_id")
        .join(previous_booths.withColumnRenamed("name", "match"), [*AREA_KEY, "match"])
        .groupBy(*AREA_KEY, "name")
        .agg(struct("area_id", F.min("booth_id").alias("booth_id")).alias("at_home"))
    )
    best_match = coalesce("at_home", "anywhere")
    return (
        skew_join(booth_names, any_area_matches, name_key, BOOTH_KEY)
        .join(same_area_matches, [*AREA_KEY, "name"], "left")
        .select(
            *BOOTH_KEY,
            best_match["area_id"].alias("previous_area_id"),
            best_match["booth_id"].alias("previous_booth_id"),
            "edit_distance",
        )
    )
