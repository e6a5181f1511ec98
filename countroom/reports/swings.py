"""Vote swings and seat changes since the previous election."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    inline,
    lit,
    sort_array,
    struct,
)

from countroom.functions.numbers import sums
from countroom.functions.parties import PARTY_GROUPS, PRIMARY_COLUMNS
from countroom.keys import AREA_KEY, ELECTION_KEY
from countroom.operators.chains import traverse_chains
from countroom.operators.leaders import get_leading_parties
from countroom.operators.places import PLACE, place_totals, with_previous_election
from countroom.scratch import materialize
from countroom.sources.election_data import ElectionData


def booth_swing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each party group's primary swing at polling places matched to the previous election."""
    data = ElectionData(spark, data_dir)
    return place_swings(data.booth_summary, data.elections)


def matched_booth_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each area's final primary vote shares from the polling places that have reported."""
    data = ElectionData(spark, data_dir)
    return project_areas(data.booth_summary, data.elections)


def seat_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seats each party retained or gained from each other party, on current results."""
    data = ElectionData(spark, data_dir)
    return count_seat_moves(
        get_leading_parties(data.results, data.candidates), data.elections
    )


def seat_holding_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of consecutive elections in which each seat's leading party has led it."""
    data = ElectionData(spark, data_dir)
    return measure_streaks(
        get_leading_parties(data.results, data.candidates), data.elections
    )


def place_swings(booth_summary: DataFrame, elections: DataFrame) -> DataFrame:
    """Return the ``swing`` in percentage points per matched polling place and party group."""

    def build_swing_columns(vote_column: str) -> list[Column]:
        current_share = _share(vote_column)
        previous_share = _share(vote_column, "previous.")
        swing = 100 * current_share - 100 * previous_share
        return [
            current_share.alias("share"),
            previous_share.alias("previous_share"),
            swing.alias("swing"),
        ]

    matched = with_previous_election(place_totals(booth_summary), elections, PLACE)
    return matched.select(*PLACE, _explode_party_groups(build_swing_columns))


def project_areas(booth_summary: DataFrame, elections: DataFrame) -> DataFrame:
    """Add the swing at matched polling places to each area's overall share in the previous election.

    Small and rural booths tend to report first, so partial vote shares are biased. The swing at
    matched places does not depend on which places have reported.
    """
    places = place_totals(booth_summary)
    areas = with_previous_election(
        places.groupBy(AREA_KEY).agg(*sums(*PRIMARY_COLUMNS)), elections, AREA_KEY
    )
    previous_sums = (F.sum(f"previous.{name}").alias(name) for name in PRIMARY_COLUMNS)
    matched = (
        with_previous_election(places, elections, PLACE)
        .groupBy(AREA_KEY)
        .agg(
            count("*").alias("matched_places"),
            struct(*sums(*PRIMARY_COLUMNS)).alias("matched_now"),
            struct(*previous_sums).alias("matched_then"),
        )
    )

    def build_projection_columns(vote_column: str) -> list[Column]:
        swing = _share(vote_column, "matched_now.") - _share(
            vote_column, "matched_then."
        )
        return [
            col("matched_places"),
            _share(vote_column).alias("counted_share"),
            (_share(vote_column, "previous.") + swing).alias("projected_share"),
        ]

    return areas.join(matched, AREA_KEY).select(
        *AREA_KEY, _explode_party_groups(build_projection_columns)
    )


def count_seat_moves(seats: DataFrame, elections: DataFrame) -> DataFrame:
    """Count areas by previous and current leading party; ``seats`` holds each area's ``party``."""
    return (
        with_previous_election(materialize(seats), elections, AREA_KEY)
        .groupBy(
            *ELECTION_KEY,
            col("previous.party").alias("from_party"),
            col("party").alias("to_party"),
        )
        .agg(
            count("*").alias("seats"),
            sort_array(collect_list("area_id")).alias("area_ids"),
        )
    )


def measure_streaks(seats: DataFrame, elections: DataFrame) -> DataFrame:
    """Compute each seat's streak by traversing previous elections while the same ``party`` led it.

    Chains may be of any length. A cycle caused by incorrect links is traversed only once.
    """
    node_key = [*AREA_KEY, "party"]
    nodes = materialize(seats).withColumn("node", struct(*node_key))
    edges = with_previous_election(nodes, elections, node_key, "left")
    return traverse_chains(
        edges.select("node", col("previous.node").alias("next"))
    ).select(
        "node.*",
        col("length").cast("int").alias("streak"),
        col("last.election_id").alias("since_election_id"),
    )


def _share(vote_column: str, prefix: str = "") -> Column:
    return col(f"{prefix}{vote_column}") / col(f"{prefix}fp_votes")


def _explode_party_groups(build_columns: Callable[[str], list[Column]]) -> Column:
    """Generate one row per party group by applying ``build_columns`` to its vote column."""
    group_structs = (
        struct(lit(group).alias("party_group"), *build_columns(vote_column))
        for group, vote_column in PARTY_GROUPS.items()
    )
    return inline(array(*group_structs))
