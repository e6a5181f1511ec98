"""Join rows to the matching rows of the previous election.

Area ids are stable across elections but booth ids are not, so booths are matched by place:
all booths in an area that share a normalized name.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from countroom.functions.numbers import sums
from countroom.functions.parties import PRIMARY_COLUMNS
from countroom.functions.text import normalize_name
from countroom.keys import AREA_KEY, ELECTION_KEY
from countroom.operators.skew import salted_join
from countroom.scratch import materialize

PLACE = [*AREA_KEY, "place_name"]


def shift_to_next_elections(
    df: DataFrame, elections: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Re-key each election's rows to the ``election_id`` of each of its direct successors."""
    successors = elections.select("previous_election_id", *ELECTION_KEY).toDF(
        *ELECTION_KEY, "next_election_id"
    )
    joined = salted_join(df, successors, ELECTION_KEY, spread_by=key_cols)
    return joined.withColumn("election_id", col("next_election_id")).select(df.columns)


def with_previous_election(
    df: DataFrame, elections: DataFrame, key_cols: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Add a ``previous`` struct with the previous election's non-key columns for the same key."""
    previous = struct(*df.drop(*key_cols).columns).alias("previous")
    return df.join(
        shift_to_next_elections(df.select(*key_cols, previous), elections, key_cols),
        list(key_cols),
        how,
    )


def place_totals(booth_summary: DataFrame) -> DataFrame:
    """Sum primary votes by place for the booths that have reported.

    An area's unnamed booths are grouped under a null ``place_name``, which never matches in a join.
    The result is materialized because every caller reads it for two elections.
    """
    return materialize(
        booth_summary.filter(col("fp_votes") > 0)
        .groupBy(*AREA_KEY, normalize_name("booth_name").alias("place_name"))
        .agg(*sums(*PRIMARY_COLUMNS))
    )
