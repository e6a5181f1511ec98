"""Estimate voter transitions between parties by expectation-maximisation (EM) over matched places.

Each election's places are hash-partitioned into chunks of bounded size. A single-chunk election
runs all iterations in one UDF call. For a larger one, Spark sums the expected transitions across
chunks after each iteration.
"""

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    flatten,
    inline,
    lit,
    pmod,
    struct,
    try_divide,
    xxhash64,
)

from countroom.functions.parties import PARTY_GROUPS
from countroom.keys import ELECTION_KEY
from countroom.operators.places import PLACE, place_totals, with_previous_election
from countroom.operators.skew import salted_join
from countroom.scratch import materialize
from countroom.sources.election_data import ElectionData

PLACES_PER_CHUNK = 100_000

_NUM_GROUPS = len(PARTY_GROUPS)
# Initial estimate: 60% of voters stay with their party, and the rest are split evenly.
_INITIAL_MATRIX = np.where(np.eye(_NUM_GROUPS, dtype=bool), 0.6, 0.1)


def voter_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, per election, the fraction of each party group's past voters going to each group."""
    data = ElectionData(spark, data_dir)
    return fit_transitions(data.booth_summary, data.elections)


def fit_transitions(
    booth_summary: DataFrame,
    elections: DataFrame,
    num_iterations: int = 20,
    min_places: int = 10,
) -> DataFrame:
    """Fit the full transition matrix of each election with at least ``min_places`` matched places."""
    chunks = materialize(_build_place_chunks(booth_summary, elections, min_places))
    initial_matrix = lit(_INITIAL_MATRIX.ravel().tolist())
    single_chunk = chunks.filter("is_whole")
    multi_chunk = chunks.filter(~col("is_whole"))

    matrices = _run_em_steps(
        single_chunk.withColumn("matrix", initial_matrix), num_iterations
    )
    if not multi_chunk.isEmpty():
        state = (
            multi_chunk.select(ELECTION_KEY)
            .distinct()
            .withColumn("matrix", initial_matrix)
        )
        for _ in range(num_iterations):
            state = materialize(
                _run_em_steps(
                    salted_join(multi_chunk, state, ELECTION_KEY, ["chunk"]), 1
                )
            )
        matrices = matrices.unionByName(state)

    cells = (
        struct(
            lit(source).alias("from_group"),
            lit(target).alias("to_group"),
            col("matrix")[index].alias("fraction"),
        )
        for index, (source, target) in enumerate(product(PARTY_GROUPS, repeat=2))
    )
    return matrices.select(*ELECTION_KEY, inline(array(*cells)))


def _build_place_chunks(
    booth_summary: DataFrame, elections: DataFrame, min_places: int
) -> DataFrame:
    """Build a flat array per chunk of each place's previous shares followed by its current votes."""
    vote_columns = PARTY_GROUPS.values()
    previous = col("previous")
    place_vector = array(
        *(previous[name] / previous["fp_votes"] for name in vote_columns), *vote_columns
    )
    matched = with_previous_election(place_totals(booth_summary), elections, PLACE)
    place_counts = (
        matched.groupBy(ELECTION_KEY).count().filter(col("count") >= min_places)
    )
    chunk_count = ceil(col("count") / PLACES_PER_CHUNK)
    return (
        salted_join(matched, place_counts, ELECTION_KEY, PLACE)
        .groupBy(
            *ELECTION_KEY,
            pmod(xxhash64(*PLACE), chunk_count).alias("chunk"),
            (chunk_count == 1).alias("is_whole"),
        )
        .agg(flatten(collect_list(place_vector)).alias("places"))
    )


def _run_em_steps(chunks: DataFrame, num_iterations: int) -> DataFrame:
    """Update each election's ``matrix``. Multiple iterations are valid only for a single chunk."""

    @arrow_udf("array<double>")
    def expected_transitions_udf(places: pa.Array, matrices: pa.Array) -> pa.Array:
        transitions = [
            _compute_expected_transitions(
                chunk.values.to_numpy(), matrix.values.to_numpy(), num_iterations
            )
            for chunk, matrix in zip(places, matrices)
        ]
        return pa.array(transitions, pa.list_(pa.float64()))

    def normalize_row(row: int) -> list[Column]:
        cells = [
            F.sum(col("moves")[row * _NUM_GROUPS + column])
            for column in range(_NUM_GROUPS)
        ]
        return [coalesce(try_divide(cell, sum(cells)), cell) for cell in cells]

    matrix = array(*(cell for row in range(_NUM_GROUPS) for cell in normalize_row(row)))
    chunk_transitions = chunks.select(
        *ELECTION_KEY, expected_transitions_udf("places", "matrix").alias("moves")
    )
    return chunk_transitions.groupBy(ELECTION_KEY).agg(matrix.alias("matrix"))


def _compute_expected_transitions(
    places: np.ndarray, matrix: np.ndarray, num_iterations: int
) -> np.ndarray:
    """Run EM and return the expected voter count for each transition in the final iteration."""
    shares, votes = np.hsplit(places.reshape(-1, 2 * _NUM_GROUPS), 2)
    matrix = matrix.reshape(_NUM_GROUPS, _NUM_GROUPS)
    for _ in range(num_iterations):
        predicted = shares @ matrix
        ratios = np.divide(
            votes, predicted, out=np.zeros_like(predicted), where=predicted != 0
        )
        transitions = matrix * (shares.T @ ratios)
        row_totals = transitions.sum(axis=1, keepdims=True)
        matrix = transitions / np.where(row_totals == 0, 1, row_totals)
    return transitions.ravel()
