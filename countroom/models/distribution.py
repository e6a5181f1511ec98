"""Estimate each area's distribution of preferences for every exclusion round.

The feed contains only the first and last rounds. For intermediate rounds, an excluded candidate's
votes are assumed to transfer to the remaining candidates in proportion to the affinity between
their party groups. Affinities are fitted to the finalists' gains in other areas. Spark aggregates
those areas into sums of cross-products per pair of groups, so the fit itself has a fixed size.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    count_if,
    desc,
    inline_outer,
    lit,
    median,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from countroom.functions.numbers import sum_where
from countroom.functions.parties import MAIN_PARTIES
from countroom.keys import AREA_KEY, CANDIDATE_KEY
from countroom.models.fitting import is_holdout
from countroom.operators.labels import with_party
from countroom.operators.votes import sum_votes_by
from countroom.scratch import materialize
from countroom.sources.election_data import ElectionData

# The main parties are numbered from 1; group 0 covers all other parties.
NUM_PARTY_GROUPS = len(MAIN_PARTIES.primary) + 1
# An area is used for training only if its ratio of TCP to primary votes is within this range.
COMPLETE_COUNT_RANGE = (0.6, 1.02)

_RIDGE = 1e-4
_CONVERGENCE_TOLERANCE = 1e-7


@dataclass(frozen=True)
class TransferModel:
    """Exhaustion rate and party group affinities for transferring excluded candidates' votes."""

    exhausted: float
    affinities: np.ndarray

    def distribute(
        self, primary_votes: list[int], groups: list[int]
    ) -> list[list[float]]:
        """Return each candidate's votes per round until exclusion. Ties exclude the last listed."""
        votes = np.array(primary_votes, float)
        rounds = [[float(count)] for count in primary_votes]
        weights = self.affinities[np.ix_(groups, groups)]
        remaining = list(range(len(votes)))
        while len(remaining) > 2:
            excluded = min(reversed(remaining), key=votes.__getitem__)
            remaining.remove(excluded)
            shares = weights[excluded, remaining] / weights[excluded, remaining].sum()
            votes[remaining] += (1 - self.exhausted) * votes[excluded] * shares
            for candidate in remaining:
                rounds[candidate].append(votes[candidate])
        return rounds


def preference_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each candidate's votes per round and the round in which they are excluded.

    TCP counts from the 20% of areas that are ``held_out`` are not used.
    """
    data = ElectionData(spark, data_dir)
    return distribute_preferences(data.results, data.candidates)


def distribute_preferences(results: DataFrame, candidates: DataFrame) -> DataFrame:
    """Simulate the distribution of preferences, returning one row per candidate with primary votes.

    ``excluded_round`` is null for the two finalists.
    """
    group = array_position(lit(list(MAIN_PARTIES.primary)), col("party"))
    candidate_totals = with_party(
        sum_votes_by(results, CANDIDATE_KEY), candidates
    ).filter(col("primary_votes") > 0)
    candidate_totals = materialize(candidate_totals.withColumn("group", group))
    model = fit_transfers(candidate_totals.filter(~is_holdout()))

    @arrow_udf("array<array<double>>")
    def distribute(primary_votes: pa.Array, groups: pa.Array) -> pa.Array:
        rounds = map(model.distribute, primary_votes.to_pylist(), groups.to_pylist())
        return pa.array(list(rounds), pa.list_(pa.list_(pa.float64())))

    ballot = sort_array(collect_list(struct("candidate_id", "primary_votes", "group")))
    contests = candidate_totals.groupBy(AREA_KEY).agg(ballot.alias("ballot"))
    contests = contests.withColumn(
        "round_votes", distribute("ballot.primary_votes", "ballot.group")
    )
    exploded = inline_outer(arrays_zip("ballot", "round_votes"))
    num_rounds = size("round_votes")
    return contests.select(
        *AREA_KEY, size("ballot").alias("field_size"), exploded
    ).select(
        *AREA_KEY,
        "ballot.candidate_id",
        "ballot.primary_votes",
        is_holdout().alias("held_out"),
        "round_votes",
        when(num_rounds <= col("field_size") - 2, num_rounds).alias("excluded_round"),
    )


def fit_transfers(candidate_totals: DataFrame) -> TransferModel:
    """Fit a model from each area's candidate ``group``, ``primary_votes`` and ``tcp_votes``."""
    primary = col("primary_votes")
    tcp = col("tcp_votes")
    rank = col("place")
    rank_window = Window.partitionBy(AREA_KEY).orderBy(desc(tcp), "candidate_id")
    excluded_votes = (
        sum_where((rank > 2) & (col("group") == group), primary)
        for group in range(NUM_PARTY_GROUPS)
    )
    contests = materialize(
        candidate_totals.withColumn("place", row_number().over(rank_window))
        .groupBy(AREA_KEY)
        .agg(
            sum_where(rank == 1, col("group")).alias("first"),
            sum_where(rank == 2, col("group")).alias("second"),
            array(*(votes / F.sum(primary) for votes in excluded_votes)).alias(
                "sources"
            ),
            (sum_where(rank > 2, primary) / F.sum(primary)).alias("minor"),
            (sum_where(rank == 1, primary) / F.sum(primary)).alias("start"),
            try_divide(sum_where(rank == 1, tcp), F.sum(tcp)).alias("finish"),
            when(count_if(tcp > 0) == 2, F.sum(tcp) / F.sum(primary)).alias("kept"),
        )
        .filter(col("kept").between(*COMPLETE_COUNT_RANGE) & (col("minor") > 0))
    )
    excluded_share = col("minor")
    # Rounding reduces cardinality, so the exact median needs little memory.
    median_exhaustion = contests.agg(
        median(F.round((1 - col("kept")) / excluded_share, 2))
    ).first()[0]
    exhaustion_rate = float(np.clip(median_exhaustion or 0, 0.001, 0.9))

    gain = (col("finish") * (1 - exhaustion_rate * excluded_share) - col("start")) / (
        1 - exhaustion_rate
    )
    terms = [*(col("sources")[group] for group in range(NUM_PARTY_GROUPS)), gain]
    cross_products = array(*(F.sum(a * b) for a, b in product(terms, repeat=2)))
    pair_moments = (
        contests.filter(gain.between(0, excluded_share))
        .groupBy("first", "second")
        .agg(cross_products)
    )
    moments = np.zeros((NUM_PARTY_GROUPS, NUM_PARTY_GROUPS, len(terms), len(terms)))
    for first_group, second_group, sums in pair_moments.collect():
        moments[first_group, second_group].flat = sums
    return TransferModel(exhaustion_rate, np.exp(_fit_preference_weights(moments)))


def _fit_preference_weights(moments: np.ndarray) -> np.ndarray:
    """Fit log affinities using Gauss-Newton with a backtracking line search.

    The loss is the squared error of the finalists' gains plus a ridge penalty.
    """
    gram = moments[..., :-1, :-1]
    target = moments[..., :-1, -1]
    identity = np.eye(NUM_PARTY_GROUPS)
    # Maps weights to the log odds that a source group prefers the first finalist to the second.
    design_matrix = np.einsum(
        "st,abg->abstg", identity, identity[:, None] - identity
    ).reshape(*target.shape, -1)

    def predict_flows(weights: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(0.5 * design_matrix @ weights)

    def compute_loss(weights: np.ndarray) -> float:
        flow = predict_flows(weights)
        data_loss = (
            np.einsum("abs,abst,abt", flow, gram, flow) - 2 * (flow * target).sum()
        )
        return data_loss + _RIDGE * weights @ weights

    weights, step = np.zeros(NUM_PARTY_GROUPS**2), np.ones(NUM_PARTY_GROUPS**2)
    while np.abs(step).max() > _CONVERGENCE_TOLERANCE:
        flow = predict_flows(weights)
        jacobian = (flow * (1 - flow))[..., None] * design_matrix
        flow_gradient = np.einsum("abst,abt->abs", gram, flow) - target
        gradient = np.einsum("absk,abs", jacobian, flow_gradient) + _RIDGE * weights
        hessian = np.einsum(
            "absk,abst,abtl", jacobian, gram, jacobian
        ) + _RIDGE * np.eye(NUM_PARTY_GROUPS**2)
        step = np.linalg.solve(hessian, gradient)
        while (
            compute_loss(weights - step) >= compute_loss(weights)
            and np.abs(step).max() > _CONVERGENCE_TOLERANCE
        ):
            step /= 2
        weights -= step
    return weights.reshape(NUM_PARTY_GROUPS, NUM_PARTY_GROUPS)
