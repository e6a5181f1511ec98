"""Forecast each party's final seat total after every sync.

An area winner model is trained on earlier count snapshots and their outcomes. A party's expected
seat total is the sum of its win probabilities over the areas. An area is scored only when its
count changes, and the moments of the seat total are running totals of the resulting deltas. This
avoids a cross join of an election's areas with its syncs.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lag,
    least,
    lit,
    pmod,
    sqrt,
    when,
    zeroifnull,
)

from countroom.functions.numbers import clamp, safe_divide, sums
from countroom.functions.text import normalize_code
from countroom.keys import AREA_KEY, CANDIDATE_KEY, ELECTION_KEY, SYNC_KEY
from countroom.models.fitting import NUM_FOLDS, logistic
from countroom.models.winners import with_win_probability
from countroom.operators.labels import key_by_candidate_id, with_party
from countroom.operators.leaders import get_top_two
from countroom.operators.places import shift_to_next_elections
from countroom.operators.skew import salted_join
from countroom.operators.timeline import (
    sum_gains_by,
    compute_running_totals,
    with_every_sync,
)
from countroom.scratch import materialize
from countroom.sources.election_data import ElectionData

# Forecast errors are correlated: an upset in one area makes the same upset likelier elsewhere.
SEAT_CORRELATION = 0.05
# Minimum fraction of an area's enrolment counted before its result is used as a training label.
SETTLED_FRACTION = 0.6

_CONTEST_KEY = [*AREA_KEY, "sync_no"]
_PARTY_KEY = [*ELECTION_KEY, "party"]
# Use fixed point so that deltas from different syncs cancel exactly in the running totals.
_DECIMAL_TYPE = "decimal(14,12)"


def seat_total_forecast(
    spark: SparkSession, data_dir: str, coverage: float = 0.9
) -> DataFrame:
    """Return expected seats, a prediction interval and majority probability per sync and party.

    ``held_out`` marks the fifth of the elections that the model was not trained on.
    """
    data = ElectionData(spark, data_dir)
    probabilities = predict_seat_probabilities(
        data.vote_updates, data.areas, data.booths, data.candidates, data.elections
    )
    return forecast_seat_totals(probabilities, data.vote_updates, data.areas, coverage)


def predict_seat_probabilities(
    updates: DataFrame,
    areas: DataFrame,
    booths: DataFrame,
    candidates: DataFrame,
    elections: DataFrame,
) -> DataFrame:
    """Predict each party's win ``probability`` per area, after each sync that changed its count.

    Rows with a null ``sync_no`` hold the probabilities before counting starts. The party's vote
    share at the previous election drives the forecast until counting gets under way.
    """
    gains = materialize(sum_gains_by(updates, CANDIDATE_KEY))
    final_totals = gains.groupBy(CANDIDATE_KEY).agg(
        F.sum("primary_gain").alias("primary_votes"),
        F.sum("tcp_gain").alias("tcp_votes"),
    )
    final_votes = F.sum("primary_votes").over(Window.partitionBy(AREA_KEY))
    outcomes = get_top_two(final_totals, AREA_KEY, final_votes.alias("final_votes"))
    party_votes = (
        with_party(final_totals, candidates)
        .groupBy(*AREA_KEY, "party")
        .agg(*sums("primary_votes"))
    )
    party_shares = party_votes.select(
        *AREA_KEY,
        "party",
        safe_divide("primary_votes", final_votes).alias("previous_share"),
    )

    enriched_candidates = (
        key_by_candidate_id(candidates, "party", "sitting")
        .withColumn("party", normalize_code("party"))
        .join(_estimate_enrolment(areas, booths), AREA_KEY)
        .join(outcomes.select(*AREA_KEY, "final_votes", "leader_id"), AREA_KEY, "left")
        .join(
            shift_to_next_elections(party_shares, elections, AREA_KEY),
            [*AREA_KEY, "party"],
            "left",
        )
    )
    candidate_keys = key_by_candidate_id(candidates)
    changes = candidate_keys.join(gains.select(_CONTEST_KEY).distinct(), AREA_KEY)
    candidate_syncs = changes.unionByName(candidate_keys, allowMissingColumns=True)
    counted_fraction = F.sum("primary_votes").over(
        Window.partitionBy(_CONTEST_KEY)
    ) / col("roll")
    is_settled = col("final_votes") >= SETTLED_FRACTION * col("roll")
    candidate_votes = (
        compute_running_totals(
            candidate_syncs,
            gains,
            CANDIDATE_KEY,
            primary_votes="primary_gain",
            tcp_votes="tcp_gain",
        )
        .join(enriched_candidates, CANDIDATE_KEY)
        .withColumns(
            {
                "counted": clamp(counted_fraction, 0.0, 1.0),
                "won": when(is_settled, col("candidate_id") == col("leader_id")),
                "held_out": pmod("election_id", lit(NUM_FOLDS)) == 0,
            }
        )
    )

    progress_weight = sqrt("counted")
    extra_features = [
        progress_weight,
        progress_weight * col("primary_lead"),
        progress_weight * col("tcp_lead"),
        (1 - progress_weight) * col("previous_share"),
        (1 - progress_weight) * col("previous_share").isNotNull().cast("int"),
        (1 - progress_weight) * col("is_sitting").cast("int"),
        (1 - progress_weight) * col("is_main_party").cast("int"),
    ]
    probabilities = with_win_probability(candidate_votes, _CONTEST_KEY, extra_features)
    return probabilities.groupBy(*_CONTEST_KEY, "party", "held_out").agg(
        *sums("probability")
    )


def forecast_seat_totals(
    probabilities: DataFrame,
    updates: DataFrame,
    areas: DataFrame,
    coverage: float = 0.9,
) -> DataFrame:
    """Forecast each party's seats at every sync in ``updates`` from its latest win probabilities.

    The total is modelled as logistic, with mean and variance derived from ``probabilities``. It
    lies between ``low_seats`` and ``high_seats`` with probability at least ``coverage``.
    """
    probability = clamp(col("probability"), 0.0, 1.0)
    seat_variance = probability * (1 - probability)
    terms = {
        "seats": lit(1),
        "chance": probability,
        "doubt": seat_variance,
        "spread": sqrt(seat_variance),
    }
    history_window = Window.partitionBy(*AREA_KEY, "party").orderBy("sync_no")

    def compute_delta(name: str) -> Column:
        term = terms[name].cast(_DECIMAL_TYPE)
        return (term - zeroifnull(lag(term).over(history_window))).alias(name)

    key = [*_PARTY_KEY, "held_out"]
    deltas = probabilities.select(*key, "sync_no", *map(compute_delta, terms))
    deltas = materialize(deltas.groupBy(*key, "sync_no").agg(*sums(*terms)))
    party_syncs = with_every_sync(deltas.select(key).distinct(), updates, key)
    totals = compute_running_totals(
        party_syncs, deltas, key, **{name: name for name in terms}
    )
    totals = totals.dropna(subset="sync_no")
    seat_counts = areas.groupBy(ELECTION_KEY).agg(count("*").alias("total_seats"))

    contested = col("seats").cast("long")
    expected, variance_sum, stddev_sum = (
        col(n).cast("double") for n in ("chance", "doubt", "spread")
    )
    variance = (1 - SEAT_CORRELATION) * variance_sum + SEAT_CORRELATION * stddev_sum**2
    scale = sqrt(3 * variance) / math.pi + 1e-9
    half_width = scale * math.log((1 + coverage) / (1 - coverage))
    majority_seats = floor(col("total_seats") / 2) + 1
    majority_probability = when(
        contested >= majority_seats, logistic((expected - majority_seats + 0.5) / scale)
    )
    return salted_join(totals, seat_counts, ELECTION_KEY, ["sync_no", "party"]).select(
        *SYNC_KEY,
        "party",
        "held_out",
        "total_seats",
        contested.alias("contested_seats"),
        expected.alias("expected_seats"),
        greatest(floor(expected - half_width + 0.5), lit(0)).alias("low_seats"),
        least(floor(expected + half_width + 0.5), contested).alias("high_seats"),
        majority_probability.otherwise(0.0).alias("majority_probability"),
    )


def _estimate_enrolment(areas: DataFrame, booths: DataFrame) -> DataFrame:
    """Return each area's enrolment, imputed from its booth count where missing."""
    booth_count = coalesce("count", lit(1))
    enrolment = when(col("enrolment") > 0, col("enrolment"))
    areas_with_counts = areas.join(booths.groupBy(AREA_KEY).count(), AREA_KEY, "left")
    voters_per_booth = areas_with_counts.agg(avg(enrolment / booth_count)).scalar()
    imputed_enrolment = coalesce(enrolment, booth_count * voters_per_booth, lit(1.0))
    return areas_with_counts.select(*AREA_KEY, imputed_enrolment.alias("roll"))
