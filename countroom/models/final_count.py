"""Forecast each area's final formal vote count from election night results."""

from datetime import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from countroom.functions.text import normalize_code
from countroom.keys import AREA_KEY, BOOTH_KEY, VOTE_TYPE_PRIMARY
from countroom.models.fitting import fit_huber_regression, is_holdout
from countroom.operators.votes import (
    ELECTION_NIGHT_CUT_OFF,
    filter_by_vote_type,
    sum_votes_by,
    votes_on_polling_day,
)
from countroom.reports.reconciliation import official_turnout
from countroom.scratch import materialize
from countroom.sources.election_data import ElectionData

# Booth types that differ in size and reporting speed: ordinary, early, postal, absent and mobile.
BOOTH_TYPES = ("PB", "PP", "PO", "AB", "MB")


def final_count_forecast(
    spark: SparkSession, data_dir: str, cut_off: time = ELECTION_NIGHT_CUT_OFF
) -> DataFrame:
    """Return each area's election night votes with its official and predicted final counts."""
    data = ElectionData(spark, data_dir)
    early_votes = votes_on_polling_day(data.vote_updates, data.elections, cut_off)
    return predict_final_counts(
        early_votes, data.areas, data.booths, data.booth_details
    )


def predict_final_counts(
    early_votes: DataFrame,
    areas: DataFrame,
    booths: DataFrame,
    booth_details: DataFrame,
) -> DataFrame:
    """Regress final votes per enrolled voter on count progress and unreported booths by type.

    ``booth_details`` is used only for the label. If there are no training areas, the forecast
    falls back to total enrolment.
    """
    official_totals = official_turnout(areas, booth_details)
    features_df = materialize(
        _compute_count_progress(early_votes, booths)
        .join(areas.select(*AREA_KEY, "enrolment"), AREA_KEY)
        .join(
            official_totals.select(*AREA_KEY, col("formal").alias("final_votes")),
            AREA_KEY,
        )
        .filter(
            (col("enrolment") > 0) & (col("early_votes") > 0) & (col("final_votes") > 0)
        )
        .withColumn("held_out", is_holdout())
    )

    enrolment = col("enrolment")
    features = [
        least(col("early_votes") / enrolment, lit(1.0)),
        1 / col("booth_count"),
        *(
            col(f"awaited_{booth_type}") / col("booth_count")
            for booth_type in BOOTH_TYPES
        ),
    ]
    turnout = col("final_votes") / enrolment
    predicted_turnout = fit_huber_regression(
        features_df.filter(~col("held_out")), features, turnout, usual_error=0.03
    )
    predicted_votes = enrolment * (
        lit(1.0) if predicted_turnout is None else greatest(predicted_turnout, lit(0.0))
    )
    return features_df.select(
        *AREA_KEY,
        "held_out",
        "early_votes",
        "final_votes",
        predicted_votes.alias("predicted"),
    )


def _compute_count_progress(early_votes: DataFrame, booths: DataFrame) -> DataFrame:
    """Return each area's primary votes so far and its number of unreported booths by type."""
    booth_totals = sum_votes_by(
        filter_by_vote_type(early_votes, VOTE_TYPE_PRIMARY), BOOTH_KEY
    )
    unreported_type = when(
        zeroifnull("primary_votes") <= 0, normalize_code("booth_type")
    )
    return (
        booths.join(booth_totals, BOOTH_KEY, "full")
        .groupBy(AREA_KEY)
        .agg(
            F.sum("primary_votes").alias("early_votes"),
            count("*").alias("booth_count"),
            *(
                count_if(unreported_type == booth_type).alias(f"awaited_{booth_type}")
                for booth_type in BOOTH_TYPES
            ),
        )
    )
