"""Predict a booth's ALP vs LNP split from its primary votes, before preferences are counted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, when

from countroom.functions.numbers import clamp
from countroom.functions.parties import PARTY_GROUPS, PRIMARY_COLUMNS
from countroom.keys import BOOTH_KEY
from countroom.models.fitting import fit_huber_regression, is_holdout
from countroom.scratch import materialize
from countroom.sources.election_data import ElectionData


def tcp_share_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted ALP TCP share for booths with both ALP and LNP votes."""
    return predict_tcp_shares(ElectionData(spark, data_dir).booth_summary)


def predict_tcp_shares(booth_summary: DataFrame) -> DataFrame:
    """Regress the TCP share on the primary shares, whose coefficients act as preference flows.

    Falls back to the two parties' primary vote split if there is no training data.
    """
    fp_alp, fp_lnp, tcp_alp, tcp_lnp = map(
        col, ("fp_alp", "fp_lnp", "tcp_alp", "tcp_lnp")
    )
    actual = when(least(tcp_alp, tcp_lnp) > 0, tcp_alp / (tcp_alp + tcp_lnp))
    booths = materialize(
        booth_summary.filter(least(fp_alp, fp_lnp, "fp_votes") > 0).select(
            *BOOTH_KEY,
            *PRIMARY_COLUMNS,
            is_holdout().alias("held_out"),
            actual.alias("actual")
        )
    )

    primary_split = fp_alp / (fp_alp + fp_lnp)
    # The shares sum to 1, so drop the last one as a redundant feature.
    shares = [col(votes) / col("fp_votes") for votes in PARTY_GROUPS.values()][:-1]
    training = booths.filter(~col("held_out")).dropna(subset="actual")
    fitted = fit_huber_regression(
        training, [primary_split, *shares], col("actual"), usual_error=0.02
    )
    predicted = clamp(primary_split if fitted is None else fitted, 0.0, 1.0)
    return booths.select(*BOOTH_KEY, "held_out", "actual", predicted.alias("predicted"))
