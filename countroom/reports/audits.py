"""Statistical checks and sampling that select vote counts for review."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    sha2,
    when,
)

from countroom.keys import AREA_KEY, BOOTH_KEY, CANDIDATE_KEY, ELECTION_KEY
from countroom.operators.ordering import with_median_deviation, with_row_number
from countroom.operators.votes import primary_counts, get_large_booth_counts
from countroom.scratch import materialize
from countroom.sources.election_data import ElectionData

# The median absolute deviation of normally distributed values, in standard deviations.
_MAD_PER_SIGMA = 0.6745
_MIN_MAD = 1e-6


def booth_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booths where a candidate's vote share is far from their median for the area."""
    return find_outliers(ElectionData(spark, data_dir).results)


def last_digit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each election's last digits for the uniform distribution expected of genuine counts."""
    return screen_last_digits(ElectionData(spark, data_dir).results)


def audit_booth_sample(
    spark: SparkSession,
    data_dir: str,
    seed: str = "recount",
    rate: Fraction = Fraction(1, 10),
) -> DataFrame:
    """Draw a reproducible sample of booths, stratified by area, for a hand recount."""
    return sample_booths(ElectionData(spark, data_dir).booths, seed, rate)


def find_outliers(
    results: DataFrame, threshold: float = 3.5, min_booths: int = 5
) -> DataFrame:
    """Find shares whose modified z-score exceeds ``threshold`` (Iglewicz and Hoaglin, 1993).

    The score is based on medians, so the outliers themselves cannot inflate the scale estimate.
    """
    shares = get_large_booth_counts(results).select(
        *BOOTH_KEY, "candidate_id", (col("votes") / col("booth_votes")).alias("share")
    )
    share_stats = with_median_deviation(
        materialize(shares), CANDIDATE_KEY, ["booth_id"], "share"
    )
    is_scorable = (col("group_size") >= min_booths) & (col("mad") >= _MIN_MAD)
    z_score = when(
        is_scorable, _MAD_PER_SIGMA * (col("share") - col("median")) / col("mad")
    )
    return share_stats.select(
        *shares.columns, col("median").alias("median_share"), z_score.alias("score")
    ).filter(F.abs("score") > threshold)


def screen_last_digits(results: DataFrame, min_votes: int = 100) -> DataFrame:
    """Compute Pearson's chi-square over the last digits of primary counts >= ``min_votes``."""
    digit_counts = array(*(count_if(col("votes") % 10 == digit) for digit in range(10)))
    counts = (
        primary_counts(results)
        .filter(col("votes") >= min_votes)
        .groupBy(ELECTION_KEY)
        .agg(count("*").alias("n"), digit_counts.alias("digit_counts"))
    )
    expected = col("n") / 10
    chi_square = aggregate(
        "digit_counts",
        lit(0.0),
        lambda acc, observed: acc + (observed - expected) ** 2 / expected,
    )
    return counts.withColumn("chi_square", chi_square)


def sample_booths(booths: DataFrame, seed: str, rate: Fraction) -> DataFrame:
    """Sample the fraction ``rate`` of each area's booths, rounded up, in ascending hash order.

    ``ticket`` is the SHA-256 of ``<seed>:<election>:<area>:<booth>``. It does not depend on the
    rate, so raising the rate only adds booths. ``weight`` is the area's inverse sampling fraction.
    """
    if not 0 < rate <= 1:
        raise ValueError("The rate must be above 0 and at most 1.")
    sample_hash = sha2(concat_ws(":", lit(seed), *BOOTH_KEY), 256).alias("ticket")
    ranked = with_row_number(
        booths.select(*BOOTH_KEY, sample_hash), AREA_KEY, ["ticket"], "draw_order"
    )
    sample_size = ceil(col("count") * rate.numerator / rate.denominator)
    return (
        ranked.join(booths.groupBy(AREA_KEY).count(), AREA_KEY)
        .filter(col("draw_order") <= sample_size)
        .select(
            *BOOTH_KEY,
            "ticket",
            col("draw_order").cast("int"),
            (col("count") / sample_size).alias("weight"),
        )
    )
