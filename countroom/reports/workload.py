"""Vote-counting workload, estimated with fixed-size mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    substring_index,
    xxhash64,
)

from countroom.functions.numbers import sums
from countroom.functions.text import normalize_code
from countroom.keys import AREA_KEY, BOOTH_KEY, VOTE_TYPE_PRIMARY
from countroom.operators.votes import filter_by_vote_type, sum_votes_by
from countroom.sources.election_data import ElectionData

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_PRECISION = 14


def approx_booth_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate ballot count quantiles by booth type, for planning count staffing."""
    data = ElectionData(spark, data_dir)
    return booth_size_quantiles(data.results, data.booths)


def approx_reporting_booths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of booths and areas with votes loaded per day, per year and overall."""
    return estimate_reporting(ElectionData(spark, data_dir).vote_updates)


def booth_size_quantiles(
    results: DataFrame, booths: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate quantiles of primary vote totals by booth type, for known booths that have reported."""
    sizes = sum_votes_by(
        filter_by_vote_type(results, VOTE_TYPE_PRIMARY), BOOTH_KEY
    ).filter(col("primary_votes") > 0)
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx("primary_votes", fractions, QUANTILE_ACCURACY)
    return (
        sizes.join(booths, BOOTH_KEY)
        .groupBy(normalize_code("booth_type").alias("booth_type"))
        .agg(
            count("*").alias("booth_count"),
            *(
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def estimate_reporting(updates: DataFrame) -> DataFrame:
    """Build daily HyperLogLog sketches once, then merge them for yearly and overall estimates."""
    sketch_keys = {"booth_estimate": BOOTH_KEY, "area_estimate": AREA_KEY}
    daily_sketches = (
        updates.filter(col("votes") > 0)
        .groupBy(col("loaded_at").cast("date").alias("day"))
        .agg(
            count("*").alias("row_count"),
            *(
                hll_sketch_agg(xxhash64(*key), SKETCH_PRECISION).alias(name)
                for name, key in sketch_keys.items()
            ),
        )
    )
    day = col("day").cast("string")
    period_labels = array(day, substring_index(day, "-", 1), lit("all"))
    return (
        daily_sketches.withColumn("period_label", explode(period_labels))
        .groupBy("period_label")
        .agg(
            *sums("row_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_keys
            ),
        )
    )
