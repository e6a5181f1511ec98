"""Geospatial reports. A booth's coordinates come from the latest fetch of its web page."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    floor,
    inline,
    struct,
)

from countroom.functions import geo
from countroom.functions.numbers import safe_divide, sums
from countroom.functions.parties import PRIMARY_COLUMNS
from countroom.keys import BOOTH_KEY, ELECTION_KEY
from countroom.operators.details import get_geolocated_booths
from countroom.operators.places import shift_to_next_elections
from countroom.operators.proximity import cluster_by_distance, find_knn_candidates
from countroom.operators.skew import skew_join, sparse_left_join
from countroom.scratch import materialize
from countroom.sources.election_data import ElectionData

# Searches run over distinct locations, since any number of booths may share the same coordinates.
_LOCATION_KEY = [*ELECTION_KEY, "latitude", "longitude"]


def nearest_booths(
    spark: SparkSession, data_dir: str, k: int = 3, radius: float = 10_000
) -> DataFrame:
    """Return each booth's nearest neighbours in the same election, within ``radius`` metres."""
    return find_neighbours(ElectionData(spark, data_dir).booth_details, k, radius)


def vote_map_cells(
    spark: SparkSession, data_dir: str, cells_per_degree: int = 10
) -> DataFrame:
    """Aggregate booth results on a latitude/longitude grid for result maps."""
    data = ElectionData(spark, data_dir)
    return sum_by_map_cell(data.booth_summary, data.booth_details, cells_per_degree)


def notional_results(
    spark: SparkSession, data_dir: str, radius: float = 5_000
) -> DataFrame:
    """Map the previous election's votes onto current boundaries as the baseline for swings."""
    data = ElectionData(spark, data_dir)
    return redistribute_votes(
        data.booth_summary, data.booth_details, data.elections, radius
    )


def venue_clusters(spark: SparkSession, data_dir: str, radius: float = 50) -> DataFrame:
    """Assign one venue id to all booths that share a building, across areas and elections."""
    return group_into_venues(ElectionData(spark, data_dir).booth_details, radius)


def find_neighbours(
    booth_details: DataFrame, k: int = 3, radius: float = 10_000
) -> DataFrame:
    """Find up to ``k`` neighbours per geolocated booth, ranked by distance, area and booth id."""
    # Keep k + 1 booths per location, because each booth's self-match is filtered out later.
    booths = materialize(get_geolocated_booths(booth_details))
    location_booths = _top_n_per_group(
        booths, _LOCATION_KEY, ["area_id", "booth_id"], k + 1
    )
    neighbour = struct(
        col("area_id").alias("neighbour_area_id"),
        col("booth_id").alias("neighbour_booth_id"),
    )
    locations = materialize(
        location_booths.groupBy(_LOCATION_KEY).agg(
            collect_list(neighbour).alias("tenants")
        )
    )
    pairs = find_knn_candidates(
        locations.select(*_LOCATION_KEY, geo.make_point().alias("probe")),
        locations.select(*ELECTION_KEY, "tenants", geo.make_point().alias("site")),
        ELECTION_KEY,
        k + 1,
        radius,
    )
    order_cols = ["metres", "neighbour_area_id", "neighbour_booth_id"]
    nearest = _top_n_per_group(
        pairs.select(*_LOCATION_KEY, "metres", inline("tenants")),
        _LOCATION_KEY,
        order_cols,
        k + 1,
    )

    is_self_match = (col("area_id") == col("neighbour_area_id")) & (
        col("booth_id") == col("neighbour_booth_id")
    )
    return _top_n_per_group(
        booths.join(nearest, _LOCATION_KEY).filter(~is_self_match),
        BOOTH_KEY,
        order_cols,
        k,
    ).select(
        *BOOTH_KEY,
        col("place").alias("neighbour_rank"),
        "neighbour_area_id",
        "neighbour_booth_id",
        "metres",
    )


def sum_by_map_cell(
    booth_summary: DataFrame, booth_details: DataFrame, cells_per_degree: int = 10
) -> DataFrame:
    """Sum votes per grid cell, binning exact decimal coordinates to avoid floating-point error."""
    cells = (
        booth_summary.join(get_geolocated_booths(booth_details), BOOTH_KEY)
        .groupBy(
            *ELECTION_KEY,
            floor(col("latitude") * cells_per_degree).cast("int").alias("lat_cell"),
            floor(col("longitude") * cells_per_degree).cast("int").alias("lon_cell"),
        )
        .agg(
            count("*").alias("booth_count"),
            *sums(*PRIMARY_COLUMNS, "tcp_alp", "tcp_lnp"),
        )
    )
    return cells.withColumn(
        "alp_tcp_share", safe_divide("tcp_alp", col("tcp_alp") + col("tcp_lnp"))
    )


def redistribute_votes(
    booth_summary: DataFrame,
    booth_details: DataFrame,
    elections: DataFrame,
    radius: float = 5_000,
) -> DataFrame:
    """Reassign each booth of the previous election to the area of the nearest current booth.

    A booth with no coordinates, or no current booth within ``radius`` metres, keeps its own area.
    """
    geolocated = materialize(get_geolocated_booths(booth_details))
    locations = geolocated.groupBy(_LOCATION_KEY).agg(
        F.min("area_id").alias("new_area_id")
    )
    previous_locations = shift_to_next_elections(
        locations.select(_LOCATION_KEY), elections, _LOCATION_KEY
    )
    pairs = find_knn_candidates(
        previous_locations.withColumn("probe", geo.make_point()),
        locations.select(*ELECTION_KEY, "new_area_id", geo.make_point().alias("site")),
        ELECTION_KEY,
        1,
        radius,
    )
    area_mapping = _top_n_per_group(
        pairs, _LOCATION_KEY, ["metres", "new_area_id"], 1
    ).select(*_LOCATION_KEY, "new_area_id")

    previous_booths = shift_to_next_elections(
        booth_summary.join(geolocated, BOOTH_KEY, "left"), elections, BOOTH_KEY
    )
    return (
        sparse_left_join(
            materialize(previous_booths), area_mapping, _LOCATION_KEY, BOOTH_KEY
        )
        .groupBy(*ELECTION_KEY, coalesce("new_area_id", "area_id").alias("area_id"))
        .agg(
            count("*").alias("booth_count"),
            count_if(col("new_area_id") != col("area_id")).alias("moved_in"),
            *sums(*PRIMARY_COLUMNS),
        )
    )


def group_into_venues(booth_details: DataFrame, radius: float = 50) -> DataFrame:
    """Cluster booths transitively within ``radius`` metres. Venue id is the lowest detail id."""
    booths = get_geolocated_booths(booth_details).select(
        *BOOTH_KEY, "detail_id", geo.make_point().alias("site")
    )
    clustered = materialize(cluster_by_distance(booths, radius).drop("site"))
    venues = clustered.groupBy("cluster").agg(
        F.min("detail_id").alias("venue_id"),
        count("*").alias("venue_booths"),
        count_distinct("election_id").alias("venue_elections"),
    )
    return skew_join(clustered, venues, ["cluster"], BOOTH_KEY).drop(
        "cluster", "detail_id"
    )


def _top_n_per_group(
    df: DataFrame, partition_cols: list[str], order_cols: list[str], n: int
) -> DataFrame:
    """Keep the top ``n`` rows per group, ranked in ``place``. Spark limits before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(partition_cols).orderBy(order_cols)
    )
    return df.withColumn("place", row_number).filter(col("place") <= n)
