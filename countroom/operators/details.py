"""Booth and candidate details from their web pages, using only the latest fetch of each page."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, when

from countroom.functions.text import normalize_name
from countroom.keys import AREA_KEY, BOOTH_KEY

BOOTH_DETAIL_COLUMNS = (
    "in_area",
    "formal",
    "informal",
    "total",
    "exhaust",
    "orig_name",
    "description",
    "address",
    "suburb",
    "latitude",
    "longitude",
)
CANDIDATE_DETAIL_COLUMNS = ("surname", "givennames")

# Candidate pages have no ballot position, so they are joined by name.
AREA_NAME_KEY = [*AREA_KEY, "name_key"]

# Sort columns that determine the latest fetch of a page.
_FETCH_ORDER = ("fetched_at", "detail_id")


def get_latest_booth_details(booth_details: DataFrame, *columns: str) -> DataFrame:
    """Return each booth's latest ``detail_id`` and ``columns``. Older fetches never fill nulls."""
    return _get_latest_details(booth_details, BOOTH_KEY, columns).drop("fetched_at")


def get_geolocated_booths(booth_details: DataFrame) -> DataFrame:
    """Return the booths whose latest fetch has a valid ``latitude`` and ``longitude``."""
    latest_details = get_latest_booth_details(booth_details, "latitude", "longitude")
    return latest_details.filter(is_valid_position(col("latitude"), col("longitude")))


def is_valid_position(latitude: Column, longitude: Column) -> Column:
    """Check that coordinates are in range and are not the placeholder (0, 0)."""
    is_in_range = (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)
    return is_in_range & ~((latitude == 0) & (longitude == 0))


def with_booth_details(booths: DataFrame, booth_details: DataFrame) -> DataFrame:
    """Add detail columns to booths, keeping existing values unless there is a newer fetch."""
    return _merge_newer_details(
        booths,
        _get_latest_details(booth_details, BOOTH_KEY, BOOTH_DETAIL_COLUMNS),
        BOOTH_KEY,
    )


def with_candidate_details(
    candidates: DataFrame, candidate_details: DataFrame
) -> DataFrame:
    """Add full names to candidates, keeping existing values unless there is a newer fetch."""
    latest_details = _get_latest_details(
        with_name_key(candidate_details), AREA_NAME_KEY, CANDIDATE_DETAIL_COLUMNS
    )
    return _merge_newer_details(
        with_name_key(candidates), latest_details, AREA_NAME_KEY
    ).drop("name_key")


def with_name_key(df: DataFrame, name_column: str = "ballot_name") -> DataFrame:
    """Add ``name_key``, the normalised ballot name used as a join key."""
    return df.withColumn("name_key", normalize_name(name_column))


def _get_latest_details(
    details: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    latest_fetch = max_by(struct(*_FETCH_ORDER, *columns), struct(*_FETCH_ORDER))
    return details.groupBy(*key).agg(latest_fetch.alias("page")).select(*key, "page.*")


def _merge_newer_details(
    df: DataFrame, details: DataFrame, key: list[str]
) -> DataFrame:
    detail_columns = details.drop(*key).columns
    df = df.unionByName(details.limit(0), allowMissingColumns=True)
    joined = df.join(
        details.select(*key, struct(*detail_columns).alias("page")), key, "left"
    )
    page = col("page")
    is_newer = struct(*(f"page.{name}" for name in _FETCH_ORDER)) > struct(
        *_FETCH_ORDER
    )
    return joined.withColumns(
        {
            name: when(is_newer, page[name]).otherwise(col(name))
            for name in detail_columns
        }
    ).drop("page")
