"""Reports on the files listed by each election's feed server and those not yet fetched."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, when

from countroom.functions.listing import (
    FILE_PREFIX,
    file_name,
    file_size,
    parse_file_timestamp,
)
from countroom.keys import ELECTION_KEY, FEED_FILE_KEY
from countroom.sources.election_data import ElectionData


def feed_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file name and numeric timestamp for every directory listing line."""
    return parse_listings(ElectionData(spark, data_dir).feed_listings).drop(
        "listed_bytes"
    )


def latest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest feed file in each listing."""
    return get_latest_files(
        feed_manifest(spark, data_dir), [*ELECTION_KEY, "listed_at"]
    )


def feed_fetch_if_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each election's latest feed file if it has not been downloaded yet."""
    data = ElectionData(spark, data_dir)
    return files_to_fetch(parse_listings(data.feed_listings), data.held_files)


def missed_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published files that were skipped for a newer one or only partially downloaded."""
    data = ElectionData(spark, data_dir)
    return find_missed_files(parse_listings(data.feed_listings), data.held_files)


def parse_listings(listings: DataFrame, prefix: str = FILE_PREFIX) -> DataFrame:
    """Replace ``list_line`` with its parsed fields. ``stamp`` is 0 for non-feed lines."""
    line = col("list_line")
    return listings.withColumns(
        {
            "file_name": file_name(line, prefix),
            "stamp": parse_file_timestamp(line),
            "listed_bytes": file_size(line),
        }
    ).drop("list_line")


def get_latest_files(
    parsed_listings: DataFrame, partition_cols: list[str]
) -> DataFrame:
    """Return the latest feed file in each group's latest listing, taking the first line on ties."""
    window = Window.partitionBy(partition_cols).orderBy(
        desc("listed_at"), desc("stamp"), "listing_pos"
    )
    # Spark also applies the row_number limit before the shuffle, so large groups cause no skew.
    latest = parsed_listings.withColumn("place", row_number().over(window)).filter(
        col("place") == 1
    )
    return latest.filter(col("stamp") > 0).drop("place")


def files_to_fetch(parsed_listings: DataFrame, held_files: DataFrame) -> DataFrame:
    """Return each election's latest file if new. Counts are cumulative, so skip older files."""
    pending_files = get_latest_files(parsed_listings, ELECTION_KEY).join(
        held_files, FEED_FILE_KEY, "anti"
    )
    return pending_files.select(*ELECTION_KEY, "listed_at", "file_name", "stamp")


def find_missed_files(parsed_listings: DataFrame, held_files: DataFrame) -> DataFrame:
    """Find feed files that are ``missing`` from ``held_files`` or truncated (``short``)."""
    published = (
        parsed_listings.filter(col("stamp") > 0)
        .groupBy(FEED_FILE_KEY)
        .agg(
            F.min("listed_at").alias("first_listed"),
            F.max("listed_at").alias("last_listed"),
            F.max("listed_bytes").alias("listed_bytes"),
        )
    )
    downloaded_bytes = col("size_bytes")
    status = when(downloaded_bytes.isNull(), "missing").when(
        downloaded_bytes < col("listed_bytes"), "short"
    )
    return (
        published.join(held_files, FEED_FILE_KEY, "left")
        .select(*published.columns, status.alias("status"))
        .filter(col("status").isNotNull())
    )
