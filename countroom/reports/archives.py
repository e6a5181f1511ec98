"""Reports on the contents of pending ZIP archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    length,
    min_by,
    posexplode_outer,
    struct,
    zeroifnull,
)

from countroom.keys import ARCHIVE_KEY, ELECTION_KEY
from countroom.operators.skew import salted_join
from countroom.scratch import materialize
from countroom.sources.archives import SNAPSHOT_ENTRY, list_zip_entries
from countroom.sources.election_data import ElectionData


def archive_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per file in each archive, with its size and hash."""
    return expand_archives(ElectionData(spark, data_dir).feed_archives)


def duplicate_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archives that duplicate an earlier snapshot of their election, with their sizes."""
    return find_duplicate_archives(ElectionData(spark, data_dir).feed_archives)


def expand_archives(archives: DataFrame) -> DataFrame:
    """Explode archives into entries. ``entry_no`` is 1-based, or 0 if empty or unreadable."""
    entries = archives.select(
        "archive_id", posexplode_outer(list_zip_entries(col("zip_bytes")))
    )
    return entries.select(
        "archive_id",
        zeroifnull(col("pos") + 1).alias("entry_no"),
        "col.*",
        col("col.entry_name").eqNullSafe(SNAPSHOT_ENTRY).alias("is_snapshot"),
    )


def find_duplicate_archives(archives: DataFrame) -> DataFrame:
    """Map each duplicate to the first archive that arrived with the same snapshot.

    Snapshots are compared by the hash of their decompressed bytes, which avoids shuffling the
    snapshots or archives and is independent of compression settings.
    """
    with_entries = archives.withColumn("entries", list_zip_entries(col("zip_bytes")))
    snapshots = F.filter("entries", lambda entry: entry["entry_name"] == SNAPSHOT_ENTRY)
    hashed = materialize(
        with_entries.select(
            *ARCHIVE_KEY,
            "arrived_at",
            length("zip_bytes").cast("bigint").alias("zip_size"),
            get(snapshots, 0)["sha256"].alias("sha256"),
        )
    )
    dedup_key = [*ELECTION_KEY, "sha256"]
    original_id = min_by("archive_id", struct("arrived_at", "archive_id")).alias(
        "original_id"
    )
    originals = hashed.groupBy(dedup_key).agg(original_id, count("*").alias("copies"))
    return (
        salted_join(
            hashed, originals.filter(col("copies") > 1), dedup_key, ["archive_id"]
        )
        .filter(col("archive_id") != col("original_id"))
        .select("archive_id", "election_id", "original_id", "zip_size")
    )
