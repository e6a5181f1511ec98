"""Landing directories that stage downloaded archives for loading.

    <landing_dir>/archives/<election_id>/<archive_id>.zip
    <landing_dir>/receipts/*.parquet

A receipt holds an archive's metadata and is written after its download completes. Loaders discover
archives only through receipts, so they never list the archives, never see a partial file, and can
skip already loaded archives without opening them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    element_at,
    format_string,
    ifnull,
    lit,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from countroom.keys import ARCHIVE_KEY
from countroom.operators.skew import spread, task_count
from countroom.scratch import materialize
from countroom.sources.blobs import file_exists, read_first_file, write_files
from countroom.sources.folders import Folder
from countroom.tables import RECEIPTS

# Approximate bytes of receipts per micro-batch, or about 300,000 archives. Every load also scans
# the stored log and results, so a backlog should be processed in few batches.
RECEIPT_BYTES = 8 * 1024 * 1024


def land_archives(archives: DataFrame, landing_dir: str) -> None:
    """For each archive without a receipt, write its ``zip_bytes`` to a file and append a receipt."""
    folder = Folder(archives.sparkSession, landing_dir)
    if folder.has(RECEIPTS.name):
        archives = archives.join(
            read_receipts(archives.sparkSession, landing_dir), ARCHIVE_KEY, "anti"
        )
    path = format_string("%s/archives/%d/%d.zip", lit(folder.uri), *ARCHIVE_KEY)
    receipts = write_files(
        archives.withColumn("file_path", path), "file_path", "zip_bytes"
    )
    receipts.write.mode("append").parquet(f"{landing_dir}/{RECEIPTS.name}")


def read_receipts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the receipts: one row per landed archive, without its bytes."""
    return spark.read.schema(RECEIPTS.schema).parquet(f"{landing_dir}/{RECEIPTS.name}")


def stream_receipts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream receipts to load archives as they land. The directory may initially be empty."""
    Folder(spark, landing_dir).create(RECEIPTS.name)
    reader = spark.readStream.schema(RECEIPTS.schema)
    return reader.option("maxBytesPerTrigger", RECEIPT_BYTES).parquet(
        f"{landing_dir}/{RECEIPTS.name}"
    )


def with_zip_bytes(archives: DataFrame) -> DataFrame:
    """Read the files referenced by receipts into ``zip_bytes``, unless that column already exists.

    Receipts are deduplicated to one row per archive, even if archives share a file. The earliest
    receipt whose file exists is kept, falling back to the latest receipt.

    ``is_missing`` flags files that cannot be found, including null paths, directories and invalid
    URIs. The archive itself may still be valid, so it should be neither loaded nor rejected.
    """
    if "zip_bytes" in archives.columns:
        return archives.withColumn("is_missing", lit(False))
    metadata_cols = ["arrived_at", *archives.drop(*ARCHIVE_KEY, "arrived_at").columns]
    receipts = sort_array(collect_set(struct(*metadata_cols)))
    # Tiny rows reference large files, so Spark must not size these partitions by input bytes.
    receipts_by_archive = (
        archives.repartition(task_count(archives.sparkSession), *ARCHIVE_KEY)
        .groupBy(ARCHIVE_KEY)
        .agg(receipts.alias("receipts"), receipts["file_path"].alias("paths"))
    )
    selected_receipt = element_at("receipts", ifnull("file_no", lit(-1)))
    return (
        read_first_file(receipts_by_archive, "paths", "zip_bytes")
        .withColumns({name: selected_receipt[name] for name in metadata_cols})
        .select(
            *archives.columns,
            "zip_bytes",
            col("zip_bytes").isNull().alias("is_missing"),
        )
    )


def filter_delivered_receipts(receipts: DataFrame) -> DataFrame:
    """Return receipts whose files exist, materialized so late files cannot change the result."""
    return materialize(spread(receipts, ARCHIVE_KEY).filter(file_exists("file_path")))


def read_downloads(
    spark: SparkSession, path: str, election_id: int, area_word: str, run_mode: str
) -> DataFrame:
    """Read one election's ZIP files from a directory or glob, as input for `land_archives`.

    ``arrived_at`` is the file's modification time. ``archive_id`` is a hash of the path, that time
    and the run mode, so a file downloaded again under the same name is a new archive, and the same
    file can be used for both a setup run and a results run.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path)
    fingerprint = xxhash64("path", "modificationTime", lit(run_mode))
    return files.select(
        shiftrightunsigned(fingerprint, 1).alias("archive_id"),
        lit(election_id).cast("bigint").alias("election_id"),
        lit(area_word).alias("area_word"),
        lit(run_mode).alias("run_mode"),
        col("modificationTime").cast("timestamp_ntz").alias("arrived_at"),
        col("path").alias("file_path"),
        col("content").alias("zip_bytes"),
    )
