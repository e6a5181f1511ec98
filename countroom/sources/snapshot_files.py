"""Store extracted snapshots as individual XML files so that any of them can be reprocessed.

    <snapshot_dir>/files/<election_id>/<sync_no>/publicResults.xml
    <snapshot_dir>/index/*.parquet

The index records each file's path, size and area word, so readers never list directories.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    zeroifnull,
)

from countroom.keys import SYNC_KEY
from countroom.operators.skew import task_count
from countroom.sources.archives import SNAPSHOT_ENTRY
from countroom.sources.blobs import resolve_filesystem, flat_map_blobs, write_files
from countroom.sources.flattening import (
    CHUNK_SCHEMA,
    SnapshotChunk,
    is_large,
    make_snapshot_reader,
)
from countroom.sources.folders import Folder

_INDEX_SCHEMA = "election_id bigint, sync_no bigint, area_word string, file_path string, size_bytes bigint"


def write_snapshot_files(snapshots: DataFrame, snapshot_dir: str) -> None:
    """Write each snapshot to its own file and append it to the index."""
    root_uri = Folder(snapshots.sparkSession, snapshot_dir).uri
    columns = {
        "file_path": concat_ws(
            "/", lit(f"{root_uri}/files"), *SYNC_KEY, lit(SNAPSHOT_ENTRY)
        ),
        "size_bytes": zeroifnull(octet_length("xml_text")).cast("bigint"),
        "xml_text": col("xml_text").cast("binary"),
    }
    index_entries = write_files(snapshots.withColumns(columns), "file_path", "xml_text")
    index_entries.write.mode("append").parquet(f"{root_uri}/index")


def read_snapshot_files(
    spark: SparkSession, snapshot_dir: str, sync_no: int, any_depth: bool = False
) -> DataFrame:
    """Read each election's snapshot for ``sync_no``, returning one row per `SnapshotChunk`.

    Tasks stream the files, so they do not need to fit in memory. Chunks of large files are
    repartitioned for parallel parsing, while small files are not shuffled after being read. The
    job fails if an indexed file is missing.
    """
    num_partitions = task_count(spark)
    read_snapshot = make_snapshot_reader(any_depth)

    def read_chunks(uri: str, area_word: str) -> Iterator[SnapshotChunk]:
        filesystem, path = resolve_filesystem(uri)
        with filesystem.open_input_file(path) as stream:
            yield from read_snapshot(stream, stream.size(), area_word)

    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{snapshot_dir}/index")
    may_be_large = coalesce(is_large(col("size_bytes")), lit(True))
    files = (
        index.filter(col("sync_no") == sync_no)
        .repartition(num_partitions, "file_path")
        .groupBy(*SYNC_KEY, "file_path")
        .agg(
            F.max("area_word").alias("area_word"),
            bool_or(may_be_large).alias("is_large"),
        )
    )
    small_df, large_df = (
        flat_map_blobs(
            files.filter(size_filter),
            ["file_path", "area_word"],
            read_chunks,
            CHUNK_SCHEMA,
        )
        for size_filter in ("NOT is_large", "is_large")
    )
    return small_df.union(
        large_df.repartition(num_partitions, *SYNC_KEY, "piece_no")
    ).drop("file_path", "is_large")
