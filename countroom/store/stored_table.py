"""Read and write the folders of a single store table as of one commit.

An upsert table is bucketed and sorted by its key, with the same bucketing in every folder. A load
therefore writes only its own rows, and Spark merges the folders on read, bucket by bucket, without
a shuffle. Keys are unique within a folder, so a single folder is read without merging.

Any table may instead be bucketed by coarser columns, such as the area key. Operations keyed on
those columns, including joins between identically bucketed tables, then also avoid a shuffle.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull
from pyspark.sql.types import LongType, StructField, StructType

from countroom.keys import ELECTION_KEY
from countroom.operators.skew import salted_join
from countroom.store.catalog import register_partitions, write_bucketed
from countroom.tables import Table

_TOMBSTONE_SCHEMA = StructType([StructField("election_id", LongType())])


@dataclass(frozen=True)
class TableManifest:
    """A table's data folders (oldest first, with their compaction tiers) and tombstone folders.

    If ``buckets`` is nonzero, the table is bucketed by ``bucket_by``, or by its key by default.
    """

    schema: str
    rows: dict[str, int] = field(default_factory=dict)
    replaced: list[str] = field(default_factory=list)
    buckets: int = 0
    bucket_by: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class StoredTable:
    """A table's files at ``location``; ``stored_name`` maps logical to physical column names."""

    spark: SparkSession
    table: Table
    files: TableManifest
    location: str
    stored_name: Callable[[str], str]

    def read(self, folders: Collection[str] | None = None) -> DataFrame:
        """Return the current rows, optionally computed from only the given ``folders``."""
        table = self.table
        folders = self.files.rows if folders is None else folders
        if not folders:
            return self.spark.range(0).to(table.struct).limit(0)
        if self.files.buckets:
            df = self.spark.sql(self._attached(folders))
        else:
            df = self._scan(self.location, folders, self._schema)
        df = df.toDF(*table.struct.names, "version")
        if self.files.replaced:
            tombstones_df = self._scan(
                f"{self.location}.replaced", self.files.replaced, _TOMBSTONE_SCHEMA
            )
            cutoffs_df = tombstones_df.groupBy(ELECTION_KEY).agg(
                F.max("version").alias("since")
            )
            df = salted_join(
                df, cutoffs_df, ELECTION_KEY, table.key or table.struct.names, "left"
            )
            df = df.filter(col("version") >= zeroifnull("since"))
        df = table.merged(df) if self._must_merge(folders) else df
        return df.select(table.struct.names)

    def row_count(self) -> int:
        """Return the number of rows in the data files, including superseded rows."""
        return self._scan(self.location, self.files.rows, self._schema).count()

    def query(self) -> str:
        """Return SQL that reads the current rows from catalog tables, using physical names."""
        rows_sql = self._attached(self.files.rows)
        if self.files.replaced:
            tombstones_sql = register_partitions(
                self.spark,
                f"{self.location}.replaced",
                _TOMBSTONE_SCHEMA,
                self.files.replaced,
            )
            rows_sql = f"""
                SELECT * FROM ({rows_sql}) held ANTI JOIN ({tombstones_sql}) retired
                ON retired.election_id = held.election_id AND retired.version > held.version
            """
        if not self._must_merge(self.files.rows):
            return rows_sql
        key_sql = ", ".join(f"`{name}`" for name in self._key)
        return f"SELECT {key_sql}, {', '.join(self.table.aggregates)} FROM ({rows_sql}) GROUP BY {key_sql}"

    def write(self, rows: DataFrame, folder: str) -> None:
        """Write ``rows`` to a new folder. Sorting lets readers skip pages of other elections."""
        rows = rows.to(self.table.struct)
        path = f"{self.location}/{folder}"
        rows = rows.toDF(*self._schema.names)
        if self.files.buckets:
            write_bucketed(rows, path, *self._bucketing)
        else:
            (
                rows.sortWithinPartitions(*self._key) if self._key else rows
            ).write.parquet(path)

    def retire(self, elections: DataFrame, folder: str) -> None:
        """Write tombstones that logically delete these elections' rows in older folders."""
        elections.select(ELECTION_KEY).distinct().write.parquet(
            f"{self.location}.replaced/{folder}"
        )

    @property
    def _schema(self) -> StructType:
        fields = self.table.struct
        return StructType(
            [StructField(self.stored_name(f.name), f.dataType) for f in fields]
        )

    @property
    def _key(self) -> list[str]:
        return list(map(self.stored_name, self.table.key))

    @property
    def _bucketing(self) -> tuple[list[str], int, list[str]]:
        bucket_cols = list(map(self.stored_name, self.files.bucket_by)) or self._key
        return bucket_cols, self.files.buckets, self._key or self._schema.names[:3]

    def _must_merge(self, folders: Collection[str]) -> bool:
        return self.table.merge is not None and len(folders) > 1

    def _attached(self, folders: Collection[str]) -> str:
        return register_partitions(
            self.spark, self.location, self._schema, folders, *self._bucketing
        )

    def _scan(
        self, location: str, folders: Collection[str], schema: StructType
    ) -> DataFrame:
        read_schema = (
            StructType([*schema]).add("version", "long").add("attempt", "string")
        )
        reader = self.spark.read.schema(read_schema).option("basePath", location)
        return reader.parquet(*(f"{location}/{folder}" for folder in folders)).drop(
            "attempt"
        )
