"""Read the election tables stored under a ``data_dir``."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from countroom import tables
from countroom.keys import RESULT_KEY
from countroom.operators.labels import summarize_booths
from countroom.operators.skew import spread
from countroom.operators.votes import current_votes
from countroom.store.parquet import Store
from countroom.tables import Table


def _table_property(table: Table) -> cached_property:
    return cached_property(lambda data: data.read(table))


def _repartitioned_table_property(table: Table) -> cached_property:
    return cached_property(lambda data: spread(data.read(table), table.key))


class ElectionData:
    """Reader for a directory of ``<table>.parquet`` tables, a loader-written store, or both.

    Tables are opened lazily, so only the tables that a job reads need to exist.
    """

    elections = _table_property(tables.ELECTIONS)
    feed_archives = _repartitioned_table_property(tables.FEED_ARCHIVES)
    feed_snapshots = _repartitioned_table_property(tables.FEED_SNAPSHOTS)
    feed_listings = _table_property(tables.FEED_LISTINGS)
    held_files = _table_property(tables.HELD_FILES)
    syncs = _table_property(tables.SYNCS)
    vote_updates = _table_property(tables.VOTE_UPDATES)
    areas = _table_property(tables.AREAS)
    booths = _table_property(tables.BOOTHS)
    candidates = _table_property(tables.CANDIDATES)
    booth_details = _table_property(tables.BOOTH_DETAILS)
    candidate_details = _table_property(tables.CANDIDATE_DETAILS)

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = spark
        self._data_dir = str(data_dir)
        self._store = Store(spark, self._data_dir)

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema. Columns missing from its files are null."""
        is_store = self._store.version > 0
        if self._store.has(table) or (is_store and table in tables.LOADER_TABLES):
            return self._store.read(table)
        path = f"{self._data_dir}/{table.name}.parquet"
        return self._spark.read.schema(table.schema).parquet(path)

    @cached_property
    def results(self) -> DataFrame:
        """Current ``votes`` per result key, read from the store or else derived from vote updates."""
        if self._store.has(tables.RESULTS):
            return self._store.read(tables.RESULTS).select(*RESULT_KEY, "votes")
        return current_votes(self.vote_updates)

    @cached_property
    def booth_summary(self) -> DataFrame:
        """Current party totals per booth."""
        return summarize_booths(self.results, self.areas, self.booths, self.candidates)
