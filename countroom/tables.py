"""Definitions and schemas of every table that the package reads or loads."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from countroom.keys import (
    ARCHIVE_KEY,
    AREA_KEY,
    BALLOT_KEY,
    BOOTH_KEY,
    ELECTION_KEY,
    RESULT_KEY,
    SYNC_KEY,
)
from countroom.operators.results import IMPORT_TYPE, RESULT_MERGE, SENT_TYPE
from countroom.operators.sync_heads import ARRIVAL_TYPE, heads_of


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema and optional key columns.

    If ``merge`` is set, new rows are upserted. It maps each column to the SQL aggregate that
    merges its values for one key; unlisted columns take the latest value.

    ``summary`` pairs an upsert table keyed by election with the function that derives its rows
    from this table's. The store updates both tables in one commit, so they stay consistent.
    """

    name: str
    schema: str
    key: Sequence[str] = ()
    merge: Mapping[str, str] | None = None
    summary: tuple["Table", Callable[[DataFrame], DataFrame]] | None = None

    @cached_property
    def struct(self) -> StructType:
        """The DDL schema parsed into a `StructType`."""
        return StructType.fromDDL(self.schema)

    @property
    def aggregates(self) -> list[str]:
        """The SQL aggregates that merge non-key columns. ``version`` increases with each commit."""
        value_columns = [name for name in self.struct.names if name not in self.key]
        default_aggs = {name: f"max_by(`{name}`, version)" for name in value_columns}
        return [
            f"{sql} AS `{name}`" for name, sql in {**default_aggs, **self.merge}.items()
        ]

    def merged(self, df: DataFrame) -> DataFrame:
        """Reduce ``df`` to one row per key using the table's merge aggregates."""
        return df.groupBy(*self.key).agg(*map(expr, self.aggregates))


# Source tables.

ELECTIONS = Table(
    "elections",
    "election_id bigint, prefix string, area_word string, jurisdiction_id bigint, "
    "polling_day date, previous_election_id bigint",
    ELECTION_KEY,
)
RECEIPTS = Table(
    "receipts",
    "archive_id bigint, election_id bigint, area_word string, run_mode string, "
    "arrived_at timestamp_ntz, file_path string",
)
FEED_ARCHIVES = Table(
    "feed_archives", f"{RECEIPTS.schema}, zip_bytes binary", ["archive_id"]
)
FEED_SNAPSHOTS = Table(
    "feed_snapshots",
    "election_id bigint, sync_no bigint, area_word string, xml_text string",
    SYNC_KEY,
)
FEED_LISTINGS = Table(
    "feed_listings",
    "election_id bigint, listed_at timestamp_ntz, listing_pos int, list_line string",
)
HELD_FILES = Table(
    "held_files",
    "election_id bigint, file_name string, size_bytes bigint, fetched_at timestamp_ntz",
)

_BOOTH_DETAIL_SCHEMA = (
    "fetched_at timestamp_ntz, detail_id bigint, in_area string, formal int, informal int, "
    "total int, exhaust int, orig_name string, description string, address string, suburb string, "
    "latitude decimal(15,8), longitude decimal(15,8)"
)
_CANDIDATE_DETAIL_SCHEMA = (
    "fetched_at timestamp_ntz, detail_id bigint, surname string, givennames string"
)

BOOTH_DETAILS = Table(
    "booth_details",
    f"election_id bigint, area_id bigint, booth_id bigint, {_BOOTH_DETAIL_SCHEMA}",
)
CANDIDATE_DETAILS = Table(
    "candidate_details",
    f"election_id bigint, area_id bigint, ballot_name string, {_CANDIDATE_DETAIL_SCHEMA}",
)

# Loader output tables. Columns sourced from web pages stay null until that data is merged in.

AREAS = Table(
    "areas",
    "election_id bigint, area_id bigint, area_name string, enrolment int, counted decimal(5,2), "
    "declared_party string, declared_name string",
    AREA_KEY,
)
BOOTHS = Table(
    "booths",
    "election_id bigint, area_id bigint, booth_id bigint, booth_name string, booth_type string, "
    + _BOOTH_DETAIL_SCHEMA,
    BOOTH_KEY,
)
CANDIDATES = Table(
    "candidates",
    "election_id bigint, area_id bigint, ballot_position bigint, ballot_name string, "
    f"party string, gender string, sitting string, {_CANDIDATE_DETAIL_SCHEMA}",
    BALLOT_KEY,
)
PARTIES = Table(
    "parties",
    "election_id bigint, party_code string, party_name string",
    [*ELECTION_KEY, "party_code"],
)
DIMENSIONS = (AREAS, BOOTHS, CANDIDATES, PARTIES)

VOTE_TYPES = Table(
    "vote_types", "vote_type int, type string, description string", ["vote_type"]
)
SYNC_HEADS = Table(
    "sync_heads",
    "election_id bigint, last_sync_no bigint, "
    f"last_setup {ARRIVAL_TYPE}, last_results {ARRIVAL_TYPE}",
    ELECTION_KEY,
    {name: f"max({name})" for name in ("last_sync_no", "last_setup", "last_results")},
)
SYNCS = Table(
    "syncs",
    "election_id bigint, sync_no bigint, updated timestamp_ntz, loaded_at timestamp_ntz, "
    "archive_id bigint, run_mode string",
    SYNC_KEY,
    summary=(SYNC_HEADS, heads_of),
)
VOTE_UPDATES = Table(
    "vote_updates",
    "election_id bigint, sync_no bigint, row_pos bigint, area_id bigint, booth_id bigint, "
    "candidate_id bigint, vote_type int, votes int, loaded_at timestamp_ntz",
)
# Counts from a late-loaded archive, for keys already superseded by a newer archive. They were never
# current, so they are stored outside the history, where the last row for a key is its result.
OVERTAKEN_UPDATES = Table("overtaken_updates", VOTE_UPDATES.schema)
RESULTS = Table(
    "results",
    "election_id bigint, area_id bigint, booth_id bigint, candidate_id bigint, vote_type int, "
    f"votes int, last_update timestamp_ntz, first_sent {SENT_TYPE}, last_sent {SENT_TYPE}, "
    f"overwritten_import {IMPORT_TYPE}",
    RESULT_KEY,
    RESULT_MERGE,
)
QUARANTINE = Table("quarantine", f"{FEED_ARCHIVES.schema}, reason string")
# Receipts of archives whose files could not be found yet.
PENDING_RECEIPTS = Table("pending_receipts", RECEIPTS.schema, ARCHIVE_KEY)

LOADER_TABLES = (
    *DIMENSIONS,
    VOTE_TYPES,
    SYNCS,
    VOTE_UPDATES,
    OVERTAKEN_UPDATES,
    RESULTS,
    QUARANTINE,
    PENDING_RECEIPTS,
)
# Input tables for the two standard reports.
REPORT_TABLES = (RESULTS, VOTE_TYPES, CANDIDATES, AREAS, BOOTHS)
