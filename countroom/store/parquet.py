"""A Parquet table store with atomic multi-table commits.

    <root>/<table>/version=<n>/attempt=<id>/*.parquet     rows added by a commit
    <root>/<table>.replaced/version=<n>/attempt=<id>/     tombstones for the elections it replaced
    <root>/_commits/<n>.json                              manifest of the folders active after it

A commit writes new folders and then a small manifest that lists them, so readers never see partial
output from a failed job. Files are never modified or deleted. Threads may share a `Store` instance.
If two instances or applications write concurrently, the later commit is rejected.
"""

import json
import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from threading import RLock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from countroom.keys import AREA_TYPES, ELECTION_KEY
from countroom.operators.skew import salted_join, task_count
from countroom.scratch import create_scratch_folder
from countroom.session import session_defaults
from countroom.sources.folders import Folder
from countroom.store.catalog import define_view, owns_view
from countroom.store.stored_table import TableManifest, StoredTable
from countroom.tables import REPORT_TABLES, Table
from countroom.threads import run_concurrently

# Tiered compaction merges this many folders of one tier into a single folder of the next. This
# keeps the folder count low while rewriting each row only a logarithmic number of times.
FOLDERS_PER_TIER = 16
# Maximum number of election IDs to push down to the scan as an IN list.
MAX_LISTED_ELECTIONS = 10_000
# Target file size for compaction.
TARGET_FILE_BYTES = 32 * 1024 * 1024
# A bucket with this many rows justifies its own file, regardless of its compressed size.
FULL_BUCKET_ROWS = 250_000

# By default, Spark uses a bucketed scan only for joins and aggregations.
_FORCE_BUCKETED_SCAN_CONF = {
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"
}


@dataclass(frozen=True)
class TableChange:
    """A write to one table, which is created if it does not exist.

    Rows are appended, or upserted if the table defines ``merge``. They overwrite all stored rows
    for the elections in ``replaces``, the whole table if ``replaces_all`` is set, or the
    ``combined_folders`` they were read from.

    A new or fully overwritten table is bucketed if it takes upserts or ``bucket_by`` is given.
    ``buckets`` defaults to the session's task count, and ``bucket_by`` to the table's key.
    """

    table: Table
    rows: DataFrame | None = None
    replaces: DataFrame | None = None
    replaces_all: bool = False
    combined_folders: Sequence[str] = ()
    buckets: int = 0
    bucket_by: Sequence[str] = ()


class ConcurrentCommitError(RuntimeError):
    """Another writer committed first. No changes were applied, so the job is safe to retry."""


class Store:
    """A snapshot of the tables under ``root``, as of this instance's last commit or `refresh`.

    If ``area_word`` is set, files and views use the names ``wards``, ``ward_id`` and ``ward`` (or
    the district equivalents), while input and output DataFrames keep ``area_id`` and ``area_name``.
    ``prefix`` is prepended to table names in SQL and in a database. A read-modify-write job must
    hold ``lock`` from the read through the commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        area_word: str | None = None,
        prefix: str | None = None,
    ) -> None:
        if area_word not in (None, *AREA_TYPES):
            raise ValueError(
                f"The area word must be one of {AREA_TYPES}, not {area_word!r}."
            )
        if prefix is not None and not (prefix.isascii() and prefix.isidentifier()):
            raise ValueError(f"{prefix!r} cannot begin the name of a view.")
        self.spark = spark
        self.area_word = area_word
        self.prefix = prefix
        self.version = 0
        self.lock = RLock()
        self._folder = Folder(spark, root)
        self.root = self._folder.uri
        self._contents: dict[str, TableManifest] = {}
        self._views: dict[str, str] = {}
        self._registered: set[Table] = set()
        self.refresh()

    def refresh(self) -> None:
        """Load the latest commit to pick up writes from other instances or applications."""
        with self.lock:
            version = self._newest_version()
            if version == self.version:
                return
            commit = json.loads(self._folder.read_text(_get_commit_path(version)))
            if self.area_word not in (None, commit["area_word"]):
                raise ValueError(
                    f"The store at {self.root} does not hold {self.area_word}s only."
                )
            self.version, self.area_word = version, commit["area_word"]
            self._contents = {
                name: TableManifest(**manifest)
                for name, manifest in commit["tables"].items()
            }
            self._views = commit.get("views", {})
            self.register(*self._registered)

    def stored_name(self, name: str) -> str:
        """Return the physical name of a table or column in this store's files and views."""
        area_type = self.area_word
        name_map = (
            {
                "areas": f"{area_type}s",
                "area_id": f"{area_type}_id",
                "area_name": area_type,
            }
            if area_type
            else {}
        )
        return name_map.get(name, name)

    def public_name(self, table: Table) -> str:
        """Return the table's name in SQL and in a database, including any prefix."""
        return "_".join(filter(None, (self.prefix, self.stored_name(table.name))))

    def with_stored_names(self, rows: DataFrame) -> DataFrame:
        """Rename each column of ``rows`` to its `stored_name`."""
        return (
            rows.toDF(*map(self.stored_name, rows.columns)) if self.area_word else rows
        )

    def has(self, table: Table) -> bool:
        """Return whether the table exists."""
        return table.name in self._contents

    def is_blank(self, table: Table) -> bool:
        """Return whether the table has no data files, without running a Spark job."""
        return not self._stored(table).files.rows

    def bucket_columns(self, table: Table) -> Sequence[str]:
        """Return the bucketing columns. Data already partitioned by them is not shuffled again."""
        return self._stored(table).files.bucket_by or table.key

    def read(self, table: Table, within: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the table, unaffected by later commits; empty if it does not exist.

        ``within`` filters the rows by ``election_id`` and optionally other key columns, which
        lets the scan skip other elections.
        """
        df = self._stored(table).read()
        return (
            df
            if within is None or self.is_blank(table)
            else _filter_by_elections(df, within)
        )

    def register(self, *tables: Table) -> None:
        """Register tables as temporary views under their `public_name`, refreshed on commit."""
        self._registered.update(tables)
        for table in tables:
            df = self.with_stored_names(self.read(table))
            df.createOrReplaceTempView(self.public_name(table))

    def keep_views(self, views: dict[str, str]) -> None:
        """Create persistent catalog views that later commits from any writer keep up to date.

        The queries must reference the tables in `REPORT_TABLES` by `stored_name`.
        """
        with self.lock:
            self.refresh()
            if not views.items() <= self._views.items():
                self._record(self._contents, self._views | views)
            source_ctes = self._view_sources()
            for name, query in views.items():
                define_view(self.spark, name, f"{source_ctes} {query}", self.root)

    def commit(self, *changes: TableChange) -> None:
        """Apply all changes atomically.

        Persistent views are refreshed even when there are no changes, because the previous writer
        may have failed before refreshing them.
        """
        with self.lock:
            incremental = (
                change
                for change in changes
                if not (change.replaces_all or change.combined_folders)
            )
            target_tables = (change.table for change in incremental if change.rows)
            if tables_to_rebucket := list(
                filter(self._has_too_few_buckets, target_tables)
            ):
                self.commit(*map(self._in_buckets, tables_to_rebucket))
            if changes:
                self._record(self.write_files(*changes), self._views)

            changed_tables = {change.table for change in changes}
            changed_tables |= {
                table.summary[0] for table in changed_tables if table.summary
            }
            self.register(*(changed_tables & self._registered))
            if not changed_tables or changed_tables.intersection(REPORT_TABLES):
                self._move_views()
            if compactions := list(
                filter(None, map(self._combine_full_tier, changed_tables))
            ):
                self.commit(*compactions)

    def write_files(self, *changes: TableChange) -> dict[str, TableManifest]:
        """Stage data files concurrently as the first phase of `commit`, invisible to readers."""
        folder = f"version={self.version + 1}/attempt={uuid4().hex}"
        manifests, writes = dict(self._contents), []
        for change in (*changes, *self._summaries_of(changes)):
            table = change.table
            existing = None if change.replaces_all else manifests.get(table.name)
            tiers, tombstone_folders = (
                (dict(existing.rows), list(existing.replaced)) if existing else ({}, [])
            )
            if folder in tiers:
                raise ValueError(f"One commit cannot change {table.name} twice.")
            is_unbucketed = table.merge is None and not change.bucket_by
            initial_buckets = (
                0 if is_unbucketed else change.buckets or task_count(self.spark)
            )
            bucket_spec = (
                (existing.buckets, existing.bucket_by)
                if tiers
                else (initial_buckets, list(change.bucket_by))
            )
            manifest = TableManifest(
                table.schema, tiers, tombstone_folders, *bucket_spec
            )
            manifests[table.name], stored_table = manifest, self._stored(
                table, manifest
            )
            if change.replaces is not None and tiers:
                tombstone_folders.append(folder)
                writes.append(partial(stored_table.retire, change.replaces))
            if change.rows is not None:
                tiers[folder] = (
                    max(map(tiers.pop, change.combined_folders), default=-1) + 1
                )
                writes.append(partial(stored_table.write, change.rows))
        run_concurrently(self.spark, lambda write: write(folder), writes)
        return manifests

    def compact(self, *tables: Table) -> None:
        """Rewrite each table's current rows into a single folder of files sorted by key.

        The file count never increases. A table with enough rows per bucket keeps its bucket count,
        so each bucket is rewritten independently without a shuffle.
        """

        def plan_compaction(table: Table) -> TableChange:
            total_bytes = sum(map(self._folder.size_of, self._folders_of(table)))
            num_files = max(
                1,
                min(math.ceil(total_bytes / TARGET_FILE_BYTES), self.file_count(table)),
            )
            stored_table = self._stored(table)
            sort_cols = table.key or table.struct.names[:3]
            current_buckets = stored_table.files.buckets
            target_buckets = min(num_files, task_count(self.spark))
            if table.merge is None and not current_buckets:
                df = (
                    stored_table.read()
                    .repartitionByRange(num_files, *sort_cols)
                    .sortWithinPartitions(*sort_cols)
                )
                return TableChange(table, df, replaces_all=True)
            keep_buckets = (
                current_buckets > target_buckets
                and stored_table.row_count() >= current_buckets * FULL_BUCKET_ROWS
            )
            return self._in_buckets(
                table, current_buckets if keep_buckets else target_buckets
            )

        with self.lock, session_defaults(self.spark, _FORCE_BUCKETED_SCAN_CONF):
            self.commit(
                *(
                    plan_compaction(table)
                    for table in tables
                    if not self.is_blank(table)
                )
            )

    def file_count(self, table: Table) -> int:
        """Return the number of active data files in the table."""
        return sum(
            len(self._folder.find(f"{folder}/*.parquet"))
            for folder in self._folders_of(table)
        )

    def unused_folders(self) -> list[str]:
        """List folders orphaned by failed jobs or compaction, deletable once nothing reads them."""
        active_folders = {
            f"{self.stored_name(name)}{suffix}/{folder}"
            for name, manifest in self._contents.items()
            for suffix, folders in (
                ("", manifest.rows),
                (".replaced", manifest.replaced),
            )
            for folder in folders
        }
        return [
            f"{self.root}/{folder}"
            for folder in self._folder.find("*/version=*/attempt=*")
            if folder not in active_folders
            and 0 < _parse_version(folder) <= self.version
        ]

    def _stored(
        self, table: Table, manifest: TableManifest | None = None
    ) -> StoredTable:
        manifest = (
            manifest or self._contents.get(table.name) or TableManifest(table.schema)
        )
        location = f"{self.root}/{self.stored_name(table.name)}"
        return StoredTable(self.spark, table, manifest, location, self.stored_name)

    def _folders_of(self, table: Table) -> list[str]:
        return [
            f"{self.stored_name(table.name)}/{folder}"
            for folder in self._stored(table).files.rows
        ]

    def _record(
        self, contents: dict[str, TableManifest], views: dict[str, str]
    ) -> None:
        commit = {"area_word": self.area_word, "tables": contents, "views": views}
        commit_json = json.dumps(commit, default=asdict)
        try:
            self._folder.write_new_text(_get_commit_path(self.version + 1), commit_json)
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"{self.root} changed during the job."
            ) from error
        self.version, self._contents, self._views = self.version + 1, contents, views

    def _summaries_of(self, changes: Sequence[TableChange]) -> Iterator[TableChange]:
        """Yield the matching summary table changes, backfilling any summary that is missing."""
        for change in changes:
            if change.table.summary and not change.combined_folders:
                table, (summary_table, summarize) = change.table, change.table.summary
                df = change.rows and change.rows.to(table.struct)
                if not (
                    self.has(summary_table)
                    or self.is_blank(table)
                    or change.replaces_all
                ):
                    existing_df = self.read(table)
                    existing_df = (
                        existing_df.join(change.replaces, ELECTION_KEY, "anti")
                        if change.replaces
                        else existing_df
                    )
                    df = existing_df.union(df) if df else existing_df
                summary_df = df and summarize(df)
                yield TableChange(
                    summary_table, summary_df, change.replaces, change.replaces_all
                )

    def _has_too_few_buckets(self, table: Table) -> bool:
        """Return whether a write would leave most tasks idle, as after compacting a small table."""
        manifest = self._stored(table).files
        needs_buckets = bool(
            manifest.rows and (table.merge is not None or manifest.bucket_by)
        )
        return needs_buckets and 2 * manifest.buckets < task_count(self.spark)

    def _in_buckets(self, table: Table, buckets: int = 0) -> TableChange:
        """Build a change that rewrites the whole table, keeping its bucketing columns."""
        df = self.read(table)
        bucket_cols = self._stored(table).files.bucket_by
        return TableChange(
            table, df, replaces_all=True, buckets=buckets, bucket_by=bucket_cols
        )

    def _combine_full_tier(self, table: Table) -> TableChange | None:
        tiers = self._stored(table).files.rows
        latest_folders = list(tiers)[-FOLDERS_PER_TIER:]
        if (
            len(latest_folders) < FOLDERS_PER_TIER
            or tiers[latest_folders[0]] != tiers[latest_folders[-1]]
        ):
            return None
        return TableChange(
            table,
            self._stored(table).read(latest_folders),
            combined_folders=latest_folders,
        )

    def _view_sources(self) -> str:
        queries = {
            self.stored_name(table.name): self._stored(table).query()
            for table in REPORT_TABLES
        }
        return "WITH " + ", ".join(
            f"`{name}` AS ({query})" for name, query in queries.items()
        )

    def _move_views(self) -> None:
        if owned_views := [
            name for name in self._views if owns_view(self.spark, name, self.root)
        ]:
            source_ctes = self._view_sources()
            for name in owned_views:
                self.spark.sql(
                    f"ALTER VIEW {name} AS {source_ctes} {self._views[name]}"
                )

    def _newest_version(self) -> int:
        """Find the latest commit version by exponential search.

        Versions are contiguous, so no directory listing is needed.
        """

        def is_missing(version: int) -> bool:
            return not self._folder.has(_get_commit_path(version))

        step = 1
        while not is_missing(self.version + step):
            step *= 2
        search_range = range(self.version + 1, self.version + step)
        return self.version + bisect_left(search_range, True, key=is_missing)


def create_scratch_store(
    spark: SparkSession, area_word: str | None = None, prefix: str | None = None
) -> Store:
    """Create an empty temporary store scoped to the application's lifetime."""
    return Store(spark, create_scratch_folder(spark, "store"), area_word, prefix)


def _filter_by_elections(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    elections = (
        keys_df.select(ELECTION_KEY).dropna().distinct().head(MAX_LISTED_ELECTIONS + 1)
    )
    can_push_down = len(elections) <= MAX_LISTED_ELECTIONS
    if can_push_down:
        election_ids = ", ".join(str(row.election_id) for row in elections)
        rows = rows.filter(f"election_id IN ({election_ids or 'NULL'})")
    if keys_df.columns != ELECTION_KEY:
        return rows.join(keys_df, keys_df.columns, "semi").select(rows.columns)
    if can_push_down:
        return rows
    salt_cols = rows.columns[:3]
    return salted_join(
        rows, keys_df.distinct(), ELECTION_KEY, salt_cols, "semi"
    ).select(rows.columns)


def _get_commit_path(version: int) -> str:
    return f"_commits/{version:010d}.json"


def _parse_version(folder: str) -> int:
    return int(folder.split("/")[1].removeprefix("version="))
