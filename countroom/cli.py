"""Load election result feeds and report on the vote count."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from countroom import tables
from countroom.catalog import discover_queries
from countroom.keys import AREA_TYPES, RESULTS_MODE, SETUP_MODE
from countroom.plans.corrections import (
    WITHDRAWN_SYNCS,
    quarantine_stale_receipts,
    retry_archives,
    withdraw_syncs,
)
from countroom.plans.dumps import REJECTED_STATEMENTS, import_dump
from countroom.plans.load import DEFAULT_PREFIX, run_feed
from countroom.plans.publish import publish_store
from countroom.plans.replicas import sync_replicas
from countroom.plans.site_export import build_area_documents, export_documents
from countroom.session import build_session
from countroom.sources.election_data import ElectionData
from countroom.sources.landing import land_archives, read_downloads, read_receipts
from countroom.store.catalog import drop_stale_tables, outlives_application
from countroom.store.database import Database
from countroom.store.lasting_views import (
    publish_election_views,
    publish_persistent_views,
)
from countroom.store.parquet import Store
from countroom.store.views import publish_database_views, publish_views
from countroom.streaming.archives import start_loader

_MODES = (SETUP_MODE, RESULTS_MODE)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    options.command(options)


def _cmd_land(options: argparse.Namespace) -> None:
    """Copy one election's downloaded ZIP files into a landing directory."""
    downloads_df = read_downloads(
        build_session(),
        options.downloads,
        options.election,
        options.area_word,
        options.mode,
    )
    land_archives(downloads_df, options.landing)


def _cmd_load(options: argparse.Namespace) -> None:
    """Incrementally load archives from a landing directory into a store."""
    store = run_feed(
        build_session(),
        options.landing,
        options.store,
        options.elections,
        options.mode,
        options.area_word,
        any_depth=options.any_depth,
    )
    sync_count = store.read(tables.SYNCS).count()
    rejected_count = store.read(tables.QUARANTINE).count()
    print(f"Syncs logged: {sync_count}. Archives in quarantine: {rejected_count}.")
    if not store.is_blank(tables.PENDING_RECEIPTS):
        print(f"Archives not found yet: {store.read(tables.PENDING_RECEIPTS).count()}.")


def _cmd_watch(options: argparse.Namespace) -> None:
    """Run a streaming query that loads archives as they arrive."""
    store = Store(build_session(), options.store, options.area_word)
    query = start_loader(
        store, options.landing, options.mode, options.every, options.any_depth
    )
    query.awaitTermination()


def _cmd_pending(options: argparse.Namespace) -> None:
    """List receipts whose files have not arrived, optionally quarantining stale ones first."""
    store = _open_existing_store(options.store)
    if options.abandon_before:
        print(
            f"Receipts moved to quarantine: {quarantine_stale_receipts(store, options.abandon_before)}."
        )
    _write_or_show(
        store.read(tables.PENDING_RECEIPTS).sort("arrived_at", "archive_id"), options
    )


def _cmd_retry(options: argparse.Namespace) -> None:
    """Reprocess rejected, ignored or abandoned archives, optionally overriding their settings."""
    store = _open_existing_store(options.store)
    settings = {"run_mode": options.mode, "area_word": options.area_word}
    overrides = {name: lit(value) for name, value in settings.items() if value}
    receipts_df = read_receipts(store.spark, options.landing).withColumns(overrides)
    retry_df = receipts_df.filter(col("archive_id").isin(options.archives))
    retry_archives(store, retry_df, options.any_depth)


def _cmd_withdraw(options: argparse.Namespace) -> None:
    """Roll back the given syncs of one election, restoring the vote counts they overwrote."""
    store = _open_existing_store(options.store)
    syncs = [(options.election, sync_no, options.reason) for sync_no in options.syncs]
    withdraw_syncs(store, store.spark.createDataFrame(syncs, WITHDRAWN_SYNCS.schema))


def _cmd_import(options: argparse.Namespace) -> None:
    """Import a SQL dump of per-election tables, using prefixes from the store's elections table."""
    store = Store(build_session(), options.store)
    import_dump(store, options.dump, ElectionData(store.spark, options.store).elections)
    sync_count = store.read(tables.SYNCS).count()
    rejected_count = store.read(REJECTED_STATEMENTS).count()
    print(f"Syncs logged: {sync_count}. Statements set aside: {rejected_count}.")


def _cmd_replicate(options: argparse.Namespace) -> None:
    """Sync replicas with this store, sending each only the rows that differ."""
    replicas = {root: root for root in options.replicas}
    metrics_df, failures = sync_replicas(_open_existing_store(options.store), replicas)
    for totals in (
        metrics_df.groupBy("replica").sum("inserted", "updated", "deleted").collect()
    ):
        print("{}: {} rows inserted, {} updated, {} deleted".format(*totals))
    if failures:
        raise SystemExit(f"Not brought up to date: {', '.join(failures)}")


def _cmd_list(_: argparse.Namespace) -> None:
    """List the available queries with a summary of each."""
    for name, query in sorted(discover_queries().items()):
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _cmd_query(options: argparse.Namespace) -> None:
    """Run a named query on a store or a directory of tables."""
    _write_or_show(
        discover_queries()[options.name](build_session(), options.data_dir), options
    )


def _cmd_sql(options: argparse.Namespace) -> None:
    """Run SQL over a store's tables and views."""
    store = _open_existing_store(options.store, options.prefix)
    publish_views(store)
    store.register(*tables.LOADER_TABLES)
    _write_or_show(store.spark.sql(options.statement), options)


def _cmd_publish(options: argparse.Namespace) -> None:
    """Sync a store's tables and views to one or more relational databases."""
    store = _open_existing_store(options.store, options.prefix)
    properties = (
        json.loads(options.properties.read_text()) if options.properties else {}
    )
    for url in options.urls:
        database = Database(store.spark, url, properties)
        for name, changed_count in publish_store(store, database).items():
            print(f"{name}: {changed_count} rows changed")
        publish_database_views(store, database)


def _views(options: argparse.Namespace) -> None:
    """Register a store's two reports as persistent views in the Spark catalog."""
    store = _open_existing_store(options.store, options.prefix)
    if not outlives_application(store.spark):
        print(
            "Warning: without a metastore, the views end with this command.",
            file=sys.stderr,
        )
    print(*publish_persistent_views(store), sep="\n")
    if options.elections:
        elections_df = ElectionData(store.spark, options.store).elections
        for views in publish_election_views(
            store, elections_df, options.elections
        ).values():
            print(*views, sep="\n")


def _cmd_export(options: argparse.Namespace) -> None:
    """Write each area's results as a JSON document."""
    data = ElectionData(_open_existing_store(options.store).spark, options.store)
    # Stored booths are already enriched from their web pages, so reuse them as the pages input.
    documents_df = build_area_documents(
        data.results, data.areas, data.booths, data.candidates, data.booths
    )
    export_documents(documents_df, options.site)


def _cmd_compact(options: argparse.Namespace) -> None:
    """Compact a store's tables into fewer files and list its unused directories."""
    store = _open_existing_store(options.store)
    store.compact(*filter(store.has, tables.LOADER_TABLES))
    if outlives_application(store.spark):
        drop_stale_tables(store.spark)
    print(*store.unused_folders(), sep="\n")


def _open_existing_store(root: str, prefix: str | None = None) -> Store:
    store = Store(build_session(), root, prefix=prefix)
    if store.version == 0:
        raise SystemExit(f"Nothing has been loaded into {root}.")
    return store


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("countroom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    land = add_command("land", _cmd_land, "downloads", "landing")
    land.add_argument("--election", type=int, required=True)
    land.add_argument("--mode", choices=_MODES, required=True)
    land.add_argument("--area-word", choices=AREA_TYPES, default=AREA_TYPES[0])

    load = add_command("load", _cmd_load, "landing", "store")
    watch = add_command("watch", _cmd_watch, "landing", "store")
    load.add_argument(
        "--elections", type=int, nargs="+", help="load only these elections"
    )
    watch.add_argument(
        "--every", default="30 seconds", help="how often to look for archives"
    )
    for cmd_parser in (load, watch):
        cmd_parser.add_argument(
            "--mode", choices=_MODES, help="load only archives of this mode"
        )
        cmd_parser.add_argument(
            "--area-word",
            choices=AREA_TYPES,
            help="load only such feeds, and name areas so",
        )

    retry = add_command("retry", _cmd_retry, "landing", "store")
    retry.add_argument("--archives", type=int, nargs="+", required=True)
    retry.add_argument("--mode", choices=_MODES)
    retry.add_argument("--area-word", choices=AREA_TYPES)
    for cmd_parser in (load, watch, retry):
        cmd_parser.add_argument(
            "--any-depth", action="store_true", help="look for the content at any depth"
        )

    withdraw = add_command("withdraw", _cmd_withdraw, "store")
    withdraw.add_argument("--election", type=int, required=True)
    withdraw.add_argument("--syncs", type=int, nargs="+", required=True)
    withdraw.add_argument("--reason", required=True)

    add_command("import", _cmd_import, "dump", "store")
    add_command("replicate", _cmd_replicate, "store").add_argument(
        "replicas", nargs="+", metavar="replica"
    )

    add_command("list", _cmd_list)
    query = add_command("query", _cmd_query)
    sql = add_command("sql", _cmd_sql, "store", "statement")
    query.add_argument("name", choices=sorted(discover_queries()), metavar="name")
    query.add_argument("data_dir")
    pending = add_command("pending", _cmd_pending, "store")
    pending.add_argument(
        "--abandon-before",
        type=datetime.fromisoformat,
        help="an arrival time, as 2015-01-31T18:00",
    )
    for cmd_parser in (query, sql, pending):
        cmd_parser.add_argument(
            "--output", help="write all rows to this new Parquet folder"
        )
        cmd_parser.add_argument(
            "--rows", type=int, default=20, help="otherwise show this many"
        )

    publish = add_command("publish", _cmd_publish, "store")
    publish.add_argument("urls", nargs="+", metavar="jdbc-url")
    publish.add_argument(
        "--properties", type=Path, help="a JSON file with user and password"
    )
    views = add_command("views", _views, "store")
    views.add_argument(
        "--elections", type=int, nargs="+", help="give these views of their own"
    )
    for cmd_parser in (sql, publish, views):
        cmd_parser.add_argument(
            "--prefix", default=DEFAULT_PREFIX, help="how table names begin"
        )

    add_command("export", _cmd_export, "store", "site")
    add_command("compact", _cmd_compact, "store")
    return parser
