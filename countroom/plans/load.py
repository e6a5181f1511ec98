"""Load landed archives into a store exactly once, according to each archive's run mode.

* Every accepted archive gets a row in the sync log, regardless of mode.
* A ``setup`` archive overwrites its election's areas, booths, candidates and parties.
* A ``results`` archive appends its vote counts to the history and upserts them into the results.
* A rejected archive is quarantined with its raw bytes and changes nothing else.
* An archive whose file is missing stays pending, and its receipt is queued in `PENDING_RECEIPTS`.

A load can span any number of archives and elections. Each archive is unzipped and parsed once,
and all tables are updated in one atomic commit, so a failed load is safe to retry.
Sync numbers continue from `SYNC_HEADS`, so a load reads data only for the elections in its batch.
"""

import logging
import math
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct, zeroifnull

from countroom.keys import (
    ARCHIVE_KEY,
    AREA_KEY,
    ELECTION_KEY,
    RESULT_KEY,
    RESULTS_MODE,
    SETUP_MODE,
    SYNC_KEY,
)
from countroom.operators.labels import vote_types
from countroom.operators.ordering import with_row_number
from countroom.operators.records import explode_records, explode_votes
from countroom.operators.results import reduce_to_results
from countroom.operators.skew import salted_join
from countroom.operators.sync_heads import ARRIVAL_ORDER, heads_of
from countroom.operators.validation import validate_and_materialize_archives
from countroom.operators.votes import packed_sort_key
from countroom.scratch import materialize, materialize_with_counts, scratch_scope
from countroom.sources.landing import read_receipts, with_zip_bytes
from countroom.store.catalog import outlives_application
from countroom.store.lasting_views import publish_persistent_views
from countroom.store.parquet import TableChange, Store
from countroom.store.views import publish_views
from countroom.tables import (
    DIMENSIONS,
    OVERTAKEN_UPDATES,
    PENDING_RECEIPTS,
    QUARANTINE,
    RESULTS,
    SYNC_HEADS,
    SYNCS,
    VOTE_TYPES,
    VOTE_UPDATES,
)

DEFAULT_PREFIX = "feed"

_LOG = logging.getLogger(__name__)


def run_feed(
    spark: SparkSession,
    landing_dir: str,
    store_root: str,
    elections: Collection[int] | None = None,
    run_mode: str | None = None,
    area_word: str | None = None,
    prefix: str = DEFAULT_PREFIX,
    any_depth: bool = False,
) -> Store:
    """Load new archives from a landing directory into a store and publish the store's views.

    ``elections``, ``run_mode`` and ``area_word`` filter the run to archives landed with those
    values; the rest stay pending for a later run. With ``any_depth``, a snapshot's timestamp and
    containers are read at any nesting depth, not just directly under the root element.

    Publishes temporary views, plus persistent views if the catalog is backed by a metastore.
    """
    store = Store(spark, store_root, area_word, prefix)
    receipts = read_receipts(spark, landing_dir)
    if elections is not None:
        receipts = receipts.filter(col("election_id").isin(list(elections)))
    load_archives(store, receipts, run_mode, any_depth)
    publish_views(store)
    if outlives_application(spark):
        publish_persistent_views(store)
    return store


def load_archives(
    store: Store,
    archives: DataFrame,
    run_mode: str | None = None,
    any_depth: bool = False,
) -> None:
    """Load the archives that the store has not yet processed, optionally filtered by run mode.

    ``archives`` contains receipts for landed files, or the same columns with ``zip_bytes``.
    """
    with store.lock, scratch_scope():
        store.refresh()
        store.commit(*plan_load(store, archives, run_mode, any_depth))


def plan_load(
    store: Store,
    archives: DataFrame,
    run_mode: str | None = None,
    any_depth: bool = False,
) -> list[TableChange]:
    """Validate pending archives and return the table changes needed to load them."""
    pending = get_pending_archives(store, archives, run_mode)
    return plan_archives(
        store, pending, sync_heads(store, archives), run_mode, any_depth
    )


def plan_archives(
    store: Store,
    archives: DataFrame,
    heads: DataFrame,
    run_mode: str | None = None,
    any_depth: bool = False,
) -> list[TableChange]:
    """Return the changes that load all ``archives``, continuing sync numbers from ``heads``."""
    is_accepted = col("reason").isNull()
    is_missing = col("is_missing")
    predicates = {
        "missing": is_missing,
        "rejected": ~is_accepted & ~is_missing,
        "accepted": is_accepted,
        **{mode: is_accepted & _is_mode(mode) for mode in (SETUP_MODE, RESULTS_MODE)},
    }
    validated, counts = validate_and_materialize_archives(
        with_zip_bytes(archives), any_depth, run_mode, **predicates
    )
    _LOG.info("%(accepted)d archives accepted and %(rejected)d rejected", counts)
    if counts["missing"]:
        _LOG.warning(
            "%d archives could not be found for %s", counts["missing"], store.root
        )

    changes = plan_missing_tables(store)
    validation_results = validated.filter("is_last")
    if counts["missing"] or not store.is_blank(PENDING_RECEIPTS):
        changes += _requeue(store, validation_results)
    if counts["rejected"]:
        changes.append(
            TableChange(QUARANTINE, validation_results.filter(predicates["rejected"]))
        )
    if counts["accepted"]:
        syncs = assign_sync_numbers(
            validation_results.filter(is_accepted), heads, counts["accepted"]
        )
        syncs, sync_counts = materialize_with_counts(syncs, late=_is_late())
        changes.append(TableChange(SYNCS, syncs))
        if counts[SETUP_MODE]:
            setups = validated.filter(predicates[SETUP_MODE])
            changes += plan_dimension_overwrite(
                setups.join(_get_latest_setups(syncs), ARCHIVE_KEY, "semi")
            )
        if counts[RESULTS_MODE]:
            changes += _plan_vote_upserts(
                store,
                validated.filter(predicates[RESULTS_MODE]),
                syncs,
                sync_counts["late"],
            )
    return changes


def get_pending_archives(
    store: Store, archives: DataFrame, run_mode: str | None = None
) -> DataFrame:
    """Return the archives for this store and run mode that are neither logged nor quarantined."""
    if run_mode is not None:
        archives = archives.filter(_is_mode(run_mode))
    if store.area_word is not None:
        archives = archives.filter(col("area_word") == store.area_word)
    archive_keys = archives.select(ARCHIVE_KEY)
    for table in (SYNCS, QUARANTINE):
        if not store.is_blank(table):
            archives = archives.join(
                store.read(table, within=archive_keys), ARCHIVE_KEY, "anti"
            )
    return archives


def sync_heads(store: Store, archives: DataFrame) -> DataFrame:
    """Return the high-water marks in `SYNC_HEADS` for the elections in ``archives``.

    If the store was written without that table, they are derived from the sync log until the next
    sync creates it.
    """
    elections = archives.select(ELECTION_KEY)
    if store.has(SYNC_HEADS) or store.is_blank(SYNCS):
        return store.read(SYNC_HEADS, within=elections)
    return heads_of(store.read(SYNCS, within=elections))


def plan_missing_tables(store: Store) -> list[TableChange]:
    """Return the changes that create the sync log, results and vote types tables if missing."""
    initial_data = {SYNCS: None, RESULTS: None, VOTE_TYPES: vote_types(store.spark)}
    return [
        TableChange(table, df)
        for table, df in initial_data.items()
        if not store.has(table)
    ]


def assign_sync_numbers(
    accepted: DataFrame, heads: DataFrame, archive_count: float = math.inf
) -> DataFrame:
    """Build sync log rows for accepted archives, numbered by arrival after the election's last sync.

    Each row includes its election's sync head and its position in this load as ``arrival_no``.
    ``archive_count`` is the number of accepted archives, if known.
    """
    arrivals = accepted.select(
        *ARCHIVE_KEY, "run_mode", "updated", col("arrived_at").alias("loaded_at")
    )
    arrivals = with_row_number(
        arrivals, ELECTION_KEY, ARRIVAL_ORDER, "arrival_no", archive_count
    )
    with_heads = salted_join(arrivals, heads, ELECTION_KEY, ["archive_id"], "left")
    return with_heads.withColumn(
        "sync_no", zeroifnull("last_sync_no") + col("arrival_no")
    )


def plan_dimension_overwrite(setups: DataFrame) -> list[TableChange]:
    """Return the changes that overwrite dimensions from ``setups`` (one snapshot per election)."""
    return [
        TableChange(
            table, explode_records(setups, table.name, *ELECTION_KEY), replaces=setups
        )
        for table in DIMENSIONS
    ]


def _is_mode(run_mode: str) -> Column:
    return col("run_mode") == run_mode


def _is_late() -> Column:
    return _is_mode(RESULTS_MODE) & (struct(*ARRIVAL_ORDER) < col("last_results"))


def _requeue(store: Store, validation_results: DataFrame) -> list[TableChange]:
    """Queue receipts for missing files and dequeue those accepted or rejected by any load.

    The queue holds one receipt per archive, so a new one (e.g. a corrected path) replaces the old.
    """
    queued = store.read(PENDING_RECEIPTS)
    added = (
        validation_results.filter("is_missing").select(queued.columns).subtract(queued)
    )
    keys_to_remove = (
        validation_results.filter("NOT is_missing")
        .select(ARCHIVE_KEY)
        .union(added.select(ARCHIVE_KEY))
    )
    retained = get_pending_archives(
        store, queued.join(keys_to_remove, ARCHIVE_KEY, "anti")
    )
    pending, counts = materialize_with_counts(
        added.selectExpr("*", "true is_new").unionByName(
            retained.selectExpr("*", "false is_new")
        ),
        new=col("is_new"),
        old=~col("is_new"),
    )
    if not counts["new"] and counts["old"] == queued.count():
        return []
    return [
        TableChange(
            PENDING_RECEIPTS,
            pending if any(counts.values()) else None,
            replaces_all=True,
        )
    ]


def _get_latest_setups(syncs: DataFrame) -> DataFrame:
    """Return each election's latest setup by arrival, unless a newer one is already logged."""
    arrival_key = struct(*ARRIVAL_ORDER)
    is_newer = col("last_setup").isNull() | (arrival_key > col("last_setup"))
    setups = syncs.filter(_is_mode(SETUP_MODE) & is_newer)
    return setups.groupBy(ELECTION_KEY).agg(
        max_by("archive_id", arrival_key).alias("archive_id")
    )


def _plan_vote_upserts(
    store: Store, snapshots: DataFrame, syncs: DataFrame, late_count: int
) -> list[TableChange]:
    """Return the changes that append votes to the history and upsert them into the results.

    ``late_count`` is the number of out-of-order syncs, which arrived before results already loaded
    for their election. Only their votes can be superseded, so only those are compared with the
    stored results.
    """
    # The vote counts compress so well that Spark might choose to broadcast them. A left join
    # prevents that and gives the same result, since every snapshot has a matching sync.
    numbered = snapshots.select(*ARCHIVE_KEY, "counts", "counts_before").join(
        syncs, ARCHIVE_KEY, "left"
    )

    def extract_votes(archives: DataFrame) -> DataFrame:
        return explode_votes(archives, *SYNC_KEY, "arrival_no", *ARRIVAL_ORDER)

    sort_key = packed_sort_key(col("arrival_no"), col("row_pos"))
    upsert = TableChange(RESULTS, reduce_to_results(extract_votes(numbered), sort_key))
    if not (late_count and store.has(VOTE_UPDATES)):
        return [TableChange(VOTE_UPDATES, extract_votes(numbered)), upsert]

    late_archive_keys = syncs.filter(_is_late()).select(ARCHIVE_KEY)
    on_time_votes = extract_votes(numbered.join(late_archive_keys, ARCHIVE_KEY, "anti"))
    late_votes = extract_votes(numbered.join(late_archive_keys, ARCHIVE_KEY, "semi"))
    stored_results = store.read(
        RESULTS, within=materialize(late_votes.select(AREA_KEY).distinct())
    )
    stored_arrival_key = struct(
        col("last_sent.arrived_at").alias("loaded_at"), "last_sent.archive_id"
    )
    flagged_votes = materialize(
        late_votes.join(
            stored_results.select(*RESULT_KEY, "last_sent"), RESULT_KEY, "left"
        )
        .withColumn("is_overtaken", struct(*ARRIVAL_ORDER) < stored_arrival_key)
        .drop("last_sent")
    )
    current_votes = flagged_votes.filter(~col("is_overtaken")).drop("is_overtaken")
    return [
        TableChange(VOTE_UPDATES, on_time_votes.unionByName(current_votes)),
        TableChange(OVERTAKEN_UPDATES, flagged_votes.filter("is_overtaken")),
        upsert,
    ]
