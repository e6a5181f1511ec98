"""Repair a store: retry archives, quarantine missing ones, or roll back invalid syncs."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    lower,
    max_by,
    struct,
    trim,
    when,
)

from countroom.keys import (
    ARCHIVE_KEY,
    AREA_TYPES,
    BOOTH_KEY,
    ELECTION_KEY,
    VOTE_TYPE_PRIMARY,
    RESULT_KEY,
    RESULTS_MODE,
    SETUP_MODE,
    SYNC_KEY,
    VOTE_TYPE_TCP,
)
from countroom.operators.results import LAST_IMPORT, SENT_TYPE, reduce_to_results
from countroom.operators.skew import salted_join
from countroom.operators.sync_heads import heads_of
from countroom.plans.load import load_archives, plan_archives
from countroom.reports.sync_log import assess_syncs
from countroom.scratch import materialize, materialize_with_counts, scratch_scope
from countroom.sources.election_data import ElectionData
from countroom.sources.landing import with_zip_bytes
from countroom.store.parquet import TableChange, Store, create_scratch_store
from countroom.tables import (
    OVERTAKEN_UPDATES,
    PENDING_RECEIPTS,
    QUARANTINE,
    RESULTS,
    SYNCS,
    VOTE_UPDATES,
    Table,
)

# Quarantine reason for an archive whose file never arrived.
MISSING_FILE = "missing_file"

WITHDRAWN_SYNCS = Table(
    "withdrawn_syncs", "election_id bigint, sync_no bigint, reason string", SYNC_KEY
)


def quarantine_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all archives, retry those with a mistyped mode or wrong area type, and report status."""
    archives = ElectionData(spark, data_dir).feed_archives
    store = create_scratch_store(spark)
    load_archives(store, archives)
    first_reasons = store.read(QUARANTINE).select(
        *ARCHIVE_KEY, col("reason").alias("first_reason")
    )
    attempts = archives.join(first_reasons, ARCHIVE_KEY, "left")

    area_type, (district, ward) = col("area_word"), AREA_TYPES
    other_type = when(area_type == district, ward).when(area_type == ward, district)
    new_type = coalesce(
        when(col("first_reason") == "no_container", other_type), area_type
    )
    new_mode = lower(trim("run_mode"))
    attempts = attempts.withColumn(
        "retried", (new_type != area_type) | (new_mode != col("run_mode"))
    )
    settings = {"area_word": new_type, "run_mode": new_mode}
    retry_archives(
        store, attempts.filter("retried").withColumns(settings).select(archives.columns)
    )
    return with_archive_status(
        store, attempts.select(*ARCHIVE_KEY, "retried", "first_reason")
    )


def sync_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back stale, unlogged and incomplete syncs, and report the outcome per result key."""
    data = ElectionData(spark, data_dir)
    store = create_scratch_store(spark)
    store.commit(
        TableChange(SYNCS, data.syncs),
        TableChange(VOTE_UPDATES, data.vote_updates),
        TableChange(RESULTS, reduce_to_results(data.vote_updates)),
    )
    before = store.read(RESULTS).select(*RESULT_KEY, col("votes").alias("old_votes"))
    withdraw_syncs(store, find_invalid_syncs(data.vote_updates, data.syncs))
    after = store.read(RESULTS).select(
        *RESULT_KEY, "votes", "last_update", "last_sent.sync_no"
    )
    outcome = (
        when(col("sync_no").isNull(), "removed")
        .when(col("votes").eqNullSafe(col("old_votes")), "unchanged")
        .otherwise("restored")
    )
    return before.join(after, RESULT_KEY, "left").withColumn("outcome", outcome)


def quarantine_stale_receipts(store: Store, arrived_before: datetime) -> int:
    """Quarantine pending receipts older than ``arrived_before`` and return how many were moved.

    Loaders then stop polling for their files, so lost downloads cannot grow the queue without
    bound. `retry_archives` can still load a file that arrives later.
    """
    is_overdue = col("arrived_at") < lit(arrived_before.isoformat()).cast(
        "timestamp_ntz"
    )
    with store.lock, scratch_scope():
        store.refresh()
        pending = store.read(PENDING_RECEIPTS).withColumn("reason", lit(MISSING_FILE))
        pending, counts = materialize_with_counts(
            pending, overdue=is_overdue, waiting=~is_overdue
        )
        if counts["overdue"]:
            remaining = pending.filter(~is_overdue) if counts["waiting"] else None
            store.commit(
                TableChange(QUARANTINE, pending.filter(is_overdue)),
                TableChange(PENDING_RECEIPTS, remaining, replaces_all=True),
            )
    return counts["overdue"]


def retry_archives(store: Store, corrected: DataFrame, any_depth: bool = False) -> None:
    """Revalidate archives with a new ``run_mode`` or ``area_word`` and load the valid ones.

    Applies to archives that were rejected, or logged under a mode that loads nothing. The new
    outcome replaces their quarantine and sync log rows. Archives are ordered by arrival time, so a
    retry never overwrites newer data. Archives with unchanged settings are skipped, unless they
    were quarantined for a missing file that has since arrived.
    """
    with store.lock, scratch_scope():
        store.refresh()
        sync_log, rejected = (
            _read_matching_elections(corrected, store, table)
            for table in (SYNCS, QUARANTINE)
        )
        ignored = sync_log.filter(~col("run_mode").isin(SETUP_MODE, RESULTS_MODE))
        previous = rejected.unionByName(ignored, allowMissingColumns=True)
        previous = previous.select(
            *ARCHIVE_KEY, struct("run_mode", "area_word", "reason").alias("held")
        )
        settings_changed = (
            col(name) != col("held")[name] for name in ("run_mode", "area_word")
        )
        is_retryable = greatest(*settings_changed, col("held.reason") == MISSING_FILE)
        retryable = (
            corrected.join(previous, ARCHIVE_KEY).filter(is_retryable).drop("held")
        )
        to_retry = materialize(with_zip_bytes(retryable).filter(~col("is_missing")))
        if to_retry.isEmpty():
            return

        replacements = {
            table: _read_matching_elections(to_retry, store, table).join(
                to_retry, ARCHIVE_KEY, "anti"
            )
            for table in (SYNCS, QUARANTINE)
        }
        changes = []
        for change in plan_archives(
            store, to_retry, heads_of(replacements[SYNCS]), any_depth=any_depth
        ):
            if change.table not in replacements:
                changes.append(change)
            elif change.rows is not None:
                df = replacements[change.table]
                replacements[change.table] = df.union(change.rows.select(df.columns))
        store.commit(
            *changes,
            *(TableChange(table, df, to_retry) for table, df in replacements.items()),
        )


def with_archive_status(store: Store, archives: DataFrame) -> DataFrame:
    """Add each archive's rejection reason and contribution to current results and dimensions."""
    contributions = (
        store.read(RESULTS)
        .groupBy(*ELECTION_KEY, "last_sent.archive_id")
        .agg(count("*").alias("current_keys"), F.sum("votes").alias("current_votes"))
    )
    latest_setups = (
        store.read(SYNCS)
        .filter(col("run_mode") == SETUP_MODE)
        .groupBy(ELECTION_KEY)
        .agg(
            max_by("archive_id", struct("loaded_at", "archive_id")).alias("archive_id")
        )
        .withColumn("gives_dimensions", lit(True))
    )
    for status_df in (
        store.read(QUARANTINE).select(*ARCHIVE_KEY, "reason"),
        contributions,
        latest_setups,
    ):
        archives = archives.join(status_df, ["archive_id", *ELECTION_KEY], "left")
    return archives.fillna(
        {"current_keys": 0, "current_votes": 0, "gives_dimensions": False}
    )


def find_invalid_syncs(updates: DataFrame, syncs: DataFrame) -> DataFrame:
    """Return invalid syncs with a ``reason`` of ``unlogged``, ``stale`` or ``incomplete``."""
    count_aggs = (
        count_if(col("vote_type") == vote_type)
        for vote_type in (VOTE_TYPE_PRIMARY, VOTE_TYPE_TCP)
    )
    row_counts = (
        updates.select(*SYNC_KEY, "row_pos", "vote_type")
        .distinct()
        .groupBy(SYNC_KEY)
        .agg(*count_aggs)
    )
    reason = (
        when(col("status").isNull(), "unlogged")
        .when(col("status") == "stale", "stale")
        .when(col("primary_rows") != col("tcp_rows"), "incomplete")
    )
    joined = row_counts.toDF(*SYNC_KEY, "primary_rows", "tcp_rows").join(
        assess_syncs(syncs), SYNC_KEY, "full"
    )
    return joined.select(*SYNC_KEY, reason.alias("reason")).dropna()


def withdraw_syncs(store: Store, withdrawals: DataFrame) -> None:
    """Remove syncs from the history and recompute the results for the affected keys.

    The syncs keep their log entries and numbers, and `WITHDRAWN_SYNCS` records each with its
    ``reason``. Only the affected elections are rewritten. Already withdrawn syncs are skipped.

    A count imported without its history (e.g. by a rebuild) is restored when the archives that
    overwrote it are withdrawn. Its earlier values are unknown, so withdrawing its own sync raises
    ``ValueError`` and leaves the store unchanged.
    """
    with store.lock, scratch_scope():
        store.refresh()
        to_withdraw = withdrawals.join(store.read(WITHDRAWN_SYNCS), SYNC_KEY, "anti")
        to_withdraw = materialize(
            to_withdraw.groupBy(SYNC_KEY).agg(F.min("reason").alias("reason"))
        )
        if to_withdraw.isEmpty():
            return

        sync_log, history, superseded, results = (
            _read_matching_elections(to_withdraw, store, table)
            for table in (SYNCS, VOTE_UPDATES, OVERTAKEN_UPDATES, RESULTS)
        )
        syncs = materialize(
            sync_log.select(*SYNC_KEY, "archive_id").join(to_withdraw, SYNC_KEY, "full")
        )
        updates = salted_join(
            history.unionByName(superseded), syncs, SYNC_KEY, BOOTH_KEY, "left"
        )
        affected_keys, remaining = materialize(
            _get_affected_keys(updates)
        ), updates.filter(col("reason").isNull())

        arrival = when(col("archive_id").isNotNull(), struct("loaded_at", "archive_id"))
        sort_key = struct(arrival, "sync_no", "row_pos")
        recomputed = reduce_to_results(
            remaining.join(affected_keys, RESULT_KEY, "semi"), sort_key
        ).to(RESULTS.struct)
        restored = RESULTS.merged(
            recomputed.union(_recover_imported_results(results, affected_keys, syncs))
        )
        unaffected = results.join(affected_keys, RESULT_KEY, "anti")
        replacements = {
            VOTE_UPDATES: remaining,
            RESULTS: unaffected.unionByName(restored),
        }
        if store.has(OVERTAKEN_UPDATES):
            latest_arrival = F.max(arrival).over(
                Window.partitionBy(RESULT_KEY).orderBy("sync_no")
            )
            remaining = materialize(
                remaining.withColumn("held", arrival.eqNullSafe(latest_arrival))
            )
            replacements[VOTE_UPDATES] = remaining.filter("held")
            replacements[OVERTAKEN_UPDATES] = remaining.filter(~col("held"))
        changes = (
            TableChange(table, df, replaces=to_withdraw)
            for table, df in replacements.items()
        )
        store.commit(TableChange(WITHDRAWN_SYNCS, to_withdraw), *changes)


def _get_affected_keys(updates: DataFrame) -> DataFrame:
    """Return result keys in withdrawn syncs, with their first and last imported row positions."""
    import_position = when(col("archive_id").isNull(), struct("sync_no", "row_pos"))
    return (
        updates.groupBy(RESULT_KEY)
        .agg(count("reason"), F.min(import_position), F.max(import_position))
        .toDF(*RESULT_KEY, "withdrawn_rows", "first_known", "last_known")
        .filter(col("withdrawn_rows") > 0)
    )


def _recover_imported_results(
    results: DataFrame, affected_keys: DataFrame, syncs: DataFrame
) -> DataFrame:
    """Return result rows for imported counts of ``affected_keys`` missing from the history."""

    def matches_position(update_col: str, position_col: str) -> Column:
        return struct(f"{update_col}.sync_no", f"{update_col}.row_pos").eqNullSafe(
            col(position_col)
        )

    imported = results.withColumn("imported", expr(LAST_IMPORT)).dropna(
        subset="imported"
    )
    imported = imported.select("*", "imported.sync_no").join(
        affected_keys, RESULT_KEY, "left"
    )
    has_first = matches_position("first_sent", "first_known")
    has_last = matches_position("imported", "last_known")
    withdrawn_imports = syncs.filter(
        col("archive_id").isNull() & col("reason").isNotNull()
    )
    if conflict := salted_join(
        imported.filter(~(has_first & has_last)), withdrawn_imports, SYNC_KEY, BOOTH_KEY
    ).first():
        raise ValueError(
            f"Sync {conflict.sync_no} of election {conflict.election_id} cannot be withdrawn, "
            "because the counts before it were imported without their history."
        )

    last_sent = struct(lit(None), lit(None), "sync_no", "imported.row_pos").cast(
        SENT_TYPE
    )
    first_sent = when(has_first, last_sent).otherwise(col("first_sent"))
    restored_cols = {
        "votes": col("imported.votes"),
        "first_sent": first_sent,
        "last_sent": last_sent,
    }
    missing_from_history = imported.filter(
        col("withdrawn_rows").isNotNull() & ~has_last
    )
    return missing_from_history.withColumns(restored_cols).select(RESULTS.struct.names)


def _read_matching_elections(df: DataFrame, store: Store, table: Table) -> DataFrame:
    return store.read(table, within=df.select(ELECTION_KEY))
