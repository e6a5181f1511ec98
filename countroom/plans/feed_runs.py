"""End-to-end loader runs over pending archives, each using its own scratch store.

These are dry runs: they show the effect of a load without modifying a live store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, lit, struct, when

from countroom.keys import (
    ARCHIVE_KEY,
    AREA_KEY,
    ELECTION_KEY,
    RESULT_KEY,
    RESULTS_MODE,
    SETUP_MODE,
    SYNC_KEY,
)
from countroom.operators.results import RESULT_COLUMNS, reduce_to_results
from countroom.operators.skew import salted_join
from countroom.operators.steps import compute_vote_deltas
from countroom.operators.validation import validate_and_materialize_archives
from countroom.operators.votes import vote_type_aggregates
from countroom.plans.load import (
    get_pending_archives,
    load_archives,
    assign_sync_numbers,
    plan_load,
    run_feed,
    sync_heads,
)
from countroom.scratch import create_scratch_folder
from countroom.sources.election_data import ElectionData
from countroom.sources.landing import land_archives, with_zip_bytes
from countroom.store.parquet import TableChange, Store, create_scratch_store
from countroom.store.views import get_view_names
from countroom.tables import (
    AREAS,
    BOOTHS,
    CANDIDATES,
    PARTIES,
    QUARANTINE,
    RESULTS,
    SYNCS,
    VOTE_UPDATES,
    Table,
)


def setup_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the setup archives and return the stored areas, booths, candidates and parties."""
    return list_dimensions(
        _land_and_run(spark, data_dir, "setup_run", run_mode=SETUP_MODE)
    )


def results_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the results archives in arrival order and return the results table."""
    store = _land_and_run(spark, data_dir, "results_run", run_mode=RESULTS_MODE)
    return store.read(RESULTS).select(RESULT_COLUMNS)


def feed_run_booth_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each archive in its run mode and return the published view of party totals per booth."""
    return spark.table(
        get_view_names(_land_and_run(spark, data_dir, "full_run")).per_booth
    )


def ward_feed_run(
    spark: SparkSession, data_dir: str, area_word: str = "ward"
) -> DataFrame:
    """Load the council feeds into a store with the ward area type and return its detail view."""
    store = _land_and_run(spark, data_dir, f"{area_word}_run", area_word=area_word)
    return spark.table(get_view_names(store).detail)


def archive_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archive's rejection ``reason``, or null if it is valid."""
    return screen_archives(
        create_scratch_store(spark), ElectionData(spark, data_dir).feed_archives
    )


def sync_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid archives to the sync log, continuing its numbering, and return the full log."""
    data = ElectionData(spark, data_dir)
    store = create_scratch_store(spark)
    store.commit(TableChange(SYNCS, data.syncs))
    log_archives(store, data.feed_archives)
    return store.read(SYNCS).drop("run_mode")


def results_load_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the results archives incrementally and return each result with its upsert outcome."""
    data = ElectionData(spark, data_dir)
    store = create_scratch_store(spark)
    store.commit(TableChange(RESULTS, reduce_to_results(data.vote_updates)))
    before = store.read(RESULTS)
    load_archives(store, data.feed_archives, RESULTS_MODE)
    return compare_results(before, store.read(RESULTS))


def dimension_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the existing dimensions from the setup archives and return all stored areas.

    ``refreshed`` flags elections that had a valid setup archive; all others are unchanged.
    """
    data = ElectionData(spark, data_dir)
    store = create_scratch_store(spark)
    store.commit(
        *(TableChange(table, data.read(table)) for table in (AREAS, BOOTHS, CANDIDATES))
    )
    load_archives(store, data.feed_archives, SETUP_MODE)

    areas = store.read(AREAS)
    for table, count_col in ((BOOTHS, "booth_count"), (CANDIDATES, "candidate_count")):
        counts = store.read(table).groupBy(AREA_KEY).agg(count("*").alias(count_col))
        areas = areas.join(counts, AREA_KEY, "left").fillna({count_col: 0})
    refreshed = (
        store.read(SYNCS).select(*ELECTION_KEY, lit(True).alias("refreshed")).distinct()
    )
    return salted_join(areas, refreshed, ELECTION_KEY, ["area_id"], "left").fillna(
        {"refreshed": False}
    )


def load_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an interrupted load, restart it, rerun it, and return totals per sync.

    The first attempt writes its vote files and stops before any sync is logged. Each later attempt
    reopens the store, so it relies only on persisted state.
    """
    archives = ElectionData(spark, data_dir).feed_archives
    root = create_scratch_folder(spark, "store")

    interrupted_store = Store(spark, root)
    changes = plan_load(interrupted_store, archives)
    interrupted_store.write_files(
        *(change for change in changes if change.table is VOTE_UPDATES)
    )
    if not Store(spark, root).read(VOTE_UPDATES).isEmpty():
        raise RuntimeError("Readers can see votes whose syncs were never logged.")

    load_archives(Store(spark, root), archives)
    load_archives(Store(spark, root), archives)
    return sync_totals(Store(spark, root))


def screen_archives(
    store: Store, archives: DataFrame, any_depth: bool = False
) -> DataFrame:
    """Validate archives without loading them, quarantining each invalid archive only once.

    Archives whose files are missing are excluded from the result.
    """
    validation_results = _get_validation_results(archives, any_depth)
    rejected = validation_results.filter(col("reason").isNotNull())
    store.commit(
        TableChange(
            QUARANTINE, rejected.join(store.read(QUARANTINE), ARCHIVE_KEY, "anti")
        )
    )
    return validation_results.select("archive_id", "election_id", "reason")


def log_archives(store: Store, archives: DataFrame, any_depth: bool = False) -> None:
    """Add each new, valid archive to the sync log without loading its contents.

    The loader ignores logged archives, so this can also be used to skip a backlog.
    """
    accepted = _get_validation_results(
        get_pending_archives(store, archives), any_depth
    ).filter(col("reason").isNull())
    with store.lock:
        store.commit(
            TableChange(
                SYNCS, assign_sync_numbers(accepted, sync_heads(store, accepted))
            )
        )


def list_dimensions(store: Store) -> DataFrame:
    """Union the four dimension tables into one DataFrame of keys, names and codes."""

    def read_dimension(
        table: Table, dimension: str, name_col: str, code_col: str
    ) -> DataFrame:
        return store.read(table).select(
            *ELECTION_KEY,
            lit(dimension).alias("dimension"),
            concat_ws("/", *table.key[len(ELECTION_KEY) :]).alias("record_key"),
            col(name_col).alias("name"),
            col(code_col).alias("code"),
        )

    return (
        read_dimension(AREAS, "area", "area_name", "declared_party")
        .union(read_dimension(BOOTHS, "booth", "booth_name", "booth_type"))
        .union(read_dimension(CANDIDATES, "candidate", "ballot_name", "party"))
        .union(read_dimension(PARTIES, "party", "party_name", "party_code"))
    )


def compare_results(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the results ``after`` a load, each marked as inserted, updated or unchanged."""
    previous = before.select(*RESULT_KEY, struct("votes").alias("stored"))
    outcome = (
        when(col("stored").isNull(), "inserted")
        .when(col("votes").eqNullSafe(col("stored.votes")), "unchanged")
        .otherwise("updated")
    )
    return after.join(previous, RESULT_KEY, "left").select(
        *RESULT_COLUMNS, outcome.alias("outcome")
    )


def sync_totals(store: Store) -> DataFrame:
    """Return the number of stored result keys and their vote totals for each logged sync."""
    deltas = compute_vote_deltas(store.read(VOTE_UPDATES))
    totals = deltas.groupBy(SYNC_KEY).agg(
        count("*").alias("fact_keys"), *vote_type_aggregates()
    )
    sync_log = store.read(SYNCS).select(*SYNC_KEY, "archive_id")
    return sync_log.join(totals, SYNC_KEY, "left").fillna(
        0, ["fact_keys", "primary_votes", "tcp_votes"]
    )


def _get_validation_results(archives: DataFrame, any_depth: bool) -> DataFrame:
    """Return one validation row per archive whose file exists, without its parsed records."""
    validated, _ = validate_and_materialize_archives(
        with_zip_bytes(archives), any_depth, keep_records=False
    )
    return validated.filter(col("is_last") & ~col("is_missing"))


def _land_and_run(
    spark: SparkSession, data_dir: str, prefix: str, **filters: str
) -> Store:
    run_dir = create_scratch_folder(spark, "run")
    archives = ElectionData(spark, data_dir).feed_archives
    landing_dir = f"{run_dir}/landing"
    for column, value in filters.items():
        archives = archives.filter(col(column) == value)
    land_archives(archives, landing_dir)
    return run_feed(spark, landing_dir, f"{run_dir}/store", prefix=prefix, **filters)
