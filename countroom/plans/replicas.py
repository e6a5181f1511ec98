"""Incrementally sync replicas with a source store.

Diffs are computed by comparing stored rows, which handles replicas that are new, have missed runs
or were modified manually. Results are compared only on the columns exposed to readers.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    any_value,
    col,
    count,
    count_if,
    greatest,
    lit,
    struct,
    when,
)

from countroom.keys import ELECTION_KEY
from countroom.operators.results import RESULT_COLUMNS
from countroom.plans.load import plan_missing_tables
from countroom.scratch import (
    materialize,
    materialize_with_counts,
    materialize_and_clean_up,
)
from countroom.store.parquet import TableChange, ConcurrentCommitError, Store
from countroom.tables import DIMENSIONS, RESULTS, SYNCS, Table
from countroom.threads import run_concurrently

REPLICATED_TABLES = (SYNCS, *DIMENSIONS, RESULTS)

_OUTCOMES = ("inserted", "updated", "deleted")
_METRICS_SCHEMA = (
    "replica string, table_name string, election_id bigint, inserted bigint, updated bigint, "
    "deleted bigint, unchanged bigint, rows_after bigint"
)
# Errors raised when a replica is unreachable, corrupt or being written concurrently.
_REPLICA_ERRORS = (
    Py4JJavaError,
    PySparkException,
    ConcurrentCommitError,
    OSError,
    ValueError,
)
_LOG = logging.getLogger(__name__)


class ReplicationResult(NamedTuple):
    """Row change metrics per replica, table and election, and the error for each failed replica."""

    figures: DataFrame
    failures: dict[str, Exception]


def sync_replicas(
    source: Store,
    replicas: Mapping[str, str],
    tables: Sequence[Table] = REPLICATED_TABLES,
) -> ReplicationResult:
    """Concurrently sync ``replicas`` (a name-to-path mapping) to a single commit of ``source``.

    Each replica is updated atomically. A failed replica does not affect the others and catches up
    on a later run.
    """
    spark = source.spark
    with source.lock:
        source.refresh()
        source_dfs = {table: source.read(table) for table in tables}
    source_counts = materialize(_count_rows(source_dfs, "rows_wanted"))

    def try_sync(name: str) -> DataFrame | Exception:
        try:
            replica = Store(spark, replicas[name], source.area_word)
            return materialize_and_clean_up(
                lambda: _sync_replica(replica, source_dfs, source_counts)
            ).select(lit(name), "*")
        except _REPLICA_ERRORS as error:
            _LOG.warning("The replica %s was left as it is: %s", name, error)
            return error

    results = dict(zip(replicas, run_concurrently(spark, try_sync, replicas)))
    failures = {
        name: result
        for name, result in results.items()
        if isinstance(result, Exception)
    }
    metrics = (result for name, result in results.items() if name not in failures)
    return ReplicationResult(
        reduce(DataFrame.union, metrics, spark.createDataFrame([], _METRICS_SCHEMA)),
        failures,
    )


def differences(table: Table, wanted: DataFrame, held: DataFrame) -> DataFrame:
    """Return the row-level diff between the source (``wanted``) and the replica (``held``).

    Each row's ``outcome`` is inserted, updated or deleted. A source key duplicated in the replica
    counts as updated. ``is_stale`` flags keys whose replica rows must be deleted first, because
    writing the source row would not replace them.
    """
    key_cols = list(table.key)
    columns = RESULT_COLUMNS if table is RESULTS else wanted.columns
    source_values = struct(*wanted.columns[len(key_cols) :])
    new = col("new")
    old = col("old")
    # Finding duplicate keys sorts the replica rows, so select only the required columns.
    replica_values = struct(
        *columns[len(key_cols) :], *(["last_sent"] if table is RESULTS else [])
    )
    deduplicated = held.groupBy(key_cols).agg(
        any_value(replica_values).alias("old"), count("*").alias("copies")
    )
    joined = wanted.select(*key_cols, source_values.alias("new")).join(
        deduplicated, key_cols, "full"
    )
    change_flags = (
        ~new[name].eqNullSafe(old[name]) for name in columns[len(key_cols) :]
    )
    outcome = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .when(greatest(col("copies") > 1, *change_flags), "updated")
    )
    is_stale = old.isNotNull() & ~(
        _can_upsert(new, old) if table is RESULTS else lit(False)
    )
    diff = joined.select(
        *key_cols, "new.*", outcome.alias("outcome"), is_stale.alias("is_stale")
    )
    return diff.dropna(subset="outcome")


def _can_upsert(new: Column, old: Column) -> Column:
    """Check whether an upsert alone syncs a result's visible columns, as for a lagging replica."""
    is_newer = (new["last_sent"] > old["last_sent"]).eqNullSafe(True)
    return is_newer & new["last_update"].eqNullSafe(old["last_update"])


def _sync_replica(
    replica: Store, wanted: Mapping[Table, DataFrame], source_counts: DataFrame
) -> DataFrame:
    def diff_table(table: Table) -> tuple[DataFrame, TableChange | None]:
        if replica.is_blank(table):
            # Every row is an insert, so use the source files instead of materializing a diff.
            diff = wanted[table].withColumn("outcome", lit("inserted"))
            return diff, None if diff.isEmpty() else TableChange(table, wanted[table])
        diff = differences(table, wanted[table], replica.read(table))
        diff, counts = materialize_with_counts(
            diff, sent=~_has_outcome("deleted"), stale=col("is_stale")
        )
        return diff, _plan_table_change(replica, table, diff, counts)

    diffs, changes = zip(*run_concurrently(replica.spark, diff_table, wanted))
    replica.commit(*plan_missing_tables(replica), *filter(None, changes))

    outcome_aggs = [
        count_if(_has_outcome(outcome)).alias(outcome) for outcome in _OUTCOMES
    ]
    change_counts = _aggregate_by_election(dict(zip(wanted, diffs)), *outcome_aggs)
    replica_counts = _count_rows(
        {table: replica.read(table) for table in wanted}, "rows_after"
    )
    join_keys = ["table_name", *ELECTION_KEY]
    metrics = (
        change_counts.join(source_counts, join_keys, "full")
        .join(replica_counts, join_keys, "left")
        .fillna(0)
    )
    unchanged = col("rows_wanted") - col("inserted") - col("updated")
    return metrics.select(
        *join_keys, *_OUTCOMES, unchanged.alias("unchanged"), "rows_after"
    )


def _plan_table_change(
    replica: Store, table: Table, diff: DataFrame, counts: dict
) -> TableChange | None:
    """Plan a write of only the changed rows, fully rewriting any election that has stale rows."""
    upserts = diff.filter(~_has_outcome("deleted")).select(table.struct.names)
    key_cols = list(table.key)
    if not counts["stale"]:
        return TableChange(table, upserts) if counts["sent"] else None
    stale_elections = diff.filter("is_stale").select(ELECTION_KEY)
    existing = replica.read(table, within=stale_elections).dropna(subset=key_cols)
    return TableChange(
        table,
        existing.join(diff, key_cols, "anti").unionByName(upserts),
        replaces=stale_elections,
    )


def _has_outcome(outcome: str) -> Column:
    return col("outcome") == outcome


def _count_rows(tables: Mapping[Table, DataFrame], name: str) -> DataFrame:
    return _aggregate_by_election(tables, count("*").alias(name))


def _aggregate_by_election(
    tables: Mapping[Table, DataFrame], *agg_exprs: Column
) -> DataFrame:
    aggregated_dfs = (
        df.groupBy(lit(table.name).alias("table_name"), *ELECTION_KEY).agg(*agg_exprs)
        for table, df in tables.items()
    )
    return reduce(DataFrame.union, aggregated_dfs)
