"""Publish the two standard reports as persistent views in the Spark catalog.

The views read catalog tables and are pinned to the active partitions of a single commit. After
committing, every writer that shares the catalog alters each view atomically, so the views reflect
later loads from any application and never expose a partial load. Results in a single folder, such
as after compaction, are scanned without merging. The views share the catalog's lifetime: with a
metastore, they outlive the application.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lower

from countroom.functions.parties import MAIN_PARTIES, PartyColumns
from countroom.keys import AREA_TYPES
from countroom.store.catalog import define_view, full_name
from countroom.store.parquet import Store
from countroom.store.views import (
    BROADCAST_HINT,
    ReportViews,
    build_view_queries,
    get_view_names,
)


def publish_persistent_views(
    store: Store, parties: PartyColumns = MAIN_PARTIES
) -> ReportViews:
    """Create or replace both views in the current database and return their qualified names."""
    queries = build_view_queries(
        store, parties, "STRING", prefixed=False, hint=BROADCAST_HINT
    )
    store.keep_views(
        {full_name(store.spark, name): query for name, query in queries.items()}
    )
    return _get_qualified_view_names(store)


def publish_election_views(
    store: Store, elections: DataFrame, election_ids: Collection[int]
) -> dict[int, ReportViews]:
    """Create views for each requested election on top of those from `publish_persistent_views`.

    The views are named after the election's lowercased ``prefix``, omit ``election_id`` and name
    the area columns after its ``area_word``. An election is skipped if its prefix collides with
    another election's or the store's, or contains anything but ASCII letters, digits and
    underscores.
    """
    prefix = lower("prefix")
    eligible_df = (
        elections.filter(F.col("prefix").rlike(r"\A[A-Za-z0-9_]+\z"))
        .withColumn("users", count("*").over(Window.partitionBy(prefix)))
        .filter((F.col("users") == 1) & (prefix != (store.prefix or "").lower()))
        .filter(
            F.col("election_id").isin(*election_ids)
            & F.col("area_word").isin(*AREA_TYPES)
        )
    )
    published = {}
    for election_id, view_prefix, area_type in eligible_df.select(
        "election_id", prefix, "area_word"
    ).collect():
        election_views = published[election_id] = ReportViews(
            f"vw_{view_prefix}_results", f"vw_{view_prefix}_results_booth"
        )
        aliases = {
            store.stored_name("area_id"): f"{area_type}_id",
            store.stored_name("area_name"): area_type,
        }
        for view, source_view in zip(election_views, _get_qualified_view_names(store)):
            columns = store.spark.table(source_view).drop("election_id").columns
            select_list = ", ".join(
                f"`{col}` AS `{aliases.get(col, col)}`" for col in columns
            )
            query = f"SELECT {select_list} FROM {source_view} WHERE election_id = {election_id}"
            define_view(store.spark, full_name(store.spark, view), query, store.root)
    return published


def _get_qualified_view_names(store: Store) -> ReportViews:
    return ReportViews(
        *(full_name(store.spark, name) for name in get_view_names(store))
    )
