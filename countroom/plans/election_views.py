"""End-to-end check of persistent views: publish, load more data, and query from another session."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, min_by, struct, zeroifnull

from countroom.keys import AREA_KEY, AREA_TYPES, BOOTH_KEY, ELECTION_KEY
from countroom.operators.results import reduce_to_results
from countroom.operators.skew import (
    reuse_area_partitioning,
    summary_join,
    tune_partitions_for,
)
from countroom.operators.votes import infer_update_sort_key, vote_type_aggregates
from countroom.plans.load import plan_missing_tables
from countroom.plans.upkeep import upsert_votes
from countroom.scratch import create_scratch_folder
from countroom.sources.election_data import ElectionData
from countroom.store.lasting_views import (
    publish_election_views,
    publish_persistent_views,
)
from countroom.store.parquet import TableChange, create_scratch_store
from countroom.store.views import ReportViews
from countroom.tables import AREAS, BOOTHS, CANDIDATES, RESULTS

REPORTS = ReportViews("results", "results_booth")

_METRIC_COLUMNS = ["row_count", "primary_votes", "tcp_votes"]


def election_views_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish persistent views, load each election's last sync, and return totals from the views.

    The largest state election and the largest council election also get dedicated views. Results
    are bucketed by area, so vote rows are shuffled once on write and not again when a view is read.
    """
    data = ElectionData(spark, data_dir)
    store = create_scratch_store(spark, prefix="all_elections")
    last_syncs = data.vote_updates.groupBy(ELECTION_KEY).agg(
        F.max("sync_no").alias("last_sync")
    )
    is_last_sync = col("sync_no") == col("last_sync")
    sort_key = infer_update_sort_key(data.vote_updates)
    with tune_partitions_for(data.vote_updates):
        updates = summary_join(data.vote_updates, last_syncs, ELECTION_KEY, BOOTH_KEY)
        store.commit(
            *plan_missing_tables(store),
            *(
                TableChange(table, data.read(table))
                for table in (AREAS, BOOTHS, CANDIDATES)
            ),
            TableChange(
                RESULTS,
                reduce_to_results(updates.filter(~is_last_sync), sort_key, AREA_KEY),
                bucket_by=AREA_KEY,
            ),
        )
        shared_views = publish_persistent_views(store)
        election_views = publish_election_views(
            store, data.elections, _get_largest_election_ids(data.elections, data.areas)
        )
        upsert_votes(store, updates.filter(is_last_sync), sort_key)

    reader_session = spark.newSession()
    path = f"{create_scratch_folder(spark, 'figures')}/rows"
    with reuse_area_partitioning(reader_session):
        read_views(reader_session, shared_views, election_views).write.parquet(path)
    reports = data.elections.select(
        *ELECTION_KEY, explode(lit(list(REPORTS))).alias("report")
    )
    return reports.join(spark.read.parquet(path), reports.columns, "left").fillna(
        0, _METRIC_COLUMNS
    )


def read_views(
    spark: SparkSession, common: ReportViews, own: dict[int, ReportViews]
) -> DataFrame:
    """Return row counts and vote totals per election and report, preferring views in ``own``."""

    def aggregate_metrics(df: DataFrame, report: str, *group_cols: str) -> DataFrame:
        booth_aggs = F.sum("fp_votes"), F.sum("tcp_votes")
        vote_aggs = vote_type_aggregates() if report == REPORTS.detail else booth_aggs
        totals = (
            df.groupBy(*group_cols)
            .agg(count("*"), *vote_aggs)
            .toDF(*group_cols, *_METRIC_COLUMNS)
        )
        return totals.withColumn("report", lit(report))

    def with_view_metadata(
        df: DataFrame, name: str | None, columns: list[str] | None
    ) -> DataFrame:
        view_name = lit(name).cast("string").alias("view_name")
        view_columns = lit(columns).cast("array<string>").alias("view_columns")
        return df.select(
            *ELECTION_KEY, "report", view_name, view_columns, *_METRIC_COLUMNS
        )

    uses_shared_view = ~col("election_id").isin(*own)
    metric_dfs = [
        with_view_metadata(
            aggregate_metrics(
                spark.table(name).filter(uses_shared_view), report, *ELECTION_KEY
            ),
            None,
            None,
        )
        for name, report in zip(common, REPORTS)
    ]
    for election_id, views in own.items():
        for name, report in zip(views, REPORTS):
            view = spark.table(name)
            election_id_col = lit(election_id).cast("bigint")
            metrics = aggregate_metrics(view, report).withColumn(
                "election_id", election_id_col
            )
            metric_dfs.append(with_view_metadata(metrics, name, view.columns))
    return reduce(DataFrame.union, metric_dfs)


def _get_largest_election_ids(elections: DataFrame, areas: DataFrame) -> list[int]:
    """Return the ID of the election with the most areas per area type; ties go to the lowest ID."""
    area_counts = elections.join(
        areas.groupBy(ELECTION_KEY).count(), ELECTION_KEY, "left"
    )
    largest_id = min_by("election_id", struct(-zeroifnull("count"), "election_id"))
    largest_by_type = (
        area_counts.filter(col("area_word").isin(*AREA_TYPES))
        .groupBy("area_word")
        .agg(largest_id)
    )
    return [election_id for _, election_id in largest_by_type.collect()]
