"""Monitor the directory listings and enqueue each newly published feed file once."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from countroom.keys import FEED_FILE_KEY
from countroom.reports.listings import parse_listings
from countroom.sources.election_data import ElectionData
from countroom.store.parquet import Store, create_scratch_store
from countroom.streaming.jobs import replay, start_upserts, define_upsert_table

FETCH_QUEUE = define_upsert_table(
    "fetch_queue",
    "election_id bigint, file_name string, stamp bigint, first_listed timestamp_ntz",
    FEED_FILE_KEY,
)


def stream_new_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the listings through the file watcher and return the final fetch queue."""
    data = ElectionData(spark, data_dir)
    store = create_scratch_store(spark)
    start_query = partial(start_file_watch, store, data.held_files)
    replay(start_query, "listed_at", data.feed_listings)
    return store.read(FETCH_QUEUE)


def start_file_watch(
    store: Store, held_files: DataFrame, listings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts listed feed files not in ``held_files`` into `FETCH_QUEUE`."""
    new_files_df = (
        parse_listings(listings)
        .filter(col("stamp") > 0)
        .groupBy(FEED_FILE_KEY)
        .agg(F.max("stamp").alias("stamp"), F.min("listed_at").alias("first_listed"))
        .join(held_files, FEED_FILE_KEY, "anti")
    )
    return start_upserts(store, FETCH_QUEUE, new_files_df, every)
