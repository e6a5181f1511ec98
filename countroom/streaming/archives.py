"""Ingest archives as they arrive in the landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from countroom.keys import RESULTS_MODE
from countroom.operators.results import RESULT_COLUMNS
from countroom.plans.load import load_archives
from countroom.scratch import create_scratch_folder
from countroom.sources.election_data import ElectionData
from countroom.sources.landing import (
    filter_delivered_receipts,
    land_archives,
    stream_receipts,
)
from countroom.store.parquet import Store, create_scratch_store
from countroom.streaming.jobs import split_replay_batches, start_job
from countroom.tables import PENDING_RECEIPTS, RESULTS


def stream_results_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archives in batches through the streaming loader and return the results table.

    The loader is restarted for each batch. ``archive_id`` identifies the source of each count.
    """
    archives = ElectionData(spark, data_dir).feed_archives
    store = create_scratch_store(spark)
    landing_dir = create_scratch_folder(spark, "landing")
    for batch_df in split_replay_batches(archives, "arrived_at"):
        land_archives(batch_df, landing_dir)
        start_loader(store, landing_dir, RESULTS_MODE).awaitTermination()
    return store.read(RESULTS).select(*RESULT_COLUMNS, "last_sent.archive_id")


def start_loader(
    store: Store,
    landing_dir: str,
    run_mode: str | None = None,
    every: str | None = None,
    any_depth: bool = False,
) -> StreamingQuery:
    """Run the batch loader on each micro-batch of new receipts, optionally for one run mode.

    The sync log and quarantine track processed archives, so reprocessing a batch is idempotent.

    The stream emits each receipt once. If its file is missing, the receipt is saved in the store's
    `PENDING_RECEIPTS` and retried in every batch. A batch runs on each start and each trigger even
    without new input, so a polling loader runs until it is stopped. While the files are still
    missing, such a batch only checks for them and does not start a load.
    """

    def process_batch(batch_df: DataFrame) -> None:
        store.refresh()
        receipts_df = batch_df.dropna(subset="archive_id")
        if not store.is_blank(PENDING_RECEIPTS):
            receipts_df = receipts_df.union(
                filter_delivered_receipts(store.read(PENDING_RECEIPTS))
            )
        if run_mode is not None:
            receipts_df = receipts_df.filter(receipts_df["run_mode"] == run_mode)
        if not receipts_df.isEmpty():
            load_archives(store, receipts_df, run_mode, any_depth)

    receipt_stream = stream_receipts(store.spark, landing_dir)
    heartbeat_stream = store.spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    stream = receipt_stream.unionByName(
        heartbeat_stream.select(), allowMissingColumns=True
    )
    return start_job(
        store, f"archive_loader_{run_mode or 'all'}", stream, process_batch, every
    )
