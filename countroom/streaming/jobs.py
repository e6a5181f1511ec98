"""Shared streaming helpers for defining output tables, starting queries and replaying history."""

from collections.abc import Callable, Mapping, Sequence
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from countroom.operators.skew import tune_partitions_for
from countroom.operators.timeline import with_phase
from countroom.scratch import create_scratch_folder, scratch_scope
from countroom.session import session_defaults
from countroom.store.parquet import TableChange, Store
from countroom.tables import Table

NUM_REPLAY_BATCHES = 3
# To simulate late data, a replay delays one in this many rows until the next batch.
LATE_ROW_INTERVAL = 8
# Approximate input size of each micro-batch when processing a backlog.
BATCH_BYTES = 1024**3

# For jobs whose state grows with the data: keep state on disk and use changelog checkpointing.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count for progress metrics costs an extra lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_start_lock = Lock()


def define_upsert_table(name: str, schema: str, key: Sequence[str]) -> Table:
    """Define a table with last-write-wins upserts on ``key``."""
    return Table(name, schema, key, merge={})


def start_job(
    store: Store,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame], None],
    every: str | None = None,
    default_conf: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch of new or updated rows, resuming from checkpoint.

    ``every`` is the trigger interval, such as "30 seconds". Without it, the job processes all
    available data and stops. Failed batches are retried, so ``process_batch`` must be idempotent.
    ``default_conf`` holds Spark settings for this job only; session settings take precedence.
    """

    def run_batch(batch_df: DataFrame, _: int) -> None:
        with scratch_scope():
            process_batch(batch_df)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    # A query copies the session config when it starts, so the defaults are only needed until then.
    with _start_lock, session_defaults(stream.sparkSession, default_conf or {}):
        return (
            stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{store.root}/_streams/{name}")
            .foreachBatch(run_batch)
            .trigger(**trigger)
            .start()
        )


def start_upserts(
    store: Store, table: Table, aggregated_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert a streaming aggregation into a store table, writing only each batch's updated keys."""
    return start_job(
        store,
        table.name,
        aggregated_df,
        lambda batch_df: store.commit(TableChange(table, batch_df)),
        every,
    )


def split_replay_batches(history_df: DataFrame, timestamp_col: str) -> list[DataFrame]:
    """Split each election's rows into `NUM_REPLAY_BATCHES` equal time intervals, oldest first.

    Intervals of ``timestamp_col`` are computed per election, so every batch covers part of every
    election. Some rows are delayed to simulate late data in a live feed.
    """
    hash_cols = [name for name, dtype in history_df.dtypes if dtype != "binary"]
    is_late = pmod(xxhash64(*hash_cols), lit(LATE_ROW_INTERVAL)) == 0
    batch_index = least(col("phase") + is_late.cast("int"), lit(NUM_REPLAY_BATCHES - 1))
    df = with_phase(
        history_df, col(timestamp_col), NUM_REPLAY_BATCHES, hash_cols
    ).withColumn("phase", batch_index)
    return [
        df.filter(col("phase") == i).drop("phase") for i in range(NUM_REPLAY_BATCHES)
    ]


def replay(
    start_query: Callable[..., StreamingQuery],
    timestamp_col: str,
    *history_dfs: DataFrame,
) -> None:
    """Replay historical tables through a streaming job as file streams, to backfill or test it.

    ``start_query`` takes one stream per table. After each replay batch is written, the job starts,
    processes the available data and stops, so every batch after the first resumes from the
    checkpoint. Partitions are sized for the first table, which should be the largest.
    """
    spark = history_dfs[0].sparkSession
    input_dirs = [create_scratch_folder(spark, "inbox") for _ in history_dfs]
    reader = spark.readStream.option("maxBytesPerTrigger", BATCH_BYTES)
    streams = [
        reader.schema(df.schema).parquet(input_dir)
        for df, input_dir in zip(history_dfs, input_dirs)
    ]
    with tune_partitions_for(history_dfs[0]):
        for batch_dfs in zip(
            *(split_replay_batches(df, timestamp_col) for df in history_dfs)
        ):
            for df, input_dir in zip(batch_dfs, input_dirs):
                df.write.mode("append").parquet(input_dir)
            start_query(*streams).awaitTermination()
