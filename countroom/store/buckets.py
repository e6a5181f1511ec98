"""Bucketed file layout that allows partition pruning when reading a single election.

Elections are partitioned into bucket directories and sorted within each file. Partitioning by
election would create many small files, most of them only a few kilobytes.
"""

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col, lit, pmod

from countroom.keys import ELECTION_KEY

ELECTION_BUCKETS = 32


def create_bucketed_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer partitioned by ``election_bucket``. Skewed buckets are split across tasks."""
    return (
        df.withColumn("election_bucket", pmod("election_id", lit(ELECTION_BUCKETS)))
        .hint("rebalance", "election_bucket")
        .sortWithinPartitions("election_bucket", *ELECTION_KEY)
        .write.partitionBy("election_bucket")
    )


def filter_by_election(df: DataFrame, election_id: int | None) -> DataFrame:
    """Filter data written by `create_bucketed_writer` to one election, scanning only its bucket.

    Returns all rows if ``election_id`` is None.
    """
    if election_id is not None:
        in_bucket = col("election_bucket") == election_id % ELECTION_BUCKETS
        df = df.filter(in_bucket & (col("election_id") == election_id))
    return df.drop("election_bucket")
