"""Per-election high-water marks of the sync log, the only state a load needs to append to it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from countroom.keys import ELECTION_KEY, RESULTS_MODE, SETUP_MODE

ARRIVAL_ORDER = ["loaded_at", "archive_id"]
ARRIVAL_TYPE = "struct<loaded_at timestamp_ntz, archive_id bigint>"


def heads_of(log: DataFrame) -> DataFrame:
    """Return each election's highest sync number and its latest setup and results arrivals."""

    def get_latest_arrival(run_mode: str) -> Column:
        return F.max(when(col("run_mode") == run_mode, struct(*ARRIVAL_ORDER)))

    return log.groupBy(ELECTION_KEY).agg(
        F.max("sync_no").alias("last_sync_no"),
        get_latest_arrival(SETUP_MODE).alias("last_setup"),
        get_latest_arrival(RESULTS_MODE).alias("last_results"),
    )
