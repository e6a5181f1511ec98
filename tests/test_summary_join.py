"""Test that joining rows to a per-election summary does not shuffle them."""

from pyspark.sql import functions as F

from countroom.keys import ELECTION_KEY
from countroom.operators.skew import summary_join
from tests.support import collect_sorted_rows


def test_latest_syncs_are_filtered_out_without_a_shuffle(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    syncs_df = session.range(6).selectExpr("id % 2 AS election_id", "id AS sync_no")
    latest_sync_df = syncs_df.groupBy(ELECTION_KEY).agg(
        F.max("sync_no").alias("last_sync")
    )
    earlier_syncs_df = summary_join(
        syncs_df, latest_sync_df, ELECTION_KEY, ["sync_no"]
    ).filter("sync_no < last_sync")
    assert "hashpartitioning" not in plan_of(earlier_syncs_df)
    assert collect_sorted_rows(earlier_syncs_df, "sync_no") == [(0,), (1,), (2,), (3,)]
