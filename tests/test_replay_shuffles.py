"""Test that history is split into replay batches without a shuffle."""

from countroom.streaming.jobs import split_replay_batches
from tests.support import collect_sorted_rows


def test_replay_batches_do_not_shuffle_history(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    loaded_at = "make_timestamp_ntz(2020, 10, 31, 18, int(id), 0) AS loaded_at"
    history_df = session.range(30).selectExpr("id % 2 AS election_id", loaded_at)
    batches = split_replay_batches(history_df, "loaded_at")
    assert not any("hashpartitioning" in plan_of(df) for df in batches)
    assert sorted(
        row for df in batches for row in collect_sorted_rows(df)
    ) == collect_sorted_rows(history_df)
