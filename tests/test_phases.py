"""Test that rows are assigned to equal-length phases of their election's timeline."""

from pyspark.sql.functions import col, expr

from countroom.operators.timeline import with_phase
from countroom.streaming.jobs import split_replay_batches
from tests.support import collect_sorted_rows


def _make_history_df(spark):
    minutes = [
        (1, 0),
        (1, 9),
        (1, 10),
        (1, 19),
        (1, 20),
        (1, 30),
        (1, None),
        (2, 5),
        (3, None),
    ]
    df = spark.createDataFrame(minutes, "election_id bigint, minute int")
    return df.withColumn(
        "loaded_at", expr("make_timestamp_ntz(2020, 10, 4, 2, minute, 0)")
    )


def test_timestamp_and_numeric_columns_produce_same_phases(spark):
    by_timestamp, by_minute = (
        collect_sorted_rows(
            with_phase(_make_history_df(spark), col(time_col), 3, ["minute"]),
            "minute",
            "phase",
        )
        for time_col in ("loaded_at", "minute")
    )
    assert by_timestamp == by_minute
    assert [phase for _, phase in by_timestamp] == [0, 0, 0, 0, 0, 1, 1, 2, 2]


def test_replay_batches_do_not_cast_timestamps_to_decimal(spark, plan_of):
    history_df = _make_history_df(spark).localCheckpoint()
    for batch_df in split_replay_batches(history_df, "loaded_at"):
        assert "decimal" not in plan_of(batch_df)
