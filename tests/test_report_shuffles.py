"""Test that streaming reports aggregate stored counts without a shuffle."""

from datetime import datetime

from countroom.keys import AREA_KEY, CANDIDATE_KEY
from countroom.streaming.counts import (
    BOOTH_REPORT,
    LEADERBOARD,
    start_booth_report,
    start_leaderboard,
)
from countroom.tables import AREAS, BOOTHS, CANDIDATES, RESULTS, VOTE_UPDATES
from tests.support import collect_sorted_rows


def test_leaderboard_aggregates_stored_counts_without_shuffle(
    spark, store, tmp_path, plan_of
):
    input_dir = str(tmp_path / "inbox")
    schema = VOTE_UPDATES.struct
    key = dict.fromkeys(RESULTS.key, 1) | {
        "vote_type": 2,
        "loaded_at": datetime(2020, 10, 31),
    }
    for sync_no, candidate_id, votes in ((1, 1, 5), (2, 2, 8)):
        row = key | {
            "sync_no": sync_no,
            "row_pos": 1,
            "candidate_id": candidate_id,
            "votes": votes,
        }
        spark.createDataFrame([row], schema).write.mode("append").parquet(input_dir)
        start_leaderboard(
            store, spark.readStream.schema(schema).parquet(input_dir)
        ).awaitTermination()

    assert "Exchange" not in plan_of(
        store.read(RESULTS).groupBy(CANDIDATE_KEY).sum("votes")
    )
    assert collect_sorted_rows(store.read(LEADERBOARD), "leader_id", "lead_votes") == [
        (2, 3)
    ]


def test_booth_report_uses_same_bucketing_as_results(spark, store, tmp_path, plan_of):
    input_dir = str(tmp_path / "inbox")
    schema = VOTE_UPDATES.struct
    key = dict.fromkeys(RESULTS.key, 1) | {"ballot_position": 1, "row_pos": 1}
    dimensions = [
        spark.createDataFrame([key], table.struct)
        for table in (AREAS, BOOTHS, CANDIDATES)
    ]
    for sync_no, votes in ((1, 5), (2, 8)):
        row = key | {"sync_no": sync_no, "votes": votes}
        spark.createDataFrame([row], schema).write.mode("append").parquet(input_dir)
        updates_df = spark.readStream.schema(schema).parquet(input_dir)
        start_booth_report(store, *dimensions, updates_df).awaitTermination()

    assert (
        store.bucket_columns(BOOTH_REPORT) == store.bucket_columns(RESULTS) == AREA_KEY
    )
    assert "Exchange" not in plan_of(
        store.read(BOOTH_REPORT).groupBy(AREA_KEY).sum("fp_votes")
    )
    assert collect_sorted_rows(store.read(BOOTH_REPORT), "booth_id", "fp_votes") == [
        (1, 8)
    ]
