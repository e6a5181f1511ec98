"""Test that anomaly scoring scales its task count with the history, keeping task size bounded."""

import re
from datetime import datetime

from countroom import tables
from countroom.models import anomalies
from countroom.operators import skew
from tests.support import write_table


def test_scoring_task_count_scales_with_history_size(spark, monkeypatch):
    base_row = dict.fromkeys(tables.RESULTS.key, 1) | {
        "loaded_at": datetime(2020, 10, 31)
    }
    updates = [
        base_row | {"sync_no": sync_no, "row_pos": 1, "votes": sync_no}
        for sync_no in range(1, 13)
    ]
    updates_df = spark.createDataFrame(updates, tables.VOTE_UPDATES.struct)
    dimension_tables = (tables.BOOTHS, tables.CANDIDATES, tables.ELECTIONS)
    task_counts = []
    initial_task_count = skew.task_count(spark)
    original_materialize = anomalies.materialize

    def materialize_spy(df):
        task_counts.append(skew.task_count(spark))
        return original_materialize(df)

    monkeypatch.setattr(skew, "ROWS_PER_TASK", 2)
    monkeypatch.setattr(anomalies, "materialize", materialize_spy)
    scored_df = anomalies.score_reports(
        updates_df,
        *(spark.createDataFrame([], table.struct) for table in dimension_tables)
    )
    assert scored_df.count() == len(updates)
    assert set(task_counts) == {6}
    assert skew.task_count(spark) == initial_task_count


def test_scoring_partitions_keys_booths_and_candidates_across_tasks(
    spark, tmp_path, plan_of, monkeypatch
):
    base_row = dict.fromkeys(tables.RESULTS.key, 1) | {
        "ballot_position": 1,
        "row_pos": 1,
    }
    updates = [base_row | {"sync_no": sync_no, "votes": sync_no} for sync_no in (1, 2)]
    dimension_tables = (tables.BOOTHS, tables.CANDIDATES, tables.ELECTIONS)
    for table, rows in {
        tables.VOTE_UPDATES: updates,
        **dict.fromkeys(dimension_tables, [base_row]),
    }.items():
        write_table(tmp_path, table, rows)
    plans = []
    original_materialize = anomalies.materialize

    def materialize_spy(df):
        plans.append(plan_of(df))
        return original_materialize(df)

    monkeypatch.setattr(anomalies, "materialize", materialize_spy)
    assert anomalies.count_anomaly_scores(spark, str(tmp_path)).count() == len(updates)
    steps_plan, _, labelled_plan = plans
    _, map_side_plan = steps_plan.split("Exchange ")
    assert "Aggregate" not in map_side_plan
    assert labelled_plan.count("ShuffledHashJoin") == 2
    assert not re.search(r"BroadcastHashJoin .*LeftOuter", labelled_plan)
