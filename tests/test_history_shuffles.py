"""Check that vote updates are shuffled once, unaggregated, and views never shuffle the results."""

from datetime import datetime

from countroom import tables
from countroom.operators.results import reduce_to_results
from countroom.plans import election_views
from tests.support import collect_sorted_rows, write_table

BASE_ROW = dict.fromkeys(tables.RESULTS.key, 1) | {"loaded_at": datetime(2020, 10, 31)}
UPDATE_ROWS = [
    BASE_ROW | {"sync_no": sync_no, "row_pos": 1, "votes": 10 * sync_no}
    for sync_no in (1, 2, 3)
]


def test_history_is_shuffled_once_without_map_side_aggregation(spark, plan_of):
    results = reduce_to_results(
        spark.createDataFrame(UPDATE_ROWS, tables.VOTE_UPDATES.struct)
    )
    _, map_side_plan = plan_of(results).split("Exchange ")
    assert "Aggregate" not in map_side_plan
    assert collect_sorted_rows(
        results, "votes", "first_sent.sync_no", "last_sent.sync_no"
    ) == [(30, 1, 3)]


def test_persistent_views_do_not_shuffle_results(spark, tmp_path, plan_of, monkeypatch):
    area = {"election_id": 1, "area_id": 1}
    rows_by_table = {
        tables.VOTE_UPDATES: UPDATE_ROWS,
        tables.ELECTIONS: [{"election_id": 1, "prefix": "one", "area_word": "ward"}],
        tables.AREAS: [area],
        tables.BOOTHS: [area | {"booth_id": 1}],
        tables.CANDIDATES: [area | {"ballot_position": 1}],
    }
    for table, rows in rows_by_table.items():
        write_table(tmp_path, table, rows)
    plans, read_views = [], election_views.read_views

    def read_views_without_auto_broadcast(session, shared_views, per_election_views):
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plans.extend(plan_of(session.table(view)) for view in shared_views)
        return read_views(session, shared_views, per_election_views)

    monkeypatch.setattr(election_views, "read_views", read_views_without_auto_broadcast)
    view_stats = election_views.election_views_publish(spark, str(tmp_path))
    assert collect_sorted_rows(view_stats, "row_count", "primary_votes") == [
        (1, 30),
        (1, 30),
    ]
    # Only the vote type, candidate, area and booth dimensions are shuffled.
    assert [plan.count("Exchange ") for plan in plans] == [4, 4]
