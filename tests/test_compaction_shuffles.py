"""Test that loaded vote rows are compared without being shuffled."""

from datetime import datetime

from countroom import tables
from countroom.plans.compaction import compare_tables, load_in_batches
from countroom.sources.election_data import ElectionData
from tests.support import collect_sorted_rows, write_table


def test_history_comparison_does_not_shuffle_vote_rows(spark, store, tmp_path, plan_of):
    base_row = dict.fromkeys(tables.RESULTS.key, 1) | {
        "loaded_at": datetime(2020, 10, 31)
    }
    update_values = [(1, 1, 5), (1, 2, 6), (2, 1, None)]
    updates = [
        base_row | dict(zip(("sync_no", "row_pos", "votes"), row))
        for row in update_values
    ]
    write_table(tmp_path, tables.VOTE_UPDATES, updates)
    for table in (tables.AREAS, tables.BOOTHS, tables.CANDIDATES, tables.SYNCS):
        write_table(tmp_path, table, [])
    load_in_batches(store, ElectionData(spark, str(tmp_path)), 2)

    comparison_df = compare_tables(
        store.read(tables.VOTE_UPDATES), store.read(tables.VOTE_UPDATES)
    )
    [shuffle] = [
        line for line in plan_of(comparison_df).splitlines() if "Exchange" in line
    ]
    assert "area_id" not in shuffle
    assert collect_sorted_rows(comparison_df) == [(1, 2, 2, 0, 6, 1)]
