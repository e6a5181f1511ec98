"""Check that new replicas load directly from source files and that replica diffs prune columns."""

import re

from countroom.plans import replicas
from countroom.store.parquet import TableChange, Store
from countroom.tables import AREAS, RESULTS
from tests.support import collect_sorted_rows


def test_new_replica_is_populated_without_diffing_rows(
    spark, store, tmp_path, monkeypatch
):
    areas = [{"election_id": 1, "area_id": area_id} for area_id in (1, 2)]
    store.commit(TableChange(AREAS, spark.createDataFrame(areas, AREAS.struct)))
    diffed_tables = []
    differences = replicas.differences

    def differences_spy(table, source_df, replica_df):
        diffed_tables.append(table)
        return differences(table, source_df, replica_df)

    monkeypatch.setattr(replicas, "differences", differences_spy)
    replica_path = str(tmp_path / "replica")
    sync_stats, failures = replicas.sync_replicas(store, {"new": replica_path}, [AREAS])
    assert collect_sorted_rows(sync_stats) == [("new", "areas", 1, 2, 0, 0, 0, 2)]
    assert collect_sorted_rows(
        Store(spark, replica_path).read(AREAS)
    ) == collect_sorted_rows(store.read(AREAS))
    assert not failures and not diffed_tables


def test_replica_results_scan_reads_only_comparison_columns(spark, tmp_path, plan_of):
    key = dict.fromkeys(RESULTS.key, 1)
    path = str(tmp_path / "held")
    source_df, replica_df = (
        spark.createDataFrame([key | {"votes": n}], RESULTS.struct) for n in (None, 0)
    )
    replica_df.write.parquet(path)
    diff_df = replicas.differences(RESULTS, source_df, spark.read.parquet(path))
    scanned_columns = re.search(r"FileScan parquet \[(.*?)\]", plan_of(diff_df))[1]
    assert "last_sent" in scanned_columns and "first_sent" not in scanned_columns
    assert collect_sorted_rows(diff_df, "votes", "outcome") == [(None, "updated")]
