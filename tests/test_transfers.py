"""Tests for dumps, replicas and location repair. Rows are synthetic, some deliberately invalid."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from countroom import tables
from countroom.operators.results import RESULT_COLUMNS
from countroom.plans import dumps
from countroom.plans.dumps import (
    REJECTED_STATEMENTS,
    export_dump,
    import_dump,
    profile_tables,
)
from countroom.plans.load import load_archives
from countroom.plans.locations import POSITION_SOURCES, repair_locations
from countroom.plans.replicas import REPLICATED_TABLES, sync_replicas
from countroom.reports.results import booth_summary
from countroom.store.parquet import TableChange, Store
from tests.feeds import FIRST_SNAPSHOT, SECOND_SNAPSHOT, make_archive, zipped
from tests.support import assert_same_rows, collect_sorted_rows

DUMP = r"""
-- Dumping data
/*!40101 SET NAMES utf8 */;
INSERT INTO `qld_syncs` VALUES (1,'2015-01-31 19:00:00','2015-01-31 19:01:00'),(4,NULL,NULL);
INSERT INTO `qld_districts` VALUES (1,'O''Neil (\"East\"), \\n',900,25.50,NULL,'');
INSERT INTO `qld_booths` (`type`, `booth_id`, `district_id`) VALUES ('PB', 1, 1), ('PO', 8, 1);
INSERT INTO `qld_candidates` VALUES (1,1,'ADAMS','Adams',NULL,'ALP','F','true');
INSERT INTO `qld_parties` VALUES ('ALP','Party A'),('ALP','Party A');
INSERT INTO `qld_results` VALUES (1,1,1,1,1,40,'2015-01-31 19:01:00'),(2,1,8,1,1,2,NULL);
"""
REJECTED = {
    "LOCK TABLES `qld_syncs` WRITE;": "not_an_insert",
    "INSERT INTO `qld_syncs` VALUES (7,NULL,NULL),(8,'cut": "malformed",
    "INSERT INTO `qld_wards` VALUES (2,'W',1,NULL,NULL,NULL);": "unknown_table",
    "INSERT INTO `twice_syncs` VALUES (1,NULL,NULL);": "unknown_table",
    "INSERT INTO `qld_syncs` VALUES (7,NULL,NULL),(8,NULL);": "bad_columns",
    "INSERT INTO `qld_syncs` (`sync`, `note`) VALUES (7,'x');": "bad_columns",
    "INSERT INTO `qld_syncs` VALUES (7,NULL,NULL),(8,'soon',NULL);": "bad_value",
    "INSERT INTO `qld_syncs` VALUES (NULL,NULL,NULL);": "bad_value",
}


@pytest.fixture
def elections(spark):
    rows = [(1, "qld", "district", 5), (2, "a`b", "ward", 5)]
    rows += [(3, "twice", "ward", None), (4, "twice", "ward", None)]
    return spark.createDataFrame(
        [(*row, None, None) for row in rows], tables.ELECTIONS.schema
    )


def load(store, *archives):
    load_archives(
        store, store.spark.createDataFrame(list(archives), tables.FEED_ARCHIVES.schema)
    )


def test_dump_import_is_idempotent_and_supports_reports_and_later_loads(
    spark, store, elections, tmp_path
):
    (dump_path := tmp_path / "dump.sql").write_text(DUMP + "\n".join(REJECTED))
    import_dump(store, str(dump_path), elections)
    assert_same_rows(store.read(REJECTED_STATEMENTS), REJECTED.items())
    expected_area = (1, 1, 'O\'Neil ("East"), \\n', 900, Decimal("25.50"), None, "")
    assert collect_sorted_rows(store.read(tables.AREAS)) == [expected_area]
    assert collect_sorted_rows(store.read(tables.PARTIES)) == [(1, "ALP", "Party A")]
    assert collect_sorted_rows(
        booth_summary(spark, store.root), "booth_id", "fp_alp"
    ) == [(1, 40), (8, 2)]

    load(
        store,
        make_archive(1, "setup", zipped(SECOND_SNAPSHOT)),
        make_archive(2, "results", zipped(SECOND_SNAPSHOT)),
    )
    assert collect_sorted_rows(store.read(tables.SYNCS), "sync_no") == [
        (1,),
        (4,),
        (5,),
        (6,),
    ]
    assert collect_sorted_rows(
        booth_summary(spark, store.root), "booth_id", "fp_alp"
    ) == [(1, 110), (3, 5)]
    import_dump(store, str(dump_path), elections)
    assert store.version == 2


def test_zero_timestamp_is_imported_as_null(store, elections, tmp_path):
    zero_timestamp = "'0000-00-00 00:00:00'"
    invalid_insert = (
        f"INSERT INTO `qld_results` VALUES (2,1,1,2,1,{zero_timestamp},NULL);"
    )
    valid_insert = f"INSERT INTO `qld_results` VALUES (1,1,1,1,1,40,{zero_timestamp});"
    (dump_path := tmp_path / "dump.sql").write_text(f"{valid_insert}\n{invalid_insert}")
    import_dump(store, str(dump_path), elections)
    assert collect_sorted_rows(store.read(tables.RESULTS), "votes", "last_update") == [
        (40, None)
    ]
    assert collect_sorted_rows(store.read(REJECTED_STATEMENTS)) == [
        (invalid_insert, "bad_value")
    ]


def test_dump_round_trip_preserves_strings(
    spark, store, elections, tmp_path, monkeypatch
):
    monkeypatch.setattr(dumps, "ROWS_PER_STATEMENT", 20)
    fragments = [
        "",
        " ",
        "'",
        '"',
        "\\",
        "n",
        "\n",
        "\r",
        "\0\x1a\t",
        "),(",
        ");",
        "NULL",
        "😀 ",
    ]
    booth_names = [
        None,
        "x'" * 100_000,
        *(prefix + suffix for prefix in fragments for suffix in fragments),
    ]
    schema = "election_id long, area_id long, booth_id long, booth_name string"
    booths_df = spark.createDataFrame(
        [(2, -1, *id_and_name) for id_and_name in enumerate(booth_names)], schema
    )
    export_dump(
        {tables.BOOTHS: booths_df}, elections, dump_path := str(tmp_path / "dump")
    )
    lines = [line for (line,) in spark.read.text(dump_path).collect()]
    assert len(lines) == 9 and lines[0].startswith(
        "INSERT INTO `a``b_booths` (`ward_id`, "
    )

    import_dump(store, dump_path, elections)
    assert_same_rows(store.read(tables.BOOTHS).select(booths_df.columns), booths_df)
    expected_profile = (
        "booths",
        2,
        len(booth_names),
        1,
        len("".join(booth_names[1:])),
        None,
    )
    assert collect_sorted_rows(profile_tables({tables.BOOTHS: booths_df})) == [
        expected_profile
    ]


def test_replicas_sync_incrementally_and_unreachable_replica_catches_up(
    spark, store, tmp_path
):
    def collect_change_counts(metrics_df):
        changed_df = metrics_df.filter(
            "inserted + updated + deleted > 0 AND replica = 'near'"
        )
        return collect_sorted_rows(changed_df.drop("replica"))

    arrivals = enumerate([("setup", 1), ("results", 1), ("results", 2)])
    load(
        store,
        *(
            make_archive(archive_id, mode, zipped(FIRST_SNAPSHOT), election_id)
            for archive_id, (mode, election_id) in arrivals
        ),
    )
    near_path = str(tmp_path / "near")
    far_path = str(tmp_path / "far")
    first_sync = sync_replicas(
        store, {"near": near_path, "far": "unplugged://host/store"}
    )
    assert list(first_sync.failures) == ["far"]
    assert ("results", 2, 20, 0, 0, 0, 20) in collect_change_counts(first_sync.figures)

    replica = Store(spark, near_path)
    modified_areas_df = replica.read(tables.AREAS).withColumn(
        "area_id", col("area_id") + 1
    )
    replica.commit(TableChange(tables.AREAS, modified_areas_df, replaces_all=True))
    load(store, make_archive(9, "results", zipped(SECOND_SNAPSHOT)))
    existing_files = set(replica.read(tables.RESULTS).inputFiles())
    source_version = store.version
    assert collect_change_counts(
        sync_replicas(store, {"near": near_path, "far": far_path}).figures
    ) == [
        ("areas", 1, 1, 1, 1, 0, 2),
        ("results", 1, 2, 4, 0, 16, 22),
        ("syncs", 1, 1, 0, 0, 2, 3),
    ]
    replica.refresh()
    new_files = set(replica.read(tables.RESULTS).inputFiles()) - existing_files
    assert (
        collect_sorted_rows(spark.read.parquet(*new_files), "election_id") == [(1,)] * 6
    )
    for table in REPLICATED_TABLES:
        columns = RESULT_COLUMNS if table is tables.RESULTS else "*"
        for target_store in (replica, Store(spark, far_path)):
            assert_same_rows(
                target_store.read(table).select(columns),
                store.read(table).select(columns),
            )

    assert (
        collect_change_counts(sync_replicas(store, {"near": near_path}).figures) == []
    )
    assert (Store(spark, near_path).version, store.version) == (
        replica.version,
        source_version,
    )


def test_replica_sync_removes_duplicate_keys_and_counts_newer_than_source(
    spark, store, tmp_path
):
    replica = Store(spark, str(tmp_path / "copy"))
    tables_to_sync = (tables.PARTIES, tables.RESULTS)
    party_df = spark.createDataFrame([(1, "ALP", "Party A")], tables.PARTIES.schema)
    null_key_df = party_df.withColumn("party_code", lit(None).cast("string"))
    store.commit(TableChange(tables.PARTIES, party_df))
    replica.commit(
        TableChange(tables.PARTIES, party_df.union(party_df).union(null_key_df))
    )
    first_archive = make_archive(1, "results", zipped(FIRST_SNAPSHOT))
    second_archive = make_archive(2, "results", zipped(SECOND_SNAPSHOT))
    load(store, first_archive)
    load(replica, first_archive, second_archive)

    metrics_df = sync_replicas(
        store, {"copy": replica.root}, tables_to_sync
    ).figures.drop("replica")
    assert collect_sorted_rows(metrics_df) == [
        ("parties", 1, 0, 1, 1, 0, 1),
        ("results", 1, 0, 4, 2, 16, 20),
    ]
    replica.refresh()
    assert_same_rows(replica.read(tables.PARTIES), party_df)
    actual_df, expected_df = (
        s.read(tables.RESULTS).select(RESULT_COLUMNS) for s in (replica, store)
    )
    assert_same_rows(actual_df, expected_df)


def test_location_repair_updates_only_coordinates_and_is_idempotent(
    spark, store, elections
):
    def make_booth_detail(detail_id, election_id, booth_id, address, *lat_lon):
        coordinates = dict(zip(("latitude", "longitude"), map(Decimal, lat_lon)))
        key = {
            "election_id": election_id,
            "area_id": 1,
            "booth_id": booth_id,
            "detail_id": detail_id,
        }
        return (
            key
            | coordinates
            | {"address": address, "suburb": "X", "fetched_at": datetime.max}
        )

    latest_details = [
        make_booth_detail(7, 1, 1, "A", 0, 0),
        make_booth_detail(8, 1, 2, " é "),
        make_booth_detail(9, 1, 3, "E", 0, 0),
    ]
    all_details = [
        *latest_details,
        make_booth_detail(1, 1, 1, "A", 153, -27),
        make_booth_detail(2, 2, 9, "É", -28, 152),
    ]
    store.commit(
        TableChange(
            tables.BOOTHS, spark.createDataFrame(latest_details, tables.BOOTHS.schema)
        )
    )
    before_df = store.read(tables.BOOTHS).drop("latitude", "longitude")
    details_df = spark.createDataFrame(all_details * 2, tables.BOOTH_DETAILS.schema)
    for _ in range(2):
        repair_locations(store, details_df, elections)
        assert store.version == 2
    after_df = store.read(tables.BOOTHS)
    assert_same_rows(after_df.select(before_df.columns), before_df)
    assert collect_sorted_rows(after_df, "booth_id", "latitude") == [
        (1, -27),
        (2, -28),
        (3, 0),
    ]
    sources = collect_sorted_rows(
        store.read(POSITION_SOURCES), "source", "detail_id", "swapped"
    )
    assert sources == [("address", 2, False), ("none", None, None), ("own", 1, True)]
