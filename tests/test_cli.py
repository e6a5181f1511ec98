"""Test the CLI end to end, from downloaded files to a report."""

import pytest

from countroom.cli import main
from countroom.plans.site_export import read_documents
from countroom.store.parquet import Store
from countroom.tables import ELECTIONS, QUARANTINE
from tests.feeds import FIRST_SNAPSHOT, zipped
from tests.support import collect_sorted_rows, write_table


def test_retry_export_views_and_withdrawal(spark, tmp_path, capsys):
    landing_dir, store_dir, site_dir = (
        str(tmp_path / name) for name in ("landing", "store", "site")
    )
    (tmp_path / "1.zip").write_bytes(zipped(FIRST_SNAPSHOT))
    for mode, area_word in (("setup", "ward"), ("results", "district")):
        options = ["--election", "7", "--mode", mode, "--area-word", area_word]
        main(["land", f"{tmp_path}/1.zip", landing_dir, *options])
    main(["load", landing_dir, store_dir])
    quarantined_id = Store(spark, store_dir).read(QUARANTINE).first().archive_id
    main(
        [
            "retry",
            landing_dir,
            store_dir,
            "--archives",
            str(quarantined_id),
            "--area-word",
            "district",
        ]
    )

    main(["export", store_dir, site_dir])
    totals = collect_sorted_rows(
        read_documents(spark, site_dir), "candidates.primary_votes"
    )
    assert totals == [((50, 10, 15, 70),), ((120, 105, 30),)]

    main(["views", store_dir, "--prefix", "night"])
    assert "without a metastore" in capsys.readouterr().err
    assert spark.table("vw_night_results").count() == 20
    main(
        [
            "withdraw",
            store_dir,
            "--election",
            "7",
            "--syncs",
            "1",
            "--reason",
            "test feed",
        ]
    )
    assert spark.table("vw_night_results").count() == 0


def test_import_and_replication(tmp_path, capsys):
    store_dir = tmp_path / "store"
    dump_path = tmp_path / "dump.sql"
    write_table(
        store_dir, ELECTIONS, [{"election_id": 7, "prefix": "old", "area_word": "ward"}]
    )
    dump_path.write_text(
        "INSERT INTO `old_syncs` VALUES (1,NULL,NULL),(2,NULL,NULL);\nUNLOCK TABLES;"
    )
    main(["import", str(dump_path), str(store_dir)])
    assert "Syncs logged: 2. Statements set aside: 1." in capsys.readouterr().out
    with pytest.raises(SystemExit, match="unplugged"):
        main(
            ["replicate", str(store_dir), f"{tmp_path}/copy", "unplugged://host/store"]
        )
    assert "copy: 2 rows inserted, 0 updated, 0 deleted" in capsys.readouterr().out


def test_list_prints_each_query_with_its_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert "booth_summary" in descriptions and all(
        text.endswith(".") for text in descriptions.values()
    )


def test_publish_rejects_uninitialized_store_path(spark, tmp_path):
    with pytest.raises(SystemExit, match="Nothing has been loaded"):
        main(["publish", str(tmp_path), "jdbc:derby:memory:unused"])
