"""Test that snapshots parse identically across chunk sizes and sources, using fuzzed XML."""

import io
import random
import re

import pytest
from pyspark.sql.functions import col, length, spark_partition_id

from countroom import tables
from countroom.keys import RESULT_KEY
from countroom.operators.records import explode_records, explode_votes
from countroom.operators.validation import validate_and_materialize_archives
from countroom.plans.rebuild import replay_sync
from countroom.reports.snapshots import dimension_rows, outline_snapshots, vote_facts
from countroom.sources import flattening
from countroom.sources.plain_xml import is_plain_xml, is_plain_xml_column
from countroom.sources.snapshot_files import read_snapshot_files, write_snapshot_files
from tests.feed_model import Snapshot
from tests.feeds import (
    SNAPSHOT_VARIANTS,
    make_archive,
    booth,
    changed,
    count,
    with_element,
    zipped,
)
from tests.support import assert_same_rows, collect_sorted_rows

CONTENT = [
    *" \n\t7x&<\x01\x0b\x85\u2028\ufffe\uffff😀",
    *"]]> &amp; &#55; &#0; &#xFFFE; &#xD83D;&#xDE00; &nbsp; <![CDATA[3]]> <?go?> <?xml?>".split(),
    *"<!----> <!--<a>--> <!--a--b--> <!--a---> <!--\x01--> <!--\uffff--> </note> <note>".split(),
    *"<note/> <note>5</note> <a><a>x</a></a> <é/> <_name>x</_name> <x:y:z/> <1/>".split(),
    *"<booth/> <Booth/> <booths/> <party/> <parties/> <districts/> <district/> <wards/>".split(),
    *"<primaryVotes/> <PRIMARYVOTES>1</PRIMARYVOTES> <p:n2cpVotes>4</p:n2cpVotes>".split(),
    *("\r\n", "<n2cpVotes> </n2cpVotes>", "<booths> </booths>", "<party> </party>"),
    *(
        "<party>x</party>",
        "<candidates>x</candidates>",
        "<boothCandidate/>",
        "<candidate/>",
    ),
    "<n2cpVotes>1&#32;</n2cpVotes>",
]
ATTRIBUTES = [
    *(
        "a='>'",
        'a="<"',
        'a="&"',
        "a=1",
        "a",
        'a = "1"',
        'a="1"b="2"',
        'a="\uffff"',
        'a="\x02"',
    ),
    *(
        'name="n"',
        'NAME="N"',
        'xmlns:id="urn:x"',
        'VALUE="v"',
        'malformed="no"',
        'id=" 9"',
    ),
    *('name=""', 'name=" "', 'name="a\n\t&#10;b"', 'p:a="1"', ""),
]
PROLOGS = [
    *("\ufeff", " ", "x", "<!-- -->", "<!DOCTYPE feed>", '<?xml version="1.0"?>'),
    *("<?xml version='1.0' encoding='utf-8'?>\n", '<?xml version="1.1"?>'),
    '<!DOCTYPE feed [<!ATTLIST booth typeCode CDATA "PB">]>',
]


def mangled(seed: int) -> str:
    rng, xml = random.Random(seed), changed(
        "<feed ", '<feed xmlns:p="urn:p" xmlns:x="urn:x" '
    )
    for _ in range(rng.randint(1, 3)):
        pattern, fragments = rng.choices(
            [
                (">", CONTENT),
                (r"<\w+", [f" {attribute}" for attribute in ATTRIBUTES]),
                (r"\A", PROLOGS),
            ],
            weights=[6, 3, 1],
        )[0]
        offset = rng.choice([match.end() for match in re.finditer(pattern, xml)])
        xml = xml[:offset] + rng.choice(fragments) + xml[offset:]
    return xml[: rng.randrange(len(xml))] if seed % 20 == 0 else xml


@pytest.fixture(scope="module")
def documents() -> list[str]:
    # The reference loader requires well-formed namespaces, while the library ignores them.
    fuzzed_documents = (
        xml for xml in map(mangled, range(1_500)) if "<x:y:z" not in xml
    )
    edge_cases = [
        changed("<parties>", "<a>" * 2_000 + "</a>" * 2_000 + "<parties>"),
        changed('"Postal"', f'"{"x" * 600_000}"'),
        changed('"Postal"', '"Postal"' + "".join(f' a{i}=""' for i in range(11_000))),
    ]
    return [
        *fuzzed_documents,
        *edge_cases,
        *(xml for xml, _, _ in SNAPSHOT_VARIANTS.values()),
    ]


@pytest.fixture(scope="module")
def models(documents) -> dict[int, Snapshot]:
    return {
        election_id: Snapshot(xml, "district")
        for election_id, xml in enumerate(documents)
    }


@pytest.fixture(params=[64, 1_500, flattening.PIECE_BYTES])
def piece_bytes(request, monkeypatch):
    monkeypatch.setattr(flattening, "PIECE_BYTES", request.param)


def kept(spark, documents):
    rows = [
        (election_id, 2, "district", xml) for election_id, xml in enumerate(documents)
    ]
    return spark.createDataFrame(rows, tables.FEED_SNAPSHOTS.schema)


def test_python_and_jvm_plain_xml_checks_agree(spark, documents, models):
    plain_flags = [is_plain_xml(xml.encode()) for xml in documents]
    actual_df = kept(spark, documents).select(
        "election_id", is_plain_xml_column(col("xml_text"))
    )
    assert collect_sorted_rows(actual_df) == list(enumerate(plain_flags))
    categories = [
        (is_plain, model.well_formed)
        for is_plain, model in zip(plain_flags, models.values())
    ]
    assert all(
        categories.count((a, b)) > 100 for a in (True, False) for b in (True, False)
    )


def test_archive_rejection_reasons_and_records_are_independent_of_chunk_size(
    spark, documents, models, piece_bytes
):
    modes = ("setup", "results")
    archives = [
        make_archive(archive_id, mode, zipped(xml), election=election_id)
        for election_id, xml in enumerate(documents)
        for archive_id, mode in enumerate(modes)
    ]
    validated_df, _ = validate_and_materialize_archives(
        spark.createDataFrame(archives, tables.FEED_ARCHIVES.schema)
    )
    expected_reasons = {
        (election_id, mode): model.fault(mode)
        for election_id, model in models.items()
        for mode in modes
    }
    actual_df = validated_df.filter("is_last").select(
        "election_id", "run_mode", "reason"
    )
    assert_same_rows(
        actual_df, [(*key, reason) for key, reason in expected_reasons.items()]
    )

    def get_expected_records(record_type, mode):
        valid_ids = (
            election_id
            for election_id in models
            if not expected_reasons[election_id, mode]
        )
        return [
            (valid_id, position, *row)
            for valid_id in valid_ids
            for position, row in enumerate(getattr(models[valid_id], record_type), 1)
        ]

    valid_df = validated_df.filter("reason IS NULL")
    for record_type in ("booths", "candidates", "parties"):
        actual_df = explode_records(valid_df, record_type, "election_id").drop(
            "doc_pos"
        )
        assert_same_rows(
            actual_df,
            [
                (election_id, *row)
                for election_id, _, *row in get_expected_records(record_type, "setup")
            ],
        )
    expected_counts = get_expected_records("counts", "results")
    expected_votes = [
        (*row[:-2], vote_type, row[vote_type - 3])
        for row in expected_counts
        for vote_type in (1, 2)
    ]
    assert_same_rows(
        explode_votes(valid_df, "election_id").drop("row_pos"), expected_votes
    )


def test_xml_text_reports_are_independent_of_chunk_size(
    spark, documents, models, monkeypatch
):
    baseline_rows = [
        collect_sorted_rows(report(kept(spark, documents)))
        for report in (outline_snapshots, vote_facts)
    ]
    assert [row[2] for row in baseline_rows[0]] == [
        model.well_formed for model in models.values()
    ]
    monkeypatch.setattr(flattening, "PIECE_BYTES", 64)
    for report, expected in zip((outline_snapshots, vote_facts), baseline_rows):
        assert_same_rows(report(kept(spark, documents)), expected)


def test_fallback_snapshots_are_read_once_regardless_of_digest_limit(
    spark, documents, monkeypatch, plan_of
):
    snapshots_df = kept(spark, [*documents[:100], None] * 2)
    under_limit_df = outline_snapshots(snapshots_df)
    assert "RLIKE" not in plan_of(under_limit_df) and under_limit_df.count() == 202
    monkeypatch.setattr("countroom.sources.snapshots.MAX_DIGESTS", 10)
    over_limit_df = outline_snapshots(snapshots_df)
    assert "Broadcast" not in plan_of(over_limit_df)
    assert_same_rows(over_limit_df, under_limit_df)


def test_snapshot_file_vote_counts_are_independent_of_chunk_size(
    spark, store, tmp_path, documents, models, piece_bytes
):
    write_snapshot_files(kept(spark, documents), str(tmp_path))
    replay_sync(store, str(tmp_path), 2)
    expected = [
        (election_id, *fact_key, votes, model.updated)
        for election_id, model in models.items()
        if not model.fault("results")
        for fact_key, votes in model.facts.items()
    ]
    assert_same_rows(
        store.read(tables.RESULTS).select(*RESULT_KEY, "votes", "last_update"), expected
    )


def test_large_file_is_streamed_and_parsed_by_multiple_tasks(
    spark, tmp_path, monkeypatch
):
    booth_xml = booth(1, "Hall", "PB", count(1, 5))
    areas_xml = "".join(
        f'<district number="{n}"><booths>{booth_xml}</booths></district>'
        for n in range(90)
    )
    large_xml = with_element(
        "districts", f"<wrap><districts>{areas_xml}</districts></wrap>"
    )
    monkeypatch.setattr(flattening, "PIECE_BYTES", 1_000)
    stream = io.BytesIO(large_xml.encode())
    next(
        flattening.make_snapshot_reader(any_depth=True)(
            stream, len(large_xml), "district"
        )
    )
    assert stream.tell() <= 2_000

    write_snapshot_files(kept(spark, [large_xml]), str(tmp_path))
    chunks_df = read_snapshot_files(spark, str(tmp_path), 2, any_depth=True)
    partition_ids, chunk_sizes = zip(
        *chunks_df.select(spark_partition_id(), length("xml_text")).collect()
    )
    assert len(set(partition_ids)) > 1 and max(chunk_sizes) < 2_500
    areas_df = dimension_rows(kept(spark, [large_xml]), "areas", any_depth=True)
    assert collect_sorted_rows(areas_df, "area_id") == [
        (area_id,) for area_id in range(90)
    ]
    outline_df = outline_snapshots(kept(spark, [large_xml]), any_depth=True)
    assert collect_sorted_rows(outline_df, "areas.number") == [
        (tuple(map(str, range(90))),)
    ]
