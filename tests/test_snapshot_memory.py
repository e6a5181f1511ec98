"""Test that Python workers rewrite snapshots in small batches regardless of partition size."""

from pyspark.sql.functions import concat, lit, repeat, size

from countroom.sources.snapshots import parse_snapshots
from tests.support import enforce_batch_size_limit, collect_sorted_rows


def test_any_depth_parsing_limits_python_batch_size(spark):
    # Synthetic snapshot: one nested ward, padded with whitespace.
    nested_xml = lit('<feed><a><wards><ward number="1"/></wards></a>')
    xml_text = concat(nested_xml, repeat(lit(" "), 100_000), lit("</feed>")).alias(
        "xml_text"
    )
    snapshots_df = spark.range(0, 100, 1, 1).select(
        lit("ward").alias("area_word"), xml_text
    )
    parsed_df = parse_snapshots(
        enforce_batch_size_limit(snapshots_df, 4 * 2**20), ["areas"], any_depth=True
    )
    assert collect_sorted_rows(parsed_df.select(size("area_nodes"))) == [(1,)] * 100
