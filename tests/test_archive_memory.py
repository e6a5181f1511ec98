"""Test that Python workers extract archives in small batches, regardless of partition size."""

from pyspark.sql.functions import col

from countroom.operators.validation import validate_and_materialize_archives
from tests.support import enforce_batch_size_limit


def test_archive_validation_limits_arrow_batch_size(spark):
    # Synthetic payloads that are not valid ZIP files.
    archives_df = spark.range(0, 100, 1, 1).selectExpr(
        "id AS archive_id",
        "id AS election_id",
        "'ward' AS area_word",
        "'results' AS run_mode",
        "cast(repeat('x', 100000) AS binary) AS zip_bytes",
    )
    size_checked_df = enforce_batch_size_limit(archives_df, 4 * 2**20)
    _, metrics = validate_and_materialize_archives(
        size_checked_df, run_mode="results", bad=col("reason") == "bad_zip"
    )
    assert metrics == {"bad": 100}
