"""Test that a receipt backlog is processed in a small number of micro-batches."""

from countroom import tables
from countroom.sources.landing import stream_receipts


def test_large_receipt_backlog_is_processed_in_one_batch(spark, tmp_path):
    # The file paths are synthetic.
    receipts_df = spark.range(0, 40_000, 1, 2).selectExpr(
        "id archive_id", "md5(string(id)) file_path"
    )
    receipts_df.to(tables.RECEIPTS.struct).write.parquet(str(tmp_path / "receipts"))
    writer = stream_receipts(spark, str(tmp_path)).writeStream.trigger(
        availableNow=True
    )
    query = writer.start(format="noop", checkpointLocation=str(tmp_path / "progress"))
    query.awaitTermination()
    assert [
        batch.numInputRows for batch in query.recentProgress if batch.numInputRows
    ] == [40_000]
