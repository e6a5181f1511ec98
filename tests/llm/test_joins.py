"""Test that broadcast, shuffle and salted lookup joins return the same rows."""

import pytest

from countroom.llm import joins
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("how", "spread_by"), [("left", "id"), ("anti", "id"), ("inner", None)]
)
def test_lookup_above_broadcast_threshold_matches_broadcast_join(
    spark, monkeypatch, how, spread_by
):
    keys = [1] * 40 + [2, 3, None] * 9
    skewed_df = with_conflicting_columns(
        spark.createDataFrame(list(enumerate(keys)), "id long, key long")
    )
    lookup_df = spark.createDataFrame(
        [(1, "hot"), (2, "warm"), (4, "idle")], "key long, note string"
    )
    expected = joins.lookup_join(skewed_df, lookup_df, "key", how)
    monkeypatch.setattr(joins, "BROADCAST_ENTRIES", 2)
    monkeypatch.setattr("countroom.operators.skew.ROWS_PER_SALT", 5)
    assert_same_rows(
        joins.lookup_join(skewed_df, lookup_df, "key", how, spread_by=spread_by),
        expected,
    )
