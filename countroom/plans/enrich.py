"""Enrich booths and candidates with details from fetched web pages that the feed does not provide.

A merge only updates existing rows, and rewrites only the elections present in its input. The latest
fetch of a page takes precedence regardless of merge order. Unmatched pages are saved to a separate
table and retried on their election's next merge. A setup load overwrites an election's rows, so
rerun the merge afterwards.
"""

from pyspark.sql import DataFrame, SparkSession

from countroom.keys import AREA_KEY, BOOTH_KEY, ELECTION_KEY
from countroom.operators.details import (
    AREA_NAME_KEY,
    with_booth_details,
    with_candidate_details,
    with_name_key,
)
from countroom.operators.skew import salted_join
from countroom.sources.election_data import ElectionData
from countroom.store.parquet import TableChange, Store, create_scratch_store
from countroom.tables import BOOTH_DETAILS, BOOTHS, CANDIDATE_DETAILS, CANDIDATES, Table

UNMATCHED_BOOTH_DETAILS = Table("unmatched_booth_details", BOOTH_DETAILS.schema)
UNMATCHED_CANDIDATE_DETAILS = Table(
    "unmatched_candidate_details", CANDIDATE_DETAILS.schema
)


def booth_details_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored booths after merging in official counts, addresses and coordinates."""
    data = ElectionData(spark, data_dir)
    store = create_scratch_store(spark)
    store.commit(TableChange(BOOTHS, data.booths))
    merge_booth_details(store, data.booth_details)
    return store.read(BOOTHS).drop("fetched_at")


def candidate_details_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored candidates after merging in surnames and given names."""
    data = ElectionData(spark, data_dir)
    store = create_scratch_store(spark)
    store.commit(TableChange(CANDIDATES, data.candidates))
    merge_candidate_details(store, data.candidate_details)
    return store.read(CANDIDATES).drop("gender", "sitting", "fetched_at")


def merge_booth_details(store: Store, details: DataFrame) -> None:
    """Update each stored booth from the latest fetch of its page in ``details``."""
    details = _union_unmatched_details(details, store.read(UNMATCHED_BOOTH_DETAILS))
    booths = _filter_to_matching_elections(details, store.read(BOOTHS))
    unmatched = details.join(booths, BOOTH_KEY, "anti").distinct()
    store.commit(
        TableChange(BOOTHS, with_booth_details(booths, details), replaces=details),
        TableChange(UNMATCHED_BOOTH_DETAILS, unmatched, replaces=details),
    )


def merge_candidate_details(store: Store, details: DataFrame) -> None:
    """Update each stored candidate from the latest page in ``details`` with their ballot name."""
    details = _union_unmatched_details(details, store.read(UNMATCHED_CANDIDATE_DETAILS))
    candidates = _filter_to_matching_elections(details, store.read(CANDIDATES))
    unmatched = with_name_key(details).join(
        with_name_key(candidates), AREA_NAME_KEY, "anti"
    )
    store.commit(
        TableChange(
            CANDIDATES, with_candidate_details(candidates, details), replaces=details
        ),
        TableChange(
            UNMATCHED_CANDIDATE_DETAILS, unmatched.distinct(), replaces=details
        ),
    )


def _union_unmatched_details(details: DataFrame, unmatched: DataFrame) -> DataFrame:
    return details.select(unmatched.columns).unionByName(
        _filter_to_matching_elections(details, unmatched)
    )


def _filter_to_matching_elections(details: DataFrame, df: DataFrame) -> DataFrame:
    return salted_join(
        df, details.select(ELECTION_KEY).distinct(), ELECTION_KEY, AREA_KEY, "semi"
    )
