"""Repair missing, zeroed or swapped booth coordinates so that more booths can be mapped.

Each booth uses the latest valid position fetched from its ``own`` page, falling back to the latest
valid position fetched for the same ``address`` in any election in its jurisdiction.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, ifnull, lit, max_by, struct, when

from countroom.functions.text import normalize_name
from countroom.keys import BOOTH_KEY, ELECTION_KEY
from countroom.operators.details import is_valid_position
from countroom.operators.skew import skew_join, salted_join
from countroom.scratch import materialize, materialize_with_counts, scratch_scope
from countroom.sources.election_data import ElectionData
from countroom.store.parquet import TableChange, Store, create_scratch_store
from countroom.tables import BOOTHS, Table

POSITION_SOURCES = Table(
    "position_sources",
    "election_id bigint, area_id bigint, booth_id bigint, source string, detail_id bigint, "
    "swapped boolean",
    BOOTH_KEY,
)

_COORDINATES = ["latitude", "longitude"]
_ADDRESS = ["jurisdiction_id", "address", "suburb"]


def booth_location_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booth's repaired coordinates and the fetch they came from."""
    data = ElectionData(spark, data_dir)
    store = create_scratch_store(spark)
    store.commit(TableChange(BOOTHS, data.booths))
    repair_locations(store, data.booth_details, data.elections)
    positions = store.read(BOOTHS).select(*BOOTH_KEY, *_COORDINATES)
    with_lineage = positions.join(store.read(POSITION_SOURCES), BOOTH_KEY)
    return with_lineage.select(
        *BOOTH_KEY, "source", "detail_id", *_COORDINATES, "swapped"
    )


def repair_locations(store: Store, details: DataFrame, elections: DataFrame) -> None:
    """Update the stored booths' coordinates and record their lineage in `POSITION_SOURCES`.

    A booth with no resolved position keeps its coordinates and gets the source ``none``. Only
    elections with changes are rewritten, so rerunning the repair is a no-op.
    """
    with store.lock, scratch_scope():
        store.refresh()
        booths = store.read(BOOTHS)
        resolved = col("found")
        lineage = struct(ifnull(resolved.source, lit("none")).alias("source"))
        lineage = lineage.withField("detail_id", resolved.detail_id).withField(
            "swapped", resolved.swapped
        )
        stored_lineage = struct("source", "detail_id", "swapped").alias("recorded")
        position_changed = resolved.isNotNull() & (
            resolved.position != struct(*_COORDINATES)
        )
        repaired, counts = materialize_with_counts(
            booths.join(find_positions(details, elections), BOOTH_KEY, "left")
            .join(
                store.read(POSITION_SOURCES).select(*BOOTH_KEY, stored_lineage),
                BOOTH_KEY,
                "left",
            )
            .withColumns(
                {
                    "trace": lineage,
                    "is_new": position_changed | ~lineage.eqNullSafe(col("recorded")),
                }
            )
            .withColumns(
                {name: ifnull(resolved.position[name], name) for name in _COORDINATES}
            )
            .drop("found", "recorded"),
            new=col("is_new"),
        )
        if counts["new"]:
            changed_elections = materialize(
                repaired.filter("is_new").select(ELECTION_KEY).distinct()
            )
            booths_to_write = salted_join(
                repaired, changed_elections, ELECTION_KEY, BOOTH_KEY, "semi"
            )
            lineage_change = TableChange(
                POSITION_SOURCES,
                booths_to_write.select(*BOOTH_KEY, "trace.*"),
                replaces=changed_elections,
            )
            store.commit(
                TableChange(BOOTHS, booths_to_write, replaces=changed_elections),
                lineage_change,
            )


def find_positions(details: DataFrame, elections: DataFrame) -> DataFrame:
    """Return a ``found`` struct for each fetched booth whose position can be resolved.

    The struct holds the ``position``, its ``source``, the fetch's ``detail_id``, and whether that
    fetch had latitude and longitude ``swapped``. Address matching ignores case and leading or
    trailing spaces.
    """
    latitude, longitude = map(col, _COORDINATES)
    is_valid = is_valid_position(latitude, longitude)
    swapped_position = struct(longitude.alias("latitude"), latitude.alias("longitude"))
    position = when(is_valid, struct(latitude, longitude))
    position = position.when(is_valid_position(longitude, latitude), swapped_position)
    resolved = struct(
        "detail_id", position.alias("position"), (~is_valid).alias("swapped")
    )
    jurisdictions = elections.select(*ELECTION_KEY, "jurisdiction_id")
    fetches = salted_join(
        details, jurisdictions, ELECTION_KEY, BOOTH_KEY, "left"
    ).withColumns({name: normalize_name(name) for name in _ADDRESS[1:]})
    fetch_order = struct("fetched_at", "detail_id")
    latest_position = max_by(resolved, when(position.isNotNull(), fetch_order)).alias(
        "found"
    )

    latest_address = max_by(struct(*_ADDRESS), fetch_order).alias("last")
    booths = materialize(
        fetches.groupBy(BOOTH_KEY).agg(latest_position, latest_address)
    )
    address_lookup = (
        fetches.dropna(subset=_ADDRESS).groupBy(_ADDRESS).agg(latest_position).dropna()
    )
    unresolved = (
        booths.filter(col("found").isNull()).select(*BOOTH_KEY, "last.*").dropna()
    )
    address_matches = skew_join(unresolved, address_lookup, _ADDRESS, BOOTH_KEY)
    direct_matches = booths.dropna(subset="found").select(
        *BOOTH_KEY, _tag_position_source("own")
    )
    return direct_matches.union(
        address_matches.select(*BOOTH_KEY, _tag_position_source("address"))
    )


def _tag_position_source(source: str) -> Column:
    return col("found").withField("source", lit(source)).alias("found")
