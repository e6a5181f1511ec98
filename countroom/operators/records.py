"""Convert parsed snapshots to arrays of typed records and explode them into rows."""

from collections.abc import Callable, Collection
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    flatten,
    lit,
    posexplode_outer,
    stack,
    struct,
    transform,
    zip_with,
)

from countroom.functions.numbers import parse_percentage, parse_unsigned_int
from countroom.functions.text import null_to_empty
from countroom.keys import VOTE_TYPE_PRIMARY, VOTE_TYPE_TCP
from countroom.sources.snapshots import (
    PARTS,
    get_children,
    get_first_text,
    parse_chunks,
    parse_snapshots,
)


def parse_snapshot_records(
    documents: DataFrame,
    parts: Collection[str] = PARTS,
    any_depth: bool = False,
    in_pieces: bool = False,
) -> DataFrame:
    """Parse ``xml_text`` and add one flat array of typed records per part, in document order.

    The parts are ``areas``, ``booths``, ``candidates``, ``parties`` and ``counts``; selecting fewer
    is cheaper. Missing text attributes become '' and invalid numbers become null. Each snapshot is
    one row so it can be validated as a whole, unless ``in_pieces`` lets large ones stay chunked.
    """
    return _with_records(parse_snapshots(documents, parts, any_depth, in_pieces), parts)


def piece_records(chunks: DataFrame, parts: Collection[str] = PARTS) -> DataFrame:
    """Like `parse_snapshot_records`, but parse each `make_snapshot_reader` chunk independently."""
    return _with_records(parse_chunks(chunks, parts), parts)


def explode_records(
    snapshots: DataFrame, array_col: str, *passthrough_cols: str
) -> DataFrame:
    """Explode ``array_col`` into rows of ``passthrough_cols``, ``doc_pos`` and record fields."""
    # For a non-outer explode Spark adds a non-empty filter, which would evaluate the array again.
    records = snapshots.select(*passthrough_cols, posexplode_outer(array_col))
    return records.filter(col("pos").isNotNull()).select(
        *passthrough_cols, (col("pos").cast("bigint") + 1).alias("doc_pos"), "col.*"
    )


def explode_votes(snapshots: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Unpivot counts to one row per booth, candidate and vote type. A missing TCP count is null.

    ``doc_pos`` numbers the primary/TCP pairs and ``row_pos`` the rows, both in document order.
    Positions in a snapshot chunk are offset by its ``counts_before``.
    """
    if "counts_before" not in snapshots.columns:
        snapshots = snapshots.withColumn("counts_before", lit(0))
    votes_by_type = stack(
        lit(2), lit(VOTE_TYPE_PRIMARY), "primary", lit(VOTE_TYPE_TCP), "tcp"
    )
    vote_rows = explode_records(
        snapshots, "counts", *passthrough_cols, "counts_before"
    ).select(
        *passthrough_cols,
        (col("counts_before") + col("doc_pos")).alias("doc_pos"),
        "area_id",
        "booth_id",
        "candidate_id",
        votes_by_type.alias("vote_type", "votes"),
    )
    return vote_rows.withColumn(
        "row_pos", 2 * (col("doc_pos") - 1) + col("vote_type") - VOTE_TYPE_PRIMARY
    )


def _with_records(parsed: DataFrame, parts: Collection[str]) -> DataFrame:
    return parsed.withColumns({part: _record_arrays()[part] for part in parts})


@cache
def _record_arrays() -> dict[str, Column]:
    return {
        "areas": transform("area_nodes", _area),
        "booths": _flat_map_areas(_parse_booths),
        "candidates": _flat_map_areas(_parse_candidates),
        "parties": transform("party_nodes", _party),
        "counts": _flat_map_areas(_parse_counts),
    }


def _flat_map_areas(parse_fn: Callable[[Column, Column], Column]) -> Column:
    return _flat_map_nodes(col("area_nodes"), "_number", parse_fn)


def _flat_map_nodes(
    nodes: Column, id_field: str, parse_fn: Callable[[Column, Column], Column]
) -> Column:
    """Flat-map nodes to records, parsing ``id_field`` once per node rather than once per record."""
    node_ids = transform(nodes[id_field], lambda text: parse_unsigned_int(text))
    return flatten(zip_with(nodes, node_ids, parse_fn))


def _party(party: Column) -> Column:
    return struct(
        null_to_empty(party["_code"]).alias("party_code"),
        null_to_empty(party["_name"]).alias("party_name"),
    )


def _area(area: Column) -> Column:
    return struct(
        parse_unsigned_int(area["_number"]).alias("area_id"),
        null_to_empty(area["_name"]).alias("area_name"),
        parse_unsigned_int(area["_enrolment"], "int").alias("enrolment"),
        parse_percentage(area["_percentRollCounted"]).alias("counted"),
        null_to_empty(area["_declaredPartyCode"]).alias("declared_party"),
        null_to_empty(area["_declaredBallotName"]).alias("declared_name"),
        area["_percentRollCounted"].isNotNull().alias("has_counted"),
    )


def _parse_booths(area: Column, area_id: Column) -> Column:
    return transform(
        get_children(area, "booth"),
        lambda booth: struct(
            area_id.alias("area_id"),
            parse_unsigned_int(booth["_id"]).alias("booth_id"),
            null_to_empty(booth["_name"]).alias("booth_name"),
            null_to_empty(booth["_typeCode"]).alias("booth_type"),
        ),
    )


def _parse_candidates(area: Column, area_id: Column) -> Column:
    return transform(
        get_children(area, "candidate"),
        lambda candidate: struct(
            area_id.alias("area_id"),
            parse_unsigned_int(candidate["_ballotOrderNumber"]).alias(
                "ballot_position"
            ),
            null_to_empty(candidate["_ballotName"]).alias("ballot_name"),
            null_to_empty(candidate["_party"]).alias("party"),
            null_to_empty(candidate["_gender"]).alias("gender"),
            null_to_empty(candidate["_sitting"]).alias("sitting"),
        ),
    )


def _parse_counts(area: Column, area_id: Column) -> Column:
    def parse_booth_counts(booth: Column, booth_id: Column) -> Column:
        return transform(
            get_children(booth, "boothCandidate"),
            lambda candidate: struct(
                area_id.alias("area_id"),
                booth_id.alias("booth_id"),
                parse_unsigned_int(candidate["_ballotOrderNumber"]).alias(
                    "candidate_id"
                ),
                parse_unsigned_int(
                    get_first_text(candidate, "primaryVotes"), "int"
                ).alias("primary"),
                parse_unsigned_int(get_first_text(candidate, "n2cpVotes"), "int").alias(
                    "tcp"
                ),
                candidate["n2cpVotes"].isNotNull().alias("has_tcp"),
            ),
        )

    return _flat_map_nodes(get_children(area, "booth"), "_id", parse_booth_counts)
