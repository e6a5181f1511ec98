"""Detect changes to an election's booths, candidates and declarations between snapshots.

Only snapshots that pass setup validation are included, so their keys are non-null and unique.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    concat,
    count,
    get_json_object,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    to_json,
    transform,
    when,
)

from countroom.keys import AREA_KEY, ELECTION_KEY, SETUP_MODE, SYNC_KEY
from countroom.operators.ordering import running_max, with_preceding_aggregates
from countroom.operators.records import explode_records, parse_snapshot_records
from countroom.operators.validation import (
    VALIDATED_PARTS,
    setup_fault,
    filter_valid_snapshots,
)
from countroom.scratch import materialize
from countroom.sources.election_data import ElectionData


def snapshot_dimension_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return added, removed or altered booths and candidates, which mean setup should be rerun."""
    return compare_dimensions(ElectionData(spark, data_dir).feed_snapshots)


def area_declarations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each area was first declared and whether that was later changed or withdrawn."""
    return trace_declarations(ElectionData(spark, data_dir).feed_snapshots)


def compare_dimensions(snapshots: DataFrame) -> DataFrame:
    """Diff each snapshot against the previous one and report changes under the later ``sync_no``.

    Consecutive snapshots are joined into one row and compared with ``array_except``, so only the
    few changed records are exploded into rows.
    """
    valid_snapshots = materialize(
        _parse_valid_setup_snapshots(snapshots).select(
            *SYNC_KEY, "booths", "candidates"
        )
    )
    sync_pairs = with_preceding_aggregates(
        valid_snapshots.select(SYNC_KEY),
        ELECTION_KEY,
        ["sync_no"],
        previous_sync_no=running_max(col("sync_no")),
    )
    previous = valid_snapshots.toDF(
        *ELECTION_KEY, "previous_sync_no", "previous_booths", "previous_candidates"
    )
    snapshot_pairs = valid_snapshots.join(sync_pairs, SYNC_KEY).join(
        previous, [*ELECTION_KEY, "previous_sync_no"]
    )

    def diff_records(
        left_column: str,
        right_column: str,
        dimension: str,
        id_field: str,
        change_kind: str,
    ) -> Column:
        return transform(
            array_except(
                _serialize_records(left_column), _serialize_records(right_column)
            ),
            lambda record_json: struct(
                lit(dimension).alias("dimension"),
                get_json_object(record_json, "$.area_id")
                .cast("bigint")
                .alias("area_id"),
                get_json_object(record_json, f"$.{id_field}")
                .cast("bigint")
                .alias("record_id"),
                lit(change_kind).alias("change_kind"),
            ),
        )

    differences = concat(
        diff_records("booths", "previous_booths", "booth", "booth_id", "added"),
        diff_records("previous_booths", "booths", "booth", "booth_id", "removed"),
        diff_records(
            "candidates", "previous_candidates", "candidate", "ballot_position", "added"
        ),
        diff_records(
            "previous_candidates",
            "candidates",
            "candidate",
            "ballot_position",
            "removed",
        ),
    )
    # A key that appears as both removed and added is an update to an existing record.
    change_kind = when(count("*") > 1, "altered").otherwise(F.max("change_kind"))
    return (
        snapshot_pairs.select(*SYNC_KEY, inline(differences))
        .groupBy(*SYNC_KEY, "dimension", "area_id", "record_id")
        .agg(change_kind.alias("change_kind"))
    )


def trace_declarations(snapshots: DataFrame) -> DataFrame:
    """Return one row per area ever declared. Absence from a snapshot does not count as a change."""
    declared_name = col("declared_name")
    previous_name = lag(declared_name, 1, "").over(
        Window.partitionBy(AREA_KEY).orderBy("sync_no")
    )
    changes = (
        explode_records(_parse_valid_setup_snapshots(snapshots), "areas", *SYNC_KEY)
        .withColumn("is_turn", declared_name != previous_name)
        .filter("is_turn")
    )
    return changes.groupBy(AREA_KEY).agg(
        F.min("sync_no").alias("first_sync"),
        min_by(declared_name, "sync_no").alias("first_name"),
        max_by(declared_name, "sync_no").alias("last_name"),
        (count("*") - 1).alias("changes"),
    )


def _parse_valid_setup_snapshots(snapshots: DataFrame) -> DataFrame:
    return filter_valid_snapshots(
        parse_snapshot_records(snapshots, VALIDATED_PARTS[SETUP_MODE]), setup_fault()
    )


def _serialize_records(array_column: str) -> Column:
    """Serialize records to JSON, as ``array_except`` hashes strings but compares structs pairwise."""
    return transform(array_column, lambda record: to_json(record))
