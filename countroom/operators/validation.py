"""Validate snapshots before loading. A single error rejects the entire snapshot.

The expressions apply to the output of `parse_snapshot_records` and return the first error, or null.
"""

from collections.abc import Collection
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    exists,
    explode,
    lit,
    min_by,
    size,
    transform,
    upper,
    when,
)

from countroom.keys import ARCHIVE_KEY, RESULTS_MODE, SETUP_MODE, SYNC_KEY
from countroom.operators.records import piece_records
from countroom.operators.skew import task_count
from countroom.scratch import materialize, materialize_with_counts
from countroom.sources.archives import unpack_snapshots
from countroom.sources.blobs import limit_arrow_batch_size
from countroom.sources.snapshots import PARTS, with_pushdown_barrier
from countroom.tables import DIMENSIONS

# Archive rejection reasons in priority order. If several apply, the first is reported.
REJECTION_REASONS = (
    "bad_zip",
    "no_snapshot",
    "bad_xml",
    "bad_time",
    "no_container",
    "bad_number",
    "duplicate_key",
)

# The snapshot parts that each run mode stores, and those that it must validate.
STORED_PARTS = {
    SETUP_MODE: [table.name for table in DIMENSIONS],
    RESULTS_MODE: ["counts"],
}
VALIDATED_PARTS = STORED_PARTS | {RESULTS_MODE: ["areas", "booths", "counts"]}

# Numbers in a feed have at most nine digits, so two can be packed into one bigint.
_NUMBER_LIMIT = 10**9


def header_error() -> Column:
    """Return the first error that excludes a snapshot from the sync log in any run mode."""
    return when(~col("well_formed"), "bad_xml").when(
        col("updated").isNull(), "bad_time"
    )


@cache
def setup_fault() -> Column:
    """Return the first error that prevents a snapshot from replacing its election's dimensions."""
    bad_number = (
        _has_nulls("areas.area_id")
        | _has_nulls("areas.enrolment")
        | exists("areas", lambda area: area["has_counted"] & area["counted"].isNull())
        | _has_nulls("booths.booth_id")
        | _has_nulls("candidates.ballot_position")
    )
    duplicate_key = (
        _has_duplicates(col("areas.area_id"))
        | _has_duplicates(transform("areas.area_name", lambda name: upper(name)))
        | _has_duplicates(transform("parties.party_code", lambda code: upper(code)))
        | _has_duplicates_within_area("booths", "booth_id")
        | _has_duplicates_within_area("candidates", "ballot_position")
    )
    return (
        header_error()
        .when(col("areas").isNull() | col("parties").isNull(), "no_container")
        .when(bad_number, "bad_number")
        .when(duplicate_key, "duplicate_key")
    )


@cache
def results_fault() -> Column:
    """Return the first error that prevents a snapshot's votes from being loaded."""
    bad_number = (
        _has_nulls("areas.area_id")
        | _has_nulls("booths.booth_id")
        | _has_nulls("counts.candidate_id")
        | _has_nulls("counts.primary")
        | exists("counts", lambda count: count["has_tcp"] & count["tcp"].isNull())
    )
    return (
        header_error()
        .when(col("areas").isNull(), "no_container")
        .when(bad_number, "bad_number")
    )


def filter_valid_snapshots(snapshots: DataFrame, error_expr: Column) -> DataFrame:
    """Return the snapshots for which ``error_expr`` is null."""
    validated = with_pushdown_barrier(snapshots, "reason", error_expr)
    return validated.filter(col("reason").isNull()).drop("reason")


def validate_chunks(parsed: DataFrame, **error_exprs: Column) -> DataFrame:
    """Add a column for each of ``error_exprs``, evaluated on each parsed chunk independently."""
    # Only the last chunk has the timestamp and parties, so use placeholders for the others.
    placeholders = {
        "updated": lit("1970-01-01").cast("timestamp_ntz"),
        "parties": array(),
    }
    filled_cols = {
        name: when(col("is_last"), col(name)).otherwise(placeholders[name])
        for name in placeholders.keys() & parsed.columns
    }
    validated = parsed.withColumns(filled_cols)
    for name, error_expr in error_exprs.items():
        validated = with_pushdown_barrier(validated, name, error_expr)
    return validated


def validate_snapshots(parsed: DataFrame, *modes: str) -> DataFrame:
    """Validate the parsed chunks of retained snapshots for ``modes`` and materialize the result.

    Each chunk has its records, its snapshot's timestamp and, in a column named after each mode,
    the first error in the entire snapshot.
    """
    validated = validate_chunks(
        parsed, **{mode: _errors_by_mode()[mode] for mode in modes}
    )
    base_cols = [*SYNC_KEY, "counts_before", "is_last", "updated", *modes]
    validated = validated.select(
        *base_cols, *(part for mode in modes for part in STORED_PARTS[mode])
    )
    validated, counts = materialize_with_counts(validated, cut=~col("is_last"))
    if not counts["cut"]:
        return validated
    area_keys = {SETUP_MODE: _area_keys()} if SETUP_MODE in modes else {}
    return _with_snapshot_errors(validated, SYNC_KEY, modes, area_keys)


def validate_and_materialize_archives(
    archives: DataFrame,
    any_depth: bool = False,
    run_mode: str | None = None,
    keep_records: bool = True,
    **conditions: Column,
) -> tuple[DataFrame, dict[str, int]]:
    """Validate archives once; return the materialized rows and the archive count per condition.

    The schema matches `validate_archives`. A large snapshot produces one row per chunk, each
    with the snapshot-level ``reason``.
    """
    is_chunked = col("is_cut")
    is_last = col("is_last")
    small_conditions = {
        name: ~is_chunked & condition for name, condition in conditions.items()
    }
    validated = validate_archives(archives, any_depth, run_mode).drop(
        *([] if keep_records else PARTS)
    )
    with limit_arrow_batch_size(archives.sparkSession):
        validated, small_counts = materialize_with_counts(
            validated, cut=is_chunked, **small_conditions
        )
    if not small_counts.pop("cut"):
        return validated, small_counts
    with limit_arrow_batch_size(validated.sparkSession):
        chunks = _validate_in_chunks(validated.filter(is_chunked), any_depth, run_mode)
    last_chunks, large_counts = materialize_with_counts(
        chunks.filter(is_last), cut=is_chunked, **conditions
    )
    validated = (
        validated.filter(~is_chunked)
        .unionByName(last_chunks)
        .unionByName(chunks.filter(~is_last))
    )
    return validated, {
        name: small_counts[name] + large_counts[name] for name in conditions
    }


def validate_archives(
    archives: DataFrame, any_depth: bool = False, run_mode: str | None = None
) -> DataFrame:
    """Unzip, parse and validate each archive for its ``run_mode`` in a single pass.

    Adds ``reason`` (null if valid), ``updated`` and the record arrays. A row keeps only what may
    be stored: its raw bytes if rejected, otherwise the records for its mode. If all archives share
    a mode, pass it as ``run_mode`` to skip parsing the parts that only the other mode needs.

    A large snapshot is only flagged ``is_cut`` and keeps its bytes. Its validation is deferred to
    `validate_and_materialize_archives`.
    """
    return _parse_and_validate(
        unpack_snapshots(archives, any_depth, defer_large=True), run_mode
    )


def _validate_in_chunks(
    deferred: DataFrame, any_depth: bool, run_mode: str | None
) -> DataFrame:
    """Split large snapshots into chunks and repartition them to parse and validate in parallel."""
    num_partitions = task_count(deferred.sparkSession)
    large_archives = deferred.drop("reason", "updated", "area_keys", *PARTS)
    unpacked = unpack_snapshots(
        large_archives.repartition(num_partitions, *ARCHIVE_KEY), any_depth
    )
    repartitioned = unpacked.repartition(num_partitions, *ARCHIVE_KEY, "piece_no")
    chunks = materialize(
        _parse_and_validate(repartitioned, run_mode).select(deferred.columns)
    )
    return _with_snapshot_errors(
        chunks, ARCHIVE_KEY, ["reason"], {"reason": col("area_keys")}
    )


def _with_snapshot_errors(
    chunks: DataFrame,
    key: list[str],
    error_cols: Collection[str],
    area_keys: dict[str, Column],
) -> DataFrame:
    """Propagate each snapshot's timestamp and first error in each of ``error_cols`` to its chunks.

    Areas duplicated across chunks count as an error in the columns listed in ``area_keys``.
    """
    updated = when(col("is_last"), col("updated")).alias("updated")
    errors = chunks.select(*key, updated, *error_cols)
    for name, keys in area_keys.items():
        area_counts = (
            chunks.select(*key, explode(keys).alias("area"))
            .groupBy(*key, "area")
            .count()
        )
        duplicates = area_counts.filter(col("count") > 1).select(
            *key, lit("duplicate_key").alias(name)
        )
        errors = errors.unionByName(duplicates, allowMissingColumns=True)
    priority = lit(list(REJECTION_REASONS))
    first_errors = (
        min_by(name, array_position(priority, col(name))).alias(name)
        for name in error_cols
    )
    snapshot_errors = materialize(
        errors.groupBy(key).agg(F.max("updated").alias("updated"), *first_errors)
    )
    return chunks.drop("updated", *error_cols).join(snapshot_errors, key, "left")


def _errors_by_mode() -> dict[str, Column]:
    return {SETUP_MODE: setup_fault(), RESULTS_MODE: results_fault()}


def _parse_and_validate(unpacked: DataFrame, run_mode: str | None) -> DataFrame:
    error_exprs = _errors_by_mode()
    parsed = piece_records(unpacked, VALIDATED_PARTS.get(run_mode, PARTS))
    modes = [run_mode] if run_mode in error_exprs else list(error_exprs)
    is_mode = col("run_mode").eqNullSafe
    is_valid = col("reason").isNull()
    mode_errors = (when(is_mode(mode), error_exprs[mode]) for mode in modes)
    reason = coalesce("zip_fault", *mode_errors, header_error())
    return validate_chunks(parsed, reason=reason).select(
        *unpacked.drop("xml_text", "zip_fault", "zip_bytes").columns,
        "reason",
        "updated",
        when(~is_valid | col("is_cut"), col("zip_bytes")).alias("zip_bytes"),
        when(col("is_cut") & is_mode(SETUP_MODE), _area_keys()).alias("area_keys"),
        *(
            when(is_valid & is_mode(mode), col(part)).alias(part)
            for mode in modes
            for part in STORED_PARTS[mode]
        ),
    )


def _area_keys() -> Column:
    """Return the area IDs and names that must be unique within a snapshot, as a string array."""
    ids = transform("areas.area_id", lambda area_id: area_id.cast("string"))
    names = transform("areas.area_name", lambda name: concat(lit("name "), upper(name)))
    return concat(ids, names)


def _has_nulls(array_col: str) -> Column:
    return exists(array_col, lambda value: value.isNull())


def _has_duplicates(array_col: Column) -> Column:
    return size(array_distinct(array_col)) < size(array_col)


def _has_duplicates_within_area(array_col: str, id_field: str) -> Column:
    return _has_duplicates(
        transform(array_col, lambda row: row["area_id"] * _NUMBER_LIMIT + row[id_field])
    )
