"""Exact edit-distance similarity join that uses blocking to avoid comparing all pairs of names.

If a name is split into ``d + 1`` segments, ``d`` edits leave at least one segment unchanged and
near its original offset (Li, Deng, Wang and Feng, "Pass-Join", 2011). Segments can therefore serve
as blocking keys without missing any match. Common words such as "school" produce oversized blocks.
Removing the shared segment from two matching names leaves remainders that are still at most ``d``
edits apart, so oversized blocks are split recursively on those remainders.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    greatest,
    least,
    left,
    levenshtein,
    lit,
    sequence,
    substr,
    xxhash64,
)

from countroom.operators.skew import expanding_join
from countroom.scratch import materialize

# A block is compared pairwise only if one of its sides has at most this many names.
NAMES_PER_BLOCK = 256


def find_closest_names(
    query_df: DataFrame,
    reference_df: DataFrame,
    group_cols: list[str],
    max_distance: int,
) -> DataFrame:
    """Match each ``name`` in ``query_df`` to its closest names in the same reference group.

    Returns ``group_cols``, ``name``, ``match`` and their Levenshtein ``distance``, which is at most
    ``max_distance``. Ties are kept. Both inputs must be deduplicated, and ``reference_df`` is read
    more than once.
    """
    name_key = [*group_cols, "name"]
    exact_lookup = reference_df.select(
        *name_key, col("name").alias("match"), lit(0).alias("distance")
    )
    pass_result = materialize(query_df.join(exact_lookup, name_key, "left"))
    matched_dfs = []
    # Most names match exactly or within one edit, and search cost grows sharply with distance.
    for distance in sorted({min(1, max_distance), max_distance} - {0}):
        matched_dfs.append(pass_result.dropna(subset="match"))
        unmatched = pass_result.filter(col("match").isNull()).select(name_key)
        closest = _keep_closest(
            _find_matches_within_distance(
                unmatched, reference_df, group_cols, distance
            ),
            name_key,
        )
        is_last_pass = distance == max_distance
        pass_result = (
            closest
            if is_last_pass
            else materialize(unmatched.join(closest, name_key, "left"))
        )
    return reduce(
        DataFrame.unionByName, matched_dfs, pass_result.dropna(subset="match")
    )


def _keep_closest(pairs: DataFrame, name: list[str]) -> DataFrame:
    rank = F.rank().over(Window.partitionBy(name).orderBy("distance"))
    return (
        pairs.withColumn("place", rank)
        .filter(col("place") == 1)
        .drop("place")
        .distinct()
    )


def _find_matches_within_distance(
    query_df: DataFrame, reference_df: DataFrame, group_cols: list[str], distance: int
) -> DataFrame:
    # `rest` is a name's remainder, and `size` is the length of the reference remainders in a block.
    initial_cols = [
        *group_cols,
        "name",
        col("name").alias("rest"),
        lit(0).cast("bigint").alias("block"),
    ]
    length = F.length("name")
    candidate_lengths = sequence(greatest(length - distance, lit(0)), length + distance)
    probes = query_df.select(*initial_cols, explode(candidate_lengths).alias("size"))
    entries = reference_df.select(*initial_cols, length.alias("size"))

    block_key = [*group_cols, "block"]
    final_probe_dfs = []
    final_entry_dfs = []
    while True:
        probes = _split_probes(probes, distance)
        entries = _split_entries(entries, distance)
        oversized = _find_oversized_blocks(probes, block_key, distance).join(
            _find_oversized_blocks(entries, block_key, distance), block_key
        )
        if oversized.isEmpty():
            break
        oversized = materialize(oversized)
        final_probe_dfs.append(probes.join(oversized, block_key, "anti"))
        final_entry_dfs.append(entries.join(oversized, block_key, "anti"))
        probes = materialize(probes.join(oversized, block_key, "semi").distinct())
        entries = materialize(entries.join(oversized, block_key, "semi"))

    probes = reduce(DataFrame.unionByName, final_probe_dfs, probes)
    entries = reduce(DataFrame.unionByName, final_entry_dfs, entries)
    return _compute_edit_distances(probes, entries, group_cols, distance)


def _find_oversized_blocks(
    rows: DataFrame, block: list[str], distance: int
) -> DataFrame:
    """Return the keys of blocks with more than `NAMES_PER_BLOCK` rows.

    Remainders too short to split are ignored, as they are all within ``distance`` of each other.
    """
    block_counts = rows.filter(col("size") > distance).groupBy(block).count()
    return block_counts.filter(col("count") > NAMES_PER_BLOCK).select(block)


def _compute_edit_distances(
    probes: DataFrame, entries: DataFrame, group_cols: list[str], distance: int
) -> DataFrame:
    """Return name pairs within ``distance``, prefiltering on their much shorter remainders."""
    block_key = [*group_cols, "block"]
    matches = entries.select(*block_key, "name", "rest").toDF(
        *block_key, "match", "match_rest"
    )
    return (
        expanding_join(probes, matches, block_key)
        .filter(levenshtein("rest", "match_rest", distance) >= 0)
        .select(
            *group_cols,
            "name",
            "match",
            levenshtein("name", "match", distance).alias("distance")
        )
        .filter(col("distance") >= 0)
    )


def _split_entries(entries: DataFrame, distance: int) -> DataFrame:
    return _move_segment_to_block_key(
        _explode_segments(entries, distance), col("start"), entries.columns
    )


def _split_probes(probes: DataFrame, distance: int) -> DataFrame:
    """Generate a block key for each segment at every offset the surrounding edits allow."""
    edits_before = col("segment")
    edits_after = distance - col("segment")
    length_diff = F.length("rest") - col("size")
    shifts = sequence(
        greatest(-edits_before, length_diff - edits_after),
        least(edits_before, length_diff + edits_after),
    )
    start = col("start") + col("shift")
    shifted = _explode_segments(probes, distance).withColumn("shift", explode(shifts))
    in_bounds = shifted.filter(
        (start >= 0) & (start + col("width") <= F.length("rest"))
    )
    return _move_segment_to_block_key(in_bounds, start, probes.columns)


def _explode_segments(rows: DataFrame, distance: int) -> DataFrame:
    """Explode to one row per ``segment``, with its ``start`` and ``width`` in a reference name."""

    def segment_offset(segment: Column) -> Column:
        return (segment * col("size") / (distance + 1)).cast("int")

    start = segment_offset(col("segment"))
    end = segment_offset(col("segment") + 1)
    segments = rows.withColumn("segment", explode(sequence(lit(0), lit(distance))))
    return segments.withColumns({"start": start, "width": end - start})


def _move_segment_to_block_key(
    rows: DataFrame, start: Column, columns: list[str]
) -> DataFrame:
    """Remove the segment at ``start`` from the remainder and hash it into the block key."""
    remainder, width = col("rest"), col("width")
    return rows.withColumns(
        {
            "block": xxhash64(
                "block", "size", "segment", substr(remainder, start + 1, width)
            ),
            "rest": concat(
                left(remainder, start), substr(remainder, start + width + 1)
            ),
            "size": col("size") - width,
        }
    ).select(columns)
