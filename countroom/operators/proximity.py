"""Exact spatial joins with near-linear cost regardless of point density."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    exists,
    explode,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from countroom.functions import geo
from countroom.operators.components import connected_components
from countroom.operators.skew import expanding_join
from countroom.scratch import materialize

# A probe is compared with every site in a grid cell only if the cell has at most this many sites.
SITES_PER_CUBE = 256

# Coordinate precision is about a millimetre, so subdividing cells any further has no benefit.
_MIN_CELL_EDGE = 0.001
# Keeps floating-point error from pruning a site that lies exactly on a bound.
_DISTANCE_TOLERANCE = 1e-6


def find_knn_candidates(
    probes: DataFrame,
    sites: DataFrame,
    group_cols: Sequence[str],
    k: int,
    radius: float,
) -> DataFrame:
    """Pair each ``probe`` point with a bounded set of k-nearest-neighbour ``site`` candidates.

    The pairs include the ``k`` nearest sites in the same group within ``radius`` metres, plus
    ties, and have the columns of both inputs and ``metres``. Points must be distinct
    within a group, and ``sites`` is read more than once.

    Probes are joined to the grid cells within their search radius. Dense cells are subdivided
    recursively, and subcells that cannot contain one of a probe's nearest sites are pruned.
    """
    cell_key = [*group_cols, "cube"]
    cell_edge = 2.0 * radius + _DISTANCE_TOLERANCE
    probe, site = col("probe"), col("site")
    probe_cells = probes.withColumns(
        {
            "cube": explode(geo.nearby_cell_hashes(probe, cell_edge)),
            "reach": lit(radius + _DISTANCE_TOLERANCE),
        }
    )
    sites = sites.withColumn("cube", geo.grid_cell_hash(site, cell_edge))
    probe_cell_dfs, final_site_dfs = [probe_cells], []
    while cell_edge > _MIN_CELL_EDGE:
        dense_cells = (
            sites.groupBy(cell_key).count().filter(col("count") > SITES_PER_CUBE)
        )
        if dense_cells.isEmpty():
            break
        dense_cells = materialize(dense_cells)
        final_site_dfs.append(sites.join(dense_cells, cell_key, "anti"))
        cell_edge /= 4
        sites = sites.join(dense_cells, cell_key, "semi")
        sites = materialize(
            sites.withColumn("part", geo.grid_cell_hash(site, cell_edge))
        )
        probe_cells = materialize(
            _subdivide_dense_cells(probe_cells, sites, group_cols, k)
        )
        probe_cell_dfs.append(probe_cells)
        sites = sites.drop("cube").withColumnRenamed("part", "cube")

    probe_cells = reduce(DataFrame.unionByName, probe_cell_dfs)
    return (
        expanding_join(
            probe_cells, reduce(DataFrame.unionByName, final_site_dfs, sites), cell_key
        )
        .filter(geo.chord_distance(probe, site) <= col("reach"))
        .drop("cube", "reach")
        .withColumn("metres", geo.haversine_distance(probe, site))
        .filter(col("metres") <= radius)
    )


def cluster_by_distance(rows: DataFrame, radius: float) -> DataFrame:
    """Add a ``cluster`` id by single-linkage clustering of ``site`` points within ``radius``.

    All points in a grid cell whose diagonal is shorter than the radius are connected, so the
    graph uses these cells as vertices and needs only one edge between any two of them.
    """
    cell_edge = 0.999 * radius / math.sqrt(3)
    cell_index = geo.grid_cell_index(col("site"), cell_edge)
    cell = struct(*(coord.alias(axis) for coord, axis in zip(cell_index, geo.AXES)))
    indexed_sites = materialize(rows.withColumn("cell", cell))
    components = connected_components(
        _find_linked_cells(indexed_sites, cell_edge, radius)
    )
    labelled = indexed_sites.join(components.toDF("cell", "component"), "cell", "left")
    return labelled.select(
        *rows.columns, coalesce("component", "cell").alias("cluster")
    )


def _subdivide_dense_cells(
    probe_cells: DataFrame, sites: DataFrame, group_cols: Sequence[str], k: int
) -> DataFrame:
    """Reassign probes from dense cells to the subcells that may contain a nearest site.

    The distance to the farthest corner of any subcell with at least ``k`` sites is an upper bound
    on a probe's search radius.
    """
    cell_key = [*group_cols, "cube"]
    probe = col("probe")
    bbox = (col("low"), col("high"))
    subcells = sites.groupBy(*cell_key, "part").agg(
        count("*").alias("size"), *geo.bounding_box(col("site"))
    )
    candidate_cells = expanding_join(probe_cells, subcells, cell_key).select(
        *probe_cells.drop("cube").columns,
        col("part").alias("cube"),
        geo.min_box_distance((probe, probe), bbox).alias("near"),
        when(col("size") >= k, geo.max_distance_to_box(probe, bbox)).alias("enough"),
    )
    upper_bound = (
        F.min("enough").over(Window.partitionBy(*group_cols, probe))
        + _DISTANCE_TOLERANCE
    )
    within_radius = col("near") <= col("reach")
    pruned = candidate_cells.filter(within_radius).withColumn(
        "reach", least("reach", upper_bound)
    )
    return pruned.filter(within_radius).select(probe_cells.columns)


def _find_linked_cells(
    indexed_sites: DataFrame, cell_edge: float, radius: float
) -> DataFrame:
    """Return cell pairs ``(a, b)`` where a point in ``a`` is within ``radius`` of one in ``b``."""
    site = col("site")
    extreme_points = [
        agg_fn(site, site[axis]) for axis in geo.AXES for agg_fn in (min_by, max_by)
    ]
    cells = indexed_sites.groupBy("cell").agg(
        array_distinct(array(*extreme_points)).alias("outposts"),
        *geo.bounding_box(site),
    )
    cells = materialize(cells)

    # Any two points in linked cells are at most `radius + 2 * cell_edge` apart along each axis.
    anchor = col("outposts")[0]
    coarse_edge = 2 * (radius + 2 * cell_edge)
    probe_cells = cells.select(
        struct("*").alias("a"),
        explode(geo.nearby_cell_hashes(anchor, coarse_edge)).alias("cube"),
    )
    target_cells = cells.select(
        struct("*").alias("b"), geo.grid_cell_hash(anchor, coarse_edge).alias("cube")
    )
    a, b = col("a"), col("b")
    bbox_distance = geo.min_box_distance((a["low"], a["high"]), (b["low"], b["high"]))

    def is_near_b(point_a: Column) -> Column:
        return exists(
            b["outposts"],
            lambda point_b: geo.haversine_distance(point_a, point_b) <= radius,
        )

    # Each coarse cell contains a bounded number of cells. Spark underestimates the size of
    # `probe_cells`, so force a sort-merge join to prevent a broadcast.
    candidate_pairs = materialize(
        probe_cells.join(target_cells.hint("merge"), "cube")
        .filter(
            (a["cell"] < b["cell"]) & (bbox_distance <= radius + _DISTANCE_TOLERANCE)
        )
        .select(a["cell"], b["cell"], exists(a["outposts"], is_near_b))
        .toDF("a", "b", "is_linked")
    )

    # The extreme points resolve nearly every pair. Use a nearest-neighbour search for the rest.
    linked = candidate_pairs.filter("is_linked").select("a", "b")
    unresolved = candidate_pairs.filter(~col("is_linked"))
    if unresolved.isEmpty():
        return linked
    points = indexed_sites.select("cell", site)
    probes = points.toDF("a", "probe").join(unresolved, "a").distinct()
    sites = points.toDF("b", "site").join(unresolved, "b", "semi").distinct()
    matches = find_knn_candidates(probes, materialize(sites), ["b"], 1, radius)
    return linked.union(matches.select("a", "b").distinct())
