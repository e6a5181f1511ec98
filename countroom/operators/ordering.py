"""Running totals, ranks and medians within groups that may be too large for one task.

Spark processes each window partition in a single task. These operators check group sizes first
and use a plain window only if all groups are small. Otherwise they range-partition the rows,
aggregate within each range, and combine the result with the summaries of preceding ranges. They
read their input more than once, so it should be a scan or a materialized table.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    lit,
    median,
    spark_partition_id,
    zeroifnull,
)

from countroom.operators.skew import salted_join, task_count
from countroom.scratch import materialize

# Maximum number of rows from one group to sort in a single task.
GROUP_ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` whose partial results can be merged with ``combine``."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Return a running sum of ``value``, which is 0 for an empty frame."""
    return RunningAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def running_max(value: Column) -> RunningAggregate:
    """Return a running maximum of ``value``, which is null for an empty frame."""
    return RunningAggregate(value, F.max, greatest)


def with_preceding_aggregates(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add aggregates over the preceding rows in each group. ``order`` must have no ties."""
    if _groups_are_small(rows, group_cols):
        window = _preceding_window(group_cols, order)
        return rows.withColumns(
            {
                name: agg.combine(agg.aggregate(agg.value).over(window), lit(None))
                for name, agg in columns.items()
            }
        )
    return _with_preceding_by_ranges(rows, group_cols, order, columns)


def with_row_number(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    name: str,
    count: float = math.inf,
) -> DataFrame:
    """Add a 1-based row number within each group. ``order`` must have no ties.

    Pass the total row ``count``, if known, to skip the group size check for small inputs.
    """
    if count <= GROUP_ROWS_PER_TASK:
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order)
        )
        return rows.withColumn(name, row_number.cast("bigint"))
    indexed = with_preceding_aggregates(
        rows, group_cols, order, **{name: running_sum(lit(1))}
    )
    return indexed.withColumn(name, col(name) + 1)


def with_median_deviation(
    rows: DataFrame, group_cols: Sequence[str], id_cols: Sequence[str], value: str
) -> DataFrame:
    """Add ``group_size``, the exact ``median`` of ``value`` and its median absolute deviation.

    The deviation column is ``mad``. ``id_cols`` must uniquely identify a row within its group.
    """
    deviation = F.abs(col(value) - col("median"))
    if _groups_are_small(rows, group_cols):
        window = Window.partitionBy(*group_cols)
        return rows.withColumns(
            {
                "group_size": F.count("*").over(window),
                "median": median(value).over(window),
            }
        ).withColumn("mad", median(deviation).over(window))

    group_sizes = rows.groupBy(*group_cols).agg(F.count("*").alias("group_size"))
    rows_with_size = salted_join(rows, group_sizes, group_cols, id_cols)
    rows_with_median = _with_median_by_ranges(
        rows_with_size, group_cols, id_cols, col(value), "median"
    )
    return _with_median_by_ranges(
        rows_with_median, group_cols, id_cols, deviation, "mad"
    )


def _groups_are_small(rows: DataFrame, group_cols: Sequence[str]) -> bool:
    large_groups = (
        rows.groupBy(*group_cols).count().filter(col("count") > GROUP_ROWS_PER_TASK)
    )
    return large_groups.isEmpty()


def _preceding_window(group_cols: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*group_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_preceding_by_ranges(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    columns: dict[str, RunningAggregate],
) -> DataFrame:
    # Range boundaries are sampled, so materialize the result to keep them stable across reads.
    partitioned = rows.repartitionByRange(
        task_count(rows.sparkSession), *group_cols, *order
    )
    partitioned = materialize(partitioned.withColumn("_range", spark_partition_id()))
    range_key = [*group_cols, "_range"]

    partial_aggs = partitioned.groupBy(*range_key).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in columns.items())
    )
    preceding_ranges = _preceding_window(group_cols, ["_range"])
    prefix_aggs = partial_aggs.withColumns(
        {
            name: agg.aggregate(col(name)).over(preceding_ranges)
            for name, agg in columns.items()
        }
    )
    preceding_rows = _preceding_window(range_key, order)
    return partitioned.join(prefix_aggs, range_key).select(
        *rows.columns,
        *(
            agg.combine(agg.aggregate(agg.value).over(preceding_rows), col(name)).alias(
                name
            )
            for name, agg in columns.items()
        ),
    )


def _with_median_by_ranges(
    rows_with_size: DataFrame,
    group_cols: Sequence[str],
    id_cols: Sequence[str],
    value: Column,
    name: str,
) -> DataFrame:
    values = rows_with_size.select(
        *group_cols, *id_cols, "group_size", value.alias(name)
    )
    ranked = _with_preceding_by_ranges(
        values, group_cols, [name, *id_cols], {"below": running_sum(lit(1))}
    )
    count_above = col("group_size") - col("below") - 1
    median_rows = ranked.filter(F.abs(col("below") - count_above) <= 1)
    return salted_join(
        rows_with_size,
        median_rows.groupBy(*group_cols).agg(avg(name).alias(name)),
        group_cols,
        id_cols,
    )
