"""Join and partitioning helpers for data skewed towards one election or another hot key."""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from countroom.scratch import materialize, materialize_with_counts
from countroom.session import session_defaults

MIN_SALTS = 16
ROWS_PER_SALT = 100_000
MAX_HOT_KEYS = 100_000
ROWS_PER_TILE = 2_000
# A task can sort or aggregate this many vote rows in a few hundred megabytes.
ROWS_PER_TASK = 2_000_000
# Broadcasting this many summary rows, each with a few numeric columns, takes about 100 MB.
MAX_SUMMARY_ROWS = 2_000_000

_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)


def task_count(spark: SparkSession) -> int:
    """Return the task count for a stage whose cost cannot be estimated from its input size."""
    conf_keys = ("spark.sql.shuffle.partitions", _INITIAL_PARTITIONS_SETTING)
    partition_counts = (
        int(spark.conf.get(conf_key, None) or 0) for conf_key in conf_keys
    )
    return max(spark.sparkContext.defaultParallelism, *partition_counts)


def tune_partitions_for(scan: DataFrame) -> AbstractContextManager[None]:
    """Temporarily size scan and shuffle partitions for the row count of ``scan``.

    Spark sizes tasks by compressed bytes. A vote row takes about two bytes compressed and fifty
    times that in memory, so tasks of the default size would spill.
    """
    spark = scan.sparkSession
    num_tasks = math.ceil(scan.count() / ROWS_PER_TASK)
    if num_tasks <= 1:
        return nullcontext()
    partition_conf = {
        "spark.sql.files.minPartitionNum": str(
            max(num_tasks, spark.sparkContext.defaultParallelism)
        ),
        _INITIAL_PARTITIONS_SETTING: str(max(num_tasks, task_count(spark))),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    }
    return session_defaults(spark, partition_conf)


def reuse_area_partitioning(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let booth and candidate joins reuse partitioning by area, avoiding a shuffle."""
    return session_defaults(
        spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
    )


def spread(scan: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition ``scan`` by ``key`` only if it has fewer partitions than there are cores."""
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(num_cores, *key)
        if scan.rdd.getNumPartitions() < num_cores
        else scan
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Estimate from its row count whether a narrow numeric table fits the broadcast threshold."""
    threshold = _broadcast_limit(df.sparkSession)
    return threshold > 0 and df.count() * 8 * (len(df.columns) + 1) <= threshold


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a much smaller ``lookup`` on a possibly skewed key, such as the election.

    Adaptive execution alone does not split such a join when the next step groups by a finer key,
    because that step can reuse the join's partitioning and so inherits its skew. The salt, a
    hash of ``spread_by``, splits every key and still lets Spark split the partitions further.
    The lookup is replicated per salt, so the salt count grows as the square root of the task count.

    Salting is skipped if Spark will broadcast the lookup: there is no shuffle, and replication,
    which Spark's size estimate ignores, would only push the broadcast past its threshold.
    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.
    """
    if _estimated_bytes(lookup) <= _broadcast_limit(rows.sparkSession):
        return rows.join(lookup, list(on), how)
    num_salts = max(MIN_SALTS, 2 * math.isqrt(task_count(rows.sparkSession)))
    salted = rows.withColumn("_salt", pmod(F.hash(*spread_by), lit(num_salts)))
    replicated = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def summary_join(
    rows: DataFrame,
    summary: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Like `salted_join`, for an aggregate with a few numeric columns per election or other group.

    Spark estimates an aggregate to be nearly as large as its input, and would shuffle all ``rows``
    for the join. The summary is therefore materialized and counted first, and broadcast if it fits.
    Otherwise the join output is materialized. Either way, reading the result needs no shuffle.
    """
    summary, counts = materialize_with_counts(summary, groups=lit(True))
    if counts["groups"] <= MAX_SUMMARY_ROWS and _broadcast_limit(rows.sparkSession) > 0:
        return rows.join(broadcast(summary), list(on), how)
    return materialize(salted_join(rows, summary, on, spread_by, how))


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Like `salted_join`, but salt only hot keys, for a lookup too large to replicate in full.

    Each hot key gets salts in proportion to its row count. The rows per salt grow with the table,
    so at most `MAX_HOT_KEYS` keys can be hot and they are safe to broadcast. ``rows`` is read more
    than once.
    """
    on, salt_col = list(on), "_salt"
    while salt_col in map(str.lower, rows.columns):
        salt_col += "_"
    rows_per_salt = max(ROWS_PER_SALT, rows.count() // MAX_HOT_KEYS)
    salt_counts = rows.groupBy(on).agg(ceil(count("*") / rows_per_salt).alias(salt_col))
    hot_keys = materialize(salt_counts.filter(col(salt_col) > 1))
    if hot_keys.isEmpty():
        return rows.join(lookup, on, how)
    rows, lookup = (
        side.join(broadcast(hot_keys), on, "left") for side in (rows, lookup)
    )
    num_salts = coalesce(salt_col, lit(1))
    salted = rows.withColumn(salt_col, pmod(xxhash64(*spread_by), num_salts))
    replicated = lookup.withColumn(salt_col, explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*on, salt_col], how).drop(salt_col)


def sparse_left_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Run a left `skew_join` where the last key column is often null; null rows skip the join."""
    has_key = col(on[-1]).isNotNull()
    joined = skew_join(rows.filter(has_key), lookup, on, spread_by, "left")
    return joined.unionByName(rows.filter(~has_key), allowMissingColumns=True)


def expanding_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Run a many-to-many inner join whose cost is dominated by output size rather than input size.

    Spark sizes tasks by their input, and would run such a join with little parallelism. This uses
    a fixed partition count and splits keys with many rows on either side into tiles, which are
    distributed across tasks. Both sides are computed more than once.
    """
    tagged_keys = left.select(*on, lit(True).alias("is_left")).union(
        right.select(*on, lit(False))
    )
    tile_counts = tagged_keys.groupBy(on).agg(
        ceil(count_if("is_left") / ROWS_PER_TILE).alias("_across"),
        ceil(count_if(~col("is_left")) / ROWS_PER_TILE).alias("_down"),
    )
    hot_keys = tile_counts.filter(col("_across") * col("_down") > 1)
    join_keys = on
    if not hot_keys.isEmpty():
        hot_keys, join_keys = materialize(hot_keys), [*on, "_across", "_down"]
        left = _with_tile_ids(
            left.join(hot_keys, on, "left"), own="_across", other="_down"
        )
        right = _with_tile_ids(
            right.join(hot_keys, on, "left"), own="_down", other="_across"
        )
    left, right = (
        side.repartition(task_count(left.sparkSession), *join_keys)
        for side in (left, right)
    )
    return left.join(right.hint("merge"), join_keys).drop("_across", "_down")


def _broadcast_limit(spark: SparkSession) -> int:
    return spark._jconf.autoBroadcastJoinThreshold()


def _estimated_bytes(rows: DataFrame) -> int:
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _with_tile_ids(rows: DataFrame, own: str, other: str) -> DataFrame:
    """Replace tile counts with tile ids: hash rows along ``own`` and replicate along ``other``."""
    own_tile_count, other_tile_count = (coalesce(axis, lit(1)) for axis in (own, other))
    return rows.withColumns(
        {
            own: pmod(xxhash64(*rows.columns), own_tile_count),
            other: explode(sequence(lit(0), other_tile_count - 1)),
        }
    )
