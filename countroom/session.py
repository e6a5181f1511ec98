"""Spark session configuration tuned for these jobs. The settings do not affect query results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression doubles the time it takes to plan a load.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Cache generated classes across loads, since each load runs the same plans.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds custom classes, so compilation does not need a per-session class loader.
    "spark.sql.artifact.isolation.enabled": "false",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Vote history compresses to about two bytes per row, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": str(256 * 1024),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("countroom").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set on the session.

    Other threads sharing the session also see these settings, so they must not affect results.
    """
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
