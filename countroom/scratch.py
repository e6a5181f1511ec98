"""Intermediate tables stored in the cluster's shared checkpoint folder to survive executor loss."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if

from countroom.sources.folders import OwnedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[OwnedFolder]] = ContextVar("scoped_folders")
_table_folders: WeakKeyDictionary[DataFrame, OwnedFolder] = WeakKeyDictionary()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch folder accessible to all executors and return its URI.

    It is deleted when the enclosing `scratch_scope` exits, or on application exit if there is none.
    """
    return _new_folder(spark, purpose).uri


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete scratch folders this thread created in the block to limit long jobs' disk use."""
    folders: list[OwnedFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet once and return a DataFrame that scans the written copy.

    Unlike ``DataFrame.checkpoint``, the copy is columnar and has accurate size statistics, so
    downstream steps can prune columns and size estimates do not compound in iterative jobs.
    """
    spark = rows.sparkSession
    folder = _new_folder(spark, "table")
    rows.write.parquet(f"{folder.uri}/rows")
    table = spark.read.schema(rows.schema).parquet(f"{folder.uri}/rows")
    _table_folders[table] = folder
    return table


def materialize_with_counts(
    rows: DataFrame, **conditions: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize ``rows`` and count the rows matching each named condition in the same job."""
    observation = Observation()
    metrics = (
        count_if(condition).alias(name) for name, condition in conditions.items()
    )
    return materialize(rows.observe(observation, *metrics)), observation.get


def release(*tables: DataFrame) -> None:
    """Delete `materialize` results, which must not be read again. Other DataFrames are ignored."""
    for table in tables:
        if folder := _table_folders.pop(table, None):
            folder.remove()


def materialize_and_clean_up(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate scratch folders it created."""
    outer_folders = _scoped_folders.get([])
    with scratch_scope():
        table = materialize(build())
        outer_folders.append(_scoped_folders.get().pop())
    return table


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def _new_folder(spark: SparkSession, purpose: str) -> OwnedFolder:
    folder = OwnedFolder(spark, _shared_root(spark), f"countroom-{purpose}")
    _scoped_folders.get([]).append(folder)
    return folder


def _shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local(spark):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
    )
