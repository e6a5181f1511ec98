"""Register a store's folders as external tables in the Spark catalog.

Spark reads bucketing metadata only from the catalog, and a persistent view can reference only
catalog objects. The entries are derived entirely from the store's commits, so any application can
recreate them, with or without a metastore. Dropping an entry does not delete any files.
"""

import hashlib
import posixpath
import re
from collections.abc import Collection, Sequence
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from countroom.sources.folders import Folder

_TABLE_PREFIX = "countroom_files_"


def write_bucketed(
    df: DataFrame,
    path: str,
    bucket_cols: Sequence[str],
    num_buckets: int,
    sort_cols: Sequence[str],
) -> None:
    """Write a new folder with one file per bucket of ``bucket_cols``, sorted by ``sort_cols``."""
    temp_table = f"{_TABLE_PREFIX}{uuid4().hex}"
    writer = (
        df.repartition(num_buckets, *bucket_cols)
        .write.bucketBy(num_buckets, *bucket_cols)
        .sortBy(*sort_cols)
    )
    writer.saveAsTable(temp_table, "parquet", path=path)
    df.sparkSession.sql(f"DROP TABLE {temp_table}")


def register_partitions(
    spark: SparkSession,
    location: str,
    schema: StructType,
    folders: Collection[str],
    bucket_cols: Sequence[str] = (),
    num_buckets: int = 0,
    sort_cols: Sequence[str] = (),
) -> str:
    """Register ``folders`` as partitions of the table at ``location``; return a query over them.

    Folders are named ``version=<n>/attempt=<id>``. The query includes the ``version`` column.
    """
    columns_ddl = ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )
    bucket_sql, sort_sql = (
        ", ".join(f"`{col}`" for col in cols) for cols in (bucket_cols, sort_cols)
    )
    table_ddl = f"""
        ({columns_ddl}, version bigint, attempt string) USING parquet PARTITIONED BY (version, attempt)
        {f"CLUSTERED BY ({bucket_sql}) SORTED BY ({sort_sql}) INTO {num_buckets} BUCKETS" if num_buckets else ""}
        LOCATION {_quote_sql_string(location)} COMMENT {_quote_sql_string(location)}
    """
    base_name = re.sub(r"\W", "_", posixpath.basename(location))
    digest = hashlib.sha256(table_ddl.encode()).hexdigest()[:16]
    table_name = full_name(spark, f"{_TABLE_PREFIX}{base_name}_{digest}")
    try:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} {table_ddl}")
    except AnalysisException as error:
        # A concurrent reader may have created the same table after Spark's existence check.
        if error.getCondition() != "TABLE_OR_VIEW_ALREADY_EXISTS":
            raise

    partitions = [
        re.fullmatch(r"version=(\d+)/attempt=(\w+)", folder).groups()
        for folder in folders
    ]
    if partitions:
        partition_specs = " ".join(
            "PARTITION (version={}, attempt='{}')".format(*values)
            for values in partitions
        )
        spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partition_specs}")
    attempt_ids = ", ".join(f"'{attempt}'" for _, attempt in partitions) or "NULL"
    return (
        f"SELECT * EXCEPT (attempt) FROM {table_name} WHERE attempt IN ({attempt_ids})"
    )


def define_view(spark: SparkSession, name: str, query: str, owner: str) -> None:
    """Create or replace a view, recording ``owner`` in its comment."""
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} COMMENT {_quote_sql_string(owner)} AS {query}"
    )


def owns_view(spark: SparkSession, name: str, owner: str) -> bool:
    """Return whether the view exists in this catalog and still belongs to ``owner``."""
    return (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).description == owner
    )


def full_name(spark: SparkSession, name: str) -> str:
    """Qualify ``name`` with the current database so it cannot resolve to a temporary view."""
    return f"`{spark.catalog.currentDatabase()}`.`{name}`"


def outlives_application(spark: SparkSession) -> bool:
    """Return whether the catalog is backed by a metastore rather than held in memory."""
    return spark.conf.get("spark.sql.catalogImplementation") != "in-memory"


def drop_stale_tables(spark: SparkSession) -> None:
    """Drop the catalog tables of stores that no longer exist, such as those from trial runs."""
    for table in spark.catalog.listTables(pattern=f"{_TABLE_PREFIX}*"):
        if table.description:
            parent_dir, store_dir = posixpath.split(
                posixpath.dirname(table.description)
            )
            if not Folder(spark, parent_dir).has(store_dir):
                spark.sql(f"DROP TABLE IF EXISTS {full_name(spark, table.name)}")


def _quote_sql_string(text: str) -> str:
    return "'" + re.sub(r"[\\']", r"\\\g<0>", text) + "'"
