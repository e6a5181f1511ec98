"""Write small tables, query them with DuckDB and compare rows."""

import math
import re
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.java_gateway import ensure_callback_server_started
from pyspark.sql import DataFrame, Row, SparkSession

from countroom.tables import Table

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(5,2)": pa.decimal128(5, 2),
    "decimal(15,8)": pa.decimal128(15, 8),
}


def write_table(output_dir: Path, table: Table, rows: list[dict]) -> None:
    """Write rows to Parquet with only the columns they contain, or all columns if there are no rows."""
    column_types = dict(re.findall(r"(\w+) (\w+(?:\(\d+,\d+\))?)", table.schema))
    columns = [
        name for name in column_types if not rows or any(name in row for row in rows)
    ]
    schema = pa.schema({name: _ARROW_TYPES[column_types[name]] for name in columns})
    output_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, schema), output_dir / f"{table.name}.parquet"
    )


def read_table(data_dir: str, table: Table) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB over the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


@contextmanager
def running_ahead(
    spark: SparkSession, data_dir: str, queries: list[Callable], depth: int = 4
) -> Iterator[Callable[[Callable], list[Row]]]:
    """Yield a function that collects a query's rows while prefetching the next few ``queries``.

    On tables this small, running queries serially leaves most cores idle during planning.
    """
    # PySpark starts the callback server lazily on a stream's first use, which is not thread-safe.
    ensure_callback_server_started(spark.sparkContext._gateway)
    futures = {}

    def collect_rows(query: Callable) -> list[Row]:
        for next_query in queries[queries.index(query) :][:depth]:
            if next_query not in futures:
                futures[next_query] = pool.submit(
                    lambda query_fn: query_fn(spark, data_dir).collect(), next_query
                )
        return futures[query].result()

    with ThreadPoolExecutor(depth) as pool:
        yield collect_rows


def enforce_batch_size_limit(df: DataFrame, max_bytes: int) -> DataFrame:
    """Pass rows through unchanged, failing the job if an Arrow batch exceeds ``max_bytes``."""

    def check_batch_sizes(batches):
        for batch in batches:
            assert batch.nbytes <= max_bytes, f"a batch of {batch.nbytes} bytes"
            yield batch

    return df.mapInArrow(check_batch_sizes, df.schema)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of plain tuples."""
    return _normalize_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match in any order, with a floating-point tolerance of 1e-9."""
    actual_rows, expected_rows = (
        (
            collect_sorted_rows(rows)
            if isinstance(rows, DataFrame)
            else _normalize_rows(rows)
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"found {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def _normalize_rows(rows: Iterable) -> list[tuple]:
    return sorted(map(_normalize_value, rows), key=_sort_key)


def _normalize_value(value):
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(value):
    if isinstance(value, tuple):
        return (1, tuple(map(_sort_key, value)))
    return (0,) if value is None else (1, value)


def _is_close(found, wanted) -> bool:
    if isinstance(found, tuple) and isinstance(wanted, tuple):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
