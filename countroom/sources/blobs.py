"""Read and write whole files as binary column values on executors.

Spark has no one-file-per-row writer, and its ``binaryFile`` reader lists every file in a single
process and skips empty ones. Here each task opens only the paths referenced by its rows.
"""

import posixpath
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from countroom.session import session_defaults

# Target size of Arrow batches sent to and from Python. A worker holds a few copies of a batch.
BATCH_BYTES = 2 * 1024 * 1024

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batches sent to Python to `BATCH_BYTES`, regardless of row width."""
    return session_defaults(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    )


def flat_map_blobs(
    df: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., Iterator[tuple]],
    added_schema: pa.Schema,
) -> DataFrame:
    """Apply ``func`` to each row's ``input_cols`` and emit one row per tuple it yields.

    The tuples supply the columns in ``added_schema``, replacing any columns of the same names.
    The first value holds bytes and may be much larger than its input, so output batches are
    split by size rather than row count.
    """
    passthrough_schema = df.drop(*added_schema.names).schema

    def build_output_batch(
        batch: pa.RecordBatch, buffer: list[tuple]
    ) -> pa.RecordBatch:
        row_indices, *columns = zip(*buffer)
        batch = batch.select(passthrough_schema.names).take(list(row_indices))
        for field, values in zip(added_schema, columns):
            batch = batch.append_column(field, pa.array(values, field.type))
        return batch

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, buffered_bytes = [], 0
            for row_index, values in enumerate(zip(*map(batch.column, input_cols))):
                for result in func(*(value.as_py() for value in values)):
                    buffer.append((row_index, *result))
                    buffered_bytes += len(result[0] or b"")
                    if buffered_bytes >= BATCH_BYTES:
                        yield build_output_batch(batch, buffer)
                        buffer, buffered_bytes = [], 0
            if buffer:
                yield build_output_batch(batch, buffer)

    return df.mapInArrow(
        map_batches, StructType([*passthrough_schema, *from_arrow_schema(added_schema)])
    )


def read_first_file(df: DataFrame, uris: str, content_col: str) -> DataFrame:
    """Read the first existing file in the array column ``uris`` into ``content_col``.

    ``file_no`` is its 1-based position in the array. Both are null if all files are missing.
    """
    added_schema = pa.schema({content_col: pa.binary(), "file_no": pa.int32()})
    return flat_map_blobs(df, [uris], _read_first_existing, added_schema)


def file_exists(uri: Column | str) -> Column:
    """Check whether a file exists at each ``uri`` without opening it. False for invalid URIs."""

    @arrow_udf("boolean")
    def check_exists(uris: pa.Array) -> pa.Array:
        return pa.array(list(map(_is_file, uris.to_pylist())), pa.bool_())

    return check_exists.asNondeterministic()(uri)


def write_files(df: DataFrame, uri: str, content_col: str) -> DataFrame:
    """Write each row's ``content_col`` to its ``uri`` when the returned DataFrame is evaluated.

    Each row is emitted, without its content, after its file is complete. Task retries are
    idempotent: they write the same bytes to the same files. Null content produces an empty file.
    """

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for target_uri, content in zip(
                batch.column(uri), batch.column(content_col)
            ):
                filesystem, path = resolve_filesystem(target_uri.as_py())
                filesystem.create_dir(posixpath.dirname(path))
                with filesystem.open_output_stream(path, compression=None) as stream:
                    stream.write(content.as_py() or b"")
            yield batch.drop_columns([content_col])

    return df.mapInArrow(write_batches, df.drop(content_col).schema)


def _read_first_existing(
    uris: Sequence[str | None],
) -> Iterator[tuple[bytes | None, int | None]]:
    if (uri := next(filter(_is_file, uris), None)) is None:
        yield None, None
    else:
        filesystem, path = resolve_filesystem(uri)
        with filesystem.open_input_file(path) as stream:
            yield stream.read(), uris.index(uri) + 1


def _is_file(uri: str | None) -> bool:
    try:
        filesystem, path = resolve_filesystem(uri or "")
        return filesystem.get_file_info(path).is_file
    except ValueError:
        return False


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path, for use on executors."""
    if not (match := re.fullmatch(r"(\w+):(?://([^/]*))?(/.*)", uri)):
        raise ValueError(f"{uri!r} is not a URI with a scheme and an absolute path.")
    scheme, authority, path = match.groups("")
    root_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    if root_uri not in _filesystem_cache:
        _filesystem_cache[root_uri] = fs.FileSystem.from_uri(root_uri)
    filesystem, base_path = _filesystem_cache[root_uri]
    return filesystem, base_path.rstrip("/") + path
