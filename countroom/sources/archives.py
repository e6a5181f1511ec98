"""Read ZIP archives from a ``zip_bytes`` column without extracting them to disk."""

import hashlib
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from countroom.sources.blobs import flat_map_blobs
from countroom.sources.flattening import (
    CHUNK_SCHEMA,
    SnapshotChunk,
    SnapshotReader,
    is_large,
    make_snapshot_reader,
)

# File name of the snapshot within an archive.
SNAPSHOT_ENTRY = "publicResults.xml"

# Exceptions raised by `zipfile` and its codecs on corrupt, encrypted or unsupported input.
_ARCHIVE_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)
_CHUNK_BYTES = 1024 * 1024
_ENTRIES_TYPE = pa.list_(
    pa.struct(
        {"entry_name": pa.string(), "size_bytes": pa.int64(), "sha256": pa.string()}
    )
)
_UNPACKED_SCHEMA = pa.schema(
    [
        *CHUNK_SCHEMA,
        ("is_cut", pa.bool_()),
        ("zip_fault", pa.string()),
        ("zip_bytes", pa.binary()),
    ]
)


def list_zip_entries(zip_bytes: Column) -> Column:
    """List each file's name, uncompressed size and SHA-256 in archive order; null if any is unreadable."""

    @arrow_udf(from_arrow_type(_ENTRIES_TYPE))
    def list_entries(archives: pa.Array) -> pa.Array:
        return pa.array(
            [_describe_entries(archive.as_py()) for archive in archives], _ENTRIES_TYPE
        )

    return list_entries(zip_bytes)


def unpack_snapshots(
    archives: DataFrame, any_depth: bool = False, defer_large: bool = False
) -> DataFrame:
    """Extract each archive's snapshot into ``xml_text``, or record the error in ``zip_fault``.

    Both are null if the snapshot is detected as malformed XML. With ``any_depth``, content nested
    at any depth is moved up to the root element.

    A large snapshot is split into chunks, one per row, flagged ``is_cut``. Each holds a subset of
    the areas and, in ``counts_before``, the number of preceding vote count records. Only the
    ``is_last`` row has the timestamp, the parties, any error and the archive bytes. With
    ``defer_large``, a large snapshot stays compressed and yields only that row, without XML text.
    """
    extract = partial(
        _extract_snapshot, read=make_snapshot_reader(any_depth), defer_large=defer_large
    )
    return flat_map_blobs(
        archives, ["zip_bytes", "area_word"], extract, _UNPACKED_SCHEMA
    )


def _describe_entries(data: bytes | None) -> list[tuple[str, int, str]] | None:
    entry_metadata = []
    try:
        with zipfile.ZipFile(io.BytesIO(data)) as archive:
            for entry in archive.infolist():
                with _open_entry(archive, entry) as stream:
                    digest = hashlib.sha256()
                    while chunk := stream.read(_CHUNK_BYTES):
                        digest.update(chunk)
                if not entry.filename.endswith("/"):
                    entry_metadata.append(
                        (entry.filename, entry.file_size, digest.hexdigest())
                    )
    except _ARCHIVE_READ_ERRORS:
        return None
    return entry_metadata


def _extract_snapshot(
    data: bytes | None, area_word: str, read: SnapshotReader, defer_large: bool
) -> Iterator[tuple]:
    chunk = SnapshotChunk(None)
    is_chunked = False
    error_code = "no_snapshot"
    try:
        with zipfile.ZipFile(io.BytesIO(data)) as archive:
            for entry in archive.infolist():
                is_snapshot = (
                    entry.filename == SNAPSHOT_ENTRY and error_code is not None
                )
                if is_snapshot:
                    error_code, is_chunked = None, is_large(entry.file_size)
                if is_chunked and defer_large:
                    break
                with _open_entry(archive, entry) as stream:
                    for chunk in (
                        read(stream, entry.file_size, area_word) if is_snapshot else ()
                    ):
                        if not chunk.is_last:
                            yield *chunk, is_chunked, None, None
    except _ARCHIVE_READ_ERRORS:
        chunk, error_code = SnapshotChunk(None), "bad_zip"
    yield *chunk, is_chunked, error_code, data


@contextmanager
def _open_entry(archive: zipfile.ZipFile, entry: zipfile.ZipInfo) -> Iterator[BinaryIO]:
    """Open an entry as a stream, and drain it on exit to verify its checksum and declared size."""
    with archive.open(entry) as stream:
        yield stream
        while stream.read(_CHUNK_BYTES):
            pass
        if stream.tell() != entry.file_size:
            raise zipfile.BadZipFile(f"{entry.filename} does not have its stated size.")
