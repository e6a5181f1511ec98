"""Read and write WARC files (ISO 28500) as DataFrames, streaming records on the executors."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from itertools import chain, takewhile
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    octet_length,
    sha1,
)
from pyspark.sql.pandas.types import from_arrow_schema

from countroom.operators.skew import task_count
from countroom.sources.blobs import BATCH_BYTES, resolve_filesystem

TARGET_FILE_BYTES = 1024**3
DAMAGED = "damaged"
CRLF = "\r\n"

_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")

# Maps each output column to the lowercase name of the WARC header field it is read from.
_HEADER_FIELDS = {
    "record_type": b"warc-type",
    "record_id": b"warc-record-id",
    "refers_to": b"warc-refers-to",
    "target_uri": b"warc-target-uri",
    "date": b"warc-date",
}
_RAW_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "record_no": pa.int64(),
        **dict.fromkeys(_HEADER_FIELDS, pa.string()),
        "concurrent_to": pa.list_(pa.string()),
        "http_head": pa.string(),
        "fields": pa.string(),
        "payload": pa.binary(),
    }
)


def record(fields: dict[str, Column | str], block: Column) -> Column:
    """Serialize a WARC record to bytes, omitting header fields with null values."""
    fields = {**fields, "Content-Length": octet_length(block).cast("string")}
    lines = (concat(lit(f"{name}: "), lit(value)) for name, value in fields.items())
    parts = (
        concat_ws(CRLF, lit("WARC/1.1"), *lines),
        lit(2 * CRLF),
        block,
        lit(2 * CRLF),
    )
    return concat(*(part.cast("binary") for part in parts))


def write_records(
    records: DataFrame, output_dir: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Write the ``record`` column to WARC files under the URI ``output_dir`` and return a manifest.

    Each record is a separate gzip member, and files roll over at ``target_file_bytes``. Every task
    attempt writes its own files, so readers should use the manifest (``path``, ``n_records``,
    stored in ``output_dir/manifest``), which lists only files from successful attempts.
    """

    def write_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = (value.as_buffer() for batch in batches for value in batch["record"])
        members = (gzip.compress(value, zlib.Z_BEST_SPEED, mtime=0) for value in values)
        for first_member in members:
            uri = f"{output_dir}/{uuid4().hex}.warc.gz"
            size = 0
            count = 0
            fs, path = resolve_filesystem(uri)
            fs.create_dir(resolve_filesystem(output_dir)[1])
            with fs.open_output_stream(
                path, compression=None, buffer_size=1 << 20
            ) as stream:
                for member in chain([first_member], members):
                    size, count = size + stream.write(member), count + 1
                    if size >= target_file_bytes:
                        break
            yield pa.record_batch({"path": [uri], "n_records": [count]})

    manifest = records.select("record").mapInArrow(
        write_archives, "path string, n_records bigint"
    )
    manifest.write.parquet(f"{output_dir}/manifest")
    return records.sparkSession.read.schema(manifest.schema).parquet(
        f"{output_dir}/manifest"
    )


def read_records(files: DataFrame) -> DataFrame:
    """Read the plain or gzipped WARC files at the URIs in ``path``, returning one row per record.

    ``payload`` is the content block without any ``http_head``, and ``fields`` is the text of an
    ``application/warc-fields`` block. A missing record ID defaults to ``path#record_no``. A
    truncated or corrupt file yields the records before the error, then one row of type `DAMAGED`.
    """
    paths = (
        files.select("path")
        .dropna()
        .distinct()
        .repartition(task_count(files.sparkSession))
    )
    return paths.mapInArrow(
        _parse_archives, from_arrow_schema(_RAW_RECORD_SCHEMA)
    ).withColumns(
        {
            "record_id": coalesce("record_id", concat_ws("#", "path", "record_no")),
            "date": col("date").try_cast("timestamp"),
            "payload_bytes": octet_length("payload").cast("long"),
            "payload_digest": sha1("payload"),
        }
    )


def _parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
        for record_no, row in enumerate(_iter_records(uri)):
            rows.append(row | {"path": uri, "record_no": record_no})
            size += sum(map(len, row.values()))
            if size >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RAW_RECORD_SCHEMA)
                rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RAW_RECORD_SCHEMA)


def _iter_records(uri: str) -> Iterator[dict]:
    fs, path = resolve_filesystem(uri)
    with io.BufferedReader(fs.open_input_file(path), 1 << 20) as reader:
        stream = (
            gzip.GzipFile(fileobj=reader)
            if reader.peek(2)[:2] == b"\x1f\x8b"
            else reader
        )
        try:
            while header := _read_header(stream):
                length, *_ = header.get(b"content-length", [b""])
                if not length.isdigit():
                    raise EOFError
                yield _record_to_row(header, _read_exactly(stream, int(length)))
        except (EOFError, gzip.BadGzipFile, zlib.error):
            yield {"record_type": DAMAGED}


def _read_header(stream: io.BufferedIOBase) -> dict[bytes, list[bytes]]:
    """Parse the next header into value lists keyed by lowercase field name. Return {} at EOF."""
    lines = iter(stream.readline, b"")
    version = next(filter(bytes.strip, lines), None)
    if version is None:
        return {}
    if not version.startswith(b"WARC/"):
        raise EOFError
    header = {b"version": (values := [version])}
    for line in takewhile(bytes.strip, lines):
        if line[0] in b" \t":
            values[-1] = (values[-1] + line).strip()
        else:
            name, _, value = line.partition(b":")
            (values := header.setdefault(name.lower(), [])).append(value.strip())
    return header


def _record_to_row(header: dict[bytes, list[bytes]], block: bytes) -> dict:
    raw_values = {
        column: header[name][0]
        for column, name in _HEADER_FIELDS.items()
        if name in header
    }
    content_type = header.get(b"content-type", [b""])[0].lower()
    if content_type.startswith(b"application/http"):
        raw_values["http_head"], block, *_ = (
            *_BLANK_LINE_PATTERN.split(block, maxsplit=1),
            b"",
        )
    elif content_type.startswith(b"application/warc-fields"):
        raw_values["fields"] = block
    concurrent_ids = [
        value.decode(errors="replace")
        for value in header.get(b"warc-concurrent-to", [])
    ]
    row = {
        column: value.decode(errors="replace") for column, value in raw_values.items()
    }
    return row | {"concurrent_to": concurrent_ids, "payload": block}


def _read_exactly(stream: io.BufferedIOBase, size: int) -> bytes:
    """Read exactly ``size`` bytes, in chunks so a corrupt length cannot cause a huge allocation."""
    chunks = []
    while size > 0:
        if not (chunk := stream.read(min(size, BATCH_BYTES))):
            raise EOFError
        chunks.append(chunk)
        size -= len(chunk)
    return b"".join(chunks)
