"""Normalize snapshot XML using the same rules for every size and source.

* A snapshot must be well-formed XML 1.0 in UTF-8, or it is rejected entirely.
* Internal entities are expanded. A snapshot that needs an external file is treated as malformed.
* Names must match exactly, apart from namespace prefixes. Unknown elements are ignored.
* The value of a vote count or timestamp is the element's own text, excluding child elements.

A strict streaming parser applies these rules and rewrites the relevant content as plain XML for
Spark to parse. Large snapshots are split into chunks at area boundaries. Small snapshots that
already pass `is_plain_xml` skip the rewrite.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import BinaryIO, NamedTuple
from xml.parsers import expat
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from countroom.sources.layout import (
    ATTRIBUTES,
    CHILD_TAGS,
    LEAF_TAGS,
    TIME_TAG,
    TOP_LEVEL_TAGS,
)
from countroom.sources.plain_xml import is_plain_xml

# Larger snapshots are split at area boundaries into chunks of about this size for parallel parsing.
PIECE_BYTES = 16 * 1024 * 1024

_READ_BUFFER_BYTES = 1024 * 1024


class SnapshotChunk(NamedTuple):
    """An XML document containing a subset of a snapshot's areas.

    The last chunk also holds the timestamp and parties. If the snapshot is malformed, the last
    chunk's ``xml_text`` is None.
    """

    xml_text: bytes | None
    piece_no: int = 0
    counts_before: int = 0
    is_last: bool = True


CHUNK_SCHEMA = pa.schema(
    zip(SnapshotChunk._fields, (pa.string(), pa.int32(), pa.int64(), pa.bool_()))
)

# Takes a stream, its size in bytes and the area word.
SnapshotReader = Callable[[BinaryIO, int, str], Iterator[SnapshotChunk]]


def is_large(size: Column | int) -> Column | bool:
    """Return whether a snapshot of ``size`` bytes should be split into chunks."""
    return size > PIECE_BYTES


def make_snapshot_reader(any_depth: bool = False) -> SnapshotReader:
    """Create an executor-side reader that yields a snapshot's chunks, holding one at a time.

    With ``any_depth``, the timestamp and containers are moved to the top level from any depth.
    """

    def read_snapshot(
        stream: BinaryIO, size: int, area_word: str
    ) -> Iterator[SnapshotChunk]:
        if is_large(size):
            blocks = iter(
                partial(stream.read, min(_READ_BUFFER_BYTES, PIECE_BYTES)), b""
            )
            return flatten(blocks, area_word, any_depth, PIECE_BYTES)
        data = stream.read()
        skip_rewrite = not any_depth and is_plain_xml(data)
        return (
            iter([SnapshotChunk(data)])
            if skip_rewrite
            else flatten([data], area_word, any_depth)
        )

    return read_snapshot


def flatten(
    blocks: Iterable[bytes],
    area_word: str,
    any_depth: bool,
    chunk_size: float = math.inf,
) -> Iterator[SnapshotChunk]:
    """Rewrite a snapshot as plain XML, yielding chunks of about ``chunk_size`` characters."""
    handler = _SnapshotContentHandler(area_word, any_depth)
    chunk_index = 0
    parser = create_strict_parser()
    parser.StartElementHandler, parser.EndElementHandler = handler.enter, handler.leave
    parser.CharacterDataHandler = handler.read_text
    try:
        for block in blocks:
            parser.Parse(block)
            if handler.finished_size >= chunk_size:
                yield handler.take(chunk_index, is_last=False)
                chunk_index += 1
        parser.Parse(b"", True)
    except expat.ExpatError:
        yield SnapshotChunk(None, chunk_index)
    else:
        yield handler.take(chunk_index, is_last=True)


def flatten_snapshot(xml_text: Column, area_word: Column) -> Column:
    """Move a snapshot's timestamp and containers from any depth to directly below the root."""

    @arrow_udf("string")
    def flatten_documents(documents: pa.Array, area_words: pa.Array) -> pa.Array:
        chunks = (
            next(flatten([document.as_py() or b""], word.as_py(), any_depth=True))
            for document, word in zip(documents, area_words)
        )
        return pa.array([chunk.xml_text for chunk in chunks], pa.string())

    return flatten_documents(xml_text.cast("binary"), area_word)


def create_strict_parser() -> "expat.XMLParserType":
    """Create a streaming UTF-8 parser that rejects external and unresolved entities."""

    def reject_entity(*_) -> None:
        raise expat.ExpatError("A snapshot may not depend on another file.")

    parser = expat.ParserCreate("utf-8")
    parser.ExternalEntityRefHandler = parser.SkippedEntityHandler = reject_entity
    return parser


class _SnapshotContentHandler:
    """Collects the markup of each timestamp, party list and area in document order."""

    def __init__(self, area_word: str, any_depth: bool) -> None:
        self._area, self._any_depth = area_word, any_depth
        self._sought = {TIME_TAG, "parties", f"{area_word}s"}.intersection(
            TOP_LEVEL_TAGS
        )
        self._open: list[tuple[str | None, list[str]]] = []
        self._header: list[list[str]] = []
        self._areas: list[list[str]] = []
        self._has_container = False
        self._open_areas = self._finished = self._counts_taken = self.finished_size = 0

    def enter(self, name: str, attributes: dict[str, str]) -> None:
        tag = name.rpartition(":")[2]
        parent, markup = self._open[-1] if self._open else (None, [])
        if tag in self._sought and (self._any_depth or len(self._open) == 1):
            markup = []
            if tag in (TIME_TAG, "parties"):
                self._header.append(markup)
            else:
                self._has_container = True
        elif tag not in CHILD_TAGS.get(parent, ()):
            self._open.append((None, markup))
            return
        elif tag == self._area:
            self._areas.append(markup := [])
            self._open_areas += 1
        local_attrs = {
            key.rpartition(":")[2]: value
            for key, value in attributes.items()
            if not key.startswith("xmlns:")
        }
        known_keys = filter(local_attrs.__contains__, ATTRIBUTES.get(tag, ()))
        markup.append(
            f"<{tag}"
            + "".join(f" {key}={quoteattr(local_attrs[key])}" for key in known_keys)
            + ">"
        )
        self._open.append((tag, markup))

    def read_text(self, text: str) -> None:
        tag, markup = self._open[-1]
        if tag in LEAF_TAGS:
            markup.append(escape(text, {"\r": "&#13;"}))

    def leave(self, _: str) -> None:
        tag, markup = self._open.pop()
        if tag:
            markup.append(f"</{tag}>")
        if tag and tag == self._area:
            # A single joined string uses far less memory than one string per tag.
            markup[:] = ["".join(markup)]
            self._open_areas -= 1
            if not self._open_areas:
                self._finished = len(self._areas)
                self.finished_size += sum(map(len, markup))

    def take(self, chunk_index: int, is_last: bool) -> SnapshotChunk:
        areas = "".join(map("".join, self._areas[: self._finished]))
        del self._areas[: self._finished]
        header = "".join(map("".join, self._header)) if is_last else ""
        container = (
            f"<{self._area}s>{areas}</{self._area}s>" if self._has_container else ""
        )
        xml_text = f"<feed>{header}{container}</feed>".encode()
        chunk = SnapshotChunk(xml_text, chunk_index, self._counts_taken, is_last)
        self._counts_taken += areas.count("</boothCandidate>")
        self._finished = self.finished_size = 0
        return chunk
