"""Parse XML snapshots in the JVM using the feed's declared schema."""

import io
from collections.abc import Collection
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    from_xml,
    get,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    sha2,
    sort_array,
    struct,
    trim,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from countroom.functions.times import parse_generation_time
from countroom.keys import AREA_TYPES
from countroom.operators.skew import spread, task_count
from countroom.scratch import materialize, materialize_with_counts
from countroom.sources.blobs import limit_arrow_batch_size, flat_map_blobs
from countroom.sources.flattening import (
    CHUNK_SCHEMA,
    SnapshotChunk,
    flatten_snapshot,
    is_large,
    make_snapshot_reader,
)
from countroom.sources.layout import (
    ATTRIBUTES,
    CHILD_TAGS,
    LEAF_TAGS,
    TIME_TAG,
    TOP_LEVEL_TAGS,
)
from countroom.sources.plain_xml import is_plain_xml_column

# Snapshot parts that callers can request, mapped to the container elements on their paths.
_AREA_CONTAINERS = tuple(f"{area_word}s" for area_word in AREA_TYPES)
PARTS = {
    "parties": ("parties",),
    "areas": _AREA_CONTAINERS,
    "candidates": (*_AREA_CONTAINERS, "candidates"),
    "booths": (*_AREA_CONTAINERS, "booths"),
    "counts": (*_AREA_CONTAINERS, "booths", "boothCandidates"),
}

# Maximum number of slow-path snapshots to exclude with a broadcast anti join on their digests.
MAX_DIGESTS = 100_000

_XML_OPTIONS = {
    "ignoreNamespace": "true",
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": "_malformed",
}


def build_snapshot_schema(parts: Collection[str] = PARTS) -> StructType:
    """Build the schema of a snapshot's root element, pruned to the timestamp and ``parts``.

    Every leaf is a string, so that missing, empty and non-numeric values can be distinguished.
    Every element is an array, because a scalar field would silently keep only the last occurrence.
    """
    pruned_tags = set(chain(*PARTS.values())).difference(
        *(PARTS[part] for part in parts)
    )

    def build_fields(tags: Collection[str]) -> list[StructField]:
        return [
            StructField(tag, ArrayType(build_type(tag)))
            for tag in tags
            if tag not in pruned_tags
        ]

    def build_type(tag: str) -> StringType | StructType:
        attr_fields = [
            StructField(f"_{name}", StringType()) for name in ATTRIBUTES.get(tag, ())
        ]
        return (
            StringType()
            if tag in LEAF_TAGS
            else StructType(attr_fields + build_fields(CHILD_TAGS.get(tag, ())))
        )

    return StructType(build_fields(TOP_LEVEL_TAGS)).add(
        _XML_OPTIONS["columnNameOfCorruptRecord"], StringType()
    )


def parse_snapshots(
    documents: DataFrame,
    parts: Collection[str] = PARTS,
    any_depth: bool = False,
    as_chunks: bool = False,
) -> DataFrame:
    """Replace each snapshot's ``xml_text`` with the parsed columns described in `parse_chunks`.

    The timestamp and containers are expected directly below the root. With ``any_depth`` they are
    found at any nesting level, at the cost of rewriting every snapshot.

    An initial scan routes large or non-plain snapshots to a slow path, where they are rewritten,
    chunked, parsed in parallel and merged in document order. Callers that explode the result anyway
    can set ``as_chunks`` to skip the merge and keep the `SnapshotChunk` columns. All other
    snapshots take the fast path and are parsed in the JVM without a shuffle.
    """
    with limit_arrow_batch_size(documents.sparkSession):
        fast_path_df, slow_path_df = _split_by_parse_strategy(documents, any_depth)
    if as_chunks:
        fast_path_df = fast_path_df.withColumns(
            {name: lit(v) for name, v in SnapshotChunk._field_defaults.items()}
        )
        chunks = (
            fast_path_df.unionByName(
                _split_into_chunks(slow_path_df, any_depth).drop("document")
            )
            if slow_path_df
            else fast_path_df
        )
        return parse_chunks(chunks, parts)
    parsed_df = parse_chunks(fast_path_df, parts)
    if slow_path_df:
        parsed_df = parsed_df.unionByName(
            _merge_chunks(
                parse_chunks(_split_into_chunks(slow_path_df, any_depth), parts)
            )
        )
    return parsed_df


def parse_chunks(documents: DataFrame, parts: Collection[str] = PARTS) -> DataFrame:
    """Replace plain ``xml_text`` with parsed columns, selecting areas by each row's ``area_word``.

    Adds ``well_formed``, ``generated_text`` and ``updated`` and, where ``parts`` requires them,
    the nested, still untyped arrays ``party_nodes`` and ``area_nodes``. An array is null if its
    container is missing. Malformed documents produce no partial results.
    """
    tree = from_xml("xml_text", build_snapshot_schema(parts), _XML_OPTIONS)
    parsed_df = with_pushdown_barrier(documents, "tree", tree).drop("xml_text")

    well_formed = col("tree").isNotNull() & col("tree._malformed").isNull()
    root = when(well_formed, col("tree"))
    generated_text = trim(get_first_text(root, TIME_TAG))
    columns = {
        "well_formed": well_formed,
        "generated_text": generated_text,
        "updated": parse_generation_time(generated_text),
    }
    if "parties" in parts:
        columns["party_nodes"] = _contents(root["parties"], "party")
    if set(parts) - {"parties"}:
        nodes_by_area_word = (
            when(
                col("area_word") == area_word,
                _contents(root[f"{area_word}s"], area_word),
            )
            for area_word in AREA_TYPES
        )
        columns["area_nodes"] = coalesce(*nodes_by_area_word)
    return parsed_df.withColumns(columns).drop("tree")


def get_children(node: Column, tag: str) -> Column:
    """Return the ``tag`` elements in a node's ``<tag>s`` container, or an empty array if missing."""
    return coalesce(_contents(node[f"{tag}s"], tag), array())


def get_first_text(node: Column, tag: str) -> Column:
    """Return the text of a node's first ``tag`` element."""
    return get(node[tag], 0)


def with_pushdown_barrier(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add an expensive column while preventing predicate pushdown from recomputing it.

    Spark pushes a filter below a projection by inlining the projected expression, but it cannot
    push a filter below the generator that produces its input.
    """
    return df.withColumn(col_name, explode(array(expr)))


def _split_by_parse_strategy(
    documents: DataFrame, any_depth: bool
) -> tuple[DataFrame, DataFrame | None]:
    """Return the fast-path snapshots, and the slow-path ones with a ``document`` ID (or None)."""
    xml_text = col("xml_text")
    needs_slow_path = is_large(octet_length(xml_text))
    if not any_depth:
        needs_slow_path |= ~is_plain_xml_column(xml_text)
    flagged_df = with_pushdown_barrier(
        documents, "is_awkward", xml_text.isNotNull() & needs_slow_path
    )
    slow_path_df = flagged_df.filter("is_awkward").withColumn(
        "document", monotonically_increasing_id()
    )
    slow_path_df, counts = materialize_with_counts(
        slow_path_df.drop("is_awkward"), documents=lit(True)
    )
    if counts["documents"] > MAX_DIGESTS:
        documents = flagged_df.filter("NOT is_awkward").drop("is_awkward")
    elif counts["documents"]:
        digest = sha2(xml_text, 256)
        slow_path_digests = broadcast(slow_path_df.select(digest.alias("set_aside")))
        documents = documents.join(
            slow_path_digests, digest == slow_path_digests["set_aside"], "anti"
        )
    if any_depth:
        # Materialize now, since a later job would use the session's default Arrow batch size.
        flattened_xml = flatten_snapshot(xml_text, col("area_word"))
        documents = materialize(documents.withColumn("xml_text", flattened_xml))
    return documents, slow_path_df if counts["documents"] else None


def _split_into_chunks(documents: DataFrame, any_depth: bool) -> DataFrame:
    """Split snapshots into chunks and repartition. A malformed snapshot keeps only its last chunk."""
    read_snapshot = make_snapshot_reader(any_depth)

    def read_chunks(data: bytes, area_word: str) -> list[SnapshotChunk]:
        chunks = list(read_snapshot(io.BytesIO(data), len(data), area_word))
        return chunks if chunks[-1].xml_text else chunks[-1:]

    binary_df = spread(documents, ["document"]).withColumn(
        "xml_text", col("xml_text").cast("binary")
    )
    chunks = flat_map_blobs(
        binary_df, ["xml_text", "area_word"], read_chunks, CHUNK_SCHEMA
    )
    return chunks.repartition(
        task_count(documents.sparkSession), "document", "piece_no"
    )


def _merge_chunks(chunks: DataFrame) -> DataFrame:
    """Merge chunks into one row per snapshot, with the last chunk's header and all areas in order."""
    header_cols = chunks.drop("document", "area_nodes", *SnapshotChunk._fields).columns
    aggregations = [max_by(struct(*header_cols), "piece_no").alias("header")]
    if "area_nodes" in chunks.columns:
        sorted_chunks = sort_array(collect_list(struct("piece_no", "area_nodes")))
        aggregations.append(flatten(sorted_chunks["area_nodes"]).alias("area_nodes"))
    snapshots = chunks.groupBy("document").agg(*aggregations)
    return snapshots.select("header.*", "*").drop("document", "header")


def _contents(containers: Column, tag: str) -> Column:
    return flatten(array_compact(containers[tag]))
