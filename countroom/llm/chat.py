"""Format chat records of mixed layouts as training texts with loss masks, and verify the output.

`chat_layouts` parses the records and `chat_templates` renders the texts. Both work row by row, so
formatting a table of records takes a single scan and no shuffle.
"""

import hashlib
from collections.abc import Iterator, Mapping
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    collect_list,
    floor,
    ifnull,
    left,
    length,
    lit,
    octet_length,
    shiftleft,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from countroom.llm.chat_layouts import (
    LAYOUTS,
    TURNS_TYPE,
    Layout,
    extract_canonical_turns,
    column_as_json,
)
from countroom.llm.chat_templates import Template, unescape
from countroom.llm.corpus import unique_column_name
from countroom.llm.joins import lookup_join
from countroom.llm.tasks import map_text_batches
from countroom.operators.skew import task_count
from countroom.scratch import materialize

# Conversations stored as one row per turn are grouped into parts of about this many bytes.
PART_BYTES = 1024 * 1024
# Conversations with more than roughly this many turns are split across tasks.
TURNS_PER_TASK = 100_000

_BYTES_PER_TURN = 32
_SAMPLED_TURNS = 100
_RANGE_CHARACTERS = 64
_DIGESTS_PER_BATCH = 10_000
_LOSS_MASK_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_RENDERED_TYPE = pa.struct({"formatted": pa.string(), "loss_mask": _LOSS_MASK_TYPE})
_PARSED_PART_TYPE = pa.struct(
    {
        "n_turns": pa.int64(),
        "turns": pa.binary(),
        "loss_chars": pa.int64(),
        "loss": pa.binary(),
    }
)
_SIZE_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def format_chats(
    records: DataFrame,
    column: str = "record",
    template: Template = Template(),
    layouts: Mapping[str, Layout] = LAYOUTS,
) -> DataFrame:
    """Add or replace the ``fingerprint``, ``layout``, ``formatted`` and ``loss_mask`` columns.

    ``column`` may contain JSON strings, structs, maps or variants.

    ``loss_mask`` holds the ``start`` and ``end`` of each assistant text, as code point offsets
    into ``formatted``. Both columns are null if the record is null, empty, not a JSON object or
    matches no layout. Each input row produces one output row, so duplicates are kept and empty
    input gives empty output. Texts are never truncated, and all other columns are preserved.
    """
    parsed_col = unique_column_name(records, "read")
    rendered_col = unique_column_name(records, "written")
    df = records.withColumn(
        parsed_col, extract_canonical_turns(column_as_json(records, column), layouts)
    )
    df = df.withColumn(rendered_col, render_turns(col(parsed_col)["turns"], template))
    new_columns = {name: col(parsed_col)[name] for name in ("fingerprint", "layout")}
    new_columns |= {name: col(rendered_col)[name] for name in _RENDERED_TYPE.names}
    return df.withColumns(new_columns).drop(parsed_col, rendered_col)


def render_turns(turns: Column | str, template: Template = Template()) -> Column:
    """Render turns as a struct of ``formatted`` and ``loss_mask``; null if the turns are null."""

    def render(turns: list[dict]) -> tuple:
        return template.render(
            (turn["role"] or "", turn["text"] or "") for turn in turns if turn
        )

    @arrow_udf(from_arrow_type(_RENDERED_TYPE))
    def render_batch(turn_lists: pa.Array) -> pa.Array:
        rendered = [render(row.as_py()) if row.is_valid else None for row in turn_lists]
        return pa.array(rendered, _RENDERED_TYPE)

    return render_batch(turns)


def parse_turns(formatted: Column | str, template: Template = Template()) -> Column:
    """Parse text into turns: empty for null or empty text, null if it doesn't fit the template."""

    def try_parse(text: str) -> list[tuple[str, str]] | None:
        try:
            return list(template.parse(text))
        except ValueError:
            return None

    def parse_texts(texts: pa.Array) -> pa.Array:
        return pa.array(list(map(try_parse, texts.to_pylist())), TURNS_TYPE)

    return map_text_batches(parse_texts, formatted, from_arrow_type(TURNS_TYPE))


def group_turns(
    rows: DataFrame, part_bytes: int = PART_BYTES, task_turns: int = TURNS_PER_TASK
) -> DataFrame:
    """Group per-turn rows into an ordered ``turns`` array for each ``conv_id`` and ``part``.

    To bound row size, a long conversation is divided into parts whose formatted texts concatenate
    to the full text. The parts share one partition, unless the conversation has more than about
    ``task_turns`` turns. It is then flagged ``is_split`` and range-partitioned across tasks.

    Null turn numbers sort last, and ties are broken by role and text. Duplicate rows are kept. A
    null role or text becomes an empty string, and all rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input gives empty output.
    """
    role, text = (ifnull(name, lit("")).alias(name) for name in ("role", "text"))
    turns = rows.select("conv_id", "turn", role, text, xxhash64("conv_id").alias("lot"))
    sample_rate = min(_SAMPLED_TURNS / task_turns, 1.0)
    sample_counts = (
        turns.select("lot").sample(fraction=sample_rate, seed=0).groupBy("lot").count()
    )
    skewed_keys = materialize(
        sample_counts.where(col("count") > sample_rate * task_turns)
    )
    if skewed_keys.isEmpty():
        return _split_into_parts(turns, part_bytes)

    regular_turns, skewed_turns = (
        lookup_join(turns, skewed_keys, "lot", how, spread_by="turn")
        for how in ("anti", "semi")
    )
    # Range bounds are computed on the driver, so use only a prefix of each text.
    sort_keys = asc_nulls_last("turn"), "role", left("text", lit(_RANGE_CHARACTERS))
    repartitioned = skewed_turns.repartitionByRange(
        task_count(rows.sparkSession), "conv_id", *sort_keys
    )
    ranges = materialize(
        repartitioned.withColumn("range", spark_partition_id().cast("long"))
    )
    return _split_into_parts(regular_turns, part_bytes).union(
        _split_into_parts(ranges, part_bytes, is_split=True)
    )


def compute_chat_digests(
    chats: DataFrame, template: Template = Template(), gathered: bool = False
) -> DataFrame:
    """Parse formatted parts and compute each conversation's sizes and SHA-256 digests.

    ``turns_sha256`` covers every turn's role and text, each followed by a newline, and
    ``loss_sha256`` covers the unescaped text under the loss mask. Parts are parsed before any
    shuffle. Only hashing needs ordered input, so a conversation's parts then stream through one
    task, one batch at a time. Parts that could not be formatted contribute nothing.

    Set ``gathered`` only if the rows come from `group_turns` with no shuffle or write in between.
    Only conversations flagged ``is_split`` are then repartitioned.
    """

    def compute_digest(conv_id: int | None, parts: Iterator[dict]) -> dict:
        turns_hash, loss_hash, sizes = (
            hashlib.sha256(),
            hashlib.sha256(),
            dict.fromkeys(_SIZE_COLUMNS, 0),
        )
        for part in parts:
            turns_hash.update(part["turns"])
            loss_hash.update(part["loss"])
            sizes = {name: size + part[name] for name, size in sizes.items()}
        digests = {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }
        return {"conv_id": conv_id, **sizes, **digests}

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        digests = (
            compute_digest(*conversation)
            for conversation in groupby(parts, itemgetter("conv_id"))
        )
        while digest_batch := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(digest_batch, _DIGEST_SCHEMA)

    if gathered:
        is_split = col("is_split")
        unsplit_parts, split_parts = (
            _parse_formatted_parts(chats.where(condition), template)
            for condition in (~is_split, is_split)
        )
        colocated_parts = unsplit_parts.union(split_parts.repartition("conv_id"))
    else:
        colocated_parts = _parse_formatted_parts(chats, template).repartition("conv_id")
    sorted_parts = colocated_parts.sortWithinPartitions("conv_id", "part")
    return sorted_parts.mapInArrow(digest_partition, from_arrow_schema(_DIGEST_SCHEMA))


def _split_into_parts(
    turns: DataFrame, part_bytes: int, is_split: bool = False
) -> DataFrame:
    """Chunk turns into parts numbered in turn order, reserving a block of numbers per ``range``."""
    group_keys = ["conv_id", "range"] if is_split else ["conv_id"]
    first_part = shiftleft("range", 32) if is_split else 0
    window = Window.partitionBy(group_keys).orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    turn_bytes = (
        octet_length("role").cast("long") + octet_length("text") + _BYTES_PER_TURN
    )
    offset = (
        F.sum(turn_bytes).over(window.rowsBetween(Window.unboundedPreceding, 0))
        - turn_bytes
    )
    turn_with_offset = struct("offset", struct("role", "text").alias("turn"))
    return (
        turns.withColumn("offset", offset)
        .groupBy(*group_keys, floor(col("offset") / part_bytes).alias("part"))
        .agg(sort_array(collect_list(turn_with_offset))["turn"].alias("turns"))
        .withColumns({"part": first_part + col("part"), "is_split": lit(is_split)})
        .drop("range")
    )


def _parse_formatted_parts(chats: DataFrame, template: Template) -> DataFrame:
    """Return each part's sizes and the bytes it contributes to its conversation's two digests."""

    def parse_part(formatted: str, mask: list[dict] | None) -> tuple:
        turns = [f"{role}\n{text}\n" for role, text in template.parse(formatted)]
        loss_text = "".join(
            unescape(formatted[span["start"] : span["end"]]) for span in mask or ()
        )
        return len(turns), "".join(turns).encode(), len(loss_text), loss_text.encode()

    @arrow_udf(from_arrow_type(_PARSED_PART_TYPE))
    def parse_parts(texts: pa.Array, masks: pa.Array) -> pa.Array:
        return pa.array(
            list(map(parse_part, texts.to_pylist(), masks.to_pylist())),
            _PARSED_PART_TYPE,
        )

    formatted = ifnull("formatted", lit(""))
    n_chars = length(formatted).alias("formatted_chars")
    parts = chats.select(
        "conv_id", "part", n_chars, parse_parts(formatted, "loss_mask").alias("read")
    )
    return parts.select("*", "read.*").drop("read")
