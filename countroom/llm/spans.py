"""Column expressions on arrays of spans: structs whose first fields are ``start`` and ``end``.

Offsets are zero-based code point positions, and ``end`` is exclusive. Appending to an array and
seeking in a string both take linear time in Spark, so long arrays are processed in blocks.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_repeat,
    array_size,
    ceil,
    coalesce,
    concat,
    element_at,
    get,
    greatest,
    length,
    lit,
    size,
    sort_array,
    transform,
    try_element_at,
    when,
    zip_with,
)

_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(F.array(value), lambda x: body(x))[0]


def scan_left(values: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Return the running results of ``func(acc, x)`` over ``values``, starting with 0."""

    def scan_element(acc: Column, x: Column) -> Column:
        return concat(acc, F.array(func(element_at(acc, -1), x)))

    def scan_block(acc: Column, block: Column) -> Column:
        block_results = aggregate(block, F.slice(acc, -1, 1), scan_element)
        return concat(acc, F.slice(block_results, 2, _BLOCK_SIZE))

    return aggregate(
        _split_into_blocks(values), F.array(lit(0)).cast("array<bigint>"), scan_block
    )


def remove_overlaps(spans: Column) -> Column:
    """Sort the spans, trim any overlap with earlier spans, and drop those left empty."""

    def trim_spans(sorted_spans: Column) -> Column:
        running_max_ends = scan_left(sorted_spans["end"], greatest)
        trimmed = zip_with(
            sorted_spans,
            running_max_ends,
            lambda span, max_end: span.withField(
                "start", greatest(span.start, max_end)
            ),
        )
        return F.filter(trimmed, lambda span: span.start < span.end)

    return let(sort_array(spans), trim_spans)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span of ``text`` with ``replacement(span)``. Requires sorted, disjoint spans."""

    def slice_text(source: Column, start: Column, end: Column) -> Column:
        return source.substr((start + 1).cast("int"), (end - start).cast("int"))

    def get_block_end(block: Column) -> Column:
        return coalesce(try_element_at(block, lit(-1))["end"], lit(0))

    def rewrite_block(block: Column, offset: Column) -> Column:
        def rewrite_span(block_text: Column, span: Column, index: Column) -> Column:
            start = coalesce(get(block, index - 1)["end"], offset)
            return concat(
                slice_text(block_text, start - offset, span.start - offset),
                replacement(span),
            )

        return let(
            slice_text(text, offset, get_block_end(block)),
            lambda block_text: array_join(
                transform(block, lambda s, i: rewrite_span(block_text, s, i)), ""
            ),
        )

    def rewrite_all(blocks: Column) -> Column:
        parts = transform(
            blocks,
            lambda block, i: rewrite_block(block, get_block_end(get(blocks, i - 1))),
        )
        suffix = slice_text(
            text, get_block_end(try_element_at(blocks, lit(-1))), length(text)
        )
        return when(size(blocks) > 0, concat(array_join(parts, ""), suffix)).otherwise(
            text
        )

    return let(_split_into_blocks(spans), rewrite_all)


def _split_into_blocks(values: Column) -> Column:
    def slice_array(array: Column) -> Column:
        slots = array_repeat(lit(0), ceil(array_size(array) / _BLOCK_SIZE).cast("int"))
        return transform(
            slots, lambda _, i: F.slice(array, i * _BLOCK_SIZE + 1, _BLOCK_SIZE)
        )

    return let(values, slice_array)
