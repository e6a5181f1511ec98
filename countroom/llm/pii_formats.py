"""Personal data that its format gives away, found with built-in functions only.

The patterns are possessive and start only where a run starts. That changes no match, but keeps
the time linear and the stack flat on very long runs of letters or digits.
"""

import operator
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    coalesce,
    concat,
    forall,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from countroom.llm.spans import let, scan_left

SPANS_TYPE = "array<struct<start: bigint, end: bigint, kind: string>>"


class PiiFormat(NamedTuple):
    """A pattern, and the test that a match must pass to count."""

    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(address: Column) -> Column:
    parts = split(address, r"\.")
    return forall(parts, lambda part: coalesce(part.try_cast("int") <= 255, lit(False)))


def _passes_luhn(digits: Column) -> Column:
    def add(total: Column, place: Column) -> Column:
        weighted = substring(digits, -place, 1).cast("int") * (2 - place % 2)
        return total + when(weighted > 9, weighted - 9).otherwise(weighted)

    checksum = aggregate(sequence(lit(1), length(digits)), lit(0), add)
    return when(length(digits).between(13, 19), checksum % 10 == 0).otherwise(False)


PII_FORMATS = {
    "email": PiiFormat(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    "ip": PiiFormat(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _has_valid_octets),
    "card": PiiFormat(
        r"[0-9](?:[ -]?[0-9]){12,}+",
        lambda value: let(_extract_digits(value), _passes_luhn),
    ),
    "phone": PiiFormat(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
}


def may_contain_identifier(text: Column) -> Column:
    """A quick test that most prose fails: every identifier has a digit or an at sign."""
    return text.rlike("[0-9@]")


def find_matches(text: Column, pattern: str) -> Column:
    """The leftmost matches that do not overlap, as structs.

    Each has ``start``, ``end``, its ``value``, and the text ``before`` and ``after`` it up to the
    neighbouring matches.
    """

    def located(values: Column, gaps: Column) -> Column:
        def match(ends: Column, value: Column, place: Column) -> Column:
            return struct(
                (ends[place + 1] - length(value)).alias("start"),
                ends[place + 1].alias("end"),
                value.alias("value"),
                gaps[place].alias("before"),
                gaps[place + 1].alias("after"),
            )

        steps = transform(
            values, lambda value, place: length(gaps[place]) + length(value)
        )
        ends = scan_left(steps, operator.add)
        return let(
            ends, lambda bound: transform(values, lambda v, i: match(bound, v, i))
        )

    def with_gaps(values: Column) -> Column:
        gaps = when(size(values) > 0, split(text, pattern))
        return let(gaps, lambda bound: located(values, bound))

    return let(_extract_all(text, pattern), with_gaps)


def find_format_spans(text: Column) -> Column:
    """The valid matches of `FORMATS` as ``(start, end, kind)``, by kind and then by start."""

    def of_kind(kind: str) -> Column:
        pattern, is_valid = PII_FORMATS[kind]
        valid = F.filter(
            find_matches(text, pattern), lambda match: is_valid(match.value)
        )
        return transform(valid, lambda match: struct(match.start, match.end, lit(kind)))

    found = concat(*(of_kind(kind).cast(SPANS_TYPE) for kind in PII_FORMATS))
    return when(may_contain_identifier(text), found).otherwise(array().cast(SPANS_TYPE))


def check_format(value: Column) -> Column:
    """True if ``value`` holds a valid match, false if only invalid ones, and null if none."""

    def verdicts(known: PiiFormat) -> Column:
        return transform(
            _extract_all(value, known.pattern), lambda match: known.is_valid(match)
        )

    return array_max(reduce(concat, map(verdicts, PII_FORMATS.values())))


def _extract_all(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)
