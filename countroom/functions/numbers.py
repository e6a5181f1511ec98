"""Parsers for numeric feed values, and null-safe arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit, try_divide, when, zeroifnull

_UNSIGNED_INT_PATTERN = r"\A *[0-9]{1,9} *\z"
_BELOW_THOUSAND_PATTERN = r"\A *(0*[0-9]{1,3}(\.[0-9]*)?|\.[0-9]+) *\z"
_PERCENTAGE_OVERFLOW_PATTERN = r"999\.990*[1-9]"


def parse_unsigned_int(text: Column, data_type: str = "bigint") -> Column:
    """Parse 1-9 digits, optionally space-padded; null for signs, fractions or any other input."""
    return when(text.rlike(_UNSIGNED_INT_PATTERN), text.try_cast(data_type))


def parse_percentage(text: Column) -> Column:
    """Parse an unsigned decimal up to 999.99, rounding half up to two places; otherwise null."""
    in_range = text.rlike(_BELOW_THOUSAND_PATTERN) & ~text.rlike(
        _PERCENTAGE_OVERFLOW_PATTERN
    )
    return when(in_range, text.try_cast("decimal(5,2)"))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    return try_divide(numerator, greatest(denominator, lit(0)))


def sum_where(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows matching ``condition``, defaulting to 0."""
    return zeroifnull(F.sum(when(condition, value)))


def sums(*column_names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in column_names]


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the range ``[low, high]``."""
    return least(greatest(value, lit(low)), lit(high))
