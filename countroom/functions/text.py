"""Normalize codes and names for comparison."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nullif, trim, upper


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def normalize_code(text: Column | str) -> Column:
    """Uppercase a party, gender or booth type code, replacing null with an empty string."""
    return null_to_empty(upper(text))


def normalize_name(text: Column | str) -> Column:
    """Trim and uppercase a name. Blank names become null so they never match in a join."""
    return nullif(upper(trim(text)), lit(""))
