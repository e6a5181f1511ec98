"""Parse and generate MySQL text dumps with one multi-row INSERT statement per line.

These files are splittable at line boundaries, so even a single large dump is read in parallel.
Statements are parsed with built-in Spark functions and are never executed.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    format_string,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    when,
)
from pyspark.sql.types import DataType, NumericType, StringType, TimestampNTZType

# Characters that a dump escapes as a backslash followed by a letter or digit.
_ESCAPES = {"\0": "0", "\b": "b", "\t": "t", "\n": "n", "\r": "r", "\x1a": "Z"}
# MySQL's sentinel value for an unset datetime.
_ZERO_DATETIME = "'0000-00-00 00:00:00'"

_VALUE = r"(?s:'(?:[^'\\]++|\\.|'')*+'|-?\d++(?:\.\d++)?+|NULL)"
_ROW = rf"\( *+{_VALUE}(?: *+, *+{_VALUE})*+ *+\)"
_INSERT_PREFIX = r"(?i)\AINSERT INTO `((?:[^`]|``)++)` *+(?:\(([^)]++)\) *+)?VALUES *+"
_ROWS = rf"\A{_ROW}(?: *+, *+{_ROW})*+ *+;\s*+\z"
_BLANK_OR_COMMENT = r"\A\s*+(?:\z|--|/\*)"


def read_statements(spark: SparkSession, path: str) -> DataFrame:
    """Read each line of a dump as a ``statement``, skipping blank lines and comments.

    INSERTs are parsed into ``dump_table``, the optional ``columns`` list and the raw ``rows`` text.
    Any other line gets a ``reason`` of ``not_an_insert`` or ``malformed``.
    """
    line = col("statement")
    column_list = nullif(regexp_extract("statement", _INSERT_PREFIX, 2), lit(""))
    lines = spark.read.text(path, lineSep="\n").select(col("value").alias("statement"))
    parsed_cols = {
        "dump_table": replace(
            regexp_extract(line, _INSERT_PREFIX, 1), lit("``"), lit("`")
        ),
        "columns": split(regexp_replace(column_list, "[` ]", ""), ","),
        "rows": regexp_replace(line, _INSERT_PREFIX, ""),
    }
    is_insert = line.rlike(r"(?i)\AINSERT\b")
    is_well_formed = col("rows").rlike(_ROWS)
    reason = when(~is_insert, "not_an_insert").when(~is_well_formed, "malformed")
    return (
        lines.filter(~line.rlike(_BLANK_OR_COMMENT))
        .withColumns(parsed_cols)
        .withColumn("reason", reason)
    )


def split_rows(rows: Column | str) -> Column:
    """Extract the parenthesized row tuples from a well-formed statement."""
    return regexp_extract_all(rows, lit(_ROW), 0)


def split_values(row: Column | str) -> Column:
    """Extract the raw SQL literals from a row tuple."""
    return regexp_extract_all(row, lit(_VALUE), 0)


def from_literal(literal: Column, data_type: DataType) -> Column:
    """Parse a SQL literal as ``data_type``, returning null for NULL or a failed cast."""
    unquoted = substr(literal, lit(2), length(literal) - 2)
    text = when(literal.startswith("'"), unquoted).when(literal != "NULL", literal)
    if not isinstance(data_type, StringType):
        return text.try_cast(data_type)

    def unescape(segment: Column) -> Column:
        decoded = _replace_all(
            segment, {f"\\{code}": char for char, code in _ESCAPES.items()}
        )
        return regexp_replace(decoded, r"(?s)[\\'](.)", "$1")

    # After splitting on escaped backslashes, every remaining backslash starts an escape sequence.
    return array_join(transform(split(text, r"\\\\"), unescape), "\\")


def is_null_literal(literal: Column, data_type: DataType) -> Column:
    """Return whether a literal represents null for the given data type."""
    return literal.isin(
        "NULL", *([_ZERO_DATETIME] if data_type == TimestampNTZType() else [])
    )


def to_literal(value: Column, data_type: DataType) -> Column:
    """Format a value as a single-line MySQL literal."""
    text = value.cast("string")
    if not isinstance(data_type, NumericType):
        escape_codes = {"\\": "\\", "'": "'", **_ESCAPES}
        escaped = _replace_all(
            text, {char: f"\\{code}" for char, code in escape_codes.items()}
        )
        text = concat(lit("'"), escaped, lit("'"))
    return coalesce(text, lit("NULL"))


def build_insert_statement(dump_table: Column, columns: Column, rows: Column) -> Column:
    """Build an INSERT from arrays of column names and rows (strings of comma-separated literals)."""
    escaped_table = replace(dump_table, lit("`"), lit("``"))
    format_args = escaped_table, array_join(columns, "`, `"), array_join(rows, "),(")
    return format_string("INSERT INTO `%s` (`%s`) VALUES (%s);", *format_args)


def _replace_all(text: Column, replacements: dict[str, str]) -> Column:
    return reduce(
        lambda acc, pair: replace(acc, *map(lit, pair)), replacements.items(), text
    )
