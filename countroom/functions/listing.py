"""Parse feed file metadata from the lines of a file server's ``ls -l`` listing."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, nullif, regexp_extract, substring_index

# File name prefix of published feed files.
FILE_PREFIX = "aec"


def file_name(line: Column, prefix: str = FILE_PREFIX) -> Column:
    """Extract the name starting at the last ``prefix``, as the file's owner may also match it."""
    return concat(lit(prefix), substring_index(line, prefix, -1))


def parse_file_timestamp(line: Column) -> Column:
    """Parse the number after the last hyphen; 0 if it is missing or exceeds 18 digits."""
    digits = regexp_extract(
        substring_index(line, "-", -1), r"\A[0-9]{1,18}+(?![0-9])", 0
    )
    return concat(lit("0"), digits).cast("bigint")


def file_size(line: Column) -> Column:
    """Parse the size in bytes from the fifth field; null if it is not numeric."""
    digits = regexp_extract(line, r"\A *(?:[^ ]+ +){4}([0-9]{1,18})(?: |\z)", 1)
    return nullif(digits, lit("")).cast("bigint")
