"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from countroom.llm.corpus import SCHEMAS

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "spans overlap score label size cell salt row_key new_text a.b".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?!",
    "x",
    "\x00é\U0001f600　中",
    "long words go on " * 40_000,
]


def generate_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def documents(spark: SparkSession, texts: list, ids: list | None = None) -> DataFrame:
    """Build a documents DataFrame from ``texts``, with null metadata and `CONFLICTING_COLUMNS`."""
    rows = [
        (*id_and_text, None, None, None)
        for id_and_text in zip(ids or range(len(texts)), texts)
    ]
    return with_conflicting_columns(spark.createDataFrame(rows, SCHEMAS["documents"]))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def collect_by_doc_id(df: DataFrame, column) -> list:
    """Collect the values of ``column``, ordered by ``doc_id``."""
    return [
        row[1]
        for row in sorted(df.select("doc_id", column).collect(), key=lambda r: r[0])
    ]
