"""Corpus tables, the held-out fold, and helpers for bounded sampling of training data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
NUM_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in `SCHEMAS`, including any extra columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Flag rows in the fifth of the corpus held out from training; false for a null ``doc_id``."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS
    return coalesce(fold == 0, lit(False)).alias("held_out")


def get_training_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one ``label`` per ``doc_id`` outside the held-out fold. Conflicts resolve to 1."""
    valid_labels = labels.filter(
        ~held_out() & col("doc_id").isNotNull() & col(column).isin(0, 1)
    )
    return valid_labels.groupBy("doc_id").agg(F.max(column).cast("int").alias("label"))


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace ``text`` and recompute ``n_chars``, if present, for rows whose text changed."""
    new_text_col = unique_column_name(docs, "new_text")
    updates = {"text": col(new_text_col)}
    if "n_chars" in docs.columns:
        length = F.length(new_text_col).cast(docs.schema["n_chars"].dataType)
        is_unchanged = col(new_text_col).eqNullSafe(col("text"))
        updates["n_chars"] = when(is_unchanged, col("n_chars")).otherwise(length)
    return docs.withColumn(new_text_col, text).withColumns(updates).drop(new_text_col)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it matches no lowercased column name in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
