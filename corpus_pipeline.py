"""Convert raw documents into training tokens.

Each stage consumes the full output of the previous one. All stages except the last preserve the
input columns, and all of them accept nulls, duplicate rows and empty tables.
Texts are never truncated, and extra columns are passed through regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession

from countroom.llm.bpe import Tokenizer, tokenize
from countroom.llm.corpus import read_table
from countroom.llm.decontamination import drop_contaminated
from countroom.llm.language import fit_filters, filter_by_language
from countroom.llm.near_duplicates import drop_near_duplicates
from countroom.llm.pii import redact
from countroom.scratch import release, materialize_and_clean_up


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in ``lang``.

    If no document has a language label, only documents without letters are dropped.
    """
    filters = fit_filters(docs)
    if not filters.languages:
        return docs.filter(docs["text"].rlike(r"\p{L}"))
    return filter_by_language(docs, filters)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace addresses, numbers and detected identifiers with PII type placeholders."""
    return redact(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids and a digest of the decoded bytes."""
    return tokenize(docs, Tokenizer.load()).drop("text")


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact_personal_data),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the documents, materializing intermediate results in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    for _, stage in cleaning_stages:
        previous_docs, docs = docs, materialize_and_clean_up(
            lambda: stage(spark, docs, sf_dir)
        )
        release(previous_docs)
    return final_stage(spark, docs, sf_dir)
