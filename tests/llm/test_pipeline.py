"""Test that each pipeline stage is applied and clean documents pass through unchanged."""

import pyarrow as pa
import pytest

import corpus_pipeline
from countroom.llm.corpus import SCHEMAS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.mark.parametrize("as_if_huge", [False, True])
def test_drops_or_redacts_bad_documents_and_keeps_clean_ones(
    spark, tokenizer, tmp_path, monkeypatch, as_if_huge
):
    if as_if_huge:
        monkeypatch.setattr("countroom.llm.joins.BROADCAST_ENTRIES", 0)
        monkeypatch.setattr("countroom.operators.skew.ROWS_PER_SALT", 1)
    clean_texts = {doc_id: generate_text(doc_id, 80) for doc_id in range(30)} | {
        30: generate_text(30, 60_000)
    }
    benchmark_text = generate_text(99, 20)
    # The email address and password are fake test data.
    bad_texts = {
        40: clean_texts[3],
        41: f"{clean_texts[4]} once more",
        42: f"{generate_text(42, 50)} {benchmark_text}",
        43: f"{generate_text(43, 50)} ann@example.org password=hunter22",
        44: generate_text(44, 50, "αβγδε"),
        **dict(enumerate(EDGE_CASE_TEXTS[:4], start=50)),
    }
    rows = [
        (doc_id, text, "xx" if doc_id in clean_texts else None, None, None)
        for doc_id, text in [
            *clean_texts.items(),
            *bad_texts.items(),
            (7, clean_texts[7]),
            (None, generate_text(60, 9)),
        ]
    ]
    docs = with_conflicting_columns(spark.createDataFrame(rows, SCHEMAS["documents"]))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark_df = spark.createDataFrame([(1, benchmark_text)], SCHEMAS["benchmark"])
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert set(docs.columns) - set(result_df.columns) == {"text"}
    ids, tokens = zip(*result_df.select("doc_id", "token_ids").collect())
    texts = tokenizer.decode(pa.array(tokens)).cast(pa.string()).to_pylist()
    redacted = f"{generate_text(43, 50)} [EMAIL] password=[IDENTIFIER]"
    expected = clean_texts | {43: redacted, None: generate_text(60, 9)}
    assert len(ids) == len(expected) and dict(zip(ids, texts)) == expected


def test_all_stages_handle_empty_input(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).collect() == []


def test_unlabeled_corpus_only_drops_texts_without_letters(spark):
    filtered_df = corpus_pipeline.identify_languages(
        spark, documents(spark, EDGE_CASE_TEXTS), ""
    )
    assert collect_by_doc_id(filtered_df, "text") == EDGE_CASE_TEXTS[4:]
