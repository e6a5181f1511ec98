"""Test that the token ledger updates totals incrementally and applies each batch exactly once."""

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql.functions import array_agg, lit

from countroom.llm.bpe import Tokenizer
from countroom.llm.corpus import read_table
from countroom.llm.pretokenizer import SPLIT_PATTERN
from countroom.llm.token_ledger import TokenLedger, count_tokens
from countroom.sources.folders import Folder
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import collect_sorted_rows


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path))


def counts(spark, *rows):
    df = spark.createDataFrame(
        list(rows), "source string, n_tokens int, previous_tokens int"
    )
    return with_conflicting_columns(
        df.withColumns({"lang": lit("en"), "tokenizer": lit("v1")})
    )


def totals(ledger):
    return collect_sorted_rows(ledger.totals(), "source", "n_documents", "n_tokens")


def test_applies_inserts_updates_and_deletes_exactly_once(spark, ledger, tmp_path):
    assert totals(ledger) == []
    inserted_df = counts(
        spark, ("web", 10, 0), ("web", 10, 0), ("books", 7, 0), (None, None, 0)
    )
    assert ledger.commit("first", inserted=inserted_df)
    assert ledger.commit("nothing") and ledger.commit("no rows", inserted=counts(spark))
    updated_df = counts(spark, ("web", 4, 10), (None, 3, None))
    assert ledger.commit(
        "second", deleted=counts(spark, ("books", 7, 0)), revised=updated_df
    )

    reopened_ledger = TokenLedger(spark, str(tmp_path))
    assert not reopened_ledger.commit("first", inserted=inserted_df)
    assert totals(reopened_ledger) == [(None, 1, 3), ("web", 2, 14)]


def test_batch_causing_negative_totals_is_rejected_atomically(spark, ledger):
    with pytest.raises(ValueError, match="does not fit"):
        ledger.commit(
            "batch", counts(spark, ("web", 5, 0)), counts(spark, ("books", 1, 0))
        )
    assert ledger.commit("batch", counts(spark, ("web", 6, 0)))
    assert totals(ledger) == [("web", 1, 6)]


@pytest.mark.parametrize(
    ("rival_batch", "expected"), [("other", (2, 10)), ("mine", (1, 5))]
)
def test_concurrent_commits_are_not_lost_or_duplicated(
    spark, ledger, tmp_path, monkeypatch, rival_batch, expected
):
    counts_df = counts(spark, ("web", 5, 0))

    def write_after_concurrent_commit(*args):
        monkeypatch.undo()
        TokenLedger(spark, str(tmp_path)).commit(rival_batch, counts_df)
        Folder.write_new_text(*args)

    monkeypatch.setattr(Folder, "write_new_text", write_after_concurrent_commit)
    ledger.commit("mine", counts_df)
    assert totals(ledger) == [("web", *expected)]


def test_counts_edge_case_documents_for_each_tokenizer(spark, ledger, tokenizer):
    tokenizers = {
        "merged": tokenizer,
        "bytes": Tokenizer({bytes([n]): n for n in range(256)}),
    }
    ledger.commit(
        "all", count_tokens(documents(spark, EDGE_CASE_TEXTS * 2), tokenizers)
    )
    texts = [text or "" for text in EDGE_CASE_TEXTS * 2]
    assert collect_sorted_rows(ledger.totals()) == [
        (None, None, "bytes", len(texts), len("".join(texts).encode())),
        (
            None,
            None,
            "merged",
            len(texts),
            len(tokenizer.encode(pa.array(texts)).flatten()),
        ),
    ]
    assert count_tokens(documents(spark, []), tokenizers).collect() == []


def test_sample_totals_match_tiktoken(spark, ledger, tokenizer, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    reference_encoding = tiktoken.Encoding(
        "plain",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )
    expected = [
        (
            source,
            lang,
            "v1",
            len(texts),
            sum(len(reference_encoding.encode_ordinary(text)) for text in texts),
        )
        for source, lang, texts in collect_sorted_rows(
            docs.groupBy("source", "lang").agg(array_agg("text"))
        )
    ]
    ledger.commit("all", count_tokens(docs, {"v1": tokenizer}))
    assert collect_sorted_rows(ledger.totals()) == expected
