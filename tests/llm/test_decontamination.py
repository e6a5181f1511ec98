"""Test benchmark overlap detection against SQL, brute force and hand-computed results."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from countroom.llm import decontamination
from countroom.llm.corpus import SCHEMAS
from countroom.llm.decontamination import (
    benchmark_overlap,
    remove_contaminated_spans,
    drop_contaminated,
    find_overlap,
)
from countroom.plain_sql import plain_sql
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)
from tests.support import assert_same_rows, run_sql


def benchmark(spark, *items):
    return spark.createDataFrame(list(items), SCHEMAS["benchmark"])


def brute_force(text, items, ngram_size):
    def split_words(raw_text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (raw_text or "").encode().lower()
        )

    words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item)) for item_id, item in items
    ):
        size = min(len(item_words), ngram_size)
        ngrams = [
            item_words[i : i + size]
            for i in range(len(item_words) - size + 1)
            if item_words
        ]
        for start in (i for i in range(len(words)) if words[i : i + size] in ngrams):
            matched_positions.update(range(start, start + size))
            matched_ids.add("" if item_id is None else str(item_id))
    return len(words), len(matched_positions), sorted(matched_ids)


@pytest.mark.parametrize("broadcast_bytes", [10**6, 90])
def test_overlap_matches_brute_force_with_one_or_multiple_shards(
    spark, broadcast_bytes
):
    rng = random.Random(1)

    def make_random_text(max_tokens):
        return " ".join(
            rng.choices(["a", "B,", "é", "É", "c-d", "7"], k=rng.randint(2, max_tokens))
        )

    items = [(i % 11, make_random_text(8)) for i in range(14)]
    items += [(None, "7 7"), (20, None), (21, "..."), items[0]]
    texts = [*EDGE_CASE_TEXTS, *(make_random_text(30) for _ in range(150))]
    overlap_df = find_overlap(
        documents(spark, texts),
        benchmark(spark, *items),
        "overlap",
        4,
        5,
        broadcast_bytes,
    )
    expected = [brute_force(text, items, 4) for text in texts]
    assert [
        tuple(overlap[:3]) for overlap in collect_by_doc_id(overlap_df, "overlap")
    ] == expected


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(decontamination, "GOLDEN", np.uint64(1))
    for items, expected_ids in (
        (["a b"], [["0"], []]),
        (["a b", "b a"], [["0"], ["1"]]),
    ):
        table = pa.table({"item_id": ["0", "1"][: len(items)], "text": items})
        overlap = decontamination.BenchmarkIndex(table, 13).scan(
            pa.array(["a b", "b a"])
        )
        assert overlap.field("item_ids").to_pylist() == expected_ids


def test_drops_documents_with_at_least_five_percent_word_overlap(spark):
    item = generate_text(1, 13)
    docs = documents(
        spark,
        [
            f"{generate_text(2, 247)} {item.upper()}",
            f"{generate_text(2, 248)} {item}",
            None,
        ],
    )
    assert_same_rows(
        drop_contaminated(docs, benchmark(spark, (1, item))), docs.filter("doc_id > 0")
    )
    assert_same_rows(drop_contaminated(docs, benchmark(spark)), docs)


def test_removes_contaminated_spans_and_preserves_remaining_text(spark):
    docs = documents(
        spark, ["😀 é Red,  fox! end", "red", "fox", None, "red fox é; " * 700]
    )
    cleaned_df = remove_contaminated_spans(docs, benchmark(spark, (1, "red fox")))
    assert cleaned_df.columns == docs.columns
    assert collect_by_doc_id(cleaned_df, "text") == [
        "😀 é ! end",
        "red",
        "fox",
        None,
        " é; " * 700,
    ]
    assert collect_by_doc_id(cleaned_df, "n_chars") == [9, None, None, None, 2800]


def test_query_matches_reference_sql(spark, sample_dir, empty_dir, plan_of):
    overlap_df = benchmark_overlap(spark, sample_dir)
    assert "Exchange" not in plan_of(overlap_df)
    assert_same_rows(overlap_df, run_sql(sample_dir, plain_sql(benchmark_overlap))[1])
    assert benchmark_overlap(spark, empty_dir).collect() == []
