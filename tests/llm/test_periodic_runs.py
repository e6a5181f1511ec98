"""Test periodic run detection against a brute-force reference. All texts are synthetic."""

import hashlib
import math
import random
import re

import numpy as np
import pytest

from countroom.llm.arrays import sizes_to_bounds
from countroom.llm.corpus import read_table
from countroom.llm.ntt import PRIMES, occurrences, squared_differences
from countroom.llm.periodic_runs import collapse_runs, find_runs, summarize_runs
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)
from tests.support import assert_same_rows


def reference_runs(words, min_words=12) -> list[tuple[int, int, int]]:
    codes = np.unique(np.array(words, object), return_inverse=True)[1]
    min_periods = {}
    for period in range(1, len(codes) // 2 + 1):
        matches = np.concatenate([[False], codes[period:] == codes[:-period], [False]])
        starts, ends = np.flatnonzero(np.diff(matches)).reshape(-1, 2).T
        is_long = ends - starts + period >= max(min_words, 2 * period)
        for start, end in zip(starts[is_long].tolist(), ends[is_long].tolist()):
            min_periods.setdefault((start, end - start + period), period)
    return sorted(
        ((*span, period) for span, period in min_periods.items()),
        key=lambda run: run[::2],
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_summary(words: list[str], runs: list | None = None) -> tuple:
    runs = reference_runs(words) if runs is None else runs
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    longest_stats = (*longest, 1000 * longest[1] // longest[2]) if runs else (None,) * 4
    serialized_runs = "".join("{},{},{}\n".format(*run) for run in runs)
    collapsed_text = " ".join(
        word for i, word in enumerate(words) if i not in dropped_indices
    )
    digests = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in (serialized_runs, collapsed_text)
    )
    return (len(runs), *longest_stats, *digests, len(words), len(dropped_indices))


def generate_repetitive_sequence(rng: random.Random, depth: int) -> list[int]:
    if not depth:
        return [rng.randrange(3) for _ in range(rng.randint(0, 4))]
    unit = generate_repetitive_sequence(rng, depth - 1)
    return (
        unit * rng.randint(1, 5)
        + unit[: rng.randint(0, 9)]
        + generate_repetitive_sequence(rng, depth - 1)
    )


@pytest.mark.parametrize("prime", PRIMES)
def test_ntt_computes_sums_of_squared_differences(prime):
    rng = np.random.default_rng(1)
    blocks = rng.integers(2**31, size=(5, 3))
    windows = rng.integers(2**31, size=(32, 3))
    diffs = (windows[shift : shift + 5].astype(object) - blocks for shift in range(28))
    actual = squared_differences(
        blocks.astype(np.uint64), windows.astype(np.uint64), prime
    )
    assert actual.tolist() == [
        ((diff**2).sum(axis=0) % prime).tolist() for diff in diffs
    ]


def test_collision_modulo_one_prime_is_not_a_match():
    prime = next(iter(PRIMES))
    pairs = ((a, math.isqrt(prime - a * a)) for a in range(math.isqrt(prime)))
    colliding_pair = next((a, b) for a, b in pairs if a * a + b * b == prime)
    window = np.array([[*colliding_pair, 0, 0]]).T
    assert occurrences(np.zeros((2, 1), int), window).ravel().tolist() == [
        False,
        False,
        True,
    ]


@pytest.mark.parametrize("min_words", [1, 2, 5, 12, 40])
def test_finds_all_nested_and_overlapping_runs(min_words):
    rng = random.Random(min_words)
    fibonacci = [[0], [0, 1]]
    while len(fibonacci[-1]) < 900:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts = [
        generate_repetitive_sequence(rng, rng.randint(0, 4)) for _ in range(300)
    ] + fibonacci
    texts += [([0] * gap + [1]) * 3 for gap in range(70)] + [
        ([0, 1] * 90 + [0]) * 2
    ] * 2
    texts += [
        [7] * prefix_len + [*range(period)] * 2
        for period in range(1, 70)
        for prefix_len in range(4)
    ]
    bounds = sizes_to_bounds(np.array(list(map(len, texts))))
    actual = find_runs(
        np.array([code for text in texts for code in text]), bounds, min_words
    )
    expected = [
        (offset + start, offset + start + length, period)
        for offset, text in zip(bounds, texts)
        for start, length, period in reference_runs(text, min_words)
    ]
    assert list(zip(*actual)) == expected


def test_long_single_word_runs_do_not_take_quadratic_time():
    codes = np.array(([0] * 70_000 + [1]) * 3)
    actual = find_runs(codes, np.array([0, len(codes)]))
    single_word_runs = [(start, start + 70_000, 1) for start in (0, 70_001, 140_002)]
    assert sorted(zip(*actual)) == sorted([*single_word_runs, (0, len(codes), 70_001)])


def test_summarizes_edge_case_texts_and_duplicate_rows(spark):
    tied_text = f"{'a b ' * 6} x {'c ' * 12}"
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        tied_text,
        tied_text,
        "Go go " * 6,
        "a\u00a0b\n\v" * 12,
        "a " * 11,
        "a " * 11,
    ]
    ids = [None, *range(len(texts) - 2), 0]
    expected = [
        (doc_id, *reference_summary(split_words(text)))
        for doc_id, text in zip(ids, texts)
    ]
    expected.append(
        (-1, *reference_summary(split_words(EDGE_CASE_TEXTS[-1]), [(0, 160_000, 4)]))
    )
    docs = documents(spark, [*texts, EDGE_CASE_TEXTS[-1]], [*ids, -1]).selectExpr(
        "*", "1 AS found"
    )
    assert_same_rows(summarize_runs(docs.union(docs)), expected * 2)
    assert summarize_runs(documents(spark, [])).collect() == []


def test_summarizes_sample_in_a_single_scan(spark, sample_dir, plan_of):
    docs = read_table(spark, sample_dir, "documents")
    expected = [
        (row.doc_id, *reference_summary(split_words(row.text)))
        for row in docs.collect()
    ]
    assert any(row[1] for row in expected)
    assert_same_rows(summarize_runs(docs), expected)
    plan = plan_of(summarize_runs(docs))
    assert "Exchange" not in plan and plan.count("search_texts(") == 1


def test_collapse_only_modifies_texts_with_runs(spark):
    line = generate_text(1, 9)
    docs = documents(spark, [None, "", f" {line}\n", f"so {line}\n{line}\n{line} ends"])
    collapsed_df = collapse_runs(docs.selectExpr("*", "1 AS found"))
    assert collapsed_df.columns == [*docs.columns, "found"]
    assert collect_by_doc_id(collapsed_df, "text") == [
        None,
        "",
        f" {line}\n",
        f"so {line} ends",
    ]
    assert collect_by_doc_id(collapsed_df, "n_chars") == [
        None,
        None,
        None,
        len(line) + 8,
    ]
