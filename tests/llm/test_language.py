"""Test language identification on held-out documents and synthetic alphabets."""

import base64
import random
import string

import numpy as np
import pyarrow as pa
import pytest

from countroom.llm.corpus import read_table
from countroom.llm.language import (
    NGRAM_ORDERS,
    LanguageFilters,
    document_languages,
    fit_filters,
    filter_by_language,
    detect_language,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def test_bloom_filters_have_no_false_negatives_and_expected_false_positive_rates():
    rng = np.random.default_rng(1)
    ngram_hashes = {
        f"l{i}": rng.integers(-(2**63), 2**63, 800 * i) for i in range(1, 11)
    }
    filters = LanguageFilters.of(ngram_hashes)

    def compute_hit_rates(hashes):
        return np.unpackbits(
            filters.masks(hashes), axis=1, count=10, bitorder="little"
        ).mean(axis=0)

    assert all(
        compute_hit_rates(hashes)[bit] == 1
        for bit, hashes in enumerate(ngram_hashes.values())
    )
    observed_fp_rates = compute_hit_rates(rng.integers(-(2**63), 2**63, 200_000))
    assert observed_fp_rates == pytest.approx(filters.false_positive_rates, abs=0.002)
    assert observed_fp_rates[-1] > 0.02
    unknown_script = generate_text(1, 9_000, "".join(map(chr, range(0x4E00, 0x9000))))
    assert filters.identify(pa.array([unknown_script]))[0]["score"].as_py() < 0.005


def test_handles_foreign_quotes_ties_and_edge_cases(spark):
    latin, greek = (generate_text(1, 300, letters) for letters in ("abcde", "αβγδε"))
    examples = [
        (f"{latin} αβγ", "la"),
        (greek, "el"),
        (greek, "grc"),
        (None, "xx"),
        ("fgh", None),
    ]
    examples = spark.createDataFrame(examples * 2, "text string, lang string")
    filters = fit_filters(with_conflicting_columns(examples))
    assert filters.languages == ["el", "grc", "la"]

    texts = [latin.upper(), "ΑΒΓ", f"{latin} {greek * 500}", "— 42 —", *EDGE_CASE_TEXTS]
    docs = documents(spark, texts)
    predictions = collect_by_doc_id(docs, detect_language("text", filters))
    assert [row.lang for row in predictions[:8]] == ["la", "el", "el"] + ["und"] * 5
    assert all(row.lang != "und" for row in predictions[8:])
    assert all(0 <= row.score <= 1 for row in predictions)
    assert_same_rows(filter_by_language(docs, filters), docs.where("doc_id < 3"))
    assert_same_rows(
        filter_by_language(docs, filters, ["la"]), docs.where("doc_id = 0")
    )


def test_drops_unknown_languages_in_known_script_and_keeps_short_or_mixed_texts(
    spark, sample_dir
):
    train_docs = read_table(spark, sample_dir, "documents")
    filters = fit_filters(train_docs)
    # The gibberish and the Finnish, Italian and Dutch sentences are made up for the test.
    noise = random.Random(1).randbytes(600)
    unknown_texts = [
        generate_text(1, 100, string.ascii_lowercase),
        base64.b64encode(noise).decode(),
        noise.hex(),
        "Aamulla menimme torille ostamaan tuoreita vihanneksia ja kalaa, mutta sade yllätti "
        "meidät kotimatkalla ja jouduimme odottamaan kahvilassa",
        "Stamattina siamo andati al mercato per comprare verdura fresca e pesce, ma la pioggia ci "
        "ha sorpresi sulla strada di casa e abbiamo aspettato in un bar",
        "Vanochtend gingen we naar de markt om verse groenten en vis te kopen, maar de regen "
        "verraste ons op weg naar huis en we moesten in een kroeg wachten",
    ]
    assert (
        collect_by_doc_id(
            filter_by_language(documents(spark, unknown_texts), filters), "doc_id"
        )
        == []
    )

    long_docs = train_docs.where("length(text) > 1000").sort("doc_id").toPandas()
    word_lists = [text.split() for text in long_docs.groupby("lang").text.first()]
    valid_texts = [
        " ".join(words[:count]) for words in word_lists for count in (1, 2, 5, 10)
    ]
    valid_texts.append(" ".join(word for words in word_lists for word in words[:100]))
    assert (
        collect_by_doc_id(
            filter_by_language(documents(spark, valid_texts), filters), "text"
        )
        == valid_texts
    )


def test_keeps_unseen_text_in_language_with_sparse_high_order_ngrams(spark):
    cjk_chars = "".join(map(chr, range(0x4E00, 0x4E80)))
    examples = spark.createDataFrame(
        [(generate_text(1, 5_000, cjk_chars), "xx")], "text string, lang string"
    )
    docs = documents(
        spark, [generate_text(2, 5, cjk_chars), generate_text(3, 500, cjk_chars)]
    )
    assert_same_rows(filter_by_language(docs, fit_filters(examples)), docs)


def test_duplicates_and_nulls_do_not_dominate_training_sample(spark):
    texts = [(generate_text(seed, 30, "abcde"), "xx") for seed in range(20)]
    noise_df = spark.range(2_000_000).selectExpr(
        "if(id % 2 = 0, 'Error 404', NULL)", "'xx'"
    )
    filters = fit_filters(
        spark.createDataFrame(texts, "text string, lang string").union(noise_df)
    )
    assert (
        filters.identify(pa.array([generate_text(99, 30, "abcde")]))[0]["score"].as_py()
        > 0.7
    )


def test_scores_approximate_exact_ngram_set_membership(spark):
    def extract_ngrams(text):
        words = [f" {word} " for word in text.split()]
        ngrams = (
            w[i : i + n]
            for w in words
            for n in NGRAM_ORDERS
            for i in range(len(w) - n + 1)
        )
        return [ngram for ngram in ngrams if ngram != " "]

    examples = {
        "one": generate_text(1, 400, "abcdef"),
        "two": generate_text(2, 400, "defghi"),
    }
    train_docs = spark.createDataFrame(
        list(examples.items()), "lang string, text string"
    )
    filters = fit_filters(train_docs, min_rate=0, min_rate_ratio=0)
    vocab_by_lang = {lang: set(extract_ngrams(text)) for lang, text in examples.items()}
    for text in (
        generate_text(3, 400, letters) for letters in ("abcdef", "abcdefg", "cdefghi")
    ):
        hit_rates = {
            lang: np.isin(extract_ngrams(text), list(vocab)).mean()
            for lang, vocab in vocab_by_lang.items()
        }
        [prediction] = filters.identify(pa.array([text])).to_pylist()
        assert prediction["lang"] == max(hit_rates, key=hit_rates.get)
        assert prediction["score"] == pytest.approx(max(hit_rates.values()), abs=0.02)


def test_language_is_undetermined_without_training_examples(spark):
    docs = documents(spark, ["some words"])
    assert collect_by_doc_id(docs, detect_language("text", fit_filters(docs))) == [
        ("und", 0.0)
    ]


def test_held_out_accuracy(spark, sample_dir, empty_dir):
    docs = read_table(spark, sample_dir, "documents")
    eval_pdf = (
        document_languages(spark, sample_dir)
        .where("held_out")
        .join(docs, "doc_id")
        .toPandas()
    )
    assert len(eval_pdf) > 150 and (eval_pdf.lang_pred == eval_pdf.lang).mean() >= 0.98
    assert document_languages(spark, empty_dir).collect() == []
