"""Test the toxicity and quality classifiers on held-out documents and against their formulas."""

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, length, lit

from countroom.llm.corpus import held_out, read_table, get_training_labels
from countroom.llm.quality import (
    extract_document_features,
    fit_quality,
    quality_of,
    quality_scores,
)
from countroom.llm.toxicity import (
    NGRAM_ORDERS,
    STEM_LENGTHS,
    TrainingConfig,
    fit_toxicity,
    compute_ngram_densities,
    minimise_risk,
    toxicity_of,
    toxicity_scores,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    ("query", "label", "threshold"),
    [(toxicity_scores, "toxic", 0.5), (quality_scores, "quality", 0.3)],
)
def test_held_out_accuracy_and_per_class_recall(
    spark, large_sample_dir, empty_dir, query, label, threshold
):
    scores = query(spark, large_sample_dir).toPandas()
    assert scores.score.between(0, 1).all()
    assert (scores.predicted == (scores.score >= threshold)).all()
    eval_pdf = scores[scores.held_out].merge(
        read_table(spark, large_sample_dir, "labels").toPandas()
    )
    is_correct = eval_pdf.predicted == eval_pdf[label]
    assert (
        is_correct.mean() >= 0.98
        and is_correct.groupby(eval_pdf[label]).mean().min() >= 0.9
    )
    assert query(spark, empty_dir).collect() == []


@pytest.mark.parametrize("label", [0, 1])
def test_heavy_duplication_does_not_change_toxicity_predictions(
    spark, large_sample_dir, tmp_path, label
):
    docs = read_table(spark, large_sample_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, large_sample_dir, "labels").select("doc_id", "toxic")
    train_docs = docs.join(labels.where(col("toxic") == label), "doc_id").where(
        ~held_out()
    )
    text = (
        train_docs.where(length("text").between(200, 2_000)).sort("doc_id").first().text
    )
    duplicate_ids = spark.range(-docs.count() // 2, 0)
    labelled_ids = duplicate_ids.where(col("id") >= -labels.count() // 2)
    docs.union(duplicate_ids.select("id", lit(text))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels.union(labelled_ids.select("id", lit(label))).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    scores = toxicity_scores(spark, str(tmp_path)).where("doc_id >= 0 AND held_out")
    eval_pdf = scores.join(labels, "doc_id").toPandas()
    is_correct = eval_pdf.predicted == eval_pdf.toxic
    class_stats = (
        eval_pdf.groupby("toxic").predicted.agg(["sum", "count"]).to_dict("index")
    )
    assert (
        is_correct.mean() >= 0.98
        and is_correct.groupby(eval_pdf.toxic).mean().min() >= 0.9
    ), class_stats
    baseline_scores = toxicity_scores(spark, large_sample_dir).where("held_out")
    assert collect_by_doc_id(scores, "predicted") == collect_by_doc_id(
        baseline_scores, "predicted"
    )


def test_training_labels_exclude_held_out_fold(spark):
    is_held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in range(30)]
    rows = [
        (doc_id, label)
        for doc_id in [*range(30), None]
        for label in (None, 0, doc_id and 1, 7)
    ]
    labels = spark.createDataFrame(rows, "doc_id long, toxic int")
    assert collect_by_doc_id(documents(spark, [""] * 30), held_out()) == is_held_out
    expected = [
        (doc_id, min(doc_id, 1)) for doc_id in range(30) if not is_held_out[doc_id]
    ]
    assert collect_sorted_rows(get_training_labels(labels, "toxic")) == expected


def test_learns_toxic_stems_from_positive_and_unlabelled_data(spark):
    # The insult is made up for the test.
    def make_toxic_text(seed):
        return f"{generate_text(seed, 40)} zorg{generate_text(seed, 1)} ¡ZORG{generate_text(-seed, 1)}!"

    toxic_docs = documents(
        spark, [None, *map(make_toxic_text, range(1, 40)), make_toxic_text(1)]
    )
    unlabelled = [
        *map(make_toxic_text, range(50, 90)),
        *(generate_text(seed, 40) for seed in range(100, 260)),
    ]
    model = fit_toxicity(
        toxic_docs, documents(spark, unlabelled + EDGE_CASE_TEXTS), prior=0.2
    )
    texts = [
        make_toxic_text(999),
        f"{generate_text(1, 3_000)} {'zorgish ' * 90}",
        generate_text(998, 40),
        *EDGE_CASE_TEXTS,
    ]
    scores = collect_by_doc_id(documents(spark, texts), toxicity_of("text", model))
    assert min(scores[:2]) > 0.5 > max(scores[2:])

    prior_only_model = fit_toxicity(toxic_docs, documents(spark, []), prior=0.2)
    assert prior_only_model.score(pa.array([make_toxic_text(1)])) == pytest.approx(0.2)


def test_detects_insults_in_compound_words_and_unspaced_text(spark):
    # The insults and the unspaced text are made up for the test.
    cjk_chars = "".join(map(chr, range(0x4E00, 0x4E40)))

    def make_unspaced_text(seed, insult=""):
        return insult.join(
            generate_text(seed + offset, 20, cjk_chars).replace(" ", "")
            for offset in (0, 7_000)
        )

    def make_compound_text(seed, insult=""):
        return f"{generate_text(seed, 40)} {generate_text(-seed, 6).replace(' ', '')}{insult}{generate_text(seed, 1)}"

    def make_texts(seeds, insults=("", "")):
        variants = list(zip((make_unspaced_text, make_compound_text), insults))
        return [
            make_text(seed, insult) for seed in seeds for make_text, insult in variants
        ]

    toxic_terms = ("龘靐齉爩", "zorgux")
    unlabelled = make_texts(range(50, 90), toxic_terms) + make_texts(range(100, 260))
    model = fit_toxicity(
        documents(spark, make_texts(range(40), toxic_terms)),
        documents(spark, unlabelled),
        0.2,
    )
    scores = model.score(pa.array(make_texts([999], toxic_terms) + make_texts([999])))
    assert min(scores[:2]) > 0.5 > max(scores[2:])


def test_densities_count_all_ngrams_in_full_text():
    texts = [generate_text(1, 300, "abc"), "", "Abcabcabcabcabcabcabc, abc abc!"]
    text_indices, _, density = compute_ngram_densities(pa.array(texts))
    for text_index, words in enumerate(
        re.findall("[a-z]+", text.lower()) for text in texts
    ):
        ngram_counts = Counter()
        for word in (f" {word} " for word in words):
            ngram_counts.update(
                word[i : i + n] for n in NGRAM_ORDERS for i in range(len(word) - n + 1)
            )
            ngram_counts.update(word[1 : 1 + n] for n in STEM_LENGTHS if n < len(word))
        expected = np.log1p(
            np.array(sorted(ngram_counts.values())) * 600 / (len("".join(words)) + 600)
        )
        assert np.sort(density[text_indices == text_index]) == pytest.approx(expected)


def test_training_minimises_non_negative_risk_as_well_as_grid_search():
    rng = np.random.default_rng(1)
    is_toxic = np.arange(3_000) < 1_600
    is_positive = np.arange(3_000) < 1_000
    feature_values = rng.normal(is_toxic * 1.5)

    def compute_risk(weight, bias):
        score = 1 / (1 + np.exp(-weight * feature_values - bias))
        negative_class_risk = (
            score[~is_positive].mean() - 0.3 * score[is_positive].mean()
        )
        return (
            0.3 * (1 - score[is_positive].mean())
            + max(negative_class_risk, 0)
            + weight**2 / 2_000
        )

    row_indices = np.arange(3_000)
    config = TrainingConfig(weight_decay=1.0)
    params = minimise_risk(
        row_indices, np.zeros(3_000, int), feature_values, is_positive, 0.3, config
    )
    grid_risks = [
        compute_risk(weight, -bias)
        for weight in np.arange(0, 9, 0.2)
        for bias in np.arange(0, 9, 0.2)
    ]
    assert compute_risk(*params) <= min(grid_risks) + 1e-4


def test_negative_class_risk_is_not_driven_below_zero():
    # Each row has a unique feature, so only the non-negative risk correction prevents overfitting.
    row_indices = np.arange(100)
    is_positive = np.arange(100) < 20
    config = TrainingConfig(weight_decay=0, step_size=0.05)
    params = minimise_risk(
        row_indices, row_indices, np.ones(100), is_positive, 0.4, config
    )
    score = 1 / (1 + np.exp(-params[:-1] - params[-1]))
    assert score[~is_positive].mean() - 0.4 * score[is_positive].mean() > -0.05


def test_quality_score_matches_gaussian_posterior_with_covariance_shrinkage(spark):
    texts = [
        generate_text(seed, 20 + seed) + ". And!" * (seed % 4) for seed in range(60)
    ] + EDGE_CASE_TEXTS
    docs = documents(spark, texts).withColumn("label", expr("nullif(doc_id % 3, 2)"))
    scores = collect_by_doc_id(
        docs, quality_of("text", fit_quality(docs, pooling=0.3, ridge=0.1))
    )

    features = extract_document_features(pa.array([text or "" for text in texts]))
    features_by_class = features[0::3], features[1::3]
    labelled = np.vstack(features_by_class)
    log_scores = []
    pooled_cov = sum(
        len(samples) * np.cov(samples.T, bias=True) for samples in features_by_class
    ) / len(labelled)
    for samples in features_by_class:
        blended_cov = 0.7 * np.cov(samples.T, bias=True) + 0.3 * pooled_cov
        covariance = 0.9 * blended_cov + 0.1 * np.diag(labelled.var(axis=0) + 1e-4)
        centred = features - samples.mean(axis=0)
        distances = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        log_scores.append(
            np.log(len(samples) + 1)
            - (distances + np.linalg.slogdet(covariance)[1]) / 2
        )
    assert scores == pytest.approx(
        np.exp(log_scores[1] - np.logaddexp(*log_scores)), abs=1e-6
    )


def test_quality_score_is_constant_when_trained_on_one_class(spark):
    docs = documents(spark, ["same"] * 3).withColumn("label", lit(1))
    scores = fit_quality(docs).score(extract_document_features(pa.array(["same", ""])))
    assert scores == pytest.approx([0.8, 0.8])
