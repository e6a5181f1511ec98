"""A quality classifier: regularised quadratic discriminant analysis (Friedman, 1989).

Each class is a Gaussian over a few document features, transformed to be approximately normal. Its
covariance is shrunk towards the pooled covariance, and then towards a diagonal, so that it stays
well conditioned even with few or very similar examples. Good prose has low variance and junk has
high variance, which is why each class needs its own covariance.

Fitting sums moments over all labelled documents. The Cholesky factors are computed and inverted
once, so scoring a document takes one small matrix product per class.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8

from countroom.llm.arrays import (
    GOLDEN,
    segment_ids,
    reduce_segments,
    run_bounds,
    mix64,
    sigmoid,
)
from countroom.llm.corpus import held_out, read_table, get_training_labels
from countroom.llm.joins import lookup_join
from countroom.llm.tasks import map_text_batches, iter_text_batches
from countroom.llm.words import WHITE_SPACE, Words, split_words
from countroom.scratch import scratch_scope

THRESHOLD = 0.3

# Word categories whose frequencies serve as features for any space-delimited language.
WORD_PATTERNS = {
    "plain": r"^[\pP]?[\pL\pM'’-]+[\pP]?$",
    "short, as function words are": r"^[\pL\pM]{1,3}$",
    "without a letter": r"^\PL+$",
    "ending a sentence": r"[\pL\pN][.?!。]$",
    "with a digit": r"\pN",
    "with a run of symbols": r"[\pP\pS]{2}",
}
NUM_FEATURES = len(WORD_PATTERNS) + 7


@dataclass(frozen=True)
class Gaussian:
    """One class's mean, inverse Cholesky factor and prior-weighted log density at the mean."""

    mean: np.ndarray
    whitener: np.ndarray
    log_peak: float

    @classmethod
    def of(cls, prior: float, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        """Build a Gaussian from its mean and covariance, weighted by the class ``prior``."""
        cholesky = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky),
            np.log(prior) - np.log(cholesky.diagonal()).sum(),
        )

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return ``log_peak`` minus half the squared Mahalanobis distance of each point."""
        return self.log_peak - 0.5 * np.square(
            (points - self.mean) @ self.whitener.T
        ).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    """Class-conditional Gaussians for poor and good documents."""

    poor: Gaussian
    good: Gaussian

    @classmethod
    def of(cls, moments: np.ndarray, pooling: float, ridge: float) -> "QualityModel":
        """Build a model from each class's sum of outer products of ``(1, features)``."""
        counts = moments[:, 0, 0]
        total_moments = moments.sum(axis=0)
        priors = (counts + 1) / (counts.sum() + 2)
        if not counts.all():
            standard_normal = np.zeros(NUM_FEATURES), np.eye(NUM_FEATURES)
            return cls(*(Gaussian.of(prior, *standard_normal) for prior in priors))

        means, covariances = zip(*map(_mean_and_covariance, moments))
        pooled = np.average(covariances, axis=0, weights=counts)
        diagonal = np.diag(_mean_and_covariance(total_moments)[1].diagonal() + 1e-4)
        blended = ((1 - pooling) * cov + pooling * pooled for cov in covariances)
        regularised = ((1 - ridge) * cov + ridge * diagonal for cov in blended)
        return cls(*map(Gaussian.of, priors, means, regularised))

    def score(self, features: np.ndarray) -> np.ndarray:
        """Return the probability that each row of ``features`` comes from a good document."""
        return sigmoid(
            self.good.log_density(features) - self.poor.log_density(features)
        )


def extract_document_features(texts: pa.Array) -> np.ndarray:
    """Return `NUM_FEATURES` features per text: log lengths and arcsine square roots of ratios."""
    words = split_words(texts, WHITE_SPACE)
    word_counts = np.diff(words.bounds)
    text_idx = segment_ids(words.bounds)
    divisor = np.maximum(word_counts, 1)

    def average_over_words(vocab_values: pa.Array) -> np.ndarray:
        values = vocab_values.to_numpy(zero_copy_only=False).take(words.codes)
        return reduce_segments(values, words.bounds, dtype=np.int64) / divisor

    masks = (
        pc.match_substring_regex(words.vocabulary, regex)
        for regex in WORD_PATTERNS.values()
    )
    repeats_previous = (words.codes[1:] == words.codes[:-1]) & (
        text_idx[1:] == text_idx[:-1]
    )
    ratios = [
        *map(average_over_words, masks),
        pc.count_substring_regex(texts, r"\p{Lu}{2,}").to_numpy() / divisor,
        pc.count_substring(texts, "\n").to_numpy() / divisor,
        np.bincount(text_idx[1:][repeats_previous], minlength=len(texts)) / divisor,
        _count_repeated_ngrams(words, text_idx, 1) / divisor,
        _count_repeated_ngrams(words, text_idx, 3) / divisor,
    ]
    lengths = [word_counts, average_over_words(pc.utf8_length(words.vocabulary))]
    return np.column_stack(
        [*np.log1p(lengths), *np.arcsin(np.sqrt(np.minimum(ratios, 1)))]
    )


def fit_quality(
    examples: DataFrame, pooling: float = 0.25, ridge: float = 0.05
) -> QualityModel:
    """Fit on all rows with a ``label`` of 0 (poor) or 1 (good). Null ``text`` is treated as empty.

    ``pooling`` and ``ridge`` are the weights of the pooled covariance and of the diagonal. Rows
    are not deduplicated. If a class has no examples, all texts get the same score: the fraction
    of good examples, with add-one smoothing.
    """
    dim = NUM_FEATURES + 1

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, dim, dim))
        for batch in filter(len, batches):
            features = np.vstack(
                [
                    extract_document_features(texts)
                    for texts in iter_text_batches(batch["text"])
                ]
            )
            features, labels = (
                np.insert(features, 0, 1, axis=1),
                batch["label"].to_numpy(),
            )
            sums += [
                features[labels == label].T @ features[labels == label]
                for label in (0, 1)
            ]
        yield pa.record_batch({"cell": np.arange(sums.size), "total": sums.ravel()})

    text = make_valid_utf8(col("text").cast("string")).alias("text")
    labelled = examples.filter(col("label").isin(0, 1)).select(
        text, col("label").cast("int")
    )
    partial_sums = labelled.mapInArrow(sum_moments, "cell bigint, total double")
    moments = np.zeros((2, dim, dim))
    for cell, total in partial_sums.groupBy("cell").sum("total").collect():
        moments.flat[cell] = total
    return QualityModel.of(moments, pooling, ridge)


def quality_of(text: Column | str, model: QualityModel) -> Column:
    """Return a quality score from 0 to 1 for each full text. Null is scored as an empty string."""

    def score_quality(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(extract_document_features(texts)))

    return map_text_batches(score_quality, text, "double")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labels outside the held-out fold and score every document's quality."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = get_training_labels(read_table(spark, data_dir, "labels"), "quality")
    with scratch_scope():
        model = fit_quality(lookup_join(docs, labels, "doc_id"))
    scored = docs.select("doc_id", held_out(), quality_of("text", model).alias("score"))
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / moments[0, 0]
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)


def _count_repeated_ngrams(words: Words, text_idx: np.ndarray, n: int) -> np.ndarray:
    """Count the word n-grams in each text that already occurred earlier in that text."""
    count = max(len(text_idx) - n + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for offset in range(n):
        hashes = hashes * GOLDEN + words.codes[offset : offset + count].astype(
            np.uint64
        )
    shift = 63 - len(words.bounds).bit_length()
    keys = text_idx[:count] << shift | (mix64(hashes) >> np.uint64(64 - shift)).astype(
        np.int64
    )
    keys = np.sort(keys[text_idx[:count] == text_idx[n - 1 :]])
    runs = run_bounds(keys)
    return np.bincount(
        keys[runs[:-1]] >> shift, np.diff(runs) - 1, len(words.bounds) - 1
    )
