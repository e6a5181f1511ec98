"""A toxicity classifier trained by positive-unlabelled (PU) learning on confirmed toxic texts.

Unlabelled text is a mix of both classes with a known fraction ``prior`` of toxic texts, so the risk
on clean text can be estimated without any clean labels: it is the risk of classifying unlabelled
texts as clean, minus ``prior`` times that of classifying toxic ones as clean. A flexible model can
drive this estimate below zero by overfitting. Whenever that happens, training takes a gradient
ascent step on it instead (Kiryo, Niu, du Plessis and Sugiyama, 2017).

The model is linear in character n-gram densities, hashed into a fixed-width feature vector. N-grams
are extracted at every position, so it generalises to unseen inflections, compounds and scripts
without spaces. Weights are non-negative, so polite n-grams cannot cancel out toxic ones.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, xxhash64

from countroom.llm.arrays import (
    to_list_array,
    to_struct_array,
    sizes_to_bounds,
    segment_ids,
    concat_ranges,
    run_bounds,
    sigmoid,
)
from countroom.llm.corpus import (
    deterministic_uniform,
    held_out,
    read_table,
    get_training_labels,
)
from countroom.llm.joins import lookup_join
from countroom.llm.tasks import map_text_batches, iter_text_batches, share
from countroom.llm.words import (
    NON_ALPHABETIC,
    hash_char_ngrams,
    split_words,
    hash_prefixes,
)
from countroom.scratch import materialize, scratch_scope

THRESHOLD = 0.5
NUM_FEATURES = 2**24
NGRAM_ORDERS = range(2, 6)
# Longer n-grams are also extracted at the start of each word, to capture its stem.
STEM_LENGTHS = range(5, 11)

# Densities are per this many bytes of words. It is also added to each text's length for smoothing.
_SPAN_BYTES = 600
# A text's full feature vector is on the order of a hundred times its size, so keep batches small.
_GRADIENT_BYTES = 256 * 1024


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    About ``positives`` toxic and ``unlabelled`` other texts are sampled by hash, which bounds the
    size of the collected training matrix. A feature is selected only if increasing its weight
    lowers the risk and at least ``min_support`` toxic texts contain its n-gram. There is no limit
    on the number of selected features.
    """

    positives: int = 5_000
    unlabelled: int = 10_000
    min_support: int = 3
    steps: int = 400
    step_size: float = 0.1
    weight_decay: float = 5e-4


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model with ``weights`` for the sorted feature indices in ``columns``."""

    columns: np.ndarray
    weights: np.ndarray
    bias: float

    @cached_property
    def is_used(self) -> np.ndarray:
        """Boolean mask over all features, true for those in ``columns``."""
        mask = np.zeros(NUM_FEATURES, bool)
        mask[self.columns] = True
        return mask

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return a toxicity score from 0 to 1 for each text."""
        text_idx, feature_idx, density = compute_ngram_densities(texts, self.is_used)
        contributions = (
            self.weights[np.searchsorted(self.columns, feature_idx)] * density
        )
        return sigmoid(self.bias + np.bincount(text_idx, contributions, len(texts)))


def compute_ngram_densities(
    texts: pa.Array, feature_mask: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return (text index, feature index, log-scaled density) arrays, optionally masked."""
    words = split_words(texts, NON_ALPHABETIC)
    hashed_ngrams = hash_char_ngrams(words.vocabulary, NGRAM_ORDERS), hash_prefixes(
        words.vocabulary, STEM_LENGTHS
    )
    hashes, word_idx = map(np.concatenate, zip(*hashed_ngrams))
    feature_idx = hashes.view(np.int64) & (NUM_FEATURES - 1)
    selected = slice(None) if feature_mask is None else feature_mask[feature_idx]
    word_idx, feature_idx = np.divmod(
        np.sort(word_idx[selected] * NUM_FEATURES + feature_idx[selected]), NUM_FEATURES
    )
    ngrams_per_word = np.bincount(word_idx, minlength=len(words.vocabulary))

    # Expand each distinct word in a text into its n-grams only once.
    text_word_keys, term_freqs = np.unique(
        segment_ids(words.bounds) << 32 | words.codes, return_counts=True
    )
    text_idx, word_idx = np.divmod(text_word_keys, 1 << 32)
    sizes = ngrams_per_word[word_idx]
    flat_idx = (
        np.repeat(text_idx * NUM_FEATURES, sizes)
        + feature_idx[concat_ranges(sizes_to_bounds(ngrams_per_word)[word_idx], sizes)]
    )
    order = np.argsort(flat_idx)
    runs = run_bounds(flat_idx[order])
    counts = np.diff(sizes_to_bounds(np.repeat(term_freqs, sizes)[order])[runs])
    text_idx, feature_idx = np.divmod(flat_idx[order[runs[:-1]]], NUM_FEATURES)
    lengths = np.diff(sizes_to_bounds(words.ends - words.starts)[words.bounds])
    return (
        text_idx,
        feature_idx,
        np.log1p(counts * _SPAN_BYTES / (lengths[text_idx] + _SPAN_BYTES)),
    )


def fit_toxicity(
    toxic_df: DataFrame,
    unlabelled_df: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit on the ``text`` of both inputs. ``prior`` is the toxic fraction of ``unlabelled_df``.

    Null texts are dropped and the rest deduplicated; ``prior`` must be computed the same way. If
    either input is empty, or no n-gram lowers the risk, every text gets the score ``prior``.
    """
    if not 0 < prior < 1:
        raise ValueError("The prior must lie strictly between 0 and 1.")

    baseline_model = ToxicityModel(
        np.zeros(0, int), np.zeros(0), float(np.log(prior / (1 - prior)))
    )
    sample = _sample_distinct_texts(toxic_df, config.positives, True).union(
        _sample_distinct_texts(unlabelled_df, config.unlabelled, False)
    )
    with scratch_scope():
        num_partitions = sample.sparkSession.sparkContext.defaultParallelism
        sample = materialize(sample.repartition(num_partitions, "text"))
        class_counts = dict(sample.groupBy("toxic").count().collect())
        if len(class_counts) < 2:
            return baseline_model
        selected_features = _select_features_by_gradient(
            sample, class_counts, prior, config.min_support
        )
        if not len(selected_features):
            return baseline_model
        is_toxic, vectors = _collect_feature_vectors(sample, selected_features)

    feature_idx, density = (field.to_numpy() for field in vectors.flatten().flatten())
    row_idx = vectors.value_parent_indices().to_numpy()
    feature_idx = np.searchsorted(selected_features, feature_idx)
    params = minimise_risk(row_idx, feature_idx, density, is_toxic, prior, config)
    return ToxicityModel(selected_features, params[:-1], float(params[-1]))


def minimise_risk(
    row_idx: np.ndarray,
    feature_idx: np.ndarray,
    values: np.ndarray,
    is_positive: np.ndarray,
    prior: float,
    config: TrainingConfig,
) -> np.ndarray:
    """Minimise the non-negative sigmoid risk with Adam, given a sparse matrix in COO format.

    Returns the weights followed by the bias.
    """
    pos_weights = prior * is_positive / is_positive.sum()
    neg_weights = ~is_positive / (~is_positive).sum() - pos_weights
    # Features that occur in few positive rows overfit most easily, so they get the most decay.
    decay_rate = config.weight_decay / np.bincount(
        feature_idx, is_positive[row_idx]
    ).clip(min=1)
    params = np.zeros(feature_idx.max() + 2)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, config.steps + 1):
        score = sigmoid(
            params[-1]
            + np.bincount(row_idx, params[feature_idx] * values, len(is_positive))
        )
        is_overfitting = neg_weights @ score < 0
        logit_grad = (
            score
            * (1 - score)
            * (-neg_weights if is_overfitting else neg_weights - pos_weights)
        )
        decay = decay_rate * params[:-1]
        gradient = np.append(
            np.bincount(feature_idx, logit_grad[row_idx] * values) + decay,
            logit_grad.sum(),
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        denominator = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
        params -= config.step_size * first_moment / (1 - 0.9**step) / denominator
        params[:-1] = params[:-1].clip(min=0)
    return params


def toxicity_of(text: Column | str, model: ToxicityModel) -> Column:
    """Return a toxicity score for each full text. Null and empty texts get the bias-only score."""
    broadcast_model = share(model)

    def score_toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.score(texts))

    return map_text_batches(score_toxicity, text, "double")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the documents outside the held-out fold and score every document's toxicity.

    Clean labels are used only to estimate the class prior.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = get_training_labels(read_table(spark, data_dir, "labels"), "toxic")
    with scratch_scope():
        prior = _estimate_toxic_prior(docs, labels)
        toxic_df = lookup_join(docs, labels.filter(col("label") == 1), "doc_id", "semi")
        model = fit_toxicity(toxic_df, docs.filter(~held_out()), prior)
    scored = docs.select(
        "doc_id", held_out(), toxicity_of("text", model).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def _estimate_toxic_prior(docs: DataFrame, labels: DataFrame) -> float:
    """Return the smoothed toxic fraction of distinct labelled texts. Conflicts resolve to toxic."""
    text_hashes = docs.dropna(subset="text").select(
        "doc_id", xxhash64("text").alias("text")
    )
    labelled = lookup_join(text_hashes, labels, "doc_id")
    deduped = labelled.groupBy("text").agg(F.max("label").alias("label"))
    return deduped.agg((count_if(col("label") == 1) + 0.5) / (count("*") + 2)).first()[
        0
    ]


def _sample_distinct_texts(
    docs: DataFrame, sample_size: int, is_toxic: bool
) -> DataFrame:
    """Sample about ``sample_size`` distinct texts, regardless of how many duplicates each has."""
    texts = docs.select(
        col("text").cast("string"), lit(is_toxic).alias("toxic")
    ).dropna()
    num_distinct = texts.select(xxhash64("text")).distinct().count()
    return texts.filter(
        deterministic_uniform("text") * num_distinct < sample_size
    ).distinct()


def _select_features_by_gradient(
    sample: DataFrame, class_counts: dict[bool, int], prior: float, min_support: int
) -> np.ndarray:
    """Return the features that meet ``min_support`` and have a negative risk gradient at zero.

    Spark computes this one gradient over all features, so only selected ones need to be collected.
    """
    class_weights = {
        True: 2 * prior / class_counts[True],
        False: -1 / class_counts[False],
    }

    def sum_negative_gradients(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for is_toxic, weight in class_weights.items():
                class_texts = batch["text"].filter(pc.equal(batch["toxic"], is_toxic))
                for texts in iter_text_batches(class_texts, _GRADIENT_BYTES):
                    _, feature_idx, density = compute_ngram_densities(texts)
                    contributions = pa.table(
                        {"column": feature_idx, "fall": weight * density}
                    )
                    aggs = [("fall", "sum"), ("fall", "count")]
                    yield from contributions.group_by("column", False).aggregate(
                        aggs
                    ).to_batches()

    partial_sums = sample.mapInArrow(
        sum_negative_gradients, "column bigint, fall_sum double, fall_count bigint"
    )
    support = F.sum(when(col("fall_sum") > 0, col("fall_count")))
    is_selected = (F.sum("fall_sum") > 0) & (support >= min_support)
    selected = (
        partial_sums.groupBy("column")
        .agg(is_selected.alias("descends"))
        .filter("descends")
    )
    return np.sort(selected.toArrow()["column"].to_numpy())


def _collect_feature_vectors(
    sample: DataFrame, selected_features: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Collect each text's label and sparse vector, in an order independent of partitioning."""
    broadcast_model = share(
        ToxicityModel(selected_features, np.zeros(len(selected_features)), 0.0)
    )

    def vectorise_texts(texts: pa.Array) -> pa.Array:
        text_idx, feature_idx, density = compute_ngram_densities(
            texts, broadcast_model.value.is_used
        )
        entries = to_struct_array(
            column=feature_idx.astype(np.int32), density=density.astype(np.float32)
        )
        return to_list_array(
            entries, np.searchsorted(text_idx, np.arange(len(texts) + 1))
        )

    vector_col = map_text_batches(
        vectorise_texts, "text", "array<struct<column: int, density: float>>"
    )
    examples = sample.select(
        xxhash64("toxic", "text").alias("example"), "toxic", vector_col
    )
    _, is_toxic, vectors = examples.toArrow().sort_by("example").columns
    return is_toxic.to_numpy(), vectors.combine_chunks()
