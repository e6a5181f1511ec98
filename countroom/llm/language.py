"""Language identification with bit-sliced Bloom filters.

Each language has a Bloom filter of its frequent character n-grams. All filters use the same hash
functions and are stored bit-sliced, one bit per language in every slot, so a few lookups and a
bitwise AND give the mask of all languages that contain an n-gram. A text's score for a language
is the fraction of its n-grams found in that filter, corrected for the filter's false positive
rate.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    make_valid_utf8,
    map_from_arrays,
    when,
    xxhash64,
)

from countroom.llm.arrays import to_struct_array, reduce_segments, run_bounds
from countroom.llm.corpus import deterministic_uniform, held_out, read_table
from countroom.llm.tasks import map_text_batches, iter_text_batches, share
from countroom.llm.words import NON_ALPHABETIC, Words, hash_char_ngrams, split_words
from countroom.scratch import materialize, scratch_scope

UNDETERMINED_LANGUAGE = "und"
# Short n-grams match any text in the same script, so only long ones reveal an unknown language.
SHORT_ORDERS, LONG_ORDERS = (1, 2), (3, 4, 5)
NGRAM_ORDERS = SHORT_ORDERS + LONG_ORDERS
NUM_PROBES = 3
SLOTS_PER_NGRAM = 8
MAX_LANGUAGES = 1024

# Hits on the long n-grams of a word are correlated, so this many count as one observation.
_LONG_NGRAMS_PER_WORD = 12


@dataclass(frozen=True)
class LanguageFilters:
    """Per-language Bloom filters. Bit ``i`` of every slot belongs to language ``i``.

    ``coverage`` is each filter's expected long n-gram hit rate on unseen text in its language.
    """

    languages: Sequence[str]
    slots: np.ndarray
    false_positive_rates: np.ndarray
    coverage: np.ndarray

    @classmethod
    def of(
        cls, ngrams: dict[str, np.ndarray], coverage: dict[str, float] | None = None
    ) -> "LanguageFilters":
        """Build filters from each language's n-gram hashes."""
        num_slots = (
            1
            << (
                SLOTS_PER_NGRAM * max(map(len, ngrams.values()), default=0)
            ).bit_length()
        )
        slots = np.zeros((num_slots, (len(ngrams) + 7) // 8), np.uint8)
        fp_rates = np.zeros(len(ngrams))
        for bit, hashes in enumerate(ngrams.values()):
            is_set = np.zeros(num_slots, bool)
            for indices in _iter_probe_slots(hashes, num_slots):
                is_set[indices] = True
            slots[is_set, bit // 8] |= 1 << bit % 8
            fp_rates[bit] = is_set.mean() ** NUM_PROBES
        coverage_rates = np.array([(coverage or {}).get(lang, 0.0) for lang in ngrams])
        return cls(list(ngrams), slots, fp_rates, coverage_rates)

    def masks(self, ngrams: np.ndarray) -> np.ndarray:
        """Return, for each n-gram, a bitmask of the languages whose filter contains it."""
        probed = [
            self.slots.take(indices, axis=0)
            for indices in _iter_probe_slots(ngrams, len(self.slots))
        ]
        return np.bitwise_and.reduce(probed)

    def identify(self, texts: pa.Array) -> pa.Array:
        """Return each text's best-matching language and its corrected n-gram hit rate."""
        best_langs, scores = self._best(split_words(texts, NON_ALPHABETIC))
        return self._named(best_langs, scores)

    def recognise(self, texts: pa.Array) -> pa.Array:
        """Like `identify`, but label texts in an unknown language `UNDETERMINED_LANGUAGE`.

        A text is rejected if its long n-gram hit rate is more than one standard error below half
        of its best language's ``coverage``. The margin makes the test more lenient for short
        texts. Each word is scored against its own best language, so a text may mix languages.
        """
        words = split_words(texts, NON_ALPHABETIC)
        best_langs, scores = self._best(words)
        ngram_counts, hits_by_lang = self._per_word(words, LONG_ORDERS)
        fp_rates = self.false_positive_rates
        corrected_hits = (
            (hits - rate * ngram_counts) / (1 - rate)
            for hits, rate in zip(hits_by_lang, fp_rates)
        )
        totals = _sum_per_text(ngram_counts, words)
        text_hits = _sum_per_text(
            reduce(np.maximum, corrected_hits, np.zeros(len(ngram_counts))), words
        )
        threshold = np.append(self.coverage, 0)[best_langs] / 2
        std_error = np.sqrt(
            threshold * (1 - threshold) * totals * _LONG_NGRAMS_PER_WORD
        )
        is_unknown = text_hits + std_error < threshold * totals
        best_langs[is_unknown], scores[is_unknown] = len(self.languages), 0
        return self._named(best_langs, scores)

    def _best(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        ngram_counts, hits_by_lang = self._per_word(words, NGRAM_ORDERS)
        totals = _sum_per_text(ngram_counts, words)
        best_langs = np.full(len(totals), len(self.languages))
        best_scores = np.full(len(totals), -np.inf)
        for bit, (hits, rate) in enumerate(
            zip(hits_by_lang, self.false_positive_rates)
        ):
            scores = (_sum_per_text(hits, words) / np.maximum(totals, 1) - rate) / (
                1 - rate
            )
            is_better = (scores > best_scores) & (totals > 0)
            best_langs[is_better], best_scores[is_better] = bit, scores[is_better]
        return best_langs, best_scores

    def _per_word(
        self, words: Words, orders: Sequence[int]
    ) -> tuple[np.ndarray, Iterator[np.ndarray]]:
        """Return each distinct word's n-gram count and its hit count in each filter."""
        has_letter = pc.match_substring_regex(words.vocabulary, r"\p{L}")
        letter_word_ids = np.flatnonzero(has_letter.to_numpy(zero_copy_only=False))
        ngrams, word_ids = hash_char_ngrams(
            words.vocabulary.take(letter_word_ids), orders
        )
        masks, word_ids = self.masks(ngrams), letter_word_ids[word_ids]

        def count_per_word(bits: np.ndarray | None) -> np.ndarray:
            return np.bincount(word_ids, bits, len(words.vocabulary))

        bits = range(len(self.languages))
        return count_per_word(None), (
            count_per_word(masks[:, bit // 8] >> bit % 8 & 1) for bit in bits
        )

    def _named(self, best_langs: np.ndarray, scores: np.ndarray) -> pa.Array:
        names = pa.array([*self.languages, UNDETERMINED_LANGUAGE], pa.string())
        return to_struct_array(lang=names.take(best_langs), score=scores.clip(0, 1))


def _sum_per_text(per_word: np.ndarray, words: Words) -> np.ndarray:
    return reduce_segments(per_word.take(words.codes), words.bounds, dtype=float)


def _iter_probe_slots(ngrams: np.ndarray, num_slots: int) -> Iterator[np.ndarray]:
    ngrams = ngrams.view(np.int64)
    stride = ngrams >> 32 | 1
    for probe in range(NUM_PROBES):
        yield (ngrams + probe * stride) & (num_slots - 1)


def fit_filters(
    examples: DataFrame,
    texts_per_language: int = 5_000,
    min_rate: float = 5e-6,
    min_rate_ratio: float = 0.25,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageFilters:
    """Fit filters on the rows of ``examples`` with non-null ``text`` and ``lang``.

    About ``texts_per_language`` distinct texts per language are sampled by hash. An n-gram is added
    to a language's filter if its relative frequency is at least ``min_rate``, which bounds the
    filter size, and at least ``min_rate_ratio`` times its highest frequency in any language, which
    excludes quoted foreign text. Languages are ordered by descending number of distinct texts, then
    by name; duplicate and null texts are ignored. The filters are broadcast, so more than
    ``max_languages`` languages raises ``ValueError``.

    Coverage is a leave-one-out estimate: the fraction of a language's long n-gram occurrences
    whose n-gram would still reach ``min_rate`` without that occurrence.
    """
    examples = examples.select(
        col("lang").cast("string"),
        make_valid_utf8(col("text").cast("string")).alias("text"),
    ).dropna()
    text_hashes = examples.select("lang", xxhash64("text")).distinct()
    text_counts = (
        text_hashes.groupBy("lang")
        .count()
        .sort(desc("count"), "lang")
        .take(max_languages + 1)
    )
    if len(text_counts) > max_languages:
        raise ValueError(
            f"The column lang has more than {max_languages} different values."
        )

    is_sampled = (
        deterministic_uniform("text") * _lookup_by_language(dict(text_counts))
        < texts_per_language
    )
    sample = examples.filter(is_sampled).distinct()
    counts = sample.mapInArrow(
        _count_ngrams, "lang string, gram bigint, is_long boolean, n double"
    )
    with scratch_scope():
        counts = materialize(
            counts.groupBy("lang", "gram", "is_long").agg(F.sum("n").alias("n"))
        )
        long_count = when(col("is_long"), col("n")).otherwise(0)
        lang_stats = counts.groupBy("lang").agg(F.sum("n"), F.sum(long_count)).collect()
        totals = {lang: total for lang, total, _ in lang_stats}
        leave_one_out = col("n") - 1
        is_covered = (leave_one_out > 0) & (
            leave_one_out >= min_rate * _lookup_by_language(totals)
        )
        rates = counts.withColumn("rate", col("n") / _lookup_by_language(totals))
        frequent_ngrams = (
            rates.filter(col("rate") >= min_rate)
            .withColumn("highest", F.max("rate").over(Window.partitionBy("gram")))
            .filter(col("rate") >= min_rate_ratio * col("highest"))
            .select(
                "lang", "gram", when(is_covered, long_count).otherwise(0).alias("known")
            )
            .toArrow()
        )
    by_lang = {
        lang: frequent_ngrams.filter(pc.field("lang") == lang)
        for lang, _ in text_counts
        if lang in totals
    }
    return LanguageFilters.of(
        {lang: ngrams["gram"].to_numpy() for lang, ngrams in by_lang.items()},
        {
            lang: by_lang[lang]["known"].to_numpy().sum() / max(long_total, 1)
            for lang, _, long_total in lang_stats
        },
    )


def _lookup_by_language(values: dict[str, float]) -> Column:
    map_keys = lit(list(values)).cast("array<string>")
    map_values = lit(list(values.values())).cast("array<double>")
    return map_from_arrays(map_keys, map_values)[col("lang")]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            for texts in iter_text_batches(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            ):
                words = split_words(texts, NON_ALPHABETIC)
                word_counts = np.bincount(words.codes)
                for orders in (SHORT_ORDERS, LONG_ORDERS):
                    ngrams, word_ids = hash_char_ngrams(words.vocabulary, orders)
                    sort_order = np.argsort(ngrams)
                    runs = run_bounds(ngrams[sort_order])
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(runs) - 1),
                            "gram": ngrams[sort_order[runs[:-1]]].view(np.int64),
                            "is_long": pa.repeat(orders == LONG_ORDERS, len(runs) - 1),
                            "n": reduce_segments(
                                word_counts[word_ids[sort_order]], runs, dtype=float
                            ),
                        }
                    )


def detect_language(text: Column | str, filters: LanguageFilters) -> Column:
    """Return a struct of each full text's ``lang`` and ``score``, its corrected n-gram hit rate.

    A text that is null or has no letters gets `UNDETERMINED_LANGUAGE` with score 0, as does every
    text if no languages were fitted. Ties go to the language with more training examples.
    """
    broadcast_filters = share(filters)

    def identify_language(texts: pa.Array) -> pa.Array:
        return broadcast_filters.value.identify(texts)

    return map_text_batches(identify_language, text, "lang string, score double")


def filter_by_language(
    docs: DataFrame,
    filters: LanguageFilters,
    languages: Sequence[str] | None = None,
    min_score: float = 0.2,
) -> DataFrame:
    """Return the rows, unchanged, whose ``text`` is in one of ``languages`` (default: all fitted).

    The language must score at least ``min_score``. Gibberish and unknown languages are dropped even
    when written in a known script; see `LanguageFilters.recognise`.
    """
    broadcast_filters = share(filters)
    allowed_languages = list(filters.languages if languages is None else languages)

    def is_allowed_language(texts: pa.Array) -> pa.Array:
        lang, score = broadcast_filters.value.recognise(texts).flatten()
        is_allowed = pc.is_in(lang, pa.array(allowed_languages, pa.string()))
        return pc.and_(is_allowed, pc.greater_equal(score, min_score))

    return docs.filter(map_text_batches(is_allowed_language, "text", "boolean"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language using filters fitted without the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    prediction = detect_language("text", fit_filters(docs.filter(~held_out())))
    return docs.select(
        "doc_id",
        held_out(),
        prediction["lang"].alias("lang_pred"),
        prediction["score"].alias("score"),
    )
