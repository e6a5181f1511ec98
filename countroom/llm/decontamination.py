"""Find benchmark passages in training text, and remove them or the documents that contain them.

Every window of consecutive benchmark words (n-gram) is added to a broadcast hash set. Each task
applies the same sliding-window hash to its documents and verifies every hit word by word, so
documents are not shuffled and hash collisions cannot cause false positives. Words are runs of
ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_sort,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sha2,
    size,
    struct,
    xxhash64,
)

from countroom.llm.arrays import (
    GOLDEN,
    to_list_array,
    to_struct_array,
    distinct,
    concat_ranges,
    run_bounds,
)
from countroom.llm.corpus import read_table, unique_column_name, with_text
from countroom.llm.joins import lookup_join
from countroom.llm.spans import remove_overlaps, replace_spans
from countroom.llm.tasks import map_text_batches, share
from countroom.llm.words import NON_ALPHANUMERIC, Words, concat_utf8, split_words
from countroom.scratch import materialize

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD_PERCENT = 5
BROADCAST_TEXT_BYTES = 16 * 1024 * 1024

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_OVERLAP_SCHEMA = f"n_words bigint, item_ids array<string>, word_spans {_SPANS_TYPE}, spans {_SPANS_TYPE}"


class _WindowSet:
    """The distinct benchmark windows of one length, sorted by hash and mapped to their items."""

    def __init__(
        self, codes: np.ndarray, starts: np.ndarray, items: np.ndarray, length: int
    ):
        self._codes, self.length = codes, length
        # A hash collision between distinct windows would lose one, so retry with a new multiplier.
        for attempt in count():
            self._multiplier = GOLDEN + np.uint64(2 * attempt)
            hashes = self._roll(codes)[starts]
            order = np.argsort(hashes)
            self._bounds = run_bounds(hashes[order])
            unique_indices = order[self._bounds[:-1]]
            self._hashes = hashes[unique_indices]
            self._starts = starts[unique_indices]
            self._items = items[order]
            if self._verify(codes, starts, np.searchsorted(self._hashes, hashes)).all():
                break
        bits = (8 * len(unique_indices)).bit_length()
        self._shift = np.uint64(64 - bits)
        self._slots = np.zeros(1 << bits, bool)
        self._slots[self._hashes >> self._shift] = True

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and window index of each match in ``codes``."""
        hashes = self._roll(codes)
        starts = np.flatnonzero(self._slots[(hashes >> self._shift).view(np.int64)])
        windows = np.searchsorted(self._hashes, hashes[starts]) % len(self._hashes)
        is_hit = self._hashes[windows] == hashes[starts]
        starts, windows = starts[is_hit], windows[is_hit]
        is_verified = self._verify(codes, starts, windows)
        return starts[is_verified], windows[is_verified]

    def items_of(self, windows: np.ndarray) -> np.ndarray:
        """Return the indices of the benchmark items that contain any of ``windows``."""
        windows = distinct(windows)
        starts = self._bounds[windows]
        return distinct(
            self._items[concat_ranges(starts, self._bounds[windows + 1] - starts)]
        )

    def _roll(self, codes: np.ndarray) -> np.ndarray:
        hashes = np.zeros(max(0, len(codes) - self.length + 1), np.uint64)
        for offset in range(self.length):
            hashes += codes[offset : offset + len(hashes)]
            hashes *= self._multiplier
        return hashes

    def _verify(
        self, codes: np.ndarray, starts: np.ndarray, windows: np.ndarray
    ) -> np.ndarray:
        is_match = np.ones(len(starts), bool)
        benchmark_starts = self._starts[windows]
        for offset in range(self.length):
            is_match &= codes[starts + offset] == self._codes[benchmark_starts + offset]
        return is_match


class BenchmarkIndex:
    """An index of benchmark word windows. An item shorter than a window is indexed whole."""

    def __init__(self, items: pa.Table, window_words: int) -> None:
        self._item_ids = items["item_id"].to_pylist()
        words = split_words(items["text"].combine_chunks(), NON_ALPHANUMERIC)
        self._code_of = dict(zip(words.vocabulary.to_pylist(), count(1)))
        codes = words.codes.astype(np.uint64) + np.uint64(1)
        word_counts = np.diff(words.bounds)
        lengths = np.minimum(word_counts, window_words)
        self._sets = []
        for length in distinct(lengths[lengths > 0]).tolist():
            item_indices = np.flatnonzero(lengths == length)
            window_counts = word_counts[item_indices] - length + 1
            starts = concat_ranges(words.bounds[item_indices], window_counts)
            self._sets.append(
                _WindowSet(
                    codes, starts, np.repeat(item_indices, window_counts), length
                )
            )

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return each text's word count, matching benchmark items and matched spans."""
        words = split_words(texts, NON_ALPHANUMERIC)
        is_hit = np.zeros(len(words.codes), bool)
        matched_items = defaultdict(set)
        for window_set, text_idx, starts, matches in self._occurrences(words):
            for offset in range(window_set.length):
                is_hit[starts + offset] = True
            matched_items[text_idx].update(
                self._item_ids[item] for item in window_set.items_of(matches)
            )

        hits = np.flatnonzero(is_hit)
        hit_text_idx = np.searchsorted(words.bounds, hits, "right") - 1
        runs = run_bounds(hits - np.arange(len(hits)), hit_text_idx)
        first = hits[runs[:-1]]
        last = hits[runs[1:] - 1]
        text_idx = hit_text_idx[runs[:-1]]
        span_bounds = np.searchsorted(text_idx, np.arange(len(texts) + 1))
        start, end = _to_code_point_offsets(
            texts, text_idx, words.starts[first], words.ends[last]
        )
        word_spans = to_struct_array(
            start=first - words.bounds[text_idx], end=last + 1 - words.bounds[text_idx]
        )
        item_ids = [sorted(matched_items.get(row, ())) for row in range(len(texts))]
        return to_struct_array(
            n_words=np.diff(words.bounds),
            item_ids=pa.array(item_ids, pa.list_(pa.string())),
            word_spans=to_list_array(word_spans, span_bounds),
            spans=to_list_array(to_struct_array(start=start, end=end), span_bounds),
        )

    def _occurrences(self, words: Words) -> Iterator[tuple]:
        benchmark_codes = [
            self._code_of.get(word, 0) for word in words.vocabulary.to_pylist()
        ]
        codes = np.array(benchmark_codes, np.uint64)[words.codes]
        for window_set in self._sets:
            starts, matches = window_set.find(codes)
            text_idx = np.searchsorted(words.bounds, starts, "right") - 1
            in_bounds = starts + window_set.length <= words.bounds[text_idx + 1]
            text_idx = text_idx[in_bounds]
            starts = starts[in_bounds]
            matches = matches[in_bounds]
            bounds = run_bounds(text_idx)
            for low, high in zip(bounds[:-1], bounds[1:]):
                yield window_set, int(text_idx[low]), starts[low:high], matches[
                    low:high
                ]


def _to_code_point_offsets(
    texts: pa.Array, text: np.ndarray, *offsets: np.ndarray
) -> list[np.ndarray]:
    """Convert byte offsets in the concatenated texts to code point offsets within each ``text``."""
    data, bounds = concat_utf8(texts)
    continuation_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 == 0x80)
    text_starts, *positions = (
        offset - np.searchsorted(continuation_offsets, offset)
        for offset in (bounds[text], *offsets)
    )
    return [position - text_starts for position in positions]


def find_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    column: str = "overlap",
    window_words: int = WINDOW_WORDS,
    percent: int = CONTAMINATION_THRESHOLD_PERCENT,
    broadcast_bytes: int = BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Add or replace ``column``, a struct describing how each ``text`` overlaps the benchmark.

    Its fields are ``n_words``, ``n_hit`` (words covered by a matching window), ``item_ids``
    (sorted strings), ``spans`` (runs of matched words, as code point offsets) and ``contaminated``
    (at least one word, and at least ``percent`` percent of the words, matched).

    The benchmark's size is computed first. If it exceeds ``broadcast_bytes``, it is split into
    shards of about that size and the corpus is scanned once per shard, with identical results.
    Only the scan results of matching texts are materialized in between, never the texts.

    Null and empty texts have no words, in both inputs. Items that share an ``item_id`` count as
    one, and a null ID is treated as the empty string. Each document row produces one output row,
    so empty input gives empty output.
    """
    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    text = make_valid_utf8(col("text").cast("string")).alias("text")
    items = benchmark.select(item_id, text).dropna().distinct()
    total_bytes = items.agg(
        F.sum(octet_length("text") + octet_length("item_id"))
    ).first()[0]
    n_shards = math.ceil((total_bytes or 1) / broadcast_bytes)

    def scan_shard(shard: int) -> Column:
        shard_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard
        )
        return _scan(BenchmarkIndex(shard_items.toArrow(), window_words))

    docs = docs.withColumn(column, scan_shard(0))
    if n_shards > 1:
        docs = _merge_scan_results(docs, column, map(scan_shard, range(1, n_shards)))

    overlap = col(column)
    zero = lit(0).cast("long")
    n_hit = aggregate(
        overlap.word_spans, zero, lambda acc, span: acc + span.end - span.start
    )
    summary = struct(
        overlap.n_words.alias("n_words"),
        n_hit.alias("n_hit"),
        overlap.item_ids.alias("item_ids"),
        overlap.spans.alias("spans"),
        ((n_hit > 0) & (100 * n_hit >= percent * overlap.n_words)).alias(
            "contaminated"
        ),
    )
    return docs.withColumn(column, summary)


def _scan(index: BenchmarkIndex) -> Column:
    broadcast_index = share(index)

    def scan_for_windows(texts: pa.Array) -> pa.Array:
        return broadcast_index.value.scan(texts)

    return map_text_batches(scan_for_windows, "text", _OVERLAP_SCHEMA)


def _merge_scan_results(
    docs: DataFrame, column: str, scans: Iterable[Column]
) -> DataFrame:
    """Merge the results of additional ``scans`` into ``column``, joining on the text's digest."""
    join_key = unique_column_name(docs, "digest")
    extra_col = unique_column_name(docs, "further")
    keyed_docs = docs.withColumn(join_key, sha2(col("text").cast("string"), 256))
    scan_results = (
        keyed_docs.select(join_key, scan.alias(extra_col)) for scan in scans
    )
    hits = [
        materialize(df.filter(size(col(extra_col).spans) > 0)) for df in scan_results
    ]
    hits_by_digest = (
        reduce(DataFrame.union, hits)
        .groupBy(join_key)
        .agg(collect_set(extra_col).alias(extra_col))
    )

    def flatten_field(name: str) -> Column:
        return flatten(coalesce(col(extra_col)[name], array()))

    entries = size(flatten_field("spans")) + size(flatten_field("item_ids"))
    first_scan = col(column)
    spread_by = "doc_id" if "doc_id" in docs.columns else None
    joined = lookup_join(
        keyed_docs, hits_by_digest, join_key, "left", entries, spread_by
    )
    merged = struct(
        first_scan.n_words.alias("n_words"),
        array_sort(array_union(first_scan.item_ids, flatten_field("item_ids"))).alias(
            "item_ids"
        ),
        remove_overlaps(
            concat(first_scan.word_spans, flatten_field("word_spans"))
        ).alias("word_spans"),
        remove_overlaps(concat(first_scan.spans, flatten_field("spans"))).alias(
            "spans"
        ),
    )
    return joined.withColumn(column, merged).drop(join_key, extra_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the documents that `find_overlap` flags as contaminated, leaving the rest unchanged."""
    overlap_col = unique_column_name(docs, "overlap")
    annotated_docs = find_overlap(docs, benchmark, overlap_col, **options)
    return annotated_docs.filter(~col(overlap_col).contaminated).drop(overlap_col)


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Remove the spans matched by `find_overlap` from each document. Null texts stay null."""
    overlap_col = unique_column_name(docs, "overlap")
    annotated_docs = find_overlap(docs, benchmark, overlap_col, **options)
    cleaned_text = replace_spans(
        col("text"), col(overlap_col).spans, lambda span: lit("")
    )
    return with_text(annotated_docs, cleaned_text).drop(overlap_col)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's benchmark overlap: matched words, items and contamination flag."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_overlap(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        size("overlap.item_ids").cast("long").alias("n_items"),
        sha2(array_join("overlap.item_ids", ","), 256).alias("items_sha256"),
        "overlap.contaminated",
    )
