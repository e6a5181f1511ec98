"""Detect and collapse periodic runs (tandem repeats) in text using block convolution.

A *run* is a maximal span of words with smallest period q and length at least 2q. Its first q words
repeat at offset q, so they contain a full aligned block for any block size up to (q + 1) / 2.
The search therefore doubles the block size at each scale and performs two steps:

1. Seed: an exact convolution matches each block against the window two to four blocks ahead.
2. Extend: each match offset is a candidate period, extended word by word in both directions.

This covers every period up to half the text length in O(n log^2 n) time for n words. Each text is
processed whole by the task that reads it, so the job is a single scan with no shuffle.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    call_function,
    col,
    get,
    lit,
    printf,
    sha2,
    size,
    transform,
    when,
)

from countroom.llm.arrays import (
    GOLDEN,
    to_list_array,
    to_struct_array,
    sizes_to_bounds,
    segment_ids,
    run_bounds,
)
from countroom.llm.corpus import unique_column_name, with_text
from countroom.llm.ntt import occurrences
from countroom.llm.tasks import map_text_batches
from countroom.llm.words import WHITE_SPACE, Words, split_words

MIN_WORDS = 12

_RUNS_SCHEMA = (
    "n_words bigint, n_dropped bigint, "
    "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
)
# Approximate number of words per NTT batch, sized to fit in the CPU cache.
_TRANSFORM_WORDS = 2**16


class Runs(NamedTuple):
    """Parallel arrays of runs, sorted by ``start`` and then ``period``. ``end`` is exclusive."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray


def detect_periodic_runs(text: Column | str, min_words: int = MIN_WORDS) -> Column:
    """Return a struct column with the runs of at least ``min_words`` and the collapsed text.

    Words are split on ASCII whitespace and compared exactly. ``runs`` lists ``start`` (a zero-based
    word index), ``length`` and ``period``, sorted by start and then period; runs may overlap or
    nest. ``collapsed`` drops the words after the first period of each run and joins the rest with
    single spaces. ``n_dropped`` is the number of words removed out of ``n_words``.

    A text that is null or has no words yields no runs and collapses to an empty string.
    """

    def process_batch(texts: pa.Array) -> pa.Array:
        return _build_run_results(
            split_words(texts, WHITE_SPACE, fold_case=False), min_words
        )

    return map_text_batches(process_batch, text, _RUNS_SCHEMA)


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Collapse each run in ``text`` to a single period, keeping all rows and other columns.

    Null texts and texts without runs are unchanged, including whitespace. Rows are processed
    independently, so duplicate rows give duplicate results and empty input gives empty output.
    """
    temp_col = unique_column_name(docs, "found")
    result = col(temp_col)
    runs_df = docs.withColumn(temp_col, detect_periodic_runs("text", min_words))
    text = when(result["n_dropped"] > 0, result["collapsed"]).otherwise(col("text"))
    return with_text(runs_df, text).drop(temp_col)


def summarize_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return each row's run count, longest run, and digests of its runs and collapsed text.

    Ties for the longest run are broken by start and then period. Its four columns are null if
    there are no runs. ``exponent_milli`` is its length divided by its period, in thousandths.
    """
    runs = col("found.runs")
    longest_run = get(
        runs, array_position(runs["length"], array_max(runs["length"])) - 1
    )
    run_lines = transform(
        runs, lambda run: printf(lit("%s,%s,%s\n"), *_run_fields(run))
    )
    start, length, period = _run_fields(longest_run)
    return docs.select(
        "doc_id", detect_periodic_runs("text", min_words).alias("found")
    ).select(
        "doc_id",
        size(runs).cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        call_function("div", 1000 * length, period).alias("exponent_milli"),
        sha2(array_join(run_lines, ""), 256).alias("runs_sha256"),
        sha2("found.collapsed", 256).alias("collapsed_sha256"),
        "found.n_words",
        "found.n_dropped",
    )


def find_runs(
    codes: np.ndarray, bounds: np.ndarray, min_words: int = MIN_WORDS
) -> Runs:
    """Find runs in each sequence ``codes[bounds[i]:bounds[i + 1]]``. Codes must be non-negative."""
    # Unique sentinels around each sequence stop comparisons at its boundaries.
    sentinel_positions = bounds + np.arange(len(bounds))
    sentinels = codes.max(initial=0) + 1 + np.arange(len(bounds))
    symbols = np.insert(codes, bounds, sentinels)

    # Every run has at least this many consecutive words that repeat one period later.
    min_match_length = max((min_words + 1) // 2, 1)
    lower_bounds = _period_lower_bounds(symbols, min_match_length)
    runs = Runs(*np.zeros((3, 0), np.int64))
    block_size = 1
    min_period = 1
    while 2 * min_period <= np.diff(bounds).max(initial=0):
        # Skip this scale if every match is guaranteed to contain a block of the next size.
        if 4 * block_size - 1 > min_match_length:
            periods = range(min_period, 4 * block_size - 1)
            block_starts = block_size * np.flatnonzero(lower_bounds < periods.stop)
            seeds = _find_seeds(
                symbols, sentinel_positions, block_starts, block_size, periods
            )
            runs = _merge_runs(
                runs, _extend_seeds(symbols, *seeds, block_size, runs), min_words
            )
            min_period = periods.stop
        block_size = 2 * block_size
        lower_bounds = np.maximum(lower_bounds[:-1:2], lower_bounds[1::2])

    sentinels_before = np.searchsorted(sentinel_positions, runs.start)
    return Runs(runs.start - sentinels_before, runs.end - sentinels_before, runs.period)


def _run_fields(run: Column) -> list[Column]:
    return [run[name] for name in ("start", "length", "period")]


def _build_run_results(words: Words, min_words: int) -> pa.Array:
    runs = find_runs(words.codes, words.bounds, min_words)
    n_bins = len(words.codes) + 1
    start_counts, end_counts = (
        np.bincount(pos, None, n_bins) for pos in (runs.start + runs.period, runs.end)
    )
    keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
    kept_bounds = sizes_to_bounds(keep_mask)[words.bounds]
    kept_words = to_list_array(
        words.vocabulary.take(words.codes[keep_mask]).cast(pa.string()), kept_bounds
    )

    run_offsets = np.searchsorted(runs.start, words.bounds)
    start = runs.start - words.bounds[segment_ids(run_offsets)]
    run_structs = to_struct_array(
        start=start, length=runs.end - runs.start, period=runs.period
    )
    return to_struct_array(
        n_words=np.diff(words.bounds),
        n_dropped=np.diff(words.bounds - kept_bounds),
        runs=to_list_array(run_structs, run_offsets),
        collapsed=pc.binary_join(kept_words, " "),
    )


def _period_lower_bounds(symbols: np.ndarray, min_match_length: int) -> np.ndarray:
    """Return a per-word lower bound on the period of any ``min_match_length`` repeat covering it.

    The bounds prune blocks that cannot be part of a run (nearly all blocks in prose) before the
    convolution. N-grams are compared by hash; a collision only lowers a bound, so no run is missed.
    """
    n_symbols = len(symbols)
    ngram_size = min(min_match_length, 8, len(symbols))
    hashes = np.zeros(n_symbols - ngram_size + 1, np.uint64)
    for offset in range(ngram_size):
        hashes += symbols[offset : offset + len(hashes)].astype(np.uint64)
        hashes *= GOLDEN
    pos_bits = np.uint64(n_symbols.bit_length())
    keys = np.sort(
        hashes >> pos_bits << pos_bits | np.arange(len(hashes), dtype=np.uint64)
    )
    repeat_idx = np.flatnonzero(keys[1:] >> pos_bits == keys[:-1] >> pos_bits)
    pos = (keys[repeat_idx] - (keys[repeat_idx] >> pos_bits << pos_bits)).astype(
        np.int64
    )
    distance = (keys[repeat_idx + 1] - keys[repeat_idx]).astype(np.int64)

    lower_bounds = np.full(n_symbols, np.iinfo(np.int64).max)
    for offset in range(ngram_size):
        lower_bounds[pos + offset] = np.minimum(lower_bounds[pos + offset], distance)
    return lower_bounds


def _find_seeds(
    symbols: np.ndarray,
    sentinel_positions: np.ndarray,
    starts: np.ndarray,
    block_size: int,
    periods: range,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block starts and ``periods`` at which blocks repeat within their own text."""
    max_period = (
        sentinel_positions[np.searchsorted(sentinel_positions, starts)]
        - starts
        - block_size
    )
    starts = starts[max_period >= periods.start]
    max_period = max_period[max_period >= periods.start]
    window_offsets = np.arange(1 << (len(periods) + block_size - 2).bit_length())[
        :, None
    ]
    matches = [np.zeros((2, 0), np.int64)]
    batch_size = max(_TRANSFORM_WORDS // len(window_offsets), 1)
    for batch_offset in range(0, len(starts), batch_size):
        batch = starts[batch_offset : batch_offset + batch_size]
        windows = symbols.take(batch + periods.start + window_offsets, mode="clip")
        is_match = occurrences(symbols[batch + window_offsets[:block_size]], windows)
        shift, block_idx = np.nonzero(is_match[: len(periods)])
        matches.append(np.stack([batch_offset + block_idx, periods.start + shift]))
    block_idx, period = np.concatenate(matches, axis=1)
    in_bounds = period <= max_period[block_idx]
    return starts[block_idx[in_bounds]], period[in_bounds]


def _extend_seeds(
    symbols: np.ndarray,
    block_starts: np.ndarray,
    period: np.ndarray,
    block_size: int,
    known_runs: Runs,
) -> Runs:
    """Extend each seed to the maximal span with its period. Adjacent seeds are extended once.

    A block that is itself periodic matches at many offsets. In that case the block and its copy
    each lie in a run from an earlier scale and match as far as both runs extend, so that range is
    not compared again. If both lie in the same run, the seed is redundant and is skipped.
    """
    low = block_starts
    high = block_starts + block_size
    is_reusable = (2 * known_runs.period <= block_size) & (
        known_runs.end - known_runs.start >= block_size
    )
    starts = np.append(-1, known_runs.start[is_reusable])
    ends = np.append(-1, known_runs.end[is_reusable])
    block_run, copy_run = (
        np.searchsorted(starts, pos, "right") - 1
        for pos in (block_starts, block_starts + period)
    )
    in_run = (high <= ends[block_run]) & (high + period <= ends[copy_run])
    low = np.where(
        in_run, np.maximum(starts[block_run], starts[copy_run] - period), low
    )
    high = np.where(in_run, np.minimum(ends[block_run], ends[copy_run] - period), high)

    seed_idx = np.flatnonzero(~in_run | (block_run != copy_run))
    seed_idx = seed_idx[np.lexsort((block_starts[seed_idx], period[seed_idx]))]
    chain_bounds = run_bounds(
        period[seed_idx], block_starts[seed_idx] - block_size * np.arange(len(seed_idx))
    )
    first_seed = seed_idx[chain_bounds[:-1]]
    last_seed = seed_idx[chain_bounds[1:] - 1]
    period = period[first_seed]
    start = _first_mismatch(symbols, low[first_seed] - 1, period, -1) + 1
    return Runs(
        start, _first_mismatch(symbols, high[last_seed], period, 1) + period, period
    )


def _first_mismatch(
    symbols: np.ndarray, positions: np.ndarray, period: np.ndarray, direction: int
) -> np.ndarray:
    """Find the first word from each position that differs from the word one period later.

    Uses an exponential search in the given ``direction``.
    """
    positions, active_idx, stride = positions.copy(), np.arange(len(positions)), 1
    while len(active_idx):
        probes = positions[active_idx, None] + direction * np.arange(stride)
        current, shifted = (
            symbols.take(pos, mode="clip")
            for pos in (probes, probes + period[active_idx, None])
        )
        n_matched = np.logical_and.accumulate(current == shifted, axis=1).sum(axis=1)
        positions[active_idx] += direction * n_matched
        active_idx, stride = active_idx[n_matched == stride], 2 * stride
    return positions


def _merge_runs(known_runs: Runs, candidates: Runs, min_words: int) -> Runs:
    """Merge in candidates that are long enough, keeping the smallest period for duplicate spans."""
    start, end, period = map(np.concatenate, zip(known_runs, candidates))
    keep_idx = np.flatnonzero(end - start >= np.maximum(2 * period, min_words))
    keep_idx = keep_idx[np.lexsort((period[keep_idx], end[keep_idx], start[keep_idx]))]
    keep_idx = keep_idx[run_bounds(start[keep_idx], end[keep_idx])[:-1]]
    keep_idx = keep_idx[np.lexsort((period[keep_idx], start[keep_idx]))]
    return Runs(start[keep_idx], end[keep_idx], period[keep_idx])
