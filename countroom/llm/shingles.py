"""Word shingle sets, stored as sorted 64-bit hashes and compared by exact Jaccard similarity."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from countroom.llm.arrays import (
    GOLDEN,
    sizes_to_bounds,
    segment_ids,
    concat_ranges,
    run_bounds,
    mix64,
)
from countroom.llm.words import WHITE_SPACE, split_words

_MAX_MATRIX_CELLS = 4_000_000


@dataclass(frozen=True)
class ShingleSimilarity:
    """Near-duplicate criterion: shingle sets with a Jaccard similarity of at least ``percent``.

    A shingle is ``words`` consecutive words, or the entire text if it is shorter. Words are split
    on ASCII whitespace, and A to Z are lowercased.
    """

    words: int = 5
    percent: int = 75

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes, concatenated, and their bounds."""
        words = split_words(texts, WHITE_SPACE)
        padding = self.words - 1
        lengths = np.diff(words.bounds)
        starts = words.bounds[:-1] + padding * np.arange(len(texts))
        padded = np.zeros(len(words.codes) + padding * (len(texts) + 1), np.uint64)
        padded[concat_ranges(starts, lengths)] = words.hashes()
        rolling = np.zeros(len(padded) - padding, np.uint64)
        for offset in range(self.words):
            rolling *= GOLDEN
            rolling += padded[offset : offset + len(rolling)]

        counts = np.maximum(lengths - padding, np.minimum(lengths, 1))
        hashes = mix64(rolling[concat_ranges(starts, counts)])
        bounds = sizes_to_bounds(counts)
        for text_hashes in np.split(hashes, bounds[1:-1]):
            text_hashes.sort()
        run_starts = run_bounds(hashes, segment_ids(bounds))[:-1]
        return hashes[run_starts], np.searchsorted(run_starts, bounds)

    def reached(self, overlap, size, other_size):
        """Return whether sets of these sizes that share ``overlap`` shingles meet the threshold.

        The arguments may be scalars, arrays or columns.
        """
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def links(
        self, hashes: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find near-duplicate pairs among at most a few thousand sets. Empty sets never match."""
        num_sets, sizes = len(bounds) - 1, np.diff(bounds)
        order = np.argsort(hashes)
        runs = run_bounds(hashes[order])
        set_idx = segment_ids(bounds)[order]
        shared = np.flatnonzero(np.diff(runs) > 1)
        overlap = np.zeros((num_sets, num_sets))
        for chunk in np.array_split(
            shared, 1 + len(shared) * num_sets // _MAX_MATRIX_CELLS
        ):
            doc_freqs = runs[chunk + 1] - runs[chunk]
            incidence = np.zeros((num_sets, len(chunk)), np.float32)
            incidence[
                set_idx[concat_ranges(runs[chunk], doc_freqs)],
                segment_ids(sizes_to_bounds(doc_freqs)),
            ] = 1
            overlap += incidence @ incidence.T
        return np.nonzero(
            np.triu(self.reached(overlap, sizes, sizes[:, None]) & (overlap > 0), 1)
        )
