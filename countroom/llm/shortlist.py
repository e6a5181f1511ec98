"""Prune the top-k candidates for a batch of queries before exact scoring."""

from collections.abc import Iterable

import numpy as np

from countroom.llm.arrays import distinct


class Shortlist:
    """Candidate (query, row) pairs for each query's top ``k``, excluding self-matches.

    Rounding in a matrix product varies by position, so it is only used to prefilter, with a
    tolerance. Final scores are summed in a fixed order, so identical vectors always tie.
    """

    def __init__(
        self, query_ids, queries: np.ndarray, row_ids, rows: np.ndarray, k: int
    ) -> None:
        self._query_ids = query_ids
        self._queries = queries
        self._row_ids = row_ids
        self._rows = rows
        self._k = k
        max_row_norm = np.linalg.norm(rows, axis=1).max(initial=0)
        self._slack = 1e-12 * np.linalg.norm(queries, axis=1) * max_row_norm
        # Pruning threshold per query: k rows are already known to score at least this much.
        self._floor = np.full(len(queries), -np.inf)
        self._kept = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]

    def offer(self, leaves: Iterable[tuple[np.ndarray, np.ndarray]]) -> None:
        """Add candidates from (query indices, row indices) leaves, which must not share rows."""
        top_scores = np.full((len(self._queries), self._k), -np.inf)
        for query_idx, row_idx in leaves:
            approx_scores = self._queries[query_idx] @ self._rows[row_idx].T
            approx_scores[
                self._query_ids[query_idx, None] == self._row_ids[row_idx]
            ] = -np.inf
            merged = np.hstack([approx_scores, top_scores[query_idx]])
            merged.partition(len(row_idx), axis=1)
            top_scores[query_idx] = merged[:, len(row_idx) :]
            threshold = np.maximum(
                self._floor[query_idx], merged[:, len(row_idx)] - self._slack[query_idx]
            )
            i, j = np.nonzero(approx_scores >= threshold[:, None])
            self._floor[query_idx] = threshold
            self._kept.append((query_idx[i], row_idx[j], approx_scores[i, j]))

    def scored(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, row index and exact score of each distinct remaining pair."""
        query_idx, row_idx, approx_scores = map(np.concatenate, zip(*self._kept))
        mask = (approx_scores >= self._floor[query_idx]) & (
            self._query_ids[query_idx] != self._row_ids[row_idx]
        )
        query_idx, row_idx = np.divmod(
            distinct(query_idx[mask] << 32 | row_idx[mask]), 1 << 32
        )
        scores = np.zeros(len(query_idx))
        for query_coords, row_coords in zip(
            self._queries.T.copy(), self._rows.T.copy()
        ):
            scores += query_coords[query_idx] * row_coords[row_idx]
        return query_idx, row_idx, scores
