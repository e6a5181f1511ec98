"""Eigendecomposition of a scatter matrix via its Cholesky factor (Veselić and Hari, 1989).

Given A = L L', rotating the columns of L until they are orthogonal preserves L L'. The columns are
then eigenvectors, and their squared norms are the eigenvalues. Working on the factor preserves the
relative accuracy of small eigenvalues, which matters because whitening scales inversely with them.
"""

import numpy as np

EPSILON = np.finfo(float).eps
MAX_SWEEPS = 60


def principal_axes(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positive eigenvalues in descending order and their unit eigenvectors as columns.

    Each vector's largest-magnitude entry is made positive, so the signs are deterministic.
    """
    columns = orthogonalize_columns(pivoted_cholesky(scatter))
    norms = np.linalg.norm(columns, axis=0)
    order = np.argsort(-norms, kind="stable")
    axes = columns[:, order] / norms[order]
    is_flipped = axes.max(axis=0, initial=0) < -axes.min(axis=0, initial=0)
    return norms[order] ** 2, np.where(is_flipped, -axes, axes)


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """Return L of shape (n, rank) such that L L' = ``scatter``, triangular in pivot order.

    Each pivot is the dimension with the largest residual variance. A dimension is excluded once
    its residual is within rounding error, relative to its own variance rather than the largest.
    """
    n_dims = len(scatter)
    factor = np.zeros((n_dims, n_dims))
    residual = scatter.diagonal().copy()
    tolerance = 64 * n_dims * EPSILON * np.abs(residual)
    for rank in range(n_dims):
        is_active = residual > tolerance
        if not is_active.any():
            return factor[:, :rank]
        pivot = np.argmax(np.where(is_active, residual, 0))
        residual_column = scatter[:, pivot] - factor[:, :rank] @ factor[pivot, :rank]
        factor[is_active, rank] = residual_column[is_active] / np.sqrt(residual[pivot])
        residual -= factor[:, rank] ** 2
        residual[pivot] = 0
    return factor


def orthogonalize_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal (one-sided Jacobi).

    Pairs follow a round-robin ordering, so the pairs in each step are disjoint and can be rotated
    together.
    """
    columns = factor.T.copy()
    n_columns = factor.shape[1]
    tolerance = 4 * np.sqrt(len(factor)) * EPSILON
    indices = np.arange(n_columns + n_columns % 2)
    for _ in range(MAX_SWEEPS):
        max_cosine = 0.0
        for _ in indices[1:]:
            first = indices[: len(indices) // 2]
            second = indices[len(indices) // 2 :][::-1]
            is_valid = np.maximum(first, second) < n_columns
            max_cosine = max(
                max_cosine, _rotate(columns, first[is_valid], second[is_valid])
            )
            indices[1:] = np.roll(indices[1:], 1)
        if max_cosine <= tolerance:
            return columns.T
    raise ArithmeticError(f"The columns are not orthogonal after {MAX_SWEEPS} sweeps.")


def _rotate(vectors: np.ndarray, first: np.ndarray, second: np.ndarray) -> float:
    """Orthogonalize each pair in place by the smallest rotation; return the max prior |cosine|."""
    a, b = vectors[first], vectors[second]
    aa, bb, ab = (
        np.einsum("ij,ij->i", *pair)[:, None] for pair in ((a, a), (b, b), (a, b))
    )
    denominator = np.copysign(np.abs(bb - aa) + np.hypot(bb - aa, 2 * ab), bb - aa)
    tangent = np.divide(2 * ab, denominator, out=np.zeros_like(ab), where=ab != 0)
    cosine = 1 / np.hypot(1, tangent)
    vectors[first], vectors[second] = cosine * (a - tangent * b), cosine * (
        b + tangent * a
    )
    return (np.abs(ab) / np.sqrt(aa) / np.sqrt(bb)).max(initial=0)
