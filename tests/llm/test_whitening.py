"""Test whitening against NumPy's eigensolver and exact integer sums."""

import math

import numpy as np
import pytest

from countroom.llm.eigen import pivoted_cholesky, principal_axes
from countroom.llm.whitening import (
    describe_whitening,
    fit_whitening,
    identity_error,
    whitened,
)
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows


def table(spark, rows, element_type="double"):
    rows = spark.createDataFrame(rows, f"vec_id long, embedding array<{element_type}>")
    return with_conflicting_columns(rows).selectExpr(
        "*", "1 AS vector", "1 AS pos", "1 AS coordinates"
    )


def reference_whitening_stats(
    ids: list, points: np.ndarray, n_components: int
) -> list[tuple]:
    count = len(points)
    centred = points - points.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / count)
    variances, axes = variances[::-1], axes[:, ::-1][:, :n_components]
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(n_components)])
    exact_points = points.astype(object)
    deviations = ((count * exact_points - exact_points.sum(axis=0)) ** 2).sum(axis=1)
    coordinates = centred @ axes / np.sqrt(variances[:n_components])
    return [
        (
            vec_id,
            i + 1,
            count,
            deviation,
            whitened_vector[i],
            variances[i] / variances.sum(),
            0.0,
        )
        for vec_id, deviation, whitened_vector in zip(ids, deviations, coordinates)
        for i in range(n_components)
    ]


@pytest.mark.parametrize(
    ("count", "width"), [(200, 33), (200, 64), (6, 20), (2, 1), (1, 4)]
)
def test_principal_axes_are_eigenvectors_with_nonzero_variance(count, width):
    points = np.random.default_rng(width).normal(size=(count, width))
    scatter = (points - points.mean(axis=0)).T @ (points - points.mean(axis=0))
    rank = min(count - 1, width)
    factor = pivoted_cholesky(scatter)
    assert factor @ factor.T == pytest.approx(scatter, abs=1e-10)
    assert (factor != 0).sum(axis=0).tolist() == list(range(width, width - rank, -1))

    eigenvalues, axes = principal_axes(scatter)
    assert eigenvalues == pytest.approx(
        np.linalg.eigvalsh(scatter)[::-1][:rank], rel=1e-12
    )
    assert axes.T @ axes == pytest.approx(np.eye(rank), abs=1e-13)
    assert scatter @ axes == pytest.approx(axes * eigenvalues, abs=1e-10)


def test_preserves_precision_with_large_offset_and_tiny_variances(spark):
    rng = np.random.default_rng(1)
    points = (
        rng.normal(size=(500, 6))
        @ rng.normal(size=(6, 6))
        * 10.0 ** -np.arange(0, 18, 3)
    )
    points[:, 0] += 1e7
    df = table(spark, list(enumerate(points.tolist()))).repartition(7)
    model = fit_whitening(df)
    assert len(model.variances) == 6 and model.variances[-1] < 1e-28
    assert (
        identity_error(df.select(whitened("embedding", model).alias("white")), "white")
        < 1e-7
    )


def test_handles_nulls_duplicates_and_short_vectors(spark):
    points = np.random.default_rng(2).integers(99_000, 101_000, (40, 5))
    points[:13], points[20, 3:], points[21] = points[0], 100_000, 100_000
    ids = [None, 1, *range(1, 39)]
    vectors = points.tolist()
    vectors[20], vectors[21] = vectors[20][:3], []
    df = table(
        spark, [*zip(ids, vectors), (50, None), (51, [1, None, 3, 4, 5, 6])], "long"
    )
    actual = describe_whitening(df.repartition(30), 3, fill=100_000)
    assert_same_rows(actual, reference_whitening_stats(ids, points, 3))


def test_handles_tied_variances_and_invalid_vectors(spark):
    corners = [[x, y, 0.1] for x in (-1.0, 1.0) for y in (-1.0, 1.0)] * 3
    invalid_vectors = [
        None,
        [math.nan, 0.0, 0.0],
        [0.0, -math.inf, 0.0],
        [None, 0.0, 0.0],
    ]
    df = table(spark, list(enumerate(invalid_vectors + corners)))
    model = fit_whitening(df, components=8)
    assert model.count == 12 and model.explained == pytest.approx([0.5, 0.5])
    actual = [
        row[1]
        for row in collect_sorted_rows(
            df.select("vec_id", whitened("embedding", model))
        )
    ]
    assert actual[:4] == [None] * 4
    assert np.cov(np.array(actual[4:]).T, bias=True) == pytest.approx(np.eye(2))


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[3, 4]] * 3])
def test_zero_variance_yields_no_components(spark, vectors):
    assert (
        describe_whitening(table(spark, list(enumerate(vectors)), "long"), 8).collect()
        == []
    )


def test_deviation_is_null_on_long_overflow(spark):
    actual = describe_whitening(
        table(spark, [(1, [-(2**40)]), (2, [0]), (3, [2**40])], "long"), 1
    )
    assert collect_sorted_rows(actual, "vec_id", "deviation") == [
        (1, None),
        (2, 0),
        (3, None),
    ]
