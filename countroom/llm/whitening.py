"""PCA whitening: centre embeddings, project them onto principal axes and scale to unit variance.

Fitting takes two passes, one for the mean and one for the scatter matrix, to avoid losing precision
when the vectors share a large offset. Tasks compute partial sums, which Spark then aggregates. Only
the aggregated scatter matrix is collected to the driver, where `principal_axes` decomposes it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    forall,
    get,
    lit,
    posexplode,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from countroom.llm.arrays import concat_ranges
from countroom.llm.eigen import principal_axes
from countroom.llm.tasks import share
from countroom.scratch import materialize

# At this dimensionality, the scatter matrix uses 128 MiB per task and on the driver.
MAX_WIDTH = 4096


@dataclass(frozen=True)
class Moments:
    """Vector count, per-dimension sums and mean-centred scatter matrix."""

    count: int
    sums: np.ndarray
    scatter: np.ndarray


@dataclass(frozen=True)
class Whitening:
    """Model fitted on ``count`` vectors: top principal ``axes`` (as columns) and ``variances``."""

    count: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    fill: float

    @property
    def explained(self) -> np.ndarray:
        """Explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, vectors: pa.Array) -> np.ndarray:
        """Return the whitened coordinates of each vector."""
        centred = (
            _pad_vectors(vectors, len(self.sums), self.fill) - self.sums / self.count
        )
        return centred @ (self.axes / np.sqrt(self.variances))


def is_valid_vector(vector: Column | str) -> Column:
    """Check that a vector is non-null and all its elements are non-null and finite."""
    return coalesce(forall(vector, lambda x: F.abs(x) < math.inf), lit(False))


def fit_whitening(
    df: DataFrame,
    column: str = "embedding",
    components: int | None = None,
    fill: float = 0.0,
) -> Whitening:
    """Fit a whitening model on the vectors in ``column`` that pass `is_valid_vector`.

    Uses the population covariance. Rows are not deduplicated, and other columns are ignored.
    Vectors are padded to the longest length with ``fill``. Zero-variance directions cannot be
    scaled, so the model has fewer than ``components`` components if the data has lower rank, and
    none if the input is empty or constant. Repeated eigenvalues get an arbitrary orthonormal basis
    of their eigenspace.
    """
    moments = compute_moments(df, column, fill)
    eigenvalues, axes = principal_axes(moments.scatter)
    count = max(moments.count, 1)
    variances = eigenvalues[:components] / count
    total_variance = np.trace(moments.scatter) / count
    return Whitening(
        moments.count,
        moments.sums,
        axes[:, :components],
        variances,
        total_variance,
        fill,
    )


def whitened(vector: Column | str, model: Whitening) -> Column:
    """Return each vector's whitened coordinates, ordered by descending explained variance.

    Vectors that fail `is_valid_vector` map to null. Elements beyond the fitted dimensions do not
    contribute to any component.
    """
    shared_model = share(model)
    n_components = len(model.variances)

    @arrow_udf("array<double>")
    def whiten(vectors: pa.Array) -> pa.Array:
        valid_mask = _valid_vector_mask(vectors)
        coordinates = shared_model.value.apply(vectors.filter(valid_mask))
        offsets = pa.array(
            np.append(0, np.cumsum(valid_mask)) * n_components, pa.int32()
        )
        return pa.ListArray.from_arrays(
            offsets, coordinates.ravel(), mask=pa.array(~valid_mask)
        )

    return whiten(vector)


def identity_error(df: DataFrame, column: str) -> float:
    """Return the maximum absolute entry of (covariance - identity), or 0 with no valid vectors."""
    moments = compute_moments(df, column)
    errors = moments.scatter / max(moments.count, 1) - np.eye(len(moments.sums))
    return float(np.abs(errors).max(initial=0))


def describe_whitening(df: DataFrame, components: int, fill: int = 0) -> DataFrame:
    """Whiten quantized vectors and return one row per valid vector and ``component``.

    ``df`` must have ``vec_id`` and an integer array ``embedding``. For n vectors with sums S,
    ``deviation`` is the exact sum of (n x - S)^2, or null if it overflows a long. ``explained``
    is the component's explained variance ratio, and ``identity_error`` is computed on the output.
    """
    valid_df = df.select("vec_id", "embedding").filter(is_valid_vector("embedding"))
    model = fit_whitening(df, components=components, fill=fill)
    count = lit(model.count).cast("long")

    def square_deviation(value: Column, total: Column) -> Column:
        diff = try_subtract(try_multiply(count, coalesce(value, lit(fill))), total)
        return try_multiply(diff, diff)

    squared_diffs = zip_with(
        "embedding", lit(model.sums.astype(np.int64)), square_deviation
    )
    deviation = aggregate(
        squared_diffs, lit(0).cast("long"), lambda acc, x: try_add(acc, x)
    )
    coordinates = whitened("embedding", model).alias("coordinates")
    whitened_df = materialize(
        valid_df.select("vec_id", deviation.alias("deviation"), coordinates)
    )
    return whitened_df.select("*", posexplode("coordinates")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        count.alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        get(lit(model.explained), "pos").alias("explained"),
        lit(identity_error(whitened_df, "coordinates")).alias("identity_error"),
    )


def compute_moments(df: DataFrame, column: str, fill: float = 0.0) -> Moments:
    """Compute the moments of the valid vectors. Integer sums are exact up to 2^53."""
    vectors = df.select(F.col(column).alias("vector"))
    count, sums, is_constant = _compute_sums(vectors, fill)
    width, mean = len(sums), sums / max(count, 1)

    def compute_partial_scatter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scatter = np.zeros((width, width))
        for batch in batches:
            centred = (
                _pad_vectors(
                    batch["vector"].filter(_valid_vector_mask(batch["vector"])),
                    width,
                    fill,
                )
                - mean
            )
            # Zero out constant dimensions so rounding error in the mean adds no spurious variance.
            centred[:, is_constant] = 0
            scatter += centred.T @ centred
        flat_indices = np.flatnonzero(np.triu(scatter))
        yield pa.record_batch(
            {"cell": flat_indices, "value": scatter.ravel()[flat_indices]}
        )

    partial_scatter = vectors.mapInArrow(
        compute_partial_scatter, "cell bigint, value double"
    )
    flat_indices, values = (
        partial_scatter.groupBy("cell").sum("value").toArrow().columns
    )
    upper = np.zeros((width, width))
    upper.flat[flat_indices.to_numpy()] = values.to_numpy()
    return Moments(count, sums, upper + np.triu(upper, 1).T)


def _compute_sums(
    vectors: DataFrame, fill: float
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the valid vector count, per-dimension sums and a mask of constant dimensions."""

    def compute_batch_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            valid_vectors = batch["vector"].filter(_valid_vector_mask(batch["vector"]))
            if not len(valid_vectors):
                continue
            width = valid_vectors.value_lengths().to_numpy().max()
            if width > MAX_WIDTH:
                raise ValueError(
                    f"A vector has {width} dimensions, and {MAX_WIDTH} are allowed."
                )
            # Prepend a dummy dimension to every vector to track the total count.
            matrix = np.pad(_pad_vectors(valid_vectors, width, fill), ((0, 0), (1, 0)))
            stats = matrix.sum(axis=0), matrix.min(axis=0), matrix.max(axis=0)
            columns = [
                np.arange(width + 1),
                np.full(width + 1, len(valid_vectors)),
                *stats,
            ]
            yield pa.record_batch(
                columns, ["dimension", "seen", "total", "low", "high"]
            )

    schema = "dimension bigint, seen bigint, total double, low double, high double"
    by_dimension = vectors.mapInArrow(compute_batch_stats, schema).groupBy("dimension")
    table = by_dimension.agg(
        F.sum("seen"), F.sum("total"), F.min("low"), F.max("high")
    ).toArrow()
    _, counts, sums, mins, maxs = (
        col.to_numpy() for col in table.sort_by("dimension").columns
    )
    count = int(counts.max(initial=0))
    is_constant = (mins == maxs) & ((counts == count) | (mins == fill))
    return count, (sums + fill * (count - counts))[1:], is_constant[1:]


def _valid_vector_mask(vectors: pa.Array) -> np.ndarray:
    """Return a boolean mask of valid vectors; the Arrow equivalent of `is_valid_vector`."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    is_finite = np.isfinite(vectors.flatten().to_numpy(zero_copy_only=False))
    valid_mask = vectors.is_valid().to_numpy(zero_copy_only=False)
    valid_mask[
        np.searchsorted(np.cumsum(lengths), np.flatnonzero(~is_finite), "right")
    ] = False
    return valid_mask


def _pad_vectors(vectors: pa.Array, width: int, fill: float) -> np.ndarray:
    """Convert vectors to a float64 matrix, truncating or padding with ``fill`` to ``width``."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    if (lengths == width).all():
        return values.reshape(len(vectors), width).astype(float)
    matrix = np.full((len(vectors), width), float(fill))
    starts = np.cumsum(lengths) - lengths
    matrix[np.arange(width) < lengths[:, None]] = values[
        concat_ranges(starts, lengths.clip(max=width))
    ]
    return matrix
