"""Estimate from booth totals how each minor party's voters split between ALP and LNP."""

from fractions import Fraction
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, count, least
from pyspark.sql.pandas.types import from_arrow_type

from countroom.keys import ELECTION_KEY
from countroom.sources.election_data import ElectionData

_MINOR_PARTIES = ("grn", "onp", "oth")
_FIT_RESULT_TYPE = pa.struct(
    {
        name: pa.float64()
        for name in (*(f"flow_{party}" for party in _MINOR_PARTIES), "squared_error")
    }
)


def preference_flow_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fractions of GRN, ONP and other preferences that flowed to ALP, per election."""
    return fit_preference_flows(ElectionData(spark, data_dir).booth_summary)


def fit_preference_flows(booth_summary: DataFrame, min_booths: int = 10) -> DataFrame:
    """Fit flows bounded to [0, 1] by least squares, using booths with an ALP vs LNP TCP count.

    Spark aggregates each election's booths into ten exact sums of products, and only those are
    passed to the Python solver. A party group with no votes has a null flow.
    """
    tcp_alp = col("tcp_alp")
    tcp_lnp = col("tcp_lnp")
    is_classic_contest = (least("fp_votes", tcp_alp, tcp_lnp) > 0) & (
        col("tcp_votes") == tcp_alp + tcp_lnp
    )
    terms = [*(col(f"fp_{party}") for party in _MINOR_PARTIES), tcp_alp - col("fp_alp")]
    decimal_terms = [term.cast("decimal(18,0)") for term in terms]
    products = array(
        *(F.sum(a * b) for a, b in combinations_with_replacement(decimal_terms, 2))
    )

    @arrow_udf(from_arrow_type(_FIT_RESULT_TYPE))
    def solve(sums_of_products: pa.Array) -> pa.Array:
        return pa.array(_solve_flows(sums_of_products.to_pylist()), _FIT_RESULT_TYPE)

    return (
        booth_summary.where(is_classic_contest)
        .groupBy(ELECTION_KEY)
        .agg(count("*").alias("booth_count"), products.alias("products"))
        .where(col("booth_count") >= min_booths)
        .withColumn("fit", solve("products"))
        .select(*ELECTION_KEY, "booth_count", "fit.*")
    )


def _solve_flows(sums_of_products: list[list]) -> list[tuple]:
    size = len(_MINOR_PARTIES) + 1
    rows, columns = np.triu_indices(size)
    exact_moments = np.zeros((len(sums_of_products), size, size), dtype=object)
    upper = np.array([list(map(int, sums)) for sums in sums_of_products], dtype=object)
    exact_moments[:, rows, columns] = exact_moments[:, columns, rows] = upper.reshape(
        -1, len(rows)
    )
    moments = exact_moments.astype(float)
    flows = _solve_bounded_least_squares(moments[:, :-1, :-1], moments[:, :-1, -1])

    fits = []
    for matrix, flow in zip(exact_moments, flows.tolist()):
        # Use exact fractions: floating-point cancellation of large sums would hide a small error.
        coefficients = np.array([*map(Fraction, flow), -1], dtype=object)
        estimates = [
            value if votes else None for value, votes in zip(flow, matrix.diagonal())
        ]
        fits.append((*estimates, float(coefficients @ matrix @ coefficients)))
    return fits


def _solve_bounded_least_squares(gram: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Solve a batch of small problems by enumerating active sets: each variable is 0, 1 or free."""
    best_solution = np.zeros_like(target)
    best_loss = np.full(len(target), np.inf)
    for bounds in product((0.0, 1.0, np.nan), repeat=target.shape[1]):
        is_free = np.isnan(bounds)
        solution = np.tile(np.nan_to_num(bounds), (len(target), 1))
        residual = (target - np.einsum("nij,nj->ni", gram, solution))[:, is_free]
        inverse = np.linalg.pinv(gram[:, is_free][:, :, is_free], hermitian=True)
        solution[:, is_free] = np.einsum("nij,nj->ni", inverse, residual).clip(0, 1)
        loss = np.einsum("ni,nij,nj->n", solution, gram, solution) - 2 * (
            solution * target
        ).sum(axis=1)
        is_better = loss < best_loss
        best_solution[is_better], best_loss[is_better] = (
            solution[is_better],
            loss[is_better],
        )
    return best_solution
