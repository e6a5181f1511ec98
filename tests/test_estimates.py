"""Test the error bounds of approximate aggregates and the effect of sampling rate and seed."""

import math
from fractions import Fraction

import pytest

from countroom.plain_sql import statement
from countroom.reports.audits import audit_booth_sample
from countroom.reports.workload import (
    approx_booth_size_quantiles,
    approx_reporting_booths,
)
from tests.odd_tables import write_edge_case_tables
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(scope="module", params=["sample", "odd"])
def data_dir(request, large_sample_dir, tmp_path_factory):
    if request.param == "sample":
        return large_sample_dir
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=5)


def test_booth_size_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    _, exact_rows = run_sql(data_dir, statement("exact_booth_sizes"))
    estimates = collect_sorted_rows(approx_booth_size_quantiles(spark, data_dir))
    assert [row[:2] for row in estimates] == sorted(
        (group_key, len(sizes)) for group_key, sizes in exact_rows
    )
    for (_, count, *quantiles), (_, sizes) in zip(estimates, sorted(exact_rows)):
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((probability - 0.005) * count)
            max_rank = math.ceil((probability + 0.005) * count)
            assert estimate in sizes[max(min_rank - 1, 0) : max_rank]


def test_distinct_booth_and_area_counts_are_within_five_percent(spark, data_dir):
    _, exact_rows = run_sql(data_dir, statement("exact_reporting_booths"))
    estimates = collect_sorted_rows(approx_reporting_booths(spark, data_dir))
    assert [row[:2] for row in estimates] == sorted(row[:2] for row in exact_rows)
    for estimate, expected in zip(estimates, sorted(exact_rows)):
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_higher_rate_yields_superset_and_different_seed_changes_sample(spark, data_dir):
    def sample_booth_keys(**kwargs):
        sample_df = audit_booth_sample(spark, data_dir, **kwargs)
        return set(collect_sorted_rows(sample_df, "election_id", "area_id", "booth_id"))

    assert sample_booth_keys() < sample_booth_keys(rate=Fraction(1, 3))
    assert sample_booth_keys() != sample_booth_keys(seed="second recount")
