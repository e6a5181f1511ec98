"""Test that every query with a reference SQL statement matches the DuckDB result."""

import pytest

from countroom.catalog import discover_queries
from countroom.plain_sql import plain_sql
from countroom.plans.upkeep import history_compaction, results_upsert
from countroom.reports.results import booth_summary, results_as_of
from tests.odd_tables import write_edge_case_tables
from tests.support import assert_same_rows, run_sql, running_ahead

QUERIES_WITH_SQL = [query for query in discover_queries().values() if plain_sql(query)]


@pytest.fixture(scope="module", params=["sample", "odd"])
def data_dir(request, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=1)


@pytest.fixture(scope="module")
def rows_from(spark, data_dir):
    with running_ahead(spark, data_dir, QUERIES_WITH_SQL) as collect_rows:
        yield collect_rows


def assert_matches_sql(rows, query, data_dir):
    columns, expected = run_sql(data_dir, plain_sql(query))
    assert expected, "the tables give this query nothing to show"
    assert_same_rows(rows, expected)
    assert list(rows[0].asDict()) == columns


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(rows_from, data_dir, query):
    assert_matches_sql(rows_from(query), query, data_dir)


@pytest.mark.parametrize(
    "query", [booth_summary, results_as_of, results_upsert, history_compaction]
)
def test_handles_sync_numbers_too_large_to_pack(spark, tmp_path, query):
    data_dir = write_edge_case_tables(
        tmp_path, seed=2, sync_numbers=(-3, 1, 2**31, 2**32 + 1, 2**62)
    )
    assert_matches_sql(query(spark, data_dir).collect(), query, data_dir)
