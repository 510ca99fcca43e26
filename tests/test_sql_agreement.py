"""Verify that every query with an exact result matches its reference SQL run in DuckDB."""

import pytest

from footfall.catalog import QUERIES, get_reference_sql
from tests.support import assert_rows_equal, run_sql

SQL_CHECKED_QUERIES = [name for name in QUERIES if get_reference_sql(name)]


def assert_matches_sql(spark, name, data_dir):
    expected_columns, expected_rows = run_sql(data_dir, get_reference_sql(name))
    result = QUERIES[name](spark, data_dir)
    assert result.columns == expected_columns
    assert_rows_equal(result, expected_rows)
    return expected_rows


@pytest.mark.parametrize("name", SQL_CHECKED_QUERIES)
def test_sample_data(spark, name, sample_dir, data_root, side_by_side):
    # Only the larger sample has an account with failed logins from three valid IP addresses.
    dir_overrides = {"bot_login_guessing": str(data_root / "sf0.1")}
    assert side_by_side(
        lambda name: assert_matches_sql(
            spark, name, dir_overrides.get(name, sample_dir)
        )
    )


@pytest.mark.parametrize("name", SQL_CHECKED_QUERIES)
def test_edge_case_data_without_broadcasts(
    spark, name, awkward_dir, nothing_fits, side_by_side
):
    assert side_by_side(lambda name: assert_matches_sql(spark, name, awkward_dir))


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(spark, name, empty_dir, side_by_side):
    def check(name):
        if name in SQL_CHECKED_QUERIES:
            assert_matches_sql(spark, name, empty_dir)
        else:
            assert_rows_equal(QUERIES[name](spark, empty_dir), [])

    side_by_side(check)
