"""Test corpus queries that have exact results against their reference SQL in DuckDB."""

import duckdb
import pytest

from footfall.catalog import read_sql
from footfall.llm import queries
from footfall.llm.tables import SCHEMAS
from tests.support import assert_rows_equal


@pytest.mark.parametrize(
    "name", ["embedding_dedup", "minhash_dedup", "warc_round_trip"]
)
def test_matches_duckdb_on_sample_data(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(read_sql(f"llm/{name}.sql"))
        actual = getattr(queries, name)(spark, sample_dir)
        assert actual.columns == expected.columns
        assert_rows_equal(actual, expected.fetchall())
