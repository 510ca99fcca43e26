"""Tests for creating DataFrames from local rows and partitioning small inputs across cores."""

import pytest

from footfall.sources.tables import create_local_table, read_raw_table, read_table
from footfall.traffic import volume
from tests.support import (
    MIDNIGHT,
    assert_rows_equal,
    make_log_df,
    make_request,
    collect_rows,
)


def test_local_table_uses_declared_schema(spark):
    # The names are fictional.
    rows = [("김하늘", 41), ("Zoë", None)]
    df = create_local_table(spark, rows, "name string, age int")
    assert df.dtypes == [("name", "string"), ("age", "int")]
    assert collect_rows(df) == rows


@pytest.mark.parametrize("row", [("a",), ("a", 1, 2), ("a", "one"), ("a", 2**31)])
def test_local_table_rejects_schema_mismatch(spark, row):
    with pytest.raises((ValueError, OverflowError)):
        create_local_table(spark, [row], "name string, age int")


def test_counts_requests_by_custom_status_classes(spark):
    log_df = make_log_df(
        spark,
        [
            make_request("a", MIDNIGHT, status=status)
            for status in (200, 299, 404, None)
        ],
    )
    status_classes_df = volume.create_status_class_table(
        spark, [("fine", 2), ("broken", 5)]
    )
    assert_rows_equal(
        volume.count_requests_by_status_class(log_df, status_classes_df),
        [("fine", 2, 2), ("broken", 5, 0), ("Unknown", None, 2)],
    )


def test_large_file_is_repartitioned_and_tiny_file_is_not(spark, data_root):
    large_dir, tiny_dir = (
        str(data_root / scale_factor) for scale_factor in ("sf0.1", "sf0.001")
    )
    raw_df = read_raw_table(spark, large_dir, "log_json_files")
    assert raw_df.count() == read_table(spark, large_dir, "log_json_files").count()
    assert (
        raw_df.rdd.getNumPartitions() > 1 or spark.sparkContext.defaultParallelism <= 2
    )
    assert read_raw_table(spark, tiny_dir, "log_json_files").rdd.getNumPartitions() == 1
