"""Tests for the outputs that jobs write to storage."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from footfall.catalog import QUERIES
from footfall.plans.workspace import materialize, get_shared_dir, new_work_path
from footfall.session import isolated, settings
from footfall.sources.outputs import publish
from footfall.sources.versioned import VersionedTable
from tests import brute_force
from tests.support import assert_rows_equal, read_table_rows


def make_failing_df(spark):
    fail_on_last_row = F.when(F.col("id") == 99, F.raise_error("lost")).otherwise(
        F.col("id")
    )
    return spark.range(0, 100, numPartitions=4).select(fail_on_last_row.alias("id"))


def read_column_by_file(directory, column):
    return [
        pq.read_table(file)[column].to_pylist()
        for file in sorted(directory.glob("*.parquet"))
    ]


def test_failed_write_leaves_no_output(spark, tmp_path):
    with pytest.raises(PySparkException):
        publish(make_failing_df(spark), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
    assert publish(spark.range(3), str(tmp_path / "out")).count() == 3


def test_existing_output_is_not_overwritten(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        publish(spark.range(3), str(tmp_path))
    assert [file.name for file in tmp_path.iterdir()] == ["keep.txt"]


def test_failed_replace_leaves_rows_and_progress_unchanged(spark, tmp_path):
    writer, reader = (
        VersionedTable(spark, str(tmp_path), "id bigint") for _ in range(2)
    )
    writer.append(spark.range(2), {"batch": 0})
    with pytest.raises(PySparkException):
        writer.replace(make_failing_df(spark), {"batch": 1})
    assert reader.progress == {"batch": 0}
    assert_rows_equal(reader.read(), [(0,), (1,)])


def test_replace_overwrites_only_given_partitions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint", partition=F.col("id") % 3)
    table.append(spark.range(6), {})
    table.replace(spark.range(9, 10), {}, ["0", "1"])
    assert_rows_equal(table.read(), [(2,), (5,), (9,)])
    assert_rows_equal(table.read(["2"]), [(2,), (5,)])


def test_writer_deletes_only_its_own_expired_directories(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), "id bigint").append(spark.range(1), {})
    table = VersionedTable(spark, str(tmp_path), "id bigint", retained_versions=2)
    for _ in range(3):
        table.replace(spark.range(2), {})
    previous_snapshot = table.read()
    table.replace(spark.range(1), {})
    assert sorted(
        int(version_dir.name[:12]) for version_dir in (tmp_path / "data").iterdir()
    ) == [1, 4, 5]
    assert_rows_equal(previous_snapshot, [(0,), (1,)])
    for _ in range(3):
        table.append(spark.range(1), {})
    assert_rows_equal(table.read(), [(0,)] * 4)


def test_size_estimates_stay_bounded_across_iterations(spark):
    df = spark.range(3)
    for _ in range(8):
        df = materialize(df.join(df, "id"))
    assert df.count() == 3
    assert (
        len(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) <= 20
    )


def test_isolated_settings_do_not_leak_into_shared_session(spark):
    writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    timezone_key = "spark.sql.session.timeZone"
    with settings(spark, {timezone_key: "Asia/Seoul"}), isolated(
        spark.range(2), {writers_key: "4"}
    ) as df:
        assert (
            spark.conf.get(writers_key) == "0"
            and df.sparkSession.conf.get(writers_key) == "4"
        )
        assert df.sparkSession.conf.get(timezone_key) == "Asia/Seoul"
        assert_rows_equal(df, [(0,), (1,)])


def test_work_path_is_under_configured_checkpoint_dir(spark):
    assert new_work_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/x-"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("name", ["ip_ranking", "word_frequency_table"])
def test_rankings_are_written_in_rank_order(
    spark, sample_dir, tmp_path, nothing_fits, name
):
    count = QUERIES[name](spark, sample_dir, str(tmp_path / "out")).count()
    ranks_by_file = read_column_by_file(tmp_path / "out", "place")
    assert len(ranks_by_file) > 1
    assert [rank for file_ranks in ranks_by_file for rank in file_ranks] == list(
        range(1, count + 1)
    )


def test_word_index_is_written_sorted_by_word(
    spark, sample_dir, tmp_path, nothing_fits
):
    QUERIES["word_index"](spark, sample_dir, str(tmp_path / "out"))
    words = [
        word
        for file_words in read_column_by_file(tmp_path / "out", "word")
        for word in file_words
    ]
    assert words and words == sorted(words)


def test_cleaned_log_preserves_non_bot_rows(spark, awkward_dir, tmp_path):
    log = read_table_rows(awkward_dir, "access_log")
    rows_by_ip_minute = brute_force.group_by_key(
        ((row["ip"], row["second"] // 60), row)
        for row in brute_force.filter_valid_ip_and_time(log)
    )
    bot_ips = {ip for (ip, _), rows in rows_by_ip_minute.items() if len(rows) >= 10}
    QUERIES["bot_free_top_paths"](spark, awkward_dir, str(tmp_path / "out"))
    cleaned = spark.read.parquet(str(tmp_path / "out"))
    assert_rows_equal(cleaned, [row for row in log if row["ip"] not in bot_ips])


def test_corrupt_lines_are_quarantined_with_raw_text(spark, awkward_dir, tmp_path):
    QUERIES["json_lines_load"](spark, awkward_dir, str(tmp_path / "out"))
    quarantine = spark.read.parquet(str(tmp_path / "out" / "set=quarantine"))
    lines = read_table_rows(awkward_dir, "log_json_lines")
    assert_rows_equal(
        quarantine.select("line_id", "raw_line"),
        [
            line
            for line in lines
            if brute_force.parse_json_objects(line["raw_line"]) is None
        ],
    )
