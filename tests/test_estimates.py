"""Test that sketches and samples stay within their error bounds."""

import datetime as dt
import math
import re
from collections import Counter

from pyspark.sql import functions as F

from footfall.sources.access_log import read_log
from footfall.text import queries as text
from footfall.traffic import estimates
from footfall.traffic import queries as traffic
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    epoch_to_datetime,
    collect_rows,
    read_table_rows,
)


def count_requests_by_ip(data_dir):
    return Counter(
        row["ip"]
        for row in read_table_rows(data_dir, "access_log")
        if row["ip"] is not None
    )


def test_approx_distinct_ips(spark, either_dir):
    log_rows = brute_force.filter_valid_ip_and_time(
        read_table_rows(either_dir, "access_log")
    )
    ips_by_date = dict(
        brute_force.group_by_key(
            (epoch_to_datetime(row["second"]).date(), row["ip"]) for row in log_rows
        )
    )
    actual = collect_rows(traffic.approx_distinct_ips(spark, either_dir))
    assert sorted(row[0] for row in actual) == sorted(ips_by_date)
    for date, request_count, *approx_counts in actual:
        assert request_count == len(ips_by_date[date])
        for estimate, window_days in zip(approx_counts, (1, 7)):
            ips = {
                ip
                for days_ago in range(window_days)
                for ip in ips_by_date.get(date - dt.timedelta(days_ago), [])
            }
            assert abs(estimate - len(ips)) <= max(2, 0.05 * len(ips))


def test_daily_sketches_are_compact_and_mergeable(spark):
    def build_sketches(start, end):
        ip_col = F.col("id").cast("string")
        time_col = F.lit("26/Oct/2025:00:00:00 +0000")
        log_df = spark.range(start, end).select(
            ip_col.alias("ip"), time_col.alias("time_text")
        )
        return estimates.build_daily_ip_sketches(log_df)

    sketches_df = build_sketches(0, 200_000).union(build_sketches(100_000, 300_000))
    assert all(len(sketch) < 40_000 for _, _, sketch in collect_rows(sketches_df))
    [(_, request_count, daily_ip_count, _)] = collect_rows(
        estimates.estimate_distinct_ips(sketches_df)
    )
    assert request_count == 400_000
    assert abs(daily_ip_count - 300_000) <= 15_000


def test_approx_heavy_hitter_ips(spark, either_dir):
    counts = count_requests_by_ip(either_dir)
    total = counts.total()
    actual = collect_rows(traffic.approx_heavy_ips(spark, either_dir))
    assert {ip for ip in counts if counts[ip] >= total / 1000} <= {
        ip for ip, _, _ in actual
    }
    for ip, estimate, total_count in actual:
        assert total_count == total
        assert counts[ip] >= total / 2000
        assert abs(estimate - counts[ip]) <= total / 2000


def test_approx_word_counts(spark, either_dir):
    bodies = (row["body"] for row in read_table_rows(either_dir, "text_files"))
    counts = Counter(
        word.lower() for body in bodies for word in re.findall(r"\w+", body, re.ASCII)
    )
    total = counts.total()
    actual = collect_rows(text.approx_word_counts(spark, either_dir))
    assert sorted(word for word, _, _ in actual) == sorted(counts)
    assert all(
        counts[word] <= estimate <= total == total_count
        for word, estimate, total_count in actual
    )
    words_within_bound = [
        word
        for word, estimate, _ in actual
        if estimate - counts[word] <= math.ceil(total / 10_000)
    ]
    assert len(words_within_bound) >= 0.99 * len(counts)


def test_ip_sample_keeps_all_rows_for_ten_percent_of_ips(spark, either_dir, tmp_path):
    counts = count_requests_by_ip(either_dir)
    sampled_counts = dict(
        collect_rows(traffic.ip_sample(spark, either_dir, str(tmp_path / "sample")))
    )
    assert (
        abs(len(sampled_counts) - len(counts) / 10) <= 1.5 * math.sqrt(len(counts)) + 1
    )
    assert sampled_counts == {ip: counts[ip] for ip in sampled_counts}
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "sample")),
        [
            row
            for row in read_table_rows(either_dir, "access_log")
            if row["ip"] in sampled_counts
        ],
    )


def test_ip_sampling_is_independent_of_other_rows(spark, sample_dir):
    log_df = read_log(spark, sample_dir)
    error_condition = F.col("status") >= 400
    full_sample_rows = collect_rows(
        estimates.sample_by_ip(log_df).select("ip", error_condition)
    )
    error_sample_df = estimates.sample_by_ip(
        log_df.filter(error_condition).repartition(3).checkpoint()
    )
    assert_rows_equal(
        error_sample_df.select("ip"),
        [(ip,) for ip, is_error in full_sample_rows if is_error],
    )
