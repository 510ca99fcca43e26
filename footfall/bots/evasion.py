"""Detection rules for bots that evade the per-minute threshold."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.bots.rate_rule import THRESHOLD, count_requests_per_minute
from footfall.functions.addresses import address_key, subnet_key, subnet_label
from footfall.functions.times import DAY, HOUR, MINUTE, hour_start, period_start
from footfall.functions.uris import uri_path
from footfall.plans.evaluation import evaluate_once
from footfall.sources.access_log import filter_valid_ip_and_time


def detect_sliding_window_peaks(
    log: DataFrame, threshold: int = THRESHOLD
) -> DataFrame:
    """Return IPs that reach ``threshold`` in any 60-second window, with their fixed-window peak.

    Requests are pre-aggregated per second, and the window is partitioned by IP and hour. Each hour
    also includes a copy of the preceding minute, so a partition holds at most 3,660 rows.
    """
    second, hour = F.col("second"), F.col("hour")
    hour_buckets = F.sequence(F.floor(second / HOUR), F.floor((second + MINUTE) / HOUR))
    counts = (
        filter_valid_ip_and_time(log)
        .groupBy("ip", second)
        .count()
        .withColumn("hour", F.explode(hour_buckets))
    )
    sliding_window = (
        Window.partitionBy("ip", hour).orderBy(second).rangeBetween(1 - MINUTE, 0)
    )
    fixed_window = Window.partitionBy("ip", hour, period_start(second, MINUTE))
    rates = counts.withColumns(
        {
            "sliding": F.sum("count").over(sliding_window),
            "fixed": F.sum("count").over(fixed_window),
        }
    )
    # A qualifying IP reaches half the threshold in some fixed window, so lower rates can be pruned.
    candidates = rates.filter(
        (F.col("sliding") >= threshold) | (F.col("fixed") * 2 >= threshold)
    )
    peaks = candidates.groupBy("ip").agg(
        F.max("sliding").alias("peak_count"),
        F.timestamp_seconds(F.max_by(second, F.struct("sliding", -second))).alias(
            "peak_at"
        ),
        F.max("fixed").alias("fixed_peak"),
    )
    return peaks.filter(F.col("peak_count") >= threshold).withColumn(
        "is_missed", F.col("fixed_peak") < threshold
    )


def detect_distributed_subnets(log: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Return the minutes in which a /24 or /64 reaches ``threshold`` but none of its IPs does."""
    address = F.col("address")
    subnet_stats = (
        count_requests_per_minute(filter_valid_ip_and_time(log), "ip")
        .withColumn("address", evaluate_once(address_key(F.col("ip"))))
        .filter(address.isNotNull())
        .groupBy(address, "minute")
        .agg(F.sum("request_count").alias("request_count"))
        .groupBy(subnet_key(address).alias("subnet"), "minute")
        .agg(
            F.sum("request_count").alias("request_count"),
            F.count("*").alias("address_count"),
            F.max("request_count").alias("peak_count"),
        )
    )
    is_distributed = (F.col("request_count") >= threshold) & (
        F.col("peak_count") < threshold
    )
    return subnet_stats.filter(is_distributed).select(
        subnet_label(F.col("subnet")).alias("subnet"),
        F.timestamp_seconds("minute").alias("minute_start"),
        "request_count",
        "address_count",
        "peak_count",
    )


def build_interarrival_histogram(log: DataFrame) -> DataFrame:
    """Return a histogram (``ip``, ``gap``, ``count``) of seconds between distinct request times.

    Gaps are computed per day and pre-aggregated before the shuffle by IP. Each day's first row
    holds the day's first and last request times instead, which give the gaps between days.
    """
    second, gap = F.col("second"), F.col("gap")
    request_times = filter_valid_ip_and_time(log).select("ip", second).distinct()
    day_window = Window.partitionBy("ip", period_start(second, DAY)).orderBy(second)
    full_day_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    intraday_gaps = (
        request_times.withColumns(
            {
                "gap": second - F.lag(second).over(day_window),
                "last": F.max(second).over(full_day_window),
            }
        )
        .groupBy(
            "ip", gap, F.when(gap.isNull(), F.struct(second, "last")).alias("ends")
        )
        .count()
    )
    prev_day_end = F.lag("ends.last").over(Window.partitionBy("ip").orderBy("ends"))
    return (
        intraday_gaps.withColumn(
            "gap", F.coalesce(gap, F.col("ends.second") - prev_day_end)
        )
        .filter(gap.isNotNull())
        .groupBy("ip", gap)
        .agg(F.sum("count").alias("count"))
    )


def detect_periodic_addresses(
    log: DataFrame, min_gaps: int = 20, min_modal_gap: int = 10
) -> DataFrame:
    """Return low-rate IPs with at least 80% of their gaps within one second of their modal gap."""
    gap = F.col("gap")
    count = F.col("count")
    modal_gap = F.col("usual_gap")
    modal_gap_expr = F.min_by(gap, F.struct(-count, gap)).over(Window.partitionBy("ip"))
    ip_stats = (
        build_interarrival_histogram(log)
        .withColumn("usual_gap", modal_gap_expr)
        .groupBy("ip", modal_gap)
        .agg(
            F.sum(count).alias("gap_count"),
            F.sum(F.when(F.abs(gap - modal_gap) <= 1, count)).alias("regular_count"),
        )
    )
    return ip_stats.filter(
        (F.col("gap_count") >= min_gaps)
        & (modal_gap >= min_modal_gap)
        & (F.col("regular_count") * 5 >= F.col("gap_count") * 4)
    ).select("ip", "gap_count", modal_gap, "regular_count")


def detect_path_scanners(log: DataFrame, min_paths: int = 10) -> DataFrame:
    """Return the hours in which an IP gets 4xx errors on at least ``min_paths`` distinct paths."""
    is_client_error = F.col("status").between(400, 499)
    return (
        filter_valid_ip_and_time(log)
        .groupBy("ip", hour_start(F.col("second")).alias("hour_start"))
        .agg(
            F.count("*").alias("request_count"),
            F.count_if(is_client_error).alias("failed_count"),
            F.count_distinct(F.when(is_client_error, uri_path(F.col("uri")))).alias(
                "failed_paths"
            ),
        )
        .filter(F.col("failed_paths") >= min_paths)
    )
