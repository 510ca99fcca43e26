"""Basic rate rule: flag IPs that send too many requests in a fixed one-minute window."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from footfall.functions.times import (
    DAY,
    MINUTE,
    parse_log_epoch_seconds,
    minute_label,
    period_start,
    to_local_seconds,
)
from footfall.operators.ranking import top_n
from footfall.operators.spans import merge_spans
from footfall.sources.access_log import filter_valid_ip_and_time

# Requests per minute at which an IP is flagged, and the number of top suspects to return.
THRESHOLD = 10
TOP_SUSPECTS = 100


def get_top_suspects(
    requests: DataFrame,
    threshold: int = THRESHOLD,
    zone: str = "UTC",
    limit: int = TOP_SUSPECTS,
    observation: Observation | None = None,
) -> DataFrame:
    """Return the top (``ip``, ``minute_bucket``) pairs in a JSON log that reach ``threshold``.

    Buckets use local time in ``zone``, so minutes repeated when DST ends share a bucket;
    `get_suspects_with_local_time` keeps them separate. Null IPs and unparseable timestamps are
    grouped like any other value. In the same pass, ``observation`` collects counts of corrupt
    inputs (``unreadable``) and other requests with unparseable timestamps (``unreadable_times``).
    """
    minute = F.col("minute")
    count = F.col("request_count")
    corrupt_count = F.col("unreadable")
    counts = (
        requests.withColumn(
            "clock", to_local_seconds(parse_log_epoch_seconds(F.col("timestamp")), zone)
        )
        .groupBy("ip", period_start(F.col("clock"), MINUTE).alias("minute"))
        .agg(
            F.count("*").alias("request_count"),
            F.count_if("is_corrupt").alias("unreadable"),
        )
    )
    if observation is not None:
        counts = counts.observe(
            observation,
            F.sum(corrupt_count).alias("unreadable"),
            F.sum(F.when(minute.isNull(), count - corrupt_count)).alias(
                "unreadable_times"
            ),
        )
    suspects = top_n(
        counts.filter(count >= threshold), limit, "request_count", "ip", "minute"
    )
    return suspects.select("ip", minute_label(minute).alias("minute_bucket"), count)


def count_requests_per_minute(requests: DataFrame, *keys: str) -> DataFrame:
    """Compute ``request_count`` by ``keys`` and ``minute`` (UTC minute start, in epoch seconds)."""
    minute = period_start(F.col("second"), MINUTE).alias("minute")
    return requests.groupBy(*keys, minute).agg(F.count("*").alias("request_count"))


def get_flagged_minutes(log: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Return ``ip``, ``minute`` and ``request_count`` wherever an IP reaches ``threshold``."""
    return count_requests_per_minute(filter_valid_ip_and_time(log), "ip").filter(
        F.col("request_count") >= threshold
    )


def get_flagged_addresses(log: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Return the distinct IPs with at least one flagged minute."""
    return get_flagged_minutes(log, threshold).select("ip").distinct()


def get_suspects_with_local_time(
    log: DataFrame, zone: str, threshold: int = THRESHOLD
) -> DataFrame:
    """Return flagged minutes with local time and UTC offset. ``zone`` does not affect grouping."""
    minute = F.col("minute")
    return get_flagged_minutes(log, threshold).select(
        "ip",
        F.timestamp_seconds(minute).alias("minute_start"),
        minute_label(minute, zone).alias("local_minute"),
        ((to_local_seconds(minute, zone) - minute) / MINUTE)
        .cast("int")
        .alias("offset_minutes"),
        "request_count",
    )


def sessionize_flagged_minutes(log: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Merge each IP's consecutive flagged minutes into episodes, giving one alert per attack.

    Episodes are built per day and then merged across midnight, which parallelizes the work for an
    IP that is flagged continuously.
    """
    minute = F.col("minute")
    spans = get_flagged_minutes(log, threshold).select(
        "ip",
        period_start(minute, DAY).alias("day"),
        minute.alias("start"),
        minute.alias("end"),
        F.lit(1).alias("minute_count"),
        "request_count",
        F.col("request_count").alias("peak_count"),
    )
    agg_exprs = [
        F.sum("minute_count").alias("minute_count"),
        F.sum("request_count").alias("request_count"),
        F.max("peak_count").alias("peak_count"),
    ]
    daily_spans = merge_spans(spans, ["ip", "day"], MINUTE, *agg_exprs)
    return merge_spans(daily_spans, ["ip"], MINUTE, *agg_exprs).select(
        "ip",
        F.timestamp_seconds("start").alias("first_minute"),
        F.timestamp_seconds("end").alias("last_minute"),
        "minute_count",
        "request_count",
        "peak_count",
    )
