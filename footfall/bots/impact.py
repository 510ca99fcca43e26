"""Measure bot traffic and filter it out of the access log."""

import functools
import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.bots.rate_rule import (
    THRESHOLD,
    get_flagged_addresses,
    count_requests_per_minute,
)
from footfall.functions.uris import uri_path
from footfall.operators.lookup import Lookup
from footfall.operators.networks import NetworkIndex
from footfall.operators.ranking import top_n
from footfall.sources.access_log import with_epoch_second

# User agent substrings that identify a self-declared bot.
BOT_KEYWORDS = ("bot", "crawler", "spider")


def is_declared_bot(user_agent: Column) -> Column:
    """Return whether a user agent contains any of `BOT_KEYWORDS`, ignoring case; false for null."""
    matches = (F.lower(user_agent).contains(keyword) for keyword in BOT_KEYWORDS)
    return user_agent.isNotNull() & functools.reduce(operator.or_, matches)


def compute_bot_share_by_country(
    log: DataFrame, index: NetworkIndex, threshold: int = THRESHOLD
) -> DataFrame:
    """Return request counts per country and the share from IPs flagged at least once."""
    count = F.col("request_count")
    is_bot = F.col("is_bot")
    is_flagged = (
        F.col("ip").isNotNull() & F.col("minute").isNotNull() & (count >= threshold)
    )
    ip_stats = (
        count_requests_per_minute(with_epoch_second(log), "ip")
        .groupBy("ip")
        .agg(F.bool_or(is_flagged).alias("is_bot"), F.sum(count).alias("request_count"))
    )
    country_stats = (
        index.locate(ip_stats)
        .groupBy("country")
        .agg(
            F.sum(count).alias("request_count"),
            F.sum(F.when(is_bot, count).otherwise(0)).alias("bot_request_count"),
            F.count_if(is_bot).alias("bot_count"),
        )
    )
    return country_stats.withColumn("bot_share", F.col("bot_request_count") / count)


def filter_out_bots(log: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Remove all log rows from IPs flagged at least once."""
    return Lookup.of(get_flagged_addresses(log, threshold)).join(
        log, ["ip"], "left_anti"
    )


def get_top_paths(log: DataFrame, limit: int = 100) -> DataFrame:
    """Return the most requested paths with their distinct IP counts."""
    path_stats = (
        log.filter(F.col("uri").isNotNull())
        .groupBy(uri_path(F.col("uri")).alias("path"))
        .agg(
            F.count("*").alias("request_count"),
            F.count_distinct("ip").alias("ip_count"),
        )
    )
    return top_n(path_stats, limit, "request_count", "path")


def build_user_agent_report(log: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Report whether each user agent is a declared bot and its request count in flagged minutes."""
    count = F.col("request_count")
    has_ip_and_time = F.col("ip").isNotNull() & F.col("minute").isNotNull()
    # Rows with a null IP or time are never flagged, so salt them by user agent to avoid skew.
    minute_window = Window.partitionBy(
        "ip", "minute", F.when(~has_ip_and_time, F.col("user_agent"))
    )
    return (
        count_requests_per_minute(with_epoch_second(log), "ip", "user_agent")
        .withColumn(
            "is_flagged",
            has_ip_and_time & (F.sum(count).over(minute_window) >= threshold),
        )
        .groupBy("user_agent")
        .agg(
            F.sum(count).alias("request_count"),
            F.count_distinct("ip").alias("ip_count"),
            is_declared_bot(F.col("user_agent")).alias("is_declared_bot"),
            F.sum(F.when(F.col("is_flagged"), count).otherwise(0)).alias(
                "flagged_count"
            ),
        )
    )
