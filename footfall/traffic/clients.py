"""Request metrics by client IP. IPs are compared as raw strings, and nulls form one group."""

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from footfall.functions.addresses import (
    address_key,
    is_address,
    key_number,
    key_version,
)
from footfall.functions.text import first_token, label
from footfall.functions.times import utc_date
from footfall.operators.distinct import count_requests
from footfall.operators.ranking import rank_all, top_n
from footfall.sources.access_log import filter_valid_ip_and_time

# Default number of IPs in a top-N ranking.
TOP_ADDRESSES = 50


def count_requests_by_ip(log: DataFrame) -> DataFrame:
    """Return ``request_count`` per ``ip``. Partial aggregation prevents skew from hot keys."""
    return log.groupBy("ip").agg(F.count("*").alias("request_count"))


def top_ips(
    requests: DataFrame,
    limit: int = TOP_ADDRESSES,
    observation: Observation | None = None,
) -> DataFrame:
    """Return ``ip`` and ``count`` for the IPs with the most requests in a JSON log.

    ``observation`` collects the corrupt record count as ``unreadable`` in the same pass.
    """
    counts = requests.groupBy("ip").agg(
        F.count("*").alias("count"), F.count_if("is_corrupt").alias("unreadable")
    )
    if observation is not None:
        counts = counts.observe(observation, F.sum("unreadable").alias("unreadable"))
    return top_n(counts.drop("unreadable"), limit, "count", "ip")


def count_lines_by_ip(lines: DataFrame) -> DataFrame:
    """Return the ``count`` of raw log lines per ``ip``, the text before the first space."""
    return lines.groupBy(first_token(F.col("raw_line")).alias("ip")).count()


def top_ips_in_text(lines: DataFrame, limit: int = TOP_ADDRESSES) -> DataFrame:
    """Return the top IPs from `count_lines_by_ip`, each with a printable ``label``."""
    top_counts = top_n(count_lines_by_ip(lines), limit, "count", "ip")
    return top_counts.withColumn("label", label(ip=F.col("ip"), count=F.col("count")))


def rank_ips(log: DataFrame) -> DataFrame:
    """Rank all IPs by request count, with their cumulative share of requests."""
    return rank_all(count_requests_by_ip(log), "request_count", "ip")


def build_ip_keys(log: DataFrame) -> DataFrame:
    """Return each IP string's version, numeric value and hex key, all null for an invalid IP."""
    key = F.col("ip_hex")
    return (
        count_requests_by_ip(log)
        .withColumn("ip_hex", address_key(F.col("ip")))
        .select(
            "ip",
            key_version(key).alias("ip_version"),
            key_number(key).alias("ip_number"),
            key,
            "request_count",
        )
    )


def find_ip_variants(log: DataFrame) -> DataFrame:
    """Find IPs with multiple string representations, which reports by ``ip`` count separately.

    ``usual_ip`` is the variant with the most requests, with ties going to the smallest string.
    ``other_count`` is the number of requests across all other variants.
    """
    request_count = F.col("request_count")
    return (
        count_requests_by_ip(log)
        .groupBy(address_key(F.col("ip")).alias("ip_hex"))
        .agg(
            F.min_by("ip", F.struct(-request_count, "ip")).alias("usual_ip"),
            F.count_if(is_address(F.col("ip"))).alias("spelling_count"),
            F.sum(request_count).alias("request_count"),
            (F.sum(request_count) - F.max(request_count)).alias("other_count"),
        )
        .filter(F.col("spelling_count") > 1)
    )


def first_and_last_requests(log: DataFrame) -> DataFrame:
    """Return each IP's first and last requests as structs, and the seconds between them."""
    request = F.struct("second", "request_id", "uri", "status")
    ip_stats = count_requests(filter_valid_ip_and_time(log), ["ip"], request)
    request_structs = [
        F.struct(
            f"{bound}.request_id",
            F.timestamp_seconds(f"{bound}.second").alias("request_time"),
            f"{bound}.uri",
            f"{bound}.status",
        ).alias(f"{bound}_request")
        for bound in ("first", "last")
    ]
    return ip_stats.select(
        "ip",
        *request_structs,
        (F.col("last.second") - F.col("first.second")).alias("span_seconds"),
        "request_count",
    )


def compute_daily_churn(log: DataFrame) -> DataFrame:
    """Count active, new and returning IPs per UTC date, and those lost since the previous day."""
    date = F.col("log_date")
    daily_ips = (
        filter_valid_ip_and_time(log)
        .select("ip", utc_date(F.col("second")).alias("log_date"))
        .distinct()
    )
    ip_window = Window.partitionBy("ip").orderBy(date)
    classified = daily_ips.select(
        date,
        F.when(F.lag(date).over(ip_window).isNull(), "new")
        .otherwise("returning")
        .alias("arrival"),
        F.lead(date).over(ip_window).eqNullSafe(F.date_add(date, 1)).alias("stays"),
    )
    changes = classified.select(
        F.stack(
            F.lit(2),
            date,
            "arrival",
            F.date_add(date, 1),
            F.when(~F.col("stays"), "lost"),
        ).alias("log_date", "change")
    )
    change = F.col("change")
    return (
        changes.groupBy(date)
        .agg(
            F.count_if(change != "lost").alias("active_count"),
            F.count_if(change == "new").alias("new_count"),
            F.count_if(change == "returning").alias("returning_count"),
            F.count_if(change == "lost").alias("lost_count"),
        )
        .filter(F.col("active_count") > 0)
    )
