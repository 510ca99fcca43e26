"""Approximate IP metrics from sketches and samples that are much smaller than the log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import utc_date
from footfall.operators.sketches import find_heavy_hitters
from footfall.sources.access_log import filter_valid_ip_and_time

# 2**15 registers take 32 KB and give a standard error of about 0.5%.
_REGISTER_BITS = 15


def build_daily_ip_sketches(log: DataFrame) -> DataFrame:
    """Return ``request_count`` and a HyperLogLog ``sketch`` of the IPs for each ``log_date``."""
    # Hash the IPs first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("ip"), _REGISTER_BITS)
    return (
        filter_valid_ip_and_time(log)
        .groupBy(utc_date(F.col("second")).alias("log_date"))
        .agg(F.count("*").alias("request_count"), sketch.alias("sketch"))
    )


def estimate_distinct_ips(sketches: DataFrame) -> DataFrame:
    """Estimate distinct IPs per date (``day_ips``) and trailing 7-day window (``week_ips``).

    A date may have multiple sketches, such as an extra one for late-arriving rows.
    """
    is_same_day = F.col("age") == 0
    return (
        sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(F.date_add("log_date", "age").alias("log_date"))
        .agg(
            F.sum(F.when(is_same_day, F.col("request_count"))).alias("request_count"),
            F.hll_union_agg(F.when(is_same_day, F.col("sketch"))).alias("day"),
            F.hll_union_agg("sketch").alias("week"),
        )
        .filter(F.col("request_count").isNotNull())
        .select(
            "log_date",
            "request_count",
            F.hll_sketch_estimate("day").alias("day_ips"),
            F.hll_sketch_estimate("week").alias("week_ips"),
        )
    )


def find_heavy_hitter_ips(log: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find IPs with at least ``min_share`` of all requests, without shuffling by IP."""
    return find_heavy_hitters(log, F.col("ip"), min_share).withColumnRenamed(
        "value", "ip"
    )


def sample_by_ip(log: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Return all rows for a ``fraction`` of IPs, sampled by hashing the IP string and ``seed``."""
    ip_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "ip"), 32)
    return log.filter(F.col("ip").isNotNull() & (ip_hash < fraction * (1 << 32)))
