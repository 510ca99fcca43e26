"""Web host outage detection based on server error rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import MINUTE, period_start
from footfall.operators.distinct import count_requests
from footfall.operators.lookup import Lookup
from footfall.operators.spans import merge_spans
from footfall.plans.workspace import materialize
from footfall.sources.access_log import filter_valid_time


def detect_outages(
    log: DataFrame,
    slot_seconds: int = 5 * MINUTE,
    min_failures: int = 5,
    max_requests_per_failure: int = 5,
) -> DataFrame:
    """Merge consecutive time slots with any host down into outages, and count the affected IPs.

    A host is down in a slot if it has at least ``min_failures`` 5xx responses and an error rate of
    at least ``1 / max_requests_per_failure``. Duplicate records count once. Merging uses one row
    per slot, so its cost is bounded by the time range regardless of log size.
    """
    request_count = F.col("request_count")
    failed_count = F.col("failed_count")
    start = period_start(F.col("second"), slot_seconds)
    has_failed = F.col("status").between(500, 599)
    requests = filter_valid_time(log).withColumns(
        {"start": start, "has_failed": has_failed}
    )
    count_aggs = [
        F.sum(request_count).alias("request_count"),
        F.sum(failed_count).alias("failed_count"),
    ]
    is_down = (failed_count >= min_failures) & (
        failed_count * max_requests_per_failure >= request_count
    )
    outage_slots = (
        count_requests(requests, ["start", "web_host", "has_failed"])
        .withColumn(
            "failed_count", F.when(F.col("has_failed"), request_count).otherwise(0)
        )
        .groupBy("start", "web_host")
        .agg(*count_aggs)
        .groupBy("start", (F.col("start") + slot_seconds).alias("end"))
        .agg(
            F.collect_list(F.when(is_down, F.col("web_host"))).alias("down_hosts"),
            *count_aggs
        )
        .filter(F.size("down_hosts") > 0)
    )
    hosts = F.sort_array(F.array_distinct(F.flatten(F.collect_set("down_hosts"))))
    outages = materialize(
        merge_spans(outage_slots, [], 0, hosts.alias("down_hosts"), *count_aggs)
    )

    slot_starts = F.explode(
        F.sequence("start", F.col("end") - slot_seconds, F.lit(slot_seconds))
    )
    outage_lookup = Lookup.of(
        outages.select(F.col("start").alias("run"), slot_starts.alias("start"))
    )
    failures = outage_lookup.join(
        requests.filter(has_failed).select("start", "ip").distinct(), ["start"]
    )
    affected_ip_counts = failures.groupBy("run").agg(
        F.count_distinct("ip").alias("ip_count")
    )
    return outages.join(affected_ip_counts, F.col("start") == F.col("run")).select(
        F.timestamp_seconds("start").alias("started_at"),
        F.timestamp_seconds("end").alias("ended_at"),
        "down_hosts",
        request_count,
        failed_count,
        "ip_count",
    )
