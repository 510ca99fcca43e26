"""Site navigation analysis: sessionization and link-based path ranking."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import MINUTE
from footfall.functions.uris import uri_path
from footfall.operators.distinct import count_requests
from footfall.operators.pagerank import page_rank
from footfall.operators.spans import merge_spans, time_slot
from footfall.sources.access_log import filter_valid_ip_and_time

IDLE_SECONDS = 30 * MINUTE


def sessionize_visits(log: DataFrame, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """Group requests by IP and user agent into visits that end after an inactivity timeout."""
    client_keys = ["ip", "user_agent"]
    requests = filter_valid_ip_and_time(log).withColumn(
        "slot", time_slot(F.col("second"), idle_seconds)
    )
    slots = count_requests(
        requests, ["slot", *client_keys], F.struct("second", "request_id", "uri")
    )
    visits = merge_spans(
        slots.withColumns(
            {"start": F.col("first.second"), "end": F.col("last.second")}
        ),
        client_keys,
        idle_seconds,
        F.sum("request_count").alias("request_count"),
        F.min_by("first.uri", "start").alias("entry_uri"),
        F.max_by("last.uri", "start").alias("exit_uri"),
    )
    return visits.select(
        *client_keys,
        F.timestamp_seconds("start").alias("started_at"),
        F.timestamp_seconds("end").alias("ended_at"),
        "request_count",
        "entry_uri",
        "exit_uri",
    )


def extract_site_links(log: DataFrame, origin: str) -> DataFrame:
    """Return one edge from referer path to request path per request referred by ``origin``.

    ``origin`` is the scheme and host with no trailing slash, such as ``https://www.example.org``.
    """
    referer, uri = F.col("referer"), F.col("uri")
    return log.filter(referer.startswith(f"{origin}/") & uri.isNotNull()).select(
        uri_path(F.substr(referer, F.lit(len(origin) + 1))).alias("source"),
        uri_path(uri).alias("target"),
    )


def rank_paths(log: DataFrame, origin: str, steps: int = 20) -> DataFrame:
    """Return the PageRank ``score`` of each ``path`` in the site's internal link graph."""
    return page_rank(extract_site_links(log, origin), steps).withColumnRenamed(
        "node", "path"
    )
