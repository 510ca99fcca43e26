"""Traffic queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.times import minute_label, parse_utc_offset_minutes
from footfall.operators.distinct import deduplicate_requests
from footfall.operators.folds import compute_subtraction_folds
from footfall.plans.workspace import new_work_path
from footfall.sources.access_log import read_log, with_epoch_second
from footfall.sources.json_logs import parse_json_lines
from footfall.sources.outputs import publish
from footfall.sources.tables import read_raw_table, read_table
from footfall.traffic import (
    clients,
    estimates,
    funnel,
    navigation,
    outages,
    routes,
    volume,
)

SHOP_ORIGIN = "https://www.shop.example"


def ip_request_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 IPs with the most requests in the JSON Lines log.

    Shows which clients generate the most load. IPs are compared as raw strings, and a corrupt line
    counts as one request with a null IP. The ``count-addresses`` command does the same on raw
    files and reports the corrupt lines.
    """
    lines = read_raw_table(spark, data_dir, "log_json_lines")
    return clients.top_ips(parse_json_lines(lines, "ip"))


def ip_request_count_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 IPs with the most lines in the text log.

    The IP is the text before a line's first space, so malformed lines are also counted. The
    ``count-addresses-in-text`` command prints the labels for raw files.
    """
    return clients.top_ips_in_text(read_table(spark, data_dir, "log_text_lines"))


def ip_ranking(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all IPs ranked by request count, to show how concentrated the traffic is.

    ``running_share`` is the cumulative share of requests up to each ``place``.
    """
    ranking = clients.rank_ips(read_log(spark, data_dir))
    return publish(ranking, output or new_work_path(spark, "address-ranking"))


def ip_to_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each IP string and map it to a canonical key shared by all its variants.

    ``ip_hex`` is the key, and ``ip_number`` is its numeric value for IPv4. Both are null for an
    invalid IP.
    """
    return clients.build_ip_keys(read_log(spark, data_dir))


def ip_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IPs whose requests are split across multiple string representations.

    Most reports group by the raw IP string. This shows where that undercounts a client's traffic,
    for example in the bot detection rule.
    """
    return clients.find_ip_variants(read_log(spark, data_dir))


def ip_first_last_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last request for each IP.

    Shows when a client was first seen and its latest activity. Requests are ordered by time and
    then by ID, and duplicate records count once.
    """
    return clients.first_and_last_requests(read_log(spark, data_dir))


def returning_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, returning and lost IPs by day.

    An IP is new on its first active UTC date, and lost on an inactive date that directly follows
    an active one. Dates without requests are omitted.
    """
    return clients.compute_daily_churn(read_log(spark, data_dir))


def ordered_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute left and right subtraction folds of each IP's response sizes in request ID order.

    Sizes 10, 5 and 2 give ``(10 - 5) - 2 = 3`` for the left fold and ``10 - (5 - 2) = 7`` for the
    right fold. Duplicate records count once, and an IP may have any number of values.
    """
    requests_with_size = read_log(spark, data_dir).filter(
        F.col("bytes_sent").isNotNull()
    )
    return compute_subtraction_folds(
        deduplicate_requests(requests_with_size, "ip", "bytes_sent"),
        "ip",
        "request_id",
        "bytes_sent",
    )


def parse_log_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's request time, logged offset and UTC minute; null if the time is invalid.

    Web hosts log their own UTC offsets, so timestamps must be normalized before comparison. An
    invalid timestamp never fails the job.
    """
    second = F.col("second")
    offset = parse_utc_offset_minutes(F.col("time_text"))
    return with_epoch_second(read_log(spark, data_dir)).select(
        "request_id",
        F.timestamp_seconds(second).alias("request_time"),
        F.when(second.isNotNull(), offset).alias("offset_minutes"),
        minute_label(second).alias("minute_bucket"),
    )


def traffic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the entire log in one row.

    Returns requests, distinct IPs, bytes and the time range as control totals for other reports.
    ``mean_bytes`` excludes requests with a null response size.
    """
    return volume.compute_totals(read_log(spark, data_dir))


def local_rows_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the status class lookup table and count the requests in each class.

    The classes are local Python rows with an explicit schema; `volume.create_status_class_table`
    also accepts custom rows. A null or unclassified status counts as ``Unknown``.
    """
    status_classes = volume.create_status_class_table(spark)
    status_classes.show()
    return volume.count_requests_by_status_class(
        read_log(spark, data_dir), status_classes
    )


def largest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 requests with the largest responses.

    Identifies the downloads that consume the most bandwidth. Duplicate records count once, and
    ties go to the smaller request ID.
    """
    return volume.largest_requests(read_log(spark, data_dir))


def requests_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per minute, filling gaps with zeros.

    Every UTC date with a request includes all 1,440 minutes, so charts show outages instead of
    interpolating across them. ``error_count`` counts 5xx responses.
    """
    return volume.build_minute_series(read_log(spark, data_dir))


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours with more than twice the baseline request count for their time of day.

    The baseline is the median over all non-empty hours at the same UTC hour of day, which is
    robust to the spikes themselves. ``top_ip`` is the first IP to investigate.
    """
    return volume.detect_hourly_spikes(read_log(spark, data_dir))


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each client's requests into visits with a 30-minute inactivity timeout.

    A client is an IP and user agent pair, which distinguishes users behind a shared gateway.
    Each visit has start and end times, a request count, and entry and exit URIs.
    """
    return navigation.sessionize_visits(read_log(spark, data_dir))


def checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the visits from each referring site that reach the cart, checkout and order steps.

    Shows which traffic sources convert. A visit is attributed to the referer host of its first
    request, falling back to ``(direct)``. Steps count only if they were served successfully and
    in order.
    """
    return funnel.funnel_by_source(read_log(spark, data_dir))


def outage_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect web host outages and count the affected requests and IPs.

    A host is down in a five-minute slot with at least five server errors and an error rate of at
    least 20%. Consecutive outage slots form one incident, regardless of which hosts are down.
    """
    return outages.detect_outages(read_log(spark, data_dir))


def path_rank(
    spark: SparkSession, data_dir: str, origin: str = SHOP_ORIGIN
) -> DataFrame:
    """Rank the site's paths by PageRank over visitor clicks.

    Each request referred by a page of ``origin`` is an edge, and ``score`` is the PageRank after
    20 iterations. Clients that fetch pages without following links do not affect the scores.
    """
    return navigation.rank_paths(read_log(spark, data_dir), origin)


def uri_route_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer route templates from raw paths, and count requests and bots for each.

    Collapses thousands of paths such as ``/catalog/shoes/17`` into a few readable routes such as
    ``/catalog/*/*``. Every request with a URI maps to exactly one route.
    """
    return routes.aggregate_route_traffic(read_log(spark, data_dir))


def approx_distinct_ips(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily IP sketches and use them to estimate daily and weekly distinct counts.

    Daily distinct counts are not additive, but their sketches can be merged without rescanning
    the log. ``week_ips`` covers the date and the preceding six days.
    """
    sketches = estimates.build_daily_ip_sketches(read_log(spark, data_dir))
    stored_sketches = publish(
        sketches, output or new_work_path(spark, "address-sketches")
    )
    return estimates.estimate_distinct_ips(stored_sketches)


def approx_heavy_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IPs with at least 0.1% of all requests, using bounded memory.

    There are no false negatives, and no IP below half that share is returned. The count error is
    less than 0.025% of ``total_count``.
    """
    return estimates.find_heavy_hitter_ips(read_log(spark, data_dir))


def ip_sample(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all rows for a deterministic 10% sample of IPs, and count them by IP.

    Row-level sampling would reduce each IP's request rate to a tenth. Sampling by IP preserves
    the rates, so bot rules can be tested on the sample.
    """
    sample = estimates.sample_by_ip(read_log(spark, data_dir))
    return clients.count_requests_by_ip(
        publish(sample, output or new_work_path(spark, "sample-log"))
    )
