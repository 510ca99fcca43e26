"""Account abuse detection: account rings, brute-force attacks and impossible travel."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.addresses import address_key, is_address
from footfall.functions.times import HOUR, period_start, utc_date
from footfall.functions.uris import uri_path
from footfall.operators.components import connected_components
from footfall.operators.distinct import deduplicate_requests
from footfall.operators.lookup import Lookup
from footfall.operators.networks import NetworkIndex
from footfall.plans.evaluation import evaluate_once
from footfall.sources.access_log import filter_valid_ip_and_time, filter_valid_time

LOGIN_PATH = "/login"


def has_account() -> Column:
    """Return whether a log row has an account name in ``remote_user``."""
    return ~F.coalesce("remote_user", F.lit("")).isin("", "-")


def find_account_rings(log: DataFrame) -> DataFrame:
    """Group valid IPs into connected components linked by shared accounts.

    The graph is bipartite, with both IPs and accounts as vertices, so an account shared by
    thousands of IPs needs one edge per IP rather than one per pair.
    """
    ip_prefix, account_prefix = "a", "u"
    logins = log.filter(has_account()).select("ip", "remote_user").distinct()
    edges = logins.filter(is_address(F.col("ip"))).select(
        F.concat(F.lit(ip_prefix), "ip").alias("source"),
        F.concat(F.lit(account_prefix), "remote_user").alias("target"),
    )
    vertex, ip = F.col("vertex"), F.col("ip")
    members = connected_components(edges).select(
        F.when(vertex.startswith(ip_prefix), F.substr(vertex, F.lit(2))).alias("ip"),
        "component",
    )
    component_stats = members.groupBy("component").agg(
        F.min(ip).alias("group_ip"),
        F.count(ip).alias("group_size"),
        F.count_if(ip.isNull()).alias("account_count"),
    )
    return (
        Lookup.of(component_stats)
        .join(members.filter(ip.isNotNull()), ["component"])
        .drop("component")
    )


def detect_brute_forced_accounts(
    log: DataFrame, login_path: str = LOGIN_PATH, min_ips: int = 3
) -> DataFrame:
    """Return the accounts and UTC dates with failed logins from at least ``min_ips`` IPs.

    A user who forgets a password fails from one IP, whereas bots distribute their guesses so that
    no single IP stands out. An attempt is a POST to ``login_path`` from a valid IP. IPs are
    normalized and redelivered requests are deduplicated. ``admitted_ips`` counts the IPs that
    logged in after a failure on the same date, which may indicate a compromised password.
    """
    status = F.col("status")
    second = F.col("second")
    failure_count = F.col("refused")
    is_attempt = (uri_path(F.col("uri")) == login_path) & (
        F.lower("http_method") == "post"
    )
    is_failure = status.isin(401, 403)
    is_success = status.between(200, 399)
    attempts = log.filter(is_attempt & has_account())
    ip_stats = (
        filter_valid_time(
            deduplicate_requests(attempts, "remote_user", "ip", "time_text", "status")
        )
        .withColumn("key", evaluate_once(address_key(F.col("ip"))))
        .filter(F.col("key").isNotNull())
        .groupBy("remote_user", utc_date(second).alias("log_date"), "key")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(is_failure).alias("refused"),
            (
                F.max(F.when(is_success, second)) > F.min(F.when(is_failure, second))
            ).alias("got_in"),
        )
    )
    account_stats = ip_stats.groupBy("remote_user", "log_date").agg(
        F.sum("attempts").alias("attempt_count"),
        F.sum(failure_count).alias("refused_count"),
        F.count_if(failure_count > 0).alias("refused_ips"),
        F.count_if("got_in").alias("admitted_ips"),
    )
    return account_stats.filter(F.col("refused_ips") >= min_ips)


def detect_impossible_travel(log: DataFrame, index: NetworkIndex) -> DataFrame:
    """Return the UTC hours in which an account changes country within 3,600 seconds.

    ``countries`` covers the hour plus a 3,600-second lookback from its first request, while the
    counts cover only the hour itself. Only requests with a status from 200 to 399 and an IP with a
    known country are included.
    """
    successful = filter_valid_ip_and_time(
        log.filter(has_account() & F.col("status").between(200, 399))
    )
    second = F.col("second")
    is_current_hour = F.col("shift") == 0
    ip_stats = successful.groupBy(
        "remote_user", period_start(second, HOUR).alias("hour"), "ip"
    ).agg(
        F.min(second).alias("first"),
        F.max(second).alias("last"),
        F.count("*").alias("count"),
    )
    # Replicate each hour's countries into the next hour to cover the lookback.
    country_stats = (
        index.locate(ip_stats)
        .dropna(subset=["network", "country"])
        .withColumn("shift", F.explode(F.lit([0, HOUR])))
        .groupBy(
            "remote_user", (F.col("hour") + F.col("shift")).alias("hour"), "country"
        )
        .agg(
            F.min(F.when(is_current_hour, F.col("first"))).alias("first"),
            F.max("last").alias("last"),
            F.count_distinct(F.when(is_current_hour, address_key(F.col("ip")))).alias(
                "ip_count"
            ),
            F.sum(F.when(is_current_hour, F.col("count"))).alias("request_count"),
        )
    )
    hourly_stats = country_stats.groupBy("remote_user", "hour").agg(
        F.min("first").alias("first"),
        F.collect_list(F.struct("country", "last")).alias("seen"),
        *(F.sum(name).alias(name) for name in ("ip_count", "request_count")),
    )
    recent_countries = F.filter(
        "seen", lambda entry: entry["last"] >= F.col("first") - HOUR
    )["country"]
    return hourly_stats.filter(F.size(recent_countries) > 1).select(
        "remote_user",
        F.timestamp_seconds("hour").alias("hour_start"),
        F.sort_array(recent_countries).alias("countries"),
        "ip_count",
        "request_count",
    )
