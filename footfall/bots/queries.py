"""Bot detection queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from footfall.bots import accounts, evasion, impact, rate_limit, rate_rule, tuning
from footfall.bots.rate_rule import THRESHOLD
from footfall.geo.database import read_index
from footfall.plans.workspace import new_work_path
from footfall.sources.access_log import read_log
from footfall.sources.json_logs import parse_json_bodies
from footfall.sources.outputs import publish
from footfall.sources.tables import read_raw_table, read_table


def bot_detection(
    spark: SparkSession, data_dir: str, threshold: int = THRESHOLD
) -> DataFrame:
    """Return the top 100 (IP, minute) pairs in the JSON logs that reach the threshold.

    Humans rarely send ten requests per minute, so these are likely bots. Null IPs and unparseable
    timestamps form their own groups. The ``detect-bots`` command runs the same query on raw files
    in any time zone, and also reports corrupt input and prints the query plan.
    """
    files = read_raw_table(spark, data_dir, "log_json_files")
    return rate_rule.get_top_suspects(
        parse_json_bodies(files, "ip", "timestamp"), threshold
    )


def bot_detection_zoned(
    spark: SparkSession,
    data_dir: str,
    zone: str = "Europe/Berlin",
    threshold: int = THRESHOLD,
) -> DataFrame:
    """Return all flagged minutes in local time, keeping the repeated DST hour separate.

    Minutes are grouped in UTC and only formatted in ``zone``. Grouping by local time would merge
    two different minutes when DST ends and raise false alerts.
    """
    return rate_rule.get_suspects_with_local_time(
        read_log(spark, data_dir), zone, threshold
    )


def bot_episodes(
    spark: SparkSession, data_dir: str, threshold: int = THRESHOLD
) -> DataFrame:
    """Sessionize each IP's consecutive flagged minutes into episodes.

    This raises one alert per attack instead of one per minute. A single minute below the threshold
    ends an episode.
    """
    return rate_rule.sessionize_flagged_minutes(read_log(spark, data_dir), threshold)


def bot_sliding_window(
    spark: SparkSession, data_dir: str, threshold: int = THRESHOLD
) -> DataFrame:
    """Find IPs that reach the threshold in any 60-second window, even across minute boundaries.

    ``fixed_peak`` is the IP's highest count in a fixed one-minute window, and ``is_missed`` is true
    if the per-minute rule never flags it.
    """
    return evasion.detect_sliding_window_peaks(read_log(spark, data_dir), threshold)


def bot_subnets(
    spark: SparkSession, data_dir: str, threshold: int = THRESHOLD
) -> DataFrame:
    """Find subnets that reach the threshold while each of their IPs stays below it.

    Detects bots that rotate through neighbouring IPs. Subnets are /24 for IPv4 and /64 for IPv6,
    and are evaluated per minute. IPs are normalized, so equivalent notations count as one.
    """
    return evasion.detect_distributed_subnets(read_log(spark, data_dir), threshold)


def bot_regular_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find low-rate IPs that send requests at regular intervals.

    These never trigger the rate rule. An IP qualifies if it has at least 20 inter-arrival gaps, at
    least 80% of them are within one second of its modal gap, and that gap is 10 seconds or more.
    """
    return evasion.detect_periodic_addresses(read_log(spark, data_dir))


def bot_path_scanners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IPs that probe ten or more missing or forbidden paths in an hour.

    This is typical of scanners looking for exposed admin pages and backups. A request counts as
    failed if its status is from 400 to 499.
    """
    return evasion.detect_path_scanners(read_log(spark, data_dir))


def ip_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings of IPs linked by shared accounts.

    Each IP that uses an account is assigned the smallest IP in its ring as ``group_ip``. A large
    ring suggests a single operator behind many IPs.
    """
    return accounts.find_account_rings(read_log(spark, data_dir))


def bot_login_guessing(
    spark: SparkSession, data_dir: str, login_path: str = accounts.LOGIN_PATH
) -> DataFrame:
    """Find accounts with failed logins from three or more IPs in a day.

    Detects distributed brute-force attacks. An account with ``admitted_ips`` above zero should
    have its password reset.
    """
    return accounts.detect_brute_forced_accounts(read_log(spark, data_dir), login_path)


def account_country_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with successful requests from multiple countries within one hour.

    Impossible travel indicates that the login is shared, stolen or used through a proxy.
    """
    return accounts.detect_impossible_travel(
        read_log(spark, data_dir), read_index(spark, data_dir)
    )


def rate_limit_excess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests per IP that a rate limit of ten per minute would have throttled.

    Shows which clients a limiter would affect before it is enabled. Each IP's token bucket holds up
    to 60 credits and refills at one per second; a request costs 6. Redeliveries are deduplicated.
    """
    return rate_limit.find_throttled_requests(read_log(spark, data_dir))


def bot_share_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each country's requests that comes from flagged IPs.

    Distinguishes popular markets from sources of bot traffic. If an IP is flagged in any minute,
    all its requests count as bot traffic.
    """
    return impact.compute_bot_share_by_country(
        read_log(spark, data_dir), read_index(spark, data_dir)
    )


def bot_free_top_paths(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the log with flagged IPs removed, and rank the remaining paths.

    Shows what humans request, which crawler traffic otherwise obscures. The cleaned log has the
    same columns as the original, so any other job can read it.
    """
    cleaned = impact.filter_out_bots(read_log(spark, data_dir))
    return impact.get_top_paths(
        publish(cleaned, output or new_work_path(spark, "cleaned-log"))
    )


def user_agent_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each user agent is a declared bot and how often it triggers the rate rule.

    A user agent with many flagged requests that is not a declared bot is worth investigating. A
    request is flagged if its IP reaches the threshold in that minute.
    """
    return impact.build_user_agent_report(read_log(spark, data_dir))


def bot_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall for thresholds 1 to 60 against analyst labels.

    Shows the trade-off between detections and false positives as the threshold changes. Each IP is
    evaluated on its peak per-minute rate and its latest label.
    """
    labels = read_table(spark, data_dir, "ip_labels")
    return tuning.evaluate_thresholds(read_log(spark, data_dir), labels)


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily quantiles of the request count per IP and minute.

    Shows where the threshold falls in the distribution. ``per_mille`` 500 is the median, and 999
    is the 99.9th percentile.
    """
    return tuning.compute_rate_quantiles(read_log(spark, data_dir))
