"""Streaming jobs run as backfills: each processes an input table in several micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from footfall.geo.database import read_index
from footfall.plans.workspace import new_work_path
from footfall.streaming.archive import LogArchive
from footfall.streaming.bots import BlockList, ClosedBotMinutes
from footfall.streaming.counts import (
    AddressCounts,
    BotAlerts,
    CountryTraffic,
    WordCounts,
)
from footfall.streaming.replay import backfill, by_arrival
from footfall.streaming.sessions import AddressSessions


def stream_ip_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain running request counts per IP from the text log.

    Returns the table after the last batch. Use ``watch address-counts`` to monitor a folder of
    raw logs.
    """
    job = AddressCounts(spark, output or new_work_path(spark, "live-address-counts"))
    backfill(job, data_dir, "log_text_lines")
    return job.read()


def stream_word_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain running word counts from text files.

    Returns the table after the last batch. Use ``watch word-counts`` to monitor a folder of
    raw files.
    """
    job = WordCounts(spark, output or new_work_path(spark, "live-word-counts"))
    backfill(job, data_dir, "text_files")
    return job.read()


def stream_bot_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Raise an alert as soon as an IP in the JSON log reaches ten requests in a minute.

    Further requests for that minute update the alert, no matter how late they arrive. Use
    ``watch bot-alerts`` to monitor a folder of raw logs.
    """
    job = BotAlerts(spark, output or new_work_path(spark, "live-bot-alerts"))
    backfill(job, data_dir, "log_json_lines")
    return job.read()


def stream_closed_bot_minutes(
    spark: SparkSession, data_dir: str, output: str | None = None, final: bool = False
) -> DataFrame:
    """Emit one final alert per flagged IP and minute, allowing ten minutes for late data.

    Intended for consumers that cannot handle retractions. Rows that arrive after the cutoff go to
    a side table, and closed windows are evicted from state. The result includes windows still open
    at the end of the log. If ``output`` is set, they stay open for a later run unless ``final``
    is true.
    """
    job = ClosedBotMinutes(spark, output or new_work_path(spark, "closed-bot-minutes"))
    backfill(job, data_dir, "access_log", by_arrival)
    if final or not output:
        job.finish()
    return job.read().union(job.pending())


def stream_bot_blocklist(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a blocklist with one entry per flagged IP.

    Each entry records when the IP was first and last flagged, the number of flagged minutes, and
    its peak requests per minute. Redelivered requests are deduplicated.
    """
    job = BlockList(spark, output or new_work_path(spark, "block-list"))
    backfill(job, data_dir, "access_log", by_arrival, ["request_id", "ip", "time_text"])
    return job.read()


def stream_country_traffic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain hourly request and byte totals by country.

    Late rows count toward their event-time hour. Rows with an invalid timestamp have a null hour.
    """
    path = output or new_work_path(spark, "live-country-traffic")
    job = CountryTraffic(spark, path, read_index(spark, data_dir))
    backfill(job, data_dir, "access_log", by_arrival, ["ip", "time_text", "bytes_sent"])
    return job.read()


def stream_log_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive each request exactly once, partitioned by date.

    The collector may redeliver a request at any time. The result is read back from the archive.
    """
    job = LogArchive(spark, output or new_work_path(spark, "log-archive"))
    backfill(job, data_dir, "access_log", by_arrival)
    return job.read().select(
        "request_id", "log_date", "request_time", "ip", "uri", "status"
    )


def stream_ip_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize requests by IP, merging sessions when late rows close the gap between them.

    A session ends after 30 minutes of inactivity. Sessions that are still open are included.
    """
    job = AddressSessions(spark, output or new_work_path(spark, "live-sessions"))
    backfill(job, data_dir, "access_log", by_arrival, ["ip", "time_text"])
    return job.read()
