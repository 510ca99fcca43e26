"""Streaming jobs that monitor a folder for new files.

Each job runs until stopped or, without an ``interval``, until it has processed all available
files. When restarted with the same ``output``, it resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from footfall.bots.rate_rule import THRESHOLD
from footfall.operators.networks import NetworkIndex
from footfall.sources.files import read_networks, stream_lines, stream_table
from footfall.streaming.archive import LogArchive
from footfall.streaming.bots import BlockList, ClosedBotMinutes
from footfall.streaming.counts import (
    AddressCounts,
    BotAlerts,
    CountryTraffic,
    WordCounts,
)
from footfall.streaming.sessions import AddressSessions


def _stream_access_log(spark: SparkSession, inbox: str) -> DataFrame:
    return stream_table(spark, inbox, "access_log")


def address_counts(
    spark: SparkSession, inbox: str, output: str, interval: str | None = None
) -> None:
    """Maintain running request counts per IP from text logs."""
    AddressCounts(spark, output).run(stream_lines(spark, inbox), interval)


def word_counts(
    spark: SparkSession, inbox: str, output: str, interval: str | None = None
) -> None:
    """Maintain running word counts from text files."""
    WordCounts(spark, output).run(stream_lines(spark, inbox, "body"), interval)


def bot_alerts(
    spark: SparkSession,
    inbox: str,
    output: str,
    threshold: int = THRESHOLD,
    interval: str | None = None,
) -> None:
    """Raise an alert as soon as an IP reaches the per-minute threshold in JSON Lines logs."""
    BotAlerts(spark, output, threshold).run(stream_lines(spark, inbox), interval)


def closed_bot_minutes(
    spark: SparkSession,
    inbox: str,
    output: str,
    threshold: int = THRESHOLD,
    interval: str | None = None,
) -> None:
    """Emit one final alert per flagged IP and minute in the access log."""
    ClosedBotMinutes(spark, output, threshold).run(
        _stream_access_log(spark, inbox), interval
    )


def block_list(
    spark: SparkSession,
    inbox: str,
    output: str,
    threshold: int = THRESHOLD,
    interval: str | None = None,
) -> None:
    """Maintain an IP blocklist from the access log."""
    BlockList(spark, output, threshold).run(_stream_access_log(spark, inbox), interval)


def country_traffic(
    spark: SparkSession,
    inbox: str,
    networks: str,
    output: str,
    interval: str | None = None,
) -> None:
    """Maintain hourly request and byte totals by country from the access log."""
    index = NetworkIndex(read_networks(spark, networks))
    CountryTraffic(spark, output, index).run(_stream_access_log(spark, inbox), interval)


def archive(
    spark: SparkSession, inbox: str, output: str, interval: str | None = None
) -> None:
    """Archive each request in the access log exactly once."""
    LogArchive(spark, output).run(_stream_access_log(spark, inbox), interval)


def sessions(
    spark: SparkSession, inbox: str, output: str, interval: str | None = None
) -> None:
    """Sessionize the access log by IP address."""
    AddressSessions(spark, output).run(_stream_access_log(spark, inbox), interval)
