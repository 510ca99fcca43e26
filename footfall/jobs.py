"""Jobs that read raw files directly from a path and print their results."""

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from footfall.bots.rate_rule import THRESHOLD, TOP_SUSPECTS, get_top_suspects
from footfall.geo.reports import (
    TOP_COUNTRIES,
    top_countries,
    top_countries_by_partition,
)
from footfall.ingest import audits, parsing
from footfall.ingest.daily_reports import DailyReports
from footfall.operators.networks import NetworkIndex
from footfall.sources.files import read_lines, read_networks, read_whole_files
from footfall.sources.json_logs import read_json_files, parse_json_lines
from footfall.sources.outputs import publish
from footfall.text.counts import TOP_WORDS, top_words
from footfall.traffic.clients import TOP_ADDRESSES, top_ips, top_ips_in_text


def count_addresses(spark: SparkSession, log: str, limit: int = TOP_ADDRESSES) -> None:
    """Print the addresses with the most requests in a JSON Lines log."""
    quality_metrics = Observation()
    ranking = top_ips(
        parse_json_lines(read_lines(spark, log), "ip"), limit, quality_metrics
    )
    ranking.show(limit, truncate=False)
    print(f"unreadable lines: {quality_metrics.get['unreadable'] or 0}")


def count_addresses_in_text(
    spark: SparkSession, log: str, limit: int = TOP_ADDRESSES
) -> None:
    """Print the addresses with the most lines in a text log."""
    _print_labels(top_ips_in_text(read_lines(spark, log), limit))


def detect_bots(
    spark: SparkSession,
    log: str,
    threshold: int = THRESHOLD,
    zone: str = "UTC",
    limit: int = TOP_SUSPECTS,
) -> None:
    """Print suspected bots by requests per minute in multi-line JSON logs, and the query plan."""
    quality_metrics = Observation()
    requests = read_json_files(spark, log, "ip", "timestamp")
    suspects = get_top_suspects(requests, threshold, zone, limit, quality_metrics)
    suspects.show(limit, truncate=False)
    print(f"unreadable files: {quality_metrics.get['unreadable'] or 0}")
    print(f"unreadable times: {quality_metrics.get['unreadable_times'] or 0}")
    suspects.explain("extended")


def count_countries(
    spark: SparkSession, log: str, networks: str, limit: int = TOP_COUNTRIES
) -> None:
    """Print the countries with the most requests in multi-line JSON logs."""
    index = NetworkIndex(read_networks(spark, networks))
    top_countries(read_json_files(spark, log, "ip"), index, limit).show(
        limit, truncate=False
    )


def count_countries_by_partition(
    spark: SparkSession, log: str, networks: str, limit: int = TOP_COUNTRIES
) -> None:
    """Print the country ranking, aggregated per partition using a prebuilt lookup."""
    index = NetworkIndex(read_networks(spark, networks))
    ranking = top_countries_by_partition(
        read_json_files(spark, log, "ip"), index, limit
    )
    ranking.show(limit, truncate=False)


def count_words(spark: SparkSession, text: str, limit: int = TOP_WORDS) -> None:
    """Print the most frequent words in text files."""
    _print_labels(top_words(read_lines(spark, text), F.col("raw_line"), limit))


def copy_lines(spark: SparkSession, text: str, output: str) -> None:
    """Copy all lines of UTF-8 text files to a new output directory."""
    publish(read_lines(spark, text).select("raw_line"), output, "text")


def audit_json_files(spark: SparkSession, log: str) -> DataFrame:
    """Report each JSON file's layout, record count and records a whole-file reader would miss."""
    return audits.audit_file_layouts(read_whole_files(spark, log))


def profile_json_lines(spark: SparkSession, log: str) -> DataFrame:
    """Infer the keys and types of a JSON Lines log from all its records."""
    return audits.profile_field_types(read_lines(spark, log)).orderBy(
        "field_name", "json_type"
    )


def load_json_lines(spark: SparkSession, log: str, output: str) -> None:
    """Load a JSON Lines log into a typed table and quarantine corrupt lines."""
    _print_load_summary(parsing.load_json_lines(read_lines(spark, log), output))


def load_json_files(spark: SparkSession, log: str, output: str) -> None:
    """Load JSON files of any layout into a typed table and quarantine unparseable files."""
    _print_load_summary(parsing.load_json_files(read_whole_files(spark, log), output))


def load_text_log(spark: SparkSession, log: str, output: str) -> None:
    """Convert Common or Combined Log Format lines to JSON Lines and quarantine invalid lines."""
    _print_load_summary(parsing.load_text_lines(read_lines(spark, log), output))


def write_daily_reports(
    spark: SparkSession,
    log: str,
    networks: str,
    output: str,
    before: dt.date | None = None,
) -> None:
    """Backfill missing daily reports from a Parquet access log and print the total report count."""
    reports = DailyReports(spark, output)
    reports.run(
        spark.read.parquet(log), NetworkIndex(read_networks(spark, networks)), before
    )
    print(f"finished reports: {reports.finished().count()}")


def _print_labels(ranking: DataFrame) -> None:
    for row in ranking.collect():
        print(row.label)


def _print_load_summary(loaded_df: DataFrame) -> None:
    counts = dict(loaded_df.groupBy("set").count().collect())
    print(
        f"records: {counts.get('records', 0)}, quarantined: {counts.get('quarantine', 0)}"
    )
