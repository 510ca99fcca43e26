"""Ingestion jobs and data quality audits that run against a data directory."""

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.geo.database import read_index
from footfall.ingest import audits, masking, parsing
from footfall.ingest.daily_reports import DailyReports
from footfall.ingest.retention import RETENTION_DAYS, TieredArchive
from footfall.ingest.warehouse import DailyAddressCounts, RequestStore
from footfall.plans.workspace import new_work_path
from footfall.sources import filesystem
from footfall.sources.access_log import read_log
from footfall.sources.outputs import publish
from footfall.sources.tables import read_raw_table, read_table, table_path

logger = logging.getLogger(__name__)

_PUBLIC_TRIAL_KEY = "not a secret, for trial exports only"


def json_lines_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the JSON Lines log into a typed table and quarantine corrupt lines.

    Each corrupt line is returned as one row flagged with ``is_corrupt``. A field of the wrong type
    becomes null without affecting other fields. Use the ``load-json-lines`` command for raw files.
    """
    lines = read_raw_table(spark, data_dir, "log_json_lines")
    loaded_df = parsing.load_json_lines(
        lines, output or new_work_path(spark, "json-lines")
    )
    return loaded_df.drop("referer", "raw_line", "set")


def json_files_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load JSON files of any layout into a typed table and quarantine unparseable files.

    Loads every record of a JSON Lines file, whereas a whole-file reader silently keeps only the
    first. Use the ``load-json-files`` command for raw files.
    """
    files = read_raw_table(spark, data_dir, "log_json_files")
    loaded_df = parsing.load_json_files(
        files, output or new_work_path(spark, "json-files")
    )
    return loaded_df.filter(~F.col("is_corrupt")).select(
        "file_id",
        "record_no",
        "ip",
        "request_time",
        "http_method",
        "uri",
        "status",
        "user_agent",
    )


def text_log_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert the text log to JSON Lines and quarantine invalid lines.

    Accepts the Common and Combined Log Formats and writes output that the JSON jobs can read.
    Use the ``load-text-log`` command for raw files.
    """
    lines = read_raw_table(spark, data_dir, "log_text_lines")
    return parsing.load_text_lines(
        lines, output or new_work_path(spark, "text-log")
    ).select(
        "line_id",
        "is_valid",
        "ip",
        "remote_user",
        "request_time",
        "http_method",
        "uri",
        "status",
        "bytes_sent",
        "referer",
        "user_agent",
    )


def access_log_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate and deduplicate the access log, and store it partitioned by date.

    Requests with an unparseable timestamp or an invalid IP address are quarantined, with the
    reason in ``outcome``. The load is idempotent.
    """
    store = RequestStore(spark, output or new_work_path(spark, "requests"))
    # Infer the schema from the files: an explicit one would hide missing columns from validation.
    store.load(spark.read.parquet(table_path(data_dir, "access_log")))
    return store.read().select(
        "request_id", "ip", "request_time", "log_date", "outcome", "copies"
    )


def ip_counts_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    before: dt.date | None = None,
) -> DataFrame:
    """Upsert each arrival date's batch into a table of daily request counts per IP address.

    Late-arriving rows increase the counts of earlier dates. The table tracks applied batches, so a
    rerun processes only those that are new or have grown.
    """
    counts = DailyAddressCounts(spark, output or new_work_path(spark, "address-counts"))
    counts.catch_up(read_log(spark, data_dir), before)
    return counts.read()


def daily_reports_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    before: dt.date | None = None,
) -> DataFrame:
    """Backfill missing daily IP address, bot and country reports, and list the completed ones.

    Each report is published atomically to a directory for its date, and an interrupted run resumes
    with the missing reports. Use the ``daily-reports`` command to pass each path separately.
    """
    reports = DailyReports(spark, output or new_work_path(spark, "daily-reports"))
    reports.run(read_log(spark, data_dir), read_index(spark, data_dir), before)
    return reports.finished()


def log_archive_retention(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    today: dt.date | None = None,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Archive the log, roll up dates past the retention period, and return daily totals.

    Daily request, distinct IP and byte counts stay exact. Files of expired requests are deleted if
    this run wrote them. Expired files from earlier runs are dropped from the archive but left on
    disk and logged in a warning.
    """
    archive = TieredArchive(spark, output or new_work_path(spark, "tiered-archive"))
    archive.add(read_log(spark, data_dir))
    archive.expire(today, retention_days)
    for orphaned_dir in archive.leftovers():
        logger.warning(
            "no longer part of the archive, and may be deleted: %s", orphaned_dir
        )
    return archive.daily_totals()


def log_masked_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    key_file: str | None = None,
) -> DataFrame:
    """Export requests for analysts with IP addresses and accounts pseudonymized.

    Query strings are removed; client, bot and country reports still work on the export. Tokens
    cannot be re-identified without the secret in ``key_file``, which is required when ``output``
    is set. A trial export to the work directory falls back to a public key, which offers no
    privacy protection.
    """
    if output and not key_file:
        raise ValueError("an export that is kept needs a key_file")
    if not key_file:
        logger.warning("this trial export uses a public key; do not hand it out")
    key = (
        filesystem.read_text(spark, key_file).strip() if key_file else _PUBLIC_TRIAL_KEY
    )
    log = read_log(spark, data_dir)
    index = read_index(spark, data_dir)
    masked_df = masking.mask_requests(log, index, key.encode())
    return publish(masked_df, output or new_work_path(spark, "masked-log"))


def json_layout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each JSON file's layout, duplicate status and records a whole-file reader would miss.

    Run this before relying on a report over multi-line JSON, where duplicate files are counted
    twice and only the first record of a JSON Lines file is read.
    """
    return audits.audit_file_layouts(
        read_raw_table(spark, data_dir, "log_json_files")
    ).drop("file_name")


def json_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and types in the JSON Lines log, with their frequencies.

    A key with multiple types or a share below 1 indicates schema drift. All records are scanned,
    so rare cases are reported too.
    """
    return audits.profile_field_types(read_raw_table(spark, data_dir, "log_json_lines"))


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, missing and malformed values per web host.

    Identifies hosts with faulty logging. A row may be counted in several columns.
    """
    return audits.audit_host_quality(read_log(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize request arrival delays at the collector per web host.

    Use this to choose the allowed lateness for per-minute counts. Delay buckets are named after
    their upper bound, and ``early`` rows indicate a clock that is running ahead.
    """
    return audits.summarize_arrival_delays(read_log(spark, data_dir))


def log_exports_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IP addresses whose request counts differ between a log's text and JSON exports.

    Shows which clients have requests missing from an export. ``difference`` is positive where the
    JSON export has fewer requests.
    """
    return audits.reconcile_exports(
        read_table(spark, data_dir, "log_text_lines"),
        read_raw_table(spark, data_dir, "log_json_lines"),
    )
