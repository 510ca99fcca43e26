"""A resumable job that writes the daily IP, bot and country reports."""

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.bots.rate_rule import THRESHOLD, TOP_SUSPECTS, count_requests_per_minute
from footfall.functions.times import utc_date
from footfall.geo.reports import TOP_COUNTRIES
from footfall.operators.networks import NetworkIndex
from footfall.operators.ranking import descending_order, top_n_per_group
from footfall.plans.workspace import materialize
from footfall.sources import filesystem
from footfall.sources.access_log import filter_valid_time
from footfall.sources.outputs import STAGING_DIR, read_if_present
from footfall.sources.tables import create_local_table
from footfall.traffic.clients import TOP_ADDRESSES

logger = logging.getLogger(__name__)

REPORTS = ("ips", "bots", "countries")

_LEDGER_SCHEMA = (
    "log_date date, report string, row_count bigint, request_sum bigint, written_at timestamp,"
    " log_rows bigint"
)


class DailyReports:
    """Writes reports to ``path/<report>/log_date=<date>``, with a ledger in ``path/finished``.

    Each partition is staged, renamed into place once complete, and then recorded in the ledger.
    A run writes only missing partitions and adds only missing ledger entries, so it can be
    interrupted at any point and resumed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def finished(self) -> DataFrame:
        """Return the ledger: each completed report's row count, request total and write time."""
        return self._ledger().drop("log_rows")

    def run(
        self, log: DataFrame, index: NetworkIndex, cutoff_date: dt.date | None = None
    ) -> None:
        """Write the missing reports for all dates in ``log``, computed in a single pass.

        Completed reports are never rewritten. If the log is still growing, set the exclusive
        ``cutoff_date`` to the first date that may be incomplete. Late-arriving rows for a
        completed date trigger a warning.
        """
        date = F.col("log_date").cast("string")
        ledger = self.finished().groupBy("report").agg(F.collect_set(date)).collect()
        recorded = {report: set(dict(ledger).get(report, ())) for report in REPORTS}
        completed_dates = list(set.intersection(*recorded.values()))
        pending = filter_valid_time(log).withColumn(
            "log_date", utc_date(F.col("second"))
        )
        if cutoff_date is not None:
            pending = pending.filter(F.col("log_date") < cutoff_date)
        if completed_dates:
            self._warn_of_unreported(pending, date.isin(completed_dates))
        counts = materialize(
            _count_by_address(pending.filter(~date.isin(completed_dates)))
        )
        log_counts = dict(counts.groupBy(date).sum("request_count").collect())
        for report, report_df in _build_reports(counts, index).items():
            missing = {
                day: log_counts[day]
                for day in sorted(log_counts.keys() - recorded[report])
            }
            if missing:
                self._write(report, report_df, list(missing))
                self._enter(report, missing)

    def _ledger(self) -> DataFrame:
        return read_if_present(self.spark, f"{self.path}/finished", _LEDGER_SCHEMA)

    def _warn_of_unreported(self, requests: DataFrame, is_finished: Column) -> None:
        entries = self._ledger().filter(is_finished & (F.col("report") == REPORTS[0]))
        reported_count = entries.agg(F.sum("log_rows")).first()[0] or 0
        if (late_count := requests.filter(is_finished).count() - reported_count) > 0:
            logger.warning(
                "%d rows came after their date's reports and are in none", late_count
            )

    def _write(self, report: str, report_df: DataFrame, dates: list[str]) -> None:
        report_dir = f"{self.path}/{report}"
        existing_partitions = set(filesystem.children(self.spark, report_dir))
        missing_dates = [
            date for date in dates if f"log_date={date}" not in existing_partitions
        ]
        staging = filesystem.ScratchDirectory(self.spark, self.path, STAGING_DIR)
        pending = report_df.filter(F.col("log_date").cast("string").isin(missing_dates))
        pending.write.parquet(staging.path, partitionBy="log_date")
        for date in missing_dates:
            partition = f"log_date={date}"
            # Spark does not create a partition directory for an empty report.
            filesystem.make_dirs(self.spark, f"{staging.path}/{partition}")
            filesystem.move(
                self.spark, f"{staging.path}/{partition}", f"{report_dir}/{partition}"
            )
        staging.remove()

    def _enter(self, report: str, log_counts: dict[str, int]) -> None:
        """Append ledger entries from the stored output, which an earlier run may have written."""
        schema = "log_date string, request_count bigint"
        stored = read_if_present(self.spark, f"{self.path}/{report}", schema)
        dates = create_local_table(
            self.spark, log_counts.items(), "log_date string, log_rows bigint"
        )
        entries = (
            stored.filter(F.col("log_date").isin(list(log_counts)))
            .unionByName(dates, allowMissingColumns=True)
            .groupBy(F.col("log_date").cast("date"))
            .agg(
                F.lit(report).alias("report"),
                F.count("request_count").alias("row_count"),
                F.coalesce(F.sum("request_count"), F.lit(0)).alias("request_sum"),
                F.current_timestamp().alias("written_at"),
                F.max("log_rows").alias("log_rows"),
            )
        )
        entries.write.parquet(f"{self.path}/finished", "append")


def _count_by_address(requests: DataFrame) -> DataFrame:
    """Count requests by date, IP and minute, grouping minutes below the threshold under null."""
    count = F.col("request_count")
    flagged_minute = F.when(count >= THRESHOLD, F.timestamp_seconds("minute"))
    return (
        count_requests_per_minute(requests, "log_date", "ip")
        .groupBy("log_date", "ip", flagged_minute.alias("minute_start"))
        .agg(F.sum(count).alias("request_count"))
    )


def _build_reports(counts: DataFrame, index: NetworkIndex) -> dict[str, DataFrame]:
    def top_n_per_day(df: DataFrame, limit: int, *tiebreakers: str) -> DataFrame:
        return top_n_per_group(
            df, ["log_date"], limit, descending_order("request_count", *tiebreakers)
        )

    total = F.sum("request_count").alias("request_count")
    per_ip = counts.groupBy("log_date", "ip").agg(total)
    suspects = counts.filter(F.col("minute_start").isNotNull())
    per_country = index.locate(per_ip).groupBy("log_date", "country").agg(total)
    return {
        "ips": top_n_per_day(per_ip, TOP_ADDRESSES, "ip"),
        "bots": top_n_per_day(suspects, TOP_SUSPECTS, "ip", "minute_start"),
        "countries": top_n_per_day(per_country, TOP_COUNTRIES, "country"),
    }
