"""A tiered archive that keeps recent requests in full and aggregates older ones by IP address."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.times import parse_log_epoch_seconds, utc_date
from footfall.operators.distinct import deduplicate_with_counts
from footfall.sources import filesystem
from footfall.sources.tables import SCHEMAS
from footfall.sources.versioned import VersionedTable

RETENTION_DAYS = 7

_EPOCH = dt.datetime(1970, 1, 1)


class TieredArchive:
    """A request archive partitioned by ``log_date`` and ``tier``.

    The "detail" tier has one row per request. The "summary" tier has one row per IP address, with
    only ``ip``, ``request_count`` and the sum of ``bytes_sent``. Both tiers are partitions of one
    `VersionedTable`, so a date moves between tiers atomically. Requests with an unparseable
    timestamp fall back to their arrival date.
    """

    SCHEMA = (
        f"{SCHEMAS['access_log']}, log_date date, tier string, request_count bigint"
    )

    def __init__(self, spark: SparkSession, path: str):
        partition = F.concat_ws("_", "tier", "log_date")
        self.table = VersionedTable(
            spark, path, self.SCHEMA, partition, retained_versions=1
        )

    def add(self, log: DataFrame) -> None:
        """Deduplicate and append requests that arrived after the archive's high-water mark."""
        received_at = F.col("received_at")
        if (watermark := self.table.progress.get("arrived")) is not None:
            log = log.filter(received_at > F.timestamp_micros(F.lit(watermark)))
        if (
            new_watermark := log.agg(F.unix_micros(F.max(received_at))).first()[0]
        ) is None:
            return
        epoch_seconds = F.coalesce(
            parse_log_epoch_seconds(F.col("time_text")), F.unix_seconds("received_at")
        )
        detail_df = log.withColumns(
            {"log_date": utc_date(epoch_seconds), "tier": F.lit("detail")}
        )
        # Duplicates share a date, so one shuffle serves both deduplication and output partitioning.
        requests = deduplicate_with_counts(
            self.table.with_part(detail_df), "part"
        ).drop("copies")
        self.table.append(
            requests.selectExpr("*", "1L AS request_count"), {"arrived": new_watermark}
        )

    def expire(
        self, today: dt.date | None = None, retention_days: int = RETENTION_DAYS
    ) -> None:
        """Replace requests dated at least ``retention_days`` before ``today`` with summary rows.

        ``today`` defaults to the UTC date of the latest arrival. Only expiring dates are read.
        Late-arriving requests for an already expired date are merged into its summaries.
        """
        if not self.table.version:
            return
        today = (
            today
            or (
                _EPOCH + dt.timedelta(microseconds=self.table.progress["arrived"])
            ).date()
        )
        cutoff = f"detail_{today - dt.timedelta(days=retention_days)}"
        partitions = [
            name
            for name in self.table.partitions
            if name.startswith("detail") and name <= cutoff
        ]
        if not partitions:
            return
        partitions += [name.replace("detail", "summary") for name in partitions]
        grouped = self.table.read(partitions).groupBy(
            "log_date", "ip", F.lit("summary").alias("tier")
        )
        sum_exprs = (
            F.sum(name).alias(name) for name in ("request_count", "bytes_sent")
        )
        self.table.replace(grouped.agg(*sum_exprs), self.table.progress, partitions)

    def leftovers(self) -> list[str]:
        """List orphaned directories from earlier runs that the archive no longer references.

        They are not visible to readers. To reclaim space, delete them while no job is writing.
        """
        stored_dirs = filesystem.glob_paths(
            self.table.spark, f"{self.table.path}/data/*/part=*"
        )
        referenced_dirs = tuple(self.table.folders)
        return [
            directory
            for directory in stored_dirs
            if not directory.endswith(referenced_dirs)
        ]

    def daily_totals(self) -> DataFrame:
        """Return stored row, request, distinct IP and byte counts per date and tier."""
        return (
            self.table.read()
            .groupBy("log_date", "tier")
            .agg(
                F.count("*").alias("stored_rows"),
                F.sum("request_count").alias("request_count"),
                F.count_distinct("ip").alias("ip_count"),
                F.coalesce(F.sum("bytes_sent"), F.lit(0)).alias("total_bytes"),
            )
        )
