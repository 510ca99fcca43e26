"""Warehouse tables with idempotent loads from the access log."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.functions.addresses import is_address
from footfall.functions.times import utc_date
from footfall.operators.distinct import count_requests
from footfall.sources import filesystem
from footfall.sources.access_log import with_epoch_second
from footfall.sources.outputs import DailyTable
from footfall.sources.tables import SCHEMAS, require_columns
from footfall.sources.versioned import VersionedTable

DATED_LOG_SCHEMA = f"{SCHEMAS['access_log']}, request_time timestamp, log_date date"


def with_log_date(log: DataFrame) -> DataFrame:
    """Add ``request_time`` and its UTC ``log_date``; both are null for unparseable timestamps."""
    epoch_seconds = F.col("second")
    time_columns = {
        "request_time": F.timestamp_seconds(epoch_seconds),
        "log_date": utc_date(epoch_seconds),
    }
    return with_epoch_second(log).withColumns(time_columns).drop("second")


class RequestStore:
    """Validated requests in ``path/set=requests`` and the rest in ``path/set=quarantine``.

    Each is a Parquet table divided by ``log_date``, and a request is stored once in one of them.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{DATED_LOG_SCHEMA}, copies bigint, outcome string, set string"
        self.table = DailyTable(
            spark, path, schema, "request_id", sections=["set"], labels=["outcome"]
        )

    def load(self, log: DataFrame) -> None:
        """Append requests that are not yet stored, with their occurrence count in ``copies``.

        ``outcome`` is ``loaded`` or the quarantine reason: ``bad_time`` (checked first) or
        ``bad_ip``. Raises `ValueError` before writing if a column is missing or has the wrong type.
        """
        require_columns(log, SCHEMAS["access_log"])
        requests = log.select(StructType.fromDDL(SCHEMAS["access_log"]).names)
        outcome = (
            F.when(F.col("request_time").isNull(), "bad_time")
            .when(~is_address(F.col("ip")), "bad_ip")
            .otherwise("loaded")
        )
        target_set = F.when(F.col("outcome") == "loaded", "requests").otherwise(
            "quarantine"
        )
        validated_df = (
            with_log_date(requests)
            .withColumn("outcome", outcome)
            .withColumn("set", target_set)
        )
        self.table.append(self.table.unseen(validated_df))

    def read(self) -> DataFrame:
        """Return both valid and quarantined requests."""
        return self.table.read()


class DailyAddressCounts:
    """Request counts by ``log_date`` and ``ip``, updated incrementally in daily batches.

    A batch contains all rows with the same UTC ``received_at`` date. Duplicate deliveries share an
    arrival time, so batches are disjoint and their counts are additive. A batch rewrites only the
    date partitions it affects, and its name and row count are recorded in the same commit. Its
    counts are kept under ``batches/`` so they can be retracted and replaced if the batch grows.
    """

    SCHEMA = "log_date date, ip string, request_count bigint, first_seen timestamp, last_seen timestamp"

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(
            spark, path, self.SCHEMA, partition=F.col("log_date")
        )

    @property
    def applied(self) -> list[str]:
        """The arrival dates of the batches already merged into the table."""
        return list(self.table.progress)

    def catch_up(self, log: DataFrame, before: dt.date | None = None) -> None:
        """Upsert new or grown batches of ``log``, optionally only those ``before`` a date."""
        batch, progress = F.col("batch"), dict(self.table.progress)
        log = log.withColumn(
            "batch", utc_date(F.unix_seconds("received_at")).cast("string")
        )
        if before is not None:
            log = log.filter(batch < before.isoformat())
        row_counts = dict(log.groupBy(batch).count().collect())
        pending_batches = [
            name
            for name in row_counts
            if name not in progress or row_counts[name] > progress[name]["rows"]
        ]
        if not pending_batches:
            return

        pending_df = with_log_date(log.filter(batch.isin(pending_batches)))
        group_keys = ["batch", "log_date", "ip"]
        counts = count_requests(
            pending_df, group_keys, F.col("request_time")
        ).withColumnsRenamed({"first": "first_seen", "last": "last_seen"})
        staging_dir = filesystem.unique_path("batches", "run")
        counts.write.parquet(f"{self.table.path}/{staging_dir}", partitionBy="batch")
        staged_df = self._contributions(staging_dir)
        affected_partitions = (
            staged_df.groupBy(batch).agg(F.collect_set(self.table.partition)).collect()
        )
        for name, dates in sorted(affected_partitions):
            changes = staged_df.filter(batch == name)
            if name in progress:
                previous_df = self._contributions(progress[name]["folder"]).filter(
                    batch == name
                )
                retractions = previous_df.withColumn(
                    "request_count", -F.col("request_count")
                )
                changes = changes.union(retractions)
            progress = progress | {
                name: {"rows": row_counts[name], "folder": staging_dir}
            }
            self.table.merge(changes.drop("batch"), _merge_counts, progress, dates)

    def _contributions(self, staging_dir: str) -> DataFrame:
        reader = self.table.spark.read.schema(f"{self.SCHEMA}, batch string")
        return reader.parquet(f"{self.table.path}/{staging_dir}")

    def read(self) -> DataFrame:
        """Return the current counts."""
        return self.table.read()


def _merge_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("log_date", "ip").agg(
        F.sum("request_count").alias("request_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
