"""Streaming jobs that maintain running counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.bots.rate_rule import THRESHOLD, count_requests_per_minute
from footfall.functions.times import (
    hour_start,
    parse_log_epoch_seconds,
    minute_label,
    utc_date,
)
from footfall.operators.networks import NetworkIndex
from footfall.plans.evaluation import evaluate_once
from footfall.plans.workspace import materialize_with_metrics
from footfall.sources.access_log import with_epoch_second
from footfall.sources.json_logs import parse_json_lines
from footfall.sources.versioned import VersionedTable
from footfall.streaming.job import ChangeLog, MinuteChangeLog, StreamJob, has_batch
from footfall.text.counts import count_words
from footfall.traffic.clients import count_lines_by_ip


class RunningCounts(StreamJob):
    """A streaming count that upserts into ``path/table``. The count must be the last column."""

    output_mode = "update"
    schema: str

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.counts = ChangeLog(
            VersionedTable(spark, f"{path}/table", self.schema), _latest_counts
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if has_batch(self.counts.table, batch_id):
            # Force evaluation: Spark commits a batch's state only if its rows are computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.counts.add(batch_df, {"batch": batch_id})

    def read(self) -> DataFrame:
        return self.counts.read()


def _latest_counts(rows: DataFrame) -> DataFrame:
    """Return the latest count per key, which is the maximum because counts only increase."""
    *keys, count_col = rows.columns
    return rows.groupBy(keys).agg(F.max(count_col).alias(count_col))


class AddressCounts(RunningCounts):
    """Count requests per IP from the ``raw_line`` column of a text log."""

    schema = "ip string, count bigint"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return count_lines_by_ip(stream)


class WordCounts(RunningCounts):
    """Count occurrences of each word in the ``body`` column."""

    schema = "word string, count bigint"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return count_words(stream, F.col("body"))


class BotAlerts(StreamJob):
    """Alert as soon as an IP in a JSON Lines log reaches ``threshold`` requests in a minute.

    A late request raises or updates the alert for its event-time minute, with no lateness limit.
    All per-minute counts are stored in ``path/minutes``. They are committed after the alerts, so a
    retried batch adds its requests to the same previous counts.
    """

    schema = "ip string, minute_bucket string, request_count bigint"

    def __init__(self, spark: SparkSession, path: str, threshold: int = THRESHOLD):
        super().__init__(spark, path)
        self.threshold = threshold
        self.alerts = ChangeLog(
            VersionedTable(spark, f"{path}/table", self.schema), _latest_counts
        )
        self.minutes = MinuteChangeLog(
            spark, f"{path}/minutes", "request_count bigint", _sum_by_minute
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        requests = parse_json_lines(stream, "ip", "timestamp")
        return requests.select(
            "ip",
            evaluate_once(parse_log_epoch_seconds(F.col("timestamp"))).alias("second"),
        ).dropna()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if has_batch(self.minutes.table, batch_id):
            return
        counts, existing_df = self.minutes.beside_stored(
            count_requests_per_minute(batch_df, "ip")
        )
        if not has_batch(self.alerts.table, batch_id):
            totals = _sum_by_minute(counts.union(existing_df))
            alerts = totals.filter(F.col("request_count") >= self.threshold).select(
                "ip",
                minute_label(F.col("minute")).alias("minute_bucket"),
                "request_count",
            )
            self.alerts.add(alerts, {"batch": batch_id})
        self.minutes.add(counts, {"batch": batch_id})

    def read(self) -> DataFrame:
        return self.alerts.read()


def _sum_by_minute(rows: DataFrame) -> DataFrame:
    return rows.groupBy("ip", "minute").agg(
        F.sum("request_count").alias("request_count")
    )


class CountryTraffic(StreamJob):
    """Aggregate requests and bytes by hour and country from the access log.

    The stream is stateless: each batch is aggregated by IP, geolocated, and merged into the
    affected date partitions, regardless of their age. Without an ``index``, the job is read-only.
    """

    schema = (
        "hour_start timestamp, country string, request_count bigint, total_bytes bigint"
    )

    def __init__(
        self, spark: SparkSession, path: str, index: NetworkIndex | None = None
    ):
        super().__init__(spark, path)
        self.index = index
        date = utc_date(F.unix_seconds("hour_start"))
        self.table = VersionedTable(spark, f"{path}/table", self.schema, partition=date)

    def prepare(self, stream: DataFrame) -> DataFrame:
        if self.index is None:
            raise ValueError("counting by country needs a network index")
        return with_epoch_second(stream).select(
            hour_start(F.col("second")).alias("hour_start"),
            "ip",
            F.lit(1).alias("request_count"),
            F.coalesce("bytes_sent", F.lit(0)).alias("total_bytes"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if has_batch(self.table, batch_id):
            return
        changes, metrics = materialize_with_metrics(
            _sum_by_hour(self.index.locate(_sum_by_hour(batch_df, "ip"))),
            dates=F.collect_set(self.table.partition),
        )
        self.table.merge(changes, _sum_by_hour, {"batch": batch_id}, metrics["dates"])

    def read(self) -> DataFrame:
        return self.table.read()


def _sum_by_hour(rows: DataFrame, key: str = "country") -> DataFrame:
    return rows.groupBy("hour_start", key).agg(
        F.sum("request_count").alias("request_count"),
        F.sum("total_bytes").alias("total_bytes"),
    )
