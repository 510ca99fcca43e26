"""Streaming sessionization of the access log by IP address."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.times import DAY
from footfall.operators.spans import merge_spans, time_slot
from footfall.plans.workspace import materialize, materialize_with_metrics
from footfall.sources.access_log import filter_valid_ip_and_time
from footfall.sources.versioned import VersionedTable
from footfall.streaming.job import ChangeLog, StreamJob, has_batch
from footfall.traffic.navigation import IDLE_SECONDS


class AddressSessions(StreamJob):
    """Maintain a table of sessions that arbitrarily late rows can extend or merge.

    Spark's session windows cannot retract an emitted session, so the table holds the state
    instead. It is partitioned by session start and end day. Each batch reads the sessions for its
    IPs on or near the days it covers, and appends only the changes: new sessions with ``sign`` 1,
    and retractions of the sessions they replace with ``sign`` -1.
    """

    _SPANS = "ip string, start bigint, end bigint, request_count bigint, sign bigint"

    def __init__(
        self, spark: SparkSession, path: str, idle_seconds: int = IDLE_SECONDS
    ):
        super().__init__(spark, path)
        self.idle_seconds = idle_seconds
        day_range = F.concat_ws(
            "_", _epoch_day(F.col("start")), _epoch_day(F.col("end"))
        )
        self.table = VersionedTable(
            spark, f"{path}/table", self._SPANS, partition=day_range
        )
        self.sessions = ChangeLog(self.table, _apply_retractions)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_valid_ip_and_time(stream).select("ip", "second")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if has_batch(self.table, batch_id):
            return
        gap, second = self.idle_seconds, F.col("second")
        slots = batch_df.groupBy("ip", time_slot(second, gap).alias("slot")).agg(
            F.min(second).alias("start"),
            F.max(second).alias("end"),
            F.count("*").alias("request_count"),
        )
        spans, metrics = materialize_with_metrics(
            slots.drop("slot"),
            reach=F.collect_set(
                F.struct(
                    _epoch_day(F.col("start") - gap), _epoch_day(F.col("end") + gap)
                )
            ),
        )
        affected_partitions = [
            partition
            for partition in self.table.partitions
            if any(
                _overlaps(partition, first, last) for first, last in metrics["reach"]
            )
        ]
        existing_df = self.table.read(affected_partitions).join(
            spans.select("ip").distinct(), "ip", "left_semi"
        )
        old_df = materialize(_apply_retractions(existing_df).drop("sign"))
        new_df = self._merge(spans.union(old_df))
        changes = new_df.withColumn("sign", F.lit(1)).union(
            old_df.withColumn("sign", F.lit(-1))
        )
        self.sessions.add(_apply_retractions(changes), {"batch": batch_id})

    def read(self) -> DataFrame:
        return self.sessions.read().select(
            "ip",
            F.timestamp_seconds("start").alias("started_at"),
            F.timestamp_seconds("end").alias("ended_at"),
            "request_count",
        )

    def _merge(self, spans: DataFrame) -> DataFrame:
        total_requests = F.sum("request_count").alias("request_count")
        return merge_spans(spans, ["ip"], self.idle_seconds, total_requests)


def _apply_retractions(changes: DataFrame) -> DataFrame:
    """Sum ``sign`` per session and drop sessions whose inserts and retractions cancel out."""
    sessions = changes.groupBy("ip", "start", "end", "request_count")
    return sessions.agg(F.sum("sign").alias("sign")).filter(F.col("sign") != 0)


def _epoch_day(epoch_seconds: Column) -> Column:
    return F.floor(epoch_seconds / DAY)


def _overlaps(partition: str, first_day: int, last_day: int) -> bool:
    start_day, end_day = map(int, partition.split("_"))
    return start_day <= last_day and first_day <= end_day
