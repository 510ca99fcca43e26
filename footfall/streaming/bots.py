"""Finalized bot alerts and an IP blocklist from the access log stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.bots.rate_rule import THRESHOLD
from footfall.functions.times import MINUTE, period_start
from footfall.operators.distinct import id_bitmap_agg, bitmap_word_index
from footfall.plans.workspace import materialize_with_metrics
from footfall.sources import filesystem
from footfall.sources.access_log import filter_valid_ip_and_time
from footfall.sources.outputs import publish, read_if_present
from footfall.sources.versioned import VersionedTable
from footfall.streaming.job import ChangeLog, MinuteChangeLog, StreamJob, has_batch


class ClosedBotMinutes(StreamJob):
    """Emit one final alert per flagged IP and minute. Input must arrive in ``received_at`` order.

    A one-minute window closes when arrival time is ``allowed_lateness`` seconds past its end. Its
    count is then evicted from ``path/open`` and written to ``path/alerts`` if it meets the
    threshold. Rows that arrive after that go to ``path/late``. A Spark watermark is unsuitable: it
    would follow the web hosts' clocks, drop late rows silently, and make results depend on batch
    size.
    """

    needs_arrival_order = True

    _COUNTS = "ip string, minute bigint, request_count bigint"
    _ALERTS = "ip string, minute_start timestamp, request_count bigint, batch string"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        threshold: int = THRESHOLD,
        allowed_lateness: int = 10 * MINUTE,
    ):
        super().__init__(spark, path)
        self.threshold = threshold
        self.lifetime = MINUTE + allowed_lateness
        self.open = VersionedTable(spark, f"{path}/open", self._COUNTS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if has_batch(self.open, batch_id):
            return
        # The arrival clock is monotonic, so an out-of-order row cannot reopen a closed window.
        previous_clock = F.lit(self.open.progress.get("clock")).cast("bigint")
        arrival_time = F.greatest(F.unix_seconds("received_at"), previous_clock)
        minute = period_start(F.col("second"), MINUTE)
        is_late = minute + self.lifetime <= arrival_time
        requests = filter_valid_ip_and_time(batch_df)
        incoming_df = requests.select(
            "ip",
            minute.alias("minute"),
            (~is_late).cast("bigint").alias("request_count"),
            is_late.alias("is_late"),
            arrival_time.alias("clock"),
        )
        counts, metrics = materialize_with_metrics(
            incoming_df.unionByName(self.open.read(), allowMissingColumns=True)
            .groupBy("ip", "minute")
            .agg(
                F.sum("request_count").alias("request_count"),
                F.bool_or("is_late").alias("is_late"),
                F.max("clock").alias("clock"),
            ),
            has_late_rows=F.bool_or("is_late"),
            clock=F.coalesce(F.max("clock"), previous_clock),
        )
        if metrics["has_late_rows"]:
            self._write_once(
                requests.filter(is_late).drop("second"), f"late/batch={batch_id}"
            )
        self._close(
            counts.drop("is_late", "clock"), metrics["clock"], str(batch_id), batch_id
        )

    def finish(self) -> None:
        """Close all remaining open windows. Call only when no more input will arrive."""
        counts = self.open.read()
        clock = counts.agg(F.max("minute") + self.lifetime).first()[0]
        if clock is not None:
            batch_id = self.open.progress["batch"]
            self._close(counts, clock, f"{batch_id}-final", batch_id)

    def read(self) -> DataFrame:
        return read_if_present(self.spark, f"{self.path}/alerts", self._ALERTS).drop(
            "batch"
        )

    def pending(self) -> DataFrame:
        """Return the alerts that `finish` would emit for the currently open windows."""
        return self._alerts(self.open.read())

    def _alerts(self, counts: DataFrame) -> DataFrame:
        return counts.filter(F.col("request_count") >= self.threshold).select(
            "ip", F.timestamp_seconds("minute").alias("minute_start"), "request_count"
        )

    def _close(
        self, counts: DataFrame, clock: int | None, batch_name: str, batch_id: int
    ) -> None:
        is_closed = F.col("minute") + self.lifetime <= F.lit(clock)
        alerts = self._alerts(counts.filter(is_closed))
        self._write_once(alerts, f"alerts/batch={batch_name}")
        self.open.replace(
            counts.filter(~is_closed), {"batch": batch_id, "clock": clock}
        )

    def _write_once(self, rows: DataFrame, folder: str) -> None:
        if not filesystem.exists(self.spark, f"{self.path}/{folder}"):
            publish(rows, f"{self.path}/{folder}")


class BlockList(StreamJob):
    """Maintain one entry for each IP that has ever reached ``threshold`` requests in a minute.

    ``path/minutes`` stores request ID bitmaps per IP and minute, so requests are deduplicated
    without streaming state, no matter how late they arrive. It is committed after the entries, so
    a retried batch identifies the same minutes as newly flagged. Entries never expire.
    """

    _ENTRIES = (
        "ip string, first_flagged timestamp, last_flagged timestamp, flagged_minutes bigint,"
        " peak_count bigint"
    )

    def __init__(self, spark: SparkSession, path: str, threshold: int = THRESHOLD):
        super().__init__(spark, path)
        self.threshold = threshold
        self.entries = ChangeLog(
            VersionedTable(spark, f"{path}/table", self._ENTRIES),
            _merge_blocklist_entries,
        )
        self.minutes = MinuteChangeLog(
            spark, f"{path}/minutes", "word bigint, bits bigint", _merge_bitmaps
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        minute = period_start(F.col("second"), MINUTE)
        return filter_valid_ip_and_time(stream).select(
            "request_id", "ip", minute.alias("minute")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if has_batch(self.minutes.table, batch_id):
            return
        request_id = F.col("request_id")
        by_word = batch_df.groupBy(
            "ip", "minute", bitmap_word_index(request_id).alias("word")
        )
        incoming_df, existing_df = self.minutes.beside_stored(
            by_word.agg(id_bitmap_agg(request_id).alias("bits"))
        )
        if not has_batch(self.entries.table, batch_id):
            self.entries.add(
                _merge_blocklist_entries(self._changes(incoming_df, existing_df)),
                {"batch": batch_id},
            )
        self.minutes.add(incoming_df, {"batch": batch_id})

    def read(self) -> DataFrame:
        return self.entries.read()

    def _changes(self, incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Build an entry per flagged IP and minute in a batch, counting only newly flagged ones."""
        minute_start = F.timestamp_seconds("minute")
        return (
            existing_df.withColumn("known", F.col("bits"))
            .union(incoming_df.withColumn("known", F.lit(0)))
            .groupBy("ip", "minute", "word")
            .agg(
                *(F.bit_count(F.bit_or(name)).alias(name) for name in ("bits", "known"))
            )
            .groupBy("ip", "minute")
            .agg(
                minute_start.alias("first_flagged"),
                minute_start.alias("last_flagged"),
                (F.sum("known") < self.threshold).cast("int").alias("flagged_minutes"),
                F.sum("bits").alias("peak_count"),
            )
            .filter(F.col("peak_count") >= self.threshold)
        )


def _merge_bitmaps(rows: DataFrame) -> DataFrame:
    return rows.groupBy("ip", "minute", "word").agg(F.bit_or("bits").alias("bits"))


def _merge_blocklist_entries(rows: DataFrame) -> DataFrame:
    return rows.groupBy("ip").agg(
        F.min("first_flagged").alias("first_flagged"),
        F.max("last_flagged").alias("last_flagged"),
        F.sum("flagged_minutes").alias("flagged_minutes"),
        F.max("peak_count").alias("peak_count"),
    )
