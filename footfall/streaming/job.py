"""Shared streaming job logic: startup, checkpoint recovery and exactly-once batch processing."""

import abc
import logging
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.times import utc_date
from footfall.plans.workspace import is_local, materialize_with_metrics
from footfall.session import settings
from footfall.sources.versioned import Progress, VersionedTable

logger = logging.getLogger(__name__)

_STATE_SETTINGS = {
    # Keep state on disk instead of the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Upload only each batch's state changes to the checkpoint.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the key count for progress metrics would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Serialize startup, because each job temporarily overrides the shared session's config.
_START_LOCK = threading.Lock()


class StreamJob(abc.ABC):
    """Base class for streaming jobs that store their tables and checkpoint under ``path``.

    Spark retries a batch if the job stopped before the batch was committed, so `apply` must be
    idempotent, including after a partial failure.
    """

    output_mode = "append"
    needs_arrival_order = False

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, if any."""
        return stream

    @abc.abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of the prepared stream."""

    @abc.abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Trigger every ``interval``, or run until caught up if None."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._run_batch)
            .option("checkpointLocation", f"{self.path}/progress")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        # A query copies the session config at startup.
        with _START_LOCK, settings(
            stream.sparkSession, _get_unset_defaults(stream.sparkSession)
        ):
            return writer.start()

    def run(self, stream: DataFrame, interval: str | None = None) -> None:
        """Start the job and block until it terminates."""
        self.start(stream, interval).awaitTermination()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark disables AQE for stateful queries, but the downstream writes need it.
        with settings(batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            self.apply(batch_df, batch_id)
        logger.info("applied batch %d to %s", batch_id, self.path)


def has_batch(table: VersionedTable, batch_id: int) -> bool:
    """Return whether the table already contains the batch. Spark only retries the latest batch."""
    latest = table.progress.get("batch", -1)
    if latest > batch_id:
        raise RuntimeError(
            f"{table.path} has batch {latest}: the stream's progress has been lost"
        )
    return latest == batch_id


class ChangeLog:
    """A merge-on-read table for streams whose batches update keys across the whole table.

    Each batch appends only its changes, and ``combine`` merges the rows for each key at read time.
    A partition is compacted once it has ``max_folders`` folders. The cost of a typical batch
    therefore scales with its changes rather than the table size.
    """

    def __init__(
        self,
        table: VersionedTable,
        combine: Callable[[DataFrame], DataFrame],
        max_folders: int = 32,
    ):
        self.table = table
        self.combine = combine
        self.max_folders = max_folders

    def add(self, changes: DataFrame, progress: Progress) -> None:
        """Upsert ``changes``, compacting any partitions that have reached ``max_folders``."""
        folder_counts = self.table.partitions
        to_compact = [
            part for part in folder_counts if folder_counts[part] >= self.max_folders
        ]
        if to_compact:
            self.table.merge(changes, self.combine, progress, to_compact)
        else:
            self.table.append(changes, progress)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self.combine(self.table.read())


class MinuteChangeLog(ChangeLog):
    """A date-partitioned `ChangeLog` keyed by ``ip`` and ``minute``, replacing the state store.

    Results stay exact for arbitrarily late rows, and each batch reads only the dates it contains.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        extra_schema: str,
        combine: Callable[[DataFrame], DataFrame],
    ):
        schema = f"ip string, minute bigint, {extra_schema}"
        date = utc_date(F.col("minute"))
        super().__init__(VersionedTable(spark, path, schema, date), combine)

    def beside_stored(self, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the materialized ``changes`` and the existing rows with matching keys."""
        minute = F.col("minute")
        changes, metrics = materialize_with_metrics(
            changes,
            dates=F.collect_set(self.table.partition),
            low=F.min(minute),
            high=F.max(minute),
        )
        candidates = self.table.read(metrics["dates"]).filter(
            minute.between(metrics["low"], metrics["high"])
        )
        return changes, candidates.join(changes, ["ip", "minute"], "left_semi")


def _get_unset_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the streaming defaults for config keys that the user has not set."""
    defaults = dict(_STATE_SETTINGS)
    if is_local(spark):
        # Each partition commits its own state store, so use one per core in local mode.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
