"""Exactly-once archiving of a log with at-least-once delivery."""

from pyspark.sql import DataFrame, SparkSession

from footfall.ingest.warehouse import DATED_LOG_SCHEMA, with_log_date
from footfall.sources.outputs import DailyTable
from footfall.streaming.job import StreamJob


class LogArchive(StreamJob):
    """Archive deduplicated requests in ``path/table``, partitioned by ``log_date``.

    Batches are deduplicated against the archive itself, so the stream is stateless and duplicates
    are detected no matter how late they arrive.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = DailyTable(spark, f"{path}/table", DATED_LOG_SCHEMA, "request_id")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(self.table.unseen(with_log_date(batch_df)).drop("copies"))

    def read(self) -> DataFrame:
        return self.table.read()
