"""Common views of the collected access log, used as the input to most jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.times import parse_log_epoch_seconds
from footfall.plans.evaluation import evaluate_once
from footfall.sources.tables import read_table


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``access_log`` table as delivered by the collector, including duplicates."""
    return read_table(spark, data_dir, "access_log")


def with_epoch_second(log_df: DataFrame) -> DataFrame:
    """Add ``second``, the request time in epoch seconds; null if ``time_text`` is unparseable."""
    return log_df.withColumn(
        "second", evaluate_once(parse_log_epoch_seconds(F.col("time_text")))
    )


def filter_valid_time(log_df: DataFrame) -> DataFrame:
    """Keep rows with a parseable timestamp and add ``second``."""
    return with_epoch_second(log_df).filter(F.col("second").isNotNull())


def filter_valid_ip_and_time(log_df: DataFrame) -> DataFrame:
    """Keep rows that have a non-null ``ip`` and pass `filter_valid_time`."""
    return filter_valid_time(log_df.filter(F.col("ip").isNotNull()))
