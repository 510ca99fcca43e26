"""Spark session setup for the CLI, and temporary config overrides for any session.

Library functions never start Spark, and their results do not depend on these settings.
"""

import contextlib
import uuid
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike legacy INT96, this encoding has the column statistics needed for data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Prevent checkpoints from accumulating in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session logging only errors. ``spark-submit`` sets master, memory and partitions."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(overrides or {})}
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextlib.contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextlib.contextmanager
def isolated(frame: DataFrame, changes: Mapping[str, str]) -> Iterator[DataFrame]:
    """Yield ``frame`` in a cloned session so that config ``changes`` don't affect other threads."""
    spark = frame.sparkSession
    view_name = f"footfall_{uuid.uuid4().hex}"
    new_session = spark.newSession()
    for key, value in [
        *(spark.conf.getAll.items() - new_session.conf.getAll.items()),
        *changes.items(),
    ]:
        new_session.conf.set(key, value)
    frame.createGlobalTempView(view_name)
    try:
        yield new_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
