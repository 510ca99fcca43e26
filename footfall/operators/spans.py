"""Merge overlapping or nearby time spans into periods of activity (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_slot(time: Column, max_gap: int) -> Column:
    """Return the index of the time slot of width ``max_gap`` that contains ``time``.

    Events with the same key and slot always belong to the same span. Pre-aggregate by slot before
    `merge_spans` so that the rows per key are bounded by the time range, even for hot keys.
    """
    return F.floor(time / max_gap)


def merge_spans(
    spans_df: DataFrame, keys: Sequence[str], max_gap: int, *aggregations: Column
) -> DataFrame:
    """Merge each key's spans (``start``, ``end``) that overlap or are at most ``max_gap`` apart."""
    window = Window.partitionBy(*keys).orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans_df.withColumn("_is_apart", F.col("start") - prev_max_end > max_gap)
        .withColumn("_run", F.count_if("_is_apart").over(window))
        .groupBy(*keys, "_run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), *aggregations)
        .drop("_run")
    )
