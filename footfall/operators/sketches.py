"""Bounded-size sketches for heavy hitters and count-min frequency estimates."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sketches are merged in two stages so that no task receives one from every input partition.
_MERGE_GROUPS = 256
_MAX_CELLS = 1 << 22


def find_heavy_hitters(df: DataFrame, value: Column, min_share: float) -> DataFrame:
    """Return ``value``, ``estimated_count`` and ``total_count`` for frequent non-null values.

    Every value with at least ``min_share`` of the rows is returned, and none with less than half
    of that. The estimation error is below a quarter of ``min_share`` times the total. Runs in a
    single pass, with each task tracking ``10 / min_share`` values regardless of cardinality.
    """
    max_tracked = math.ceil(10 / min_share)
    sketches_df = (
        df.select(value.alias("value"))
        .filter(F.col("value").isNotNull())
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {max_tracked})").alias("sketch"),
            F.count("*").alias("rows"),
        )
    )
    merged_df = sketches_df.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("rows").alias("total_count"),
    )
    estimates = F.inline(F.expr(f"approx_top_k_estimate(sketch, {max_tracked})"))
    return merged_df.select(
        estimates.alias("value", "estimated_count"), "total_count"
    ).filter(F.col("estimated_count") >= F.col("total_count") * (0.8 * min_share))


@dataclass(frozen=True)
class CountMinSketch:
    """A count-min sketch (Cormode and Muthukrishnan, 2005) stored as a table of counters.

    Estimates never undercount. An estimate exceeds the true count by more than ``epsilon`` times
    the total with probability below ``(1 / (epsilon * width)) ** depth``. Sketches with the same
    depth and width are merged by summing their counters.
    """

    depth: int = 5
    width: int = 1 << 16

    def __post_init__(self):
        if not 0 < self.depth * self.width <= _MAX_CELLS:
            raise ValueError(
                f"a sketch is broadcast and may have at most {_MAX_CELLS} counters"
            )

    def build(self, df: DataFrame, item_col: str, weight_col: str) -> DataFrame:
        """Return ``layer``, ``slot`` and ``counter`` for all non-zero counters."""
        cells_df = df.select(self._cells(item_col), weight_col)
        return cells_df.groupBy("layer", "slot").agg(F.sum(weight_col).alias("counter"))

    def estimate(
        self, sketch_df: DataFrame, items_df: DataFrame, item_col: str
    ) -> DataFrame:
        """Return ``estimated_count`` and the sketch's ``total_count`` for each distinct item."""
        total = (
            sketch_df.filter(F.col("layer") == 0).agg(F.sum("counter")).first()[0] or 0
        )
        return (
            items_df.select(item_col, self._cells(item_col))
            .join(F.broadcast(sketch_df), ["layer", "slot"], "left")
            .groupBy(item_col)
            .agg(F.min(F.coalesce("counter", F.lit(0))).alias("estimated_count"))
            .withColumn("total_count", F.lit(total).cast("bigint"))
        )

    def _cells(self, item_col: str) -> Column:
        slots = [
            F.pmod(F.xxhash64(F.lit(layer), item_col), self.width)
            for layer in range(self.depth)
        ]
        return F.posexplode(F.array(*slots)).alias("layer", "slot")
