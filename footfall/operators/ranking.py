"""Top-N queries and global rankings with deterministic tie-breaking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.plans.workspace import materialize
from footfall.sources.tables import create_local_table


def descending_order(metric: Column | str, *tiebreakers: str) -> list[Column]:
    """Order by ``metric`` descending, then ``tiebreakers`` ascending (byte order, nulls first)."""
    return [F.desc(metric), *(F.asc_nulls_first(key) for key in tiebreakers)]


def top_n(df: DataFrame, limit: int, metric: str, *tiebreakers: str) -> DataFrame:
    """Return the top ``limit`` rows. Each task keeps only that many, avoiding a full sort."""
    return df.orderBy(descending_order(metric, *tiebreakers)).limit(limit)


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], limit: int, order_by: Sequence[Column]
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their rank in ``place``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark applies the
    limit before the shuffle, so a skewed group costs no more than a small one.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= limit)


def with_range_partitions(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order_by`` and add the partition ID as ``slice``.

    Range boundaries are sampled, so the result is checkpointed to keep them stable across reads.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn("slice", F.spark_partition_id())
    )


def rank_all(df: DataFrame, metric: str, *tiebreakers: str) -> DataFrame:
    """Rank all rows in descending order, adding ``place``, ``running_count`` and ``running_share``.

    Each range partition is ranked in its own task and offset by the totals of the preceding
    partitions. The output partitions, and files written from them, are ordered by rank.
    """
    order_by = descending_order(metric, *tiebreakers)
    partitioned_df = with_range_partitions(df, order_by)
    # One row per partition, so this is small enough to collect and broadcast.
    totals = sorted(
        partitioned_df.groupBy("slice").agg(F.count("*"), F.sum(metric)).collect()
    )
    offsets, row_offset, running_total = [], 0, 0
    for position, (partition_id, row_count, metric_sum) in enumerate(totals):
        offsets.append((partition_id, position, row_offset, running_total))
        row_offset += row_count
        running_total += metric_sum
    offsets_df = create_local_table(
        df.sparkSession,
        offsets,
        "slice int, position int, rows_before bigint, count_before bigint",
    )
    window = (
        Window.partitionBy("position")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.join(F.broadcast(offsets_df), "slice")
        .repartitionById(max(len(offsets), 1), "position")
        .select(
            *df.columns,
            (F.col("rows_before") + F.row_number().over(window)).alias("place"),
            (F.col("count_before") + F.sum(metric).over(window)).alias("running_count"),
        )
        .withColumn(
            "running_share", F.try_divide("running_count", F.lit(running_total))
        )
        .sortWithinPartitions("place")
    )
