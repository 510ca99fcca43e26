"""Order-dependent folds over groups of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.plans.workspace import materialize

# Partial sums may overflow 64 bits even when the final result fits.
_PARTIAL_SUM_TYPE = "decimal(38, 0)"


def compute_subtraction_folds(
    df: DataFrame, key: str, order_col: str, value_col: str
) -> DataFrame:
    """Compute ``value_count`` and the subtraction folds ``fold_left`` and ``fold_right`` per key.

    ``order_col`` orders the values and must be unique within a key. The left fold is the first
    value minus all others, and the right fold is the alternating sum, so only the parity of each
    value's rank is needed. One range sort by ``key`` and ``order_col`` provides it, with balanced
    partitions regardless of skew, and the rest is a plain aggregation.
    """
    # Range partition boundaries are sampled, so checkpoint the sorted rows to keep them stable.
    sorted_df = materialize(
        df.repartitionByRange(key, order_col)
        .sortWithinPartitions(key, order_col)
        .select(
            key,
            F.col(value_col).alias("value"),
            F.spark_partition_id().alias("slice"),
            F.monotonically_increasing_id().alias("place"),
        )
    )
    odd_offset_partitions, row_offset = [], 0
    for partition_id, row_count in sorted(sorted_df.groupBy("slice").count().collect()):
        odd_offset_partitions += [partition_id] * (row_offset % 2)
        row_offset += row_count

    is_odd = (F.col("place") % 2 == 1) != F.col("slice").isin(odd_offset_partitions)
    decimal_value = F.col("value").cast(_PARTIAL_SUM_TYPE)
    first_value = F.min_by("value", "place")
    alternating_sum = F.sum(F.when(is_odd, -decimal_value).otherwise(decimal_value))
    fold_right = F.when(F.min_by(is_odd, "place"), -alternating_sum).otherwise(
        alternating_sum
    )
    return sorted_df.groupBy(key).agg(
        F.count("*").alias("value_count"),
        (first_value - F.sum(decimal_value) + first_value)
        .cast("bigint")
        .alias("fold_left"),
        fold_right.cast("bigint").alias("fold_right"),
    )
