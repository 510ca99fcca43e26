"""Shard rows along a Hilbert curve to enable file skipping on any of several filter columns."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.hilbert import hilbert_index
from footfall.llm.ordering import RangeSort, exact_quantile_bucket, long_array, sort_key
from footfall.operators.lookup import estimate_row_bytes
from footfall.plans.workspace import materialize, materialize_with_metrics


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    ties: Sequence[Column | str],
    weight: Column | None = None,
    bits: int = 8,
    sample_rows: int | None = None,
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's consecutive position within that shard.

    Each column in ``dimensions``, of any sortable type, is bucketed into ``2**bits`` exact
    quantiles over the distinct rows. Rows are sorted by their Hilbert index in that grid, then by
    the tie-breakers in ``ties``, which should uniquely identify a row. The sorted rows are split
    into shards whose row counts differ by at most one or, given a positive integer ``weight``,
    whose total weights differ from the mean by less than one row's weight. A dense grid cell can
    span multiple shards, so frequent values do not cause skew.

    Nulls sort first in each dimension, and a null weight counts as 1. Duplicate rows each get their
    own slot. With fewer rows than shards, some shards are empty. Existing ``shard`` and ``slot``
    columns are replaced. ``sample_rows`` only tunes task balancing in `RangeSort`; it does not
    affect bucket boundaries, shards or slots.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    weight = F.lit(1) if weight is None else F.greatest(weight.cast("long"), F.lit(1))
    row_count = df.count()
    keyed_df = df.select(
        F.struct("*").alias("row"),
        _curve_index(df, dimensions, ties, bits, sample_rows).alias("curve"),
        sort_key(*ties).alias("tie"),
        weight.alias("weight"),
        estimate_row_bytes(df).alias("bytes"),
    )
    sort_keys_df, metrics = materialize_with_metrics(
        keyed_df.drop("row"), weight=F.sum("weight"), mean_bytes=F.avg("bytes")
    )
    prefix_sums = {"rank": F.lit(1), "before": F.col("weight")}
    # The curve clusters large rows, so balance tasks by bytes regardless of the shard weights.
    load = F.col("bytes") / (metrics["mean_bytes"] or 1)
    curve_sort = RangeSort(
        sort_keys_df,
        ["curve", "tie", "weight"],
        prefix_sums,
        row_count,
        load,
        sample_rows,
    )
    shard_expr = F.expr(
        f"int(cast(before AS decimal(28)) * {shards} div {metrics['weight'] or 1})"
    )
    first_ranks = dict(
        curve_sort.apply(sort_keys_df).groupBy(shard_expr).agg(F.min("rank")).collect()
    )
    sharded_df = curve_sort.apply(keyed_df).withColumn("shard", shard_expr)
    shard_offsets = long_array(first_ranks.get(shard, 0) for shard in range(shards))
    output_cols = [name for name in df.columns if name.lower() not in ("shard", "slot")]
    return sharded_df.select(
        *(F.col("row")[name].alias(name) for name in output_cols),
        "shard",
        (F.col("rank") - shard_offsets[F.col("shard")]).alias("slot"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write the result of `assign_shards` as Parquet under ``path/shard=N`` and read it back.

    Large shards are written by multiple tasks. Each file holds consecutive slots, so its min/max
    statistics are tight in every dimension. Fails if ``path`` already exists.
    """
    sorted_df = sharded_df.sortWithinPartitions("shard", "slot")
    sorted_df.write.parquet(path, partitionBy="shard", compression="zstd")
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _curve_index(
    df: DataFrame,
    dimensions: Sequence[str],
    ties: Sequence[Column | str],
    bits: int,
    sample_rows: int | None,
) -> Column:
    """Compute the Hilbert index over exact quantile buckets of the distinct rows."""
    distinct_df = materialize(df.select(sort_key(*ties), *dimensions).distinct())
    num_buckets = 1 << bits
    bucket_cols = [
        exact_quantile_bucket(sort_key(name), distinct_df, num_buckets, sample_rows)
        for name in dimensions
    ]
    num_dims = len(bucket_cols)

    @F.arrow_udf("long")
    def curve_index(points: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(points.flatten().to_numpy().reshape(-1, num_dims), bits)
        )

    return curve_index(F.array(*bucket_cols))
