"""Split the IP address space into non-overlapping ranges, using balanced range partitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.addresses import key_version, next_key, previous_key
from footfall.operators.networks import UNKNOWN, NetworkIndex, longest_prefix_country
from footfall.operators.ranking import with_range_partitions
from footfall.plans.workspace import materialize

_ORDER = ["ip_version", "first_hex"]


def build_disjoint_ranges(
    index: NetworkIndex, country: Column | None = None
) -> DataFrame:
    """Return maximal ranges with the same ``country``, by default the longest prefix match."""
    country = (
        longest_prefix_country(F.col("prefix_length")) if country is None else country
    )
    segments = split_at_block_boundaries(index, country.alias("country"))
    matched = segments.filter(~F.col("country").eqNullSafe(UNKNOWN))
    return merge_adjacent_ranges(matched, ["country"]).drop("count")


def split_at_block_boundaries(
    index: NetworkIndex, *agg_exprs: Column, marks: DataFrame | None = None
) -> DataFrame:
    """Split the address space at every block boundary and at every ``key`` in ``marks``.

    Each segment gets ``agg_exprs`` evaluated over the blocks that contain it, and the ``count``
    from ``marks`` for its start key.
    """
    bounds = F.explode(F.array("first_hex", next_key(F.col("last_hex"))))
    splits = index.ranges.rows.select(
        bounds.alias("key"), F.lit(0).cast("long").alias("count")
    )
    splits = splits if marks is None else splits.unionByName(marks)
    unique_splits = splits.dropna().groupBy("key").agg(F.sum("count").alias("count"))
    aggregated = (
        index.matches(unique_splits, F.col("key"))
        .groupBy("key", "count")
        .agg(*agg_exprs)
    )
    starts = aggregated.withColumn("ip_version", key_version(F.col("key")))
    partitioned = with_range_partitions(
        materialize(starts.withColumnRenamed("key", "first_hex")), _ORDER
    )

    # One row per partition and IP version, so this is small enough to sort and broadcast.
    first_keys = partitioned.groupBy("slice", "ip_version").agg(
        F.min("first_hex").alias("opener")
    )
    next_first_key = F.lead("opener").over(
        Window.partitionBy("ip_version").orderBy("opener")
    )
    successors = first_keys.select(
        "slice", "ip_version", next_first_key.alias("successor")
    )
    window = Window.partitionBy("slice", "ip_version").orderBy("first_hex")
    next_start = F.coalesce(F.lead("first_hex").over(window), "successor")
    max_key = F.repeat(F.lit("f"), F.length("first_hex"))
    return (
        partitioned.join(F.broadcast(successors), ["slice", "ip_version"])
        .withColumn("successor", next_start)
        .withColumn("last_hex", F.coalesce(previous_key(F.col("successor")), max_key))
        .drop("slice", "successor")
    )


def merge_adjacent_ranges(ranges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge adjacent ranges that have equal values in ``group_cols``, summing their ``count``.

    Only the first and last run of a partition can continue into another partition, so only those
    go through the second merge pass.
    """
    runs = _merge_runs(with_range_partitions(ranges, _ORDER), [*group_cols, "slice"])
    window = Window.partitionBy("slice").orderBy(_ORDER)
    has_neighbour = [
        F.lag("first_hex", offset).over(window).isNotNull() for offset in (1, -1)
    ]
    flagged = runs.withColumn("is_inner", has_neighbour[0] & has_neighbour[1]).drop(
        "slice"
    )
    inner_runs = flagged.filter("is_inner").drop("is_inner")
    return inner_runs.union(_merge_runs(flagged.filter(~F.col("is_inner")), group_cols))


def _merge_runs(ranges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    keys = ["ip_version", *group_cols]
    window = Window.partitionBy(keys).orderBy("first_hex")
    return (
        ranges.withColumn("previous", F.lag("last_hex").over(window))
        .withColumn(
            "is_apart", ~next_key(F.col("previous")).eqNullSafe(F.col("first_hex"))
        )
        .withColumn("run", F.count_if("is_apart").over(window))
        .groupBy(*keys, "run")
        .agg(
            F.min("first_hex").alias("first_hex"),
            F.max("last_hex").alias("last_hex"),
            F.sum("count").alias("count"),
        )
        .select("ip_version", "first_hex", "last_hex", *group_cols, "count")
    )
