"""Request deduplication for logs with at-least-once delivery.

Rows with the same ``request_id`` are identical in all columns. Every function here pre-aggregates
heavily duplicated rows map-side before shuffling, so a request may be repeated any number of times.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from footfall.operators.lookup import find_hot_keys, estimate_row_bytes
from footfall.plans.parallelism import repartition_by_group, estimate_partition_counts

_WORD_BITS = 6


def deduplicate_requests(log: DataFrame, *columns: str) -> DataFrame:
    """Return one row per request, with ``request_id`` and the given ``columns``."""
    return log.select("request_id", *columns).distinct()


def deduplicate_with_counts(
    log: DataFrame, partition_col: str | None = None
) -> DataFrame:
    """Return one row per request, with all columns and its occurrence count in ``copies``.

    The result is partitioned by ``request_id``, so a join on that key needs no further shuffle. If
    ``partition_col``, a non-null string column, is given, the result is instead partitioned and
    sorted by it, with bounded partition sizes, so a write partitioned by that column needs no
    further shuffle or sort.
    """
    keys = [partition_col, "request_id"] if partition_col else ["request_id"]
    payload = F.struct(*(name for name in log.columns if name not in keys))
    df = log.select(*keys, payload.alias("others"), F.expr("1 AS copies"))
    if partition_col:
        sizes = dict(
            log.groupBy(partition_col).agg(F.sum(estimate_row_bytes(log))).collect()
        )
        partition_counts = estimate_partition_counts(log, sizes)
        bucket = key_bucket(log, "request_id")
        df = preaggregate_skewed_keys(
            df, [partition_col], "request_id", partition_counts
        )
        grouped = repartition_by_group(
            df, F.col(partition_col), bucket, partition_counts
        ).groupBy(*keys, "task")
    else:
        grouped = df.groupBy(*keys)
    deduped = grouped.agg(
        F.any_value("others").alias("others"), F.sum("copies").alias("copies")
    )
    return deduped.select(*keys, "others.*", "copies")


def preaggregate_skewed_keys(
    df: DataFrame,
    partition_cols: Sequence[str],
    key: str,
    partition_counts: Mapping[str, int],
) -> DataFrame:
    """Merge duplicates in any `key_bucket` large enough to overload a `repartition_by_group` task.

    The columns of ``df`` are ``partition_cols``, ``key``, ``others`` and ``copies``.
    """
    if all(count == 1 for count in partition_counts.values()):
        return df
    bucket = key_bucket(df, key)
    if not (hot_hashes := find_hot_keys(df.select(bucket.alias("run")), ["run"])):
        return df
    is_hot = F.xxhash64(bucket).isin(hot_hashes)
    hot_groups = df.filter(is_hot).groupBy(*partition_cols, key)
    return df.filter(~is_hot).union(
        hot_groups.agg(F.any_value("others"), F.sum("copies"))
    )


def key_bucket(df: DataFrame, key: str) -> Column:
    """Return the partitioning key: `bitmap_word_index` for an integer ``key``, else the key itself.

    Rows with adjacent IDs tend to be similar, so they compress better in the same partition.
    """
    is_integral = isinstance(df.schema[key].dataType, IntegralType)
    return bitmap_word_index(F.col(key)) if is_integral else F.col(key)


def bitmap_word_index(identifier: Column) -> Column:
    """Return the index of the 64-bit bitmap word that contains this ID."""
    return F.shiftright(identifier, _WORD_BITS)


def id_bitmap_agg(identifier: Column) -> Column:
    """Aggregate IDs that share a `bitmap_word_index` into a bitmap with one bit set per ID."""
    bit_position = identifier.bitwiseAND((1 << _WORD_BITS) - 1).cast("int")
    return F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position))


def count_requests(
    log: DataFrame,
    keys: Sequence[str],
    range_col: Column | None = None,
    gathered: bool = False,
) -> DataFrame:
    """Compute the exact distinct ``request_count`` by ``keys``.

    If ``range_col`` is given, also return its minimum as ``first`` and its maximum as ``last``.

    Requests in the same group tend to have adjacent IDs, so the deduplication shuffle carries one
    bitmap per `bitmap_word_index` instead of one row per request.

    Set ``gathered`` if ``log`` is already partitioned by a subset of the keys. There is then no
    shuffle to reduce, and one sort gives the same result in less memory than hash-aggregating
    the bitmaps.
    """
    if gathered:
        return _count_distinct_by_rank(log, keys, range_col)

    def min_max_aggs(first: Column | str, last: Column | str) -> list[Column]:
        return (
            []
            if range_col is None
            else [F.min(first).alias("first"), F.max(last).alias("last")]
        )

    request_id = F.col("request_id")
    return (
        log.groupBy(bitmap_word_index(request_id), *keys)
        .agg(
            id_bitmap_agg(request_id).alias("bits"), *min_max_aggs(range_col, range_col)
        )
        .groupBy(*keys)
        .agg(
            F.sum(F.bit_count("bits")).alias("request_count"),
            *min_max_aggs("first", "last"),
        )
    )


def _count_distinct_by_rank(
    log: DataFrame, keys: Sequence[str], range_col: Column | None
) -> DataFrame:
    """Count distinct IDs as each group's last dense rank, excluding nulls, which rank first."""
    window = Window.partitionBy(*keys).orderBy("request_id")
    running = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    has_null = F.first("request_id").over(running).isNull()
    metrics = {"request_count": F.dense_rank().over(window) - has_null.cast("bigint")}
    if range_col is not None:
        metrics |= {
            "first": F.min(range_col).over(running),
            "last": F.max(range_col).over(running),
        }
    return (
        log.withColumns(
            metrics | {"is_last": F.lead(F.lit(False), default=True).over(window)}
        )
        .filter("is_last")
        .select(*keys, *metrics)
        .withColumn("request_count", F.nullifzero("request_count"))
    )
