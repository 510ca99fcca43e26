"""Distributed range sorts and prefix sums in which each task processes only its own key range.

Partition boundaries are sampled once and embedded in the plan as literals. A row's partition then
depends only on the row itself, so task retries partition deterministically, per-partition totals
can be computed without moving the rows, and full rows are shuffled only once.
"""

import itertools
import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.plans.parallelism import get_shuffle_partitions
from footfall.plans.workspace import materialize_with_metrics

_SAMPLES_PER_SLICE = 100
_MIN_SLICE_ROWS = 200


def long_array(values: Iterable[int]) -> Column:
    """Build a constant ``array<bigint>`` column of any length from a single literal."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<bigint>")


def sort_key(*columns: Column | str) -> Column:
    """Build a composite key that sorts by ``columns`` in ascending order, nulls first."""
    key_columns = (
        F.col(column) if isinstance(column, str) else column for column in columns
    )
    return F.struct(
        *(column.alias(f"key{index}") for index, column in enumerate(key_columns))
    )


def approx_quantile_bucket(key: Column, sample: DataFrame, num_buckets: int) -> Column:
    """Return the quantile bucket of a `sort_key`, estimated from a bounded ``sample``."""
    return _find_bucket(key, sample.select(key.alias("key")), num_buckets)


def exact_quantile_bucket(
    key: Column, df: DataFrame, num_buckets: int, sample_rows: int | None = None
) -> Column:
    """Return the exact quantile bucket of a `sort_key` over all rows of ``df``.

    Boundary ``n`` is the key of rank ``n * row_count // num_buckets``. Boundaries are found with a
    `RangeSort` of the per-key counts, so only the boundaries themselves are collected. They do not
    depend on ``sample_rows``.
    """
    counts, metrics = materialize_with_metrics(
        df.groupBy(key.alias("key")).count(), keys=F.count("*"), rows=F.sum("count")
    )
    sums = {"before": F.col("count")}
    row_count = metrics["rows"] or 1
    ranked = RangeSort(
        counts, ["key"], sums, metrics["keys"], sample_rows=sample_rows
    ).apply(counts)

    def count_boundaries_below(rank: str) -> Column:
        return F.expr(
            f"int((cast({rank} AS decimal(28)) * {num_buckets} + {row_count - 1}) div {row_count})"
        )

    boundary_count = count_boundaries_below("before + count") - count_boundaries_below(
        "before"
    )
    boundaries = ranked.select(
        F.explode(F.array_repeat("key", boundary_count)).alias("key")
    )
    return _find_bucket(key, boundaries, num_buckets)


def _find_bucket(key: Column, keys: DataFrame, num_buckets: int) -> Column:
    """Find the bucket of ``key`` by binary search over the quantiles of a small ``keys`` table."""
    if num_buckets == 1:
        return F.lit(0)
    boundaries_df = keys.agg(F.sort_array(F.collect_list("key")).alias("keys")).select(
        F.transform(
            F.sequence(F.lit(1).cast("long"), F.lit(num_buckets - 1)),
            lambda bucket: F.get(
                "keys", (bucket * F.size("keys") / num_buckets).cast("int")
            ),
        ).alias("borders")
    )
    boundaries_json = boundaries_df.select(F.to_json("borders")).first()[0]
    boundaries = F.from_json(
        F.lit(boundaries_json), boundaries_df.schema["borders"].dataType
    )
    strides = F.lit(
        [1 << bit for bit in reversed(range((num_buckets - 1).bit_length()))]
    )

    def bisect(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(boundaries, index + stride - 1) < key, index + stride
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), bisect)


class RangeSort:
    """Sorts rows by ``order`` and adds an exclusive prefix sum for each entry in ``sums``.

    The sort is planned from ``keys_df``, a materialized table of about ``rows`` rows that needs
    only the columns used by the order and the sums. Partitions are balanced by ``row_weight``,
    whose mean should be 1. Summed values must be integers, and the order of ties is unspecified.
    A larger ``sample_rows`` reduces partition skew; the sums are exact for any sample size.
    """

    def __init__(
        self,
        keys_df: DataFrame,
        order: Sequence[Column | str],
        sums: Mapping[str, Column],
        rows: int,
        row_weight: Column | float = 1.0,
        sample_rows: int | None = None,
    ):
        num_partitions = max(
            1,
            min(get_shuffle_partitions(keys_df.sparkSession), rows // _MIN_SLICE_ROWS),
        )
        sample_rows = sample_rows or num_partitions * _SAMPLES_PER_SLICE
        sample = keys_df.filter(F.rand(0) * rows < row_weight * sample_rows)
        self._slices = num_partitions
        self._slice = approx_quantile_bucket(sort_key(*order), sample, num_partitions)
        totals = {name: [0] * num_partitions for name in sums}
        if num_partitions > 1:
            aggregations = [F.sum(value).alias(name) for name, value in sums.items()]
            bucketed = keys_df.withColumn("_slice", self._slice)
            for row in bucketed.groupBy("_slice").agg(*aggregations).collect():
                for name in sums:
                    totals[name][row["_slice"]] = row[name]

        window = Window.partitionBy("_slice").orderBy(*order)
        self._sums = {
            name: long_array(itertools.accumulate(totals[name], initial=0))[
                F.col("_slice")
            ]
            + F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0))
            - value
            for name, value in sums.items()
        }

    def apply(self, df: DataFrame) -> DataFrame:
        """Sort the full rows that ``keys_df`` describes and add their prefix sums.

        The output partitions follow the sort order.
        """
        partitioned = df.withColumn("_slice", self._slice).repartitionById(
            self._slices, "_slice"
        )
        return partitioned.withColumns(self._sums).drop("_slice")


def with_prefix_sums(
    df: DataFrame, order: Sequence[Column | str], sums: Mapping[str, Column], rows: int
) -> DataFrame:
    """Add prefix sums to a narrow, materialized ``df`` using a `RangeSort` planned from it."""
    return RangeSort(df, order, sums, rows).apply(df)
