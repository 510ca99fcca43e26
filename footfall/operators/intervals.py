"""Point-in-interval range join by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.lookup import Lookup

# Far-future sentinel for the end of an open-ended interval, in epoch seconds.
UNBOUNDED_END = 1 << 50

# Time bins span 2**bits seconds: about two minutes, four hours, 24 days, and all time.
_CELL_BITS = [7, 14, 21, 52]


def join_intervals(
    points: DataFrame, time_col: str, intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each point to the interval with matching ``keys`` and ``start <= time_col < end``.

    A point may also appear once with null interval columns; an unmatched point always does.
    Intervals with the same key must not overlap.

    Joining on the keys alone would compare every point with every interval of its key. Instead,
    each interval is assigned to one or two time bins of the smallest size that covers its length,
    and each point probes one bin of each size. This limits a point to a few hundred comparisons.
    """
    start = F.col("start")
    end = F.col("end")
    bits = F.col("_bits")

    def bin_index(second: Column) -> Column:
        return F.call_function("shiftright", second, bits)

    min_bin_bits = F.coalesce(*(F.when(end - start <= 1 << n, n) for n in _CELL_BITS))
    binned_intervals = (
        intervals.filter(start < end)
        .withColumn("_bits", min_bin_bits)
        .withColumn(
            "_cell", F.explode(F.sequence(bin_index(start), bin_index(end - 1)))
        )
    )
    probes = points.withColumn("_bits", F.explode(F.lit(_CELL_BITS)))
    joined = Lookup.of(binned_intervals).join(
        probes.withColumn("_cell", bin_index(F.col(time_col))),
        [*keys, "_bits", "_cell"],
        "left",
        where=(start <= F.col(time_col)) & (F.col(time_col) < end),
    )
    return joined.filter(start.isNotNull() | (bits == _CELL_BITS[0])).drop(
        "_bits", "_cell"
    )
