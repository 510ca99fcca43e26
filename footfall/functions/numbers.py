"""Safe arithmetic on 32-bit integers that never overflows or raises."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_long(value: Column) -> Column:
    """Cast to bigint, which can hold any sum or product of two 32-bit integers."""
    return value.cast("bigint")


def square(value: Column) -> Column:
    """Return the exact square of a 32-bit integer."""
    return to_long(value) * value


def is_even(value: Column) -> Column:
    """Return whether an integer is even. Also handles zero and negative numbers."""
    return value.bitwiseAND(1) == 0


def quotient(dividend: Column, divisor: Column) -> Column:
    """Return the integer quotient, truncated towards zero, or null if the divisor is 0."""
    return F.when(
        divisor != 0, F.call_function("div", to_long(dividend), to_long(divisor))
    )


def remainder(dividend: Column, divisor: Column) -> Column:
    """Return the remainder, with the sign of the dividend, or null if the divisor is 0."""
    return F.when(divisor != 0, to_long(dividend) % divisor)


def bucketize(value: Column, lower_bounds: Mapping[str, int], default: str) -> Column:
    """Return the name of the highest bucket whose lower bound is at most ``value``.

    Values below every bound map to ``default``, and nulls stay null.
    """
    highest_first = sorted(lower_bounds, key=lower_bounds.__getitem__, reverse=True)
    cases = [F.when(value >= lower_bounds[name], name) for name in highest_first]
    return F.coalesce(*cases, F.when(value.isNotNull(), default))


def group_product(value: Column) -> Column:
    """Aggregate a group's floating-point product. Any zero makes it 0, even after overflow."""
    return F.when(F.bool_or(value == 0), 0.0).otherwise(F.product(value))
