"""Transformations and reductions for array columns.

The reductions take arrays of non-null 32-bit integers, compute in 64 bits, and return null for an
empty array.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.numbers import to_long
from footfall.plans.evaluation import bind

Reducer = Callable[[Column, Column], Column]


def replace_at(values: Column, position: int, value: Column) -> Column:
    """Replace the element at zero-based ``position``; a no-op if it is out of bounds."""
    return F.transform(values, lambda x, i: F.when(i == position, value).otherwise(x))


def reduce_left(values: Column, reducer: Reducer) -> Column:
    """Reduce an array from the left: ``reducer(reducer(v1, v2), v3)`` and so on."""
    tail = F.filter(values, lambda _, i: i > 0)
    return F.aggregate(tail, to_long(F.get(values, 0)), lambda acc, x: reducer(acc, x))


def reduce_right(values: Column, reducer: Reducer) -> Column:
    """Reduce an array from the right: ``reducer(v1, reducer(v2, v3))`` and so on."""
    return reduce_left(F.reverse(values), lambda acc, x: reducer(x, acc))


def exact_product(values: Column) -> Column:
    """Return the product, or null if it overflows 64 bits. Any zero element makes it 0.

    The accumulator is a wider decimal because a result of -2**63 fits in 64 bits, but an
    intermediate value of 2**63 does not.
    """
    acc_type = "decimal(20, 0)"
    product = F.aggregate(
        values, F.lit(1).cast(acc_type), lambda acc, x: (acc * x).try_cast(acc_type)
    )
    return F.when(F.array_contains(values, 0), to_long(F.lit(0))).when(
        F.size(values) > 0, product.try_cast("bigint")
    )


def map_from_entries_keep_last(pairs: Column, key_field: str) -> Column:
    """Build a map from two-field structs whose first field is named ``key_field``.

    Entries with a null key are dropped. Duplicate keys keep the last value, regardless of
    ``spark.sql.mapKeyDedupPolicy``.
    """
    reversed_entries = F.reverse(
        F.filter(pairs, lambda pair: pair[key_field].isNotNull())
    )

    def deduplicate(entries: Column) -> Column:
        keys = entries[key_field]
        return F.transform(
            F.array_distinct(keys),
            lambda key: F.element_at(entries, F.array_position(keys, key).cast("int")),
        )

    return F.map_from_entries(bind(reversed_entries, deduplicate))
