"""Prevent Catalyst from evaluating an expensive expression more than once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` so that downstream filters reuse its result instead of recomputing it.

    Predicate pushdown inlines a derived column's expression into the filter, which doubles the
    cost of a parser. A generator blocks the pushdown, and a single-element generator stays inside
    whole-stage code generation. Use this at the top level of a projection.
    """
    return F.explode(F.array(expr))


def bind(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once however often ``func`` references it."""
    return F.transform(F.array(expr), func)[0]
