"""Embedding vector utilities for Spark columns and Arrow arrays."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.llm.arrays import unpack_list_column


def is_valid_vector(vector: Column) -> Column:
    """Return false if the vector is null, empty or zero, or has a null or non-finite component."""
    min_value = F.array_min(vector)
    max_value = F.array_max(vector)
    # Spark sorts NaN above infinity.
    is_finite = (min_value > float("-inf")) & (max_value < float("inf"))
    has_no_nulls = ~F.exists(vector, lambda component: component.isNull())
    return F.coalesce(
        is_finite & ((min_value != 0) | (max_value != 0)) & has_no_nulls, F.lit(False)
    )


def cosine_similarity(left: Column, right: Column) -> Column:
    """Compute the cosine similarity of two vectors in double precision."""

    def dot(first: Column, second: Column) -> Column:
        products = F.zip_with(first, second, lambda x, y: x.cast("double") * y)
        return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)

    return F.try_divide(
        dot(left, right), F.sqrt(dot(left, left)) * F.sqrt(dot(right, right))
    )


def matrix(vectors: pa.Array) -> np.ndarray:
    """Convert the vectors to rows of a float64 matrix, right-padding shorter ones with zeros."""
    values, offsets = unpack_list_column(vectors)
    lengths = np.diff(offsets)
    rows = np.zeros((len(lengths), lengths.max(initial=0)))
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = values
    return rows


def to_unit_vectors(vectors: pa.Array) -> np.ndarray:
    """Convert non-zero vectors to a `matrix` and L2-normalize its rows without overflow."""
    rows = matrix(vectors)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)
