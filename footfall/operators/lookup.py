"""Joins between a large, skewed fact table and a lookup table of unknown size."""

import functools
import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.sketches import find_heavy_hitters
from footfall.plans.parallelism import get_shuffle_partitions
from footfall.plans.workspace import materialize_with_metrics

BROADCAST_SETTING = "spark.footfall.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 << 20
_HOT_KEY_FRACTION = 0.001


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row in bytes, assuming a flat schema."""
    str_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    return (
        F.octet_length(F.concat_ws("", *str_cols))
        + 16
        + 8 * (len(df.columns) + len(str_cols))
    )


def find_hot_keys(facts: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return hashes of the keys that cover about 0.1% of the rows or more (at most 2,000 keys)."""
    heavy_hitters = find_heavy_hitters(facts, F.xxhash64(*keys), _HOT_KEY_FRACTION)
    return [row.value for row in heavy_hitters.collect()]


@dataclass(frozen=True)
class Lookup:
    """A lookup table with few rows per key, and its measured ``size`` in bytes.

    Tables up to ``spark.footfall.broadcastBytes`` are broadcast to avoid shuffling the other side.
    Larger tables use a sort-merge join, with hot keys salted across all shuffle partitions.
    """

    rows: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Create a lookup by materializing ``df`` and measuring its size."""
        rows, metrics = materialize_with_metrics(df, size=F.sum(estimate_row_bytes(df)))
        return cls(rows, metrics["size"] or 0)

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        conf = self.rows.sparkSession.conf
        return self.size <= int(
            conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES))
        )

    def join(
        self,
        facts: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        where: Column | None = None,
        hot: list[int] | None = None,
    ) -> DataFrame:
        """Join ``facts`` (left) with this table (right) on ``keys``, using null-safe equality.

        ``how`` is inner, left, left_semi or left_anti. Only the join keys may have the same name on
        both sides. `find_hot_keys` takes an extra pass over ``facts``, which a caller can skip by
        passing the hot key hashes as ``hot``; pass an empty list if the keys are unique.
        """
        if self.is_small:
            return _join(facts, F.broadcast(self.rows), keys, how, where)
        is_hot = F.xxhash64(*keys).isin(
            find_hot_keys(facts, keys) if hot is None else hot
        )
        num_salts = F.when(
            is_hot, get_shuffle_partitions(facts.sparkSession)
        ).otherwise(1)
        salted = facts.withColumn("_salt", F.spark_partition_id() % num_salts)
        replicated = self.rows.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return _join(
            salted, replicated.hint("merge"), [*keys, "_salt"], how, where
        ).drop("_salt")


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None,
) -> DataFrame:
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    if where is not None:
        conditions.append(where)
    condition = functools.reduce(operator.and_, conditions)
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
