"""Partition sizing and repartitioning helpers."""

import itertools
import json
import math
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.sources import filesystem

# Files below this size usually hold one Parquet row group, which only one task can read.
_SPLIT_BYTES = 128 << 20
# Below this much compressed input per task, the shuffle costs more than the extra task saves.
_TASK_BYTES = 64 << 10
# Data below this in-memory size does not justify a second task and output file.
_MIN_SORT_BYTES = 32 << 20
# Target size per sort task, which holds all of its rows in memory at once.
_TARGET_SORT_BYTES = 64 << 20
# A sort task may grow to this size if that keeps upstream map tasks from buffering even more.
_MAX_SORT_BYTES = 512 << 20


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by ``key`` if its files are too few and too small to use all cores.

    Intended for rows that are expensive to parse. Inputs that split well are returned unchanged.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    files = df.inputFiles()
    if len(files) >= num_cores:
        return df
    total_bytes = sum(filesystem.size(spark, unquote(file)) for file in files)
    num_splits = len(files) + total_bytes // _SPLIT_BYTES
    num_partitions = min(num_cores, total_bytes // _TASK_BYTES)
    return (
        df.repartition(num_partitions, key) if num_partitions > 2 * num_splits else df
    )


def estimate_partition_counts(
    df: DataFrame, group_sizes: Mapping[str, int]
) -> dict[str, int]:
    """Estimate the number of sort partitions for each group from its in-memory size in bytes.

    Spark streams shuffle output only up to the bypass-merge threshold; with more partitions, each
    map task must buffer its rows first. The groups therefore share that many partitions, or
    `get_shuffle_partitions` if it is larger. They get more when partitions grow too large, unless
    there are so few map tasks that each would buffer even more.
    """
    spark = df.sparkSession
    bypass_threshold = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    budget = max(get_shuffle_partitions(spark), bypass_threshold)
    # Rounding up may add one partition per group, so reserve those if the budget allows.
    num_partitions = budget - len(group_sizes) if len(group_sizes) < budget else budget
    partition_bytes = max(sum(group_sizes.values()) / num_partitions, _MIN_SORT_BYTES)
    can_bypass = (
        num_partitions + len(group_sizes) <= bypass_threshold
        and partition_bytes <= _MAX_SORT_BYTES
    )
    if partition_bytes > _TARGET_SORT_BYTES and not (
        can_bypass and df.rdd.getNumPartitions() < num_partitions
    ):
        partition_bytes = _TARGET_SORT_BYTES
    return {
        group: math.ceil(size / partition_bytes) for group, size in group_sizes.items()
    }


def repartition_by_group(
    df: DataFrame, group: Column, key: Column, partition_counts: Mapping[str, int]
) -> DataFrame:
    """Hash-partition each ``group`` by ``key`` into dedicated partitions, identified by ``task``.

    ``group`` must be a non-null string; ``partition_counts`` maps each value to a partition count.
    """
    counts = dict(sorted(partition_counts.items()))
    offsets = itertools.accumulate(counts.values(), initial=0)
    id_ranges = dict(zip(counts, zip(offsets, counts.values())))
    id_range = F.from_json(F.lit(json.dumps(id_ranges)), "map<string, array<int>>")[
        group
    ]
    assigned_df = df.withColumn("task", id_range[0] + F.pmod(F.hash(key), id_range[1]))
    return assigned_df.repartitionById(max(sum(counts.values()), 1), "task")
