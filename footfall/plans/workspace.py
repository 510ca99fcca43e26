"""Store intermediate results in a shared directory so that they survive executor loss."""

import functools
import tempfile
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from footfall.sources.filesystem import unique_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the temporary directory for local mode, which is removed when the process exits."""
    return tempfile.TemporaryDirectory(prefix="footfall-", ignore_cleanup_errors=True)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names; only a local session may leave it unset."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or active_dir
    if not shared_dir:
        if not is_local(spark):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        shared_dir = f"file://{_get_local_temp_dir().name}"
    if not active_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for the output of one run."""
    return unique_path(get_shared_dir(spark), prefix)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a reliable checkpoint and truncate its lineage."""
    get_shared_dir(df.sparkSession)
    return _reset_oversized_estimate(df.checkpoint())


def _reset_oversized_estimate(df: DataFrame) -> DataFrame:
    """Reset a checkpoint's size estimate if it no longer fits in 64 bits.

    A checkpoint inherits its plan's estimate, and every join multiplies estimates. In iterative
    jobs the number of digits doubles with each join, until planning far outlasts execution.
    """
    spark = df.sparkSession
    execution = df._jdf.queryExecution()
    if int(str(execution.analyzed().stats().sizeInBytes())).bit_length() <= 64:
        return df
    rdd, schema = execution.toRdd(), df._jdf.schema()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(rdd, schema, False), spark
    )


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` with `materialize` and collect small aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    checkpointed_df = materialize(df.observe(observation, *metric_cols))
    return checkpointed_df, observation.get
