"""Write plain output directories that any Parquet, JSON or text reader can consume."""

import logging
import posixpath
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.operators.distinct import preaggregate_skewed_keys, key_bucket
from footfall.operators.lookup import estimate_row_bytes
from footfall.plans.parallelism import repartition_by_group, estimate_partition_counts
from footfall.sources import filesystem

logger = logging.getLogger(__name__)

# Spark's placeholder for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Name prefix for in-progress writes. Readers skip paths with this prefix.
STAGING_DIR = "_staging"


def publish(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    **write_options: str | int,
) -> DataFrame:
    """Atomically write ``df`` to a new directory and return a DataFrame that reads from it.

    A failed run leaves nothing at ``path`` and is safe to retry. Raises `FileExistsError` if
    ``path`` exists; nothing is ever overwritten.
    """
    spark = df.sparkSession
    if filesystem.exists(spark, path):
        raise FileExistsError(f"the output already exists: {path}")
    staging_path = filesystem.unique_path(
        posixpath.dirname(path.rstrip("/")), STAGING_DIR
    )
    df.write.save(
        staging_path,
        file_format,
        partitionBy=list(partition_by) or None,
        **write_options,
    )
    filesystem.move(spark, staging_path, path)
    logger.info("wrote %s", path)
    return spark.read.load(path, format=file_format, schema=df.schema)


def read_if_present(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet directory, or return an empty DataFrame if it does not exist yet."""
    paths = [path] if filesystem.exists(spark, path) else []
    return spark.read.schema(schema).parquet(*paths)


@dataclass(frozen=True)
class DailyTable:
    """An append-only Parquet table, partitioned by ``log_date`` and deduplicated on ``key``.

    Rows whose key already exists are skipped, so loads are idempotent and can be retried after a
    failure at any point. Rows with the same key must be identical. A load reads only the incoming
    date partitions, and within them only the keys of files whose key range overlaps the input's.

    ``sections`` are partition columns that precede the date, and ``labels`` are other short
    derived columns. Both are excluded from row size estimates to avoid computing them.
    """

    spark: SparkSession
    path: str
    schema: str
    key: str
    sections: Sequence[str] = ()
    labels: Sequence[str] = ()

    def read(self) -> DataFrame:
        """Read all rows in the table."""
        return read_if_present(self.spark, self.path, self.schema)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return one row per key not yet in the table, with its occurrence count in ``copies``.

        Full rows are shuffled and sorted once, by date and a hash of the `key_bucket`. This
        co-locates duplicates and existing keys, and `append` writes from the same tasks. A
        low-volume date gets one task and thus one file; larger dates get more based on byte size.
        """
        partition_cols = [*self.sections, "log_date"]
        date = F.coalesce(F.col("log_date").cast("string"), F.lit(_NULL_PARTITION))
        total_bytes = F.sum(estimate_row_bytes(df.drop(*self.sections, *self.labels)))
        date_stats = (
            df.groupBy(date)
            .agg(total_bytes, F.min(self.key), F.max(self.key))
            .collect()
        )
        payload = F.struct(
            *(name for name in df.columns if name not in (*partition_cols, self.key))
        )
        candidates_df = df.select(
            *partition_cols, self.key, payload.alias("others"), F.expr("1 AS copies")
        )
        partition_counts = estimate_partition_counts(
            df, {row[0]: row[1] for row in date_stats}
        )
        candidates_df = preaggregate_skewed_keys(
            candidates_df, partition_cols, self.key, partition_counts
        )
        if date_stats and filesystem.children(self.spark, self.path):
            dates, _, min_keys, max_keys = zip(*date_stats)
            existing_df = self._stored_keys(dates).filter(
                F.col(self.key).between(min(min_keys), max(max_keys))
            )
            candidates_df = candidates_df.unionByName(
                existing_df, allowMissingColumns=True
            )
        return (
            repartition_by_group(
                candidates_df, date, key_bucket(df, self.key), partition_counts
            )
            .groupBy(*partition_cols, self.key, "task")
            .agg(
                F.any_value("others").alias("others"),
                F.sum("copies").alias("copies"),
                F.bool_and(F.col("copies").isNotNull()).alias("is_new"),
            )
            .filter("is_new")
            .select(self.key, "others.*", "copies", *partition_cols)
        )

    def append(self, df: DataFrame) -> None:
        """Append rows that have already been deduplicated by `unseen`."""
        df.write.parquet(self.path, "append", [*self.sections, "log_date"])
        logger.info("appended to %s", self.path)

    def _stored_keys(self, dates: Sequence[str]) -> DataFrame:
        pattern = (
            f"{self.path}/{'*/' * len(self.sections)}log_date={{{','.join(dates)}}}"
        )
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        existing_df = reader.parquet(*filesystem.glob_paths(self.spark, pattern))
        return existing_df.select(*self.sections, "log_date", self.key)
