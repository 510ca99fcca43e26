"""Backfill a streaming job by replaying a stored table as a stream.

Each run processes only the files that earlier runs of the same job have not, so files may be added
to the table between runs. Existing files must not change.
"""

import json
import math
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.session import isolated
from footfall.sources import filesystem
from footfall.sources.files import (
    FILES_PER_BATCH,
    file_name,
    build_file_stream_reader,
    stream_table,
)
from footfall.sources.outputs import STAGING_DIR
from footfall.sources.tables import read_table, table_path
from footfall.streaming.job import StreamJob

# The minimum batch count and target batch size determine how often a backfill checkpoints.
MIN_REPLAY_BATCHES = 3
ROWS_PER_REPLAY_BATCH = 500_000_000

_MIN_ROWS_PER_FILE = 50_000
_MANIFEST_FILE = "_taken.json"

# Let each task keep one file open per ``delivery`` partition. With a single writer, it would have
# to sort its input first, and one split of a highly compressed log takes gigabytes of memory.
_COPY_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}
# Each open file buffers one row group.
_ROW_GROUP_BYTES = 16 << 20


def by_id(table: DataFrame, deliveries: int | None = None) -> Column:
    """Assign each row a replay batch number by hashing its first column."""
    return F.pmod(
        F.xxhash64(table.columns[0]), deliveries or _count_replay_batches(table)
    )


def by_arrival(log: DataFrame, deliveries: int | None = None) -> Column:
    """Assign replay batch numbers by bucketing ``received_at`` into equal-width ranges.

    The first and last batches are bounded by percentiles, so outliers do not skew the ranges.
    """
    deliveries = deliveries or _count_replay_batches(log)
    arrival = F.unix_seconds("received_at")
    quantiles = [1 / deliveries, 1 - 1 / deliveries]
    bounds = F.percentile_approx(arrival, quantiles, accuracy=30 * deliveries)
    lower, upper = log.agg(bounds).first()[0] or (0, 0)
    width = max(upper - lower, 1) / max(deliveries - 2, 1)
    return F.least(
        F.greatest(F.ceil((arrival - lower) / width), F.lit(0)), F.lit(deliveries - 1)
    )


def backfill(
    job: StreamJob,
    data_dir: str,
    table_name: str,
    assign_batch: Callable[[DataFrame], Column] = by_id,
    columns: Sequence[str] = ("*",),
) -> None:
    """Stream the unprocessed files of an input table through a job.

    Files that already form suitable batches are streamed in place. Otherwise they go through
    `replay`. Both modes give the same result, and a resumed job keeps its original mode.
    """
    spark = job.spark
    table = read_table(spark, data_dir, table_name)
    target_files = len(table.inputFiles()) // MIN_REPLAY_BATCHES
    if existing_dirs := filesystem.children(spark, job.path):
        in_place = "replay" not in existing_dirs
    else:
        in_place = target_files > 0 and (
            not job.needs_arrival_order or _is_in_arrival_order(table)
        )
    if in_place:
        files_per_batch = min(max(target_files, 1), FILES_PER_BATCH)
        job.run(
            stream_table(
                spark, table_path(data_dir, table_name), table_name, files_per_batch
            )
        )
    else:
        replay(table, job, assign_batch(table), columns)


def replay(
    table: DataFrame, job: StreamJob, batch_col: Column, columns: Sequence[str] = ("*",)
) -> None:
    """Stage ``columns`` from the table's new files and stream them through the job in batches.

    Each ``batch_col`` value becomes one micro-batch, in ascending order. An interrupted replay
    resumes with the remaining batches.
    """
    spark = table.sparkSession
    pending_dir = f"{job.path}/replay/waiting"
    inbox = f"{job.path}/replay/inbox"
    _stage_new_files(table, [*columns, batch_col.alias("delivery")], pending_dir)
    filesystem.make_dirs(spark, inbox)
    reader = build_file_stream_reader(spark).schema(table.select(*columns).schema)
    query = job.start(
        reader.parquet(inbox, recursiveFileLookup=True), interval="0 seconds"
    )
    try:
        query.processAllAvailable()
        for run in filesystem.children(spark, pending_dir):
            batch_dirs = filesystem.children(spark, f"{pending_dir}/{run}")
            for batch_number in sorted(
                int(name.removeprefix("delivery=")) for name in batch_dirs
            ):
                source = f"{pending_dir}/{run}/delivery={batch_number}"
                filesystem.move(spark, source, f"{inbox}/{run}-{batch_number}")
                query.processAllAvailable()
    finally:
        query.stop()


def _count_replay_batches(table: DataFrame) -> int:
    return max(MIN_REPLAY_BATCHES, math.ceil(table.count() / ROWS_PER_REPLAY_BATCH))


def _stage_new_files(
    table: DataFrame, columns: Sequence[Column | str], pending_dir: str
) -> None:
    """Stage new rows and a manifest of their source files in one folder under ``pending_dir``."""
    spark, seen_files = table.sparkSession, {}
    runs = filesystem.children(spark, pending_dir)
    for run in runs:
        seen_files |= json.loads(
            filesystem.read_text(spark, f"{pending_dir}/{run}/{_MANIFEST_FILE}")
        )
    sizes = {
        file_name(uri): filesystem.size(spark, unquote(uri))
        for uri in table.inputFiles()
    }
    for file, size in sizes.items():
        if seen_files.get(file, size) != size or file.rpartition("/")[0] in seen_files:
            raise ValueError(f"{file} has replaced a file that was streamed already")
    if not (
        new_files := {
            file: size for file, size in sizes.items() if file not in seen_files
        }
    ):
        return

    new_df = table.filter(F.col("_metadata.file_path").isin(list(new_files))).select(
        *columns
    )
    # Write enough files for every core to read one in each batch.
    rows_per_file = new_df.count() // (
        MIN_REPLAY_BATCHES * spark.sparkContext.defaultParallelism
    )
    staging_path = filesystem.unique_path(pending_dir, STAGING_DIR)
    with isolated(new_df, _COPY_SETTINGS) as df:
        writer = df.write.option(
            "maxRecordsPerFile", max(rows_per_file, _MIN_ROWS_PER_FILE)
        )
        writer = writer.option("parquet.block.size", _ROW_GROUP_BYTES)
        writer.parquet(staging_path, partitionBy="delivery")
    filesystem.write_text(
        spark, f"{staging_path}/{_MANIFEST_FILE}", json.dumps(new_files, indent=1)
    )
    filesystem.move(spark, staging_path, f"{pending_dir}/{len(runs):06d}")


def _is_in_arrival_order(log: DataFrame) -> bool:
    """Return whether a file stream, which reads oldest files first, would follow arrival order."""
    # One row per file, so this is no larger than the file listing that every scan already holds.
    file_stats = log.groupBy(
        "_metadata.file_path", "_metadata.file_modification_time"
    ).agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    # Files with the same modification time may be read in any order, so assume the worst case.
    worst_case_order = Window.orderBy("file_modification_time", F.desc("last"))
    is_out_of_order = F.lag("last").over(worst_case_order) > F.col("first")
    return (
        file_stats.select(is_out_of_order.alias("overtaken"))
        .filter("overtaken")
        .isEmpty()
    )
