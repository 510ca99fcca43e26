"""Read corpus tables and materialize the intermediate tables that are joined back to them."""

import contextlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField

from footfall.operators.lookup import Lookup
from footfall.plans.parallelism import repartition_small_scan
from footfall.plans.workspace import materialize_with_metrics, get_shared_dir
from footfall.sources.filesystem import ScratchDirectory
from footfall.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}

# During a broadcast, the data is held as rows, as a hash table and as serialised blocks.
_BROADCAST_COPIES = 4


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table in `SCHEMAS`, repartitioning across all cores if it is a single small file."""
    return repartition_small_scan(
        spark.read.parquet(table_path(data_dir, name)), SCHEMAS[name].split()[0]
    )


def build_lookup(frame: DataFrame) -> Lookup:
    """Checkpoint ``frame`` and estimate its size, including arrays, to choose a join strategy."""
    row_bytes = sum(map(_field_bytes, frame.schema), F.lit(16))
    checkpointed_df, metrics = materialize_with_metrics(frame, size=F.sum(row_bytes))
    return Lookup(checkpointed_df, _BROADCAST_COPIES * (metrics["size"] or 0))


def checkpoint_and_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``frame`` and count its rows in the same pass."""
    checkpointed_df, metrics = materialize_with_metrics(frame, rows=F.count("*"))
    return checkpointed_df, metrics["rows"]


@contextlib.contextmanager
def scratch_table(frame: DataFrame) -> Iterator[DataFrame]:
    """Stage ``frame`` as a temporary Parquet table in the shared directory, deleting it on exit.

    For many narrow rows, this is much smaller and faster than a checkpoint. Any result needed after
    the ``with`` block must be checkpointed inside it.
    """
    spark = frame.sparkSession
    scratch_dir = ScratchDirectory(spark, get_shared_dir(spark), "scratch")
    try:
        frame.write.parquet(scratch_dir.path, compression="zstd")
        yield spark.read.schema(frame.schema).parquet(scratch_dir.path)
    finally:
        scratch_dir.remove()


def _field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType | BinaryType):
        return 16 + F.coalesce(F.octet_length(field.name), F.lit(0))
    if isinstance(field.dataType, ArrayType):
        return 16 + 32 * F.coalesce(F.array_size(field.name), F.lit(0)).cast("long")
    return F.lit(8)
