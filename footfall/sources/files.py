"""Read files from any Hadoop path into DataFrames that match the input table schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from footfall.sources.tables import SCHEMAS, create_local_table

# Streams process a backlog in micro-batches of this many files, oldest first.
FILES_PER_BATCH = 10_000

_RANGE_COLUMNS = [
    "network",
    "country",
    "ip_version",
    "prefix_length",
    "first_hex",
    "last_hex",
]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 text files as ``line_id`` and ``raw_line``. Large files are split across tasks.

    IDs are unique within a single read and do not imply any ordering.
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("value").alias("raw_line"),
    )


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each UTF-8 file as ``file_id`` (a hash of the path), ``file_name`` and ``body``."""
    text_df = spark.read.text(path, wholetext=True)
    # Scans skip zero-byte files. Recover them by anti-joining the listed and the scanned files.
    listed_df = create_local_table(
        spark, zip(map(file_name, text_df.inputFiles())), "file_path string"
    )
    nonempty_df = (
        spark.read.format("binaryFile").load(path).select("_metadata.file_path")
    )
    empty_df = listed_df.join(nonempty_df, "file_path", "left_anti").select(
        "file_path", F.lit("")
    )
    files_df = (
        text_df.select("_metadata.file_path", "value")
        .union(empty_df)
        .toDF("file_name", "body")
    )
    return files_df.select(
        F.xxhash64("file_name").alias("file_id"), "file_name", "body"
    )


def file_name(uri: str) -> str:
    """One of a scan's ``inputFiles`` as its ``_metadata.file_path`` spells it."""
    return uri.replace(":///", ":/", 1)


def read_networks(spark: SparkSession, path: str) -> DataFrame:
    """Read ``network`` and ``country`` from Parquet or CSV with a header, based on the extension.

    If the table already has validated range columns, they are kept to avoid recomputing them.
    """
    reader = spark.read.schema(SCHEMAS["geo_networks"])
    if path.rstrip("/").endswith((".csv", ".csv.gz")):
        return reader.csv(
            path, header=True, escape='"', enforceSchema=False, mode="FAILFAST"
        )
    df = spark.read.parquet(path)
    return (
        df.select(_RANGE_COLUMNS)
        if set(_RANGE_COLUMNS) <= set(df.columns)
        else reader.parquet(path)
    )


def stream_lines(
    spark: SparkSession, input_dir: str, output_col: str = "raw_line"
) -> DataFrame:
    """Stream lines from existing and newly arriving text files in a directory."""
    return (
        build_file_stream_reader(spark, FILES_PER_BATCH)
        .text(input_dir)
        .toDF(output_col)
    )


def stream_table(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream rows from existing and newly arriving Parquet files in a directory.

    Files are read with the schema of the input table ``table_name``.
    """
    return (
        build_file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[table_name])
        .parquet(input_dir)
    )


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a reader that accepts files of any age. By default, Spark skips files a week late."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
