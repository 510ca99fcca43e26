"""Input tables, each stored as a ``<name>.parquet`` file or directory under a data directory."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.plans.parallelism import repartition_small_scan

_LINES_SCHEMA = "line_id bigint, raw_line string"
_FILES_SCHEMA = "file_id bigint, file_name string, body string"

SCHEMAS = {
    "access_log": (
        "request_id bigint, ip string, time_text string, http_method string, uri string,"
        " status int, user_agent string, bytes_sent bigint, referer string, remote_user string,"
        " web_host string, received_at timestamp"
    ),
    "log_text_lines": _LINES_SCHEMA,
    "log_json_lines": _LINES_SCHEMA,
    "log_json_files": _FILES_SCHEMA,
    "text_files": _FILES_SCHEMA,
    "documents": "doc_id bigint, text string, lang string",
    "geo_networks": "network string, country string",
    "geo_countries": "country string, continent string",
    "geo_updates": (
        "update_id bigint, network string, country string, is_removed boolean,"
        " effective_at timestamp"
    ),
    "ip_labels": "label_id bigint, ip string, is_bot boolean, labeled_at timestamp",
    "learners": (
        "learner_id bigint, class_id bigint, full_name string, nickname string, age int,"
        " score int, attempts int, scores array<int>,"
        " capitals array<struct<country: string, city: string>>"
    ),
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_raw_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table of unparsed lines or files, repartitioning if needed to parallelize parsing."""
    df = read_table(spark, data_dir, table_name)
    return repartition_small_scan(df, df.columns[0])


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows and a DDL ``schema``.

    Converting via Arrow produces a relation of known size that needs no Python worker to scan.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def require_columns(df: DataFrame, schema: str) -> None:
    """Raise `ValueError` if any column of the DDL ``schema`` is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {expected_type}"
        for field in StructType.fromDDL(schema)
        if actual_types.get(field.name)
        != (expected_type := field.dataType.simpleString())
    ]
    if mismatches:
        raise ValueError(f"unexpected input columns: {'; '.join(mismatches)}")
