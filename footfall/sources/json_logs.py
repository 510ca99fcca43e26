"""Parse JSON logs into one row per request, with selected top-level fields and ``is_corrupt``.

Malformed lines and files are never silently dropped: each becomes a row of nulls with
``is_corrupt`` set. Blank input produces no rows. The parser skips fields that were not requested.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from footfall.functions.json_records import (
    STANDARD_JSON,
    first_value_records,
    whole_value_records,
)

_CORRUPT_RECORD_COLUMN = "_corrupt_text"


def record_type(
    fields: Sequence[str], data_type: DataType = StringType()
) -> StructType:
    """Build a record schema with the given fields, all of type ``data_type``."""
    return StructType([StructField(name, data_type) for name in fields])


def explode_records(df: DataFrame, records: Column, *keep_cols: str) -> DataFrame:
    """Explode to one row per ``record``, numbered from 1. A null record marks malformed input."""
    # Parse in a separate projection so that downstream operators use whole-stage code generation.
    parsed_df = df.select(*keep_cols, records.alias("records"))
    elements = F.coalesce("records", F.array(F.lit(None)))
    exploded_df = parsed_df.select(
        *keep_cols, F.posexplode(elements).alias("place", "record")
    )
    return exploded_df.select(
        *keep_cols, (F.col("place") + 1).alias("record_no"), "record"
    )


def _extract_requests(
    df: DataFrame, records: Column, fields: Sequence[str]
) -> DataFrame:
    record = F.col("record")
    return explode_records(df, records).select(
        *(record[name].alias(name) for name in fields),
        record.isNull().alias("is_corrupt"),
    )


def parse_json_lines(df: DataFrame, *fields: str) -> DataFrame:
    """Parse requests from ``raw_line``, which holds one JSON object or one array of objects."""
    return _extract_requests(
        df, whole_value_records(F.col("raw_line"), record_type(fields)), fields
    )


def parse_json_bodies(df: DataFrame, *fields: str) -> DataFrame:
    """Parse requests from the first JSON value of each ``body``, matching `read_json_files`."""
    return _extract_requests(
        df, first_value_records(F.col("body"), record_type(fields)), fields
    )


def read_json_files(spark: SparkSession, path: str, *fields: str) -> DataFrame:
    """Read requests from multi-line JSON files, parsing them during the scan."""
    schema = record_type([*fields, _CORRUPT_RECORD_COLUMN])
    df = (
        spark.read.schema(schema)
        .options(
            multiLine=True,
            columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
            **STANDARD_JSON,
        )
        .json(path)
    )
    is_corrupt = F.col(_CORRUPT_RECORD_COLUMN).isNotNull()
    return df.select(
        *(F.when(~is_corrupt, F.col(name)).alias(name) for name in fields),
        is_corrupt.alias("is_corrupt"),
    )
