"""Parse raw lines and files into typed records, and quarantine malformed input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from footfall.functions.json_records import (
    WHITESPACE,
    parse_ndjson_records,
    variant_integer,
    variant_string,
    whole_value_records,
)
from footfall.functions.log_lines import log_line_fields, split_log_line
from footfall.functions.times import parse_log_time
from footfall.plans.evaluation import evaluate_once
from footfall.sources.json_logs import explode_records, record_type
from footfall.sources.outputs import publish

# Maps column names to their keys in a JSON log record.
JSON_KEYS = {
    "ip": "ip",
    "time_text": "timestamp",
    "http_method": "method",
    "uri": "uri",
    "status": "status",
    "user_agent": "userAgent",
    "bytes_sent": "bytes",
    "referer": "referer",
}
_INTEGER_TYPES = {"status": "int", "bytes_sent": "bigint"}
# Variants preserve each value's JSON type, so a type mismatch affects only that field.
_RECORD = record_type(list(JSON_KEYS.values()), VariantType())


def _typed_fields(record: Column) -> list[Column]:
    return [
        (
            variant_integer(record[key], _INTEGER_TYPES[name]).alias(name)
            if name in _INTEGER_TYPES
            else variant_string(record[key]).alias(name)
        )
        for name, key in JSON_KEYS.items()
    ]


def parse_json_lines(lines: DataFrame) -> DataFrame:
    """Parse JSON Lines into records. A corrupt line yields one row that keeps its ``raw_line``."""
    records = F.col("records")
    record = F.col("record")
    parsed = lines.withColumn(
        "records", whole_value_records(F.col("raw_line"), _RECORD)
    )
    parsed = parsed.withColumn("raw_line", F.when(records.isNull(), F.col("raw_line")))
    return explode_records(parsed, records, "line_id", "raw_line").select(
        "line_id",
        "record_no",
        *_typed_fields(record),
        record.isNull().alias("is_corrupt"),
        "raw_line",
    )


def parse_json_files(files: DataFrame) -> DataFrame:
    """Parse records from files that contain a JSON array, a JSON object or JSON Lines.

    All other files are marked corrupt, including blank ones, which often indicate a failed export.
    """
    body, record = F.col("body"), F.col("record")
    records = F.coalesce(
        whole_value_records(body, _RECORD), parse_ndjson_records(body, _RECORD)
    )
    has_content = body.rlike(f"[^{WHITESPACE}]")
    return (
        explode_records(files, F.when(has_content, records), "file_id", "file_name")
        .select(
            "file_id",
            "file_name",
            "record_no",
            *_typed_fields(record),
            record.isNull().alias("is_corrupt"),
        )
        .withColumn("request_time", parse_log_time(F.col("time_text")))
    )


def parse_text_lines(lines: DataFrame) -> DataFrame:
    """Parse Common and Combined Log Format lines. An invalid line keeps its ``raw_line``."""
    fields = log_line_fields(F.col("pieces"))
    return lines.withColumn(
        "pieces", evaluate_once(split_log_line(F.col("raw_line")))
    ).select(
        "line_id",
        *(field.alias(name) for name, field in fields.items()),
        F.when(~fields["is_valid"], F.col("raw_line")).alias("raw_line"),
    )


def _write_with_quarantine(
    df: DataFrame, is_valid: Column, path: str, file_format: str
) -> DataFrame:
    """Write ``output/set=records`` and ``output/set=quarantine`` together, in one pass."""
    labelled = df.withColumn("set", F.when(is_valid, "records").otherwise("quarantine"))
    return publish(labelled, path, file_format, ["set"])


def load_json_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write `parse_json_lines` output as Parquet; return the stored valid and quarantined rows."""
    return _write_with_quarantine(
        parse_json_lines(lines), ~F.col("is_corrupt"), path, "parquet"
    )


def load_json_files(files: DataFrame, path: str) -> DataFrame:
    """Write `parse_json_files` output as Parquet; return the stored valid and quarantined rows."""
    return _write_with_quarantine(
        parse_json_files(files), ~F.col("is_corrupt"), path, "parquet"
    )


def load_text_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write `parse_text_lines` output as JSON Lines; return the valid and quarantined rows."""
    records = parse_text_lines(lines).withColumnsRenamed(JSON_KEYS)
    stored = _write_with_quarantine(records, F.col("is_valid"), path, "json")
    renamed = stored.withColumnsRenamed({key: name for name, key in JSON_KEYS.items()})
    return renamed.withColumn("request_time", parse_log_time(F.col("time_text")))
