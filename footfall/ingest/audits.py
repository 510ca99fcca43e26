"""Data quality checks to run on the logs before relying on downstream reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, VariantType

from footfall.functions.addresses import is_address
from footfall.functions.json_records import (
    WHITESPACE,
    parse_ndjson_records,
    starts_with_bracket,
    whole_value_records,
)
from footfall.functions.numbers import bucketize
from footfall.functions.text import first_token
from footfall.functions.times import DAY, HOUR, MINUTE, parse_log_time
from footfall.operators.distinct import id_bitmap_agg, bitmap_word_index
from footfall.operators.lookup import Lookup
from footfall.plans.evaluation import bind, evaluate_once
from footfall.plans.workspace import materialize, materialize_with_metrics
from footfall.sources.access_log import filter_valid_time
from footfall.sources.json_logs import record_type, parse_json_lines

# Lower bound, in seconds, of each non-negative arrival delay bucket.
DELAY_BUCKETS = {
    "minute": 0,
    "ten_minutes": MINUTE,
    "hour": 10 * MINUTE,
    "day": HOUR,
    "later": DAY,
}

_NO_FIELDS = record_type([])
# Maps Spark variant type names to JSON type names.
_JSON_TYPES = {
    "STRING": "string",
    "BIGINT": "integer",
    "VOID": "null",
    "BOOLEAN": "boolean",
    "OBJECT": "object",
    "ARRAY": "array",
}


def audit_file_layouts(files: DataFrame) -> DataFrame:
    """Report each JSON file's layout, record count, and records a whole-file reader would miss.

    Duplicate files reference their original in ``copy_of``. They are detected by SHA-256 digest,
    so the file contents are never shuffled.
    """
    body = F.col("body")
    whole_file_count = F.col("whole")
    count = F.col("count")
    content = F.trim(body, F.lit(WHITESPACE))
    layout = (
        F.when(count.isNull(), "broken")
        .when(whole_file_count.isNull(), "json_lines")
        .when(content == "", "blank")
        .when(starts_with_bracket(body, "{"), "object")
        .when(content.contains("\n") | content.contains("\r"), "array_multi_line")
        .otherwise("array_one_line")
    )
    ndjson_count = F.array_size(parse_ndjson_records(body, _NO_FIELDS))
    audited = materialize(
        files.withColumn(
            "whole", evaluate_once(F.array_size(whole_value_records(body, _NO_FIELDS)))
        )
        .withColumn(
            "count",
            evaluate_once(F.coalesce(whole_file_count, ndjson_count).cast("bigint")),
        )
        .select(
            "file_id",
            "file_name",
            layout.alias("layout"),
            F.coalesce(count, F.lit(0)).alias("record_count"),
            F.coalesce(F.when(whole_file_count.isNull(), count - 1), F.lit(0)).alias(
                "missed_count"
            ),
            F.sha2(body, 256).alias("digest"),
        )
    )
    originals = (
        audited.groupBy("digest")
        .agg(F.min("file_id").alias("copy_of"), F.count("*").alias("files"))
        .filter(F.col("files") > 1)
    )
    return (
        Lookup.of(originals)
        .join(audited, ["digest"], "left")
        .withColumn("copy_of", F.nullif("copy_of", "file_id"))
        .drop("digest", "files")
    )


def profile_field_types(lines: DataFrame) -> DataFrame:
    """Count the records in a JSON Lines log by top-level key and JSON type."""
    line = F.col("raw_line")

    def get_field_types(record: Column, position: Column) -> Column:
        as_text = whole_value_records(line, MapType(StringType(), StringType()))[
            position
        ]
        types = F.transform_values(
            record, lambda key, value: _infer_json_type(value, as_text[key])
        )
        # Append a null sentinel so that every record is counted, even if it has no keys.
        return F.array_append(F.map_entries(types), F.lit(None))

    records = whole_value_records(line, MapType(StringType(), VariantType()))
    field_name = F.col("field_name")
    count = F.col("record_count")
    counts, metrics = materialize_with_metrics(
        lines.select(F.inline(F.flatten(F.transform(records, get_field_types))))
        .toDF("field_name", "json_type")
        .groupBy(field_name, "json_type")
        .agg(F.count("*").alias("record_count")),
        records=F.sum(F.when(field_name.isNull(), count)),
    )
    share = F.try_divide(count, F.lit(metrics["records"] or 0))
    return counts.filter(field_name.isNotNull()).withColumn("record_share", share)


def _infer_json_type(value: Column, text: Column) -> Column:
    """Return a variant's JSON type. ``text`` is only needed for numbers that overflow 64 bits."""

    def to_json_type(spark_type: Column) -> Column:
        cases = [
            F.when(spark_type.startswith(key), name)
            for key, name in _JSON_TYPES.items()
        ]
        overflows = F.abs(value.cast("double")) >= float(1 << 63)
        numeric_type = F.when(
            overflows & text.rlike(r"\A-?\d+\z"), "integer"
        ).otherwise("float")
        return F.coalesce(*cases, numeric_type)

    return F.when(value.isNull(), "null").otherwise(
        bind(F.schema_of_variant(value), to_json_type)
    )


def audit_host_quality(log: DataFrame) -> DataFrame:
    """Count duplicate rows and rows with missing or malformed values for each web host."""
    ip, time = F.col("ip"), F.col("time_text")
    checks = {
        "null_ip_count": ip.isNull(),
        "bad_ip_count": ip.isNotNull() & ~is_address(ip),
        "null_time_count": time.isNull(),
        "bad_time_count": time.isNotNull() & parse_log_time(time).isNull(),
        "bad_status_count": ~F.col("status").between(100, 599).eqNullSafe(True),
    }
    request_id = F.col("request_id")
    row_count = F.sum("rows")
    bitmaps = log.groupBy("web_host", bitmap_word_index(request_id)).agg(
        id_bitmap_agg(request_id).alias("bits"),
        F.count("*").alias("rows"),
        *(F.count_if(condition).alias(name) for name, condition in checks.items()),
    )
    return bitmaps.groupBy("web_host").agg(
        row_count.alias("row_count"),
        (row_count - F.sum(F.bit_count("bits"))).alias("repeat_count"),
        *(F.sum(name).alias(name) for name in checks),
    )


def summarize_arrival_delays(log: DataFrame) -> DataFrame:
    """Return the request count and maximum delay in seconds per web host and delay bucket."""
    delay = F.unix_seconds("received_at") - F.col("second")
    return (
        filter_valid_time(log)
        .groupBy(
            "web_host", bucketize(delay, DELAY_BUCKETS, "early").alias("delay_class")
        )
        .agg(F.count("*").alias("request_count"), F.max(delay).alias("max_delay"))
    )


def reconcile_exports(text_lines: DataFrame, json_lines: DataFrame) -> DataFrame:
    """Return the addresses whose request counts differ between a log's text and JSON exports."""
    text_ips = text_lines.select(first_token(F.col("raw_line")), F.lit(True)).toDF(
        "ip", "is_text"
    )
    json_ips = parse_json_lines(json_lines, "ip").select("ip", F.lit(False))
    is_text = F.col("is_text")
    return (
        text_ips.union(json_ips)
        .filter(~F.col("ip").isin("", "-"))
        .groupBy("ip")
        .agg(
            F.count_if(is_text).alias("text_count"),
            F.count_if(~is_text).alias("json_count"),
        )
        .withColumn("difference", F.col("text_count") - F.col("json_count"))
        .filter(F.col("difference") != 0)
    )
