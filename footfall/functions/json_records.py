"""Strict parsing of JSON request records against an explicit schema.

Each parser returns an array of records: empty for blank input and null for malformed input.
"""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from footfall.plans.evaluation import bind

# Disable the non-standard JSON extensions that Spark accepts by default.
STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
WHITESPACE = " \t\r\n"

_MARKER_FIELD = "_parser_mark"
_CORRUPT_RECORD_OPTIONS = {**STANDARD_JSON, "columnNameOfCorruptRecord": _MARKER_FIELD}


def starts_with_bracket(text: Column, bracket: str) -> Column:
    """Return whether ``bracket`` is the first non-whitespace character."""
    return F.ltrim(text, F.lit(WHITESPACE)).startswith(bracket)


def _all_objects(records: Column) -> Column:
    return F.forall(records, lambda record: record.isNotNull())


def _with_marker_field(record: StructType | MapType) -> StructType | MapType:
    """Append the parsers' internal marker field to a struct schema; map types are unchanged."""
    if isinstance(record, MapType):
        return record
    return StructType([*record.fields, StructField(_MARKER_FIELD, StringType())])


def whole_value_records(text: Column, record: StructType | MapType) -> Column:
    """Parse text that is exactly one JSON object or one array of objects.

    ``from_json`` alone is too permissive: it ignores content after the first value and returns
    partial results for malformed input. Declare fields as strings or variants, because a type
    mismatch causes the whole text to be treated as malformed.
    """
    if isinstance(record, MapType):
        return _parse_wrapped_records(text, record)
    # Common case: text that ends at its first closing brace cannot have trailing content.
    all_but_last = F.substring(text.cast("binary"), 1, F.octet_length(text) - 1).cast(
        "string"
    )
    is_flat = text.startswith("{") & text.endswith("}") & ~all_but_last.contains("}")
    return F.when(is_flat, _parse_flat_record(text, record)).otherwise(
        _parse_wrapped_records(text, record)
    )


def _parse_flat_record(text: Column, record: StructType) -> Column:
    parsed = F.from_json(text, _with_marker_field(record), _CORRUPT_RECORD_OPTIONS)
    return bind(
        parsed, lambda fields: F.when(fields[_MARKER_FIELD].isNull(), F.array(fields))
    )


def _parse_wrapped_records(text: Column, record: StructType | MapType) -> Column:
    """Parse the text as the first element of an array whose second element is a sentinel.

    The text is well-formed if the parser reaches the sentinel without an error.
    """
    records_type = ArrayType(_with_marker_field(record))
    envelope = (
        StructType()
        .add("values", ArrayType(records_type))
        .add(_MARKER_FIELD, StringType())
    )

    def wrap(opening: str, closing: str, kind: str) -> Column:
        sentinel = json.dumps([{_MARKER_FIELD: kind}])
        return F.concat(
            F.lit('{"values":[' + opening), text, F.lit(f"{closing},{sentinel}]}}")
        )

    def extract_valid_records(parsed: Column) -> Column:
        values = parsed["values"]
        records = F.get(values, 0)
        kind = F.get(F.get(values, 1), 0)[_MARKER_FIELD].cast("string")
        is_well_formed = (
            parsed[_MARKER_FIELD].isNull()
            & (F.size(values) == 2)
            & ((kind == "array") | ((kind == "object") & (F.size(records) <= 1)))
        )
        return F.when(is_well_formed & _all_objects(records), records)

    as_array = wrap("", "", "array")
    as_object = wrap("[", "]", "object")
    document = F.when(starts_with_bracket(text, "["), as_array).otherwise(as_object)
    return bind(
        F.from_json(document, envelope, _CORRUPT_RECORD_OPTIONS), extract_valid_records
    )


def first_value_records(text: Column, record: StructType) -> Column:
    """Parse the first JSON value and ignore trailing content, as a whole-file reader does."""
    parsed = F.from_json(text, ArrayType(_with_marker_field(record)), STANDARD_JSON)
    first_value = F.when(F.try_parse_json(text).isNotNull(), parsed)
    fallback_records = bind(
        first_value, lambda records: F.when(_all_objects(records), records)
    )
    return F.coalesce(whole_value_records(text, record), fallback_records)


def parse_ndjson_records(text: Column, record: StructType) -> Column:
    """Parse newline-delimited JSON in which every line is one object or blank."""

    def parse_line(line: Column) -> Column:
        return F.when(
            ~starts_with_bracket(line, "["), whole_value_records(line, record)
        )

    return F.flatten(F.transform(F.split(text, r"[\r\n]+"), parse_line))


def variant_string(value: Column) -> Column:
    """Extract a JSON string from a variant; return null for any other JSON type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def variant_integer(value: Column, data_type: str) -> Column:
    """Cast a JSON integer variant to ``data_type``.

    Returns null on overflow and for any other JSON type, including quoted numbers.
    """
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast(data_type))
