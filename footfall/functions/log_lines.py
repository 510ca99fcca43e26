"""Parsing for web server logs in Common and Combined Log Format."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers prevent a stack overflow in the regex engine on long fields.
_TOKEN = r"[^ \t]++"
_QUOTED = r'"((?:[^"\\]++|\\.)*+)"'
_LOG_LINE = (
    rf"(?s)\A({_TOKEN}) {_TOKEN} ({_TOKEN}) \[([^\]]*+)\] {_QUOTED}"
    rf" (\d{{1,3}}|-) (\d{{1,18}}|-)(?:( ){_QUOTED} {_QUOTED})?\z"
)
_RAW_FIELDS = (
    "address",
    "user",
    "time",
    "request",
    "status",
    "bytes",
    "combined",
    "referer",
    "agent",
)
_REQUEST_LINE = r"\A[^ ]++ [^ ]++ [^ ]++\z"


def split_log_line(line: Column) -> Column:
    """Split a log line into raw fields for `log_line_fields`, using a single regex match."""
    replacement = "\n".join(f"${group}" for group in range(1, len(_RAW_FIELDS) + 1))
    return F.when(
        ~line.contains("\n"),
        F.split(F.regexp_replace(line, _LOG_LINE, replacement), "\n"),
    )


def log_line_fields(parts: Column) -> dict[str, Column]:
    """Return the typed fields of a split log line. If invalid, all but ``is_valid`` are null."""
    is_valid = F.size(parts).eqNullSafe(len(_RAW_FIELDS))
    raw = {name: F.when(is_valid, parts[i]) for i, name in enumerate(_RAW_FIELDS)}

    def dash_to_null(text: Column) -> Column:
        return F.when(text != "-", text)

    def unescape(text: Column) -> Column:
        return F.regexp_replace(text, r'\\(["\\])', "$1")

    request = F.split(
        unescape(F.when(raw["request"].rlike(_REQUEST_LINE), raw["request"])), " "
    )
    is_combined = raw["combined"] != ""
    return {
        "is_valid": is_valid,
        "ip": raw["address"],
        "remote_user": dash_to_null(raw["user"]),
        "time_text": raw["time"],
        "http_method": request[0],
        "uri": request[1],
        "status": dash_to_null(raw["status"]).cast("int"),
        "bytes_sent": dash_to_null(raw["bytes"]).cast("bigint"),
        "referer": F.when(is_combined, unescape(dash_to_null(raw["referer"]))),
        "user_agent": F.when(is_combined, unescape(dash_to_null(raw["agent"]))),
    }
