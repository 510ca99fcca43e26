"""Log timestamp helpers that use epoch seconds to stay independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The timestamp format of web server logs, and the byte length of a formatted timestamp.
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
_LOG_TIME_BYTES = 26

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_log_time(text: Column) -> Column:
    """Parse a timestamp like ``24/Oct/2025:19:39:42 +0900``, returning null if it is malformed."""
    # Spark's parser is strict except for the year, which may be signed, over four digits or zero.
    has_valid_year = (F.octet_length(text) == _LOG_TIME_BYTES) & ~text.contains(
        "/0000:"
    )
    return F.when(has_valid_year, F.try_to_timestamp(text, F.lit(LOG_TIME_FORMAT)))


def parse_log_epoch_seconds(text: Column) -> Column:
    """Return the result of `parse_log_time` as epoch seconds."""
    return F.unix_seconds(parse_log_time(text))


def parse_utc_offset_minutes(text: Column) -> Column:
    """Parse the trailing offset of a valid log timestamp as minutes east of UTC."""
    hhmm = F.substring(text, -5, 5).try_cast("int")
    return (hhmm / 100).cast("int") * 60 + hhmm % 100


def period_start(epoch_seconds: Column, period_seconds: int) -> Column:
    """Round epoch seconds down to a multiple of ``period_seconds``."""
    return epoch_seconds - F.pmod(epoch_seconds, F.lit(period_seconds))


def hour_start(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp truncated to the UTC hour."""
    return F.timestamp_seconds(period_start(epoch_seconds, HOUR))


def utc_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(epoch_seconds / DAY).cast("int"))


def utc_hour_of_day(epoch_seconds: Column) -> Column:
    """Extract the UTC hour of day (0 to 23) from epoch seconds."""
    return (F.pmod(epoch_seconds, F.lit(DAY)) / HOUR).cast("int")


def to_local_timestamp(epoch_seconds: Column, zone: str) -> Column:
    """Convert epoch seconds to local time in ``zone``, as a ``TIMESTAMP_NTZ``."""
    utc = F.timestamp_add("SECOND", epoch_seconds, F.expr(_EPOCH))
    return utc if zone == "UTC" else F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def to_local_seconds(epoch_seconds: Column, zone: str) -> Column:
    """Shift epoch seconds by the UTC offset of ``zone`` at that instant."""
    if zone == "UTC":
        return epoch_seconds
    return F.timestamp_diff(
        "SECOND", F.expr(_EPOCH), to_local_timestamp(epoch_seconds, zone)
    )


def minute_label(epoch_seconds: Column, zone: str = "UTC") -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm`` in ``zone``."""
    return F.substring_index(
        to_local_timestamp(epoch_seconds, zone).cast("string"), ":", 2
    )
