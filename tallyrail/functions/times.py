"""Parsing, formatting and bucketing of UTC timestamps."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"

# Timestamp formats for messages and row keys. The lenient one accepts either, with an optional Z.
MESSAGE_TIME_PATTERN = f"{_DATE_PATTERN} {_TIME_PATTERN}"
KEY_TIME_PATTERN = f"{_DATE_PATTERN}T{_TIME_PATTERN}"
LENIENT_TIME_PATTERN = f"{_DATE_PATTERN}[ T]{_TIME_PATTERN}Z?"


def epoch_micros(dt: datetime) -> int:
    """Return microseconds since the Unix epoch. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return (aware_dt - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(microseconds=1)


def format_key_time(dt: datetime) -> str:
    """Format a datetime for use in a row key. Naive datetimes are treated as UTC."""
    naive_dt = dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt
    return naive_dt.isoformat(timespec="seconds")


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal. Naive datetimes are treated as UTC."""
    return F.timestamp_micros(F.lit(epoch_micros(dt)))


def parse_utc(text: Column, pattern: str) -> Column:
    """Parse a UTC timestamp; return null if the text doesn't match ``pattern`` or is invalid."""
    utc_text = F.concat(F.substring(text, 1, 19), F.lit("Z"))
    return F.when(text.rlike(rf"\A{pattern}\z"), utc_text.try_cast("timestamp"))


def parse_date_prefix(text: Column) -> Column:
    """Parse a leading yyyy-MM-dd date; return null if it is missing or invalid."""
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN}"), F.substring(text, 1, 10).try_cast("date")
    )


def utc_date(time: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(time) / SECONDS_PER_DAY).cast("int")
    )


def window_start(time: Column, seconds: int) -> Column:
    """Floor a timestamp to the start of its epoch-aligned tumbling window of length ``seconds``."""
    if seconds <= 0:
        raise ValueError(f"a window must last at least a second, not {seconds}")
    epoch_seconds = F.unix_seconds(time)
    return F.timestamp_seconds(epoch_seconds - F.pmod(epoch_seconds, F.lit(seconds)))


def add_seconds(time: Column, seconds: Column | int) -> Column:
    """Add a whole number of seconds to a timestamp."""
    return F.timestamp_micros(
        F.unix_micros(time) + F.lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def millis_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in milliseconds, truncated toward zero."""
    return F.call_function(
        "div", F.unix_micros(end) - F.unix_micros(start), F.lit(1000)
    )


def to_message_time_string(time: Column) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss in UTC, dropping fractional seconds."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("SECOND", F.unix_seconds(time), epoch).cast("string")


def to_key_time_string(time: Column) -> Column:
    """Format a timestamp as yyyy-MM-ddTHH:mm:ss in UTC, dropping fractional seconds."""
    return F.replace(to_message_time_string(time), F.lit(" "), F.lit("T"))


def offset_time_text(time: Column) -> Column:
    """Format a timestamp as ISO 8601 with a +00:00 offset, including microseconds if nonzero."""
    micros = F.pmod(F.unix_micros(time), F.lit(MICROS_PER_SECOND))
    fraction = F.when(micros > 0, F.format_string(".%06d", micros)).otherwise("")
    return F.concat(to_key_time_string(time), fraction, F.lit("+00:00"))
