"""Timestamp parsing and bucketing. Epoch arithmetic keeps results independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

# Spark's parsers accept more than the two source formats (e.g. bare dates, zone names), so validate the format first.
_LOG_TIMESTAMP_PATTERN = (
    r"\A\d\d/[A-Z][a-z]{2}/(?!0000)\d{4}:\d\d:\d\d:\d\d [+-]\d{4}\z"
)
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:?\d\d)\z"
)


def log_time(text: Column) -> Column:
    """Parse an access log timestamp such as ``28/Feb/2025:23:59:01 +0100``, returning null for any other format."""
    return F.when(
        text.rlike(_LOG_TIMESTAMP_PATTERN),
        F.try_to_timestamp(text, F.lit("dd/MMM/yyyy:HH:mm:ss Z")),
    )


def iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp such as ``2025-02-28T23:59:01.5+01:00``, returning null for any other format.

    The zone offset is required and fractional seconds are optional.
    """
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def resolve_event_time(timestamp: Column) -> Column:
    """Return the producer's timestamp as the event time, falling back to the broker arrival time if it is null."""
    return F.coalesce(timestamp, F.col("received_at"))


def period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and the timestamp."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned period."""
    return F.timestamp_seconds(period_index(timestamp, period_seconds) * period_seconds)


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add a number of seconds to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def window_bounds(window_seconds: int) -> tuple[Column, Column]:
    """Return the ``window_start`` column and the ``window_end`` derived from it."""
    return F.col("window_start"), add_seconds("window_start", window_seconds).alias(
        "window_end"
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def explode_window_ends(timestamp: Column | str, minutes: Column | int) -> Column:
    """Emit one row per minute-aligned ``end`` whose sliding window ``[end - minutes, end)`` contains the timestamp."""
    minute = period_index(timestamp, MINUTE)
    first_end = F.timestamp_seconds((minute + 1) * MINUTE)
    last_end = F.timestamp_seconds((minute + minutes) * MINUTE)
    return F.explode(F.sequence(first_end, last_end, F.expr("INTERVAL 1 MINUTE")))
