"""Parsing of web server access logs in the Combined Log Format."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.text import WHITESPACE_CHARS
from watchfloor.functions.times import log_time
from watchfloor.operators.rows import with_columns_evaluated_once

MALFORMED = "malformed"
UNREADABLE_TIME = "unreadable_time"
REQUEST_FIELDS = ("ip", "ts", "event_time", "method", "path", "status", "bytes", "ua")

_FIELD_CHAR = f"[^{WHITESPACE_CHARS}]"
# ip ident user [time] "method path protocol" status bytes "referrer" "user agent"
_COMBINED_LOG_PATTERN = (
    rf"[{WHITESPACE_CHARS}]*+({_FIELD_CHAR}++) {_FIELD_CHAR}++ {_FIELD_CHAR}++ \[([^\]]++)\] "
    rf'"({_FIELD_CHAR}++) ({_FIELD_CHAR}++) {_FIELD_CHAR}+" ([0-9]{{3}}) (?:-|([0-9]++)) "[^"]*+" "([^"]*+)"'
)


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into request fields and add an ``accepted`` flag marking well-formed lines.

    An accepted line with an unparseable timestamp has a null ``event_time``.
    """
    # Spark extracts one capture group per regex pass. Rewriting the line to its groups, with the two that may contain
    # spaces last, extracts all seven in one pass. Non-matching lines produce empty fields.
    rewritten = F.regexp_replace(
        "line", rf"(?s)\A(?:{_COMBINED_LOG_PATTERN})?.*", "$1 $3 $4 $5 0$6 $2]$7"
    )
    fields = F.col("fields")
    time_and_agent = F.split(fields[5], "]", 2)
    response_bytes = fields[4].try_cast("bigint")
    request_columns = {
        "accepted": (fields[0] != "") & response_bytes.isNotNull(),
        "ip": fields[0],
        "ts": time_and_agent[0],
        "event_time": log_time(time_and_agent[0]),
        "method": fields[1],
        "path": fields[2],
        "status": fields[3].try_cast("int"),
        "bytes": response_bytes,
        "ua": time_and_agent[1],
    }
    return with_columns_evaluated_once(
        with_columns_evaluated_once(lines, fields=F.split(rewritten, " ", 6)),
        **request_columns,
    ).drop("fields")


def accepted_requests(parsed_lines: DataFrame) -> DataFrame:
    """Return the request fields, source file and line number of each accepted line."""
    return parsed_lines.filter("accepted").select(
        "log_file", "line_no", *REQUEST_FIELDS
    )


def rejection_reason() -> Column:
    """Return a parsed line's rejection reason, or null if it is well-formed and has a valid timestamp."""
    return F.when(~F.col("accepted"), MALFORMED).when(
        F.col("event_time").isNull(), UNREADABLE_TIME
    )


def rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return lines that are malformed or lack a valid timestamp, with their source location and ``reason``."""
    return parsed_lines.select(
        "log_file", "line_no", "line", rejection_reason().alias("reason")
    ).dropna(subset="reason")


def ingest_access_log(lines: DataFrame) -> DataFrame:
    """Parse log lines into typed requests, dropping malformed lines."""
    return accepted_requests(parse_log_lines(lines))


def parse_timestamped_requests(lines: DataFrame) -> DataFrame:
    """Parse log lines into requests, keeping only those with a valid ``event_time``."""
    return ingest_access_log(lines).filter(F.col("event_time").isNotNull())
