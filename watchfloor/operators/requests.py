"""Validation, timestamping and flagging of individual HTTP requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.logic import all_of, any_of
from watchfloor.functions.text import find_substrings
from watchfloor.functions.times import MICROS_PER_SECOND, log_time, resolve_event_time
from watchfloor.operators.rows import with_columns_evaluated_once
from watchfloor.settings import WEB_RULES, WebRules

REQUIRED_FIELDS = ("ip", "method", "path", "status")
FIRST_ERROR_STATUS = 400
MISSING_FIELD = "missing_field"


def has_required_fields() -> Column:
    """Return whether all fields required for detection are non-null."""
    return all_of(F.col(name).isNotNull() for name in REQUIRED_FIELDS)


def is_http_error() -> Column:
    """Return whether the response has an error status (400 or above)."""
    return F.col("status") >= FIRST_ERROR_STATUS


def is_served() -> Column:
    """Return whether the response has a success status (2xx)."""
    return F.col("status").between(200, 299)


def is_watched_path(rules: WebRules = WEB_RULES) -> Column:
    """Return whether the path exactly matches a watchlist entry."""
    return F.col("path").isin(*rules.watched_paths)


def is_scanner(rules: WebRules = WEB_RULES) -> Column:
    """Return whether the user agent contains the name of a scanning tool (case-insensitive)."""
    user_agent = F.lower("ua")
    return any_of(user_agent.contains(name) for name in rules.scanner_names)


def with_request_time(feed: DataFrame) -> DataFrame:
    """Add ``event_time`` to each row of the request feed."""
    return with_columns_evaluated_once(
        feed, event_time=resolve_event_time(log_time(F.col("ts")))
    )


def timestamped_requests(feed: DataFrame) -> DataFrame:
    """Return the requests that have all required fields, with their ``event_time``."""
    return with_request_time(feed.filter(has_required_fields()))


def rejected_requests(feed: DataFrame) -> DataFrame:
    """Return the requests that are missing a required field, with the rejection ``reason``."""
    return feed.filter(~has_required_fields()).withColumn(
        "reason", F.lit(MISSING_FIELD)
    )


def validate_event_time(feed: DataFrame, tolerance_seconds: int) -> DataFrame:
    """Add the sender's ``event_time`` and a rejection ``reason``, which is null for valid, on-time rows.

    Each row is compared with its own arrival time rather than a watermark, so the result is independent of read order.
    """
    delay = F.unix_micros("received_at") - F.unix_micros("event_time")
    reason = (
        F.when(~has_required_fields(), MISSING_FIELD)
        .when(F.col("event_time").isNull(), "unreadable_time")
        .when(delay > tolerance_seconds * MICROS_PER_SECOND, "too_late")
        .when(delay < -tolerance_seconds * MICROS_PER_SECOND, "too_early")
    )
    return with_columns_evaluated_once(
        feed, event_time=log_time(F.col("ts"))
    ).withColumn("reason", reason)


def flagged_requests(feed: DataFrame, rules: WebRules = WEB_RULES) -> DataFrame:
    """Return requests for a watched path or from a scanner, with a ``watched_path`` flag and matched ``scanners``."""
    flagged = timestamped_requests(
        feed.filter(is_watched_path(rules) | is_scanner(rules))
    )
    return flagged.withColumns(
        {
            "watched_path": is_watched_path(rules),
            "scanners": find_substrings(F.lower("ua"), rules.scanner_names),
        }
    )
