"""Normalize web alerts, database alerts, HTTP errors and host alerts to a common event schema.

Each mapping is defined once, as an expression over a struct, and applies to both decoded messages and typed tables.
Missing string values in an event are empty strings rather than null.
"""

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.logic import any_of, first_match, bucketize, record
from watchfloor.functions.text import fill_null
from watchfloor.functions.times import iso_time, log_time, resolve_event_time
from watchfloor.operators.messages import decode_by_topic
from watchfloor.operators.requests import FIRST_ERROR_STATUS
from watchfloor.operators.rows import union_all, with_columns_evaluated_once
from watchfloor.sources import schemas
from watchfloor.sources.schemas import FAILED, SKIPPED, STORED
from watchfloor.sources.topics import JSON_OPTIONS

# The hostname assigned to database events, and host alert severities keyed by minimum rule level.
DATABASE_HOST = "postgres-lab"
HOST_SEVERITIES = {4: "MEDIUM", 7: "HIGH", 10: "CRITICAL"}
UNKNOWN_RULE = "UNKNOWN"
HTTP_RULE_PREFIX = "HTTP_"
HOST_RULE_PREFIX = "WAZUH_"


def _fields(
    severity,
    rule,
    description,
    tags: list[str],
    more_tags=None,
    ip=None,
    user=None,
    host=None,
) -> Column:
    extra_tags = F.coalesce(F.lit(more_tags).cast("array<string>"), F.array())
    return record(
        severity=fill_null(severity, "MEDIUM"),
        rule=fill_null(rule, UNKNOWN_RULE),
        description=fill_null(description),
        ip_source=fill_null(F.lit(ip)),
        user_name=fill_null(F.lit(user)),
        host=fill_null(F.lit(host)),
        tags=F.concat(F.lit(tags), extra_tags),
    )


def web_alert_fields(alert: Column) -> Column:
    """Map a web alert to the common event fields."""
    return _fields(
        alert["severity"],
        alert["rule"],
        alert["description"],
        ["web", "soc"],
        ip=alert["ip"],
    )


def db_alert_fields(alert: Column, host: str = DATABASE_HOST) -> Column:
    """Map a database alert to the common event fields, adding its table names as tags."""
    return _fields(
        alert["severity"],
        alert["rule"],
        alert["description"],
        ["database", "dlp"],
        more_tags=alert["tables"],
        user=alert["user_db"],
        host=host,
    )


def http_error_fields(request: Column) -> Column:
    """Map a request with an HTTP error status to the common event fields."""
    status = request["status"].cast("string")
    method = fill_null(request["method"])
    return _fields(
        bucketize(request["status"], {500: "HIGH"}, below="MEDIUM"),
        F.concat(F.lit(HTTP_RULE_PREFIX), status),
        F.concat_ws(" ", method, fill_null(request["path"]), F.lit("->"), status),
        ["web", "http"],
        more_tags=F.array(F.lower(method)),
        ip=request["ip"],
    )


def host_alert_fields(alert: Column) -> Column:
    """Map a host alert to the common event fields, falling back to the agent's IP if it has no source IP."""
    rule = alert["rule"]
    agent = alert["agent"]
    data = alert["data"]
    return _fields(
        bucketize(rule["level"], HOST_SEVERITIES, below="INFO"),
        F.concat(F.lit(HOST_RULE_PREFIX), fill_null(rule["id"], UNKNOWN_RULE)),
        rule["description"],
        ["wazuh", "hids"],
        more_tags=rule["groups"],
        ip=F.coalesce(data["srcip"], agent["ip"]),
        user=data["dstuser"],
        host=agent["name"],
    )


@dataclass(frozen=True)
class EventSource:
    """A source of security records: its topic, schema, timestamp extractor, field mapping and event predicate."""

    source_type: str
    topic: str
    schema: str
    time: Callable[[Column], Column]
    fields: Callable[[Column], Column]
    is_event: Callable[[Column], Column] = F.isnotnull
    rule_prefix: str = ""


def _window_start(alert: Column) -> Column:
    return iso_time(alert["window_start"])


WEB_ALERTS = EventSource(
    "security",
    schemas.WEB_ALERTS_TOPIC,
    schemas.WEB_ALERT_PAYLOAD,
    _window_start,
    web_alert_fields,
)
DB_ALERTS = EventSource(
    "db",
    schemas.DB_ALERTS_TOPIC,
    schemas.DB_ALERT_PAYLOAD,
    _window_start,
    db_alert_fields,
)
HTTP_ERRORS = EventSource(
    "web",
    schemas.WEB_REQUESTS_TOPIC,
    schemas.WEB_REQUEST_PAYLOAD,
    time=lambda request: log_time(request["ts"]),
    fields=http_error_fields,
    is_event=lambda request: request["status"] >= FIRST_ERROR_STATUS,
    rule_prefix=HTTP_RULE_PREFIX,
)
HOST_ALERTS = EventSource(
    "wazuh",
    schemas.HOST_ALERTS_TOPIC,
    schemas.HOST_ALERT_PAYLOAD,
    time=lambda alert: iso_time(alert["timestamp"]),
    fields=host_alert_fields,
    rule_prefix=HOST_RULE_PREFIX,
)
SOURCES = (WEB_ALERTS, DB_ALERTS, HTTP_ERRORS, HOST_ALERTS)
ATTRIBUTED_DB_ALERTS = replace(
    DB_ALERTS,
    fields=lambda alert: db_alert_fields(alert).withField("ip_source", alert.ip),
)


def classify_messages(
    messages: DataFrame, sources: tuple[EventSource, ...] = SOURCES
) -> DataFrame:
    """Decode each message by its topic and add its ``outcome``: stored, skipped or failed."""
    decoded = decode_by_topic(
        messages, {source.topic: source.schema for source in sources}
    )
    is_event = any_of(source.is_event(F.col(source.topic)) for source in sources)
    outcome = (
        F.when(is_event, STORED)
        .when(F.col("fault").isNotNull(), FAILED)
        .otherwise(SKIPPED)
    )
    return decoded.withColumn("outcome", outcome)


def with_events(
    classified: DataFrame, sources: tuple[EventSource, ...] = SOURCES
) -> DataFrame:
    """Add the common event columns to classified messages. They are null unless the message is to be stored."""
    return _flatten_event(
        with_columns_evaluated_once(
            classified, event=first_match(map(_message_event, sources))
        )
    )


def normalize_messages(
    messages: DataFrame, sources: tuple[EventSource, ...] = SOURCES
) -> DataFrame:
    """Normalize messages from multiple security topics into events, in a single pass without a shuffle."""
    event_messages = classify_messages(
        _filter_by_topic(messages, sources), sources
    ).filter(F.col("outcome") == STORED)
    return with_events(event_messages, sources).select(*schemas.EVENT_COLUMNS)


def build_store_records(messages: DataFrame) -> DataFrame:
    """Return each message's ``outcome``, with its event if it is to be stored or its ``dead_letter`` if it failed."""
    failure_record = F.struct(*messages.columns, F.col("fault").alias("reason"))
    dead_letter = F.when(F.col("outcome") == FAILED, failure_record).alias(
        "dead_letter"
    )
    return with_events(classify_messages(messages)).select(
        *schemas.EVENT_COLUMNS, dead_letter, "outcome"
    )


def normalize_candidates(
    messages: DataFrame, filters: Iterable[tuple[str, Sequence[str]]]
) -> DataFrame:
    """Return a superset of the events matching the ``(source_type, rules)`` filters. Empty rules match any rule.

    Parsing dominates the cost of querying messages, so other topics are filtered out at the scan, as are messages
    whose raw payload cannot contain a requested rule. The caller must still filter the resulting events.
    """
    sources_by_type = {source.source_type: source for source in SOURCES}
    source_rules = [
        (sources_by_type[source_type], rules) for source_type, rules in filters
    ]
    is_candidate = any_of(
        (F.col("topic") == source.topic) & _may_contain_rules(source, rules)
        for source, rules in source_rules
    )
    return normalize_messages(messages.filter(is_candidate), tuple(dict(source_rules)))


def dead_letters(
    messages: DataFrame, sources: tuple[EventSource, ...] = SOURCES
) -> DataFrame:
    """Return the undecodable messages from the sources' topics, unchanged, with the failure ``reason``."""
    failed = classify_messages(_filter_by_topic(messages, sources), sources).filter(
        F.col("fault").isNotNull()
    )
    return failed.select(*messages.columns, F.col("fault").alias("reason"))


def normalize_alerts(alerts: DataFrame, source: EventSource) -> DataFrame:
    """Normalize internally generated alerts into events, using each alert's window end as ``received_at``."""
    return _normalize_rows(
        alerts, source, lambda alert: alert["window_start"], received_at="window_end"
    )


def normalize_feed(feed: DataFrame, source: EventSource) -> DataFrame:
    """Normalize a decoded request or host feed into events."""
    return _normalize_rows(feed, source, source.time, received_at="received_at")


def normalize_events(
    web_alerts: DataFrame,
    db_alerts: DataFrame,
    requests: DataFrame,
    host_alerts: DataFrame,
) -> DataFrame:
    """Normalize and union one site's web alerts, database alerts, HTTP errors and host alerts."""
    return union_all(
        [
            normalize_alerts(web_alerts, WEB_ALERTS),
            normalize_alerts(db_alerts, DB_ALERTS),
            normalize_feed(requests, HTTP_ERRORS),
            normalize_feed(host_alerts, HOST_ALERTS),
        ]
    )


def _filter_by_topic(
    messages: DataFrame, sources: tuple[EventSource, ...]
) -> DataFrame:
    return messages.filter(F.col("topic").isin(*(source.topic for source in sources)))


def _may_contain_rules(source: EventSource, rules: Sequence[str]) -> Column:
    rule_ids = [rule.removeprefix(source.rule_prefix) for rule in rules]
    if (
        not rule_ids
        or UNKNOWN_RULE in rule_ids
        or not all(re.fullmatch(r"\w+", text) for text in rule_ids)
    ):
        return F.lit(True)
    # A Unicode escape is the only other way to encode a letter or digit in JSON.
    return any_of(
        F.col("msg_value").cast("string").contains(text) for text in (*rule_ids, r"\u")
    )


@cache
def _message_event(source: EventSource) -> tuple[Column, Column]:
    """Return the predicate matching this source's events among decoded messages, and the event struct to build."""
    payload = F.col(source.topic)
    raw = F.col("msg_value").cast("string")
    return source.is_event(payload), _build_event(
        source, payload, source.time(payload), raw
    )


def _build_event(
    source: EventSource, payload: Column, timestamp: Column, raw: Column
) -> Column:
    origin = record(
        event_time=resolve_event_time(timestamp),
        source_type=source.source_type,
        raw=raw,
    )
    return record(origin=origin, fields=source.fields(payload))


def _normalize_rows(
    df: DataFrame,
    source: EventSource,
    get_timestamp: Callable[[Column], Column],
    received_at: str,
) -> DataFrame:
    payload = F.col("payload")
    payloads = df.select(
        F.struct("*").alias("payload"), F.col(received_at).alias("received_at")
    )
    event = _build_event(
        source, payload, get_timestamp(payload), raw=F.to_json(payload, JSON_OPTIONS)
    )
    return _flatten_event(
        payloads.filter(source.is_event(payload)).withColumn("event", event)
    ).select(*schemas.EVENT_COLUMNS)


def _flatten_event(df: DataFrame) -> DataFrame:
    return df.select("*", "event.origin.*", "event.fields.*").drop("event")
