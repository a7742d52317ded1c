"""Strict decoding of JSON messages. Malformed messages are flagged with a ``fault`` and never fail the job."""

import secrets
from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.logic import map_lookup
from watchfloor.operators.rows import with_columns_evaluated_once

EMPTY = "empty"
NOT_OBJECT = "not_object"
WRONG_TYPE = "wrong_type"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_SENTINEL_FIELD = f"seal_{secrets.token_hex(6)}"


def decode_records(messages: DataFrame, schema: str) -> DataFrame:
    """Decode ``msg_value`` into a ``payload`` struct, or set ``fault`` to the reason decoding failed.

    The fault is ``empty``, ``not_object`` (anything but exactly one well-formed UTF-8 JSON object) or ``wrong_type``.
    String fields accept any value, missing fields are null, and extra fields are ignored.
    """
    parsed = F.col("parsed")
    return (
        with_columns_evaluated_once(messages, parsed=_parse_json(schema))
        .withColumns(
            {
                "payload": _extract_payload(parsed),
                "fault": F.when(~_is_well_formed(parsed), _decode_failure_reason()),
            }
        )
        .drop("parsed")
    )


def unpack_records(messages: DataFrame, schema: str) -> DataFrame:
    """Flatten valid messages into rows with their offset, partition, arrival time and payload fields."""
    decoded = decode_records(messages, schema).dropna(subset="payload")
    return decoded.select(
        "msg_offset", "msg_partition", "received_at", "payload.*"
    ).drop(_SENTINEL_FIELD)


def malformed_records(messages: DataFrame, schema: str) -> DataFrame:
    """Return the messages that failed to decode, with their original columns and ``fault``."""
    return decode_records(messages, schema).dropna(subset="fault").drop("payload")


def decode_by_topic(messages: DataFrame, schemas: Mapping[str, str]) -> DataFrame:
    """Decode messages from multiple topics in one pass, using each topic's schema.

    Adds ``fault`` and one payload column named after each topic. All of these are null for topics not in ``schemas``.
    """
    topic = F.col("topic")
    parsed = with_columns_evaluated_once(
        messages,
        **{
            name: F.when(topic == name, _parse_json(ddl))
            for name, ddl in schemas.items()
        },
    )
    is_valid = map_lookup(
        topic, {name: _is_well_formed(F.col(name)) for name in schemas}, True
    )
    validated = parsed.withColumn("fault", F.when(~is_valid, _decode_failure_reason()))
    return validated.withColumns(
        {name: _extract_payload(F.col(name)) for name in schemas}
    )


@cache
def _parse_json(schema: str) -> Column:
    # from_json ignores trailing content after the first value. Wrapping the message as the first of two array elements
    # forces it to be parsed in full. The second element holds a random sentinel, so a message cannot forge that ending.
    text = F.try_validate_utf8(F.col("msg_value").cast("string"))
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL_FIELD}":['),
        text,
        F.lit(f',{{"{_SENTINEL_FIELD}":true}}]}}'),
    )
    return F.from_json(
        wrapped,
        f"{_SENTINEL_FIELD} array<struct<{schema}, {_SENTINEL_FIELD} boolean>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )


def _is_well_formed(parsed: Column) -> Column:
    return (
        F.get(parsed[_SENTINEL_FIELD], 0).isNotNull()
        & F.get(parsed[_SENTINEL_FIELD], 1)[_SENTINEL_FIELD].isNotNull()
        & parsed["corrupt"].isNull()
    )


def _extract_payload(parsed: Column) -> Column:
    return F.when(_is_well_formed(parsed), F.get(parsed[_SENTINEL_FIELD], 0))


@cache
def _decode_failure_reason() -> Column:
    """Classify a decoding failure. Reparsing without typed fields distinguishes syntax errors from type mismatches."""
    return (
        F.when(F.coalesce(F.length("msg_value"), F.lit(0)) == 0, EMPTY)
        .when(_is_well_formed(_parse_json("anything string")), WRONG_TYPE)
        .otherwise(NOT_OBJECT)
    )
