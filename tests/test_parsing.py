"""Test parsing of timestamps, JSON messages, log lines and SQL. Inputs are synthetic, many deliberately malformed."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.made_up import at, make_df, make_log_line, message, values
from watchfloor.functions import times
from watchfloor.operators import access_logs, clicks, events
from watchfloor.operators.messages import decode_records


def evaluate(spark, column_fn, cases: dict) -> dict:
    """Apply ``column_fn`` to each key of ``cases`` and return the results keyed by input string."""
    input_df = make_df(spark, "text string", [(text,) for text in cases])
    return dict(values(input_df.withColumn("result", column_fn(F.col("text")))))


def test_parses_log_timestamps(spark):
    cases = {
        "01/Mar/2025:01:00:01 +0100": at(1),
        "28/Feb/2025:18:30:00 -0530": at(0),
        "29/Feb/2025:00:00:00 +0000": None,
        "01/mar/2025:00:00:00 +0000": None,
        "01/Mar/2025:24:00:00 +0000": None,
        "01/Mar/2025:00:00:00": None,
        "01/Mar/2025:00:00:00 +0000\n": None,
    }
    assert evaluate(spark, times.log_time, cases) == cases


def test_parses_iso_timestamps(spark):
    cases = {
        "2025-03-01T00:00:00Z": at(0),
        "2025-03-01T01:00:00.5+01:00": at(0.5),
        "2025-02-28T19:00:00.000001-0500": at(0.000001),
        "2025-03-01T00:00:00.1234567Z": None,
        "2025-03-01T00:00:00": None,
        "2025-03-01 00:00:00Z": None,
        "2025-03-01T00:00:60Z": None,
    }
    assert evaluate(spark, times.iso_time, cases) == cases


def test_decoding_requires_a_single_well_formed_json_object(spark):
    expected_errors = {
        b' {"n": 1, "other": [true]}\n': None,
        b'{"n": null, "text": {"any": 1}}': None,
        None: "empty",
        b"": "empty",
        b'{"n": 1} trailing': "not_object",
        b'{"n": 1},{"n": 2}': "not_object",
        b'{"n": 1},null]} forged ending': "not_object",
        b'{}],"items":[{"n": 1}': "not_object",
        b'[{"n": 1}]': "not_object",
        b"{'n': 1}": "not_object",
        b'{"n": 1,}': "not_object",
        b'{"other": NaN}': "not_object",
        b'{"text": "\xff"}': "not_object",
        b'{"n": "x", "cut": ': "not_object",
        b'{"n": "1"}': "wrong_type",
        b'{"n": 1.0}': "wrong_type",
        b'{"n": true}': "wrong_type",
    }
    decoded_df = decode_records(
        make_df(spark, "shop_messages", map(message, expected_errors)),
        "n bigint, text string",
    )

    assert dict(values(decoded_df, "msg_value", "fault")) == expected_errors
    assert decoded_df.filter(F.isnull("payload") == F.isnull("fault")).isEmpty()


def test_click_decoding_reads_user_from_message_key_and_rounds_prices_half_up(spark):
    rows = [
        message(
            {"action": "buy", "price": 2.675, "user_name": "ignored"},
            msg_key="zoé".encode(),
        ),
        message({"action": "view"}, msg_key=None),
        message({"action": "", "price": -1.005}, msg_key=b""),
        message({"price": 1}),
        message({"action": "buy", "price": "1"}),
    ]
    messages_df = make_df(spark, "shop_messages", rows)

    assert values(
        clicks.decode_clicks(messages_df), "action", "user_name", "price"
    ) == [
        ("", "unknown", Decimal("-1.01")),
        ("buy", "zoé", Decimal("2.68")),
        ("view", "unknown", 0),
    ]
    assert values(clicks.rejected_clicks(messages_df), "reason") == [
        "no_action",
        "wrong_type",
    ]


def test_byte_prefilter_keeps_every_json_encoding_of_a_rule_id(spark):
    payloads = [
        b'{"rule": {"id": "5720"}}',
        b'{"rule": {"id": 5720}}',
        rb'{"rule": {"id": "572\u0030"}}',
        b"{}",
    ]
    messages_df = make_df(
        spark,
        "siem_messages",
        [message(payload, topic="wazuh-alerts") for payload in payloads],
    )

    assert (
        values(
            events.normalize_candidates(messages_df, [("wazuh", ["WAZUH_5720"])]),
            "rule",
        )
        == ["WAZUH_5720"] * 3
    )
    assert "WAZUH_UNKNOWN" in values(
        events.normalize_candidates(messages_df, [("wazuh", ["WAZUH_UNKNOWN"])]), "rule"
    )


def test_parses_valid_log_lines_and_rejects_malformed_ones(spark):
    accepted = {
        f" \t{make_log_line()} rt=3ms": ("/", 10, "Browser/1.0", at(0)),
        make_log_line(bytes="-", ua=""): ("/", 0, "", at(0)),
        make_log_line(bytes=2**63 - 1, ua="a] $1 \\"): (
            "/",
            2**63 - 1,
            "a] $1 \\",
            at(0),
        ),
        make_log_line(path='/"é"%20', ua='cut \\"here'): (
            '/"é"%20',
            10,
            "cut \\",
            at(0),
        ),
        make_log_line(ts='no "time'): ("/", 10, "Browser/1.0", None),
    }
    rejected = [
        "",
        make_log_line(path="/a b"),
        make_log_line(path="/a b"),
        make_log_line(status=20),
        make_log_line(status="٢٠٠"),
        make_log_line(bytes="abc"),
        make_log_line(bytes=2**63),
        make_log_line(ts=""),
        make_log_line().replace(" ", "  ", 1),
        make_log_line().removesuffix('"'),
    ]
    lines = [*accepted, *rejected]
    parsed_df = access_logs.parse_log_lines(
        make_df(spark, "access_log", [("a.log", *line) for line in enumerate(lines)])
    )

    accepted_rows = values(
        access_logs.accepted_requests(parsed_df),
        "line_no",
        "path",
        "bytes",
        "ua",
        "event_time",
    )
    assert {
        lines[line_no]: tuple(fields) for line_no, *fields in accepted_rows
    } == accepted
    assert values(
        access_logs.rejected_lines(parsed_df).filter("reason = 'malformed'"), "line"
    ) == sorted(rejected)


@pytest.mark.parametrize(
    ("seconds", "start"), [(9.999999, 0), (10, 10), (-0.000001, -10)]
)
def test_windows_are_half_open(spark, seconds, start):
    df = make_df(spark, "t timestamp", [(at(seconds),)])
    assert values(df.select(times.period_start("t", 10).alias("start"))) == [at(start)]
