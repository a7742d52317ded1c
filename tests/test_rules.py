"""Test detection and correlation rules on both sides of their thresholds. All inputs are synthetic."""

from dataclasses import replace

import pytest
from tests.made_up import at, event, make_df, host_alert, request, statement, values
from watchfloor.operators import correlation, events, incidents
from watchfloor.operators.requests import timestamped_requests
from watchfloor.operators.statements import statement_features
from watchfloor.sources.schemas import EVENT


def make_requests_df(spark, rows):
    return timestamped_requests(make_df(spark, "web_requests", rows))


def correlate(spark, rows, **options):
    return correlation.correlate(make_df(spark, EVENT, rows), **options)


def test_normalizes_host_alert_severity_and_source_ip(spark):
    severity_by_level = {
        None: "INFO",
        3: "INFO",
        4: "MEDIUM",
        6: "MEDIUM",
        7: "HIGH",
        9: "HIGH",
        10: "CRITICAL",
    }
    levels_df = make_df(
        spark,
        "host_alerts",
        [host_alert(str(level), level=level) for level in severity_by_level],
    )
    sources_df = make_df(
        spark,
        "host_alerts",
        [host_alert("1"), host_alert("2", srcip=""), host_alert("3", srcip="a")],
    )

    assert dict(
        values(events.normalize_feed(levels_df, events.HOST_ALERTS), "rule", "severity")
    ) == {f"WAZUH_{level}": severity for level, severity in severity_by_level.items()}
    assert values(
        events.normalize_feed(sources_df, events.HOST_ALERTS), "rule", "ip_source"
    ) == [
        ("WAZUH_1", "10.0.0.1"),
        ("WAZUH_2", ""),
        ("WAZUH_3", "a"),
    ]


def test_scan_correlation_requires_source_ip_and_ignores_event_order(spark):
    rows = [event("db", "TABLE_DUMP", 0), event("security", "SUSPICIOUS_PATH", 1)]
    rows += [
        event("security", "SUSPICIOUS_PATH", 240, ip_source=ip) for ip in "gfedcba"
    ]

    incidents_df = correlate(spark, rows)

    assert values(
        incidents_df,
        "tick",
        "context.recon_ips",
        "context.recon_count",
        "evidence.ip_source",
    ) == [(at(300), list("abcde"), 8, ["", "a", "b", ""])]


def test_multi_source_ignores_host_alerts_and_sustained_attack_ignores_medium_severity(
    spark,
):
    rows = [
        event("wazuh", "WAZUH_1", severity="CRITICAL"),
        event("db", "DB_RECON", severity="CRITICAL"),
    ]
    rows += [event("security", rule, ip_source="a") for rule in ("ONE", "TWO", "TWO")]
    rows += [event("security", "THREE", ip_source="a", severity="MEDIUM")]

    assert correlate(spark, rows).isEmpty()


def test_multi_host_rule_fires_on_five_ticks_and_keeps_duplicates_as_evidence(spark):
    rows = [
        event("wazuh", "WAZUH_5720", 59, ip_source="a", host=host)
        for host in ["y"] * 9 + ["x"]
    ]
    rows += [
        event("wazuh", "WAZUH_5720", ip_source="b", host=host)
        for host in ("x", "x", "")
    ]

    incidents_df = correlate(spark, rows)

    assert values(incidents_df, "tick", "ip", "context.hosts", "evidence.host") == [
        (at(60 * minute), "a", ["x", "y"], list("xyyyy")) for minute in range(1, 6)
    ]
    assert values(incidents.count_by_severity(incidents_df, ["CRITICAL", "HIGH"])) == [
        (5, 0)
    ]
