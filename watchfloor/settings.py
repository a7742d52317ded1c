"""Declarative configuration for thresholds, watch lists and correlation rules."""

import tomllib
from dataclasses import dataclass, replace

WINDOW_SECONDS = 10
UNKNOWN_USER = "unknown"
ALERT_SEVERITIES = ("CRITICAL", "HIGH", "MEDIUM", "LOW")
INCIDENT_SEVERITIES = ("CRITICAL", "HIGH", "MEDIUM")
SERIOUS_SEVERITIES = ("CRITICAL", "HIGH")


@dataclass(frozen=True)
class WebRules:
    """Thresholds and watch lists for the five web rules. A rule fires only when its threshold is strictly exceeded."""

    window_seconds: int = WINDOW_SECONDS
    request_limit: int = 50
    server_error_share: float = 0.20
    client_error_share: float = 0.30
    # Paths commonly probed by attackers. Matching is exact and case-sensitive.
    watched_paths: tuple[str, ...] = (
        "/.env",
        "/.git/config",
        "/admin/",
        "/backup.sql",
        "/config.php",
        "/etc/passwd",
        "/login",
        "/phpmyadmin/",
        "/wp-admin/",
        "/wp-login.php",
    )
    # Scanner names, matched as substrings of the lowercased user agent.
    scanner_names: tuple[str, ...] = (
        "dirbuster",
        "gobuster",
        "masscan",
        "nikto",
        "nmap",
        "sqlmap",
        "wfuzz",
        "zgrab",
    )


@dataclass(frozen=True)
class DatabaseRules:
    """Thresholds and watch lists for the six data-loss rules."""

    window_seconds: int = WINDOW_SECONDS
    statement_limit: int = 30
    row_limit: int = 500
    min_sensitive_tables: int = 3
    quoted_characters: int = 120
    # Tables that contain personal or financial data.
    sensitive_tables: tuple[str, ...] = ("clients", "contrats", "employes", "paiements")
    # System catalogs that expose schema and role metadata.
    system_catalogs: tuple[str, ...] = (
        "information_schema",
        "pg_catalog",
        "pg_roles",
        "pg_tables",
        "pg_user",
    )
    # Statement types that change the schema or privileges, or export data.
    ddl_types: tuple[str, ...] = ("CREATE", "DROP", "ALTER", "GRANT", "REVOKE", "COPY")
    # Accounts allowed to run these statements and read the system catalogs.
    administrators: tuple[str, ...] = ("dba_user",)


@dataclass(frozen=True)
class HostRules:
    """Host agent rule IDs by event category, and the level threshold for critical alerts."""

    failed_sign_in: tuple[str, ...] = ("5503", "5700", "5710")
    sign_in_after_failures: tuple[str, ...] = ("5720",)
    plain_sign_in: tuple[str, ...] = ("90105",)
    escalation: tuple[str, ...] = ("5402", "5902")
    file_tampering: tuple[str, ...] = ("550", "553")
    web_attack: tuple[str, ...] = ("31151", "31152", "31301")
    critical_level: int = 10


@dataclass(frozen=True)
class EventCondition:
    """An event filter and distinct-count threshold required by a correlation rule.

    Events must match ``source_type`` and, if set, ``rules`` and ``severities``. Any fields in ``filled`` must be
    non-empty. The condition is met when the ``spanning`` field has ``at_least`` or more distinct values among matches.
    The first ``evidence`` matches are attached to the incident. The incident context stores the distinct values
    (limited to the smallest ``listed``, if set) under ``values_as``, the distinct count under ``value_count_as``
    and the match count under ``event_count_as``.
    """

    source_type: str
    rules: tuple[str, ...] = ()
    severities: tuple[str, ...] = ()
    filled: tuple[str, ...] = ()
    spanning: str = "rule"
    at_least: int = 1
    evidence: int = 5
    listed: int | None = None
    values_as: str | None = None
    value_count_as: str | None = None
    event_count_as: str | None = None


@dataclass(frozen=True)
class CorrelationRule:
    """A rule that fires at each minute boundary where all conditions are met within the ``minutes`` lookback window."""

    name: str
    severity: str
    minutes: int
    summary: str
    conditions: tuple[EventCondition, ...]
    per_ip: bool = False


RECON_TO_EXFIL = CorrelationRule(
    name="RECON_TO_EXFIL",
    severity="CRITICAL",
    minutes=5,
    summary="Web scan and table dump close together",
    conditions=(
        EventCondition(
            "security",
            rules=("SUSPICIOUS_PATH",),
            spanning="ip_source",
            evidence=3,
            listed=5,
            values_as="recon_ips",
            event_count_as="recon_count",
        ),
        EventCondition(
            "db", rules=("TABLE_DUMP",), evidence=3, event_count_as="db_dump_count"
        ),
    ),
)
MULTI_SOURCE_CRITICAL = CorrelationRule(
    name="MULTI_SOURCE_CRITICAL",
    severity="CRITICAL",
    minutes=2,
    summary="Critical alerts from both the web and the database",
    conditions=(
        EventCondition(
            "security",
            severities=("CRITICAL",),
            evidence=2,
            values_as="security_rules",
            event_count_as="security_count",
        ),
        EventCondition(
            "db",
            severities=("CRITICAL",),
            evidence=2,
            values_as="db_rules",
            event_count_as="db_count",
        ),
    ),
)
SUSTAINED_ATTACK = CorrelationRule(
    name="SUSTAINED_ATTACK",
    severity="HIGH",
    minutes=3,
    summary="One address tripped several serious web rules",
    conditions=(
        EventCondition(
            "security",
            severities=SERIOUS_SEVERITIES,
            at_least=3,
            values_as="rules",
            event_count_as="event_count",
        ),
    ),
    per_ip=True,
)
LATERAL_MOVEMENT = CorrelationRule(
    name="WAZUH_LATERAL_MOVE",
    severity="CRITICAL",
    minutes=5,
    summary="One address signed in after failures on several hosts",
    conditions=(
        EventCondition(
            "wazuh",
            rules=("WAZUH_5720",),
            filled=("host",),
            spanning="host",
            at_least=2,
            values_as="hosts",
            value_count_as="host_count",
        ),
    ),
    per_ip=True,
)
FILE_INTEGRITY = CorrelationRule(
    name="WAZUH_FIM_CRITICAL",
    severity="HIGH",
    minutes=5,
    summary="Guarded files were changed or deleted",
    conditions=(
        EventCondition(
            "wazuh",
            rules=("WAZUH_550", "WAZUH_553"),
            severities=SERIOUS_SEVERITIES,
            spanning="host",
            evidence=4,
            values_as="hosts",
            event_count_as="event_count",
        ),
    ),
)
CORRELATION_RULES = (
    RECON_TO_EXFIL,
    MULTI_SOURCE_CRITICAL,
    SUSTAINED_ATTACK,
    LATERAL_MOVEMENT,
    FILE_INTEGRITY,
)

WEB_RULES = WebRules()
DATABASE_RULES = DatabaseRules()
HOST_RULES = HostRules()


@dataclass(frozen=True)
class Thresholds:
    """Combined configuration for alert detection and incident correlation."""

    web: WebRules = WEB_RULES
    database: DatabaseRules = DATABASE_RULES
    correlation: tuple[CorrelationRule, ...] = CORRELATION_RULES

    @classmethod
    def from_toml(cls, text: str) -> "Thresholds":
        """Override the defaults from the ``[web]``, ``[database]`` and ``[correlation.RULE_NAME]`` TOML sections.

        A correlation section updates the rule with that name or defines a new one. Unknown keys raise an error.
        """
        config = tomllib.loads(text)
        web = WebRules(**_lists_to_tuples(config.pop("web", {})))
        database = DatabaseRules(**_lists_to_tuples(config.pop("database", {})))
        rules = {rule.name: rule for rule in CORRELATION_RULES}
        for name, fields in config.pop("correlation", {}).items():
            if "conditions" in fields:
                fields["conditions"] = tuple(
                    EventCondition(**_lists_to_tuples(condition))
                    for condition in fields["conditions"]
                )
            rules[name] = (
                replace(rules[name], **fields)
                if name in rules
                else CorrelationRule(name, **fields)
            )
        if config:
            raise ValueError(f"Unknown sections in the thresholds: {', '.join(config)}")
        return cls(web, database, tuple(rules.values()))


def _lists_to_tuples(fields: dict) -> dict:
    return {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in fields.items()
    }


THRESHOLDS = Thresholds()
