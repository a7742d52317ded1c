"""Jobs over ``host_alerts`` and ``sign_in_alerts``."""

from pyspark.sql import DataFrame, SparkSession

from watchfloor.operators import hosts
from watchfloor.operators.requests import timestamped_requests
from watchfloor.sources.tables import read_table


def failures_before_sign_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed login attempts in the five minutes before each suspicious successful login."""
    return hosts.failures_before_sign_in(_read_host_alerts(spark, data_dir))


def password_spraying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IPs that try many accounts a few times each across hosts, staying below per-account thresholds."""
    alert_dfs = (
        read_table(spark, data_dir, table_name)
        for table_name in ("host_alerts", "sign_in_alerts")
    )
    return hosts.password_spraying([hosts.timed_host_alerts(df) for df in alert_dfs])


def host_attack_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intrusions followed within fifteen minutes by privilege escalation and then file tampering."""
    return hosts.attack_chains(_read_host_alerts(spark, data_dir))


def host_alert_web_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each host-reported web attack to requests from the same IP within one minute of the alert."""
    return hosts.web_context(
        _read_host_alerts(spark, data_dir),
        timestamped_requests(read_table(spark, data_dir, "web_requests")),
    )


def attack_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group attackers and hosts connected by critical alerts into campaigns."""
    return hosts.attack_campaigns(_read_host_alerts(spark, data_dir))


def lateral_movement_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute host reachability through lateral movement, following logins in chronological order."""
    return hosts.lateral_reach(_read_host_alerts(spark, data_dir))


def host_risk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score IPs by the risk propagated from external attackers, to prioritise remediation."""
    return hosts.risk_rank(_read_host_alerts(spark, data_dir))


def _read_host_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return hosts.timed_host_alerts(read_table(spark, data_dir, "host_alerts"))
