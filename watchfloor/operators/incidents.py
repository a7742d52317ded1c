"""Incident triage: expand evidence, merge repeated firings, add explanations and search historical logs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchfloor.functions.logic import map_lookup, saturating_sum, total
from watchfloor.functions.text import empty_to_null
from watchfloor.functions.times import MINUTE, period_index, period_start
from watchfloor.operators import db_rules
from watchfloor.operators.correlation import INCIDENT_KEY
from watchfloor.operators.requests import is_served
from watchfloor.operators.rows import prefilter_by_keys
from watchfloor.settings import MULTI_SOURCE_CRITICAL, RECON_TO_EXFIL, SUSTAINED_ATTACK
from watchfloor.sources.workspace import materialize

DB_EXPLANATIONS = {
    db_rules.TABLE_DUMP: "A table of personal data was read without any filter. Find out where the result went.",
    db_rules.UNAUTHORIZED_DDL: (
        "An ordinary account changed the schema or privileges, or copied data out. Review its grants."
    ),
    db_rules.HIGH_QUERY_VOLUME: "The account sent statements faster than a person could. Look for a script using it.",
    db_rules.DB_RECON: "The account listed tables or roles, which intruders do before choosing what to take.",
    db_rules.HIGH_ROWS_RETURNED: "The account received far more rows than daily work needs. Check for an export.",
    db_rules.MULTI_TABLE_ACCESS: (
        "The account touched several sensitive tables at once. Compare this with what it usually does."
    ),
}
DB_FALLBACK_EXPLANATION = "There is no guidance for this database rule. Read the alert and ask the team that raised it."
INCIDENT_EXPLANATIONS = {
    RECON_TO_EXFIL.name: "The site was probed and a table was dumped within minutes. Treat the data as taken.",
    MULTI_SOURCE_CRITICAL.name: "Two independent detectors raised critical alerts, so a false alarm is unlikely.",
    SUSTAINED_ATTACK.name: "One address keeps attacking in different ways. Block it and check what it was served.",
}
INCIDENT_FALLBACK_EXPLANATION = "There is no guidance for this correlation rule. Start from the incident's evidence."


def explain(
    alerts: DataFrame, explanations: Mapping[str, str], fallback: str
) -> DataFrame:
    """Add each rule's ``explanation`` and a ``known`` flag. Uses an inline lookup to avoid a join or shuffle."""
    rule = F.col("rule")
    return alerts.withColumns(
        {
            "known": rule.isin(*explanations),
            "explanation": map_lookup(rule, explanations, fallback),
        }
    )


def count_by_severity(alerts: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Return one row with the alert count for each level, including zeros. Other severities are ignored."""
    return alerts.agg(
        *(F.count_if(F.col("severity") == level).alias(level) for level in levels)
    )


def explode_evidence(incidents: DataFrame, max_events: int = 4) -> DataFrame:
    """Explode each incident's first ``max_events`` evidence events, adding the actor and the omitted event count."""
    omitted_count = F.greatest(F.size("evidence") - max_events, F.lit(0)).alias(
        "left_out"
    )
    exploded = incidents.select(
        *INCIDENT_KEY,
        omitted_count,
        F.posexplode(F.slice("evidence", 1, max_events)).alias("at", "event"),
    )
    return exploded.select(
        *INCIDENT_KEY,
        (F.col("at") + 1).alias("place"),
        "event.event_time",
        "event.source_type",
        F.col("event.severity").alias("event_severity"),
        F.col("event.rule").alias("event_rule"),
        F.coalesce(
            empty_to_null("event.ip_source"),
            empty_to_null("event.user_name"),
            F.lit("?"),
        ).alias("actor"),
        "left_out",
    )


def merge_into_episodes(firings: DataFrame) -> DataFrame:
    """Merge firings of the same rule and IP address at consecutive ticks into one row.

    A rule fires at most once a minute per address, so window partitions stay small regardless of event volume.
    """
    episode_id = period_index("tick", MINUTE) - F.row_number().over(
        Window.partitionBy("rule", "ip").orderBy("tick")
    )
    return (
        firings.withColumn("episode", episode_id)
        .groupBy("rule", "ip", "episode")
        .agg(
            F.min("tick").alias("first_tick"),
            F.max("tick").alias("last_tick"),
            F.max("severity").alias("severity"),
            F.count("*").alias("firings"),
            F.max("event_count").alias("peak_event_count"),
            F.min_by("tick", F.struct(-F.col("event_count"), "tick")).alias(
                "peak_tick"
            ),
        )
        .drop("episode")
    )


def retro_hunt(firings: DataFrame, requests: DataFrame) -> DataFrame:
    """Summarize requests per IP address in an incident: total, served, and those made before its first incident."""
    first_incidents = (
        firings.filter("ip <> ''")
        .groupBy("ip")
        .agg(F.min("tick").alias("first_incident"))
    )
    suspect_ips = materialize(first_incidents)
    served = is_served()
    # Pre-aggregate by minute to reduce join rows for hot IPs. Ticks are whole minutes, so the comparison stays exact.
    minute_stats = (
        prefilter_by_keys(requests, suspect_ips, "ip")
        .groupBy("ip", period_start("event_time", MINUTE).alias("minute"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(served).alias("served"),
            saturating_sum(F.when(served, F.col("bytes"))).alias("served_bytes"),
            F.min("event_time").alias("first_request"),
        )
    )
    return (
        suspect_ips.join(minute_stats, "ip", "left")
        .groupBy("ip", "first_incident")
        .agg(
            *(
                saturating_sum(name).alias(name)
                for name in ("requests", "served", "served_bytes")
            ),
            total(
                F.when(F.col("minute") < F.col("first_incident"), F.col("requests"))
            ).alias("earlier_requests"),
            F.min("first_request").alias("first_request"),
        )
    )
