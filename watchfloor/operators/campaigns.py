"""Matching of incidents to attack campaigns by IP address and host."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.operators import correlation
from watchfloor.operators.hosts import attack_campaigns
from watchfloor.operators.rows import top_n_per_group
from watchfloor.sources.workspace import materialize

_NO_CAMPAIGN_DEFAULTS = {
    "campaign": "",
    "campaign_size": 0,
    "shared_addresses": 0,
    "events": 0,
    "is_main": False,
}


def match_incidents_to_campaigns(
    rule_matches: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Return one row per triggered incident and campaign that share an address, or a default row if none matches.

    An event's addresses are its source IP and every IP that the host alerts list for its host. The main campaign is
    the one with the most events. Addresses and events are aggregated separately to avoid join fan-out on hosts with
    many addresses.
    """
    incident_key = list(correlation.INCIDENT_KEY)
    campaign_columns = ["campaign", "campaign_size"]
    incidents = materialize(correlation.firings(rule_matches).drop("event_count"))
    actors = rule_matches.groupBy(
        *incident_key, F.col("event.ip_source").alias("address"), "event.host"
    )
    actors = actors.agg(F.sum("copies").alias("events"))
    actors = materialize(actors.join(incidents, incident_key, "left_semi"))
    campaign_ips = materialize(
        attack_campaigns(alerts).select(F.col("ip").alias("address"), *campaign_columns)
    )
    campaign_hosts = materialize(
        alerts.selectExpr("host", "host_ip AS address")
        .dropna()
        .distinct()
        .join(campaign_ips, "address")
    )

    source_matches = actors.join(campaign_ips, "address")
    address_columns = [*incident_key, *campaign_columns, "address"]
    addresses = source_matches.select(address_columns).union(
        actors.select(*incident_key, "host")
        .distinct()
        .join(campaign_hosts, "host")
        .select(address_columns)
    )
    address_counts = addresses.groupBy(*incident_key, *campaign_columns).agg(
        F.count_distinct("address").alias("shared_addresses")
    )
    matched_actors = source_matches.unionByName(
        actors.join(materialize(campaign_hosts.drop("address").distinct()), "host")
    ).distinct()
    event_counts = matched_actors.groupBy(*incident_key, *campaign_columns).agg(
        F.sum("events").alias("events")
    )
    campaign_matches = materialize(
        address_counts.join(event_counts, incident_key + campaign_columns)
    )

    main_campaigns = top_n_per_group(
        campaign_matches, incident_key, [F.desc("events"), "campaign"], 1
    ).selectExpr(*incident_key, "campaign", "true AS is_main")
    report = incidents.join(
        campaign_matches.join(main_campaigns, [*incident_key, "campaign"], "left"),
        incident_key,
        "left",
    ).fillna(_NO_CAMPAIGN_DEFAULTS)
    return report.select(
        *incident_key,
        "campaign",
        "severity",
        "campaign_size",
        "shared_addresses",
        "events",
        "is_main"
    )
