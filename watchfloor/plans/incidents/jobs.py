"""Jobs that correlate ``siem_messages`` events into incidents and support their investigation.

If ``store_dir`` is set, the batch jobs read from that event store instead of the raw messages.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from watchfloor import settings
from watchfloor.functions.text import listed
from watchfloor.operators import correlation, incidents
from watchfloor.operators.access_logs import ingest_access_log
from watchfloor.operators.rows import union_all
from watchfloor.plans.siem.inputs import read_events
from watchfloor.sources.event_store import EventStore
from watchfloor.sources.tables import stream_table, read_table
from watchfloor.sources.workspace import materialize
from watchfloor.streaming import siem
from watchfloor.streaming.job import StreamJob, run_until_terminated

log = logging.getLogger(__name__)


def siem_correlate_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Populate the event store, stream it through the five correlation rules, and return the published incidents."""
    job = StreamJob.one_off(spark, output_dir)
    store = EventStore(job.path("store"))
    run_until_terminated(
        siem.start_normalizer(
            stream_table(spark, data_dir, "siem_messages"), job, store
        )
    )
    return siem.correlator(job).replay(store.follow(spark))


def recon_to_exfil(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find the one-minute ticks with both a web scan and a table dump in the preceding five minutes."""
    return _compute_rule_context(
        spark, data_dir, store_dir, settings.RECON_TO_EXFIL
    ).select(
        "tick", listed("recon_ips").alias("recon_ips"), "recon_count", "db_dump_count"
    )


def multi_source_critical(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find the one-minute ticks with recent critical alerts from both web and database rules, and list those rules."""
    rule_list_cols = [
        listed(name).alias(name) for name in ("security_rules", "db_rules")
    ]
    return _compute_rule_context(
        spark, data_dir, store_dir, settings.MULTI_SOURCE_CRITICAL
    ).select("tick", *rule_list_cols, "security_count", "db_count")


def sustained_attack(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find IPs that trigger three or more HIGH or CRITICAL web rules within three minutes."""
    return _compute_rule_context(
        spark, data_dir, store_dir, settings.SUSTAINED_ATTACK
    ).select("tick", "ip", listed("rules").alias("rules"), "event_count")


def lateral_move(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find IPs that log in after failed attempts on two or more hosts within five minutes."""
    return _compute_rule_context(
        spark, data_dir, store_dir, settings.LATERAL_MOVEMENT
    ).select("tick", "ip", listed("hosts").alias("hosts"), "host_count")


def file_integrity(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """For each minute, list the hosts with HIGH or CRITICAL file changes or deletions in the preceding five minutes."""
    return _compute_rule_context(
        spark, data_dir, store_dir, settings.FILE_INTEGRITY
    ).select("tick", listed("hosts").alias("hosts"), "event_count")


def incident_evidence(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the earliest supporting events for each incident, and log incident counts by severity."""
    events_df = materialize(_read_relevant_events(spark, data_dir, store_dir))
    incidents_df = materialize(
        correlation.correlate(events_df).drop("context", "description")
    )
    log.info(
        "Incidents: %s",
        incidents.count_by_severity(incidents_df, settings.INCIDENT_SEVERITIES)
        .first()
        .asDict(),
    )
    return incidents.explode_evidence(incidents_df)


def explain_alerts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Add a plain-language explanation to every database alert and incident, with a fallback for unknown rules."""
    db_events_df = read_events(spark, data_dir, store_dir, [("db", ())]).filter(
        "source_type = 'db'"
    )
    alerts_df = db_events_df.selectExpr(
        "'db' AS origin", "event_time", "rule", "severity", "user_name AS actor"
    )
    firings_df = _compute_firings(spark, data_dir, store_dir).selectExpr(
        "'incident' AS origin", "tick AS event_time", "rule", "severity", "ip AS actor"
    )
    return union_all(
        [
            incidents.explain(
                alerts_df, incidents.DB_EXPLANATIONS, incidents.DB_FALLBACK_EXPLANATION
            ),
            incidents.explain(
                firings_df,
                incidents.INCIDENT_EXPLANATIONS,
                incidents.INCIDENT_FALLBACK_EXPLANATION,
            ),
        ]
    )


def incident_episodes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge incidents that repeat in consecutive minutes into episodes."""
    return incidents.merge_into_episodes(_compute_firings(spark, data_dir, store_dir))


def incidents_missed_live(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the incidents that a correlator would miss if it did not wait for late-arriving events."""
    return correlation.find_firings_missed_live(
        correlation.match_events_per_tick(
            _read_relevant_events(spark, data_dir, store_dir)
        )
    )


def incident_ip_retro_hunt(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Search archived access logs for all activity from IPs involved in incidents, including successful requests."""
    requests_df = ingest_access_log(read_table(spark, data_dir, "access_log"))
    return incidents.retro_hunt(
        _compute_firings(spark, data_dir, store_dir), requests_df
    )


def _read_relevant_events(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None,
    rules: correlation.Rules = settings.CORRELATION_RULES,
) -> DataFrame:
    event_filters = [
        (condition.source_type, condition.rules)
        for rule in rules
        for condition in rule.conditions
    ]
    return correlation.filter_relevant_events(
        read_events(spark, data_dir, store_dir, event_filters), rules
    )


def _compute_firings(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> DataFrame:
    return correlation.firings(
        correlation.match_events_per_tick(
            _read_relevant_events(spark, data_dir, store_dir)
        )
    )


def _compute_rule_context(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None,
    rule: settings.CorrelationRule,
) -> DataFrame:
    events_df = _read_relevant_events(spark, data_dir, store_dir, [rule])
    if any(condition.listed for condition in rule.conditions):
        # Capping a value list requires a second pass, so materialize to avoid re-parsing the messages.
        events_df = materialize(events_df)
    return correlation.firings_with_context(
        correlation.match_events_per_tick(events_df, [rule]), [rule]
    ).select("tick", "context.*")
