"""Jobs over ``sql_audit``."""

import logging
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchfloor.functions.text import listed
from watchfloor.models import baselines, scenarios
from watchfloor.operators import (
    column_exposure,
    db_hunts,
    db_rules,
    events,
    sketches,
    statements,
    tuning,
)
from watchfloor.settings import UNKNOWN_USER
from watchfloor.sources.event_store import EventStore
from watchfloor.sources.tables import (
    DAY_COLUMN,
    stream_table,
    get_load_name,
    create_empty_df,
    read_table,
    write_day_partitions,
)
from watchfloor.sources.workspace import materialize, make_shared_path
from watchfloor.streaming import audit
from watchfloor.streaming.job import StreamJob

log = logging.getLogger(__name__)

# Default training cutoff: the detection models are trained on data before this timestamp.
TRAINING_END = datetime(2025, 3, 2, 12, tzinfo=UTC)
# Maps table names in audited SQL to input tables.
BUSINESS_TABLES = {
    "clients": "client_accounts",
    "contrats": "contrats",
    "employes": "employes",
    "paiements": "paiements",
}

_PREDICTION_SCHEMA = "msg_partition int, msg_offset bigint, scenario string, predicted string, confidence double"


def sql_statement_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the query type, referenced tables and risk flags of every audited statement."""
    return _read_statement_features(spark, data_dir).select(
        "msg_partition",
        "msg_offset",
        "event_time",
        "user_db",
        "query_type",
        "rows_returned",
        listed("table_names").alias("table_names"),
        "unfiltered_select",
        "is_ddl",
        "catalog_access",
    )


def db_monitor_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the audit feed through the six data-loss rules, and return the published alerts."""
    service = audit.db_monitor(StreamJob.one_off(spark, output_dir))
    return db_rules.flat_db_alerts(
        service.replay(stream_table(spark, data_dir, "sql_audit"))
    )


def scan_then_dump_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the web and audit feeds and correlate each table dump with recent prior web scans from the same IP."""
    feeds = [
        stream_table(spark, data_dir, name) for name in ("web_requests", "sql_audit")
    ]
    return (
        audit.scan_then_dump(StreamJob.one_off(spark, output_dir))
        .replay(*feeds)
        .drop("slot_end")
    )


def db_alerts_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load: str | None = None,
) -> DataFrame:
    """Backfill alerts by re-running the six rules on event time, and write them partitioned by day.

    Existing alerts from the same ``load`` are overwritten. The load is named after the input directory by default.
    """
    path = f"{output_dir or make_shared_path(spark, 'backfill')}/db_alerts"
    alerts = write_day_partitions(
        db_rules.db_alerts(_read_statement_features(spark, data_dir)),
        path,
        "window_start",
        load or data_dir,
    )
    return db_rules.flat_db_alerts(alerts.drop(DAY_COLUMN))


def db_alerts_by_ip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Attribute each database alert to its client IPs, and store the results as events that can be looked up by IP."""
    alerts = materialize(
        db_rules.attributed_db_alerts(_read_statement_features(spark, data_dir))
    )
    store = EventStore(f"{output_dir or make_shared_path(spark, 'attributed')}/store")
    store.write(
        events.normalize_alerts(alerts, events.ATTRIBUTED_DB_ALERTS),
        f"{get_load_name(data_dir)}-by-ip",
    )
    return db_rules.flat_db_alerts(alerts)


def db_rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each database rule's false positives and false negatives against the labelled history."""
    return tuning.evaluate_rule_quality(_read_statement_features(spark, data_dir))


def multi_table_alert_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark multi-table alerts as suppressed if the account had accessed all of the tables on earlier days."""
    triaged = tuning.triage_multi_table_alerts(
        _read_statement_features(spark, data_dir)
    ).withColumnRenamed("tables", "table_names")
    return triaged.withColumns(
        {name: listed(name) for name in ("table_names", "new_tables")}
    )


def sql_fingerprint_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group statements by fingerprint (query text without literals) to identify rare and expensive query patterns."""
    return statements.fingerprint_stats(_read_statements(spark, data_dir))


def sql_column_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sensitive columns that each account read, resolving schemas, aliases, subqueries and wildcards."""
    tables = {
        name: read_table(spark, data_dir, table)
        for name, table in BUSINESS_TABLES.items()
    }
    exposure = column_exposure.column_exposure(
        _read_statement_features(spark, data_dir)
    )
    # Safe to broadcast: there is one row per catalog column, regardless of table size.
    value_counts = F.broadcast(column_exposure.stored_values(tables))
    return exposure.join(value_counts, ["table_name", "column_name"]).select(
        *exposure.columns, "stored_values"
    )


def paged_scraping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that scrape a table with consecutive paginated queries."""
    return db_hunts.find_paged_scraping_runs(_read_statements(spark, data_dir))


def slow_exfiltration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that fetch over 3,000 rows in five minutes while staying under the ten-second limit."""
    return db_hunts.detect_slow_exfiltration(_read_statements(spark, data_dir))


def db_account_new_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find known accounts connecting from an IP they have never used, which may indicate stolen credentials."""
    return db_hunts.find_new_addresses(_read_statements(spark, data_dir))


def exposed_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scope a breach: list the clients in ranges covered by alerted bulk reads, with their payments and contracts."""
    tables = [
        read_table(spark, data_dir, name)
        for name in ("client_accounts", "paiements", "contrats")
    ]
    return db_hunts.find_exposed_clients(
        db_hunts.find_suspect_ranges(_read_statements(spark, data_dir)), *tables
    )


def approx_sql_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of statement duration and result size per account, to help tune thresholds."""
    audit_df = read_table(spark, data_dir, "sql_audit").fillna(
        {"user_db": UNKNOWN_USER}
    )
    return sketches.approx_percentiles(
        audit_df, "user_db", ["duration_ms", "rows_returned"]
    )


def sql_scenario_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Train on labelled statements before ``training_end``, save the model, and reload it to classify later ones."""
    history = _read_statements(spark, data_dir)
    model = scenarios.ScenarioModel.train(
        history.filter(F.col("received_at") < training_end)
    )
    if model is None:
        return create_empty_df(spark, _PREDICTION_SCHEMA)
    path = f"{output_dir or make_shared_path(spark, 'classifier')}/model-{uuid.uuid4().hex}"
    model.save(spark, path)
    log.info("Saved the model to %s", path)

    test_df = history.filter(F.col("received_at") >= training_end)
    predictions = scenarios.ScenarioModel.load(spark, path).predict(
        test_df, ["msg_partition", "msg_offset", "scenario"]
    )
    for row in sorted(
        scenarios.recall_per_label(
            predictions.filter(F.col("scenario").isin(*model.labels))
        ).collect()
    ):
        log.info(
            "Recall of %s: %.3f over %d statements",
            row.scenario,
            row.recall,
            row.statements,
        )
    return predictions


def db_user_baseline_anomalies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Fit and save a read-volume baseline per account, then flag later windows that far exceed it."""
    per_window = statements.account_volumes(_read_statements(spark, data_dir))
    volumes = materialize(
        per_window.selectExpr("window_start", "user_db", "rows_returned AS volume")
    )
    is_training = F.col("window_start") < training_end
    baseline_df = baselines.fit_baselines(volumes.filter(is_training))
    path = f"{output_dir or make_shared_path(spark, 'baselines')}/baselines-{uuid.uuid4().hex}"
    baseline_df.write.parquet(path)
    log.info("Saved the baselines to %s", path)
    return baselines.detect_volume_anomalies(
        volumes.filter(~is_training),
        spark.read.schema(baseline_df.schema).parquet(path),
    )


def _read_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return statements.timestamped_statements(read_table(spark, data_dir, "sql_audit"))


def _read_statement_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return statements.statement_features(read_table(spark, data_dir, "sql_audit"))
