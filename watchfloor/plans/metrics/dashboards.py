"""Dashboard definitions: series selectors and colour thresholds for each panel."""

from watchfloor.operators.metrics import (
    GREEN,
    NO_BANDS,
    ORANGE,
    RED,
    ThresholdBands,
    Gauge,
    Panel,
    SeriesSelector,
)
from watchfloor.sources.schemas import (
    DB_ALERTS_TOPIC,
    SQL_AUDIT_TOPIC,
    WEB_ALERTS_TOPIC,
    WEB_REQUESTS_TOPIC,
)

# Metric names as published by the broker's exporters.
OFFSET = "kafka_topic_partition_current_offset"
LAG_METRIC = "kafka_consumergroup_lag"
LOG_SIZE_PREFIX = "kafka_log_log_size"


def _offset_selector(topic: str) -> SeriesSelector:
    return SeriesSelector(OFFSET, {"topic": topic})


def _lag_selector(topic: str, consumer_group: str) -> SeriesSelector:
    return SeriesSelector(LAG_METRIC, {"topic": topic, "consumergroup": consumer_group})


def _warning_bands(
    warning_threshold: float, critical_threshold: float
) -> ThresholdBands:
    return ThresholdBands({warning_threshold: ORANGE, critical_threshold: RED})


FEED_OFFSETS = (_offset_selector(WEB_REQUESTS_TOPIC), _offset_selector(SQL_AUDIT_TOPIC))
PARTITION_SERIES = (
    *FEED_OFFSETS,
    _offset_selector(WEB_ALERTS_TOPIC),
    _offset_selector(DB_ALERTS_TOPIC),
    _lag_selector(WEB_REQUESTS_TOPIC, "log-processor"),
    _lag_selector(SQL_AUDIT_TOPIC, "db-monitor"),
    *(
        SeriesSelector(f"{LOG_SIZE_PREFIX}_topic_events_partition_{partition}")
        for partition in range(3)
    ),
)
SECURITY_PANELS = (
    Panel("web_alerts", _offset_selector(WEB_ALERTS_TOPIC), _warning_bands(10, 50)),
    Panel("db_alerts", _offset_selector(DB_ALERTS_TOPIC), _warning_bands(10, 50)),
    Panel("web_messages", _offset_selector(WEB_REQUESTS_TOPIC)),
    Panel("db_messages", _offset_selector(SQL_AUDIT_TOPIC)),
    Panel(
        "web_analyst_lag",
        _lag_selector(WEB_ALERTS_TOPIC, "soc-analyst"),
        _warning_bands(5, 20),
    ),
    Panel(
        "db_analyst_lag",
        _lag_selector(DB_ALERTS_TOPIC, "db-analyst"),
        _warning_bands(5, 20),
    ),
    Panel(
        "web_processor_lag",
        _lag_selector(WEB_REQUESTS_TOPIC, "log-processor"),
        _warning_bands(100, 500),
    ),
    Panel(
        "db_monitor_lag",
        _lag_selector(SQL_AUDIT_TOPIC, "db-monitor"),
        _warning_bands(50, 200),
    ),
)
OVERVIEW_PANELS = (
    Panel("topic_offset", SeriesSelector(OFFSET), NO_BANDS, by="topic"),
    Panel("group_lag", SeriesSelector(LAG_METRIC), NO_BANDS, by="consumergroup"),
    Panel(
        "total_lag",
        SeriesSelector(LAG_METRIC),
        _warning_bands(1_000, 100_000),
        zero_filled=True,
    ),
)
BROKER_GAUGES = (
    Gauge("kafka_brokers", ThresholdBands({1: GREEN}, below=RED)),
    Gauge(
        "kafka_server_kafkaserver_brokerstate", ThresholdBands({3: GREEN}, below=RED)
    ),
    Gauge(
        "kafka_server_replicamanager_underreplicatedpartitions",
        ThresholdBands({1: RED}),
    ),
    Gauge(
        "kafka_network_socketserver_networkprocessoravgidlepercent",
        ThresholdBands({30: ORANGE, 70: GREEN}, below=RED),
        scale=100,
    ),
    Gauge("kafka_server_metadataloader_currentcontrollerid"),
    Gauge("kafka_server_replicamanager_partitioncount"),
    Gauge("kafka_server_replicamanager_leadercount"),
)
