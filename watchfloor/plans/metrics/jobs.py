"""Jobs over ``metric_samples``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchfloor.operators import metrics
from watchfloor.plans.metrics import dashboards
from watchfloor.sources.tables import stream_table, read_table
from watchfloor.streaming.job import StreamJob
from watchfloor.streaming.metrics import (
    SILENCE_TIMEOUT_SECONDS,
    samples_to_feed,
    build_silence_alarm_service,
)


def metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the dashboards' per-partition offset, lag and log size series, with one clean sample per timestamp."""
    return metrics.select_series(
        _read_metric_samples(spark, data_dir), dashboards.PARTITION_SERIES
    )


def metric_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum series at each timestamp: messages per topic, lag per consumer group, and total lag with its status colour."""
    return metrics.panel_values(
        _read_metric_samples(spark, data_dir), dashboards.OVERVIEW_PANELS
    )


def security_feed_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full history of message totals, consumer lag and status colours for the web and database dashboards."""
    return metrics.panel_values(
        _read_metric_samples(spark, data_dir), dashboards.SECURITY_PANELS
    ).drop("label")


def broker_health_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value and status colour of each broker health gauge."""
    return metrics.latest_gauges(
        _read_metric_samples(spark, data_dir), dashboards.BROKER_GAUGES
    )


def counter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute messages per second for each web and audit partition over the trailing minute, handling counter resets."""
    offsets_df = metrics.select_series(
        _read_metric_samples(spark, data_dir), dashboards.FEED_OFFSETS
    )
    return metrics.counter_rate(offsets_df).drop("metric")


def consumer_lag_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when consumer lag was at least 100 messages, with the peak lag and recovery time of each."""
    lag_df = metrics.select_series(
        _read_metric_samples(spark, data_dir),
        [metrics.SeriesSelector(dashboards.LAG_METRIC)],
    )
    return metrics.find_lag_episodes(lag_df).drop("metric")


def log_growth_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each partition log's growth since its last truncation, and forecast its size one day ahead."""
    log_sizes_df = _read_metric_samples(spark, data_dir).filter(
        F.col("metric").startswith(dashboards.LOG_SIZE_PREFIX)
    )
    return metrics.forecast_growth(metrics.deduplicate_samples(log_sizes_df))


def metric_gaps_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the samples to detect gaps longer than one minute in each series, and record when the series resumes."""
    service = build_silence_alarm_service(StreamJob.one_off(spark, output_dir))
    intervals_df = service.replay(
        samples_to_feed(stream_table(spark, data_dir, "metric_samples"))
    )
    return metrics.silences(intervals_df, SILENCE_TIMEOUT_SECONDS)


def _read_metric_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_samples")
