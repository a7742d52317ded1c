"""Jobs over ``access_log``, read from a table of log lines or a directory of text logs."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from watchfloor.operators import access_logs, traffic
from watchfloor.sources.log_files import read_log_folder
from watchfloor.sources.schemas import WEB_REQUESTS_TOPIC, WEB_STATS, WEB_STATS_TOPIC
from watchfloor.sources.tables import get_load_name, read_table, overwrite_load
from watchfloor.sources.topics import (
    FolderTopics,
    Topics,
    publish,
    replay_topic,
    topics_at,
)
from watchfloor.sources.workspace import run_in_parallel, materialize, make_shared_path

log = logging.getLogger(__name__)


def access_log_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    text_logs: bool = False,
    topics: Topics | str | None = None,
) -> DataFrame:
    """Parse log lines into typed requests and publish them keyed by IP. Malformed lines are written to ``rejected``.

    With ``text_logs``, ``data_dir`` contains log files instead of tables. Requests are appended to ``topics``, a
    directory or ``kafka://HOST:PORT``, which defaults to a location under the output directory. To ingest new files
    incrementally, use the ``log-shipper`` service.
    """
    base_dir = output_dir or make_shared_path(spark, "ingest")
    load_name = get_load_name(data_dir)
    topics = topics or f"{base_dir}/topics"
    topics = topics_at(topics) if isinstance(topics, str) else topics
    accepted = F.col("accepted")
    metrics = Observation()
    validated = access_logs.parse_log_lines(_read_log_lines(spark, data_dir, text_logs))
    observed = validated.observe(
        metrics,
        F.count_if(accepted).alias("sent"),
        F.count_if(~accepted).alias("skipped"),
    )
    # Materialize so that parsing runs once for all three outputs. Only rejected lines need their raw text.
    parsed = materialize(observed.withColumn("line", F.when(~accepted, F.col("line"))))
    requests = access_logs.accepted_requests(parsed)
    rejected = access_logs.rejected_lines(parsed.filter(~accepted))
    run_in_parallel(
        spark,
        lambda: publish(
            topics, WEB_REQUESTS_TOPIC, requests, F.col("ip"), load_name, revisable=True
        ),
        lambda: overwrite_load(rejected, f"{base_dir}/rejected", ["reason"], load_name),
    )
    log.info("Sent %(sent)d requests and skipped %(skipped)d lines", metrics.get)
    return requests.drop("ts")


def access_log_unusable_lines(
    spark: SparkSession, data_dir: str, text_logs: bool = False
) -> DataFrame:
    """List the lines excluded from all traffic metrics, with their file, line number and rejection reason."""
    return access_logs.rejected_lines(
        access_logs.parse_log_lines(_read_log_lines(spark, data_dir, text_logs))
    )


def access_log_traffic_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    text_logs: bool = False,
) -> DataFrame:
    """Publish the logs' window statistics, then replay the topic to build the traffic report."""
    topics = FolderTopics(f"{output_dir or make_shared_path(spark, 'traffic')}/topics")
    stats = traffic.web_window_stats(
        access_logs.parse_timestamped_requests(
            _read_log_lines(spark, data_dir, text_logs)
        )
    )
    publish(
        topics,
        WEB_STATS_TOPIC,
        stats,
        F.unix_seconds("window_start"),
        get_load_name(data_dir),
        revisable=True,
    )
    return traffic.traffic_report(
        replay_topic(spark, topics, WEB_STATS_TOPIC, WEB_STATS)
    )


def access_log_latest_windows(
    spark: SparkSession, data_dir: str, text_logs: bool = False
) -> DataFrame:
    """Return the latest ten traffic windows, flagging those in which an IP exceeded the request limit."""
    return traffic.latest_web_windows(
        access_logs.parse_timestamped_requests(
            _read_log_lines(spark, data_dir, text_logs)
        )
    )


def _read_log_lines(spark: SparkSession, data_dir: str, text_logs: bool) -> DataFrame:
    return (
        read_log_folder(spark, data_dir)
        if text_logs
        else read_table(spark, data_dir, "access_log")
    )
