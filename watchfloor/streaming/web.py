"""Streaming services for the request feed and web server log directories."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from watchfloor.functions.logic import saturating_sum
from watchfloor.functions.times import MINUTE, window_bounds
from watchfloor.operators import access_logs, traffic, web_rules
from watchfloor.operators.requests import (
    MISSING_FIELD,
    validate_event_time,
    has_required_fields,
    is_http_error,
    timestamped_requests,
)
from watchfloor.settings import WEB_RULES, WINDOW_SECONDS, WebRules
from watchfloor.sources import schemas
from watchfloor.sources.tables import write_batch_idempotently
from watchfloor.sources.workspace import make_scratch_path
from watchfloor.streaming.job import StreamJob, stage_batch
from watchfloor.streaming.windows import (
    ARRIVAL,
    CLOCK,
    DUE,
    OutputSpec,
    WindowedService,
    build_window_columns,
    build_reject_column,
)

log = logging.getLogger(__name__)

SHIPPED = "shipped"
# Expected skew between a request's event time and its arrival time.
TOLERANCE_SECONDS = 120

_SESSION_SCHEMA = "ip string, session_start timestamp, session_end timestamp, requests long, http_errors long, bytes_total long"


def web_stats(job: StreamJob, rules: WebRules = WEB_RULES) -> WindowedService:
    """Build a service that publishes traffic statistics per arrival window, keyed by window start.

    Rows missing required fields are written to ``rejected``.
    """
    return _build_arrival_window_service(
        job, "stats", traffic.stats_dimensions(), (_build_stats_output(rules),), rules
    )


def web_monitor(job: StreamJob, rules: WebRules = WEB_RULES) -> WindowedService:
    """Build a service that publishes traffic statistics and alerts for the five web rules from a single aggregation.

    Alerts are keyed by severity.
    """
    alerts_output = _build_alerts_output(
        schemas.WEB_ALERTS_TOPIC, rules, F.col("severity")
    )
    dimensions = traffic.stats_dimensions() | web_rules.alert_dimensions(rules)
    return _build_arrival_window_service(
        job,
        "web-monitor",
        dimensions,
        (alerts_output, _build_stats_output(rules)),
        rules,
    )


def log_alerts(job: StreamJob, rules: WebRules = WEB_RULES) -> WindowedService:
    """Build a service that evaluates the five web rules on log lines in event-time windows.

    Invalid lines are written to ``rejected``.
    """
    dimensions = web_rules.alert_dimensions(rules)

    def prepare(lines_df: DataFrame) -> DataFrame:
        reject_col = build_reject_column(
            access_logs.rejection_reason(), "log_file", "line_no", "line"
        )
        dimension_cols = (column.alias(name) for name, column in dimensions.items())
        return access_logs.parse_log_lines(lines_df).select(
            *build_window_columns("event_time", rules.window_seconds, reject_col),
            *dimension_cols,
        )

    def aggregate(df: DataFrame) -> DataFrame:
        return traffic.tally_items(df, dimensions)

    outputs = (_build_alerts_output("alerts", rules),)
    return WindowedService(
        job, "log-alerts", prepare, aggregate, outputs, slack_seconds=TOLERANCE_SECONDS
    )


def event_time_counts(
    job: StreamJob,
    tolerance_seconds: int = TOLERANCE_SECONDS,
    window_seconds: int = WINDOW_SECONDS,
) -> WindowedService:
    """Build a service that counts on-time requests per event-time window.

    All other rows are written to ``set_aside`` with a rejection reason.
    """

    def prepare(requests_df: DataFrame) -> DataFrame:
        validated_df = validate_event_time(requests_df, tolerance_seconds)
        reject_col = build_reject_column(
            F.col("reason"), *requests_df.columns, "event_time"
        )
        return validated_df.select(
            *build_window_columns("event_time", window_seconds, reject_col),
            "ip",
            is_http_error().alias("failed"),
        )

    def aggregate_by_ip(df: DataFrame) -> DataFrame:
        agg_exprs = F.count("*").alias("requests"), F.count_if("failed").alias("errors")
        return df.groupBy(CLOCK, "window_start", "ip").agg(*agg_exprs)

    def aggregate_by_window(closed_df: DataFrame) -> DataFrame:
        return closed_df.groupBy(*window_bounds(window_seconds)).agg(
            F.sum("requests").alias("requests_total"),
            F.count("*").alias("unique_ips"),
            F.sum("errors").alias("http_errors"),
        )

    output = OutputSpec(
        "windows",
        f"{schemas.WINDOW_FIELDS}, requests_total long, unique_ips long, http_errors long",
        aggregate_by_window,
    )
    return WindowedService(
        job,
        "event-time",
        prepare,
        aggregate_by_ip,
        (output,),
        slack_seconds=tolerance_seconds,
        rejects="set_aside",
    )


def sessions(job: StreamJob, idle_seconds: int = 30 * MINUTE) -> WindowedService:
    """Build a service that sessionizes requests by IP and stores each session when it closes."""

    def prepare(requests_df: DataFrame) -> DataFrame:
        due_col = F.col("event_time").alias(DUE)
        is_error = is_http_error().alias("failed")
        return timestamped_requests(requests_df).select(
            "ip", "event_time", due_col, is_error, "bytes"
        )

    def aggregate(requests_df: DataFrame) -> DataFrame:
        return requests_df.groupBy(
            "ip", F.session_window(CLOCK, f"{idle_seconds} seconds")
        ).agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            F.count("*").alias("requests"),
            F.count_if("failed").alias("http_errors"),
            saturating_sum("bytes").alias("bytes_total"),
        )

    output = OutputSpec(
        "sessions", _SESSION_SCHEMA, lambda closed_df: closed_df.drop("session_window")
    )
    timing_options = {
        "session_seconds": idle_seconds,
        "slack_seconds": TOLERANCE_SECONDS,
    }
    return WindowedService(
        job,
        "sessions",
        prepare,
        aggregate,
        (output,),
        unit=("ip",),
        unit_is_time=False,
        **timing_options,
    )


def start_log_shipper(
    lines_df: DataFrame, job: StreamJob, topic: str = schemas.WEB_REQUESTS_TOPIC
) -> list[StreamingQuery]:
    """Publish the requests in each new log file to a topic, keyed by IP. Malformed lines are written to ``rejected``.

    Sent and skipped counts are logged for each batch, and their running totals are stored in the job as ``shipped``.
    """
    spark = lines_df.sparkSession
    is_accepted = F.col("accepted")
    staging_path = make_scratch_path(spark)

    def publish_batch(batch_df: DataFrame, batch: int) -> None:
        staged_df, (sent_count, skipped_count) = stage_batch(
            spark,
            batch_df,
            staging_path,
            F.count_if(is_accepted),
            F.count_if(~is_accepted),
        )
        job.publish(topic, access_logs.accepted_requests(staged_df), F.col("ip"), batch)
        if skipped_count:
            write_batch_idempotently(
                access_logs.rejected_lines(staged_df.filter(~is_accepted)),
                job.path(f"rejected/batch={batch}"),
            )
        job.add_counts(
            spark, SHIPPED, batch, {"sent": sent_count, "skipped": skipped_count}
        )
        log.info("Sent %d requests and skipped %d lines", sent_count, skipped_count)

    # The raw text is only needed for rejected lines.
    parsed_df = access_logs.parse_log_lines(lines_df).withColumn(
        "line", F.when(~is_accepted, F.col("line"))
    )
    return [job.start("shipper", parsed_df, publish_batch)]


def _build_arrival_window_service(
    job: StreamJob,
    name: str,
    dimensions: Mapping[str, Column],
    outputs: tuple[OutputSpec, ...],
    rules: WebRules,
) -> WindowedService:
    def prepare(requests_df: DataFrame) -> DataFrame:
        reject_col = build_reject_column(
            F.when(~has_required_fields(), MISSING_FIELD), *requests_df.columns
        )
        dimension_cols = (
            column.alias(dimension) for dimension, column in dimensions.items()
        )
        return requests_df.select(
            *build_window_columns("received_at", rules.window_seconds, reject_col),
            *dimension_cols,
            "bytes",
            ARRIVAL,
        )

    def aggregate(df: DataFrame) -> DataFrame:
        return traffic.tally_items(df, dimensions)

    return WindowedService(job, name, prepare, aggregate, outputs, keeps_arrivals=True)


def _build_stats_output(rules: WebRules) -> OutputSpec:
    def compute_stats(closed_df: DataFrame) -> DataFrame:
        return traffic.web_stats_from_tallies(closed_df, rules)

    return OutputSpec(
        schemas.WEB_STATS_TOPIC,
        schemas.WEB_STATS,
        compute_stats,
        F.unix_seconds("window_start"),
    )


def _build_alerts_output(
    name: str, rules: WebRules, key: Column | None = None
) -> OutputSpec:
    return OutputSpec(
        name,
        schemas.WEB_ALERT,
        lambda closed_df: web_rules.web_alerts_from_tallies(closed_df, rules),
        key,
    )
