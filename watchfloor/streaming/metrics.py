"""Streaming services for metric samples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.text import format_map
from watchfloor.functions.times import MINUTE
from watchfloor.operators import metrics
from watchfloor.streaming.job import StreamJob
from watchfloor.streaming.windows import CLOCK, DUE, OutputSpec, WindowedService

SILENCE_TIMEOUT_SECONDS = MINUTE


def samples_to_feed(samples_df: DataFrame) -> DataFrame:
    """Convert samples to a feed. The scraper assigns ``ts`` itself, so it also serves as the arrival time."""
    return samples_df.withColumn("received_at", F.col("ts"))


def build_silence_alarm_service(
    job: StreamJob, timeout_seconds: int = SILENCE_TIMEOUT_SECONDS
) -> WindowedService:
    """Build a service that stores the just-ended session of samples as an alarm whenever a series stops reporting.

    The state holds one entry per open session. ``metrics.silences`` derives the gaps between sessions from the output.
    """

    def prepare(samples_df: DataFrame) -> DataFrame:
        labels = format_map("labels").alias("labels")
        return metrics.filter_finite_samples(samples_df).select(
            "metric", labels, "ts", F.col("ts").alias(DUE)
        )

    def aggregate(samples_df: DataFrame) -> DataFrame:
        sessions = samples_df.groupBy(
            *metrics.SERIES_KEY, F.session_window(CLOCK, f"{timeout_seconds} seconds")
        )
        return sessions.agg(
            F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen")
        )

    schema = "metric string, labels string, first_seen timestamp, last_seen timestamp"
    outputs = (
        OutputSpec(
            "alarms", schema, lambda closed_df: closed_df.drop("session_window")
        ),
    )
    return WindowedService(
        job,
        "silences",
        prepare,
        aggregate,
        outputs,
        metrics.SERIES_KEY,
        unit_is_time=False,
        session_seconds=timeout_seconds,
    )
