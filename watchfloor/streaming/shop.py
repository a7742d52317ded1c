"""Streaming services for the click feed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from watchfloor.operators import clicks
from watchfloor.settings import WINDOW_SECONDS
from watchfloor.sources.keyed import KeyedTable
from watchfloor.sources.schemas import CLICK_STATS, CLICK_STATS_TOPIC
from watchfloor.sources.tables import BatchTable
from watchfloor.sources.workspace import run_in_parallel
from watchfloor.streaming.job import (
    ROCKSDB_STATE_STORE_CONF,
    StreamJob,
    with_batch_staging,
)
from watchfloor.streaming.windows import (
    ARRIVAL,
    OutputSpec,
    WindowedService,
    build_window_columns,
    build_reject_column,
)

# The latest update takes precedence, with ties broken by the highest offset.
_VERSION_COLUMNS = ("revised_at", "msg_offset")


@dataclass(frozen=True)
class ClickStatsTables:
    """Stored click statistics: one table keyed by window, one by window and action."""

    folder: str

    @property
    def windows(self) -> KeyedTable:
        """The table of totals per window."""
        schema = (
            "window_start timestamp, window_end timestamp, events_total bigint, unique_users bigint, "
            "revenue decimal(18,2), revised_at timestamp, msg_offset bigint"
        )
        return KeyedTable(
            f"{self.folder}/click_windows",
            schema,
            keys=("window_start",),
            version=_VERSION_COLUMNS,
        )

    @property
    def actions(self) -> KeyedTable:
        """The table of click counts per window and action."""
        schema = "window_start timestamp, action string, action_count bigint, revised_at timestamp, msg_offset bigint"
        return KeyedTable(
            f"{self.folder}/click_actions",
            schema,
            keys=("window_start", "action"),
            version=_VERSION_COLUMNS,
        )

    def upsert(self, stats_df: DataFrame) -> None:
        """Upsert window statistics versioned by ``revised_at``. Actions missing from an update keep their rows."""
        run_in_parallel(
            stats_df.sparkSession,
            lambda: self.windows.upsert(stats_df.drop("by_action")),
            lambda: self.actions.upsert(
                clicks.explode_action_counts(
                    stats_df, *set(_VERSION_COLUMNS) & set(stats_df.columns)
                )
            ),
        )

    def sales_report(self, spark: SparkSession) -> DataFrame:
        """Build the sales report from the stored tables. Fails if they are missing."""
        return clicks.sales_report(self.windows.read(spark), self.actions.read(spark))


def click_stats(
    job: StreamJob, window_seconds: int = WINDOW_SECONDS
) -> WindowedService:
    """Build a service that publishes click statistics per arrival window, keyed by window start.

    Invalid messages are written to ``rejected``.
    """

    def prepare(messages_df: DataFrame) -> DataFrame:
        window_cols = build_window_columns(
            "received_at",
            window_seconds,
            build_reject_column(F.col("reason"), *messages_df.columns),
        )
        return clicks.validate_clicks(messages_df).select(
            *window_cols, "user_name", "action", "price", ARRIVAL
        )

    def compute_stats(closed_df: DataFrame) -> DataFrame:
        return clicks.click_stats_from_counts(closed_df, window_seconds)

    output = OutputSpec(
        CLICK_STATS_TOPIC, CLICK_STATS, compute_stats, F.unix_seconds("window_start")
    )
    return WindowedService(
        job, "click-stats", prepare, clicks.tally_clicks, (output,), keeps_arrivals=True
    )


def start_stats_upsert(
    updates_df: DataFrame, job: StreamJob, tables: ClickStatsTables
) -> list[StreamingQuery]:
    """Start a query that upserts window statistics into both tables, keeping the latest ``revised_at`` per key."""
    spark = updates_df.sparkSession
    tables.windows.create(spark)
    tables.actions.create(spark)
    return [
        job.start(
            "upsert",
            updates_df,
            with_batch_staging(spark, lambda stats_df, _: tables.upsert(stats_df)),
        )
    ]


def start_click_dedup(messages_df: DataFrame, job: StreamJob) -> list[StreamingQuery]:
    """Deduplicate clicks, keeping the earliest delivery regardless of read order or the time between duplicates.

    This guarantee requires one small state entry per click for the lifetime of the job, so the state is kept on disk.
    """
    deduplicated_df = clicks.deduplicate_clicks(clicks.decode_clicks(messages_df))
    return [
        job.start(
            "dedup",
            deduplicated_df,
            _get_deduplicated_clicks_table(job).write,
            ROCKSDB_STATE_STORE_CONF,
            mode="update",
        )
    ]


def read_deduplicated_clicks(spark: SparkSession, job: StreamJob) -> DataFrame:
    """Read the deduplicated clicks that ``start_click_dedup`` has written so far."""
    deduplicated_df = _get_deduplicated_clicks_table(job).read_current(
        spark, "click_key"
    )
    return deduplicated_df.select(
        "msg_partition",
        "msg_offset",
        "click_key.event_id",
        "user_name",
        "action",
        "price",
        "event_time",
    )


def _get_deduplicated_clicks_table(job: StreamJob) -> BatchTable:
    return job.table(
        "clicks",
        "click_key struct<event_id: string, position: struct<msg_partition: int, msg_offset: bigint>>, "
        "received_at timestamp, msg_partition int, msg_offset bigint, user_name string, action string, "
        "price decimal(18,2), event_time timestamp",
    )
