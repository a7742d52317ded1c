"""Shared streaming job utilities: job directory, window-close markers, micro-batch metadata and restartable sinks."""

import math
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from threading import Event, RLock

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from watchfloor.sources import folders
from watchfloor.sources.tables import (
    BatchTable,
    build_file_stream_reader,
    get_load_name,
)
from watchfloor.sources.topics import (
    EARLIEST,
    FolderTopics,
    Subscription,
    Topics,
    publish,
)
from watchfloor.sources.workspace import (
    make_shared_path,
    is_on_cluster,
    make_scratch_path,
)

BatchHandler = Callable[[DataFrame, int], None]
SparkSettings = Mapping[str, str]

ALLOWED_LATENESS_SECONDS = 30
END_OF_FEED = 2**62
# Merge sessions locally before the shuffle, so a hot key contributes only a few rows per task.
LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}
# Use RocksDB for state that may not fit in the executor heap.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# A plain rename is atomic on a mounted disk, and Spark's default manager spawns several shell processes per file.
_CHECKPOINT_FILE_MANAGER_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
_SPARK_CONF_LOCK = RLock()


@dataclass(frozen=True)
class StreamJob:
    """A job's checkpoint and output location and its window-closing policy. Reusing a folder resumes the job.

    A window closes once every feed's arrival time is ``lateness_seconds`` past the window end, or explicitly through
    ``close_until`` or ``close_all``. If the lateness is None, windows only close explicitly. Sender timestamps never
    close a window, so one forged timestamp cannot make all other traffic late.

    Without ``trigger_seconds``, the job processes the available data and stops. Messages are published to ``broker``
    if set, otherwise to topic directories under the job directory.
    """

    folder: str
    lateness_seconds: int | None = ALLOWED_LATENESS_SECONDS
    trigger_seconds: int | None = None
    broker: Topics | None = None

    @classmethod
    def one_off(cls, spark: SparkSession, folder: str | None = None) -> "StreamJob":
        """Create a job for input that is currently complete, in a new directory by default."""
        return cls(folder or make_shared_path(spark, "stream"), lateness_seconds=None)

    @property
    def topics(self) -> Topics:
        """The topic backend that the job publishes to."""
        return self.broker or FolderTopics(f"{self.folder}/topics")

    def path(self, name: str) -> str:
        """Return a path under the job directory."""
        return f"{self.folder}/{name}"

    def table(self, name: str, schema: str) -> BatchTable:
        """Return the job's output table with the given name."""
        return BatchTable(self.path(name), schema)

    def batch_name(self, batch: int) -> str:
        """Return a micro-batch name that is unique across jobs sharing a topic or store."""
        return f"{get_load_name(self.folder)}-{batch}"

    def publish(self, topic: str, df: DataFrame, key: Column, batch: int) -> None:
        """Publish a micro-batch as keyed JSON."""
        publish(self.topics, topic, df, key, self.batch_name(batch))

    def follow(
        self,
        spark: SparkSession,
        *topics: str,
        start: str = EARLIEST,
        limit: int | None = None,
    ) -> DataFrame:
        """Read the topics as one stream from the job's original start position. See ``Subscription`` for options."""
        return self.topics.follow(
            spark, *topics, subscription=Subscription(start, limit, self.path("starts"))
        )

    def close_until(self, spark: SparkSession, cutoff: datetime) -> None:
        """Mark the feeds as complete up to ``cutoff``, whether or not the job is running.

        Rows in the micro-batch that reads the marker still count as on time. A feed with a batch size limit should
        therefore catch up before this is called.
        """
        self._mark(spark, math.floor(cutoff.timestamp()))

    def close_all(self, spark: SparkSession) -> None:
        """Close all known windows in the next micro-batch. Later windows can still open afterwards."""
        self._mark(spark, END_OF_FEED)

    def marks(self, spark: SparkSession) -> DataFrame:
        """Return a stream with the epoch ``second`` of each window-close marker."""
        folders.create(spark, self.path("marks"))
        return (
            build_file_stream_reader(spark)
            .schema("second bigint")
            .json(self.path("marks"))
        )

    def write_note(
        self, spark: SparkSession, name: str, batch: int, metadata: dict
    ) -> None:
        """Write a micro-batch's metadata, unless an earlier attempt already wrote it."""
        if not folders.exists(spark, path := self.path(f"notes/{name}/{batch}")):
            folders.write_json(spark, path, metadata)

    def read_note(self, spark: SparkSession, name: str, batch: int) -> dict:
        """Return a micro-batch's metadata, or an empty dict for a negative batch ID."""
        return (
            folders.read_json(spark, self.path(f"notes/{name}/{batch}"))
            if batch >= 0
            else {}
        )

    def last_noted(self, spark: SparkSession, name: str) -> int:
        """Return the ID of the latest micro-batch with metadata, or -1 if there is none."""
        return folders.get_max_file_number(spark, self.path(f"notes/{name}"))

    def add_counts(
        self, spark: SparkSession, name: str, batch: int, counts: Mapping[str, int]
    ) -> None:
        """Add a micro-batch's counts to the running totals and store the result as its metadata."""
        previous_totals = self.read_note(spark, name, batch - 1)
        self.write_note(
            spark,
            name,
            batch,
            {key: previous_totals.get(key, 0) + count for key, count in counts.items()},
        )

    def counts(self, spark: SparkSession, name: str) -> dict[str, int]:
        """Return the cumulative counts across all runs of the job."""
        return self.read_note(spark, name, self.last_noted(spark, name))

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        handler: BatchHandler,
        settings: SparkSettings | None = None,
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``handler(batch_df, batch)`` per micro-batch, including replays after a failure.

        The handler must read all rows exactly once. Wrap any handler that does not in ``with_batch_staging``.
        """
        with self._configured(stream_df.sparkSession, settings):
            return (
                self._writer(name, stream_df)
                .outputMode(mode)
                .foreachBatch(handler)
                .start()
            )

    def append(self, name: str, stream_df: DataFrame) -> StreamingQuery:
        """Start a query that appends each row exactly once to the Parquet table ``<folder>/<name>``."""
        with self._configured(stream_df.sparkSession):
            return self._writer(name, stream_df).start(self.path(name), "parquet")

    @contextmanager
    def _configured(
        self, spark: SparkSession, settings: SparkSettings | None = None
    ) -> Iterator[None]:
        """Temporarily apply settings that are unset in the session. A query keeps the settings it started with."""
        defaults = dict(settings or {})
        if not is_on_cluster(spark):
            # Each shuffle partition has its own state store, and Spark's default of 200 is too many for one machine.
            defaults["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        if folders.is_local(spark, self.folder):
            defaults |= _CHECKPOINT_FILE_MANAGER_CONF
        with _SPARK_CONF_LOCK:
            missing_keys = [
                key for key in defaults if spark.conf.get(key, None) is None
            ]
            try:
                for key in missing_keys:
                    spark.conf.set(key, defaults[key])
                yield
            finally:
                for key in missing_keys:
                    spark.conf.unset(key)

    def _mark(self, spark: SparkSession, epoch_second: int) -> None:
        folders.write_json(
            spark, self.path(f"marks/{uuid.uuid4().hex}.json"), {"second": epoch_second}
        )

    def _writer(self, name: str, stream_df: DataFrame) -> DataStreamWriter:
        writer = stream_df.writeStream.option(
            "checkpointLocation", self.path(f"checkpoints/{name}")
        )
        if self.trigger_seconds is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=f"{self.trigger_seconds} seconds")


def stage_batch(
    spark: SparkSession, batch_df: DataFrame, staging_path: str, *agg_exprs: Column
) -> tuple[DataFrame, tuple]:
    """Overwrite this run's staging directory with a micro-batch, computing the aggregates in the same pass.

    The staged copy is read through ``spark``, which has adaptive query execution, unlike the stream's own session.
    """
    observation = Observation()
    batch_df.observe(observation, F.struct(*agg_exprs).alias("measures")).write.mode(
        "overwrite"
    ).parquet(staging_path)
    return spark.read.schema(batch_df.schema).parquet(staging_path), tuple(
        observation.get["measures"]
    )


def with_batch_staging(spark: SparkSession, handler: BatchHandler) -> BatchHandler:
    """Wrap a handler so it receives a staged copy of each non-empty micro-batch, which it can read repeatedly.

    Caching is not enough: a second branch of the same plan misses the cache and reruns the stateful operators.
    """
    staging_path = make_scratch_path(spark)

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        staged_df, (row_count,) = stage_batch(
            spark, batch_df, staging_path, F.count("*")
        )
        if row_count:
            handler(staged_df, batch)

    return process_batch


def run_until_terminated(
    queries: Sequence[StreamingQuery],
    stop_event: Event | None = None,
    on_idle: Callable[[], None] | None = None,
) -> None:
    """Run a job's queries until all terminate, one fails or ``stop_event`` is set.

    ``on_idle`` is called whenever all active queries have polled for new input and found none.
    """
    try:
        active_queries = list(queries)
        while active_queries and not (stop_event and stop_event.is_set()):
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
            if on_idle and active_queries and all(map(_is_idle, active_queries)):
                on_idle()
    finally:
        for query in queries:
            query.stop()


def _is_idle(query: StreamingQuery) -> bool:
    status = query.status
    return status["message"].startswith("Waiting") and not status["isDataAvailable"]
