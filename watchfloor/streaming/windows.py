"""Windowed streaming services with bounded state and no data loss on out-of-order input.

Each service runs two streaming queries. The stateless *ingest* query parses each micro-batch once, routes rejected
and late rows to side tables, and writes the rest to files ordered by due time. The *aggregation* query reads those
files a few at a time into a watermarked aggregation, which emits each window once and then evicts its state. A backlog
of any size is therefore processed in order, and no row reaches the aggregation behind its watermark.
"""

import logging
import math
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from watchfloor.functions.times import DAY, period_start, add_seconds
from watchfloor.operators.rows import union_all
from watchfloor.sources import folders
from watchfloor.sources.tables import (
    build_file_stream_reader,
    create_empty_df,
    write_batch_idempotently,
)
from watchfloor.sources.topics import replay_topic
from watchfloor.sources.workspace import run_in_parallel, materialize, make_scratch_path
from watchfloor.streaming.job import (
    END_OF_FEED,
    LOCAL_SESSION_MERGE_CONF,
    BatchHandler,
    StreamJob,
    stage_batch,
    run_until_terminated,
    with_batch_staging,
)

log = logging.getLogger(__name__)

DUE = "due"
CLOCK = "clock"
REJECT = "reject"
ARRIVAL = "received_at"
PROVISIONAL, REVISED = "provisional", "revised"
# Approximate maximum rows per file. Each aggregation micro-batch reads one file per core.
ROWS_PER_FILE_SETTING = "spark.watchfloor.stream.rowsPerFile"
ROWS_PER_FILE = 250_000

_MIN_ROWS_PER_FILE = 10_000
# Spark's watermark starts at the epoch, so the clock column is shifted forward until even year 1 falls after it.
_CLOCK_OFFSET_SECONDS = 2_000 * 366 * DAY
# A watermark delay long enough that no data row can close a window, regardless of its timestamp.
_FAR_FUTURE_SECONDS = 20_000 * 366 * DAY
_MIN_EPOCH_SECONDS = -_CLOCK_OFFSET_SECONDS
# Signal ID for close markers. Arrival signals use their feed's zero-based index.
_MARKS = -1


@dataclass(frozen=True)
class OutputSpec:
    """An output derived from finalized aggregates, written to a topic if ``key`` is set, otherwise to a job table."""

    name: str
    schema: str
    derive: Callable[[DataFrame], DataFrame]
    key: Column | None = None


@dataclass(frozen=True)
class IngestProgress:
    """Ingest progress after a micro-batch, in epoch seconds, with the cumulative count of late rows."""

    columns: str = ""
    arrivals: list[int | None] = field(default_factory=list)
    closed_until: int = _MIN_EPOCH_SECONDS
    open_until: int = _MIN_EPOCH_SECONDS
    late: int = 0


@dataclass(frozen=True)
class WindowedService:
    """A streaming aggregation and its derived outputs.

    ``prepare`` transforms the feeds into rows with either a ``due`` timestamp, such as the window end, or a ``reject``
    struct for the ``rejects`` table. ``condense`` optionally pre-aggregates each batch. ``tally`` aggregates batch or
    streaming rows, grouping by ``clock`` and other keys, or by session windows on it with a ``session_seconds`` gap.
    ``slack_seconds`` extends the job's allowed lateness for due times set by producers. Set ``keeps_arrivals`` if
    ``prepare`` preserves every row of a single feed along with ``received_at``, to avoid reading the feed again for
    arrival times.

    Each output record depends only on rows that share its grouping key, the ``unit`` columns. A row that arrives after
    its due time has been closed goes to the ``<name>-late`` table, and its group is recomputed. For time-based groups,
    the correction is published immediately to the ``revised`` outputs. ``result`` always includes it.
    """

    job: StreamJob
    name: str
    prepare: Callable[..., DataFrame]
    tally: Callable[[DataFrame], DataFrame]
    outputs: tuple[OutputSpec, ...]
    unit: tuple[str, ...] = ("window_start",)
    unit_is_time: bool = True
    session_seconds: int = 0
    slack_seconds: int = 0
    rejects: str = "rejected"
    condense: Callable[[DataFrame], DataFrame] | None = None
    on_close: BatchHandler | None = None
    keeps_arrivals: bool = False

    def start(self, *feeds: DataFrame) -> list[StreamingQuery]:
        """Start the ingest and aggregation queries. An available-now job runs them sequentially."""
        spark = feeds[0].sparkSession
        prepared_df = self.prepare(*feeds)
        if REJECT not in prepared_df.columns:
            prepared_df = prepared_df.withColumn(
                REJECT, F.lit(None).cast("struct<reason: string>")
            )
        signal_dfs = [self.job.marks(spark).selectExpr(f"{_MARKS} AS signal", "second")]
        track_arrivals = F.lit(self.job.lateness_seconds is not None)
        arrival_seconds = F.unix_seconds(ARRIVAL)
        if self.keeps_arrivals:
            prepared_df = prepared_df.withColumn(
                "second", F.when(track_arrivals, arrival_seconds)
            ).drop(ARRIVAL)
        else:
            # A checkpoint fixes the number of sources, so filter unneeded arrival streams instead of omitting them.
            for feed_index, feed in enumerate(feeds):
                signal_dfs.append(
                    feed.filter(track_arrivals).select(
                        F.lit(feed_index).alias("signal"),
                        arrival_seconds.alias("second"),
                    )
                )
        schema = _get_schema_ddl(prepared_df.drop(REJECT, "second"))
        if self.condense:
            schema = _get_schema_ddl(self.condense(create_empty_df(spark, schema)))
        scratch_path = make_scratch_path(spark)

        def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._admit(spark, batch_df, batch_id, schema, len(feeds), scratch_path)

        ingest_query = self.job.start(
            f"{self.name}-intake", union_all([prepared_df, *signal_dfs]), ingest_batch
        )
        if self.job.trigger_seconds is None:
            ingest_query.awaitTermination()

        folders.create(spark, self._admitted_path)
        reader = build_file_stream_reader(
            spark, spark.sparkContext.defaultParallelism
        ).option("maxCachedFiles", 0)
        admitted_df = reader.schema(f"{schema}, complete bigint").parquet(
            self._admitted_path, recursiveFileLookup=True
        )
        on_close = with_batch_staging(spark, self.on_close or self._emit)
        return [
            ingest_query,
            self.job.start(
                self.name,
                self.tally(_with_heartbeat_watermark(admitted_df)),
                on_close,
                LOCAL_SESSION_MERGE_CONF,
            ),
        ]

    def replay(self, *feeds: DataFrame) -> DataFrame:
        """Process bounded feeds, flush any remaining open windows, and return the first output."""
        self.job.close_all(feeds[0].sparkSession)
        run_until_terminated(self.start(*feeds))
        return self.result(feeds[0].sparkSession)

    def emit_open(self, spark: SparkSession) -> None:
        """Publish open windows to the ``provisional`` outputs after the service has stopped.

        State is unchanged, so a restart continues aggregating those windows.
        """
        batch_id, progress = self._progress(spark)
        if self.unit_is_time and progress.open_until > progress.closed_until:
            open_df = self._rows(spark, progress, progress.closed_until + 1)
            self._emit(self._tallied(open_df), batch_id, PROVISIONAL)

    def published(
        self, spark: SparkSession, output_index: int = 0, kind: str | None = None
    ) -> DataFrame:
        """Return an output's final records so far, or its ``provisional`` or ``revised`` records if ``kind`` is set."""
        name = self.outputs[output_index].name
        schema = self.outputs[output_index].schema
        if kind:
            name = f"{name}-{kind}"
            schema = f"{schema}, {kind} boolean"
        if self.outputs[output_index].key is None:
            return self.job.table(name, schema).read(spark)
        return replay_topic(spark, self.job.topics, name, schema)

    def result(self, spark: SparkSession, output_index: int = 0) -> DataFrame:
        """Return an output's full result, including late rows and open windows. The service must have caught up."""
        progress = self._progress(spark)[1]
        published_df = self.published(spark, output_index)
        if not progress.late and progress.open_until <= progress.closed_until:
            return published_df
        group_keys = list(self.unit)
        min_open_due = progress.closed_until + 1 - self.session_seconds
        pending_df = self.late_rows(spark).unionByName(
            self._rows(spark, progress, min_open_due)
        )
        recomputed_df = self.outputs[output_index].derive(
            self._tallied(self._rows_like(pending_df, progress))
        )
        finalized_df = published_df.join(
            pending_df.select(group_keys).distinct(), group_keys, "left_anti"
        )
        return finalized_df.select(published_df.columns).union(
            recomputed_df.select(published_df.columns)
        )

    def late_rows(self, spark: SparkSession) -> DataFrame:
        """Return the prepared rows that arrived after their due time had been closed."""
        return self.job.table(
            f"{self.name}-late", self._progress(spark)[1].columns
        ).read(spark)

    @property
    def _admitted_path(self) -> str:
        return self.job.path(f"{self.name}-admitted")

    def _progress(self, spark: SparkSession) -> tuple[int, IngestProgress]:
        batch_id = self.job.last_noted(spark, self.name)
        return batch_id, IngestProgress(
            **self.job.read_note(spark, self.name, batch_id)
        )

    def _admit(
        self,
        spark: SparkSession,
        batch_df: DataFrame,
        batch_id: int,
        schema: str,
        num_feeds: int,
        scratch_path: str,
    ) -> None:
        """Process one ingest micro-batch. Every step is safe to retry after a failure."""
        previous_progress = IngestProgress(
            **self.job.read_note(spark, self.name, batch_id - 1)
        )
        is_late = _is_due_by(previous_progress.closed_until)
        due_seconds = _ceil_due_seconds()
        observation = Observation()
        # Prepared rows that carry their own arrival time are attributed to feed 0, the only feed in that case.
        signal_id = F.coalesce("signal", F.lit(0))
        signal_max_exprs = (
            F.max(F.when(signal_id == feed_index, F.col("second")))
            for feed_index in range(_MARKS, num_feeds)
        )
        batch_df = batch_df.observe(
            observation,
            F.count(REJECT).alias("rejected"),
            F.array(*signal_max_exprs).alias("signals"),
        )
        metric_exprs = (
            F.count_if(~is_late),
            F.count_if(is_late),
            F.min(F.when(~is_late, due_seconds)),
            F.max(due_seconds),
        )
        staged_df, metrics = stage_batch(
            spark,
            batch_df.filter("signal IS NULL").drop("signal", "second"),
            f"{scratch_path}/all",
            *metric_exprs,
        )
        valid_df = staged_df.filter(F.isnull(REJECT)).drop(REJECT)
        if self.condense:
            valid_df, metrics = stage_batch(
                spark,
                self.condense(valid_df),
                f"{scratch_path}/condensed",
                *metric_exprs,
            )

        admitted_count, late_count, min_due, max_due = metrics
        progress = self._advanced(
            replace(
                previous_progress,
                columns=schema,
                late=previous_progress.late + late_count,
            ),
            max_due,
            *observation.get["signals"],
        )
        write_tasks = []
        if admitted_count or previous_progress.closed_until < min(
            progress.closed_until, progress.open_until
        ):
            batch_dir = f"{batch_id}_{min_due or 0}_{max_due or 0}"
            write_tasks.append(
                lambda: self._hand_over(
                    valid_df.filter(~is_late),
                    admitted_count,
                    progress.closed_until,
                    batch_dir,
                )
            )
        if observation.get["rejected"]:
            rejected_df = staged_df.dropna(subset=REJECT).select(f"{REJECT}.*")
            write_tasks.append(
                lambda: write_batch_idempotently(
                    rejected_df, self.job.path(f"{self.rejects}/batch={batch_id}")
                )
            )
        if write_tasks:
            run_in_parallel(spark, *write_tasks)
        if late_count:
            self._revise(valid_df.filter(is_late), late_count, batch_id, progress)
        self.job.write_note(spark, self.name, batch_id, asdict(progress))

    def _advanced(
        self,
        progress: IngestProgress,
        max_due: int | None,
        close_marker: int | None,
        *latest_arrivals: int | None,
    ) -> IngestProgress:
        """Return progress updated with a batch's maximum due time, highest close marker and latest arrival per feed."""
        arrivals = [
            _max_or_none(*feed_arrivals)
            for feed_arrivals in zip_longest(latest_arrivals, progress.arrivals)
        ]
        open_until = _max_or_none(
            progress.open_until,
            None if max_due is None else max_due + self.session_seconds,
        )
        cutoffs = [progress.closed_until]
        if None not in (*arrivals, self.job.lateness_seconds):
            cutoffs.append(
                min(arrivals) - self.job.lateness_seconds - self.slack_seconds
            )
        if close_marker is not None:
            cutoffs.append(
                open_until
                if close_marker == END_OF_FEED
                else close_marker - self.slack_seconds
            )
        return replace(
            progress,
            arrivals=arrivals,
            closed_until=max(cutoffs),
            open_until=open_until,
        )

    def _hand_over(
        self, df: DataFrame, row_count: int, closed_until: int, batch_dir: str
    ) -> None:
        """Write ordered files for the aggregation, tagging each row with the time up to which input is ``complete``."""
        spark = df.sparkSession
        staging_path = f"{self._admitted_path}/_unsent/{batch_dir}"
        min_files = math.ceil(
            row_count / int(spark.conf.get(ROWS_PER_FILE_SETTING, str(ROWS_PER_FILE)))
        )
        num_files = max(
            min_files,
            min(spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_FILE),
            1,
        )
        cutoff = F.lit(closed_until).cast("long")
        tagged_df = df.withColumn("complete", F.least(F.unix_seconds(DUE) - 1, cutoff))
        output_df = union_all(
            [
                tagged_df,
                spark.range(1, numPartitions=1).select(cutoff.alias("complete")),
            ]
        )
        # The row ID breaks ties so that a skewed window can span several files, even if its rows are identical.
        write_batch_idempotently(
            output_df.repartitionByRange(
                num_files, F.asc_nulls_last(DUE), F.monotonically_increasing_id()
            ),
            staging_path,
        )

        # Touch the files in order, because Spark's file source reads the oldest files first.
        for file_path in sorted(
            folders.glob_paths(spark, f"{folders.escape_glob(staging_path)}/part-*")
        ):
            folders.touch(spark, file_path)
            folders.rename(
                spark,
                file_path,
                f"{self._admitted_path}/{batch_dir}/{folders.name_of(file_path)}",
            )

    def _revise(
        self,
        late_df: DataFrame,
        late_count: int,
        batch_id: int,
        progress: IngestProgress,
    ) -> None:
        log.warning(
            "%d rows came after their time had been closed, and went to %s-late",
            late_count,
            self.name,
        )
        self.job.table(f"{self.name}-late", progress.columns).write(late_df, batch_id)
        if self.unit_is_time:
            self._emit(
                self._tallied(self._rows_like(late_df, progress)), batch_id, REVISED
            )

    def _rows(
        self,
        spark: SparkSession,
        progress: IngestProgress,
        min_due: int = _MIN_EPOCH_SECONDS,
        max_due: int = _FAR_FUTURE_SECONDS,
    ) -> DataFrame:
        """Read admitted and late rows due in an inclusive range of epoch seconds, pruning batches outside it."""
        batch_paths = folders.glob_paths(
            spark, f"{folders.escape_glob(self._admitted_path)}/[0-9]*"
        )
        due_ranges = {
            path: [int(bound) for bound in path.rsplit("_", 2)[1:]]
            for path in batch_paths
        }
        df = self.job.table(f"{self.name}-late", progress.columns).read(spark)
        if overlapping_paths := [
            path
            for path, (batch_min, batch_max) in due_ranges.items()
            if batch_min <= max_due and batch_max >= min_due
        ]:
            df = df.union(
                spark.read.schema(progress.columns).parquet(
                    *map(folders.escape_glob, overlapping_paths)
                )
            )
        return df.filter(~_is_due_by(min_due - 1) & _is_due_by(max_due))

    def _rows_like(self, df: DataFrame, progress: IngestProgress) -> DataFrame:
        """Return all admitted and late rows that share a grouping key with a row in ``df``."""
        due_range = (
            df.agg(F.min(_ceil_due_seconds()), F.max(_ceil_due_seconds())).first()
            if self.unit_is_time
            else ()
        )
        keys_df = materialize(df.select(*self.unit).distinct())
        return self._rows(df.sparkSession, progress, *due_range).join(
            keys_df, list(self.unit), "left_semi"
        )

    def _tallied(self, df: DataFrame) -> DataFrame:
        return materialize(self.tally(_with_clock_column(df)))

    def _emit(
        self, aggregated_df: DataFrame, batch_id: int, kind: str | None = None
    ) -> None:
        def write_output(output: OutputSpec) -> None:
            name = output.name
            output_df = output.derive(aggregated_df)
            if kind:
                name = f"{name}-{kind}"
                output_df = output_df.withColumn(kind, F.lit(True))
            if output.key is None:
                self.job.table(name, output.schema).write(output_df, batch_id)
            else:
                self.job.publish(name, output_df, output.key, batch_id)

        run_in_parallel(
            aggregated_df.sparkSession,
            *(lambda output=output: write_output(output) for output in self.outputs),
        )


def build_reject_column(reason: Column, *columns: str) -> Column:
    """Build a ``reject`` struct from ``columns`` and ``reason``. The struct is null when ``reason`` is null."""
    return F.when(reason.isNotNull(), F.struct(*columns, reason.alias("reason")))


def build_window_columns(
    time_col: str, window_seconds: int, reject: Column | None = None
) -> list[Column]:
    """Build ``window_start``, ``due`` (the window end, or null for rejected rows) and, if given, ``reject``."""
    window_start = period_start(time_col, window_seconds)
    if reject is None:
        return [
            window_start.alias("window_start"),
            add_seconds(window_start, window_seconds).alias(DUE),
        ]
    due = F.when(reject.isNull(), add_seconds(window_start, window_seconds))
    return [window_start.alias("window_start"), due.alias(DUE), reject.alias(REJECT)]


def _get_schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)


def _max_or_none(*values: int | None) -> int | None:
    return max((value for value in values if value is not None), default=None)


def _ceil_due_seconds() -> Column:
    """Return the due time rounded up to whole epoch seconds."""
    return F.unix_seconds(F.timestamp_micros(F.unix_micros(DUE) - 1)) + 1


def _is_due_by(epoch_seconds: int) -> Column:
    return F.col(DUE) <= F.timestamp_seconds(F.lit(epoch_seconds))


def _with_clock_column(df: DataFrame) -> DataFrame:
    return df.withColumn(CLOCK, add_seconds(DUE, _CLOCK_OFFSET_SECONDS)).drop(
        DUE, "complete"
    )


def _with_heartbeat_watermark(admitted_df: DataFrame) -> DataFrame:
    """Add a watermark on ``clock`` that is advanced only by heartbeats, which are future-dated to offset its delay."""
    # Explode each row into a data row and a heartbeat to scan the files once. A null due time yields only a heartbeat.
    exploded_df = admitted_df.withColumn(
        "beat", F.explode(F.lit([False, True]))
    ).filter(F.col("beat") | F.isnotnull(DUE))
    event_time = F.when(
        F.col("beat"), F.timestamp_seconds(F.col("complete") + _FAR_FUTURE_SECONDS)
    ).otherwise(F.col(DUE))
    watermarked_df = _with_clock_column(
        exploded_df.withColumn(DUE, event_time)
    ).withWatermark(CLOCK, f"{_FAR_FUTURE_SECONDS} seconds")
    # Referencing the clock column prevents predicate pushdown below the watermark, which must see the heartbeats.
    return watermarked_df.filter(~F.col("beat") | F.isnull(CLOCK)).drop("beat")
