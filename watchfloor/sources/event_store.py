"""Normalised security event store: Parquet partitioned by UTC date, with a retention tier tracked per day."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from watchfloor.functions.logic import bucketize
from watchfloor.functions.text import fill_null
from watchfloor.functions.times import resolve_event_time, utc_date
from watchfloor.sources import folders, schemas, tables
from watchfloor.sources.tables import DAY_COLUMN, LOAD_COLUMN, BatchTable

EXPIRED = "expired"
# Minimum partition age in days for each tier. Newer partitions are hot.
TIER_BY_MIN_AGE = {1: "warm", 2: "cold", 4: EXPIRED}

_OUTCOMES = (schemas.STORED, schemas.SKIPPED, schemas.FAILED)
_PARTITION_COLUMNS = ("outcome", DAY_COLUMN)
_SORT_COLUMNS = ("source_type", "rule", "event_time")
_RECORD_SCHEMA = (
    f"{schemas.EVENT}, dead_letter struct<{schemas.DEAD_LETTER}>, "
    f"outcome string, {DAY_COLUMN} date, {LOAD_COLUMN} string"
)


@dataclass(frozen=True)
class EventStore:
    """Stores events by day in ``<folder>/records/outcome=stored`` and retention tiers in ``<folder>/tiers``.

    Each day is subpartitioned by *load*: a backfill or a streaming micro-batch. Loads are isolated from each other,
    so historical and live events can share a store however late they arrive. Undecodable messages are quarantined
    in the ``outcome=failed`` partition.
    """

    folder: str

    @property
    def records_path(self) -> str:
        """The root path for events and dead letters."""
        return f"{self.folder}/records"

    def write(self, records: DataFrame, load_name: str) -> None:
        """Write events or ``events.build_store_records`` output, overwriting any earlier load with the same name."""
        tables.overwrite_load(
            _filter_and_sort_records(_with_event_date(records)),
            self.records_path,
            _PARTITION_COLUMNS,
            load_name,
        )

    def append(self, records: DataFrame, load_name: str) -> dict[str, int]:
        """Append a load idempotently, resuming it if interrupted, and return record counts by outcome.

        Records are rebalanced first to limit the number of small files that streaming loads add to each day.
        """
        observation = Observation()
        count_exprs = (
            F.count_if(F.col("outcome") == outcome).alias(outcome)
            for outcome in _OUTCOMES
        )
        rebalanced_df = (
            _with_event_date(records)
            .hint("rebalance", *_PARTITION_COLUMNS, "source_type")
            .observe(observation, *count_exprs)
        )
        tables.append_load(
            _filter_and_sort_records(rebalanced_df),
            self.records_path,
            _PARTITION_COLUMNS,
            load_name,
        )
        return observation.get

    def compact(self, spark: SparkSession, day: date) -> None:
        """Compact a day's appended loads into fewer files. Only safe once all streaming consumers have read the day."""
        partition_path = (
            f"{self.records_path}/outcome={schemas.STORED}/{DAY_COLUMN}={day}"
        )
        tables.compact_appended_loads(
            spark, partition_path, schemas.EVENT, _SORT_COLUMNS
        )

    def scan(
        self,
        spark: SparkSession,
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> DataFrame:
        """Return unexpired events in ``[start, end)``, pruning day partitions outside that range."""
        events = self._records(spark, spark.read, schemas.STORED).drop(
            "dead_letter", LOAD_COLUMN
        )
        if start is not None:
            events = events.filter(
                (events.event_time >= start)
                & (events[DAY_COLUMN] >= start.astimezone(UTC).date())
            )
        if end is not None:
            last_day = (end - timedelta(microseconds=1)).astimezone(UTC).date()
            events = events.filter(
                (events.event_time < end) & (events[DAY_COLUMN] <= last_day)
            )
        return events

    def follow(self, spark: SparkSession) -> DataFrame:
        """Stream unexpired events, starting with those already stored.

        Overwritten loads are emitted again. Compacted loads are skipped.
        """
        folders.create(spark, self.records_path)
        events = self._records(
            spark, tables.build_file_stream_reader(spark), schemas.STORED
        )
        return events.filter(
            ~events[LOAD_COLUMN].startswith(tables.MERGED_PREFIX)
        ).drop("dead_letter", LOAD_COLUMN)

    def dead_letters(self, spark: SparkSession) -> DataFrame:
        """Return the unexpired raw messages that failed to decode, with the failure ``reason``."""
        return self._records(spark, spark.read, schemas.FAILED).select("dead_letter.*")

    def day_versions(self, spark: SparkSession) -> dict[str, str]:
        """Map each unexpired day of events to a fingerprint that changes whenever a load modifies its partition."""
        expired_paths = set(self.expired_folders(spark))
        day_by_path = self._day_folders(spark, schemas.STORED)
        return {
            day: folders.get_fingerprint(spark, path)
            for path, day in day_by_path.items()
            if path not in expired_paths
        }

    def apply_retention(
        self,
        spark: SparkSession,
        as_of: date,
        tier_by_min_age: Mapping[int, str] = TIER_BY_MIN_AGE,
    ) -> DataFrame:
        """Record each day's tier as of the given date and return its event counts before and after retention.

        Expired days are soft-deleted: readers skip them, and later runs reuse the counts recorded here. Only the latest
        run applies, so a run with the wrong date can be undone by rerunning while the ``expired_folders`` still exist.
        """
        tier = bucketize(
            F.date_diff(F.lit(as_of), DAY_COLUMN), tier_by_min_age, below="hot"
        )
        is_still_expired = (tier == EXPIRED) & ~self._is_live(spark)
        stored_df = self._all_records(spark, spark.read, schemas.STORED).filter(
            ~is_still_expired
        )
        scanned_counts = stored_df.groupBy(DAY_COLUMN).agg(
            F.count("*").alias("events_before")
        )
        counts_before = scanned_counts.unionByName(
            self._tiers.read_snapshot(spark).filter(is_still_expired).drop("tier")
        )
        self._tiers.write(
            counts_before.withColumn("tier", tier), self._tiers.last_batch(spark) + 1
        )

        counts_after = self.scan(spark).groupBy(DAY_COLUMN).count()
        report_df = self._tiers.read_snapshot(spark).join(
            counts_after, DAY_COLUMN, "left"
        )
        return report_df.select(
            DAY_COLUMN,
            "tier",
            "events_before",
            fill_null("count", 0).alias("events_after"),
        )

    def expired_folders(self, spark: SparkSession) -> list[str]:
        """Return the paths of expired event and dead-letter partitions for the store's owner to delete."""
        if self._tiers.last_batch(spark) < 0:
            return []
        partitions_df = spark.createDataFrame(
            self._day_folders(spark, "*").items(), "path string, day string"
        )
        expired_df = partitions_df.withColumn(
            DAY_COLUMN, F.col("day").cast("date")
        ).filter(~self._is_live(spark))
        return sorted(row.path for row in expired_df.collect())

    @property
    def _tiers(self) -> BatchTable:
        return BatchTable(
            f"{self.folder}/tiers",
            f"{DAY_COLUMN} date, tier string, events_before bigint",
        )

    def _day_folders(self, spark: SparkSession, outcome: str) -> dict[str, str]:
        pattern = (
            f"{folders.escape_glob(self.records_path)}/outcome={outcome}/{DAY_COLUMN}=*"
        )
        return {
            path: path.rpartition("=")[2] for path in folders.glob_paths(spark, pattern)
        }

    def _all_records(
        self,
        spark: SparkSession,
        reader: DataFrameReader | DataStreamReader,
        outcome: str,
    ) -> DataFrame:
        folders.require_exists(spark, self.records_path, "Event store")
        records = reader.schema(_RECORD_SCHEMA).parquet(self.records_path)
        return records.filter(F.col("outcome") == outcome).drop("outcome")

    def _records(
        self,
        spark: SparkSession,
        reader: DataFrameReader | DataStreamReader,
        outcome: str,
    ) -> DataFrame:
        return self._all_records(spark, reader, outcome).filter(self._is_live(spark))

    def _is_live(self, spark: SparkSession) -> Column:
        if self._tiers.last_batch(spark) < 0:
            return F.lit(True)
        expired_df = self._tiers.read_snapshot(spark).filter(F.col("tier") == EXPIRED)
        last_expired_day = expired_df.agg(F.unix_date(F.max(DAY_COLUMN))).first()[0]
        return (
            F.lit(True)
            if last_expired_day is None
            else F.unix_date(DAY_COLUMN) > last_expired_day
        )


def _with_event_date(records: DataFrame) -> DataFrame:
    if "outcome" not in records.columns:
        # A plain literal would be optimized out of the sort, making the writer re-sort without the event time.
        records = records.withColumn(
            "outcome", F.explode(F.array(F.lit(schemas.STORED)))
        )
    return records.withColumn(
        DAY_COLUMN, utc_date(resolve_event_time(F.col("event_time")))
    )


def _filter_and_sort_records(records: DataFrame) -> DataFrame:
    """Drop skipped records and sort within partitions so that queries can skip row groups."""
    filtered_df = records.filter(F.col("outcome") != schemas.SKIPPED)
    return filtered_df.sortWithinPartitions(*_PARTITION_COLUMNS, *_SORT_COLUMNS)
