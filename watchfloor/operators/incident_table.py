"""An incident table that is refreshed incrementally as loads are added to or removed from an event store."""

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchfloor.functions.times import DAY, MINUTE
from watchfloor.operators import correlation
from watchfloor.settings import CORRELATION_RULES
from watchfloor.sources import folders
from watchfloor.sources.event_store import EventStore
from watchfloor.sources.schemas import INCIDENT_HEADER
from watchfloor.sources.tables import DAY_COLUMN, overwrite_day_partitions


@dataclass(frozen=True)
class IncidentTable:
    """A Parquet table of incidents with their context and evidence, partitioned by the UTC day of their tick."""

    path: str
    store: EventStore
    rules: correlation.Rules = CORRELATION_RULES

    def refresh(self, spark: SparkSession) -> None:
        """Recompute incidents for the days affected by event or rule changes since the last refresh.

        Only those days and their lookback windows are scanned. Their partitions are fully overwritten, even if they no
        longer contain any incidents. The refresh is logged last, so an interrupted run is safe to retry.
        """
        log_dir = f"{self.path}/_refreshes"
        last_refresh_id = folders.get_max_file_number(spark, log_dir)
        previous_versions = (
            folders.read_json(spark, f"{log_dir}/{last_refresh_id}")
            if last_refresh_id >= 0
            else {}
        )
        rules_version = hashlib.sha256(repr(tuple(self.rules)).encode()).hexdigest()[
            :16
        ]
        versions = {
            day: f"{version}-{rules_version}"
            for day, version in self.store.day_versions(spark).items()
        }
        changed_days = [
            day
            for day, version in versions.items()
            if previous_versions.get(day) != version
        ]
        if changed_days:
            lookback_days = (
                max((rule.minutes for rule in self.rules), default=0) * MINUTE // DAY
                + 1
            )
            # Convert to epoch days in Spark, since forged dates can fall outside Python's supported date range.
            epoch_days_expr = F.transform(
                F.lit(changed_days).cast("array<date>"), F.unix_date
            )
            epoch_days = (
                spark.range(1, numPartitions=1).select(epoch_days_expr).first()[0]
            )
            stale_days = {
                day + offset
                for day in epoch_days
                for offset in range(lookback_days + 1)
            }
            days_to_scan = {
                day - offset
                for day in stale_days
                for offset in range(lookback_days + 1)
            }
            events = self.store.scan(spark).filter(
                F.unix_date(DAY_COLUMN).isin(days_to_scan)
            )
            overwrite_day_partitions(
                correlation.correlate(events, self.rules), self.path, "tick", stale_days
            )
        if changed_days or last_refresh_id < 0:
            folders.write_json(spark, f"{log_dir}/{last_refresh_id + 1}", versions)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read each incident's tick, rule, IP address, severity, event count and day."""
        return spark.read.schema(f"{INCIDENT_HEADER}, {DAY_COLUMN} date").parquet(
            self.path
        )
