"""Registry of streaming jobs, wired to their input feeds to run as long-lived services.

Services chain through shared topics: the normalizer consumes the monitors' alerts, and its store feeds the correlator.
"""

import time
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from watchfloor.operators import events
from watchfloor.operators.messages import malformed_records, unpack_records
from watchfloor.settings import THRESHOLDS, WINDOW_SECONDS, Thresholds
from watchfloor.sources import schemas
from watchfloor.sources.event_store import EventStore
from watchfloor.sources.log_files import stream_log_folder
from watchfloor.sources.tables import stream_table
from watchfloor.sources.topics import EARLIEST
from watchfloor.sources.workspace import run_in_parallel
from watchfloor.streaming import audit, metrics, shop, siem, web
from watchfloor.streaming.job import StreamJob, run_until_terminated
from watchfloor.streaming.windows import WindowedService


@dataclass
class ServiceContext:
    """A service's sources and sinks. Feeds come from the tables in ``data_dir`` if set, else from the job's topics.

    ``store_dir`` holds data shared between services: the event store and the click statistics tables. The first run
    reads topics from ``first_position``. Each micro-batch reads at most ``batch_limit`` files or Kafka messages.
    """

    spark: SparkSession
    job: StreamJob
    data_dir: str | None = None
    store_dir: str | None = None
    thresholds: Thresholds = THRESHOLDS
    batch_limit: int | None = None
    first_position: str = EARLIEST
    windowed: list[WindowedService] = field(default_factory=list, init=False)
    _quarantines: list[StreamingQuery] = field(default_factory=list, init=False)
    _closed_until: float = field(default=0, init=False)

    def start(self, service_name: str) -> list[StreamingQuery]:
        """Start the service's queries."""
        self._quarantines, self.windowed = [], []
        return SERVICES[service_name](self) + self._quarantines

    def run(
        self,
        service_name: str,
        stop_event: Event | None = None,
        wall_clock: bool = False,
    ) -> None:
        """Run the service until it terminates or ``stop_event`` is set, then publish its open windows as provisional.

        Arrivals normally close windows. With ``wall_clock``, wall-clock time also closes them while the feed is idle.
        """
        run_until_terminated(
            self.start(service_name),
            stop_event,
            self._close_by_wall_clock if wall_clock else None,
        )
        for service in self.windowed:
            service.emit_open(self.spark)

    def connect(
        self, service: WindowedService, *feeds: DataFrame
    ) -> list[StreamingQuery]:
        """Register a windowed service and start it on its feeds."""
        self.windowed.append(service)
        return service.start(*feeds)

    def clicks(self) -> DataFrame:
        """Return the stream of click messages."""
        return (
            self._table("shop_messages")
            if self.data_dir
            else self._topics(schemas.CLICKS_TOPIC)
        )

    def security_messages(self) -> DataFrame:
        """Return the stream of messages from the four security topics."""
        return (
            self._table("siem_messages")
            if self.data_dir
            else self._topics(*(s.topic for s in events.SOURCES))
        )

    def requests(self) -> DataFrame:
        """Return the decoded web request stream."""
        if self.data_dir:
            return self._table("web_requests")
        return self._decoded(schemas.WEB_REQUESTS_TOPIC, schemas.WEB_REQUEST)

    def statements(self) -> DataFrame:
        """Return the decoded SQL audit stream."""
        if self.data_dir:
            return self._table("sql_audit")
        return self._decoded(schemas.SQL_AUDIT_TOPIC, schemas.AUDIT_EVENT)

    def click_stats(self) -> DataFrame:
        """Return the stream of published click statistics, using the arrival time as ``revised_at``."""
        stats_df = self._decoded(schemas.CLICK_STATS_TOPIC, schemas.CLICK_STATS).dropna(
            subset="window_start"
        )
        return stats_df.drop("msg_partition").withColumnRenamed(
            "received_at", "revised_at"
        )

    def log_lines(self) -> DataFrame:
        """Return the stream of lines from the text logs in ``data_dir``."""
        return stream_log_folder(
            self.spark, self._required_data_dir(), self.batch_limit
        )

    def metric_samples(self) -> DataFrame:
        """Return the stream of scraped metric samples."""
        return metrics.samples_to_feed(self._table("metric_samples"))

    def event_store(self) -> EventStore:
        """Return the shared event store."""
        return EventStore(self.store_dir or self.job.path("store"))

    def stored_events(self) -> DataFrame:
        """Return the stream of events from the shared event store."""
        return self.event_store().follow(self.spark)

    def click_tables(self) -> shop.ClickStatsTables:
        """Return the shared click statistics tables."""
        return shop.ClickStatsTables(self.event_store().folder)

    def _close_by_wall_clock(self) -> None:
        cutoff = time.time() - (self.job.lateness_seconds or 0)
        if cutoff >= self._closed_until + WINDOW_SECONDS:
            self.job.close_until(self.spark, datetime.fromtimestamp(cutoff, UTC))
            self._closed_until = cutoff

    def _required_data_dir(self) -> str:
        if not self.data_dir:
            raise ValueError("This service reads files, so it needs a data folder")
        return self.data_dir

    def _table(self, name: str) -> DataFrame:
        return stream_table(
            self.spark, self._required_data_dir(), name, self.batch_limit
        )

    def _topics(self, *names: str) -> DataFrame:
        return self.job.follow(
            self.spark, *names, start=self.first_position, limit=self.batch_limit
        )

    def _decoded(self, topic: str, schema: str) -> DataFrame:
        messages_df = self._topics(topic)
        self._quarantines.append(
            self.job.append(
                f"undecodable-{topic}", malformed_records(messages_df, schema)
            )
        )
        return unpack_records(messages_df, schema)


def _start_monitors(to: ServiceContext) -> list[StreamingQuery]:
    queries_per_service = run_in_parallel(
        to.spark,
        lambda: to.connect(
            replace(shop.click_stats(to.job), rejects="rejected_clicks"), to.clicks()
        ),
        lambda: SERVICES["web-monitor"](to),
        lambda: SERVICES["db-monitor"](to),
    )
    return [query for queries in queries_per_service for query in queries]


SERVICES: dict[str, Callable[[ServiceContext], list[StreamingQuery]]] = {
    "monitors": _start_monitors,
    "click-stats": lambda to: to.connect(shop.click_stats(to.job), to.clicks()),
    "click-tables": lambda to: shop.start_stats_upsert(
        to.click_stats(), to.job, to.click_tables()
    ),
    "click-dedup": lambda to: shop.start_click_dedup(to.clicks(), to.job),
    "web-stats": lambda to: to.connect(
        web.web_stats(to.job, to.thresholds.web), to.requests()
    ),
    "web-monitor": lambda to: to.connect(
        web.web_monitor(to.job, to.thresholds.web), to.requests()
    ),
    "web-event-time": lambda to: to.connect(
        web.event_time_counts(to.job), to.requests()
    ),
    "web-sessions": lambda to: to.connect(web.sessions(to.job), to.requests()),
    "log-alerts": lambda to: to.connect(
        web.log_alerts(to.job, to.thresholds.web), to.log_lines()
    ),
    "log-shipper": lambda to: web.start_log_shipper(to.log_lines(), to.job),
    "db-monitor": lambda to: to.connect(
        audit.db_monitor(to.job, to.thresholds.database), to.statements()
    ),
    "db-account-windows": lambda to: to.connect(
        audit.build_account_window_service(to.job), to.statements()
    ),
    "scan-then-dump": lambda to: to.connect(
        audit.scan_then_dump(to.job, to.thresholds), to.requests(), to.statements()
    ),
    "normalizer": lambda to: siem.start_normalizer(
        to.security_messages(), to.job, to.event_store()
    ),
    "correlator": lambda to: to.connect(
        siem.correlator(to.job, to.thresholds.correlation), to.stored_events()
    ),
    "suppression": lambda to: to.connect(siem.suppression(to.job), to.stored_events()),
    "severity-tally": lambda to: siem.start_severity_tally(
        to.security_messages(), to.job
    ),
    "metric-gaps": lambda to: to.connect(
        metrics.build_silence_alarm_service(to.job), to.metric_samples()
    ),
}
