"""Tests for streaming services across micro-batches, restarts and failures."""

import json
import os
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from decimal import Decimal
from pathlib import Path
from random import Random
from threading import Event

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from tests.made_up import (
    at,
    append_input_file,
    make_df,
    make_log_line,
    message,
    request,
    sample,
    statement,
    values,
)
from watchfloor.operators.metrics import silences
from watchfloor.sources import schemas
from watchfloor.sources.event_store import EventStore
from watchfloor.sources.topics import (
    LATEST,
    FolderTopics,
    replay_topic,
    read_malformed_messages,
)
from watchfloor.streaming import audit, metrics, web
from watchfloor.streaming.job import (
    ROCKSDB_STATE_STORE_CONF,
    StreamJob,
    run_until_terminated,
)
from watchfloor.streaming.services import ServiceContext
from watchfloor.streaming.windows import PROVISIONAL, REVISED, ROWS_PER_FILE_SETTING


def serve(
    spark,
    service: str,
    job: StreamJob,
    data_dir: Path | None = None,
    store: Path | None = None,
) -> list:
    """Run a service until all available input is processed and return its terminated queries."""
    queries = ServiceContext(
        spark, job, data_dir and str(data_dir), store and str(store)
    ).start(service)
    run_until_terminated(queries)
    return queries


def send(
    spark, topics: FolderTopics, topic: str, payloads: list, batch_id: str = "only"
) -> None:
    """Publish payloads to a topic, simulating an external producer."""
    messages_df = make_df(spark, "shop_messages", map(message, payloads)).coalesce(1)
    topics.send(topic, messages_df.select("msg_key", "msg_value"), batch_id)


def test_arrival_time_closes_windows_and_evicts_state_by_default(spark, tmp_path):
    job = StreamJob(str(tmp_path / "job"))

    def read_published_stats() -> list:
        stats_df = replay_topic(
            spark, job.topics, schemas.WEB_STATS_TOPIC, schemas.WEB_STATS
        )
        return values(stats_df, "window_start", "requests_total")

    append_input_file(
        tmp_path,
        "web_requests",
        [request(1), request(15), request(45), request(2, ip=None)],
    )
    serve(spark, "web-stats", job, tmp_path)
    assert read_published_stats() == [(at(0), 1)]

    append_input_file(tmp_path, "web_requests", [request(16), request(500)])
    _, agg_query = serve(spark, "web-stats", job, tmp_path)
    assert read_published_stats() == [(at(0), 1), (at(10), 2), (at(40), 1)]
    assert agg_query.lastProgress.stateOperators[0].numRowsTotal == 4
    assert values(spark.read.parquet(job.path("rejected")), "reason") == [
        "missing_field"
    ]
    assert (
        values(job.topics.read(spark, schemas.WEB_STATS_TOPIC), "msg_key")[0]
        == b"1740787200"
    )


@pytest.mark.parametrize(
    ("service", "table", "row"),
    [
        ("click-stats", "shop_messages", message({"action": "view"})),
        ("web-monitor", "web_requests", request()),
        ("db-monitor", "sql_audit", statement("COMMIT")),
    ],
)
def test_monitor_reads_source_and_staged_files_once(
    spark, tmp_path, service, table, row
):
    append_input_file(tmp_path, table, [row] * 5)

    queries = serve(spark, service, StreamJob(str(tmp_path / "job")), tmp_path)

    # The staged files end with one extra marker row that only advances the watermark.
    assert [
        sum(progress.numInputRows for progress in query.recentProgress)
        for query in queries
    ] == [5, 6]


@pytest.mark.parametrize(("lateness", "expected"), [(30, [(at(0), 2)]), (None, [])])
def test_rejected_rows_advance_watermark_like_valid_rows(
    spark, tmp_path, lateness, expected
):
    job = StreamJob(str(tmp_path / "job"), lateness)
    for rows in ([], [request(1)] * 2, [request(40, ip=None)]):
        append_input_file(tmp_path, "web_requests", rows)
        serve(spark, "web-stats", job, tmp_path)

    assert (
        values(web.web_stats(job).published(spark), "window_start", "requests_total")
        == expected
    )


def test_out_of_order_backfill_keeps_state_bounded(spark, tmp_path, configure):
    configure({ROWS_PER_FILE_SETTING: "100"})
    seconds = [*range(0, 24_000, 10), *[12_001] * 600]
    append_input_file(
        tmp_path,
        "sql_audit",
        [
            statement("COMMIT", second)
            for second in Random(1).sample(seconds, len(seconds))
        ],
    )
    job = StreamJob.one_off(spark, str(tmp_path / "job"))
    job.close_all(spark)

    _, agg_query = serve(spark, "db-account-windows", job, tmp_path)

    states = [progress.stateOperators[0] for progress in agg_query.recentProgress]
    assert max(state.numRowsTotal for state in states) < 600
    assert (
        sum(state.numRowsDroppedByWatermark for state in states)
        == states[-1].numRowsTotal
        == 0
    )
    assert values(
        audit.build_account_window_service(job).published(spark), "statements"
    ) == [1] * 2399 + [601]


def test_running_service_processes_new_files_and_watermarks_until_stopped(
    spark, tmp_path
):
    job = StreamJob(str(tmp_path / "job"), trigger_seconds=0)
    stop_event = Event()
    append_input_file(tmp_path, "sql_audit", [statement("COMMIT", 1)])
    ingest_query, agg_query = ServiceContext(spark, job, str(tmp_path)).start(
        "db-account-windows"
    )
    ingest_query.processAllAvailable()
    append_input_file(
        tmp_path, "sql_audit", [statement("COMMIT", 2), statement("COMMIT", 12)]
    )
    ingest_query.processAllAvailable()
    job.close_until(spark, at(10))
    ingest_query.processAllAvailable()
    agg_query.processAllAvailable()

    stop_event.set()
    run_until_terminated([ingest_query, agg_query], stop_event)

    assert not ingest_query.isActive and not agg_query.isActive
    assert values(
        audit.build_account_window_service(job).published(spark),
        "window_start",
        "statements",
    ) == [(at(0), 2)]


def test_wall_clock_closes_windows_when_source_is_idle(spark, tmp_path):
    job = StreamJob(str(tmp_path / "job"), trigger_seconds=1)
    stop_event = Event()
    append_input_file(tmp_path, "sql_audit", [statement("COMMIT")])

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            ServiceContext(spark, job, str(tmp_path)).run,
            "db-account-windows",
            stop_event,
            wall_clock=True,
        )
        deadline = time.monotonic() + 60
        while (
            audit.build_account_window_service(job).published(spark).isEmpty()
            and time.monotonic() < deadline
        ):
            time.sleep(0.5)
        stop_event.set()
        future.result()

    assert values(
        audit.build_account_window_service(job).published(spark), "window_start"
    ) == [at(0)]


def test_late_row_is_stored_and_revises_closed_window(spark, tmp_path):
    job = StreamJob(str(tmp_path / "job"))
    job.close_until(spark, at(10))
    for account in ("punctual", "late"):
        append_input_file(
            tmp_path, "sql_audit", [statement("COMMIT", 5, user_db=account)]
        )
        serve(spark, "db-account-windows", job, tmp_path)

    service = audit.build_account_window_service(job)
    assert values(service.published(spark), "user_db") == ["punctual"]
    assert values(service.late_rows(spark), "user_db") == ["late"]
    assert values(service.published(spark, kind=REVISED), "user_db") == [
        "late",
        "punctual",
    ]
    assert values(service.result(spark), "user_db") == ["late", "punctual"]


def test_correlation_waits_for_lagging_source(spark, tmp_path):
    job = StreamJob(str(tmp_path / "job"))
    append_input_file(
        tmp_path,
        "sql_audit",
        [statement("SELECT * FROM clients", 100), statement("COMMIT", 9000)],
    )
    for rows in ([request(0)], [request(50, path="/.env"), request(9000)]):
        append_input_file(tmp_path, "web_requests", rows)
        serve(spark, "scan-then-dump", job, tmp_path)

    assert values(
        audit.scan_then_dump(job).published(spark), "first_scan", "dump_time"
    ) == [(at(50), at(100))]


@pytest.mark.parametrize(
    "state_store", [{}, ROCKSDB_STATE_STORE_CONF], ids=["memory", "disk"]
)
def test_forged_future_timestamp_does_not_close_sessions(
    spark, tmp_path, configure, state_store
):
    configure(state_store)
    job = StreamJob(str(tmp_path / "job"), lateness_seconds=7200)
    append_input_file(
        tmp_path,
        "web_requests",
        [request(0), request(3600), request(ip="x", ts="01/Jan/9999:00:00:00 +0000")],
    )
    serve(spark, "web-sessions", job, tmp_path)
    append_input_file(
        tmp_path, "web_requests", [request(1800, received_at=at(3700)), request(20_000)]
    )
    serve(spark, "web-sessions", job, tmp_path)

    closed_sessions_df = web.sessions(job).published(spark)
    assert values(closed_sessions_df, "session_start", "session_end", "requests") == [
        (at(0), at(3600), 3)
    ]


@dataclass(frozen=True)
class FailOnceTopics(FolderTopics):
    """Test double that fails the first write to the web stats topic."""

    refused: list = field(default_factory=list)

    def send(self, topic, messages, batch, revisable=False):
        if topic == schemas.WEB_STATS_TOPIC and not self.refused:
            self.refused.append(batch)
            raise OSError("made-up outage")
        super().send(topic, messages, batch)


def test_failure_between_sink_writes_does_not_duplicate_output(spark, tmp_path):
    topics = FailOnceTopics(str(tmp_path / "topics"))
    job = StreamJob(str(tmp_path / "job"), broker=topics)
    job.close_all(spark)
    append_input_file(tmp_path, "web_requests", [request(path="/.env")])

    with pytest.raises(StreamingQueryException, match="made-up outage"):
        serve(spark, "web-monitor", job, tmp_path)
    serve(spark, "web-monitor", job, tmp_path)

    [(key, alert)] = values(topics.read(spark, schemas.WEB_ALERTS_TOPIC))
    assert (key, json.loads(alert)["description"]) == (
        b"HIGH",
        "Watched paths were requested: /.env",
    )
    assert topics.read(spark, schemas.WEB_STATS_TOPIC).count() == 1


def test_two_jobs_can_publish_to_one_topic(spark, tmp_path):
    topics = FolderTopics(str(tmp_path / "topics"))
    for name in ("east", "west", "east"):
        StreamJob(str(tmp_path / name), broker=topics).publish(
            "shared", spark.range(1), F.lit(name), batch=0
        )

    assert values(topics.read(spark, "shared"), "msg_key") == [b"east", b"west"]


def test_replay_separates_malformed_messages(spark, tmp_path):
    topics = FolderTopics(str(tmp_path))
    send(
        spark, topics, "numbers", [{"n": 1}, {"n": "two"}, b"garbled on purpose", None]
    )

    assert values(replay_topic(spark, topics, "numbers", "n int")) == [1]
    assert read_malformed_messages(spark, topics, "numbers", "n int").count() == 3


@pytest.mark.parametrize("earlier", [[], [b"old"]])
def test_consumer_starting_at_latest_keeps_offset_across_restarts(
    spark, tmp_path, earlier
):
    job = StreamJob(str(tmp_path))
    sink = job.table("inbox", "msg_value binary")
    for batch_id, payloads in enumerate((earlier, [b"new"], [])):
        if payloads:
            send(spark, job.topics, "news", payloads, str(batch_id))
        run_until_terminated(
            [
                job.start(
                    "reader",
                    job.follow(spark, "news", start=LATEST, limit=1),
                    sink.write,
                )
            ]
        )

    assert values(sink.read(spark)) == [b"new"]


def test_replaying_uncommitted_batches_is_idempotent(spark, tmp_path):
    job = StreamJob(str(tmp_path / "job"))
    append_input_file(
        tmp_path,
        "sql_audit",
        [statement("DROP TABLE t", -100), statement("COMMIT", rows_returned=300)],
    )
    serve(spark, "db-monitor", job, tmp_path)
    first_run_files = job.topics.read(spark, schemas.DB_ALERTS_TOPIC).inputFiles()

    for query_name, batch_id in (("db-monitor-intake", 0), ("db-monitor", 1)):
        for commit_file in Path(job.path(f"checkpoints/{query_name}/commits")).glob(
            f"*{batch_id}*"
        ):
            commit_file.rename(tmp_path / f"as_if_never_committed{commit_file.name}")
    append_input_file(tmp_path, "sql_audit", [statement("COMMIT", rows_returned=300)])
    job.close_all(spark)
    serve(spark, "db-monitor", job, tmp_path)

    alerts_df = replay_topic(
        spark, job.topics, schemas.DB_ALERTS_TOPIC, schemas.DB_ALERT
    )
    assert values(alerts_df, "rule", "rows_returned") == [
        ("HIGH_ROWS_RETURNED", 600),
        ("UNAUTHORIZED_DDL", None),
    ]
    assert set() < set(first_run_files) < set(alerts_df.inputFiles())


@pytest.mark.parametrize(
    "state_store", [{}, ROCKSDB_STATE_STORE_CONF], ids=["memory", "disk"]
)
def test_shutdown_mid_window_emits_provisional_result_without_data_loss(
    spark, tmp_path, configure, state_store
):
    configure(state_store)
    job = StreamJob(str(tmp_path / "job"), lateness_seconds=0)
    append_input_file(
        tmp_path,
        "sql_audit",
        [statement("", -3), statement("", 1, rows_returned=7), statement("", 2)],
    )
    ServiceContext(spark, job, str(tmp_path)).run("db-account-windows")
    append_input_file(tmp_path, "sql_audit", [statement("", 8, rows_returned=None)])
    job.close_all(spark)
    serve(spark, "db-account-windows", job, tmp_path)

    service = audit.build_account_window_service(job)
    assert values(service.published(spark).drop("user_db")) == [
        (at(-10), 1, 1),
        (at(0), 3, 8),
    ]
    assert values(service.published(spark, kind=PROVISIONAL).drop("user_db")) == [
        (at(0), 2, 8, True)
    ]


def test_log_lines_are_counted_once_in_event_time_windows(spark, tmp_path):
    log_dir = tmp_path / "logs"
    job = StreamJob(str(tmp_path / "job"), lateness_seconds=None)
    (log_dir / "edge").mkdir(parents=True)
    (log_dir / "late.log").write_text(
        "\n".join([make_log_line(9000), *[make_log_line(3)] * 30, "not a request"])
    )
    serve(spark, "log-alerts", job, log_dir)
    (log_dir / "edge" / "early.log").write_text(
        "\r\n".join([*[make_log_line(1)] * 21, make_log_line(ts="soon")])
    )
    os.utime(log_dir / "edge" / "early.log", (1, 1))
    job.close_all(spark)
    serve(spark, "log-alerts", job, log_dir)

    assert values(web.log_alerts(job).published(spark), "window_start", "hits") == [
        (at(0), 51)
    ]
    assert values(spark.read.parquet(job.path("rejected")), "reason") == [
        "malformed",
        "unreadable_time",
    ]


def test_log_shipper_publishes_each_file_once(spark, tmp_path):
    log_dir = tmp_path / "logs"
    job = StreamJob(str(tmp_path / "job"))
    log_dir.mkdir()
    for name in ("a", "b"):
        (log_dir / f"{name}.log").write_text(f"{make_log_line(ip=name)}\nnot a request")
        serve(spark, "log-shipper", job, log_dir)

    assert values(job.topics.read(spark, schemas.WEB_REQUESTS_TOPIC), "msg_key") == [
        b"a",
        b"b",
    ]
    assert job.counts(spark, web.SHIPPED) == {"sent": 2, "skipped": 2}
    assert [
        path[-5:]
        for path in values(spark.read.parquet(job.path("rejected")), "log_file")
    ] == ["a.log", "b.log"]


def test_metric_gap_is_detected_then_closed_then_backfilled(spark, tmp_path):
    service = metrics.build_silence_alarm_service(StreamJob(str(tmp_path / "job")))

    def ingest_and_get_gaps(*rows: dict) -> list:
        append_input_file(tmp_path, "metric_samples", rows)
        serve(spark, "metric-gaps", service.job, tmp_path)
        return values(
            silences(service.result(spark), 60),
            "last_seen",
            "resumed_at",
            "silent_seconds",
        )

    assert ingest_and_get_gaps(
        sample(0, 1), sample(30, None), sample(90, 1, "other")
    ) == [(at(0), None, 90)]
    assert values(service.published(spark), "metric", "last_seen") == [
        ("queue_depth", at(0))
    ]
    assert ingest_and_get_gaps(sample(120, 1)) == [(at(0), at(120), 120)]
    assert ingest_and_get_gaps(sample(60, 1)) == []


def test_end_to_end_pipeline_produces_incidents_over_shared_topics(spark, tmp_path):
    topics = FolderTopics(str(tmp_path / "topics"))
    store = tmp_path / "store"
    send(
        spark,
        topics,
        "web-logs",
        [{"ip": "a", "method": "GET", "path": "/", "status": 200}] * 300,
    )
    send(
        spark,
        topics,
        "db-queries",
        [{"user_db": "clerk", "query_text": "SELECT * FROM clients"}, b"garbled"],
    )

    for service in ("web-monitor", "db-monitor", "normalizer", "correlator"):
        job = StreamJob(str(tmp_path / service), broker=topics)
        job.close_all(spark)
        serve(spark, service, job, store=store)

    events_df = EventStore(str(store)).scan(spark).select("rule", "tags").distinct()
    assert values(events_df) == [
        ("HIGH_REQUEST_RATE", ["web", "soc"]),
        ("TABLE_DUMP", ["database", "dlp", "clients"]),
    ]
    key, incident = values(topics.read(spark, schemas.INCIDENTS_TOPIC))[0]
    assert (key, json.loads(incident)["context"]["db_rules"]) == (
        b"MULTI_SOURCE_CRITICAL",
        ["TABLE_DUMP"],
    )
    assert (
        spark.read.parquet(
            str(tmp_path / "db-monitor" / "undecodable-db-queries")
        ).count()
        == 1
    )


def test_end_to_end_pipeline_populates_click_tables(spark, tmp_path):
    topics = FolderTopics(str(tmp_path / "topics"))
    store = tmp_path / "store"
    send(spark, topics, "events", [{"action": "purchase", "price": 19.99}])

    for service in ("click-stats", "click-tables"):
        job = StreamJob(str(tmp_path / service), broker=topics)
        job.close_all(spark)
        serve(spark, service, job, store=store)

    tables = ServiceContext(spark, job, store_dir=str(store)).click_tables()
    assert values(tables.windows.read(spark), "events_total", "revenue") == [
        (1, Decimal("19.99"))
    ]
    assert values(tables.actions.read(spark), "action", "action_count") == [
        ("purchase", 1)
    ]


def test_upsert_keeps_highest_offset_within_batch(spark, tmp_path):
    job = StreamJob(str(tmp_path))
    start = at(0).isoformat()
    updates = [
        {
            "window_start": start,
            "events_total": n,
            "by_action": [{"key": "view", "value": n}],
        }
        for n in (9, 3)
    ]
    send(spark, job.topics, schemas.CLICK_STATS_TOPIC, updates)

    serve(spark, "click-tables", job)

    tables = ServiceContext(spark, job).click_tables()
    assert values(tables.windows.read(spark), "events_total") == [3]
    assert values(tables.actions.read(spark), "action_count") == [3]
