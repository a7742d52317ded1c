"""Test writers and stores: idempotency, retention, upserts, bulk loads and log folder ingestion."""

import json
import logging
from dataclasses import replace
from datetime import date
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import awkward
from tests.made_up import (
    at,
    append_input_file,
    event,
    make_df,
    make_log_line,
    message,
    request,
    values,
)
from watchfloor.operators import records
from watchfloor.operators.events import build_store_records
from watchfloor.operators.incident_table import IncidentTable
from watchfloor.operators.unique_load import select_insertable_rows
from watchfloor.plans.access_logs.jobs import access_log_ingest
from watchfloor.plans.business.jobs import client_bulk_load
from watchfloor.plans.shop.jobs import shop_message_decode
from watchfloor.settings import SUSTAINED_ATTACK
from watchfloor.sources import folders, schemas, workspace
from watchfloor.sources.event_store import EventStore
from watchfloor.sources.log_files import read_log_folder
from watchfloor.sources.topics import FolderTopics
from watchfloor.streaming.job import StreamJob, run_until_terminated
from watchfloor.streaming.shop import ClickStatsTables


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    [file, *_] = workspace.materialize(spark.range(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_cluster_without_checkpoint_dir_raises():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(fake_spark)


def test_incident_refresh_syncs_with_store_and_recomputes_only_changed_days(
    spark, tmp_path
):
    store = EventStore(str(tmp_path))
    table = IncidentTable(str(tmp_path / "incidents"), store)

    def load_and_get_ticks(load_id: str, *seconds: int) -> list:
        store.write(
            make_df(
                spark,
                schemas.EVENT,
                [event("wazuh", "WAZUH_550", n, host="h") for n in seconds],
            ),
            load_id,
        )
        table.refresh(spark)
        return values(spark.read.schema("tick timestamp").parquet(table.path), "tick")

    midnight_ticks = [at(60 * minute) for minute in range(-1, 4)]
    assert load_and_get_ticks("first", -61) == midnight_ticks
    old_partition = tmp_path / "records/outcome=stored/event_date=2025-02-28/load=first"
    for file in old_partition.glob("*.parquet"):
        file.write_bytes(
            bytes(file.stat().st_size)
        )  # Corrupt the file so that any read of it fails.
    assert len(load_and_get_ticks("second", 9 * 86400)) == 10
    assert len(load_and_get_ticks("first")) == 5

    IncidentTable(table.path, store, [SUSTAINED_ATTACK]).refresh(spark)
    assert table.read(spark).isEmpty()


def test_interrupted_append_completes_on_retry_without_duplicates(
    spark, tmp_path, monkeypatch
):
    store = EventStore(str(tmp_path))
    original_rename = folders.rename
    events_df = make_df(
        spark, schemas.EVENT, [event("db", "A", -1), event("db", "B", 0)]
    )

    def fail_on_second_partition(spark, path: str, new_path: str) -> None:
        if path.endswith("03-01"):
            raise OSError("made-up outage")
        original_rename(spark, path, new_path)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(folders, "rename", fail_on_second_partition)
        store.append(events_df, "load")
    for _ in range(2):
        store.append(events_df, "load")

    assert values(store.scan(spark), "rule") == ["A", "B"]


def test_compaction_preserves_exactly_once_for_scans_streams_and_retried_appends(
    spark, tmp_path
):
    store = EventStore(str(tmp_path))
    job = StreamJob(str(tmp_path / "follower"))
    sink = job.table("inbox", "rule string")

    for rules in ("AB", "AC"):
        for rule in rules:
            store.append(make_df(spark, schemas.EVENT, [event("db", rule)]), rule)
        run_until_terminated([job.start("follow", store.follow(spark), sink.write)])
        store.compact(spark, date(2025, 3, 1))

    assert (
        values(store.scan(spark), "rule") == values(sink.read(spark)) == ["A", "B", "C"]
    )
    assert len(store.scan(spark).inputFiles()) == 2


def test_write_overwrites_only_its_own_load_and_scan_prunes_partitions(spark, tmp_path):
    store = EventStore(str(tmp_path))
    store.write(
        make_df(
            spark,
            schemas.EVENT,
            [event("db", "OLD", seconds) for seconds in (-1, 86400)],
        ),
        "other",
    )
    store.write(
        make_df(
            spark,
            schemas.EVENT,
            [event("db", "MISTAKEN", seconds) for seconds in (-1, 0)],
        ),
        "own",
    )
    store.write(make_df(spark, schemas.EVENT, [event("db", "NEW", 5)]), "own")
    assert values(store.scan(spark), "event_time", "rule") == [
        (at(-1), "OLD"),
        (at(5), "NEW"),
        (at(86400), "OLD"),
    ]

    last_partition = tmp_path / "records/outcome=stored/event_date=2025-03-02"
    (last_partition / "load=other/unreadable.parquet").write_text(
        "corrupted for the test"
    )
    assert values(store.scan(spark, at(-1), at(86400)), "rule") == ["NEW", "OLD"]


def test_store_files_are_sorted_for_data_skipping(spark, tmp_path):
    rows = [
        event("web", "A", 1),
        event("db", "B", 2),
        event("db", "A", 4),
        event("db", "A", 3),
    ]
    EventStore(str(tmp_path)).write(
        make_df(spark, schemas.EVENT, rows).coalesce(1), "load"
    )

    [file] = tmp_path.rglob("*.parquet")
    assert pq.ParquetFile(file).read()["event_time"].to_pylist() == [
        at(3),
        at(4),
        at(2),
        at(1),
    ]


def test_retention_is_idempotent_and_expired_partitions_stay_excluded(spark, tmp_path):
    store = EventStore(str(tmp_path))
    store.write(
        make_df(
            spark,
            schemas.EVENT,
            [event("db", "A", 86400 * day) for day in range(-4, 2)],
        ),
        "history",
    )

    report = values(store.apply_retention(spark, date(2025, 3, 1)))
    assert [row[1:] for row in report] == [
        ("expired", 1, 0),
        *((t, 1, 1) for t in "cold cold warm hot hot".split()),
    ]
    assert set(
        values(store.apply_retention(spark, date(2052, 3, 1)), "events_after")
    ) == {0}

    oldest_partition = tmp_path / "records/outcome=stored/event_date=2025-02-25"
    (oldest_partition / "load=history/unreadable.parquet").write_text(
        "corrupted for the test"
    )
    assert values(store.apply_retention(spark, date(2025, 3, 1))) == report
    assert store.expired_folders(spark) == [f"file:{oldest_partition}"]

    store.write(
        make_df(spark, schemas.EVENT, [event("db", "LATE", -9 * 86400)]), "late"
    )
    store.write(
        build_store_records(
            make_df(
                spark, "siem_messages", [message(b"", -9 * 86400, topic="web-logs")]
            )
        ),
        "letters",
    )
    assert store.dead_letters(spark).isEmpty()
    assert values(store.scan(spark), "rule") == ["A"] * 5


def click_stats(spark, *revisions):
    rows = [
        {
            "window_start": at(start),
            "revised_at": at(revised_at),
            "events_total": sum(action_counts.values()),
        }
        | {"by_action": list(action_counts.items())}
        for start, revised_at, action_counts in revisions
    ]
    return make_df(spark, f"{schemas.CLICK_STATS}, revised_at timestamp", rows)


def test_upsert_keeps_latest_revision_and_preserves_omitted_actions(spark, tmp_path):
    tables = ClickStatsTables(str(tmp_path))
    first_df = click_stats(
        spark, (0, 60, {"view": 2, "click": 1}), (-10, 60, {"view": 1})
    )
    second_df = click_stats(spark, (0, 180, {"view": 1}), (0, 120, {"view": 5}))

    for updates_df in (first_df, second_df, first_df):
        tables.upsert(updates_df)

    assert values(tables.windows.read(spark), "window_start", "events_total") == [
        (at(-10), 1),
        (at(0), 1),
    ]
    assert values(
        tables.actions.read(spark).filter(F.col("window_start") == at(0)),
        "action",
        "revised_at",
    ) == [
        ("click", at(60)),
        ("view", at(180)),
    ]


def test_uncommitted_upsert_leaves_table_unchanged_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    windows = ClickStatsTables(str(tmp_path)).windows
    updates_df = click_stats(spark, (10, 120, {"view": 2})).drop("by_action")
    windows.upsert(click_stats(spark, (0, 60, {"view": 1})).drop("by_action"))

    with monkeypatch.context() as patch:
        patch.setattr(folders, "write_json", lambda *_: None)
        windows.upsert(updates_df)
    assert values(windows.read(spark), "events_total") == [1]
    windows.upsert(updates_df)

    assert values(windows.read(spark), "events_total") == [1, 2]
    assert len(windows.unused_folders(spark)) == 1


def test_partition_over_part_limit_is_compacted_without_modifying_existing_files(
    spark, tmp_path
):
    windows = replace(ClickStatsTables(str(tmp_path)).windows, parts_per_day=2)
    windows.upsert(
        click_stats(spark, (-10, 60, {"view": 1}), (0, 60, {"view": 9})).drop(
            "by_action"
        )
    )
    snapshot_df = windows.read(spark)

    for revision in [(10, 60, {"view": 5}), (0, 60, {"view": 3})]:
        windows.upsert(click_stats(spark, revision).drop("by_action"))

    assert values(windows.read(spark), "events_total") == [1, 3, 5]
    assert len({Path(file).parent for file in windows.read(spark).inputFiles()}) == 2
    assert len(windows.unused_folders(spark)) == 3
    assert values(snapshot_df, "events_total") == [1, 9]


def test_plain_date_partitioned_table_supports_upserts(spark, tmp_path):
    windows = ClickStatsTables(str(tmp_path)).windows
    existing_df = click_stats(spark, (0, 60, {"view": 9}), (10, 60, {"view": 1})).drop(
        "by_action"
    )
    existing_df.write.parquet(f"{windows.path}/event_date=2025-03-01")

    windows.upsert(click_stats(spark, (0, 60, {"view": 3})).drop("by_action"))

    assert values(windows.read(spark), "events_total") == [1, 3]


def test_error_message_identifies_missing_input(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="click_windows"):
        ClickStatsTables(str(tmp_path)).sales_report(spark)
    with pytest.raises(FileNotFoundError, match="Log folder"):
        access_log_ingest(spark, str(tmp_path / "absent"), text_logs=True)


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, configure):
    lines = [f"line {number} é" if number % 7 else "" for number in range(1, 400)]
    (tmp_path / "big.log").write_text("\n".join(lines) + "\n", encoding="utf-8")
    configure({"spark.sql.files.maxPartitionBytes": "500"})

    assert values(read_log_folder(spark, str(tmp_path)), "line_no", "line") == list(
        enumerate(lines, start=1)
    )


def test_ingest_publishes_quarantines_and_reports(spark, tmp_path, caplog):
    log_dir = tmp_path / "logs"
    output_dir = tmp_path / "out"
    log_dir.mkdir()
    (log_dir / "a.log").write_text(
        "\n".join([make_log_line(ip="a"), "not a request", make_log_line(ip="b")])
    )

    with caplog.at_level(logging.INFO, "watchfloor"):
        for _ in range(2):
            requests_df = access_log_ingest(
                spark, str(log_dir), str(output_dir), text_logs=True
            )

    assert values(requests_df, "line_no", "ip") == [(1, "a"), (3, "b")]
    assert values(
        FolderTopics(str(output_dir / "topics")).read(spark, "web-logs"), "msg_key"
    ) == [b"a", b"b"]
    assert values(
        spark.read.parquet(str(output_dir / "rejected")), "line_no", "line"
    ) == [(2, "not a request")]
    assert "Sent 2 requests and skipped 1 lines" in caplog.text


def test_rejected_clicks_preserve_offset_and_raw_payload(spark, tmp_path):
    append_input_file(
        tmp_path,
        "shop_messages",
        [message({"action": "view"}), message(b"\xff", msg_offset=-1)],
    )

    assert shop_message_decode(spark, str(tmp_path), str(tmp_path)).count() == 1
    assert values(
        spark.read.parquet(str(tmp_path / "rejected")), "msg_offset", "msg_value"
    ) == [(-1, b"\xff")]


def insert_sequentially(existing: list[dict], intake: list[dict]) -> list[int]:
    def get_unique_keys(row: dict) -> set:
        return {
            (name, row[name])
            for name in ("email", "numero_client")
            if row[name] is not None
        }

    used_keys = set().union(*map(get_unique_keys, existing))
    inserted_ids = []
    for row in sorted(intake, key=lambda row: row["intake_id"]):
        if used_keys.isdisjoint(get_unique_keys(row)):
            used_keys |= get_unique_keys(row)
            inserted_ids.append(row["intake_id"])
    return inserted_ids


def test_bulk_load_matches_sequential_inserts_and_rerun_adds_only_null_key_rows(
    spark, awkward_dir, tmp_path
):
    tables = awkward.tables(seed=1)
    accounts = tables["client_accounts"]
    intake = tables["client_intake"]

    inserted_df = client_bulk_load(spark, awkward_dir, str(tmp_path)).filter("inserted")
    stored_df = spark.read.parquet(str(tmp_path / "clients"))
    assert values(inserted_df, "intake_id") == insert_sequentially(accounts, intake)
    assert values(stored_df, "id", "email") == sorted(
        [(row["id"], row["email"]) for row in accounts]
        + values(inserted_df, "client_id", "email")
    )
    assert stored_df.select("id").distinct().count() == stored_df.count()

    rerun_df = client_bulk_load(spark, awkward_dir, str(tmp_path))
    null_key_ids = [
        row["intake_id"]
        for row in intake
        if row["email"] is None and row["numero_client"] is None
    ]
    assert (rerun_df.count(), values(rerun_df.filter("inserted"), "intake_id")) == (
        len(intake),
        null_key_ids,
    )


@pytest.mark.parametrize(("length", "turn"), [(600, 1000), (100, 41)])
def test_chained_unique_key_conflicts_insert_every_other_row(spark, length, turn):
    intake = [
        {"intake_id": n, "email": f"e{n // 2}", "numero_client": f"e{(n + 1) // 2}"}
        for n in range(length)
    ]
    Random(7).shuffle(intake)
    intake_df = make_df(spark, "client_intake", intake)

    insertable_df = select_insertable_rows(
        intake_df.limit(0), intake_df, ["email", "numero_client"], "intake_id", turn
    )

    assert (
        values(insertable_df)
        == insert_sequentially([], intake)
        == list(range(0, length, 2))
    )


def test_pagination_with_large_offset(spark, many_partitions):
    assert values(
        records.page_records(spark.range(1000), [F.desc("id")], limit=3, offset=700),
        "id",
    ) == [297, 298, 299]
