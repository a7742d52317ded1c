"""Run jobs, start streaming services, and read, search and report on what they produce."""

import argparse
import inspect
import logging
import signal
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime
from pathlib import Path
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.text import decode_utf8
from watchfloor.operators import search
from watchfloor.operators.correlation import EVIDENCE_FIELDS
from watchfloor.operators.traffic import traffic_report
from watchfloor.plans.catalog import discover_jobs
from watchfloor.session import build_session
from watchfloor.settings import THRESHOLDS, Thresholds
from watchfloor.sources.event_store import EventStore
from watchfloor.sources.schemas import WEB_STATS, WEB_STATS_TOPIC
from watchfloor.sources.topics import EARLIEST, LATEST, replay_topic, topics_at
from watchfloor.streaming.job import ALLOWED_LATENESS_SECONDS, StreamJob
from watchfloor.streaming.services import SERVICES, ServiceContext
from watchfloor.streaming.shop import ClickStatsTables


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected subcommand."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("watchfloor").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (FileNotFoundError, argparse.ArgumentTypeError) as error:
        parser.exit(2, f"watchfloor: {error}\n")


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in sorted(discover_jobs().items()):
        options = ", ".join(list(inspect.signature(job).parameters)[2:])
        print(f"{name}({options})\n    {inspect.getdoc(job).splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> None:
    job = discover_jobs()[arguments.job]
    option_params = list(inspect.signature(job).parameters.values())[2:]
    parsers = {
        param.name: _OPTION_PARSERS.get(type(param.default), str)
        for param in option_params
    }
    if unknown := [name for name, _ in arguments.options if name not in parsers]:
        raise argparse.ArgumentTypeError(
            f"{arguments.job} has no option {unknown[0]}; it takes {list(parsers)}"
        )
    options = {
        name: parsers[name](text) if text else None for name, text in arguments.options
    }
    _output_result(
        job(build_session(arguments.job), arguments.data, **options), arguments
    )


def _run_service(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.service)
    job = StreamJob(
        arguments.folder, arguments.lateness, arguments.every, arguments.topics
    )
    paths = arguments.data, arguments.store
    context = ServiceContext(
        spark, job, *paths, arguments.thresholds, arguments.batch_limit, arguments.start
    )
    with _stop_on_signals() as stop_event:
        if arguments.batch_limit and (arguments.finish or arguments.close_until):
            # Drain the backlog first: windows must stay open until the last micro-batch has been read.
            context.run(arguments.service, stop_event)
            if stop_event.is_set():
                return
        if arguments.finish:
            job.close_all(spark)
        elif arguments.close_until:
            job.close_until(spark, arguments.close_until)
        context.run(arguments.service, stop_event, arguments.wall_clock)


@contextmanager
def _stop_on_signals() -> Iterator[Event]:
    stop_event = Event()
    old_handlers = {
        sig: signal.signal(sig, lambda *_: stop_event.set())
        for sig in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_event
    finally:
        for sig, handler in old_handlers.items():
            signal.signal(sig, handler)


def _read_topic(arguments: argparse.Namespace) -> None:
    messages_df = arguments.topics.read(build_session(), arguments.topic)
    _output_result(
        messages_df.select(
            *(
                decode_utf8(F.col(f"msg_{field}")).alias(field)
                for field in ("key", "value")
            )
        ),
        arguments,
    )


def _search_events(arguments: argparse.Namespace) -> None:
    events_df = EventStore(arguments.store).scan(
        build_session(), arguments.since, arguments.until
    )
    if arguments.tags:
        events_df = search.search_tags(
            events_df,
            [search.TagSearch("", tuple(arguments.tags), not arguments.any_tag)],
        )
    matches_df = search.matching_terms(events_df, **dict(arguments.terms)).select(
        *EVIDENCE_FIELDS
    )
    if arguments.words:
        matches_df = search.search_descriptions(matches_df, arguments.words)
    _output_result(matches_df.orderBy("event_time"), arguments)


def _apply_retention(arguments: argparse.Namespace) -> None:
    spark = build_session()
    store = EventStore(arguments.store)
    _output_result(store.apply_retention(spark, arguments.as_of), arguments)
    for folder in store.expired_folders(spark):
        print(f"Expired: {folder}")


def _compact_store(arguments: argparse.Namespace) -> None:
    EventStore(arguments.store).compact(build_session(), arguments.day)


def _report_sales(arguments: argparse.Namespace) -> None:
    report_df = ClickStatsTables(arguments.store).sales_report(build_session())
    _output_result(report_df.orderBy("section", "place"), arguments)


def _report_traffic(arguments: argparse.Namespace) -> None:
    report_df = traffic_report(
        replay_topic(build_session(), arguments.topics, WEB_STATS_TOPIC, WEB_STATS)
    )
    _output_result(report_df.orderBy("section", F.desc("amount"), "item"), arguments)


def _output_result(result_df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(arguments.rows, truncate=False)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text}")
    return name, value


def _load_thresholds(path: str) -> Thresholds:
    return Thresholds.from_toml(Path(path).read_text(encoding="utf-8"))


# Parsers for job options, keyed by the type of the option's default value.
_OPTION_PARSERS = {
    bool: lambda text: text.lower() == "true",
    int: int,
    date: date.fromisoformat,
    datetime: _parse_timestamp,
    dict: lambda text: dict(map(_parse_key_value, text.split(","))),
    Thresholds: _load_thresholds,
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="watchfloor", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    topics_help = "a folder of topics, or kafka://HOST:PORT"

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result as Parquet to this new folder",
    )
    output_parser.add_argument(
        "--rows", type=int, default=100, help="without --save, print this many rows"
    )

    subparsers.add_parser("list", help="list the jobs and their options").set_defaults(
        command=_list_jobs
    )

    run_parser = subparsers.add_parser(
        "run", parents=[output_parser], help="run a job over a folder of tables"
    )
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument("data", help="the folder of input tables")
    run_parser.add_argument(
        "options",
        nargs="*",
        type=_parse_key_value,
        metavar="NAME=VALUE",
        help="the job's options",
    )
    run_parser.set_defaults(command=_run_job)

    serve_parser = subparsers.add_parser(
        "serve", help="start or resume a streaming service"
    )
    serve_parser.add_argument("service", choices=SERVICES)
    serve_parser.add_argument(
        "folder", help="the service's own folder, for checkpoints and output"
    )
    serve_parser.add_argument(
        "--data", help="read the feeds from this folder instead of from the topics"
    )
    serve_parser.add_argument("--topics", type=topics_at, help=topics_help)
    serve_parser.add_argument(
        "--store", help="the folder of the shared event store and click tables"
    )
    serve_parser.add_argument(
        "--thresholds", type=_load_thresholds, default=THRESHOLDS, metavar="TOML"
    )
    serve_parser.add_argument(
        "--every",
        type=int,
        metavar="SECONDS",
        help="keep running, with one batch per interval",
    )
    serve_parser.add_argument(
        "--start",
        choices=(EARLIEST, LATEST),
        default=EARLIEST,
        help="where a first run joins topics",
    )
    serve_parser.add_argument(
        "--batch-limit",
        "--files-per-batch",
        type=int,
        metavar="N",
        help="files, or Kafka messages, per micro-batch",
    )
    serve_parser.add_argument(
        "--lateness",
        type=int,
        default=ALLOWED_LATENESS_SECONDS,
        metavar="SECONDS",
        help="how long windows wait for late rows",
    )
    serve_parser.add_argument(
        "--wall-clock",
        action="store_true",
        help="also close windows while the feed is quiet",
    )
    serve_parser.add_argument(
        "--close-until",
        type=_parse_timestamp,
        metavar="TIME",
        help="the feed is complete up to this time",
    )
    serve_parser.add_argument(
        "--finish",
        action="store_true",
        help="the feed has ended for good: emit all open windows",
    )
    serve_parser.set_defaults(command=_run_service)

    read_parser = subparsers.add_parser(
        "read", parents=[output_parser], help="replay a topic from its start"
    )
    read_parser.add_argument("topics", type=topics_at, help=topics_help)
    read_parser.add_argument("topic")
    read_parser.set_defaults(command=_read_topic)

    search_parser = subparsers.add_parser(
        "search", parents=[output_parser], help="search an event store"
    )
    search_parser.add_argument("store", help="the folder of the event store")
    search_parser.add_argument(
        "terms", nargs="*", type=_parse_key_value, metavar="FIELD=VALUE"
    )
    search_parser.add_argument("--since", type=_parse_timestamp, metavar="TIME")
    search_parser.add_argument("--until", type=_parse_timestamp, metavar="TIME")
    search_parser.add_argument(
        "--words", help="keep events whose description has any of these words"
    )
    search_parser.add_argument(
        "--tag",
        dest="tags",
        action="append",
        help="keep events with this tag; may be repeated",
    )
    search_parser.add_argument(
        "--any-tag", action="store_true", help="one of the tags is enough"
    )
    search_parser.set_defaults(command=_search_events)

    retain_parser = subparsers.add_parser(
        "retain",
        parents=[output_parser],
        help="age an event store's days and expire the oldest",
    )
    retain_parser.add_argument("store", help="the folder of the event store")
    retain_parser.add_argument(
        "as_of", type=date.fromisoformat, help="the day from which ages count"
    )
    retain_parser.set_defaults(command=_apply_retention)

    compact_parser = subparsers.add_parser(
        "compact", help="merge the small files that a stream has left in a past day"
    )
    compact_parser.add_argument("store", help="the folder of the event store")
    compact_parser.add_argument("day", type=date.fromisoformat)
    compact_parser.set_defaults(command=_compact_store)

    sales_parser = subparsers.add_parser(
        "sales",
        parents=[output_parser],
        help="report sales from stored click statistics",
    )
    sales_parser.add_argument(
        "store", help="the folder that the click-tables service keeps current"
    )
    sales_parser.set_defaults(command=_report_sales)

    traffic_parser = subparsers.add_parser(
        "traffic",
        parents=[output_parser],
        help="report traffic from published statistics",
    )
    traffic_parser.add_argument("topics", type=topics_at, help=topics_help)
    traffic_parser.set_defaults(command=_report_traffic)
    return parser
