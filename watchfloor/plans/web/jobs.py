"""Jobs over ``web_requests``."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from watchfloor.functions.text import listed, format_pairs
from watchfloor.models import client_clusters, request_rarity
from watchfloor.operators import requests, sketches, traffic, web_hunts, web_rules
from watchfloor.sources.tables import stream_table, read_table, write_day_partitions
from watchfloor.sources.workspace import make_shared_path
from watchfloor.streaming import web
from watchfloor.streaming.job import StreamJob
from watchfloor.streaming.windows import WindowedService


def web_window_stats_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the request stream into exact traffic statistics per ten-second window, and return the published rows."""
    stats_df = _replay_web_requests(spark, data_dir, output_dir, web.web_stats)
    count_cols = {
        name: format_pairs(name) for name in ("status_classes", "methods", "top_paths")
    }
    return stats_df.withColumns(
        {**count_cols, "suspicious_ips": listed("suspicious_ips")}
    )


def web_monitor_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the five detection rules to the request stream, publish alerts and statistics, and return the alerts."""
    return web_rules.flat_web_alerts(
        _replay_web_requests(spark, data_dir, output_dir, web.web_monitor)
    )


def web_event_time_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count streamed requests by event time, quarantining those whose arrival time differs by over two minutes."""
    return _replay_web_requests(spark, data_dir, output_dir, web.event_time_counts)


def web_sessions_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize the request stream by IP, with a thirty-minute inactivity timeout."""
    return _replay_web_requests(spark, data_dir, output_dir, web.sessions)


def web_request_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return individual requests that target a watched path or come from a known scanner."""
    flagged_df = requests.flagged_requests(read_table(spark, data_dir, "web_requests"))
    return flagged_df.withColumn("scanners", listed("scanners")).select(
        "msg_partition",
        "msg_offset",
        "event_time",
        "ip",
        "path",
        "status",
        "ua",
        "watched_path",
        "scanners",
    )


def web_alerts_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-run the five detection rules on historical requests and attribute each alert to all its source IPs."""
    return web_rules.flat_web_alerts(
        web_rules.attributed_web_alerts(_read_web_requests(spark, data_dir))
    )


def web_top_paths_per_window(
    spark: SparkSession, data_dir: str, count: int = traffic.PATHS_PER_WINDOW
) -> DataFrame:
    """Rank the ``count`` most requested paths (default five) in each ten-second window, one row per path."""
    return traffic.top_paths_per_window(_read_web_requests(spark, data_dir), count)


def web_top_paths_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's ten most requested paths, and report how much the per-window top-five lists undercount them."""
    return traffic.top_paths_per_day(_read_web_requests(spark, data_dir))


def watched_paths_served(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the probes that returned content, and may have leaked data, per day and watched path."""
    return web_hunts.summarize_watched_paths(_read_web_requests(spark, data_dir))


def coordinated_floods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which three or more IPs exceeded the request limit simultaneously."""
    return web_hunts.find_coordinated_floods(_read_web_requests(spark, data_dir))


def login_guessing_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find brute-force runs of ten or more failed logins from one IP, and flag those ending in a successful login."""
    return web_hunts.find_brute_force_runs(_read_web_requests(spark, data_dir))


def estimate_unique_visitors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write hourly sketches of client IPs and roll them up into hourly, daily and overall unique visitor estimates."""
    path = f"{output_dir or make_shared_path(spark, 'visitors')}/hourly_sketches"
    hourly_sketches_df = sketches.hourly_visitor_sketches(
        _read_web_requests(spark, data_dir)
    )
    return sketches.roll_up_visitors(
        write_day_partitions(hourly_sketches_df, path, "hour", data_dir)
    )


def find_approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the IPs and paths that account for roughly 1% or more of a day's requests, without counting every value."""
    return sketches.heavy_hitters(_read_web_requests(spark, data_dir), ["ip", "path"])


def cluster_web_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group client IPs into four behavioural clusters to separate visitors, crawlers, scanners and brute-force attackers."""
    valid_df = read_table(spark, data_dir, "web_requests").filter(
        requests.has_required_fields()
    )
    return client_clusters.cluster_clients(
        client_clusters.compute_client_features(valid_df)
    )


def score_web_request_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request by path and user agent rarity. High scores that are not ``watch_listed`` are new anomalies."""
    requests_df = read_table(spark, data_dir, "web_requests")
    projected_df = requests_df.select(
        "msg_partition", "msg_offset", "received_at", "ip", "path", "status", "ua"
    )
    is_watch_listed = (requests.is_watched_path() | requests.is_scanner()).eqNullSafe(
        True
    )
    scored_df = request_rarity.score_requests(
        projected_df, request_rarity.fit_rarity_model(requests_df)
    )
    return scored_df.withColumn("watch_listed", is_watch_listed)


def _read_web_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.timestamped_requests(read_table(spark, data_dir, "web_requests"))


def _replay_web_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    service_factory: Callable[[StreamJob], WindowedService],
) -> DataFrame:
    return service_factory(StreamJob.one_off(spark, output_dir)).replay(
        stream_table(spark, data_dir, "web_requests")
    )
