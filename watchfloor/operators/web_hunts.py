"""Detect web attacks that span many windows: successful probes, coordinated floods and brute-force logins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.logic import saturating_sum
from watchfloor.functions.times import DAY, MINUTE, period_index, add_seconds, utc_date
from watchfloor.operators.requests import is_served, is_watched_path
from watchfloor.operators.rows import join_salted
from watchfloor.operators.runs import find_runs
from watchfloor.operators.traffic import requests_per_window
from watchfloor.settings import WEB_RULES, WebRules
from watchfloor.sources.workspace import materialize

LOGIN_PATHS = ("/login", "/admin/", "/wp-login.php")
AUTH_FAILURE_STATUSES = (401, 403)


def summarize_watched_paths(
    requests: DataFrame, rules: WebRules = WEB_RULES
) -> DataFrame:
    """Count probes per day and watched path, with the count, distinct IPs, bytes and earliest time of those served."""

    def if_served(column: str) -> Column:
        return F.when(is_served(), F.col(column))

    probes = requests.filter(is_watched_path(rules))
    return probes.groupBy(utc_date("event_time").alias("event_date"), "path").agg(
        F.count("*").alias("probes"),
        F.count_if(is_served()).alias("served"),
        F.count_distinct(if_served("ip")).alias("served_ips"),
        saturating_sum(if_served("bytes")).alias("served_bytes"),
        F.min(if_served("event_time")).alias("first_served"),
    )


def find_coordinated_floods(
    requests: DataFrame, rules: WebRules = WEB_RULES, min_addresses: int = 3
) -> DataFrame:
    """Return one row per run of consecutive windows in which at least ``min_addresses`` IPs exceeded the rate limit."""
    seconds = rules.window_seconds
    counts = requests_per_window(requests, "ip", seconds)
    flooding = materialize(counts.filter(F.col("requests") > rules.request_limit))
    windows = flooding.groupBy("window_start").agg(
        F.count("*").alias("addresses"), F.sum("requests").alias("requests")
    )
    floods = find_runs(
        windows.filter(F.col("addresses") >= min_addresses),
        keys=[],
        order=["window_start"],
        chunk=period_index("window_start", DAY),
        continues=lambda previous, current: current.window_start
        == add_seconds(previous.window_start, seconds),
        sums=["requests"],
        peaks=["requests"],
    )
    flood_windows = floods.select(
        F.col("first.window_start").alias("flood_start"),
        add_seconds("last.window_start", seconds).alias("flood_end"),
        "requests",
        "peak_requests",
        F.expr(
            f"explode(sequence(first.window_start, last.window_start, INTERVAL {seconds} SECONDS)) AS window_start"
        ),
    )
    return (
        join_salted(
            flooding.drop("requests"), flood_windows, ["window_start"], spread_by=["ip"]
        )
        .groupBy("flood_start", "flood_end", "requests", "peak_requests")
        .agg(F.count_distinct("ip").alias("addresses"))
        .select("flood_start", "flood_end", "addresses", "requests", "peak_requests")
    )


def find_brute_force_runs(
    requests: DataFrame,
    paths: Sequence[str] = LOGIN_PATHS,
    min_failures: int = 10,
    max_gap_seconds: int = 60,
) -> DataFrame:
    """Return each run of at least ``min_failures`` failed logins per IP, and whether the next attempt succeeded."""

    def is_within_gap(previous: Column, current: Column) -> Column:
        return current.event_time <= add_seconds(previous.event_time, max_gap_seconds)

    def is_repeat_failure(previous: Column, current: Column) -> Column:
        both_failed = previous.status.isin(
            *AUTH_FAILURE_STATUSES
        ) & current.status.isin(*AUTH_FAILURE_STATUSES)
        return both_failed & is_within_gap(previous, current)

    order = ["event_time", "received_at", "msg_partition", "msg_offset", "status"]
    attempts = (
        requests.filter((F.col("method") == "POST") & F.col("path").isin(*paths))
        .groupBy("ip", *order)
        .agg(F.count_if(F.col("status").isin(*AUTH_FAILURE_STATUSES)).alias("failures"))
    )
    runs = find_runs(
        attempts,
        ["ip"],
        order,
        period_index("event_time", MINUTE),
        is_repeat_failure,
        sums=["failures"],
    )
    succeeded = is_within_gap(F.col("last"), F.col("following")) & F.col(
        "following.status"
    ).between(200, 399)
    return runs.filter(F.col("failures") >= min_failures).select(
        "ip",
        F.col("first.event_time").alias("first_failure"),
        F.col("last.event_time").alias("last_failure"),
        "failures",
        succeeded.eqNullSafe(True).alias("succeeded"),
    )
