"""Cross-feed checks: missing and duplicate messages, ingest outcomes, hot partitions and IP address profiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchfloor.functions.logic import record, saturating_sum, total
from watchfloor.functions.text import fill_null
from watchfloor.functions.times import HOUR, MICROS_PER_SECOND, MINUTE, period_start
from watchfloor.operators.requests import is_http_error
from watchfloor.operators.rows import union_all
from watchfloor.settings import UNKNOWN_USER
from watchfloor.sources.schemas import FAILED, SKIPPED, STORED

LATENESS_THRESHOLDS_SECONDS = (10, MINUTE, 5 * MINUTE, 30 * MINUTE, 2 * HOUR, 12 * HOUR)

# Each bitmap word holds 32 offsets. Each block covers about a million offsets and is sorted by a single task.
_WORD_BITS = 5
_BLOCK_BITS = 20


def audit_deliveries(
    messages: DataFrame, group_cols: Sequence[str], block_bits: int = _BLOCK_BITS
) -> DataFrame:
    """Count deliveries, redeliveries and missing offsets between each partition's first and last offset.

    Offsets are aggregated into bitmaps before the first shuffle. Bitmaps are then merged into blocks and blocks into
    partitions, so no task sorts a whole partition's messages.
    """
    bitmaps = messages.groupBy(
        *group_cols,
        F.expr(
            f"shiftleft(shiftright(msg_offset, {_WORD_BITS}), {_WORD_BITS}) AS base"
        ),
    ).agg(
        F.expr(
            f"bit_or(shiftleft(1L, int(pmod(msg_offset, {1 << _WORD_BITS})))) AS bits"
        ),
        F.count("*").alias("deliveries"),
    )
    zero_runs = F.regexp_extract_all(F.bin("bits"), F.lit("(0+)1"), 1)
    offset_ranges = bitmaps.withColumn("holes", zero_runs).selectExpr(
        *group_cols,
        "deliveries",
        "deliveries - bit_count(bits) AS redelivered",
        "base + bit_count((bits & -bits) - 1) AS first_offset",
        "base + (length(bin(bits)) - 1) AS last_offset",
        "length(array_join(holes, '')) AS missing",
        "size(holes) AS gaps",
        "length(array_max(holes)) AS longest_gap",
    )
    blocks = _merge_offset_ranges(
        offset_ranges.withColumn("block", F.shiftright("first_offset", block_bits)),
        [*group_cols, "block"],
    )
    return _merge_offset_ranges(blocks, group_cols)


def _merge_offset_ranges(
    offset_ranges: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    previous_end = F.lag("last_offset").over(
        Window.partitionBy(*group_cols).orderBy("first_offset")
    )
    gap_size = F.col("between")
    return (
        offset_ranges.withColumn(
            "between", fill_null(F.col("first_offset") - 1 - previous_end, 0)
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.sum("redelivered").alias("redelivered"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.sum(F.col("missing") + gap_size).alias("missing"),
            (F.sum("gaps") + F.count_if(gap_size > 0)).alias("gaps"),
            F.max(F.greatest("longest_gap", gap_size)).alias("longest_gap"),
        )
    )


def ingest_counts(outcomes: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count the accepted, skipped and failed rows per feed, based on each row's ``outcome``."""
    aliases = {STORED: "accepted", SKIPPED: "skipped", FAILED: "failed"}
    counts = [
        F.count_if(F.col("outcome") == outcome).alias(name)
        for outcome, name in aliases.items()
    ]
    return outcomes.groupBy(*group_cols).agg(*counts, F.count("*").alias("total"))


def lateness_profile(
    messages: DataFrame, thresholds_seconds: Sequence[int] = LATENESS_THRESHOLDS_SECONDS
) -> DataFrame:
    """Count messages per ``feed`` whose delay from ``event_time`` to ``received_at`` exceeds each threshold."""
    delay = F.unix_micros("received_at") - F.unix_micros("event_time")
    late_counts = [
        record(
            wait_seconds=threshold,
            late=F.count_if(delay > threshold * MICROS_PER_SECOND),
        )
        for threshold in thresholds_seconds
    ]
    feed_counts = messages.groupBy("feed").agg(
        F.array(*late_counts).alias("trials"), F.count("*").alias("messages")
    )
    return feed_counts.select("feed", F.inline("trials"), "messages").withColumn(
        "late_share", F.expr("late / messages")
    )


def find_hot_partitions(messages: DataFrame, skew_factor: float = 2) -> DataFrame:
    """Find partitions whose per-minute message count exceeds ``skew_factor`` times the mean of the feed's other partitions.

    ``messages`` must have ``feed``, ``msg_partition``, ``received_at`` and ``key``. Each result includes the most
    frequent key.
    """
    minute = period_start("received_at", MINUTE).alias("minute_start")
    top_key = F.min_by("key", F.struct(-F.col("count"), "key")).alias("top_key")
    partition_counts = (
        messages.groupBy(
            "feed", minute, "msg_partition", fill_null("key", UNKNOWN_USER).alias("key")
        )
        .count()
        .groupBy("feed", "minute_start", "msg_partition")
        .agg(
            F.sum("count").alias("messages"),
            top_key,
            F.max("count").alias("top_key_messages"),
        )
    )
    feed_minute = Window.partitionBy("feed", "minute_start")
    others_mean = F.try_divide(
        F.sum("messages").over(feed_minute) - F.col("messages"),
        F.count("*").over(feed_minute) - 1,
    )
    return (
        partition_counts.withColumn("others_mean", others_mean)
        .filter(F.col("messages") > skew_factor * F.col("others_mean"))
        .select(
            "feed",
            "minute_start",
            "msg_partition",
            "messages",
            "others_mean",
            "top_key",
            "top_key_messages",
        )
    )


def build_address_profiles(
    web_rows: DataFrame, statements: DataFrame, host_alerts: DataFrame
) -> DataFrame:
    """Summarize web, database and host activity per source IP address, with first and last seen times."""
    events_by_feed = {
        "web": web_rows.select(
            "ip", "event_time", is_http_error().cast("bigint").alias("amount")
        ),
        "db": statements.selectExpr(
            "ip_source AS ip",
            "event_time",
            "rows_returned AS amount",
            "user_db AS target",
        ),
        "host": host_alerts.selectExpr("ip", "event_time", "host AS target"),
    }
    target_stats = (
        union_all(
            events.withColumn("feed", F.lit(name))
            for name, events in events_by_feed.items()
        )
        .filter("ip <> ''")
        .groupBy("ip", "feed", "target")
        .agg(
            F.count("*").alias("rows"),
            F.sum("amount").alias("amount"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )

    def get_feed_value(feed_name: str, column: str) -> Column:
        return F.when(F.col("feed") == feed_name, F.col(column))

    return target_stats.groupBy("ip").agg(
        total(get_feed_value("web", "rows")).alias("requests"),
        total(get_feed_value("web", "amount")).alias("http_errors"),
        total(get_feed_value("db", "rows")).alias("statements"),
        F.count(get_feed_value("db", "target")).alias("db_accounts"),
        saturating_sum(get_feed_value("db", "amount")).alias("rows_returned"),
        total(get_feed_value("host", "rows")).alias("host_alert_count"),
        F.count(get_feed_value("host", "target")).alias("hosts"),
        sum(
            F.max((F.col("feed") == name).cast("int")) for name in events_by_feed
        ).alias("feeds"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
