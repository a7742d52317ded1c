"""The shop's clickstream: decoding, windowed statistics, the sales report and the purchase funnel."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchfloor.functions.logic import record, sorted_list, total
from watchfloor.functions.text import empty_to_null, fill_null, decode_utf8
from watchfloor.functions.times import (
    MINUTE,
    iso_time,
    resolve_event_time,
    period_index,
    period_start,
    utc_date,
    window_bounds,
)
from watchfloor.operators.messages import decode_records
from watchfloor.operators.ordering import with_position
from watchfloor.operators.rows import union_all
from watchfloor.settings import UNKNOWN_USER, WINDOW_SECONDS
from watchfloor.sources.schemas import CLICK_PAYLOAD

MONEY_TYPE = "decimal(18,2)"
CLICK_FIELDS = tuple(
    "msg_partition msg_offset received_at user_name event_id session_id page action price event_time".split()
)


def with_user_from_key(messages: DataFrame) -> DataFrame:
    """Add ``user_name``. The shop sends the user as the message key, never in the payload."""
    return messages.withColumn(
        "user_name",
        fill_null(empty_to_null(decode_utf8(F.col("msg_key"))), UNKNOWN_USER),
    )


def validate_clicks(messages: DataFrame) -> DataFrame:
    """Add the click fields to each message, with a rejection ``reason`` if it cannot be decoded or has no action."""
    decoded = with_user_from_key(decode_records(messages, CLICK_PAYLOAD))
    return decoded.select(
        *messages.columns,
        "user_name",
        *(f"payload.{name}" for name in ("event_id", "session_id", "page", "action")),
        _round_to_cents(fill_null("payload.price", 0.0)).alias("price"),
        resolve_event_time(iso_time(F.col("payload.ts"))).alias("event_time"),
        F.when(F.isnull("payload.action"), fill_null("fault", "no_action")).alias(
            "reason"
        ),
    )


def accepted_clicks(validated_messages: DataFrame) -> DataFrame:
    """Return one typed click row for each message that passed validation."""
    return validated_messages.filter("reason IS NULL").select(*CLICK_FIELDS)


def decode_clicks(messages: DataFrame) -> DataFrame:
    """Return one typed click row for each message that can be decoded and has an action."""
    return accepted_clicks(validate_clicks(messages))


def rejected_clicks(messages: DataFrame) -> DataFrame:
    """Return the original messages that failed validation, with the rejection ``reason``."""
    return (
        validate_clicks(messages)
        .dropna(subset="reason")
        .select(*messages.columns, "reason")
    )


def _round_to_cents(price: Column) -> Column:
    """Round the price half up to cents, returning null on overflow.

    Where floating-point error could change the result, the price is reparsed from the JSON as a decimal.
    """
    abs_price = F.abs(price)
    is_safe_to_cast = (abs_price < 1e11) & (F.abs(abs_price * 100 % 1 - 0.5) > 0.01)
    reparsed_price = F.from_json(
        F.col("msg_value").cast("string"), f"price {MONEY_TYPE}"
    ).price
    return F.when(is_safe_to_cast, price.try_cast(MONEY_TYPE)).when(
        abs_price <= 1e16, reparsed_price
    )


def sample_messages(messages: DataFrame, every_n: int = 50) -> DataFrame:
    """Sample every n-th message of each partition. Sampling by offset is stateless and deterministic on replay."""
    return messages.filter(F.pmod("msg_offset", F.lit(every_n)) == every_n - 1)


def tally_clicks(clicks: DataFrame) -> DataFrame:
    """Count clicks per ``user_name`` and per ``action``, summing ``price`` per action, grouped by all other columns.

    A single aggregation computes both. Each user keeps a separate row, so no task or state entry has to hold all of a
    window's users.
    """
    group_keys = clicks.drop("user_name", "action", "price").columns
    by_user = record(user_name=F.col("user_name"), action=None, price=None)
    by_action = record(user_name=None, action=F.col("action"), price=F.col("price"))
    exploded = clicks.select(*group_keys, F.inline(F.array(by_user, by_action)))
    return exploded.groupBy(*group_keys, "user_name", "action").agg(
        F.count("*").alias("events"), F.sum("price").alias("price")
    )


def click_stats_from_counts(
    click_counts: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Compute each window's click count, exact distinct user count, revenue and clicks per action."""
    is_action_row = F.col("action").isNotNull()
    return click_counts.groupBy(*window_bounds(window_seconds)).agg(
        F.sum(F.when(is_action_row, F.col("events"))).alias("events_total"),
        F.count("user_name").alias("unique_users"),
        F.sum("price").try_cast(MONEY_TYPE).alias("revenue"),
        sorted_list(
            F.when(is_action_row, record(key=F.col("action"), value=F.col("events")))
        ).alias("by_action"),
    )


def click_window_stats(
    clicks: DataFrame,
    time_column: str = "received_at",
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Compute click statistics for each non-empty tumbling window over ``time_column``."""
    windowed = clicks.select(
        period_start(time_column, window_seconds).alias("window_start"),
        "user_name",
        "action",
        "price",
    )
    return click_stats_from_counts(tally_clicks(windowed), window_seconds)


def explode_action_counts(stats: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode the ``by_action`` arrays into one row per window and action."""
    return stats.select(
        "window_start",
        F.inline("by_action").alias("action", "action_count"),
        *passthrough_columns,
    )


def click_summary(windows: DataFrame) -> DataFrame:
    """Return a single row with the window count, total clicks and total revenue."""
    return windows.agg(
        F.count("*").alias("windows"),
        total("events_total").alias("events"),
        total("revenue").try_cast(MONEY_TYPE).alias("revenue"),
    )


def action_breakdown(actions: DataFrame) -> DataFrame:
    """Return each action's click count, percentage of all clicks and frequency rank (``place``)."""
    totals = actions.groupBy("action").agg(F.sum("action_count").alias("events"))
    ranked = with_position(totals, [F.desc("events"), "action"])
    share_pct = F.col("events") * 100.0 / ranked.agg(F.sum("events")).scalar()
    return ranked.select(
        "action",
        "events",
        share_pct.alias("share_pct"),
        F.expr("int(position + 1) AS place"),
    )


def latest_click_windows(windows: DataFrame, num_windows: int = 10) -> DataFrame:
    """Return the latest ``num_windows`` windows, ranked with ``place`` 1 as the most recent."""
    newest_first = F.desc("window_start")
    rank = F.row_number().over(Window.orderBy(newest_first)).alias("place")
    latest = windows.orderBy(newest_first).limit(num_windows)
    return latest.select(
        rank,
        "window_start",
        F.col("events_total").alias("events"),
        "unique_users",
        "revenue",
    )


def sales_report(windows: DataFrame, actions: DataFrame) -> DataFrame:
    """Union the summary, action breakdown and latest windows into one table with a ``section`` column."""
    sections = {
        "summary": click_summary(windows).withColumn("place", F.lit(1)),
        "actions": action_breakdown(actions),
        "latest": latest_click_windows(windows),
    }
    report = union_all(
        df.withColumn("section", F.lit(name)) for name, df in sections.items()
    )
    return report.select(
        "section",
        "place",
        "action",
        "window_start",
        "windows",
        "events",
        "unique_users",
        "revenue",
        "share_pct",
    )


def deduplicate_clicks(clicks: DataFrame) -> DataFrame:
    """Keep the earliest delivery per ``click_key``: the event ID, or the partition and offset if the ID is null."""
    fallback_key = F.when(
        F.col("event_id").isNull(), F.struct("msg_partition", "msg_offset")
    )
    dedup_key = record(event_id=F.col("event_id"), position=fallback_key).alias(
        "click_key"
    )
    delivery = F.struct(
        "received_at",
        "msg_partition",
        "msg_offset",
        "user_name",
        "action",
        "price",
        "event_time",
    )
    return (
        clicks.groupBy(dedup_key)
        .agg(F.min(delivery).alias("first"))
        .select("click_key", "first.*")
    )


def purchase_funnel(clicks: DataFrame) -> DataFrame:
    """Count the sessions started each day and how many reached each funnel step in order: view, cart, purchase.

    It is enough to check a session's first view, the first add-to-cart after that, and its last purchase. These are
    pre-aggregated per minute to limit skew, so a long-running bot session reaches its final task as a few rows per
    minute.
    """

    def get_action_time(action: str) -> Column:
        return F.when(F.col("action") == action, F.col("event_time"))

    def keep_if_after_first_view(column: str) -> Column:
        return F.when(F.col(column) > F.col("first_view"), F.col(column))

    steps = (
        clicks.filter(F.col("session_id").isNotNull())
        .withColumns(
            {
                "minute": period_index("event_time", MINUTE),
                "cart": get_action_time("add_to_cart"),
            }
        )
        .groupBy("session_id", "minute", "cart")
        .agg(
            F.min("event_time").alias("began"),
            F.min(get_action_time("view")).alias("view"),
            F.max(get_action_time("purchase")).alias("purchase"),
        )
    )
    time_aggs = (
        F.min("began").alias("began"),
        F.min("view").alias("view"),
        F.max("purchase").alias("purchase"),
    )
    steps_by_minute = (
        steps.withColumn(
            "first_view", F.min("view").over(Window.partitionBy("session_id", "minute"))
        )
        .groupBy("session_id", "minute")
        .agg(
            *time_aggs,
            F.min("cart").alias("cart"),
            F.min(keep_if_after_first_view("cart")).alias("cart_after_view"),
        )
    )
    sessions = (
        steps_by_minute.withColumn(
            "first_view", F.min("view").over(Window.partitionBy("session_id"))
        )
        .groupBy("session_id")
        .agg(
            *time_aggs,
            F.min(F.least(keep_if_after_first_view("cart"), "cart_after_view")).alias(
                "cart"
            ),
        )
    )
    daily_counts = sessions.groupBy(utc_date("began").alias("session_date")).agg(
        F.count("*").alias("sessions"),
        F.count("view").alias("viewed"),
        F.count("cart").alias("carted"),
        F.count_if(F.col("purchase") > F.col("cart")).alias("purchased"),
    )
    return daily_counts.withColumn("conversion", F.try_divide("purchased", "viewed"))
