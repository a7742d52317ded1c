"""Jobs over ``shop_messages``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchfloor.functions.text import format_pairs
from watchfloor.operators import clicks
from watchfloor.sources.tables import stream_table, read_table, write_day_partitions
from watchfloor.sources.workspace import materialize, make_shared_path
from watchfloor.streaming import shop
from watchfloor.streaming.job import StreamJob, run_until_terminated


def shop_message_decode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the entire click topic into typed rows, writing invalid messages and their raw bytes to ``rejected``."""
    messages_df = read_table(spark, data_dir, "shop_messages")
    # Parse once for both outputs. Raw bytes are only needed for rejected messages.
    raw_byte_cols = {
        name: F.when(F.isnotnull("reason"), F.col(name))
        for name in ("msg_key", "msg_value")
    }
    validated_df = materialize(
        clicks.validate_clicks(messages_df).withColumns(raw_byte_cols)
    )
    rejected_df = validated_df.dropna(subset="reason").select(
        *messages_df.columns, "reason"
    )
    write_day_partitions(
        rejected_df,
        f"{output_dir or make_shared_path(spark, 'clicks')}/rejected",
        "received_at",
        data_dir,
    )
    return clicks.accepted_clicks(validated_df)


def shop_message_sample(
    spark: SparkSession, data_dir: str, every: int = 50
) -> DataFrame:
    """Sample the click at every Nth offset (default 50) of each partition to inspect the feed."""
    sampled_df = clicks.sample_messages(
        read_table(spark, data_dir, "shop_messages"), every
    )
    return clicks.decode_clicks(sampled_df).select(
        "msg_partition", "msg_offset", "action", "page", "user_name"
    )


def shop_window_stats_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate clickstream traffic and revenue in ten-second windows, and return the published statistics."""
    service = shop.click_stats(StreamJob.one_off(spark, output_dir))
    stats_df = service.replay(stream_table(spark, data_dir, "shop_messages"))
    return stats_df.withColumn("by_action", format_pairs("by_action"))


def shop_sales_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the click statistics, then report total sales, the breakdown by action and the latest windows."""
    tables = shop.ClickStatsTables(output_dir or make_shared_path(spark, "click-stats"))
    stats_df = clicks.click_window_stats(
        clicks.decode_clicks(read_table(spark, data_dir, "shop_messages"))
    )
    tables.upsert(materialize(stats_df).withColumn("revised_at", F.col("window_end")))
    return tables.sales_report(spark)


def shop_dedup_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the clickstream to avoid double-counting revenue."""
    job = StreamJob(output_dir or make_shared_path(spark, "dedup"))
    run_until_terminated(
        shop.start_click_dedup(stream_table(spark, data_dir, "shop_messages"), job)
    )
    return shop.read_deduplicated_clicks(spark, job)


def shop_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily sessions through the conversion funnel: view, add to cart, purchase."""
    return clicks.purchase_funnel(
        clicks.decode_clicks(read_table(spark, data_dir, "shop_messages"))
    )
