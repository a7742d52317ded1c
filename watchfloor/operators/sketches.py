"""Approximate aggregations using mergeable sketches: distinct visitors, heavy hitters and percentiles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.logic import record
from watchfloor.functions.times import DAY, HOUR, period_start, utc_date

# 2^15 registers take 32 KiB at most and have a standard error of about 0.6 %.
HLL_PRECISION = 15
# Tracking this many items keeps a frequent-items sketch's error below 0.1 % of all rows.
TRACKED_ITEMS = 3000
# Partial sketches are pre-merged in this many buckets, so no single task merges a sketch from every input split.
MERGE_BUCKETS = 256
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def hourly_visitor_sketches(requests: DataFrame) -> DataFrame:
    """Return the exact ``requests`` count and a HyperLogLog ``sketch`` of IP addresses for each hour."""
    # Hash the IPs first because the sketch ignores empty strings.
    return requests.groupBy(period_start("event_time", HOUR).alias("hour")).agg(
        F.count("*").alias("requests"),
        F.hll_sketch_agg(F.xxhash64("ip"), HLL_PRECISION).alias("sketch"),
    )


def roll_up_visitors(hourly_sketches: DataFrame) -> DataFrame:
    """Roll up hourly sketches into request counts and estimated distinct IPs per hour, per day and overall."""
    hour = F.col("hour")
    day = period_start("hour", DAY)
    grains = F.array(
        record(grain="hour", period=hour, start=hour),
        record(grain="day", period=day, start=day),
        record(grain="all", period=None, start=day),
    )
    return (
        hourly_sketches.select(F.inline(grains), "requests", "sketch")
        .groupBy("grain", "period")
        .agg(
            F.min("start").alias("period_start"),
            F.sum("requests").alias("requests"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("unique_ips"),
        )
        .drop("period")
    )


def heavy_hitters(
    requests: DataFrame, dimensions: Sequence[str], min_share: float = 0.0075
) -> DataFrame:
    """Return the items whose estimated share of requests is at least ``min_share``, per day and dimension.

    Only sketches are shuffled, never the items. With the default, every item above 1 % is listed and none below 0.5 %.
    """
    merge_bucket = (F.spark_partition_id() % MERGE_BUCKETS).alias("lane")
    items = requests.select(
        utc_date("event_time").alias("event_date"), merge_bucket, *dimensions
    ).unpivot(["event_date", "lane"], list(dimensions), "dimension", "item")
    max_items = int(2 / min_share)
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {TRACKED_ITEMS}), {max_items})"
    return (
        items.groupBy("event_date", "dimension", "lane")
        .agg(
            F.count("*").alias("requests"),
            F.expr(f"approx_top_k_accumulate(item, {TRACKED_ITEMS}) AS sketch"),
        )
        .groupBy("event_date", "dimension")
        .agg(F.sum("requests").alias("day_requests"), F.expr(top_k_sql).alias("top"))
        .select("*", F.inline("top").alias("item", "estimated_requests"))
        .select("event_date", "dimension", "item", "day_requests", "estimated_requests")
        .filter(F.col("estimated_requests") >= min_share * F.col("day_requests"))
    )


def approx_percentiles(
    df: DataFrame,
    by: str,
    measures: Sequence[str],
    quantiles: Mapping[str, float] = QUANTILES,
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate quantiles per group and ``measure``, with a rank error of at most ``observations`` / ``accuracy``."""
    unpivoted = df.unpivot([by], list(measures), "measure", "value").dropna(
        subset="value"
    )
    estimates = unpivoted.groupBy(by, "measure").agg(
        F.count("*").alias("observations"),
        F.percentile_approx("value", list(quantiles.values()), accuracy).alias(
            "estimates"
        ),
    )
    quantile_cols = {
        name: F.col("estimates")[index] for index, name in enumerate(quantiles)
    }
    return estimates.withColumns(quantile_cols).drop("estimates")
