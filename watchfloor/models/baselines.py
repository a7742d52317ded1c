"""Read volume baselines and anomaly detection for database accounts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchfloor.operators.ordering import exact_median
from watchfloor.operators.rows import union_all

MIN_SPREAD = 10.0
MIN_OWN_WINDOWS = 10


def fit_baselines(
    volumes: DataFrame,
    min_windows: int = MIN_OWN_WINDOWS,
    min_spread: float = MIN_SPREAD,
) -> DataFrame:
    """Compute the median (``baseline``) and median absolute deviation (``spread``) of the per-window ``volume``.

    Medians keep past attacks from inflating the baseline. Returns one row per account with enough windows, plus a
    global row over all accounts with a null account and ``own_baseline`` false. An account has at most one volume per
    window, so its medians fit in a single task; the global medians use a distributed computation.
    """
    volume = F.col("volume")
    account_baselines = (
        volumes.withColumn(
            "baseline", F.median(volume).over(Window.partitionBy("user_db"))
        )
        .groupBy("user_db", "baseline")
        .agg(
            F.median(F.abs(volume - F.col("baseline"))).alias("spread"),
            F.count("*").alias("windows"),
        )
        .filter(F.col("windows") >= min_windows)
        .drop("windows")
    )
    baseline_dfs = [account_baselines]
    if (baseline := exact_median(volumes, volume)) is not None:
        spread = exact_median(volumes, F.abs(volume - baseline))
        global_columns = {"baseline": F.lit(baseline), "spread": F.lit(spread)}
        baseline_dfs.append(
            volumes.sparkSession.range(1, numPartitions=1)
            .withColumns(global_columns)
            .drop("id")
        )
    return union_all(baseline_dfs).withColumns(
        {
            "spread": F.greatest("spread", F.lit(min_spread)),
            "own_baseline": F.isnotnull("user_db"),
        }
    )


def detect_volume_anomalies(
    volumes: DataFrame, baselines: DataFrame, min_score: float = 10
) -> DataFrame:
    """Return windows more than ``min_score`` spreads above the account's baseline, falling back to the global one."""
    baseline_stats = F.struct("baseline", "spread", "own_baseline")
    global_stats = baselines.filter("NOT own_baseline").select(baseline_stats).scalar()
    return (
        volumes.join(
            baselines.filter("own_baseline").select(
                "user_db", baseline_stats.alias("own")
            ),
            "user_db",
            "left",
        )
        .withColumn("yardstick", F.coalesce("own", global_stats))
        .select("window_start", "user_db", "volume", "yardstick.*")
        .withColumn("score", F.expr("(volume - baseline) / spread"))
        .filter(F.col("score") > min_score)
    )
