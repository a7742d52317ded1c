"""Helpers for reading corpus tables and materializing intermediate tables in the shared workspace."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchfloor.sources.workspace import materialize_measuring

_GROUPS_PER_CORE = 8
_MATERIALIZE_CONF = {
    # A materialized table survives executor loss, so its upstream shuffle files can be deleted immediately. They add up
    # to several times the corpus size, and Spark would otherwise keep them until its next garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small, since each batch sent to Python has several off-heap copies.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(6 << 20),
}


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<data_dir>/<name>.parquet``: documents, pages, benchmark or labels."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, object]:
    """Write ``df`` to the shared workspace, and return the materialized DataFrame and the aggregate ``metric``."""
    conf = df.sparkSession.conf
    original_conf = {name: conf.get(name) for name in _MATERIALIZE_CONF}
    try:
        for name, value in _MATERIALIZE_CONF.items():
            conf.set(name, value)
        return materialize_measuring(df, metric)
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its row count."""
    return materialize_with_metric(df, F.count("*"))


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df``, which lets adaptive query execution split skewed partitions in joins against it."""
    return materialize_with_count(df)[0]


def compute_num_groups(spark: SparkSession, total_size: int, group_size: int) -> int:
    """Return the number of bounded-size groups to partition work into. Using several per core reduces hash skew."""
    return max(
        math.ceil(total_size / group_size),
        _GROUPS_PER_CORE * spark.sparkContext.defaultParallelism,
    )
