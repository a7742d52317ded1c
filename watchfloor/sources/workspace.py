"""Shared storage for intermediate tables, so that results survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cache

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from watchfloor.sources import folders

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"

_scratch_roots: dict[tuple[str, str], str] = {}


def is_on_cluster(spark: SparkSession) -> bool:
    """Return whether tasks may run on other machines."""
    return spark.sparkContext.master.partition("[")[0] not in ("local", "local-cluster")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a session on one machine may do without it."""
    if (
        folder := spark.conf.get(SHARED_FOLDER_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return folder.rstrip("/")
    if is_on_cluster(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_CONF_KEY} to a folder that every executor can reach"
        )
    return _create_local_temp_folder()


def make_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def make_scratch_path(spark: SparkSession) -> str:
    """Return a unique path for a temporary table that is deleted when the Spark application exits."""
    cache_key = spark.sparkContext.applicationId, get_shared_folder(spark)
    if cache_key not in _scratch_roots:
        _scratch_roots[cache_key] = folders.create_temp_folder(
            spark, get_shared_folder(spark)
        )
    return f"{_scratch_roots[cache_key]}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to a temporary table in the shared folder and read it back.

    This truncates the lineage and gives the optimizer accurate size statistics for broadcast decisions.
    """
    path = make_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_measuring(df: DataFrame, agg_expr: Column) -> tuple[DataFrame, object]:
    """Materialize the DataFrame and compute one aggregate in the same pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, agg_expr.alias("measure")))
    return materialized_df, observation.get["measure"]


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and count its rows in the same pass."""
    return materialize_measuring(df, F.count("*"))


def run_in_parallel(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action))
            for action in actions[1:]
        ]
        return [actions[0](), *(future.result() for future in futures)]


@cache
def _create_local_temp_folder() -> str:
    return f"file://{tempfile.mkdtemp(prefix='watchfloor-')}"
