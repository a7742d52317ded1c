"""Parquet I/O for input tables and for output tables partitioned by day or micro-batch."""

import hashlib
import re
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from watchfloor.functions.times import utc_date
from watchfloor.sources import folders
from watchfloor.sources.schemas import TABLE_SCHEMAS

DAY_COLUMN = "event_date"
LOAD_COLUMN = "load"
ADDED_PREFIX, MERGED_PREFIX = "added-", "merged-"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``<data_dir>/<name>.parquet``, which may be a file or a folder."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build an oldest-first file stream reader. The default ``maxFileAge`` would skip files a week older than the newest."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table's existing files, then new files as they arrive."""
    folders.require_exists(spark, f"{data_dir}/{name}.parquet", f"Table {name}")
    reader = build_file_stream_reader(spark, files_per_batch).schema(
        TABLE_SCHEMAS[name]
    )
    # The file source requires a folder or a glob. Use a glob because the table may be a single file.
    return reader.parquet(f"{folders.escape_glob(data_dir)}/{{{name}.parquet}}")


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>))").limit(
        0
    )


def get_load_name(source: str) -> str:
    """Derive a deterministic load name from a source path or user-supplied label."""
    return hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:24]


def write_day_partitions(
    df: DataFrame, path: str, time_column: str, source: str
) -> DataFrame:
    """Write rows partitioned by the UTC date of ``time_column`` and read them back.

    Overwrites earlier rows from the same ``source``. Rows from other sources are preserved, even in the same
    partitions. Data is not repartitioned by day, so a high-volume day is written by many tasks.
    """
    dated_df = df.withColumn(DAY_COLUMN, utc_date(time_column))
    load_name = get_load_name(source)
    overwrite_load(
        dated_df.sortWithinPartitions(DAY_COLUMN, time_column),
        path,
        [DAY_COLUMN],
        load_name,
    )
    stored_df = df.sparkSession.read.schema(
        dated_df.withColumn(LOAD_COLUMN, F.lit(load_name)).schema
    ).parquet(path)
    return stored_df.filter(F.col(LOAD_COLUMN) == load_name).drop(LOAD_COLUMN)


def overwrite_day_partitions(
    df: DataFrame, path: str, time_column: str, epoch_days: Collection[int]
) -> None:
    """Overwrite the partitions for ``epoch_days``, clearing any that have no rows in ``df``."""
    dated_df = df.withColumn(DAY_COLUMN, utc_date(time_column)).filter(
        F.unix_date(DAY_COLUMN).isin(*epoch_days)
    )
    date_strings = F.transform(
        F.lit(sorted(epoch_days)), lambda day: F.date_from_unix_date(day).cast("string")
    )
    partition_values = (
        df.sparkSession.range(1, numPartitions=1).select(date_strings).first()[0]
    )
    stale_glob = f"{DAY_COLUMN}={{{','.join(partition_values)}}}"
    _stage_and_swap(
        dated_df.sortWithinPartitions(DAY_COLUMN, time_column),
        path,
        [DAY_COLUMN],
        stale_glob,
        "",
    )


def overwrite_load(
    df: DataFrame, path: str, partition_columns: Sequence[str], load_name: str
) -> None:
    """Overwrite all rows of a load. Each load has its own subfolder in every partition it writes to."""
    load_suffix = f"/{LOAD_COLUMN}={load_name}"
    _stage_and_swap(
        df,
        path,
        partition_columns,
        _build_partition_glob(partition_columns) + folders.escape_glob(load_suffix),
        load_suffix,
    )


def append_load(
    df: DataFrame, path: str, partition_columns: Sequence[str], load_name: str
) -> None:
    """Append an immutable load. Retrying completes a partial write without duplicating files."""
    staging_path = f"{path}/_incoming/{load_name}"
    write_batch_idempotently(df, staging_path, *partition_columns)
    _move_staged_partitions(
        df.sparkSession,
        staging_path,
        path,
        partition_columns,
        f"/{LOAD_COLUMN}={ADDED_PREFIX}{load_name}",
    )


def compact_appended_loads(
    spark: SparkSession, partition_path: str, schema: str, sort_columns: Sequence[str]
) -> None:
    """Compact a partition's appended loads into a single sorted load. Retrying completes an interrupted run."""
    escaped_path = folders.escape_glob(partition_path)
    if not folders.glob_paths(spark, f"{escaped_path}/_merging/*/_parts"):
        load_paths = folders.glob_paths(
            spark, f"{escaped_path}/{LOAD_COLUMN}={ADDED_PREFIX}*"
        )
        if len(load_paths) > 1:
            staging_path = f"{partition_path}/_merging/{uuid.uuid4().hex}"
            df = spark.read.schema(schema).parquet(
                *map(folders.escape_glob, load_paths)
            )
            df.repartitionByRange(*sort_columns).sortWithinPartitions(
                *sort_columns
            ).write.parquet(staging_path)
            folders.write_json(
                spark,
                f"{staging_path}/_parts",
                {"names": [*map(folders.name_of, load_paths)]},
            )
    for manifest_path in folders.glob_paths(spark, f"{escaped_path}/_merging/*/_parts"):
        for name in folders.read_json(spark, manifest_path)["names"]:
            if folders.exists(spark, f"{partition_path}/{name}"):
                folders.rename(
                    spark,
                    f"{partition_path}/{name}",
                    f"{partition_path}/_replaced/{name}",
                )
        staging_path = manifest_path.removesuffix("/_parts")
        folders.rename(
            spark,
            staging_path,
            f"{partition_path}/{LOAD_COLUMN}={MERGED_PREFIX}{folders.name_of(staging_path)}",
        )


def write_batch_idempotently(df: DataFrame, path: str, *partition_columns: str) -> None:
    """Write a micro-batch to its own folder unless already committed, hiding any failed attempt under ``_broken``."""
    spark = df.sparkSession
    if folders.exists(spark, f"{path}/_SUCCESS"):
        # The batch must still be evaluated for the stream to commit its state.
        df.write.format("noop").mode("append").save()
        return
    if folders.exists(spark, path):
        folders.rename(
            spark, path, f"{path.rpartition('/')[0]}/_broken/{uuid.uuid4().hex}"
        )
    df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    ).partitionBy(*partition_columns).parquet(path)


def _stage_and_swap(
    df: DataFrame,
    path: str,
    partition_columns: Sequence[str],
    stale_glob: str,
    suffix: str,
) -> None:
    """Write rows to a hidden staging folder, then swap them in for the folders matching ``stale_glob``.

    Replaced folders are archived under ``_replaced`` so that an accidental rerun destroys no evidence.
    """
    spark = df.sparkSession
    attempt_id = uuid.uuid4().hex
    df.write.partitionBy(*partition_columns).parquet(f"{path}/_incoming/{attempt_id}")
    for folder in folders.glob_paths(
        spark, f"{folders.escape_glob(path)}/{stale_glob}"
    ):
        folders.rename(
            spark,
            folder,
            f"{path}/_replaced/{attempt_id}/{_get_path_suffix(folder, stale_glob.count('/') + 1)}",
        )
    _move_staged_partitions(
        spark, f"{path}/_incoming/{attempt_id}", path, partition_columns, suffix
    )


def _move_staged_partitions(
    spark: SparkSession,
    staging_path: str,
    path: str,
    partition_columns: Sequence[str],
    suffix: str,
) -> None:
    for folder in folders.glob_paths(
        spark,
        f"{folders.escape_glob(staging_path)}/{_build_partition_glob(partition_columns)}",
    ):
        folders.rename(
            spark,
            folder,
            f"{path}/{_get_path_suffix(folder, len(partition_columns))}{suffix}",
        )


def _build_partition_glob(partition_columns: Sequence[str]) -> str:
    return "/".join(f"{name}=*" for name in partition_columns)


def _get_path_suffix(path: str, num_segments: int) -> str:
    return "/".join(path.split("/")[-num_segments:])


@dataclass(frozen=True)
class BatchTable:
    """A streaming output table partitioned by micro-batch, so that batch retries are idempotent."""

    path: str
    schema: str

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch."""
        write_batch_idempotently(df, f"{self.path}/batch={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the rows of all batches."""
        return self._read_numbered(spark).drop("batch")

    def read_current(self, spark: SparkSession, *keys: str) -> DataFrame:
        """Return the latest row per key, for tables where each batch holds only changed rows."""
        df = self._read_numbered(spark)
        values = F.struct(*df.drop("batch", *keys).columns)
        return (
            df.groupBy(*keys)
            .agg(F.max_by(values, "batch").alias("latest"))
            .select(*keys, "latest.*")
        )

    def last_batch(self, spark: SparkSession, before: float = float("inf")) -> int:
        """Return the latest committed batch ID, optionally limited to IDs below ``before``, or -1 if there is none."""
        success_markers = folders.glob_paths(
            spark, f"{folders.escape_glob(self.path)}/batch=*/_SUCCESS"
        )
        batch_ids = [
            int(re.search(r"(\d+)/_SUCCESS$", marker)[1]) for marker in success_markers
        ]
        return max(
            (batch_id for batch_id in batch_ids if batch_id < before), default=-1
        )

    def read_snapshot(
        self, spark: SparkSession, before: float = float("inf")
    ) -> DataFrame:
        """Read the latest committed batch with an ID below ``before``, for tables where each batch is a full snapshot."""
        if (last_batch_id := self.last_batch(spark, before)) < 0:
            return create_empty_df(spark, self.schema)
        return spark.read.schema(self.schema).parquet(
            f"{self.path}/batch={last_batch_id}"
        )

    def _read_numbered(self, spark: SparkSession) -> DataFrame:
        schema = f"{self.schema}, batch bigint"
        if not folders.exists(spark, self.path):
            return create_empty_df(spark, schema)
        return spark.read.schema(schema).parquet(self.path)
