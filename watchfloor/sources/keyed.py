"""Upserts into a Parquet table partitioned by day."""

import uuid
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchfloor.functions.times import utc_date
from watchfloor.sources import folders
from watchfloor.sources.tables import DAY_COLUMN, create_empty_df

_UPSERT_SEQ_COLUMN = "upsert_no"


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer, merge-on-read table with one row per key, partitioned by the first key column's UTC date.

    Files are never modified or deleted. An upsert adds a *part* (a folder of data files) for each affected day, then
    commits atomically by writing a manifest of the active parts. Readers deduplicate a day's parts to the latest row
    per key. A day with more than ``parts_per_day`` parts is compacted into one.
    """

    path: str
    schema: str
    keys: tuple[str, ...]
    version: tuple[str, ...]
    parts_per_day: int = 32

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current snapshot, isolated from later upserts. Fails if the table does not exist."""
        folders.require_exists(spark, self.path, "Keyed table")
        single_parts, overlapping_parts = _split_by_part_count(
            self._manifest(spark)[1], 1
        )
        return (
            self._rows(spark, single_parts)
            .unionByName(self._newest(self._rows(spark, overlapping_parts)))
            .drop(_UPSERT_SEQ_COLUMN)
        )

    def create(self, spark: SparkSession) -> None:
        """Create an empty table if it does not exist."""
        folders.create(spark, self.path)

    def upsert(self, updates: DataFrame) -> None:
        """Upsert rows idempotently, creating the table if it does not exist.

        Keeps the row with the highest ``version`` per key, breaking ties by the most recent upsert.
        """
        spark = updates.sparkSession
        last_seq, parts = self._manifest(spark)
        aligned_df = create_empty_df(spark, self.schema).unionByName(
            updates, allowMissingColumns=True
        )
        new_parts = self._write(
            aligned_df.withColumn(_UPSERT_SEQ_COLUMN, F.lit(last_seq + 1).cast("long"))
        )
        parts, parts_to_compact = _split_by_part_count(
            parts + new_parts, self.parts_per_day
        )
        if parts_to_compact:
            parts += self._write(self._rows(spark, parts_to_compact))
        folders.write_json(
            spark, f"{self.path}/manifests/{last_seq + 1}", {"parts": parts}
        )

    def unused_folders(self, spark: SparkSession) -> list[str]:
        """Return the paths of superseded or uncommitted parts. Only delete them while no upsert is running."""
        active_parts = set(self._manifest(spark)[1])
        part_paths = folders.glob_paths(
            spark, f"{folders.escape_glob(self.path)}/*/{DAY_COLUMN}=*"
        )
        return [
            path
            for path in part_paths
            if "/".join(path.split("/")[-2:]) not in active_parts
        ]

    def _manifest(self, spark: SparkSession) -> tuple[int, list[str]]:
        """Return the last upsert number and active parts, or -1 and any top-level day partitions if no manifest exists."""
        if (
            last_seq := folders.get_max_file_number(spark, f"{self.path}/manifests")
        ) < 0:
            return last_seq, _list_day_partitions(spark, self.path)
        return (
            last_seq,
            folders.read_json(spark, f"{self.path}/manifests/{last_seq}")["parts"],
        )

    def _write(self, df: DataFrame) -> list[str]:
        """Write the latest row per key to a new part for each day and return the parts' relative paths."""
        write_id = uuid.uuid4().hex
        dated_df = self._newest(df).withColumn(DAY_COLUMN, utc_date(self.keys[0]))
        dated_df.write.partitionBy(DAY_COLUMN).parquet(f"{self.path}/{write_id}")
        return [
            f"{write_id}/{partition}"
            for partition in _list_day_partitions(
                df.sparkSession, f"{self.path}/{write_id}"
            )
        ]

    def _rows(self, spark: SparkSession, parts: list[str]) -> DataFrame:
        schema = f"{self.schema}, {_UPSERT_SEQ_COLUMN} bigint"
        paths = [folders.escape_glob(f"{self.path}/{part}") for part in parts]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(spark, schema)
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        value_columns = df.drop(*self.keys, *self.version, _UPSERT_SEQ_COLUMN).columns
        latest_record = F.max(
            F.struct(*self.version, _UPSERT_SEQ_COLUMN, *value_columns)
        ).alias("newest")
        return df.groupBy(*self.keys).agg(latest_record).select(*self.keys, "newest.*")


def _list_day_partitions(spark: SparkSession, folder: str) -> list[str]:
    return [
        *map(
            folders.name_of,
            folders.glob_paths(spark, f"{folders.escape_glob(folder)}/{DAY_COLUMN}=*"),
        )
    ]


def _split_by_part_count(
    parts: list[str], max_parts: int
) -> tuple[list[str], list[str]]:
    """Split parts into those from days with at most ``max_parts`` parts and those from days with more."""
    counts_by_day = Counter(map(folders.name_of, parts))
    within_limit = []
    over_limit = []
    for part in parts:
        (
            within_limit
            if counts_by_day[folders.name_of(part)] <= max_parts
            else over_limit
        ).append(part)
    return within_limit, over_limit
