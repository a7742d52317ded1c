"""Publish and replay keyed JSON messages on file-backed or Kafka topics."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchfloor.sources import folders
from watchfloor.sources.tables import (
    build_file_stream_reader,
    create_empty_df,
    overwrite_load,
    write_batch_idempotently,
)

JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx", "timeZone": "UTC"}
EARLIEST, LATEST = "earliest", "latest"

_MESSAGE_SCHEMA = "msg_key binary, msg_value binary"
_KAFKA_URL_PREFIX = "kafka://"


@dataclass(frozen=True)
class Subscription:
    """A consumer's starting position and rate limit.

    The first run starts at the ``earliest`` message or after the ``latest``. Each micro-batch reads at most ``limit``
    Kafka messages or files, deferring the rest to the next batch. File-backed topics have no offsets, so a
    ``latest`` consumer's starting position is persisted in its ``home`` folder.
    """

    start: str = EARLIEST
    limit: int | None = None
    home: str | None = None

    def __post_init__(self) -> None:
        if self.start not in (EARLIEST, LATEST):
            raise ValueError(
                f"A consumer starts at {EARLIEST} or {LATEST}, not at {self.start}"
            )


EARLIEST_SUBSCRIPTION = Subscription()


class Topics(Protocol):
    """Interface for publishing and consuming messages, each a binary ``msg_key`` and ``msg_value``."""

    def send(
        self, topic: str, messages: DataFrame, batch: str, revisable: bool = False
    ) -> None:
        """Append a uniquely named batch. A ``revisable`` batch may be resent with different messages."""

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        """Read the topic from the beginning without tracking offsets."""

    def follow(
        self,
        spark: SparkSession,
        *topics: str,
        subscription: Subscription = EARLIEST_SUBSCRIPTION,
    ) -> DataFrame:
        """Read the topics as a single stream with the ``siem_messages`` schema."""


@dataclass(frozen=True)
class FolderTopics:
    """File-backed topics, with one Parquet table per topic. Resending a batch does not store duplicates."""

    folder: str

    def send(
        self, topic: str, messages: DataFrame, batch: str, revisable: bool = False
    ) -> None:
        """Append the messages. A revisable batch overwrites its previous version."""
        if revisable:
            overwrite_load(
                messages.withColumn("batch", F.lit("whole")),
                f"{self.folder}/{topic}",
                ["batch"],
                batch,
            )
        else:
            write_batch_idempotently(messages, f"{self.folder}/{topic}/batch={batch}")

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        """Read all messages in the topic."""
        path = f"{self.folder}/{topic}"
        if not folders.exists(spark, path):
            return create_empty_df(spark, _MESSAGE_SCHEMA)
        return spark.read.schema(_MESSAGE_SCHEMA).parquet(
            path, recursiveFileLookup=True
        )

    def follow(
        self,
        spark: SparkSession,
        *topics: str,
        subscription: Subscription = EARLIEST_SUBSCRIPTION,
    ) -> DataFrame:
        """Read the topics as a single stream. Each file acts as a partition, and ``received_at`` is its modification time."""
        received_at = F.col("_metadata.file_modification_time")

        def stream_topic(topic: str) -> DataFrame:
            path = f"{self.folder}/{topic}"
            folders.create(spark, path)
            messages = (
                build_file_stream_reader(spark, subscription.limit)
                .schema(_MESSAGE_SCHEMA)
                .parquet(path, recursiveFileLookup=True)
            )
            if subscription.start == LATEST:
                if not folders.exists(
                    spark, start_position_path := f"{subscription.home}/{topic}"
                ):
                    latest_arrival = (
                        self.read(spark, topic)
                        .select(F.unix_micros(received_at).alias("at"))
                        .agg(F.max("at"))
                        .first()
                    )
                    folders.write_json(
                        spark, start_position_path, {"after": latest_arrival[0] or 0}
                    )
                messages = messages.filter(
                    F.unix_micros(received_at)
                    > folders.read_json(spark, start_position_path)["after"]
                )
            return messages.select(
                F.col("_metadata.row_index").alias("msg_offset"),
                F.hash("_metadata.file_path").alias("msg_partition"),
                received_at.alias("received_at"),
                F.lit(topic).alias("topic"),
                "*",
            )

        return reduce(lambda left, right: left.union(right), map(stream_topic, topics))


@dataclass(frozen=True)
class KafkaTopics:
    """Kafka-backed topics. Requires Spark's Kafka connector. Resending a batch delivers duplicates."""

    servers: str
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kafka"

    def send(
        self, topic: str, messages: DataFrame, batch: str, revisable: bool = False
    ) -> None:
        """Append the messages with a ``batch`` header that lets consumers detect duplicate batches."""
        header = F.struct(
            F.lit("batch").alias("key"), F.lit(batch).cast("binary").alias("value")
        )
        records = messages.select("msg_key", "msg_value", F.array(header)).toDF(
            "key", "value", "headers"
        )
        records.write.format(self.connector).options(
            **self._connection(), topic=topic
        ).save(mode="append")

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        """Read all messages that the broker still retains for the topic."""
        return from_kafka(
            spark.read.format(self.connector)
            .options(**self._connection(), subscribe=topic)
            .load()
        )

    def follow(
        self,
        spark: SparkSession,
        *topics: str,
        subscription: Subscription = EARLIEST_SUBSCRIPTION,
    ) -> DataFrame:
        """Read the topics as a single stream."""
        options = {"subscribe": ",".join(topics), "startingOffsets": subscription.start}
        if subscription.limit:
            options["maxOffsetsPerTrigger"] = subscription.limit
        return from_kafka(
            spark.readStream.format(self.connector)
            .options(**self._connection(), **options)
            .load()
        )

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def topics_at(place: str) -> Topics:
    """Return the topic backend for a folder path or a ``kafka://HOST:PORT`` URL."""
    return (
        KafkaTopics(place.removeprefix(_KAFKA_URL_PREFIX))
        if place.startswith(_KAFKA_URL_PREFIX)
        else FolderTopics(place)
    )


def from_kafka(records: DataFrame) -> DataFrame:
    """Select and rename Kafka source columns to match the message tables."""
    column_mapping = {
        "offset": "msg_offset",
        "partition": "msg_partition",
        "timestamp": "received_at",
        "topic": "topic",
        "key": "msg_key",
        "value": "msg_value",
    }
    return records.select(*column_mapping).toDF(*column_mapping.values())


def encode_records(df: DataFrame, key: Column) -> DataFrame:
    """Encode each row as a message with a UTF-8 key and a JSON value, omitting null fields."""
    return df.select(
        key.cast("string").cast("binary").alias("msg_key"),
        F.to_json(F.struct("*"), JSON_OPTIONS).cast("binary").alias("msg_value"),
    )


def publish(
    topics: Topics,
    topic: str,
    df: DataFrame,
    key: Column,
    batch: str,
    revisable: bool = False,
) -> None:
    """Publish the rows as keyed JSON."""
    topics.send(topic, encode_records(df, key), batch, revisable)


def replay_topic(
    spark: SparkSession, topics: Topics, topic: str, schema: str
) -> DataFrame:
    """Read all published messages as typed rows, skipping malformed ones (see ``read_malformed_messages``)."""
    decoded_df = topics.read(spark, topic).select(F.inline(F.array(_decoded(schema))))
    return decoded_df.filter(~F.col("unreadable")).select("record.*").drop("corrupt")


def read_malformed_messages(
    spark: SparkSession, topics: Topics, topic: str, schema: str
) -> DataFrame:
    """Return the topic's raw messages that cannot be parsed with the schema."""
    return topics.read(spark, topic).filter(_decoded(schema).unreadable)


def _decoded(schema: str) -> Column:
    options = {**JSON_OPTIONS, "columnNameOfCorruptRecord": "corrupt"}
    record = F.from_json(
        F.col("msg_value").cast("string"), f"{schema}, corrupt string", options
    )

    def flag_malformed(parsed: Column) -> Column:
        return F.struct(
            parsed.alias("record"),
            (parsed.isNull() | parsed.corrupt.isNotNull()).alias("unreadable"),
        )

    return F.transform(F.array(record), flag_malformed)[0]
