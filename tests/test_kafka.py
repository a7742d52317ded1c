"""Test the options and records ``KafkaTopics`` exchanges with Spark's Kafka connector, using a fake connector."""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)
from pyspark.sql.streaming import DataStreamReader

from tests.made_up import at, append_input_file, make_df, make_log_line, values
from watchfloor.plans.access_logs.jobs import access_log_ingest
from watchfloor.sources.topics import KafkaTopics, publish, replay_topic
from watchfloor.streaming.job import StreamJob

TOPICS = KafkaTopics("broker.example:9092", connector="stand_in")


@pytest.fixture(scope="module")
def journal(spark, tmp_path_factory):
    """Register the fake connector and return the file where it stores its single record and the writer options."""
    path = tmp_path_factory.mktemp("broker") / "record.json"
    arrival_time = at(0)

    class FakeKafkaConnector(DataSource, DataSourceReader, DataSourceWriter):
        @classmethod
        def name(cls):
            return "stand_in"

        def schema(self):
            return "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"

        def reader(self, schema):
            return self

        def writer(self, schema, overwrite):
            return self

        def write(self, rows):
            [row] = rows
            headers = {header.key: header.value.decode() for header in row.headers}
            record = {"key": row.key.decode(), "value": row.value.decode()}
            path.write_text(json.dumps({**self.options, **headers, **record}))
            return WriterCommitMessage()

        def read(self, partition):
            record = json.loads(path.read_text())
            yield record["key"].encode(), record["value"].encode(), self.options[
                "subscribe"
            ], 1, 2, arrival_time

    spark.dataSource.register(FakeKafkaConnector)
    return path


def test_record_is_published_and_replayed(spark, journal):
    publish(
        TOPICS, "alerts", spark.range(7, 8, numPartitions=1), F.lit("HIGH"), batch="b0"
    )

    assert json.loads(journal.read_text()) == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "topic": "alerts",
        "batch": "b0",
        "key": "HIGH",
        "value": '{"id":7}',
    }
    assert values(TOPICS.read(spark, "alerts")) == [
        (2, 1, at(0), "alerts", b"HIGH", b'{"id":7}')
    ]
    assert values(replay_topic(spark, TOPICS, "alerts", "id bigint")) == [7]


def test_subscription_returns_stream_with_message_table_schema(spark, journal):
    stream_df = TOPICS.follow(spark, "a", "b")

    assert stream_df.isStreaming
    assert stream_df.schema == make_df(spark, "siem_messages", []).schema


def test_subscription_sets_starting_offsets_and_rate_limit(spark, journal, monkeypatch):
    captured, original = {}, DataStreamReader.options
    monkeypatch.setattr(
        DataStreamReader,
        "options",
        lambda reader, **kwargs: captured.update(kwargs) or original(reader, **kwargs),
    )

    StreamJob("unused", broker=TOPICS).follow(spark, "a", start="latest", limit=500)

    assert (captured["startingOffsets"], captured["maxOffsetsPerTrigger"]) == (
        "latest",
        500,
    )


def test_ingest_publishes_logs_to_kafka(spark, journal, tmp_path):
    append_input_file(
        tmp_path, "access_log", [("a.log", 1, make_log_line(ip="192.0.2.7"))]
    )

    access_log_ingest(spark, str(tmp_path), topics=TOPICS)

    assert (
        json.loads(journal.read_text()).items()
        >= {"topic": "web-logs", "key": "192.0.2.7"}.items()
    )
