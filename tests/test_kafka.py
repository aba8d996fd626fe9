"""Test KafkaTopics against a fake data source that mimics the Kafka connector's options and schema."""

from __future__ import annotations

import json
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from studylake.plans.traffic import app_code_counts
from studylake.sources.topics import REGISTER_TOPIC, KafkaTopics
from studylake.storage.location import Location
from studylake.streaming.archive import replay_log
from studylake.streaming.hygiene import ConsumerOffsets
from studylake.streaming.job import ConsumerGroup
from tests.comparison import to_sorted_tuples


def _make_fake_kafka_source() -> type[DataSource]:
    """Return a data source that stores each topic as a file in the directory passed as `kafka.bootstrap.servers`."""

    class TopicReaderWriter(DataSourceReader, DataSourceWriter):
        def __init__(self, options, topic_option):
            self.file = Path(options["kafka.bootstrap.servers"]) / options[topic_option]

        def write(self, rows):
            self.file.write_text(
                json.dumps([(row.partition, row.value) for row in rows])
            )
            return WriterCommitMessage()

        def read(self, _):
            for offset, (partition, value) in enumerate(
                json.loads(self.file.read_text())
            ):
                yield value.encode(), partition, offset, datetime(
                    2024, 3, 1, 23, 30, tzinfo=timezone.utc
                )

    class TopicStreamReader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            assert options["startingOffsets"] == "earliest"
            self.topic = TopicReaderWriter(options, "subscribe")
            self.most = int(options["maxOffsetsPerTrigger"])

        def initialOffset(self):
            return {"offset": 0}

        def read(self, start):
            records = list(
                self.readBetweenOffsets(start, {"offset": start["offset"] + self.most})
            )
            return iter(records), {"offset": start["offset"] + len(records)}

        def readBetweenOffsets(self, start, end):
            return iter(list(self.topic.read(None))[start["offset"] : end["offset"]])

    class StandIn(DataSource):
        def schema(self):
            return "value binary, partition int, offset bigint, timestamp timestamp"

        def reader(self, schema):
            return TopicReaderWriter(self.options, "subscribe")

        def simpleStreamReader(self, schema):
            return TopicStreamReader(self.options)

        def writer(self, schema, overwrite):
            return TopicReaderWriter(self.options, "topic")

    return StandIn


def test_replayed_log_round_trips_through_topic(spark, tmp_path):
    spark.dataSource.register(_make_fake_kafka_source())
    topics = KafkaTopics(spark, str(tmp_path), connector="StandIn")
    log_dir = Location(spark, str(tmp_path / "log"))
    (log_dir / "sign-ups.log").create_text("1\t2\tt\n2\té\tt\n3\t2\tt")
    replay_log(log_dir, topics, REGISTER_TOPIC, partitions=2, file_format="text")
    messages_df = topics.read(REGISTER_TOPIC)
    assert to_sorted_tuples(messages_df, "msg_partition", "msg_offset") == [
        (0, 0),
        (0, 2),
        (1, 1),
    ]
    assert set(to_sorted_tuples(messages_df, "arrived_at")) == {
        (datetime(2024, 3, 1, 23, 30),)
    }
    assert to_sorted_tuples(app_code_counts(messages_df)) == [("2", 2), ("é", 1)]


def test_stream_starts_at_earliest_offset_and_limits_batch_size(spark, tmp_path):
    spark.dataSource.register(_make_fake_kafka_source())
    (tmp_path / REGISTER_TOPIC).write_text(json.dumps([(0, "1\t2\tt")] * 5))
    topics = KafkaTopics(
        spark, str(tmp_path), messages_per_batch=2, connector="StandIn"
    )
    job = ConsumerOffsets(
        topics, ConsumerGroup(spark, str(tmp_path / "groups")), [REGISTER_TOPIC]
    )
    query = job.start("50 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert [
        batch.numInputRows for batch in query.recentProgress if batch.numInputRows
    ] == [2, 2, 1]
    assert to_sorted_tuples(job.result()) == [(REGISTER_TOPIC, 0, 5, 5)]
