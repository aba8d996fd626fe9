"""Message topics. Every message has ``msg_partition``, ``msg_offset``, ``arrived_at`` (UTC) and ``payload``."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studylake.functions.days import timestamp_to_ntz
from studylake.session import task_slots
from studylake.sources.inputs import read_table, repartition_for_parsing, stream_table
from studylake.storage.location import Location

REGISTER_TOPIC = "register_topic"
QUIZ_TOPIC = "quiz_topic"
PAGE_TOPIC = "page_topic"
LEARN_TOPIC = "learn_topic"
TOPICS = (REGISTER_TOPIC, QUIZ_TOPIC, PAGE_TOPIC, LEARN_TOPIC)
MESSAGE_SCHEMA = (
    "msg_partition bigint, msg_offset bigint, arrived_at timestamp_ntz, payload string"
)
# Maximum Kafka messages per task slot in a micro-batch.
MESSAGES_PER_SLOT = 100_000


class TopicSource(Protocol):
    """Interface to a real or emulated message broker."""

    spark: SparkSession

    def read(self, topic: str) -> DataFrame:
        """Read all messages currently in the topic as a batch."""

    def stream(self, topic: str) -> DataFrame:
        """Stream the topic from its earliest offset in bounded micro-batches."""

    def publish(self, topic: str, df: DataFrame) -> None:
        """Send each ``payload`` to its ``msg_partition``, blocking until all messages are delivered."""


@dataclass(frozen=True)
class FolderTopics:
    """Topics stored as Parquet tables in one folder. New messages are appended as new files."""

    spark: SparkSession
    folder: str
    files_per_batch: int | None = None

    def read(self, topic: str) -> DataFrame:
        return repartition_for_parsing(
            read_table(self.spark, self.folder, topic, MESSAGE_SCHEMA)
        )

    def stream(self, topic: str) -> DataFrame:
        return stream_table(
            self.spark, self.folder, topic, MESSAGE_SCHEMA, self.files_per_batch
        )

    def publish(self, topic: str, df: DataFrame) -> None:
        """Append messages after the topic's highest offset. Offsets increase with gaps, so tasks needn't coordinate."""
        location = Location(self.spark, self.folder) / f"{topic}.parquet"
        max_offset = (
            self.read(topic).agg(F.max("msg_offset")).first()[0]
            if location.exists()
            else None
        )
        messages = df.select(
            F.col("msg_partition").cast("bigint"),
            (
                F.monotonically_increasing_id()
                + (0 if max_offset is None else max_offset + 1)
            ).alias("msg_offset"),
            timestamp_to_ntz("current_timestamp()").alias("arrived_at"),
            "payload",
        )
        messages.write.mode("append").parquet(location.path)


@dataclass(frozen=True)
class KafkaTopics:
    """Topics on Kafka brokers. Requires Spark's Kafka connector on the classpath."""

    spark: SparkSession
    brokers: str
    messages_per_batch: int | None = None
    connector: str = "kafka"

    def read(self, topic: str) -> DataFrame:
        return normalize_kafka_records(
            self.spark.read.format(self.connector)
            .options(**self._subscription(topic))
            .load()
        )

    def stream(self, topic: str) -> DataFrame:
        max_messages = self.messages_per_batch or MESSAGES_PER_SLOT * task_slots(
            self.spark
        )
        reader = self.spark.readStream.format(self.connector).option(
            "maxOffsetsPerTrigger", max_messages
        )
        return normalize_kafka_records(
            reader.options(**self._subscription(topic)).load()
        )

    def publish(self, topic: str, df: DataFrame) -> None:
        records = df.selectExpr(
            "CAST(msg_partition AS INT) AS partition", "payload AS value"
        )
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "kafka.acks": "all",
            "topic": topic,
        }
        records.write.format(self.connector).mode("append").options(**options).save()

    def _subscription(self, topic: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": topic,
            "startingOffsets": "earliest",
            "minPartitions": str(task_slots(self.spark)),
        }


def normalize_kafka_records(records: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the library's message schema."""
    return records.select(
        F.col("partition").cast("bigint").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        timestamp_to_ntz("timestamp").alias("arrived_at"),
        F.col("value").cast("string").alias("payload"),
    )
