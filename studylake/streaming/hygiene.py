"""Streaming jobs for topic maintenance: offset tracking, invalid message quarantine and deduplication."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from studylake.sources.messages import with_outcome
from studylake.sources.topics import (
    LEARN_TOPIC,
    MESSAGE_SCHEMA,
    TOPICS,
    FolderTopics,
    TopicSource,
)
from studylake.storage.versioned import TotalsTable, UpsertTable
from studylake.streaming.job import (
    ConsumerGroup,
    ResultQuery,
    SideOutput,
    StreamJob,
    TableJob,
)

# Number of salt buckets that a payload's duplicates are spread across before the final deduplication.
_DEDUP_SALT_BUCKETS = 64


class ConsumerOffsets(TableJob):
    """Track the consumer group's offset for each topic partition in a queryable table.

    The group resumes from Spark's checkpoint, not from this table. Offsets are stored only for completed batches.
    """

    name = "positions"
    state = "small"

    def __init__(
        self,
        topics: TopicSource,
        group: ConsumerGroup,
        topic_names: Sequence[str] = TOPICS,
    ):
        super().__init__(group)
        self.topics = topics
        self.names = topic_names
        key_schema = "consumer_group string, topic string, msg_partition bigint"
        self.positions = UpsertTable(
            group / self.name, key_schema, "until_offset bigint, consumed bigint"
        )

    def rows(self) -> DataFrame:
        streams = (
            self.topics.stream(topic).withColumn("topic", F.lit(topic))
            for topic in self.names
        )
        by_partition = reduce(DataFrame.unionByName, streams).groupBy(
            "topic", "msg_partition"
        )
        return by_partition.agg(
            (F.max("msg_offset") + 1).alias("until_offset"),
            F.count("*").alias("consumed"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.positions.update(
            batch_df.withColumn("consumer_group", F.lit(self.group.name)), batch_id
        )

    def result_query(self) -> ResultQuery:
        return "SELECT * EXCEPT (consumer_group) FROM {positions}", {
            "positions": self.positions
        }


class TopicQuarantine(TableJob):
    """Validate messages from all topics, quarantine the invalid ones and count each validation outcome."""

    name = "topic_outcomes"

    def __init__(self, topics: TopicSource, group: ConsumerGroup):
        super().__init__(group)
        self.topics = topics
        self.outcomes = TotalsTable(
            group / self.name, "topic string, outcome string", "num bigint"
        )
        self.quarantine = SideOutput(
            group, "topic_quarantine", lambda: self._checked().filter("outcome <> 'ok'")
        )
        self.side_outputs = [self.quarantine]

    def _checked(self) -> DataFrame:
        streams = (
            with_outcome(topic, self.topics.stream(topic)).withColumn(
                "topic", F.lit(topic)
            )
            for topic in TOPICS
        )
        return reduce(DataFrame.unionByName, streams)

    def rows(self) -> DataFrame:
        return self._checked().select("topic", "outcome")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.outcomes.update(
            batch_df.groupBy("topic", "outcome").agg(F.count("*").alias("num")),
            batch_id,
        )

    def result_query(self) -> ResultQuery:
        return "SELECT * FROM {outcomes}", {"outcomes": self.outcomes}


class DistinctMessages(StreamJob):
    """Deduplicate messages by payload, with no watermark. ``output`` exposes the result as a topic.

    The state holds SHA-256 digests. Duplicates are dropped within each salt bucket first and then across buckets,
    so a message that a producer resends indefinitely doesn't skew a single task.
    """

    state = "large"

    def __init__(
        self, topics: TopicSource, group: ConsumerGroup, topic: str = LEARN_TOPIC
    ):
        super().__init__(group)
        self.name = f"distinct_{topic}"
        self.topics = topics
        self.topic = topic
        self.output = FolderTopics(group.spark, (group / "distinct").path)
        self._path = (group / "distinct" / f"{topic}.parquet").path

    def writer(self) -> DataStreamWriter:
        messages = self.topics.stream(self.topic).filter("payload IS NOT NULL")
        salt = F.pmod(F.hash("msg_partition", "msg_offset"), F.lit(_DEDUP_SALT_BUCKETS))
        salted = messages.withColumns(
            {"digest": F.unhex(F.sha2("payload", 256)), "lane": salt}
        )
        deduplicated = salted.dropDuplicates(["digest", "lane"]).dropDuplicates(
            ["digest"]
        )
        return (
            deduplicated.drop("digest", "lane")
            .writeStream.format("parquet")
            .option("path", self._path)
        )

    def result(self) -> DataFrame:
        messages = self.group.spark.read.schema(MESSAGE_SCHEMA).parquet(self._path)
        return messages.select("payload", "msg_partition", "msg_offset")
