"""Raw message archival: land a topic in daily partitions, compact them, and replay stored logs to a topic."""

from __future__ import annotations

from itertools import accumulate
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from studylake.functions.days import Days, format_business_day, filter_by_days
from studylake.sources.topics import TopicSource
from studylake.storage.location import Location
from studylake.storage.partitioned import COMPRESSION, PartitionedTable
from studylake.streaming.job import ConsumerGroup, StreamJob

TARGET_FILE_BYTES = 128 << 20
TOPIC_PARTITIONS = 10


def read_archive(archive: Location) -> DataFrame:
    """Read ``payload`` and ``dt`` from a Parquet archive partitioned by UTC arrival date."""
    return archive.spark.read.schema("payload string, dt string").parquet(archive.path)


class RawLanding(StreamJob):
    """Archive a topic's raw non-null payloads exactly once, as compressed Parquet partitioned by day."""

    def __init__(self, topics: TopicSource, group: ConsumerGroup, topic: str):
        super().__init__(group)
        self.name = f"archive_{topic}"
        self.topics = topics
        self.topic = topic
        self.archive = group / "archive" / topic

    def writer(self) -> DataStreamWriter:
        messages_df = self.topics.stream(self.topic).filter("payload IS NOT NULL")
        writer = messages_df.select(
            "payload", format_business_day("arrived_at").alias("dt")
        ).writeStream
        return (
            writer.format("parquet")
            .partitionBy("dt")
            .options(path=self.archive.path, compression=COMPRESSION)
        )

    def result(self) -> DataFrame:
        return read_archive(self.archive).select(
            F.lit(self.topic).alias("topic"), "dt", "payload"
        )


def compact_archive(
    archive: Location,
    destination: Location,
    days: Days = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Compact the given days of an archive into ``destination``, with about ``target_bytes`` of payload per file.

    The file count never increases. The source archive is not modified, so an interrupted run can't lose data and the
    landing job can keep writing to it.
    """
    if archive.uri == destination.uri:
        raise ValueError("an archive can't be compacted into its own folder")
    df = filter_by_days(read_archive(archive), days).select(
        "payload", "dt", "_metadata.file_path", "_metadata.row_index"
    )
    daily_stats = (
        df.groupBy("dt")
        .agg(F.sum(F.octet_length("payload")), F.count_distinct("file_path"))
        .collect()
    )
    file_counts = {
        day: max(1, min(num_input_files, ceil(size / target_bytes)))
        for day, size, num_input_files in daily_stats
    }
    # Use one task per output file. Hash on source file and row index so duplicate payloads are spread evenly too.
    num_tasks, first_task_id = (
        F.map_from_arrays(
            F.lit(list(file_counts)).cast("array<string>"),
            F.lit(values).cast("array<int>"),
        )[F.col("dt")]
        for values in (
            list(file_counts.values()),
            [0, *accumulate(file_counts.values())][:-1],
        )
    )
    task_id = first_task_id + F.pmod(F.hash("file_path", "row_index"), num_tasks)
    repartitioned_df = df.select(
        "payload", "dt", task_id.alias("task")
    ).repartitionById(max(1, sum(file_counts.values())), "task")
    PartitionedTable(destination, ["dt"]).replace(
        repartitioned_df.drop("task"), list(file_counts), clustered=True
    )


def archive_summary(archive: Location) -> DataFrame:
    """Return the row count, distinct payload count, payload size and file count for each day of an archive."""
    df = read_archive(archive).select("dt", "payload", "_metadata.file_path")
    payload_stats_df = df.groupBy("dt").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("payload").alias("distinct_payloads"),
        F.sum(F.octet_length("payload")).alias("payload_bytes"),
    )
    return payload_stats_df.join(
        df.groupBy("dt").agg(F.count_distinct("file_path").alias("files")), "dt"
    )


def replay_log(
    log_dir: Location,
    topics: TopicSource,
    topic: str,
    partitions: int = TOPIC_PARTITIONS,
    file_format: str = "parquet",
) -> None:
    """Publish each log record, unchanged and without a key, round-robin across the topic's partitions.

    ``log_dir`` contains either ``text`` files or ``parquet`` files with a ``payload`` column, such as an archive.
    """
    payloads_df = (
        log_dir.spark.read.schema("payload string")
        .format(file_format)
        .load(log_dir.path)
        .select("payload")
    )
    round_robin_index = F.monotonically_increasing_id() + F.spark_partition_id()
    topics.publish(
        topic,
        payloads_df.withColumn("msg_partition", F.pmod(round_robin_index, partitions)),
    )
