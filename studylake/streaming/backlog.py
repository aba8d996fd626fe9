"""Consume a topic's backlog in offset order with a per-partition rate limit.

Spark's streaming sources only limit the total files or messages per batch, so one skewed partition could fill an
entire batch. Here each batch is one offset range per partition. Unlike a broker, a topic table can't seek by offset
because its files mix all partitions. Pending messages are therefore first staged into segments by offset, emulating
the broker's log, and each batch reads exactly one segment.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterator, Mapping
from contextlib import closing
from functools import partial
from itertools import groupby
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from studylake.session import (
    MAX_CONCURRENT_ACTIONS,
    run_in_order,
    session_settings,
    task_slots,
)
from studylake.sources.inputs import read_table
from studylake.sources.topics import MESSAGE_SCHEMA, FolderTopics
from studylake.storage.partitioned import COMPRESSION, cluster_for_writing, empty_frame
from studylake.storage.scratch import materialized, passing_folder
from studylake.streaming.job import ConsumerGroup

DEFAULT_RATE = 100
BATCH_SECONDS = 3
_BATCH_SCHEMA = f"{MESSAGE_SCHEMA}, batch_no bigint"
# Committed offsets mark a batch as complete, so no _SUCCESS file is needed.
_WRITE_OPTIONS = {
    "compression": COMPRESSION,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
# Number of planned batches collected to the driver at a time.
_BATCHES_AHEAD = 256
_BLOCK_BITS = 18


class Batch(NamedTuple):
    """A planned batch and the next offset to read from each of its partitions once it is committed."""

    number: int
    positions: dict[int, int]


def _planned_batches(end_offsets_df: DataFrame, first: int) -> Iterator[Batch]:
    """Yield batches starting at batch number ``first``, given the ``last`` offset per segment and partition."""
    while page := end_offsets_df.filter(
        F.col("segment").between(first, first + _BATCHES_AHEAD - 1)
    ).collect():
        for batch_no, rows in groupby(sorted(page), lambda row: row.segment):
            yield Batch(batch_no, {row.msg_partition: row.last + 1 for row in rows})
        first += _BATCHES_AHEAD


class Backlog:
    """Consume a group's pending messages from a topic, at up to ``rate`` messages per second per partition.

    Each batch is written to a new directory and committed by storing its next offsets under the same name, so an
    interruption never loses or duplicates a message. Only one reader per consumer group and topic may run at a time.
    """

    def __init__(
        self,
        topics: FolderTopics,
        group: ConsumerGroup,
        topic: str,
        rate: int = DEFAULT_RATE,
        batch_seconds: int = BATCH_SECONDS,
    ):
        if rate < 1 or batch_seconds < 1 or rate * batch_seconds >= 1 << 31:
            raise ValueError(
                "the rate and a batch's seconds must be positive, and their product below 2 ** 31"
            )
        self.topics = topics
        self.topic = topic
        self.batch_seconds = batch_seconds
        self.limit = rate * batch_seconds
        self.location = group / "backlog" / topic
        self._ledger = self.location / "_positions"

    def positions(self) -> dict[int, int]:
        """Return the next offset to read for each partition the group has consumed from."""
        commits = self._finished()
        return (
            dict(json.loads((self._ledger / commits[-1]).read_text()))
            if commits
            else {}
        )

    def batches(self, max_concurrency: int = 1) -> Iterator[int]:
        """Write batches until the backlog is drained, yielding each 1-based batch number.

        Up to ``max_concurrency`` batches are read and written concurrently, but they are always committed in order.
        """
        spark, batch_no, positions = (
            self.topics.spark,
            len(self._finished()),
            self.positions(),
        )
        while True:
            pending_df = self._waiting(positions, batch_no + 1)
            max_offsets_df = pending_df.groupBy("segment", "msg_partition").agg(
                F.max("msg_offset").alias("last")
            )
            with materialized(
                max_offsets_df.sortWithinPartitions("segment")
            ) as end_offsets_df, passing_folder(spark) as staging_dir:
                if end_offsets_df.isEmpty():
                    return
                cluster_for_writing(pending_df, ["segment"]).write.partitionBy(
                    "segment"
                ).parquet(staging_dir.path)
                writes = (
                    partial(self._write, staging_dir, batch)
                    for batch in _planned_batches(end_offsets_df, batch_no + 1)
                )
                with closing(
                    run_in_order(spark, writes, max_concurrency)
                ) as write_results:
                    for (batch_no, next_offsets), batch_name in write_results:
                        positions |= next_offsets
                        (self._ledger / batch_name).create_text(
                            json.dumps(sorted(positions.items()))
                        )
                        yield batch_no

    def work_off(self, *, paced: bool = True) -> DataFrame:
        """Drain the backlog and return :meth:`result`. If ``paced``, throttle to one batch per batch interval."""
        batch_start = time.monotonic()
        for _ in self.batches(1 if paced else MAX_CONCURRENT_ACTIONS):
            if paced:
                time.sleep(max(0, batch_start + self.batch_seconds - time.monotonic()))
                batch_start = time.monotonic()
        return self.result()

    def result(self) -> DataFrame:
        """Return all messages consumed so far, unchanged, each with its ``batch_no``."""
        batch_paths = [
            (self.location / batch_name).path for batch_name in self._finished()
        ]
        spark = self.topics.spark
        schema = StructType.fromDDL(_BATCH_SCHEMA)
        # Cap file listing parallelism; by default Spark launches one task per directory.
        listing_conf = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                task_slots(spark)
            )
        }
        with session_settings(spark, listing_conf):
            return (
                spark.read.schema(schema).parquet(*batch_paths)
                if batch_paths
                else empty_frame(spark, schema)
            )

    def _finished(self) -> list[str]:
        return self._ledger.find("[0-9]*")

    def _messages(self) -> DataFrame:
        """Read a snapshot of the topic's files, so later arrivals can't end up in already planned offset ranges."""
        return read_table(
            self.topics.spark, self.topics.folder, self.topic, MESSAGE_SCHEMA
        )

    def _waiting(self, positions: Mapping[int, int], first_batch_no: int) -> DataFrame:
        """Return messages from ``positions`` onward, each assigned a ``segment`` of up to ``limit`` per partition.

        Offsets may have gaps, so messages are ranked. Ranking in blocks spreads a skewed partition across many tasks.
        """
        predicates = [
            f"(msg_partition <> {partition} OR msg_offset > {offset - 1})"
            for partition, offset in positions.items()
        ]
        messages_df = self._messages().filter(" AND ".join(predicates) or "true")
        blocks_df = messages_df.withColumn(
            "block", F.shiftright("msg_offset", _BLOCK_BITS)
        )
        block_keys = ["msg_partition", "block"]
        preceding_count = "sum(count) OVER (PARTITION BY msg_partition ORDER BY block) - count AS earlier"
        row_index = "earlier + row_number() OVER (PARTITION BY msg_partition, block ORDER BY msg_offset) - 1"
        joined_df = blocks_df.join(
            blocks_df.groupBy(*block_keys)
            .count()
            .selectExpr(*block_keys, preceding_count),
            block_keys,
        )
        return joined_df.selectExpr(
            *messages_df.columns,
            f"{first_batch_no} + ({row_index}) div {self.limit} AS segment",
        )

    def _write(self, staging_dir: Location, batch: Batch) -> tuple[Batch, str]:
        batch_name = f"{batch.number:012d}-{uuid4().hex[:8]}"
        reader = self.topics.spark.read.schema(
            f"{MESSAGE_SCHEMA}, segment bigint"
        ).option("basePath", staging_dir.path)
        # Read the batch number from a column instead of a literal so Spark reuses its generated code across batches.
        batch_df = reader.parquet(
            (staging_dir / f"segment={batch.number}").path
        ).withColumnRenamed("segment", "batch_no")
        batch_df.write.options(**_WRITE_OPTIONS).parquet(
            (self.location / batch_name).path
        )
        return batch, batch_name
