"""Shared infrastructure for streaming jobs: consumer group directories, triggers and state store settings."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial
from threading import Lock
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from studylake.functions.days import format_business_day
from studylake.session import is_local, run_concurrently, session_settings, task_slots
from studylake.storage.location import Location
from studylake.storage.scratch import scratch_folder
from studylake.storage.versioned import KeyedTable, VersionedTable

BATCH_INTERVAL = "3 seconds"
SMALL_STATE_SETTING = "spark.studylake.smallStatePartitions"
_POLL_SECONDS = 1
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_DEFAULT_SMALL_STATE_PARTITIONS = 4
_SLOTS_PER_SMALL_PARTITION = 16
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_START_LOCK = Lock()

ResultQuery = tuple[str, Mapping[str, VersionedTable]]
"""A SQL template and a mapping from each ``{placeholder}`` to its table."""


@dataclass(frozen=True)
class ConsumerGroup:
    """A named reader of topics. Its checkpoints and tables lie in its own folder, so groups never interfere."""

    spark: SparkSession
    base: str
    name: str = "default"

    @classmethod
    def temporary(cls, spark: SparkSession) -> ConsumerGroup:
        """Create a group with no checkpoints that lasts for the lifetime of the application."""
        return cls(spark, scratch_folder(spark).path)

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, self.base) / self.name / name


class StreamJob(ABC):
    """Base class for a streaming query and the tables it maintains."""

    name: str
    # State store size: stateless, a few aggregates, or one row per learner, order or message.
    state: Literal["none", "small", "large"] = "none"
    # Additional queries that run alongside the job.
    side_outputs: Sequence[StreamJob] = ()

    def __init__(self, group: ConsumerGroup):
        self.group = group

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Build the stream writer with its sink, but without a trigger or checkpoint location."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far. Safe to read while the job is running."""

    def start(self, interval: str | None = BATCH_INTERVAL) -> StreamingQuery:
        """Trigger a batch every ``interval`` until stopped; with ``None``, process the available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        checkpoint = self.group / "checkpoints" / self.name
        writer = (
            self.writer()
            .trigger(**trigger)
            .option("checkpointLocation", checkpoint.path)
        )
        # A query copies the session config on start, so the original values can be restored immediately.
        with _START_LOCK, session_settings(self.group.spark, self._state_settings()):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all available messages in bounded batches and return :meth:`result`."""
        run_jobs([self], interval=None)
        return self.result()

    def _state_settings(self) -> dict[str, str]:
        if self.state == "small":
            spark = self.group.spark
            default_partitions = max(
                _DEFAULT_SMALL_STATE_PARTITIONS,
                task_slots(spark) // _SLOTS_PER_SMALL_PARTITION,
            )
            return {
                _PARTITIONS_SETTING: spark.conf.get(
                    SMALL_STATE_SETTING, str(default_partitions)
                )
            }
        if self.state == "large":
            return {
                _PARTITIONS_SETTING: str(state_partitions(self.group.spark)),
                **_ROCKSDB_SETTINGS,
            }
        return {}


def state_partitions(spark: SparkSession) -> int:
    """Return the partition count for a large state store, which can't change after the first batch.

    An explicit session setting takes precedence. Otherwise a cluster gets at least Spark's default, as it may scale up.
    """
    if configured := spark.conf.get(_PARTITIONS_SETTING, None):
        return int(configured)
    return (
        task_slots(spark)
        if is_local(spark)
        else max(task_slots(spark), int(spark.conf.get(_PARTITIONS_SETTING)))
    )


def run_jobs(
    jobs: Sequence[StreamJob],
    interval: str | None = BATCH_INTERVAL,
    after_batch: Callable[[StreamJob], None] | None = None,
) -> None:
    """Run jobs concurrently until all terminate. If one fails or the caller is interrupted, all are stopped.

    ``after_batch`` is called with a job shortly after it processes new messages, for example to print its table.
    """
    with ExitStack() as stack:
        running: dict[StreamJob, StreamingQuery] = {}
        for job in [*jobs, *(output for job in jobs for output in job.side_outputs)]:
            running[job] = job.start(interval)
            stack.callback(running[job].stop)
        reported = dict.fromkeys(jobs, -1)
        while running:
            for job, query in list(running.items()):
                if query.awaitTermination(_POLL_SECONDS / len(running)):
                    del running[job]
                if (
                    after_batch
                    and job in reported
                    and (batch_id := _last_nonempty_batch_id(query)) > reported[job]
                ):
                    reported[job] = batch_id
                    after_batch(job)


def _last_nonempty_batch_id(query: StreamingQuery) -> int:
    return max(
        (
            progress.batchId
            for progress in query.recentProgress
            if progress.numInputRows
        ),
        default=-1,
    )


class SideOutput(StreamJob):
    """Write a job's rejected messages exactly once, partitioned by UTC arrival date."""

    def __init__(
        self, group: ConsumerGroup, name: str, get_messages: Callable[[], DataFrame]
    ):
        super().__init__(group)
        self.name = name
        self.location = group / name
        self._messages = get_messages

    def _rows(self) -> DataFrame:
        return self._messages().withColumn("dt", format_business_day("arrived_at"))

    def writer(self) -> DataStreamWriter:
        return (
            self._rows()
            .writeStream.format("parquet")
            .partitionBy("dt")
            .option("path", self.location.path)
        )

    def result(self) -> DataFrame:
        return self.group.spark.read.schema(self._rows().schema).parquet(
            self.location.path
        )


class TableJob(StreamJob):
    """A job that passes each batch's new or updated rows to :meth:`store`."""

    @abstractmethod
    def rows(self) -> DataFrame:
        """Build the job's streaming DataFrame."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one batch to the job's tables. The last batch may be replayed after a restart."""

    @abstractmethod
    def result_query(self) -> ResultQuery:
        """Return the SQL template and tables that define the job's result."""

    def result(self) -> DataFrame:
        query, tables = self.result_query()
        return self.group.spark.sql(
            query, **{name: table.read() for name, table in tables.items()}
        )

    def serve(self, namespace: str) -> str:
        """Publish the result as a view in ``namespace`` for all sessions sharing the catalog; return its full name.

        From then on, every run updates the view after each batch, so readers see a consistent snapshot of all tables.
        """
        view_name = f"{namespace}.{self.name}"
        spark = self.group.spark
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
        spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {self._current_result_sql()}")
        (self.group / "served" / self.name / view_name).touch()
        return view_name

    def writer(self) -> DataStreamWriter:
        return self.rows().writeStream.outputMode("update").foreachBatch(self.handle)

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store one batch and point the published views at the new table versions."""
        self.store(batch_df, batch_id)
        for view_name in filter(
            self.group.spark.catalog.tableExists,
            (self.group / "served" / self.name).find(),
        ):
            # Use ALTER VIEW because replacing the view would briefly drop it.
            self.group.spark.sql(
                f"ALTER VIEW {view_name} AS {self._current_result_sql()}"
            )

    def _current_result_sql(self) -> str:
        query, tables = self.result_query()
        return query.format_map(
            {name: f"({table.as_sql()})" for name, table in tables.items()}
        )


@contextmanager
def cached(batch_df: DataFrame) -> Iterator[None]:
    """Cache a batch so it is computed only once when written to multiple tables."""
    batch_df.persist()
    try:
        # Materialize the cache first, or concurrent writes would each compute the batch on different executors.
        batch_df.write.format("noop").mode("append").save()
        yield
    finally:
        batch_df.unpersist()


def update_tables_concurrently(
    changes: Mapping[KeyedTable, DataFrame], batch_id: int
) -> None:
    """Update independent tables concurrently."""
    spark = next(iter(changes)).location.spark
    run_concurrently(
        spark, [partial(table.update, df, batch_id) for table, df in changes.items()]
    )
