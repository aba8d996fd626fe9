"""Spark session helpers: a builder, temporary settings and concurrent actions."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep generated classes cached: a daily run compiles several hundred, and streams reuse theirs in every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
MAX_CONCURRENT_ACTIONS = 8
# Maps (session, config key) to the original value, followed by the overrides from active ``with`` blocks.
_SETTING_STACKS: dict[tuple[SparkSession, str], list[str | None]] = {}
_SETTINGS_LOCK = Lock()


def build_session(
    name: str = "studylake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the library's default settings. These defaults do not affect query results."""
    builder = SparkSession.builder.appName(name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run in parallel."""
    return spark.sparkContext.defaultParallelism


def input_bytes(df: DataFrame) -> int:
    """Return the total on-disk size of a DataFrame's inputs, using Spark's cached file listings."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings within a ``with`` block. Blocks in different threads may exit in any order."""
    with _SETTINGS_LOCK:
        for key, value in settings.items():
            _SETTING_STACKS.setdefault(
                (spark, key), [spark.conf.get(key, None)]
            ).append(value)
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            for key, value in settings.items():
                stack = _SETTING_STACKS[spark, key]
                del stack[stack.index(value, 1)]
                if stack[-1] is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, stack[-1])
                if len(stack) == 1:
                    del _SETTING_STACKS[spark, key]


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs don't leave the cluster idle.

    Waits for all actions to finish, then raises the first failure in submission order, if any.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def run_in_order(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_pending: int
) -> Iterator[T]:
    """Yield Spark action results in submission order, with at most ``max_pending`` submitted but not yet yielded."""
    with ThreadPoolExecutor(max_pending) as pool:
        pending = deque()
        for action in actions:
            pending.append(pool.submit(inheritable_thread_target(spark)(action)))
            if len(pending) == max_pending:
                yield pending.popleft().result()
        while pending:
            yield pending.popleft().result()
